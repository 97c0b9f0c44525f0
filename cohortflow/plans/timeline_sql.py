"""Reference SQL (DuckDB) for the hourly tables of a stay."""

from cohortflow.plans.study_sql import COHORT_DEMOGRAPHICS_SQL, CREATININE_SERIES_SQL, URINE_SERIES_SQL

_OFFSET = "(datediff('hour', d.intime, {}))"
_LABS = ["creatinine", "bun", "potassium", "sodium", "chloride", "bicarbonate", "glucose", "hemoglobin", "wbc", "platelet", "lactate"]
_LATEST = ", ".join(
    f"(select first({name} order by l.charttime desc, {name} desc) from pivoted_lab l where l.hadm_id = h.hadm_id and {name} is not null"
    f" and datediff('hour', h.intime, l.charttime) <= h.los_icu_hour{' and creatinine > 0.01 and creatinine < 20' if name == 'creatinine' else ''}) as {name}"
    for name in _LABS
)

HOURLY_STATE_TABLE_SQL = f"""
with cohort as materialized ({COHORT_DEMOGRAPHICS_SQL}), urine as materialized ({URINE_SERIES_SQL}), h as materialized (
  select d.icustay_id, d.hadm_id, d.intime, unnest(range(0, {_OFFSET.format('d.outtime')} + 1)) as los_icu_hour
  from cohort join icustay_detail d using (icustay_id)
)
select h.icustay_id, h.los_icu_hour, u.urineout, {_LATEST},
  cast(exists (select 1 from pivoted_rrt r where r.icustay_id = h.icustay_id and datediff('hour', h.intime, r.charttime) <= h.los_icu_hour) as bigint) as dialysis
from h left join urine u on u.icustay_id = h.icustay_id and u.los_icu_hour = h.los_icu_hour
"""

INJURY_EPISODES_SQL = f"""
with cohort as materialized ({COHORT_DEMOGRAPHICS_SQL}), series as materialized ({CREATININE_SERIES_SQL}), marked as (
  select *, lead(los_icu_hour) over w as next_hour, count(*) filter (creatinine_ratio < 1.5) over w as episode
  from series where los_icu_hour is not null window w as (partition by icustay_id order by los_icu_hour)
), episodes as (
  select icustay_id, min(los_icu_hour) as start_hour, max(los_icu_hour) as last_hour,
    first(los_icu_hour order by creatinine_ratio desc, los_icu_hour) as peak_hour, max(creatinine_ratio) as peak_ratio,
    last(next_hour order by los_icu_hour) as recovery_hour
  from marked where creatinine_ratio >= 1.5 group by icustay_id, episode
)
select icustay_id, start_hour, last_hour, peak_hour, peak_ratio, case when peak_ratio < 2 then 1 when peak_ratio < 3 then 2 else 3 end as stage, recovery_hour,
  cast(coalesce(recovery_hour, last_hour) - start_hour > 48 as bigint) as persistent,
  cast(dialysis_starttime is not null and (recovery_hour is null or dialysis_starttime <= recovery_hour) as bigint) as dialysed
from episodes join cohort using (icustay_id)
"""
