"""Reference SQL of the building-block jobs (DuckDB, views named after the input tables)."""

from cohortflow.plans.study_sql import (
    COHORT_CTES,
    CREATININE_SERIES_CTES,
    URINE_SERIES_CTES,
)

SELECT_COHORT_SQL = COHORT_CTES + """
select icustay_id, hadm_id, intime, outtime from sel
"""

FIRST_DIALYSIS_SQL = COHORT_CTES + """
select icustay_id::BIGINT as icustay_id, charttime as first_charttime,
       hr::BIGINT as charttime_hour
from first_rrt
"""

PRIOR_DIALYSIS_EXCLUSIONS_SQL = COHORT_CTES + """
select icustay_id::BIGINT as icustay_id, hr::BIGINT as charttime_hour
from first_rrt where hr <= 0
"""

HOSPITAL_MORTALITY_SQL = """
select d.icustay_id,
       (case when a.deathtime <= a.dischtime then 1 else 0 end)::BIGINT as death_hosp
from icustay_detail d join admissions a on a.hadm_id = d.hadm_id
"""

OUTCOME_LABELS_SQL = COHORT_CTES + """
select icustay_id::BIGINT as icustay_id, dialysis_flag::BIGINT as dialysis_flag,
       dialysis_starttime::BIGINT as dialysis_starttime, death_hosp::BIGINT as death_hosp
from labels
"""

URINE_ELIGIBILITY_SQL = COHORT_CTES + """
select icustay_id from urine_ok
"""

CREATININE_ELIGIBILITY_SQL = COHORT_CTES + """
select icustay_id from creat_ok
"""

ANY_SIGNAL_COHORT_SQL = COHORT_CTES + """
select k.icustay_id,
       k.icustay_id in (select icustay_id from urine_ok) as by_urine,
       k.icustay_id in (select icustay_id from creat_ok) as by_creatinine
from (select icustay_id from urine_ok union select icustay_id from creat_ok) k
"""

BODY_MASS_INDEX_SQL = """
select icustay_id,
       case when weight > 0 and height > 0 then
           ((2 * 1000000000000 * round(weight * 1000000)::HUGEINT
             + round(height * 1000000)::HUGEINT * round(height * 1000000)::HUGEINT)
            // (2 * round(height * 1000000)::HUGEINT * round(height * 1000000)::HUGEINT)
           )::DOUBLE / 100.0
       end as bmi
from heightweight
"""

IMPUTE_WEIGHT_SQL = """
select d.icustay_id,
       case when hw.weight between 20 and 310 then hw.weight else 79.0 end as weight_used
from icustay_detail d left join heightweight hw on hw.icustay_id = d.icustay_id
"""

# Hourly series of every stay (not only the cohort).
ALL_STAYS_HOURLY_CTES = """
with urine_all as (
    select d.icustay_id, date_diff('hour', d.intime, u.charttime) as los_icu_hour,
           sum(round(u.value * 1000000)::BIGINT)::HUGEINT as s
    from urineoutput u join icustay_detail d on d.icustay_id = u.icustay_id
    where u.value > 0
    group by 1, 2
),
urine_first as (
    select * from (
        select *, row_number() over (partition by icustay_id order by los_icu_hour asc nulls first) as rn
        from urine_all) where rn = 1
),
creat_all as (
    select d.icustay_id, date_diff('hour', d.intime, l.charttime) as los_icu_hour,
           sum(round(l.creatinine * 1000000)::BIGINT)::HUGEINT as s, count(*)::HUGEINT as n
    from pivoted_lab l join icustay_detail d on d.hadm_id = l.hadm_id
    where l.creatinine > 0.01 and l.creatinine < 20
    group by 1, 2
),
creat_first as (
    select * from (
        select *, row_number() over (partition by icustay_id order by los_icu_hour asc nulls first) as rn
        from creat_all) where rn = 1
),
creat_series_all as (
    select h.icustay_id, h.los_icu_hour,
           h.s::DOUBLE / (h.n::DOUBLE * 1000000.0) as creatinine,
           b.s::DOUBLE / (b.n::DOUBLE * 1000000.0) as baseline,
           ((200 * h.s * b.n + b.s * h.n) // (2 * b.s * h.n))::DOUBLE / 100.0 as ratio
    from creat_all h join creat_first b on b.icustay_id = h.icustay_id
),
weight_used as (
    select d.icustay_id,
           case when hw.weight between 20 and 310 then hw.weight else 79.0 end as w
    from icustay_detail d left join heightweight hw on hw.icustay_id = d.icustay_id
),
daily as (
    select icustay_id,
           case when los_icu_hour <= 24 then 1 else ceil(los_icu_hour / 24.0) end::BIGINT as day,
           sum(s)::DOUBLE / 1000000.0 as total
    from urine_all where los_icu_hour <= 168
    group by 1, 2
),
rates as (
    select d.icustay_id, d.day, d.total / (24 * w.w) as uo
    from daily d join weight_used w on w.icustay_id = d.icustay_id
)
"""

HOURLY_URINE_SQL = ALL_STAYS_HOURLY_CTES + """
select icustay_id::BIGINT as icustay_id, los_icu_hour::BIGINT as los_icu_hour,
       s::DOUBLE / 1000000.0 as urineout
from urine_all
"""

HOURLY_CREATININE_SQL = ALL_STAYS_HOURLY_CTES + """
select icustay_id::BIGINT as icustay_id, los_icu_hour::BIGINT as los_icu_hour,
       s::DOUBLE / (n::DOUBLE * 1000000.0) as creatinine, n::BIGINT as n_draws
from creat_all
"""

URINE_BASELINE_RATIO_SQL = ALL_STAYS_HOURLY_CTES + """
select h.icustay_id::BIGINT as icustay_id, h.los_icu_hour::BIGINT as los_icu_hour,
       h.s::DOUBLE / 1000000.0 as urineout,
       b.s::DOUBLE / 1000000.0 as baseline,
       ((200 * h.s + b.s) // (2 * b.s))::DOUBLE / 100.0 as ratio,
       h.s::DOUBLE / 1000000.0 - b.s::DOUBLE / 1000000.0 as change
from urine_all h join urine_first b on b.icustay_id = h.icustay_id
"""

CREATININE_HORIZON_FEATURES_SQL = ALL_STAYS_HOURLY_CTES + """
select icustay_id::BIGINT as icustay_id,
       max(creatinine) filter (where los_icu_hour <= 48) as max_2d,
       max(creatinine - baseline) filter (where los_icu_hour <= 48) as change_2d,
       max(ratio) filter (where los_icu_hour <= 48) as ratio_2d,
       max(creatinine) filter (where los_icu_hour <= 168) as max_7d,
       max(creatinine - baseline) filter (where los_icu_hour <= 168) as change_7d,
       max(ratio) filter (where los_icu_hour <= 168) as ratio_7d
from creat_series_all group by icustay_id
"""

DAILY_URINE_SQL = ALL_STAYS_HOURLY_CTES + """
select icustay_id::BIGINT as icustay_id, day, total from daily
"""

URINE_RATE_SQL = ALL_STAYS_HOURLY_CTES + """
select icustay_id::BIGINT as icustay_id, day, uo from rates
"""

URINE_HORIZON_MIN_SQL = ALL_STAYS_HOURLY_CTES + """
select icustay_id::BIGINT as icustay_id,
       min(uo) filter (where day <= 2) as urine_2d_min,
       min(uo) filter (where day <= 7) as urine_7d_min
from rates group by icustay_id
"""

ELAPSED_HOUR_URINE_SERIES_SQL = COHORT_CTES + """
, eh as (
    select c.icustay_id,
           floor(epoch_us(u.charttime - c.intime) / 3600000000.0)::BIGINT as los_icu_hour,
           sum(round(u.value * 1000000)::BIGINT)::HUGEINT as s
    from urineoutput u join final_cohort c on c.icustay_id = u.icustay_id
    where u.value > 0
    group by 1, 2
),
eb as (
    select * from (
        select *, row_number() over (partition by icustay_id order by los_icu_hour asc nulls first) as rn
        from eh) where rn = 1
)
select h.icustay_id::BIGINT as icustay_id, h.los_icu_hour::BIGINT as los_icu_hour,
       h.s::DOUBLE / 1000000.0 as urineout,
       b.s::DOUBLE / 1000000.0 as urineout_baseline,
       ((200 * h.s + b.s) // (2 * b.s))::DOUBLE / 100.0 as urine_ratio
from eh h join eb b on b.icustay_id = h.icustay_id
"""

CREATININE_PEAK_TIME_SQL = CREATININE_SERIES_CTES + """
, in7 as (select * from creatinine_series where los_icu_hour <= 168),
peaks as (select icustay_id, max(creatinine) as peak from in7 group by icustay_id)
select p.icustay_id, p.peak,
       (select min(i.los_icu_hour) from in7 i
        where i.icustay_id = p.icustay_id and i.creatinine = p.peak)::BIGINT as peak_hour,
       ((select min(i.los_icu_hour) from in7 i
         where i.icustay_id = p.icustay_id and i.creatinine = p.peak)
        - (select min(s.los_icu_hour) from creatinine_series s
           where s.icustay_id = p.icustay_id))::BIGINT as hours_from_baseline
from peaks p
"""

DIALYSIS_START_BY_DAY_SQL = COHORT_CTES + """
select (case when dialysis_starttime >= 1 then ceil(dialysis_starttime / 24.0) end)::BIGINT as day,
       count(*)::BIGINT as stays,
       count(*) filter (where death_hosp = 1)::BIGINT as died
from final_cohort where dialysis_flag = 1
group by 1
"""

URINE_CHARTING_GAPS_SQL = URINE_SERIES_CTES + """
, w as (
    select icustay_id, los_icu_hour as h,
           los_icu_hour - lag(los_icu_hour) over (partition by icustay_id order by los_icu_hour) - 1 as gap
    from urine_series where los_icu_hour between 1 and 168
)
select icustay_id::BIGINT as icustay_id, count(*)::BIGINT as charted_hours,
       min(h)::BIGINT as first_hour, max(h)::BIGINT as last_hour,
       coalesce(max(gap), 0)::BIGINT as longest_gap
from w group by icustay_id
"""

URINE_DAY_COVERAGE_SQL = URINE_SERIES_CTES + """
, d as (
    select icustay_id,
           case when los_icu_hour <= 24 then 1 else ceil(los_icu_hour / 24.0) end::BIGINT as day,
           urineout
    from urine_series where los_icu_hour <= 168
)
select g.day::BIGINT as day,
       (select count(distinct icustay_id) from d where d.day = g.day)::BIGINT as stays,
       coalesce((select sum(urineout) from d where d.day = g.day), 0)::DOUBLE as total_ml
from range(1, 8) g(day)
"""

COHORT_ATTRITION_SQL = COHORT_CTES + """
, f as (
    select d.icustay_id,
           coalesce(d.admission_age >= 18 and d.admission_age < 90, false) as r1,
           coalesce(d.first_icu_stay, false) as r2,
           coalesce(d.first_hosp_stay, false) as r3,
           exists (select 1 from elixhauser_quan e where e.hadm_id = d.hadm_id and e.renal_failure = 0) as r4,
           coalesce(date_diff('hour', d.intime, d.outtime) >= 4, false) as r5,
           not exists (select 1 from first_rrt x where x.icustay_id = d.icustay_id and x.hr <= 0) as r6,
           d.icustay_id in (select icustay_id from urine_ok union select icustay_id from creat_ok) as r7
    from icustay_detail d
)
select step_order::BIGINT as step_order, step, stays::BIGINT as stays from (values
    (1, 'all_stays', (select count(*) from f)),
    (2, 'age_18_to_89', (select count(*) from f where r1)),
    (3, 'first_icu_stay', (select count(*) from f where r1 and r2)),
    (4, 'first_hosp_stay', (select count(*) from f where r1 and r2 and r3)),
    (5, 'no_renal_failure', (select count(*) from f where r1 and r2 and r3 and r4)),
    (6, 'icu_4_hours', (select count(*) from f where r1 and r2 and r3 and r4 and r5)),
    (7, 'no_prior_dialysis', (select count(*) from f where r1 and r2 and r3 and r4 and r5 and r6)),
    (8, 'urine_or_creatinine', (select count(*) from f where r1 and r2 and r3 and r4 and r5 and r6 and r7)),
    (9, 'final', (select count(*) from final_cohort))
) t(step_order, step, stays)
order by step_order
"""


def cohort_sql(
    age_min: float = 18.0,
    age_max: float = 90.0,
    min_icu_hours: int = 4,
    urine_after_hour: int = -24,
    min_hours: int = 2,
) -> str:
    """The final cohort under other inclusion settings, stated by the study SQL with its
    constants replaced."""
    from cohortflow.plans.study_sql import COHORT_DEMOGRAPHICS_SQL

    replacements = [
        ("d.admission_age >= 18 and d.admission_age < 90", f"d.admission_age >= {age_min} and d.admission_age < {age_max}"),
        ("date_diff('hour', d.intime, d.outtime) >= 4", f"date_diff('hour', d.intime, d.outtime) >= {min_icu_hours}"),
        ("count(*) filter (where hr > -24) >= 2", f"count(*) filter (where hr > {urine_after_hour}) >= {min_hours}"),
        ("having count(*) >= 2 and max(hr) > 0", f"having count(*) >= {min_hours} and max(hr) > 0"),
    ]
    sql = COHORT_DEMOGRAPHICS_SQL
    for old, new in replacements:
        if sql.count(old) != 1:
            raise ValueError(f"cohort SQL does not hold {old!r} exactly once")
        sql = sql.replace(old, new)
    return sql


# The sensitivity cohort: ages 16 to under 95, 6 ICU hours, urine look-back 12 hours, 3 charted hours.
COHORT_WITH_PARAMETERS_SQL = cohort_sql(16.0, 95.0, 6, -12, 3)
