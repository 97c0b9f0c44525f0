"""Reference SQL (DuckDB) for the jobs about dialysed stays."""

from cohortflow.plans.steps_sql import FIRST_DIALYSIS_SQL

LABS_BEFORE_DIALYSIS_SQL = f"""
with first_times as ({FIRST_DIALYSIS_SQL}), starts as (
  select icustay_id, hadm_id, first_charttime from first_times join icustay_detail using (icustay_id) where first_charttime is not null
), draws as (
  unpivot (select hadm_id, charttime, case when creatinine > 0.01 and creatinine < 20 then creatinine end as creatinine,
             bun, potassium, sodium, chloride, bicarbonate, glucose, hemoglobin, wbc, platelet, lactate from pivoted_lab)
  on creatinine, bun, potassium, sodium, chloride, bicarbonate, glucose, hemoglobin, wbc, platelet, lactate into name lab value value
), names as (
  select unnest(['creatinine', 'bun', 'potassium', 'sodium', 'chloride', 'bicarbonate', 'glucose', 'hemoglobin', 'wbc', 'platelet', 'lactate']) as lab
), ranked as (
  select s.icustay_id, d.lab, d.charttime, d.value, row_number() over (partition by s.icustay_id, d.lab order by d.charttime desc, d.value desc) as place
  from starts s join draws d on d.hadm_id = s.hadm_id and d.charttime < s.first_charttime
)
select s.icustay_id, n.lab, r.charttime, r.value,
  cast(floor((epoch(s.first_charttime) - epoch(r.charttime)) / 3600) as bigint) as hours_before
from starts s cross join names n left join ranked r on r.icustay_id = s.icustay_id and r.lab = n.lab and r.place = 1
"""
