"""Reference SQL of the study jobs, for checking the Spark jobs against DuckDB.

Each constant is one query over views named after the input tables.  The SQL
states what a job returns in plain relational form (ranked rows, EXISTS tests,
one scan per horizon); the Spark jobs compute the same results with
pre-aggregation, windows and conditional aggregates.  Rounded ratios use
integer arithmetic on micro-units, so they are exact like the Spark versions.
"""

# Inclusion rules, first dialysis, labels and eligibility, shared by the study queries.
COHORT_CTES = """
with sel as (
    select d.*
    from icustay_detail d
    where d.admission_age >= 18 and d.admission_age < 90
      and d.first_icu_stay and d.first_hosp_stay
      and exists (select 1 from elixhauser_quan e
                  where e.hadm_id = d.hadm_id and e.renal_failure = 0)
      and date_diff('hour', d.intime, d.outtime) >= 4
),
rrt_ranked as (
    select r.icustay_id, r.charttime,
           date_diff('hour', d.intime, r.charttime) as hr,
           row_number() over (partition by r.icustay_id order by r.charttime asc nulls first) as rn
    from pivoted_rrt r join icustay_detail d on d.icustay_id = r.icustay_id
),
first_rrt as (select icustay_id, charttime, hr from rrt_ranked where rn = 1),
labels as (
    select s.icustay_id,
           case when f.icustay_id is null then 0 else 1 end as dialysis_flag,
           f.hr as dialysis_starttime,
           case when a.hadm_id is null then null
                when a.deathtime <= a.dischtime then 1 else 0 end as death_hosp
    from sel s
    left join first_rrt f on f.icustay_id = s.icustay_id
    left join admissions a on a.hadm_id = s.hadm_id
    where not exists (select 1 from first_rrt x where x.icustay_id = s.icustay_id and x.hr <= 0)
),
urine_hours as (
    select distinct u.icustay_id, date_diff('hour', s.intime, u.charttime) as hr
    from urineoutput u join sel s on s.icustay_id = u.icustay_id
    where u.value > 0
),
urine_ok as (
    select icustay_id from urine_hours group by icustay_id
    having count(*) filter (where hr > -24) >= 2 and max(hr) > 0
),
creat_hours as (
    select distinct s.icustay_id, date_diff('hour', s.intime, l.charttime) as hr
    from pivoted_lab l join sel s on s.hadm_id = l.hadm_id
    where l.creatinine > 0
),
creat_ok as (
    select icustay_id from creat_hours group by icustay_id
    having count(*) >= 2 and max(hr) > 0
),
final_cohort as (
    select l.icustay_id::BIGINT as icustay_id,
           l.dialysis_flag::BIGINT as dialysis_flag,
           l.dialysis_starttime::BIGINT as dialysis_starttime,
           l.death_hosp::BIGINT as death_hosp,
           s.gender, s.admission_age::DOUBLE as age,
           s.los_hospital::DOUBLE as los_hospital_day, s.los_icu::DOUBLE as los_icu_day,
           s.admission_type, s.ethnicity,
           (select max(f.sofa) from sofa f where f.icustay_id = l.icustay_id)::BIGINT as sofa,
           ap.apsiii::BIGINT as apsiii,
           hw.height::DOUBLE as height, hw.weight::DOUBLE as weight,
           case when hw.weight > 0 and hw.height > 0 then
               ((2 * 1000000000000 * round(hw.weight * 1000000)::HUGEINT
                 + round(hw.height * 1000000)::HUGEINT * round(hw.height * 1000000)::HUGEINT)
                // (2 * round(hw.height * 1000000)::HUGEINT * round(hw.height * 1000000)::HUGEINT)
               )::DOUBLE / 100.0
           end as bmi,
           cu.first_careunit,
           s.intime
    from labels l
    join sel s on s.icustay_id = l.icustay_id
    left join apsiii ap on ap.icustay_id = l.icustay_id
    left join heightweight hw on hw.icustay_id = l.icustay_id
    left join icustays cu on cu.icustay_id = l.icustay_id
    where l.icustay_id in (select icustay_id from urine_ok union select icustay_id from creat_ok)
)
"""

COHORT_DEMOGRAPHICS_SQL = COHORT_CTES + """
select * from final_cohort order by icustay_id
"""

# Hourly urine of the final cohort; rounding of the exact ratio s / b half away from zero.
URINE_SERIES_CTES = COHORT_CTES + """
, urine_hourly as (
    select c.icustay_id, date_diff('hour', c.intime, u.charttime) as los_icu_hour,
           sum(round(u.value * 1000000)::BIGINT)::HUGEINT as s
    from urineoutput u join final_cohort c on c.icustay_id = u.icustay_id
    where u.value > 0
    group by 1, 2
),
urine_ranked as (
    select *, row_number() over (partition by icustay_id order by los_icu_hour asc nulls first) as rn
    from urine_hourly
),
urine_series as (
    select h.icustay_id::BIGINT as icustay_id, h.los_icu_hour::BIGINT as los_icu_hour,
           h.s::DOUBLE / 1000000.0 as urineout,
           b.s::DOUBLE / 1000000.0 as urineout_baseline,
           ((200 * h.s + b.s) // (2 * b.s))::DOUBLE / 100.0 as urine_ratio
    from urine_hourly h join urine_ranked b on b.icustay_id = h.icustay_id and b.rn = 1
)
"""

URINE_SERIES_SQL = URINE_SERIES_CTES + """
select * from urine_series order by icustay_id, los_icu_hour
"""

CREATININE_SERIES_CTES = URINE_SERIES_CTES + """
, creat_hourly as (
    select c.icustay_id, date_diff('hour', c.intime, l.charttime) as los_icu_hour,
           sum(round(l.creatinine * 1000000)::BIGINT)::HUGEINT as s, count(*)::HUGEINT as n
    from pivoted_lab l
    join icustay_detail d on d.hadm_id = l.hadm_id
    join final_cohort c on c.icustay_id = d.icustay_id
    where l.creatinine > 0.01 and l.creatinine < 20
    group by 1, 2
),
creat_ranked as (
    select *, row_number() over (partition by icustay_id order by los_icu_hour asc nulls first) as rn
    from creat_hourly
),
creatinine_series as (
    select h.icustay_id::BIGINT as icustay_id, h.los_icu_hour::BIGINT as los_icu_hour,
           h.s::DOUBLE / (h.n::DOUBLE * 1000000.0) as creatinine,
           b.s::DOUBLE / (b.n::DOUBLE * 1000000.0) as creatinine_baseline,
           ((200 * h.s * b.n + b.s * h.n) // (2 * b.s * h.n))::DOUBLE / 100.0 as creatinine_ratio
    from creat_hourly h join creat_ranked b on b.icustay_id = h.icustay_id and b.rn = 1
)
"""

CREATININE_SERIES_SQL = CREATININE_SERIES_CTES + """
select * from creatinine_series order by icustay_id, los_icu_hour
"""

# Training table: one scan per horizon and per ICU day, as separate aggregates.
MODEL_FEATURES_CTES = CREATININE_SERIES_CTES + """
, creat_2d as (
    select icustay_id, max(creatinine) as creatinine_max_2d,
           max(creatinine - creatinine_baseline) as creatinine_change_2d,
           max(creatinine_ratio) as creatinine_ratio_2d
    from creatinine_series where los_icu_hour <= 48 group by icustay_id
),
creat_7d as (
    select icustay_id, max(creatinine) as creatinine_max_7d,
           max(creatinine - creatinine_baseline) as creatinine_change_7d,
           max(creatinine_ratio) as creatinine_ratio_7d
    from creatinine_series where los_icu_hour <= 168 group by icustay_id
),
weights as (
    select icustay_id,
           case when weight >= 20 and weight <= 310 then weight else 79.0 end as w
    from final_cohort
),
days as (
    select icustay_id,
           case when los_icu_hour <= 24 then 1 else ceil(los_icu_hour / 24.0)::BIGINT end as day,
           urineout
    from urine_series where los_icu_hour <= 168
),
day_rates as (
    select d.icustay_id, d.day, sum(d.urineout) / (24 * w.w) as uo
    from days d join weights w on w.icustay_id = d.icustay_id
    group by d.icustay_id, d.day, w.w
),
urine_min as (
    select icustay_id,
           min(uo) filter (where day <= 2) as urine_2d_min,
           min(uo) as urine_7d_min
    from day_rates group by icustay_id
),
model_features as (
    select c.icustay_id, c.dialysis_flag, c.death_hosp,
           (case when c.dialysis_flag = 0 and c.death_hosp = 0 then 0 else 1 end)::BIGINT
               as dialysis_or_death,
           c.gender, c.age, c.los_hospital_day, c.los_icu_day,
           c2.creatinine_max_2d, c2.creatinine_change_2d, c2.creatinine_ratio_2d,
           c7.creatinine_max_7d, c7.creatinine_change_7d, c7.creatinine_ratio_7d,
           um.urine_2d_min, um.urine_7d_min
    from final_cohort c
    left join creat_2d c2 on c2.icustay_id = c.icustay_id
    left join creat_7d c7 on c7.icustay_id = c.icustay_id
    left join urine_min um on um.icustay_id = c.icustay_id
)
"""

MODEL_FEATURES_SQL = MODEL_FEATURES_CTES + """
select * from model_features order by icustay_id
"""

STAGE_OUTCOMES_CTES = COHORT_CTES + """
, stage_outcomes as (
    select c.icustay_id, c.dialysis_flag, c.death_hosp,
           (case when c.dialysis_flag = 0 and c.death_hosp = 0 then 0 else 1 end)::BIGINT
               as dialysis_or_death,
           (case when k2.icustay_id is null then null
                 else coalesce(k2.aki_stage_48hr, 0) end)::BIGINT as kidgo_2d,
           (case when k7.icustay_id is null then null
                 else coalesce(k7.aki_stage_7day, 0) end)::BIGINT as kidgo_7d
    from final_cohort c
    left join kdigo_stages_48hr k2 on k2.icustay_id = c.icustay_id
    left join kdigo_stages_7day k7 on k7.icustay_id = c.icustay_id
)
"""

STAGE_OUTCOMES_SQL = STAGE_OUTCOMES_CTES + """
select * from stage_outcomes order by icustay_id
"""

STAGE_HISTOGRAM_SQL = STAGE_OUTCOMES_CTES + """
select a.aki::BIGINT as aki,
       (select count(*) from stage_outcomes s
        where s.dialysis_or_death = 1 and s.kidgo_7d = a.aki) / 3544.0 as death_7d_num
from (values (0), (1), (2), (3)) a(aki)
order by aki
"""
