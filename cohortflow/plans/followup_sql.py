"""Reference SQL of survival and later events (DuckDB, views named after the input tables)."""

from cohortflow.plans.study_sql import STAGE_OUTCOMES_CTES

SURVIVAL_BY_STAGE_SQL = STAGE_OUTCOMES_CTES + """
, leaving as (
    select s.kidgo_7d, s.death_hosp,
           floor(date_diff('hour', d.intime, case when s.death_hosp = 1 then a.deathtime else a.dischtime end) / 24.0)::BIGINT as day
    from stage_outcomes s
    join icustay_detail d on d.icustay_id = s.icustay_id
    join admissions a on a.hadm_id = d.hadm_id
    where s.death_hosp is not null
),
days as (
    select g.kidgo_7d, g.day,
           (select count(*) from leaving l where l.kidgo_7d is not distinct from g.kidgo_7d and l.day >= g.day) as at_risk,
           count(*) filter (where death_hosp = 1) as deaths, count(*) filter (where death_hosp <> 1) as discharged
    from leaving g group by 1, 2
)
select kidgo_7d::BIGINT as kidgo_7d, day, at_risk, deaths, discharged,
       (select product(1 - e.deaths / e.at_risk::DOUBLE) from days e
        where e.kidgo_7d is not distinct from d.kidgo_7d and e.day <= d.day) as survival
from days d
"""

OUTCOMES_AFTER_DISCHARGE_SQL = STAGE_OUTCOMES_CTES + """
, home as (
    select s.icustay_id, s.kidgo_7d, d.subject_id, d.hadm_id, a.dischtime as t
    from stage_outcomes s
    join icustay_detail d on d.icustay_id = s.icustay_id
    join admissions a on a.hadm_id = d.hadm_id
    where a.deathtime is null
),
later as (
    select h.icustay_id, 'readmission' as kind, a.admittime as happened, h.t
    from home h join admissions a on a.subject_id = h.subject_id and a.hadm_id <> h.hadm_id
    union all
    select h.icustay_id, 'death', a.deathtime, h.t
    from home h join admissions a on a.subject_id = h.subject_id and a.hadm_id <> h.hadm_id
    union all
    select h.icustay_id, 'dialysis', r.charttime, h.t
    from home h join icustay_detail d on d.subject_id = h.subject_id and d.hadm_id <> h.hadm_id
    join pivoted_rrt r on r.icustay_id = d.icustay_id
),
days as (
    select icustay_id, kind, min(floor(epoch(happened - t) / 86400))::BIGINT as n from later where happened > t group by 1, 2
)
select icustay_id, kidgo_7d::BIGINT as kidgo_7d,
       (select n from days d where d.icustay_id = h.icustay_id and kind = 'readmission') as days_to_readmission,
       (select n from days d where d.icustay_id = h.icustay_id and kind = 'dialysis') as days_to_dialysis,
       (select n from days d where d.icustay_id = h.icustay_id and kind = 'death') as days_to_death
from home h
"""
