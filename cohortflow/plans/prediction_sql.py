"""Reference SQL of the prediction jobs, for checking them against DuckDB.

Every cutoff is tried on every row, which is only sensible for small tables.
"""

from cohortflow.plans.study_sql import MODEL_FEATURES_CTES, STAGE_OUTCOMES_CTES


def _best(source: str, group: str) -> str:
    """The most informative cutoff of each group; a row is predicted positive from the cutoff on."""
    return f"""
    select {group}, x as cutoff from (
        select {group}, c.x,
               count(*) filter (t.hit and t.x >= c.x)::HUGEINT as tp, count(*) filter (not t.hit and t.x < c.x)::HUGEINT as tn,
               count(*) filter (t.hit)::HUGEINT as p, count(*) filter (not t.hit)::HUGEINT as n
        from (select distinct {group}, x from {source}) c join {source} t using ({group})
        group by {group}, c.x
    )
    where tp * n + tn * p > p * n
    qualify row_number() over (partition by {group} order by tp * n + tn * p desc, tp desc) = 1
"""


def _staged(model: str, models: int, taught_by: str) -> str:
    """Stages of every stay by the cutoffs of its ``model``; low urine counts as high by its sign."""
    return f"""
, own as (
    select m.*, {model} as model from model_features m join icustay_detail d on d.icustay_id = m.icustay_id
),
measured as (
    select icustay_id, model, dialysis_or_death = 1 as hit, 'creatinine' as measure, creatinine_ratio_7d as x
    from own where creatinine_ratio_7d is not null
    union all
    select icustay_id, model, dialysis_or_death = 1, 'urine', -urine_7d_min from own where urine_7d_min is not null
),
train as (select k.model, m.measure, m.x, m.hit from measured m join range({models}) k(model) on {taught_by}),
middle as ({_best("train", "model, measure")}),
parts as (
    select t.*, case when t.x >= c.cutoff then 3 else 1 end as level from train t join middle c using (model, measure)
),
cutoffs as (select model, measure, 2 as level, cutoff from middle union all {_best("parts", "model, measure, level")}),
by_measure as (
    select m.icustay_id, m.measure, coalesce(max(c.level) filter (m.x >= c.cutoff), 0)::BIGINT as stage
    from measured m left join cutoffs c on c.model = m.model and c.measure = m.measure
    group by 1, 2
),
staged as (
    select o.icustay_id, o.dialysis_or_death, c.stage as creatinine_stage, u.stage as urine_stage,
           greatest(c.stage, u.stage) as new_stage
    from own o
    left join by_measure c on c.icustay_id = o.icustay_id and c.measure = 'creatinine'
    left join by_measure u on u.icustay_id = o.icustay_id and u.measure = 'urine'
)
"""


OUTCOME_BASED_STAGES_SQL = MODEL_FEATURES_CTES + _staged("0", 1, "true") + """
select * from staged order by icustay_id
"""

STAGING_COMPARISON_SQL = (
    MODEL_FEATURES_CTES
    + STAGE_OUTCOMES_CTES.rpartition("\n, stage_outcomes as")[1]
    + STAGE_OUTCOMES_CTES.rpartition("\n, stage_outcomes as")[2]
    + _staged("d.subject_id % 5", 5, "k.model <> m.model")
    + """
, judged as (
    select x.outcome, s.new_stage, o.kidgo_7d,
           case x.outcome when 'dialysis' then o.dialysis_flag when 'death' then o.death_hosp else o.dialysis_or_death end as y
    from stage_outcomes o join staged s on s.icustay_id = o.icustay_id,
         (values ('dialysis'), ('death'), ('dialysis_or_death')) x(outcome)
    where s.new_stage is not null and o.kidgo_7d is not null
),
pairs as (
    select p.outcome,
           avg(case when p.kidgo_7d > n.kidgo_7d then 1.0 when p.kidgo_7d = n.kidgo_7d then 0.5 else 0 end) as auc_standard,
           avg(case when p.new_stage > n.new_stage then 1.0 when p.new_stage = n.new_stage then 0.5 else 0 end) as auc_new
    from judged p join judged n on n.outcome = p.outcome and p.y = 1 and n.y = 0
    group by 1
)
select x.outcome, count(*) filter (y = 1) as n_pos, count(*) filter (y = 0) as n_neg,
       any_value(auc_standard)::DOUBLE as auc_standard, any_value(auc_new)::DOUBLE as auc_new,
       count(*) filter (y = 1 and new_stage > kidgo_7d) as pos_up, count(*) filter (y = 1 and new_stage < kidgo_7d) as pos_down,
       count(*) filter (y = 0 and new_stage > kidgo_7d) as neg_up, count(*) filter (y = 0 and new_stage < kidgo_7d) as neg_down
from (values ('dialysis'), ('death'), ('dialysis_or_death')) x(outcome)
left join judged j on j.outcome = x.outcome
left join pairs p on p.outcome = x.outcome
group by 1 order by 1
"""
)

DAILY_RISK_TABLE_SQL = MODEL_FEATURES_CTES + """
, times as (
    select c.*, date_diff('hour', d.intime, d.outtime) as left_at,
           case when c.death_hosp = 1 then date_diff('hour', d.intime, a.deathtime) end as died_at
    from final_cohort c join icustay_detail d on d.icustay_id = c.icustay_id left join admissions a on a.hadm_id = d.hadm_id
),
at_risk as (
    select t.*, g.day from times t, range(1, 8) g(day)
    where left_at >= 24 * g.day
      and (dialysis_flag = 0 or dialysis_starttime > 24 * g.day)
      and (death_hosp is distinct from 1 or died_at > 24 * g.day)
)
select r.icustay_id, r.day,
       (select arg_max(s.creatinine, s.los_icu_hour) from creatinine_series s
        where s.icustay_id = r.icustay_id and s.los_icu_hour <= 24 * r.day) as creatinine_last,
       (select max(s.creatinine) from creatinine_series s
        where s.icustay_id = r.icustay_id and s.los_icu_hour <= 24 * r.day) as creatinine_max,
       (select max(s.creatinine_ratio) from creatinine_series s
        where s.icustay_id = r.icustay_id and s.los_icu_hour <= 24 * r.day) as creatinine_ratio_max,
       (select max(u.uo) from day_rates u where u.icustay_id = r.icustay_id and u.day = r.day) as urine_rate,
       (select min(u.uo) from day_rates u where u.icustay_id = r.icustay_id and u.day <= r.day) as urine_rate_min,
       (case when (dialysis_starttime > 24 * r.day and dialysis_starttime <= 24 * r.day + 48)
                  or (died_at > 24 * r.day and died_at <= 24 * r.day + 48) then 1
             when death_hosp is not null then 0 end)::BIGINT as next_48h
from at_risk r
order by 1, 2
"""
