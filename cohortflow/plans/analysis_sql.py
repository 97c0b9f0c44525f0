"""Reference SQL of the analysis jobs, for checking them against DuckDB.

The SQL states each result by brute force where that is clearest: AUC by
comparing every positive with every negative stay, the best cutoff by scoring
every distinct value against every stay.  Youden ties are compared with
exact integer counts, as in the Spark jobs.
"""

from cohortflow.plans.study_sql import COHORT_CTES, MODEL_FEATURES_CTES, STAGE_OUTCOMES_CTES

_FEATURES = [
    "creatinine_max_2d",
    "creatinine_change_2d",
    "creatinine_ratio_2d",
    "creatinine_max_7d",
    "creatinine_change_7d",
    "creatinine_ratio_7d",
    "urine_2d_min",
    "urine_7d_min",
]
_FLAGS = [
    "congestive_heart_failure",
    "cardiac_arrhythmias",
    "valvular_disease",
    "hypertension",
    "diabetes_uncomplicated",
    "diabetes_complicated",
    "liver_disease",
    "metastatic_cancer",
    "obesity",
]
_MISSING = ["death_hosp", "age", "los_icu_day", *_FEATURES]

_FEATURE_LONG = " union all ".join(
    f"select '{f}' as feature, {f}::DOUBLE as value, dialysis_or_death from model_features"
    for f in _FEATURES
)
_FEATURE_NAMES = ", ".join(f"('{f}')" for f in _FEATURES)

STAGE_OUTCOME_RATES_SQL = STAGE_OUTCOMES_CTES + """
, long as (
    select '2d' as win, kidgo_2d as aki, dialysis_flag, death_hosp, dialysis_or_death from stage_outcomes
    union all
    select '7d', kidgo_7d, dialysis_flag, death_hosp, dialysis_or_death from stage_outcomes
),
grid as (
    select w.win, a.aki::BIGINT as aki, o.outcome
    from (values ('2d'), ('7d')) w(win), (values (0), (1), (2), (3)) a(aki),
         (values ('dialysis'), ('death'), ('dialysis_or_death')) o(outcome)
)
select g.win as "window", g.aki, g.outcome,
       count(l.aki)::BIGINT as n_stays,
       count(case when (g.outcome = 'dialysis' and l.dialysis_flag = 1)
                    or (g.outcome = 'death' and l.death_hosp = 1)
                    or (g.outcome = 'dialysis_or_death' and l.dialysis_or_death = 1) then 1 end)::BIGINT
           as n_positive,
       case when count(l.aki) > 0 then
           count(case when (g.outcome = 'dialysis' and l.dialysis_flag = 1)
                        or (g.outcome = 'death' and l.death_hosp = 1)
                        or (g.outcome = 'dialysis_or_death' and l.dialysis_or_death = 1) then 1 end)
           / count(l.aki) end as rate
from grid g left join long l on l.win = g.win and l.aki = g.aki
group by 1, 2, 3
order by 1, 2, 3
"""

STAGE_CROSSTAB_SQL = STAGE_OUTCOMES_CTES + """
select kidgo_2d, kidgo_7d, count(*)::BIGINT as stays,
       count(case when dialysis_or_death = 1 then 1 end)::BIGINT as positive
from stage_outcomes
group by 1, 2
order by 1, 2
"""

STAGE_ROC_POINTS_SQL = STAGE_OUTCOMES_CTES + """
, long as (
    select '2d' as score, kidgo_2d as stage, dialysis_or_death from stage_outcomes where kidgo_2d is not null
    union all
    select '7d', kidgo_7d, dialysis_or_death from stage_outcomes where kidgo_7d is not null
),
t as (select * from (values (0), (1), (2), (3), (4)) t(threshold)),
s as (select * from (values ('2d'), ('7d')) s(score)),
c as (
    select s.score, t.threshold::BIGINT as threshold,
           (select count(*) from long l where l.score = s.score and l.stage >= t.threshold
                and l.dialysis_or_death = 1) as tp,
           (select count(*) from long l where l.score = s.score and l.stage >= t.threshold
                and l.dialysis_or_death <> 1) as fp,
           (select count(*) from long l where l.score = s.score and l.dialysis_or_death = 1) as p,
           (select count(*) from long l where l.score = s.score and l.dialysis_or_death <> 1) as n
    from s, t
)
select score, threshold, tp::BIGINT as tp, fp::BIGINT as fp,
       case when p > 0 then tp / p end as tpr,
       case when n > 0 then fp / n end as fpr
from c
order by 1, 2
"""

STAGE_AUC_SQL = STAGE_OUTCOMES_CTES + """
, long as (
    select '2d' as score, kidgo_2d as stage, dialysis_or_death from stage_outcomes where kidgo_2d is not null
    union all
    select '7d', kidgo_7d, dialysis_or_death from stage_outcomes where kidgo_7d is not null
),
pairs as (
    select p.score, sum(case when p.stage > n.stage then 1.0 when p.stage = n.stage then 0.5 else 0 end) as wins
    from long p join long n on n.score = p.score and p.dialysis_or_death = 1 and n.dialysis_or_death = 0
    group by 1
),
cls as (
    select score, count(case when dialysis_or_death = 1 then 1 end) as n_pos,
           count(case when dialysis_or_death = 0 then 1 end) as n_neg
    from long group by 1
)
select s.score, coalesce(c.n_pos, 0)::BIGINT as n_pos, coalesce(c.n_neg, 0)::BIGINT as n_neg,
       case when c.n_pos > 0 and c.n_neg > 0 then p.wins::DOUBLE / (c.n_pos * c.n_neg) end as auc
from (values ('2d'), ('7d')) s(score)
left join cls c on c.score = s.score
left join pairs p on p.score = s.score
order by 1
"""


def _share_sql(selected: str) -> str:
    return STAGE_OUTCOMES_CTES + f"""
, counts as (
    select a.aki::BIGINT as aki,
           (select count(*) from stage_outcomes s where {selected} and s.kidgo_7d = a.aki)::BIGINT as n
    from (values (0), (1), (2), (3)) a(aki)
)
select aki, n, case when sum(n) over () > 0 then n / sum(n) over () end as share
from counts
order by aki
"""


DEATH_SHARE_BY_STAGE_SQL = _share_sql("s.death_hosp = 1")
DIALYSIS_SHARE_BY_STAGE_SQL = _share_sql("s.dialysis_flag = 1")
STAGE_OUTCOME_SHARE_NORMALIZED_SQL = _share_sql("s.dialysis_or_death = 1")

SEVERITY_BY_STAGE_SQL = STAGE_OUTCOMES_CTES + """
select s.kidgo_7d, count(*)::BIGINT as stays, avg(c.sofa) as mean_sofa, avg(c.apsiii) as mean_apsiii,
       count(case when s.dialysis_or_death = 1 then 1 end) / count(*) as composite_rate
from stage_outcomes s join final_cohort c on c.icustay_id = s.icustay_id
group by 1
order by 1
"""

COHORT_SUMMARY_BY_OUTCOME_SQL = COHORT_CTES + """
select (case when dialysis_flag = 0 and death_hosp = 0 then 0 else 1 end)::BIGINT as dialysis_or_death,
       count(*)::BIGINT as stays,
       count(case when gender = 'M' then 1 end)::BIGINT as male,
       avg(age) as mean_age, avg(sofa) as mean_sofa, avg(apsiii) as mean_apsiii, avg(bmi) as mean_bmi,
       count(case when admission_type = 'EMERGENCY' then 1 end)::BIGINT as emergency
from final_cohort
group by 1
order by 1
"""

OUTCOME_BY_CAREUNIT_SQL = COHORT_CTES + """
select first_careunit, count(*)::BIGINT as stays,
       count(case when dialysis_flag = 1 then 1 end)::BIGINT as dialysis,
       count(case when death_hosp = 1 then 1 end)::BIGINT as deaths,
       count(case when death_hosp is null then 1 end)::BIGINT as unknown_death,
       count(case when dialysis_flag = 1 or death_hosp is null or death_hosp <> 0 then 1 end)::BIGINT
           as composite,
       count(case when dialysis_flag = 1 or death_hosp is null or death_hosp <> 0 then 1 end) / count(*)
           as composite_rate
from final_cohort
group by 1
order by 1
"""

COMORBIDITY_BY_OUTCOME_SQL = COHORT_CTES + """
, joined as (
    select (case when c.dialysis_flag = 0 and c.death_hosp = 0 then 0 else 1 end)::BIGINT
               as dialysis_or_death, e.*
    from final_cohort c
    join icustay_detail d on d.icustay_id = c.icustay_id
    join elixhauser_quan e on e.hadm_id = d.hadm_id
)
""" + " union all ".join(
    f"""select '{f}' as comorbidity, dialysis_or_death, count(*)::BIGINT as stays,
       count(case when {f} = 1 then 1 end)::BIGINT as with_flag,
       count(case when {f} = 1 then 1 end) / count(*) as share
from joined group by dialysis_or_death
"""
    for f in _FLAGS
) + "order by 1, 2\n"

FEATURE_MISSINGNESS_SQL = MODEL_FEATURES_CTES + " union all ".join(
    f"""select '{c}' as feature, count(case when {c} is null then 1 end)::BIGINT as missing,
       case when count(*) > 0 then count(case when {c} is null then 1 end) / count(*) end as missing_share,
       count(case when {c} is null and dialysis_or_death = 1 then 1 end)::BIGINT as missing_positive
from model_features
"""
    for c in _MISSING
) + "order by 1\n"

FEATURE_AUC_SQL = MODEL_FEATURES_CTES + f"""
, long as (select * from ({_FEATURE_LONG}) where value is not null and not isnan(value)),
pairs as (
    select p.feature, sum(case when p.value > n.value then 1.0 when p.value = n.value then 0.5 else 0 end) as wins
    from long p join long n on n.feature = p.feature and p.dialysis_or_death = 1 and n.dialysis_or_death <> 1
    group by 1
),
cls as (
    select feature, count(case when dialysis_or_death = 1 then 1 end) as n_pos,
           count(case when dialysis_or_death <> 1 then 1 end) as n_neg
    from long group by 1
)
select f.feature, coalesce(c.n_pos, 0)::BIGINT as n_pos, coalesce(c.n_neg, 0)::BIGINT as n_neg,
       case when c.n_pos > 0 and c.n_neg > 0 then p.wins::DOUBLE / (c.n_pos * c.n_neg) end as auc
from (values {_FEATURE_NAMES}) f(feature)
left join cls c on c.feature = f.feature
left join pairs p on p.feature = f.feature
order by 1
"""

FEATURE_BEST_CUTOFF_SQL = MODEL_FEATURES_CTES + f"""
, long as (select * from ({_FEATURE_LONG}) where value is not null and not isnan(value)),
dirs as (
    select feature, case when feature like 'urine%' then '<=' else '>=' end as direction
    from (values {_FEATURE_NAMES}) f(feature)
),
cls as (
    select feature, count(case when dialysis_or_death = 1 then 1 end)::HUGEINT as p,
           count(case when dialysis_or_death <> 1 then 1 end)::HUGEINT as n
    from long group by 1
),
cands as (select distinct feature, value as cutoff from long),
scored as (
    select c.feature, c.cutoff, d.direction,
           count(case when l.dialysis_or_death = 1 and
                 ((d.direction = '>=' and l.value >= c.cutoff) or (d.direction = '<=' and l.value <= c.cutoff))
                 then 1 end)::HUGEINT as tp,
           count(case when l.dialysis_or_death <> 1 and
                 ((d.direction = '>=' and l.value < c.cutoff) or (d.direction = '<=' and l.value > c.cutoff))
                 then 1 end)::HUGEINT as tn
    from cands c join dirs d on d.feature = c.feature join long l on l.feature = c.feature
    group by 1, 2, 3
),
ranked as (
    select s.*, k.p, k.n,
           row_number() over (partition by s.feature
                              order by s.tp * k.n + s.tn * k.p desc, s.tp desc, s.cutoff asc) as rn
    from scored s join cls k on k.feature = s.feature
)
select d.feature, d.direction,
       case when r.p > 0 and r.n > 0 then r.cutoff end as cutoff,
       case when r.p > 0 and r.n > 0 then r.tp::DOUBLE / r.p::DOUBLE end as sensitivity,
       case when r.p > 0 and r.n > 0 then r.tn::DOUBLE / r.n::DOUBLE end as specificity,
       case when r.p > 0 and r.n > 0 then r.tp::DOUBLE / r.p::DOUBLE + r.tn::DOUBLE / r.n::DOUBLE - 1.0 end
           as youden
from dirs d left join ranked r on r.feature = d.feature and r.rn = 1
order by 1
"""

URINE_THRESHOLD_SWEEP_SQL = MODEL_FEATURES_CTES + """
, long as (
    select 'urine_2d_min' as feature, urine_2d_min as value, dialysis_or_death from model_features
    union all
    select 'urine_7d_min', urine_7d_min, dialysis_or_death from model_features
),
t as (select k / 10 as threshold from range(1, 11) r(k))
select l.feature, t.threshold,
       count(case when l.value < t.threshold and l.dialysis_or_death = 1 then 1 end)::BIGINT as tp,
       count(case when l.value < t.threshold and l.dialysis_or_death <> 1 then 1 end)::BIGINT as fp,
       count(case when not coalesce(l.value < t.threshold, false) and l.dialysis_or_death <> 1 then 1 end)::BIGINT
           as tn,
       count(case when not coalesce(l.value < t.threshold, false) and l.dialysis_or_death = 1 then 1 end)::BIGINT
           as fn
from long l, t
group by 1, 2
order by 1, 2
"""


def _cutoff_search_sql(ctes: str, long_sql: str, keys: list[str], grid_sql: str, direction: str, out: str) -> str:
    """Brute-force Youden search: ``long_sql`` gives (keys, value, dialysis_or_death) per stay,
    ``grid_sql`` the keys to report; every distinct value is scored against every stay."""
    k = ", ".join(keys)
    on = " and ".join(f"l.{c} = c.{c}" for c in keys)
    on_g = " and ".join(f"r.{c} = g.{c}" for c in keys)
    on_k = " and ".join(f"k.{c} = s.{c}" for c in keys)
    pred_pos = "l.value >= c.cutoff" if direction == ">=" else "l.value <= c.cutoff"
    pred_neg = "l.value < c.cutoff" if direction == ">=" else "l.value > c.cutoff"
    return ctes + f"""
, long as (select * from ({long_sql}) where value is not null and not isnan(value)),
cls as (
    select {k}, count(case when dialysis_or_death = 1 then 1 end)::HUGEINT as p,
           count(case when dialysis_or_death is distinct from 1 then 1 end)::HUGEINT as n
    from long group by all
),
cands as (select distinct {k}, value as cutoff from long),
scored as (
    select {", ".join(f"c.{c}" for c in keys)}, c.cutoff,
           count(case when l.dialysis_or_death = 1 and {pred_pos} then 1 end)::HUGEINT as tp,
           count(case when l.dialysis_or_death is distinct from 1 and {pred_neg} then 1 end)::HUGEINT as tn
    from cands c join long l on {on}
    group by all
),
ranked as (
    select s.*, k.p, k.n,
           row_number() over (partition by {", ".join(f"s.{c}" for c in keys)}
                              order by s.tp * k.n + s.tn * k.p desc, s.tp desc, s.cutoff asc) as rn
    from scored s join cls k on {on_k}
),
grid as ({grid_sql})
select {out}
from grid g left join ranked r on {on_g} and r.rn = 1
order by all
"""


_CUTOFF_COLUMNS = """
       case when r.p > 0 and r.n > 0 then r.cutoff end as cutoff,
       case when r.p > 0 and r.n > 0 then r.tp::DOUBLE / r.p::DOUBLE end as sensitivity,
       case when r.p > 0 and r.n > 0 then r.tn::DOUBLE / r.n::DOUBLE end as specificity,
       case when r.p > 0 and r.n > 0 then r.tp::DOUBLE / r.p::DOUBLE + r.tn::DOUBLE / r.n::DOUBLE - 1.0 end
           as youden"""

_CRITERIA_STAYS = """
, crit_stays as (
    select c.icustay_id, m.dialysis_or_death
    from final_cohort c left join model_features m on m.icustay_id = c.icustay_id
)
"""

CREATININE_CRITERIA_SEARCH_SQL = _cutoff_search_sql(
    MODEL_FEATURES_CTES + _CRITERIA_STAYS,
    """select d.days::BIGINT as days, m.measure, s.dialysis_or_death,
              case when m.measure = 'ratio'
                   then (select max(x.creatinine_ratio) from creatinine_series x
                         where x.icustay_id = s.icustay_id and x.los_icu_hour <= 24 * d.days)
                   else (select max(x.creatinine - x.creatinine_baseline) from creatinine_series x
                         where x.icustay_id = s.icustay_id and x.los_icu_hour <= 24 * d.days) end as value
       from crit_stays s, range(1, 8) d(days), (values ('ratio'), ('change')) m(measure)""",
    ["days", "measure"],
    "select d.days::BIGINT as days, m.measure from range(1, 8) d(days), (values ('ratio'), ('change')) m(measure)",
    ">=",
    "g.days, g.measure, coalesce(r.p + r.n, 0)::BIGINT as n," + _CUTOFF_COLUMNS,
)

URINE_CRITERIA_SEARCH_SQL = _cutoff_search_sql(
    MODEL_FEATURES_CTES + _CRITERIA_STAYS,
    """select d.days::BIGINT as days, s.dialysis_or_death,
              (select min(r.uo) from day_rates r where r.icustay_id = s.icustay_id and r.day <= d.days) as value
       from crit_stays s, range(1, 8) d(days)""",
    ["days"],
    "select d.days::BIGINT as days from range(1, 8) d(days)",
    "<=",
    "g.days, coalesce(r.p + r.n, 0)::BIGINT as n," + _CUTOFF_COLUMNS,
)
