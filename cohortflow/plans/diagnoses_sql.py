"""Reference SQL (DuckDB) for outcomes by diagnosis."""

from cohortflow.plans.study_sql import COHORT_DEMOGRAPHICS_SQL

DIAGNOSIS_GROUPS_SQL = f"""
with recursive cohort as materialized ({COHORT_DEMOGRAPHICS_SQL}), said as materialized (
  select distinct icustay_id, dialysis_flag, death_hosp, trim(regexp_replace(upper(part), '\\s+', ' ', 'g')) as phrase
  from (select c.*, unnest(string_split_regex(a.diagnosis, '[;\\\\]')) as part
        from cohort c join icustay_detail d using (icustay_id) join admissions a on a.hadm_id = d.hadm_id)
), phrases as materialized (select phrase, count(*) as n from said where phrase <> '' group by phrase), links as materialized (
  select a.phrase as a, b.phrase as b from phrases a join phrases b on a.phrase <> b.phrase
  where length(a.phrase) >= 8 and length(b.phrase) >= 8 and abs(length(a.phrase) - length(b.phrase)) <= 1 and damerau_levenshtein(a.phrase, b.phrase) = 1
), reached as (select phrase, phrase as other from phrases union select r.phrase, l.b from reached r join links l on l.a = r.other
), groups as (select phrase, min(other) as grp from reached group by phrase
), named as (select grp, first(phrase order by n desc, phrase) as diagnosis, count(*) as spellings from groups join phrases using (phrase) group by grp
), stays as (select distinct grp, icustay_id, dialysis_flag, death_hosp from said join groups using (phrase))
select diagnosis, spellings, count(*) as stays, count(*) filter (dialysis_flag = 1) as dialysed, count(*) filter (death_hosp = 1) as died
from named join stays using (grp) group by grp, diagnosis, spellings
"""
