"""Reference SQL of the data-quality audits, for checking them against DuckDB."""

from cohortflow.plans.quality import DUPLICATE_CHECKS, ORPHAN_CHECKS
from cohortflow.sources.schemas import LOOKUP_KEYS, column_names


def _columns(table: str) -> str:
    return ", ".join(column_names(table))


def _key_sql(table: str, key: str) -> str:
    return f"""select '{table}' as table_name, '{key}' as key_column,
       (select count(*) from {table})::BIGINT as rows,
       (select count(distinct {key}) from {table})::BIGINT as keys,
       (select count(*) from {table} where {key} is null)::BIGINT as null_keys,
       (select count(*) from (select {key} from {table} where {key} is not null
                              group by 1 having count(*) > 1))::BIGINT as repeated_keys,
       (select count(*) from (select {key} from (select distinct {_columns(table)} from {table})
                              where {key} is not null group by 1 having count(*) > 1))::BIGINT
           as conflicting_keys
"""


LOOKUP_KEY_AUDIT_SQL = (
    "select *, null_keys = 0 and conflicting_keys = 0 as ok from (\n"
    + " union all ".join(_key_sql(t, k) for t, k in LOOKUP_KEYS.items())
    + ") order by table_name\n"
)


def _orphan_sql(table: str, column: str) -> str:
    known = (
        "select icustay_id as id from icustay_detail"
        if column == "icustay_id"
        else "select hadm_id as id from admissions union select hadm_id from icustay_detail"
    )
    return f"""select '{table}' as table_name, '{column}' as id_column,
       count(*)::BIGINT as rows,
       count(case when t.{column} is null then 1 end)::BIGINT as null_ids,
       count(case when t.{column} is not null and t.{column} not in ({known}) then 1 end)::BIGINT
           as unknown_ids,
       count(distinct case when t.{column} is not null and t.{column} not in ({known})
                           then t.{column} end)::BIGINT as unknown_distinct
from {table} t
"""


ORPHAN_EVENT_AUDIT_SQL = " union all ".join(_orphan_sql(t, c) for t, c in ORPHAN_CHECKS) + "order by 1, 2\n"


def _duplicate_sql(table: str) -> str:
    cols = _columns(table)
    return f"""select '{table}' as table_name,
       coalesce(sum(n), 0)::BIGINT as rows, count(*)::BIGINT as distinct_rows,
       (coalesce(sum(n), 0) - count(*))::BIGINT as extra_copies,
       count(case when n > 1 then 1 end)::BIGINT as repeated_groups,
       coalesce(max(n), 0)::BIGINT as max_copies
from (select {cols}, count(*) as n from {table} group by all)
"""


DUPLICATE_EVENT_AUDIT_SQL = " union all ".join(_duplicate_sql(t) for t in DUPLICATE_CHECKS) + "order by 1\n"

LATE_ARRIVAL_AUDIT_SQL = """
select icustay_id, count(*)::BIGINT as rows,
       count(case when date_diff('minute', charttime, storetime) >= 60 then 1 end)::BIGINT as late_rows,
       max(date_diff('minute', charttime, storetime))::BIGINT as max_delay_minutes,
       count(case when date_diff('minute', charttime, storetime) >= 60 then 1 end) / count(*) as late_share
from urineoutput
where icustay_id is not null and charttime is not null and storetime is not null
group by 1
order by 1
"""


def _range_sql(measure: str, table: str, column: str, below: str, above: str) -> str:
    return f"""select '{measure}' as measure, count(*)::BIGINT as rows,
       count(case when {column} is null then 1 end)::BIGINT as null_values,
       count(case when {column} is not null and ({below}) then 1 end)::BIGINT as below,
       count(case when {column} is not null and not ({below}) and ({above}) then 1 end)::BIGINT as above,
       count(case when {column} is not null and not ({below}) and not ({above}) then 1 end)::BIGINT as valid
from {table}
"""


VALUE_RANGE_AUDIT_SQL = " union all ".join(
    [
        _range_sql("urine", "urineoutput", "value", "value <= 0", "false"),
        _range_sql("creatinine", "pivoted_lab", "creatinine", "creatinine <= 0.01", "creatinine >= 20"),
        _range_sql("weight", "heightweight", "weight", "weight < 20", "weight > 310"),
        _range_sql("height", "heightweight", "height", "height <= 0", "false"),
    ]
) + "order by 1\n"


STAY_TIMELINE_AUDIT_SQL = """
with flags as (
    select d.icustay_id,
           d.outtime is null as no_outtime,
           coalesce(d.outtime < d.intime, false) as negative_length,
           coalesce(a.hadm_id is not null
                    and (d.intime < a.admittime or coalesce(d.outtime > a.dischtime, false)), false)
               as outside_admission,
           exists (select 1 from icustay_detail o
                   where o.subject_id = d.subject_id and o.icustay_id <> d.icustay_id
                     and o.intime is not null and o.outtime is not null
                     and o.intime < d.outtime and o.outtime > d.intime) as overlaps_other
    from icustay_detail d
    left join admissions a on a.hadm_id = d.hadm_id
)
select * from flags
where no_outtime or negative_length or outside_admission or overlaps_other
order by icustay_id
"""
