"""Reference SQL of the clean tables written by the ingest jobs, for checking them against DuckDB."""

URINE_INGEST_SQL = """
select distinct u.icustay_id, u.charttime, u.storetime, u.itemid, u.value, u.valueuom
from urineoutput u
where u.icustay_id is not null
  and u.icustay_id in (select icustay_id from icustay_detail)
  and u.charttime is not null
  and u.value is not null and isfinite(u.value)
"""

LAB_INGEST_SQL = """
select distinct l.*
from pivoted_lab l
where l.charttime is not null
  and (l.hadm_id in (select hadm_id from admissions) or l.hadm_id in (select hadm_id from icustay_detail))
"""

RRT_INGEST_SQL = """
select distinct r.*
from pivoted_rrt r
where r.icustay_id in (select icustay_id from icustay_detail)
"""
