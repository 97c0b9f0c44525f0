"""Data-quality audits of the study inputs as stand-alone jobs.

The study's joins assume one row per stay or admission in the lookup tables,
known ids in the event tables and values in their valid ranges.  These jobs
measure how far each input departs from that, with one grouped aggregation
per table, so they can be run before the study or on every new delivery.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.config import DEFAULT
from cohortflow.operators import audits
from cohortflow.sources.inputs import StudyInputs
from cohortflow.sources.schemas import LOOKUP_KEYS

# Tables and id columns checked for missing or unknown ids.
ORPHAN_CHECKS = [
    ("urineoutput", "icustay_id"),
    ("pivoted_rrt", "icustay_id"),
    ("pivoted_lab", "icustay_id"),
    ("pivoted_lab", "hadm_id"),
    ("icustays", "icustay_id"),
    ("sofa", "icustay_id"),
    ("apsiii", "icustay_id"),
    ("heightweight", "icustay_id"),
    ("kdigo_stages_48hr", "icustay_id"),
    ("kdigo_stages_7day", "icustay_id"),
    ("elixhauser_quan", "hadm_id"),
]
# Tables checked for exact repeated rows: the three event tables and the score table.
DUPLICATE_CHECKS = ["urineoutput", "pivoted_lab", "pivoted_rrt", "sofa"]


def lookup_key_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows, distinct, NULL, repeated and conflicting keys of every stay- and admission-level table."""
    inp = StudyInputs(spark, input_dir)
    return audits.lookup_key_audit({name: (inp.table(name), key) for name, key in LOOKUP_KEYS.items()})


def orphan_event_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Rows whose stay or admission id is NULL or names no known stay or admission."""
    inp = StudyInputs(spark, input_dir)
    stays = inp.table("icustay_detail")
    known = {
        "icustay_id": stays.select("icustay_id"),
        "hadm_id": inp.table("admissions").select("hadm_id").unionByName(stays.select("hadm_id")),
    }
    return audits.union_all(
        [audits.orphan_audit(inp.table(t), t, c, known[c]) for t, c in ORPHAN_CHECKS]
    )


def duplicate_event_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Exact repeated rows of the event tables and the score table."""
    inp = StudyInputs(spark, input_dir)
    return audits.union_all([audits.duplicate_audit(inp.table(t), t) for t in DUPLICATE_CHECKS])


def late_arrival_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per stay, urine charts stored an hour or more after their chart time and the worst delay."""
    return audits.late_arrival_audit(StudyInputs(spark, input_dir).table("urineoutput"))


def value_range_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """NULL, below-range, above-range and valid values of urine, creatinine, weight and height."""
    inp = StudyInputs(spark, input_dir)
    cfg = DEFAULT
    return audits.value_range_audit(
        inp.table("urineoutput"),
        inp.table("pivoted_lab"),
        inp.table("heightweight"),
        cfg.creatinine_low,
        cfg.creatinine_high,
        cfg.weight_low,
        cfg.weight_high,
    )


def stay_timeline_audit(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stays leaving before arriving, without an outtime, outside their admission or overlapping
    another stay of the same patient."""
    inp = StudyInputs(spark, input_dir)
    return audits.stay_timeline_audit(inp.table("icustay_detail"), inp.table("admissions"))
