"""Kidney-injury stages from a data set's own labs and urine charts.

For data delivered without stage tables, and to see when a stay reached each stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.operators import injury
from cohortflow.plans.steps import impute_weight
from cohortflow.plans.study import Study
from cohortflow.sources.inputs import StudyInputs

HORIZONS = {"48hr": 48, "7day": 168}


def creatinine_stage_timeline(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stage of every stay at each creatinine draw, against the lowest values of the 48 hours and 7 days before."""
    inputs = StudyInputs(spark, input_dir)
    return injury.creatinine_stages(inputs.labs, inputs.stays)


def urine_stage_timeline(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stage of every stay at each charted hour, from its urine rates over the last 6, 12 and 24 hours."""
    inputs = StudyInputs(spark, input_dir)
    return injury.urine_stages(inputs.urine, inputs.stays, impute_weight(spark, input_dir))


def kidney_injury_stages(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Highest 48-hour and 7-day stage of every stay by creatinine, by urine and by either; saved as ``kidney_injury_stages``.

    Dialysis sets no stage, since the study counts it as an outcome.
    """
    study = Study(spark, input_dir, output_dir)
    by_creatinine = injury.highest_stages(creatinine_stage_timeline(spark, input_dir), HORIZONS, "creatinine_stage_{}")
    by_urine = injury.highest_stages(urine_stage_timeline(spark, input_dir), HORIZONS, "urine_stage_{}")
    columns = []
    for name in HORIZONS:
        parts = [f"creatinine_stage_{name}", f"urine_stage_{name}"]
        columns += [*parts, F.greatest(*parts).alias(f"aki_stage_{name}")]
    stages = (
        study.inputs.stays.select("icustay_id")
        .join(by_creatinine, "icustay_id", "left")
        .join(by_urine, "icustay_id", "left")
        .select("icustay_id", *columns)
    )
    study.store.save(stages, "kidney_injury_stages")
    return study.store.load("kidney_injury_stages")
