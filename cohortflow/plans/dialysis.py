"""Dialysed stays: their labs before it began, and how they fared beside similar stays without it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.config import DEFAULT
from cohortflow.functions.time import elapsed_hour_offset, hour_offset
from cohortflow.operators import cohort as co
from cohortflow.operators.matching import matched_pairs
from cohortflow.plans.study import Study
from cohortflow.sources.inputs import StudyInputs

LABS = ["creatinine", "bun", "potassium", "sodium", "chloride", "bicarbonate", "glucose", "hemoglobin", "wbc", "platelet", "lactate"]
FURTHEST = 10  # points of severity and years of age


def usable_labs() -> dict[str, Column]:
    """Whether a draw has a value of each lab; creatinine must be a possible one."""
    valid = (F.col("creatinine") > DEFAULT.creatinine_low) & (F.col("creatinine") < DEFAULT.creatinine_high)
    return {name: valid if name == "creatinine" else F.col(name).isNotNull() for name in LABS}


def labs_before_dialysis(spark: SparkSession, input_dir: str) -> DataFrame:
    """The last known value of each lab before a stay's first dialysis, and how many hours old it was.

    Each lab is looked up by itself among all draws of the admission; of several values at one time
    the highest counts.  One aggregation finds all of them: a task reduces its draws to the latest
    of each stay before anything is shuffled, so long admissions need no special care.
    """
    inputs = StudyInputs(spark, input_dir)
    starts = (
        co.first_dialysis(inputs.rrt, inputs.stays)
        .where(F.col("first_charttime").isNotNull())
        .select("icustay_id", "first_charttime")
        .join(inputs.stays.select("icustay_id", "hadm_id"), "icustay_id")
    )
    latest = [F.max(F.when(ok, F.struct("charttime", F.col(name).alias("value")))).alias(name) for name, ok in usable_labs().items()]
    before = inputs.labs.drop("icustay_id").join(starts, "hadm_id").where(F.col("charttime") < F.col("first_charttime")).groupBy("icustay_id").agg(*latest)
    each = F.explode(F.array(*[F.struct(F.lit(name).alias("lab"), F.col(name).alias("last")) for name in LABS]))
    return (
        starts.join(before, "icustay_id", "left")
        .select("icustay_id", "first_charttime", each.alias("found"))
        .select(
            "icustay_id",
            "found.lab",
            "found.last.charttime",
            "found.last.value",
            elapsed_hour_offset(F.col("first_charttime"), F.col("found.last.charttime")).alias("hours_before"),
        )
    )


def matched_dialysis_cohort(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Hospital death of each dialysed stay beside that of the most similar stay without dialysis.

    Pairs have the same gender and 48-hour stage, and the control was still in the ICU at the hour
    when the other's dialysis began.  No stay is used twice.
    """
    study = Study(spark, input_dir, output_dir)

    def keep(rows: DataFrame, name: str) -> DataFrame:
        study.store.save(rows, name)
        return study.store.load(name)

    dialysed = F.col("dialysis_flag") == 1
    stays = keep(
        study.saved("cohort_demographics")
        .join(study.saved("stage_outcomes").select("icustay_id", "kidgo_2d"), "icustay_id")
        .join(study.inputs.stays.select("icustay_id", "outtime"), "icustay_id")
        .select(
            "icustay_id", "gender", "kidgo_2d", "death_hosp", dialysed.alias("dialysed"),
            F.col("apsiii").alias("x"),
            F.floor("age").alias("y"),
            F.when(dialysed, F.col("dialysis_starttime")).otherwise(hour_offset(F.col("outtime"), F.col("intime"))).alias("hour"),
        )
        .dropna(subset=["gender", "kidgo_2d", "dialysed", "x", "hour"]),
        "stays_to_match",
    )
    pairs = matched_pairs(stays.drop("death_hosp"), ["gender", "kidgo_2d"], FURTHEST, keep)
    death = lambda side: stays.select(F.col("icustay_id").alias(f"{side}_icustay_id"), F.col("death_hosp").alias(f"death_{side}"))
    return (
        pairs.join(death("dialysed"), "dialysed_icustay_id")
        .join(death("control"), "control_icustay_id")
        .select("dialysed_icustay_id", "control_icustay_id", "distance", "death_dialysed", "death_control")
    )
