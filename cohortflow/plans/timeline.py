"""Each stay hour by hour: a table for sequence models, and its episodes of kidney injury."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.functions.time import hour_offset
from cohortflow.plans.dialysis import LABS, usable_labs
from cohortflow.plans.study import Study

INJURED = 1.5  # times the baseline


def hourly_state_table(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Urine output, the last known value of each lab and dialysis so far, for every hour of a cohort stay in the ICU.

    What is charted after an hour changes nothing in that hour's row.  Labs are reduced to one row for each stay and
    hour before the hours are filled in.  Saved as ``hourly_state_table``.
    """
    study = Study(spark, input_dir, output_dir)
    stays = study.saved("cohort_demographics").select("icustay_id", "intime").join(
        study.inputs.stays.select("icustay_id", "hadm_id", "outtime"), "icustay_id"
    )
    hours = stays.select(
        "icustay_id", F.explode(F.sequence(F.lit(0).cast("long"), hour_offset(F.col("outtime"), F.col("intime")))).alias("los_icu_hour")
    )
    offset = hour_offset(F.col("charttime"), F.col("intime"))
    highest = [F.max(F.when(ok, F.col(name))).alias(name) for name, ok in usable_labs().items()]  # of draws at the same time
    latest = [F.max_by(name, F.when(F.col(name).isNotNull(), F.col("charttime"))).alias(name) for name in LABS]
    labs = (
        study.inputs.labs.drop("icustay_id")
        .where(F.col("charttime").isNotNull())
        .join(stays, "hadm_id")
        .select("icustay_id", F.greatest(offset, F.lit(0)).alias("los_icu_hour"), "charttime", *LABS)
        .repartition("icustay_id", "los_icu_hour")  # serves both steps and the join with the hours
        .groupBy("icustay_id", "los_icu_hour", "charttime")
        .agg(*highest)
        .groupBy("icustay_id", "los_icu_hour")
        .agg(*latest)
    )
    dialysis = study.inputs.rrt.join(stays, "icustay_id").groupBy("icustay_id").agg(F.min(offset).alias("_start"))
    so_far = Window.partitionBy("icustay_id").orderBy("los_icu_hour")
    table = (
        hours.join(study.saved("urine_series").select("icustay_id", "los_icu_hour", "urineout"), ["icustay_id", "los_icu_hour"], "left")
        .join(labs, ["icustay_id", "los_icu_hour"], "left")
        .join(dialysis, "icustay_id", "left")
        .select(
            "icustay_id", "los_icu_hour", "urineout", *[F.last(name, ignorenulls=True).over(so_far).alias(name) for name in LABS],
            F.coalesce((F.col("_start") <= F.col("los_icu_hour")).cast("long"), F.lit(0).cast("long")).alias("dialysis"),
        )
    )
    study.store.save(table, "hourly_state_table")
    return study.store.load("hourly_state_table")


def injury_episodes(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """When each episode of kidney injury of a cohort stay began, how severe it became and whether the kidneys recovered.

    An episode is an unbroken run of creatinine values at INJURED times the baseline or more.  Saved as ``injury_episodes``.
    """
    study = Study(spark, input_dir, output_dir)
    hour, ratio = F.col("los_icu_hour"), F.col("creatinine_ratio")
    stay = Window.partitionBy("icustay_id").orderBy("los_icu_hour")
    injured = F.coalesce(ratio >= INJURED, F.lit(False))
    peak = F.max(F.struct(ratio.alias("ratio"), (-hour).alias("minus_hour")))
    last = F.max(F.struct(hour.alias("hour"), F.col("_next").alias("next")))
    episodes = (
        study.saved("creatinine_series")
        .where(hour.isNotNull())
        .withColumns({"_next": F.lead(hour).over(stay), "_episode": F.count(F.when(~injured, 1)).over(stay)})
        .where(injured)
        .groupBy("icustay_id", "_episode")
        .agg(F.min(hour).alias("start_hour"), peak.alias("_peak"), last.alias("_last"))
        .join(study.saved("cohort_demographics").select("icustay_id", "dialysis_starttime"), "icustay_id")
    )
    highest, recovery, start = F.col("_peak.ratio"), F.col("_last.next"), F.col("dialysis_starttime")
    table = episodes.select(
        "icustay_id",
        "start_hour",
        F.col("_last.hour").alias("last_hour"),
        (-F.col("_peak.minus_hour")).alias("peak_hour"),
        highest.alias("peak_ratio"),
        F.when(highest < 2, 1).when(highest < 3, 2).otherwise(3).cast("long").alias("stage"),
        recovery.alias("recovery_hour"),
        (F.coalesce(recovery, "_last.hour") - F.col("start_hour") > 48).cast("long").alias("persistent"),
        (start.isNotNull() & (recovery.isNull() | (start <= recovery))).cast("long").alias("dialysed"),
    )
    study.store.save(table, "injury_episodes")
    return study.store.load("injury_episodes")
