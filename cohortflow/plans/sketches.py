"""Approximate distribution summaries computed with Spark's mergeable sketches.

Quantiles use ``percentile_approx`` (a Greenwald-Khanna summary per group,
merged across partitions) and distinct counts ``approx_count_distinct``
(HyperLogLog++), so each group costs a fixed-size sketch instead of a sort or
a set of all its values.  Row counts stay exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.operators import evaluation as ev, series as se
from cohortflow.plans.study import FEATURE_COLUMNS, Study
from cohortflow.sources.inputs import StudyInputs

# Rank error of percentile_approx is about 1/accuracy of the group size.
QUANTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01


def hourly_urine_quantiles_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of hourly urine totals per first care unit.

    The unit comes from the stay's ``icustays`` row; stays without one form the
    NULL group.
    """
    inp = StudyInputs(spark, input_dir)
    hours = se.hourly_urine(inp.urine, inp.stays).where(F.col("los_icu_hour").isNotNull())
    units = inp.careunits.select("icustay_id", "first_careunit")
    q = F.percentile_approx("urineout", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        hours.join(units, "icustay_id", "left")
        .groupBy("first_careunit")
        .agg(F.count(F.lit(1)).cast("long").alias("n"), q.alias("_q"))
        .select(
            "first_careunit",
            "n",
            F.col("_q")[0].alias("p10"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p90"),
        )
    )


def feature_deciles_approx(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Approximate deciles 1-9 of every creatinine and urine feature of the training table."""
    table = Study(spark, input_dir, output_dir).saved("model_features")
    long = ev.melt(table, FEATURE_COLUMNS, [])
    fractions = [k / 10 for k in range(1, 10)]
    per_feature = long.groupBy("feature").agg(
        F.count("value").cast("long").alias("n"),
        F.percentile_approx("value", fractions, QUANTILE_ACCURACY).alias("_q"),
    )
    # a feature without values has nine rows with a NULL value
    empty = F.array_repeat(F.lit(None).cast("double"), len(fractions))
    return per_feature.select(
        "feature", "n", F.posexplode(F.coalesce("_q", empty)).alias("_i", "value")
    ).select("feature", (F.col("_i") + 1).cast("long").alias("decile"), "n", "value")


def charting_stays_per_day_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate number of distinct stays with urine charted on each calendar day, and exact rows."""
    urine = StudyInputs(spark, input_dir).urine
    return (
        urine.where(F.col("icustay_id").isNotNull() & F.col("charttime").isNotNull())
        .groupBy(F.to_date("charttime").alias("chart_date"))
        .agg(
            F.approx_count_distinct("icustay_id", DISTINCT_RSD).cast("long").alias("stays"),
            F.count(F.lit(1)).cast("long").alias("rows"),
        )
    )
