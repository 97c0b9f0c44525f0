"""Kidney-injury stages whose cutoffs are learned from an outcome.

The best cutoff of a measure splits the stays in two; the best cutoff within each part splits
them again.  That gives three cutoffs, and stages 0 to 3.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.operators import evaluation as ev

#: Whether a stay meets a cutoff at or above it, or at or below it.
DIRECTIONS = {"creatinine_ratio_7d": ">=", "urine_7d_min": "<="}
STAGE_NAMES = {"creatinine_ratio_7d": "creatinine_stage", "urine_7d_min": "urine_stage"}


def _meets(direction: Column, value: Column, cutoff: Column) -> Column:
    return F.when(direction == ">=", value >= cutoff).otherwise(value <= cutoff)


def learn_cutoffs(features: DataFrame, models: Column, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Cutoffs as (model, measure, level, cutoff), at most three levels for each model and measure.

    Each row of ``features`` teaches the models that the array ``models`` lists; there are a
    handful of them.  A group of stays without both outcomes, or in which no cutoff does better
    than chance, gives no cutoff.  ``keep`` saves a table under a name and reads it again.
    """
    long = ev.melt(features.withColumn("model", F.explode(models)), list(DIRECTIONS), ["model", "dialysis_or_death"], "measure")
    positive = F.col("dialysis_or_death") == 1
    counts = keep(
        long.where("value is not null")
        .groupBy("model", "measure", "value")
        .agg(F.count(F.when(positive, 1)).alias("pos"), F.count(F.when(~positive, 1)).alias("neg")),
        "stage_value_counts",
    )
    direction = F.when(F.col("measure") == "urine_7d_min", DIRECTIONS["urine_7d_min"]).otherwise(DIRECTIONS["creatinine_ratio_7d"])

    def best(of: DataFrame) -> DataFrame:
        groups = of.select("model", "measure", "level").distinct().withColumn("direction", direction)
        found = ev.best_cutoffs(of, groups, ["model", "measure", "level"])
        return found.where("informative").select("model", "measure", "level", "cutoff")

    middle = keep(best(counts.withColumn("level", F.lit(2))), "middle_cutoffs")
    level = F.when(_meets(direction, F.col("value"), F.col("cutoff")), 3).otherwise(1)
    parts = counts.join(F.broadcast(middle.drop("level")), ["model", "measure"]).withColumn("level", level).drop("cutoff")
    return middle.unionByName(best(parts))


def apply_cutoffs(features: DataFrame, cutoffs: DataFrame) -> DataFrame:
    """``features`` (with the ``model`` to use) and its stage by each measure and by both.

    A measure's stage is the highest level whose cutoff it meets, 0 if none, NULL if it is NULL.
    """
    of = {(m, k): F.max(F.when((F.col("measure") == m) & (F.col("level") == k), F.col("cutoff"))) for m in DIRECTIONS for k in (1, 2, 3)}
    wide = cutoffs.groupBy("model").agg(*[cutoff.alias(f"_{m}_{k}") for (m, k), cutoff in of.items()])
    stages = {}
    for measure, direction in DIRECTIONS.items():
        value = F.col(measure)
        met = lambda k: _meets(F.lit(direction), value, F.col(f"_{measure}_{k}"))
        stages[STAGE_NAMES[measure]] = F.when(value.isNull(), None).when(met(3), 3).when(met(2), 2).when(met(1), 1).otherwise(0).cast("long")
    staged = features.join(F.broadcast(wide), "model", "left").select(*features.columns, *[s.alias(name) for name, s in stages.items()])
    return staged.withColumn("new_stage", F.greatest(*stages))
