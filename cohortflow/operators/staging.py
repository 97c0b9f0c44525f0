"""Precomputed kidney-injury stages and their outcome shares."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F


def default_stage(stages: DataFrame, stage_col: str, name: str) -> DataFrame:
    """One row per stay of a stage table with a NULL stage read as 0."""
    return stages.select(
        "icustay_id", F.coalesce(F.col(stage_col), F.lit(0)).cast("long").alias(name)
    )


def attach_stages(base: DataFrame, stages_48h: DataFrame, stages_7d: DataFrame) -> DataFrame:
    """Add ``kidgo_2d`` and ``kidgo_7d``; a stay without a stage row gets NULL.

    NULL stage values become 0 before the join, so a NULL stage and a missing
    stage row stay different.
    """
    return base.join(
        default_stage(stages_48h, "aki_stage_48hr", "kidgo_2d"), "icustay_id", "left"
    ).join(default_stage(stages_7d, "aki_stage_7day", "kidgo_7d"), "icustay_id", "left")


def stage_list(spark: SparkSession, stages: tuple[int, ...] = (0, 1, 2, 3), name: str = "aki") -> DataFrame:
    """The listed stages as a small DataFrame (its size is the number of stages)."""
    return spark.createDataFrame([(int(s),) for s in stages], f"{name} bigint")


def stage_counts(
    rows: DataFrame,
    selected: Column,
    stage: str = "kidgo_7d",
    stages: tuple[int, ...] = (0, 1, 2, 3),
    name: str = "aki",
) -> DataFrame:
    """Number of selected rows at each listed stage, 0 for a stage without rows.

    One grouped count, partially aggregated, joined onto the stage list.
    """
    spark = rows.sparkSession
    counted = (
        rows.where(selected & F.col(stage).isNotNull())
        .groupBy(F.col(stage).alias(name))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    return (
        F.broadcast(stage_list(spark, stages, name))
        .join(counted, name, "left")
        .select(name, F.coalesce(F.col("_n"), F.lit(0)).cast("long").alias("n"))
    )


def stage_share(
    rows: DataFrame,
    selected: Column,
    stage: str = "kidgo_7d",
    stages: tuple[int, ...] = (0, 1, 2, 3),
    denominator: int | None = None,
    name: str = "aki",
) -> DataFrame:
    """Share of selected rows at each listed stage.

    With a fixed ``denominator`` the share is ``n / denominator``; with ``None``
    it is ``n`` over the total of the listed stages (NULL when that total is 0).
    Columns: aki, n, share.
    """
    counts = stage_counts(rows, selected, stage, stages, name)
    if denominator is not None:
        share = F.col("n") / F.lit(float(denominator))
        return counts.select(name, "n", share.alias("share"))
    # The stage list has a handful of rows, so one window partition is bounded.
    total = F.sum("n").over(Window.partitionBy(F.lit(0)))
    return counts.select(
        name, "n", F.when(total > 0, F.col("n") / total).cast("double").alias("share")
    )

