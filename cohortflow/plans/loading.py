"""Ingest jobs: load each raw event table of a data set into a clean table and a quarantine table.

Both are saved in one step under the output folder (by default one under the session's
checkpoint folder), the quarantined rows as a side table; the clean table is returned.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortflow.sources import ingest as ig
from cohortflow.sources.inputs import read_table, table_path
from cohortflow.sources.storage import TableStore, default_output_dir


def _store(spark: SparkSession, input_dir: str, output_dir: str | None) -> TableStore:
    return TableStore(spark, f"{(output_dir or default_output_dir(spark, input_dir)).rstrip('/')}/ingest")


def urine_ingest(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean urine-output table (exact repeats kept once) and its quarantine."""
    stays = read_table(spark, input_dir, "icustay_detail")
    return ig.ingest_urine(spark, table_path(input_dir, "urineoutput"), stays, _store(spark, input_dir, output_dir))


def lab_ingest(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean lab table (exact repeats kept once) and its quarantine."""
    return ig.ingest_labs(
        spark,
        table_path(input_dir, "pivoted_lab"),
        read_table(spark, input_dir, "admissions"),
        read_table(spark, input_dir, "icustay_detail"),
        _store(spark, input_dir, output_dir),
    )


def rrt_ingest(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Clean dialysis charting table (exact repeats kept once) and its quarantine."""
    stays = read_table(spark, input_dir, "icustay_detail")
    return ig.ingest_rrt(spark, table_path(input_dir, "pivoted_rrt"), stays, _store(spark, input_dir, output_dir))
