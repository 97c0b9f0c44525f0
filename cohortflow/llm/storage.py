"""Intermediate tables of the corpus operators, kept in the session's shared folder."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cohortflow.sources.storage import session_work_root


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path under the folder that ``spark.checkpoint.dir`` names."""
    return f"{session_work_root(spark)}/corpus/{name}-{uuid.uuid4().hex}"


def saved(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet and read again.

    This cuts the lineage: what follows starts from files that survive a lost
    executor, and a step used twice is computed once.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
