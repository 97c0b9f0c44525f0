"""Build small input tables for tests: rows given as dicts, missing columns NULL."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from cohortflow.sources.schemas import INPUT_SCHEMAS, schema_of

T0 = dt.datetime(2150, 1, 1, 10, 5)  # chart time of hour 0 in the hand-made cases


def at(hours: float, base: dt.datetime = T0) -> dt.datetime:
    return base + dt.timedelta(hours=hours)


def write_tables(spark: SparkSession, folder: str, tables: dict[str, list[dict]]) -> str:
    """Write every input table (empty when not given) as ``<folder>/<name>.parquet``."""
    for name in INPUT_SCHEMAS:
        schema = schema_of(name)
        rows = [tuple(r.get(f.name) for f in schema.fields) for r in tables.get(name, [])]
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(
            os.path.join(folder, f"{name}.parquet")
        )
    return folder


def rows_of(df, *cols) -> list[tuple]:
    cols = cols or tuple(df.columns)
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)
