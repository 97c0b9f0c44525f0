"""Load raw event files into clean tables, setting unusable rows aside with a reason.

Files are read with the table's declared schema after their column types are
checked, so a file with other types is rejected instead of silently cast.
Each row gets the first quarantine reason that applies (an ordered list of
rules); usable rows are de-duplicated on all columns with one distributed
``dropDuplicates`` and written as the clean table, quarantined rows as they
are with their reason.  Both are published in one step as a new version of the saved table,
so a stopped run leaves the earlier pair in place.  The tagged rows are written once
in between, since both tables and the sampling of ranges read them.  Known-id checks are shuffled joins
with the distinct ids of the lookup tables, which grow with the events and are never collected for a
broadcast.  Spark splits the rows of an id that has very many.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.sources.inputs import check_file_types
from cohortflow.sources.schemas import INPUT_SCHEMAS, column_names
from cohortflow.sources.storage import TableStore

# Rows per task of a partitioned clean-table write. A task de-duplicates and sorts its rows in memory,
# which takes about 200 bytes for each row however small the raw files are.
ROWS_PER_TASK = 250_000


def known_flag(rows: DataFrame, column: str, known_ids: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: whether ``column`` is among ``known_ids`` (one column of ids)."""
    ids = known_ids.select(F.col(known_ids.columns[0]).alias(column)).where(F.col(column).isNotNull()).distinct()
    ids = ids.withColumn(flag, F.lit(True)).hint("shuffle_hash")
    return rows.join(ids, column, "left").withColumn(flag, F.coalesce(flag, F.lit(False)))


def first_reason(rules: list[tuple[str, Column]]) -> Column:
    """The name of the first rule whose condition holds, else NULL."""
    out = F.lit(None).cast("string")
    for reason, cond in reversed(rules):
        out = F.when(F.coalesce(cond, F.lit(False)), F.lit(reason)).otherwise(out)
    return out


def ingest(
    spark: SparkSession,
    raw_path: str,
    table: str,
    flags: list[tuple[str, str, DataFrame]],
    rules: list[tuple[str, Column]],
    store: TableStore,
    partition_by: dict[str, Column] | None = None,
) -> DataFrame:
    """Split the rows of ``raw_path`` into a clean, de-duplicated table and a quarantine table.

    ``flags`` lists ``(id column, flag name, known ids)`` membership flags the rules
    may use; ``rules`` are ``(reason, condition)`` in order.  ``partition_by`` maps
    partition column names to expressions for the clean table.  Returns the clean
    table as saved under the table's name, with the declared columns; the quarantined rows
    are its side table ``quarantine``.
    """
    check_file_types(spark, raw_path, table)
    columns = column_names(table)
    rows = spark.read.schema(INPUT_SCHEMAS[table]).parquet(raw_path)
    for column, flag, ids in flags:
        rows = known_flag(rows, column, ids, flag)
    reason = first_reason(rules)
    tagged = rows.select(*columns, reason.alias("reason"), reason.isNull().alias("_usable"))
    parts = list((partition_by or {}).keys())
    with store.staged(tagged, table) as tagged:
        quarantine = tagged.where(~F.col("_usable")).select(*columns, "reason")
        clean = tagged.where("_usable").select(*columns)
        if partition_by:
            # Range-partition by the partition columns, the first column and a hash of the row, which
            # also splits a day on which one id has very many rows: each task then writes a few neighbouring partition folders, tasks hold similar amounts of rows,
            # and the de-duplication below reuses this partitioning instead of shuffling again.
            tasks = max(1, -(-clean.count() // ROWS_PER_TASK))
            clean = clean.withColumns(partition_by).withColumn("_row", F.xxhash64(*columns))
            clean = clean.repartitionByRange(tasks, *parts, columns[0], "_row").dropDuplicates().drop("_row")
        else:
            clean = clean.dropDuplicates()
        store.save(clean, table, partition_by=parts or None, sides={"quarantine": quarantine})
    return store.load(table).select(*columns)


def _finite(c: Column) -> Column:
    return c.isNotNull() & ~F.isnan(c) & (F.abs(c) != F.lit(float("inf")))


def ingest_urine(spark, raw_path: str, stays: DataFrame, store: TableStore) -> DataFrame:
    """Clean urine charts partitioned by chart date; reasons null_stay, unknown_stay, null_time, null_value."""
    return ingest(
        spark,
        raw_path,
        "urineoutput",
        [("icustay_id", "_known", stays.select("icustay_id"))],
        [
            ("null_stay", F.col("icustay_id").isNull()),
            ("unknown_stay", ~F.col("_known")),
            ("null_time", F.col("charttime").isNull()),
            ("null_value", ~_finite(F.col("value"))),
        ],
        store,
        partition_by={"chart_date": F.to_date("charttime")},
    )


def ingest_labs(
    spark, raw_path: str, admissions: DataFrame, stays: DataFrame, store: TableStore
) -> DataFrame:
    """Clean lab draws; reasons null_time, unknown_admission (known in admissions or stays)."""
    known = admissions.select("hadm_id").unionByName(stays.select("hadm_id"))
    return ingest(
        spark,
        raw_path,
        "pivoted_lab",
        [("hadm_id", "_known", known)],
        [("null_time", F.col("charttime").isNull()), ("unknown_admission", ~F.col("_known"))],
        store,
    )


def ingest_rrt(spark, raw_path: str, stays: DataFrame, store: TableStore) -> DataFrame:
    """Clean dialysis charting; reason unknown_stay.  NULL chart times are kept."""
    return ingest(
        spark,
        raw_path,
        "pivoted_rrt",
        [("icustay_id", "_known", stays.select("icustay_id"))],
        [("unknown_stay", ~F.col("_known"))],
        store,
    )
