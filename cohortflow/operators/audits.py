"""Data-quality audits of the study inputs.

Every audit is a grouped aggregation that is partially combined map-side:
rows are first reduced per key (or per distinct row), so a key or a row that
repeats very often costs one pre-aggregated row before any shuffle or join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.functions.numeric import positive
from cohortflow.functions.time import elapsed_seconds


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def row_copies(df: DataFrame) -> DataFrame:
    """Distinct rows of ``df`` (NULLs equal to each other) with their number of copies as ``_copies``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))


def key_audit(df: DataFrame, table_name: str, key: str) -> DataFrame:
    """One row describing how ``key`` identifies the rows of one table.

    Columns: table_name, key_column, rows, keys, null_keys, repeated_keys,
    conflicting_keys, ok.  A key is conflicting when its rows are not all
    identical; identical copies are tolerated.  Rows are compared by a 64-bit hash, so
    that only a number for each row is shuffled.
    """
    row = F.xxhash64(*df.columns, *[F.col(c).isNull() for c in df.columns])
    differ = F.min(row) != F.max(row)
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("_rows"), differ.alias("_differ"))
    k = F.col(key)
    return per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("long").alias("rows"),
        F.count(k).cast("long").alias("keys"),
        F.coalesce(F.sum(F.when(k.isNull(), F.col("_rows"))), F.lit(0)).cast("long").alias(
            "null_keys"
        ),
        F.count(F.when(k.isNotNull() & (F.col("_rows") > 1), F.lit(1))).cast("long").alias(
            "repeated_keys"
        ),
        F.count(F.when(k.isNotNull() & F.col("_differ"), F.lit(1))).cast("long").alias(
            "conflicting_keys"
        ),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.lit(key).alias("key_column"),
        "rows",
        "keys",
        "null_keys",
        "repeated_keys",
        "conflicting_keys",
        ((F.col("null_keys") == 0) & (F.col("conflicting_keys") == 0)).alias("ok"),
    )


def lookup_key_audit(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """:func:`key_audit` of several tables, given as ``name -> (DataFrame, key)``."""
    return union_all([key_audit(df, name, key) for name, (df, key) in tables.items()])


def require_unique_keys(audit: DataFrame) -> None:
    """Raise when an audited lookup table has NULL or conflicting keys (collects one row per table)."""
    bad = [r.asDict() for r in audit.where(~F.col("ok")).collect()]
    if bad:
        raise ValueError(f"lookup tables do not hold one row per key: {bad}")


def orphan_audit(
    df: DataFrame, table_name: str, id_column: str, known_ids: DataFrame
) -> DataFrame:
    """Rows of one table whose id is NULL or not among ``known_ids`` (a one-column DataFrame).

    Columns: table_name, id_column, rows, null_ids, unknown_ids, unknown_distinct.
    """
    counts = df.groupBy(F.col(id_column).alias("_id")).agg(F.count(F.lit(1)).alias("_n"))
    known = known_ids.select(F.col(known_ids.columns[0]).alias("_id")).distinct().withColumn(
        "_known", F.lit(True)
    )
    joined = counts.join(known, "_id", "left")
    unknown = F.col("_id").isNotNull() & F.col("_known").isNull()
    return joined.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(F.col("_id").isNull(), F.col("_n"))), F.lit(0)).cast("long").alias(
            "null_ids"
        ),
        F.coalesce(F.sum(F.when(unknown, F.col("_n"))), F.lit(0)).cast("long").alias("unknown_ids"),
        F.count(F.when(unknown, F.lit(1))).cast("long").alias("unknown_distinct"),
    ).select(
        F.lit(table_name).alias("table_name"),
        F.lit(id_column).alias("id_column"),
        "rows",
        "null_ids",
        "unknown_ids",
        "unknown_distinct",
    )


def duplicate_audit(df: DataFrame, table_name: str) -> DataFrame:
    """Exact repeated rows of one table.

    Columns: table_name, rows, distinct_rows, extra_copies, repeated_groups, max_copies.
    """
    c = F.col("_copies")
    return row_copies(df).agg(
        F.coalesce(F.sum(c), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).cast("long").alias("distinct_rows"),
        F.count(F.when(c > 1, F.lit(1))).cast("long").alias("repeated_groups"),
        F.coalesce(F.max(c), F.lit(0)).cast("long").alias("max_copies"),
    ).select(
        F.lit(table_name).alias("table_name"),
        "rows",
        "distinct_rows",
        (F.col("rows") - F.col("distinct_rows")).alias("extra_copies"),
        "repeated_groups",
        "max_copies",
    )


def late_arrival_audit(urine: DataFrame, late_minutes: int = 60) -> DataFrame:
    """Per stay, charts stored ``late_minutes`` or more after their chart time and the worst delay.

    Columns: icustay_id, rows, late_rows, max_delay_minutes, late_share.
    """
    delay = (elapsed_seconds(F.col("charttime"), F.col("storetime")) / 60).cast("long")
    return (
        urine.where(
            F.col("icustay_id").isNotNull()
            & F.col("charttime").isNotNull()
            & F.col("storetime").isNotNull()
        )
        .select("icustay_id", delay.alias("_delay"))
        .groupBy("icustay_id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("_delay") >= late_minutes, F.lit(1))).alias("late_rows"),
            F.max("_delay").cast("long").alias("max_delay_minutes"),
        )
        .select(
            "icustay_id",
            F.col("rows").cast("long"),
            F.col("late_rows").cast("long"),
            "max_delay_minutes",
            (F.col("late_rows") / F.col("rows")).alias("late_share"),
        )
    )


def _never(v):
    return F.lit(False)


def range_audit(
    values: DataFrame,
    measure: str,
    column: str,
    below,
    above,
) -> DataFrame:
    """Counts of NULL, below-range, above-range and valid values of one column.

    ``below`` and ``above`` are predicates on the (non-NULL) value column.
    Columns: measure, rows, null_values, below, above, valid.
    """
    v = F.col(column)
    missing = v.isNull() | F.isnan(v)
    low = ~missing & below(v)
    high = ~missing & ~below(v) & above(v)
    return values.agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count(F.when(missing, F.lit(1))).cast("long").alias("null_values"),
        F.count(F.when(low, F.lit(1))).cast("long").alias("below"),
        F.count(F.when(high, F.lit(1))).cast("long").alias("above"),
    ).select(
        F.lit(measure).alias("measure"),
        "rows",
        "null_values",
        "below",
        "above",
        (F.col("rows") - F.col("null_values") - F.col("below") - F.col("above")).alias("valid"),
    )


def value_range_audit(
    urine: DataFrame,
    labs: DataFrame,
    heightweight: DataFrame,
    creatinine_low: float = 0.01,
    creatinine_high: float = 20.0,
    weight_low: float = 20.0,
    weight_high: float = 310.0,
) -> DataFrame:
    """Values the study rules drop: non-positive urine, creatinine outside its range,
    implausible weights and non-positive heights."""
    hw = heightweight.select("weight", "height")
    return union_all(
        [
            range_audit(urine.select("value"), "urine", "value", lambda v: ~positive(v), _never),
            range_audit(
                labs.select("creatinine"),
                "creatinine",
                "creatinine",
                lambda v: v <= creatinine_low,
                lambda v: v >= creatinine_high,
            ),
            range_audit(
                hw, "weight", "weight", lambda v: v < weight_low, lambda v: v > weight_high
            ),
            range_audit(hw, "height", "height", lambda v: v <= 0, _never),
        ]
    )


def overlapping_stays(stays: DataFrame, group: str = "subject_id") -> DataFrame:
    """``(icustay_id, overlaps_other)``: whether another stay of the same group has
    ``intime < this outtime`` and ``outtime > this intime`` (its times both present).

    One window pass per group, with no pairing of stays.  Each stay with an outtime
    is put in one sequence twice: as a stay row at its intime and as a query row
    at its outtime (query rows first at equal times, for the strict comparison).
    Running maxima and counts over the sequence give, for stay S:

    * ``before``: the latest outtime of stays ordered before S; they start no later
      than S, so they overlap S (when S has positive length) iff that exceeds S.intime;
    * ``later``: the number of positive-length stays ordered after S that start before
      S.outtime; each ends after S.intime, so any one overlaps;
    * ``odd_max``: the latest outtime of zero- or negative-length stays starting before
      S.outtime; such a stay overlaps iff it ends after S.intime;
    * for S of zero or negative length, the latest outtime of all stays starting before
      S.outtime, which cannot include S itself.

    The window holds one group's stays, sorted once.
    """
    timed = stays.where(F.col("outtime").isNotNull()).select(
        group, "icustay_id", "intime", "outtime", (F.col("outtime") > F.col("intime")).alias("_pos")
    )
    seq = timed.select(
        group,
        "icustay_id",
        "_pos",
        F.inline(
            F.array(
                F.struct(F.col("intime").alias("_key"), F.lit(1).alias("_kind")),
                F.struct(F.col("outtime").alias("_key"), F.lit(0).alias("_kind")),
            )
        ),
        "intime",
        "outtime",
    )
    order = Window.partitionBy(group).orderBy("_key", "_kind", "icustay_id")
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    prior = order.rowsBetween(Window.unboundedPreceding, -1)
    is_stay = F.col("_kind") == 1
    stay_out = F.when(is_stay, F.col("outtime"))
    marks = seq.select(
        "icustay_id",
        "_kind",
        "_pos",
        "intime",
        "outtime",
        F.max(stay_out).over(upto).alias("_max_all"),
        F.max(stay_out).over(prior).alias("_max_prior"),
        F.count(F.when(is_stay & F.col("_pos"), F.lit(1))).over(upto).alias("_pos_upto"),
        F.max(F.when(is_stay & ~F.col("_pos"), F.col("outtime"))).over(upto).alias("_odd_max"),
    )
    q = F.col("_kind") == 0
    per_stay = marks.groupBy("icustay_id").agg(
        F.first("_pos").alias("_pos"),
        F.first("intime").alias("_in"),
        F.max(F.when(q, F.col("_max_all"))).alias("_max_before_out"),
        F.max(F.when(q, F.col("_pos_upto"))).alias("_pos_before_out"),
        F.max(F.when(q, F.col("_odd_max"))).alias("_odd_before_out"),
        F.max(F.when(~q, F.col("_max_prior"))).alias("_before"),
        F.max(F.when(~q, F.col("_pos_upto"))).alias("_pos_through_self"),
    )
    s_in = F.col("_in")
    positive_case = (
        F.coalesce(F.col("_before") > s_in, F.lit(False))
        | (F.col("_pos_before_out") > F.col("_pos_through_self"))
        | F.coalesce(F.col("_odd_before_out") > s_in, F.lit(False))
    )
    other_case = F.coalesce(F.col("_max_before_out") > s_in, F.lit(False))
    return per_stay.select(
        "icustay_id", F.when(F.col("_pos"), positive_case).otherwise(other_case).alias("overlaps_other")
    )


def stay_timeline_audit(stays: DataFrame, admissions: DataFrame) -> DataFrame:
    """Stays with inconsistent times; stays without a problem are left out.

    Columns (booleans, never NULL): icustay_id, no_outtime, negative_length,
    outside_admission (against the admission's row, when it has one; a NULL
    outtime tests intime only), overlaps_other (see :func:`overlapping_stays`).
    """
    adm = admissions.select("hadm_id", "admittime", "dischtime")
    out = F.col("outtime")
    outside = F.col("admittime").isNotNull() & (
        (F.col("intime") < F.col("admittime")) | F.coalesce(out > F.col("dischtime"), F.lit(False))
    )
    flags = (
        stays.join(adm, "hadm_id", "left")
        .join(overlapping_stays(stays), "icustay_id", "left")
        .select(
            "icustay_id",
            out.isNull().alias("no_outtime"),
            F.coalesce(out < F.col("intime"), F.lit(False)).alias("negative_length"),
            F.coalesce(outside, F.lit(False)).alias("outside_admission"),
            F.coalesce(F.col("overlaps_other"), F.lit(False)).alias("overlaps_other"),
        )
    )
    return flags.where(
        F.col("no_outtime") | F.col("negative_length") | F.col("outside_admission") | F.col("overlaps_other")
    )
