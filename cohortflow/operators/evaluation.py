"""Evaluation of scores against a binary outcome: class counts, running totals, ROC, AUC, cutoffs.

Every operator starts from one aggregation to ``(key, value, pos, neg)`` rows,
so the data is partially aggregated on the map side before any shuffle and the
later steps only see one row per distinct value.  Running totals over the
distinct values are computed in ranges (see :func:`running_totals`) so that no
task holds all distinct values of one score.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

# Exact integer arithmetic for pair counts and Youden comparisons.
_WIDE = "decimal(38,0)"


def name_list(spark: SparkSession, names: list[str], name: str = "feature") -> DataFrame:
    """The listed names as a small DataFrame (one row per name)."""
    return spark.createDataFrame([(n,) for n in names], f"{name} string")


def melt(df: DataFrame, columns: list[str], keep: list[str], name: str = "feature", value: str = "value") -> DataFrame:
    """Long format: one row per input row and listed column, ``name`` holding the column name.

    All listed columns are cast to double.
    """
    pairs = F.array(
        *[F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in columns]
    )
    return df.select(*keep, F.inline(pairs))


def class_counts(long: DataFrame, positive: Column, key: str = "feature", value: str = "value") -> DataFrame:
    """``(key, value, pos, neg)``: positive and negative rows per key and non-NULL value."""
    return (
        long.where(F.col(value).isNotNull() & ~F.isnan(F.col(value)))
        .groupBy(key, value)
        .agg(
            F.count(F.when(positive, F.lit(1))).alias("pos"),
            F.count(F.when(~positive | positive.isNull(), F.lit(1))).alias("neg"),
        )
    )


def running_totals(
    counts: DataFrame,
    keys: list[str],
    order: str,
    measures: list[str],
    pieces: int = 256,
) -> DataFrame:
    """Add ``<measure>_upto``: the sum of each measure over rows with ``order`` <= this row's.

    ``counts`` holds one row per ``(keys, order)``.  The rows of each key are cut
    into up to ``pieces`` ranges at approximate quantiles of ``order``; each
    range gets the total of the ranges before it (a table of at most
    ``pieces`` rows per key, broadcast) plus a running sum inside the range, so
    a window never holds more than about ``1/pieces`` of a key's rows.  The
    result is exact whatever the quantiles are.  ``keys`` name a handful of
    scores, which bounds the broadcast table.
    """
    o = F.col(order)
    if pieces <= 1:
        tagged = counts.withColumn("_piece", F.lit(0))
    else:
        fractions = [i / pieces for i in range(1, pieces)]
        cuts = counts.groupBy(*keys).agg(
            F.percentile_approx(order, fractions, 20 * pieces).alias("_cuts")
        )
        tagged = counts.join(F.broadcast(cuts), keys).select(
            *counts.columns, F.size(F.filter(F.col("_cuts"), lambda c: c < o)).alias("_piece")
        )
    before = Window.partitionBy(*keys).orderBy("_piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tagged.groupBy(*keys, "_piece").agg(
        *[F.sum(m).alias(f"_total_{m}") for m in measures]
    ).select(
        *keys,
        "_piece",
        *[F.coalesce(F.sum(f"_total_{m}").over(before), F.lit(0)).alias(f"_before_{m}") for m in measures],
    )
    inside = Window.partitionBy(*keys, "_piece").orderBy(order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return tagged.join(F.broadcast(offsets), [*keys, "_piece"]).select(
        *counts.columns,
        *[(F.col(f"_before_{m}") + F.sum(m).over(inside)).cast("long").alias(f"{m}_upto") for m in measures],
    )


def auc(counts: DataFrame, names: list[str], key: str = "feature", value: str = "value") -> DataFrame:
    """``(key, n_pos, n_neg, auc)`` per listed name from ``(key, value, pos, neg)`` counts.

    AUC is the share of positive-negative pairs where the positive has the
    larger value, ties counting one half (the Mann-Whitney statistic); NULL when
    a class is empty.  Names without any counted row get zero counts.
    """
    spark = counts.sparkSession
    ranked = running_totals(counts, [key], value, ["neg"])
    below = F.col("neg_upto") - F.col("neg")
    twice_wins = (F.col("pos").cast(_WIDE) * (below * 2 + F.col("neg")).cast(_WIDE))
    per_key = ranked.groupBy(key).agg(
        F.sum("pos").alias("_pos"), F.sum("neg").alias("_neg"), F.sum(twice_wins).alias("_twice")
    )
    n_pos = F.coalesce(F.col("_pos"), F.lit(0)).cast("long")
    n_neg = F.coalesce(F.col("_neg"), F.lit(0)).cast("long")
    return (
        F.broadcast(name_list(spark, names, key))
        .join(per_key, key, "left")
        .select(
            key,
            n_pos.alias("n_pos"),
            n_neg.alias("n_neg"),
            F.when(
                (n_pos > 0) & (n_neg > 0),
                F.col("_twice").cast("double") / (F.lit(2.0) * n_pos.cast("double") * n_neg.cast("double")),
            ).alias("auc"),
        )
    )


def best_cutoffs(
    counts: DataFrame,
    directions: DataFrame,
    keys: list[str] | None = None,
    value: str = "value",
) -> DataFrame:
    """Cutoff with the highest Youden index per key, over the key's distinct values.

    ``counts`` holds ``(keys, value, pos, neg)``; ``directions`` holds one row
    per key with ``direction`` ``'>='`` (predict positive when value >= cutoff)
    or ``'<='``, and lists the keys to report.  Ties go to the higher
    sensitivity, then the smaller cutoff; the comparison uses exact integer
    counts.  Columns: keys, direction, n (counted rows), cutoff, sensitivity,
    specificity, youden; the last four NULL when a class is empty.  ``informative``
    tells, from the counts, whether youden is above 0.
    """
    keys = keys or ["feature"]
    ranked = running_totals(counts, keys, value, ["pos", "neg"])
    totals = ranked.groupBy(*keys).agg(F.sum("pos").alias("_P"), F.sum("neg").alias("_N"))
    ge = F.col("direction") == ">="
    tp = F.when(ge, F.col("_P") - (F.col("pos_upto") - F.col("pos"))).otherwise(F.col("pos_upto"))
    tn = F.when(ge, F.col("neg_upto") - F.col("neg")).otherwise(F.col("_N") - F.col("neg_upto"))
    scored = ranked.join(F.broadcast(totals), keys).join(F.broadcast(directions), keys).select(
        *keys, value, "_P", "_N", tp.alias("_tp"), tn.alias("_tn")
    )
    youden_key = F.col("_tp").cast(_WIDE) * F.col("_N").cast(_WIDE) + F.col("_tn").cast(_WIDE) * F.col(
        "_P"
    ).cast(_WIDE)
    best = scored.groupBy(*keys).agg(
        F.max(
            F.struct(
                youden_key.alias("k"),
                F.col("_tp").alias("tp"),
                (-F.col(value)).alias("neg_cut"),
                F.col("_tn").alias("tn"),
                F.col("_P").alias("P"),
                F.col("_N").alias("N"),
            )
        ).alias("_best")
    )
    b = F.col("_best")
    both = (b["P"] > 0) & (b["N"] > 0)
    sens = b["tp"] / b["P"].cast("double")
    spec = b["tn"] / b["N"].cast("double")
    return (
        F.broadcast(directions)
        .join(best, keys, "left")
        .select(
            *keys,
            "direction",
            F.coalesce(b["P"] + b["N"], F.lit(0)).cast("long").alias("n"),
            F.when(both, -b["neg_cut"]).alias("cutoff"),
            F.when(both, sens).alias("sensitivity"),
            F.when(both, spec).alias("specificity"),
            F.when(both, sens + spec - F.lit(1.0)).alias("youden"),
            F.coalesce(both & (b["k"] > b["P"].cast(_WIDE) * b["N"].cast(_WIDE)), F.lit(False)).alias("informative"),
        )
    )


def roc_points(
    df: DataFrame,
    scores: dict[str, str],
    positive: Column,
    thresholds: list[int],
) -> DataFrame:
    """ROC points of integer scores: predicted positive when score >= threshold.

    ``scores`` maps a score name to its column; rows with a NULL score are left
    out for that score.  All counts come from one aggregation pass with
    conditional counts.  Columns: score, threshold, tp, fp, tpr, fpr.
    """
    aggs = []
    for name, col in scores.items():
        s = F.col(col)
        aggs.append(F.count(F.when(s.isNotNull() & positive, F.lit(1))).alias(f"{name}|P"))
        aggs.append(F.count(F.when(s.isNotNull() & ~positive, F.lit(1))).alias(f"{name}|N"))
        for t in thresholds:
            aggs.append(F.count(F.when((s >= t) & positive, F.lit(1))).alias(f"{name}|tp|{t}"))
            aggs.append(F.count(F.when((s >= t) & ~positive, F.lit(1))).alias(f"{name}|fp|{t}"))
    counts = df.agg(*aggs)

    def c(n: str) -> Column:
        return F.col(f"`{n}`")

    rows = []
    for name in scores:
        P, N = c(f"{name}|P"), c(f"{name}|N")
        for t in thresholds:
            tp, fp = c(f"{name}|tp|{t}"), c(f"{name}|fp|{t}")
            rows.append(
                F.struct(
                    F.lit(name).alias("score"),
                    F.lit(t).cast("long").alias("threshold"),
                    tp.cast("long").alias("tp"),
                    fp.cast("long").alias("fp"),
                    F.when(P > 0, tp / P.cast("double")).alias("tpr"),
                    F.when(N > 0, fp / N.cast("double")).alias("fpr"),
                )
            )
    return counts.select(F.inline(F.array(*rows)))


def threshold_confusion(
    df: DataFrame,
    features: list[str],
    positive: Column,
    thresholds: list[float],
) -> DataFrame:
    """Confusion counts of ``feature < threshold`` criteria; a NULL feature predicts negative.

    One aggregation pass with conditional counts.  Columns: feature,
    threshold, tp, fp, tn, fn.
    """
    pos = F.coalesce(positive, F.lit(False))
    aggs = [
        F.count(F.when(pos, F.lit(1))).alias("P"),
        F.count(F.when(~pos, F.lit(1))).alias("N"),
    ]
    for f in features:
        for i, t in enumerate(thresholds):
            hit = F.col(f).isNotNull() & (F.col(f) < F.lit(t))
            aggs.append(F.count(F.when(hit & pos, F.lit(1))).alias(f"{f}|tp|{i}"))
            aggs.append(F.count(F.when(hit & ~pos, F.lit(1))).alias(f"{f}|fp|{i}"))
    counts = df.agg(*aggs)
    rows = []
    for f in features:
        for i, t in enumerate(thresholds):
            tp, fp = F.col(f"`{f}|tp|{i}`"), F.col(f"`{f}|fp|{i}`")
            rows.append(
                F.struct(
                    F.lit(f).alias("feature"),
                    F.lit(float(t)).alias("threshold"),
                    tp.cast("long").alias("tp"),
                    fp.cast("long").alias("fp"),
                    (F.col("N") - fp).cast("long").alias("tn"),
                    (F.col("P") - tp).cast("long").alias("fn"),
                )
            )
    return counts.select(F.inline(F.array(*rows)))


def poisson_draws(counts: DataFrame, replicates: int, seed: int, count: str = "n") -> DataFrame:
    """Bootstrap replicates of cell counts: one Poisson(``count``) draw per cell and replicate.

    Resampling rows with Poisson(1) weights gives every cell a Poisson-distributed
    total with the cell's count as mean, so replicates need one draw per cell instead
    of one per row.  Draws are seeded by (seed, replicate, hash of the cell's values) and
    are repeatable.  Adds ``replicate`` and ``draw``; the input holds a handful of cells.
    """
    @pandas_udf("long")
    def draw(mean: pd.Series, rep: pd.Series, cell: pd.Series) -> pd.Series:
        out = np.empty(len(mean), dtype=np.int64)
        for i, (m, r, c) in enumerate(zip(mean.to_numpy(), rep.to_numpy(), cell.to_numpy())):
            rng = np.random.default_rng([seed, int(r), int(c)])
            out[i] = rng.poisson(float(m))
        return pd.Series(out)

    spark = counts.sparkSession
    # A hash of the cell's own values seeds its draws, so no ordering of cells is needed.
    cells = counts.withColumn("_cell", F.abs(F.xxhash64(*counts.columns) % F.lit(2**31)))
    reps = spark.range(replicates).select(F.col("id").alias("replicate"))
    return reps.crossJoin(F.broadcast(cells)).select(
        "replicate", *counts.columns, draw(F.col(count), F.col("replicate"), F.col("_cell")).alias("draw")
    )


def auc_from_cells(cells: DataFrame, keys: list[str], value: str, pos: str, neg: str) -> DataFrame:
    """AUC per ``keys`` from cells of (value, positive count, negative count).

    For use where each key has a handful of distinct values (stages): the running
    negative count is a window over the key's few rows.  Columns: keys, n_pos, n_neg, auc.
    """
    w = Window.partitionBy(*keys).orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    below = F.coalesce(F.sum(neg).over(w), F.lit(0))
    twice = cells.select(*keys, pos, neg, (F.col(pos) * (below * 2 + F.col(neg))).alias("_twice"))
    agg = twice.groupBy(*keys).agg(
        F.sum(pos).cast("long").alias("n_pos"), F.sum(neg).cast("long").alias("n_neg"), F.sum("_twice").alias("_t")
    )
    return agg.select(
        *keys,
        "n_pos",
        "n_neg",
        F.when(
            (F.col("n_pos") > 0) & (F.col("n_neg") > 0),
            F.col("_t").cast("double") / (F.lit(2.0) * F.col("n_pos") * F.col("n_neg")),
        ).alias("auc"),
    )
