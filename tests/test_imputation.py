"""Completed copies of a made-up table with planted gaps."""

from __future__ import annotations

import numpy as np

from cohortflow.operators import imputation
from cohortflow.operators.imputation import completed_copies


def test_gaps_are_filled_without_bias_and_known_values_stay(spark):
    rng = np.random.default_rng(4)
    n = 1500
    x = rng.standard_normal(n)
    a = 2 + x + 0.5 * rng.standard_normal(n)
    b = a - x + 0.5 * rng.standard_normal(n)
    gone = rng.random(n) < 1 / (1 + np.exp(-2 * x))  # high values are missing more often
    rows = [(i, float(x[i]), None if gone[i] else float(a[i]), float(b[i]) if i % 5 else None, None) for i in range(n)]
    df = spark.createDataFrame(rows, "id long, x double, a double, b double, never double").repartition(3)
    keep = lambda rows, name: rows.checkpoint()
    got = completed_copies(df, "id", ["a", "b", "never"], ["x"], keep).toPandas().sort_values(["copy", "id"])
    assert len(got) == 5 * n and got["never"].isna().all() and not got[["a", "b"]].isna().any().any()
    values = got["a"].to_numpy().reshape(5, n)
    assert (values[:, ~gone] == a[~gone]).all()
    # pooled over the copies, the interval covers the mean without gaps, which the known values miss by far
    means = values.mean(axis=1)
    error = (values.var(axis=1).mean() / n + 1.2 * means.var(ddof=1)) ** 0.5
    assert abs(means.mean() - a.mean()) < 3 * error < 0.3 < a.mean() - a[~gone].mean()
    assert abs(values[:, gone].std() - a[gone].std()) < 0.1 and means.std() > 0
    again = completed_copies(df, "id", ["a", "b", "never"], ["x"], keep).toPandas().sort_values(["copy", "id"])
    assert np.allclose(again["a"], got["a"])


def test_copies_of_a_small_file_are_dealt_out(spark, monkeypatch):
    monkeypatch.setattr(imputation, "ROWS_PER_TASK", 1000)
    tasks = []

    def keep(rows, name):
        tasks.append(rows.rdd.getNumPartitions())
        return rows.checkpoint()

    rows = spark.range(3000).selectExpr("id", "if(id % 3 = 0, null, id / 3000) as a", "id / 1000 as b").coalesce(1)
    assert completed_copies(rows, "id", ["a"], ["b"], keep, copies=2, sweeps=1).where("a is null").isEmpty()
    assert tasks == [7, 7]
