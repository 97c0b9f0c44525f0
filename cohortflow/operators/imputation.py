"""Several completed copies of a table whose gaps are filled by chained regressions with random draws."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RIDGE = 1e-3
ROWS_PER_TASK = 50_000

_U = np.uint64


def _normal(ids: np.ndarray, *salt: int) -> np.ndarray:
    """Standard normal draws that depend only on the ids and the salt, so a repeated task gives the same ones."""
    uniform = []
    for k in (1, 2):
        h = ids.astype(np.int64).view(_U)
        for part in (*salt, k):
            h = (h ^ _U(part)) * _U(0xBF58476D1CE4E5B9)
            h = (h ^ (h >> _U(30))) * _U(0x94D049BB133111EB)
            h ^= h >> _U(31)
        uniform.append((h >> _U(11)).astype(float) / 2**53 + 2**-54)
    return np.sqrt(-2 * np.log(uniform[0])) * np.cos(2 * np.pi * uniform[1])


def completed_copies(
    rows: DataFrame, key: str, gappy: list[str], known: list[str], keep: Callable[[DataFrame, str], DataFrame], copies: int = 5, sweeps: int = 6, seed: int = 1
) -> DataFrame:
    """``rows`` once for each copy (column ``copy``, from 1), with the gaps of the columns ``gappy`` filled.

    In each sweep every such column is regressed on all others and on the columns ``known``, over the rows that
    have it.  Coefficients and noise are drawn at random, so the copies differ by as much as the gaps
    leave open.  Values that are there stay.  Columns without any value stay empty.

    A sweep reads the rows once for all columns; a task returns cross products.  The copies are dealt out by
    number of rows, since a small table can keep many tasks busy.  ``key`` is a whole number for each row, and ``keep(rows, name)`` saves a result and reads it again.
    """
    n, width = len(gappy), 1 + len(gappy) + len(known)
    means = rows.agg(*[F.avg(c).alias(c) for c in gappy], F.count(F.lit(1)).alias("n rows")).first()
    filled = [c for c in gappy if means[c] is not None]
    gaps = [F.col(c).isNull().alias(f"{c} gap") for c in gappy]
    start = [F.coalesce(c, F.lit(means[c] if means[c] is not None else 0.0)).alias(c) for c in gappy]
    others = [c for c in rows.columns if c not in gappy]
    each = F.explode(F.sequence(F.lit(1), F.lit(copies))).alias("copy")
    tasks = 1 + copies * means["n rows"] // ROWS_PER_TASK
    current = keep(rows.select(*others, *start, *gaps, each).repartition(tasks, key, "copy"), "completed_copies")

    def design(batch: pd.DataFrame) -> np.ndarray:
        return np.column_stack([np.ones(len(batch)), batch[gappy + known].to_numpy(float)])

    def products(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((copies, n, width, width))
        for batch in batches:
            there = ~batch[[f"{name} gap" for name in gappy]].to_numpy(bool)
            x, copy = design(batch), batch["copy"].to_numpy() - 1
            for c in range(copies):
                own, known_here = x[copy == c], there[copy == c]
                for i in range(n):
                    present = own[known_here[:, i]]
                    total[c, i] += present.T @ present
        yield pd.DataFrame({"place": range(total.size), "value": total.ravel()})

    for sweep in range(sweeps):
        found = current.mapInPandas(products, "place int, value double").groupBy("place").agg(F.sum("value").alias("value")).toPandas()
        total = found.sort_values("place")["value"].to_numpy().reshape(copies, n, width, width)
        random = np.random.default_rng((seed, sweep))
        drawn = {}
        for c in range(copies):
            for i, name in enumerate(gappy):
                if name not in filled:
                    continue
                use = [k for k in range(width) if k != i + 1]
                square, cross, own = total[c, i][np.ix_(use, use)], total[c, i][use, i + 1], total[c, i][i + 1, i + 1]
                inverse = np.linalg.inv(square + RIDGE * np.eye(len(use)))
                beta = inverse @ cross
                free = max(square[0, 0] - len(use), 1)
                variance = max(own - 2 * beta @ cross + beta @ square @ beta, 0) / random.chisquare(free)
                drawn[c, i] = use, random.multivariate_normal(beta, variance * (inverse + inverse.T) / 2), variance**0.5

        def fill(batches: Iterable[pd.DataFrame], drawn=drawn, sweep=sweep) -> Iterator[pd.DataFrame]:
            for batch in batches:
                x, copy = design(batch), batch["copy"].to_numpy() - 1
                for (c, i), (use, beta, spread) in drawn.items():
                    at = np.flatnonzero(batch[f"{gappy[i]} gap"].to_numpy(bool) & (copy == c))
                    x[at, i + 1] = x[at][:, use] @ beta + spread * _normal(batch[key].to_numpy()[at], seed, c, i, sweep)
                batch[gappy] = x[:, 1 : n + 1]
                yield batch

        current = keep(current.mapInPandas(fill, current.schema), "completed_copies")
    return current.select("copy", *[F.col(c) if c not in gappy or c in filled else F.lit(None).cast("double").alias(c) for c in rows.columns])
