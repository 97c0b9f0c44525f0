"""Nearest neighbours by randomly rotated one-bit codes.

A vector is centred on the mean of its block, rotated at random and kept as the signs
of its coordinates, with two numbers that correct the estimate: its length and how well
its signs fit its direction.  A query estimates all distances by counting bits that its
own rounded coordinates have in common with the codes.  Vectors whose distance could,
within the error bound, be among the nearest are then measured on the original coordinates.

Every vector is indexed.  Blocks of queries meet shares of the index, and each meeting returns
only the nearest few of every query.  The codes travel with their vectors: where vectors have no
close neighbours, much of the index can be among the nearest, and sending for those vectors one by one would cost more.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.llm.storage import saved

BLOCK = 4096  # vectors
QUERIES = 2048  # in a block
TOGETHER = 64  # blocks of the index that a task compares with a block of queries, on average
ERROR = 4.0  # standard errors of an estimate that the bound allows for


def usable(vector: Column) -> Column:
    """Neither null nor zero, and all coordinates finite."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    return F.coalesce((F.size(vector) > 0) & finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def rotation(n: int) -> np.ndarray:
    """A random orthogonal matrix, the same on every executor."""
    return np.linalg.qr(np.random.default_rng(n).standard_normal((n, n)))[0]


def packed(bits: np.ndarray) -> np.ndarray:
    """Bits of the last axis in 64-bit words, the last one filled up with zeros."""
    codes = np.packbits(bits, axis=-1)
    fill = [(0, 0)] * (codes.ndim - 1) + [(0, -codes.shape[-1] % 8)]
    return np.ascontiguousarray(np.pad(codes, fill)).view(np.uint64)


def _blocks(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = []
        for n, same in batch.groupby(batch["vector"].map(len)):
            for i in range(0, len(same), BLOCK):
                part = same.iloc[i : i + BLOCK]
                vectors = np.stack(part["vector"]).astype(np.float64)
                centre = vectors.mean(axis=0)
                turned = (vectors - centre) @ rotation(n)
                length = np.sqrt((turned**2).sum(axis=1))
                fit = np.abs(turned).sum(axis=1) / np.where(length > 0, length, 1) / n**0.5
                arrays = part["vec_id"].to_numpy(np.int64), vectors, centre, packed(turned > 0), length, np.where(length > 0, fit, 1)
                rows.append((n, *(a.tobytes() for a in arrays)))
        yield pd.DataFrame(rows, columns=["n", "ids", "vectors", "centre", "codes", "length", "fit"])


def build_index(vectors: DataFrame) -> DataFrame:
    """Blocks of codes, corrections and original vectors of all usable rows of (vec_id, vector)."""
    kinds = "n int, ids binary, vectors binary, centre binary, codes binary, length binary, fit binary"
    return saved(vectors.where(usable(F.col("vector")) & F.col("vec_id").isNotNull()).select("vec_id", "vector").mapInPandas(_blocks, kinds), "vector-index")


def sign_products(codes: np.ndarray, query: np.ndarray) -> tuple[np.ndarray, float]:
    """Inner products of the signs in ``codes`` (1: plus, 0: minus) with a query, and how far off they can be.

    The query's coordinates are rounded to 8 bits, so that counting common bits gives the products.
    """
    low, step = query.min(), (np.ptp(query) or 1) / 255
    steps = np.rint((query - low) / step).astype(np.uint8)
    rounded = low + step * steps
    planes = packed((steps >> np.arange(8, dtype=np.uint8)[:, None]) & 1)
    common = np.bitwise_count(codes & planes[:, None]).sum(axis=2, dtype=np.int64)
    plus = low * np.bitwise_count(codes).sum(axis=1, dtype=np.int64) + step * (2 ** np.arange(8) @ common)
    return 2 * plus - rounded.sum(), float(np.abs(query - rounded).sum())


class Nearest:
    """The ``k`` nearest vectors found so far for each query of a block."""

    def __init__(self, query_ids: np.ndarray, queries: np.ndarray, k: int):
        self.query_ids, self.queries, self.k = query_ids, queries, k
        self.ids = np.zeros((len(queries), k), np.int64)
        self.distance = np.full((len(queries), k), np.inf)

    def _measure(self, i: int, ids: np.ndarray, vectors: np.ndarray) -> None:
        distance = np.concatenate([self.distance[i], np.sqrt(((vectors - self.queries[i]) ** 2).sum(axis=1))])
        ids = np.concatenate([self.ids[i], ids])
        best = np.lexsort((ids, distance))[: self.k]
        self.ids[i], self.distance[i] = ids[best], distance[best]

    def compare(self, row) -> None:
        """Take in one block of the index: measure only vectors that the error bound lets be among the nearest."""
        n = row.n
        ids, length, fit = np.frombuffer(row.ids, np.int64), np.frombuffer(row.length), np.frombuffer(row.fit)
        vectors, codes = np.frombuffer(row.vectors).reshape(-1, n), np.frombuffer(row.codes, np.uint64).reshape(len(ids), -1)
        turned = (self.queries - np.frombuffer(row.centre)) @ rotation(n)
        away = np.sqrt((turned**2).sum(axis=1))
        error = ERROR * np.sqrt(np.maximum(1 - fit**2, 0) / max(n - 1, 1)) / fit
        for i, query_id in enumerate(self.query_ids):
            product, rounding = sign_products(codes, turned[i])
            scale = 2 * length / n**0.5 / fit
            squared = length**2 + away[i] ** 2 - scale * product
            least = squared - scale * rounding - 2 * length * away[i] * error
            left = np.flatnonzero(ids != query_id)
            if len(left) > self.k:  # the most promising ones first: they narrow down the others
                promising = np.argpartition(squared[left], self.k - 1)
                first, left = left[promising[: self.k]], left[promising[self.k :]]
                self._measure(i, ids[first], vectors[first])
            left = left[least[left] <= self.distance[i, -1] ** 2 * (1 + 1e-9) + 1e-12]
            self._measure(i, ids[left], vectors[left])

    def rows(self) -> pd.DataFrame:
        found = np.isfinite(self.distance)
        return pd.DataFrame({"query_id": np.repeat(self.query_ids, found.sum(axis=1)), "vec_id": self.ids[found], "score": self.distance[found]})


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` nearest vectors of each usable row of ``queries`` (vec_id, vector), itself left out.

    Returns query_id, rank from 1, vec_id and score, the Euclidean distance; ties go to the
    smaller vec_id.  Vectors are compared with those of their own length only.  Queries without
    any such vector return nothing, and a repeated query is asked once.
    """
    queries = queries.select("vec_id", "vector").distinct()
    full_blocks = -(-queries.count() // QUERIES) or 1
    asked = build_index(queries.repartition(full_blocks)).select("n", F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"))
    blocks = saved(asked.withColumn("query_block", F.monotonically_increasing_id()), "query-blocks")
    # A task gets a block of queries and one share of the index, whatever the size of either table.
    shares = -(-index.count() // TOGETHER) or 1
    dealt = index.withColumn("share", F.pmod(F.xxhash64("ids"), F.lit(shares)).cast("int"))
    # two numbers for each block of queries, so that the index is dealt out by query block
    meetings = dealt.join(F.broadcast(blocks.select("n", "query_block")), "n").join(
        blocks.drop("n").withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(shares - 1)))), ["query_block", "share"]
    )

    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        block, nearest = None, None
        for batch in batches:
            for row in batch.itertuples():
                if row.query_block != block:
                    if nearest:
                        yield nearest.rows()
                    block, nearest = row.query_block, Nearest(np.frombuffer(row.query_ids, np.int64), np.frombuffer(row.queries).reshape(-1, row.n), k)
                nearest.compare(row)
        if nearest:
            yield nearest.rows()

    nearest = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return (
        meetings.sortWithinPartitions("query_block")
        .mapInPandas(compare, "query_id long, vec_id long, score double")
        .withColumn("rank", F.row_number().over(nearest))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str, every: int = 100) -> DataFrame:
    """The ten nearest neighbours of each embedding whose id is divisible by ``every``."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    return search(build_index(vectors), vectors.where(F.col("vec_id") % every == 0))
