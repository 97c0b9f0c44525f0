"""Near-duplicate embeddings found by hashing to the cells of E8 lattices.

Each table projects the unit vectors at random onto pairs of eight dimensions and names the lattice
points nearest to both parts.  A vector belongs to that cell and to the neighbouring ones that it lies closest
to, so vectors on both sides of a border still meet.

1. Equal vectors form one class, which its smallest id stands for.
2. Classes that share a cell meet in one task.  Large cells are compared block by block, in as many
   tasks as there are pairs of blocks.
3. All cosines of a meeting are measured on the original vectors.  Two classes that meet in several cells
   count once, in the cell with the smallest key.
4. A meeting returns for each class how many vectors it is linked with, and one link to the smallest id that
   it hangs together with.  These links are joined up to components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.llm.components import connected_components
from cohortflow.llm.storage import saved
from cohortflow.llm.vector_search import usable

TABLES = 5
PARTS = 2  # lattice points in the name of a cell
SCALE = 0.625  # of the projections, times the root of the vectors' length; at cosine 0.95 a pair misses all tables once in 700 times
PROBED = 7  # neighbouring cells
BLOCK = 1000  # classes
CHECKED = 20_000  # links whose cells are compared at a time

_U = np.uint64


def _shortest_vectors() -> np.ndarray:
    """The 240 steps from a point of the E8 lattice to its nearest others."""
    found = []
    for i, j in combinations(range(8), 2):
        for a, b in product((1.0, -1.0), repeat=2):
            found.append(np.zeros(8))
            found[-1][[i, j]] = a, b
    halves = np.array(list(product((0.5, -0.5), repeat=8)))
    return np.concatenate([found, halves[(halves < 0).sum(axis=1) % 2 == 0]])


STEPS = _shortest_vectors()


def _nearest_even(x: np.ndarray) -> np.ndarray:
    """The nearest whole-numbered points with an even sum."""
    near = np.rint(x)
    odd = np.flatnonzero(near.sum(axis=1) % 2)
    error = x[odd] - near[odd]
    worst = np.abs(error).argmax(axis=1)
    near[odd, worst] += np.where(error[np.arange(len(odd)), worst] >= 0, 1, -1)
    return near


def nearest_lattice_points(x: np.ndarray) -> np.ndarray:
    """The nearest points of the E8 lattice: whole numbers or halves throughout, with an even sum."""
    whole, half = _nearest_even(x), _nearest_even(x - 0.5) + 0.5
    return np.where((((x - whole) ** 2).sum(axis=1) <= ((x - half) ** 2).sum(axis=1))[:, None], whole, half)


def cell_keys(unit: np.ndarray) -> np.ndarray:
    """For each unit vector the keys of its cells, TABLES by 1 + PROBED."""
    n, size = unit.shape
    random = np.random.default_rng(size)
    weights = random.integers(1, 2**63, (TABLES, 8 * PARTS), dtype=_U) * _U(2) + _U(1)
    keys = np.empty((n, TABLES, 1 + PROBED), _U)
    for table in range(TABLES):
        axes = np.linalg.qr(random.standard_normal((max(size, 8 * PARTS), 8 * PARTS)))[0][:size]
        at = (unit @ axes * SCALE * size**0.5).reshape(n * PARTS, 8)
        points = nearest_lattice_points(at)
        closeness = ((at - points) @ STEPS.T).reshape(n, -1)
        steps = np.argpartition(-closeness, PROBED, axis=1)[:, :PROBED]
        own = np.repeat(points.reshape(n, 1, 8 * PARTS), 1 + PROBED, axis=1)
        moved = np.zeros((n, PROBED, PARTS, 8))
        np.put_along_axis(moved, (steps // len(STEPS))[:, :, None, None], STEPS[steps % len(STEPS)][:, :, None], axis=2)
        own[:, 1:] += moved.reshape(n, PROBED, -1)
        mixed = ((2 * own).astype(np.int64).view(_U) * weights[table]).sum(axis=2, dtype=_U)
        keys[:, table] = mixed ^ (mixed >> _U(31))
    return keys.view(np.int64)


def unit_vectors(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.sqrt((vectors**2).sum(axis=1, keepdims=True))


def _cells(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for size, same in batch.groupby(batch["vector"].map(len)):
            keys = cell_keys(unit_vectors(np.stack(same["vector"]).astype(np.float64)))
            keys = keys + size  # vectors of other lengths never meet
            yield pd.DataFrame({"vec_id": same["vec_id"], "size": same["size"], "vector": same["vector"], "cells": list(keys.reshape(len(same), -1))})


def _first_meeting(a: np.ndarray, b: np.ndarray, cell: int) -> np.ndarray:
    """Whether ``cell`` is the smallest that both classes of each row belong to."""
    shape = len(a), TABLES, 1 + PROBED
    common = (a.reshape(shape)[:, :, :, None] == b.reshape(shape)[:, :, None, :]).any(axis=3).reshape(a.shape)
    return np.where(common, a, np.iinfo(np.int64).max).min(axis=1) == cell


def _roots(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The smallest place that each of ``n`` places hangs together with."""
    root = np.arange(n)
    while True:
        new = root.copy()
        np.minimum.at(new, left, root[right])
        np.minimum.at(new, right, root[left])
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _meeting(rows: pd.DataFrame, least: float) -> pd.DataFrame | None:
    """Links within the rows of one cell, or between its two blocks."""
    rows = rows.sort_values("vec_id")
    unit = unit_vectors(np.stack(rows["vector"]).astype(np.float64))
    side, size = rows["side"].to_numpy(), rows["size"].to_numpy()
    if side.min() == side.max():
        left, right = np.nonzero(np.triu(unit @ unit.T >= least, 1))
    else:
        low, high = np.flatnonzero(side == side.min()), np.flatnonzero(side != side.min())
        left, right = np.nonzero(unit[low] @ unit[high].T >= least)
        left, right = low[left], high[right]
    if not len(left):
        return None
    cells, cell = np.stack(rows["cells"]), int(rows["cell"].iloc[0])
    first = np.concatenate([_first_meeting(cells[left[k : k + CHECKED]], cells[right[k : k + CHECKED]], cell) for k in range(0, len(left), CHECKED)])
    left, right = left[first], right[first]
    n_links = np.bincount(left, size[right], len(rows)) + np.bincount(right, size[left], len(rows))
    ids = rows["vec_id"].to_numpy()
    found = pd.DataFrame({"vec_id": ids, "n_links": n_links.astype(np.int64), "near": ids[_roots(len(rows), left, right)]})
    return found[found["n_links"] > 0]


def _measured(meetings: DataFrame, id_type: T.DataType, least: float) -> DataFrame:
    """Links of all meetings, which come one after the other."""
    place = ["cell", "low", "high"]

    def measure(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rest: list[pd.DataFrame] = []  # of the meeting that the last batch ended in

        def done(parts: list[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            rows = pd.concat(parts) if parts else []
            if len(rows) > 1 and (found := _meeting(rows, least)) is not None:
                yield found

        for batch in batches:
            keys = batch[place].to_numpy()
            starts = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            if rest and (rest[-1][place].iloc[-1].to_numpy() != keys[0]).any():
                yield from done(rest)
                rest = []
            for start, end in zip([0, *starts], starts, strict=False):
                yield from done([*rest, batch.iloc[start:end]])
                rest = []
            rest.append(batch.iloc[starts[-1] if len(starts) else 0 :])
        yield from done(rest)

    schema = T.StructType([T.StructField("vec_id", id_type), T.StructField("n_links", T.LongType()), T.StructField("near", id_type)])
    return meetings.repartition(*place).sortWithinPartitions(*place).mapInPandas(measure, schema)


def near_duplicate_vectors(vectors: DataFrame, least: float = 0.95) -> DataFrame:
    """The links and the component of each row of ``vectors`` (vec_id, vector) by cosine of at least ``least``.

    Returns vec_id, n_links (other rows linked directly), component_id (smallest vec_id reachable by
    links, itself included) and kept (whether it is the row's own).

    Vectors that are null, empty or zero, or hold null or endless components, are linked with nothing, and so are
    rows without a vec_id and vectors of different lengths.  Rows that repeat a vec_id and its vector
    are linked with each other.  The cells are laid out for a cosine of 0.95 or more.
    """
    rows = vectors.select("vec_id", F.when(usable(F.col("vector")) & F.col("vec_id").isNotNull(), F.col("vector")).alias("vector"))
    key = F.when(F.col("vector").isNotNull(), F.struct(F.xxhash64("vector").alias("a"), F.xxhash64(F.reverse("vector"), F.lit(1)).alias("b")))
    rows = rows.withColumn("class", key)
    classes = saved(
        rows.where(F.col("class").isNotNull())
        .groupBy("class")
        .agg(F.min(F.struct("vec_id", "vector")).alias("first"), F.count("*").alias("size"))
        .select("class", "first.vec_id", "first.vector", "size"),
        "vector-classes",
    )
    id_type = vectors.schema["vec_id"].dataType
    schema = T.StructType([classes.schema["vec_id"], classes.schema["size"], classes.schema["vector"], T.StructField("cells", T.ArrayType(T.LongType()))])
    celled = saved(classes.select("vec_id", "size", "vector").mapInPandas(_cells, schema), "vector-cells")
    members = celled.select("vec_id", F.explode("cells").alias("cell"))
    shared = saved(members.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1").select("cell", F.ceil(F.col("n") / BLOCK).cast("int").alias("blocks")), "shared-cells")
    places = (
        members.join(shared, "cell")
        .withColumn("side", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .select("vec_id", "cell", F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high"), "side")
    )
    links = saved(_measured(celled.join(places, "vec_id"), id_type, least), "vector-links")
    components = connected_components(links.where("vec_id != near").select(F.col("vec_id").alias("a"), F.col("near").alias("b")))
    counts = links.groupBy("vec_id").agg(F.sum("n_links").alias("links"))
    found = (
        classes.select("class", "vec_id", "size")
        .join(counts, "vec_id", "left")
        .join(components.withColumnRenamed("node", "vec_id"), "vec_id", "left")
        .select(
            "class",
            (F.col("size") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
            F.coalesce("component", "vec_id").alias("component_id"),
        )
    )
    component = F.coalesce("component_id", "vec_id")
    return rows.join(found, "class", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept")
    )


def linked_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Links and components of all embeddings at a cosine of 0.95."""
    return near_duplicate_vectors(spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector")))
