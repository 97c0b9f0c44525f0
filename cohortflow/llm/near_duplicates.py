"""Near-duplicate documents found by SetSketch registers.

A sketch holds, for each of its registers, the smallest of the exponential
variates that the document's shingles draw, on a logarithmic scale of base BASE
and truncated to 16 bits.  Sketches of two sets merge by the larger registers, and
registers of similar sets agree often.

1. Documents with equal shingle sets form one class, which its smallest id stands for.
2. Sketches are cut into bands.  Documents that agree in a band meet in the group
   of the smallest id of that band.
3. Large groups are compared in blocks, each together with the group's smallest id.  Only documents
   that this doesn't link to it are then compared with the other blocks, so a group of
   near copies costs about as much for each document as a small one.  Similarity is estimated from
   two sketches by maximum likelihood, and pairs that may pass are verified on their full sets.
4. Verified links are joined up to components.

A comparison returns one link for each document at most, to the smallest id that it
hangs together with in that group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.llm.components import connected_components
from cohortflow.llm.storage import saved

REGISTERS = 256
BASE, RATE = 1.001, 20.0
MISSED = 1e-4  # of the pairs just at the threshold, those that agree in no band
BLOCK = 400  # documents
SURE = 5.0  # standard errors below the threshold at which an estimate rules a pair out
FEW = 30  # pairs that are verified without an estimate

_U = np.uint64
_random = np.random.default_rng(20_240_601)
_BYTES = _random.integers(1, 2**63, 256, dtype=_U) * _U(2) + _U(1)
_STEP = int(_random.integers(1, 2**61)) * 8 + 5
_BACK = pow(_STEP, -1, 2**64)
_PLACES = _random.integers(1, 2**63, 64, dtype=_U) * _U(2) + _U(1)
_DRAWS = _random.integers(1, 2**63, REGISTERS, dtype=_U) * _U(2) + _U(1)
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


def _powers(step: int, n: int) -> np.ndarray:
    powers = np.full(n, step, _U)
    powers[:1] = 1
    return np.multiply.accumulate(powers)


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> _U(33))) * _U(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> _U(33))) * _U(0xC4CEB9FE1A85EC53)
    return h ^ (h >> _U(33))


class Shingler:
    """Sorted hashes of the distinct word shingles of a text; fewer words make one shingle."""

    def __init__(self, n_words: int):
        self.n_words = n_words
        self._up = self._down = np.empty(0, _U)

    def __call__(self, text: str | None) -> np.ndarray:
        data = np.frombuffer((text or "").encode().lower(), np.uint8)
        gap = np.concatenate(([True], _SPACE[data], [True]))
        edges = np.flatnonzero(gap[1:] != gap[:-1])
        starts, ends = edges[::2], edges[1::2]
        if not len(starts):
            return np.empty(0, _U)
        if len(self._up) < len(data):
            self._up, self._down = (_powers(s, 2 * len(data)) for s in (_STEP, _BACK))
        sums = np.concatenate((np.zeros(1, _U), np.cumsum(_BYTES[data] * self._up[: len(data)])))
        words = _mixed((sums[ends] - sums[starts]) * self._down[starts])
        n = min(self.n_words, len(words))
        count = len(words) - n + 1
        return np.unique(_mixed(sum(words[k : k + count] * _PLACES[k] for k in range(n)) + _U(n)))


def sketch(shingles: np.ndarray) -> np.ndarray:
    """Registers of a set that isn't empty."""
    least = np.full(REGISTERS, ~_U(0))
    for i in range(0, len(shingles), 1024):
        np.minimum(least, (shingles[i : i + 1024, None] * _DRAWS).min(axis=0), out=least)
    variate = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64 * (1 - 1e-16))
    return np.clip(np.floor(1 - np.log(variate / RATE) / np.log(BASE)), 0, 65535).astype(np.uint16)


def band_width(percent: int) -> int:
    """Registers in a band: as many as still let at most MISSED of the pairs at the threshold escape."""
    fits = [r for r in range(1, 17) if (1 - (percent / 100) ** r) ** (REGISTERS // r) <= MISSED]
    return max(fits, default=1)


def _agree(share: np.ndarray) -> np.ndarray:
    """Probability that one register exceeds the other, by the share of elements that only the former has."""
    return -np.log1p(-share * (BASE - 1) / BASE) / np.log(BASE)


_GRID = np.linspace(0, 1, 201)


def estimated_similarity(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Most likely Jaccard similarity for rows of registers, given the sizes of the sets."""
    above, below = (a > b).sum(axis=1), (a < b).sum(axis=1)
    share = (size_a / (size_a + size_b))[:, None]
    only_a = _agree(np.clip(share - (1 - share) * _GRID, 1e-9, 1))
    only_b = _agree(np.clip(1 - share - share * _GRID, 1e-9, 1))
    same = np.clip(1 - only_a - only_b, 1e-9, 1)
    fit = above[:, None] * np.log(only_a) + below[:, None] * np.log(only_b) + (a.shape[1] - above - below)[:, None] * np.log(same)
    possible = _GRID <= np.minimum(share, 1 - share) / np.maximum(share, 1 - share) + 1e-9
    return _GRID[np.where(possible, fit, -np.inf).argmax(axis=1)]


def _linked(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    if 100 * min(len(a), len(b)) < percent * max(len(a), len(b)):
        return False
    both = np.concatenate((a, b))
    both.sort(kind="stable")
    common = int((both[1:] == both[:-1]).sum())
    return 100 * common >= percent * (len(both) - common)


def _roots(ids: list, sides: list[int], sets: list[np.ndarray], percent: int) -> list[int]:
    """For each document the place of the smallest id that it hangs together with.

    With two sides, only pairs across them are compared.
    """
    root = list(range(len(ids)))

    def find(x: int) -> int:
        while root[x] != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    side = np.array(sides)
    left, right = np.triu_indices(len(ids), 1)
    if side.min() != side.max():
        left, right = (x[side[left] != side[right]] for x in (left, right))
    sizes = np.array([len(s) for s in sets], np.float64)
    close = 100 * np.minimum(sizes[left], sizes[right]) >= percent * np.maximum(sizes[left], sizes[right])
    left, right = left[close], right[close]
    if len(left) > FEW:
        registers = np.array([sketch(s) for s in sets])
        limit = percent / 100
        limit -= SURE * (limit * (1 - limit) / REGISTERS) ** 0.5
        likely = np.concatenate([
            estimated_similarity(registers[i], registers[j], sizes[i], sizes[j])
            for i, j in ((left[k : k + 4096], right[k : k + 4096]) for k in range(0, len(left), 4096))
        ])
        order = np.argsort(-likely, kind="stable")
        order = order[likely[order] >= limit]
        left, right = left[order], right[order]
    for i, j in zip(left.tolist(), right.tolist(), strict=True):
        a, b = find(i), find(j)
        if a != b and _linked(sets[i], sets[j], percent):
            root[max(a, b, key=lambda x: ids[x])] = min(a, b, key=lambda x: ids[x])
    return [find(x) for x in range(len(ids))]


def _sketches(docs: DataFrame, n_words: int, width: int) -> DataFrame:
    bands = REGISTERS // width

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(n_words)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                shingles = shingler(text)
                if not len(shingles):
                    rows.append((doc_id, 0, None, None))
                    continue
                registers = sketch(shingles)[: bands * width].reshape(bands, width).astype(_U)
                keys = _mixed((registers * _PLACES[:width]).sum(axis=1, dtype=_U) + np.arange(bands, dtype=_U) * _PLACES[-1])
                rows.append((doc_id, len(shingles), hashlib.blake2b(shingles.tobytes(), digest_size=16).digest(), keys.view(np.int64)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_shingles", "set_key", "bands"])

    schema = T.StructType([docs.schema["doc_id"], *T._parse_datatype_string("n_shingles long, set_key binary, bands array<long>").fields])
    return docs.select("doc_id", "text").mapInPandas(read, schema)


def _shingle_sets(docs: DataFrame, places: DataFrame, n_words: int) -> DataFrame:
    """The documents in ``places``, with their shingles in place of their texts."""

    def shingle(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingler = Shingler(n_words)
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.iloc[i : i + 500]
                sets = [shingler(text).tobytes() for text in part["text"]]
                yield pd.DataFrame({"doc_id": part["doc_id"], "places": part["places"], "shingles": sets})

    # The places grow with the documents, so they are never broadcast.
    return docs.select("doc_id", "text").join(places.hint("merge"), "doc_id").mapInPandas(
        shingle, T.StructType([docs.schema["doc_id"], places.schema["places"], T.StructField("shingles", T.BinaryType())])
    )


def _comparisons(id_type: T.DataType, sets: DataFrame, percent: int) -> DataFrame:
    """Links found in the groups and blocks that the ``places`` in ``sets`` send each document to."""
    group = ["leader", "low", "high"]

    def compare(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, rows = None, []

        def links() -> list[tuple]:
            if len(rows) < 2:
                return []
            ids, sides, sets = zip(*rows, strict=True)
            roots = _roots(ids, sides, [np.frombuffer(s, _U) for s in sets], percent)
            return [(ids[i], ids[r]) for i, r in enumerate(roots) if i != r]

        for batch in batches:
            found = []
            for *own, doc_id, side, shingles in zip(*(batch[c] for c in [*group, "doc_id", "side", "shingles"]), strict=True):
                if own != key:
                    found += links()
                    key, rows = own, []
                rows.append((doc_id, side, shingles))
            yield pd.DataFrame(found, columns=["a", "b"])
        yield pd.DataFrame(links(), columns=["a", "b"])

    return (
        sets.select("doc_id", "shingles", F.inline("places"))
        .repartition(*group)
        .sortWithinPartitions(*group)
        .mapInPandas(compare, T.StructType([T.StructField("a", id_type), T.StructField("b", id_type)]))
    )


def _places(meetings: DataFrame) -> DataFrame:
    """The meetings (leader, low, high, side) of each document in one row."""
    return meetings.groupBy("doc_id").agg(F.collect_list(F.struct("leader", "low", "high", "side")).alias("places"))


def _first_meetings(members: DataFrame) -> DataFrame:
    """Each document meets its own block; the group's leader meets all of them."""
    every = F.sequence(F.lit(0), F.col("blocks") - 1)
    low = F.explode(F.when(F.col("doc_id") == F.col("leader"), every).otherwise(F.array("block")))
    return _places(members.select("doc_id", "leader", low.alias("low"), F.lit(-1).alias("high"), F.lit(0).alias("side")))


def _later_meetings(members: DataFrame, apart: DataFrame) -> DataFrame:
    """Documents not linked to their leader, in chunks, meet the blocks that they don't belong to."""
    chunks = saved(apart.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("chunks")), "chunks")
    at_home = members.join(chunks, "leader").select(
        "doc_id", "leader", F.col("block").alias("low"), F.explode(F.sequence(F.lit(0), F.col("chunks") - 1)).alias("high"), F.lit(0).alias("side")
    )
    others = F.array_remove(F.sequence(F.lit(0), F.col("blocks") - 1), F.col("block"))
    chunk = F.pmod(F.xxhash64("doc_id", F.lit(1)), F.col("chunks")).cast("int")
    guests = apart.join(chunks, "leader").select("doc_id", "leader", F.explode(others).alias("low"), chunk.alias("high"), F.lit(1).alias("side"))
    return _places(at_home.union(guests))


def near_duplicates(docs: DataFrame, n_words: int = 5, percent: int = 80) -> DataFrame:
    """The component of each document among those linked by shared shingles.

    Two documents are linked if their sets of ``n_words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100.  Returns doc_id, n_shingles, component_id
    (the smallest doc_id reachable) and kept (whether it is the document's own).

    Documents without words, and rows without a doc_id, are linked with nothing and
    kept.  Rows that repeat a doc_id and its text are one document.
    """
    sketches = saved(_sketches(docs, n_words, band_width(percent)), "sketches")
    filled = sketches.where(F.col("set_key").isNotNull() & F.col("doc_id").isNotNull())
    classes = saved(filled.groupBy("set_key").agg(F.min("doc_id").alias("first_id")), "classes")
    bands = (
        filled.join(classes.select(F.col("first_id").alias("doc_id")).distinct(), "doc_id", "left_semi")
        .select("doc_id", F.explode("bands").alias("band"))
    )
    leaders = saved(bands.groupBy("band").agg(F.min("doc_id").alias("leader"), F.count("*").alias("n")).where("n > 1").drop("n"), "leaders")
    members = saved(bands.join(leaders, "band").select("leader", "doc_id").distinct(), "members")
    sizes = members.groupBy("leader").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    members = saved(members.join(sizes, "leader").withColumn("block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")), "blocks")
    sets = saved(_shingle_sets(docs, _first_meetings(members), n_words), "shingle-sets")
    id_type = docs.schema["doc_id"].dataType
    links = saved(_comparisons(id_type, sets, percent), "links")
    apart = (
        members.where("blocks > 1 and doc_id != leader")
        .join(links.select(F.col("a").alias("doc_id"), F.col("b").alias("leader")), ["doc_id", "leader"], "left_anti")
    )
    apart = saved(apart, "documents-apart")
    if not apart.isEmpty():
        again = sets.drop("places").join(_later_meetings(members, apart), "doc_id")
        links = links.union(saved(_comparisons(id_type, again, percent), "later-links"))
    components = connected_components(links)
    component = F.coalesce("component", "first_id", "doc_id")
    return (
        sketches.join(classes, "set_key", "left")
        .join(components.withColumnRenamed("node", "first_id"), "first_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), F.col("doc_id").eqNullSafe(component).alias("kept"))
    )


def linked_documents(spark, sf_dir: str) -> DataFrame:
    """Every document's component at 85 % common three-word shingles."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), n_words=3, percent=85)
