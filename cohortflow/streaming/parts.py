"""Tables that a stream adds to, kept as parts that are written once and never changed.

Every micro-batch adds one part with its mergeable partial results.  Eight parts in a row
are merged into a larger one, eight of those into the next, and so on, so a reader
never opens more than a few parts for each power of eight.  A part counts only once it is
committed, and nothing is deleted or replaced.  A stop at any point therefore loses nothing, and a
batch that is retried finds its part there and adds nothing.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.sources.storage import TableStore

MERGED = 8  # parts that make up the next larger one
_BATCH = re.compile(r"^batches-1-(\d+)$")


def _name(width: int, first: int) -> str:
    """The part with the results of ``width`` batches from number ``first`` on."""
    return f"batches-{width}-{first}"


@dataclass(frozen=True)
class StreamTable:
    """One row for each combination of ``keys``, with columns that merge by the given aggregates."""

    keys: tuple[str, ...]
    totals: dict[str, Callable[[Column | str], Column]]

    def add(self, partial: DataFrame, batch_id: int, table_dir: str) -> None:
        """Add the partial results of one batch; a repeated call changes nothing."""
        store = TableStore(partial.sparkSession, table_dir)
        if not store.exists(_name(1, batch_id)):
            store.save(partial.select(*self.keys, *self.totals), _name(1, batch_id))
        width, end = MERGED, batch_id + 1
        while end % width == 0:
            if not store.exists(_name(width, end - width)):
                store.save(self.rows(partial.sparkSession, table_dir, end - width, end), _name(width, end - width))
            width *= MERGED

    def rows(self, spark: SparkSession, table_dir: str, first: int = 0, end: int | None = None) -> DataFrame:
        """The merged results of the batches from ``first`` up to, not including, ``end``."""
        store = TableStore(spark, table_dir)
        if end is None:
            end = 1 + max((int(found[1]) for found in map(_BATCH.match, store.names()) if found), default=-1)
        parts = []
        while first < end:
            width = 1
            while first % (width * MERGED) == 0 and first + width * MERGED <= end:
                width *= MERGED
            while width > 1 and not store.exists(_name(width, first)):
                width //= MERGED
            if width > 1 or store.exists(_name(1, first)):
                parts.append(store.load(_name(width, first)))
            first += width
        if not parts:
            raise FileNotFoundError(f"no batch has been added to {table_dir} yet")
        every = reduce(DataFrame.unionByName, parts)
        if not self.totals:
            return every.distinct()
        return every.groupBy(*self.keys).agg(*[total(F.col(name)).alias(name) for name, total in self.totals.items()])
