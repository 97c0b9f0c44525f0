"""Removal of long strings that an earlier document already holds.

Every string of SPAN bytes is looked for in all documents, whatever its alignment.  Each
such window is named by an anchor, the smallest hash among its runs of GRAM bytes, so equal
windows have equal anchors wherever they stand, and neighbouring windows mostly share one.

1. Blocks of documents report their anchors, and learn which of them other blocks have too.
2. The passages around those are gathered by anchor, each different one once for a block and
   with its smallest document.  There every window finds the smallest document that holds it.
3. Blocks get back one bit for each window of their passages and cut their documents.

Anchors and windows travel packed, a row for each block and range of anchors.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPAN, GRAM = 50, 16
BLOCK_BYTES = 6_000_000
CHUNK_BYTES = 1_000_000

_U = np.uint64
_A, _B, _C, _D = (_U(x) for x in (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93))


def _mixed(h: np.ndarray) -> np.ndarray:
    h ^= h >> _U(29)
    h *= _U(0xBF58476D1CE4E5B9)
    h ^= h >> _U(32)
    return h


def _smallest(h: np.ndarray, n: int) -> np.ndarray:
    """The minimum of each ``n`` consecutive values."""
    width = 1
    while 2 * width <= n:
        h = np.minimum(h[:-width], h[width:])
        width *= 2
    return np.minimum(h[: len(h) - (n - width)], h[n - width :]) if n > width else h


def hashed_windows(data: bytes, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, hash and anchor of each window of SPAN bytes that lies within one text.

    ``data`` holds the texts one after the other, up to ``ends``.
    """
    n = len(data)
    words = np.ndarray((n + SPAN,), "<u8", data + bytes(SPAN + 8), 0, (1,))
    grams = _mixed((words[: n + SPAN - 8] * _A) ^ (words[8 : n + SPAN] * _B + _C))
    starts = np.arange(n)
    inside = starts + SPAN <= np.repeat(ends, np.diff(ends, prepend=0))
    anchors = _smallest(grams[: n + SPAN - GRAM], SPAN - GRAM + 1)[:n]
    last = SPAN - GRAM
    whole = _mixed(grams[:n] * _A + grams[GRAM : n + GRAM] * _B + grams[2 * GRAM : n + 2 * GRAM] * _C + grams[last : n + last] * _D)
    return starts[inside], whole[inside], anchors[inside]


def _in_chunks(data: bytes, ends: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """``hashed_windows`` of whole texts of about CHUNK_BYTES at a time."""
    first, begin = 0, 0
    while first < len(ends) or first == 0:
        last = max(first + 1, int(np.searchsorted(ends, begin + CHUNK_BYTES)))
        end = int(ends[min(last, len(ends)) - 1]) if len(ends) else 0
        start, whole, anchor = hashed_windows(data[begin:end], ends[first:last] - begin)
        yield start + begin, whole, anchor
        first, begin = last, end


class Passages:
    """Maximal runs of windows with one anchor, over the documents of a block in order of id."""

    def __init__(self, docs: pd.DataFrame):
        docs = docs.sort_values("doc_id", kind="stable")
        self.ids = docs["doc_id"].to_numpy()
        self.texts = [(t or "").encode() for t in docs["text"]]
        ends = np.cumsum([len(t) for t in self.texts])
        parts = []
        for start, whole, anchor in _in_chunks(b"".join(self.texts), ends):
            doc = np.searchsorted(ends, start, side="right")
            new = np.ones(len(start), bool)
            new[1:] = (anchor[1:] != anchor[:-1]) | (doc[1:] != doc[:-1])
            at = np.flatnonzero(new)
            step = (np.arange(len(start)) - np.repeat(at, np.diff(at, append=len(start)))).astype(_U)  # the order of windows counts
            content = np.add.reduceat(_mixed(whole + step * _D), at) if len(at) else whole
            parts.append((doc[at], start[at] - np.append(0, ends)[doc[at]], np.diff(at, append=len(start)), anchor[at], content))
        self.doc, self.start, self.count, self.anchor, self.content = (np.concatenate(x) for x in zip(*parts, strict=True))

    def shared(self, answers: dict[int, bytes], ranges: int) -> np.ndarray:
        """Whether a passage's anchor is in another block, by the answers to ``report``, or in two documents of this one."""
        anchors, which = np.unique(self.anchor, return_inverse=True)
        first, last = np.full(len(anchors), len(self.texts)), np.full(len(anchors), -1)
        np.minimum.at(first, which, self.doc)
        np.maximum.at(last, which, self.doc)
        found = first < last
        for r, at in _by_range(anchors, ranges):
            found[at] |= _bits(answers[r], len(at))
        return found[which]

    def different(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of these passages the first with each content, and for each of them the place of that one."""
        key = self.content[at] ^ (self.anchor[at] * _A)
        _, first, which = np.unique(key, return_index=True, return_inverse=True)
        return at[first], which

    def bytes_of(self, at: np.ndarray) -> bytes:
        return b"".join(self.texts[d][s : s + n] for d, s, n in zip(self.doc[at].tolist(), self.start[at].tolist(), (self.count[at] + SPAN - 1).tolist(), strict=True))


def _rows(rows: list[tuple], schema: str) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[field.split()[0] for field in schema.split(", ")])


def _bits(packed: bytes, n: int) -> np.ndarray:
    return np.unpackbits(np.frombuffer(packed, np.uint8), count=n).astype(bool)


def _by_range(anchors: np.ndarray, ranges: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each range that has anchors here, with their places."""
    own = (anchors % _U(ranges)).astype(np.int64)
    order = np.argsort(own, kind="stable")
    new = np.flatnonzero(np.diff(own[order], prepend=-1))
    return zip(own[order[new]].tolist(), np.split(order, new[1:]), strict=True) if len(own) else iter(())


def _flat(start: np.ndarray, count: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for ``count`` steps each."""
    return np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())


ANCHORS = "range long, block long, anchors binary"
TEXTS = "range long, block long, texts binary, lengths binary, ids binary"
ANSWER = "block long, range long, about string, bits binary"


def _answers(rows: pd.DataFrame, about: str) -> dict[int, bytes]:
    own = rows[rows["about"] == about]
    return dict(zip(own["range"], own["bits"], strict=True))


def without_repeated_substrings(docs: DataFrame) -> DataFrame:
    """What is left of each document without the SPAN-byte strings that also start in one with a smaller id.

    Returns doc_id, text (the UTF-8 bytes kept), removed (start and length in bytes, of maximal runs) and
    n_bytes.  A null text counts as empty.  Rows that repeat a doc_id are one document, and keep what they
    share with each other.  Rows without a doc_id are left out.
    """
    docs = docs.select("doc_id", "text").where(F.col("doc_id").isNotNull())
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n = int(total // BLOCK_BYTES) + 1  # blocks, and as many ranges of anchors

    def report(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        anchors = np.unique(Passages(rows).anchor)
        short = (anchors >> _U(32)).astype(np.uint32)  # few in a range; windows decide later
        return _rows([(r, key[0], short[at].tobytes()) for r, at in _by_range(anchors, n)], ANCHORS)

    def share(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        own = [np.frombuffer(a, np.uint32) for a in rows["anchors"]]
        every = np.sort(np.concatenate(own))
        several = np.append(every[1:][every[1:] == every[:-1]], every[-1])  # never empty; the last stands for itself at most
        found = [several[np.searchsorted(several, a)] == a for a in own]
        return _rows([(b, key[0], "anchors", np.packbits(x).tobytes()) for b, x in zip(rows["block"], found, strict=True)], ANSWER)

    def gather(key: tuple, rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        passages = Passages(rows)
        first, _ = passages.different(np.flatnonzero(passages.shared(_answers(answers, "anchors"), n)))
        sent = []
        for r, at in _by_range(passages.anchor[first], n):
            own = first[at]
            ids = passages.ids[passages.doc[own]].astype(np.int64)
            sent.append((r, key[0], passages.bytes_of(own), passages.count[own].astype(np.int64).tobytes(), ids.tobytes()))
        return _rows(sent, TEXTS)

    def find(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        counts = [np.frombuffer(x, np.int64) for x in rows["lengths"]]
        sizes = [int(x.sum()) for x in counts]
        count = np.concatenate(counts)
        doc = np.repeat(np.frombuffer(b"".join(rows["ids"]), np.int64), count)
        whole = np.concatenate([x for _, x, _ in _in_chunks(b"".join(rows["texts"]), np.cumsum(count + SPAN - 1))])
        order = np.argsort(whole)
        new = np.flatnonzero(np.diff(whole[order], prepend=~whole[order[:1]]) != 0)
        least = np.minimum.reduceat(doc[order], new)
        earlier = np.empty(len(doc), bool)
        earlier[order] = np.repeat(least, np.diff(new, append=len(doc))) < doc[order]
        bits = np.split(earlier, np.cumsum(sizes)[:-1])
        return _rows([(b, key[0], "windows", np.packbits(x).tobytes()) for b, x in zip(rows["block"], bits, strict=True)], ANSWER)

    def cut(_: tuple, rows: pd.DataFrame, answers: pd.DataFrame) -> pd.DataFrame:
        passages = Passages(rows)
        chosen = np.flatnonzero(passages.shared(_answers(answers, "anchors"), n))
        first, which = passages.different(chosen)
        count = passages.count[first]
        place = np.cumsum(count) - count
        earlier = np.zeros(int(count.sum()), bool)
        windows = _answers(answers, "windows")
        for r, at in _by_range(passages.anchor[first], n):
            earlier[_flat(place[at], count[at])] = _bits(windows[r], int(count[at].sum()))
        ends = np.cumsum([len(t) for t in passages.texts])
        begins = ends - [len(t) for t in passages.texts]
        marks = np.zeros(int(ends[-1]) + SPAN, np.int32)
        for i in range(0, len(chosen), 100_000):
            own, of = chosen[i : i + 100_000], which[i : i + 100_000]
            later = passages.ids[passages.doc[own]] > passages.ids[passages.doc[first[of]]]
            gone = earlier[_flat(place[of], passages.count[own])] | np.repeat(later, passages.count[own])
            marks[_flat(begins[passages.doc[own]] + passages.start[own], passages.count[own])[gone]] = 1
        covered = np.cumsum(marks)
        covered[SPAN:] -= covered[:-SPAN].copy()
        out = []
        for doc_id, text, begin in zip(passages.ids, passages.texts, begins, strict=True):
            gone = np.concatenate(([False], covered[begin : begin + len(text)] > 0, [False]))
            edges = np.flatnonzero(gone[1:] != gone[:-1]).tolist()
            kept = b"".join(text[a:b] for a, b in zip([0, *edges[1::2]], [*edges[::2], len(text)], strict=True))
            removed = [{"start": a, "length": b - a} for a, b in zip(edges[::2], edges[1::2], strict=True)]
            out.append((doc_id, kept, removed, len(text)))
        return pd.DataFrame(out, columns=["doc_id", "text", "removed", "n_bytes"])

    result = T.StructType([
        docs.schema["doc_id"],
        *T._parse_datatype_string("text binary, removed array<struct<start:long,length:long>>, n_bytes long").fields,
    ])
    # one plan, so that Spark deals the documents out to their blocks once for all three steps
    blocks = docs.withColumn("block", F.pmod(F.xxhash64("doc_id"), F.lit(n))).groupBy("block")
    shared = blocks.applyInPandas(report, ANCHORS).groupBy("range").applyInPandas(share, ANSWER)
    texts = blocks.cogroup(shared.groupBy("block")).applyInPandas(gather, TEXTS)
    found = texts.groupBy("range").applyInPandas(find, ANSWER)
    return blocks.cogroup(shared.union(found).groupBy("block")).applyInPandas(cut, result)


def deduplicated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What each document loses to earlier ones, with the digest of what stays."""
    done = without_repeated_substrings(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    lost = F.aggregate("removed", F.lit(0).cast("long"), lambda total, run: total + run["length"])
    return done.select(
        "doc_id", "n_bytes", lost.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("text", 256).alias("kept_sha256")
    )
