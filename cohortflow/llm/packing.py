"""Best-fit packing of tokenized documents into training sequences.

Documents longer than a sequence are cut.  The pieces are then packed in
bulk-synchronous rounds, longest pieces first: in each round all pieces of one
length look up their successor among the gaps, which is the smallest gap that
holds them.  Pieces that want the same gap are served in order of rank, the
gaps shrink, and the next round begins.

Pieces of equal length are interchangeable, and so are gaps of equal size.
The sorted runs of both are therefore held as (length, count), at most one for
each length up to that of a sequence, however large the corpus is.  The rounds
work on these runs; Spark ranks the pieces and places each one.
"""

from __future__ import annotations

import re
import zlib
from array import array
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.llm.storage import saved
from cohortflow.llm.vocabulary import read_byte_vocabulary, tokenizer_file

END_OF_TEXT = 2
CACHED_WORDS = 400_000

#: Splits text into the units that byte-level BPE merges within.
UNITS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: A space amid white space does not begin a unit.
_INNER_SPACE = re.compile(r"\s (?:\s|\Z)")


class WordTokenizer:
    """Byte-level BPE ids as little-endian 32-bit bytes, remembered for each word.

    The strings of added tokens, such as ``<|endoftext|>``, become these tokens where a text holds
    them, unless they are to count as ``plain`` text.
    """

    def __init__(self, vocabulary_file: str, plain: bool = False):
        import tiktoken

        ranks, added = read_byte_vocabulary(vocabulary_file)
        self._encoding = tiktoken.Encoding("corpus", pat_str=UNITS, mergeable_ranks=ranks, special_tokens={})
        self._words: dict[str, bytes] = {}
        self._added = {} if plain else {text: array("I", [n]).tobytes() for text, n in added.items()}
        self._marks = re.compile("(" + "|".join(map(re.escape, sorted(self._added, key=len, reverse=True))) + ")") if self._added else None

    def _encode(self, text: str) -> bytes:
        return array("I", self._encoding.encode_ordinary(text)).tobytes()

    def ids(self, text: str) -> bytes:
        if self._marks and self._marks.search(text):
            return b"".join(self._added[part] if i % 2 else self._between(part) for i, part in enumerate(self._marks.split(text)))
        return self._between(text)

    def _between(self, text: str) -> bytes:
        if not text:
            return b""
        if _INNER_SPACE.search(text):
            return self._encode(text)
        first, *rest = text.split(" ")
        if len(self._words) > CACHED_WORDS:
            self._words.clear()
        known, out = self._words, [self._encode(first)]
        for word in rest:
            ids = known.get(word)
            if ids is None:
                ids = self._encode(" " + word)
                if len(word) < 64:
                    known[word] = ids
            out.append(ids)
        return b"".join(out)


def cut(n_ids: int, sequence_length: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document; only the first of several may be shorter."""
    first = n_ids % sequence_length or min(n_ids, sequence_length)
    starts = [0, *range(first, n_ids, sequence_length)]
    return [(start, min(first if start == 0 else sequence_length, n_ids)) for start in starts]


def token_pieces(docs: DataFrame, vocabulary_file: str, sequence_length: int = 1024, keep_ids: bool = False) -> DataFrame:
    """The pieces of each document, ranked among those of equal length in the same partition.

    A null text counts as empty and gives one piece that holds the end id alone.
    ``keep_ids`` adds the token ids as little-endian 32-bit integers.
    """
    fields = [
        T.StructField("doc_id", docs.schema["doc_id"].dataType),
        T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()),
        T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType()),
        T.StructField("part", T.LongType()),
        T.StructField("rank", T.LongType()),
    ]
    if keep_ids:
        fields.append(T.StructField("ids", T.BinaryType()))
    schema = T.StructType(fields)
    end = array("I", [END_OF_TEXT]).tobytes()

    def tokenize(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tokenizer = WordTokenizer(vocabulary_file)
        part = TaskContext.get().partitionId()
        ranks = [0] * (sequence_length + 1)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = memoryview(tokenizer.ids(text or "") + end)
                for piece, (start, length) in enumerate(cut(len(ids) // 4, sequence_length)):
                    own = ids[4 * start : 4 * (start + length)]
                    row = (doc_id, piece, start, length, zlib.crc32(own), part, ranks[length])
                    rows.append((*row, bytes(own)) if keep_ids else row)
                    ranks[length] += 1
            yield pd.DataFrame(rows, columns=schema.names)

    return docs.select("doc_id", "text").mapInPandas(tokenize, schema)


def best_fit_plan(counts: dict[int, int], sequence_length: int) -> list[tuple[int, int, int, int, int, int]]:
    """Places for ``counts[length]`` pieces of each length.

    Each row is (length, first_rank, n_pieces, first_sequence, each, offset): the
    pieces with these ranks go to consecutive sequences, ``each`` to a sequence,
    one after the other from ``offset``.
    """
    plan = []
    gaps: dict[int, list[tuple[int, int]]] = {}  # size of the gap: runs of (first sequence, number of sequences)
    sizes: list[int] = []
    next_sequence = 0

    def leave(size: int, first: int, n: int) -> None:
        if size and n:
            if size not in gaps:
                gaps[size] = []
                insort(sizes, size)
            gaps[size].append((first, n))

    for length in sorted(counts, reverse=True):
        rank, left = 0, counts[length]
        while left:
            at = bisect_left(sizes, length)
            if at < len(sizes):
                size = sizes[at]
                first, n = gaps[size].pop()
                if not gaps[size]:
                    del gaps[size], sizes[at]
            else:
                size, first = sequence_length, next_sequence
                n = -(-left // (sequence_length // length))
                next_sequence += n
            each = size // length
            full = min(n, left // each)
            if full:
                plan.append((length, rank, full * each, first, each, sequence_length - size))
                leave(size - each * length, first, full)
                rank, left = rank + full * each, left - full * each
            if left and full < n:
                plan.append((length, rank, left, first + full, left, sequence_length - size))
                leave(size - left * length, first + full, 1)
                full, left = full + 1, 0
            leave(size, first + full, n - full)
    return plan


def pack(docs: DataFrame, vocabulary_file: str, sequence_length: int = 1024, keep_ids: bool = False) -> DataFrame:
    """A place for each piece of each document in sequences of at most ``sequence_length`` tokens.

    Returns doc_id, piece, start, length, ids_crc32, sequence_id and offset, and
    the ids where asked for.  Repeated rows are packed once each; no rows give no
    sequences; other columns of ``docs`` are not read.
    """
    spark = docs.sparkSession
    pieces = saved(token_pieces(docs, vocabulary_file, sequence_length, keep_ids), "pieces")
    runs = pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    runs = saved(runs.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))), "runs")
    # at most one row for each length up to sequence_length
    counts = {r["length"]: r["n"] for r in runs.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    plan = spark.createDataFrame(
        best_fit_plan(counts, sequence_length),
        "run_length long, first_rank long, n_pieces long, first_sequence long, each long, base long",
    )
    rank = F.col("rank") + F.col("before")
    slot = F.col("rank") - F.col("first_rank")
    return (
        pieces.join(runs.drop("n"), ["length", "part"])
        .withColumn("rank", rank)
        .join(
            F.broadcast(plan),
            (F.col("length") == F.col("run_length"))
            & (F.col("rank") >= F.col("first_rank"))
            & (F.col("rank") < F.col("first_rank") + F.col("n_pieces")),
        )
        .select(
            "doc_id", "piece", "start", "length", "ids_crc32",
            (F.col("first_sequence") + F.floor(slot / F.col("each"))).alias("sequence_id"),
            (F.col("base") + slot % F.col("each") * F.col("length")).alias("offset"),
            *(["ids"] if keep_ids else []),
        )
    )


def packed_documents(spark, sf_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack(spark.read.parquet(f"{sf_dir}/documents.parquet"), default_vocabulary())


def default_vocabulary() -> str:
    """The byte-level vocabulary in the folder that TOKENIZER_DIR names."""
    return tokenizer_file("byte_bpe_50k.json")
