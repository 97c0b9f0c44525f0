"""Alignment of two tokenizers over a corpus: which tokens of one cover the same text as which of the other.

Both tokenizers cut a text at its single spaces, so each piece between two of them is aligned by
itself and remembered.  Places where tokens of both end cut a text into groups.

Most groups hold one token of each tokenizer with the same bytes.  A fixed array leads from such a
first token to its partner, so these links are counted per task in a vector as long as the
vocabulary.  Only the links of other groups are shuffled as pairs.
"""

from __future__ import annotations

import hashlib
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.llm.packing import UNITS
from cohortflow.llm.storage import saved
from cohortflow.llm.vocabulary import read_byte_vocabulary, tokenizer_file

CACHED_PIECES = 200_000
LONGEST_CACHED = 64  # characters

_CUT = re.compile(r"(?<=\S) (?=\S)")
_BYTE = re.compile(r"<0x([0-9A-F]{2})>")


class Aligner:
    """Links between the tokens of a byte-level vocabulary (A) and those of a piece model (B)."""

    def __init__(self, byte_file: str, piece_file: str):
        import sentencepiece
        import tiktoken

        ranks, _ = read_byte_vocabulary(byte_file)
        self._a = tiktoken.Encoding("corpus", pat_str=UNITS, mergeable_ranks=ranks, special_tokens={})
        self._b = sentencepiece.SentencePieceProcessor(model_file=piece_file)
        self.a_bytes = {n: token for token, n in ranks.items()}
        pieces = [self._b.id_to_piece(n) for n in range(self._b.get_piece_size())]
        self.b_bytes = [bytes([int(m[1], 16)]) if (m := _BYTE.fullmatch(p)) else p.replace("▁", " ").encode() for p in pieces]
        self.a_sizes = {n: len(token) for n, token in self.a_bytes.items()}
        self.b_sizes = [len(piece) for piece in self.b_bytes]
        written = {piece: n for n, piece in reversed(list(enumerate(self.b_bytes))) if not _BYTE.fullmatch(pieces[n])}
        self.n_a = max(self.a_bytes) + 1
        #: The B token with the same bytes as each A token, or -1.
        self.same = np.array([written.get(self.a_bytes.get(n), -1) for n in range(self.n_a)], np.int64)
        self._pieces: dict[str, tuple | None] = {}

    def _align(self, a: list[int], b: list[int]) -> tuple:
        """Numbers of tokens and groups, the groups as text, and the links of two lists of ids for the same text."""
        size_a, size_b, n_b = self.a_sizes, self.b_sizes, len(self.b_sizes)
        groups, links = [], []
        i = j = first_a = first_b = 0
        end_a, end_b = size_a[a[0]], size_b[b[0]]
        while True:
            links.append(a[i] * n_b + b[j])
            if end_a != end_b:
                if end_a < end_b:
                    i += 1
                    end_a += size_a[a[i]]
                else:
                    j += 1
                    end_b += size_b[b[j]]
                continue
            if i == first_a and j == first_b:
                groups.append(f"{a[i]}|{b[j]}")
            else:
                groups.append(f"{','.join(map(str, a[first_a : i + 1]))}|{','.join(map(str, b[first_b : j + 1]))}")
            i, j = i + 1, j + 1
            if i == len(a):
                return len(a), len(b), len(groups), ";".join(groups), tuple(links)
            first_a, first_b = i, j
            end_a += size_a[a[i]]
            end_b += size_b[b[j]]

    def _learn(self, pieces: list[str]) -> dict[str, tuple | None]:
        """What ``_align`` says of each piece with a space before it; None where a tokenizer changes it."""
        found = {}
        for piece, b in zip(pieces, self._b.encode(pieces, num_threads=1), strict=True):
            text = f" {piece}"  # which tokens of bytes never change
            same = b"".join([self.b_bytes[n] for n in b]) == text.encode()
            found[piece] = self._align(self._a.encode_ordinary(text), b) if same else None
        return found

    def __call__(self, text: str | None) -> tuple | None:
        """Numbers of tokens and groups of a text, the digest of its groups, and its different links with their numbers."""
        if not text:
            return None
        pieces = _CUT.split(text)
        times = Counter(pieces)
        each = {piece: self._pieces[piece] for piece in times if piece in self._pieces}
        new = self._learn([piece for piece in times if piece not in each])
        if len(self._pieces) > CACHED_PIECES:
            self._pieces.clear()
        self._pieces.update((piece, own) for piece, own in new.items() if len(piece) <= LONGEST_CACHED)
        each |= new
        n_a, n_b, n_groups, links, sizes = 0, 0, 0, [], []
        for piece, n in times.items():
            own = each[piece]
            if own is None:
                return None
            n_a, n_b, n_groups = n_a + n * own[0], n_b + n * own[1], n_groups + n * own[2]
            links += own[4]
            sizes.append(len(own[4]))
        weight = np.repeat(list(times.values()), sizes)
        links, place = np.unique(np.array(links), return_inverse=True)
        digest = hashlib.sha256()
        for k in range(0, len(pieces), 10_000):
            digest.update((";" * (k > 0) + ";".join([each[piece][3] for piece in pieces[k : k + 10_000]])).encode())
        return n_a, n_b, n_groups, digest.hexdigest(), links, np.bincount(place, weight).astype(np.int64)


@lru_cache(maxsize=1)
def aligner(byte_file: str, piece_file: str) -> Aligner:
    """One for all tasks of a Python worker."""
    return Aligner(byte_file, piece_file)


def aligned_tokens(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """Token and group counts of each document with its links, those of equal tokens apart from the others."""
    fields = "n_a long, n_b long, n_groups long, groups_sha256 string, same binary, same_times binary, pairs array<long>, times array<long>"
    schema = T.StructType([docs.schema["doc_id"], *T._parse_datatype_string(fields).fields])

    def align(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        align_text = aligner(byte_file, piece_file)
        n_b = len(align_text.b_bytes)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                found = align_text(text)
                if found is None:
                    rows.append((doc_id, 0, 0, 0, "", b"", b"", [], []))
                    continue
                *counts, links, times = found
                equal = align_text.same[links // n_b] == links % n_b
                same = (links[equal] // n_b).astype("<i4").tobytes(), times[equal].astype("<i4").tobytes()
                rows.append((doc_id, *counts, *same, links[~equal], times[~equal]))
            yield pd.DataFrame(rows, columns=schema.names)

    return docs.select("doc_id", "text").mapInPandas(align, schema)


def _same_counts(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many documents of a task each A token is linked with its equal."""
    total = np.zeros(0, np.int64)
    for batch in batches:
        own = np.bincount(np.frombuffer(b"".join(batch["same"]), "<i4"), minlength=len(total))
        own[: len(total)] += total
        total = own
    at = np.flatnonzero(total)
    yield pd.DataFrame({"a": at, "n_docs": total[at]})


def alignment(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """How well the tokens of each document fit the usual partners of the corpus.

    Columns: doc_id, n_a, n_b, n_groups, n_links (pairs of tokens that share text), n_best (links
    to the partner that most documents have for the A token), count_sum (documents that have each link,
    summed over the links) and groups_sha256.

    Texts that are null or empty, or that a tokenizer changes, have no tokens, and their groups an
    empty digest.  Rows that repeat a doc_id count as documents of their own.
    """
    import sentencepiece

    n_b = sentencepiece.SentencePieceProcessor(model_file=piece_file).get_piece_size()
    found = saved(aligned_tokens(docs, byte_file, piece_file).withColumn("row", F.monotonically_increasing_id()), "aligned")
    same = saved(found.select("same").mapInPandas(_same_counts, "a long, n_docs long").groupBy("a").agg(F.sum("n_docs").alias("n_docs")), "equal-tokens")
    links = found.select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("row", "link.pairs", "link.times")
    pairs = saved(links.groupBy("pairs").agg(F.count("*").alias("n_docs")), "token-pairs")
    best = pairs.select(F.floor(F.col("pairs") / n_b).alias("a"), "n_docs").union(same).groupBy("a").agg(F.max("n_docs").alias("most"))
    # one row for each token of the vocabulary at most
    known = best.join(same, "a", "left").fillna(0, ["n_docs"]).toPandas().astype(np.int64)
    count, most = (np.zeros(int(known["a"].max()) + 1 if len(known) else 1, np.int64) for _ in range(2))
    count[known["a"]], most[known["a"]] = known["n_docs"], known["most"]

    def sums(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for ids, times in zip(batch["same"], batch["same_times"], strict=True):
                ids, times = np.frombuffer(ids, "<i4"), np.frombuffer(times, "<i4").astype(np.int64)
                rows.append((times.sum(), times[count[ids] == most[ids]].sum(), (times * count[ids]).sum()))
            sums = pd.DataFrame(rows, columns=["n_links", "n_best", "count_sum"])
            yield pd.concat([batch.drop(columns=["same", "same_times"]).reset_index(drop=True), sums], axis=1)

    kept = [f for f in found.schema.fields if f.name in ("row", "doc_id", "n_a", "n_b", "n_groups", "groups_sha256")]
    schema = T.StructType([*kept, *T._parse_datatype_string("n_links long, n_best long, count_sum long").fields])
    equal = found.select(*[f.name for f in kept], "same", "same_times").mapInPandas(sums, schema)
    top = F.broadcast(docs.sparkSession.createDataFrame(known[["a", "most"]], "a long, most long"))
    other = (
        links.join(pairs.withColumn("a", F.floor(F.col("pairs") / n_b)).join(top, "a"), "pairs")
        .groupBy("row")
        .agg(
            F.sum("times").alias("_links"),
            F.sum(F.when(F.col("n_docs") == F.col("most"), F.col("times"))).alias("_best"),
            F.sum(F.col("times") * F.col("n_docs")).alias("_sum"),
        )
    )
    total = lambda name, more: (F.col(name) + F.coalesce(more, F.lit(0))).alias(name)
    return equal.join(other, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", total("n_links", "_links"), total("n_best", "_best"), total("count_sum", "_sum"), "groups_sha256"
    )


def aligned_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents under the byte-level vocabulary and the piece model in the folder that TOKENIZER_DIR names."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return alignment(docs, tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model"))
