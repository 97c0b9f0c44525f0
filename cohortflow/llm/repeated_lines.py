"""Removal of lines and sentences that repeat anywhere in the corpus.

Texts are cut at line ends and after sentences.  These units are normalised and grouped by
digest over all documents.  The first occurrence, by document and then by place, stays; all
others are removed, and their offsets in the original text are returned.

Three kinds of text would slip through: exclamations too short to count, one after the other,
menus, lists, tables and verse made of short lines, and long sentences that differ in a word.  Short
sentences of a line therefore make up one unit, and so do short lines that follow each other.  Such
runs of lines and long units are cut again after certain words, which are the same ones wherever
the passage stands.  Text between two units that is too short to count goes by the unit before it as
well: it is removed where both stood together earlier.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterable, Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cohortflow.llm.storage import saved

LEAST_WORDS = 5  # of a unit that counts as content; shorter ones repeat in honest text
LONG = 24  # words; longer units are cut again
RUN = 8  # words between such cuts at least; each cut follows the smallest hash among its neighbours

_SENTENCE_ENDS = re.compile(r"(?<=\n)|(?<=[.!?] )")
_WORDS = re.compile(r"[^\W_]+")
_SPACED = re.compile(r"\S+\s*|\s+")
_SPANS = T.ArrayType(T.StructType().add("start", "long").add("length", "long"))


def _lines_and_sentences(text: str) -> Iterator[tuple[str, int]]:
    """Units that make up ``text``, with their number of words; short sentences of a line are one unit."""
    run, n_run = [], 0
    for sentence in _SENTENCE_ENDS.split(text):
        n = len(_WORDS.findall(sentence))
        if run and (n >= LEAST_WORDS or run[-1].endswith("\n")):
            yield "".join(run), n_run
            run, n_run = [], 0
        if n >= LEAST_WORDS:
            yield sentence, n
        else:
            run.append(sentence)
            n_run += n
    yield "".join(run), n_run


def _cut(unit: str) -> Iterator[str]:
    """Parts of ``unit`` that are the same wherever its words stand, but for the first and the last."""
    tokens = _SPACED.findall(unit)
    bare = [token.rstrip().lower() for token in tokens]
    keys = [word if word.isalnum() else "".join(_WORDS.findall(word)) for word in bare]
    starts = [i for i, key in enumerate(keys) if key]  # dashes and table rules belong to the word before
    hashes = [zlib.crc32(keys[i].encode()) for i in starts]
    first = last = 0
    for i in range(RUN, len(starts) - RUN + 1):
        if i - last >= RUN and hashes[i - 1] <= hashes[i] and hashes[i - 1] == min(hashes[max(0, i - RUN) : i + RUN - 1]):
            yield "".join(tokens[first : starts[i]])
            first, last = starts[i], i
    yield "".join(tokens[first:])


def units(text: str) -> Iterator[str]:
    """The units that are kept or removed as a whole; joined, they are ``text``."""
    for short, group in groupby(_lines_and_sentences(text), lambda unit: unit[1] < LEAST_WORDS):
        if short:
            run = "".join(unit for unit, _ in group)
            if run:
                yield from _cut(run)
            continue
        for unit, n in group:
            if n > LONG:
                yield from _cut(unit)
            else:
                yield unit


def _digests(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Place and digest of each unit, whatever its case, punctuation and spacing; short ones count with the unit before."""
    for batch in batches:
        rows = []
        for doc_id, version, text in zip(batch["doc_id"], batch["version"], batch["text"], strict=True):
            before = ""
            for place, unit in enumerate(units(text or "")):
                words = _WORDS.findall(unit.lower())
                content = " ".join(words)
                if len(words) < LEAST_WORDS:
                    content = f"{before}\n{content}" if before and words else ""
                if content:
                    rows.append((doc_id, version, place, hashlib.blake2b(content.encode(), digest_size=16).digest()))
                before = content
        yield pd.DataFrame(rows, columns=["doc_id", "version", "place", "digest"])


@F.pandas_udf(T.StructType().add("text", "string").add("removed", _SPANS))
def _without(texts: pd.Series, gone: pd.Series) -> pd.DataFrame:
    """Texts without the units at the places ``gone``; a null text is passed over."""
    rows = []
    for text, places in zip(texts, gone, strict=True):
        if text is None:
            rows.append((None, None))
            continue
        places, kept, removed, start = set(places), [], [], 0
        for place, unit in enumerate(units(text)):
            if place in places:
                removed.append({"start": start, "length": len(unit)})
            else:
                kept.append(unit)
            start += len(unit)
        rows.append(("".join(kept), removed))
    return pd.DataFrame(rows, columns=["text", "removed"])


def without_repeated_lines(docs: DataFrame) -> DataFrame:
    """``doc_id``, the remaining ``text``, ``removed`` (start and length in characters of the original) and ``n_removed``.

    A null text stays null.  Rows that repeat a doc_id and its text count as one document.  Of
    different texts under one doc_id each is a document of its own, and loses only what repeats.
    """
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("version"))
    fields = T.StructType([docs.schema["doc_id"], *T._parse_datatype_string("version long, place int, digest binary").fields])
    found = saved(docs.where(F.col("doc_id").isNotNull()).mapInPandas(_digests, fields), "units")
    unit = F.struct("doc_id", "version", "place")
    repeated = saved(found.groupBy("digest").agg(F.min(unit).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-units")
    removed = (
        found.join(repeated, "digest")
        .where(unit != F.col("first"))
        .groupBy("doc_id", "version")
        .agg(F.collect_set("place").alias("gone"))
    )
    changed = F.when(F.col("gone").isNotNull(), F.col("text"))  # other texts needn't leave the JVM
    return (
        docs.join(removed, ["doc_id", "version"], "left")
        .withColumn("done", _without(changed, "gone"))
        .select(
            "doc_id",
            F.coalesce("done.text", "text").alias("text"),
            F.coalesce("done.removed", F.array().cast(_SPANS)).alias("removed"),
            F.coalesce(F.size("done.removed"), F.lit(0)).alias("n_removed"),
        )
    )


def deduplicated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents without the lines and sentences that occur earlier."""
    return without_repeated_lines(spark.read.parquet(f"{sf_dir}/documents.parquet"))
