"""Benchmark decontamination by winnowed fingerprints.

Each text is turned into hashed runs of GRAM words.  Of every REACH consecutive
runs the one with the smallest hash becomes a fingerprint, so any span of
``window`` words that a document shares with a benchmark item has a fingerprint
in common with it.  Documents and items are joined on fingerprints, and the
pairs found are extended to the exact windows of the item that the document
holds.

Only DataFrame functions are used.  Fingerprints are joined, never collected, so
the benchmark may be large; Spark broadcasts it where it is small enough.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.storage import saved

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Everything between words: ASCII that is neither a digit nor a lower-case letter.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """Words of digits, letters and non-ASCII characters, A-Z lower-cased; null has none."""
    lowered = F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER)
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")


def _positions(count: Column) -> Column:
    """0 to count - 1."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def gram_hashes(hashed_words: Column, n: int) -> Column:
    """Hash of each run of ``n`` words."""
    return F.transform(
        _positions(F.size(hashed_words) - (n - 1)),
        lambda i: F.xxhash64(*[F.get(hashed_words, i + k) for k in range(n)]),
    )


def spans_of(hashed_words: Column, n: int) -> Column:
    """Start, length and hash of each run of ``n`` words."""
    return F.transform(
        gram_hashes(hashed_words, n), lambda key, at: F.struct(at.alias("at"), F.lit(n).alias("length"), key.alias("key"))
    )


def fingerprints(hashed_words: Column, window: int) -> Column:
    """The smallest hash of each window's runs; none for a text shorter than a window."""
    gram = (window + 1) // 2
    reach = window - gram + 1
    return _let(
        gram_hashes(hashed_words, gram),
        lambda hashes: F.array_distinct(
            F.transform(
                _positions(F.size(hashes) - (reach - 1)),
                lambda i: F.least(*[F.get(hashes, i + k) for k in range(reach)]),
            )
        ),
    )


def _hashed(word_list: Column) -> Column:
    return F.transform(word_list, lambda w: F.xxhash64(w))


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = 13, share: int = 20) -> DataFrame:
    """How much of each document lies in windows of benchmark items.

    A window is ``window`` consecutive words of an item, or the whole item if it
    is shorter.  Returns doc_id, n_words, n_hit (words inside an occurrence),
    n_items, items_sha256 (of the sorted, comma-joined item ids) and contaminated
    (hit words make up at least one in ``share``).

    Documents without words have no hits; items without words never match.  Rows
    that repeat a doc_id are judged each by its own text.
    """
    # shorter items are windows of their own, at most one length for each count of words below a window
    items = saved(
        benchmark.select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0).select("item_id", _hashed(F.col("words")).alias("words")),
        "items",
    )
    short = sorted(r[0] for r in items.where(F.size("words") < window).select(F.size("words")).distinct().collect())

    def keys(hashed_words: Column) -> Column:
        """What a document and an item that share a window have in common."""
        return F.concat(fingerprints(hashed_words, window), *[F.array_distinct(gram_hashes(hashed_words, n)) for n in short])

    row = ["row_key", "row_check"]  # names a row, also where doc_id is null or repeated
    source = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), F.hash("text", "doc_id").alias("row_check"), "text")
    read = saved(
        source.select(
            "doc_id", *row,
            _let(words(F.col("text")), lambda w: F.struct(F.size(w).alias("n_words"), _let(_hashed(w), keys).alias("keys"))).alias("read"),
        ).select("doc_id", *row, "read.*"),
        "fingerprints",
    )
    of_length = [F.when(F.size("words") == n, gram_hashes(F.col("words"), n)) for n in short]
    item_keys = items.select(F.explode(F.coalesce(*of_length, fingerprints(F.col("words"), window))).alias("key")).distinct()
    suspects = (
        read.select(*row, F.explode("keys").alias("key"))
        .join(item_keys, "key", "left_semi")
        .select(*row)
        .distinct()
    )

    windows = items.select(
        "item_id",
        F.least(F.size("words"), F.lit(window)).alias("length"),
        F.explode(F.coalesce(*of_length, gram_hashes(F.col("words"), window))).alias("key"),
    ).distinct()
    spans = F.flatten(F.array(*[spans_of(F.col("words"), n) for n in [*short, window]]))
    hits = saved(
        source.join(saved(suspects, "suspects"), row, "left_semi")
        .select(*row, _hashed(words(F.col("text"))).alias("words"))
        .select(*row, F.inline(spans))
        .join(windows, ["key", "length"])
        .select(*row, "at", "length", "item_id"),
        "hits",
    )
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("at", "length"))),
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda s, x: F.struct(
            (s["n"] + F.greatest(F.lit(0), x["at"] + x["length"] - F.greatest(s["end"], x["at"]))).alias("n"),
            F.greatest(s["end"], x["at"] + x["length"]).alias("end"),
        ),
    )["n"]
    found = hits.groupBy(*row).agg(
        covered.cast("long").alias("n_hit"), F.array_sort(F.collect_set(F.col("item_id").cast("string"))).alias("items")
    )
    n_hit = F.coalesce("n_hit", F.lit(0).cast("long"))
    items_of = F.coalesce("items", F.array().cast("array<string>"))
    return read.join(found, row, "left").select(
        "doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        n_hit.alias("n_hit"),
        F.size(items_of).cast("long").alias("n_items"),
        F.sha2(F.array_join(items_of, ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (n_hit * share >= F.col("n_words"))).alias("contaminated"),
    )


def contaminated_documents(spark, sf_dir: str) -> DataFrame:
    """Every document judged against the benchmark."""
    return contamination(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
