"""Credentials in text, told from look-alikes by a random forest.

Candidates are long unbroken strings, and whatever is assigned to a name such as "password", however
short and with any characters.  The forest sees their length, how often the kind of character changes,
how much of them dictionary words cover, whether they look like a path or a
placeholder, and what words stand beside them.  It is trained on findings that people have labelled.
"""

from __future__ import annotations

import base64
import hmac
import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.pii import session_key

BESIDE = 40  # characters before and after a candidate
CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_.-])[A-Za-z0-9+/_.-]{16,}+={0,2}+(?![A-Za-z0-9+/_=-])")
_NAME = (
    r"secret|token|passw|passphrase|pwd|api.?key|access.?key|private|credential|auth|bearer|[_?&-]key"
    r"|kennwort|geheim|schlüssel|mot.de.passe|\bmdp\b|jeton|\bclé|contraseña|\bclave"
)
NAMES_A_SECRET = re.compile(_NAME, re.I)
ASSIGNED = re.compile(
    rf"""(?:{_NAME})[\w.-]{{0,40}}["'\])]{{0,2}}[ \t]{{0,4}}(?:=>|:=|==?|:)[ \t]{{0,4}}(?:(?:bearer|basic)[ ]+)?"""
    r"""(?:"(?P<double>(?:\\.|[^"\\\n])++)"|'(?P<single>(?:\\.|[^'\\\n])++)'|(?P<bare>[^\s"'][^\s]*+))""",
    re.I,
)
NAMES_A_DIGEST = re.compile(r"commit|sha-?\d|md5|digest|checksum|hash|etag|revision|uuid|integrity", re.I)
TO_FILL_IN = re.compile(r"[$%]?(?:<.*>|\{.*\}|\[.*\]|\(.*\)s?|%.*%)|\$\w+", re.S)  # what a template replaces by a value
FEATURES = ["length", "changes", "digits", "upper", "distinct", "symbols", "dictionary", "path", "assigned", "quoted", "secret_word", "digest_word", "to_fill_in"]


def read_dictionary(ranks_file: str) -> set[str]:
    """Words and word parts of four letters or more, from a file of token ranks."""
    with open(ranks_file, "rb") as lines:
        tokens = (base64.b64decode(line.split()[0]).decode("latin-1").strip().lower() for line in lines)
        return {t for t in tokens if len(t) >= 4 and t.isalpha() and t.isascii()}


def _covered(value: str, dictionary: set[str]) -> float:
    """Share of the characters that the longest words found from left to right take up."""
    text, at, covered = value.lower(), 0, 0
    while at < len(text):
        n = next((n for n in range(min(12, len(text) - at), 3, -1) if text[at : at + n] in dictionary), 0)
        covered += n
        at += n or 1
    return covered / len(text)


def _kind(c: str) -> str:
    return "d" if c.isdigit() else "u" if c.isupper() else "l" if c.isalpha() else "o"


def features(value: str, before: str, after: str, dictionary: set[str]) -> list[float]:
    kinds = [_kind(c) for c in value]
    n = len(value)
    return [
        float(n),
        sum(a != b for a, b in zip(kinds, kinds[1:], strict=False)) / n,
        kinds.count("d") / n,
        kinds.count("u") / n,
        len(set(value)) / n,
        kinds.count("o") / n,
        _covered(value, dictionary),
        float(value.count("/") + value.count(".") > 1),
        float(before.rstrip("\"' ").endswith(("=", ":"))),
        float(before.endswith(('"', "'")) and after.startswith(('"', "'"))),
        float(bool(NAMES_A_SECRET.search(before))),
        float(bool(NAMES_A_DIGEST.search(before) or NAMES_A_DIGEST.match(value))),
        float(bool(TO_FILL_IN.fullmatch(value))),
    ]


def places(text: str) -> list[tuple[int, int]]:
    """Start and end of every candidate; a long string can lie within an assigned value."""
    found = {m.span() for m in CANDIDATE.finditer(text)}
    for m in ASSIGNED.finditer(text) if ":" in text or "=" in text else ():
        start, end = m.span(m.lastgroup)
        if m.lastgroup == "bare":
            value = m["bare"]
            if re.search("[?&]", text[max(0, m.start() - 1) : m.start() + 1]):
                value = value.split("&")[0]  # a parameter of a web address
            end = start + len(value.rstrip(",;.)]}>\"'"))
        if end > start:
            found.add((start, end))
    return sorted(found)


def candidates(docs: DataFrame, ranks_file: str) -> DataFrame:
    """Every candidate with its place, a keyed digest that links equal ones, and its features.

    The key is the session's, as for pseudonyms; without it nobody can try out short passwords.
    """
    key = session_key(docs.sparkSession).encode()

    def scan(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        dictionary = read_dictionary(ranks_file)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                for start, end in places(text or ""):
                    value, beside = text[start:end], (text[max(0, start - BESIDE) : start], text[end : end + BESIDE])
                    rows.append((doc_id, start, end - start, hmac.digest(key, value.encode(), "sha256").hex(), features(value, *beside, dictionary)))
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "value_sha256", "features"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(scan, f"doc_id {id_type}, start long, length long, value_sha256 string, features array<double>")


def described(findings: DataFrame, ranks_file: str, *others: str) -> DataFrame:
    """Features and label of findings (value, before, after: the text beside it, and label), with ``others`` of their columns."""

    @F.pandas_udf("array<double>")
    def seen(values: pd.Series, before: pd.Series, after: pd.Series) -> pd.Series:
        dictionary = read_dictionary(ranks_file)
        return pd.Series([features(*row, dictionary) for row in zip(values, before, after, strict=True)])

    empty = F.lit("")
    return findings.where(F.length("value") > 0).select(
        array_to_vector(seen("value", F.coalesce("before", empty), F.coalesce("after", empty))).alias("features"),
        F.col("label").cast("double").alias("label"),
        *others,
    )


def fit(findings: DataFrame, ranks_file: str) -> RandomForestClassificationModel:
    """A forest from labelled findings: value, before, after (the text beside it) and label (1: a secret)."""
    return RandomForestClassifier(numTrees=80, maxDepth=7, seed=7).fit(described(findings, ranks_file).where("label is not null"))


def scan_for_secrets(docs: DataFrame, model: RandomForestClassificationModel, ranks_file: str, threshold: float = 0.5) -> DataFrame:
    """The findings that the forest takes for secrets: doc_id, start and length in characters, value_sha256 and probability.

    The secrets themselves aren't returned.  Null and empty texts have none; a repeated row repeats its findings.
    """
    found = candidates(docs, ranks_file).withColumn("features", array_to_vector("features"))
    probability = vector_to_array("probability")[1]
    return model.transform(found).select("doc_id", "start", "length", "value_sha256", probability.alias("probability")).where(F.col("probability") >= threshold)
