"""Toxicity scores from a weighted finite-state grammar of clauses.

Small transducers read the classes of a clause's words one after the other and
are composed by their states: negation and reported speech open a context that
weakens what follows, a target (someone spoken to) strengthens the clause, and a
threat counts only together with a target.  The matched clauses of a text add up
to its total weight.

Insults and their weights are learned from labelled texts, and so is the curve
that turns the total into a probability.  Besides whole words the grammar learns stems, since
many languages inflect and compound their insults so much that each form is rare.
"""

from __future__ import annotations

import math
import re
import zlib
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from functools import cached_property

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.llm.storage import saved

TARGETS = {"you", "your", "yours", "yourself", "u"}
NEGATIONS = {"not", "never", "isn't", "aren't", "don't", "won't", "ain't"}
REPORTS = {"said", "says", "say", "wrote", "writes", "quoted", "called", "calls"}
THREATS = {"kill", "hurt", "shoot", "stab", "strangle", "beat", "burn"}

#: Context after a word class, and the share of a term's weight that counts in it.
CONTEXT_AFTER = {
    ("plain", "negation"): "negated",
    ("plain", "report"): "reported",
    ("negated", "report"): "reported",
    ("reported", "negation"): "denied report",
}
SHARE_IN = {"plain": 1.0, "negated": 0.5, "reported": 0.6, "denied report": 0.3}
AT_TARGET = 1.5
THREAT_WEIGHT = 4.0

_TOKENS = re.compile(r"[^\W\d_]+(?:['’][^\W\d_]+)?|[.!?;\n]")
_CLAUSE_ENDS = frozenset(".!?;\n")

TRAINING_ROWS = 10_000  # labelled texts that a grammar is fitted on, at most
LEAST_COUNT = 5  # occurrences of a term in toxic texts, however many of these there are
LEAST_ODDS = 4  # of a term's frequency in toxic texts to that in others
EVIDENCE = 30.0  # least log-likelihood ratio of a term's counts against chance, given that there are many terms
STEM_LENGTHS = range(3, 9)
REPEATS = 3  # occurrences of a term in one text that count as evidence
COPY_KEYS = 4  # near copies rarely differ in all of these


@dataclass(frozen=True)
class Grammar:
    """Weights of the insults and their stems, and the curve from a text's total weight to a probability."""

    insults: dict[str, float]
    intercept: float
    slope: float
    stems: dict[str, float] = field(default_factory=dict)
    dilution: float = 0.0

    @cached_property
    def _signs(self) -> list[str]:
        """A text without any of these has no weight."""
        terms = {*self.insults, *self.stems, *THREATS}
        return [t for t in terms if not any(t[:n] in terms for n in range(1, len(t)))]

    def insult(self, word: str) -> float:
        """Weight of the word or its stem, or 0."""
        return max(self.insults.get(word, 0.0), *(self.stems.get(word[:n], 0.0) for n in STEM_LENGTHS))

    def total(self, text: str | None) -> float:
        """Weight of all clauses of ``text``."""
        lowered = (text or "").lower()
        if not any(sign in lowered for sign in self._signs):
            return 0.0
        total, clause = 0.0, []
        for token in _TOKENS.findall(lowered):
            if token in _CLAUSE_ENDS:
                total += self.clause_weight(clause)
                clause = []
            else:
                clause.append(token)
        return total + self.clause_weight(clause)

    def clause_weight(self, clause: list[str]) -> float:
        context, weight, threat, target = "plain", 0.0, 0.0, False
        for word in clause:
            if insult := self.insult(word):
                weight += insult * SHARE_IN[context]
            elif word in TARGETS:
                target = True
            elif word in THREATS:
                threat = max(threat, THREAT_WEIGHT * SHARE_IN[context])
            else:
                kind = "negation" if word in NEGATIONS else "report" if word in REPORTS else ""
                context = CONTEXT_AFTER.get((context, kind), context)
        return (weight + threat) * AT_TARGET if target else weight

    def probability(self, total: np.ndarray, length: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-_measures(total, length) @ [self.intercept, self.slope, self.dilution]))


def held_out(doc_id: Column) -> Column:
    """A fixed quarter of the rows, never learned from."""
    return F.crc32(doc_id.cast("string")) % 4 == 2


def _words(text: str | None) -> list[str]:
    return [w for w in _TOKENS.findall((text or "").lower()) if w not in _CLAUSE_ENDS]


def _copy_keys(text: str | None) -> list[int]:
    """Smallest hashes of the text's three-word runs; near copies have most of them in common."""
    words = _words(text)
    runs = np.array([zlib.crc32(" ".join(words[i : i + 3]).encode()) for i in range(max(1, len(words) - 2))], np.uint64)
    return [int(((runs * np.uint64(2 * k + 1) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(16 + k)).min()) for k in range(COPY_KEYS)]


def _keyed(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        keys = pd.DataFrame([_copy_keys(t) for t in batch["text"]], columns=[f"copy_key_{k}" for k in range(COPY_KEYS)], dtype="int64")
        yield pd.concat([batch[["text", "toxic"]].reset_index(drop=True), keys], axis=1)


def _term_counts(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences of each word and each stem, which a * marks, in toxic and other texts: at most REPEATS of a text."""
    for batch in batches:
        counts: tuple[Counter, Counter] = Counter(), Counter()
        for text, toxic in zip(batch["text"], batch["toxic"], strict=True):
            words = Counter(_words(text))
            stems: Counter = Counter()
            for word, n_word in words.items():
                for n in STEM_LENGTHS:
                    if n <= len(word):
                        stems[word[:n] + "*"] += n_word
            counts[toxic].update({term: min(n_term, REPEATS) for term, n_term in (words | stems).items()})
        terms = list(counts[0] | counts[1])
        yield pd.DataFrame({"term": terms, "toxic": [counts[1][t] for t in terms], "clean": [counts[0][t] for t in terms]})


def _strongest(terms: dict[str, tuple[float, float]]) -> dict[str, float]:
    """Weights of the terms with the most evidence, leaving out those that begin or continue one of them."""
    chosen: dict[str, float] = {}
    for term, (_, weight) in sorted(terms.items(), key=lambda t: (-t[1][0], -len(t[0]), t[0])):
        letters = term.rstrip("*")
        if not any(letters.startswith(other.rstrip("*")) or other.startswith(letters) for other in chosen):
            chosen[term] = weight
    return chosen


def _measures(total: np.ndarray, length: np.ndarray) -> np.ndarray:
    """What the probability depends on: a constant, the total weight, and how long a text it is spread over."""
    return np.column_stack([np.ones(len(total)), np.log1p(total), np.log1p(length / 100) * (total > 0)])


def _curve(x: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression of the label on the measures, with a small ridge."""
    beta = np.zeros(x.shape[1])
    ridge = 0.01 * np.eye(len(beta))
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ beta))
        beta += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (toxic - p) - ridge @ beta)
    return beta


def fit(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Grammar:
    """A grammar learned from at most ``training_rows`` labelled texts, none of them held out.

    Without labelled texts every score is near 0 unless a text holds a threat.
    """
    known = (
        labels.where(F.col("toxic").isNotNull() & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(training_rows)
    )
    sample = saved(docs.select("doc_id", "text").join(F.broadcast(known), "doc_id").select("text", "toxic"), "labelled")
    # near copies count once, or their common words would pass for insults
    different = sample.mapInPandas(_keyed, "text string, toxic int, " + ", ".join(f"copy_key_{k} long" for k in range(COPY_KEYS)))
    for k in range(COPY_KEYS):
        different = different.dropDuplicates(["toxic", f"copy_key_{k}"])
    different = saved(different.select("text", "toxic"), "different")
    n = {r["toxic"]: r["n"] for r in different.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    n_toxic, n_clean = n.get(1, 0), n.get(0, 0)
    toxic, clean = F.col("toxic"), F.col("clean")
    by_chance = (toxic + clean) / (n_toxic + n_clean or 1)
    surprise = toxic * F.log(toxic / (by_chance * n_toxic)) + F.when(clean > 0, clean * F.log(clean / (by_chance * n_clean))).otherwise(0)
    counts = (
        different.mapInPandas(_term_counts, "term string, toxic long, clean long")
        .groupBy("term")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
        .where((toxic >= LEAST_COUNT) & (F.length("term") > 1))
        .withColumn("odds", F.log((toxic + 0.5) * (n_clean + 1) / ((clean + 0.5) * (n_toxic + 1))))
        .withColumn("surprise", 2 * surprise)
        .where((F.col("odds") > math.log(LEAST_ODDS)) & (F.col("surprise") >= EVIDENCE))
    )
    # the bounded sample bounds the number of terms
    weights = _strongest({r["term"]: (r["surprise"], r["odds"]) for r in counts.collect()})
    insults = {term: weight for term, weight in weights.items() if not term.endswith("*")}
    stems = {term[:-1]: weight for term, weight in weights.items() if term.endswith("*")}
    grammar = Grammar(insults, 0.0, 1.0, stems)
    rows = sample.select("toxic", weigh(grammar, F.col("text")).alias("total"), F.coalesce(F.length("text"), F.lit(0)).alias("length")).toPandas()
    if rows.empty:
        return Grammar({}, -6.0, 4.0)
    intercept, slope, dilution = _curve(_measures(rows["total"].to_numpy(), rows["length"].to_numpy()), rows["toxic"].to_numpy()).tolist()
    return Grammar(insults, intercept, slope, stems, dilution)


def weigh(grammar: Grammar, text: Column) -> Column:
    """Total weight of each text."""

    @F.pandas_udf("double")
    def total(texts: pd.Series) -> pd.Series:
        return pd.Series([grammar.total(t) for t in texts], dtype="float64")

    return total(text)


def score(grammar: Grammar, text: Column) -> Column:
    """Probability that a text is toxic; null and empty texts get that of a text without matches."""

    @F.pandas_udf("double")
    def probability(texts: pd.Series) -> pd.Series:
        totals, lengths = [grammar.total(t) for t in texts], [len(t or "") for t in texts]
        return pd.Series(grammar.probability(np.array(totals, "float64"), np.array(lengths, "float64")))

    return probability(text)


def scored_documents(spark, sf_dir: str, threshold: float = 0.3) -> DataFrame:
    """Every document with its score, from a grammar learned on the labelled ones that aren't held out."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    grammar = fit(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score(grammar, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= threshold).cast("int")
    )
