"""Groups of phrases that differ by typing errors."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_LENGTH = 8  # characters; short phrases with one difference mostly mean different things


def one_error_apart(a: Column, b: Column) -> Column:
    """Whether one character inserted, deleted or replaced, or two neighbours swapped, makes ``b`` of ``a``."""
    swapped = lambda i: F.concat(F.substring(a, F.lit(1), i - 1), F.substring(a, i + 1, F.lit(1)), F.substring(a, i, F.lit(1)), F.substring(a, i + 2, F.length(a)))
    anywhere = F.exists(F.sequence(F.lit(1), F.length(a) - 1), lambda i: swapped(i) == b)
    return (F.levenshtein(a, b) == 1) | ((F.length(a) == F.length(b)) & (F.levenshtein(a, b) == 2) & anywhere)


def misspelled_pairs(phrases: DataFrame) -> DataFrame:
    """Pairs (a, b) of different phrases one error apart, a before b.

    Such phrases agree once the right character of each is left out, or of one of them.  Only phrases that meet
    in such a shortened form are compared.
    """
    long = phrases.where(F.length("phrase") >= LEAST_LENGTH).select("phrase").distinct()
    shortened = F.transform(F.sequence(F.lit(1), F.length("phrase")), lambda i: F.concat(F.substring("phrase", F.lit(1), i - 1), F.substring("phrase", i + 1, F.length("phrase"))))
    forms = long.select("phrase", F.explode(F.array_distinct(F.array_append(shortened, F.col("phrase")))).alias("form"))
    a, b = forms.withColumnRenamed("phrase", "a"), forms.withColumnRenamed("phrase", "b")
    return a.join(b, "form").where("a < b").select("a", "b").distinct().where(one_error_apart(F.col("a"), F.col("b")))


def spelling_groups(phrases: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Each different ``phrase`` with the first one that it is linked with, directly or through others, as ``group``.

    A round gives each phrase the smallest group among its neighbours'.  ``keep(rows, name)`` saves
    a result and reads it again.
    """
    pairs = misspelled_pairs(phrases)
    links = keep(pairs.union(pairs.select("b", "a")), "spelling_links")
    groups = keep(phrases.select("phrase", F.col("phrase").alias("group")).distinct(), "spelling_groups")
    while True:
        near = links.join(groups.select(F.col("phrase").alias("b"), "group"), "b").groupBy(F.col("a").alias("phrase")).agg(F.min("group").alias("near"))
        smallest = F.least("group", "near")
        step = keep(groups.join(near, "phrase", "left").select("phrase", smallest.alias("group"), (smallest < F.col("group")).alias("moved")), "spelling_groups")
        groups = step.select("phrase", "group")
        if step.where("moved").isEmpty():
            return groups
