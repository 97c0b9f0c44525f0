"""Change points, typical courses, misspelled phrases and the table for release, on made-up rows."""

from __future__ import annotations

import itertools
import os
import random

import numpy as np

from cohortflow.operators.spellings import misspelled_pairs, spelling_groups
from cohortflow.plans import courses, prediction, release


def test_segments_equal_an_exhaustive_search():
    rng = np.random.default_rng(1)
    for _ in range(150):
        n = int(rng.integers(1, 9))
        y = rng.choice([0.0, 1.0, 1.0, 3.0], n) + rng.choice([0, 0.1], n)
        penalty = float(np.log(n))
        solutions = []
        for k in range(n):
            for cuts in itertools.combinations(range(1, n), k):
                edges = [0, *cuts, n]
                total = sum(((y[a:b] - y[a:b].mean()) ** 2).sum() for a, b in zip(edges, edges[1:])) + penalty * (k + 1)
                solutions.append((total, k, cuts))
        least = min(solutions)[0]
        want = min((k, cuts) for total, k, cuts in solutions if total <= least + 1e-9)
        assert courses.segments(y, penalty) == [0, *want[1]], (y, want)


def test_scaling_moves_no_cut():
    y = np.random.default_rng(2).lognormal(size=200)
    cuts = [courses.segments(np.log(y * factor), np.log(200)) for factor in (1, 7.5)]
    assert cuts[0] == cuts[1]


def test_planted_courses_are_found_and_the_likelihood_never_falls(spark):
    rng = np.random.default_rng(3)
    planted = np.array([[-0.5] * 7, [0.0] * 7, np.linspace(0, 1, 7), np.linspace(1.5, 0.5, 7)])
    of = rng.integers(0, 4, 400)
    y = planted[of] + 0.05 * rng.standard_normal((400, 7))
    y[rng.random((400, 7)) < 0.3] = np.nan
    y[:, 0] = planted[of, 0]
    place = np.argsort(np.argsort(np.nanmean(y, axis=1)))
    rows = [(v.tolist(), int(p), int(c == 3)) for v, p, c in zip(y, place, of, strict=True)]
    df = spark.createDataFrame(rows, "y array<double>, place long, outcome int").repartition(3)
    share, mean, outcome, likelihoods = courses.fitted_courses(df, 400)
    assert all(b >= a - 1e-9 for a, b in itertools.pairwise(likelihoods))
    order = [int(np.abs(mean - p).mean(axis=1).argmin()) for p in planted]
    assert sorted(order) == [0, 1, 2, 3] and np.abs(mean[order] - planted).max() < 0.05
    assert np.allclose(share[order], np.bincount(of) / 400, atol=0.02) and np.allclose(outcome[order], [0, 0, 0, 1], atol=0.02)


def test_misspelled_phrases_equal_a_comparison_of_all(spark):
    rng = random.Random(5)

    def wrong(text):
        i, c = rng.randrange(len(text)), rng.choice("ABE")
        return rng.choice([text[:i] + text[i + 1 :], text[:i] + c + text[i:], text[:i] + c + text[i + 1 :], text[:i] + text[i : i + 2][::-1] + text[i + 2 :]])

    phrases = {"HYPOTENSION", "HYPERTENSION", "SEPSIS", "SEPSSI", "ABABABAB", "BABABABA"}
    for _ in range(150):
        phrases.add(wrong(rng.choice(sorted(phrases))))

    def one_apart(a, b):
        if min(len(a), len(b)) < 8:
            return False
        a, b = sorted((a, b), key=len)
        if len(a) < len(b):
            return any(b[:i] + b[i + 1 :] == a for i in range(len(b)))
        off = [i for i in range(len(a)) if a[i] != b[i]]
        return len(off) == 1 or len(off) == 2 and off[1] == off[0] + 1 and a[off[0]] == b[off[1]] and a[off[1]] == b[off[0]]

    want = {(a, b) for a in phrases for b in phrases if len(a) == len(b) and a < b and one_apart(a, b) or len(a) != len(b) and abs(len(a) - len(b)) == 1 and a < b and one_apart(a, b)}
    df = spark.createDataFrame([(p,) for p in phrases], "phrase string")
    assert {tuple(r) for r in misspelled_pairs(df).collect()} == want
    group = {p: p for p in phrases}
    for _ in phrases:
        for a, b in want:
            group[a] = group[b] = min(group[a], group[b])
    assert dict(map(tuple, spelling_groups(df, lambda rows, name: rows.checkpoint()).collect())) == group


def test_nobody_stands_alone_in_the_shared_table(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = release.shareable_cohort(spark, folder)
    shared = rows.groupBy(*release.RANGES).count().collect()
    assert len(shared) > 5 and min(r["count"] for r in shared) >= release.LEAST
    assert all(r["age_low"] <= r["age_high"] and r["los_low"] <= r["los_high"] for r in shared)
    assert release.shareable_cohort(spark, folder, least=10_000).count() == 0


def test_groups_are_cut_where_the_smaller_part_is_largest():
    cells = np.array([[1, 20, 1], [1, 30, 1], [1, 40, 1], [2, 50, 1], [2, 50, 2]])
    groups = release.median_groups(cells, np.array([10, 10, 10, 9, 9]), 10)
    assert [sorted(np.flatnonzero(groups == g).tolist()) for g in groups] == [[0], [1], [2], [3, 4], [3, 4]]


def test_risks_rise_with_scores_and_match_the_observed_rate(spark, data_root):
    rows = prediction.calibrated_risk(spark, os.path.join(data_root, "sf0.01")).where("score is not null").orderBy("score").toPandas()
    assert (np.diff(rows["risk"]) >= -1e-12).all() and abs(rows["risk"].mean() - rows["next_48h"].mean()) < 1e-9
    assert (rows.groupby("score")["risk"].nunique() == 1).all()
