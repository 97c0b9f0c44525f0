"""Running totals computed in quantile ranges equal brute-force prefix sums, whatever the
number of ranges."""

from __future__ import annotations

import random

import pytest

from cohortflow.operators.evaluation import auc, running_totals
from tests.tables import rows_of


@pytest.mark.parametrize("pieces", [1, 3, 256])
def test_running_totals_match_prefix_sums(spark, pieces):
    rng = random.Random(pieces)
    # Made-up counts: one row per (feature, value), a negative value included.
    rows = [(f, float(v), rng.randrange(0, 5), rng.randrange(0, 5)) for f in ("a", "b", "c") for v in range(-3, 60)]
    df = spark.createDataFrame(rows, "feature string, value double, pos bigint, neg bigint")
    got = rows_of(running_totals(df, ["feature"], "value", ["pos", "neg"], pieces=pieces))
    want = sorted(
        (
            (f, v, p, n, sum(p2 for f2, v2, p2, _ in rows if f2 == f and v2 <= v), sum(n2 for f2, v2, _, n2 in rows if f2 == f and v2 <= v))
            for f, v, p, n in rows
        ),
        key=repr,
    )
    assert got == want


def test_auc_matches_pair_counting(spark):
    rng = random.Random(11)
    # Made-up scored stays with many tied values.
    stays = [(rng.choice(["x", "y"]), float(rng.randrange(0, 8)), rng.random() < 0.3) for _ in range(300)]
    counts: dict = {}
    for f, v, positive in stays:
        c = counts.setdefault((f, v), [0, 0])
        c[0 if positive else 1] += 1
    df = spark.createDataFrame([(f, v, p, n) for (f, v), (p, n) in counts.items()], "feature string, value double, pos bigint, neg bigint")
    got = {r["feature"]: r for r in auc(df, ["x", "y", "z"]).collect()}
    for f in ("x", "y"):
        pos = [v for g, v, p in stays if g == f and p]
        neg = [v for g, v, p in stays if g == f and not p]
        wins = sum(1.0 if a > b else 0.5 if a == b else 0.0 for a in pos for b in neg)
        assert got[f]["n_pos"] == len(pos) and got[f]["n_neg"] == len(neg)
        assert abs(got[f]["auc"] - wins / (len(pos) * len(neg))) < 1e-12
    assert got["z"]["n_pos"] == 0 and got["z"]["auc"] is None
