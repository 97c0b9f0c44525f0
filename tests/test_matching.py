"""Matching against a plain walk through all pairs, on made-up stays."""

from __future__ import annotations

import random

from cohortflow.operators.matching import matched_pairs


def test_pairs_equal_a_walk_through_all_of_them(spark):
    rng = random.Random(6)
    stays = [(i, rng.random() < 0.4, rng.choice("FM"), rng.randint(20, 34), rng.randint(60, 70), rng.randint(0, 60)) for i in rng.sample(range(10_000), 260)]
    possible = sorted(
        (abs(d[3] - c[3]) + abs(d[4] - c[4]), d[0], c[0])
        for d in stays if d[1] for c in stays if not c[1] and c[2] == d[2] and c[5] >= d[5] and abs(d[3] - c[3]) + abs(d[4] - c[4]) <= 5
    )
    used, want = set(), set()
    for distance, d, c in possible:
        if not {d, c} & used:
            used |= {d, c}
            want.add((d, c, distance))
    df = spark.createDataFrame(stays, "icustay_id long, dialysed boolean, gender string, x long, y long, hour long")
    got = [tuple(r) for r in matched_pairs(df, ["gender"], 5, lambda rows, name: rows.checkpoint()).collect()]
    assert len(got) == len(want) and set(got) == want
    assert {distance for *_, distance in want} >= {0, 1, 2, 3}
    assert matched_pairs(df.where("dialysed"), ["gender"], 5, lambda rows, name: rows.checkpoint()).count() == 0
