"""Overlap detection by one window pass equals the pairwise definition on made-up stays,
including zero- and negative-length stays, equal times and missing outtimes."""

from __future__ import annotations

import datetime as dt
import random

from cohortflow.operators.audits import overlapping_stays

T0 = dt.datetime(2150, 1, 1)


def _pairwise(stays):
    out = {}
    for sid, subj, i, o in stays:
        out[sid] = o is not None and any(
            s2 != sid and subj2 == subj and o2 is not None and i2 < o and o2 > i
            for s2, subj2, i2, o2 in stays
        )
    return out


def test_window_pass_matches_pairwise_definition(spark):
    rng = random.Random(5)
    stays = []
    for sid in range(400):
        subj = rng.randrange(40)
        i = T0 + dt.timedelta(hours=rng.randrange(0, 60))
        kind = rng.random()
        if kind < 0.1:
            o = None
        elif kind < 0.2:
            o = i - dt.timedelta(hours=rng.randrange(0, 5))  # zero or negative length
        else:
            o = i + dt.timedelta(hours=rng.randrange(1, 12))
        stays.append((sid, subj, i, o))
    df = spark.createDataFrame(stays, "icustay_id bigint, subject_id bigint, intime timestamp_ntz, outtime timestamp_ntz")
    got = {r["icustay_id"]: r["overlaps_other"] for r in overlapping_stays(df).collect()}
    want = _pairwise(stays)
    for sid, flag in want.items():
        assert got.get(sid, False) == flag, sid
