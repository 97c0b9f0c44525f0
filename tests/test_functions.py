"""Column expressions: clock-hour offsets, exact rounding, body size, outcome flags."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cohortflow.functions import (
    body_mass_index,
    composite_outcome,
    elapsed_hour_offset,
    hour_offset,
    impute_weight,
    rounded_ratio,
)
from cohortflow.operators.features import day_index


def one(spark, expr, rows, schema):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_hour_offset_counts_clock_boundaries(spark):
    d = dt.datetime
    rows = [
        (d(2150, 1, 1, 10, 59), d(2150, 1, 1, 14, 0)),
        (d(2150, 1, 1, 10, 59), d(2150, 1, 1, 11, 1)),
        (d(2150, 1, 1, 10, 30), d(2150, 1, 1, 10, 59)),
        (d(2150, 1, 1, 10, 30), d(2149, 12, 31, 23, 59)),
        (d(2150, 3, 1, 0, 0), d(2150, 2, 28, 23, 0)),
        (d(2150, 1, 1, 10, 30), None),
    ]
    got = one(spark, hour_offset(F.col("b"), F.col("a")), rows, "a timestamp_ntz, b timestamp_ntz")
    assert got == [4, 1, 0, -11, -1, None]
    got = one(spark, elapsed_hour_offset(F.col("b"), F.col("a")), rows, "a timestamp_ntz, b timestamp_ntz")
    assert got == [3, 0, 0, -11, -1, None]


def test_hour_offset_ignores_session_time_zone(spark):
    rows = [(dt.datetime(2150, 3, 9, 1, 30), dt.datetime(2150, 3, 9, 3, 30))]
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = one(spark, hour_offset(F.col("b"), F.col("a")), rows, "a timestamp_ntz, b timestamp_ntz")
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
    assert got == [2]


def test_rounded_ratio_is_exact_and_half_away_from_zero(spark):
    rows = [(201, 200), (1005, 1000), (1, 3), (2, 3), (-201, 200), (5, 0), (None, 1)]
    got = one(spark, rounded_ratio(F.col("n"), F.col("d")), rows, "n bigint, d bigint")
    assert got == [1.01, 1.01, 0.33, 0.67, -1.01, None, None]


def test_body_mass_index_guards_and_rounds(spark):
    rows = [(80.0, 200.0), (None, 200.0), (80.0, 0.0), (-1.0, 170.0), (70.0, 175.0), (float("nan"), 170.0)]
    got = one(spark, body_mass_index(F.col("w"), F.col("h")), rows, "w double, h double")
    assert got == [20.0, None, None, None, 22.86, None]


def test_impute_weight_replaces_instead_of_clamping(spark):
    rows = [(None,), (19.9,), (20.0,), (310.0,), (310.5,), (65.0,)]
    got = one(spark, impute_weight(F.col("w")), rows, "w double")
    assert got == [79.0, 79.0, 20.0, 310.0, 79.0, 65.0]


def test_composite_outcome_treats_unknown_death_as_positive(spark):
    rows = [(0, 0), (1, 0), (0, 1), (0, None), (None, 0)]
    got = one(spark, composite_outcome(F.col("a"), F.col("b")), rows, "a bigint, b bigint")
    assert got == [0, 1, 1, 1, 1]


def test_day_index_puts_early_hours_in_day_one(spark):
    rows = [(-40,), (0,), (24,), (25,), (48,), (49,), (168,)]
    got = one(spark, day_index(F.col("h")), rows, "h bigint")
    assert got == [1, 1, 1, 2, 2, 3, 7]
