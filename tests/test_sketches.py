"""Approximate summaries stay within their stated error of the exact values (computed in DuckDB)."""

from __future__ import annotations

import os

import pytest

from cohortflow.plans import sketches, study_sql
from tests.sqlcheck import duck_rows


def _assert_rank(values, reported, target, error):
    """The reported value is a group value whose rank range (ties spanning several
    ranks) comes within ``error`` of ``target``."""
    below = sum(1 for v in values if v < reported)
    upto = sum(1 for v in values if v <= reported)
    assert reported in values
    assert below - error <= target <= upto + error, (reported, below, upto, target)


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_hourly_urine_quantiles_within_rank_error(spark, data_root, data_set):
    input_dir = os.path.join(data_root, data_set)
    got = {r["first_careunit"]: r for r in sketches.hourly_urine_quantiles_approx(spark, input_dir).collect()}
    _, rows = duck_rows(
        input_dir,
        """
        select cu.first_careunit, sum(u.value) as v
        from urineoutput u join icustay_detail d on d.icustay_id = u.icustay_id
        left join icustays cu on cu.icustay_id = u.icustay_id
        where u.value > 0 and u.charttime is not null
        group by u.icustay_id, cu.first_careunit, date_diff('hour', d.intime, u.charttime)
        """,
    )
    groups: dict = {}
    for unit, v in rows:
        groups.setdefault(unit, []).append(v)
    assert set(got) == set(groups)
    for unit, values in groups.items():
        n = len(values)
        assert got[unit]["n"] == n
        for q, col in ((0.1, "p10"), (0.5, "p50"), (0.9, "p90")):
            _assert_rank(values, got[unit][col], q * n, 0.01 * n + 1)


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_feature_deciles_within_rank_error(spark, data_root, data_set, scratch_dir):
    input_dir = os.path.join(data_root, data_set)
    got = sketches.feature_deciles_approx(spark, input_dir, scratch_dir).collect()
    _, table = duck_rows(input_dir, study_sql.MODEL_FEATURES_SQL)
    cols, _ = duck_rows(input_dir, study_sql.MODEL_FEATURES_SQL + " limit 0")
    by_feature: dict = {}
    for r in got:
        by_feature.setdefault(r["feature"], []).append(r)
    for feature, rows in by_feature.items():
        values = [t[cols.index(feature)] for t in table if t[cols.index(feature)] is not None]
        n = len(values)
        rows.sort(key=lambda r: r["decile"])
        assert [r["decile"] for r in rows] == list(range(1, 10))
        assert all(r["n"] == n for r in rows)
        assert [r["value"] for r in rows] == sorted(r["value"] for r in rows)
        for r in rows:
            _assert_rank(values, r["value"], r["decile"] * n / 10, 0.01 * n + 1)


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
def test_stays_per_day_within_five_percent(spark, data_root, data_set):
    input_dir = os.path.join(data_root, data_set)
    got = {r["chart_date"]: r for r in sketches.charting_stays_per_day_approx(spark, input_dir).collect()}
    _, rows = duck_rows(
        input_dir,
        """
        select charttime::DATE as d, count(distinct icustay_id) as stays, count(*) as rows
        from urineoutput where icustay_id is not null and charttime is not null group by 1
        """,
    )
    assert set(got) == {d for d, _, _ in rows}
    for d, stays, n in rows:
        assert got[d]["rows"] == n
        assert abs(got[d]["stays"] - stays) <= 0.05 * stays + 0.5


