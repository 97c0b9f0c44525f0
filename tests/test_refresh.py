"""Merging by key: inserts, replacements (including NULL changes) and deletions, nothing on a re-merge."""

from __future__ import annotations

import datetime as dt
import os

from cohortflow.config import DEFAULT
from cohortflow.operators import audits, series as se
from cohortflow.plans import refresh, study
from cohortflow.plans.refresh import merge_by_key
from cohortflow.sources.inputs import table_path
from cohortflow.sources.schemas import INPUT_SCHEMAS
from cohortflow.sources.storage import default_output_dir
from tests.tables import rows_of


def test_merge_by_key(spark):
    schema = "icustay_id bigint, v double, s string"
    # Made-up saved and current rows.
    saved = spark.createDataFrame([(1, 1.0, "a"), (2, 2.0, None), (3, 3.0, "c"), (4, None, "d")], schema)
    current = spark.createDataFrame([(1, 1.0, "a"), (2, 2.0, "b"), (4, None, "d"), (5, 5.0, "e")], schema)
    merged, changes = merge_by_key(saved, current, "icustay_id", ["icustay_id", "v", "s"])
    assert rows_of(merged) == rows_of(current)
    assert rows_of(changes) == [(2, "replace"), (3, "delete"), (5, "insert")]
    again, none = merge_by_key(merged, current, "icustay_id", ["icustay_id", "v", "s"])
    assert rows_of(again) == rows_of(current) and none.count() == 0


def _copy(spark, source, folder, keep=None):
    """Input tables as files of their own, urine only where ``keep`` holds."""
    for name in INPUT_SCHEMAS:
        rows = spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(source, name))
        rows = rows.where(keep) if keep is not None and name == "urineoutput" else rows
        rows.write.parquet(table_path(folder, name))
    return folder


def test_merging_urine_again_changes_nothing(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "results")
    plain = rows_of(study.urine_series(spark, small_dir, out))
    assert rows_of(refresh.urine_series_upsert(spark, small_dir, out)) == plain
    assert rows_of(refresh.urine_series_upsert(spark, small_dir, out)) == plain
    assert rows_of(refresh.urine_series_upsert(spark, small_dir, os.path.join(scratch_dir, "nothing-saved"))) == plain


def test_saved_results_follow_their_input_and_settings(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "results")
    part = _copy(spark, small_dir, os.path.join(scratch_dir, "part"), "icustay_id % 2 = 0")
    whole = study.Study(spark, small_dir, out)
    want = rows_of(whole.run())
    versions = whole.store.versions("model_features")
    first = rows_of(study.Study(spark, part, out).run())
    assert first != want and first == rows_of(study.Study(spark, part, os.path.join(scratch_dir, "fresh")).run())
    older = study.Study(spark, small_dir, out, DEFAULT.with_(age_min=60.0))
    assert older.saved("cohort_demographics").where("age < 60").isEmpty()
    assert rows_of(study.Study(spark, small_dir, out).run()) == want
    assert whole.store.versions("model_features")[: len(versions)] == versions


def test_refresh_after_a_table_of_other_input(spark, small_dir, scratch_dir):
    out = os.path.join(scratch_dir, "results")
    part = _copy(spark, small_dir, os.path.join(scratch_dir, "part"), "icustay_id % 2 = 0")
    want = rows_of(refresh.feature_table_refresh(spark, small_dir, out))
    study.model_features(spark, part, out).count()
    assert rows_of(refresh.feature_table_refresh(spark, small_dir, out)) == want


def test_refresh_after_a_plain_run_touches_only_changed_stays(spark, small_dir, scratch_dir, monkeypatch):
    out = os.path.join(scratch_dir, "results")
    part = _copy(spark, small_dir, os.path.join(scratch_dir, "part"), "icustay_id % 9 > 0")
    study.study_run(spark, part, out)
    store = study.Study(spark, part, out).store
    versions = store.versions("model_features")
    refresh.feature_table_refresh(spark, part, out)
    assert store.versions("model_features") == versions
    built = []
    build = study.Study.build_model_features
    monkeypatch.setattr(study.Study, "build_model_features", lambda self, *tables: built.append(tables[0].count()) or build(self, *tables))
    got = rows_of(refresh.feature_table_refresh(spark, small_dir, out))
    assert len(built) == 1 and 0 < built[0] < len(got) / 2
    assert got == rows_of(study.model_features(spark, small_dir, os.path.join(scratch_dir, "fresh")))


def test_a_stopped_run_resumes(spark, small_dir, scratch_dir, monkeypatch):
    out = os.path.join(scratch_dir, "results")

    def stop(*_):
        raise RuntimeError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(study.Study, "build_creatinine_series", stop)
        try:
            study.study_run(spark, small_dir, out)
        except RuntimeError:
            pass
    store = study.Study(spark, small_dir, out).store
    done = {name: store.versions(name) for name in ("cohort_demographics", "urine_series")}
    assert all(len(v) == 1 for v in done.values()) and not store.exists("creatinine_series")
    study.study_run(spark, small_dir, out)
    assert {name: store.versions(name) for name in done} == done and store.exists("model_features")


def test_default_folders_differ_by_input_and_stay_the_same(spark):
    folders = {default_output_dir(spark, path) for path in ("/data/a_b", "/data/a/b", "/data/a/b/")}
    assert len(folders) == 2


def test_times_across_a_clock_change_and_an_infinite_value(spark):
    # Made-up charts around the night on which New York's clocks went forward in 2024.
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        start = dt.datetime(2024, 3, 10, 1, 30)
        later = start + dt.timedelta(minutes=60)
        stays = spark.createDataFrame([(1, start)], "icustay_id bigint, intime timestamp_ntz")
        rows = [(1, later, later + dt.timedelta(minutes=60), 1, 5.0, "mL"), (1, later, later, 1, float("inf"), "mL"), (1, start, later, 1, 2.0, "mL")]
        urine = spark.createDataFrame(rows, INPUT_SCHEMAS["urineoutput"])
        hours = rows_of(se.elapsed_hourly_urine_micro(urine, stays), "los_icu_hour")
        assert hours == [(0,), (1,)]
        assert rows_of(audits.late_arrival_audit(urine), "late_rows", "max_delay_minutes") == [(2, 60)]
        assert rows_of(se.hourly_urine(urine, stays), "los_icu_hour", "urineout") == [(0, 2.0), (1, float("inf"))]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
