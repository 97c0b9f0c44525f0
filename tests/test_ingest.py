"""Urine ingest on made-up raw files: reasons in rule order, repeats kept once, re-runs
change nothing, and files with other column types are rejected."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from cohortflow.sources import ingest as ig
from cohortflow.sources.schemas import INPUT_SCHEMAS, column_names
from cohortflow.sources.storage import TableStore
from tests.tables import rows_of

T = dt.datetime(2150, 1, 1, 10, 0)


def test_urine_ingest_reasons_repeats_and_rerun(spark, scratch_dir):
    stays = spark.createDataFrame([(1,), (2,)], "icustay_id bigint")
    # Made-up raw charts, some deliberately unusable.
    raw = [
        (1, T, T, 1, 100.0, "mL"),
        (1, T, T, 1, 100.0, "mL"),  # exact repeat
        (2, T, T, 1, -5.0, "ml"),  # negative values are usable
        (None, None, None, 1, None, "mL"),  # null_stay comes first
        (7, None, T, 1, 10.0, "mL"),  # unknown_stay before null_time
        (1, None, None, 1, 10.0, "mL"),
        (2, T, T, 1, float("nan"), "mL"),
        (2, T, T, 1, float("inf"), "mL"),
    ]
    raw_path = os.path.join(scratch_dir, "raw")
    spark.createDataFrame(raw, INPUT_SCHEMAS["urineoutput"]).coalesce(1).write.parquet(raw_path)
    store = TableStore(spark, os.path.join(scratch_dir, "ingest"))

    clean = rows_of(ig.ingest_urine(spark, raw_path, stays, store))
    reasons = sorted(r["reason"] for r in store.load("urineoutput", "quarantine").collect())
    assert clean == sorted([(1, T, T, 1, 100.0, "mL"), (2, T, T, 1, -5.0, "ml")], key=repr)
    assert reasons == ["null_stay", "null_time", "null_value", "null_value", "unknown_stay"]

    again = rows_of(ig.ingest_urine(spark, raw_path, stays, store))
    assert again == clean
    assert store.load("urineoutput", "quarantine").count() == 5
    assert not [name for name in os.listdir(store.table_dir("urineoutput")) if name.startswith("_staged")]


def test_ingest_rejects_other_column_types(spark, scratch_dir):
    raw_path = os.path.join(scratch_dir, "raw_strings")
    spark.createDataFrame(
        [("1", T, T, 1, 1.0, "mL")],
        "icustay_id string, charttime timestamp_ntz, storetime timestamp_ntz, itemid bigint, value double, valueuom string",
    ).write.parquet(raw_path)
    stays = spark.createDataFrame([(1,)], "icustay_id bigint")
    with pytest.raises(TypeError):
        ig.ingest_urine(spark, raw_path, stays, TableStore(spark, scratch_dir))


def test_ingest_rejects_one_file_with_another_type(spark, scratch_dir):
    raw_path = os.path.join(scratch_dir, "raw_mixed")
    good = spark.createDataFrame([(1, T, T, 1, 200.1, "mL")], INPUT_SCHEMAS["urineoutput"])
    good.write.parquet(raw_path)
    good.withColumn("value", good["value"].cast("float")).write.mode("append").parquet(raw_path)
    with pytest.raises(TypeError):
        ig.ingest_urine(spark, raw_path, spark.createDataFrame([(1,)], "icustay_id bigint"), TableStore(spark, scratch_dir))


def test_ingest_without_usable_rows_gives_an_empty_table(spark, scratch_dir):
    # Made-up charts of stays that no table knows.
    raw_path = os.path.join(scratch_dir, "raw_unknown")
    spark.createDataFrame([(7, T, T, 1, 5.0, "mL")], INPUT_SCHEMAS["urineoutput"]).write.parquet(raw_path)
    store = TableStore(spark, os.path.join(scratch_dir, "ingest"))
    clean = ig.ingest_urine(spark, raw_path, spark.createDataFrame([(1,)], "icustay_id bigint"), store)
    assert clean.columns == column_names("urineoutput") and clean.count() == 0
    assert [r["reason"] for r in store.load("urineoutput", "quarantine").collect()] == ["unknown_stay"]


def test_many_charts_of_a_day_are_written_by_several_tasks(spark, scratch_dir):
    # Made-up charts of one stay and day, in a small raw file.
    raw_path = os.path.join(scratch_dir, "raw_many")
    n = 600_000
    row = [F.lit(1).cast("bigint"), F.lit(T).cast("timestamp_ntz"), F.lit(T).cast("timestamp_ntz"), F.lit(1).cast("bigint"), F.col("id").cast("double"), F.lit("mL")]
    charts = spark.range(n).select(*[c.alias(name) for c, name in zip(row, column_names("urineoutput"), strict=True)])
    charts.coalesce(1).write.parquet(raw_path)
    clean = ig.ingest_urine(spark, raw_path, spark.createDataFrame([(1,)], "icustay_id bigint"), TableStore(spark, os.path.join(scratch_dir, "ingest")))
    written = [r["count"] for r in clean.groupBy(F.input_file_name()).count().collect()]
    assert sum(written) == n
    assert max(written) < 400_000  # a task holds its rows in memory


def test_labs_and_dialysis_quarantine(spark, scratch_dir):
    # Made-up draws and dialysis rows; admission 9 and stay 9 are unknown.
    admissions = spark.createDataFrame([(10,)], "hadm_id bigint")
    stays = spark.createDataFrame([(1, 11)], "icustay_id bigint, hadm_id bigint")
    store = TableStore(spark, os.path.join(scratch_dir, "ingest"))
    names = column_names("pivoted_lab")
    labs = [{"hadm_id": 10, "charttime": T}, {"hadm_id": 11, "charttime": T}, {"hadm_id": 9, "charttime": T}, {"hadm_id": 9}]
    path = os.path.join(scratch_dir, "labs")
    spark.createDataFrame([tuple(r.get(n) for n in names) for r in labs], INPUT_SCHEMAS["pivoted_lab"]).write.parquet(path)
    assert rows_of(ig.ingest_labs(spark, path, admissions, stays, store), "hadm_id") == [(10,), (11,)]
    assert rows_of(store.load("pivoted_lab", "quarantine"), "reason") == [("null_time",), ("unknown_admission",)]
    names = column_names("pivoted_rrt")
    path = os.path.join(scratch_dir, "rrt")
    rows = [{"icustay_id": 1, "dialysis_present": 1}, {"icustay_id": 9, "charttime": T, "dialysis_present": 1}]
    spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], INPUT_SCHEMAS["pivoted_rrt"]).write.parquet(path)
    assert rows_of(ig.ingest_rrt(spark, path, stays, store), "icustay_id") == [(1,)]
    assert rows_of(store.load("pivoted_rrt", "quarantine"), "reason") == [("unknown_stay",)]


def _rows_broadcast(plan) -> int:
    """Rows that the broadcasts of an executed plan sent."""
    if plan.nodeName() == "AdaptiveSparkPlan":
        return _rows_broadcast(plan.executedPlan())
    if plan.nodeName().endswith("QueryStage"):
        return _rows_broadcast(plan.plan())
    if plan.nodeName() == "BroadcastExchange":
        return plan.metrics().apply("numOutputRows").value()
    return sum(_rows_broadcast(plan.children().apply(i)) for i in range(plan.children().size()))


def test_each_known_id_is_sent_once(spark):
    rows = spark.createDataFrame([(1, 5), (1, 5), (None, 6), (400, 7)], "icustay_id bigint, value int")
    known = spark.range(300).union(spark.range(300)).toDF("id")
    flagged = ig.known_flag(rows, "icustay_id", known, "known")
    assert sorted(flagged.select("value", "known").collect()) == [(5, True), (5, True), (6, False), (7, False)]
    executed = flagged._jdf.queryExecution()
    executed.executedPlan().executeCollect()
    assert _rows_broadcast(executed.executedPlan()) == 0  # the ids are as many as the stays
