"""Stream-maintained hourly urine on made-up files: late files, a restart and a retried batch
give the batch result, with nothing lost or counted twice."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cohortflow.operators import series as se
from cohortflow.sources.schemas import INPUT_SCHEMAS
from cohortflow.sources.storage import COMMIT_MARKER, _FileSystem
from cohortflow.streaming import incremental as inc, parts, silence
from tests.tables import rows_of

T0 = dt.datetime(2150, 1, 1, 10, 30)


def _urine(rows):
    # Made-up charts: (stay, hours after 10:30, value); storetime follows charttime by 5 minutes.
    out = []
    for stay, h, v in rows:
        ct = None if h is None else T0 + dt.timedelta(hours=h)
        st = None if ct is None else ct + dt.timedelta(minutes=5)
        out.append((stay, ct, st, 40055, v, "mL"))
    return out


def test_hourly_urine_stream_survives_restart_and_retry(spark, scratch_dir):
    stays = spark.createDataFrame(
        [(1, T0), (2, T0 + dt.timedelta(hours=2))], "icustay_id bigint, intime timestamp_ntz"
    )
    first = _urine([(1, 0.2, 100.0), (1, 0.2, 100.0), (1, 1.5, 50.0), (2, 3.0, 20.0), (9, 1.0, 5.0)])
    late = _urine([(1, 0.4, 25.0), (1, None, 7.0), (2, 3.1, -4.0), (2, 3.2, 0.0), (None, 1.0, 3.0)])
    schema = INPUT_SCHEMAS["urineoutput"]
    src, table, ckpt = (os.path.join(scratch_dir, n) for n in ("events", "totals", "checkpoint"))

    spark.createDataFrame(first, schema).coalesce(1).write.parquet(src)
    inc.start_hourly_urine(spark, src, stays, table, ckpt).awaitTermination()
    spark.createDataFrame(late, schema).coalesce(1).write.mode("append").parquet(src)
    inc.start_hourly_urine(spark, src, stays, table, ckpt).awaitTermination()
    # A retried batch changes nothing.
    inc.HOURLY_URINE.add(se.hourly_urine_micro(spark.createDataFrame(late, schema), stays), 1, table)
    stored = inc.HOURLY_URINE.rows(spark, table)
    assert stored.count() == stored.select(*inc.STAY_HOUR).distinct().count()

    got = rows_of(inc.hourly_urine_result(spark, table))
    want = rows_of(se.hourly_urine(spark.createDataFrame(first + late, schema), stays))
    assert got == want
    assert (1, 0, 225.0) in got and (1, None, 7.0) in got and (2, 1, 20.0) in got


def test_each_eligible_stay_is_emitted_once(spark, scratch_dir):
    stays = spark.createDataFrame([(1, T0), (2, T0)], "icustay_id bigint, intime timestamp_ntz")
    src, table, ckpt = (os.path.join(scratch_dir, n) for n in ("events", "hours", "checkpoint"))
    for rows in ([(1, 0.1, 5.0), (1, 1.5, 5.0), (2, 0.1, 5.0)], [(1, 2.5, 5.0), (2, 0.2, 5.0)], [(2, 3.0, 5.0)]):
        spark.createDataFrame(_urine(rows), INPUT_SCHEMAS["urineoutput"]).coalesce(1).write.mode("append").parquet(src)
        inc.start_urine_eligibility(spark, src, stays, table, ckpt).awaitTermination()
    emitted = inc.emitted_stays(spark, table)
    assert rows_of(emitted, "icustay_id", "batch_id") == [(1, 0), (2, 2)]
    stored = T0 + dt.timedelta(minutes=5)
    assert rows_of(inc.urine_eligibility_result(spark, table)) == [
        (1, stored + dt.timedelta(hours=1.5)), (2, stored + dt.timedelta(hours=3))
    ]


def test_a_stay_eligible_by_charts_without_storetime_is_emitted(spark, scratch_dir):
    stays = spark.createDataFrame([(1, T0)], "icustay_id bigint, intime timestamp_ntz")
    src, table, ckpt = (os.path.join(scratch_dir, n) for n in ("events", "hours", "checkpoint"))
    rows = [(1, T0 + dt.timedelta(hours=h), None, 40055, 5.0, "mL") for h in (0, 1, 2)]
    spark.createDataFrame(rows, INPUT_SCHEMAS["urineoutput"]).coalesce(1).write.parquet(src)
    inc.start_urine_eligibility(spark, src, stays, table, ckpt).awaitTermination()
    assert rows_of(inc.emitted_stays(spark, table)) == [(1, None, 0)]


def test_parts_merge_to_the_same_totals_as_all_batches(spark, scratch_dir):
    table = parts.StreamTable(("k",), {"n": F.sum, "least": F.min})
    want = {}
    for batch in range(19):
        rows = [(k, batch + k, batch * k) for k in range(batch % 4)]
        for k, n, least in rows:
            old = want.get(k, (0, least))
            want[k] = (old[0] + n, min(old[1], least))
        for _ in range(2):  # each batch arrives twice
            table.add(spark.createDataFrame(rows, "k long, n long, least long").coalesce(1), batch, scratch_dir)
    assert rows_of(table.rows(spark, scratch_dir)) == sorted((k, *v) for k, v in want.items())
    assert {"batches-8-0", "batches-8-8"} <= set(os.listdir(scratch_dir))


def _hourly_urine(spark, stays, *places):
    inc.start_hourly_urine(spark, places[0], stays, *places[1:], max_files_per_trigger=1).awaitTermination()
    return inc.hourly_urine_result(spark, places[1])


def _eligibility(spark, stays, *places):
    inc.start_urine_eligibility(spark, places[0], stays, *places[1:], max_files_per_trigger=1).awaitTermination()
    emitted = inc.emitted_stays(spark, places[1]).select("icustay_id")
    return inc.urine_eligibility_result(spark, places[1]).join(emitted, "icustay_id")


def _creatinine(spark, stays, *places):
    inc.start_hourly_creatinine(spark, places[0], stays, *places[1:], max_files_per_trigger=1).awaitTermination()
    return inc.hourly_creatinine_result(spark, places[1])


def _alerts(spark, stays, *places):
    inc.start_injury_alerts(spark, places[0], stays, *places[1:], max_files_per_trigger=1).awaitTermination()
    return inc.injury_alerts_result(spark, places[1])


def _dialysis(spark, stays, *places):
    inc.start_first_dialysis(spark, *places, max_files_per_trigger=1).awaitTermination()
    return inc.first_dialysis_result(spark, places[1], stays)


def _silence(spark, stays, *places):
    silence.start_silence_alerts(spark, places[0], stays, *places[1:], max_files_per_trigger=1).awaitTermination()
    return silence.raised_alerts(spark, places[1]).drop("batch_id").union(silence.silence_alerts_result(spark, places[1], stays))


STREAMS = {
    "hourly urine": (_hourly_urine, "urineoutput"),
    "urine eligibility": (_eligibility, "urineoutput"),
    "silence alerts": (_silence, "urineoutput"),
    "hourly creatinine": (_creatinine, "pivoted_lab"),
    "injury alerts": (_alerts, "pivoted_lab"),
    "first dialysis": (_dialysis, "pivoted_rrt"),
}


@pytest.mark.parametrize("name", sorted(STREAMS))
def test_a_stop_before_any_commit_changes_nothing(spark, small_dir, scratch_dir, monkeypatch, name):
    run, table = STREAMS[name]
    stays = spark.read.parquet(f"{small_dir}/icustay_detail.parquet")
    events = os.path.join(scratch_dir, "events")
    spark.read.parquet(f"{small_dir}/{table}.parquet").repartition(2, "charttime").write.parquet(events)
    want = rows_of(run(spark, stays, events, f"{scratch_dir}/whole", f"{scratch_dir}/whole-checkpoint"))

    write, left = _FileSystem.write_text, {"commits": 0}

    def stopped(self, path, text):
        if path.endswith(COMMIT_MARKER):
            left["commits"] += 1
            if left["commits"] == stop_at:
                raise OSError("stopped before the commit")
        return write(self, path, text)

    monkeypatch.setattr(_FileSystem, "write_text", stopped)
    places = events, f"{scratch_dir}/stopped", f"{scratch_dir}/stopped-checkpoint"
    for stop_at in (2, 3):  # every run gets at least one commit further
        left["commits"] = 0
        try:
            run(spark, stays, *places)
        except StreamingQueryException:
            pass
    stop_at = 0
    assert rows_of(run(spark, stays, *places)) == want


def test_silence_alerts_follow_the_clock_and_late_charts(spark, scratch_dir):
    stays = spark.createDataFrame(
        [(1, T0, T0 + dt.timedelta(hours=60)), (2, T0 + dt.timedelta(hours=1), None), (3, T0, T0 + dt.timedelta(hours=5))],
        "icustay_id bigint, intime timestamp_ntz, outtime timestamp_ntz",
    )
    src, table, ckpt = (os.path.join(scratch_dir, n) for n in ("events", "times", "checkpoint"))

    def after(rows):
        spark.createDataFrame(_urine(rows), INPUT_SCHEMAS["urineoutput"]).coalesce(1).write.mode("append").parquet(src)
        silence.start_silence_alerts(spark, src, stays, table, ckpt).awaitTermination()
        hours = lambda time: None if time is None else (time - T0).total_seconds() / 3600
        return [(i, hours(since), hours(again)) for i, since, again in rows_of(silence.raised_alerts(spark, table), "icustay_id", "silent_since", "urine_again")]

    assert after([(1, 4, 5.0), (1, 4, 5.0), (1, 6, 0.0)]) == []
    assert after([(1, 9, 5.0)]) == [(2, 1, None)]  # stay 2 has no charts; its six hours ran out
    assert after([(2, 20, 5.0), (None, 40, 5.0)]) == [(1, 9, None), (2, 1, 20)]  # and those of stay 1 without a new chart
    assert after([(1, 14, 5.0), (2, 5, 5.0), (2, 11, 5.0), (1, None, 5.0)]) == [(1, 14, None), (2, 11, 20)]  # late charts
    assert after([(1, 20, 5.0)]) == [(2, 11, 20)]  # six hours exactly, and a new clock would be needed for 20 + 6


def test_silences_equal_a_plain_search(spark):
    rng = random.Random(3)
    stays = [(i, T0, rng.choice([None, T0 + dt.timedelta(hours=rng.randint(0, 40))])) for i in range(40)]
    times = {i: {start + dt.timedelta(hours=rng.randint(0, 40)) for _ in range(rng.randint(0, 5))} for i, start, _ in stays}
    inside = [(i, t) for i, _, end in stays for t in times[i] if end is None or t <= end]
    want = []
    for i, start, end in stays:
        own = sorted({start} | {t for j, t in inside if j == i})
        for t in own:
            due = t + dt.timedelta(hours=6)
            if not any(t < other <= due for other in own) and (end is None or end >= due):
                want.append((i, t, due, min((other for other in own if other > t), default=None)))
    got = silence.silences(
        spark.createDataFrame(inside, "icustay_id bigint, charttime timestamp_ntz"),
        spark.createDataFrame(stays, "icustay_id bigint, intime timestamp_ntz, outtime timestamp_ntz"),
    )
    assert rows_of(got) == sorted(want, key=repr)


def test_silence_alerts_send_no_stays_to_every_task(spark, scratch_dir, monkeypatch):
    # Made-up charts; the stays are read from a file, whose small size would allow a broadcast.
    src, table, ckpt, path = (os.path.join(scratch_dir, n) for n in ("events", "times", "checkpoint", "stays"))
    spark.createDataFrame([(1, T0, None)], "icustay_id bigint, intime timestamp_ntz, outtime timestamp_ntz").write.parquet(path)
    spark.createDataFrame(_urine([(1, 1.0, 5.0), (1, 9.0, 5.0)]), INPUT_SCHEMAS["urineoutput"]).write.parquet(src)
    raised, plans = silence.RAISED, []

    class Seen:
        def add(self, rows, *place):
            plans.append(rows._jdf.queryExecution().executedPlan().toString())
            raised.add(rows, *place)

    monkeypatch.setattr(silence, "RAISED", Seen())
    silence.start_silence_alerts(spark, src, spark.read.parquet(path), table, ckpt).awaitTermination()
    assert len(plans) == 1 and "SortMergeJoin" in plans[0] and "BroadcastHashJoin" not in plans[0]
    assert not [name for name in os.listdir(f"{table}-raised/checked") if name.startswith("_staged")]
