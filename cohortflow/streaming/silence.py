"""Alerts for ICU stays that have had no urine charted for some hours, from a stream of urine charts.

The stream's clock is the latest chart time read so far of any stay.  Each batch works out anew the
alerts of the stays that it has charts of, so a late chart withdraws or changes an alert.  It also
looks at the stays without new charts whose hours have run out since the batch before: their alerts
are raised then, not when their next chart comes.  Only patients still in the ICU are looked at for that.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortflow.functions.numeric import positive
from cohortflow.sources.storage import TableStore
from cohortflow.streaming.incremental import start_stream
from cohortflow.streaming.parts import StreamTable

SILENT_HOURS = 6

CHART_TIMES = StreamTable(("icustay_id", "charttime"), {})
LAST_TIMES = StreamTable(("icustay_id",), {"last_time": F.max})
RAISED = StreamTable(("icustay_id",), {"latest": F.max})


def silences(times: DataFrame, stays: DataFrame, hours: int = SILENT_HOURS) -> DataFrame:
    """Times after which a stay had no urine charted for ``hours`` hours, while still in the ICU.

    ``times`` (icustay_id, charttime) are different times within the stays; ICU admission counts
    as one more.  Columns: icustay_id, silent_since, alert_at, urine_again (NULL if never).
    """
    window = F.expr(f"interval {hours} hours")
    every = times.select("icustay_id", F.col("charttime").alias("silent_since")).union(stays.select("icustay_id", "intime")).distinct()
    following = F.lead("silent_since").over(Window.partitionBy("icustay_id").orderBy("silent_since"))
    alert = F.col("silent_since") + window
    return (
        every.withColumns({"urine_again": following, "alert_at": alert})
        .where(F.col("urine_again").isNull() | (F.col("urine_again") > F.col("alert_at")))
        .join(stays.select("icustay_id", "outtime"), "icustay_id")
        .where(F.col("outtime").isNull() | (F.col("outtime") >= F.col("alert_at")))
        .select("icustay_id", "silent_since", "alert_at", "urine_again")
    )


def _chart_times(charts: DataFrame, stays: DataFrame) -> DataFrame:
    """Different times within each stay at which urine was charted."""
    time = F.col("charttime")
    return (
        charts.where(time.isNotNull() & positive(F.col("value")))
        .select("icustay_id", "charttime")
        .distinct()
        .join(stays, "icustay_id")
        .where((time >= F.col("intime")) & (F.col("outtime").isNull() | (time <= F.col("outtime"))))
        .select("icustay_id", "charttime")
    )


def start_silence_alerts(
    spark: SparkSession,
    events_dir: str,
    stays: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Process the urine files present in ``events_dir`` and raise the alerts due by the stream's clock.

    ``stays`` (icustay_id, intime, outtime) is static.  :func:`raised_alerts` reads what was raised.
    """
    stays = stays.select("icustay_id", "intime", "outtime").hint("merge")  # too many to broadcast in every batch
    last_dir, raised_dir = f"{table_dir}-last", f"{table_dir}-raised"

    def clock(end: int):
        return LAST_TIMES.rows(spark, last_dir, 0, end).agg(F.max("last_time")).first()[0] if end else None

    def merge(batch: DataFrame, n: int) -> None:
        CHART_TIMES.add(_chart_times(batch, stays), n, table_dir)
        new = CHART_TIMES.rows(spark, table_dir, n, n + 1)
        LAST_TIMES.add(new.groupBy("icustay_id").agg(F.max("charttime").alias("last_time")), n, last_dir)
        before, now = (F.lit(time).cast("timestamp_ntz") for time in (clock(n), clock(n + 1)))
        due = F.coalesce("last_time", "intime") + F.expr(f"interval {SILENT_HOURS} hours")
        ran_out = (
            stays.where(F.col("outtime").isNull() | before.isNull() | (F.col("outtime") > before))
            .join(LAST_TIMES.rows(spark, last_dir, 0, n + 1), "icustay_id", "left")
            .where((due <= now) & (before.isNull() | (due > before)))
        )
        checked = stays.join(new.select("icustay_id").union(ran_out.select("icustay_id")), "icustay_id", "left_semi")
        with TableStore(spark, raised_dir).staged(checked, "checked") as checked:
            checked = checked.hint("merge")
            alerts = (
                silences(CHART_TIMES.rows(spark, table_dir, 0, n + 1).join(checked, "icustay_id", "left_semi"), checked)
                .where(F.col("alert_at") <= now)
                .groupBy("icustay_id")
                .agg(F.collect_list(F.struct("silent_since", "alert_at", "urine_again")).alias("alerts"))
            )
            latest = F.struct(F.lit(n).alias("batch_id"), "alerts").alias("latest")  # no alerts withdraws earlier ones
            RAISED.add(checked.join(alerts, "icustay_id", "left").select("icustay_id", latest), n, raised_dir)

    return start_stream(spark, "urineoutput", events_dir, checkpoint_dir, merge, max_files_per_trigger)


def raised_alerts(spark: SparkSession, table_dir: str) -> DataFrame:
    """Alerts raised by the stream's clock and not withdrawn, with the batch that last changed the stay's alerts."""
    return RAISED.rows(spark, f"{table_dir}-raised").select("icustay_id", "latest.batch_id", F.inline("latest.alerts"))


def silence_alerts_result(spark: SparkSession, table_dir: str, stays: DataFrame) -> DataFrame:
    """All alerts by the charts read so far, also those that only the time after the last chart makes due."""
    return silences(CHART_TIMES.rows(spark, table_dir), stays)
