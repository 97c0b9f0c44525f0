"""Tables kept current from streams of event files: hourly urine, hourly creatinine, first
dialysis times, urine eligibility, kidney-injury alerts and alerts for stays without urine charts.

Event files are read with Structured Streaming and a declared schema.  Every micro-batch is
reduced to mergeable partial results (sums in whole micro-units, counts, earliest times) and
added to a :class:`~cohortflow.streaming.parts.StreamTable`, which counts every batch exactly once
however often it is retried.  No watermark is set, so rows arriving days late still count.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cohortflow.functions.numeric import from_micros, positive, sum_micros
from cohortflow.functions.time import clock_hour, hour_offset
from cohortflow.operators import injury, series as se
from cohortflow.sources.schemas import INPUT_SCHEMAS
from cohortflow.streaming.parts import StreamTable

STAY_HOUR = ("icustay_id", "los_icu_hour")
HOURLY_URINE = StreamTable(STAY_HOUR, {"urine_micro": sum_micros})
HOURLY_CREATININE = StreamTable(STAY_HOUR, {"creatinine_micro": F.sum, "n_draws": F.sum})
FIRST_DIALYSIS = StreamTable(("icustay_id",), {"has_null": F.max, "min_time": F.min})
FIRST_STORED = StreamTable(STAY_HOUR, {"first_store": F.min})
EMITTED = StreamTable(("icustay_id",), {"eligible_at": F.min, "batch_id": F.min})
DRAWS = StreamTable(("hadm_id", "charttime"), {"high": F.max, "low": F.min})
ALERTS = StreamTable(("icustay_id", "level"), {"alert": F.min})


def start_stream(
    spark: SparkSession,
    table: str,
    events_dir: str,
    checkpoint_dir: str,
    merge: Callable[[DataFrame, int], None],
    max_files_per_trigger: int | None,
) -> StreamingQuery:
    """Merge the files of ``table`` present in ``events_dir``, batch by batch, from where the checkpoint stands."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[table])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return (
        reader.parquet(events_dir)
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def start_hourly_urine(
    spark: SparkSession,
    events_dir: str,
    stays: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Process the urine files present in ``events_dir`` into the table of hourly totals.

    ``stays`` (icustay_id, intime) is static; each batch keeps positive values of
    known stays, summed per stay and ICU hour in micro-units.
    """
    origin = stays.select("icustay_id", "intime")
    return start_stream(
        spark,
        "urineoutput",
        events_dir,
        checkpoint_dir,
        lambda batch, n: HOURLY_URINE.add(se.hourly_urine_micro(batch, origin), n, table_dir),
        max_files_per_trigger,
    )


def hourly_urine_result(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current hourly urine per stay and ICU hour (NULL hour its own group)."""
    return HOURLY_URINE.rows(spark, table_dir).select(
        "icustay_id", F.col("los_icu_hour").cast("long"), from_micros(F.col("urine_micro")).alias("urineout")
    )


def _first_time_partial(batch: DataFrame) -> DataFrame:
    return (
        batch.where(F.col("icustay_id").isNotNull())
        .groupBy("icustay_id")
        .agg(
            F.max(F.col("charttime").isNull().cast("int")).alias("has_null"),
            F.min("charttime").alias("min_time"),
        )
    )


def start_first_dialysis(
    spark: SparkSession,
    events_dir: str,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Process the dialysis charting files present in ``events_dir`` into the table of first times."""
    return start_stream(
        spark,
        "pivoted_rrt",
        events_dir,
        checkpoint_dir,
        lambda batch, n: FIRST_DIALYSIS.add(_first_time_partial(batch), n, table_dir),
        max_files_per_trigger,
    )


def first_dialysis_result(spark: SparkSession, table_dir: str, stays: DataFrame) -> DataFrame:
    """Current first dialysis time (NULL counting as earliest) and hour offset of each known stay."""
    merged = FIRST_DIALYSIS.rows(spark, table_dir).select(
        "icustay_id", F.when(F.col("has_null") == 0, F.col("min_time")).alias("first_charttime")
    )
    return merged.join(stays.select("icustay_id", "intime"), "icustay_id").select(
        "icustay_id",
        "first_charttime",
        hour_offset(F.col("first_charttime"), F.col("intime")).alias("charttime_hour"),
    )


def start_hourly_creatinine(
    spark: SparkSession,
    events_dir: str,
    stays: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Process the lab files present in ``events_dir`` into the table of hourly creatinine sums.

    ``stays`` (hadm_id, icustay_id, intime) is static; each batch keeps valid
    creatinine of draws of a stay's admission, as a micro-unit sum and a draw
    count per stay and ICU hour.
    """
    origin = stays.select("hadm_id", "icustay_id", "intime")
    return start_stream(
        spark,
        "pivoted_lab",
        events_dir,
        checkpoint_dir,
        lambda batch, n: HOURLY_CREATININE.add(se.hourly_creatinine_micro(batch, origin), n, table_dir),
        max_files_per_trigger,
    )


def hourly_creatinine_result(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current hourly mean creatinine and draw count per stay and ICU hour."""
    return HOURLY_CREATININE.rows(spark, table_dir).select(
        "icustay_id",
        F.col("los_icu_hour").cast("long"),
        from_micros(F.col("creatinine_micro"), F.col("n_draws")).alias("creatinine"),
        F.col("n_draws").cast("long"),
    )


def _first_stored(batch: DataFrame, stays: DataFrame) -> DataFrame:
    """Earliest storetime of each stay's charted hours; charts are reduced before the join."""
    hours = (
        batch.where(F.col("icustay_id").isNotNull() & positive(F.col("value")))
        .groupBy("icustay_id", clock_hour(F.col("charttime")).alias("chart_hour"))
        .agg(F.min("storetime").alias("first_store"))
    )
    return se.align_hours(hours, stays)


def start_urine_eligibility(
    spark: SparkSession,
    events_dir: str,
    stays: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Process urine files and emit each stay once its stored charts satisfy the rule.

    ``stays`` are the selected stays (icustay_id, intime).  The charted hours are kept in a
    table; after each batch the stays that have become eligible are added to ``<table_dir>-eligible``.
    """
    origin = stays.select("icustay_id", "intime")
    emitted_dir = f"{table_dir}-eligible"

    def merge(batch: DataFrame, n: int) -> None:
        FIRST_STORED.add(_first_stored(batch, origin), n, table_dir)
        touched = FIRST_STORED.rows(spark, table_dir, n, n + 1).select("icustay_id").distinct()
        found = _eligible(FIRST_STORED.rows(spark, table_dir, 0, n + 1).join(touched, "icustay_id", "left_semi"))
        if n:
            found = found.join(EMITTED.rows(spark, emitted_dir, 0, n), "icustay_id", "left_anti")
        EMITTED.add(found.withColumn("batch_id", F.lit(n).cast("long")), n, emitted_dir)

    return start_stream(spark, "urineoutput", events_dir, checkpoint_dir, merge, max_files_per_trigger)


def emitted_stays(spark: SparkSession, table_dir: str) -> DataFrame:
    """Each stay once, with the batch after which it was eligible and ``eligible_at`` as known then."""
    return EMITTED.rows(spark, f"{table_dir}-eligible")


def urine_eligibility_result(spark: SparkSession, table_dir: str) -> DataFrame:
    """Eligible stays by all charts read so far.

    When files arrive out of order, ``eligible_at`` may be earlier here than in the row emitted
    for the stay.  It is NULL where only charts without a storetime make the stay eligible.
    """
    return _eligible(FIRST_STORED.rows(spark, table_dir))


def _eligible(hours: DataFrame, after_hour: int = -24, min_hours: int = 2) -> DataFrame:
    """Urine-eligible stays with ``eligible_at``: the earliest storetime by which the stored charts
    already met the rule (``min_hours`` distinct hours after ``after_hour``, one after admission).

    With each hour's earliest storetime, the rule first holds at the later of the
    ``min_hours``-th earliest hour time and the earliest time of an hour after
    admission; NULL when the stored charts alone never meet it.  The window per
    stay holds one row per charted hour.
    """
    h = F.col("los_icu_hour")
    hours = hours.where(h.isNotNull() & (h > after_hour))
    rank = F.row_number().over(
        Window.partitionBy("icustay_id").orderBy(F.col("first_store").asc_nulls_last(), h)
    )
    ranked = hours.withColumn("_rank", F.when(F.col("first_store").isNotNull(), rank))
    per_stay = ranked.groupBy("icustay_id").agg(
        F.count(F.lit(1)).alias("_hours"),
        F.max(h).alias("_last"),
        F.max(F.when(F.col("_rank") == min_hours, F.col("first_store"))).alias("_nth"),
        F.min(F.when(h > 0, F.col("first_store"))).alias("_after"),
    )
    both = F.col("_nth").isNotNull() & F.col("_after").isNotNull()
    return per_stay.where((F.col("_hours") >= min_hours) & (F.col("_last") > 0)).select(
        "icustay_id", F.when(both, F.greatest(F.col("_nth"), F.col("_after"))).alias("eligible_at")
    )


def _alerts(draws: DataFrame, stays: DataFrame) -> DataFrame:
    """First draw at which each stay reaches each level, the highest value going first among equal times."""
    return (
        injury.stages_of_draws(draws, stays)
        .where("stage > 0")
        .select(
            "icustay_id",
            F.explode(F.sequence(F.lit(1).cast("long"), "stage")).alias("level"),
            F.struct("charttime", (-F.col("creatinine")).alias("minus_creatinine")).alias("alert"),
        )
        .groupBy("icustay_id", "level")
        .agg(F.min("alert").alias("alert"))
    )


def start_injury_alerts(
    spark: SparkSession,
    events_dir: str,
    stays: DataFrame,
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Process the lab files present in ``events_dir`` into the first alert of each stay and level.

    ``stays`` (hadm_id, icustay_id, intime) is static.  All draws are kept in ``<table_dir>-draws``,
    so one that arrives late still counts: it lowers what later draws are compared with, which may
    add an alert or move it earlier, never later.  A batch stages only the admissions that it touches.
    """
    draws_dir = f"{table_dir}-draws"

    def merge(batch: DataFrame, n: int) -> None:
        DRAWS.add(injury.draw_extremes(batch), n, draws_dir)
        touched = DRAWS.rows(spark, draws_dir, n, n + 1).select("hadm_id").distinct()
        draws = DRAWS.rows(spark, draws_dir, 0, n + 1).join(touched, "hadm_id", "left_semi")
        ALERTS.add(_alerts(draws, stays), n, table_dir)

    return start_stream(spark, "pivoted_lab", events_dir, checkpoint_dir, merge, max_files_per_trigger)


def injury_alerts_result(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current alerts: icustay_id, level, first_charttime and the creatinine of that draw."""
    return ALERTS.rows(spark, table_dir).select(
        "icustay_id", "level", F.col("alert.charttime").alias("first_charttime"), (-F.col("alert.minus_creatinine")).alias("creatinine")
    )
