"""Hourly series aligned to each stay's ICU admission.

The hour of an event relative to its stay is ``clock_hour(charttime) -
clock_hour(intime)``.  Because the stay's part is a constant, events are first
aggregated per (key, clock hour of the chart time) -- map-side, before any
join -- and only those hourly rows are joined to the stays.  A stay with a
large share of all charts therefore contributes one row per charted hour to
the join, whatever its number of charts.

Totals are kept as whole micro-units (``*_micro``) so sums, means and ratios are
exact and do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.config import DEFAULT, StudyConfig
from cohortflow.functions.numeric import from_micros, positive, rounded_ratio, sum_micros, to_micros
from cohortflow.functions.time import clock_hour, elapsed_hour_offset


def urine_chart_hours(urine: DataFrame) -> DataFrame:
    """Positive urine per stay id and clock hour of the chart time.

    Columns: icustay_id, chart_hour, urine_micro.  NULL chart times form their own hour.
    """
    return (
        urine.where(F.col("icustay_id").isNotNull() & positive(F.col("value")))
        .groupBy("icustay_id", clock_hour(F.col("charttime")).alias("chart_hour"))
        .agg(sum_micros(to_micros(F.col("value"))).alias("urine_micro"))
    )


def align_hours(chart_hours: DataFrame, stays: DataFrame, key: str = "icustay_id") -> DataFrame:
    """Attach each stay's ICU admission and turn clock hours into ``los_icu_hour``.

    ``chart_hours`` is keyed by ``key`` (stay or admission id); ``stays`` maps
    that key to ``icustay_id`` and ``intime``.  An admission-keyed row goes to
    every stay of the admission, each with its own origin.
    """
    ids = [key] if key == "icustay_id" else [key, "icustay_id"]
    origin = stays.select(*ids, clock_hour(F.col("intime")).alias("_origin_hour"))
    measures = [c for c in chart_hours.columns if c not in (key, "chart_hour")]
    return chart_hours.join(origin, key, "inner").select(
        "icustay_id",
        (F.col("chart_hour") - F.col("_origin_hour")).alias("los_icu_hour"),
        *measures,
    )


def hourly_urine_micro(urine: DataFrame, stays: DataFrame) -> DataFrame:
    """Columns: icustay_id, los_icu_hour, urine_micro."""
    return align_hours(urine_chart_hours(urine), stays.select("icustay_id", "intime"))


def hourly_urine(urine: DataFrame, stays: DataFrame) -> DataFrame:
    """Total positive urine of every stay per clock hour relative to ICU admission.

    Columns: icustay_id, los_icu_hour, urineout.
    """
    return hourly_urine_micro(urine, stays).select(
        "icustay_id", "los_icu_hour", from_micros(F.col("urine_micro")).alias("urineout")
    )


def elapsed_hourly_urine_micro(urine: DataFrame, stays: DataFrame) -> DataFrame:
    """Like :func:`hourly_urine_micro`, bucketed by whole elapsed hours since ``intime``.

    Elapsed hours depend on the minute of admission, so charts are first summed per
    stay and chart time, which keeps a stay with many charts small in the join.
    """
    times = (
        urine.where(F.col("icustay_id").isNotNull() & positive(F.col("value")))
        .groupBy("icustay_id", "charttime")
        .agg(sum_micros(to_micros(F.col("value"))).alias("urine_micro"))
    )
    return (
        times.join(stays.select("icustay_id", "intime"), "icustay_id", "inner")
        .groupBy(
            "icustay_id",
            elapsed_hour_offset(F.col("charttime"), F.col("intime")).alias("los_icu_hour"),
        )
        .agg(sum_micros(F.col("urine_micro")).alias("urine_micro"))
    )


def lab_chart_hours(labs: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Creatinine per admission and clock hour of the draw.

    Columns: hadm_id, chart_hour, n_positive (draws with creatinine > 0),
    creatinine_micro and n_draws (over valid draws, ``low < value < high``).
    """
    c = F.col("creatinine")
    valid = (c > cfg.creatinine_low) & (c < cfg.creatinine_high) & ~F.isnan(c)
    return (
        labs.where(F.col("hadm_id").isNotNull() & positive(c))
        .groupBy("hadm_id", clock_hour(F.col("charttime")).alias("chart_hour"))
        .agg(
            F.count(F.lit(1)).alias("n_positive"),
            F.sum(F.when(valid, to_micros(c))).alias("creatinine_micro"),
            F.count(F.when(valid, F.lit(1))).alias("n_draws"),
        )
    )


def hourly_creatinine_micro(labs: DataFrame, stays: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Valid creatinine per stay and hour, reached through the stay's admission.

    Columns: icustay_id, los_icu_hour, creatinine_micro, n_draws.
    """
    hours = lab_chart_hours(labs, cfg).where(F.col("n_draws") > 0).select(
        "hadm_id", "chart_hour", "creatinine_micro", "n_draws"
    )
    return align_hours(hours, stays.select("hadm_id", "icustay_id", "intime"), key="hadm_id")


def hourly_creatinine(labs: DataFrame, stays: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Mean valid creatinine per stay and hour with the number of draws averaged.

    Columns: icustay_id, los_icu_hour, creatinine, n_draws.
    """
    return hourly_creatinine_micro(labs, stays, cfg).select(
        "icustay_id",
        "los_icu_hour",
        from_micros(F.col("creatinine_micro"), F.col("n_draws")).alias("creatinine"),
        F.col("n_draws").cast("long"),
    )


def positive_creatinine_hours(labs: DataFrame, stays: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Stay hours with at least one creatinine > 0 (eligibility counts these, any value)."""
    hours = lab_chart_hours(labs, cfg).select("hadm_id", "chart_hour")
    return align_hours(hours, stays.select("hadm_id", "icustay_id", "intime"), key="hadm_id")


def attach_baseline(
    series: DataFrame,
    columns: list[str],
    key: str = "icustay_id",
    order: str = "los_icu_hour",
    prefix: str = "base_",
) -> DataFrame:
    """Add each column's value at the key's earliest ``order`` (NULL first) as ``prefix + column``.

    The baseline is the earliest hourly aggregate, not the minimum and not the
    first raw reading, and may lie before admission.
    """
    w = Window.partitionBy(key).orderBy(F.col(order).asc_nulls_first())
    return series.withColumns({prefix + c: F.first(c).over(w) for c in columns})


def urine_series_from_hours(hours_micro: DataFrame) -> DataFrame:
    """Hourly urine with the stay's baseline hour and the rounded ratio to it.

    Columns: icustay_id, los_icu_hour, urineout, urineout_baseline, urine_ratio.
    """
    with_base = attach_baseline(hours_micro, ["urine_micro"])
    return with_base.select(
        "icustay_id",
        F.col("los_icu_hour").cast("long"),
        from_micros(F.col("urine_micro")).alias("urineout"),
        from_micros(F.col("base_urine_micro")).alias("urineout_baseline"),
        rounded_ratio(F.col("urine_micro"), F.col("base_urine_micro")).alias("urine_ratio"),
    )


def creatinine_series_from_hours(hours_micro: DataFrame) -> DataFrame:
    """Hourly mean creatinine with the stay's baseline hour and the rounded ratio to it.

    The ratio of two means ``(s / n) / (sb / nb)`` is computed as ``s * nb / (sb * n)``
    in integers, so it is the exact quotient before rounding.

    Columns: icustay_id, los_icu_hour, creatinine, creatinine_baseline, creatinine_ratio.
    """
    with_base = attach_baseline(hours_micro, ["creatinine_micro", "n_draws"])
    return with_base.select(
        "icustay_id",
        F.col("los_icu_hour").cast("long"),
        from_micros(F.col("creatinine_micro"), F.col("n_draws")).alias("creatinine"),
        from_micros(F.col("base_creatinine_micro"), F.col("base_n_draws")).alias(
            "creatinine_baseline"
        ),
        rounded_ratio(
            F.col("creatinine_micro") * F.col("base_n_draws"),
            F.col("base_creatinine_micro") * F.col("n_draws"),
        ).alias("creatinine_ratio"),
    )
