"""Per-stay features over horizons of ICU days.

Horizons have no lower bound: everything charted before admission falls in
the first horizon and in day 1.  Each operator scans its series once and
computes all horizons with conditional aggregates in a single grouping.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortflow.config import DEFAULT, StudyConfig
from cohortflow.functions.clinical import impute_weight
from cohortflow.functions.numeric import from_micros, sum_micros, to_micros


def day_index(h: Column) -> Column:
    """ICU day of an hour offset: 1 for ``h <= 24`` (earlier hours included), else ``ceil(h / 24)``."""
    return F.when(h <= 24, F.lit(1)).otherwise(F.ceil(h / F.lit(24))).cast("long")


def creatinine_horizon_features(
    series: DataFrame,
    horizons_hours: tuple[int, ...] = (48, 168),
    names: tuple[str, ...] = ("2d", "7d"),
    template: str = "{measure}_{name}",
    value: str = "creatinine",
    baseline: str = "creatinine_baseline",
    ratio: str = "creatinine_ratio",
) -> DataFrame:
    """Highest value, rise over baseline and ratio to baseline within each horizon.

    ``series`` has icustay_id, los_icu_hour and the three value columns.  Rows
    with a NULL hour lie in no horizon.  Measures are named ``max``, ``change``
    and ``ratio`` through ``template``.
    """
    h = F.col("los_icu_hour")
    change = F.col(value) - F.col(baseline)
    aggs = []
    for hours, name in zip(horizons_hours, names):
        inside = h.isNotNull() & (h <= hours)
        aggs += [
            F.max(F.when(inside, F.col(value))).alias(template.format(measure="max", name=name)),
            F.max(F.when(inside, change)).alias(template.format(measure="change", name=name)),
            F.max(F.when(inside, F.col(ratio))).alias(template.format(measure="ratio", name=name)),
        ]
    return series.groupBy("icustay_id").agg(*aggs)


def daily_urine(series: DataFrame, days: int = 7, value: str = "urineout") -> DataFrame:
    """Urine totals per stay for ICU days ``1..days``; a day without rows has no row.

    Columns: icustay_id, day, total.
    """
    h = F.col("los_icu_hour")
    return (
        series.where(h.isNotNull() & (h <= 24 * days))
        .groupBy("icustay_id", day_index(h).alias("day"))
        .agg(sum_micros(to_micros(F.col(value))).alias("_micro"))
        .select("icustay_id", "day", from_micros(F.col("_micro")).alias("total"))
    )


def imputed_weights(weights: DataFrame, cfg: StudyConfig = DEFAULT, weight: str = "weight") -> DataFrame:
    """Columns: icustay_id, weight_used."""
    return weights.select(
        "icustay_id",
        impute_weight(F.col(weight), cfg.weight_low, cfg.weight_high, cfg.default_weight).alias(
            "weight_used"
        ),
    )


def urine_rate(daily: DataFrame, weights_used: DataFrame) -> DataFrame:
    """Daily rate in mL/kg/h: the day's total over 24 times the imputed weight.

    Columns: icustay_id, day, uo.
    """
    return daily.join(weights_used, "icustay_id", "inner").select(
        "icustay_id", "day", (F.col("total") / (F.lit(24.0) * F.col("weight_used"))).alias("uo")
    )


def urine_horizon_min(rates: DataFrame, short_days: int = 2, long_days: int = 7) -> DataFrame:
    """Lowest daily rate over days ``1..short_days`` and ``1..long_days``; missing days are skipped.

    Columns: icustay_id, urine_2d_min, urine_7d_min.
    """
    d = F.col("day")
    return rates.groupBy("icustay_id").agg(
        F.min(F.when(d <= short_days, F.col("uo"))).alias("urine_2d_min"),
        F.min(F.when(d <= long_days, F.col("uo"))).alias("urine_7d_min"),
    )


def daily_totals_wide(series: DataFrame, days: int = 7, value: str = "urineout") -> DataFrame:
    """One row per stay with a column ``day_<d>`` holding the day's total (NULL for an empty day)."""
    h = F.col("los_icu_hour")
    day = day_index(h)
    inside = h.isNotNull() & (h <= 24 * days)
    micro = to_micros(F.col(value))
    aggs = [sum_micros(F.when(inside & (day == d), micro)).alias(f"_m{d}") for d in range(1, days + 1)]
    return series.groupBy("icustay_id").agg(*aggs).select(
        "icustay_id", *[from_micros(F.col(f"_m{d}")).alias(f"day_{d}") for d in range(1, days + 1)]
    )


def least_present(cols: list[Column]) -> Column:
    """Smallest non-NULL value among ``cols``; NULL when all are NULL."""
    return cols[0] if len(cols) == 1 else F.least(*cols)


def urine_minima(
    series: DataFrame, weights_used: DataFrame, cfg: StudyConfig = DEFAULT
) -> DataFrame:
    """``urine_2d_min`` and ``urine_7d_min`` in one grouping of the hourly series.

    The weight is constant per stay and positive, so the lowest daily rate is
    the lowest daily total divided by ``24 * weight``; this gives the same values
    as :func:`daily_urine`, :func:`urine_rate` and :func:`urine_horizon_min`.
    """
    wide = daily_totals_wide(series, cfg.long_horizon_days)
    short = least_present([F.col(f"day_{d}") for d in range(1, cfg.short_horizon_days + 1)])
    long_ = least_present([F.col(f"day_{d}") for d in range(1, cfg.long_horizon_days + 1)])
    denom = F.lit(24.0) * F.col("weight_used")
    return wide.join(weights_used, "icustay_id", "inner").select(
        "icustay_id",
        (short / denom).alias("urine_2d_min"),
        (long_ / denom).alias("urine_7d_min"),
    )
