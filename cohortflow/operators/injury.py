"""Standard kidney-injury stages worked out from labs and urine charts.

All comparisons are made between whole micro-units, so a rise of exactly 0.3 or a
rate of exactly 0.5 falls on the side that the rules name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortflow.config import DEFAULT, StudyConfig
from cohortflow.functions.numeric import INFINITE, MICRO, from_micros, sum_micros, to_micros
from cohortflow.functions.time import clock_hour, hour_offset
from cohortflow.operators.series import align_hours

WEEK_HOURS = 168
URINE_HOURS = (6, 12, 24)


def draw_extremes(labs: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Highest and lowest valid creatinine of each draw, in micro-units: hadm_id, charttime, high, low."""
    value = F.col("creatinine")
    return (
        labs.where(F.col("charttime").isNotNull() & (value > cfg.creatinine_low) & (value < cfg.creatinine_high))
        .groupBy("hadm_id", "charttime")
        .agg(F.max(to_micros(value)).alias("high"), F.min(to_micros(value)).alias("low"))
    )


def creatinine_stages(labs: DataFrame, stays: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Stage of every stay at each creatinine draw of its admission; see :func:`stages_of_draws`."""
    return stages_of_draws(draw_extremes(labs, cfg), stays)


def stages_of_draws(draws: DataFrame, stays: DataFrame) -> DataFrame:
    """Stage of every stay at each of the ``draws`` that :func:`draw_extremes` gives.

    The draw is compared with the lowest values of the 48 hours and 7 days up to it.
    An admission's draws are cut into weeks, each read together with the week before, so
    no task has to hold a whole long admission.

    Columns: icustay_id, charttime, los_icu_hour, creatinine, low_48h, low_7d, stage.
    """
    week = F.floor(clock_hour(F.col("charttime")) / WEEK_HOURS)
    lowest = "min(low) over (partition by hadm_id, _week order by charttime range between interval {} days preceding and current row)"
    compared = (
        draws.withColumn("_week", F.explode(F.array(week, week + 1)))
        .withColumns({"_low_2": F.expr(lowest.format(2)), "_low_7": F.expr(lowest.format(7))})
        .where(F.col("_week") == week)
    )
    high, low_2, low_7 = F.col("high"), F.col("_low_2"), F.col("_low_7")
    risen = (2 * high >= 3 * low_7) | (high - low_2 >= 3 * MICRO // 10)
    stage = (
        F.when((high >= 3 * low_7) | (risen & (high >= 4 * MICRO)), 3).when(high >= 2 * low_7, 2).when(risen, 1).otherwise(0)
    )
    return compared.join(stays.select("hadm_id", "icustay_id", "intime"), "hadm_id").select(
        "icustay_id",
        "charttime",
        hour_offset(F.col("charttime"), F.col("intime")).alias("los_icu_hour"),
        from_micros(high).alias("creatinine"),
        from_micros(low_2).alias("low_48h"),
        from_micros(low_7).alias("low_7d"),
        stage.cast("long").alias("stage"),
    )


def urine_stages(urine: DataFrame, stays: DataFrame, weights_used: DataFrame) -> DataFrame:
    """Stage of every stay at each charted clock hour, from its urine over the last 6, 12 and 24 hours.

    A rate is NULL until the stay has been charted for that many hours, and so is the
    stage until there is a 6-hour rate.

    Columns: icustay_id, los_icu_hour, rate_6h, rate_12h, rate_24h, stage.
    """
    value = F.col("value")
    charted = (
        urine.where(F.col("icustay_id").isNotNull() & F.col("charttime").isNotNull() & (value >= 0) & ~F.isnan(value))
        .groupBy("icustay_id", clock_hour(F.col("charttime")).alias("chart_hour"))
        .agg(sum_micros(to_micros(value)).alias("_micro"))
    )
    hour, micro = F.col("los_icu_hour"), F.col("_micro")
    stay = Window.partitionBy("icustay_id").orderBy("los_icu_hour")

    def total(hours: int) -> Column:
        span = stay.rangeBetween(1 - hours, 0)
        finite = F.sum(F.when(micro < INFINITE, micro).otherwise(0)).over(span)
        known = F.first(hour).over(stay) <= hour - hours + 1
        return F.when(known, F.when(F.max(micro).over(span) >= INFINITE, F.lit(INFINITE)).otherwise(finite))

    totals = (
        align_hours(charted, stays.select("icustay_id", "intime"))
        .withColumns({f"_total_{k}": total(k) for k in URINE_HOURS})
        .join(weights_used, "icustay_id")
    )

    def below(hours: int, tenths: int) -> Column:
        """Whether the rate over ``hours`` is less than ``tenths`` / 10 mL/kg/h."""
        return F.col(f"_total_{hours}").cast("decimal(20,0)") * 10 < to_micros(F.col("weight_used")) * (tenths * hours)

    stage = (
        F.when(F.col("_total_6").isNull(), None)
        .when(below(24, 3) | (F.col("_total_12") == 0), 3)
        .when(below(12, 5), 2)
        .when(below(6, 5), 1)
        .otherwise(0)
    )
    return totals.select(
        "icustay_id",
        "los_icu_hour",
        *[(from_micros(F.col(f"_total_{k}")) / (k * F.col("weight_used"))).alias(f"rate_{k}h") for k in URINE_HOURS],
        stage.cast("long").alias("stage"),
    )


def highest_stages(timeline: DataFrame, horizons: dict[str, int], template: str) -> DataFrame:
    """Highest stage of each stay from its admission hour up to each horizon's last hour."""
    hour = F.col("los_icu_hour")
    return timeline.groupBy("icustay_id").agg(
        *[F.max(F.when(hour.between(0, last), F.col("stage"))).alias(template.format(name)) for name, last in horizons.items()]
    )
