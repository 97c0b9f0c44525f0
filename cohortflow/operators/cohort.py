"""Cohort operators: inclusion rules, first dialysis, outcome labels, eligibility.

All operators are lazy ``DataFrame`` transformations keyed by ``icustay_id``.
Event tables are reduced per stay before they meet the stay table, so a stay
that holds a large share of all events costs one pre-aggregated row per hour,
not a skewed join partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortflow.config import DEFAULT, StudyConfig
from cohortflow.functions.time import hour_offset


def select_cohort(stays: DataFrame, comorbidity: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Stays of adults in ``[age_min, age_max)``, first ICU stay of a first admission,
    an admission without renal failure, lasting at least ``min_icu_hours`` clock hours.

    A NULL in any tested column fails the stay.  Columns of ``stays`` are kept.
    """
    no_renal_failure = comorbidity.where(F.col("renal_failure") == 0).select("hadm_id")
    return stays.where(
        (F.col("admission_age") >= cfg.age_min)
        & (F.col("admission_age") < cfg.age_max)
        & (F.col("first_icu_stay") == F.lit(True))
        & (F.col("first_hosp_stay") == F.lit(True))
        & (hour_offset(F.col("outtime"), F.col("intime")) >= cfg.min_icu_hours)
    ).join(no_renal_failure, "hadm_id", "left_semi")


def first_event_time(events: DataFrame, key: str = "icustay_id", time_col: str = "charttime") -> DataFrame:
    """Earliest ``time_col`` per key, where a NULL time counts as earlier than any time.

    A plain grouped aggregate, so it combines map-side and a key with many
    events never lands in one task unreduced.
    """
    return (
        events.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.max(F.col(time_col).isNull().cast("int")).alias("_has_null"),
            F.min(time_col).alias("_min_time"),
        )
        .select(
            key,
            F.when(F.col("_has_null") == 1, F.lit(None)).otherwise(F.col("_min_time")).alias(
                "first_" + time_col
            ),
        )
    )


def first_dialysis(rrt: DataFrame, stays: DataFrame) -> DataFrame:
    """First renal replacement therapy time of each known stay and its clock-hour offset.

    Columns: icustay_id, first_charttime, charttime_hour.
    """
    first = first_event_time(rrt.select("icustay_id", "charttime"))
    return first.join(stays.select("icustay_id", "intime"), "icustay_id", "inner").select(
        "icustay_id",
        "first_charttime",
        hour_offset(F.col("first_charttime"), F.col("intime")).alias("charttime_hour"),
    )


def prior_dialysis_exclusions(first_rrt: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Stays whose first dialysis hour is at or before the cutoff (hour 0 holds the admission)."""
    return first_rrt.where(F.col("charttime_hour") <= cfg.prior_dialysis_cutoff).select(
        "icustay_id", "charttime_hour"
    )


def hospital_mortality(stays: DataFrame, admissions: DataFrame) -> DataFrame:
    """``death_hosp`` = 1 when the admission's death time is at or before discharge, else 0.

    Stays whose admission has no row get no row.
    """
    adm = admissions.select(
        "hadm_id",
        F.when(F.col("deathtime") <= F.col("dischtime"), F.lit(1))
        .otherwise(F.lit(0))
        .cast("long")
        .alias("death_hosp"),
    )
    return stays.select("icustay_id", "hadm_id").join(adm, "hadm_id", "inner").select(
        "icustay_id", "death_hosp"
    )


def outcome_labels(
    cohort: DataFrame,
    first_rrt: DataFrame,
    mortality: DataFrame,
    cfg: StudyConfig = DEFAULT,
) -> DataFrame:
    """Dialysis flag, dialysis start hour and hospital death of cohort stays not dialysed before admission."""
    dialysis = first_rrt.select(
        "icustay_id",
        F.lit(1).cast("long").alias("_matched"),
        F.col("charttime_hour").alias("dialysis_starttime"),
    )
    return (
        cohort.select("icustay_id")
        .join(dialysis, "icustay_id", "left")
        .where(F.coalesce(F.col("dialysis_starttime") > cfg.prior_dialysis_cutoff, F.lit(True)))
        .join(mortality, "icustay_id", "left")
        .select(
            "icustay_id",
            F.coalesce(F.col("_matched"), F.lit(0)).cast("long").alias("dialysis_flag"),
            F.col("dialysis_starttime").cast("long"),
            F.col("death_hosp").cast("long"),
        )
    )


def urine_eligibility(urine_hours: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Stays with positive urine in ``min_hours`` distinct hours after ``urine_after_hour``,
    one of them after admission.

    ``urine_hours`` holds one row per stay and charted hour (``los_icu_hour``) with
    positive urine; NULL hours count for neither test.
    """
    h = F.col("los_icu_hour")
    return (
        urine_hours.groupBy("icustay_id")
        .agg(
            F.count(F.when(h > cfg.urine_after_hour, h)).alias("_hours"),
            F.max(h).alias("_last"),
        )
        .where((F.col("_hours") >= cfg.min_hours) & (F.col("_last") > 0))
        .select("icustay_id")
    )


def creatinine_eligibility(creatinine_hours: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Stays with positive creatinine in ``min_hours`` distinct hours, one after admission.

    ``creatinine_hours`` holds one row per stay and hour with a positive value;
    there is no lower limit and a NULL hour counts as one hour.
    """
    return (
        creatinine_hours.groupBy("icustay_id")
        .agg(F.count(F.lit(1)).alias("_hours"), F.max("los_icu_hour").alias("_last"))
        .where((F.col("_hours") >= cfg.min_hours) & (F.col("_last") > 0))
        .select("icustay_id")
    )


def any_signal_cohort(urine_ok: DataFrame, creatinine_ok: DataFrame) -> DataFrame:
    """Stays eligible on urine or on creatinine, each once, with flags telling which."""
    tagged = urine_ok.select(
        "icustay_id", F.lit(True).alias("by_urine"), F.lit(False).alias("by_creatinine")
    ).unionByName(
        creatinine_ok.select(
            "icustay_id", F.lit(False).alias("by_urine"), F.lit(True).alias("by_creatinine")
        )
    )
    return tagged.groupBy("icustay_id").agg(
        F.bool_or("by_urine").alias("by_urine"), F.bool_or("by_creatinine").alias("by_creatinine")
    )


def enrich_left(base: DataFrame, lookups: list[DataFrame], key: str = "icustay_id") -> DataFrame:
    """Chain of left joins of one-row-per-key lookups onto ``base``."""
    out = base
    for lk in lookups:
        out = out.join(lk, key, "left")
    return out
