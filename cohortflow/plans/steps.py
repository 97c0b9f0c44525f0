"""The study's building blocks as stand-alone jobs.

Each function takes the Spark session and the folder of input tables (and,
where it reads saved study results, an optional output folder) and returns a
lazy DataFrame.  They are the same operators the study jobs compose, exposed so
that each intermediate result can be inspected, tested and reused.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.config import DEFAULT, StudyConfig
from cohortflow.functions.clinical import body_mass_index as bmi_expr
from cohortflow.functions.numeric import from_micros, rounded_ratio, sum_micros, to_micros
from cohortflow.operators import cohort as co, features as fe, series as se, staging as st
from cohortflow.plans.study import COHORT_COLUMNS, MODEL_COLUMNS, Study
from cohortflow.sources.inputs import StudyInputs


def _inputs(spark: SparkSession, input_dir: str) -> StudyInputs:
    return StudyInputs(spark, input_dir)


# ---- cohort rules -------------------------------------------------------------------


def select_cohort(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stays passing the inclusion rules: icustay_id, hadm_id, intime, outtime."""
    inp = _inputs(spark, input_dir)
    return co.select_cohort(inp.stays, inp.comorbidity).select(
        "icustay_id", "hadm_id", "intime", "outtime"
    )


def first_dialysis(spark: SparkSession, input_dir: str) -> DataFrame:
    """First dialysis time of every stay with dialysis charting and its clock-hour offset."""
    inp = _inputs(spark, input_dir)
    return co.first_dialysis(inp.rrt, inp.stays)


def prior_dialysis_exclusions(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stays whose dialysis began before ICU admission or within its admission clock hour."""
    return co.prior_dialysis_exclusions(first_dialysis(spark, input_dir))


def hospital_mortality(spark: SparkSession, input_dir: str) -> DataFrame:
    """In-hospital death flag of every stay whose admission has a row."""
    inp = _inputs(spark, input_dir)
    return co.hospital_mortality(inp.stays, inp.admissions)


def outcome_labels(spark: SparkSession, input_dir: str) -> DataFrame:
    """Dialysis flag, start hour and hospital death of selected stays not dialysed before admission."""
    return Study(spark, input_dir).labels()


def urine_eligibility(spark: SparkSession, input_dir: str) -> DataFrame:
    """Selected stays with positive urine in two distinct hours after -24, one after admission."""
    return Study(spark, input_dir).urine_ok()


def creatinine_eligibility(spark: SparkSession, input_dir: str) -> DataFrame:
    """Selected stays with positive creatinine in two distinct hours, one after admission."""
    return Study(spark, input_dir).creatinine_ok()


def any_signal_cohort(spark: SparkSession, input_dir: str) -> DataFrame:
    """Selected stays eligible on urine or creatinine, with flags telling which."""
    return Study(spark, input_dir).any_signal()


def body_mass_index(spark: SparkSession, input_dir: str) -> DataFrame:
    """BMI of every first-day height and weight row."""
    hw = _inputs(spark, input_dir).heightweight
    return hw.select("icustay_id", bmi_expr(F.col("weight"), F.col("height")).alias("bmi"))


def impute_weight(spark: SparkSession, input_dir: str) -> DataFrame:
    """Weight used for urine rates of every stay: plausible first-day weight or 79 kg."""
    inp = _inputs(spark, input_dir)
    weights = inp.stays.select("icustay_id").join(
        inp.heightweight.select("icustay_id", "weight"), "icustay_id", "left"
    )
    return fe.imputed_weights(weights)


# ---- series and features over all stays ---------------------------------------------


def hourly_urine(spark: SparkSession, input_dir: str) -> DataFrame:
    """Total positive urine of every stay per clock hour relative to ICU admission."""
    inp = _inputs(spark, input_dir)
    return se.hourly_urine(inp.urine, inp.stays)


def hourly_creatinine(spark: SparkSession, input_dir: str) -> DataFrame:
    """Mean valid creatinine and number of draws of every stay per clock hour."""
    inp = _inputs(spark, input_dir)
    return se.hourly_creatinine(inp.labs, inp.stays)


def urine_baseline_ratio(spark: SparkSession, input_dir: str) -> DataFrame:
    """Hourly urine of every stay against its earliest hour: rounded ratio and unrounded change."""
    inp = _inputs(spark, input_dir)
    with_base = se.attach_baseline(se.hourly_urine_micro(inp.urine, inp.stays), ["urine_micro"])
    urineout = from_micros(F.col("urine_micro"))
    baseline = from_micros(F.col("base_urine_micro"))
    return with_base.select(
        "icustay_id",
        "los_icu_hour",
        urineout.alias("urineout"),
        baseline.alias("baseline"),
        rounded_ratio(F.col("urine_micro"), F.col("base_urine_micro")).alias("ratio"),
        (urineout - baseline).alias("change"),
    )


def _all_stays_creatinine_series(inp: StudyInputs, cfg: StudyConfig = DEFAULT) -> DataFrame:
    hours = se.hourly_creatinine_micro(inp.labs, inp.stays, cfg)
    return se.creatinine_series_from_hours(hours)


def creatinine_horizon_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Per stay, highest creatinine, rise and ratio to baseline within 48 hours and 7 days."""
    series = _all_stays_creatinine_series(_inputs(spark, input_dir))
    return fe.creatinine_horizon_features(series, (48, 168), ("2d", "7d"))


def daily_urine(spark: SparkSession, input_dir: str) -> DataFrame:
    """Urine totals of every stay for ICU days 1 to 7."""
    return fe.daily_urine(hourly_urine(spark, input_dir))


def urine_rate(spark: SparkSession, input_dir: str) -> DataFrame:
    """Daily urine rate of every stay in mL/kg/h using the imputed weight."""
    return fe.urine_rate(daily_urine(spark, input_dir), impute_weight(spark, input_dir))


def urine_horizon_min(spark: SparkSession, input_dir: str) -> DataFrame:
    """Lowest daily urine rate of every stay over days 1-2 and 1-7."""
    return fe.urine_horizon_min(urine_rate(spark, input_dir))


# ---- views of the saved study results -------------------------------------------------


def _saved(spark: SparkSession, input_dir: str, output_dir: str | None, name: str) -> DataFrame:
    return Study(spark, input_dir, output_dir)._saved(name, reuse=True)


def elapsed_hour_urine_series(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cohort hourly urine bucketed by whole elapsed hours since ICU admission."""
    cohort = _saved(spark, input_dir, output_dir, "cohort_demographics")
    hours = se.elapsed_hourly_urine_micro(_inputs(spark, input_dir).urine, cohort)
    return se.urine_series_from_hours(hours)


def creatinine_peak_time(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Clock hour of each cohort stay's highest hourly creatinine within 7 days of admission."""
    series = _saved(spark, input_dir, output_dir, "creatinine_series")
    h = F.col("los_icu_hour")
    inside = h.isNotNull() & (h <= 168)
    best = F.min(F.when(inside, F.struct((-F.col("creatinine")).alias("neg"), h.alias("hour"))))
    return (
        series.groupBy("icustay_id")
        .agg(best.alias("_best"), F.min(h).alias("_first_hour"))
        .where(F.col("_best").isNotNull())
        .select(
            "icustay_id",
            (-F.col("_best.neg")).alias("peak"),
            F.col("_best.hour").cast("long").alias("peak_hour"),
            (F.col("_best.hour") - F.col("_first_hour")).cast("long").alias("hours_from_baseline"),
        )
    )


def dialysis_start_by_day(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Number of cohort stays starting dialysis on each ICU day and how many of them died."""
    cohort = _saved(spark, input_dir, output_dir, "cohort_demographics")
    start = F.col("dialysis_starttime")
    day = F.when(start >= 1, F.ceil(start / F.lit(24))).cast("long")
    return (
        cohort.where(F.col("dialysis_flag") == 1)
        .groupBy(day.alias("day"))
        .agg(
            F.count(F.lit(1)).cast("long").alias("stays"),
            F.count(F.when(F.col("death_hosp") == 1, F.lit(1))).cast("long").alias("died"),
        )
    )


def training_table_with_stages(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Training table with the precomputed stages attached; saved as ``training_table_with_stages``."""
    study = Study(spark, input_dir, output_dir)
    features = study._saved("model_features", reuse=True)
    stages = study._saved("stage_outcomes", reuse=True).select("icustay_id", "kidgo_2d", "kidgo_7d")
    table = features.join(stages, "icustay_id", "left").select(*MODEL_COLUMNS, "kidgo_2d", "kidgo_7d")
    study.store.save(table, "training_table_with_stages")
    return study.store.load("training_table_with_stages").orderBy("icustay_id")


def urine_charting_gaps(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Per cohort stay, charted hours in ICU hours 1-168 and the longest run of uncharted hours.

    The window holds at most 168 rows per stay.
    """
    series = _saved(spark, input_dir, output_dir, "urine_series")
    h = F.col("los_icu_hour")
    w = Window.partitionBy("icustay_id").orderBy(h)
    gaps = series.where((h >= 1) & (h <= 168)).select(
        "icustay_id", h.alias("h"), (h - F.lag(h).over(w) - 1).alias("_gap")
    )
    return gaps.groupBy("icustay_id").agg(
        F.count(F.lit(1)).cast("long").alias("charted_hours"),
        F.min("h").cast("long").alias("first_hour"),
        F.max("h").cast("long").alias("last_hour"),
        F.coalesce(F.max("_gap"), F.lit(0)).cast("long").alias("longest_gap"),
    )


def urine_day_coverage(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cohort stays with urine on each ICU day 1-7 and the day's total; all seven days listed."""
    series = _saved(spark, input_dir, output_dir, "urine_series")
    h = F.col("los_icu_hour")
    per_stay_day = (
        series.where(h.isNotNull() & (h <= 168))
        .groupBy("icustay_id", fe.day_index(h).alias("day"))
        .agg(sum_micros(to_micros(F.col("urineout"))).alias("_micro"))
    )
    per_day = per_stay_day.groupBy("day").agg(
        F.count(F.lit(1)).alias("_stays"), F.sum("_micro").alias("_micro")
    )
    days = st.stage_list(spark, tuple(range(1, 8)), "day")
    return (
        F.broadcast(days)
        .join(per_day, "day", "left")
        .select(
            "day",
            F.coalesce(F.col("_stays"), F.lit(0)).cast("long").alias("stays"),
            from_micros(F.coalesce(F.col("_micro"), F.lit(0))).alias("total_ml"),
        )
    )


# ---- cohort variants ------------------------------------------------------------------

# A wider cohort for sensitivity analysis: ages 16 to under 95, at least 6 ICU
# hours, urine look-back of 12 hours and 3 charted hours.
SENSITIVITY_SETTINGS = dict(
    age_min=16.0, age_max=95.0, min_icu_hours=6, urine_after_hour=-12, min_hours=3
)


def cohort_with_parameters(
    spark: SparkSession,
    input_dir: str,
    *,
    age_min: float = 18.0,
    age_max: float = 90.0,
    min_icu_hours: int = 4,
    urine_after_hour: int = -24,
    min_hours: int = 2,
) -> DataFrame:
    """The final cohort rebuilt with other inclusion settings (not saved).

    Raises ``ValueError`` when ``age_min`` is not below ``age_max``.
    """
    cfg = DEFAULT.with_(
        age_min=float(age_min),
        age_max=float(age_max),
        min_icu_hours=int(min_icu_hours),
        urine_after_hour=int(urine_after_hour),
        min_hours=int(min_hours),
    )
    study = Study(spark, input_dir, cfg=cfg)
    return study.build_cohort_demographics().select(*COHORT_COLUMNS).orderBy("icustay_id")


def sensitivity_cohort(spark: SparkSession, input_dir: str) -> DataFrame:
    """The final cohort under :data:`SENSITIVITY_SETTINGS`."""
    return cohort_with_parameters(spark, input_dir, **SENSITIVITY_SETTINGS)


ATTRITION_STEPS = [
    "all_stays",
    "age_18_to_89",
    "first_icu_stay",
    "first_hosp_stay",
    "no_renal_failure",
    "icu_4_hours",
    "no_prior_dialysis",
    "urine_or_creatinine",
    "final",
]


def cohort_attrition(spark: SparkSession, input_dir: str, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Stays left after each inclusion and exclusion rule, applied in order.

    Every rule becomes a flag on one row per stay and all counts come from one
    aggregation of the running conjunctions.
    """
    from cohortflow.functions.time import hour_offset

    study = Study(spark, input_dir, cfg=cfg)
    inp = study.inputs
    no_renal = inp.comorbidity.where(F.col("renal_failure") == 0).select(
        "hadm_id", F.lit(True).alias("_no_renal")
    ).dropDuplicates(["hadm_id"])
    prior = co.prior_dialysis_exclusions(study.first_rrt(), cfg).select(
        "icustay_id", F.lit(True).alias("_prior")
    )
    signal = study.any_signal().select("icustay_id", F.lit(True).alias("_signal"))
    flags = (
        inp.stays.join(no_renal, "hadm_id", "left")
        .join(prior, "icustay_id", "left")
        .join(signal, "icustay_id", "left")
        .select(
            ((F.col("admission_age") >= cfg.age_min) & (F.col("admission_age") < cfg.age_max)).alias(
                "r1"
            ),
            (F.col("first_icu_stay") == F.lit(True)).alias("r2"),
            (F.col("first_hosp_stay") == F.lit(True)).alias("r3"),
            F.col("_no_renal").isNotNull().alias("r4"),
            (hour_offset(F.col("outtime"), F.col("intime")) >= cfg.min_icu_hours).alias("r5"),
            F.col("_prior").isNull().alias("r6"),
            F.col("_signal").isNotNull().alias("r7"),
        )
    )
    rules = [F.coalesce(F.col(c), F.lit(False)) for c in flags.columns]
    running = [F.lit(True)]
    for r in rules:
        running.append(running[-1] & r)
    running.append(running[-1])
    counts = flags.agg(
        *[F.count(F.when(cond, F.lit(1))).alias(f"s{i}") for i, cond in enumerate(running)]
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(i + 1).cast("long").alias("step_order"),
                F.lit(name).alias("step"),
                F.col(f"s{i}").cast("long").alias("stays"),
            )
            for i, name in enumerate(ATTRITION_STEPS)
        ]
    )
    return counts.select(F.inline(rows))
