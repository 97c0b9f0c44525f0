"""What became of the cohort, beside each stay's 7-day kidney-injury stage.

In-hospital survival, events after discharge, adjusted odds of dialysis or death, and the daily risk
of death as stages change.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.functions.time import elapsed_seconds, hour_offset
from cohortflow.operators.injury import creatinine_stages
from cohortflow.operators.regression import ridge_hazards, ridge_logistic
from cohortflow.plans.study import Study

TERMS = ["stage_1", "stage_2", "stage_3", "age_10", "male", "sofa"]


def survival_by_stage(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Kaplan-Meier survival in hospital by days since ICU admission, per 7-day stage (NULL its own group).

    Patients discharged alive are no longer observed from that day on.
    """
    study = Study(spark, input_dir, output_dir)
    died = F.col("death_hosp") == 1
    left = F.when(died, F.col("deathtime")).otherwise(F.col("dischtime"))
    days = (
        study.saved("stage_outcomes")
        .where(F.col("death_hosp").isNotNull())
        .select("icustay_id", "kidgo_7d", "death_hosp")
        .join(study.inputs.stays.select("icustay_id", "hadm_id", "intime"), "icustay_id")
        .join(study.inputs.admissions.select("hadm_id", "deathtime", "dischtime"), "hadm_id")
        .groupBy("kidgo_7d", F.floor(hour_offset(left, F.col("intime")) / 24).alias("day"))
        .agg(F.count(F.when(died, 1)).alias("deaths"), F.count(F.when(~died, 1)).alias("discharged"))
    )
    by_day = Window.partitionBy("kidgo_7d").orderBy("day")
    at_risk = F.sum(F.col("deaths") + F.col("discharged")).over(by_day.rowsBetween(0, Window.unboundedFollowing))
    return days.withColumn("at_risk", at_risk).select(
        "kidgo_7d",
        "day",
        "at_risk",
        "deaths",
        "discharged",
        F.product(1 - F.col("deaths") / F.col("at_risk")).over(by_day).alias("survival"),
    )


def outcomes_after_discharge(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Whole days from discharge to readmission, later dialysis and later death of patients who left alive.

    Only the patient's other admissions count, and only times after the discharge.
    """
    study = Study(spark, input_dir, output_dir)
    stays, admissions = study.inputs.stays, study.inputs.admissions
    home = (
        study.saved("stage_outcomes")
        .select("icustay_id", "kidgo_7d")
        .join(stays.select("icustay_id", "hadm_id", "subject_id"), "icustay_id")
        .join(admissions.where(F.col("deathtime").isNull()).select("hadm_id", F.col("dischtime").alias("_home")), "hadm_id")
    )
    patients = home.select("icustay_id", "subject_id", F.col("hadm_id").alias("_own"), "_home")
    other = F.col("hadm_id") != F.col("_own")

    def first_after(time: str):
        return F.min(F.when(F.col(time) > F.col("_home"), F.col(time))).alias(time)

    later = (
        patients.join(admissions.select("subject_id", "hadm_id", "admittime", "deathtime"), "subject_id")
        .where(other)
        .groupBy("icustay_id")
        .agg(first_after("admittime"), first_after("deathtime"))
    )
    dialysis = (
        patients.join(stays.select("subject_id", "hadm_id", F.col("icustay_id").alias("_later")), "subject_id")
        .where(other)
        .join(study.inputs.rrt.select(F.col("icustay_id").alias("_later"), "charttime").distinct(), "_later")
        .groupBy("icustay_id")
        .agg(first_after("charttime"))
    )

    def days_to(time: str):
        return F.floor(elapsed_seconds(F.col("_home"), F.col(time)) / 86_400).cast("long")

    return (
        home.join(later, "icustay_id", "left")
        .join(dialysis, "icustay_id", "left")
        .select(
            "icustay_id",
            "kidgo_7d",
            days_to("admittime").alias("days_to_readmission"),
            days_to("charttime").alias("days_to_dialysis"),
            days_to("deathtime").alias("days_to_death"),
        )
    )


def _terms(stage: Column) -> list[Column]:
    """TERMS of a row with age, gender and sofa."""
    stages = [(stage == k).cast("int").alias(f"stage_{k}") for k in (1, 2, 3)]
    return [*stages, (F.col("age") / 10).alias("age_10"), (F.col("gender") == "M").cast("int").alias("male"), F.col("sofa")]


def _ratios(beta: np.ndarray, curvature: np.ndarray) -> np.ndarray:
    """Ratio of each coefficient with the ends of its 95 % interval."""
    margin = 1.96 * np.sqrt(np.diag(np.linalg.inv(curvature)))
    return np.exp(np.column_stack([beta, beta - margin, beta + margin]))


def adjusted_outcome_odds(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Odds ratios of dialysis or death per 7-day stage against stage 0, adjusted for age, sex and organ failure score.

    Columns: term, n, odds_ratio, low, high (a 95 % interval).  Stays without a stage,
    gender or score are left out; ratios are NULL if only one outcome occurs.
    """
    study = Study(spark, input_dir, output_dir)
    stage = F.col("kidgo_7d")
    rows = (
        study.saved("stage_outcomes")
        .select("icustay_id", "kidgo_7d", "dialysis_or_death")
        .join(study.saved("cohort_demographics").select("icustay_id", "gender", "age", "sofa"), "icustay_id")
        .where(stage.isNotNull() & F.col("gender").isNotNull() & F.col("sofa").isNotNull())
        .select(
            "dialysis_or_death",
            *_terms(stage),
        )
    )
    study.store.save(rows, "outcome_odds_rows")
    rows = study.store.load("outcome_odds_rows")
    n = rows.count()
    fitted = ridge_logistic(rows, "dialysis_or_death", TERMS)
    if fitted is None:
        found = [(term, n, None, None, None) for term in TERMS]
    else:
        beta, curvature = fitted
        ratios = _ratios(beta, curvature)[1:]
        found = [(term, n, *map(float, r)) for term, r in zip(TERMS, ratios, strict=True)]
    return spark.createDataFrame(found, "term string, n bigint, odds_ratio double, low double, high double")


def daily_hazard_ratios(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """How much each current kidney-injury stage raises the risk of death in hospital from day to day.

    A stay counts on each day until discharge or death, with the stage of its latest creatinine draw by then.
    Deaths are compared with the stays at risk on the same day, adjusted for age, sex and organ failure
    score.  Columns: term, deaths, hazard_ratio, low, high (a 95 % interval).
    """
    study = Study(spark, input_dir, output_dir)
    died = F.col("death_hosp") == 1
    last_day = F.floor(hour_offset(F.when(died, F.col("deathtime")).otherwise(F.col("dischtime")), F.col("intime")) / 24)
    stays = (
        study.saved("cohort_demographics")
        .where("death_hosp is not null and gender is not null and sofa is not null")
        .select("icustay_id", "death_hosp", "gender", "sofa", "age")
        .join(study.inputs.stays.select("icustay_id", "hadm_id", "intime"), "icustay_id")
        .join(study.inputs.admissions.select("hadm_id", "deathtime", "dischtime"), "hadm_id")
        .withColumn("last_day", last_day)
        .where("last_day >= 1")
    )
    first_day = F.greatest(F.floor(F.col("los_icu_hour") / 24) + 1, F.lit(1))
    stages = (
        creatinine_stages(study.inputs.labs, stays.select("hadm_id", "icustay_id", "intime"))
        .groupBy("icustay_id", first_day.alias("day"))
        .agg(F.max(F.struct("charttime", "stage"))["stage"].alias("stage"))
    )
    so_far = Window.partitionBy("icustay_id").orderBy("day")
    days = (
        stays.withColumn("day", F.explode(F.sequence(F.lit(1).cast("long"), "last_day")))
        .join(stages, ["icustay_id", "day"], "left")
        .withColumn("stage", F.last("stage", ignorenulls=True).over(so_far))
        .where("stage is not null")
        .select("day", (died & (F.col("day") == F.col("last_day"))).cast("int").alias("died"), *_terms(F.col("stage")))
    )
    study.store.save(days, "days_at_risk_of_death")
    days = study.store.load("days_at_risk_of_death")
    deaths = days.where("died = 1").count()
    ratios = _ratios(*ridge_hazards(days, "day", "died", TERMS))
    found = [(term, deaths, *map(float, r)) for term, r in zip(TERMS, ratios, strict=True)]
    return spark.createDataFrame(found, "term string, deaths bigint, hazard_ratio double, low double, high double")
