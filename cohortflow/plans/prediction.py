"""Predicting dialysis or death: stages learned from the outcome, a table for daily prediction, and risks."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.functions.time import hour_offset
from cohortflow.operators import evaluation as ev, features as fe, learned_stages as ls
from cohortflow.operators.regression import ridge_logistic
from cohortflow.plans.study import Study

FOLDS = 5
OUTCOMES = {"dialysis": "dialysis_flag", "death": "death_hosp", "dialysis_or_death": "dialysis_or_death"}


def _kept(study: Study, df: DataFrame, name: str) -> DataFrame:
    study.store.save(df, name)
    return study.store.load(name)


def outcome_based_stages(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stages 0 to 3 of every cohort stay, with cutoffs learned from dialysis or death.

    Saved as ``outcome_based_stages``, and the cutoffs as ``outcome_stage_cutoffs``.
    """
    study = Study(spark, input_dir, output_dir)
    features = study.saved("model_features").withColumn("model", F.lit(0))
    cutoffs = ls.learn_cutoffs(features.drop("model"), F.array(F.lit(0)), lambda df, name: _kept(study, df, name))
    cutoffs = _kept(study, cutoffs, "outcome_stage_cutoffs")
    stages = ls.apply_cutoffs(features, cutoffs).select("icustay_id", "dialysis_or_death", *ls.STAGE_NAMES.values(), "new_stage")
    return _kept(study, stages, "outcome_based_stages")


def staging_comparison(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """The learned stages against the standard 7-day stages as predictors of each outcome.

    Each patient is staged with cutoffs learned from the other four fifths of the patients.  Besides
    both AUCs, the result counts how many stays with and without the outcome move up or down.
    """
    study = Study(spark, input_dir, output_dir)
    fold = F.pmod("subject_id", F.lit(FOLDS)).cast("int")
    own = study.inputs.stays.select("icustay_id", fold.alias("model"))
    features = study.saved("model_features").join(own, "icustay_id")
    others = F.array_remove(F.array(*[F.lit(i) for i in range(FOLDS)]), F.col("model"))
    learned = ls.learn_cutoffs(
        features.withColumn("_others", others).drop("model"), F.col("_others"), lambda df, name: _kept(study, df, f"cross_{name}")
    )
    staged = ls.apply_cutoffs(features, _kept(study, learned, "cross_stage_cutoffs")).select("icustay_id", "new_stage")
    outcomes = F.array(*[F.struct(F.lit(name).alias("outcome"), F.col(c).alias("happened")) for name, c in OUTCOMES.items()])
    positive = F.col("happened") == 1
    cells = _kept(
        study,
        study.saved("stage_outcomes")
        .join(staged, "icustay_id")
        .where("new_stage is not null and kidgo_7d is not null")
        .select("new_stage", "kidgo_7d", F.inline(outcomes))
        .where("happened is not null")
        .groupBy("outcome", "kidgo_7d", "new_stage")
        .agg(F.count(F.when(positive, 1)).alias("pos"), F.count(F.when(~positive, 1)).alias("neg")),
        "stage_move_counts",
    )

    def auc(stage: str, name: str) -> DataFrame:
        by_stage = cells.groupBy("outcome", stage).agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
        return ev.auc_from_cells(by_stage, ["outcome"], stage, "pos", "neg").select("outcome", F.col("auc").alias(name))

    up, down = F.col("new_stage") > F.col("kidgo_7d"), F.col("new_stage") < F.col("kidgo_7d")
    counted = {
        "n_pos": F.col("pos"), "n_neg": F.col("neg"),
        "pos_up": F.when(up, F.col("pos")), "pos_down": F.when(down, F.col("pos")),
        "neg_up": F.when(up, F.col("neg")), "neg_down": F.when(down, F.col("neg")),
    }
    moves = cells.groupBy("outcome").agg(*[F.sum(value).alias(name) for name, value in counted.items()])
    return (
        ev.name_list(spark, list(OUTCOMES), "outcome")
        .join(moves, "outcome", "left")
        .join(auc("kidgo_7d", "auc_standard"), "outcome", "left")
        .join(auc("new_stage", "auc_new"), "outcome", "left")
        .fillna(0, list(counted))
        .select("outcome", "n_pos", "n_neg", "auc_standard", "auc_new", "pos_up", "pos_down", "neg_up", "neg_down")
    )


def _days_at_risk(study: Study) -> DataFrame:
    """Each cohort stay and ICU day that it ended in the ICU, alive and without dialysis, and what followed within 48 hours."""
    end = F.col("day") * 24
    died = F.coalesce(F.col("death_hosp") == 1, F.lit(False))
    death, dialysis = F.when(died, hour_offset(F.col("deathtime"), F.col("intime"))), F.col("dialysis_starttime")
    soon = lambda hour: F.coalesce((hour > end) & (hour <= end + 48), F.lit(False))
    times = study.inputs.stays.select("icustay_id", "hadm_id", "outtime").join(
        study.inputs.admissions.select("hadm_id", "deathtime"), "hadm_id", "left"
    )
    return (
        study.saved("cohort_demographics")
        .select("icustay_id", "intime", "weight", "dialysis_flag", "dialysis_starttime", "death_hosp")
        .join(times, "icustay_id")
        .withColumn("day", F.explode(F.sequence(F.lit(1).cast("long"), F.lit(study.cfg.long_horizon_days).cast("long"))))
        .where(hour_offset(F.col("outtime"), F.col("intime")) >= end)
        .where((F.col("dialysis_flag") == 0) | (dialysis > end))
        .where(~died | (death > end))
        .select(
            "icustay_id", "day",
            F.when(soon(dialysis) | soon(death), 1).when(F.col("death_hosp").isNotNull(), 0).cast("long").alias("next_48h"),
        )
    )


def daily_risk_table(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """What was charted by the end of each ICU day, and whether dialysis or death followed within 48 hours.

    Charts timed after a day's end never change its features.  Both series are reduced to
    a row for each stay and day before they meet.  Saved as ``daily_risk_table``.
    """
    study = Study(spark, input_dir, output_dir)
    hour = F.col("los_icu_hour")
    creatinine = (
        study.saved("creatinine_series")
        .where(hour <= 24 * study.cfg.long_horizon_days)
        .groupBy("icustay_id", fe.day_index(hour).alias("day"))
        .agg(
            F.max(F.struct("los_icu_hour", "creatinine")).alias("_last"),
            F.max("creatinine").alias("_max"),
            F.max("creatinine_ratio").alias("_ratio"),
        )
    )
    weights = fe.imputed_weights(study.saved("cohort_demographics"), study.cfg)
    urine = fe.urine_rate(fe.daily_urine(study.saved("urine_series"), study.cfg.long_horizon_days), weights)
    so_far = Window.partitionBy("icustay_id").orderBy("day")  # a week at most
    highest: dict[str, Column] = {
        "creatinine_last": F.max("_last").over(so_far)["creatinine"],
        "creatinine_max": F.max("_max").over(so_far),
        "creatinine_ratio_max": F.max("_ratio").over(so_far),
    }
    table = (
        _days_at_risk(study)
        .join(creatinine, ["icustay_id", "day"], "left")
        .join(urine, ["icustay_id", "day"], "left")
        .select(
            "icustay_id", "day", *[value.alias(name) for name, value in highest.items()],
            F.col("uo").alias("urine_rate"), F.min("uo").over(so_far).alias("urine_rate_min"), "next_48h",
        )
    )
    return _kept(study, table, "daily_risk_table")


RISK_TERMS = ["day", "creatinine_last", "creatinine_ratio_max", "urine_rate_min", "no_creatinine", "no_urine"]


def calibrated_risk(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Risk of dialysis or death within 48 hours for each stay and ICU day, as often as such days were followed by it.

    A logistic regression on the other four fifths of the patients gives each row a score.  A rising
    function fitted to all rows then turns scores into risks that match the observed rates.  Score and risk are NULL
    if the other patients show only one outcome.
    """
    study = Study(spark, input_dir, output_dir)
    fold = F.pmod("subject_id", F.lit(FOLDS)).cast("int")
    missing = {"no_creatinine": "creatinine_last", "no_urine": "urine_rate_min"}
    rows = _kept(
        study,
        daily_risk_table(spark, input_dir, output_dir)
        .where("next_48h is not null")
        .join(study.inputs.stays.select("icustay_id", fold.alias("fold")), "icustay_id")
        .withColumns({name: F.col(of).isNull().cast("int") for name, of in missing.items()})
        .fillna(0.0, ["creatinine_last", "creatinine_ratio_max", "urine_rate_min"])
        .select("icustay_id", "day", "next_48h", "fold", *RISK_TERMS[1:]),
        "risk_rows",
    )
    score = F.lit(None).cast("double")
    for k in range(FOLDS):
        fitted = ridge_logistic(rows.where(F.col("fold") != k), "next_48h", RISK_TERMS)
        if fitted is not None:
            intercept, *slopes = map(float, fitted[0])
            z = sum((F.lit(b) * F.col(term) for b, term in zip(slopes, RISK_TERMS, strict=True)), F.lit(intercept))
            score = F.when(F.col("fold") == k, 1 / (1 + F.exp(-z))).otherwise(score)
    scored = _kept(study, rows.select("icustay_id", "day", "next_48h", score.alias("score")), "risk_scores")
    known = scored.where("score is not null")
    if known.isEmpty():
        return scored.withColumn("risk", F.col("score"))
    model = IsotonicRegression(featuresCol="score", labelCol="next_48h", predictionCol="risk").fit(known)
    return model.transform(known).unionByName(scored.where("score is null").withColumn("risk", F.col("score")))
