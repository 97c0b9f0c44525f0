"""Analyses of the saved study results: outcome rates, stage and feature discrimination, summaries.

Each job takes the Spark session, the folder of input tables and an optional
output folder of saved study results; it reads the saved cohort, training
table or stage table (computing and saving it first when missing) and returns
a small lazy DataFrame.  Every count comes from grouped or conditional
aggregation, which Spark combines on the map side before shuffling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.clinical import composite_outcome
from cohortflow.operators import evaluation as ev, features as fe, staging as st
from cohortflow.plans.study import FEATURE_COLUMNS, Study
from cohortflow.sources.schemas import COMORBIDITY_FLAGS

# Scores of the precomputed stage table and their columns.
STAGE_SCORES = {"2d": "kidgo_2d", "7d": "kidgo_7d"}
OUTCOMES = {"dialysis": "dialysis_flag", "death": "death_hosp", "dialysis_or_death": "dialysis_or_death"}
# Direction in which each feature predicts dialysis or death.
FEATURE_DIRECTIONS = {f: ("<=" if f.startswith("urine") else ">=") for f in FEATURE_COLUMNS}
URINE_FEATURES = ["urine_2d_min", "urine_7d_min"]
URINE_THRESHOLDS = [k / 10 for k in range(1, 11)]  # mL/kg/h
MISSINGNESS_COLUMNS = ["death_hosp", "age", "los_icu_day", *FEATURE_COLUMNS]


def _saved(spark: SparkSession, input_dir: str, output_dir: str | None, name: str) -> DataFrame:
    return Study(spark, input_dir, output_dir).saved(name)


def _positive(col: str = "dialysis_or_death") -> Column:
    return F.coalesce(F.col(col) == 1, F.lit(False))


def _rate(num: Column, den: Column) -> Column:
    return F.when(den > 0, num / den.cast("double"))


# ---- stage tables -----------------------------------------------------------------------


def stage_outcome_rates(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Outcome rate per stage for both stage windows and the three outcomes (24 rows)."""
    so = _saved(spark, input_dir, output_dir, "stage_outcomes")
    windows = F.array(*[F.struct(F.lit(w).alias("window"), F.col(c).alias("aki")) for w, c in STAGE_SCORES.items()])
    counted = (
        so.select(*OUTCOMES.values(), F.inline(windows))
        .where(F.col("aki").isNotNull())
        .groupBy("window", "aki")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            *[F.count(F.when(_positive(c), F.lit(1))).alias(f"_{o}") for o, c in OUTCOMES.items()],
        )
    )
    grid = spark.createDataFrame(
        [(w, int(a)) for w in STAGE_SCORES for a in (0, 1, 2, 3)], "window string, aki bigint"
    )
    n = F.coalesce(F.col("_n"), F.lit(0)).cast("long")
    rows = F.array(
        *[
            F.struct(
                F.lit(o).alias("outcome"),
                n.alias("n_stays"),
                F.coalesce(F.col(f"_{o}"), F.lit(0)).cast("long").alias("n_positive"),
            )
            for o in OUTCOMES
        ]
    )
    return (
        F.broadcast(grid)
        .join(counted, ["window", "aki"], "left")
        .select("window", "aki", F.inline(rows))
        .select("window", "aki", "outcome", "n_stays", "n_positive", _rate(F.col("n_positive"), F.col("n_stays")).alias("rate"))
    )


def stage_crosstab(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Stays by 48-hour stage against 7-day stage (NULL a value of its own), with positives."""
    so = _saved(spark, input_dir, output_dir, "stage_outcomes")
    return so.groupBy("kidgo_2d", "kidgo_7d").agg(
        F.count(F.lit(1)).cast("long").alias("stays"),
        F.count(F.when(_positive(), F.lit(1))).cast("long").alias("positive"),
    )


def stage_roc_points(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """ROC points of both stages for dialysis or death at thresholds 0 to 4."""
    so = _saved(spark, input_dir, output_dir, "stage_outcomes")
    return ev.roc_points(so, STAGE_SCORES, _positive(), [0, 1, 2, 3, 4])


def stage_auc(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Area under the ROC curve of both stages for dialysis or death."""
    so = _saved(spark, input_dir, output_dir, "stage_outcomes")
    long = ev.melt(so, list(STAGE_SCORES.values()), ["dialysis_or_death"], name="_col")
    long = long.select(
        "dialysis_or_death",
        F.when(F.col("_col") == "kidgo_2d", "2d").otherwise("7d").alias("score"),
        "value",
    )
    counts = ev.class_counts(long, _positive(), key="score")
    return ev.auc(counts, list(STAGE_SCORES), key="score")


def _share_by_stage(spark, input_dir, output_dir, selected: Column) -> DataFrame:
    so = _saved(spark, input_dir, output_dir, "stage_outcomes")
    return st.stage_share(so, selected, "kidgo_7d", (0, 1, 2, 3), denominator=None)


def death_share_by_stage(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Share of in-hospital deaths of the cohort at each 7-day stage."""
    return _share_by_stage(spark, input_dir, output_dir, _positive("death_hosp"))


def dialysis_share_by_stage(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Share of dialysed cohort stays at each 7-day stage."""
    return _share_by_stage(spark, input_dir, output_dir, _positive("dialysis_flag"))


def stage_outcome_share_normalized(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Share of dialysis-or-death stays at each 7-day stage over such stays with a stage."""
    return _share_by_stage(spark, input_dir, output_dir, _positive())


def severity_by_stage(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Mean first-day severity scores and composite rate per 7-day stage (NULL its own group)."""
    study = Study(spark, input_dir, output_dir)
    so = study.saved("stage_outcomes").select("icustay_id", "kidgo_7d", "dialysis_or_death")
    cohort = study.saved("cohort_demographics").select("icustay_id", "sofa", "apsiii")
    return (
        so.join(cohort, "icustay_id")
        .groupBy("kidgo_7d")
        .agg(
            F.count(F.lit(1)).cast("long").alias("stays"),
            F.avg("sofa").alias("mean_sofa"),
            F.avg("apsiii").alias("mean_apsiii"),
            (F.count(F.when(_positive(), F.lit(1))) / F.count(F.lit(1))).alias("composite_rate"),
        )
    )


# ---- cohort summaries -------------------------------------------------------------------


def _cohort_outcome(cohort: DataFrame) -> Column:
    return composite_outcome(F.col("dialysis_flag"), F.col("death_hosp")).alias("dialysis_or_death")


def cohort_summary_by_outcome(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Baseline characteristics of the cohort per dialysis-or-death value."""
    cohort = _saved(spark, input_dir, output_dir, "cohort_demographics")
    return cohort.groupBy(_cohort_outcome(cohort)).agg(
        F.count(F.lit(1)).cast("long").alias("stays"),
        F.count(F.when(F.col("gender") == "M", F.lit(1))).cast("long").alias("male"),
        F.avg("age").alias("mean_age"),
        F.avg("sofa").alias("mean_sofa"),
        F.avg("apsiii").alias("mean_apsiii"),
        F.avg("bmi").alias("mean_bmi"),
        F.count(F.when(F.col("admission_type") == "EMERGENCY", F.lit(1))).cast("long").alias("emergency"),
    )


def outcome_by_careunit(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Dialysis, death and composite counts of the cohort per first care unit."""
    cohort = _saved(spark, input_dir, output_dir, "cohort_demographics")
    composite = F.count(F.when((F.col("dialysis_flag") == 1) | F.coalesce(F.col("death_hosp") != 0, F.lit(True)), F.lit(1)))
    return cohort.groupBy("first_careunit").agg(
        F.count(F.lit(1)).cast("long").alias("stays"),
        F.count(F.when(F.col("dialysis_flag") == 1, F.lit(1))).cast("long").alias("dialysis"),
        F.count(F.when(F.col("death_hosp") == 1, F.lit(1))).cast("long").alias("deaths"),
        F.count(F.when(F.col("death_hosp").isNull(), F.lit(1))).cast("long").alias("unknown_death"),
        composite.cast("long").alias("composite"),
        (composite / F.count(F.lit(1))).alias("composite_rate"),
    )


def comorbidity_by_outcome(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Prevalence of each comorbidity flag (other than renal failure) per dialysis-or-death value."""
    study = Study(spark, input_dir, output_dir)
    cohort = study.saved("cohort_demographics")
    flags = [f for f in COMORBIDITY_FLAGS if f != "renal_failure"]
    admissions = study.inputs.stays.select("icustay_id", "hadm_id")
    joined = (
        cohort.select("icustay_id", _cohort_outcome(cohort))
        .join(admissions, "icustay_id")
        .join(study.inputs.comorbidity.select("hadm_id", *flags), "hadm_id")
    )
    counted = joined.groupBy("dialysis_or_death").agg(
        F.count(F.lit(1)).alias("stays"),
        *[F.count(F.when(F.col(f) == 1, F.lit(1))).alias(f) for f in flags],
    )
    rows = F.array(
        *[F.struct(F.lit(f).alias("comorbidity"), F.col(f).cast("long").alias("with_flag")) for f in flags]
    )
    return counted.select("dialysis_or_death", F.col("stays").cast("long").alias("stays"), F.inline(rows)).select(
        "comorbidity",
        "dialysis_or_death",
        "stays",
        "with_flag",
        (F.col("with_flag") / F.col("stays")).alias("share"),
    )


# ---- training-table features ------------------------------------------------------------


def feature_missingness(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """NULL counts of the training table's columns, overall and among outcome-positive stays."""
    table = _saved(spark, input_dir, output_dir, "model_features")
    counts = table.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(f"{c}|m") for c in MISSINGNESS_COLUMNS],
        *[
            F.count(F.when(F.col(c).isNull() & _positive(), F.lit(1))).alias(f"{c}|p")
            for c in MISSINGNESS_COLUMNS
        ],
    )
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("feature"),
                F.col(f"`{c}|m`").cast("long").alias("missing"),
                F.col(f"`{c}|p`").cast("long").alias("missing_positive"),
            )
            for c in MISSINGNESS_COLUMNS
        ]
    )
    return counts.select("_rows", F.inline(rows)).select(
        "feature", "missing", _rate(F.col("missing"), F.col("_rows")).alias("missing_share"), "missing_positive"
    )


def _feature_counts(spark, input_dir, output_dir) -> DataFrame:
    """Outcome counts per feature and value, saved because cuts, running totals and results all read them."""
    study = Study(spark, input_dir, output_dir)
    long = ev.melt(study.saved("model_features"), FEATURE_COLUMNS, ["dialysis_or_death"])
    study.store.save(ev.class_counts(long, _positive()), "feature_value_counts")
    return study.store.load("feature_value_counts")


def feature_auc(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """AUC of each creatinine and urine feature of the training table for dialysis or death."""
    return ev.auc(_feature_counts(spark, input_dir, output_dir), FEATURE_COLUMNS)


def feature_best_cutoff(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Youden-optimal cutoff of each feature: the study's candidate criteria."""
    directions = spark.createDataFrame(list(FEATURE_DIRECTIONS.items()), "feature string, direction string")
    return ev.best_cutoffs(_feature_counts(spark, input_dir, output_dir), directions).select(
        "feature", "direction", "cutoff", "sensitivity", "specificity", "youden"
    )


def _criteria_outcomes(study: Study) -> DataFrame:
    """Cohort stays with the dialysis-or-death label of the training table."""
    labels = study.saved("model_features").select("icustay_id", "dialysis_or_death")
    return study.saved("cohort_demographics").select("icustay_id").join(labels, "icustay_id", "left")


def creatinine_criteria_search(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Best cutoff on peak creatinine ratio and peak rise over baseline for horizons of 1-7 ICU days.

    All 14 scores of a stay come from one grouping of its hourly series; the
    cutoff search then runs once over all scores together.
    """
    study = Study(spark, input_dir, output_dir)
    days = list(range(1, study.cfg.long_horizon_days + 1))
    scores = fe.creatinine_horizon_features(
        study.saved("creatinine_series"), tuple(24 * d for d in days), tuple(str(d) for d in days)
    )
    stays = _criteria_outcomes(study).join(scores, "icustay_id", "left")
    cells = F.array(
        *[
            F.struct(F.lit(d).cast("long").alias("days"), F.lit(m).alias("measure"), F.col(f"{m}_{d}").alias("value"))
            for d in days
            for m in ("ratio", "change")
        ]
    )
    long = stays.select("dialysis_or_death", F.inline(cells))
    counts = long.where(F.col("value").isNotNull()).groupBy("days", "measure", "value").agg(
        F.count(F.when(_positive(), F.lit(1))).alias("pos"),
        F.count(F.when(~_positive(), F.lit(1))).alias("neg"),
    )
    directions = spark.createDataFrame(
        [(d, m, ">=") for d in days for m in ("ratio", "change")], "days bigint, measure string, direction string"
    )
    return ev.best_cutoffs(counts, directions, ["days", "measure"]).select(
        "days", "measure", "n", "cutoff", "sensitivity", "specificity", "youden"
    )


def urine_criteria_search(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Best low-urine rate cutoff for horizons of 1-7 ICU days.

    A stay's score for ``d`` days is its lowest daily rate over the present
    days ``1..d``; all seven come from one grouping of the hourly series.
    """
    study = Study(spark, input_dir, output_dir)
    cfg = study.cfg
    days = list(range(1, cfg.long_horizon_days + 1))
    cohort = study.saved("cohort_demographics")
    wide = fe.daily_totals_wide(study.saved("urine_series"), cfg.long_horizon_days)
    rate_of = F.lit(24.0) * F.col("weight_used")
    scores = wide.join(fe.imputed_weights(cohort, cfg), "icustay_id").select(
        "icustay_id",
        *[
            (fe.least_present([F.col(f"day_{k}") for k in range(1, d + 1)]) / rate_of).alias(f"min_{d}")
            for d in days
        ],
    )
    stays = _criteria_outcomes(study).join(scores, "icustay_id", "left")
    cells = F.array(*[F.struct(F.lit(d).cast("long").alias("days"), F.col(f"min_{d}").alias("value")) for d in days])
    long = stays.select("dialysis_or_death", F.inline(cells))
    counts = long.where(F.col("value").isNotNull()).groupBy("days", "value").agg(
        F.count(F.when(_positive(), F.lit(1))).alias("pos"),
        F.count(F.when(~_positive(), F.lit(1))).alias("neg"),
    )
    directions = spark.createDataFrame([(d, "<=") for d in days], "days bigint, direction string")
    return ev.best_cutoffs(counts, directions, ["days"]).select(
        "days", "n", "cutoff", "sensitivity", "specificity", "youden"
    )


def urine_threshold_sweep(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Confusion counts of ``urine minimum < k/10 mL/kg/h`` for both horizons against dialysis or death."""
    table = _saved(spark, input_dir, output_dir, "model_features")
    return ev.threshold_confusion(table, URINE_FEATURES, F.col("dialysis_or_death") == 1, URINE_THRESHOLDS)


BOOTSTRAP_REPLICATES = 1000
BOOTSTRAP_SEED = 20240611


def stage_auc_bootstrap(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    replicates: int = BOOTSTRAP_REPLICATES,
    seed: int = BOOTSTRAP_SEED,
    level: float = 0.95,
) -> DataFrame:
    """Percentile bootstrap interval for the AUC of each precomputed stage against dialysis or death.

    The stage table is reduced to counts per (score, stage, outcome); each
    replicate redraws those counts (Poisson bootstrap of stays) and
    recomputes the AUC, so the work per replicate does not grow with the cohort.
    Columns: score, n_pos, n_neg, auc, replicates, boot_mean, boot_se, ci_low, ci_high;
    ``replicates`` counts the replicates that drew both classes (the others have no AUC).
    """
    so = _saved(spark, input_dir, output_dir, "stage_outcomes")
    cells = (
        so.select(
            "dialysis_or_death",
            F.inline(F.array(*[F.struct(F.lit(s).alias("score"), F.col(c).alias("stage")) for s, c in STAGE_SCORES.items()])),
        )
        .where(F.col("stage").isNotNull())
        .groupBy("score", "stage", _positive().alias("positive"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    point = ev.auc_from_cells(
        cells.groupBy("score", "stage").agg(
            F.sum(F.when(F.col("positive"), F.col("n")).otherwise(0)).alias("pos"),
            F.sum(F.when(~F.col("positive"), F.col("n")).otherwise(0)).alias("neg"),
        ),
        ["score"],
        "stage",
        "pos",
        "neg",
    )
    drawn = ev.poisson_draws(cells, replicates, seed).groupBy("replicate", "score", "stage").agg(
        F.sum(F.when(F.col("positive"), F.col("draw")).otherwise(0)).alias("pos"),
        F.sum(F.when(~F.col("positive"), F.col("draw")).otherwise(0)).alias("neg"),
    )
    boot = ev.auc_from_cells(drawn, ["replicate", "score"], "stage", "pos", "neg")
    tail = (1.0 - level) / 2.0
    summary = boot.where(F.col("auc").isNotNull()).groupBy("score").agg(
        F.count(F.lit(1)).cast("long").alias("replicates"),
        F.avg("auc").alias("boot_mean"),
        F.stddev_samp("auc").alias("boot_se"),
        F.percentile("auc", tail).alias("ci_low"),
        F.percentile("auc", 1.0 - tail).alias("ci_high"),
    )
    names = ev.name_list(spark, list(STAGE_SCORES), "score")
    return (
        F.broadcast(names)
        .join(point, "score", "left")
        .join(summary, "score", "left")
        .select(
            "score",
            F.coalesce(F.col("n_pos"), F.lit(0)).cast("long").alias("n_pos"),
            F.coalesce(F.col("n_neg"), F.lit(0)).cast("long").alias("n_neg"),
            "auc",
            F.coalesce(F.col("replicates"), F.lit(0)).cast("long").alias("replicates"),
            "boot_mean",
            "boot_se",
            "ci_low",
            "ci_high",
        )
    )
