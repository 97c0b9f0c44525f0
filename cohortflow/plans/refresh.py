"""Bring saved study results up to date by merging changes instead of replacing them blindly.

``cohort_upsert`` recomputes which stays qualify from the current input (that
needs the whole input), compares the result with the saved cohort by stay id
and a hash of each row, and writes a new version only when stays were
inserted, replaced or removed.  The new version keeps every unchanged saved
row and is made visible in one step by the table store's commit marker, so
readers see either the old or the new table; a repeated run finds no change
and writes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.functions.numeric import sum_micros, to_micros
from cohortflow.operators import series as se
from cohortflow.plans.study import COHORT_COLUMNS, MODEL_COLUMNS, Study
from cohortflow.sources.schemas import INPUT_SCHEMAS


def _row_hash(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.withColumn("_hash", F.xxhash64(*[F.col(c) for c in columns]))


def merge_by_key(saved: DataFrame, current: DataFrame, key: str, columns: list[str]) -> tuple[DataFrame, DataFrame]:
    """``(merged, changes)``: the saved rows updated to ``current`` by ``key``, and one row per
    inserted, replaced or deleted key with its ``change``.

    Unchanged rows are taken from ``saved``; the comparison uses a 64-bit hash of
    all columns plus an exact comparison of the rows whose hashes match.
    """
    old = _row_hash(saved.select(*columns), columns).alias("o")
    new = _row_hash(current.select(*columns), columns).alias("n")
    joined = old.join(new, F.col(f"o.{key}") == F.col(f"n.{key}"), "full_outer")
    same = F.col("o._hash") == F.col("n._hash")
    for c in columns:
        same = same & F.col(f"o.{c}").eqNullSafe(F.col(f"n.{c}"))
    change = (
        F.when(F.col(f"o.{key}").isNull(), F.lit("insert"))
        .when(F.col(f"n.{key}").isNull(), F.lit("delete"))
        .when(~same, F.lit("replace"))
    )
    tagged = joined.select(
        F.coalesce(F.col(f"n.{key}"), F.col(f"o.{key}")).alias("_key"),
        change.alias("change"),
        F.struct(*[F.col(f"o.{c}").alias(c) for c in columns]).alias("_old"),
        F.struct(*[F.col(f"n.{c}").alias(c) for c in columns]).alias("_new"),
    )
    merged = tagged.where(F.col("change").isNull() | (F.col("change") != "delete")).select(
        F.when(F.col("change").isNull(), F.col("_old")).otherwise(F.col("_new")).alias("_row")
    ).select("_row.*")
    changes = tagged.where(F.col("change").isNotNull()).select(F.col("_key").alias(key), "change")
    return merged, changes


def cohort_upsert(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Merge the cohort of the current input into the saved cohort; returns the saved rows."""
    study = Study(spark, input_dir, output_dir)
    store = study.store
    if not store.exists("cohort_demographics"):
        return study.saved("cohort_demographics").orderBy("icustay_id")
    study.check_keys()
    # saved first, so that comparing and merging don't each build it
    store.save(study.build_cohort_demographics(), "cohort_candidates")
    current = store.load("cohort_candidates")
    merged, changes = merge_by_key(store.load("cohort_demographics"), current, "icustay_id", COHORT_COLUMNS)
    if not changes.isEmpty():
        study.save("cohort_demographics", merged)
    return store.load("cohort_demographics").orderBy("icustay_id")


def stay_digests(cohort: DataFrame, urine_series: DataFrame, creatinine_series: DataFrame) -> DataFrame:
    """``(icustay_id, digest)``: a hash of the stay's cohort row and all its series rows.

    Series rows are unique per stay and hour, so an XOR of their hashes is an
    order-independent digest computed with one grouped aggregation.
    """
    def series_digest(series: DataFrame, name: str) -> DataFrame:
        return series.groupBy("icustay_id").agg(
            F.bit_xor(F.xxhash64(*[F.col(c) for c in series.columns])).alias(name)
        )

    rows = cohort.select("icustay_id", F.xxhash64(*[F.col(c) for c in COHORT_COLUMNS]).alias("_c"))
    return (
        rows.join(series_digest(urine_series, "_u"), "icustay_id", "left")
        .join(series_digest(creatinine_series, "_k"), "icustay_id", "left")
        .select("icustay_id", F.xxhash64("_c", "_u", "_k").alias("digest"))
    )


def feature_table_refresh(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Recompute the saved training table only for stays whose cohort row or series changed.

    A digest of what each feature row was computed from is saved with every version that this job
    writes; for other versions it is worked out from the earlier results that they were built from.  Stays with a
    new, changed or vanished digest are rebuilt or removed and merged into the table by stay id.
    Nothing is written where nothing changed.  A table built by other settings is rebuilt as a whole.
    """
    study = Study(spark, input_dir, output_dir)
    store = study.store
    if study.up_to_date("model_features"):
        return store.load("model_features").orderBy("icustay_id")
    cohort = study.saved("cohort_demographics")
    urine = study.saved("urine_series")
    creat = study.saved("creatinine_series")
    store.save(stay_digests(cohort, urine, creat), "stay_digests")
    now = store.load("stay_digests")
    before = _earlier_digests(study)
    if before is None or not _same_rules(study, "model_features"):
        study.save("model_features", study.build_model_features(cohort, urine, creat), {"digests": now})
        return store.load("model_features").orderBy("icustay_id")
    features = store.load("model_features")
    changed = (
        now.alias("a")
        .join(before.alias("b"), "icustay_id", "full_outer")
        .where(~F.col("a.digest").eqNullSafe(F.col("b.digest")))
        .select("icustay_id")
    )
    if changed.isEmpty():
        return features.orderBy("icustay_id")
    rebuilt = study.build_model_features(*(table.join(changed, "icustay_id", "left_semi") for table in (cohort, urine, creat)))
    merged = features.join(changed, "icustay_id", "left_anti").select(*MODEL_COLUMNS).unionByName(rebuilt)
    study.save("model_features", merged, {"digests": now})
    return store.load("model_features").orderBy("icustay_id")


def _earlier_digests(study: Study) -> DataFrame | None:
    """What the saved training table was computed from, or None if that can't be told any more."""
    if study.store.has_side("model_features", "digests"):
        return study.store.load("model_features", "digests")
    paths = study.store.meta("model_features").get("built_from", {}).get("results", {})
    sources = [paths.get(name) for name in ("cohort_demographics", "urine_series", "creatinine_series")]
    if not all(path and study.store.is_complete(path) for path in sources):
        return None
    return stay_digests(*map(study.store.load_path, sources))


def _same_rules(study: Study, name: str) -> bool:
    """Whether a saved result was built by the present settings and job version."""
    then, now = study.store.meta(name).get("built_from", {}), study.built_from(name)
    return all(then.get(k) == now[k] for k in ("settings", "job_version"))


def urine_series_upsert(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Bring the saved hourly urine series up to date by reading new urine files only.

    Every saved series comes with the list of files that it holds and the version of the
    cohort that it was built for.  New charts of its stays are summed per hour and added to
    the saved hours, and the baseline and ratios of the touched stays are recomputed.  Stays
    that the cohort has gained are read from all files, and those that it has lost are removed.
    Merging again changes nothing.  When there is no such series, or a file that it holds was
    changed or removed, it is built anew.
    """
    study = Study(spark, input_dir, output_dir)
    store = study.store
    cohort = study.saved("cohort_demographics").select("icustay_id", "intime")
    if study.up_to_date("urine_series"):
        return store.load("urine_series").orderBy("icustay_id", "los_icu_hour")
    meta = store.meta("urine_series").get("built_from", {})
    held = store.load("urine_series", "files") if store.has_side("urine_series", "files") else None
    present = study.urine_files()
    earlier = meta.get("results", {}).get("cohort_demographics")
    if held is None or earlier is None or not _same_rules(study, "urine_series") or not held.exceptAll(present).isEmpty():
        return study.job("urine_series")
    new = [r["path"] for r in present.exceptAll(held).select("path").collect()]
    known = cohort.join(store.load_path(earlier).select("icustay_id", "intime"), ["icustay_id", "intime"], "left_semi")
    gained = cohort.join(known, "icustay_id", "left_anti")
    hours = se.hourly_urine_micro(study.inputs.urine, gained)
    if new:
        charts = spark.read.schema(INPUT_SCHEMAS["urineoutput"]).parquet(*new)
        hours = hours.unionByName(se.hourly_urine_micro(charts, known))
    store.save(hours, "new_urine_hours")
    fresh = store.load("new_urine_hours")
    touched = fresh.select("icustay_id").distinct()
    saved = store.load("urine_series").join(known, "icustay_id", "left_semi")
    old = saved.join(touched, "icustay_id", "left_semi").select(
        "icustay_id", "los_icu_hour", to_micros(F.col("urineout")).alias("urine_micro")
    )
    summed = old.unionByName(fresh).groupBy("icustay_id", "los_icu_hour").agg(sum_micros(F.col("urine_micro")).alias("urine_micro"))
    rebuilt = se.urine_series_from_hours(summed)
    study.save("urine_series", saved.join(touched, "icustay_id", "left_anti").unionByName(rebuilt.select(*saved.columns)))
    return store.load("urine_series").orderBy("icustay_id", "los_icu_hour")
