"""Outcomes of the cohort by admission diagnosis."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortflow.operators.spellings import spelling_groups
from cohortflow.plans.study import Study


def diagnosis_groups(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Dialysis and death by diagnosis, counting spellings that differ by typing errors together.

    Columns: diagnosis (the most frequent spelling), spellings, stays, dialysed, died.
    """
    study = Study(spark, input_dir, output_dir)

    def keep(rows: DataFrame, name: str) -> DataFrame:
        study.store.save(rows, name)
        return study.store.load(name)

    phrase = F.trim(F.regexp_replace(F.upper(F.col("phrase")), r"\s+", " "))
    said = keep(
        study.saved("cohort_demographics")
        .select("icustay_id", "dialysis_flag", "death_hosp")
        .join(study.inputs.stays.select("icustay_id", "hadm_id"), "icustay_id")
        .join(study.inputs.admissions.select("hadm_id", "diagnosis"), "hadm_id")
        .select("icustay_id", "dialysis_flag", "death_hosp", F.explode(F.split("diagnosis", r"[;\\]")).alias("phrase"))
        .withColumn("phrase", phrase)
        .where("phrase != ''")
        .distinct(),
        "diagnosis_phrases",
    )
    grouped = keep(said.join(spelling_groups(said, keep), "phrase"), "grouped_phrases")
    first = Window.partitionBy("group").orderBy(F.desc("n"), "phrase")
    named = (
        grouped.groupBy("group", "phrase")
        .agg(F.count("*").alias("n"))
        .select("group", F.first("phrase").over(first).alias("diagnosis"), "phrase")
        .groupBy("group", "diagnosis")
        .agg(F.count("*").alias("spellings"))
    )
    counted = (
        grouped.select("group", "icustay_id", "dialysis_flag", "death_hosp")
        .distinct()
        .groupBy("group")
        .agg(
            F.count("*").alias("stays"),
            F.count(F.when(F.col("dialysis_flag") == 1, 1)).alias("dialysed"),
            F.count(F.when(F.col("death_hosp") == 1, 1)).alias("died"),
        )
    )
    return named.join(counted, "group").select("diagnosis", "spellings", "stays", "dialysed", "died")
