"""Readers for the study's input tables.

Each table lives at ``<input_dir>/<name>.parquet`` (a file or a folder of
files) and is read with its declared schema, so Catalyst prunes columns and
pushes filters into the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from cohortflow.sources.schemas import INPUT_SCHEMAS, column_types


def table_path(input_dir: str, name: str) -> str:
    return f"{input_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, input_dir: str, name: str) -> DataFrame:
    """One input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(input_dir, name))


def check_file_types(spark: SparkSession, path: str, name: str) -> None:
    """Reject a folder in which any file's column types differ from the declared schema of ``name``.

    Spark reads the footers of all files in parallel and merges their schemas, which fails
    where two files disagree.
    """
    try:
        merged = spark.read.option("mergeSchema", "true").parquet(path).schema
    except (PySparkException, Py4JJavaError) as error:
        if "CANNOT_MERGE" not in str(error):
            raise
        raise TypeError(f"{path}: the files of {name} have different column types") from error
    found = {f.name: f.dataType.simpleString() for f in merged.fields}
    wanted = column_types(name)
    wrong = {
        col: (found[col], typ) for col, typ in wanted.items() if col in found and found[col] != typ
    }
    missing = sorted(set(wanted) - set(found))
    if wrong or missing:
        raise TypeError(
            f"{path}: columns do not match the declared schema of {name}: "
            f"wrong types {wrong}, missing {missing}"
        )


class StudyInputs:
    """The input tables of one data set, read lazily with declared schemas."""

    def __init__(self, spark: SparkSession, input_dir: str):
        self.spark = spark
        self.input_dir = input_dir.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.input_dir, name)

    def path(self, name: str) -> str:
        return table_path(self.input_dir, name)

    @cached_property
    def stays(self) -> DataFrame:
        return self.table("icustay_detail")

    @property
    def comorbidity(self) -> DataFrame:
        return self.table("elixhauser_quan")

    @property
    def admissions(self) -> DataFrame:
        return self.table("admissions")

    @property
    def rrt(self) -> DataFrame:
        return self.table("pivoted_rrt")

    @property
    def urine(self) -> DataFrame:
        return self.table("urineoutput")

    @property
    def labs(self) -> DataFrame:
        return self.table("pivoted_lab")

    @property
    def sofa(self) -> DataFrame:
        return self.table("sofa")

    @property
    def apsiii(self) -> DataFrame:
        return self.table("apsiii")

    @property
    def heightweight(self) -> DataFrame:
        return self.table("heightweight")

    @property
    def careunits(self) -> DataFrame:
        return self.table("icustays")

    @property
    def stages_48h(self) -> DataFrame:
        return self.table("kdigo_stages_48hr")

    @property
    def stages_7d(self) -> DataFrame:
        return self.table("kdigo_stages_7day")

