"""The acute-kidney-injury study as six Spark jobs.

1. ``cohort_demographics``  final cohort with labels, demographics, scores, body size
2. ``urine_series``         hourly urine of the cohort with baseline and ratio
3. ``creatinine_series``    hourly creatinine of the cohort with baseline and ratio
4. ``model_features``       per-stay training table
5. ``stage_outcomes``       precomputed stages beside the outcome labels
6. ``stage_histogram``      composite-outcome share by 7-day stage

Jobs 1-5 are saved as tables (see :mod:`cohortflow.sources.storage`) and each
later job reads the saved results of the earlier ones, which also cuts the
lineage between jobs.  Each saved result records what it was built from: the input
files, the settings and the versions of the earlier results.  It is used again only
while all of that is still the same.  :func:`study_run` runs all six in order and skips
results that are saved completely and up to date, so a stopped run resumes.
"""

from __future__ import annotations

import json
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortflow.config import DEFAULT, StudyConfig
from cohortflow.functions.clinical import body_mass_index, composite_outcome
from cohortflow.operators import audits, cohort as co, features as fe, series as se, staging as st
from cohortflow.sources.inputs import StudyInputs
from cohortflow.sources.schemas import LOOKUP_KEYS
from cohortflow.sources.storage import TableStore, default_output_dir, file_listing, fingerprint

COHORT_COLUMNS = [
    "icustay_id",
    "dialysis_flag",
    "dialysis_starttime",
    "death_hosp",
    "gender",
    "age",
    "los_hospital_day",
    "los_icu_day",
    "admission_type",
    "ethnicity",
    "sofa",
    "apsiii",
    "height",
    "weight",
    "bmi",
    "first_careunit",
    "intime",
]

FEATURE_COLUMNS = [
    "creatinine_max_2d",
    "creatinine_change_2d",
    "creatinine_ratio_2d",
    "creatinine_max_7d",
    "creatinine_change_7d",
    "creatinine_ratio_7d",
    "urine_2d_min",
    "urine_7d_min",
]

MODEL_COLUMNS = [
    "icustay_id",
    "dialysis_flag",
    "death_hosp",
    "dialysis_or_death",
    "gender",
    "age",
    "los_hospital_day",
    "los_icu_day",
    *FEATURE_COLUMNS,
]

STAGE_COLUMNS = [
    "icustay_id",
    "dialysis_flag",
    "death_hosp",
    "dialysis_or_death",
    "kidgo_2d",
    "kidgo_7d",
]

JOB_ORDER = [
    "cohort_demographics",
    "urine_series",
    "creatinine_series",
    "model_features",
    "stage_outcomes",
    "stage_histogram",
]
SAVED_JOBS = JOB_ORDER[:5]
JOB_KEYS = {
    "cohort_demographics": ["icustay_id"],
    "urine_series": ["icustay_id", "los_icu_hour"],
    "creatinine_series": ["icustay_id", "los_icu_hour"],
    "model_features": ["icustay_id"],
    "stage_outcomes": ["icustay_id"],
    "stage_histogram": ["aki"],
}


#: Input tables that each job reads itself, besides the results of the jobs before it.
JOB_TABLES = {
    "cohort_demographics": [
        "icustay_detail", "elixhauser_quan", "pivoted_rrt", "admissions", "urineoutput", "pivoted_lab",
        "sofa", "apsiii", "heightweight", "icustays",
    ],
    "urine_series": ["urineoutput"],
    "creatinine_series": ["icustay_detail", "pivoted_lab"],
    "model_features": [],
    "stage_outcomes": ["kdigo_stages_48hr", "kdigo_stages_7day"],
}
JOB_SOURCES = {
    "cohort_demographics": [],
    "urine_series": ["cohort_demographics"],
    "creatinine_series": ["cohort_demographics"],
    "model_features": ["cohort_demographics", "urine_series", "creatinine_series"],
    "stage_outcomes": ["cohort_demographics"],
}
#: Raised whenever a job gives other results or records more about them, so that older ones are built anew.
JOB_VERSION = 3


class Study:
    """One data set, one output folder and one set of study settings."""

    def __init__(
        self,
        spark: SparkSession,
        input_dir: str,
        output_dir: str | None = None,
        cfg: StudyConfig = DEFAULT,
    ):
        self.spark = spark
        self.cfg = cfg
        self.inputs = StudyInputs(spark, input_dir)
        self._output_dir = output_dir
        self._store: TableStore | None = None
        self._files: dict[str, list[tuple[str, int, int]]] = {}

    @property
    def store(self) -> TableStore:
        """Saved results; the folder defaults to one under the session's checkpoint folder."""
        if self._store is None:
            root = self._output_dir or default_output_dir(self.spark, self.inputs.input_dir)
            self._store = TableStore(self.spark, root)
        return self._store

    # ---- building blocks ------------------------------------------------------------

    def selected(self) -> DataFrame:
        """Stays passing the inclusion rules."""
        return co.select_cohort(self.inputs.stays, self.inputs.comorbidity, self.cfg)

    def first_rrt(self, stays: DataFrame | None = None) -> DataFrame:
        return co.first_dialysis(self.inputs.rrt, self.inputs.stays if stays is None else stays)

    def mortality(self, stays: DataFrame | None = None) -> DataFrame:
        return co.hospital_mortality(
            self.inputs.stays if stays is None else stays, self.inputs.admissions
        )

    def labels(self, selected: DataFrame | None = None) -> DataFrame:
        sel = self.selected() if selected is None else selected
        return co.outcome_labels(sel, self.first_rrt(sel), self.mortality(sel), self.cfg)

    def urine_ok(self, selected: DataFrame | None = None) -> DataFrame:
        sel = self.selected() if selected is None else selected
        hours = se.hourly_urine_micro(self.inputs.urine, sel)
        return co.urine_eligibility(hours, self.cfg)

    def creatinine_ok(self, selected: DataFrame | None = None) -> DataFrame:
        sel = self.selected() if selected is None else selected
        hours = se.positive_creatinine_hours(self.inputs.labs, sel, self.cfg)
        return co.creatinine_eligibility(hours, self.cfg)

    def any_signal(self, selected: DataFrame | None = None) -> DataFrame:
        sel = self.selected() if selected is None else selected
        return co.any_signal_cohort(self.urine_ok(sel), self.creatinine_ok(sel))

    def key_audit(self) -> DataFrame:
        return audits.lookup_key_audit(
            {name: (self.inputs.table(name), key) for name, key in LOOKUP_KEYS.items()}
        )

    def check_keys(self) -> None:
        """Fail when a stay- or admission-level lookup table has NULL or conflicting keys."""
        audits.require_unique_keys(self.key_audit())

    # ---- job 1 --------------------------------------------------------------------

    def build_cohort_demographics(self) -> DataFrame:
        sel = self.selected()
        eligible = self.any_signal(sel).select("icustay_id")
        inp = self.inputs
        # the key check lets exact copies of a row pass
        sofa = inp.sofa.select("icustay_id", "sofa").dropDuplicates()
        aps = inp.apsiii.select("icustay_id", "apsiii").dropDuplicates()
        hw = inp.heightweight.select("icustay_id", "height", "weight").dropDuplicates()
        unit = inp.careunits.select("icustay_id", "first_careunit").dropDuplicates()
        described = sel.select(
            "icustay_id",
            "gender",
            F.col("admission_age").alias("age"),
            F.col("los_hospital").alias("los_hospital_day"),
            F.col("los_icu").alias("los_icu_day"),
            "admission_type",
            "ethnicity",
            "intime",
        )
        joined = co.enrich_left(
            self.labels(sel).join(eligible, "icustay_id", "left_semi").join(
                described, "icustay_id", "inner"
            ),
            [sofa, aps, hw, unit],
        )
        return joined.withColumn(
            "bmi", body_mass_index(F.col("weight"), F.col("height"))
        ).select(*COHORT_COLUMNS)

    # ---- job 2 and 3 ----------------------------------------------------------------

    def build_urine_series(self, cohort: DataFrame) -> DataFrame:
        hours = se.hourly_urine_micro(self.inputs.urine, cohort.select("icustay_id", "intime"))
        return se.urine_series_from_hours(hours)

    def cohort_admissions(self, cohort: DataFrame) -> DataFrame:
        """Cohort stays with the admission id of their stay row."""
        return cohort.select("icustay_id", "intime").join(
            self.inputs.stays.select("icustay_id", "hadm_id"), "icustay_id", "inner"
        )

    def build_creatinine_series(self, cohort: DataFrame) -> DataFrame:
        hours = se.hourly_creatinine_micro(self.inputs.labs, self.cohort_admissions(cohort), self.cfg)
        return se.creatinine_series_from_hours(hours)

    # ---- job 4 --------------------------------------------------------------------

    def build_model_features(
        self, cohort: DataFrame, urine_series: DataFrame, creatinine_series: DataFrame
    ) -> DataFrame:
        cfg = self.cfg
        creat = fe.creatinine_horizon_features(
            creatinine_series,
            (cfg.short_horizon_hours, cfg.long_horizon_hours),
            ("2d", "7d"),
            template="creatinine_{measure}_{name}",
        )
        urine = fe.urine_minima(urine_series, fe.imputed_weights(cohort, cfg), cfg)
        base = cohort.select(
            "icustay_id",
            "dialysis_flag",
            "death_hosp",
            composite_outcome(F.col("dialysis_flag"), F.col("death_hosp")).alias(
                "dialysis_or_death"
            ),
            "gender",
            "age",
            "los_hospital_day",
            "los_icu_day",
        )
        return co.enrich_left(base, [creat, urine]).select(*MODEL_COLUMNS)

    # ---- job 5 and 6 ----------------------------------------------------------------

    def build_stage_outcomes(self, cohort: DataFrame) -> DataFrame:
        base = cohort.select(
            "icustay_id",
            "dialysis_flag",
            "death_hosp",
            composite_outcome(F.col("dialysis_flag"), F.col("death_hosp")).alias(
                "dialysis_or_death"
            ),
        )
        return st.attach_stages(base, self.inputs.stages_48h, self.inputs.stages_7d).select(
            *STAGE_COLUMNS
        )

    def build_stage_histogram(self, stage_outcomes: DataFrame) -> DataFrame:
        shares = st.stage_share(
            stage_outcomes,
            F.col("dialysis_or_death") == 1,
            "kidgo_7d",
            self.cfg.stages,
            denominator=self.cfg.histogram_denominator,
        )
        return shares.select("aki", F.col("share").alias("death_7d_num"))

    # ---- saved jobs -----------------------------------------------------------------

    def built_from(self, name: str) -> dict:
        """What a result saved now would be built from; brings the results that it reads up to date."""
        for source in JOB_SOURCES[name]:
            self.saved(source)
        return {
            "job_version": JOB_VERSION,
            "settings": json.loads(json.dumps(asdict(self.cfg))),
            "inputs": {t: fingerprint(self.files(t)) for t in JOB_TABLES[name]},
            "results": {source: self.store.latest_path(source) for source in JOB_SOURCES[name]},
        }

    def files(self, table: str) -> list[tuple[str, int, int]]:
        """Path, size and time of a table's files, listed once."""
        if table not in self._files:
            self._files[table] = file_listing(self.spark, self.inputs.path(table))
        return self._files[table]

    def urine_files(self) -> DataFrame:
        """The urine files read, saved beside the series so that later ones can be added to it."""
        return self.spark.createDataFrame(self.files("urineoutput"), "path string, size long, modified long")

    def save(self, name: str, df: DataFrame, sides: dict[str, DataFrame] | None = None) -> None:
        """Save ``df`` as the result of job ``name`` together with what it was built from."""
        if name == "urine_series":
            sides = {**(sides or {}), "files": self.urine_files()}
        self.store.save(df, name, meta={"built_from": self.built_from(name), "source_rows": self.source_rows(name)}, sides=sides)

    def source_rows(self, name: str) -> dict[str, int]:
        """Present rows of each table and saved result that a job reads.

        Numbers that another saved result has recorded for the same files or version are used again;
        the rest is counted in one Spark job.
        """
        sources, known = [*JOB_TABLES[name], *JOB_SOURCES[name]], {}
        for meta in map(self.store.meta, SAVED_JOBS):
            built_from = meta.get("built_from", {})
            for source, rows in meta.get("source_rows", {}).items():
                if source in JOB_TABLES[name] and built_from["inputs"].get(source) == fingerprint(self.files(source)):
                    known[source] = rows
                elif source in JOB_SOURCES[name] and built_from["results"].get(source) == self.store.latest_path(source):
                    known[source] = rows
        tagged = [
            (self.store.load(source) if source in JOB_SOURCES[name] else self.inputs.table(source)).select(F.lit(source).alias("source"))
            for source in sources if source not in known
        ]
        if tagged:
            known |= {r["source"]: r["count"] for r in reduce(DataFrame.union, tagged).groupBy("source").count().collect()}
        return {source: known.get(source, 0) for source in sources}

    def up_to_date(self, name: str) -> bool:
        """Whether a complete result is saved that was built from the present input, settings and results."""
        return self.store.exists(name) and self.store.meta(name).get("built_from") == self.built_from(name)

    def saved(self, name: str) -> DataFrame:
        """A saved result, computed and saved first when none is up to date."""
        return self._saved(name, reuse=True)

    def _saved(self, name: str, reuse: bool) -> DataFrame:
        if not (reuse and self.up_to_date(name)):
            self.save(name, self._build(name))
        return self.store.load(name)

    def _build(self, name: str) -> DataFrame:
        if name == "cohort_demographics":
            self.check_keys()
            return self.build_cohort_demographics()
        cohort = self._saved("cohort_demographics", reuse=True)
        if name == "urine_series":
            return self.build_urine_series(cohort)
        if name == "creatinine_series":
            return self.build_creatinine_series(cohort)
        if name == "model_features":
            return self.build_model_features(
                cohort,
                self._saved("urine_series", reuse=True),
                self._saved("creatinine_series", reuse=True),
            )
        if name == "stage_outcomes":
            return self.build_stage_outcomes(cohort)
        if name == "stage_histogram":
            return self.build_stage_histogram(self._saved("stage_outcomes", reuse=True))
        raise KeyError(name)

    def job(self, name: str, reuse: bool = False) -> DataFrame:
        """Result of one job, ordered by its key.

        Saved jobs are recomputed and replace the earlier table unless ``reuse``
        is set and they are up to date; earlier jobs they depend on are reused
        when up to date and computed otherwise.
        """
        if name in SAVED_JOBS:
            df = self._saved(name, reuse)
        else:
            df = self._build(name)
        return df.orderBy(*JOB_KEYS[name])

    def run(self) -> DataFrame:
        """Run the six jobs in order, skipping saved results; one summary row per job."""
        summary = []
        for name in JOB_ORDER:
            saved = name in SAVED_JOBS
            df = self._saved(name, reuse=True) if saved else self._build(name)
            summary.append((name, int(df.count()), saved))
        return self.spark.createDataFrame(summary, "job string, row_count bigint, saved boolean")

    def rerun(self) -> DataFrame:
        """Run the jobs again where their settings or sources changed; one row per saved result and direct source."""
        before = {name: self.store.latest_path(name) for name in SAVED_JOBS}
        self.run()
        lineage = [
            (name, source, rows, self.store.latest_path(name) != before[name])
            for name in SAVED_JOBS
            for source, rows in self.store.meta(name)["source_rows"].items()
        ]
        return self.spark.createDataFrame(lineage, "result string, source string, source_rows bigint, rebuilt boolean")


def cohort_demographics(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Final study cohort; saved as ``cohort_demographics``, replacing an earlier one."""
    return Study(spark, input_dir, output_dir).job("cohort_demographics")


def urine_series(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Hourly urine of the saved cohort with baseline and ratio; saved as ``urine_series``."""
    return Study(spark, input_dir, output_dir).job("urine_series")


def creatinine_series(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Hourly creatinine of the saved cohort with baseline and ratio; saved as ``creatinine_series``."""
    return Study(spark, input_dir, output_dir).job("creatinine_series")


def model_features(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Per-stay training table from the saved cohort and series; saved as ``model_features``."""
    return Study(spark, input_dir, output_dir).job("model_features")


def stage_outcomes(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Precomputed stages beside the outcome labels; saved as ``stage_outcomes``."""
    return Study(spark, input_dir, output_dir).job("stage_outcomes")


def stage_histogram(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Composite-outcome share by 7-day stage over the study's fixed denominator."""
    return Study(spark, input_dir, output_dir).job("stage_histogram")


def study_run(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the six jobs in dependency order, resuming after a stop; returns the run summary."""
    return Study(spark, input_dir, output_dir).run()


def study_rerun(spark: SparkSession, input_dir: str, output_dir: str | None = None) -> DataFrame:
    """Redo only the saved results that a change reached, and report what each was built from.

    Returns result, source, source_rows (when the result was built) and rebuilt (by this run).
    """
    return Study(spark, input_dir, output_dir).rerun()
