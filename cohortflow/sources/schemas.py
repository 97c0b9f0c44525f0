"""Declared schemas of the study's input tables (Spark DDL).

Each table is read with its declared schema rather than an inferred one, so a
file with a different column type fails loudly instead of changing results.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

INPUT_SCHEMAS: dict[str, str] = {
    "icustay_detail": (
        "icustay_id bigint, subject_id bigint, hadm_id bigint, gender string, "
        "admission_age double, ethnicity string, admission_type string, "
        "los_hospital double, los_icu double, intime timestamp_ntz, outtime timestamp_ntz, "
        "hospstay_seq bigint, icustay_seq bigint, first_hosp_stay boolean, first_icu_stay boolean"
    ),
    "icustays": (
        "icustay_id bigint, hadm_id bigint, dbsource string, first_careunit string, "
        "last_careunit string, first_wardid bigint"
    ),
    "sofa": (
        "icustay_id bigint, sofa bigint, respiration bigint, coagulation bigint, liver bigint, "
        "cardiovascular bigint, cns bigint, renal bigint"
    ),
    "apsiii": "icustay_id bigint, apsiii bigint, apsiii_prob double",
    "heightweight": "icustay_id bigint, height double, weight double, weight_max double",
    "kdigo_stages_48hr": (
        "icustay_id bigint, charttime timestamp_ntz, creat double, aki_stage_48hr bigint"
    ),
    "kdigo_stages_7day": (
        "icustay_id bigint, charttime timestamp_ntz, creat double, aki_stage_7day bigint"
    ),
    "admissions": (
        "hadm_id bigint, subject_id bigint, admittime timestamp_ntz, dischtime timestamp_ntz, "
        "deathtime timestamp_ntz, admission_type string, admission_location string, "
        "discharge_location string, insurance string, diagnosis string"
    ),
    "elixhauser_quan": (
        "hadm_id bigint, congestive_heart_failure bigint, cardiac_arrhythmias bigint, "
        "valvular_disease bigint, hypertension bigint, diabetes_uncomplicated bigint, "
        "diabetes_complicated bigint, renal_failure bigint, liver_disease bigint, "
        "metastatic_cancer bigint, obesity bigint"
    ),
    "urineoutput": (
        "icustay_id bigint, charttime timestamp_ntz, storetime timestamp_ntz, itemid bigint, "
        "value double, valueuom string"
    ),
    "pivoted_lab": (
        "hadm_id bigint, icustay_id bigint, charttime timestamp_ntz, creatinine double, "
        "bun double, potassium double, sodium double, chloride double, bicarbonate double, "
        "glucose double, hemoglobin double, wbc double, platelet double, lactate double"
    ),
    "pivoted_rrt": (
        "icustay_id bigint, charttime timestamp_ntz, dialysis_present bigint, "
        "dialysis_active bigint, dialysis_type string"
    ),
}

# Key of each stay- or admission-level lookup table.
LOOKUP_KEYS: dict[str, str] = {
    "icustay_detail": "icustay_id",
    "icustays": "icustay_id",
    "sofa": "icustay_id",
    "apsiii": "icustay_id",
    "heightweight": "icustay_id",
    "kdigo_stages_48hr": "icustay_id",
    "kdigo_stages_7day": "icustay_id",
    "admissions": "hadm_id",
    "elixhauser_quan": "hadm_id",
}

COMORBIDITY_FLAGS: tuple[str, ...] = (
    "congestive_heart_failure",
    "cardiac_arrhythmias",
    "valvular_disease",
    "hypertension",
    "diabetes_uncomplicated",
    "diabetes_complicated",
    "renal_failure",
    "liver_disease",
    "metastatic_cancer",
    "obesity",
)


def schema_of(name: str) -> StructType:
    return StructType.fromDDL(INPUT_SCHEMAS[name])


def column_names(name: str) -> list[str]:
    """Declared column names of one table, in order (no Spark session needed)."""
    return [part.split()[0] for part in INPUT_SCHEMAS[name].split(",")]


def column_types(name: str) -> dict[str, str]:
    return {f.name: f.dataType.simpleString() for f in schema_of(name).fields}
