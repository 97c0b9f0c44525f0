"""Every job that has reference SQL gives the same rows as DuckDB, on the small
data set and on the copy with NULLs, repeated rows and repeated keys."""

from __future__ import annotations

import os

import pytest

from cohortflow.plans import analysis, analysis_sql, diagnoses, diagnoses_sql, dialysis, dialysis_sql, followup, followup_sql, injury, injury_sql, loading, loading_sql, prediction, prediction_sql, quality, quality_sql, steps, steps_sql, study, study_sql, timeline, timeline_sql
from tests.sqlcheck import assert_same_rows

CASES = {
    "cohort_demographics": (study.cohort_demographics, study_sql.COHORT_DEMOGRAPHICS_SQL),
    "urine_series": (study.urine_series, study_sql.URINE_SERIES_SQL),
    "creatinine_series": (study.creatinine_series, study_sql.CREATININE_SERIES_SQL),
    "model_features": (study.model_features, study_sql.MODEL_FEATURES_SQL),
    "stage_outcomes": (study.stage_outcomes, study_sql.STAGE_OUTCOMES_SQL),
    "stage_histogram": (study.stage_histogram, study_sql.STAGE_HISTOGRAM_SQL),
    "select_cohort": (steps.select_cohort, steps_sql.SELECT_COHORT_SQL),
    "first_dialysis": (steps.first_dialysis, steps_sql.FIRST_DIALYSIS_SQL),
    "prior_dialysis_exclusions": (steps.prior_dialysis_exclusions, steps_sql.PRIOR_DIALYSIS_EXCLUSIONS_SQL),
    "hospital_mortality": (steps.hospital_mortality, steps_sql.HOSPITAL_MORTALITY_SQL),
    "outcome_labels": (steps.outcome_labels, steps_sql.OUTCOME_LABELS_SQL),
    "urine_eligibility": (steps.urine_eligibility, steps_sql.URINE_ELIGIBILITY_SQL),
    "creatinine_eligibility": (steps.creatinine_eligibility, steps_sql.CREATININE_ELIGIBILITY_SQL),
    "any_signal_cohort": (steps.any_signal_cohort, steps_sql.ANY_SIGNAL_COHORT_SQL),
    "body_mass_index": (steps.body_mass_index, steps_sql.BODY_MASS_INDEX_SQL),
    "impute_weight": (steps.impute_weight, steps_sql.IMPUTE_WEIGHT_SQL),
    "hourly_urine": (steps.hourly_urine, steps_sql.HOURLY_URINE_SQL),
    "hourly_creatinine": (steps.hourly_creatinine, steps_sql.HOURLY_CREATININE_SQL),
    "urine_baseline_ratio": (steps.urine_baseline_ratio, steps_sql.URINE_BASELINE_RATIO_SQL),
    "creatinine_horizon_features": (steps.creatinine_horizon_features, steps_sql.CREATININE_HORIZON_FEATURES_SQL),
    "daily_urine": (steps.daily_urine, steps_sql.DAILY_URINE_SQL),
    "urine_rate": (steps.urine_rate, steps_sql.URINE_RATE_SQL),
    "urine_horizon_min": (steps.urine_horizon_min, steps_sql.URINE_HORIZON_MIN_SQL),
    "elapsed_hour_urine_series": (steps.elapsed_hour_urine_series, steps_sql.ELAPSED_HOUR_URINE_SERIES_SQL),
    "creatinine_peak_time": (steps.creatinine_peak_time, steps_sql.CREATININE_PEAK_TIME_SQL),
    "dialysis_start_by_day": (steps.dialysis_start_by_day, steps_sql.DIALYSIS_START_BY_DAY_SQL),
    "urine_charting_gaps": (steps.urine_charting_gaps, steps_sql.URINE_CHARTING_GAPS_SQL),
    "urine_day_coverage": (steps.urine_day_coverage, steps_sql.URINE_DAY_COVERAGE_SQL),
    "cohort_attrition": (steps.cohort_attrition, steps_sql.COHORT_ATTRITION_SQL),
    "cohort_with_parameters": (steps.sensitivity_cohort, steps_sql.COHORT_WITH_PARAMETERS_SQL),
    "urine_ingest": (loading.urine_ingest, loading_sql.URINE_INGEST_SQL),
    "lab_ingest": (loading.lab_ingest, loading_sql.LAB_INGEST_SQL),
    "rrt_ingest": (loading.rrt_ingest, loading_sql.RRT_INGEST_SQL),
    "lookup_key_audit": (quality.lookup_key_audit, quality_sql.LOOKUP_KEY_AUDIT_SQL),
    "orphan_event_audit": (quality.orphan_event_audit, quality_sql.ORPHAN_EVENT_AUDIT_SQL),
    "duplicate_event_audit": (quality.duplicate_event_audit, quality_sql.DUPLICATE_EVENT_AUDIT_SQL),
    "late_arrival_audit": (quality.late_arrival_audit, quality_sql.LATE_ARRIVAL_AUDIT_SQL),
    "value_range_audit": (quality.value_range_audit, quality_sql.VALUE_RANGE_AUDIT_SQL),
    "stay_timeline_audit": (quality.stay_timeline_audit, quality_sql.STAY_TIMELINE_AUDIT_SQL),
    "stage_outcome_rates": (analysis.stage_outcome_rates, analysis_sql.STAGE_OUTCOME_RATES_SQL),
    "stage_crosstab": (analysis.stage_crosstab, analysis_sql.STAGE_CROSSTAB_SQL),
    "stage_roc_points": (analysis.stage_roc_points, analysis_sql.STAGE_ROC_POINTS_SQL),
    "stage_auc": (analysis.stage_auc, analysis_sql.STAGE_AUC_SQL),
    "death_share_by_stage": (analysis.death_share_by_stage, analysis_sql.DEATH_SHARE_BY_STAGE_SQL),
    "dialysis_share_by_stage": (analysis.dialysis_share_by_stage, analysis_sql.DIALYSIS_SHARE_BY_STAGE_SQL),
    "stage_outcome_share_normalized": (analysis.stage_outcome_share_normalized, analysis_sql.STAGE_OUTCOME_SHARE_NORMALIZED_SQL),
    "severity_by_stage": (analysis.severity_by_stage, analysis_sql.SEVERITY_BY_STAGE_SQL),
    "cohort_summary_by_outcome": (analysis.cohort_summary_by_outcome, analysis_sql.COHORT_SUMMARY_BY_OUTCOME_SQL),
    "outcome_by_careunit": (analysis.outcome_by_careunit, analysis_sql.OUTCOME_BY_CAREUNIT_SQL),
    "comorbidity_by_outcome": (analysis.comorbidity_by_outcome, analysis_sql.COMORBIDITY_BY_OUTCOME_SQL),
    "feature_missingness": (analysis.feature_missingness, analysis_sql.FEATURE_MISSINGNESS_SQL),
    "feature_auc": (analysis.feature_auc, analysis_sql.FEATURE_AUC_SQL),
    "feature_best_cutoff": (analysis.feature_best_cutoff, analysis_sql.FEATURE_BEST_CUTOFF_SQL),
    "urine_threshold_sweep": (analysis.urine_threshold_sweep, analysis_sql.URINE_THRESHOLD_SWEEP_SQL),
    "creatinine_criteria_search": (analysis.creatinine_criteria_search, analysis_sql.CREATININE_CRITERIA_SEARCH_SQL),
    "urine_criteria_search": (analysis.urine_criteria_search, analysis_sql.URINE_CRITERIA_SEARCH_SQL),
    "creatinine_stage_timeline": (injury.creatinine_stage_timeline, injury_sql.CREATININE_STAGE_TIMELINE_SQL),
    "urine_stage_timeline": (injury.urine_stage_timeline, injury_sql.URINE_STAGE_TIMELINE_SQL),
    "kidney_injury_stages": (injury.kidney_injury_stages, injury_sql.KIDNEY_INJURY_STAGES_SQL),
    "survival_by_stage": (followup.survival_by_stage, followup_sql.SURVIVAL_BY_STAGE_SQL),
    "outcomes_after_discharge": (followup.outcomes_after_discharge, followup_sql.OUTCOMES_AFTER_DISCHARGE_SQL),
    "outcome_based_stages": (prediction.outcome_based_stages, prediction_sql.OUTCOME_BASED_STAGES_SQL),
    "staging_comparison": (prediction.staging_comparison, prediction_sql.STAGING_COMPARISON_SQL),
    "daily_risk_table": (prediction.daily_risk_table, prediction_sql.DAILY_RISK_TABLE_SQL),
    "labs_before_dialysis": (dialysis.labs_before_dialysis, dialysis_sql.LABS_BEFORE_DIALYSIS_SQL),
    "hourly_state_table": (timeline.hourly_state_table, timeline_sql.HOURLY_STATE_TABLE_SQL),
    "injury_episodes": (timeline.injury_episodes, timeline_sql.INJURY_EPISODES_SQL),
    "diagnosis_groups": (diagnoses.diagnosis_groups, diagnoses_sql.DIAGNOSIS_GROUPS_SQL),
}


@pytest.mark.parametrize("data_set", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, data_root, data_set, name):
    job, sql = CASES[name]
    input_dir = os.path.join(data_root, data_set)
    assert_same_rows(job(spark, input_dir), input_dir, sql)
