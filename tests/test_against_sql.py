"""Spark results of the silver and gold jobs equal independent DuckDB SQL over the raw tables."""

import pytest

from carelake.operators import clean_sql as CS
from carelake.operators import marts_sql as MS
from carelake.plans.layers import Layers
from tests.compare import assert_same_rows, duck

CASES = [
    ("patients", CS.CLEAN_PATIENTS_SQL,
     ["patient_id", "birth_date", "death_date", "first_name", "last_name", "gender", "race", "zip_code", "latitude"]),
    ("encounters", CS.CLEAN_ENCOUNTERS_SQL,
     ["encounter_id", "encounter_start", "encounter_stop", "patient_id", "encounter_class", "base_encounter_cost",
      "total_claim_cost", "payer_coverage", "duration_hours", "encounter_date"]),
    ("procedures", CS.CLEAN_PROCEDURES_SQL,
     ["procedure_start", "procedure_stop", "patient_id", "encounter_id", "procedure_code", "base_cost",
      "duration_minutes", "procedure_date"]),
    ("organizations", CS.CLEAN_ORGANIZATIONS_SQL,
     ["organization_id", "organization_name", "address", "city", "state", "zip_code", "phone", "revenue"]),
    ("demographics", CS.PATIENT_DEMOGRAPHICS_SQL,
     ["patient_id", "age", "age_group", "is_deceased", "demographic_segment"]),
    ("journey", MS.PATIENT_JOURNEY_SQL,
     ["patient_id", "first_name", "age", "total_encounters", "readmission_count", "readmission_rate", "followup_count",
      "emergency_visit_count", "avg_days_between_encounters", "longest_gap_days", "first_encounter_date",
      "last_encounter_date", "care_span_days", "total_encounter_cost", "total_care_hours",
      "unique_organizations_visited", "encounter_type_diversity", "care_continuity_score",
      "encounter_sequence_types"]),
    ("predictions", MS.READMISSION_PREDICTIONS_SQL,
     ["patient_id", "readmission_risk_score", "risk_tier", "top_risk_factors", "feature_age",
      "feature_total_encounters", "feature_readmission_rate", "feature_emergency_visits",
      "feature_care_continuity_score", "feature_days_since_last_encounter", "patient_state", "patient_gender"]),
    ("cost_analysis", MS.PATIENT_COST_ANALYSIS_SQL,
     ["patient_id", "age_group", "encounter_count", "procedure_count", "total_encounter_cost",
      "total_procedure_cost", "total_healthcare_spend", "total_payer_coverage", "out_of_pocket_cost",
      "coverage_percentage", "cost_rank_in_age_group", "high_cost_patient"]),
    ("organization_performance", MS.ORGANIZATION_PERFORMANCE_SQL,
     ["organization_id", "organization_name", "total_encounters", "unique_patients", "total_procedures",
      "avg_patient_age", "deceased_patient_count", "total_base_revenue", "total_claim_revenue",
      "total_procedure_revenue", "total_payer_payments", "avg_encounter_duration_hours", "collection_efficiency",
      "encounter_type_diversity", "emergency_encounters", "emergency_rate", "wellness_encounters"]),
]


CASES += [
    ("payer_coverage", MS.PAYER_COVERAGE_SQL,
     ["payer_id", "payer_name", "state", "city", "total_encounters", "unique_patients", "total_claim_cost",
      "total_payer_coverage", "total_out_of_pocket", "coverage_rate", "emergency_coverage", "avg_patient_age",
      "age_group_diversity"]),
    ("procedure_trends", MS.PROCEDURE_TRENDS_SQL,
     ["date", "year", "month", "month_name", "procedure_code", "procedure_description", "encounter_class",
      "procedure_count", "unique_patients", "unique_organizations", "total_procedure_cost",
      "avg_duration_minutes", "first_procedure_date"]),
]


@pytest.mark.parametrize("dataset,sql,columns", CASES, ids=[c[0] for c in CASES])
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, dataset, sql, columns):
    data_dir = request.getfixturevalue(folder)
    layers = Layers(spark, data_dir, "2026-01-01")
    df = getattr(layers, dataset)
    assert_same_rows(df, duck(data_dir), sql, columns)
