"""DuckDB SQL stating the gold marts and risk scores over the raw tables, as an independent check."""

from carelake.operators.clean_sql import (
    CLEAN_ENCOUNTERS_CTE, CLEAN_PATIENTS_CTE, CLEAN_PROCEDURES_CTE, DEMOGRAPHICS_CTE, AS_OF,
)

SEQUENCE_CTE = """
sequence AS (
  SELECT *, CASE WHEN previous_encounter_stop IS NULL OR encounter_start IS NULL THEN NULL
                 ELSE date_diff('day', CAST(previous_encounter_stop AS DATE), CAST(encounter_start AS DATE)) END
            AS days_since_last_encounter
  FROM (SELECT *, row_number() OVER w AS encounter_number, lag(encounter_stop) OVER w AS previous_encounter_stop
        FROM clean_encounters
        WINDOW w AS (PARTITION BY patient_id ORDER BY encounter_start ASC NULLS FIRST, encounter_id ASC NULLS FIRST,
                                           encounter_stop ASC NULLS FIRST)))"""

JOURNEY_CTE = """
journey AS (
  SELECT patient_id, count(encounter_id) AS total_encounters,
         count(*) FILTER (WHERE days_since_last_encounter <= 30) AS readmission_count,
         count(*) FILTER (WHERE days_since_last_encounter BETWEEN 31 AND 90) AS followup_count,
         count(*) FILTER (WHERE encounter_class = 'emergency') AS emergency_visit_count,
         avg(days_since_last_encounter) AS avg_days_between_encounters,
         max(days_since_last_encounter) AS longest_gap_days,
         min(encounter_start) AS first_encounter_date, max(encounter_start) AS last_encounter_date,
         sum(base_encounter_cost) AS total_encounter_cost, sum(duration_hours) AS total_care_hours,
         count(DISTINCT organization_id) AS unique_organizations_visited,
         count(DISTINCT encounter_class) AS encounter_type_diversity,
         list(encounter_class ORDER BY encounter_number) FILTER (WHERE encounter_class IS NOT NULL)
           AS encounter_sequence_types
  FROM sequence GROUP BY patient_id)"""

PATIENT_JOURNEY_SQL = f"""WITH {CLEAN_PATIENTS_CTE}, {DEMOGRAPHICS_CTE}, {CLEAN_ENCOUNTERS_CTE}, {SEQUENCE_CTE}, {JOURNEY_CTE}
SELECT j.patient_id, d.first_name, d.last_name, d.age, d.age_group, d.gender, d.state, d.city, d.is_deceased,
       total_encounters, readmission_count,
       round(CAST(100.0 * readmission_count AS DOUBLE) / nullif(total_encounters, 0), 2) AS readmission_rate,
       followup_count, emergency_visit_count, avg_days_between_encounters, longest_gap_days,
       first_encounter_date, last_encounter_date,
       date_diff('day', CAST(first_encounter_date AS DATE), CAST(last_encounter_date AS DATE)) AS care_span_days,
       CASE WHEN date_diff('day', CAST(first_encounter_date AS DATE), CAST(last_encounter_date AS DATE)) > 0
            THEN round(total_encounters / (date_diff('day', CAST(first_encounter_date AS DATE),
                                                     CAST(last_encounter_date AS DATE)) / 365.25), 2)
            ELSE 0.0 END AS avg_encounters_per_year,
       total_encounter_cost, total_care_hours, unique_organizations_visited, encounter_type_diversity,
       100 - least(10 * (unique_organizations_visited - 1), 50) AS care_continuity_score,
       coalesce(encounter_sequence_types, []) AS encounter_sequence_types
FROM journey j LEFT JOIN demographics d ON j.patient_id = d.patient_id"""

FEATURES_CTE = f"""
recent AS (
  SELECT patient_id, avg(duration_hours) AS recent_avg_duration, sum(base_encounter_cost) AS recent_total_cost,
         count(*) FILTER (WHERE encounter_class = 'emergency') AS recent_emergency_count,
         count(DISTINCT organization_id) AS recent_facility_changes
  FROM (SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY encounter_start DESC NULLS LAST,
                                     encounter_id DESC NULLS LAST) AS r FROM clean_encounters)
  WHERE r <= 5 GROUP BY patient_id),
features AS (
  SELECT d.patient_id, d.age AS feature_age, CASE WHEN d.gender = 'M' THEN 1 ELSE 0 END AS feature_is_male,
         CAST(d.is_deceased AS INTEGER) AS feature_is_deceased, j.total_encounters AS feature_total_encounters,
         j.readmission_count AS feature_readmission_count,
         round(CAST(100.0 * readmission_count AS DOUBLE) / nullif(total_encounters, 0), 2) AS feature_readmission_rate,
         j.emergency_visit_count AS feature_emergency_visits,
         100 - least(10 * (j.unique_organizations_visited - 1), 50) AS feature_care_continuity_score,
         date_diff('day', CAST(j.last_encounter_date AS DATE), {AS_OF}) AS feature_days_since_last_encounter,
         j.unique_organizations_visited AS orgs, coalesce(r.recent_emergency_count, 0) AS feature_recent_emergency_count,
         d.state AS patient_state, d.gender AS patient_gender
  FROM demographics d
  JOIN (SELECT jj.* FROM journey jj LEFT JOIN demographics d2 ON jj.patient_id = d2.patient_id) j
    ON d.patient_id = j.patient_id
  LEFT JOIN recent r ON d.patient_id = r.patient_id)"""

READMISSION_PREDICTIONS_SQL = f"""WITH {CLEAN_PATIENTS_CTE}, {DEMOGRAPHICS_CTE}, {CLEAN_ENCOUNTERS_CTE}, {SEQUENCE_CTE},
{JOURNEY_CTE}, {FEATURES_CTE},
scored AS (
  SELECT *, CASE WHEN feature_readmission_rate > 40 OR feature_emergency_visits >= 5
                      OR (feature_age > 75 AND feature_total_encounters > 20) THEN 0.85
                 WHEN feature_readmission_rate BETWEEN 20 AND 40 OR feature_emergency_visits BETWEEN 2 AND 4
                      OR feature_care_continuity_score < 80 THEN 0.55 ELSE 0.25 END AS readmission_risk_score
  FROM features)
SELECT patient_id, readmission_risk_score,
       CASE WHEN readmission_risk_score >= 0.7 THEN 'High Risk' WHEN readmission_risk_score >= 0.4 THEN 'Medium Risk'
            ELSE 'Low Risk' END AS risk_tier,
       CASE WHEN readmission_risk_score >= 0.7 THEN 3 WHEN readmission_risk_score >= 0.4 THEN 2 ELSE 1 END
         AS risk_tier_numeric,
       list_filter([CASE WHEN feature_readmission_rate > 40 THEN 'High Readmission History' END,
                    CASE WHEN feature_emergency_visits >= 3 THEN 'Frequent Emergency User' END,
                    CASE WHEN orgs > 2 THEN 'Multiple Facilities' END,
                    CASE WHEN feature_age > 75 THEN 'Advanced Age (75+)' END,
                    CASE WHEN feature_care_continuity_score < 70 THEN 'Low Care Continuity' END], lambda x: x IS NOT NULL)
         AS top_risk_factors,
       feature_age, feature_total_encounters, feature_readmission_rate, feature_emergency_visits,
       feature_care_continuity_score, feature_days_since_last_encounter, patient_state, patient_gender,
       {AS_OF} AS prediction_date, 'mock_v1.0' AS model_version
FROM scored"""

PATIENT_COST_ANALYSIS_SQL = f"""WITH {CLEAN_PATIENTS_CTE}, {DEMOGRAPHICS_CTE}, {CLEAN_ENCOUNTERS_CTE}, {CLEAN_PROCEDURES_CTE},
e AS (SELECT patient_id, count(encounter_id) AS encounter_count, sum(base_encounter_cost) AS total_encounter_cost,
             sum(total_claim_cost) AS claim, sum(payer_coverage) AS total_payer_coverage
      FROM clean_encounters WHERE patient_id IS NOT NULL GROUP BY patient_id),
p AS (SELECT patient_id, count(*) AS procedure_count, sum(base_cost) AS total_procedure_cost
      FROM clean_procedures WHERE patient_id IS NOT NULL GROUP BY patient_id),
j AS (SELECT d.patient_id, d.first_name, d.last_name, d.age, d.age_group, d.gender, d.race, d.state, d.city,
             d.is_deceased, e.encounter_count, p.procedure_count, e.total_encounter_cost, p.total_procedure_cost,
             coalesce(e.claim, 0) + coalesce(p.total_procedure_cost, 0) AS total_healthcare_spend,
             e.total_payer_coverage, e.claim - e.total_payer_coverage AS out_of_pocket_cost,
             CAST(round(CAST(e.total_payer_coverage AS DECIMAL(38,6)) * 100 / nullif(e.claim, 0), 2) AS DOUBLE)
               AS coverage_percentage
      FROM demographics d LEFT JOIN e ON d.patient_id = e.patient_id LEFT JOIN p ON d.patient_id = p.patient_id)
SELECT *, row_number() OVER (PARTITION BY age_group ORDER BY total_healthcare_spend DESC, patient_id ASC NULLS FIRST)
          AS cost_rank_in_age_group,
       total_healthcare_spend > 50000 AS high_cost_patient
FROM j"""

ORGANIZATION_PERFORMANCE_SQL = f"""WITH {CLEAN_PATIENTS_CTE}, {DEMOGRAPHICS_CTE}, {CLEAN_ENCOUNTERS_CTE}, {CLEAN_PROCEDURES_CTE},
orgs AS (SELECT Id AS organization_id, trim(NAME) AS organization_name, trim(CITY) AS city, STATE AS state
         FROM raw_organizations),
e AS (SELECT organization_id, count(encounter_id) AS total_encounters, sum(base_encounter_cost) AS total_base_revenue,
             sum(total_claim_cost) AS total_claim_revenue, sum(payer_coverage) AS total_payer_payments,
             avg(base_encounter_cost) AS avg_encounter_cost, avg(duration_hours) AS avg_encounter_duration_hours,
             count(DISTINCT encounter_class) AS encounter_type_diversity,
             count(*) FILTER (WHERE encounter_class = 'emergency') AS emergency_encounters,
             count(*) FILTER (WHERE encounter_class = 'inpatient') AS inpatient_encounters,
             count(*) FILTER (WHERE encounter_class = 'outpatient') AS outpatient_encounters,
             count(*) FILTER (WHERE encounter_class = 'ambulatory') AS ambulatory_encounters,
             count(*) FILTER (WHERE encounter_class = 'wellness') AS wellness_encounters
      FROM clean_encounters GROUP BY organization_id),
pt AS (SELECT ce.organization_id, count(DISTINCT ce.patient_id) AS unique_patients, avg(d.age) AS avg_patient_age,
              count(*) FILTER (WHERE d.is_deceased) AS deceased_patient_count
       FROM clean_encounters ce JOIN demographics d ON ce.patient_id = d.patient_id GROUP BY ce.organization_id),
pr AS (SELECT ce.organization_id, count(*) AS total_procedures, sum(cp.base_cost) AS total_procedure_revenue
       FROM clean_procedures cp JOIN clean_encounters ce ON cp.encounter_id = ce.encounter_id
       GROUP BY ce.organization_id)
SELECT o.organization_id, o.organization_name, o.city, o.state, e.total_encounters, pt.unique_patients,
       pr.total_procedures, pt.avg_patient_age, pt.deceased_patient_count, e.total_base_revenue,
       e.total_claim_revenue, pr.total_procedure_revenue, e.total_payer_payments, e.avg_encounter_cost,
       e.avg_encounter_duration_hours,
       CAST(round(CAST(e.total_payer_payments AS DECIMAL(38,6)) * 100 / nullif(e.total_claim_revenue, 0), 2) AS DOUBLE)
         AS collection_efficiency,
       e.encounter_type_diversity, e.emergency_encounters,
       round(100.0 * e.emergency_encounters / nullif(e.total_encounters, 0), 2) AS emergency_rate,
       e.inpatient_encounters, e.outpatient_encounters, e.ambulatory_encounters, e.wellness_encounters
FROM orgs o LEFT JOIN e ON o.organization_id = e.organization_id
LEFT JOIN pt ON o.organization_id = pt.organization_id LEFT JOIN pr ON o.organization_id = pr.organization_id"""

PAYER_COVERAGE_SQL = f"""WITH {CLEAN_PATIENTS_CTE}, {DEMOGRAPHICS_CTE}, {CLEAN_ENCOUNTERS_CTE},
payers AS (SELECT Id AS payer_id, trim(NAME) AS payer_name, STATE_HEADQUARTERED AS state, trim(CITY) AS city
           FROM raw_payers),
rows AS (SELECT e.*, p.payer_name, p.state, p.city, d.age, d.age_group
         FROM clean_encounters e JOIN payers p ON e.payer_id = p.payer_id
         LEFT JOIN demographics d ON e.patient_id = d.patient_id)
SELECT payer_id, payer_name, state, city, count(encounter_id) AS total_encounters,
       count(DISTINCT patient_id) AS unique_patients, sum(total_claim_cost) AS total_claim_cost,
       sum(payer_coverage) AS total_payer_coverage, sum(total_claim_cost - payer_coverage) AS total_out_of_pocket,
       CAST(round(CAST(sum(payer_coverage) AS DECIMAL(38,6)) * 100 / nullif(sum(total_claim_cost), 0), 2) AS DOUBLE)
         AS coverage_rate,
       sum(payer_coverage) FILTER (WHERE encounter_class = 'emergency') AS emergency_coverage,
       avg(age) AS avg_patient_age, count(DISTINCT age_group) AS age_group_diversity
FROM rows GROUP BY payer_id, payer_name, state, city"""

PROCEDURE_TRENDS_SQL = f"""WITH {CLEAN_ENCOUNTERS_CTE}, {CLEAN_PROCEDURES_CTE}
SELECT p.procedure_date AS date, year(p.procedure_date) AS year, month(p.procedure_date) AS month,
       coalesce(monthname(p.procedure_date), 'Unknown') AS month_name, p.procedure_code, p.procedure_description,
       e.encounter_class, count(*) AS procedure_count, count(DISTINCT p.patient_id) AS unique_patients,
       count(DISTINCT e.organization_id) AS unique_organizations, sum(p.base_cost) AS total_procedure_cost,
       avg(p.duration_minutes) AS avg_duration_minutes, min(p.procedure_start) AS first_procedure_date
FROM clean_procedures p JOIN clean_encounters e ON p.encounter_id = e.encounter_id
GROUP BY ALL"""
