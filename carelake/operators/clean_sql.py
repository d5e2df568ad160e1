"""DuckDB SQL stating the silver tables over the raw tables, as an independent check.

Each constant is a complete query over views named like the raw tables
(``raw_patients``, ``raw_encounters`` ...).  ``*_CTE`` fragments are shared
by the mart checks.
"""

AS_OF = "DATE '2026-01-01'"

_TS = ("coalesce(try_strptime({c}, '%Y-%m-%dT%H:%M:%SZ'), try_strptime({c}, '%Y-%m-%dT%H:%M:%S'), "
       "try_strptime({c}, '%Y-%m-%d %H:%M:%S'))")


def _ts(c: str) -> str:
    return _TS.format(c=c)


def _initcap(c: str) -> str:
    return (f"CASE WHEN {c} IS NULL THEN NULL ELSE array_to_string(list_transform(string_split({c}, ' '), "
            f"lambda w: upper(w[1:1]) || lower(w[2:])), ' ') END")


CLEAN_PATIENTS_CTE = f"""
clean_patients AS (
  SELECT Id AS patient_id,
         CASE WHEN regexp_matches(BIRTHDATE, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN try_cast(BIRTHDATE AS DATE) END AS birth_date,
         CASE WHEN regexp_matches(DEATHDATE, '^[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}$') THEN try_cast(DEATHDATE AS DATE) END AS death_date,
         {_initcap('FIRST')} AS first_name, {_initcap('LAST')} AS last_name, upper(GENDER) AS gender,
         RACE AS race, ETHNICITY AS ethnicity, MARITAL AS marital_status, ADDRESS AS address, CITY AS city,
         STATE AS state, ZIP AS zip_code, CAST(LAT AS DOUBLE) AS latitude, CAST(LON AS DOUBLE) AS longitude
  FROM raw_patients)"""

DEMOGRAPHICS_CTE = f"""
demographics AS (
  SELECT *, CASE WHEN age IS NULL THEN 'Unknown' WHEN age < 18 THEN '0-17 (Pediatric)'
                 WHEN age < 30 THEN '18-29 (Young Adult)' WHEN age < 45 THEN '30-44 (Adult)'
                 WHEN age < 65 THEN '45-64 (Middle Age)' ELSE '65+ (Senior)' END AS age_group,
         death_date IS NOT NULL AS is_deceased
  FROM (SELECT *, CAST(date_sub('year', birth_date, coalesce(death_date, {AS_OF})) AS INTEGER) AS age
        FROM clean_patients))"""

CLEAN_ENCOUNTERS_CTE = f"""
clean_encounters AS (
  SELECT *, round((epoch(encounter_stop) - epoch(encounter_start)) / 3600.0, 2) AS duration_hours,
         CAST(encounter_start AS DATE) AS encounter_date
  FROM (SELECT Id AS encounter_id, {_ts('START')} AS encounter_start, {_ts('STOP')} AS encounter_stop,
               PATIENT AS patient_id, ORGANIZATION AS organization_id, PAYER AS payer_id,
               ENCOUNTERCLASS AS encounter_class, CODE AS encounter_code, DESCRIPTION AS encounter_description,
               try_cast(BASE_ENCOUNTER_COST AS DECIMAL(10,2)) AS base_encounter_cost,
               try_cast(TOTAL_CLAIM_COST AS DECIMAL(10,2)) AS total_claim_cost,
               try_cast(PAYER_COVERAGE AS DECIMAL(10,2)) AS payer_coverage,
               REASONCODE AS reason_code, REASONDESCRIPTION AS reason_description
        FROM raw_encounters)
  WHERE base_encounter_cost >= 0)"""

CLEAN_PROCEDURES_CTE = f"""
clean_procedures AS (
  SELECT *, round((epoch(procedure_stop) - epoch(procedure_start)) / 60.0, 2) AS duration_minutes,
         CAST(procedure_start AS DATE) AS procedure_date
  FROM (SELECT {_ts('START')} AS procedure_start, {_ts('STOP')} AS procedure_stop, PATIENT AS patient_id,
               ENCOUNTER AS encounter_id, CODE AS procedure_code, DESCRIPTION AS procedure_description,
               try_cast(BASE_COST AS DECIMAL(10,2)) AS base_cost, REASONCODE AS reason_code,
               REASONDESCRIPTION AS reason_description
        FROM raw_procedures)
  WHERE base_cost >= 0)"""

CLEAN_PATIENTS_SQL = f"WITH {CLEAN_PATIENTS_CTE} SELECT * FROM clean_patients"
CLEAN_ENCOUNTERS_SQL = f"WITH {CLEAN_ENCOUNTERS_CTE} SELECT * FROM clean_encounters"
CLEAN_PROCEDURES_SQL = f"WITH {CLEAN_PROCEDURES_CTE} SELECT * FROM clean_procedures"
PATIENT_DEMOGRAPHICS_SQL = f"""WITH {CLEAN_PATIENTS_CTE}, {DEMOGRAPHICS_CTE}
SELECT patient_id, first_name, last_name, birth_date, death_date, age, age_group, gender, race, ethnicity,
       marital_status, is_deceased, concat_ws('-', age_group, gender, race) AS demographic_segment,
       address, city, state, zip_code, latitude, longitude
FROM demographics"""

CLEAN_ORGANIZATIONS_SQL = """
SELECT Id AS organization_id, trim(NAME) AS organization_name, trim(ADDRESS) AS address, trim(CITY) AS city,
       STATE AS state, trim(ZIP) AS zip_code, regexp_replace(PHONE, '[^0-9]', '', 'g') AS phone,
       try_cast(REVENUE AS DECIMAL(18,2)) AS revenue, LAT AS latitude, LON AS longitude
FROM raw_organizations"""
