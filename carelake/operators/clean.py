"""Silver layer: typed, renamed and normalised rows of each feed.

Each ``project_*`` function types one bronze feed; each ``clean_*`` function
adds the dataset's row rules on top.  They are pure projections and filters,
so they run unchanged on a batch DataFrame or on a stream and need no
shuffle.  Bronze's ``ingestion_date`` is not carried into silver.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from carelake.functions import (
    age_years, digits_only, id_digest, parse_iso_date, parse_money, parse_utc_timestamp, utc_date,
)
from carelake.operators.expectations import SILVER_RULES, apply_rules


def as_of_date(as_of: str | _dt.date | None) -> Column:
    """The reporting date as a Column; today when not given."""
    if as_of is None:
        return F.current_date()
    return F.lit(str(as_of)).cast("date")


def _duration(stop: Column, start: Column, unit_seconds: int) -> Column:
    """Whole-second difference in the given unit, rounded half up to 2 places."""
    seconds = F.unix_seconds(stop) - F.unix_seconds(start)
    return F.round(seconds / F.lit(float(unit_seconds)), 2)


def _nonblank_unparsed(raw: str, parsed: str) -> Column:
    return F.col(raw).isNotNull() & (F.trim(F.col(raw)) != "") & F.col(parsed).isNull()


# ---------------------------------------------------------------- patients

def project_patients(bronze: DataFrame, extra: dict[str, str] | None = None) -> DataFrame:
    """Rename and type patient rows; names get initial capitals, gender upper case.

    ``extra`` passes further raw columns through unchanged, as {new name: raw name}.
    """
    passthrough = [F.col(raw).alias(name) for name, raw in (extra or {}).items()]
    return bronze.select(
        F.col("Id").alias("patient_id"),
        parse_iso_date("BIRTHDATE").alias("birth_date"),
        parse_iso_date("DEATHDATE").alias("death_date"),
        F.initcap("FIRST").alias("first_name"),
        F.initcap("LAST").alias("last_name"),
        F.upper("GENDER").alias("gender"),
        F.col("RACE").alias("race"),
        F.col("ETHNICITY").alias("ethnicity"),
        F.col("MARITAL").alias("marital_status"),
        F.col("ADDRESS").alias("address"),
        F.col("CITY").alias("city"),
        F.col("STATE").alias("state"),
        F.col("ZIP").alias("zip_code"),
        F.col("LAT").cast("double").alias("latitude"),
        F.col("LON").cast("double").alias("longitude"),
        *passthrough,
    )


def clean_patients(bronze: DataFrame, observation: Observation | str | None = None) -> DataFrame:
    """Silver patients: one row per bronze row; null ids and birth dates are counted, never dropped."""
    return apply_rules(project_patients(bronze), SILVER_RULES["silver_patients"], observation)


# -------------------------------------------------------------- encounters

ENCOUNTER_COLUMNS = [
    "encounter_id", "encounter_start", "encounter_stop", "patient_id", "organization_id", "payer_id",
    "encounter_class", "encounter_code", "encounter_description", "base_encounter_cost",
    "total_claim_cost", "payer_coverage", "reason_code", "reason_description", "duration_hours",
    "encounter_date",
]


def _typed_encounters(bronze: DataFrame) -> DataFrame:
    return bronze.select(
        F.col("Id").alias("encounter_id"),
        parse_utc_timestamp("START").alias("encounter_start"),
        parse_utc_timestamp("STOP").alias("encounter_stop"),
        F.col("PATIENT").alias("patient_id"),
        F.col("ORGANIZATION").alias("organization_id"),
        F.col("PAYER").alias("payer_id"),
        F.col("ENCOUNTERCLASS").alias("encounter_class"),
        F.col("CODE").alias("encounter_code"),
        F.col("DESCRIPTION").alias("encounter_description"),
        parse_money("BASE_ENCOUNTER_COST").alias("base_encounter_cost"),
        parse_money("TOTAL_CLAIM_COST").alias("total_claim_cost"),
        parse_money("PAYER_COVERAGE").alias("payer_coverage"),
        F.col("REASONCODE").alias("reason_code"),
        F.col("REASONDESCRIPTION").alias("reason_description"),
        F.col("START").alias("_raw_start"), F.col("STOP").alias("_raw_stop"),
        F.col("BASE_ENCOUNTER_COST").alias("_raw_base"), F.col("TOTAL_CLAIM_COST").alias("_raw_claim"),
        F.col("PAYER_COVERAGE").alias("_raw_coverage"),
    ).withColumns({
        "duration_hours": _duration(F.col("encounter_stop"), F.col("encounter_start"), 3600),
        "encounter_date": utc_date("encounter_start"),
    })


def _encounter_parse_metrics() -> list[Column]:
    return [
        F.count_if(_nonblank_unparsed("_raw_start", "encounter_start")
                   | _nonblank_unparsed("_raw_stop", "encounter_stop")).alias("time_parse_failed"),
        F.count_if(_nonblank_unparsed("_raw_base", "base_encounter_cost")
                   | _nonblank_unparsed("_raw_claim", "total_claim_cost")
                   | _nonblank_unparsed("_raw_coverage", "payer_coverage")).alias("money_parse_failed"),
    ]


def project_encounters(bronze: DataFrame) -> DataFrame:
    """Typed encounters before the row rules: times as UTC instants, money as decimal(10,2)."""
    return _typed_encounters(bronze).select(*ENCOUNTER_COLUMNS)


def clean_encounters(bronze: DataFrame, observation: Observation | str | None = None) -> DataFrame:
    """Silver encounters: typed rows whose base cost is a non-negative amount.

    Warn counts for null encounter and patient ids, the drop count of
    ``valid_cost`` and the number of failed time and money parses are
    recorded in ``observation``.
    """
    typed = _typed_encounters(bronze)
    kept = apply_rules(typed, SILVER_RULES["silver_encounters"], observation, _encounter_parse_metrics())
    return kept.select(*ENCOUNTER_COLUMNS)


# -------------------------------------------------------------- procedures

PROCEDURE_COLUMNS = [
    "procedure_start", "procedure_stop", "patient_id", "encounter_id", "procedure_code",
    "procedure_description", "base_cost", "reason_code", "reason_description", "duration_minutes",
    "procedure_date",
]


def _typed_procedures(bronze: DataFrame) -> DataFrame:
    return bronze.select(
        parse_utc_timestamp("START").alias("procedure_start"),
        parse_utc_timestamp("STOP").alias("procedure_stop"),
        F.col("PATIENT").alias("patient_id"),
        F.col("ENCOUNTER").alias("encounter_id"),
        F.col("CODE").alias("procedure_code"),
        F.col("DESCRIPTION").alias("procedure_description"),
        parse_money("BASE_COST").alias("base_cost"),
        F.col("REASONCODE").alias("reason_code"),
        F.col("REASONDESCRIPTION").alias("reason_description"),
        F.col("START").alias("_raw_start"), F.col("STOP").alias("_raw_stop"),
        F.col("BASE_COST").alias("_raw_cost"),
    ).withColumns({
        "duration_minutes": _duration(F.col("procedure_stop"), F.col("procedure_start"), 60),
        "procedure_date": utc_date("procedure_start"),
    })


def project_procedures(bronze: DataFrame) -> DataFrame:
    """Typed procedures before the row rules."""
    return _typed_procedures(bronze).select(*PROCEDURE_COLUMNS)


def clean_procedures(bronze: DataFrame, observation: Observation | str | None = None) -> DataFrame:
    """Silver procedures: typed rows whose base cost is non-negative; exact repeats kept."""
    typed = _typed_procedures(bronze)
    metrics = [
        F.count_if(_nonblank_unparsed("_raw_start", "procedure_start")
                   | _nonblank_unparsed("_raw_stop", "procedure_stop")).alias("time_parse_failed"),
        F.count_if(_nonblank_unparsed("_raw_cost", "base_cost")).alias("money_parse_failed"),
    ]
    kept = apply_rules(typed, SILVER_RULES["silver_procedures"], observation, metrics)
    return kept.select(*PROCEDURE_COLUMNS)


# ------------------------------------------------------------- dimensions

def clean_organizations(bronze: DataFrame, observation: Observation | str | None = None) -> DataFrame:
    """Organization dimension: trimmed text, digits-only phone, typed revenue; repeats kept."""
    typed = bronze.select(
        F.col("Id").alias("organization_id"),
        F.trim("NAME").alias("organization_name"),
        F.trim("ADDRESS").alias("address"),
        F.trim("CITY").alias("city"),
        F.col("STATE").alias("state"),
        F.trim("ZIP").alias("zip_code"),
        digits_only("PHONE").alias("phone"),
        parse_money("REVENUE", 18, 2).alias("revenue"),
        F.col("LAT").cast("double").alias("latitude"),
        F.col("LON").cast("double").alias("longitude"),
    )
    return apply_rules(typed, SILVER_RULES["silver_organizations"], observation)


def clean_payers(bronze: DataFrame, observation: Observation | str | None = None) -> DataFrame:
    """Payer dimension with the headquarters state; nulls stay null (NO_INSURANCE)."""
    typed = bronze.select(
        F.col("Id").alias("payer_id"),
        F.trim("NAME").alias("payer_name"),
        F.col("OWNERSHIP").alias("ownership"),
        F.trim("ADDRESS").alias("address"),
        F.trim("CITY").alias("city"),
        F.col("STATE_HEADQUARTERED").alias("state"),
        F.trim("ZIP").alias("zip_code"),
        digits_only("PHONE").alias("phone"),
        parse_money("AMOUNT_COVERED", 18, 2).alias("amount_covered"),
        parse_money("AMOUNT_UNCOVERED", 18, 2).alias("amount_uncovered"),
        parse_money("REVENUE", 18, 2).alias("revenue"),
    )
    return apply_rules(typed, SILVER_RULES["silver_payers"], observation)


# ------------------------------------------------------------ enrichment

AGE_BANDS = [  # (upper bound exclusive, label): the code's five bands
    (18, "0-17 (Pediatric)"),
    (30, "18-29 (Young Adult)"),
    (45, "30-44 (Adult)"),
    (65, "45-64 (Middle Age)"),
]
SENIOR_BAND = "65+ (Senior)"
UNKNOWN_BAND = "Unknown"


def age_band(age: Column) -> Column:
    expr = F.when(age.isNull(), F.lit(UNKNOWN_BAND))
    for bound, label in AGE_BANDS:
        expr = expr.when(age < bound, F.lit(label))
    return expr.otherwise(F.lit(SENIOR_BAND))


def patient_demographics(patients: DataFrame, as_of: str | _dt.date | None = None,
                         extra: tuple[str, ...] = ()) -> DataFrame:
    """Age at death or at ``as_of``, age band, deceased flag and segment for every patient row.

    ``extra`` names further columns of ``patients`` to carry at the end.
    """
    end = F.coalesce(F.col("death_date"), as_of_date(as_of))
    with_age = patients.withColumn("age", age_years(F.col("birth_date"), end))
    return with_age.select(
        "patient_id", "first_name", "last_name", "birth_date", "death_date", "age",
        age_band(F.col("age")).alias("age_group"),
        "gender", "race", "ethnicity", "marital_status",
        F.col("death_date").isNotNull().alias("is_deceased"),
        F.concat_ws("-", age_band(F.col("age")), F.col("gender"), F.col("race")).alias("demographic_segment"),
        "address", "city", "state", "zip_code", "latitude", "longitude", *extra,
    )


#: Where a procedure names another patient than its visit does, that patient's ``patient_digest``; else null.
OTHER_PATIENT = "_other_patient"

#: Stands for no patient in a column where null means something else.
NO_PATIENT = b""


def patient_digest() -> Column:
    """``id_digest`` of the patient, or ``NO_PATIENT``."""
    return F.coalesce(id_digest("patient_id"), F.lit(NO_PATIENT))


def encounter_procedures(encounters: DataFrame, procedures: DataFrame, other_patient: bool = False) -> DataFrame:
    """Each encounter with each of its procedures; encounters without any keep one row.

    A left join on ``encounter_id``: both sides shuffle on the key (or the
    smaller is broadcast once AQE has measured it).  Encounter money repeats
    on every procedure row, so it must not be summed from this table.
    ``other_patient`` adds the column ``OTHER_PATIENT``.
    """
    e = encounters.select(
        "encounter_id", "patient_id", "organization_id", "payer_id", "encounter_start", "encounter_stop",
        "encounter_class", "encounter_description", "base_encounter_cost", "total_claim_cost",
        "payer_coverage", F.col("duration_hours").alias("encounter_duration_hours"))
    p = procedures.where(F.col("encounter_id").isNotNull()).select(
        F.col("encounter_id").alias("_proc_encounter_id"),
        "procedure_code", "procedure_description", "procedure_start", "procedure_stop",
        F.col("base_cost").alias("procedure_cost"),
        F.col("duration_minutes").alias("procedure_duration_minutes"),
        F.col("reason_code").alias("procedure_reason_code"),
        F.col("reason_description").alias("procedure_reason_description"),
        *([patient_digest().alias(OTHER_PATIENT)] if other_patient else []))
    joined = e.join(p, e["encounter_id"] == p["_proc_encounter_id"], "left")
    if other_patient:
        joined = joined.withColumn(OTHER_PATIENT, F.nullif(F.col(OTHER_PATIENT), patient_digest()))
    return joined.drop("_proc_encounter_id")
