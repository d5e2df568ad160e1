"""Readmission features per patient.

``recent_activity`` keeps each patient's last n visits with a ranked window
whose row limit Spark applies on the map side before the shuffle
(``WindowGroupLimit``), so even a patient with millions of visits sends only
n rows per input partition.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions import utc_date
from carelake.operators.clean import as_of_date


def recent_activity(encounters: DataFrame, n: int = 5) -> DataFrame:
    """Count, mean duration, base cost, emergencies and distinct facilities of each patient's last n visits."""
    w = Window.partitionBy("patient_id").orderBy(F.col("encounter_start").desc_nulls_last(),
                                                 F.col("encounter_id").desc_nulls_last())
    recent = encounters.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= n)
    return recent.groupBy("patient_id").agg(
        F.count(F.lit(1)).alias("recent_encounters"),
        F.avg("duration_hours").alias("recent_avg_duration"),
        F.sum("base_encounter_cost").alias("recent_total_cost"),
        F.count_if(F.col("encounter_class") == "emergency").alias("recent_emergency_count"),
        F.count_distinct("organization_id").alias("recent_facility_changes"))


FEATURE_COLUMNS = [
    "feature_age", "feature_is_male", "feature_age_group", "feature_is_deceased", "feature_total_encounters",
    "feature_readmission_count", "feature_readmission_rate", "feature_emergency_visits",
    "feature_avg_days_between_encounters", "feature_longest_gap_days", "feature_facility_fragmentation",
    "feature_care_continuity_score", "feature_encounter_diversity", "feature_total_cost",
    "feature_avg_cost_per_encounter", "feature_recent_avg_duration", "feature_recent_total_cost",
    "feature_recent_emergency_count", "feature_recent_facility_changes", "feature_days_since_last_encounter",
    "feature_care_span_days", "feature_high_readmission_history", "feature_frequent_emergency_user",
    "feature_multi_facility_patient",
]


def _flag(cond):
    return F.coalesce(cond, F.lit(False)).cast("int")


def readmission_features(demographics: DataFrame, journey: DataFrame, recent: DataFrame,
                         as_of: str | _dt.date | None = None) -> DataFrame:
    """The 24 ``feature_`` columns per patient, then state and gender.

    Demographics join the journey (inner, so only patients with visits) and
    the last-five-visit aggregates (left; missing values become 0).
    """
    d = demographics.select("patient_id", "age", "gender", "age_group", "is_deceased", "state")
    j = journey.select("patient_id", "total_encounters", "readmission_count", "readmission_rate",
                       "emergency_visit_count", "avg_days_between_encounters", "longest_gap_days",
                       "unique_organizations_visited", "care_continuity_score", "encounter_type_diversity",
                       "total_encounter_cost", "last_encounter_date", "care_span_days")
    r = recent.select("patient_id", "recent_avg_duration", "recent_total_cost", "recent_emergency_count",
                      "recent_facility_changes")
    rows = d.join(j, "patient_id").join(r, "patient_id", "left")
    return rows.select(
        "patient_id",
        F.col("age").alias("feature_age"),
        F.when(F.col("gender") == "M", 1).otherwise(0).alias("feature_is_male"),
        F.col("age_group").alias("feature_age_group"),
        F.col("is_deceased").cast("int").alias("feature_is_deceased"),
        F.col("total_encounters").alias("feature_total_encounters"),
        F.col("readmission_count").alias("feature_readmission_count"),
        F.col("readmission_rate").alias("feature_readmission_rate"),
        F.col("emergency_visit_count").alias("feature_emergency_visits"),
        F.col("avg_days_between_encounters").alias("feature_avg_days_between_encounters"),
        F.col("longest_gap_days").alias("feature_longest_gap_days"),
        F.col("unique_organizations_visited").alias("feature_facility_fragmentation"),
        F.col("care_continuity_score").alias("feature_care_continuity_score"),
        F.col("encounter_type_diversity").alias("feature_encounter_diversity"),
        F.col("total_encounter_cost").alias("feature_total_cost"),
        F.round(F.try_divide(F.col("total_encounter_cost"), F.col("total_encounters")), 2)
         .cast("decimal(21,2)").alias("feature_avg_cost_per_encounter"),
        F.coalesce(F.col("recent_avg_duration"), F.lit(0.0)).alias("feature_recent_avg_duration"),
        F.coalesce(F.col("recent_total_cost"), F.lit(0).cast("decimal(20,2)")).alias("feature_recent_total_cost"),
        F.coalesce(F.col("recent_emergency_count"), F.lit(0)).cast("bigint").alias("feature_recent_emergency_count"),
        F.coalesce(F.col("recent_facility_changes"), F.lit(0)).cast("bigint").alias("feature_recent_facility_changes"),
        F.datediff(as_of_date(as_of), utc_date("last_encounter_date")).alias("feature_days_since_last_encounter"),
        F.col("care_span_days").alias("feature_care_span_days"),
        _flag(F.col("readmission_rate") > 40).alias("feature_high_readmission_history"),
        _flag(F.col("emergency_visit_count") >= 3).alias("feature_frequent_emergency_user"),
        _flag(F.col("unique_organizations_visited") > 2).alias("feature_multi_facility_patient"),
        F.col("state").alias("patient_state"),
        F.col("gender").alias("patient_gender"),
    )


def utilization_features(encounters: DataFrame, procedures: DataFrame, as_of: str | _dt.date,
                         days: int = 90) -> DataFrame:
    """Visits, inpatient admissions, procedures and out-of-pocket cost in the ``days`` before ``as_of``.

    One row per patient with a visit; the window runs from ``as_of - days``
    to the day before ``as_of``.  Both facts are aggregated per patient
    before the join.
    """
    end = as_of_date(as_of)
    start = F.date_sub(end, days)

    def in_window(c):
        return (F.col(c) >= start) & (F.col(c) < end)

    oop = F.col("total_claim_cost") - F.col("payer_coverage")
    enc = encounters.where(F.col("patient_id").isNotNull()).groupBy("patient_id").agg(
        F.count_if(in_window("encounter_date")).alias("visits_90d"),
        F.count_if(in_window("encounter_date") & (F.col("encounter_class") == "inpatient")).alias("admissions_90d"),
        F.sum(F.when(in_window("encounter_date"), oop)).alias("_oop"))
    proc = (procedures.where(F.col("patient_id").isNotNull() & in_window("procedure_date"))
            .groupBy("patient_id").agg(F.count(F.lit(1)).alias("procedures_90d")))
    return enc.join(proc, "patient_id", "left").select(
        "patient_id", "visits_90d", "admissions_90d",
        F.coalesce(F.col("procedures_90d"), F.lit(0)).cast("bigint").alias("procedures_90d"),
        F.coalesce(F.col("_oop"), F.lit(0).cast("decimal(21,2)")).alias("out_of_pocket_90d"))
