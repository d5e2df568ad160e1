"""Consumer reports over the marts: worklists, rankings, volume trends and cohorts.

Top-k reports use ``orderBy().limit(k)``, which Spark runs as a per-partition
top-k and one small merge; the limit is the point of these reports.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.operators.clean import as_of_date


def high_risk_patients(predictions: DataFrame, demographics: DataFrame, summary: DataFrame,
                       k: int = 100) -> DataFrame:
    """Up to k High Risk patients with age, score, factors, visit count, claim total and last visit."""
    p = predictions.where(F.col("risk_tier") == "High Risk").select(
        "patient_id", "readmission_risk_score", "risk_tier", "top_risk_factors")
    d = demographics.select("patient_id", "first_name", "last_name", "age", "gender")
    s = summary.select("patient_id", "total_encounters", "total_claim_cost", "last_encounter_date")
    rows = p.join(d, "patient_id").join(s, "patient_id")
    return rows.select(
        "patient_id", "first_name", "last_name", "age", "gender", "readmission_risk_score", "risk_tier",
        "top_risk_factors", "total_encounters", "total_claim_cost", "last_encounter_date",
    ).orderBy(F.col("readmission_risk_score").desc(), F.col("patient_id").asc()).limit(k)


def payer_performance(coverage: DataFrame) -> DataFrame:
    """Payers ranked by share of billed cost covered, with mean out-of-pocket per visit."""
    covered, uncovered = F.col("total_payer_coverage"), F.col("total_out_of_pocket")
    return coverage.select(
        "payer_name", "total_encounters", "total_payer_coverage", "total_out_of_pocket",
        F.round(F.try_divide(covered * F.lit(100), covered + uncovered), 2).cast("double").alias("coverage_rate_pct"),
        F.round(F.try_divide(uncovered, F.col("total_encounters")), 2).cast("double")
         .alias("avg_patient_oop_per_encounter"),
    ).orderBy(F.col("coverage_rate_pct").desc_nulls_last(), F.col("payer_name").asc())


def monthly_procedure_volume(trends: DataFrame, as_of: str | _dt.date, days: int = 90,
                             min_count: int = 10, k: int = 50) -> DataFrame:
    """High-volume procedures of the last ``days`` by month: count, mean cost and revenue, top k."""
    recent = trends.where(F.col("date") >= F.date_sub(as_of_date(as_of), days))
    agg = recent.groupBy(F.trunc("date", "month").alias("month"), "procedure_description").agg(
        F.sum("procedure_count").alias("procedure_count"),
        F.sum("total_procedure_cost").cast("decimal(30,2)").alias("total_revenue"))
    agg = agg.where(F.col("procedure_count") >= min_count).withColumn(
        "avg_cost", F.round(F.try_divide(F.col("total_revenue"), F.col("procedure_count")), 2).cast("decimal(30,2)"))
    return agg.select("month", "procedure_description", "procedure_count", "avg_cost", "total_revenue").orderBy(
        F.col("month").desc(), F.col("procedure_count").desc(), F.col("procedure_description").asc()).limit(k)


def _frequent(journey: DataFrame, min_visits: int, max_gap: float) -> DataFrame:
    return journey.where((F.col("total_encounters") >= min_visits)
                         & (F.col("avg_days_between_encounters") < max_gap))


def frequent_readmitters(journey: DataFrame, min_visits: int = 3, max_gap: float = 30, k: int = 50) -> DataFrame:
    """Up to k patients with at least ``min_visits`` visits and a mean gap under ``max_gap`` days."""
    return _frequent(journey, min_visits, max_gap).select(
        "patient_id", "total_encounters", "first_encounter_date", "last_encounter_date",
        "avg_days_between_encounters", (F.col("readmission_count") > 0).alias("has_readmission"),
    ).orderBy(F.col("avg_days_between_encounters").asc(), F.col("patient_id").asc_nulls_first()).limit(k)


def frequent_readmitter_stats(journey: DataFrame, min_visits: int = 3, max_gap: float = 30) -> DataFrame:
    """Size, mean visits and mean gap of the whole frequent-readmitter cohort (one global aggregate)."""
    return _frequent(journey, min_visits, max_gap).agg(
        F.count(F.lit(1)).alias("patients"),
        F.avg(F.col("total_encounters").cast("double")).alias("avg_encounters"),
        F.avg("avg_days_between_encounters").alias("avg_days_between_encounters"))


def procedure_growth(trends: DataFrame, grain: str = "month") -> DataFrame:
    """Volume per period and code, growth against the same period a year earlier and share of the period.

    The prior-year count comes from a self-join on (code, period shifted by a
    year), both sides already aggregated; the period share from a window
    over the period's codes.
    """
    if grain not in ("day", "week", "month"):
        raise ValueError("grain must be 'day', 'week' or 'month'")
    period = {"day": F.col("date"), "week": F.date_trunc("week", "date").cast("date"),
              "month": F.trunc("date", "month")}[grain]
    vol = (trends.where(F.col("date").isNotNull())
           .groupBy(period.alias("period_start"), "procedure_code")
           .agg(F.sum("procedure_count").alias("procedure_count")))
    back = {"day": F.add_months(F.col("period_start"), -12), "week": F.date_sub(F.col("period_start"), 364),
            "month": F.add_months(F.col("period_start"), -12)}[grain]
    prior = vol.select(F.col("period_start").alias("_prior_start"), F.col("procedure_code").alias("_prior_code"),
                       F.col("procedure_count").alias("prior_year_count"))
    cur = vol.withColumn("_back", back)
    joined = cur.join(prior, (cur["_back"] == prior["_prior_start"]) & (cur["procedure_code"] == prior["_prior_code"]),
                      "left").withColumn("prior_year_count", F.coalesce(F.col("prior_year_count"), F.lit(0)).cast("bigint"))
    w = Window.partitionBy("period_start")
    return joined.select(
        "period_start", "procedure_code", "procedure_count", "prior_year_count",
        F.round(F.try_divide((F.col("procedure_count") - F.col("prior_year_count")).cast("double") * 100,
                             F.col("prior_year_count").cast("double")), 2).alias("yoy_growth_pct"),
        F.round(F.col("procedure_count") * 100.0 / F.sum("procedure_count").over(w), 2).alias("mix_share_pct"))


def procedure_seasonality(trends: DataFrame) -> DataFrame:
    """Per code and calendar month (all twelve), volume relative to the code's mean month."""
    vol = (trends.where(F.col("date").isNotNull())
           .groupBy("procedure_code", F.month("date").alias("month"))
           .agg(F.sum("procedure_count").alias("procedure_count")))
    codes = vol.groupBy("procedure_code").agg(F.sum("procedure_count").alias("_total"))
    grid = codes.select("procedure_code", "_total", F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"))
    out = grid.join(vol, ["procedure_code", "month"], "left").withColumn(
        "procedure_count", F.coalesce(F.col("procedure_count"), F.lit(0)).cast("bigint"))
    return out.select("procedure_code", "month", "procedure_count",
                      F.try_divide(F.col("procedure_count").cast("double"),
                                   F.col("_total") / F.lit(12.0)).alias("seasonal_index"))
