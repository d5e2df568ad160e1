"""Measures the payer and procedure documentation names without giving a formula.

The feeds carry no denial flag and no clinical risk grading, so both are
built from what the feeds do carry, and say so:

* a *denied claim* is a billed encounter (claim above zero) that an insurer
  (any payer except the uninsured pseudo-payer) covered with nothing;
* a procedure's *complexity* ranks its mean duration and cost, and its
  *risk* ranks how often it happens in acute (emergency or inpatient)
  visits and how often its visit is followed by another within 30 days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

UNINSURED_PAYER_NAME = "NO_INSURANCE"


def denied_claims_analysis(encounters: DataFrame, payers: DataFrame) -> DataFrame:
    """Per known insurer: claims, zero-coverage (denied) claims, denied amount and denial rate."""
    p = payers.where(F.col("payer_name") != UNINSURED_PAYER_NAME).select("payer_id", "payer_name")
    billed = encounters.where(F.col("total_claim_cost") > 0).join(p, "payer_id")
    denied = F.coalesce(F.col("payer_coverage"), F.lit(0)) == 0
    agg = billed.groupBy("payer_id", "payer_name").agg(
        F.count(F.lit(1)).alias("billed_claims"),
        F.count_if(denied).alias("denied_claims"),
        F.sum(F.when(denied, F.col("total_claim_cost"))).alias("denied_amount"),
        F.sum("total_claim_cost").alias("billed_amount"))
    return agg.withColumns({
        "denial_rate_pct": F.round(F.col("denied_claims") * 100.0 / F.col("billed_claims"), 2),
        "denied_amount_pct": F.round(F.try_divide(F.col("denied_amount") * F.lit(100), F.col("billed_amount")), 2)
                              .cast("double"),
    }).orderBy(F.col("denied_claims").desc(), F.col("payer_name"))


def procedure_risk_scores(procedures: DataFrame, encounter_labels: DataFrame) -> DataFrame:
    """Complexity and risk scores (0-100, percentile ranks across codes) per procedure code.

    ``encounter_labels`` gives each encounter's class and 30-day readmission
    label; it is aggregated per encounter id before the join.
    """
    enc = encounter_labels.where(F.col("encounter_id").isNotNull()).groupBy("encounter_id").agg(
        F.max(F.lower(F.trim("encounter_class")).isin("emergency", "inpatient").cast("int")).alias("_acute"),
        F.max("readmitted_30_days").alias("_readmit"))
    rows = procedures.join(enc, "encounter_id", "left")
    per = rows.groupBy("procedure_code").agg(
        F.count(F.lit(1)).alias("procedure_count"),
        F.avg("duration_minutes").alias("avg_duration_minutes"),
        F.avg(F.col("base_cost").cast("double")).alias("avg_cost"),
        F.avg("_acute").alias("acute_share"),
        F.avg("_readmit").alias("readmission_share"))
    # one row per code: the ranking window runs over codes, not procedure rows
    w = Window.orderBy

    def rank(c):
        return F.percent_rank().over(w(F.col(c).asc_nulls_first()))

    return per.select(
        "procedure_code", "procedure_count", "avg_duration_minutes", "avg_cost", "acute_share", "readmission_share",
        F.round((rank("avg_duration_minutes") + rank("avg_cost")) * 50, 2).alias("complexity_score"),
        F.round((rank("acute_share") + rank("readmission_share")) * 50, 2).alias("risk_score"))
