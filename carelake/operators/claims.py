"""What became of each insurance claim.

An insurer may answer a claim several times: deny it, ask for it again, pay a
part.  Answers arrive in any order and sometimes twice.  So a claim's history
is kept as a small state whose parts are maxima, minima and sets.  States of
one claim merge in any order, and merging the same answers again changes
nothing; a table of settlements can therefore grow by appending the states of
each new batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.sources.tables import current_location, new_version, switch_to

ANSWER = "submission_no", "response_time", "response_id"
MONEY = "decimal(12,2)"


def _plain(text: str) -> Column:
    return F.lower(F.trim(text))


def claim_states(answers: DataFrame) -> DataFrame:
    """One mergeable state per claim: last answer, first denial, submissions and denials so far.

    Answers without ``encounter_id`` belong to no claim and are left out.
    """
    denied = _plain("status") == "denied"
    return answers.where(F.col("encounter_id").isNotNull()).groupBy("encounter_id").agg(
        F.max(F.struct(*ANSWER, "payer_id", _plain("status").alias("status"), F.col("billed_amount").cast(MONEY).alias(
            "billed_amount"), F.col("paid_amount").cast(MONEY).alias("paid_amount"))).alias("last"),
        F.min(F.when(denied, F.struct(*ANSWER, _plain("denial_reason").alias("reason")))).alias("first_denial"),
        F.collect_set("submission_no").alias("submissions"),
        F.collect_set(F.when(denied, F.struct("submission_no", "response_time"))).alias("denials"))


def merged_states(states: DataFrame) -> DataFrame:
    """One state per claim from states of any number of batches."""
    union = lambda sets: F.array_distinct(F.flatten(F.collect_set(sets)))
    return states.groupBy("encounter_id").agg(
        F.max("last").alias("last"), F.min("first_denial").alias("first_denial"),
        union("submissions").alias("submissions"), union("denials").alias("denials"))


def claim_settlements(states: DataFrame) -> DataFrame:
    """Latest answer, denials and recovered amount per claim, from merged states."""
    paid = F.col("last.paid_amount")
    recovered = (F.size("denials") > 0) & F.col("last.status").isin("paid", "partial")
    return states.select(
        "encounter_id", F.col("last.payer_id").alias("payer_id"), F.col("last.status").alias("final_status"),
        F.size("submissions").cast("long").alias("submissions"), F.size("denials").cast("long").alias("denials"),
        F.col("first_denial.reason").alias("first_denial_reason"), "last.billed_amount", "last.paid_amount",
        F.when(recovered & paid.isNotNull(), paid).otherwise(F.lit(0).cast(MONEY)).alias("recovered_amount"),
        F.col("last.response_time").alias("answered_at"))


def denial_summary(settlements: DataFrame) -> DataFrame:
    """Per insurer and first denial reason: denied claims, what was billed and recovered, and claims still denied."""
    return settlements.where("denials > 0").groupBy("payer_id", "first_denial_reason").agg(
        F.count(F.lit(1)).alias("denied_claims"), F.sum("billed_amount").alias("billed_amount"),
        F.sum("recovered_amount").alias("recovered_amount"),
        F.count_if(F.col("final_status") == "denied").alias("still_denied"))


class SettlementTable:
    """Claim states under one folder, to which batches of new answers are added.

    Readers merge the batches.  ``compact`` merges them once and for all and
    switches readers to the result.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def _states(self) -> str:
        location = current_location(self.spark, self.root)
        if location is None:
            location = new_version(self.root)
            switch_to(self.spark, self.root, location)
        return location

    def add(self, answers: DataFrame) -> None:
        """Add new answers; those without ``encounter_id`` are kept apart.  Adding a batch again changes nothing."""
        claim_states(answers).write.mode("append").parquet(self._states())
        answers.where(F.col("encounter_id").isNull()).write.mode("append").parquet(f"{self.root}/unassigned")

    def settlements(self) -> DataFrame:
        return claim_settlements(merged_states(self.spark.read.parquet(self._states())))

    def unassigned(self) -> DataFrame:
        """Answers that name no visit, each once."""
        return self.spark.read.parquet(f"{self.root}/unassigned").dropDuplicates(["response_id"])

    def compact(self) -> None:
        """Replace the states of all batches by one state per claim."""
        merged, location = merged_states(self.spark.read.parquet(self._states())), new_version(self.root)
        merged.write.parquet(location)
        switch_to(self.spark, self.root, location)


def receivables_aging(encounters: DataFrame, payers: DataFrame, settlements: DataFrame, as_of: str) -> DataFrame:
    """Visits and open money per insurer, state of the claim and age of the visit.

    ``settlements`` should know only answers before ``as_of``.  Of re-sent or
    corrected visits the dearest counts.  Paid claims are left out; visits
    without any answer are 'unanswered'.
    """
    end = F.lit(as_of).cast("date")
    insurers = payers.where((F.col("payer_name") != "NO_INSURANCE") | F.col("payer_name").isNull()).select(
        "payer_id", "payer_name")
    billed = encounters.where(F.col("encounter_id").isNotNull() & (F.col("encounter_date") < end))
    visits = billed.join(insurers.select("payer_id"), "payer_id", "left_semi").groupBy("encounter_id").agg(
        F.max(F.struct("total_claim_cost", "payer_coverage", "encounter_date", "payer_id")).alias("visit"))
    answers = settlements.select("encounter_id", "final_status", "paid_amount")
    rows = visits.join(answers, "encounter_id", "left").select(
        "visit.payer_id", F.coalesce("final_status", F.lit("unanswered")).alias("claim_state"),
        F.datediff(end, "visit.encounter_date").alias("days"),
        F.greatest(F.coalesce("visit.payer_coverage", F.lit(0)) - F.coalesce("paid_amount", F.lit(0)), F.lit(0)).alias("open"))
    band = F.when(F.col("days") <= 30, "0-30").when(F.col("days") <= 60, "31-60").when(F.col("days") <= 90, "61-90")
    sums = rows.where("claim_state <> 'paid'").groupBy("payer_id", "claim_state", band.otherwise("91+").alias("age_band")).agg(
        F.count(F.lit(1)).alias("visits"), F.sum("open").cast("decimal(22,2)").alias("open_amount"))
    return sums.join(insurers, "payer_id").select("payer_id", "payer_name", "claim_state", "age_band", "visits", "open_amount")
