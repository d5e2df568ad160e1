"""Named row rules for the silver tables.

A rule is a SQL predicate over a cleaned row.  A *warn* rule only counts its
violations; a *drop* rule also removes the violating rows.  A rule whose
result is null counts as violated (a null cost fails ``base_cost >= 0``).
Counts are gathered with ``DataFrame.observe`` in the same pass that writes
the rows, in batch and in streaming alike, so checking costs no extra scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    name: str
    predicate: str
    action: str  # "warn" or "drop"

    def holds(self) -> Column:
        return F.coalesce(F.expr(self.predicate), F.lit(False))


# The eight row rules of the silver layer, per dataset.
SILVER_RULES: dict[str, tuple[Rule, ...]] = {
    "silver_patients": (
        Rule("valid_patient_id", "patient_id IS NOT NULL", "warn"),
        Rule("valid_birthdate", "birth_date IS NOT NULL", "warn"),
    ),
    "silver_encounters": (
        Rule("valid_encounter_id", "encounter_id IS NOT NULL", "warn"),
        Rule("valid_patient", "patient_id IS NOT NULL", "warn"),
        Rule("valid_cost", "base_encounter_cost >= 0", "drop"),
    ),
    "silver_procedures": (
        Rule("valid_patient", "patient_id IS NOT NULL", "warn"),
        Rule("valid_start", "procedure_start IS NOT NULL", "warn"),
        Rule("valid_cost", "base_cost >= 0", "drop"),
    ),
    "silver_organizations": (
        Rule("valid_organization_id", "organization_id IS NOT NULL", "warn"),
        Rule("non_negative_revenue", "revenue IS NULL OR revenue >= 0", "warn"),
    ),
    "silver_payers": (
        Rule("valid_payer_id", "payer_id IS NOT NULL", "warn"),
        Rule("non_negative_amounts",
             "coalesce(amount_covered, 0) >= 0 AND coalesce(amount_uncovered, 0) >= 0 "
             "AND coalesce(revenue, 0) >= 0", "warn"),
    ),
}


def violation_metrics(rules: tuple[Rule, ...]) -> list[Column]:
    """One ``count_if`` per rule, named ``<rule>_failed``, plus the row count."""
    metrics = [F.count(F.lit(1)).alias("rows")]
    metrics += [F.count_if(~r.holds()).alias(f"{r.name}_failed") for r in rules]
    return metrics


def apply_rules(df: DataFrame, rules: tuple[Rule, ...], observation: Observation | str | None = None,
                extra_metrics: list[Column] | None = None) -> DataFrame:
    """Count every rule's violations, then drop rows that break a drop rule.

    ``observation`` is an ``Observation`` (batch) or a name (streaming; the
    counts then appear in each micro-batch's progress).  Warn rules never
    remove rows.
    """
    if observation is not None:
        metrics = violation_metrics(rules) + list(extra_metrics or [])
        df = df.observe(observation, *metrics)
    keep = [r.holds() for r in rules if r.action == "drop"]
    for cond in keep:
        df = df.filter(cond)
    return df


def expectation_report(projected: dict[str, DataFrame],
                       rules: dict[str, tuple[Rule, ...]] | None = None) -> DataFrame:
    """Passed, failed and failure rate of every rule, before any drop.

    ``projected`` maps a dataset name to its typed rows before the rules run.
    One global aggregate per dataset (a single scan with partial
    aggregation), unpivoted to one row per rule.
    """
    rules = rules or SILVER_RULES
    parts = []
    for dataset, df in projected.items():
        ds_rules = rules[dataset]
        agg = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(~r.holds()).alias(r.name) for r in ds_rules])
        stacked = agg.select(
            F.explode(F.array(*[
                F.struct(F.lit(r.name).alias("rule"), F.lit(r.action).alias("action"),
                         F.col(r.name).alias("failed"))
                for r in ds_rules])).alias("r"),
            F.col("_rows"))
        parts.append(stacked.select(
            F.lit(dataset).alias("dataset"), F.col("r.rule").alias("rule"), F.col("r.action").alias("action"),
            (F.col("_rows") - F.col("r.failed")).alias("passed"), F.col("r.failed").alias("failed"),
            F.try_divide(F.col("r.failed").cast("double"), F.col("_rows").cast("double")).alias("failure_rate")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
