"""Approximate aggregates for dashboards over very large tables.

Distinct patients use mergeable HyperLogLog sketches (``hll_sketch_agg``):
each partition builds a small sketch, sketches merge in the shuffle, and
stored sketches of disjoint encounter sets can be unioned later
(``hll_union_agg``) to estimate the union without rescanning.  Quartiles use
``percentile_approx``, which returns values present in the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HLL_LG_K = 14  # 2^14 buckets: about 0.8% relative standard error


def patient_sketches(encounters: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Per organization: exact visit count and a distinct-patient sketch (binary, mergeable)."""
    return encounters.groupBy("organization_id").agg(
        F.count(F.lit(1)).alias("visits"),
        F.hll_sketch_agg(F.col("patient_id"), lg_k).alias("patient_sketch"))


def approx_unique_patients_by_organization(encounters: DataFrame, lg_k: int = HLL_LG_K) -> DataFrame:
    """Exact visits and approximate distinct patients per organization (never above visits)."""
    s = patient_sketches(encounters, lg_k)
    return s.select("organization_id", "visits",
                    F.least(F.hll_sketch_estimate("patient_sketch"), F.col("visits")).alias("approx_patients"))


def merge_patient_sketches(sketches: DataFrame) -> DataFrame:
    """Union sketches of disjoint encounter sets per organization and estimate the union."""
    m = sketches.groupBy("organization_id").agg(F.sum("visits").alias("visits"),
                                               F.hll_union_agg("patient_sketch", True).alias("patient_sketch"))
    return m.select("organization_id", "visits",
                    F.least(F.hll_sketch_estimate("patient_sketch"), F.col("visits")).alias("approx_patients"))


def approx_procedure_cost_quartiles(procedures: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Exact non-null cost count and approximate 25th, 50th and 75th percentiles per procedure code."""
    q = procedures.where(F.col("base_cost").isNotNull()).groupBy("procedure_code").agg(
        F.count(F.lit(1)).alias("rows"),
        F.percentile_approx("base_cost", [0.25, 0.5, 0.75], accuracy).alias("_q"))
    return q.select("procedure_code", "rows", *[F.col("_q")[i].cast("decimal(10,2)").alias(n)
                                                for i, n in enumerate(("p25", "p50", "p75"))])
