"""Probable duplicate patient records, linked transitively."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.operators.clean import project_patients
from carelake.operators.graph import connected_components


def duplicate_patient_clusters(raw_patients: DataFrame) -> DataFrame:
    """Cluster patient ids sharing an SSN, or a birth date with the same trimmed, lower-cased names.

    Returns one row per distinct non-null id with the smallest id of its
    cluster and the cluster's size.
    """
    p = project_patients(raw_patients, extra={"ssn": "SSN"}).where(F.col("patient_id").isNotNull())
    nodes = p.select(F.col("patient_id").alias("id")).distinct()
    by_ssn = p.where(F.col("ssn").isNotNull()).select(
        F.col("patient_id").alias("id"), F.concat(F.lit("ssn:"), F.col("ssn")).alias("key"))
    first, last = F.lower(F.trim(F.col("first_name"))), F.lower(F.trim(F.col("last_name")))
    by_name = p.where(F.col("birth_date").isNotNull() & first.isNotNull() & last.isNotNull()).select(
        F.col("patient_id").alias("id"),
        F.concat_ws("\u0001", F.lit("nb"), F.col("birth_date").cast("string"), first, last).alias("key"))
    labels = connected_components(nodes, by_ssn.unionByName(by_name))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size"))
    return labels.join(sizes, "label").select(F.col("id").alias("patient_id"), F.col("label").alias("cluster_id"),
                                              "cluster_size")
