"""Queries over supplied audit and lineage logs, and graph closure of lineage.

The catalog that records audit events and lineage edges is outside this
library; these functions read its exported logs.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.functions import utc_hour
from carelake.operators.clean import as_of_date
from carelake.operators.graph import reachable

READ_ACTIONS = ("getTable", "readTable", "SELECT")


def audit_access(log: DataFrame, as_of: str | _dt.date = "2026-01-01", days: int = 30,
                 prefix: str = "clinic.") -> DataFrame:
    """Recent reads of tables under ``prefix``: who, which table, when, how and the query text, newest first."""
    table = F.col("request_params.full_name_arg")
    rows = log.where(F.col("action_name").isin(*READ_ACTIONS) & table.startswith(prefix)
                     & (F.col("event_date") >= F.date_sub(as_of_date(as_of), days)))
    return rows.select(
        "event_time", F.col("user_identity.email").alias("user"), table.alias("table_accessed"), "action_name",
        F.col("request_params.sql_query").alias("query_text"), "event_id",
    ).orderBy(F.col("event_time").desc(), F.col("event_id").desc()).drop("event_id")


def audit_alerts(log: DataFrame, admins: list[str] | None = None, admin_suffix: str | None = None,
                 start_hour: int = 8, end_hour: int = 18, export_limit: int = 10000) -> DataFrame:
    """Per user and day: denials, bulk exports, after-hours events and admin activity, where any occurs.

    Admins are given as a list of e-mails or by an e-mail suffix.
    """
    user = F.col("user_identity.email")
    hour = utc_hour("event_time")
    agg = log.groupBy(user.alias("user"), "event_date").agg(
        F.count(F.lit(1)).alias("events"),
        F.count_if(F.col("denied")).alias("denied_count"),
        F.count_if((F.col("action_name") == "downloadQueryResult") & (F.col("row_count") > export_limit))
         .alias("bulk_export_count"),
        F.count_if((hour < start_hour) | (hour >= end_hour)).alias("after_hours_count"))
    is_admin = F.lit(False)
    if admins:
        is_admin = is_admin | F.col("user").isin(*admins)
    if admin_suffix:
        is_admin = is_admin | F.col("user").endswith(admin_suffix)
    out = agg.withColumn("is_admin", F.coalesce(is_admin, F.lit(False)))
    return out.where((F.col("denied_count") > 0) | (F.col("bulk_export_count") > 0)
                     | (F.col("after_hours_count") > 0) | F.col("is_admin"))


def lineage_lookup(log: DataFrame, target: str = "clinic.gold.patient_journey") -> DataFrame:
    """Every logged lineage event whose target is ``target``: its direct upstream sources."""
    return log.where(F.col("target_table_full_name") == F.lit(target)).select(
        "event_id", "event_time", "entity_type", "source_table_full_name", "target_table_full_name")


def lineage_edges(log: DataFrame) -> DataFrame:
    """Distinct (source, target) pairs with a source."""
    return (log.where(F.col("source_table_full_name").isNotNull())
            .select(F.col("source_table_full_name").alias("src"), F.col("target_table_full_name").alias("dst"))
            .distinct())


def lineage_upstream_closure(log: DataFrame, target: str = "clinic.ml.readmission_predictions") -> DataFrame:
    """Every table ``target`` depends on, directly or transitively, with the fewest edges to it."""
    edges = lineage_edges(log).select(F.col("dst").alias("src"), F.col("src").alias("dst"))
    return reachable(edges, target).select(F.col("node").alias("upstream_table"), "depth")


def lineage_downstream_impact(log: DataFrame, source: str = "clinic.silver.encounters") -> DataFrame:
    """Every table a change to ``source`` reaches, directly or transitively, with the fewest edges."""
    return reachable(lineage_edges(log), source).select(F.col("node").alias("downstream_table"), "depth")


def access_review(grants: DataFrame, log: DataFrame, as_of: str, days: int = 90) -> DataFrame:
    """Per user: what they may see, what they did lately, and where the two don't match.

    Only grants and events before ``as_of`` count.  'unused grant' marks users
    with grants but no event in the last ``days``, 'no grant' the opposite.
    """
    end = F.lit(f"{as_of}T00:00:00Z").cast("timestamp")
    recent = F.col("event_time") >= end - F.expr(f"INTERVAL {days * 24} HOURS")
    given = grants.where(F.col("granted_at") < end).groupBy(F.col("user_id").alias("user")).agg(
        F.count_distinct("organization_id").alias("organizations"), F.sort_array(F.collect_set("role")).alias("roles"),
        F.max("granted_at").alias("last_granted_at"))
    email = F.col("user_identity.email")
    done = log.where(email.isNotNull() & (F.col("event_time") < end)).groupBy(email.alias("user")).agg(
        F.count_if(recent).alias("recent_events"), F.count_if(recent & F.col("denied")).alias("recent_denied"),
        F.max("event_time").alias("last_event_at"))
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    rows = given.join(done, "user", "full").select(
        "user", count("organizations"), F.coalesce("roles", F.array().cast("array<string>")).alias("roles"),
        "last_granted_at", count("recent_events"), count("recent_denied"), "last_event_at")
    granted, active = F.col("organizations") > 0, F.col("recent_events") > 0
    return rows.withColumn("finding", F.when(granted & ~active, "unused grant").when(~granted & active, "no grant"))
