"""Declared schemas of the five raw feeds, and how to read them.

The feeds keep their source column names (upper case) and are text, as
exported to CSV, except the coordinates.  Declaring the schemas means a
stream or a CSV load never infers types, and a feed that drifts is caught by
``carelake.sources.schema_evolution`` instead of silently changing a table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def _strings(*names: str, doubles: tuple[str, ...] = ()) -> T.StructType:
    return T.StructType([
        T.StructField(n, T.DoubleType() if n in doubles else T.StringType(), True) for n in names
    ])


# Raw feed columns, in the order the source systems export them.
FEED_SCHEMAS: dict[str, T.StructType] = {
    "patients": _strings(
        "Id", "BIRTHDATE", "DEATHDATE", "SSN", "DRIVERS", "PASSPORT", "PREFIX", "FIRST", "LAST",
        "MARITAL", "RACE", "ETHNICITY", "GENDER", "ADDRESS", "CITY", "STATE", "COUNTY", "ZIP",
        "LAT", "LON", "HEALTHCARE_EXPENSES", "HEALTHCARE_COVERAGE", doubles=("LAT", "LON")),
    "encounters": _strings(
        "Id", "START", "STOP", "PATIENT", "ORGANIZATION", "PAYER", "ENCOUNTERCLASS", "CODE",
        "DESCRIPTION", "BASE_ENCOUNTER_COST", "TOTAL_CLAIM_COST", "PAYER_COVERAGE", "REASONCODE",
        "REASONDESCRIPTION"),
    "procedures": _strings(
        "START", "STOP", "PATIENT", "ENCOUNTER", "CODE", "DESCRIPTION", "BASE_COST", "REASONCODE",
        "REASONDESCRIPTION"),
    "organizations": _strings(
        "Id", "NAME", "ADDRESS", "CITY", "STATE", "ZIP", "LAT", "LON", "PHONE", "REVENUE",
        "UTILIZATION", doubles=("LAT", "LON")),
    "payers": _strings(
        "Id", "NAME", "OWNERSHIP", "ADDRESS", "CITY", "STATE_HEADQUARTERED", "ZIP", "PHONE",
        "AMOUNT_COVERED", "AMOUNT_UNCOVERED", "REVENUE"),
}

FEEDS = tuple(FEED_SCHEMAS)

# Table name of each feed (and of the governance logs) in a landing folder.
TABLE_NAMES = {
    "patients": "raw_patients",
    "encounters": "raw_encounters",
    "procedures": "raw_procedures",
    "organizations": "raw_organizations",
    "payers": "raw_payers",
    "claim_responses": "claim_responses",
    "org_access": "org_access",
    "audit_log": "audit_log",
    "lineage_log": "lineage_log",
}


def feed_location(data_dir: str, name: str) -> str:
    """Path of a landed table: ``<data_dir>/<table>.parquet``."""
    table = TABLE_NAMES.get(name, name)
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_feed(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch read of a landed feed or log; column pruning and filters reach the scan."""
    return spark.read.parquet(feed_location(data_dir, name))
