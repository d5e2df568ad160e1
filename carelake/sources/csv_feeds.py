"""CSV landing of the raw feeds with declared schemas and a quarantine for malformed records."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.operators.clean import as_of_date
from carelake.sources.feeds import FEED_SCHEMAS
from carelake.streaming.bronze import append_stream

CORRUPT = "_corrupt_record"


def csv_schema(feed: str) -> T.StructType:
    """The feed's columns, all text, as exported to CSV; plus the malformed-record column."""
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in FEED_SCHEMAS[feed].fields]
                        + [T.StructField(CORRUPT, T.StringType(), True)])


def stream_csv(spark: SparkSession, folder: str, feed: str, line_breaks: bool = True) -> DataFrame:
    """New CSV files of one feed: declared schema, no inference; records with too few or too many
    fields keep their raw text in ``_corrupt_record``.  A file whose header names other columns, or
    the same in another order, is an error.

    With ``line_breaks``, quoted fields may hold line breaks, and each file is read by one task.
    Without, large files are split among tasks."""
    return (spark.readStream.schema(csv_schema(feed)).option("header", True).option("mode", "PERMISSIVE")
            .option("enforceSchema", False)
            .option("columnNameOfCorruptRecord", CORRUPT).option("multiLine", line_breaks)
            .option("escape", '"').csv(folder)
            .withColumn("_source_file", F.col("_metadata.file_path")))


def ingest_csv_feed(spark: SparkSession, folder: str, feed: str, bronze_path: str, quarantine_path: str,
                    checkpoint_root: str, as_of: str | _dt.date | None = None, line_breaks: bool = True) -> dict:
    """Append well-formed records to bronze and malformed ones, with their file name, to a quarantine.

    Two file-sink streams over the same folder, each with its own
    checkpoint, so each side is exactly-once and a restart re-reads no file.
    """
    src = stream_csv(spark, folder, feed, line_breaks)
    cols = [f.name for f in FEED_SCHEMAS[feed].fields]
    good = (src.where(F.col(CORRUPT).isNull())
            .select(*[F.col(c).try_cast(FEED_SCHEMAS[feed][c].dataType).alias(c) for c in cols])
            .withColumn("ingestion_date", as_of_date(as_of)))
    bad = src.where(F.col(CORRUPT).isNotNull()).select(
        F.col(CORRUPT).alias("raw_record"), F.col("_source_file").alias("file_name"),
        F.struct(*[F.col(c) for c in cols]).alias("parsed_fields"), as_of_date(as_of).alias("ingestion_date"))
    loaded = append_stream(good, bronze_path, f"{checkpoint_root}/{feed}_bronze", ["ingestion_date"])
    quarantined = append_stream(bad, quarantine_path, f"{checkpoint_root}/{feed}_quarantine")
    return {"loaded": loaded, "quarantined": quarantined}
