"""Bronze and silver streams over landed feeds."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.operators import clean as C
from carelake.sources.feeds import FEED_SCHEMAS, TABLE_NAMES
from carelake.sources.tables import COMPRESSION, append_record


def stream_scan(spark: SparkSession, folder: str, schema: T.StructType, file_glob: str | None = None,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of ``folder`` (optionally only names matching ``file_glob``)."""
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(folder)


def stream_feed(spark: SparkSession, landing_dir: str, feed: str, file_glob: str | None = None,
                **kwargs) -> DataFrame:
    """Stream one raw feed: the file or folder ``<raw table>.parquet`` of ``landing_dir``.

    With ``file_glob``, the files of ``landing_dir`` whose names fit it.
    """
    if file_glob:
        return stream_scan(spark, landing_dir, FEED_SCHEMAS[feed], file_glob, **kwargs)
    # Spark streams a single file only by a pattern; this one fits no other name
    return stream_scan(spark, f"{landing_dir}/{TABLE_NAMES[feed]}.parque[t]", FEED_SCHEMAS[feed], **kwargs)


def append_stream(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
                  query_name: str | None = None) -> dict:
    """Append a stream to a Parquet table once per input row; returns the counts of all its batches.

    The file sink records committed files in its own log, so a restart or a
    retried batch never duplicates rows.  Spark remembers only the last
    reports of a query, so they are gathered while it runs.
    """
    counted = df.observe("appended", F.count(F.lit(1)).alias("rows"))
    writer = (counted.writeStream.format("parquet").option("compression", COMPRESSION)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    query = writer.trigger(availableNow=True).start(path)
    reports, done = {}, False
    while not done:
        done = query.awaitTermination(1)
        reports |= {(p["batchId"], p["timestamp"]): p for p in query.recentProgress}
    observed = [p["observedMetrics"] for p in reports.values() if p.get("numInputRows", 0) > 0]
    return {
        "batches": len(observed),
        "appended_rows": sum(o["appended"]["rows"] for o in observed),
        "observed": [{k: v for k, v in o.items() if k != "appended"} | {"appended": o["appended"]["rows"]}
                     for o in observed],
    }


# columns by which most queries look up rows of a feed
FEED_LAYOUT = {
    "patients": ["STATE", "Id"],
    "encounters": ["PATIENT", "START"],
    "procedures": ["PATIENT", "START"],
    "organizations": ["STATE", "Id"],
    "payers": ["STATE_HEADQUARTERED", "Id"],
}


def laid_out(stream: DataFrame, keys: list[str]) -> DataFrame:
    """Deal each micro-batch to files that cover narrow ranges of ``keys``.

    Spark reads a batch once more to find the ranges; in return, later
    queries on a key skip most files.  Rules that count rows must come after
    this step, or they count that reading too.
    """
    return stream.repartitionByRange(*[F.col(k).asc_nulls_first() for k in keys])


def ingest_feed(spark: SparkSession, landing_dir: str, feed: str, bronze_path: str, checkpoint: str,
                as_of: str | _dt.date | None = None, max_files_per_trigger: int | None = None,
                file_glob: str | None = None) -> dict:
    """Append unread rows of a raw feed to its bronze table with ``ingestion_date``.

    Nothing is parsed, filtered or deduplicated.  The table is partitioned by
    ingestion date, so a reload of one day touches one folder, and its files
    are laid out by the feed's main keys.
    """
    stream = stream_feed(spark, landing_dir, feed, file_glob, max_files_per_trigger=max_files_per_trigger)
    stamped = laid_out(stream, FEED_LAYOUT[feed]).withColumn("ingestion_date", C.as_of_date(as_of))
    return append_stream(stamped, bronze_path, checkpoint, ["ingestion_date"], f"bronze_{feed}")


SILVER_BUILDERS = {
    "patients": C.clean_patients,
    "encounters": C.clean_encounters,
    "procedures": C.clean_procedures,
}


def stream_silver(spark: SparkSession, bronze_path: str, feed: str, silver_path: str, checkpoint: str) -> dict:
    """Stream a bronze table into its silver table under the dataset's row rules.

    Rule counts of each micro-batch come back in the progress report's
    observed metrics (``silver_<feed>``).  Visits and procedures are looked up
    by the same keys in both tables, so each bronze file becomes a silver file
    and no row is dealt out again.
    """
    schema = T.StructType(FEED_SCHEMAS[feed].fields + [T.StructField("ingestion_date", T.DateType())])
    rows = spark.readStream.schema(schema).parquet(bronze_path)
    if feed == "patients":
        rows = laid_out(rows, ["Id", "STATE"])
    # a file that counts as a full partition is not read together with others, whose keys may lie far off
    cost = "spark.sql.files.openCostInBytes"
    before = spark.conf.get(cost)
    spark.conf.set(cost, spark.conf.get("spark.sql.files.maxPartitionBytes"))
    try:
        return append_stream(SILVER_BUILDERS[feed](rows, f"silver_{feed}"), silver_path, checkpoint,
                             query_name=f"silver_{feed}")
    finally:
        spark.conf.set(cost, before)


def drop_resent_copies(stream: DataFrame) -> DataFrame:
    """Keep the first arrival of each distinct complete row (nulls equal), across batches and restarts.

    The state keeps one SHA-256 digest per distinct row, not the row, and is
    spread over the shuffle partitions by digest.  No watermark applies:
    late rows are accepted whatever their times.
    """
    cols = stream.columns
    digest = F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256)
    return stream.withColumn("_row_digest", digest).dropDuplicates(["_row_digest"]).drop("_row_digest")


ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def stream_distinct_encounters(spark: SparkSession, landing_dir: str, path: str, checkpoint: str,
                               max_files_per_trigger: int | None = None, file_glob: str | None = None) -> dict:
    """Stream raw encounters into a table holding each distinct row once.

    The state, a digest of every row so far, lies on the executors' disks and
    in the checkpoint, so its size isn't bound by memory.  The report tells
    for each batch how many rows came in and how many copies were dropped;
    the same counts are added to ``<checkpoint>-runs``.
    """
    raw = stream_feed(spark, landing_dir, "encounters", file_glob, max_files_per_trigger=max_files_per_trigger)
    counted = raw.observe("encounters_in", F.count(F.lit(1)).alias("rows_in"))
    provider = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(provider, None)
    spark.conf.set(provider, ROCKSDB)
    try:
        report = append_stream(drop_resent_copies(counted), path, checkpoint, query_name="distinct_encounters")
    finally:
        spark.conf.set(provider, before) if before else spark.conf.unset(provider)
    for batch in report["observed"]:
        rows_in = batch["encounters_in"]["rows_in"]
        batch |= {"encounters_in": rows_in, "dropped_copies": rows_in - batch["appended"]}
        append_record(spark, f"{checkpoint}-runs", batch)
    return report
