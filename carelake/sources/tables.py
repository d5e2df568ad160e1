"""Table layout and lifecycle on plain Parquet: clustering, compaction, retention, versioned switching.

Parquet has no transactions, so every rewrite goes to a new location and
readers are switched by a small pointer file only after the write has
completed.  A streaming sink's own file log is never rewritten in place.
"""

from __future__ import annotations

import datetime as _dt
import json
import math
import time
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.operators.clean import as_of_date

POINTER = "_pointers"

#: Codec of stored tables; ids and texts take about a third less room than with Spark's default.
COMPRESSION = "zstd"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def data_files(spark: SparkSession, path: str) -> tuple[int, int]:
    """(number of data files, total bytes) under a table folder, ignoring logs and markers."""
    fs, p = _fs(spark, path)
    it = fs.listFiles(p, True)
    count = size = 0
    while it.hasNext():
        st = it.next()
        name = st.getPath().getName()
        if name.startswith(("_", ".")) or "/_spark_metadata/" in st.getPath().toString():
            continue
        count += 1
        size += st.getLen()
    return count, size


def folders(spark: SparkSession, path: str) -> list[str] | None:
    """Names of the files and folders in ``path``, hidden ones left out; None if it doesn't exist."""
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return None
    names = [status.getPath().getName() for status in fs.listStatus(p)]
    return [name for name in names if not name.startswith(("_", "."))]


def has_stream_log(spark: SparkSession, path: str) -> bool:
    """Whether a stream writes this table, so that readers follow its log and see no other files."""
    fs, p = _fs(spark, f"{path}/_spark_metadata")
    return fs.exists(p)


def current_location(spark: SparkSession, table_root: str) -> str | None:
    """The version folder readers should use: the newest pointer's value; None before the first switch."""
    fs, p = _fs(spark, f"{table_root}/{POINTER}")
    if not fs.exists(p):
        return None
    names = sorted(s.getPath().getName() for s in fs.listStatus(p) if not s.getPath().getName().startswith((".", "_")))
    if not names:
        return None
    return spark.read.text(f"{table_root}/{POINTER}/{names[-1]}").first()[0]


def switch_to(spark: SparkSession, table_root: str, location: str) -> None:
    """Point readers at ``location`` (written completely beforehand).

    Each switch adds a new pointer named by time; nothing is overwritten,
    so a reader never sees a half-written pointer.
    """
    name = f"{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}"
    spark.createDataFrame([(location,)], "value string").coalesce(1).write.text(f"{table_root}/{POINTER}/{name}")


def new_version(table_root: str) -> str:
    return f"{table_root}/v-{uuid.uuid4().hex[:12]}"


def append_record(spark: SparkSession, path: str, record: dict) -> None:
    """Add one record, such as the parameters and figures of a run, to a small log of JSON lines."""
    line = json.dumps({"recorded_at": time.time(), **record}, default=str)
    spark.createDataFrame([(line,)], "value string").coalesce(1).write.mode("append").text(path)


def read_records(spark: SparkSession, path: str) -> list[dict]:
    """All records of a log, oldest first."""
    return sorted((json.loads(r[0]) for r in spark.read.text(path).collect()), key=lambda r: r["recorded_at"])


def kept(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to a new folder and read it back, so that later steps don't compute it again."""
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def publish(spark: SparkSession, name: str, path: str, comment: str, without: tuple[str, ...] = ()) -> None:
    """Let SQL find the table at ``path`` under ``name``, in place of what the name stood for before.

    A view is replaced at once, so the name never stands for nothing, and it
    shows rows that a stream adds later.  Columns named in ``without`` stay hidden.
    """
    shown = f"* EXCEPT ({', '.join(without)})" if without else "*"
    quote = lambda text: text.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(f"CREATE OR REPLACE VIEW `{name}` COMMENT '{quote(comment)}' AS SELECT {shown} FROM parquet.`{path}`")


def clustered_write(df: DataFrame, path: str, keys: list[str], partition_by: dict[str, Column] | None = None,
                    num_files: int | None = None, in_ranges: bool = False) -> None:
    """Write so that each file covers a narrow range of ``keys`` and rows are sorted by them.

    Rows are range-partitioned on the keys and sorted inside each task, so a
    filter on a key reads few files.  With ``partition_by`` each range of keys
    is split into folders, and null partition values get their own; this makes
    up to one file for each range and folder, so it suits few folders.
    Without ``num_files``, Spark merges small ranges as it runs.  Rows that
    were dealt out by ``keys`` before (``in_ranges``) are only sorted.
    """
    parts = list((partition_by or {}).keys())
    if partition_by:
        df = df.withColumns(partition_by)
    ranges, order = ([F.col(c).asc_nulls_first() for c in cols] for cols in (keys, parts + keys))
    if not in_ranges:
        df = df.repartitionByRange(*([num_files] if num_files else []), *ranges)
    out = df.sortWithinPartitions(*order).write.mode("errorifexists").option("compression", COMPRESSION)
    if parts:
        out = out.partitionBy(*parts)
    out.parquet(path)


def compact(spark: SparkSession, table_root: str, source: str, target_file_bytes: int = 128 * 1024 * 1024) -> dict:
    """Rewrite ``source`` into about size / target files at a new version folder, then switch readers.

    Neighbouring files are read together and written as one, without a
    shuffle, so rows stay near those they were stored with.  Only where that
    gives too few files are the rows dealt out anew.  Returns the file counts
    before and after and the new location.
    """
    files_before, size = data_files(spark, source)
    n = max(1, math.ceil(size / target_file_bytes))
    dest = new_version(table_root)
    rows = spark.read.parquet(source)
    rows = rows.coalesce(n) if rows.rdd.getNumPartitions() >= n else rows.repartition(n)
    rows.write.mode("errorifexists").parquet(dest)
    switch_to(spark, table_root, dest)
    files_after, _ = data_files(spark, dest)
    return {"files_before": files_before, "files_after": files_after, "location": dest, "bytes": size}


def retention_cutoff(as_of: str | _dt.date, years: int = 0, months: int = 0, days: int = 0) -> Column:
    """``as_of`` minus the keep period: same month and day, 29 February becoming 28 February."""
    d = F.add_months(as_of_date(as_of), -(12 * years + months))
    return F.date_sub(d, days) if days else d


def apply_retention(df: DataFrame, date_col: str, as_of: str | _dt.date, years: int = 0, months: int = 0,
                    days: int = 0) -> DataFrame:
    """Label each row 'keep' (on or after the cutoff, or undated) or 'archive'."""
    cutoff = retention_cutoff(as_of, years, months, days)
    keep = F.col(date_col).isNull() | (F.col(date_col) >= cutoff)
    return df.withColumn("retention_action", F.when(keep, F.lit("keep")).otherwise(F.lit("archive")))


def write_retention(labelled: DataFrame, date_col: str, live_path: str, archive_path: str) -> None:
    """Archived rows go to a table partitioned by month; kept rows to the live table."""
    arch = labelled.where(F.col("retention_action") == "archive").drop("retention_action")
    arch.withColumn("archive_month", F.trunc(date_col, "month")).write.mode("append") \
        .partitionBy("archive_month").parquet(archive_path)
    labelled.where(F.col("retention_action") == "keep").drop("retention_action") \
        .write.mode("overwrite").parquet(live_path)


# retention windows per layer: (years, months, days)
RETENTION = {"bronze": (0, 0, 90), "silver": (2, 0, 0), "gold": (5, 0, 0), "predictions": (1, 0, 0)}
