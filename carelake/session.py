"""Session settings and the shared work folder.

Jobs that write tables (streams, checkpoints, model runs) need a folder every
executor can reach.  On a cluster that is the folder named by
``spark.checkpoint.dir``; it is read from the session and never invented.
Only a local session (tests, a laptop) gets a fresh scratch folder when the
setting is missing.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings a clinical-scale deployment wants: UTC everywhere, adaptive query
# execution (runtime partition coalescing, skew-join splitting), and
# broadcasts decided only from measured shuffle sizes, never from estimates.
# Shuffled rows are mostly ids and texts, which zstd packs tighter than lz4.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "32MB",
    "spark.sql.files.maxPartitionBytes": "128MB",
    "spark.io.compression.codec": "zstd",
    "spark.ui.enabled": "false",
}


def build_session(master: str = "local[*]", app_name: str = "carelake",
                  shuffle_partitions: int | None = None, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the recommended settings.

    Without ``shuffle_partitions`` the cluster's own number holds.
    """
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(RECOMMENDED_CONF)
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    Reads ``spark.checkpoint.dir``.  When it is unset and the session is
    local, a fresh scratch folder is created and registered; on a cluster a
    missing setting is an error, because a machine-local folder would be lost
    with its executor.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running carelake jobs")
    root = tempfile.mkdtemp(prefix="carelake-")
    spark.conf.set("spark.checkpoint.dir", root)
    spark.sparkContext.setCheckpointDir(root)
    return root


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Give a session setting another value for a while."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


#: Rows of a table that may be sent to every executor (some 100 MB of keys and figures).
BROADCAST_ROWS = 1_000_000


def measured(df: DataFrame) -> DataFrame:
    """Compute a table that should be small, and mark it for broadcast if it is; else joins shuffle.

    The other side of the join then isn't dealt out by a few frequent keys
    before Spark has seen how small this one is.
    """
    checkpoint_root(df.sparkSession)
    found = df.checkpoint(eager=True)
    return F.broadcast(found) if found.count() <= BROADCAST_ROWS else found


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared root for one run of one job."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"
