"""Appending feed batches whose schema may grow, never shrink or change type."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carelake.sources.tables import has_stream_log


@dataclass
class SchemaCheck:
    accepted: bool
    reason: str
    added: list[str]


def compare_schemas(table: T.StructType, batch: T.StructType) -> SchemaCheck:
    """Accept added columns; reject a batch missing a column or changing a column's type (names ignore case)."""
    have = {f.name.lower(): f for f in batch.fields}
    for f in table.fields:
        g = have.get(f.name.lower())
        if g is None:
            return SchemaCheck(False, f"column {f.name} is missing", [])
        if g.dataType != f.dataType:
            return SchemaCheck(False, f"column {f.name} changed type from {f.dataType.simpleString()} "
                                      f"to {g.dataType.simpleString()}", [])
    known = {f.name.lower() for f in table.fields}
    added = [f.name for f in batch.fields if f.name.lower() not in known]
    return SchemaCheck(True, "accepted", added)


def append_evolving(spark: SparkSession, table_path: str, batch: DataFrame) -> SchemaCheck:
    """Append ``batch`` to the Parquet table if its schema only adds columns; otherwise append nothing.

    Batch columns are renamed to the table's spelling; reading with
    ``mergeSchema`` then shows added columns as null on older rows.  The batch
    is compared with the columns of all files, those added earlier included.
    Readers of a streamed table see only the files in its stream's log, so a
    batch for such a table is rejected: it has to arrive through the stream.
    """
    if has_stream_log(spark, table_path):
        return SchemaCheck(False, "the table is written by a stream; land the batch in the stream's folder", [])
    table = read_evolved(spark, table_path)
    check = compare_schemas(table.schema, batch.schema)
    if not check.accepted:
        return check
    spelling = {f.name.lower(): f.name for f in table.schema.fields}
    renamed = batch.toDF(*[spelling.get(c.lower(), c) for c in batch.columns])
    renamed.write.mode("append").parquet(table_path)
    return check


def read_evolved(spark: SparkSession, table_path: str) -> DataFrame:
    return spark.read.option("mergeSchema", "true").parquet(table_path)
