"""A streamed table that takes in new columns without being rebuilt.

Files arrive in parts, one folder each.  Before the stream starts again, the
schema of every new part is compared with the table's.  A part may bring new
columns: the stream then goes on with a wider schema, from the same
checkpoint into the same table, and older rows show null.  A part that lacks
a column or changes a type is turned away whole.  What was decided about each
part is kept beside the checkpoint.
"""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.sources.schema_evolution import SchemaCheck, compare_schemas, read_evolved
from carelake.sources.tables import append_record, folders, read_records
from carelake.streaming.bronze import append_stream


def check_part(spark: SparkSession, path: str, schema: T.StructType,
               required: T.StructType) -> tuple[SchemaCheck, T.StructType]:
    """Whether the files at ``path`` fit a table of ``schema``, and the schema with the columns they add.

    Only ``required`` columns must be there; those that the table gained later may be missing.
    """
    try:
        part = read_evolved(spark, path).schema
    except PySparkException as error:  # no files, or files that contradict each other
        return SchemaCheck(False, str(error).splitlines()[0], []), schema
    needed = {name.lower() for name in required.names + part.names}
    check = compare_schemas(T.StructType([f for f in schema.fields if f.name.lower() in needed]), part)
    added = [T.StructField(f.name, f.dataType) for f in part.fields if f.name in check.added]
    return check, T.StructType([*schema.fields, *added])


def take_in_parts(spark: SparkSession, landing: str, schema: T.StructType, table: str, checkpoint: str) -> dict:
    """Stream the parts of ``landing`` that are new since the last call into ``table``.

    ``schema`` is the table's first schema.  Returns the stream's counts and
    this call's decisions per part.
    """
    log = f"{checkpoint}-parts"
    known, required = read_records(spark, log) if folders(spark, log) is not None else [], schema
    if known:
        schema = T.StructType.fromJson(known[-1]["schema"])
    decisions, seen = {}, {r["part"] for r in known}
    for part in sorted(set(folders(spark, landing) or []) - seen):
        decisions[part], schema = check_part(spark, f"{landing}/{part}", schema, required)
        known.append({"part": part, "accepted": decisions[part].accepted, "reason": decisions[part].reason,
                      "schema": schema.jsonValue()})
        append_record(spark, log, known[-1])
    rejected = [r["part"] for r in known if not r["accepted"]]
    stream = spark.readStream.schema(schema).parquet(f"{landing}/*")
    if rejected:
        # a condition on the file's name alone, so that Spark doesn't open these files
        stream = stream.where(~F.element_at(F.split("_metadata.file_path", "/"), -2).isin(rejected))
    return append_stream(stream, table, checkpoint) | {"parts": decisions}


def streamed_rows(spark: SparkSession, table: str) -> DataFrame:
    """The table with all columns that it has gained; null where a row came before the column."""
    return read_evolved(spark, table)
