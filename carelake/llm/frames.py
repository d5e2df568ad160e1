"""Small helpers shared by the document operators."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.session import run_folder

#: Ids that may be broadcast (about 100 MB).
BROADCAST_IDS = 2_000_000


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id (as long) and the text (null becomes empty), so no other column can clash."""
    return docs.select(docs[id_col].cast("long").alias("doc_id"), filled(docs[text_col]).alias("text"))


def filled(text: Column) -> Column:
    return F.coalesce(text.cast("string"), F.lit(""))


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to a new folder under the shared root and read it back.

    This cuts the lineage with files that every executor can read, so a lost
    executor costs a re-read and not a recomputation.
    """
    path = run_folder(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def sized(ids: DataFrame) -> DataFrame:
    """``ids``, a stored table, marked for broadcast if its rows are few enough; else joins shuffle."""
    return F.broadcast(ids) if ids.count() <= BROADCAST_IDS else ids


def without(docs: DataFrame, rejected: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``docs`` less the ids in ``rejected``; rows without an id stay."""
    gone = sized(stored(docs.sparkSession, rejected.select(F.col(id_col).alias("_gone")), "rejected"))
    return docs.join(gone, docs[id_col] == gone["_gone"], "left_anti")


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds at most ``max_bytes`` of text, or one longer text.

    Bounds the working memory of vectorised code, whatever the length of the
    documents.
    """
    for batch in batches:
        start, size = 0, 0
        lengths = pc.binary_length(batch.column(column)).to_numpy(zero_copy_only=False)
        for i, n in enumerate(lengths.tolist()):
            if size and size + n > max_bytes:
                yield batch.slice(start, i - start)
                start, size = i, 0
            size += n
        if start < batch.num_rows:
            yield batch.slice(start)
