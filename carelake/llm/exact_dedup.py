"""Exact duplicates by content sort.

The table is range-partitioned by sampled splitters on its content and sorted
externally inside each range, so equal texts lie next to each other; one pass
compares every text with its neighbour in full and picks the row that stays.

Splitters must stay small however long the texts are, so the order is: the
text's first characters, the SHA-256 digest that stands for the rest, the text
itself, then the id.  As the id is part of the splitters, a group of copies
that holds a third of all rows is dealt to many ranges.  Such a group touches
the edges of its ranges; at most two runs per range do, and they are combined
in a table of that size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.llm.frames import filled, id_and_text, sized, stored

SPLITTER_CHARS = 24
NO_ID = np.iinfo(np.int64).min
RUNS_SCHEMA = ("doc_id long, text_sha256 string, run_keep long, run_size long, run_head boolean, "
               "run_edge boolean, part int")


def _emit(ids: np.ndarray, digests: pa.Array, starts: np.ndarray, first: bool, last: bool, part: int) -> pa.RecordBatch:
    """Rows of complete runs; ``starts`` holds each run's first position."""
    sizes = np.diff(np.append(starts, len(ids)))
    run = np.repeat(np.arange(len(starts)), sizes)
    head = np.zeros(len(ids), bool)
    head[starts] = True
    edge = (run == 0) & first | (run == len(starts) - 1) & last
    keep = ids[starts][run]
    return pa.RecordBatch.from_arrays(
        [pa.array(ids, mask=ids == NO_ID), digests, pa.array(keep, mask=keep == NO_ID), pa.array(sizes[run]),
         pa.array(head), pa.array(edge), pa.array(np.full(len(ids), part, np.int32))],
        names=["doc_id", "text_sha256", "run_keep", "run_size", "run_head", "run_edge", "part"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare each text of a sorted range with the one before it.

    Only the ids and the last text of the run still open are carried over.
    """
    part = TaskContext.get().partitionId()
    ids, digest, previous, first = np.empty(0, np.int64), None, None, True
    for batch in batches:
        if not batch.num_rows:
            continue
        text, digests = batch.column("text"), batch.column("digest")
        same = np.empty(batch.num_rows, bool)
        same[0] = previous is not None and text[0].as_py() == previous
        same[1:] = pc.equal(text[1:], text[:-1]).to_numpy(zero_copy_only=False)
        previous = text[-1].as_py()
        new = pc.fill_null(batch.column("doc_id"), int(NO_ID)).to_numpy()
        starts = np.flatnonzero(~same)
        if not len(starts):
            ids = np.concatenate([ids, new])
            continue
        cut = starts[-1]
        carried = len(ids)
        if carried + cut:
            done = np.concatenate([ids, new[:cut]])
            names = digests[:cut] if not carried else pa.concat_arrays([pa.repeat(digest, carried), digests[:cut]])
            begins = starts[:-1] + carried
            yield _emit(done, names, np.append(0, begins) if carried else begins, first, False, part)
            first = False
        ids, digest = new[cut:], digests[int(cut)]
    if len(ids):
        yield _emit(ids, pa.repeat(digest, len(ids)), np.zeros(1, np.int64), first, True, part)


def exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     keep: str = "smallest") -> DataFrame:
    """One row per document: doc_id, keep_id, group_size, kept, text_sha256.

    Texts are equal when identical byte for byte; null counts as empty.  Of
    equal texts the row with the ``smallest`` or ``largest`` id stays; rows
    without an id come last in either order, and of wholly repeated rows one
    stays.  An empty table gives an empty result; extra columns are ignored.
    """
    order = F.col("doc_id").asc_nulls_last() if keep == "smallest" else F.col("doc_id").desc_nulls_last()
    keyed = (id_and_text(docs, id_col, text_col)
             .withColumn("digest", F.sha2(F.col("text"), 256))
             .withColumn("lead", F.substring("text", 1, SPLITTER_CHARS)))
    placed = (keyed.repartitionByRange("lead", "digest", order)
              .sortWithinPartitions("lead", "digest", "text", order).drop("lead"))
    runs = stored(docs.sparkSession, placed.mapInArrow(_runs, RUNS_SCHEMA), "exact-dedup-runs")
    best = F.min if keep == "smallest" else F.max
    # at most two runs of each range touch its edges
    edges = (runs.filter("run_edge and run_head").groupBy("text_sha256")
             .agg(best("run_keep").alias("all_keep"), F.sum("run_size").alias("all_size"),
                  F.min("part").alias("first_part")))
    return runs.join(F.broadcast(edges), "text_sha256", "left").select(
        "doc_id", F.coalesce("all_keep", "run_keep").alias("keep_id"),
        F.coalesce("all_size", "run_size").alias("group_size"),
        (F.col("run_head") & (F.coalesce("first_part", "part") == F.col("part"))).alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          keep: str = "smallest") -> DataFrame:
    """``docs`` with one row of each group of equal texts, all columns unchanged.

    Rows are told apart by id and text, so another text under the same id
    stays.
    """
    rows = stored(docs.sparkSession, exact_duplicates(docs, id_col, text_col, keep).select(
        F.col("doc_id").alias("_id"), F.col("keep_id").alias("_keep"), F.col("text_sha256").alias("_digest"), "kept"),
        "exact-duplicates")
    digest = F.sha2(filled(docs[text_col]), 256)
    same = docs[id_col].cast("long").eqNullSafe(F.col("_id")) & (digest == F.col("_digest"))
    others = docs.join(sized(stored(docs.sparkSession, rows.where(~F.col("_id").eqNullSafe(F.col("_keep"))), "copies")),
                       same, "left_anti")
    # rows that repeat both id and text: usually none, so that most tables aren't shuffled
    again = rows.where(~F.col("kept") & F.col("_id").eqNullSafe(F.col("_keep"))).select("_id", "_digest").distinct()
    again = stored(docs.sparkSession, again, "repeated-rows")
    if again.isEmpty():
        return others
    repeated = others.join(sized(again), same, "left_semi").dropDuplicates([id_col, text_col])
    return others.join(sized(again), same, "left_anti").unionByName(repeated)
