"""A Merkle manifest of a table: one root digest, and for each row the proof that it belongs to it.

Rows of a group (a language) are the leaves of a tree, in order of their ids.
Eight neighbours are hashed together until one node is left, the group's
subroot; the subroots are the leaves of a last tree, whose root stands for the
whole table.

A leaf's place is its rank among the ids of its group.  It is read from a
bitmap: each group holds 64-bit words with one bit for each id, words without
ids are left out, and a directory tells how many rows lie before each word.
The rank is the directory's entry plus the bits below the id's own, so leaves
are never sorted.  Each leaf then goes to its slot in a block of 512; a block
is three levels of the tree, hashed at once, and the blocks' digests are the
leaves of the next three levels.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.llm.frames import stored
from carelake.operators.ranking import position_within_groups, running_totals

FANOUT = 8
LEVELS = 3  # of a block
BLOCK = FANOUT ** LEVELS
NO_ID_WORD = -(1 << 60)  # below every word of ids
SELF = "*"  # a node's own place in a step of its path


def leaf_digest(*fields: Column) -> Column:
    """SHA-256, in hex, of the fields: each ``-`` if null, else its length in bytes, ``:`` and the value."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded_root(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path: each step's text, with the node put in its place, is hashed."""
    return F.aggregate(path, leaf, lambda node, step: F.sha2(F.replace(step, F.lit(SELF), node), 256))


def siblings(path: Column) -> Column:
    """The digests beside the path, joined: level by level, left to right."""
    return F.replace(F.array_join(path, ""), F.lit(SELF), F.lit(""))


def _parents(nodes: list[str]) -> list[str]:
    return [sha256("".join(nodes[i:i + FANOUT]).encode()).hexdigest() for i in range(0, len(nodes), FANOUT)]


def _levels(size: int) -> int:
    """Levels of a block in a tree that still has ``size`` nodes: none for one node."""
    levels = 0
    while size > 1 and levels < LEVELS:
        size, levels = -(-size // FANOUT), levels + 1
    return levels


def _slots(table: pa.Table) -> tuple[np.ndarray, list[str], int]:
    """Each row's slot, the digests in order of their slots, and the levels to hash."""
    slots = table.column("place").to_numpy() % BLOCK
    nodes = np.empty(len(slots), object)
    nodes[slots] = table.column("node").to_pylist()
    return slots, nodes.tolist(), _levels(table.column("size")[0].as_py())


def _block_digest(table: pa.Table) -> pa.Table:
    _, nodes, levels = _slots(table)
    for _ in range(levels):
        nodes = _parents(nodes)
    first = table.slice(0, 1)
    return pa.table({"tree": first.column("tree"), "place": [first.column("place")[0].as_py() // BLOCK],
                     "size": [-(-first.column("size")[0].as_py() // BLOCK)], "node": nodes})


def _block_paths(nodes: pa.Table, above: pa.Table) -> pa.Table:
    """Adds to each node of a block its path to the root: within the block, then on from the block's digest."""
    slots, level, levels = _slots(nodes)
    steps = []
    for _ in range(levels):
        steps.append(["".join([*level[i - i % FANOUT:i], SELF, *level[i + 1:i - i % FANOUT + FANOUT]])
                      for i in range(len(level))])
        level = _parents(level)
    rest = above.column("path")[0].as_py()
    paths = [[step[slot // FANOUT ** k] for k, step in enumerate(steps)] + rest for slot in slots.tolist()]
    n = nodes.num_rows
    return (nodes.append_column("path", pa.array(paths, pa.list_(pa.string())))
            .append_column("subroot", pa.array([above.column("subroot")[0].as_py()] * n, pa.string()))
            .append_column("root", pa.array([above.column("root")[0].as_py()] * n, pa.string())))


def _with_paths(nodes: DataFrame, largest: int, crown: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``nodes`` (tree, place, size, node) with path, subroot and root.

    ``largest`` is the size of the largest tree; ``crown`` gives these columns
    for trees that are down to one node.
    """
    block = F.floor(F.col("place") / BLOCK).cast("long").alias("block")
    blocks = stored(nodes.sparkSession, nodes.select("tree", "place", "size", "node").groupBy("tree", block)
                    .applyInArrow(_block_digest, "tree string, place long, size long, node string"), "manifest-blocks")
    above = crown(blocks) if largest <= BLOCK else _with_paths(blocks, -(-largest // BLOCK), crown)
    schema = T.StructType([*nodes.schema.fields, T.StructField("path", T.ArrayType(T.StringType())),
                           T.StructField("subroot", T.StringType()), T.StructField("root", T.StringType())])
    return nodes.groupBy("tree", block).cogroup(
        above.select("tree", "place", "path", "subroot", "root").groupBy("tree", F.col("place").alias("block"))
    ).applyInArrow(_block_paths, schema)


def _root(last: DataFrame) -> DataFrame:
    """The path ends at the node that is left."""
    return last.withColumns({"path": F.array().cast("array<string>"), "subroot": F.col("node"), "root": F.col("node")})


def _top_tree(subroots: DataFrame) -> DataFrame:
    """Path and root of each tree's last node, in the tree that joins them by name."""
    count = subroots.count()
    nodes = position_within_groups(subroots, [], [F.col("tree").asc()], "rank").select(
        F.lit("").alias("tree"), (F.col("rank") - 1).cast("long").alias("place"),
        F.lit(count).cast("long").alias("size"), "node", F.col("tree").alias("name"))
    return _with_paths(nodes, count, _root).select(
        F.col("name").alias("tree"), F.lit(0).cast("long").alias("place"), "path", F.col("node").alias("subroot"), "root")


def leaf_places(leaves: DataFrame) -> DataFrame:
    """Adds ``place``, the rank of each leaf's id in its tree from 0, and ``size``, the tree's leaves."""
    word = F.coalesce(F.shiftright("doc_id", 6), F.lit(NO_ID_WORD))
    keyed = leaves.withColumn("word", word)
    bits = keyed.groupBy("tree", "word").agg(
        F.coalesce(F.expr("bit_or(shiftleft(1L, cast(doc_id & 63 as int)))"), F.lit(0)).alias("bits"),
        F.count(F.lit(1)).alias("rows"))
    directory = stored(leaves.sparkSession, running_totals(bits, ["tree"], [F.col("word").asc()], {"before": "rows"}),
                       "manifest-directory")
    sizes = directory.groupBy("tree").agg(F.sum("rows").alias("size"))
    plain = F.col("rows") == F.bit_count("bits")
    joined = keyed.join(directory, ["tree", "word"]).join(sizes, "tree")
    below = F.expr("bit_count(bits & ~shiftleft(-1L, cast(doc_id & 63 as int)))")
    found = [*leaves.columns, "place", "size"]
    placed = joined.where(plain).withColumn("place", F.col("before") + below).select(found)
    if not directory.where(~plain).isEmpty():
        # words in which ids repeat or are missing: bits can't tell these rows apart
        ranked = position_within_groups(joined.where(~plain), ["tree", "word"],
                                        [F.col("doc_id").asc_nulls_first(), F.col("node").asc()], "rank")
        placed = placed.union(ranked.withColumn("place", F.col("before") + F.col("rank") - 1).select(found))
    return placed


def dataset_manifest(docs: DataFrame, leaf: Column, carried: dict[str, Column] | None = None,
                     id_col: str = "doc_id", group_col: str = "lang") -> DataFrame:
    """One row per document: doc_id, the ``carried`` columns, leaf, path, subroot, root.

    ``leaf`` is each row's digest, such as ``leaf_digest`` of its columns.
    Groups are ordered by name, a null group first.  Within a group, rows
    without an id come first and rows that repeat an id lie side by side,
    both in order of their digests.  An empty table gives an empty result;
    only the named columns are read.
    """
    tree = F.coalesce(F.concat(F.lit("="), docs[group_col].cast("string")), F.lit(""))
    extra = {f"carried_{name}": column for name, column in (carried or {}).items()}
    leaves = stored(docs.sparkSession, docs.select(
        docs[id_col].cast("long").alias("doc_id"), tree.alias("tree"), leaf.alias("node"),
        *[column.alias(name) for name, column in extra.items()]), "manifest-leaves")
    placed = stored(docs.sparkSession, leaf_places(leaves), "manifest-places")
    largest = placed.agg(F.max("size")).first()[0] or 0
    proofs = _with_paths(placed, largest, _top_tree)
    return proofs.select("doc_id", *[F.col(name).alias(name.removeprefix("carried_")) for name in extra],
                      F.col("node").alias("leaf"), "path", "subroot", "root")
