"""Iterative graph algorithms as DataFrame joins: reachability and connected components.

Each round is one join and one aggregation over the edge list; the driver
only loops over rounds and checks whether anything changed.  Intermediate
results are checkpointed to the shared folder so lineage stays short and a
lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.session import checkpoint_root


def reachable(edges: DataFrame, start: str) -> DataFrame:
    """Nodes reachable from ``start`` in at least one step, with the fewest steps (``depth``).

    ``edges`` has columns ``src`` and ``dst``; self-loops are ignored.  The
    start node is listed only if a cycle of two or more nodes returns to it.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    e = edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct().checkpoint(eager=True)
    frontier = spark.createDataFrame([(start,)], "node string")
    visited = spark.createDataFrame([], "node string, depth int")
    depth = 0
    while True:
        depth += 1
        step = (frontier.join(e, frontier["node"] == e["src"]).select(F.col("dst").alias("node")).distinct()
                .join(visited, "node", "left_anti"))
        step = step.checkpoint(eager=True)
        if step.isEmpty():
            return visited
        visited = visited.unionByName(step.withColumn("depth", F.lit(depth))).checkpoint(eager=True)
        frontier = step


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Smallest node id of each node's component.

    ``nodes`` has a column ``id``; ``links`` has ``id`` and ``key``: ids that
    share a key are connected.  Linking through the key (a star per key)
    instead of through all pairs of its ids keeps the edge list linear in the
    input even when one key is shared by millions of ids.  Each round every
    key takes the smallest label of its ids and every id the smallest label
    of its keys, until no label changes.
    """
    spark = nodes.sparkSession
    checkpoint_root(spark)
    links = links.select("id", "key").distinct().checkpoint(eager=True)
    labels = nodes.select("id").distinct().withColumn("label", F.col("id")).checkpoint(eager=True)
    while True:
        key_label = links.join(labels, "id").groupBy("key").agg(F.min("label").alias("klabel"))
        offered = links.join(key_label, "key").groupBy("id").agg(F.min("klabel").alias("offer"))
        new = (labels.join(offered, "id", "left")
               .select("id", F.least(F.col("label"), F.coalesce(F.col("offer"), F.col("label"))).alias("label"),
                       (F.col("offer") < F.col("label")).alias("_changed"))
               .checkpoint(eager=True))
        changed = new.where(F.col("_changed")).limit(1).count() > 0
        labels = new.drop("_changed")
        if not changed:
            return labels
