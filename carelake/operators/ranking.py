"""Exact positions within a few very large groups.

``row_number()`` over ``Window.partitionBy(age_group)`` would put each of the
six age bands in one task.  Instead the rows are range-partitioned on the
full sort order (Spark samples the keys, so partitions are balanced even
when a group is huge), sorted inside each partition and numbered there.  A
small table of per-partition counts then gives each partition's offset
within its group.  The numbered rows are checkpointed to the shared folder,
so the assignment is fixed once and survives a lost executor.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.session import checkpoint_root

_LOCAL_MASK = (1 << 33) - 1


def position_within_groups(df: DataFrame, groups: list[str], order: list[Column], name: str,
                           num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: 1, 2, ... within each group, following ``order`` exactly.

    ``groups`` null values form their own group.  Rows that tie on every
    order column are numbered in an arbitrary but fixed order.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [F.col(g).asc_nulls_first() for g in groups] + list(order)
    numbered = (df.repartitionByRange(n, *sort_cols)
                  .sortWithinPartitions(*sort_cols)
                  .withColumns({"_rp": F.spark_partition_id(),
                                "_rl": F.monotonically_increasing_id().bitwiseAND(F.lit(_LOCAL_MASK))})
                  .checkpoint(eager=True))
    stats = numbered.groupBy("_rp", *groups).agg(F.count(F.lit(1)).alias("_rc"), F.min("_rl").alias("_rmin"))
    w = Window.partitionBy(*groups).orderBy("_rp")
    stats = stats.withColumn("_roff", F.coalesce(F.sum("_rc").over(w.rowsBetween(Window.unboundedPreceding, -1)),
                                                 F.lit(0)))
    stats = stats.select("_rp", *[F.col(g).alias(f"_rg_{g}") for g in groups], "_rmin", "_roff")
    cond = numbered["_rp"] == stats["_rp"]
    for g in groups:
        cond = cond & numbered[g].eqNullSafe(stats[f"_rg_{g}"])
    out = numbered.join(stats, cond).withColumn(
        name, (F.col("_roff") + F.col("_rl") - F.col("_rmin") + F.lit(1)).cast("int"))
    return out.drop("_rl", "_rmin", "_roff", *[f"_rg_{g}" for g in groups]).drop(numbered["_rp"]).drop(stats["_rp"])


def running_totals(df: DataFrame, groups: list[str], order: list[Column], totals: dict[str, str],
                   num_partitions: int | None = None) -> DataFrame:
    """Add, for each ``{name: column}``, the sum of ``column`` over the earlier rows of the group.

    The sums leave out the row itself.  As in ``position_within_groups``, a
    group is cut into ranges of the order, each summed by itself, so that a
    group with nearly all rows is no single task.  Null group values form
    their own group; rows must not tie on ``order``.
    """
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *[F.col(g).asc_nulls_first() for g in groups], *order)
              .withColumn("_range", F.spark_partition_id()).checkpoint(eager=True))
    names = {f"_sum{i}": (name, column) for i, (name, column) in enumerate(totals.items())}
    inside = Window.partitionBy("_range", *groups).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    below = Window.partitionBy(*groups).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranged.groupBy("_range", *groups).agg(*[F.sum(column).alias(k) for k, (_, column) in names.items()])
    sums = sums.select(F.col("_range").alias("_r"), *[F.col(g).alias(f"_g_{g}") for g in groups],
                       *[F.coalesce(F.sum(k).over(below), F.lit(0)).alias(k) for k in names])
    same = F.col("_range") == F.col("_r")
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"_g_{g}"))
    placed = ranged.withColumns({f"_in{k}": F.coalesce(F.sum(column).over(inside), F.lit(0))
                                 for k, (_, column) in names.items()}).join(sums, same)
    return placed.select(*df.columns, *[(F.col(k) + F.col(f"_in{k}")).alias(name)
                                        for k, (name, _) in names.items()])
