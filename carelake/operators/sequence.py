"""Ordered per-key sequences that stay balanced when one key is huge.

A plain ``Window.partitionBy(patient_id)`` sends all visits of one patient
(or of the null patient) to a single task.  That is right for the many
patients with few visits, so their rows are numbered that way, after one
shuffle.  Rows of the few keys with very many are grouped into (key, day)
buckets: a small per-bucket table carries each bucket's row count, its last
and first rows, and through a window over buckets (at most a few thousand per
key) the offset and the neighbours across bucket edges.  Rows are then
numbered inside their own bucket, so such a key is split across as many tasks
as it has days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_NULL_BUCKET = -(2 ** 62)  # rows without a time sort before every day

#: Rows of one key that a single task may put in order.
ROWS_A_TASK = 10_000


def ordered_sequence(df: DataFrame, key: str, time_col: str, tie_cols: list[str],
                     previous: dict[str, str] | None = None,
                     following: dict[str, str] | None = None,
                     position: str = "position", bucket_seconds: int = 86400,
                     rows_a_task: int = ROWS_A_TASK) -> DataFrame:
    """Number rows within ``key`` by ``time_col`` then ``tie_cols``, all ascending with nulls first.

    ``previous`` maps an output name to a column whose value on the row
    before is wanted (like ``lag``), ``following`` the same for the row after
    (like ``lead``).  Null keys form one group.  ``position`` is 1-based.
    Keys with more than ``rows_a_task`` rows are split into buckets of time.
    """
    previous = previous or {}
    following = following or {}
    order_key = F.struct(F.col(time_col), *[F.col(c) for c in tie_cols])
    # counted by hash: two keys that share one are split without need, which changes no result
    split = (df.groupBy(F.xxhash64(key).alias("_sh")).agg(F.count(F.lit(1)).alias("_sn"))
             .where(F.col("_sn") > rows_a_task).select("_sh", F.lit(True).alias("_split")))
    bucket = F.coalesce(F.floor(F.unix_seconds(F.col(time_col)) / F.lit(bucket_seconds)), F.lit(_NULL_BUCKET))
    rows = df.withColumn("_sh", F.xxhash64(key)).join(F.broadcast(split), "_sh", "left").withColumns({
        "_sk_null": F.col(key).isNull(),
        "_sk": F.coalesce(F.col(key).cast("string"), F.lit("")),
        "_sb": F.when(F.col("_split"), bucket).otherwise(F.lit(0)),
    })
    bucket_aggs = [F.count(F.lit(1)).alias("_bn")]
    if previous:
        bucket_aggs.append(F.max_by(F.struct(*[F.col(c).alias(c) for c in previous.values()]),
                                    order_key).alias("_blast"))
    if following:
        bucket_aggs.append(F.min_by(F.struct(*[F.col(c).alias(c) for c in following.values()]),
                                    order_key).alias("_bfirst"))
    buckets = rows.where("_split").groupBy("_sk_null", "_sk", "_sb").agg(*bucket_aggs)
    wb = Window.partitionBy("_sk_null", "_sk").orderBy("_sb")
    bucket_cols = {"_boff": F.coalesce(F.sum("_bn").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))}
    if previous:
        bucket_cols["_bprev"] = F.lag("_blast").over(wb)
    if following:
        bucket_cols["_bnext"] = F.lead("_bfirst").over(wb)
    buckets = buckets.withColumns(bucket_cols).drop(*[c for c in ("_blast", "_bfirst") if c in buckets.columns])

    joined = rows.drop("_sh", "_split").join(buckets, ["_sk_null", "_sk", "_sb"], "left")
    wr = Window.partitionBy("_sk_null", "_sk", "_sb").orderBy(
        F.col(time_col).asc_nulls_first(), *[F.col(c).asc_nulls_first() for c in tie_cols])
    rn = F.row_number().over(wr)
    out = joined.withColumn("_rn", rn)
    new_cols: dict[str, Column] = {position: (F.coalesce("_boff", F.lit(0)) + F.col("_rn")).cast("int")}
    for name, src in previous.items():
        new_cols[name] = F.when(F.col("_rn") == 1, F.col(f"_bprev.{src}")).otherwise(F.lag(src).over(wr))
    for name, src in following.items():
        new_cols[name] = F.when(F.col("_rn") == F.col("_bn"), F.col(f"_bnext.{src}")).otherwise(F.lead(src).over(wr))
    out = out.withColumns(new_cols)
    return out.drop(*[c for c in ("_sk_null", "_sk", "_sb", "_bn", "_boff", "_bprev", "_bnext", "_rn")
                      if c in out.columns])
