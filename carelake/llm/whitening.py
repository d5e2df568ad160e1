"""Whitening of embeddings: directions of equal spread that don't vary together.

Vectors are rounded to whole numbers first, so that repeated vectors are found
exactly and sums are exact.  Each distinct vector counts once in the
statistics.  The centred rows become a distributed block matrix; its product
with its own transpose is the scatter matrix, as wide as a vector is long,
whose eigenvectors are found on Spark's driver.  A second block product
projects all rows.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from carelake.llm.frames import stored

SCALE = 256
ROWS_PER_BLOCK = 1024
#: Components whose variance is a smaller part of the largest one are rounding errors.
LEAST_VARIANCE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """``count`` distinct vectors with ``sums`` in each dimension; ``matrix`` maps a centred vector to components."""

    count: int
    sums: list[int]
    matrix: np.ndarray
    explained: list[float]


def whole_numbers(vector: Column) -> Column:
    """floor(256 x entry) of each entry; null if the vector is null or has a null, infinite or missing entry."""
    doubles = F.transform(vector, lambda c: c.cast("double"))
    good = F.forall(doubles, lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    return F.when(good, F.transform(doubles, lambda c: F.floor(c * SCALE)))


def numbered(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df``, stored, with ``row``: 0, 1, ... without gaps, in no set order."""
    parts = stored(spark, df.withColumns({"part": F.spark_partition_id(), "within": F.monotonically_increasing_id()}), name)
    # one row for each task that wrote the table
    counts = parts.groupBy("part").agg(F.count(F.lit(1)).alias("rows"), F.min("within").alias("first"))
    before = F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    starts = counts.select("part", (F.coalesce(before, F.lit(0)) - F.col("first")).alias("shift"))
    return parts.join(F.broadcast(starts), "part").withColumn("row", F.col("within") + F.col("shift")).drop(
        "part", "within", "shift")


def centred_blocks(rows: DataFrame, count: int, sums: list[int]) -> BlockMatrix:
    """The rows' vectors ``x``, less the mean, as blocks of 1,024 rows."""
    centred = F.transform("x", lambda c, i: c - F.get(F.lit([s / count for s in sums]), i))
    vectors = MLUtils.convertVectorColumnsFromML(rows.select("row", array_to_vector(centred).alias("vector")), "vector")
    return IndexedRowMatrix(vectors, 0, len(sums)).toBlockMatrix(ROWS_PER_BLOCK, len(sums))


def scatter(blocks: BlockMatrix) -> np.ndarray:
    """Transpose times matrix.

    The rows are the inner dimension of this product.  They are split among
    tasks that each add up their own rows; otherwise the one block of the
    result would draw all of them into one task.
    """
    flipped, width = blocks.transpose(), blocks.numCols()
    splits = max(1, min(blocks.numRowBlocks, 4 * blocks.blocks.getNumPartitions()))
    product = flipped._java_matrix_wrapper.call("multiply", blocks._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, width, width).toLocalMatrix().toArray()


def fit(distinct: DataFrame, width: int, components: int) -> tuple[Whitening, BlockMatrix]:
    """Statistics of numbered distinct vectors, and these as blocks."""
    count, *sums = distinct.agg(F.count(F.lit(1)), *[F.sum(F.get("x", F.lit(i))) for i in range(width)]).first()
    blocks = centred_blocks(distinct, count, sums)
    values, vectors = np.linalg.eigh(scatter(blocks) / count)
    order = [i for i in np.argsort(-values, kind="stable") if values[i] > LEAST_VARIANCE * values.max()][:components]
    return Whitening(count, sums, vectors[:, order] / np.sqrt(values[order]),
                     (values[order] / values.sum()).tolist()), blocks


def project(spark: SparkSession, blocks: BlockMatrix, matrix: np.ndarray) -> BlockMatrix:
    """Blocks times a small local matrix."""
    height, width = matrix.shape
    local = Matrices.dense(height, width, matrix.ravel(order="F").tolist())
    return blocks.multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), local)], 1), height, width))


def whiten(embeddings: DataFrame, components: int = 4, id_col: str = "vec_id",
           vector_col: str = "embedding") -> DataFrame:
    """One row per vector: vec_id, n, deviation, whitened, explained, identity_error.

    ``whitened`` holds the vector's first components, of variance 1 each and
    uncorrelated over the ``n`` distinct vectors; ``explained`` is each
    component's part of the variance.  ``deviation`` is the squared distance
    to the mean times n squared, null if it exceeds a long.
    ``identity_error`` tells how far the components' covariance is from the
    identity.

    Vectors that are null, empty or hold null or infinite entries are left
    out.  Shorter vectors count as ending in zeros.  Repeated rows and null
    ids stay.  Components without variance are left out, so vectors that are
    all alike have none.  Other columns are ignored.
    """
    spark = embeddings.sparkSession
    whole = embeddings.select(embeddings[id_col].alias("vec_id"), whole_numbers(embeddings[vector_col]).alias("x"))
    rows = numbered(spark, whole.where(F.size("x") > 0), "vectors")
    width = rows.agg(F.max(F.size("x"))).first()[0]
    if width is None:
        return rows.select("vec_id", *[F.lit(None).cast(kind).alias(name) for name, kind in (
            ("n", "long"), ("deviation", "long"), ("whitened", "array<double>"), ("explained", "array<double>"),
            ("identity_error", "double"))])
    rows = rows.withColumn("x", F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x"))))
    model, fitted = fit(numbered(spark, rows.select("x").distinct(), "distinct-vectors"), width, components)
    distance = F.aggregate(F.transform("x", lambda c, i: F.try_subtract(
        F.try_multiply(c, F.lit(model.count).cast("long")), F.get(F.lit(model.sums), i).cast("long"))),
        F.lit(0).cast("long"), lambda total, d: F.try_add(total, F.try_multiply(d, d)))
    found = rows.select("row", "vec_id", F.lit(model.count).cast("long").alias("n"), distance.alias("deviation"))
    if not model.explained:
        return found.select("vec_id", "n", "deviation", F.array().cast("array<double>").alias("whitened"),
                            F.array().cast("array<double>").alias("explained"), F.lit(0.0).alias("identity_error"))
    spread = scatter(project(spark, fitted, model.matrix)) / model.count
    error = float(np.abs(spread - np.eye(len(spread))).max())
    projected = project(spark, centred_blocks(rows, model.count, model.sums), model.matrix).toIndexedRowMatrix().rows
    whitened = spark.createDataFrame(projected.map(lambda r: (r.index, r.vector.toArray().tolist())),
                                     "row long, whitened array<double>")
    return found.join(whitened, "row").select("vec_id", "n", "deviation", "whitened",
                                              F.lit(model.explained).alias("explained"),
                                              F.lit(error).alias("identity_error"))
