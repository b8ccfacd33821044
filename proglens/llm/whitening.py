"""Whitened principal components of embeddings, with Spark's distributed block matrices."""

from __future__ import annotations

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from proglens.llm.scratch import Scratch

# Numbers in one block, and blocks of rows whose products one task adds up.
BLOCK, BLOCKS_PER_TASK = 2**18, 8
# Components beyond this size are no embedding's; sums of smaller ones stay exact.
LARGEST = 2**30
_PLACE_BITS = 33


def _indexed(df: DataFrame, name: str, scratch: Scratch) -> DataFrame:
    """Store `df` with gapless row numbers (_index), as its partitions come."""
    stored = scratch.store(df.withColumn("_at", F.monotonically_increasing_id()), name)
    part = F.shiftright("_at", _PLACE_BITS)
    before = Window.partitionBy(F.lit(0)).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = stored.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_rows")) \
        .select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))   # a row per partition
    place = F.col("_at") - F.shiftleft("_part", _PLACE_BITS)
    return stored.withColumn("_part", part).join(F.broadcast(parts), "_part") \
        .withColumn("_index", place + F.col("_before")).drop("_part", "_at", "_before")


def _blocks(rows: DataFrame, centred: Column, n_rows: int, width: int) -> BlockMatrix:
    vectors = MLUtils.convertVectorColumnsFromML(rows.select(F.col("_index").alias("index"), array_to_vector(centred).alias("vector")), "vector")
    return IndexedRowMatrix(vectors, n_rows, width).toBlockMatrix(max(1, BLOCK // width), width)


def _scatter(x: BlockMatrix) -> np.ndarray:
    """x^T x. Blocks of rows are dealt to many tasks, each of which adds up its products first."""
    splits = -(-x.numRows() // (x.rowsPerBlock * BLOCKS_PER_TASK))
    model = x.transpose()._java_matrix_wrapper.call("multiply", x._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(model, x.colsPerBlock, x.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, components: int = 16, steps: int = 64, key: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Project every vector on the leading principal components, each scaled to a variance of 1.

    Vectors are rounded down to multiples of 1 / `steps`, so copies are recognized
    and sums are exact. Mean and covariance (divisor n) are those of the distinct
    vectors, so that no group of copies sways them. Returned per row, next to `key`:

    n               distinct vectors
    deviation       squared distance from their mean, times (n * steps)**2, exact; null beyond a long
    whitened        one value per component, by falling variance; the signs are the same for all rows
    explained       the components' shares of the whole variance
    identity_error  largest entry by which the covariance of the distinct whitened vectors is off the identity

    Left out are vectors that are null, hold null, non-finite or huge (over 2**30)
    entries, or have another length than most. Components without variance are
    left out too, so the arrays are empty if all vectors are equal. Rows may share a
    key. An empty table stays empty.

    The driver holds matrices as wide as a vector, whatever the number of rows.
    """
    spark = vectors.sparkSession
    scratch = Scratch(spark, "whitening")
    entry = lambda c: c.cast("double")
    sound = F.col(vector).isNotNull() & F.forall(vector, lambda c: F.coalesce(F.abs(entry(c)) <= LARGEST, F.lit(False)))
    whole = F.transform(vector, lambda c: F.floor(entry(c) * steps))
    rows = _indexed(vectors.where(sound).select(F.col(key).alias("_key"), whole.alias("_x")), "rows", scratch)
    lengths = rows.groupBy(F.size("_x").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    width = lengths["length"] if lengths else 0
    if lengths and lengths["count"] < rows.count():   # number the rows again without the others
        rows = _indexed(rows.where(F.size("_x") == width).select("_key", "_x"), "alike", scratch)
    distinct = _indexed(rows.select("_x").distinct(), "distinct", scratch)
    n, n_rows = distinct.count(), rows.count()
    sums = [r["sum"] for r in distinct.select(F.posexplode("_x")).groupBy("pos").agg(F.sum("col").alias("sum")).orderBy("pos").collect()]

    total = F.array(*[F.lit(s) for s in sums]).cast("array<long>")
    apart = F.zip_with("_x", total, lambda x, s: x * n - s)
    centred = F.transform(apart, lambda d: d / F.lit(float(max(n, 1))))
    values, axes, variance, error = np.zeros(0), np.zeros((width, 0)), 0.0, 0.0
    if width and n > 1:
        fit = _blocks(distinct, centred, n, width)
        covariance = _scatter(fit) / n
        values, axes = np.linalg.eigh((covariance + covariance.T) / 2)
        variance = float(np.trace(covariance))
        order = [i for i in np.argsort(-values) if values[i] > 1e-12 * values.max()][:components]
        values, axes = values[order], axes[:, order] / np.sqrt(values[order])
        scaled = BlockMatrix(spark.sparkContext.parallelize([((0, 0), Matrices.dense(*axes.shape, axes.ravel("F")))], 1), *axes.shape)
        error = float(np.abs(_scatter(fit.multiply(scaled)) / n - np.eye(len(values))).max())
        projected = _blocks(rows, centred, n_rows, width).multiply(scaled).toIndexedRowMatrix()
        found = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model) \
            .select(F.col("index").alias("_index"), vector_to_array("vector").alias("whitened"))
        rows = rows.join(found, "_index")
    else:
        rows = rows.withColumn("whitened", F.array().cast("array<double>"))
    squares = F.aggregate(apart, F.lit(0).cast("decimal(38,0)"), lambda a, d: (
        a + d.cast("decimal(19,0)") * d.cast("decimal(19,0)")).cast("decimal(38,0)"))
    explained = F.array(*[F.lit(float(v / variance)) for v in values]).cast("array<double>")
    return rows.select(F.col("_key").alias(key), F.lit(n).cast("long").alias("n"), squares.try_cast("long").alias("deviation"), "whitened",
                       explained.alias("explained"), F.lit(error).alias("identity_error"))
