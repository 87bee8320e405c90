"""Whitening of embeddings with Spark MLlib's distributed block matrices.

Vectors are whole numbers (fixed point), so that their sums are exact and the same in
any order.  Each row is centred before anything is multiplied.  The centred rows
form a block matrix; its transpose times itself gives the scatter matrix, as large as
the vectors are long, which is decomposed locally.  A second block multiplication
projects all rows on the scaled components.
"""

from __future__ import annotations

import numpy as np
from pyspark import StorageLevel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.common import staged

#: Rows of a block; for vectors of 64 numbers it takes 2 MB.
BLOCK_ROWS = 4096
#: Row blocks that one task multiplies and adds up.
BLOCKS_A_TASK = 8
#: Components with less than this share of the variance are rounding noise.
LEAST_SHARE = 1e-12

WHITENED = "vec_id long, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"


def fixed_point(vector: str | Column, scale: int, offset: int) -> Column:
    """``floor(scale * c) + offset`` of each entry; null if the vector is null or has null or non-finite entries."""
    values = (F.col(vector) if isinstance(vector, str) else vector).cast("array<double>")
    usable = F.forall(values, lambda c: F.coalesce(F.abs(c) < float("inf"), F.lit(False)))
    return F.when(usable, F.transform(values, lambda c: F.floor(c * scale) + F.lit(offset).cast("long")))


def _dense_index(rows: DataFrame) -> DataFrame:
    """Replace ``place`` (partition and place in it) by ``index``, from 0 without gaps."""
    part = F.shiftright("place", 33)
    sizes = rows.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    starts = sizes.select("part", before.alias("before"))  # one row for each file part of the table
    return rows.join(starts, part == F.col("part")).withColumn("index", F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1))


def _scatter(blocks: BlockMatrix) -> np.ndarray:
    """The transpose times the matrix itself, added up by many tasks."""
    java, splits = blocks._java_matrix_wrapper._java_model, -(-blocks.numRows() // (blocks.rowsPerBlock * BLOCKS_A_TASK))
    # The Python method has no argument for the number of tasks that share the rows.
    product = blocks.transpose()._java_matrix_wrapper.call("multiply", java, int(splits))
    return BlockMatrix(product, blocks.colsPerBlock, blocks.colsPerBlock).toLocalMatrix().toArray()


def whiten(vectors: DataFrame, components: int = 32) -> DataFrame:
    """Project vectors on their strongest components, each scaled to variance 1.

    Takes ``vec_id`` and ``x``, an array of whole numbers; other columns are ignored,
    repeated rows count each.  Left out are rows whose ``x`` is null, has null entries
    or is not as long as most others.  Numbers must be small enough for the squared
    deviations to fit 64 bits; Spark raises an error otherwise.  Returns for each row:
    n (vectors used), deviation (sum of the squares of n * x minus the sum of all x),
    whitened (strongest component first), explained (each component's share of the
    variance) and identity_error (how far the covariance of the result is from the
    identity).  Components without variance are left out, so equal vectors have none.
    """
    spark = vectors.sparkSession
    known = vectors.where(~F.exists("x", F.isnull) & (F.size("x") > 0)).select("vec_id", "x")
    common = known.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), "size").first()
    if common is None:
        return spark.createDataFrame([], WHITENED)
    n, size = 0, common["size"]
    rows = staged(known.where(F.size("x") == size).select("vec_id", "x", F.monotonically_increasing_id().alias("place")), "vectors")
    sums = [0] * size
    for row in rows.select(F.posexplode("x")).groupBy("pos").agg(F.sum("col").alias("total"), F.count(F.lit(1)).alias("n")).collect():
        sums[row["pos"]], n = row["total"], row["n"]

    scaled = F.zip_with("x", F.lit(sums).cast("array<long>"), lambda v, s: v * F.lit(n).cast("long") - s)
    indexed = _dense_index(rows).select("index", "vec_id", scaled.alias("scaled"))
    centred = indexed.select("index", array_to_vector(F.transform("scaled", lambda v: v / F.lit(float(n)))).alias("vector"))
    blocks = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), n, size).toBlockMatrix(BLOCK_ROWS, size).persist(StorageLevel.MEMORY_AND_DISK)

    covariance = _scatter(blocks) / n
    values, axes = np.linalg.eigh((covariance + covariance.T) / 2)
    total = float(np.trace(covariance))
    order = [i for i in np.argsort(-values, kind="stable")[:components] if values[i] > LEAST_SHARE * total]
    deviation = F.aggregate("scaled", F.lit(0).cast("long"), lambda a, v: a + v * v)
    if not order:
        return indexed.select("vec_id", F.lit(n).cast("long").alias("n"), deviation.alias("deviation"), *(F.array().cast("array<double>").alias(c) for c in ("whitened", "explained")), F.lit(0.0).alias("identity_error"))

    projection = axes[:, order] / np.sqrt(values[order])
    matrix = DenseMatrix(size, len(order), projection.ravel(order="F"))
    projected = blocks.multiply(BlockMatrix(spark.sparkContext.parallelize([((0, 0), matrix)], 1), size, len(order))).persist(StorageLevel.MEMORY_AND_DISK)
    error = float(np.abs(_scatter(projected) / n - np.eye(len(order))).max())
    result = callMLlibFunc("getIndexedRows", projected.toIndexedRowMatrix()._java_matrix_wrapper._java_model)
    whitened = staged(MLUtils.convertVectorColumnsToML(result, "vector").select("index", vector_to_array("vector").alias("whitened")), "whitened")
    for matrix in (blocks, projected):
        matrix._java_matrix_wrapper._java_model.blocks().unpersist(False)
    return indexed.join(whitened, "index").select(
        "vec_id",
        F.lit(n).cast("long").alias("n"),
        deviation.alias("deviation"),
        "whitened",
        F.array(*[F.lit(float(values[i]) / total) for i in order]).alias("explained"),
        F.lit(error).alias("identity_error"),
    )
