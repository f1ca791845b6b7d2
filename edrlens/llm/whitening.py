"""Whiten embeddings: project them so that all directions vary equally and independently.

The centred vectors form one tall matrix, cut into blocks of rows that spread over the cluster
(MLlib's ``BlockMatrix``). Its transpose times itself is the scatter of the vectors, which is as
small as one vector is wide; only this small matrix is taken apart on the driver. A second block
product then projects all vectors.

Components are whole numbers, so sums and centres are exact however many vectors there are.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from edrlens.workspace import new_run_dir


class Whitened(NamedTuple):
    """``vectors`` has ``vec_id``, ``deviation`` and ``whitened``, one value for each component.

    ``variances`` are those along the components, largest first, and ``total`` that of all
    directions. ``identity_error`` is the largest entry by which the covariance of the whitened
    vectors differs from the identity; components without variance take no part.
    """

    vectors: DataFrame
    n: int
    variances: list[float]
    total: float
    identity_error: float


def fixed_point(embeddings: DataFrame, scale: int = 1024, shift: int = 100_000, vec_id: str = "vec_id", embedding: str = "embedding") -> DataFrame:
    """``vec_id`` and ``vector``, whose components are the whole numbers floor(scale * c) + shift.

    Vectors that are NULL or have a NULL or non-finite entry are left out. Shorter vectors are
    filled up with entries of 0 to the length of the longest.
    """
    values = F.transform(F.col(f"`{embedding}`"), lambda c: c.cast("double"))
    usable = F.forall("values", lambda c: F.coalesce(~F.isnan(c) & (F.abs(c) < float("inf")), F.lit(False)))
    found = embeddings.select(F.col(f"`{vec_id}`").alias("vec_id"), values.alias("values")).where(usable)
    width = found.agg(F.coalesce(F.max(F.size("values")), F.lit(0))).first()[0]
    whole = F.concat("values", F.array_repeat(F.lit(0.0), F.lit(width) - F.size("values")))
    return found.select("vec_id", F.transform(whole, lambda c: F.floor(c * scale) + shift).alias("vector"))


def _numbered(rows: DataFrame) -> DataFrame:
    """``rows`` with ``index`` from 0 without gaps. ``place`` has to be stored, so that a task run again numbers alike."""
    part = F.shiftright("place", 33)
    before = F.sum("rows").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    parts = rows.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("rows"))
    starts = parts.select("part", F.coalesce(before, F.lit(0)).alias("start"))
    index = F.col("start") + F.col("place").bitwiseAND((1 << 33) - 1)
    return rows.join(F.broadcast(starts), part == F.col("part")).withColumn("index", index).drop("part", "start")


def _multiply(left: BlockMatrix, right: BlockMatrix, parts: int) -> BlockMatrix:
    """The product, summed up over ``parts`` tasks; Python's own method would give a small product to one task."""
    product = left._java_matrix_wrapper.call("multiply", right._java_matrix_wrapper._java_model, parts)
    return BlockMatrix(product, left.rowsPerBlock, right.colsPerBlock)


def whiten(vectors: DataFrame, components: int = 8, block_bytes: int = 8 << 20) -> Whitened:
    """Whiten ``vectors`` (``vec_id`` and ``vector``, whole numbers, all equally long) along their main components.

    Every row counts, also those with repeated or NULL ids. ``deviation`` is the exact sum over
    dimensions of (n * x - sum)**2; it is NULL where it exceeds 64 bits. A component without
    variance has no scale, so its whitened values are NULL. Vectors narrower than ``components``
    have as many components as dimensions.
    """
    spark, path = vectors.sparkSession, new_run_dir(vectors.sparkSession, "whitening")
    vectors.select("vec_id", "vector").withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")
    sums = rows.select(F.posexplode("vector").alias("at", "x")).groupBy("at").agg(F.sum("x").alias("x"), F.count(F.lit(1)).alias("n")).orderBy("at").collect()
    if not sums:
        empty = rows.select("vec_id", F.lit(0).cast("long").alias("deviation"), F.array().cast("array<double>").alias("whitened"))
        return Whitened(empty, rows.count(), [], 0.0, 0.0)
    n, width = sums[0].n, len(sums)
    apart = F.zip_with("vector", F.lit([int(s.x) for s in sums]), lambda x, total: x * n - total)
    exact = F.aggregate(
        "apart", F.lit(0).cast("decimal(38,0)"),
        lambda total, x: (total + x.cast("decimal(19,0)") * x.cast("decimal(19,0)")).cast("decimal(38,0)"),
    )
    rows = _numbered(rows).select("vec_id", "index", apart.alias("apart"))

    centred = rows.select("index", array_to_vector(F.transform("apart", lambda x: x / F.lit(float(n)))).alias("vector"))
    rows_per_block = max(block_bytes // (8 * width), 1)
    blocks = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), n, width).toBlockMatrix(rows_per_block, width)
    scatter = _multiply(blocks.transpose(), blocks, -(-n // (8 * rows_per_block))).toLocalMatrix().toArray()
    covariance = (scatter + scatter.T) / (2 * n)
    variances, directions = np.linalg.eigh(covariance)
    variances, directions = variances[::-1][:components], directions[:, ::-1][:, :components]
    varied = variances > width * np.finfo(float).eps * max(variances[0], 0)
    scaled = directions / np.sqrt(np.where(varied, variances, 1))

    local = Matrices.dense(width, len(variances), scaled.ravel(order="F").tolist())
    projection = BlockMatrix(spark.sparkContext.parallelize([((0, 0), local)], 1), width, len(variances))
    projected = blocks.multiply(projection).toIndexedRowMatrix()
    # The rows as a DataFrame; the property of that name would turn each into a Python object.
    found = callMLlibFunc("getIndexedRows", projected._java_matrix_wrapper._java_model)
    kept = F.lit([bool(v) for v in varied])
    whitened = F.zip_with(vector_to_array("vector"), kept, lambda x, has: F.when(has, x))
    rows.select("vec_id", "index", exact.try_cast("long").alias("deviation")).join(
        found.select("index", whitened.alias("whitened")), "index"
    ).drop("index").write.parquet(f"{path}/whitened")
    result = spark.read.parquet(f"{path}/whitened")
    return Whitened(result, n, variances.tolist(), float(np.trace(covariance)), _identity_error(result, np.flatnonzero(varied).tolist()))


def _identity_error(whitened: DataFrame, components: list[int]) -> float:
    """The largest entry of the covariance of the whitened vectors minus the identity."""
    if not components:
        return 0.0
    value = {i: F.get("whitened", F.lit(i)) for i in components}
    pairs = [(i, j) for i in components for j in components if i <= j]
    entries = [F.covar_pop(value[i], value[j]) - F.lit(float(i == j)) for i, j in pairs]
    return float(max(abs(x) for x in whitened.agg(*entries).first()))
