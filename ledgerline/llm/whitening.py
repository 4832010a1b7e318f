"""Whitening of embeddings with distributed block matrices.

Centred vectors are the rows of a matrix that Spark keeps in blocks. The matrix
times its own transpose gives the scatter of the dimensions, a small square
matrix whose eigenvectors are found locally. A second product with these
vectors, scaled by the deviation along each, gives components without
correlation and with variance 1.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.mllib.common import callMLlibFunc
from pyspark.mllib.linalg import Matrices
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.storage import stored
from ledgerline.operators.ordering import ordinal
from ledgerline.sources.tables import read_table

BLOCK_ROWS = 1024
# Blocks multiplied in one task when a product adds up over all rows.
BLOCKS_PER_TASK = 16
# Part of the largest variance below which a direction counts as having none.
NO_VARIANCE = 1e-12


@dataclass(frozen=True)
class Whitening:
    """What was fitted: ``n`` distinct vectors, their ``sums`` by dimension, and the kept components by falling variance."""

    n: int
    sums: list
    variances: np.ndarray
    explained: np.ndarray
    # One column per component: its direction over its standard deviation.
    matrix: np.ndarray
    # Largest entry of the whitened vectors' covariance less the identity.
    identity_error: float


def blocks(rows: DataFrame, n_rows: int, sums: list, n: int) -> BlockMatrix:
    """The centred vectors in blocks of all columns. ``rows`` has ``row``, from 0, and ``vector``; missing rows are zero."""
    means = ", ".join(repr(total / n) + "D" for total in sums)
    centred = rows.select("row", array_to_vector(F.expr(f"zip_with(vector, array({means}), (x, mean) -> x - mean)")).alias("vector"))
    matrix = IndexedRowMatrix(MLUtils.convertVectorColumnsFromML(centred, "vector"), n_rows, len(sums))
    return matrix.toBlockMatrix(BLOCK_ROWS, len(sums))


def scatter(matrix: BlockMatrix) -> np.ndarray:
    """The transpose of a tall matrix times the matrix."""
    # All products add up to a single block. The third argument splits that sum
    # over tasks; Python's multiply() lacks it and would send every row to one.
    tasks = 1 + matrix.numRows() // (BLOCK_ROWS * BLOCKS_PER_TASK)
    flat = matrix.transpose()
    product = flat._java_matrix_wrapper.call("multiply", matrix._java_matrix_wrapper._java_model, tasks)
    return BlockMatrix(product, flat.rowsPerBlock, matrix.colsPerBlock).toLocalMatrix().toArray()


def projected(matrix: BlockMatrix, directions: np.ndarray) -> BlockMatrix:
    """The matrix times a small one."""
    height, width = directions.shape
    small = Matrices.dense(height, width, directions.ravel(order="F").tolist())
    sc = SparkSession.active().sparkContext
    return matrix.multiply(BlockMatrix(sc.parallelize([((0, 0), small)], 1), height, width))


def whitened(vectors: DataFrame, components: int = 4) -> tuple[DataFrame, Whitening | None]:
    """The vectors with their first components in ``whitened``, and the fitted transformation.

    ``vectors`` has an array of numbers in ``vector``; other columns are kept,
    but for earlier ones called ``whitened``, ``row`` or ``_at``. Vectors that are null or
    empty or hold null or non-finite entries are left out, and so are those of
    another dimension than the commonest. The transformation is fitted on each
    distinct vector once, so repeated rows have no weight, and they get equal
    results. Directions without variance give no component. If no direction has
    any, as in an empty table or one with a single distinct vector, ``whitened``
    is empty. Without usable vectors, no transformation is returned.

    The number of dimensions must be small enough for a square matrix of it to
    fit in the driver (some thousands). Rows may be any number.
    """
    usable = vectors.drop("row", "whitened", "_at").where(
        "size(vector) > 0 AND NOT exists(vector, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))")
    dimension = usable.groupBy(F.size("vector").alias("d")).count().orderBy(F.desc("count"), "d").first()
    if dimension is None:
        return usable.withColumn("whitened", F.array().cast("array<double>")), None
    d = dimension["d"]
    kept = usable.where(F.size("vector") == d).withColumn("_at", F.monotonically_increasing_id())
    rows = ordinal(stored(kept, "whitening_vectors"), [], ["_at"], "row", kind="long").drop("_at")
    rows = stored(rows.withColumn("row", F.col("row") - 1), "whitening_rows")
    # One row stands for all with the same vector.
    fit = stored(rows.groupBy("vector").agg(F.min("row").alias("row")), "whitening_fit")
    n, *sums = fit.selectExpr("count(*)", *[f"sum(vector[{i}])" for i in range(d)]).first()

    centred = blocks(fit, dimension["count"], sums, n)
    variances, directions = np.linalg.eigh(scatter(centred) / n)
    order = np.argsort(-variances)[:components]
    order = order[variances[order] > NO_VARIANCE * max(variances.max(), 0)]
    total = variances.sum()
    matrix = directions[:, order] / np.sqrt(variances[order])
    if not len(order):
        return rows.drop("row").withColumn("whitened", F.array().cast("array<double>")), Whitening(
            n, sums, variances[order], variances[order], matrix, 0.0)
    error = np.abs(scatter(projected(centred, matrix)) / n - np.eye(len(order))).max()
    model = Whitening(n, sums, variances[order], variances[order] / total, matrix, float(error))

    result = projected(blocks(rows, dimension["count"], sums, n), matrix).toIndexedRowMatrix()
    found = callMLlibFunc("getIndexedRows", result._java_matrix_wrapper._java_model)
    found = found.select(F.col("index").alias("row"), vector_to_array("vector").alias("whitened"))
    return rows.join(found, "row").drop("row"), model


def whitened_embeddings(spark: SparkSession, tables_dir: str, components: int = 4) -> DataFrame:
    """The first components of every embedding in steps of 1/256, one row per component, with measures of the fit.

    ``deviation`` is the exact squared distance from the mean times the square
    of ``n``; it is null where that exceeds a long.
    """
    rows = read_table(spark, tables_dir, "embeddings", ["vec_id", "embedding"]).where(
        "NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))")
    steps = rows.selectExpr("vec_id", "transform(embedding, x -> floor(256 * double(x))) AS vector")
    found, model = whitened(steps, components)
    if model is None:
        model = Whitening(0, [], np.zeros(0), np.zeros(0), np.zeros((0, 0)), 0.0)
    sums = ", ".join(f"{total}L" for total in model.sums)
    explained = ", ".join(f"{share!r}D" for share in model.explained.tolist())
    return found.selectExpr(
        "vec_id",
        f"""reduce(zip_with(vector, cast(array({sums}) AS array<bigint>), (x, s) -> try_subtract(try_multiply({model.n}L, x), s)),
                   0L, (total, x) -> try_add(total, try_multiply(x, x))) AS deviation""",
        "posexplode(whitened) AS (at, whitened)",
    ).selectExpr(
        "vec_id", "at + 1 AS component", f"{model.n}L AS n", "deviation", "whitened",
        f"cast(array({explained}) AS array<double>)[at] AS explained", f"{model.identity_error!r}D AS identity_error")
