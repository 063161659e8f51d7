"""Whitening of embeddings: projection on the leading components of their covariance, each scaled to variance 1.

Spark adds up the means and then the products of centred entries. The covariance matrix, whose
size depends on the vectors' length only, is reduced to a tridiagonal one by Householder
reflections. Sturm counts bracket its largest eigenvalues for bisection, inverse iteration
finds their vectors, and those of eigenvalues that lie close together are made orthogonal to
each other. Every task gets the resulting projection.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Eigenvalues closer than this share of the largest one count as a cluster.
CLUSTER_GAP = 1e-3
#: Components whose share of the variance is below this are rounding noise and can't be scaled to variance 1.
LEAST_SHARE = 1e-13


class Whitening(NamedTuple):
    """What a projection needs: subtract ``centre``, then ``offset``, and multiply by ``components`` / sqrt(``variances``).

    The mean is kept as a sum of two parts, as it may be large beside the entries' deviations.
    """
    rows: int
    centre: np.ndarray
    offset: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float


def usable_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Rows whose vector is as long as the longest one and has finite numbers only."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) < float("inf")))
    whole = vectors.where(F.col(column).isNotNull() & (F.size(column) > 0))
    length = whole.agg(F.max(F.size(column))).first()[0] or 0
    return whole.where((F.size(column) == length) & finite)


def _matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long vectors as the rows of a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(column), -1)


def _summed(vectors: DataFrame, column: str, summands: Callable[[np.ndarray], np.ndarray]) -> tuple[int, np.ndarray]:
    """Number of rows, and the sum over all batches of what ``summands`` makes of a batch's matrix.

    Each task adds up its own rows first, so Spark shuffles one array for each task.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, total = 0, None
        for batch in batches:
            if batch.num_rows:
                found = summands(_matrix(batch.column(0))).ravel()
                rows, total = rows + batch.num_rows, found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array([rows] * len(total), pa.int64()), pa.array(range(len(total)), pa.int32()),
                                              pa.array(total)], names=["rows", "place", "total"])

    parts = vectors.select(column).mapInArrow(run, "rows long, place int, total double")
    sums = parts.groupBy("place").agg(F.sum("rows").alias("rows"), F.sum("total").alias("total")).orderBy("place").toArrow()
    return (sums["rows"][0].as_py() if len(sums) else 0), sums["total"].to_numpy()


def covariance(vectors: DataFrame, column: str) -> tuple[int, np.ndarray, np.ndarray, np.ndarray]:
    """Number of rows, mean in two parts, and covariance (divided by the number of rows) of equally long vectors."""
    rows, total = _summed(vectors, column, lambda x: x.sum(axis=0))
    if not rows:
        return 0, np.zeros(0), np.zeros(0), np.zeros((0, 0))
    centre = total / rows

    def products(x: np.ndarray) -> np.ndarray:
        x = np.column_stack([x - centre, np.ones(len(x))])  # the last row of the product holds the sums
        return x.T @ x

    size = len(centre)
    found = _summed(vectors, column, products)[1].reshape(size + 1, size + 1) / rows
    offset = found[size, :size]
    return rows, centre, offset, found[:size, :size] - np.outer(offset, offset)


def tridiagonalise(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of Q'AQ for a symmetric matrix A, and the orthogonal Q."""
    a, q = matrix.copy(), np.eye(len(matrix))
    for k in range(len(a) - 2):
        v = a[k + 1:, k].copy()
        length = np.linalg.norm(v)
        if length == 0:
            continue
        v[0] += np.copysign(length, v[0])
        v /= np.linalg.norm(v)
        a[k + 1:] -= 2 * np.outer(v, v @ a[k + 1:])
        a[:, k + 1:] -= 2 * np.outer(a[:, k + 1:] @ v, v)
        q[:, k + 1:] -= 2 * np.outer(q[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, -1).copy(), q


def eigenvalues_above(diagonal: np.ndarray, beside: np.ndarray, at: np.ndarray) -> np.ndarray:
    """How many eigenvalues of a tridiagonal matrix are greater than each number in ``at``.

    These are the positive pivots of the matrix less ``at``, by Sturm's theorem.
    """
    tiny = np.finfo(float).tiny / np.finfo(float).eps
    pivot, above = diagonal[0] - at, np.zeros(len(at), dtype=int)
    for k in range(len(diagonal)):
        if k:
            pivot = diagonal[k] - at - beside[k - 1] ** 2 / pivot
        pivot = np.where(np.abs(pivot) < tiny, -tiny, pivot)
        above += pivot > 0
    return above


def leading_eigenvalues(diagonal: np.ndarray, beside: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` largest eigenvalues of a tridiagonal matrix, largest first, by bisection."""
    reach = np.abs(np.append(beside, 0)) + np.abs(np.append(0, beside))
    low = np.full(count, (diagonal - reach).min())
    high = np.full(count, (diagonal + reach).max() + np.finfo(float).tiny)
    while True:
        middle = low + (high - low) / 2
        if np.all((middle <= low) | (middle >= high)):
            return middle
        more = eigenvalues_above(diagonal, beside, middle) > np.arange(count)
        low, high = np.where(more, middle, low), np.where(more, high, middle)


def tridiagonal_vectors(diagonal: np.ndarray, beside: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Unit eigenvectors, as columns, for eigenvalues given largest first."""
    full = np.diag(diagonal) + np.diag(beside, 1) + np.diag(beside, -1)
    scale = max(np.abs(full).max(), np.finfo(float).tiny)
    vectors, start = np.zeros((len(diagonal), len(values))), np.random.default_rng(1).normal(size=(len(diagonal), len(values)))
    first = 0
    for k, value in enumerate(values):
        if k and values[k - 1] - value > CLUSTER_GAP * values[0]:
            first = k
        # equal eigenvalues are moved apart a little, and none is hit exactly, so that the equations can be solved
        shifted = full - (value - (k - first + 1) * 4 * np.finfo(float).eps * scale) * np.eye(len(full))
        near, v = vectors[:, first:k], start[:, k]
        for _ in range(5):
            v = np.linalg.solve(shifted, v / np.linalg.norm(v))
            for _ in range(2):
                v = v / np.linalg.norm(v)
                v = v - near @ (near.T @ v)
        vectors[:, k] = v / np.linalg.norm(v)
    return vectors


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance matrix and their unit vectors as columns."""
    diagonal, beside, q = tridiagonalise(matrix)
    values = leading_eigenvalues(diagonal, beside, min(count, len(diagonal)))
    return values, q @ tridiagonal_vectors(diagonal, beside, values)


def fit_whitening(vectors: DataFrame, components: int, column: str = "embedding") -> Whitening | None:
    """The projection on the leading components of all given vectors; none if there are no vectors."""
    rows, centre, offset, matrix = covariance(vectors, column)
    if not rows:
        return None
    total = float(np.trace(matrix))
    if total <= 0:
        return Whitening(rows, centre, offset, np.zeros(0), np.zeros((len(centre), 0)), 0.0)
    values, found = leading_components(matrix, components)
    kept = values > LEAST_SHARE * total
    return Whitening(rows, centre, offset, values[kept], found[:, kept], total)


def project(vectors: DataFrame, fitted: Whitening, column: str = "embedding") -> DataFrame:
    """``vectors`` with a further column ``whitened``, one number for each component."""
    scaled = fitted.components / np.sqrt(fitted.variances)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                found = (_matrix(batch.column(column)) - fitted.centre - fitted.offset) @ scaled
                places = pa.array(np.arange(len(found) + 1) * scaled.shape[1], pa.int32())
                whitened = pa.ListArray.from_arrays(places, pa.array(found.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns, whitened], names=[*batch.schema.names, "whitened"])

    kept = vectors.drop("whitened")
    return kept.mapInArrow(run, T.StructType(kept.schema.fields + [T.StructField("whitened", T.ArrayType(T.DoubleType()))]))


def identity_error(whitened: DataFrame) -> float | None:
    """Largest entry of the difference between the whitened vectors' covariance and the identity."""
    rows, _, _, matrix = covariance(whitened, "whitened")
    return float(np.abs(matrix - np.eye(len(matrix))).max()) if rows and len(matrix) else None


def whiten(vectors: DataFrame, components: int = 32, column: str = "embedding") -> tuple[DataFrame, Whitening | None]:
    """``vectors`` with ``whitened``, their places along the leading components, and the fitted projection.

    Vectors that are null, empty, shorter than the longest one or hold nulls or numbers that
    aren't finite are left out; all others are fitted and returned, repeated rows as often as
    they occur. Other columns stay; one named ``whitened`` is replaced. The order and sign of
    components with equal variance are arbitrary but the same for all rows. There are at most
    ``components`` of them, and none without variance, so equal vectors get an empty array.
    """
    usable = usable_vectors(vectors, column)
    fitted = fit_whitening(usable, components, column)
    if fitted is None:
        return usable.withColumn("whitened", F.array().cast("array<double>")), None
    return project(usable, fitted, column), fitted


def squared_deviation(column: str, rows: int, sums: list[int]) -> Column:
    """Exact sum of (n x - S)^2 over the entries x of an integer vector, with the table's n and S; null beyond 64 bits."""
    off = F.zip_with(column, F.lit(sums), lambda x, total: F.try_subtract(F.try_multiply(x, F.lit(rows).cast("long")), total))
    return F.aggregate(off, F.lit(0).cast("long"), lambda total, x: F.try_add(total, F.try_multiply(x, x)))
