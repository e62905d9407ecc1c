"""Whitening of embeddings: principal components scaled to unit variance.

Spark adds up the vectors' covariance, a matrix whose size depends only on
their length. A pivoted Cholesky factorisation turns it into a triangular
factor. Rotating pairs of the factor's columns until all are orthogonal
(one-sided Jacobi) leaves the components in their directions and the
eigenvalues in their squared lengths, without squaring the factor again.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_EPS = float(np.finfo(np.float64).eps)
#: Vectors that are multiplied at once.
_BLOCK = 4096


@dataclass(frozen=True)
class Moments:
    """Number, mean and covariance (divisor ``n``) of vectors. ``rest`` is what the mean's nearest doubles lack."""

    n: int
    mean: np.ndarray
    rest: np.ndarray
    covariance: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        return (vectors - self.mean) - self.rest


@dataclass(frozen=True)
class Whitening:
    """Moments of the fitted vectors, and unit components as columns with their eigenvalues, largest first."""

    moments: Moments
    components: np.ndarray
    eigenvalues: np.ndarray

    @property
    def explained(self) -> list[float]:
        """Each component's share of the total variance."""
        return (self.eigenvalues / np.trace(self.moments.covariance)).tolist()


def usable(vectors: DataFrame, column: str) -> DataFrame:
    """The rows whose vector can be used: no null, infinite or NaN entry, and the length that most such vectors have.

    Of equally common lengths the largest is taken. Empty vectors are left out.
    """

    def finite(x):
        return x.isNotNull() & ~F.isnan(x.cast("double")) & (F.abs(x.cast("double")) != float("inf"))

    whole = vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & F.forall(column, finite))
    lengths = whole.groupBy(F.size(column).alias("length")).count().orderBy(F.desc("count"), F.desc("length"))
    common = lengths.first()
    return whole.where(F.size(column) == (common.length if common else 0))


def moments(vectors: DataFrame, column: str) -> Moments:
    """Moments of ``usable`` vectors. They are centred before they are multiplied, so a large mean costs no digits."""
    length = vectors.select(F.size(column)).first()
    if length is None:
        return Moments(0, np.zeros(0), np.zeros(0), np.zeros((0, 0)))
    sums = _added(vectors, column, lambda x: np.concatenate(([len(x)], x.sum(axis=0)))[None, :])[0]
    n, mean = int(sums[0]), sums[1:] / sums[0]

    def products(x: np.ndarray) -> np.ndarray:
        y = x - mean
        return np.vstack((y.sum(axis=0), y.T @ y))

    found = _added(vectors, column, products)
    rest = found[0] / n
    return Moments(n, mean, rest, found[1:] / n - np.outer(rest, rest))


def fit_whitening(vectors: DataFrame, column: str, components: int = 32) -> Whitening:
    """Up to ``components`` components of ``usable`` vectors, fewer if they span fewer dimensions."""
    found = moments(vectors, column)
    eigenvalues, axes = principal_axes(found.covariance)
    return Whitening(found, axes[:, :components], eigenvalues[:components])


def whiten(vectors: DataFrame, column: str, model: Whitening) -> DataFrame:
    """Add ``whitened`` to ``usable`` vectors: their place along each component, in standard deviations.

    A column of that name is replaced; the others pass through.
    """
    weights = model.components / np.sqrt(model.eigenvalues)
    carried = vectors.select(F.struct("*").alias("row"), F.col(column).cast("array<double>").alias("vector"))
    schema = T.StructType([carried.schema["row"], T.StructField("whitened", T.ArrayType(T.DoubleType()))])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            placed = model.moments.centred(_matrix(batch.column("vector"))) @ weights
            offsets = np.arange(len(placed) + 1, dtype=np.int32) * placed.shape[1]
            yield pa.record_batch([batch.column("row"), pa.ListArray.from_arrays(pa.array(offsets), pa.array(placed.ravel()))], names=["row", "whitened"])

    made = carried.mapInArrow(run, schema) if model.moments.n else carried.select("row", F.array().cast("array<double>").alias("whitened"))
    return made.select(*(F.col("row").getField(c).alias(c) for c in vectors.columns if c != "whitened"), "whitened")


def principal_axes(covariance: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Eigenvalues above zero of a covariance matrix, largest first, and their unit eigenvectors as columns."""
    order, factor = _triangular_factor(covariance)
    _make_orthogonal(factor)
    sizes = np.linalg.norm(factor, axis=0)
    axes = np.empty_like(factor)
    axes[order] = factor / sizes
    by_size = np.argsort(-sizes, kind="stable")
    return sizes[by_size] ** 2, axes[:, by_size]


def _triangular_factor(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cholesky factor of the matrix with its rows in the returned order: always the largest remaining variance next."""
    left, size = matrix.copy(), len(matrix)
    order, factor = np.arange(size), np.zeros((size, size))
    least = size * _EPS * max(np.diag(matrix), default=0.0)
    for k in range(size):
        best = k + int(np.argmax(np.diag(left)[k:]))
        if left[best, best] <= least:
            return order, factor[:, :k]
        swap = [best, k]
        order[[k, best]] = order[swap]
        factor[[k, best]] = factor[swap]
        left[[k, best]] = left[swap]
        left[:, [k, best]] = left[:, swap]
        factor[k:, k] = left[k:, k] / np.sqrt(left[k, k])
        left[k:, k:] -= np.outer(factor[k:, k], factor[k:, k])
    return order, factor


def _make_orthogonal(factor: np.ndarray, sweeps: int = 60) -> None:
    """Rotate pairs of columns in place until all are orthogonal. Pairs without a common column turn at once."""
    count = factor.shape[1]
    seats = np.arange(count + count % 2)
    for _ in range(sweeps):
        turned = False
        for _ in range(len(seats) - 1):
            p, q = seats[: len(seats) // 2], seats[len(seats) // 2 :][::-1]
            both = (p < count) & (q < count)
            p, q = p[both], q[both]
            a, b = factor[:, p], factor[:, q]
            size_a, size_b, common = (a * a).sum(axis=0), (b * b).sum(axis=0), (a * b).sum(axis=0)
            apart = np.abs(common) > 8 * _EPS * np.sqrt(size_a * size_b)
            if apart.any():
                turned = True
                slope = (size_b - size_a) / (2 * np.where(apart, common, 1))
                tangent = np.where(apart, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)), 0)
                cosine = 1 / np.hypot(1, tangent)
                factor[:, p], factor[:, q] = cosine * (a - tangent * b), cosine * (b + tangent * a)
            seats[1:] = np.roll(seats[1:], 1)
        if not turned:
            return


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    entries = vectors.flatten().to_numpy(zero_copy_only=False)
    return entries.reshape(len(vectors), len(entries) // max(len(vectors), 1))


def _added(vectors: DataFrame, column: str, make: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of vectors of the matrix that ``make`` returns for each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            x = _matrix(batch.column(0))
            for start in range(0, len(x), _BLOCK):
                made = make(x[start : start + _BLOCK])
                total = made if total is None else total + made
        if total is not None:
            yield pa.record_batch([pa.array(range(len(total)), pa.int32()), pa.array(total.tolist(), pa.list_(pa.float64()))], names=["i", "values"])

    rows = vectors.select(F.col(column).cast("array<double>")).mapInArrow(run, "i int, values array<double>")
    entries = rows.select("i", F.posexplode("values").alias("j", "value")).groupBy("i", "j").agg(F.sum("value").alias("value")).orderBy("i", "j").collect()
    return np.array([e.value for e in entries]).reshape(entries[-1].i + 1, -1)
