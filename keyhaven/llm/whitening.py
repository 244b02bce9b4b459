"""Whiten embeddings: uncorrelated components of unit variance, strongest first.

Tasks sum the scatter of the centred vectors, a matrix as small as their dimension squared.  Its
pivoted Cholesky factor is rotated by one-sided Jacobi until its columns are orthogonal: their squared
norms are the eigenvalues, and the columns, made unit length, are the components.  Working on the
factor keeps small eigenvalues as exact as large ones, which an eigensolver for the matrix does not.

Vectors count in steps of 1/256, and each distinct one once, so copies don't bend the components.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from keyhaven.llm.common import map_batches
from keyhaven.session import scratch_path

STEPS = 256
COMPONENTS = 4
_LONG = 1 << 63


@dataclass(frozen=True)
class Whitening:
    """Components of ``count`` distinct vectors with sums ``sums``; ``axes`` has one column for each."""

    count: int
    sums: np.ndarray
    axes: np.ndarray
    variances: np.ndarray
    total_variance: float

    def centred(self, steps: np.ndarray) -> np.ndarray:
        """``count`` times the distance from the mean, exact in integers."""
        return self.count * steps - self.sums

    def project(self, steps: np.ndarray) -> np.ndarray:
        return self.centred(steps) / self.count @ self.axes / np.sqrt(self.variances)


def usable(vector: str) -> Column:
    """Whether a vector is there and all its entries are finite numbers."""
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))), F.lit(False))


def in_steps(vector: str) -> Column:
    return F.transform(F.col(vector).cast("array<double>"), lambda c: F.floor(c * STEPS).cast("long"))


def _matrix(steps: pa.Array) -> np.ndarray:
    return steps.flatten().to_numpy().reshape(len(steps), -1)


def pivoted_cholesky(matrix: np.ndarray) -> np.ndarray:
    """``factor`` with ``factor @ factor.T == matrix`` and one column for each independent dimension.

    Rows are in the order of ``matrix``; put in the order of the pivots they are lower triangular.
    """
    left, size = np.diag(matrix).copy(), len(matrix)
    smallest = size * np.finfo(float).eps * left.max(initial=0.0)
    factor = np.zeros((size, size))
    for k in range(size):
        pivot = int(np.argmax(left))
        if left[pivot] <= smallest:
            return factor[:, :k]
        column = (matrix[:, pivot] - factor[:, :k] @ factor[pivot, :k]) / np.sqrt(left[pivot])
        column[left == -np.inf] = 0.0
        factor[:, k] = column
        left -= column * column
        left[pivot] = -np.inf
    return factor


def orthogonal_columns(factor: np.ndarray, sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal; disjoint pairs turn together."""
    columns = np.pad(factor, [(0, 0), (0, factor.shape[1] % 2)])
    order, half = np.arange(columns.shape[1]), columns.shape[1] // 2
    for _ in range(sweeps):
        largest = 0.0
        for _ in range(len(order) - 1):  # every column meets every other once
            a, b = order[:half], order[half:][::-1]
            x, y = columns[:, a], columns[:, b]
            xx, yy, xy = (x * x).sum(0), (y * y).sum(0), (x * y).sum(0)
            size = np.sqrt(xx * yy)
            turn = np.abs(xy) > np.finfo(float).eps * size
            largest = max(largest, (np.abs(xy[turn]) / size[turn]).max(initial=0.0))
            with np.errstate(divide="ignore", invalid="ignore"):
                slope = (yy - xx) / (2 * xy)
                tangent = np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1.0, slope))
            tangent[~turn] = 0.0
            cosine = 1 / np.hypot(1.0, tangent)
            columns[:, a], columns[:, b] = cosine * (x - tangent * y), cosine * (tangent * x + y)
            order[1:] = np.roll(order[1:], 1)
        if largest < 1e-15 * len(factor):
            break
    return columns[:, :factor.shape[1]]


def _summed(frame: DataFrame, matrix_of) -> np.ndarray:
    """The sum over all tasks of ``matrix_of(steps)``; only as many numbers as it has entries reach the driver."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(matrix_of(_matrix(batch["steps"])) for batch in batches if batch.num_rows)
        if isinstance(total, np.ndarray):
            row, column = np.indices(total.shape, np.int32)
            yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (row, column, total)], names=["i", "j", "total"])

    sums = frame.mapInArrow(run, "i int, j int, total double").groupBy("i", "j").agg(F.sum("total")).collect()
    made = np.zeros((max(r[0] for r in sums) + 1, max(r[1] for r in sums) + 1))
    for i, j, total in sums:
        made[i, j] = total
    return made


def fit(vectors: DataFrame, vector: str = "embedding", components: int = COMPONENTS) -> tuple[Whitening | None, float | None]:
    """The components of the distinct vectors, and how far the whitened ones are from uncorrelated unit variance.

    The latter is the largest absolute entry of their covariance minus the identity.  There are fewer than
    ``components`` if the vectors span fewer dimensions, and no components at all, (None, None), if
    there are no two different vectors.  Rows that are not ``usable`` are left out.  Raises ValueError if
    vectors differ in length.
    """
    spark = vectors.sparkSession
    folder = scratch_path(spark, "whitening")
    vectors.where(usable(vector)).select(in_steps(vector).alias("steps")).distinct().write.parquet(folder)
    distinct = spark.read.parquet(folder)
    entries = (distinct.select(F.posexplode("steps").alias("i", "step"))
               .groupBy("i").agg(F.count("step"), F.sum("step")).orderBy("i").collect())
    count = distinct.count()
    if any(r[1] != count for r in entries):
        raise ValueError("vectors differ in length")
    if count < 2:
        return None, None
    centre = Whitening(count, np.array([r[2] for r in entries], np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)

    def scatter(steps: np.ndarray) -> np.ndarray:
        distance = centre.centred(steps) / count
        return distance.T @ distance

    covariance = _summed(distinct, scatter) / count
    columns = orthogonal_columns(pivoted_cholesky(covariance))
    variances = (columns * columns).sum(0)
    strongest = np.argsort(-variances, kind="stable")[:components]
    made = Whitening(count, centre.sums, columns[:, strongest] / np.sqrt(variances[strongest]), variances[strongest],
                     float(np.trace(covariance)))

    def products(steps: np.ndarray) -> np.ndarray:
        white = made.project(steps)
        return white.T @ white

    return made, float(np.abs(_summed(distinct, products) / count - np.eye(len(strongest))).max())


def _squares(distance: np.ndarray) -> pa.Array:
    """Exact sums of squares, null where they pass 64 bits."""
    exact = (distance * distance).sum(1)
    about = (distance.astype(float) ** 2).sum(1)
    made = exact.tolist()
    for i in np.flatnonzero(about > 0.99 * _LONG):
        total = sum(x * x for x in distance[i].tolist())
        made[i] = total if total < _LONG else None
    return pa.array(made, pa.int64())


def whiten(vectors: DataFrame, model: Whitening | None, vector: str = "embedding") -> DataFrame:
    """``(row, deviation, whitened)`` for every row with a usable vector.

    ``row`` has the other columns.  ``deviation`` is the squared distance from the mean, in steps, times
    ``count`` squared (null if it passes 64 bits); ``whitened`` has a number for each component.  Without a model
    there are no rows.  Repeated rows stay.
    """
    rows = vectors.where(usable(vector)).select(
        F.struct(*[F.col(c) for c in vectors.columns if c != vector]).alias("row"), in_steps(vector).alias("steps"))
    schema = T.StructType([rows.schema["row"], *T.StructType.fromDDL("deviation long, whitened array<double>")])
    if model is None:
        return vectors.sparkSession.createDataFrame([], schema)

    def step(batch: pa.RecordBatch) -> dict[str, pa.Array]:
        steps = _matrix(batch["steps"])
        white = model.project(steps)
        ends = pa.array(np.arange(len(white) + 1) * white.shape[1], pa.int32())
        return {"row": batch["row"], "deviation": _squares(model.centred(steps)),
                "whitened": pa.ListArray.from_arrays(ends, pa.array(white.ravel()))}

    return map_batches(rows, step, schema)
