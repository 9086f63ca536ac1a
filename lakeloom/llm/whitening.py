"""Whitening of embeddings by Chebyshev-filtered subspace iteration.

The leading eigenvectors of the covariance are found without ever forming it: a block of
directions is multiplied by the covariance in distributed passes over the centred rows, a
polynomial recurrence damps the unwanted end of the spectrum, and a Rayleigh-Ritz step picks
the eigenvectors within the block. Iterations end when the residual of every wanted
eigenvector certifies it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeloom.session import new_shared_path

STEPS_PER_UNIT = 64  # resolution of the whole-number grid that entries are put on
OFFSET = 1_000_000
MOST_VALUE = 1e12  # larger entries have no place on the grid
GUARDS = 32  # directions carried beside the wanted ones; they speed up convergence
MOST_DEGREE = 10
MOST_GROWTH = 1e9  # by which one filter may stretch directions against each other
RESIDUAL = 2e-13  # of the largest eigenvalue; rounding allows little less
MOST_ITERATIONS = 60


@dataclass
class WhiteningModel:
    """Mean (``sums`` / ``n``) and leading eigenpairs of the covariance of distinct vectors."""

    n: int
    sums: np.ndarray
    variance: float  # trace of the covariance
    eigenvalues: np.ndarray
    components: np.ndarray  # one column per eigenvector
    identity_error: float  # how far the whitened vectors' covariance is from the identity

    def whitened(self, rows: np.ndarray) -> np.ndarray:
        """Centred rows projected on the components, each scaled to unit variance."""
        return centred(rows, self.sums, self.n) @ self.components / np.sqrt(self.eigenvalues)


def centred(rows: np.ndarray, sums: np.ndarray, n: int) -> np.ndarray:
    """Whole-number rows minus their mean; the large common part cancels exactly."""
    return (rows - sums // n).astype(np.float64) - (sums % n) / n


def usable(vector: Column) -> Column:
    """True for vectors without nulls, NaN, infinite entries or any of ``MOST_VALUE`` and more."""
    return vector.isNotNull() & F.forall(
        vector, lambda value: value.isNotNull() & ~F.isnan(value) & (F.abs(value) < MOST_VALUE))


def on_grid(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``steps``, the entries as whole numbers, of every usable vector.

    Vectors of another length than most are left out.
    """
    values = F.col("embedding").cast("array<double>")
    steps = F.transform(values, lambda value: F.floor(value * STEPS_PER_UNIT).cast("long") + OFFSET)
    rows = vectors.where(usable(values)).select("vec_id", steps.alias("steps"))
    length = rows.groupBy(F.size("steps").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return rows.where(F.size("steps") == (length.length if length else 0))


def _matrix(batch: pa.RecordBatch, column: int) -> np.ndarray:
    return batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _summed(fit: DataFrame, width: int, part_of: Callable, kind: str) -> np.ndarray:
    """The sum over all rows of a matrix of ``width`` columns that ``part_of`` finds per batch.

    Every task adds up its own batches; Spark adds the tasks' sums row by row.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = part_of(_matrix(batch, 0))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(total), dtype=np.int32)), pa.array(list(total))], names=["place", "part"])

    parts = fit.mapInArrow(scan, f"place int, part array<{kind}>").select("place", F.posexplode("part"))
    sums = parts.groupBy("place", "pos").agg(F.sum("col")).collect()
    return np.array([total for _, _, total in sorted(sums)]).reshape(-1, width)


def leading_eigenpairs(times: Callable, size: int, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues, falling, and their eigenvectors as columns.

    ``times`` multiplies a block of columns by the symmetric matrix, of ``size`` rows and
    without negative eigenvalues. Eigenvalues that are zero but for rounding are left out.
    """
    width = min(size, count + GUARDS)
    block = np.linalg.qr(np.random.default_rng(7).standard_normal((size, width)))[0]
    for _ in range(MOST_ITERATIONS):
        image = times(block)
        values, turn = np.linalg.eigh((block.T @ image + image.T @ block) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        block, image = block @ turn, image @ turn
        top = values[0]
        if top <= 0:
            return np.zeros(0), np.zeros((size, 0))
        kept = min(count, int((values > 1e-12 * top).sum()))
        residual = np.linalg.norm(image - block * values, axis=0)[:kept].max()
        if residual <= RESIDUAL * top or width == size:
            return values[:kept], block[:, :kept]
        block = np.linalg.qr(_filtered(times, block, image, values))[0]
    raise RuntimeError(f"eigenvectors not certified: residual {residual / top:.1e} of the largest eigenvalue")


def _filtered(times: Callable, block: np.ndarray, image: np.ndarray, values: np.ndarray) -> np.ndarray:
    """The block under a Chebyshev polynomial that is small from 0 to its least Ritz value."""
    half = max(values[-1], 0.0) / 2
    if half <= 1e-9 * values[0]:
        return image / np.maximum(np.linalg.norm(image, axis=0), 1e-300)
    stretch = np.arccosh(max(values[0] / half - 1, 1 + 1e-12))
    degree = int(np.clip(np.log(2 * MOST_GROWTH) / stretch, 2, MOST_DEGREE))
    before, now = block, image / half - block
    for _ in range(degree - 1):
        before, now = now, 2 * (times(now) / half - now) - before
    return now / np.linalg.norm(now, axis=0)


def fit_whitening(rows: DataFrame, count: int = 16) -> WhiteningModel | None:
    """Learn the whitening of ``steps`` vectors; each distinct vector counts once.

    Returns None for a table without rows. Directions without variance give no component,
    so there may be fewer than ``count``.
    """
    spark = rows.sparkSession
    path = new_shared_path(spark, "distinct-vectors")
    rows.select("steps").distinct().write.parquet(path)
    fit = spark.read.parquet(path)
    first = fit.select(F.size("steps")).first()
    if first is None:
        return None
    size, n = first[0], fit.count()
    sums = _summed(fit, 1, lambda part: part.sum(axis=0)[:, None], "long")[:, 0] if size else np.zeros(0, np.int64)
    if not size:
        return WhiteningModel(n, sums, 0.0, np.zeros(0), np.zeros((0, 0)), 0.0)

    def covariance_times(block: np.ndarray) -> np.ndarray:
        def part_of(part: np.ndarray) -> np.ndarray:
            near = centred(part, sums, n)
            return near.T @ (near @ block)
        return _summed(fit, block.shape[1], part_of, "double") / n

    variance = float(_summed(fit, 1, lambda part: np.square(centred(part, sums, n)).sum(axis=0)[:, None],
                             "double").sum() / n)
    values, components = leading_eigenpairs(covariance_times, size, count)
    error = 0.0
    if len(values):
        scaled = components / np.sqrt(values)
        error = float(np.abs(scaled.T @ covariance_times(scaled) - np.eye(len(values))).max())
    return WhiteningModel(n, sums, variance, values, components, error)


def whiten(rows: DataFrame, model: WhiteningModel | None) -> DataFrame:
    """``vec_id``, ``steps`` and ``whitened`` (one number per component) of every row.

    ``rows`` come from :func:`on_grid`. Repeated rows stay; without a model there are none.
    """
    result = rows.select("vec_id", "steps", F.array().cast("array<double>").alias("whitened"))
    if model is None:
        return result.limit(0)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                values = model.whitened(_matrix(batch, 1))
                yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(list(values), pa.list_(pa.float64()))],
                                                 names=["vec_id", "steps", "whitened"])

    return result.mapInArrow(scan, result.schema)
