"""Whiten embeddings: project them on their leading directions, each scaled to variance one.

Entries are put on a grid of whole numbers, so sums over all vectors are exact
whatever the order in which tasks deliver them. The covariance is small, one
row for each dimension, and its spectrum is sliced on the driver: a factorisation
``V - s = L D Lᵀ`` has as many positive pivots as V has eigenvalues above ``s``
(Sylvester's law of inertia). Such counts narrow down an interval around each
leading eigenvalue, Rayleigh quotient iteration finds it there with cubic
convergence, and two more counts beside the result prove its number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mandiflow.llm.tables import read
from mandiflow.session import ship_package

COMPONENTS = 32
#: Grid: ``floor(GRID * entry) + ORIGIN``.
GRID, ORIGIN = 64, 1_000_000
#: Directions with less than this share of the largest variance count as having none.
LEAST_VARIANCE = 1e-12

_WHITENED = "vec_id long, deviation decimal(38,0), whitened array<double>"


def inertia(matrix: np.ndarray) -> int:
    """The number of positive eigenvalues of a symmetric matrix, from the pivots of its ``L D Lᵀ``.

    The largest entry left is the next pivot; if it lies off the diagonal, its
    two rows form a 2 x 2 pivot. So the factors stay small for any shift.
    """
    left, positive = np.array(matrix, dtype=float), 0
    while len(left):
        diagonal = np.abs(left.diagonal())
        k = int(diagonal.argmax())
        i, j = np.unravel_index(int(np.abs(left).argmax()), left.shape)
        if diagonal[k] >= 0.6404 * abs(left[i, j]):
            if not left[k, k]:
                break  # all zero
            pivots = [k]
            positive += left[k, k] > 0
        else:
            pivots = [i, j]
            positive += 1  # such a pivot has one eigenvalue of each sign
        rest = np.delete(np.arange(len(left)), pivots)
        side = left[np.ix_(rest, pivots)]
        left = left[np.ix_(rest, rest)] - side @ np.linalg.solve(left[np.ix_(pivots, pivots)], side.T)
    return int(positive)


def leading_eigenpairs(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Up to ``most`` largest eigenvalues above zero, falling, and their unit eigenvectors as rows."""
    size = len(matrix)
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0.0))
    tiny = LEAST_VARIANCE * scale
    counts = {2 * scale: 0, tiny: inertia(matrix - tiny * np.eye(size)) if scale else 0}

    def above(shift: float) -> int:
        if shift not in counts:
            counts[shift] = inertia(matrix - shift * np.eye(size))
        return counts[shift]

    values, vectors = [], np.zeros((0, size))
    start = np.random.default_rng(0)
    for number in range(1, min(most, counts[tiny]) + 1):
        low = max(s for s, n in counts.items() if n >= number)
        high = min(s for s, n in counts.items() if n < number)
        while True:
            alone = above(low) == number and above(high) == number - 1
            if alone or high - low <= 1e-13 * scale:
                found = _rayleigh(matrix, low, high, vectors, start.standard_normal(size))
                if found or high - low <= 1e-13 * scale:
                    break
            middle = (low + high) / 2
            low, high = (middle, high) if above(middle) >= number else (low, middle)
        value, vector = found or ((low + high) / 2, _rest(start.standard_normal(size), vectors))
        margin = 1e-12 * scale
        if not above(value - margin) >= number > above(value + margin):
            raise ArithmeticError(f"eigenvalue {number} could not be certified")
        values.append(value)
        vectors = np.vstack([vectors, vector])
    return np.array(values), vectors


def _rest(vector: np.ndarray, found: np.ndarray) -> np.ndarray:
    """``vector`` without its parts along the rows of ``found``, at length one."""
    for _ in range(2):
        vector = vector - found.T @ (found @ vector)
        vector = vector / np.linalg.norm(vector)
    return vector


def _rayleigh(matrix: np.ndarray, low: float, high: float, found: np.ndarray, vector: np.ndarray) -> tuple[float, np.ndarray] | None:
    """The eigenpair between ``low`` and ``high`` by Rayleigh quotient iteration, or None if it runs to another one."""
    scale = float(np.abs(matrix).max())
    slack = 1e-13 * scale * len(matrix)
    vector, shift, close = _rest(vector, found), (low + high) / 2, False
    for step in range(40):
        try:
            vector = _rest(np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector), found)
        except np.linalg.LinAlgError:  # the shift is an eigenvalue to the last digit
            shift += 1e-15 * scale
            continue
        value = float(vector @ matrix @ vector)
        if close:  # one step beyond a small residual leaves rounding errors only
            return (value, vector) if low - slack <= value <= high + slack else None
        close = np.linalg.norm(matrix @ vector - value * vector) <= slack
        if step > 1:  # the first steps, with a fixed shift, turn the start towards the interval
            shift = value
    return None


@dataclass
class Whitening:
    """What ``fit_whitening`` learns: the number and sums of the grid vectors, and each component's variance and direction."""

    n: int
    total: list[int]
    variance: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0


def _grid(batch: pa.RecordBatch, dims: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The rows with a valid vector, and their grid entries less ``ORIGIN``, for each length of vector or only for ``dims``."""
    column = batch.column(batch.num_columns - 1)
    size = column.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    flat = np.asarray(column.flatten().to_numpy(zero_copy_only=False), dtype=np.float64)
    row = np.repeat(np.arange(len(size)), size)
    bad = np.bincount(row[~np.isfinite(flat)], minlength=len(size)) > 0
    for length in np.unique(size[(size > 0) & ~bad]) if dims is None else [dims]:
        good = (size == length) & ~bad
        yield np.flatnonzero(good), np.floor(GRID * flat[good[row]]).reshape(-1, length)


def _sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows, x in _grid(batch):
            dims = x.shape[1]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(dims, dims)), pa.array(np.arange(dims)), pa.array(np.full(dims, len(rows))), pa.array(x.astype(np.int64).sum(axis=0))],
                names=["dims", "at", "n", "total"])


def _moments(dims: int, center: np.ndarray, axes: np.ndarray | None = None):
    """Row by row, the products of the entries less ``center``, or of their projections on ``axes``, summed over a task's vectors."""

    def moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = dims if axes is None else len(axes)
        total = np.zeros((size, size + 1))
        for batch in batches:
            for _, x in _grid(batch, dims):
                x = x - center if axes is None else (x - center) @ axes.T
                total += np.column_stack([x.T @ x, x.sum(axis=0)])
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(list(total))], names=["at", "products"])

    return moments


def _covariance(vectors: DataFrame, n: int, size: int, moments) -> np.ndarray:
    """The covariance of all vectors, summed over the rows that ``moments`` gives for each task."""
    rows = (vectors.mapInArrow(moments, "at long, products array<double>")
            .groupBy("at").agg(F.array(*(F.sum(F.col("products")[i]) for i in range(size + 1))).alias("products")))
    total = np.array([r.products for r in sorted(rows.collect())])  # one row for each dimension
    mean = total[:, -1] / n  # what the centre was off by, at most a half
    return total[:, :-1] / n - np.outer(mean, mean)


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Learn from all valid vectors of ``vectors(vec_id, embedding)``; None if there are none or all are equal.

    ``identity_error`` is measured on the whitened vectors themselves: the
    largest entry by which their covariance differs from the identity.
    """
    ship_package(vectors.sparkSession)
    vectors = vectors.select("embedding")
    sums: dict[int, list] = {}
    for r in (vectors.mapInArrow(_sums, "dims long, at long, n long, total long")
              .groupBy("dims", "at").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).orderBy("dims", "at").collect()):
        sums.setdefault(r.dims, []).append((r.n, r.total))
    if not sums:
        return None
    dims = max(sums, key=lambda d: (sums[d][0][0], d))
    n, total = sums[dims][0][0], [t for _, t in sums[dims]]
    mean = np.array([t / n for t in total])
    covariance = _covariance(vectors, n, dims, _moments(dims, np.round(mean)))
    variance, axes = leading_eigenpairs((covariance + covariance.T) / 2, components)
    if not len(variance):
        return None
    found = Whitening(n, [t + n * ORIGIN for t in total], variance, axes, variance / np.trace(covariance))
    scaled = axes / np.sqrt(variance)[:, None]
    found.identity_error = float(np.abs(_covariance(vectors, n, len(axes), _moments(dims, mean, scaled)) - np.eye(len(axes))).max())
    return found


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vec_id, deviation, whitened`` for every valid vector of ``vectors(vec_id, embedding)``.

    A vector is left out if it is null, holds a null or an entry that is not
    finite, or has another length than most. ``deviation`` is the exact squared
    distance of ``n`` times the grid vector from the sum of all. Repeated rows
    count and come back as often; other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    n, dims = model.n, len(model.total)
    total = [t - n * ORIGIN for t in model.total]
    mean, scaled = np.array([t / n for t in total]), (model.axes / np.sqrt(model.variance)[:, None]).T

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, x in _grid(batch, dims):
                if len(x) and dims * float(np.abs(n * (x - mean)).max() + 1) ** 2 < 2**62:
                    apart = pa.array(((n * x.astype(np.int64) - np.array(total)) ** 2).sum(axis=1)).cast(pa.decimal128(38, 0))
                else:  # beyond 64 bits
                    apart = pa.array([Decimal(sum((n * int(v) - t) ** 2 for v, t in zip(r, total, strict=True))) for r in x], pa.decimal128(38, 0))
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at)), apart, pa.array(list((x - mean) @ scaled), pa.list_(pa.float64()))],
                                                 names=["vec_id", "deviation", "whitened"])

    return vectors.select(F.col("vec_id").cast("long"), "embedding").mapInArrow(rows, _WHITENED)


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's whitened components, one row each, with the share of variance each explains.

    ``deviation`` is null where it does not fit into 64 bits.
    """
    vectors = read(spark, tables_dir, "embeddings")
    model = fit_whitening(vectors)
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double")
    shares = F.array(*(F.lit(float(e)) for e in model.explained))
    return (whiten(vectors, model).select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened"))
            .select("vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"),
                    F.col("deviation").try_cast("long").alias("deviation"), "whitened",
                    shares[F.col("place")].alias("explained"), F.lit(model.identity_error).alias("identity_error")))
