"""Whitening of vectors: principal components scaled to unit variance, by shifted CholeskyQR.

The centred rows A are never gathered. Each pass multiplies them by the inverse of the
triangular factors found so far and sums the Gram matrix of the result over all tasks; its
Cholesky factor is the next triangular factor. After a shifted pass and two more, A = QR with
orthonormal Q, so the small matrix R has the singular values and right singular vectors of A.
Squaring happens only on rows that are nearly orthonormal, which keeps small components exact.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

PASSES = 3
SLICE_NUMBERS = 1 << 20  # numbers worked on at once

_FIELDS = [StructField("whitened", ArrayType(DoubleType())), StructField("deviation", LongType())]


@dataclass(frozen=True)
class Whitening:
    """``rows`` fitted vectors with the sums ``totals``; ``variances`` fall, ``components`` holds one unit column for each."""

    rows: int
    totals: np.ndarray
    variances: np.ndarray
    components: np.ndarray
    total_variance: float

    @property
    def explained(self) -> list[float]:
        """Each component's share of the variance."""
        return (self.variances / self.total_variance).tolist()

    def of(self, vectors: np.ndarray) -> np.ndarray:
        return _centred(vectors, self.rows, self.totals) @ (self.components / np.sqrt(self.variances))


def _centred(vectors: np.ndarray, rows: int, totals: np.ndarray) -> np.ndarray:
    # Whole numbers subtract exactly, however far they lie from zero.
    return (vectors * rows - totals) / rows


def _matrices(batch: pa.RecordBatch, length: int | None = None):
    """Runs of rows with vectors of one length (NULL and empty ones left out), and their vectors as a matrix."""
    lengths = pa.compute.fill_null(pa.compute.list_value_length(batch.column("vector")), 0).to_numpy(zero_copy_only=False)
    for size in np.unique(lengths[lengths > 0]) if length is None else [length]:
        chosen = batch.filter(pa.array(lengths == size))
        step = max(1, SLICE_NUMBERS // int(size))
        for start in range(0, chosen.num_rows, step):
            part = chosen.slice(start, step)
            yield part, part.column("vector").flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, size)


def _totals(vectors: DataFrame):
    """Number of vectors and sum of each dimension, of the commonest length (the longer if two are as common)."""
    def run(batches):
        sums = {}
        for batch in batches:
            for _, matrix in _matrices(batch):
                rows, total = sums.get(matrix.shape[1], (0, 0))
                sums[matrix.shape[1]] = rows + len(matrix), total + matrix.sum(axis=0)
        for size, (rows, total) in sums.items():
            yield pa.RecordBatch.from_pydict({"length": [size] * size, "dimension": range(size), "rows": [rows] * size, "total": total})

    sums = (vectors.mapInArrow(run, "length long, dimension long, rows long, total long").groupBy("length", "dimension")
            .agg(F.sum("rows").alias("rows"), F.sum("total").alias("total")).toPandas().sort_values(["rows", "length", "dimension"]))
    if sums.empty:
        return 0, np.empty(0, np.int64)
    chosen = sums[sums["length"] == sums["length"].iloc[-1]]
    return int(chosen["rows"].iloc[0]), chosen["total"].to_numpy(np.int64)


def _gram(vectors: DataFrame, length: int, project) -> np.ndarray:
    """The Gram matrix of all projected vectors. Each of its rows is summed over the tasks on its own."""
    def run(batches):
        gram = 0
        for batch in batches:
            for _, matrix in _matrices(batch, length):
                projected = project(matrix)
                gram = gram + projected.T @ projected
        if np.ndim(gram):
            yield pa.RecordBatch.from_arrays([pa.array(range(len(gram)), pa.int64()), pa.array(list(gram))], names=["row", "sums"])

    def add(table: pa.Table) -> pa.Table:
        return pa.table({"row": table["row"][:1], "sums": [np.sum(np.stack(table["sums"].to_numpy()), axis=0)]})

    schema = "row long, sums array<double>"
    rows = vectors.mapInArrow(run, schema).groupBy("row").applyInArrow(add, schema).toArrow().sort_by("row")
    return np.stack(rows["sums"].to_numpy())


def fit_whitening(vectors: DataFrame, components: int | None = None) -> Whitening:
    """Fit the first ``components`` principal components (all, if None) of ``vector`` over all rows.

    ``vector`` holds whole numbers, so that the mean is exact; scale fractions first. Only a few
    numbers per dimension, or pair of dimensions, reach the driver.
    """
    vectors = vectors.select("vector")
    rows, totals = _totals(vectors)
    size = len(totals)
    if not rows:
        return Whitening(0, totals, np.empty(0), np.empty((0, 0)), 0.0)
    factors: list[np.ndarray] = []

    def orthogonalised(matrix: np.ndarray) -> np.ndarray:
        centred = _centred(matrix, rows, totals)
        for factor in factors:
            centred = np.linalg.solve(factor.T, centred.T).T
        return centred

    for _ in range(PASSES):
        gram = _gram(vectors, size, orthogonalised)
        # The shift keeps the factor regular when dimensions depend on each other.
        shift = 11 * (rows * size + size * (size + 1)) * np.finfo(float).eps * np.linalg.norm(gram, 2) or 1.0
        try:
            factors.append(np.linalg.cholesky(gram + (0 if factors else shift) * np.eye(size)).T)
        except np.linalg.LinAlgError:
            factors.append(np.linalg.cholesky(gram + shift * np.eye(size)).T)
    r = np.linalg.multi_dot(factors[::-1])
    _, singular, directions = np.linalg.svd(r)
    real = singular > singular[0] * max(rows, size) * np.finfo(float).eps if np.ptp(gram) and singular[0] else np.zeros(size, bool)
    kept = np.flatnonzero(real)[:components]
    return Whitening(rows, totals, singular[kept] ** 2 / rows, directions[kept].T, float((singular ** 2).sum() / rows))


def whitening_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest difference between the covariance of the whitened vectors and the identity matrix."""
    if not len(model.variances):
        return 0.0
    covariance = _gram(vectors.select("vector"), len(model.totals), model.of) / model.rows
    return float(np.abs(covariance - np.eye(len(covariance))).max())


def whiten(vectors: DataFrame, model: Whitening) -> DataFrame:
    """``vectors`` with ``whitened`` (one number per component) and ``deviation``.

    ``deviation`` is the squared distance from the mean times the squared number of fitted rows, a
    whole number (NULL beyond 64 bits). Rows whose vector is NULL, empty, or not as long as the
    fitted ones are left out; repeated rows stay. Dimensions that never vary, or depend on others,
    have no component of their own, so fewer numbers than asked for may come. Columns named like
    the new ones are replaced.
    """
    new = {f.name for f in _FIELDS}
    kept = [c for c in vectors.columns if c.lower() not in new]
    source = vectors.select(*[vectors[c] for c in kept])
    rows, totals = model.rows, model.totals

    def run(batches):
        for batch in batches:
            for part, matrix in _matrices(batch, len(totals)) if rows else ():
                away = matrix * rows - totals
                fits = (away.astype(float) ** 2).sum(axis=1) < 2.0 ** 62
                deviation = pa.array((np.where(fits[:, None], away, 0) ** 2).sum(axis=1), mask=~fits)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(list(model.of(matrix)), pa.list_(pa.float64())), deviation],
                                                 names=[*kept, *[f.name for f in _FIELDS]])

    return source.mapInArrow(run, StructType([*[source.schema[c] for c in kept], *_FIELDS]))
