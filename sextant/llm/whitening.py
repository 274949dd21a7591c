"""Whitening of embeddings: centred, uncorrelated coordinates of unit variance.

The centred scatter matrix is factorised by pivoted Cholesky, and one-sided Jacobi
rotations make the columns of the triangular factor orthogonal. Their squared norms are
the scatter's eigenvalues and the columns, normalised, its eigenvectors. Small
eigenvalues stay accurate, since the factor's columns are only ever rotated.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sextant.llm.vectors import matrix, usual_width
from sextant.session import ship_package

Batches = Iterator[pa.RecordBatch]


def pivoted_cholesky(scatter: np.ndarray) -> np.ndarray:
    """Columns of a factor L with L @ L.T = scatter; lower triangular once its rows are put in pivot order.

    Stops where what is left is rounding error, so L has as many columns as the scatter's rank.
    """
    left, columns = np.diag(scatter).copy(), []
    least = len(left) * np.finfo(float).eps * left.max(initial=0)
    while len(columns) < len(left) and left.max() > least:
        pivot = int(left.argmax())
        column = scatter[:, pivot] - sum((c * c[pivot] for c in columns), np.zeros(len(left)))
        column /= np.sqrt(left[pivot])
        column[left == 0] = 0  # rows already used as pivots
        columns.append(column)
        left = np.maximum(left - column**2, 0)
        left[pivot] = 0
    return np.stack(columns, axis=1) if columns else np.zeros((len(left), 0))


def one_sided_jacobi(factor: np.ndarray, most_sweeps: int = 60) -> np.ndarray:
    """Rotate pairs of columns until all are orthogonal, and order them by falling norm.

    In each of a sweep's turns every column is in one pair, so all pairs of a turn rotate at once.
    """
    n = factor.shape[1]
    columns = np.zeros((n + n % 2, factor.shape[0]))
    columns[:n] = factor.T
    order = np.arange(len(columns))
    for _ in range(most_sweeps):
        rotated = False
        for _ in range(len(order) - 1):
            p, q = order[:len(order) // 2], order[len(order) // 2:][::-1]
            x, y = columns[p], columns[q]
            xx, yy, xy = (x * x).sum(1), (y * y).sum(1), (x * y).sum(1)
            slanted = np.abs(xy) > 4 * np.finfo(float).eps * np.sqrt(xx * yy)
            if slanted.any():
                rotated = True
                slope = (yy - xx) / np.where(slanted, 2 * xy, 1)
                tangent = np.where(slanted, np.where(slope < 0, -1, 1) / (np.abs(slope) + np.hypot(1, slope)), 0)[:, None]
                cosine = 1 / np.hypot(1, tangent)
                columns[p], columns[q] = cosine * (x - tangent * y), cosine * (tangent * x + y)
            order[1:] = np.roll(order[1:], 1)
        if not rotated:
            break
    return columns[np.argsort(-(columns**2).sum(1), kind="stable")[:n]].T


def summed(vectors: DataFrame, column: str, width: int, measure: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """Sum over all vectors of the table that `measure` makes of a block of them.

    Each task adds up its own blocks; then the rows of those tables are added up, spread over tasks.
    """
    def add_up(tables: Iterator[tuple[int, np.ndarray]]) -> Batches:
        sums: dict[int, np.ndarray] = {}
        for row, values in tables:
            sums[row] = sums[row] + values if row in sums else values
        yield pa.RecordBatch.from_pydict({"row": pa.array(list(sums), pa.int32()), "sums": pa.array(
            list(sums.values()), pa.list_(pa.int64() if kind == "long" else pa.float64()))})

    def blocks(batches: Batches) -> Batches:
        return add_up((i, row) for b in batches if b.num_rows for i, row in enumerate(measure(matrix(b.column(0), width))))

    def merge(batches: Batches) -> Batches:
        return add_up((row, np.array(values)) for b in batches for row, values in zip(*(c.to_pylist() for c in b.columns)))

    layout = f"row int, sums array<{kind}>"
    rows = vectors.select(column).mapInArrow(blocks, layout).repartition("row").mapInArrow(merge, layout).collect()
    return np.array([r["sums"] for r in sorted(rows, key=lambda r: r["row"])])


@dataclass
class Whitening:
    """What whitens a vector x: (x - sums / n) @ directions. One column of directions and one share of variance per component."""

    n: int
    sums: np.ndarray
    directions: np.ndarray
    explained: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Distance from the mean. Whole parts are subtracted as integers, so that a large mean costs no accuracy."""
        whole, rest = np.divmod(self.sums, self.n)
        return (x - whole) - rest / self.n

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Exact sum of (n * x - sums)**2 per vector, or None where it has no room in 64 bits."""
        whole, rest = np.divmod(self.sums, self.n)
        away = x - whole
        if (float(np.abs(away).max(initial=0) + 1) * self.n) ** 2 * x.shape[1] < 2**63:
            return ((self.n * away - rest) ** 2).sum(1).tolist()
        exact = ((self.n * away.astype(object) - rest) ** 2).sum(1)
        return [int(d) if d < 2**63 else None for d in exact]


def fit_whitening(vectors: DataFrame, column: str, most: int = 32) -> Whitening:
    """Fit on all vectors of whole numbers that have the usual length; `most` components at most, by falling variance.

    There are fewer components where the vectors don't vary in as many directions.
    What reaches the driver are tables of the vectors' length squared.
    """
    ship_package(vectors.sparkSession)
    width, n = usual_width(vectors, column)
    if not n:
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0))
    same = vectors.filter(F.size(column) == width)
    model = Whitening(n, summed(same, column, width, lambda x: x.sum(0, keepdims=True), "long")[0], np.zeros((width, 0)), np.zeros(0))

    def scatter(x: np.ndarray) -> np.ndarray:
        c = model.centred(x)
        return c.T @ c

    total = summed(same, column, width, scatter, "double")
    axes = one_sided_jacobi(pivoted_cholesky(total))[:, :most]
    norms = np.sqrt((axes**2).sum(0))
    return Whitening(n, model.sums, axes / norms**2 * np.sqrt(n), norms**2 / max(np.trace(total), np.finfo(float).tiny))


def identity_error(vectors: DataFrame, column: str, model: Whitening) -> float:
    """Largest absolute entry of the whitened vectors' covariance matrix minus the identity, measured over all vectors."""
    if not model.directions.size:
        return 0.0

    def moments(x: np.ndarray) -> np.ndarray:
        w = model.centred(x) @ model.directions
        return np.vstack([w.T @ w, w.sum(0)])

    width = len(model.sums)
    *products, sums = summed(vectors.filter(F.size(column) == width), column, width, moments, "double") / model.n
    return float(np.abs(products - np.outer(sums, sums) - np.eye(len(sums))).max())


def whiten(vectors: DataFrame, column: str, model: Whitening) -> DataFrame:
    """Each vector's whitened coordinates and its deviation from the mean.

    Returns vec_id, whitened (one double per component) and deviation, the exact sum of
    (n * x - sums)**2 over the entries x, or null where that has no room in 64 bits.
    Null vectors and those of another length than the fitted ones are left out. Rows
    that repeat a vec_id, or have none, are whitened each on its own; other columns are
    ignored, and an empty table gives an empty result.
    """
    ship_package(vectors.sparkSession)
    width = len(model.sums)

    def run(batches: Batches) -> Batches:
        for b in batches:
            if b.num_rows:
                x = matrix(b.column(1), width)
                yield pa.RecordBatch.from_pydict({
                    "vec_id": b.column(0), "whitened": pa.array(list(model.centred(x) @ model.directions), pa.list_(pa.float64())),
                    "deviation": pa.array(model.deviations(x), pa.int64())})

    kind = vectors.schema["vec_id"].dataType.simpleString()
    return (vectors.filter((F.size(column) == width) & F.col(column).isNotNull()).select("vec_id", column)
            .mapInArrow(run, f"vec_id {kind}, whitened array<double>, deviation long"))
