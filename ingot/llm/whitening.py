"""Whitens embeddings: turns them to their principal axes and gives each axis the same variance.

The axes are the leading eigenvectors of the covariance, found by Chebyshev-filtered subspace iteration.  A block of
directions is multiplied by the covariance again and again, each time as one pass over the centred vectors, so the
covariance itself is never formed.  The passes follow a Chebyshev polynomial that stays small on the part of the spectrum
that isn't wanted and grows fast beyond it.  QR makes the block orthonormal again, and Rayleigh-Ritz turns it to the best
eigenvectors within it, until their residuals certify them.

Vectors are first put on a grid of whole numbers.  There, copies are equal, their sums are exact, and every distinct
vector counts once.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ingot.llm.scratch import Scratch

#: Components with less than this share of the largest variance count as having none.
_NO_VARIANCE = 1e-10


@dataclass
class Axes:
    """The fitted transformation; ``components`` has one unit column for each of the ``variances``, the largest first."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float
    passes: int


def grid_points(vectors: DataFrame, column: str = "embedding", steps: int = 64, offset: int = 1_000_000) -> DataFrame:
    """``vec_id, point`` with each entry as the whole number of ``1/steps`` below it, plus ``offset``.

    Vectors that are null or hold null, NaN or infinite entries are left out, and so are those of another length than
    most.
    """
    entry = f"cast(e as double)"
    usable = vectors.select("vec_id", F.col(column).alias("v")).where(f"v is not null and not exists(v, e -> e is null or isnan({entry}) or abs({entry}) = double('infinity'))")
    points = usable.select("vec_id", F.expr(f"transform(v, e -> floor({entry} * {steps}) + {offset}L)").alias("point"))
    length = usable.groupBy(F.size("v").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return points.where(F.size("point") == (length["length"] if length else 0))


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("point").flatten().to_numpy().reshape(len(batch), -1)


def _summed(points: DataFrame, part: Callable[[Iterator[np.ndarray]], np.ndarray], width: int, kind: str) -> np.ndarray:
    """Adds up a matrix of ``width`` columns that each task returns for its points.  Only the sum reaches the driver."""
    names = [f"c{j}" for j in range(width)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = part(_matrix(b) for b in batches if len(b))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(found), dtype=np.int32)), *map(pa.array, np.ascontiguousarray(found.T))], names=["row", *names])

    parts = points.mapInArrow(run, "row int, " + ", ".join(f"{c} {kind}" for c in names))
    rows = parts.groupBy("row").agg(dict.fromkeys(names, "sum")).toArrow().sort_by("row")
    return np.stack([rows.column(f"sum({c})").to_numpy() for c in names], axis=1) if len(rows) else np.zeros((0, width))


class _Covariance:
    """Multiplies by the covariance of points that stay where they are."""

    def __init__(self, points: DataFrame, mean: np.ndarray, n: int):
        self.points, self.mean, self.n, self.passes = points, mean, n, 0

    def __matmul__(self, block: np.ndarray) -> np.ndarray:
        mean = self.mean

        def part(batches: Iterator[np.ndarray]) -> np.ndarray:
            total = np.zeros(block.shape)
            for batch in batches:
                centred = batch - mean
                total += centred.T @ (centred @ block)
            return total

        self.passes += 1
        return _summed(self.points, part, block.shape[1], "double") / self.n


def _least_eigenvalue(covariance: _Covariance, dims: int, steps: int, rng: np.random.Generator) -> float:
    """About the lower end of the spectrum, by a few Lanczos steps.  A poor estimate costs passes, not correctness."""
    start = rng.standard_normal((dims, 1))
    basis, diagonal, beside = [start / np.linalg.norm(start)], [], []
    for _ in range(min(steps, dims)):
        following = covariance @ basis[-1]
        diagonal.append((basis[-1] * following).sum())
        so_far = np.hstack(basis)
        for _ in range(2):
            following = following - so_far @ (so_far.T @ following)
        beside.append(np.linalg.norm(following))
        if beside[-1] <= 1e-9 * diagonal[0]:
            break
        basis.append(following / beside[-1])
    values, vectors = np.linalg.eigh(np.diag(diagonal) + np.diag(beside[:len(diagonal) - 1], 1) + np.diag(beside[:len(diagonal) - 1], -1))
    return max(0.0, values[0] - beside[-1] * abs(vectors[-1, 0]))


def _leading(covariance: _Covariance, dims: int, wanted: int, block: int, degree: int, tolerance: float, max_rounds: int = 500) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The leading unit eigenvectors, their images under the covariance, and the eigenvalues."""
    rng = np.random.default_rng(0)
    block, low = min(block, dims), 0.0
    basis = np.linalg.qr(rng.standard_normal((dims, block)))[0]
    for round_no in range(max_rounds):
        image = covariance @ basis
        inner = basis.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        basis, image = basis @ turn, image @ turn
        residual = np.linalg.norm(image[:, :wanted] - basis[:, :wanted] * values[:wanted], axis=0).max()
        if residual <= tolerance * values[0]:
            return basis[:, :wanted], image[:, :wanted], values[:wanted]
        if not round_no:
            low = _least_eigenvalue(covariance, dims, 8, rng)
        # What lies between the lower end and the block's last value is damped.
        middle, half = (values[-1] + low) / 2, max((values[-1] - low) / 2, 1e-8 * values[0])
        # A higher degree would let the first directions drown the others in rounding.
        growth = np.arccosh(max((values[0] - middle) / half, 1 + 1e-9))
        previous, current = basis, (image - middle * basis) / half
        for _ in range(max(1, min(degree, int(np.arccosh(1e7) / growth))) - 1):
            previous, current = current, 2 * ((covariance @ current) - middle * current) / half - previous
        basis = np.linalg.qr(current)[0]
    raise RuntimeError(f"no certified components after {covariance.passes} passes")


def fit(points: DataFrame, scratch: Scratch, n_components: int = 16, degree: int = 10, tolerance: float = 1e-13) -> Axes | None:
    """Fits the whitening of ``points(point)``, each distinct point counted once; None if there are no points.

    Fewer than ``n_components`` come back where the points vary in fewer directions.  What reaches the driver and the
    tasks is a block of three times as many directions, whatever the number of points.
    """
    distinct = scratch.keep(points.select("point").distinct(), "distinct")

    def count_and_sum(batches: Iterator[np.ndarray]) -> np.ndarray:
        totals = [np.stack([batch.sum(axis=0), np.full(batch.shape[1], len(batch))], axis=1) for batch in batches]
        return np.sum(totals, axis=0) if totals else np.zeros((0, 2), np.int64)

    totals = _summed(distinct, count_and_sum, 2, "bigint")
    if not len(totals):
        return None
    sums, n = totals[:, 0], int(totals[0, 1])
    mean = sums / n
    squares = _summed(distinct, lambda batches: sum((((b - mean) ** 2).sum(axis=0) for b in batches), np.zeros(len(mean)))[:, None], 1, "double")
    covariance = _Covariance(distinct, mean, n)
    basis, image, values = _leading(covariance, len(mean), min(n_components, len(mean)), 3 * n_components, degree, tolerance)
    used = values > _NO_VARIANCE * max(values[0], 0.0)
    basis, image, values = basis[:, used], image[:, used], values[used]
    spread = np.sqrt(values)
    error = np.abs(basis.T @ image / np.outer(spread, spread) - np.eye(len(values))).max(initial=0.0)
    return Axes(n, sums, basis, values, float(squares.sum() / n), float(error), covariance.passes)


def _deviations(points: np.ndarray, axes: Axes) -> pa.Array:
    """Squared distance of each point from the mean, times the squared number of points; exact, or null beyond 64 bits."""
    scaled = axes.n * points - axes.sums
    if (scaled.astype(np.float64) ** 2).sum(axis=1).max(initial=0) < 2 ** 62:
        return pa.array((scaled ** 2).sum(axis=1))
    exact = (sum(int(x) ** 2 for x in row) for row in scaled)
    return pa.array([x if x < 2 ** 63 else None for x in exact], pa.int64())


def whiten(points: DataFrame, axes: Axes) -> DataFrame:
    """``vec_id, whitened, deviation`` of ``points(vec_id, point)``: its coordinates on the fitted axes."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = _matrix(batch)
                whitened = (found - axes.sums / axes.n) @ axes.components / np.sqrt(axes.variances)
                starts = np.arange(len(batch) + 1, dtype=np.int32) * whitened.shape[1]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id"), pa.ListArray.from_arrays(starts, np.ascontiguousarray(whitened).reshape(-1)), _deviations(found, axes)],
                    names=["vec_id", "whitened", "deviation"])

    return points.select(F.col("vec_id").cast("bigint"), "point").mapInArrow(run, "vec_id bigint, whitened array<double>, deviation bigint")


def whiten_embeddings(vectors: DataFrame, n_components: int = 16, column: str = "embedding", steps: int = 64, offset: int = 1_000_000) -> DataFrame:
    """One row for each usable vector and component: its coordinate there, and how far the fit can be trusted.

    Returns ``vec_id``, ``component`` from 1, ``n`` distinct vectors, ``deviation``, ``whitened``, ``explained`` (the
    component's share of all variance) and ``identity_error``, the largest difference between the covariance of the
    whitened vectors and the identity.  Repeated rows are whitened each, but count once in the fit.  Vectors that don't
    vary have no components, and so no rows.
    """
    scratch = Scratch(vectors.sparkSession, "whitening")
    points = scratch.keep(grid_points(vectors, column, steps, offset), "points")
    axes = fit(points, scratch, n_components)
    schema = "vec_id bigint, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double"
    if axes is None:
        return vectors.sparkSession.createDataFrame([], schema)
    explained = F.lit([float(x) for x in axes.variances / axes.total_variance] if axes.total_variance else []).cast("array<double>")
    rows = whiten(points, axes).select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened"))
    return rows.select("vec_id", (F.col("at") + 1).cast("int").alias("component"), F.lit(axes.n).cast("bigint").alias("n"), "deviation", "whitened",
                       F.get(explained, "at").alias("explained"), F.lit(axes.identity_error).alias("identity_error"))
