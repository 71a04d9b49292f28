"""Whitening of embeddings: coordinates along the main axes of their covariance, each with variance one.

The axes come from Chebyshev-filtered subspace iteration. A pass over the vectors multiplies their covariance
with a few directions at a time; a polynomial of such products damps the directions of little variance, and
what remains is made orthogonal and solved as a small eigenproblem, until the residuals certify the axes.

Each entry counts in steps of 1/64, rounded down. Vectors that are null, or hold null or non-finite entries, are
left out, and so are those that differ in length from the commonest one. Repeated vectors count once for the
covariance, yet every row gets coordinates. Where vectors vary in fewer directions than asked for, there are only
as many components; an empty table, or a single vector, has none. Only ``vec_id`` is kept of other columns.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bursa.llm.corpus import read_table, stored

STEPS = 64
COMPONENTS = 16
#: Directions beyond the wanted ones, which speed up convergence.
GUARD = 32
DEGREE = 10
TOLERANCE = 1e-13
BLOCK_VALUES = 1 << 20
PARTITION_BYTES = 1 << 26
COORDINATES = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def stepped_vectors(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """``vec_id`` and the entries of each sound vector in whole steps, the length of vectors and their number."""
    entries = F.transform("embedding", lambda e: F.floor(e.cast("double") * STEPS).cast("long"))
    finite = F.forall("embedding", lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
    sound = vectors.where(F.col("embedding").isNotNull() & finite)
    lengths = sound.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    width, rows = (lengths["length"], lengths["count"]) if lengths else (0, 0)
    return sound.where(F.size("embedding") == width).select("vec_id", entries.alias("entries")), width, rows


def in_blocks(vectors: DataFrame, width: int, rows: int) -> DataFrame:
    """Each distinct vector once, many to a row, stored so that every pass reads the same.

    Many passes follow, so they get no more tasks than their bytes or the cluster's cores call for.
    """
    cores = vectors.sparkSession.sparkContext.defaultParallelism
    tasks = max(cores, -(-8 * rows * width // PARTITION_BYTES))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = max(1, BLOCK_VALUES // width)
        for batch in batches:
            for start in range(0, len(batch), rows):
                block = _matrix(batch.column(0).slice(start, rows), width)
                yield pa.RecordBatch.from_arrays([pa.array([block.astype("<i8").tobytes()], pa.binary())], ["block"])

    return stored(vectors.select("entries").distinct().coalesce(tasks).mapInArrow(pack, "block binary"))


def _summed(blocks: DataFrame, parts: Callable[[np.ndarray], np.ndarray], width: int, kind: str) -> np.ndarray:
    """The sum of ``parts`` over all blocks, cell by cell. Its size depends on ``width`` alone."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for block in batch.column(0):
                found = parts(np.frombuffer(block.as_buffer(), "<i8").reshape(-1, width))
                total = found if total is None else total + found
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    cells = blocks.mapInArrow(add, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value")).toArrow()
    total = np.zeros(len(cells), np.int64 if kind == "long" else np.float64)
    total[cells["cell"].to_numpy()] = cells["value"].to_numpy()
    return total


def _damped(multiply: Callable, axes: np.ndarray, product: np.ndarray, most: float, unwanted: float) -> np.ndarray:
    """``axes`` after a Chebyshev polynomial that stays small between zero and ``unwanted`` and grows beyond."""
    if unwanted <= most * 1e-14:
        return product
    half = unwanted / 2
    first = scale = half / (most - half)
    before, now = axes, (product - half * axes) * (scale / half)
    for _ in range(DEGREE - 1):
        following = 1 / (2 / first - scale)
        before, now = now, (multiply(now) - half * now) * (2 * following / half) - scale * following * before
        scale = following
    return now


def main_axes(multiply: Callable[[np.ndarray], np.ndarray], width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` greatest eigenvalues and their axes, from products of the covariance with directions.

    Ends once no residual exceeds the tolerance, or once rounding keeps them from shrinking further.
    """
    axes = np.linalg.qr(np.random.default_rng(0).standard_normal((width, min(width, wanted + GUARD))))[0]
    best = np.inf
    while True:
        product = multiply(axes)
        small = axes.T @ product
        values, turn = np.linalg.eigh((small + small.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        axes, product = axes @ turn, product @ turn
        error = np.linalg.norm(product - axes * values, axis=0)[:wanted].max() / max(values[0], 1e-300)
        if error <= TOLERANCE or (error <= 100 * TOLERANCE and error > best / 2):
            return values[:wanted], axes[:, :wanted]
        best = min(best, error)
        axes = np.linalg.qr(_damped(multiply, axes, product, values[0], values[-1]))[0]


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: the vectors' number, sums and mean, and what scales them to unit variance."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    explained: np.ndarray
    identity_error: float

    @property
    def mean(self) -> np.ndarray:
        return self.sums / self.n


def fit_whitening(vectors: DataFrame, width: int, rows: int, components: int = COMPONENTS) -> Whitening | None:
    """Fit on the distinct ones of ``rows`` vectors; None if they don't vary."""
    blocks = in_blocks(vectors, width, rows)
    totals = _summed(blocks, lambda x: np.append(x.sum(0), len(x)), width, "long")
    if not len(totals) or totals[-1] < 2:
        return None
    n, sums = int(totals[-1]), totals[:-1]
    mean = sums / n

    def multiply(directions: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            off = x - mean
            return (off.T @ (off @ directions)).ravel()

        return _summed(blocks, part, width, "double").reshape(directions.shape) / n

    spread = _summed(blocks, lambda x: np.square(x - mean).sum(keepdims=True).ravel(), width, "double")[0] / n
    values, axes = main_axes(multiply, width, min(components, width))
    vary = values > spread * 1e-12
    scaled = axes[:, vary] / np.sqrt(values[vary])
    error = np.abs(scaled.T @ multiply(scaled) - np.eye(scaled.shape[1])).max()
    return Whitening(n, sums, scaled, values[vary] / spread, float(error))


def whitened_coordinates(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """One row per sound vector and component, with the vector's coordinate (``whitened``).

    ``deviation`` is the squared distance from the mean in steps, times n squared; null beyond a long's range.
    ``explained`` is the component's share of all variance, and ``identity_error`` how far the covariance of all
    coordinates is from the identity.
    """
    stepped, width, rows = stepped_vectors(vectors)
    fitted = fit_whitening(stepped, width, rows, components) if width else None
    if fitted is None:
        return vectors.sparkSession.createDataFrame([], COORDINATES)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = fitted.axes.shape[1]
        for batch in batches:
            x = _matrix(batch.column(1), width)
            off = x - fitted.mean
            # Integers wrap, so the sum is exact wherever it fits into a long at all.
            with np.errstate(over="ignore"):
                deviation = np.square(fitted.n * x - fitted.sums).sum(1)
            beyond = np.square(off).sum(1) * float(fitted.n) ** 2 >= 2.0**63
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0).take(pa.array(np.repeat(np.arange(len(x)), count))),
                    pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(x))),
                    pa.array(np.full(len(x) * count, fitted.n)),
                    pa.array(np.repeat(deviation, count), mask=np.repeat(beyond, count)),
                    pa.array((off @ fitted.axes).ravel()),
                    pa.array(np.tile(fitted.explained, len(x))),
                    pa.array(np.full(len(x) * count, fitted.identity_error)),
                ],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"],
            )

    return stepped.select(F.col("vec_id").cast("long"), "entries").mapInArrow(place, COORDINATES)


def embedding_coordinates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings, whitened along their 16 main axes."""
    return whitened_coordinates(read_table(spark, tables_dir, "embeddings"))
