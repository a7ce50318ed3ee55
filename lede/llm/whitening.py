"""Whitening of embedding vectors: uncorrelated components of unit variance.

Equal vectors are folded into one row first, so the covariance, a centred
matrix product, and the projection see every distinct vector once. Results go
back to the rows by a join.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lede.llm.staging import write_stage

COMPONENTS = 16
STEPS = 64  # grid steps in a range of 1
ORIGIN = 1_000_000  # where the grid puts zero
GRID_LIMIT = float(1 << 40)  # far beyond any embedding; keeps sums within 64 bits
NO_VARIANCE = 1e-12  # share of the largest variance under which a component is constant
BATCH_CELLS = 1 << 20
LONGEST = 2.0**63


def grid_vector(vector: Column) -> Column:
    """The entries of ``vector`` as whole numbers of grid steps, rounded down, above ORIGIN.

    Entries further than GRID_LIMIT steps from zero count as that far.
    """

    def steps(entry: Column) -> Column:
        return F.greatest(F.lit(-GRID_LIMIT), F.least(F.lit(GRID_LIMIT), entry.cast("double") * STEPS))

    return F.transform(vector, lambda entry: F.floor(steps(entry)) + ORIGIN)


def is_finite(vector: Column) -> Column:
    """True for vectors without null, NaN or infinite entries."""

    def odd(entry: Column) -> Column:
        return entry.isNull() | F.isnan(entry) | (F.abs(entry) == float("inf"))

    return vector.isNotNull() & ~F.exists(vector, odd)


@dataclass
class Fit:
    """Mean, covariance and principal components of all vectors of one length."""

    weight: int
    sums: np.ndarray
    covariance: np.ndarray
    identity_error: float = 0.0

    def __post_init__(self) -> None:
        values, axes = np.linalg.eigh(self.covariance)
        values, axes = values[::-1][:COMPONENTS], axes[:, ::-1][:, :COMPONENTS]
        varies = values > NO_VARIANCE * values.max(initial=0)
        self.axes = axes * np.where(varies, 1 / np.sqrt(np.where(varies, values, 1)), 0)
        self.explained = np.where(varies, values / (np.trace(self.covariance) or 1), 0)

    def whiten(self, vectors: np.ndarray) -> np.ndarray:
        return centred(self.weight, self.sums, vectors) / self.weight @ self.axes


def centred(weight: int, sums: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """``weight * (vector - mean)`` in whole numbers."""
    return weight * vectors - sums


def matrices(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """The vectors of a batch by length: ``length, row numbers, matrix``, in bounded parts."""
    lists = batch.column("vector")
    lengths = lists.value_lengths().to_numpy(zero_copy_only=False)
    for length in np.unique(lengths).tolist():
        rows = np.flatnonzero(lengths == length)
        step = max(1, BATCH_CELLS // max(length, 1))
        for at in range(0, len(rows), step):
            part = rows[at : at + step]
            values = lists.take(pa.array(part)).flatten().to_numpy(zero_copy_only=False)
            yield length, part, values.reshape(len(part), length)


def summed(vectors: DataFrame, kind: str, measure: Callable[[int, np.ndarray, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """By vector length, the sum over all rows of what ``measure(length, matrix, weights)`` gives.

    Each task adds up its own rows. Tasks hand on one number for each cell, which
    Spark sums by cell; only the sums reach the driver, and their number depends
    on the vectors' length, not on their count.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            weights = batch.column("weight").to_numpy()
            for length, rows, matrix in matrices(batch):
                part = measure(length, matrix, weights[rows])
                totals[length] = totals[length] + part if length in totals else part
        for length, total in totals.items():
            flat = total.ravel()
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(flat), length)), pa.array(np.arange(len(flat))), pa.array(flat)],
                names=["length", "cell", "value"],
            )

    parts = vectors.mapInArrow(add, f"length long, cell long, value {kind}")
    sums = parts.groupBy("length", "cell").agg(F.sum("value").alias("value")).toPandas().sort_values("cell")
    return {int(length): rows["value"].to_numpy() for length, rows in sums.groupby("length")}


def covariances(vectors: DataFrame, weights: dict[int, int], values: Callable[[int, np.ndarray], np.ndarray]) -> dict[int, np.ndarray]:
    """By vector length, the covariance of the centred ``values`` of all vectors."""

    def product(length: int, matrix: np.ndarray, weights: np.ndarray) -> np.ndarray:
        rows = values(length, matrix)
        return (rows * weights[:, None]).T @ rows

    sums = summed(vectors, "double", product)
    found = {}
    for length, weight in weights.items():
        cells = sums.get(length, np.empty(0))
        found[length] = cells.reshape(round(len(cells) ** 0.5), -1 if len(cells) else 0) / weight
    return found


def fit_vectors(vectors: DataFrame) -> dict[int, Fit]:
    """A fit for every length of the weighted ``vectors``, checked on the same vectors."""
    totals = summed(vectors, "long", lambda length, matrix, weights: np.append(weights.sum(), weights @ matrix))
    weights = {length: int(cells[0]) for length, cells in totals.items()}
    sums = {length: cells[1:] for length, cells in totals.items()}
    spread = covariances(vectors, weights, lambda length, rows: centred(weights[length], sums[length], rows) / weights[length])
    fits = {length: Fit(weights[length], sums[length], spread[length]) for length in totals}
    for length, found in covariances(vectors, weights, lambda length, rows: fits[length].whiten(rows)).items():
        varying = fits[length].explained > 0
        fits[length].identity_error = float(np.abs(found - np.diag(varying.astype(float))).max(initial=0))
    return fits


def whiten_distinct(vectors: DataFrame, fits: dict[int, Fit]) -> DataFrame:
    """``vector`` with ``n``, ``deviation``, ``identity_error`` and its ``components``."""
    names = ["vector", "n", "deviation", "identity_error", "whitened", "explained"]

    def lists(matrix: np.ndarray) -> pa.Array:
        rows, width = matrix.shape
        return pa.ListArray.from_arrays(pa.array(np.arange(rows + 1, dtype=np.int32) * width), pa.array(matrix.ravel()))

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length, rows, matrix in matrices(batch):
                fit = fits[length]
                apart = centred(fit.weight, fit.sums, matrix)
                # Sums of squares wrap around at 64 bits, which leaves those that fit exact.
                too_long = (apart.astype(float) ** 2).sum(1) >= LONGEST
                columns = [
                    batch.column("vector").take(pa.array(rows)),
                    pa.array(np.full(len(rows), fit.weight)),
                    pa.array((apart * apart).sum(1), mask=too_long),
                    pa.array(np.full(len(rows), fit.identity_error)),
                    lists(fit.whiten(matrix)),
                    lists(np.tile(fit.explained, (len(rows), 1))),
                ]
                yield pa.RecordBatch.from_arrays(columns, names=names)

    return vectors.mapInArrow(
        whiten,
        "vector array<long>, n long, deviation long, identity_error double, whitened array<double>, explained array<double>",
    )


def whiten_vectors(rows: DataFrame, by_count: bool = False) -> DataFrame:
    """``vec_id, n, deviation, identity_error, whitened, explained`` for every row of ``vec_id, vector``.

    ``vector`` holds whole numbers (see grid_vector). The fit sees each distinct
    vector once, or as often as it occurs if ``by_count`` is set; ``n`` is that
    number. ``deviation`` is the exact sum over all entries of ``n * entry`` less
    the sum of that entry over the fit, squared; it is null if it passes 64 bits.
    ``whitened`` has the vector's place on up to COMPONENTS principal components
    of falling variance, each scaled to a variance of 1, and ``explained`` their
    shares of the whole variance. ``identity_error`` is the largest difference
    between the whitened vectors' covariance and the identity matrix.

    Vectors of different lengths come from different models and are fitted
    apart. Components without variance give zeros and don't count in the error.
    Rows whose vector is null or holds a null are left out, repeated rows stay,
    and other columns of ``rows`` are ignored.
    """
    rows = rows.select("vec_id", "vector").where(F.col("vector").isNotNull() & ~F.exists("vector", lambda entry: entry.isNull()))
    weight = F.count("*") if by_count else F.lit(1).cast("long")
    vectors = write_stage(rows.groupBy("vector").agg(weight.alias("weight")), "distinct-vectors")
    # Stored before the join, so that adaptive execution can split a vector that many rows share.
    whitened = write_stage(whiten_distinct(vectors, fit_vectors(vectors)), "whitened-vectors")
    return rows.join(whitened, "vector").drop("vector")
