"""Whitening of vectors: uncorrelated components of variance one.

Vectors are rounded down to steps of 1/256, and copies are fitted once. Their centred
scatter is summed over all of them in Spark; what reaches the driver has one number for
each pair of dimensions. There the scatter is split by a Cholesky decomposition that takes the largest remaining
variance first. One-sided Jacobi rotations then make the columns of the triangular factor
orthogonal: their squared norms are the eigenvalues, and the normalised columns the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from consent_analytics.llm.blocks import add_columns, blocks
from consent_analytics.runtime import stored

STEPS = 256
TOLERANCE = 2.0**-50
MOST_SWEEPS = 60


@dataclass
class Whitening:
    """``components`` has a column for each eigenvalue, largest first; ``sums`` are exact."""

    n: int
    sums: np.ndarray
    components: np.ndarray
    eigenvalues: np.ndarray
    trace: float

    def apply(self, stepped: np.ndarray) -> np.ndarray:
        return (stepped - self.sums / max(self.n, 1)) @ (self.components / np.sqrt(self.eigenvalues))


def stepped_vectors(rows: DataFrame, vector: str = "embedding") -> DataFrame:
    """``rows`` with ``stepped``, each entry times ``STEPS`` rounded down to a whole number.

    Rows whose vector is null, empty or holds a null or an entry that is not finite are left out, and so are those
    whose length is not the most common one (of equally common ones the greatest).
    """
    entries = F.col(f"`{vector}`").cast("array<double>")
    sound = (F.size(entries) > 0) & F.forall(entries, lambda c: c.isNotNull() & (F.abs(c) < float("inf")))
    kept = rows.where(F.coalesce(sound, F.lit(False)))
    lengths = kept.groupBy(F.size(f"`{vector}`").alias("length")).count()
    common = lengths.orderBy(F.desc("count"), F.desc("length")).first()
    kept = kept.where(F.size(f"`{vector}`") == (common["length"] if common else 0))
    return kept.withColumn("stepped", F.transform(entries, lambda c: F.floor(c * STEPS).cast("long")))


def _matrix(lists: pa.Array) -> np.ndarray:
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _total(rows: DataFrame, kind: str, sums: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """The sum over all blocks of vectors of what ``sums`` gives for each, as a flat array."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for a, b in blocks(batch.column(0)):
                part = sums(_matrix(batch.column(0).slice(a, b - a))).reshape(-1)
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["place", "value"])

    parts = rows.select("stepped").mapInArrow(run, f"place long, value {kind}")
    found = parts.groupBy("place").agg(F.sum("value").alias("value")).toArrow().sort_by("place")
    return found.column("value").to_numpy()


def cholesky_factor(matrix: np.ndarray) -> np.ndarray:
    """``L`` with ``L @ L.T`` equal to a positive semidefinite matrix; triangular in the order of its pivots."""
    rest, columns = matrix.diagonal().copy(), np.zeros((len(matrix), 0))
    least = rest.max(initial=0) * len(matrix) * np.finfo(float).eps
    for _ in range(len(matrix)):
        pivot = int(rest.argmax())
        if rest[pivot] <= least:
            break
        column = (matrix[:, pivot] - columns @ columns[pivot]) / np.sqrt(rest[pivot])
        columns = np.column_stack([columns, column])
        rest -= column**2
        rest[pivot] = 0
    return columns


def orthogonal_columns(factor: np.ndarray) -> np.ndarray:
    """The columns of ``factor``, rotated in pairs until all are orthogonal; disjoint pairs turn at once."""
    columns = np.column_stack([factor, np.zeros((len(factor), factor.shape[1] % 2))])
    order = np.arange(columns.shape[1])
    for _ in range(MOST_SWEEPS):
        worst = 0.0
        for _ in range(len(order) - 1):
            p, q = order[: len(order) // 2], order[len(order) // 2 :][::-1]
            one, two = columns[:, p], columns[:, q]
            a, b, shared = (one**2).sum(axis=0), (two**2).sum(axis=0), (one * two).sum(axis=0)
            size = np.sqrt(a * b)
            angle = np.divide(np.abs(shared), size, out=np.zeros_like(size), where=size > 0)
            worst = max(worst, angle.max())
            turn = angle > TOLERANCE
            slope = np.divide(b - a, 2 * shared, out=np.zeros_like(size), where=turn)
            tangent = np.where(turn, np.where(slope < 0, -1.0, 1.0) / (np.abs(slope) + np.hypot(1, slope)), 0)
            cosine = 1 / np.hypot(1, tangent)
            columns[:, p] = cosine * (one - tangent * two)
            columns[:, q] = cosine * (tangent * one + two)
            order = np.r_[order[0], np.roll(order[1:], 1)]
        if worst <= TOLERANCE:
            break
    return columns


def fit(stepped: DataFrame, components: int) -> tuple[Whitening, float]:
    """The whitening by the largest ``components`` of the distinct ``stepped`` vectors, and its error.

    The error is the largest entry by which the covariance of the whitened vectors differs
    from the identity. Directions without variance give no component; with no rows, or only equal ones, there is none.
    """
    distinct = stored(stepped.select("stepped").distinct(), "whitening")
    totals = _total(distinct, "long", lambda x: np.r_[len(x), x.sum(axis=0)])
    if not len(totals):
        return Whitening(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0), 0.0
    n, sums = int(totals[0]), totals[1:]
    # Whole numbers near the means keep the products exact; what is left of the means is small.
    middle = np.rint(sums / n).astype(np.int64)

    def scatter(x: np.ndarray) -> np.ndarray:
        centred = (x - middle).astype(np.float64)
        return centred.T @ centred

    left = (sums - n * middle) / n
    covariance = _total(distinct, "double", scatter).reshape(len(sums), -1) / n - np.outer(left, left)
    columns = orthogonal_columns(cholesky_factor(covariance))
    values = (columns**2).sum(axis=0)
    largest = np.argsort(-values, kind="stable")[:components]
    largest = largest[values[largest] > 0]
    found = Whitening(n, sums, columns[:, largest] / np.sqrt(values[largest]), values[largest], float(covariance.trace()))
    if not len(largest):
        return found, 0.0

    def products(x: np.ndarray) -> np.ndarray:
        white = np.column_stack([found.apply(x), np.ones(len(x))])
        return white.T @ white

    moments = _total(distinct, "double", products).reshape(len(largest) + 1, -1) / n
    error = moments[:-1, :-1] - np.outer(moments[-1, :-1], moments[-1, :-1]) - np.eye(len(largest))
    return found, float(np.abs(error).max())


def whitened(stepped: DataFrame, whitening: Whitening) -> DataFrame:
    """``stepped`` rows with ``whitened``, one number per component, and ``deviation``.

    ``deviation`` is the exact sum over dimensions of ``(n * entry - sum) ** 2``, n and the sums
    being those of the fitted vectors.
    """
    new = T.StructType().add("whitened", T.ArrayType(T.DoubleType())).add("_square", T.LongType()).add("_along", T.LongType())

    def start():
        def of_block(lists: pa.Array) -> list[pa.Array]:
            x = _matrix(lists)
            white = whitening.apply(x)
            places = np.arange(len(x) + 1, dtype=np.int32) * white.shape[1]
            return [pa.ListArray.from_arrays(pa.array(places), pa.array(white.reshape(-1))), pa.array((x * x).sum(axis=1)), pa.array(x @ whitening.sums)]

        return of_block

    n, own = Decimal(whitening.n), sum(int(s) ** 2 for s in whitening.sums)
    deviation = F.col("_square").cast("decimal(20,0)") * F.lit(n * n) - F.col("_along").cast("decimal(20,0)") * F.lit(2 * n)
    made = add_columns(stepped, F.col("stepped"), new, start)
    return made.withColumn("deviation", deviation + F.lit(Decimal(own))).drop("_square", "_along")
