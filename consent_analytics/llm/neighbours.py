"""Nearest neighbours by largest inner product along several Hilbert curves.

Every curve orders the vectors by a space-filling curve through a few projected
dimensions, shifted by a random amount, and is cut into blocks of equal size.
Vectors that are close lie close on at least one of the curves. A query searches
its own block and its neighbours on every curve; what it finds is merged and
ranked by the exact inner product of the original vectors.

Vectors without clear clusters have neighbours all over a curve, so a query must
see a fixed share of each, ``(2 * REACH + 1) / BLOCKS``, whatever the number of
vectors. Small tables have fewer blocks, of ``BLOCK_VECTORS`` or more, and are
searched whole if they have less than ``2 * REACH + 2`` of them. Blocks are split into parts of bounded size, which run as tasks of
their own.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from consent_analytics.llm.blocks import Shared, add_columns

CURVES, DIMENSIONS, BITS = 5, 8, 4
BLOCKS, REACH = 20, 4
SAMPLE_VECTORS = 20_000
PART_VECTORS = 10_000
BLOCK_VECTORS = 100


def hilbert_keys(places: np.ndarray, bits: int) -> np.ndarray:
    """Position on the Hilbert curve of points with whole coordinates below ``2 ** bits``.

    From the highest bit down, each axis whose bit is set turns the curve inside
    its half of space; the turned coordinates in Gray code give the position.
    """
    x = places.T.astype(np.int64).copy()
    for level in reversed(range(1, bits)):
        low = (1 << level) - 1
        for axis in range(len(x)):
            upper = (x[axis] >> level) & 1 == 1
            swap = np.where(upper, 0, (x[0] ^ x[axis]) & low)
            x[0] ^= np.where(upper, low, swap)
            x[axis] ^= swap
    for axis in range(1, len(x)):
        x[axis] ^= x[axis - 1]
    flip = np.zeros(x.shape[1], np.int64)
    for level in range(1, bits):
        flip ^= np.where((x[-1] >> level) & 1 == 1, (1 << level) - 1, 0)
    x ^= flip
    key = np.zeros(x.shape[1], np.int64)
    for level in reversed(range(bits)):
        for axis in range(len(x)):
            key = key << 1 | (x[axis] >> level) & 1
    return key


@dataclass
class Curves:
    """The projections, shifts and block boundaries of all curves, fitted on a sample."""

    longest: float
    turns: np.ndarray
    low: np.ndarray
    high: np.ndarray
    shifts: np.ndarray
    cuts: list[np.ndarray]

    @classmethod
    def fit(cls, sample: np.ndarray, longest: float, blocks: int) -> Curves:
        random = np.random.default_rng(7)
        size, wanted = sample.shape[1] + 1, CURVES * DIMENSIONS
        turns = [np.linalg.qr(random.normal(size=(size, size)))[0] for _ in range(-(-wanted // size))]
        turns = np.concatenate(turns, axis=1)[:, :wanted]
        curves = cls(longest, turns, np.zeros(wanted), np.ones(wanted), random.random(wanted), [])
        seen = curves.extended(sample, False) @ turns
        curves.low, curves.high = np.quantile(seen, [0.001, 0.999], axis=0)
        keys = curves.keys(sample, False)
        curves.cuts = [np.quantile(k, np.arange(1, blocks) / blocks, method="nearest") for k in keys]
        return curves

    def extended(self, vectors: np.ndarray, queries: bool) -> np.ndarray:
        """Vectors with one more dimension that makes all equally long, so that the nearest have the largest product."""
        length = np.sqrt((vectors**2).sum(axis=1))
        if queries:
            return np.column_stack([vectors * (self.longest / length)[:, None], np.zeros(len(vectors))])
        return np.column_stack([vectors, np.sqrt(np.maximum(self.longest**2 - length**2, 0))])

    def keys(self, vectors: np.ndarray, queries: bool) -> list[np.ndarray]:
        place = (self.extended(vectors, queries) @ self.turns - self.low) / np.maximum(self.high - self.low, 1e-12)
        place = np.clip((place + self.shifts) / 2, 0, 1 - 1e-9) * (1 << BITS)
        return [hilbert_keys(part.astype(np.int64), BITS) for part in np.split(place, CURVES, axis=1)]

    def blocks(self, vectors: np.ndarray, queries: bool) -> np.ndarray:
        keys = self.keys(vectors, queries)
        return np.column_stack([np.searchsorted(c, k, side="left") for c, k in zip(self.cuts, keys, strict=True)])


def _matrix(vectors: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


def _with_blocks(rows: DataFrame, curves, size: int, queries: bool) -> DataFrame:
    def start():
        fitted = curves.value

        def compute(vectors: pa.Array) -> list[pa.Array]:
            found = fitted.blocks(_matrix(vectors, size), queries)
            places = np.arange(len(found) + 1, dtype=np.int32) * CURVES
            return [pa.ListArray.from_arrays(pa.array(places), pa.array(found.reshape(-1).astype(np.int32)))]

        return compute

    return add_columns(rows, F.col("vector"), T.StructType().add("blocks", T.ArrayType(T.IntegerType())), start)


def _best(queries: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """Row of the query, row of the vector and exact product of the ``k`` best of each query."""
    rows, found, scores = [], [], []
    for start in range(0, len(queries), 256):
        some = queries[start : start + 256]
        rough = some @ vectors.T
        k_th = np.partition(rough, -k, axis=1)[:, -k] if rough.shape[1] > k else np.full(len(some), -np.inf)
        row, column = np.nonzero(rough >= (k_th - 1e-9 * np.maximum(1, np.abs(k_th)))[:, None])
        exact = np.einsum("ij,ij->i", some[row], vectors[column])
        order = np.lexsort([ids[column], -exact, row])
        row, column, exact = row[order], column[order], exact[order]
        first = np.searchsorted(row, np.arange(len(some)))
        keep = np.arange(len(row)) - first[row] < k
        rows.append(row[keep] + start)
        found.append(column[keep])
        scores.append(exact[keep])
    return np.concatenate(rows), np.concatenate(found), np.concatenate(scores)


def _part(parts: int) -> Column:
    return F.pmod(F.xxhash64("id"), F.lit(parts)).cast("int")


def _every(parts: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))


def nearest(rows: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The ``k`` nearest rows of every query row: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``is_query`` picks the queries among ``rows``; a row is not its own neighbour.
    The score is the inner product in double precision, ties go to the smaller
    id. Rows without an id take no part, nor do vectors that are null, zero,
    shorter or longer than most, or hold a null or non-finite value. Of equal
    vectors only the first ``k + 1`` ids can be among the nearest, so only these
    are searched. Repeated rows count once.
    """
    spark = rows.sparkSession
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = (
        rows.select(F.col(f"`{id_col}`").cast("long").alias("id"), F.col(f"`{vector}`").cast("array<double>").alias("vector"), is_query.alias("asks"))
        .dropna(subset=["id", "vector"])
        .where(sound & F.exists("vector", lambda x: x != 0))
    )
    square = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x * x)
    found = usable.groupBy(F.size("vector").alias("size")).agg(
        F.count(F.lit(1)).alias("n"), F.count_if("asks").alias("asking"), F.max(square).alias("square")
    )
    most = found.orderBy(F.desc("n"), "size").first()
    names = "query_id long, rank int, vec_id long, score double"
    if most is None or not most["asking"]:
        return spark.createDataFrame([], names)
    size = most["size"]
    usable = usable.where(F.size("vector") == size)
    step = max(1, most["n"] // SAMPLE_VECTORS)
    sample = usable.where(F.pmod(F.xxhash64("id"), F.lit(step)) == 0).select("vector").toArrow()["vector"]
    if not len(sample):
        sample = usable.select("vector").limit(1).toArrow()["vector"]
    blocks = min(BLOCKS, -(-most["n"] // BLOCK_VECTORS))
    curves = Shared(spark, Curves.fit(_matrix(sample, size), float(np.sqrt(most["square"])), blocks))

    row_parts = -(-most["n"] // (BLOCKS * PART_VECTORS))
    query_parts = -(-most["asking"] * (2 * REACH + 1) // (BLOCKS * PART_VECTORS))
    same = Window.partitionBy("vector").orderBy("id")
    candidates = usable.select("id", "vector").withColumn("n", F.row_number().over(same)).where(F.col("n") <= k + 1)
    candidates = (
        _with_blocks(candidates.drop("n"), curves, size, False)
        .select("id", "vector", F.posexplode("blocks").alias("curve", "block"), _part(row_parts).alias("row_part"))
        .select("*", _every(query_parts).alias("query_part"))
    )
    first = F.greatest(F.least(F.col("middle") - REACH, F.lit(blocks - 1 - 2 * REACH)), F.lit(0))
    last = F.least(first + 2 * REACH, F.lit(blocks - 1))
    queries = (
        _with_blocks(usable.where("asks").select("id", "vector"), curves, size, True)
        .select("id", "vector", F.posexplode("blocks").alias("curve", "middle"), _part(query_parts).alias("query_part"))
        .select("*", F.explode(F.sequence(first, last)).alias("block"))
        .select("id", "vector", "curve", "block", "query_part", _every(row_parts).alias("row_part"))
    )

    def search(left: pa.Table, right: pa.Table) -> pa.Table:
        ids, asked = right["id"].to_numpy(), left["id"].to_numpy()
        if len(ids) and len(asked):
            row, column, score = _best(_matrix(left["vector"], size), _matrix(right["vector"], size), ids, k + 1)
        else:
            row = column = np.empty(0, np.int64)
            score = np.empty(0)
        return pa.table({"query_id": asked[row], "vec_id": ids[column], "score": score})

    cell = ["curve", "block", "row_part", "query_part"]
    matches = queries.groupBy(*cell).cogroup(candidates.groupBy(*cell)).applyInArrow(search, "query_id long, vec_id long, score double")
    merged = matches.where("query_id != vec_id").groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return merged.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
