"""Shards that each hold the same mixture of sources.

Rows of a source are shuffled by a seeded hash and ranked. A row's rank as a
fraction of its source's size says how far through the source it stands, so
sorting all rows by that fraction interleaves the sources in proportion, and any
stretch of the sorted rows has the mixture of the whole. The stretches of equal
length are the shards.

No source is ranked in one task: rows fall into narrow ranges of the sort value,
which are counted, and only the rows of one range are ranked together.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from consent_analytics.runtime import stored

RANGE_ROWS = 20_000


def _ranked(rows: DataFrame, group: list[str], value: str, ties: list[str], ranges: int, name: str) -> DataFrame:
    """``rows`` with their place from 0 among all rows of the group, by ``value`` (from 0 to 1)."""
    rows = rows.withColumn("_range", F.least(F.floor(F.col(value) * ranges), F.lit(ranges - 1)))
    counts = rows.groupBy(*group, "_range").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    same = Window.partitionBy(*group, "_range").orderBy(value, *ties)
    return (
        rows.join(counts, [*group, "_range"])
        .withColumn(name, F.col("_before") + F.row_number().over(same) - 1)
        .drop("_range", "_before")
    )


def interleaved_shards(rows: DataFrame, source: str, key: str, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``, its place in the shard from 0.

    Shard sizes differ by one row at most, and every source is spread evenly over
    the shards. Rows without a source are a source of their own. ``key`` tells rows
    apart in the shuffle; rows that repeat it share its place in the order. Input
    columns named ``shard`` or ``slot`` are replaced.
    """
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    shuffled = F.xxhash64(F.lit(seed), F.col(f"`{key}`")) / F.lit(2.0**64) + 0.5
    inner = stored(
        rows.select(
            F.struct([F.col(f"`{c}`") for c in kept]).alias("row"),
            F.xxhash64(F.col(f"`{source}`").isNull(), F.col(f"`{source}`")).alias("source"),
            shuffled.alias("shuffled"),
        ),
        "shards",
    )
    sizes = inner.groupBy("source").agg(F.count(F.lit(1)).alias("size"))
    total = inner.count()
    ranges = max(1, -(-total // RANGE_ROWS))
    placed = _ranked(inner, ["source"], "shuffled", [], ranges, "rank").join(sizes, "source")
    # Each source starts at its own point of the first step, or all sources of one row would stand in the middle.
    start = F.xxhash64("source") / F.lit(2.0**64) + 0.5
    placed = placed.withColumn("fraction", (F.col("rank") + start) / F.col("size")).drop("size", "rank")
    ordered = _ranked(
        stored(placed.withColumn("all", F.lit(0)), "shards"), ["all"], "fraction", ["source", "shuffled"], ranges, "place"
    )
    return _cut(ordered, shards, total).select("row.*", "shard", "slot")


def _cut(ordered: DataFrame, shards: int, total: int) -> DataFrame:
    """The first shards take one row more where the rows do not divide evenly."""
    small, more = divmod(total, shards)
    border = more * (small + 1)
    place = F.col("place")
    early = place < border
    late = place - border
    return ordered.withColumns(
        {
            "shard": F.when(early, F.expr(f"place div {small + 1}"))
            .otherwise(F.lit(more) + F.expr(f"(place - {border}) div {max(small, 1)}"))
            .cast("int"),
            "slot": F.when(early, place % (small + 1)).otherwise(late % max(small, 1)).cast("long"),
        }
    )


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write each shard as one folder ``shard=<n>`` of Parquet files, its rows by slot."""
    ordered = sharded.repartition("shard").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(path)
