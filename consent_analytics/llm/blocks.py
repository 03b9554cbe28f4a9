"""Adding columns computed from whole texts, one bounded block of rows at a time."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BLOCK_BYTES = 2_000_000
BLOCK_ROWS = 1 << 14


class Shared:
    """A value sent to every executor once, classes included, so that workers need not have this package."""

    def __init__(self, spark: SparkSession, value: object):
        self.sent = spark.sparkContext.broadcast(cloudpickle.dumps(value))

    @property
    def value(self) -> object:
        """A fresh copy; read it once per task."""
        return cloudpickle.loads(self.sent.value)


def blocks(values: pa.Array) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``BLOCK_ROWS`` rows and ``BLOCK_BYTES`` of text or list items.

    A longer value is a range of its own.
    """
    lists = pa.types.is_list(values.type)
    sizes = pc.list_value_length(values) if lists else pc.binary_length(values)
    ends = np.cumsum(pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    start = 0
    while start < len(ends):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + BLOCK_BYTES, side="right")))
        stop = min(stop, start + BLOCK_ROWS)
        yield start, stop
        start = stop


def add_columns(
    df: DataFrame, value: str | Column, new: T.StructType, start: Callable[[], Callable[[pa.Array], list[pa.Array]]]
) -> DataFrame:
    """``df`` with the columns ``new``, computed from one value of each row.

    ``value`` is the name of a text column, whose nulls read as empty, or an
    expression without nulls. ``start`` runs once per task and returns the
    function from a block of values to one array per new column. Columns of ``df`` with the
    name of a new one are replaced.
    """
    if isinstance(value, str):
        value = F.coalesce(F.col(f"`{value}`").cast("string"), F.lit(""))
    kept = [c for c in df.columns if c.lower() not in {name.lower() for name in new.names}]
    source = df.select(value.alias("_value"), *[F.col(f"`{c}`") for c in kept])
    schema = T.StructType([df.schema[c] for c in kept] + list(new))
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for a, b in blocks(batch.column(0)):
                made = compute(batch.column(0).slice(a, b - a))
                rest = [column.slice(a, b - a) for column in batch.columns[1:]]
                yield pa.RecordBatch.from_arrays(rest + made, names=names)

    return source.mapInArrow(run, schema)
