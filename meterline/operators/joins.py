"""Joins with a size-checked broadcast.

A broadcast copies one side to every executor, so it is used only when that side's size
has been measured and found under a limit; otherwise the join shuffles both sides and
adaptive execution splits skewed partitions (a hot user id holding a large share of the
events) across tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest dimension side, in bytes of its projected rows, that is broadcast.
DEFAULT_BROADCAST_MAX_BYTES = 256 * 1024 * 1024
_ROW_OVERHEAD = 24


def _width(field: T.StructField):
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.StringType, T.BinaryType)):
        return F.coalesce(F.octet_length(c), F.lit(0)) + F.lit(8)
    if isinstance(field.dataType, (T.IntegerType, T.FloatType, T.DateType)):
        return F.lit(4)
    if isinstance(field.dataType, (T.BooleanType, T.ByteType, T.ShortType)):
        return F.lit(2)
    return F.lit(8)


def measured_bytes(df: DataFrame) -> int:
    """Exact payload size of a (small) DataFrame's rows: one aggregation pass over it."""
    size = F.lit(_ROW_OVERHEAD)
    for field in df.schema.fields:
        size = size + _width(field)
    total = df.agg(F.sum(size.cast("long")).alias("b")).first()["b"]
    return int(total or 0)


def broadcast_if_small(df: DataFrame, max_bytes: int = DEFAULT_BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark `df` for broadcast when its measured size is at most `max_bytes`."""
    if max_bytes > 0 and measured_bytes(df) <= max_bytes:
        return F.broadcast(df)
    return df
