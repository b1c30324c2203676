"""Broadcast a join side only after measuring it.

A broadcast copies a table to every executor, so it is only safe for a side
whose size has been checked. ``broadcast_if_small`` measures the side with one
aggregation job (row count and an upper bound on its bytes) and returns it
hinted for broadcast only under the limit; otherwise the join is left to
Spark, which shuffles both sides (and, with adaptive execution, may still
broadcast from runtime statistics or split skewed partitions).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, MapType, StringType, StructType

# Largest side, in bytes of column data, that is broadcast without asking Spark.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024


def _width(value: Column, kind: DataType) -> Column:
    """Upper bound on the bytes of a value, with all that it holds."""
    if isinstance(kind, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)).cast("long") + F.lit(8)
    if isinstance(kind, StructType):
        return sum((_width(value.getField(f.name), f.dataType) for f in kind.fields), F.lit(16).cast("long"))
    if isinstance(kind, ArrayType):
        held = F.aggregate(value, F.lit(0).cast("long"), lambda total, x: total + _width(x, kind.elementType))
        return F.coalesce(held, F.lit(0)) + F.lit(16)
    if isinstance(kind, MapType):
        return (_width(F.map_keys(value), ArrayType(kind.keyType))
                + _width(F.map_values(value), ArrayType(kind.valueType)))
    return F.lit(16).cast("long")


def measured_bytes(df: DataFrame) -> int:
    """Upper bound on the bytes of column data in ``df`` (one small job)."""
    row = sum((_width(F.col(f"`{f.name}`"), f.dataType) for f in df.schema.fields), F.lit(0).cast("long"))
    total = df.agg(F.sum(row).alias("b")).first()["b"]
    return int(total or 0)


def broadcast_if_small(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    return F.broadcast(df) if measured_bytes(df) <= limit_bytes else df
