"""Dense 1..N numbering in a global order without a single-partition window.

``row_number()`` over an unpartitioned window pulls every row into one task.
Here rows are range-partitioned on the order, sorted within each range, and
checkpointed to the shared checkpoint folder so partition contents are fixed
even if executors are lost and tasks rerun. One small job then counts the rows
of each partition; the running offsets (one number per partition, so bounded
by the partition count, not the data) become a literal array, and each row's
number is its partition's offset plus its position inside the partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendsight.session import checkpoint_dir

_POSITION_BITS = 33  # monotonically_increasing_id keeps the position in its low 33 bits


@dataclass(frozen=True)
class Numbered:
    """A numbered DataFrame, its row count and (when measured) its data bytes."""

    df: DataFrame
    rows: int
    bytes: int | None = None


def number_rows(df: DataFrame, order: list[str | Column], name: str = "row_number",
                start: int = 1) -> Numbered:
    """Add ``name`` numbering rows ``start, start+1, ...`` in ``order``.

    Ties in ``order`` are numbered in an arbitrary but fixed order; give a
    total order for a reproducible result.
    """
    checkpoint_dir(df.sparkSession)
    ordered = (df.repartitionByRange(*order)
                 .sortWithinPartitions(*order)
                 .withColumn("_part", F.spark_partition_id())
                 .withColumn("_pos", F.monotonically_increasing_id()))
    fixed = ordered.checkpoint(eager=True)
    counts = {r["_part"]: r["n"] for r in
              fixed.groupBy("_part").agg(F.count(F.lit(1)).alias("n")).collect()}
    parts = max(counts) + 1 if counts else 0
    offsets, running = [], 0
    for p in range(parts):
        offsets.append(running)
        running += counts.get(p, 0)
    if parts == 0:
        numbered = fixed.withColumn(name, F.lit(None).cast("long"))
    else:
        offset = F.element_at(F.array(*[F.lit(o).cast("long") for o in offsets]),
                              F.col("_part") + 1)
        position = F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), _POSITION_BITS)
        numbered = fixed.withColumn(name, offset + position + F.lit(start).cast("long"))
    return Numbered(numbered.drop("_part", "_pos"), running)


def number_labels(labels: DataFrame, label: str, key: str) -> Numbered:
    """Number the distinct non-null values of ``label`` 1..n in code-point order.

    Spark compares strings by their UTF-8 bytes, which is Unicode code-point
    Spark compares strings by their UTF-8 bytes, which is Unicode code-point
    order. The key is an ``int``, as dimension keys are. The distinct labels
    are materialized once in the checkpoint folder, where their bytes are
    measured too.
    """
    distinct = labels.select(label).where(F.col(label).isNotNull()).distinct()
    numbered = number_rows(distinct, [label], name=key)
    nbytes = numbered.df.agg(F.sum(F.octet_length(label) + 12)).first()[0] or 0
    return Numbered(numbered.df.select(F.col(key).cast("int").alias(key), label), numbered.rows, int(nbytes))


def running_total(df: DataFrame, order: list[Column], amount: str, name: str) -> DataFrame:
    """Add ``name``, the total of ``amount`` up to and with each row in ``order``, a total order.

    Rows are ranged by the order, so each range needs only the total of those before it.
    """
    checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()
    # One row per range: bounded by the partition count, not the data.
    sums = ranged.groupBy("_part").agg(F.sum(amount).alias("_sum"))
    before = sums.withColumn("_before", F.sum("_sum").over(Window.orderBy("_part")) - F.col("_sum")).drop("_sum")
    inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (ranged.join(F.broadcast(before), "_part")
            .withColumn(name, F.col("_before") + F.sum(amount).over(inside)).drop("_part", "_before"))
