"""Integrity audits: the declared constraints of the star, checked table-wide.

Each audit returns the violations; an empty result means the constraint
holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def duplicate_keys(df: DataFrame, table: str, key: str) -> DataFrame:
    """Non-null key values occurring in more than one row, with their row counts."""
    return (df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("row_count"))
              .where(F.col("row_count") > 1)
              .select(F.lit(table).alias("table_name"), F.lit(key).alias("key_column"),
                      F.col(key).cast("string").alias("key_value"), "row_count"))


def missing_required(df: DataFrame, id_columns: list[str], required: list[str]) -> DataFrame:
    """One row per (row, required column that is NULL)."""
    flags = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in required])
    return (df.select(*id_columns, F.explode(F.filter(flags, lambda v: v.isNotNull()))
                      .alias("column_name")))


def summarize(violations: DataFrame, audit: str, subject: str, count_col: str) -> DataFrame:
    """Scorecard row: distinct violating values and the rows carrying them."""
    return violations.agg(
        F.count(F.lit(1)).alias("violations"),
        F.coalesce(F.sum(count_col), F.lit(0)).cast("bigint").alias("affected_rows")).select(
        F.lit(audit).alias("audit"), F.lit(subject).alias("subject"),
        "violations", "affected_rows")
