"""Running totals kept up to date from signed changes.

Each batch adds its changes to the stored totals. Every measure also carries a signed
count of its non-null values, so a total is NULL exactly when no counted record has a
value, as a plain SQL sum is. Changes are summed per key before they meet the stored
totals, so a busy campaign shrinks inside each task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from spendsight.streaming.deliveries import Fold

TOTAL_MONEY = DecimalType(22, 2)
MONEY_MEASURES = ("cost", "revenue")


def _total_type(measure: str):
    return TOTAL_MONEY if measure in MONEY_MEASURES else "bigint"


def running_totals(keys: list[str], measures: list[str]) -> Fold:
    """Adds a batch's changes to the totals per ``keys`` (NULL is a group of its own)."""
    def fold(previous: DataFrame | None, changes: DataFrame) -> DataFrame:
        sign = F.col("sign")
        partial = changes.select(
            *keys, sign.cast("bigint").alias("records"),
            *[F.when(sign > 0, F.col(m)).otherwise(-F.col(m)).cast(_total_type(m)).alias(m)
              for m in measures],
            *[F.when(F.col(m).isNotNull(), sign).otherwise(0).cast("bigint").alias(f"{m}_values")
              for m in measures])
        if previous is not None:
            partial = previous.unionByName(partial)
        return partial.groupBy(*keys).agg(
            F.sum("records").alias("records"),
            *[F.sum(m).cast(_total_type(m)).alias(m) for m in measures],
            *[F.sum(f"{m}_values").alias(f"{m}_values") for m in measures])

    return fold


campaign_totals = running_totals(["campaign_id"], ["cost", "revenue", "clicks", "enrollments"])


def daily_channel_totals(previous: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Totals per activity day and channel; records without a date are left out."""
    fold = running_totals(["date", "channel_id"],
                          ["impressions", "clicks", "enrollments", "cost", "revenue"])
    return fold(previous, changes.where(F.col("date").isNotNull()))


def current_totals(stored: DataFrame) -> DataFrame:
    """Stored totals of the keys that still have records, without the helper counts."""
    helpers = [c for c in stored.columns if c.endswith("_values")]
    measures = [c.removesuffix("_values") for c in helpers]
    return (stored.where(F.col("records") > 0)
            .withColumns({m: F.when(F.col(f"{m}_values") > 0, F.col(m)) for m in measures})
            .drop(*helpers))
