"""Forecast monthly revenue per channel from earlier months.

Revenue here is strongly seasonal (it rises through the summer and falls in
winter), so the forecast is seasonal-naive with growth: the same month one
year earlier, scaled by the channel's year-over-year growth over the last
twelve observed months (each month compared with the same month a year
before). A channel without last year's month falls back to the mean of its
last three observed months. Predictions are never negative.

Everything runs on the monthly totals (one row per channel and month), which
stay small however large the fact is; only the totalling touches the fact, once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendsight.plans.wide import WideSource
from spendsight.session import checkpoint_dir


def _index(year: int, month: int) -> int:
    return year * 12 + month - 1


def monthly_channel_revenue(src: WideSource) -> DataFrame:
    """Revenue per channel and month, counted from year 0, stored for repeated use.

    Records without a date form a month of their own, NULL, so that every channel appears.
    """
    checkpoint_dir(src.fact.sparkSession)
    totals = src.rollup(["channel", "year", "month"], sums=["revenue"], undated=True)
    return totals.select("channel", (F.col("year") * 12 + F.col("month") - 1).alias("m"),
                         "revenue").checkpoint()


def forecast_revenue(src: WideSource, last_year: int = 2025, last_month: int = 9,
                     horizon: int = 3) -> DataFrame:
    """Predicted revenue per channel for the ``horizon`` months after the cutoff.

    Only months up to ``last_year``-``last_month`` are used.
    """
    cut = _index(last_year, last_month)
    monthly = monthly_channel_revenue(src)
    train = monthly.where(F.col("m") <= cut)
    recent = train.where(F.col("m") > cut - 12)
    year_before = train.select("channel", (F.col("m") + 12).alias("m"),
                               F.col("revenue").alias("before"))
    growth = (recent.join(year_before, ["channel", "m"])
                    .groupBy("channel")
                    .agg(F.try_divide(F.sum("revenue"), F.sum("before")).alias("growth")))
    level = (train.where(F.col("m") > cut - 3).groupBy("channel")
                  .agg(F.avg("revenue").alias("level")))
    steps = F.array(*[F.lit(h) for h in range(1, horizon + 1)])
    targets = (monthly.select("channel").distinct()
               .select("channel", F.explode(steps).alias("_step"))
               .select("channel", (F.lit(cut) + F.col("_step")).alias("m")))
    same_month = train.select("channel", (F.col("m") + 12).alias("m"),
                              F.col("revenue").alias("seasonal"))
    predicted = (targets.join(same_month, ["channel", "m"], "left")
                        .join(growth, "channel", "left")
                        .join(level, "channel", "left"))
    # Totals stay exact decimals until here, so the result does not depend on
    # the order in which partial sums arrive.
    value = F.coalesce((F.col("seasonal") * F.coalesce(F.col("growth"), F.lit(1))).cast("double"),
                       F.col("level").cast("double"), F.lit(0.0))
    return (predicted.select(
                "channel", (F.floor(F.col("m") / 12)).cast("int").alias("year"),
                (F.col("m") % 12 + 1).cast("int").alias("month"),
                F.greatest(value, F.lit(0.0)).alias("predicted_revenue"))
            .orderBy("channel", "year", "month"))


def weighted_absolute_percentage_error(predicted: DataFrame, actual: DataFrame) -> float:
    """Sum of |predicted - actual| over the sum of actual; missing actuals count as 0."""
    joined = predicted.join(actual, ["channel", "year", "month"], "left").select(
        F.abs(F.col("predicted_revenue") - F.coalesce(F.col("revenue"), F.lit(0.0))).alias("e"),
        F.coalesce(F.col("revenue"), F.lit(0.0)).alias("a"))
    row = joined.agg(F.sum("e").alias("e"), F.sum("a").alias("a")).first()
    return float(row["e"]) / float(row["a"]) if row["a"] else float("inf")
