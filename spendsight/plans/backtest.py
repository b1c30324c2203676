"""Backtest of monthly revenue models, each month with only what had arrived before it began.

A delivery is the known state of its record from its arrival until the next one. So one pass
totals revenue by the first and last forecast month that a delivery holds for, and only these
totals are repeated per forecast month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendsight.plans.wide import TOTAL, wide_rows
from spendsight.session import checkpoint_dir

FIRST, LAST = 2025 * 12, 2025 * 12 + 11


def _month(day: str | Column) -> Column:
    return F.year(day) * 12 + F.month(day) - 1


def known_revenue(ad_performance: DataFrame, campaigns: DataFrame, channels: DataFrame) -> DataFrame:
    """Revenue per series and activity month ``m`` as known when each month ``asked`` begins.

    ``asked`` is NULL for what is known today. Stored, since models and actuals both read it.
    """
    checkpoint_dir(ad_performance.sparkSession)
    deliveries = ad_performance.dropDuplicates(["performance_id", "loaded_at"])
    order = Window.partitionBy("performance_id").orderBy("loaded_at")
    # the first month that begins after an arrival; one exactly at its start comes too late for it
    held = deliveries.withColumns({"since": _month("loaded_at") + 1, "until": _month(F.lead("loaded_at").over(order))})
    totals = wide_rows(held).groupBy(
        "campaign_id", "channel_id", "region", _month("date").alias("m"),
        F.greatest("since", F.lit(FIRST)).alias("since"), F.col("until").isNull().alias("current"),
        F.least(F.coalesce("until", F.lit(LAST)), F.lit(LAST)).alias("until")).agg(F.sum("revenue").alias("revenue"))
    asked = F.when(F.col("since") <= F.col("until"), F.sequence("since", "until")).otherwise(F.array().cast("array<int>"))
    today = F.when(F.col("current"), F.array(F.lit(None).cast("int"))).otherwise(F.array().cast("array<int>"))
    return (totals.join(campaigns.select("campaign_id"), "campaign_id", "left_semi")
            .join(channels.select("channel_id", "channel"), "channel_id")
            .select("channel", F.col("region").alias("region_name"), "m", "revenue", F.explode(F.concat(asked, today)).alias("asked"))
            .groupBy("channel", "region_name", "m", "asked")
            .agg(F.coalesce(F.sum("revenue"), F.lit(0)).cast(TOTAL).alias("revenue")).checkpoint())


def forecast_backtest(known: DataFrame) -> DataFrame:
    """Predicted and actual revenue per model, series and month of 2025, with the models' ranks.

    * ``last_month``: the month before again;
    * ``quarter_mean``: the mean of the three months before;
    * ``seasonal_share``: the series' last twelve months, times the share that this calendar
      month had in all series' last twelve months.
    """
    series = known.where(F.col("asked").isNull()).select("channel", "region_name").distinct()
    grid = series.withColumn("asked", F.explode(F.sequence(F.lit(FIRST), F.lit(LAST))))
    back = F.col("asked") - F.col("m")
    revenue = F.col("revenue").cast("double")
    within = lambda first, last: F.coalesce(F.sum(F.when(back.between(first, last), revenue)), F.lit(0.0))
    past = known.groupBy("channel", "region_name", "asked").agg(
        within(1, 1).alias("last_month"), (within(1, 3) / 3).alias("quarter_mean"), within(1, 12).alias("year"))
    season = known.groupBy("asked").agg(
        F.coalesce(F.try_divide(within(12, 12), within(1, 12)), F.lit(1 / 12)).alias("share"))
    actual = known.where(F.col("asked").isNull()).select("channel", "region_name", F.col("m").alias("asked"), F.col("revenue").alias("actual"))
    keys = ["channel", "region_name", "asked"]
    models = {"last_month": F.col("last_month"), "quarter_mean": F.col("quarter_mean"),
              "seasonal_share": F.col("year") * F.col("share")}
    rows = grid.join(past, keys, "left").join(season, "asked", "left").join(actual, keys, "left").select(
        *keys, F.coalesce("actual", F.lit(0)).cast(TOTAL).alias("actual"),
        F.inline(F.array(*[F.struct(F.lit(n).alias("model"), F.greatest(F.coalesce(p, F.lit(0.0)), F.lit(0.0)).alias("predicted"))
                           for n, p in models.items()])))
    errors = rows.groupBy("model").agg(F.sum(F.abs(F.col("predicted") - F.col("actual").cast("double"))).alias("error"))
    # One row per model.
    ranks = errors.select("model", F.row_number().over(Window.orderBy("error", "model")).alias("model_rank"))
    return rows.join(F.broadcast(ranks), "model").select(
        "model", "channel", "region_name", F.floor(F.col("asked") / 12).cast("int").alias("year"),
        (F.col("asked") % 12 + 1).cast("int").alias("month"), "predicted", "actual", "model_rank")
