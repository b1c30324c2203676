"""Budget alerts: one alert per campaign when streamed spend first passes a share
of its total scheduled budget.

The stored result holds each campaign's spend so far and its alert, if it has one. The alert
time is the first delivery time at which the running spend exceeds the threshold, and an
alert stays as it was first raised.

A batch's changes are first summed per campaign. Only a campaign without an alert whose
spend and rises together exceed the threshold can get one. Its changes are summed per hour,
and single delivery times are looked at only in the hours in which the spend may first have
passed. So few rows are dealt out, however busy a campaign is.
"""

from __future__ import annotations

from collections.abc import Callable
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendsight.operators.broadcast import broadcast_if_small
from spendsight.session import checkpoint_dir
from spendsight.streaming.deliveries import Fold
from spendsight.streaming.totals import TOTAL_MONEY


def total_budgets(campaigns: DataFrame) -> DataFrame:
    """Per campaign: budget per day times inclusive scheduled days; positive only."""
    days = F.datediff("end_date", "start_date") + 1
    return (campaigns.select("campaign_id", (F.col("budget") * days).cast(TOTAL_MONEY)
                             .alias("total_budget"))
            .where(F.col("total_budget") > 0))


def _first_passed(steps: DataFrame, campaigns: DataFrame, passes: Callable[[Column], Column]) -> DataFrame:
    """When the running spend of each of these campaigns first passed, if it did, as ``raised``."""
    campaign = Window.partitionBy("campaign_id")
    earlier = campaign.orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    # an hour's spend never exceeds its opening and rises; once an hour closes above the threshold, later ones don't matter
    hours = (steps.join(broadcast_if_small(campaigns.select("campaign_id")), "campaign_id", "left_semi")
             .groupBy("campaign_id", "hour").agg(F.sum("change").alias("change"), F.sum("rise").alias("rise"))
             .join(campaigns, "campaign_id")
             .withColumn("opening", F.col("spent") + F.coalesce(F.sum("change").over(earlier), F.lit(0)))
             .withColumn("passed_by", F.min(F.when(passes(F.col("opening") + F.col("change")), F.col("hour")))
                         .over(campaign))
             .where(passes(F.col("opening") + F.col("rise"))
                    & (F.col("passed_by").isNull() | (F.col("hour") <= F.col("passed_by"))))
             .select("campaign_id", "hour", F.col("opening").cast(TOTAL_MONEY).alias("opening"), "total_budget")
             .checkpoint())
    so_far = Window.partitionBy("campaign_id", "hour").orderBy("loaded_at")
    return (steps.join(broadcast_if_small(hours), ["campaign_id", "hour"])
            .groupBy("campaign_id", "hour", "loaded_at", "opening", "total_budget").agg(F.sum("change").alias("change"))
            .withColumn("spent", (F.col("opening") + F.sum("change").over(so_far)).cast(TOTAL_MONEY))
            .where(passes(F.col("spent")))
            .groupBy("campaign_id")
            .agg(F.min(F.struct(F.col("loaded_at").alias("alert_at"), F.col("spent").alias("spent_at_alert"),
                                "total_budget")).alias("raised")))


def budget_alerts(campaigns: DataFrame, min_pct: float = 90) -> Fold:
    """Adds a batch's changes to the spend per campaign and raises new alerts."""
    budgets = total_budgets(campaigns)

    def passes(spent: Column) -> Column:
        return spent * 100 > F.col("total_budget") * F.lit(Decimal(str(min_pct)))

    def fold(previous: DataFrame | None, changes: DataFrame) -> DataFrame:
        spark = changes.sparkSession
        checkpoint_dir(spark)
        if previous is None:
            previous = spark.createDataFrame(
                [], "campaign_id string, spent decimal(22,2), alert struct<alert_at: timestamp, "
                    "spent_at_alert: decimal(22,2), total_budget: decimal(22,2)>")
        cost = F.coalesce("cost", F.lit(0))
        steps = (changes.select("campaign_id", "loaded_at", F.date_trunc("hour", "loaded_at").alias("hour"),
                                F.when(F.col("sign") > 0, cost).otherwise(-cost).alias("change"))
                 .withColumn("rise", F.greatest("change", F.lit(0))))
        changed = (steps.groupBy("campaign_id").agg(F.sum("change").alias("change"), F.sum("rise").alias("rise"))
                   .join(budgets, "campaign_id"))
        # one row per campaign
        spend = (previous.join(changed, "campaign_id", "full")
                 .withColumns({c: F.coalesce(c, F.lit(0)).cast(TOTAL_MONEY) for c in ("spent", "change", "rise")})
                 .checkpoint())
        may_pass = (spend.where(F.col("alert").isNull() & passes(F.col("spent") + F.col("rise")))
                    .select("campaign_id", "spent", "total_budget"))
        return (spend.join(_first_passed(steps, may_pass, passes), "campaign_id", "left")
                .select("campaign_id", (F.col("spent") + F.col("change")).cast(TOTAL_MONEY).alias("spent"),
                        F.coalesce("alert", "raised").alias("alert")))

    return fold


def raised_alerts(stored: DataFrame) -> DataFrame:
    """One row per campaign that has an alert."""
    return stored.where(F.col("alert").isNotNull()).select("campaign_id", "alert.*")
