"""Predict what each campaign's planned spend will earn in a coming quarter.

Spend returns more in some channels than in others, and campaigns differ much more than
channels do. So a campaign's revenue is taken as

    sum over its channels of (planned cost * return of the channel) * factor of the campaign

with the channel's return from all of history. The factor is what the campaign earned over
what its channels' returns would have given it, shrunk towards 1: both sides get a weight in
money, so a campaign with little history is judged by its channels. The weight is the one of
``WEIGHTS`` that would have predicted the last quarter of history best from those before.

Everything is fitted from sums per campaign, channel and quarter, which one pass over the
fact gives. Campaigns without history get the factor 1, and no prediction is negative.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from spendsight.plans.wide import wide_rows
from spendsight.session import checkpoint_dir

TOTAL = DecimalType(22, 2)
QUARTER = dt.date(2025, 10, 1)
# Shrinkage weights that are tried, as shares of a campaign's mean revenue in history.
WEIGHTS = (0.0, 0.003, 0.01, 0.03, 0.1, 0.3, 1.0)


def quarterly_totals(fact: DataFrame, campaigns: DataFrame, channels: DataFrame) -> DataFrame:
    """Cost and revenue of the wide rows per campaign, channel and quarter, stored once."""
    checkpoint_dir(fact.sparkSession)
    totals = (wide_rows(fact).where(F.col("date").isNotNull())
              .groupBy("campaign_id", "channel_id", F.trunc("date", "quarter").alias("quarter"))
              .agg(*[F.coalesce(F.sum(m), F.lit(0)).cast(TOTAL).alias(m) for m in ("cost", "revenue")]))
    return (totals.join(campaigns.select("campaign_id"), "campaign_id", "left_semi")
            .join(channels.select("channel_id"), "channel_id", "left_semi").checkpoint())


def _ratio(revenue: str | Column, cost: str | Column) -> Column:
    return F.coalesce(F.try_divide(F.sum(revenue), F.sum(cost)).cast("double"), F.lit(0.0))


def expected_revenue(history: DataFrame, planned: DataFrame) -> DataFrame:
    """Per campaign in ``planned``: ``cost``, ``revenue`` by its channels' returns alone, and its past.

    ``earned`` and ``expected`` compare its history with what its channels' returns would have given.
    """
    overall = history.agg(_ratio("revenue", "cost")).scalar()
    returns = history.groupBy("channel_id").agg(_ratio("revenue", "cost").alias("channel_return"))

    def by_channels(totals: DataFrame) -> DataFrame:
        return totals.join(returns, "channel_id", "left").withColumn(
            "by_channel", F.col("cost").cast("double") * F.coalesce("channel_return", overall))

    past = by_channels(history).groupBy("campaign_id").agg(
        F.sum("revenue").cast("double").alias("earned"), F.sum("by_channel").alias("expected"))
    return (by_channels(planned).groupBy("campaign_id")
            .agg(F.sum("cost").cast(TOTAL).alias("planned_cost"), F.sum("by_channel").alias("by_channels"))
            .join(past, "campaign_id", "left").na.fill(0.0, ["earned", "expected"]))


def _predicted(weight: Column) -> Column:
    factor = F.coalesce(F.try_divide(F.col("earned") + weight, F.col("expected") + weight), F.lit(1.0))
    return F.greatest(F.col("by_channels") * factor, F.lit(0.0))


def best_weight(history: DataFrame) -> float:
    """The weight, in money, that predicts the last quarter of ``history`` best from those before."""
    last = history.agg(F.max("quarter").alias("last"), F.sum("revenue").cast("double").alias("revenue"),
                       F.countDistinct("campaign_id").alias("campaigns")).first()
    if not last.campaigns or not last.revenue:
        return 0.0
    held_out = history.where(F.col("quarter") == last["last"])
    actual = held_out.groupBy("campaign_id").agg(F.sum("revenue").cast("double").alias("actual"))
    tried = expected_revenue(history.where(F.col("quarter") < last["last"]), held_out).join(actual, "campaign_id")
    mean = last.revenue / last.campaigns
    errors = tried.agg(*[F.sum(F.abs(_predicted(F.lit(w * mean)) - F.col("actual"))) for w in WEIGHTS]).first()
    return min(zip(errors, WEIGHTS))[1] * mean


def planned_spend_return(totals: DataFrame, quarter: dt.date = QUARTER) -> DataFrame:
    """Per campaign with rows in ``quarter`` (its first day): ``planned_cost`` and ``predicted_revenue``.

    ``totals`` comes from ``quarterly_totals``. Of the quarter itself only costs are used.
    """
    history = totals.where(F.col("quarter") < F.lit(quarter))
    planned = totals.where(F.col("quarter") == F.lit(quarter)).drop("revenue")
    return expected_revenue(history, planned).select(
        "campaign_id", "planned_cost", _predicted(F.lit(best_weight(history))).alias("predicted_revenue"))


def prediction_errors(predicted: DataFrame, totals: DataFrame, quarter: dt.date = QUARTER) -> DataFrame:
    """One row: the summed error of the prediction and of a plain guess, once revenue is known.

    The plain guess is the planned cost times the return of all spend in history.
    """
    overall = totals.where(F.col("quarter") < F.lit(quarter)).agg(_ratio("revenue", "cost")).scalar()
    actual = totals.where(F.col("quarter") == F.lit(quarter)).groupBy("campaign_id").agg(
        F.sum("revenue").cast("double").alias("actual"))
    errors = {"model_error": F.col("predicted_revenue"), "plain_error": F.col("planned_cost").cast("double") * overall}
    return predicted.join(actual, "campaign_id").agg(
        *[F.sum(F.abs(guess - F.col("actual"))).alias(name) for name, guess in errors.items()])
