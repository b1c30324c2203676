"""Decisions about campaign budgets: who keeps one after a cut, and whether revisions paid off."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendsight.functions import double_ratio
from spendsight.operators.numbering import running_total
from spendsight.plans.wide import TOTAL


def budget_cut_plan(fact: DataFrame, campaigns: DataFrame, share: Decimal = Decimal("0.5"),
                    start: dt.date = dt.date(2025, 10, 1), end: dt.date = dt.date(2025, 12, 31)) -> DataFrame:
    """What each campaign keeps of its plan for ``start .. end`` when only a share can be paid.

    Campaigns are paid in full from the best past return down, until the money is used up;
    the one that it doesn't suffice for gets the rest. Those without a past return come last.
    """
    days = F.datediff(F.least("end_date", F.lit(end)), F.greatest("start_date", F.lit(start))) + 1
    planned = campaigns.where(F.col("end_date").isNotNull()).select(
        "campaign_id", (F.col("budget") * days).cast(TOTAL).alias("planned")).where((days > 0) & (F.col("planned") > 0))
    past = fact.where(F.col("date") < F.lit(start)).groupBy("campaign_id").agg(
        double_ratio(F.coalesce(F.sum("revenue"), F.lit(0)), F.sum("cost")).alias("past_return"))
    ranked = running_total(planned.join(past, "campaign_id", "left"),
                           [F.col("past_return").desc_nulls_last(), F.col("campaign_id")], "planned", "so_far")
    money = ranked.agg(F.floor(F.sum("planned") * F.lit(share), F.lit(2)).cast(TOTAL)).scalar()
    rest = money - (F.col("so_far") - F.col("planned"))
    return ranked.select("campaign_id", "planned", "past_return",
                         F.greatest(F.least("planned", rest), F.lit(0)).cast(TOTAL).alias("granted"))


def campaign_revision_results(fact: DataFrame, campaign_versions: DataFrame) -> DataFrame:
    """Per version of a campaign: what it changed, and spend and return while it was in force.

    A day counts by the version recorded last by its end; days before the first version count
    by that one. The fact is totalled per campaign and day before it meets the versions.
    """
    versions = campaign_versions.dropDuplicates(["campaign_id", "updated_at"])
    traits = sorted(set(versions.columns) - {"campaign_id", "updated_at"})
    order = Window.partitionBy("campaign_id").orderBy("updated_at")
    first = F.row_number().over(order) == 1
    changes = F.array(*[F.when(~F.col(t).eqNullSafe(F.lag(t).over(order)), F.lit(t)) for t in traits])
    in_force = versions.select(
        "campaign_id", "updated_at", F.when(first, F.array().cast("array<string>")).otherwise(F.array_compact(changes)).alias("changed"),
        F.when(~first, F.to_date("updated_at")).alias("since"), F.to_date(F.lead("updated_at").over(order)).alias("until"))
    daily = fact.where(F.col("date").isNotNull()).groupBy(F.col("campaign_id").alias("campaign"), "date").agg(
        F.count(F.lit(1)).alias("records"), *[F.sum(m).alias(m) for m in ("enrollments", "cost", "revenue")])
    covered = ((F.col("campaign") == F.col("campaign_id")) & (F.col("since").isNull() | (F.col("date") >= F.col("since")))
               & (F.col("until").isNull() | (F.col("date") < F.col("until"))))
    types = {"records": "bigint", "enrollments": "bigint", "cost": TOTAL, "revenue": TOTAL}
    results = in_force.join(daily, covered, "left").groupBy("campaign_id", "updated_at").agg(
        F.first("changed").alias("changed"), *[F.coalesce(F.sum(m), F.lit(0)).cast(t).alias(m) for m, t in types.items()])
    return (results.withColumn("roas", double_ratio(F.col("revenue"), F.col("cost")))
            .withColumn("roas_change", F.col("roas") - F.lag("roas").over(order)))
