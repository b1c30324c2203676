"""Why revenue changed, which channel does better like for like, and where money is lost.

All three total the wide rows per campaign, channel and report keys first, so the steps after
that work on totals, however many records a campaign has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendsight.functions import double_ratio, report_audience_name
from spendsight.plans.wide import TOTAL, wide_rows
from spendsight.session import checkpoint_dir

SEGMENT_TRAITS = ["channel", "region_name", "audience_name", "objective", "campaign_type", "creative_type"]


def _sum(amount: str | Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0))


def _totals(fact: DataFrame, campaigns: DataFrame, channels: DataFrame, traits: list[str],
            **keys: Column) -> DataFrame:
    """Cost and revenue of wide rows per campaign, channel name and ``keys``; rows without a key drop."""
    rows = wide_rows(fact).select("campaign_id", "channel_id", "cost", "revenue", *[k.alias(n) for n, k in keys.items()])
    totals = rows.dropna(subset=list(keys)).groupBy("campaign_id", "channel_id", *keys).agg(
        F.sum("cost").alias("cost"), F.sum("revenue").alias("revenue"))
    named = (totals.join(campaigns.select("campaign_id", *traits), "campaign_id")
             .join(channels.select("channel_id", "channel"), "channel_id"))
    return named.groupBy("campaign_id", "channel", *keys, *traits).agg(
        _sum("cost").cast(TOTAL).alias("cost"), _sum("revenue").cast(TOTAL).alias("revenue"))


def _month() -> Column:
    return F.year("date") * 12 + F.month("date") - 1


def revenue_bridge(fact: DataFrame, campaigns: DataFrame, channels: DataFrame) -> DataFrame:
    """Per channel and month, the steps from the month before's revenue to this month's.

    Campaigns that started or ended count in full. The change of the others is split into what
    their change in spend would have brought at the old return, and the rest. Each total is
    used in its own month and as the past of the next, so no table is joined with itself.
    """
    totals = _totals(fact, campaigns, channels, [], m=_month())
    sides = F.inline(F.array(F.struct(F.col("m").alias("month_index"), F.lit(True).alias("now")),
                             F.struct((F.col("m") + 1).alias("month_index"), F.lit(False).alias("now"))))
    side = lambda name, now: F.max(F.when(F.col("now") == now, F.col(name)))
    campaign = totals.select("campaign_id", "channel", "cost", "revenue", sides).groupBy(
        "channel", "month_index", "campaign_id").agg(
        side("cost", True).alias("cost"), side("revenue", True).alias("revenue"),
        side("cost", False).alias("old_cost"), side("revenue", False).alias("old_revenue"))
    started, ended = F.col("old_revenue").isNull(), F.col("revenue").isNull()
    change = (F.col("revenue") - F.col("old_revenue")).cast("double")
    spend = F.coalesce(double_ratio((F.col("cost") - F.col("old_cost")).cast("double") * F.col("old_revenue").cast("double"),
                                    F.col("old_cost")), F.lit(0.0))
    both = ~started & ~ended
    steps = campaign.groupBy("channel", "month_index").agg(
        _sum("old_revenue").cast(TOTAL).alias("previous_revenue"),
        _sum(F.when(started, F.col("revenue"))).cast(TOTAL).alias("started"),
        _sum(F.when(ended, -F.col("old_revenue"))).cast(TOTAL).alias("ended"),
        _sum(F.when(both, spend)).cast("double").alias("spend_effect"),
        _sum(F.when(both, change - spend)).cast("double").alias("return_effect"),
        _sum("revenue").cast(TOTAL).alias("revenue"), F.count("revenue").alias("active"))
    return steps.where("active > 0").select(
        "channel", F.floor(F.col("month_index") / 12).cast("int").alias("year"),
        (F.col("month_index") % 12 + 1).cast("int").alias("month"),
        "previous_revenue", "started", "ended", "spend_effect", "return_effect", "revenue").orderBy("channel", "year", "month")


def channels_like_for_like(fact: DataFrame, campaigns: DataFrame, channels: DataFrame) -> DataFrame:
    """Per pair of channels, which returns more where one campaign used both.

    They are compared within one campaign, region, audience and month. A cell holds one entry
    per channel at most, so pairing them stays as small as the channel table allows.
    """
    keys = {"region": F.col("region"), "audience": report_audience_name(F.col("target_audience")), "m": _month()}
    paid = _totals(fact, campaigns, channels, [], **keys).where("cost > 0")
    # products of two such amounts are exact
    entry = F.struct("channel", *[F.col(c).cast("decimal(18,2)").alias(c) for c in ("cost", "revenue")])
    cells = paid.groupBy("campaign_id", *keys).agg(F.sort_array(F.collect_list(entry)).alias("used"))
    pairs = cells.where(F.size("used") > 1).select(F.explode("used").alias("a"), "used").select(
        "a", F.explode("used").alias("b")).where("a.channel < b.channel")
    ours, theirs = F.col("a.revenue") * F.col("b.cost"), F.col("b.revenue") * F.col("a.cost")
    return pairs.groupBy(F.col("a.channel").alias("channel"), F.col("b.channel").alias("other_channel")).agg(
        F.count(F.lit(1)).alias("cells"), F.count_if(ours > theirs).alias("wins"), F.count_if(ours < theirs).alias("losses"),
        double_ratio(F.sum("a.revenue"), F.sum("a.cost")).alias("roas"),
        double_ratio(F.sum("b.revenue"), F.sum("b.cost")).alias("other_roas")).orderBy("channel", "other_channel")


def loss_making_segments(fact: DataFrame, campaigns: DataFrame, channels: DataFrame,
                         least_cost: int = 10_000) -> DataFrame:
    """The broadest segments that cost more than ``least_cost`` and more than they earn.

    A segment fixes some of the traits; those that it leaves open are NULL. Every losing segment
    is looked up under all broader ones, and goes if one of them loses too.
    """
    checkpoint_dir(fact.sparkSession)
    keys = {"region_name": F.col("region"), "audience_name": report_audience_name(F.col("target_audience"))}
    totals = _totals(fact, campaigns, channels, SEGMENT_TRAITS[3:], **keys).groupBy(*SEGMENT_TRAITS).agg(
        F.sum("cost").alias("cost"), F.sum("revenue").alias("revenue"))
    losing = totals.cube(*SEGMENT_TRAITS).agg(
        F.grouping_id().cast("int").alias("open"), F.sum("cost").cast(TOTAL).alias("cost"), F.sum("revenue").cast(TOTAL).alias("revenue")
    ).where((F.col("revenue") < F.col("cost")) & (F.col("cost") > least_cost)).checkpoint()

    def segment(left_open: Column) -> Column:
        """The values left when the traits of these bits are open; the first trait has the highest."""
        bits = [1 << i for i in reversed(range(len(SEGMENT_TRAITS)))]
        return F.struct(left_open.alias("open"), *[
            F.when(left_open.bitwiseAND(bit) == 0, F.col(t)).alias(t) for t, bit in zip(SEGMENT_TRAITS, bits)])

    every = F.sequence(F.lit(0), F.lit(2 ** len(SEGMENT_TRAITS) - 1))
    broader = F.filter(every, lambda b: (b != F.col("open")) & (b.bitwiseAND(F.col("open")) == F.col("open")))
    known = losing.select(segment(F.col("open")).alias("broad"))
    within = (losing.select("*", F.explode(broader).alias("wider"))
              .select(segment(F.col("open")).alias("own"), segment(F.col("wider")).alias("broad"))
              .join(known, "broad", "left_semi").select("own").distinct())
    return (losing.withColumn("own", segment(F.col("open"))).join(within, "own", "left_anti")
            .select(*SEGMENT_TRAITS, "cost", "revenue"))
