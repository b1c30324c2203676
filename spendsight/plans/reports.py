"""Reports over the star: profit, ROI, enrollments, pacing and conversion.

Reports that name campaigns first total the fact per ``campaign_id`` and only
then join the campaign table. Spark does not move aggregations below joins by
itself; doing it here means the large fact is reduced map-side (a campaign
with a huge share of records becomes one partial row per task) before any
join, and the join itself pairs one row per campaign on each side.

Each report joins only the dimensions it names, with inner joins: rows whose
key has no match in those dimensions drop, and Q-style reports keep NULL
groups where they group the fact directly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from spendsight.functions import (
    decimal_ratio, in_calendar, is_weekend, report_audience_name)
from spendsight.plans.star import with_ctr, with_roi
from spendsight.session import checkpoint_dir, scratch_path

TOTAL = DecimalType(22, 2)


def _campaign_totals(fact: DataFrame, **measures) -> DataFrame:
    """Per ``campaign_id`` (NULL is a group): the given aggregate columns."""
    return fact.groupBy("campaign_id").agg(*[agg.alias(name) for name, agg in measures.items()])


def _by_campaign_name(per_id: DataFrame, campaigns: DataFrame, **measures) -> DataFrame:
    """Join per-id partial totals to current campaigns and regroup by name."""
    named = per_id.join(campaigns.select("campaign_id", "campaign_name"), "campaign_id")
    return named.groupBy("campaign_name").agg(
        *[agg.alias(name) for name, agg in measures.items()])


def campaign_revenue(fact: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Total revenue per campaign name (campaigns sharing a name merge)."""
    per_id = _campaign_totals(fact, revenue=F.sum("revenue"))
    return _by_campaign_name(per_id, campaigns,
                             total_revenue=F.sum("revenue").cast(TOTAL))


def campaign_profit(fact: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Cost, revenue and profit per campaign name, most profitable first."""
    per_id = _campaign_totals(fact, cost=F.sum("cost"), revenue=F.sum("revenue"))
    totals = _by_campaign_name(per_id, campaigns,
                               total_cost=F.sum("cost").cast(TOTAL),
                               total_revenue=F.sum("revenue").cast(TOTAL))
    return (totals.withColumn("profit", (F.col("total_revenue") - F.col("total_cost"))
                              .cast(DecimalType(23, 2)))
                  .orderBy(F.col("profit").desc_nulls_last(), "campaign_name"))


def _campaign_roi(fact: DataFrame) -> DataFrame:
    """Sum and number of row ROIs per campaign id (NULL is a group)."""
    return _campaign_totals(with_roi(fact), roi_sum=F.sum("roi"), roi_n=F.count("roi"))


def _mean_roi_by_name(per_id: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Mean row ROI per campaign name, half away from zero to 2 places."""
    means = _by_campaign_name(per_id, campaigns, roi_sum=F.sum("roi_sum"),
                              roi_n=F.sum("roi_n"))
    # roi has 2 places, so hundredths are whole numbers: doubling them and the
    # count turns "half away from zero" into one exact integer division.
    rounded = F.expr("(2 * abs(cast(roi_sum * 100 as decimal(36,0))) + roi_n) div (2 * roi_n)")
    hundredths = F.when(F.col("roi_n") > 0, F.when(F.col("roi_sum") < 0, -rounded).otherwise(rounded))
    return means.select("campaign_name", (hundredths.cast(DecimalType(18, 0)) / F.lit(100).cast(DecimalType(3, 0)))
                        .cast(DecimalType(16, 2)).alias("avg_roi"))


def high_roi_campaigns(fact: DataFrame, campaigns: DataFrame,
                       min_roi: float = 0.5) -> DataFrame:
    """Campaign names whose rounded mean row ROI is strictly above ``min_roi``."""
    means = _mean_roi_by_name(_campaign_roi(fact), campaigns)
    return (means.where(F.col("avg_roi") > F.lit(min_roi))
                 .orderBy(F.col("avg_roi").desc(), "campaign_name"))


def above_average_roi_campaigns(fact: DataFrame, campaigns: DataFrame) -> DataFrame:
    """Campaign names whose rounded mean ROI beats the unrounded mean of all rows.

    The threshold covers all rows, also those with no or an unknown campaign. The totals
    per campaign id are stored once and give both it and the means.
    """
    checkpoint_dir(fact.sparkSession)
    per_id = _campaign_roi(fact).checkpoint()
    overall = per_id.agg(F.try_divide(F.sum("roi_sum"), F.sum("roi_n").cast(DecimalType(20, 0))))
    means = _mean_roi_by_name(per_id, campaigns)
    return (means.where(F.col("avg_roi") > overall.scalar())
                 .orderBy(F.col("avg_roi").desc(), "campaign_name"))


def audience_enrollments(fact: DataFrame) -> DataFrame:
    """Total enrollments per repaired audience name, highest first."""
    named = (fact.where(F.col("target_audience").isNotNull())
                 .select(report_audience_name(F.col("target_audience")).alias("audience_name"),
                         "enrollments"))
    return (named.groupBy("audience_name")
                 .agg(F.sum("enrollments").cast("bigint").alias("total_enrollments"))
                 .orderBy(F.col("total_enrollments").desc_nulls_last(), "audience_name"))


def ctr_outliers(fact: DataFrame, factor: float = 2) -> DataFrame:
    """Fact rows whose CTR exceeds ``factor`` times the mean CTR of all rows.

    The three columns that matter are stored once, in ranges of the CTR. The mean is taken
    from there, and the search then skips all files and row groups with lower CTRs only.
    """
    path = scratch_path(fact.sparkSession, "by-ctr")
    by_ctr = with_ctr(fact).where(F.col("ctr").isNotNull()).select("date", "ctr", "revenue").repartitionByRange("ctr")
    by_ctr.sortWithinPartitions("ctr").write.parquet(path)
    rows = fact.sparkSession.read.schema(by_ctr.schema).parquet(path)
    threshold = F.try_divide(F.sum("ctr"), F.count("ctr").cast(DecimalType(20, 0))) * F.lit(factor)
    # a CTR has 4 places, so it exceeds the threshold just when it exceeds its first 4 places
    above = rows.agg(F.floor(threshold, F.lit(4)).cast(DecimalType(10, 4))).first()[0]
    return rows.where(F.col("ctr") > F.lit(above)).orderBy(F.col("ctr").desc())


def weekend_performance(fact: DataFrame) -> DataFrame:
    """Revenue and mean row ROI on weekend versus weekday calendar days."""
    rows = (with_roi(fact).where(in_calendar(F.col("date")))
            .select(is_weekend(F.col("date")).alias("is_weekend"), "revenue", "roi"))
    return rows.groupBy("is_weekend").agg(
        F.sum("revenue").cast(TOTAL).alias("total_revenue"),
        decimal_ratio(F.sum("roi"), F.count("roi"), 6, precision=16,
                      den_integral=True).alias("avg_roi"))


def top_campaigns(fact: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` campaign ids with most enrollments; NULL competes as a group."""
    totals = fact.groupBy("campaign_id").agg(
        F.sum("enrollments").cast("bigint").alias("total_enrollments"))
    return (totals.orderBy(F.col("total_enrollments").desc_nulls_last(),
                           F.col("campaign_id").asc_nulls_first())
                  .limit(k))


def _days_scheduled(campaigns: DataFrame):
    return F.datediff(F.col("end_date"), F.col("start_date")) + 1


def budget_pacing(fact: DataFrame, campaigns: DataFrame, min_pct: float = 90) -> DataFrame:
    """Campaigns whose spend is above ``min_pct`` percent of their total budget.

    The budget is per day, over the inclusive scheduled days; spend counts
    every fact row of the campaign whatever its date.
    """
    spent = _campaign_totals(fact, total_spent=F.sum("cost").cast(TOTAL))
    joined = spent.join(campaigns.select("campaign_id", "campaign_name", "budget",
                                         "start_date", "end_date"), "campaign_id")
    pct = decimal_ratio(F.col("total_spent"), F.col("budget") * _days_scheduled(campaigns),
                        2, scale_by=100)
    return (joined.withColumn("spend_pct", pct)
                  .where(F.col("spend_pct") > F.lit(min_pct))
                  .select("campaign_id", "campaign_name", "budget", "total_spent",
                          "spend_pct", "end_date")
                  .orderBy(F.col("spend_pct").desc(), "campaign_id"))


def lead_conversion(fact: DataFrame) -> DataFrame:
    """Lead-to-enrollment percentage per campaign id, worst first, NULLs first."""
    totals = _campaign_totals(fact, total_leads=F.sum("leads").cast("bigint"),
                              total_enrollments=F.sum("enrollments").cast("bigint"))
    pct = decimal_ratio(F.col("total_enrollments"), F.col("total_leads"), 2,
                        scale_by=100, num_integral=True, den_integral=True)
    return (totals.withColumn("lead_to_enroll_pct", pct)
                  .orderBy(F.col("lead_to_enroll_pct").asc_nulls_first(),
                           F.col("campaign_id").asc_nulls_first()))


def top_segments(fact: DataFrame, min_multiple: float = 1.5, min_cost: float = 10000,
                 k: int = 10) -> DataFrame:
    """Best audience and region pairs by revenue multiple, among those with real spend."""
    rows = (fact.where(F.col("target_audience").isNotNull() & F.col("region").isNotNull())
                .select(report_audience_name(F.col("target_audience")).alias("audience_name"),
                        F.col("region").alias("region_name"), "cost", "revenue", "enrollments"))
    totals = rows.groupBy("audience_name", "region_name").agg(
        F.sum("cost").cast(TOTAL).alias("total_cost"),
        F.sum("revenue").cast(TOTAL).alias("total_revenue"),
        F.sum("enrollments").cast("bigint").alias("enrollments"))
    multiple = decimal_ratio(F.col("total_revenue"), F.col("total_cost"), 2)
    return (totals.withColumn("roi_multiple", multiple)
                  .where((F.col("roi_multiple") > F.lit(min_multiple))
                         & (F.col("total_cost") > F.lit(min_cost)))
                  .orderBy(F.col("roi_multiple").desc(), "audience_name", "region_name")
                  .limit(k)
                  .select("audience_name", "region_name", "roi_multiple", "enrollments",
                          "total_cost"))


def campaign_scorecard(fact: DataFrame, campaigns: DataFrame) -> DataFrame:
    """One row per campaign: spend, revenue, return, pacing and lead conversion."""
    totals = _campaign_totals(
        fact, cost=F.sum("cost").cast(TOTAL), revenue=F.sum("revenue").cast(TOTAL),
        leads=F.sum("leads").cast("bigint"), enrollments=F.sum("enrollments").cast("bigint"))
    joined = totals.join(campaigns.select("campaign_id", "campaign_name", "budget",
                                          "start_date", "end_date"), "campaign_id")
    return joined.select(
        "campaign_id", "campaign_name", "cost", "revenue", "leads", "enrollments",
        decimal_ratio(F.col("revenue"), F.col("cost"), 2).alias("roas"),
        decimal_ratio(F.col("cost"), F.col("budget") * _days_scheduled(campaigns), 2,
                      scale_by=100).alias("spend_pct"),
        decimal_ratio(F.col("enrollments"), F.col("leads"), 2, scale_by=100,
                      num_integral=True, den_integral=True).alias("lead_to_enroll_pct"))


def late_arrival_profile(fact: DataFrame, channels: DataFrame, days: int = 30) -> DataFrame:
    """Per channel: how many records, and how much revenue, arrived late.

    A record is late when its current delivery was loaded more than ``days``
    days after its activity date; such records restate months that reports
    may already have closed. Records without a date are never late. The fact
    is totalled per ``channel_id`` first (NULL is a group) and the channel
    name is attached by a left join, so unknown channels still show.
    Percentages are half away from zero at 2 places.
    """
    late = F.datediff(F.to_date("loaded_at"), F.col("date")) > F.lit(days)
    late = F.coalesce(late, F.lit(False))
    totals = fact.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(late).alias("late_records"),
        F.coalesce(F.sum("revenue"), F.lit(0)).cast(TOTAL).alias("revenue"),
        F.coalesce(F.sum(F.when(late, F.col("revenue"))), F.lit(0)).cast(TOTAL)
         .alias("late_revenue"))
    named = totals.join(channels.select("channel_id", "channel"), "channel_id", "left")
    return named.select(
        "channel_id", "channel", "records", "late_records",
        decimal_ratio(F.col("late_records"), F.col("records"), 2, precision=24, scale_by=100,
                      num_integral=True, den_integral=True).alias("late_record_pct"),
        "revenue", "late_revenue",
        decimal_ratio(F.col("late_revenue"), F.col("revenue"), 2, precision=24,
                      scale_by=100).alias("late_revenue_pct"),
    ).orderBy(F.col("channel_id").asc_nulls_first())
