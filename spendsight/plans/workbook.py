"""Reports over the spreadsheet workbook export.

The export is already normalized: a fact sheet keyed by campaign, channel,
audience and region ids, plus small audience and region sheets. Its ratio
columns were computed by the workbook and may be NaN where it divided by
zero; NaN is treated as missing. Rows join their sheets with inner joins, so
a row with an unknown or missing key drops.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendsight.functions import double_ratio
from spendsight.operators.profiles import profile_columns
from spendsight.sources.tables import FUNNEL

MEASURES = ["cost_inr", "revenue_inr", "ctr", "roas", "cpc", "cpl"]
CORRELATED = [*FUNNEL, "cost_inr", "revenue_inr", "ctr", "roas"]


def without_nan(c: Column) -> Column:
    return F.when(~F.isnan(c), c)


def finite(name: str) -> Column:
    """The column without NaN and infinite numbers."""
    return F.when(F.abs(name) < float("inf"), F.col(name))


def clean_sheet(performance: DataFrame) -> DataFrame:
    return performance.withColumns({m: without_nan(F.col(m)) for m in MEASURES})


def workbook_wide_table(performance: DataFrame, campaigns: DataFrame, channels: DataFrame,
                        audiences: DataFrame, regions: DataFrame) -> DataFrame:
    """Fact sheet rows with campaign, channel, audience and region names."""
    joined = (clean_sheet(performance)
              .join(campaigns.select("campaign_id", "campaign_name", "creative_asset"),
                    "campaign_id")
              .join(channels.select("channel_id", "channel"), "channel_id")
              .join(audiences, "target_audience_id")
              .join(regions, "region_id"))
    return joined.select("record_id", "campaign_id", "campaign_name", "creative_asset", "channel",
                         "target_audience", "region", *FUNNEL, *MEASURES, "date_year",
                         "date_month_index")


def _matched_totals(performance: DataFrame, campaigns: DataFrame, channels: DataFrame,
                    audiences: DataFrame, regions: DataFrame, by_channel: bool) -> DataFrame:
    """Totals of matched sheet rows, reduced per key set before the joins."""
    keys = ["campaign_id", "channel_id", "target_audience_id", "region_id"]
    reduced = clean_sheet(performance).groupBy(*keys).agg(
        F.sum("cost_inr").alias("cost_inr"), F.sum("revenue_inr").alias("revenue_inr"),
        F.sum("clicks").alias("clicks"), F.sum("impressions").alias("impressions"))
    matched = (reduced.join(campaigns.select("campaign_id"), "campaign_id", "left_semi")
                      .join(audiences.select("target_audience_id"), "target_audience_id",
                            "left_semi")
                      .join(regions.select("region_id"), "region_id", "left_semi"))
    if by_channel:
        matched = matched.join(channels.select("channel_id", "channel"), "channel_id")
    else:
        matched = matched.join(channels.select("channel_id"), "channel_id", "left_semi")
    group = ["channel"] if by_channel else []
    return matched.groupBy(*group).agg(
        F.coalesce(F.sum("cost_inr"), F.lit(0.0)).alias("cost_inr"),
        F.coalesce(F.sum("revenue_inr"), F.lit(0.0)).alias("revenue_inr"),
        F.coalesce(F.sum("clicks"), F.lit(0)).cast("bigint").alias("clicks"),
        F.coalesce(F.sum("impressions"), F.lit(0)).cast("bigint").alias("impressions"))


def workbook_overall_performance(performance, campaigns, channels, audiences, regions) -> DataFrame:
    totals = _matched_totals(performance, campaigns, channels, audiences, regions, False)
    return totals.select(
        F.col("cost_inr").alias("total_cost"), F.col("revenue_inr").alias("total_revenue"),
        F.bround(double_ratio(F.col("revenue_inr"), F.col("cost_inr")), 2).alias("roas"))


def workbook_channel_performance(performance, campaigns, channels, audiences,
                                 regions) -> DataFrame:
    totals = _matched_totals(performance, campaigns, channels, audiences, regions, True)
    return totals.select("channel", "cost_inr", "revenue_inr", "clicks", "impressions") \
                 .orderBy("channel")


def workbook_report_columns(performance: DataFrame) -> DataFrame:
    """Per row: supplied ratios where present, otherwise computed from the row."""
    sheet = clean_sheet(performance)
    computed = {
        "ctr": double_ratio(F.col("clicks"), F.col("impressions")),
        "roas": double_ratio(F.col("revenue_inr"), F.col("cost_inr")),
        "cpc": double_ratio(F.col("cost_inr"), F.col("clicks")),
        "cpl": double_ratio(F.col("cost_inr"), F.col("leads")),
    }
    return sheet.select("record_id", *[F.coalesce(F.col(k), v).alias(k) for k, v in computed.items()],
                        F.col("date_year").alias("year"), F.col("date_month_index").alias("month"))


def workbook_dashboard(performance: DataFrame, campaigns: DataFrame, channels: DataFrame,
                       audiences: DataFrame, regions: DataFrame) -> DataFrame:
    """All dashboard figures: overall and per campaign, channel, region, audience, asset and month.

    Rows are totalled per key set first, so the seven groupings expand totals, not sheet
    rows. The overall row exists even when no row matches.
    """
    sums = [*FUNNEL, "cost_inr", "revenue_inr"]
    means = ["ctr", "cpc", "cpl"]
    sheet = performance.withColumns({m: finite(m) for m in MEASURES})
    totals = sheet.groupBy("campaign_id", "channel_id", "target_audience_id", "region_id",
                           "date_year", "date_month_index").agg(
        *[F.sum(c).alias(c) for c in [*sums, *means]], *[F.count(m).alias(f"{m}_n") for m in means])
    measures = [*sums, *means, *(f"{m}_n" for m in means)]
    joined = (totals.join(campaigns.select("campaign_id", "campaign_name", "creative_asset"), "campaign_id")
              .join(channels.select("channel_id", "channel"), "channel_id")
              .join(audiences, "target_audience_id").join(regions, "region_id"))
    members = {"overall": F.lit("all"), "campaign": F.col("campaign_name"), "channel": F.col("channel"),
               "region": F.col("region"), "audience": F.col("target_audience"),
               "creative_asset": F.col("creative_asset"),
               "month": F.concat_ws("-", "date_year", "date_month_index")}
    each = F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), m.alias("member"))
                              for d, m in members.items()]))
    rows = joined.select(each, *measures).where(F.col("member").isNotNull())
    empty = performance.sparkSession.createDataFrame([("overall", "all")], "dimension string, member string")
    figures = rows.unionByName(empty, allowMissingColumns=True).groupBy("dimension", "member").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in measures])
    overall = figures.where(F.col("dimension") == "overall")

    def share(measure: str) -> Column:
        return double_ratio(100 * F.col(measure), overall.select(measure).scalar())

    return figures.select(
        "dimension", "member", *[F.col(c).cast("bigint").alias(c) for c in FUNNEL],
        "cost_inr", "revenue_inr", double_ratio(F.col("revenue_inr"), F.col("cost_inr")).alias("roas"),
        share("cost_inr").alias("cost_share_pct"), share("revenue_inr").alias("revenue_share_pct"),
        *[double_ratio(F.col(m), F.col(f"{m}_n")).alias(f"avg_{m}") for m in means])


def workbook_profile(performance: DataFrame, campaigns: DataFrame, channels: DataFrame,
                     audiences: DataFrame, regions: DataFrame) -> DataFrame:
    """Missing values, summary and correlations of every column of the joined workbook.

    The ratios are profiled as the workbook holds them, which shows where they mix units.
    """
    joined = (performance.join(campaigns.drop("updated_at"), "campaign_id").join(channels, "channel_id")
              .join(audiences, "target_audience_id").join(regions, "region_id"))
    return profile_columns(joined, CORRELATED)
