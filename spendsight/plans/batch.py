"""Run every wide-table report in one batch and store each in its own folder.

The fact is reduced once into the reporting cube (``WideSource.cube``:
totals per campaign name, asset, channel, audience, region and month, plus
the parts of the row-ratio means), checkpointed, and every report is then a
small regrouping of the cube. Each report is a table of its own in the catalog
(see ``sources.database``) and the batch returns its stored row count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendsight.plans import reports, wide
from spendsight.plans.star import STAR_TABLES, Star, labelled_fact
from spendsight.sources.database import Database

REPORTS = {
    "overall_performance": wide.overall_performance,
    "campaign_performance": wide.campaign_performance,
    "channel_performance": wide.channel_performance,
    "region_performance": wide.region_performance,
    "channel_ctr": wide.channel_ctr,
    "campaign_roas": wide.campaign_roas,
    "monthly_revenue": wide.monthly_revenue,
    "audience_performance": wide.audience_performance,
    "region_cost_revenue": wide.region_cost_revenue,
    "channel_cost_revenue": wide.channel_cost_revenue,
    "channel_funnel": wide.channel_funnel,
    "funnel_by_stage": wide.funnel_by_stage,
    "campaign_funnel": wide.campaign_funnel,
    "channel_spend_share": wide.channel_spend_share,
    "channel_ratios": wide.channel_ratios,
    "audience_engagement": wide.audience_engagement,
    "creative_performance": wide.creative_performance,
    "monthly_performance": wide.monthly_performance,
    "channel_revenue_share": wide.channel_revenue_share,
    "region_channel_performance": wide.region_channel_performance,
    "monthly_channel_trend": wide.monthly_channel_trend,
    "region_performance_collated": wide.region_performance_collated,
}


def report_batch(src: wide.WideSource) -> dict[str, DataFrame]:
    """All wide-table reports over one shared, checkpointed cube."""
    cube = src.cube()
    return {name: report(cube) for name, report in REPORTS.items()}


def write_report_batch(src: wide.WideSource, target: Database) -> DataFrame:
    """Store every report as a table of ``target``; one row per report with its row count."""
    return target.save_all(report_batch(src))


def write_star_reports(published: Database) -> DataFrame:
    """Run the star's reports from its published tables and store each beside them.

    One row per report with its stored row count; a rerun replaces what readers see.
    """
    star = Star(**{name: published.read(name) for name in STAR_TABLES})
    fact, campaigns = labelled_fact(star), star.campaign
    results = {
        "campaign_revenue": reports.campaign_revenue(fact, campaigns),
        "campaign_profit": reports.campaign_profit(fact, campaigns),
        "high_roi_campaigns": reports.high_roi_campaigns(fact, campaigns),
        "above_average_roi_campaigns": reports.above_average_roi_campaigns(fact, campaigns),
        "audience_enrollments": reports.audience_enrollments(fact),
        "ctr_outliers": reports.ctr_outliers(fact),
        "weekend_performance": reports.weekend_performance(fact),
        "top_campaigns": reports.top_campaigns(fact),
        "budget_pacing": reports.budget_pacing(fact, campaigns),
        "lead_conversion": reports.lead_conversion(fact),
        "top_segments": reports.top_segments(fact),
    }
    stored = published.save_all({f"report_{name}": report for name, report in results.items()})
    return stored.select(F.regexp_replace("table_name", "^report_", "").alias("report_name"), "row_count")
