"""Named jobs: each reads the input tables from a folder and returns a DataFrame.

Every job takes ``(spark, folder)``, where ``folder`` holds the input tables
as ``<folder>/<table>.parquet``, and returns a lazy DataFrame (jobs that must
persist or checkpoint data run those steps before returning). Parameters of
the underlying plans keep their documented defaults.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendsight.operators import profiles
from spendsight.plans import (
    backtest, batch, budgets, cleaning, comparisons, forecast, ledgers, quality, reports, spend_return, star, wide, workbook)
from spendsight.session import scratch_path
from spendsight.sources import conform
from spendsight.sources.database import Database, open_database
from spendsight.sources.tables import Inputs, WorkbookInputs, read_table


def _inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Current fact records, current campaigns and channels."""
    raw = Inputs.read(spark, folder)
    return (star.fact_records(raw.ad_performance), star.current_campaigns(raw.campaign_meta),
            raw.channel_rates)


def _wide(spark: SparkSession, folder: str) -> wide.WideSource:
    return wide.WideSource(*_inputs(spark, folder))


# --- star modelling ----------------------------------------------------------

def build_campaign_star(spark: SparkSession, folder: str) -> DataFrame:
    """Build and publish the star, audit it, and return the stored fact.

    The six tables replace what the star's database held before; the audit
    scorecard is stored beside them.
    """
    publish_star_tables(spark, folder)
    database = open_database(spark, "star", folder)
    stored = star.Star(**{name: database.read(name) for name in star.STAR_TABLES})
    database.save("audit", quality.audit_published_star(stored))
    return stored.fact


def publish_star_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the six star tables; one row per table with its stored row count."""
    built = star.build_star(Inputs.read(spark, folder))
    return open_database(spark, "star", folder).save_all(built.tables())


def _published_star(spark: SparkSession, folder: str) -> Database:
    """The star's database; the star is published first if it never was."""
    database = open_database(spark, "star", folder)
    if not all(database.has(name) for name in star.STAR_TABLES):
        publish_star_tables(spark, folder)
    return database


def read_star_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Scan the published fact table."""
    return _published_star(spark, folder).read("fact")


def repair_fact_labels(spark: SparkSession, folder: str) -> DataFrame:
    fact, _, _ = _inputs(spark, folder)
    return star.repair_fact_labels(fact).select("performance_id", "target_audience")


def audience_dimension(spark: SparkSession, folder: str) -> DataFrame:
    raw = Inputs.read(spark, folder)
    return star.audience_dimension(raw.ad_performance).df.select("audience_id", "audience_name")


def repair_audience_names(spark: SparkSession, folder: str) -> DataFrame:
    return star.repair_audience_names(audience_dimension(spark, folder))


def region_dimension(spark: SparkSession, folder: str) -> DataFrame:
    raw = Inputs.read(spark, folder)
    return star.region_dimension(raw.ad_performance).df.select("region_id", "region_name")


def attach_audience_key(spark: SparkSession, folder: str) -> DataFrame:
    raw = Inputs.read(spark, folder)
    audience = star.audience_dimension(raw.ad_performance)
    fact = star.fact_records(raw.ad_performance)
    return star.with_audience_key(fact, audience).select("performance_id", "audience_id")


def attach_region_key(spark: SparkSession, folder: str) -> DataFrame:
    raw = Inputs.read(spark, folder)
    region = star.region_dimension(raw.ad_performance)
    fact = star.fact_records(raw.ad_performance)
    return star.with_region_key(fact, region).select("performance_id", "region_id")


def normalized_fact(spark: SparkSession, folder: str) -> DataFrame:
    raw = Inputs.read(spark, folder)
    return star.normalize_fact(star.fact_records(raw.ad_performance),
                               star.audience_dimension(raw.ad_performance),
                               star.region_dimension(raw.ad_performance))


def fact_ctr(spark: SparkSession, folder: str) -> DataFrame:
    fact, _, _ = _inputs(spark, folder)
    return star.with_ctr(fact).select("performance_id", "ctr")


def fact_conversion_rate(spark: SparkSession, folder: str) -> DataFrame:
    fact, _, _ = _inputs(spark, folder)
    return star.with_conversion_rate(fact).select("performance_id", "conversion_rate")


def fact_roi(spark: SparkSession, folder: str) -> DataFrame:
    fact, _, _ = _inputs(spark, folder)
    return star.with_roi(fact).select("performance_id", "roi")


def attach_date_key(spark: SparkSession, folder: str) -> DataFrame:
    fact, _, _ = _inputs(spark, folder)
    return star.with_date_key(fact).select("performance_id", "date_id")


def report_columns(spark: SparkSession, folder: str) -> DataFrame:
    fact, _, _ = _inputs(spark, folder)
    return star.with_report_columns(fact).select("performance_id", "cpc", "cpl", "roas",
                                                 "year", "month")


def assign_fact_row_ids(spark: SparkSession, folder: str) -> DataFrame:
    fact, _, _ = _inputs(spark, folder)
    return star.assign_row_ids(fact.select("performance_id"), ["performance_id"])


def upsert_campaign_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the campaign feed into the stored campaign table and return that table."""
    feed = Inputs.read(spark, folder).campaign_meta
    return open_database(spark, "campaigns", folder).merge_versions("campaign", feed, "campaign_id", "updated_at")


def wide_view(spark: SparkSession, folder: str) -> DataFrame:
    return wide.wide_view(*_inputs(spark, folder))


# --- reports over the star ---------------------------------------------------

def campaign_revenue(spark: SparkSession, folder: str) -> DataFrame:
    fact, campaigns, _ = _inputs(spark, folder)
    return reports.campaign_revenue(fact, campaigns)


def campaign_profit(spark: SparkSession, folder: str) -> DataFrame:
    fact, campaigns, _ = _inputs(spark, folder)
    return reports.campaign_profit(fact, campaigns)


def high_roi_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    fact, campaigns, _ = _inputs(spark, folder)
    return reports.high_roi_campaigns(fact, campaigns)


def above_average_roi_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    fact, campaigns, _ = _inputs(spark, folder)
    return reports.above_average_roi_campaigns(fact, campaigns)


def audience_enrollments(spark: SparkSession, folder: str) -> DataFrame:
    fact, _, _ = _inputs(spark, folder)
    return reports.audience_enrollments(fact)


def ctr_outliers(spark: SparkSession, folder: str) -> DataFrame:
    fact, _, _ = _inputs(spark, folder)
    return reports.ctr_outliers(fact)


def weekend_performance(spark: SparkSession, folder: str) -> DataFrame:
    fact, _, _ = _inputs(spark, folder)
    return reports.weekend_performance(fact)


def top_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    fact, _, _ = _inputs(spark, folder)
    return reports.top_campaigns(fact)


def budget_pacing(spark: SparkSession, folder: str) -> DataFrame:
    fact, campaigns, _ = _inputs(spark, folder)
    return reports.budget_pacing(fact, campaigns)


def lead_conversion(spark: SparkSession, folder: str) -> DataFrame:
    fact, _, _ = _inputs(spark, folder)
    return reports.lead_conversion(fact)


def late_arrival_profile(spark: SparkSession, folder: str) -> DataFrame:
    fact, _, channels = _inputs(spark, folder)
    return reports.late_arrival_profile(fact, channels)


def top_segments(spark: SparkSession, folder: str) -> DataFrame:
    fact, _, _ = _inputs(spark, folder)
    return reports.top_segments(fact)


def campaign_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    fact, campaigns, _ = _inputs(spark, folder)
    return reports.campaign_scorecard(fact, campaigns)


# --- reports over the wide table ---------------------------------------------

def overall_performance(spark: SparkSession, folder: str) -> DataFrame:
    return wide.overall_performance(_wide(spark, folder))


def campaign_performance(spark: SparkSession, folder: str) -> DataFrame:
    return wide.campaign_performance(_wide(spark, folder))


def channel_performance(spark: SparkSession, folder: str) -> DataFrame:
    return wide.channel_performance(_wide(spark, folder))


def region_performance(spark: SparkSession, folder: str) -> DataFrame:
    return wide.region_performance(_wide(spark, folder))


def channel_ctr(spark: SparkSession, folder: str) -> DataFrame:
    return wide.channel_ctr(_wide(spark, folder))


def campaign_roas(spark: SparkSession, folder: str) -> DataFrame:
    return wide.campaign_roas(_wide(spark, folder))


def monthly_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return wide.monthly_revenue(_wide(spark, folder))


def audience_performance(spark: SparkSession, folder: str) -> DataFrame:
    return wide.audience_performance(_wide(spark, folder))


def region_cost_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return wide.region_cost_revenue(_wide(spark, folder))


def channel_cost_revenue(spark: SparkSession, folder: str) -> DataFrame:
    return wide.channel_cost_revenue(_wide(spark, folder))


def channel_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return wide.channel_funnel(_wide(spark, folder))


def funnel_by_stage(spark: SparkSession, folder: str) -> DataFrame:
    return wide.funnel_by_stage(_wide(spark, folder))


def campaign_funnel(spark: SparkSession, folder: str) -> DataFrame:
    return wide.campaign_funnel(_wide(spark, folder))


def campaign_funnel_rates(spark: SparkSession, folder: str) -> DataFrame:
    return wide.campaign_funnel_rates(_wide(spark, folder))


def audience_region_roi_trend(spark: SparkSession, folder: str) -> DataFrame:
    return wide.audience_region_roi_trend(_wide(spark, folder))


def channel_spend_share(spark: SparkSession, folder: str) -> DataFrame:
    return wide.channel_spend_share(_wide(spark, folder))


def channel_ratios(spark: SparkSession, folder: str) -> DataFrame:
    return wide.channel_ratios(_wide(spark, folder))


def audience_engagement(spark: SparkSession, folder: str) -> DataFrame:
    return wide.audience_engagement(_wide(spark, folder))


def creative_performance(spark: SparkSession, folder: str) -> DataFrame:
    return wide.creative_performance(_wide(spark, folder))


def monthly_performance(spark: SparkSession, folder: str) -> DataFrame:
    return wide.monthly_performance(_wide(spark, folder))


def channel_revenue_share(spark: SparkSession, folder: str) -> DataFrame:
    return wide.channel_revenue_share(_wide(spark, folder))


def region_channel_performance(spark: SparkSession, folder: str) -> DataFrame:
    return wide.region_channel_performance(_wide(spark, folder))


def dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    return wide.dashboard_cube(*_inputs(spark, folder))


def monthly_channel_trend(spark: SparkSession, folder: str) -> DataFrame:
    return wide.monthly_channel_trend(_wide(spark, folder))


def region_performance_collated(spark: SparkSession, folder: str) -> DataFrame:
    return wide.region_performance_collated(_wide(spark, folder))


# --- books kept over time ----------------------------------------------------

def month_end_closings(spark: SparkSession, folder: str) -> DataFrame:
    """Close every month in which records were loaded, and report all closings."""
    books = open_database(spark, "closings", folder)
    ledgers.close_months(books, Inputs.read(spark, folder).ad_performance)
    return ledgers.month_end_closings(books)


def daily_budget_ledger(spark: SparkSession, folder: str) -> DataFrame:
    raw = Inputs.read(spark, folder)
    return ledgers.daily_budget_ledger(star.fact_records(raw.ad_performance), raw.campaign_meta)


# --- comparisons -------------------------------------------------------------

def revenue_bridge(spark: SparkSession, folder: str) -> DataFrame:
    return comparisons.revenue_bridge(*_inputs(spark, folder))


def channels_like_for_like(spark: SparkSession, folder: str) -> DataFrame:
    return comparisons.channels_like_for_like(*_inputs(spark, folder))


def loss_making_segments(spark: SparkSession, folder: str) -> DataFrame:
    return comparisons.loss_making_segments(*_inputs(spark, folder))


def budget_cut_plan(spark: SparkSession, folder: str) -> DataFrame:
    fact, campaigns, _ = _inputs(spark, folder)
    return budgets.budget_cut_plan(fact, campaigns)


def campaign_revision_results(spark: SparkSession, folder: str) -> DataFrame:
    raw = Inputs.read(spark, folder)
    return budgets.campaign_revision_results(star.fact_records(raw.ad_performance), raw.campaign_meta)


# --- audits and profiles -----------------------------------------------------

def duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    raw = Inputs.read(spark, folder)
    return quality.duplicate_key_audit(raw.ad_performance, raw.campaign_meta, raw.channel_rates)


def missing_required(spark: SparkSession, folder: str) -> DataFrame:
    fact, _, _ = _inputs(spark, folder)
    return quality.missing_required_audit(fact)


def orphan_keys(spark: SparkSession, folder: str) -> DataFrame:
    raw = Inputs.read(spark, folder)
    return quality.orphan_key_audit(raw.ad_performance, raw.campaign_meta, raw.channel_rates)


def star_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    raw = Inputs.read(spark, folder)
    return quality.star_integrity_audit(raw.ad_performance, raw.campaign_meta, raw.channel_rates)


def column_info(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.column_info(Inputs.read(spark, folder).ad_performance)


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiles.null_counts(Inputs.read(spark, folder).ad_performance)


def describe_columns(spark: SparkSession, folder: str) -> DataFrame:
    fact, _, _ = _inputs(spark, folder)
    return quality.describe_fact(fact)


def approx_describe_columns(spark: SparkSession, folder: str) -> DataFrame:
    fact, _, _ = _inputs(spark, folder)
    return quality.approx_describe_fact(fact)


def approx_distinct_campaigns(spark: SparkSession, folder: str) -> DataFrame:
    fact, _, _ = _inputs(spark, folder)
    return quality.approx_distinct_campaigns(fact)


def preview_fact(spark: SparkSession, folder: str) -> DataFrame:
    """The five records with the smallest ids; only ids are compared across the whole fact."""
    raw = Inputs.read(spark, folder).ad_performance
    first = profiles.preview(raw.select("performance_id").distinct(), ["performance_id"], 5)
    shown = raw.join(F.broadcast(first), "performance_id").select(*raw.columns)
    return star.fact_records(shown).orderBy("performance_id")


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    return quality.wide_correlations(wide.wide_view(*_inputs(spark, folder)))


def spend_revenue_regression(spark: SparkSession, folder: str) -> DataFrame:
    return quality.spend_revenue_regression(wide.wide_view(*_inputs(spark, folder)))


def clean_fact_dataset(spark: SparkSession, folder: str) -> DataFrame:
    """Cleaned records that have a date; those without one are stored beside them."""
    fact, _, _ = _inputs(spark, folder)
    cleaned = cleaning.clean_fact(fact, read_table(spark, folder, "sheet_regions"))
    dated, _ = cleaning.store_clean_fact(cleaned, scratch_path(spark, "clean-fact"))
    return dated


# --- validation --------------------------------------------------------------

def conform_raw_fact(spark: SparkSession, folder: str) -> DataFrame:
    """Conforming raw records; the quarantine is stored beside them."""
    raw = Inputs.read(spark, folder).ad_performance
    accepted, _ = conform.conform_and_quarantine(raw, scratch_path(spark, "conformed-fact"))
    return accepted


def rejected_fact_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The quarantine: one row per raw record and broken rule."""
    raw = Inputs.read(spark, folder).ad_performance
    _, rejected = conform.conform_and_quarantine(raw, scratch_path(spark, "conformed-fact"))
    return rejected


def validate_star_dimensions(spark: SparkSession, folder: str) -> DataFrame:
    """Campaign and channel rows with the rules they break; both outcomes are stored."""
    raw = Inputs.read(spark, folder)
    return conform.validate_dimensions(raw.campaign_meta, raw.channel_rates, scratch_path(spark, "dimensions"))


# --- workbook export ---------------------------------------------------------

def _workbook(spark: SparkSession, folder: str):
    book = WorkbookInputs.read(spark, folder)
    return (book.performance, star.current_campaigns(book.campaign_meta), book.channel_rates,
            book.audiences, book.regions)


def workbook_wide_table(spark: SparkSession, folder: str) -> DataFrame:
    return workbook.workbook_wide_table(*_workbook(spark, folder))


def workbook_overall_performance(spark: SparkSession, folder: str) -> DataFrame:
    return workbook.workbook_overall_performance(*_workbook(spark, folder))


def workbook_channel_performance(spark: SparkSession, folder: str) -> DataFrame:
    return workbook.workbook_channel_performance(*_workbook(spark, folder))


def workbook_dashboard(spark: SparkSession, folder: str) -> DataFrame:
    return workbook.workbook_dashboard(*_workbook(spark, folder))


def workbook_profile(spark: SparkSession, folder: str) -> DataFrame:
    return workbook.workbook_profile(*_workbook(spark, folder))


def reconcile_workbook_star(spark: SparkSession, folder: str) -> DataFrame:
    fact, _, _ = _inputs(spark, folder)
    return ledgers.reconcile_workbook(fact, read_table(spark, folder, "sheet_performance"))


def workbook_report_columns(spark: SparkSession, folder: str) -> DataFrame:
    return workbook.workbook_report_columns(WorkbookInputs.read(spark, folder).performance)


# --- forecasting and batches -------------------------------------------------

def monthly_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue per channel for October to December 2025 from months up to September."""
    return forecast.forecast_revenue(_wide(spark, folder))


def forecast_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue models tested on each month of 2025 with what had arrived before it."""
    raw = Inputs.read(spark, folder)
    return backtest.forecast_backtest(backtest.known_revenue(
        raw.ad_performance, star.current_campaigns(raw.campaign_meta), raw.channel_rates))


def planned_spend_return(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue that each campaign's spend of October to December 2025 is predicted to earn.

    The error of the prediction is stored beside it, next to that of a plain guess.
    """
    totals = spend_return.quarterly_totals(*_inputs(spark, folder))
    forecasts = open_database(spark, "forecasts", folder)
    forecasts.save("planned_spend_return", spend_return.planned_spend_return(totals))
    predicted = forecasts.read("planned_spend_return")
    forecasts.save("planned_spend_errors", spend_return.prediction_errors(predicted, totals))
    return predicted


def marketing_report_batch(spark: SparkSession, folder: str) -> DataFrame:
    """All wide-table reports from one pass over the fact, each stored as a table."""
    return batch.write_report_batch(_wide(spark, folder), open_database(spark, "reports", folder))


def star_report_batch(spark: SparkSession, folder: str) -> DataFrame:
    """The star's eleven reports, from its published tables, each stored beside them."""
    return batch.write_star_reports(_published_star(spark, folder))
