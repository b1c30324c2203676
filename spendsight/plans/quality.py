"""Audits of the star's declared constraints and profiles of the raw fact."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendsight.functions import in_calendar, repair_audience_label, repair_dimension_name
from spendsight.operators import audits, profiles
from spendsight.plans.star import Star
from spendsight.session import checkpoint_dir
from spendsight.sources.tables import FUNNEL

# Foreign keys of the fact and the tables that they refer to.
FOREIGN_KEYS = {"campaign_id": "campaign", "channel_id": "channel", "date": "calendar"}
NUMERIC_FACT_COLUMNS = [*FUNNEL, "cost", "revenue"]
CORRELATED_COLUMNS = [*FUNNEL, "cost", "revenue", "ctr", "roas"]


def _repaired_audience_names(ad_performance: DataFrame) -> DataFrame:
    """Names of the repaired audience dimension, one row per dimension entry."""
    labels = (ad_performance.where(F.col("target_audience").isNotNull())
              .select(repair_audience_label(F.col("target_audience")).alias("audience_name"))
              .distinct())
    return labels.select(repair_dimension_name(F.col("audience_name")).alias("audience_name"))


def duplicate_key_audit(ad_performance: DataFrame, campaign_meta: DataFrame,
                        channel_rates: DataFrame) -> DataFrame:
    """Repeated primary-key and unique-name values over all raw rows."""
    return (audits.duplicate_keys(ad_performance, "ad_performance", "performance_id")
            .unionByName(audits.duplicate_keys(campaign_meta, "campaign_meta", "campaign_id"))
            .unionByName(audits.duplicate_keys(channel_rates, "channel_rates", "channel_id"))
            .unionByName(audits.duplicate_keys(_repaired_audience_names(ad_performance),
                                               "audience", "audience_name")))


def missing_required_audit(fact: DataFrame) -> DataFrame:
    """Fact rows lacking a required value (performance_id or date)."""
    return audits.missing_required(fact, ["performance_id", "loaded_at"],
                                   ["performance_id", "date"])


def records_by_id(ad_performance: DataFrame) -> DataFrame:
    """Per record id its rows (``copies``) and the foreign keys of its latest delivery.

    One aggregation by id gives both what the key audit and what the fact need.
    """
    latest = F.max_by(F.struct(*FOREIGN_KEYS), "loaded_at")
    return (ad_performance.groupBy("performance_id").agg(F.count(F.lit(1)).alias("copies"), latest.alias("latest"))
            .select("performance_id", "copies", "latest.*"))


def key_usage(records: DataFrame) -> DataFrame:
    """How often the fact uses each value of each foreign key, from one pass over ``records``.

    ``relationship`` names the parent table and ``key_value`` is the value as text; missing
    values count too. A last row without either counts ids with several rows, and these rows.
    """
    sets = records.groupingSets([[k] for k in FOREIGN_KEYS] + [[]], *FOREIGN_KEYS).agg(
        F.grouping_id().alias("others"), F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("copies") > 1).alias("repeated_ids"),
        F.coalesce(F.sum(F.when(F.col("copies") > 1, F.col("copies"))), F.lit(0)).alias("repeated_rows"))
    every = 2 ** len(FOREIGN_KEYS) - 1  # the grouping id has a bit for each key that is not grouped by
    relationship, value = F.lit(None).cast("string"), F.lit(None).cast("string")
    for i, (key, parent) in enumerate(FOREIGN_KEYS.items()):
        own = F.col("others") == every - (1 << len(FOREIGN_KEYS) - 1 - i)
        relationship = F.when(own, F.lit(parent)).otherwise(relationship)
        value = F.when(own, F.col(key).cast("string")).otherwise(value)
    return sets.select(relationship.alias("relationship"), value.alias("key_value"), "row_count", "repeated_ids",
                       "repeated_rows")


def _orphans(usage: DataFrame, campaign_meta: DataFrame, channel_rates: DataFrame) -> DataFrame:
    parents = (campaign_meta.select(F.lit("campaign").alias("relationship"), F.col("campaign_id").alias("key_value"))
               .union(channel_rates.select(F.lit("channel"), F.col("channel_id").cast("string"))))
    on_calendar = (F.col("relationship") == "calendar") & in_calendar(F.col("key_value").try_cast("date"))
    used = usage.where(F.col("relationship").isNotNull() & F.col("key_value").isNotNull() & ~F.coalesce(on_calendar, F.lit(False)))
    return used.join(parents, ["relationship", "key_value"], "left_anti")


def orphan_key_audit(ad_performance: DataFrame, campaign_meta: DataFrame,
                     channel_rates: DataFrame) -> DataFrame:
    """Fact keys with no parent: unknown campaign or channel, date off the calendar."""
    usage = key_usage(records_by_id(ad_performance))
    return _orphans(usage, campaign_meta, channel_rates).select("relationship", "key_value", "row_count")


def scorecard(usage: DataFrame, campaigns: DataFrame, channels: DataFrame, audience_names: DataFrame,
              table: str, campaign_table: str, channel_table: str) -> DataFrame:
    """One row per declared constraint of the star (eight rows), from stored ``usage``.

    The last three arguments name the audited tables.
    """
    missing = usage.where((F.col("relationship") == "calendar") & F.col("key_value").isNull())
    orphans = _orphans(usage, campaigns, channels)
    pieces = [
        usage.where(F.col("relationship").isNull()).select(
            F.lit("duplicate_keys").alias("audit"), F.lit(f"{table}.performance_id").alias("subject"),
            F.col("repeated_ids").alias("violations"), F.col("repeated_rows").cast("bigint").alias("affected_rows"))]
    pieces += [audits.summarize(audits.duplicate_keys(df, name, key), "duplicate_keys", f"{name}.{key}", "row_count")
               for df, name, key in [(campaigns, campaign_table, "campaign_id"), (channels, channel_table, "channel_id"),
                                     (audience_names, "audience", "audience_name")]]
    pieces.append(missing.agg(F.coalesce(F.sum("row_count"), F.lit(0)).alias("n")).select(
        F.lit("missing_required").alias("audit"), F.lit("fact.date").alias("subject"),
        F.col("n").alias("violations"), F.col("n").alias("affected_rows")))
    pieces += [audits.summarize(orphans.where(F.col("relationship") == parent), "orphan_keys", f"fact.{key}", "row_count")
               for key, parent in FOREIGN_KEYS.items()]
    return reduce(DataFrame.unionByName, pieces)


def star_integrity_audit(ad_performance: DataFrame, campaign_meta: DataFrame, channel_rates: DataFrame) -> DataFrame:
    """The scorecard over all raw rows and the fact that they give.

    The usage of keys, a row per different value, is stored once for all constraints.
    """
    checkpoint_dir(ad_performance.sparkSession)
    usage = key_usage(records_by_id(ad_performance)).checkpoint()
    return scorecard(usage, campaign_meta, channel_rates, _repaired_audience_names(ad_performance),
                     "ad_performance", "campaign_meta", "channel_rates")


def audit_published_star(star: Star) -> DataFrame:
    """The scorecard over the stored tables of a star."""
    checkpoint_dir(star.fact.sparkSession)
    records = star.fact.groupBy("performance_id").agg(
        F.count(F.lit(1)).alias("copies"), *[F.first(k).alias(k) for k in FOREIGN_KEYS])
    return scorecard(key_usage(records).checkpoint(), star.campaign, star.channel, star.audience,
                     "fact", "campaign", "channel")


def describe_fact(fact: DataFrame) -> DataFrame:
    return profiles.describe_columns(fact, NUMERIC_FACT_COLUMNS)


def approx_describe_fact(fact: DataFrame) -> DataFrame:
    return profiles.approx_describe_columns(fact, NUMERIC_FACT_COLUMNS)


def approx_distinct_campaigns(fact: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per channel: exact record count and an estimate of distinct campaigns (HLL++)."""
    return fact.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("records"),
        F.approx_count_distinct("campaign_id", rsd).cast("bigint").alias("approx_campaigns"))


def wide_correlations(wide_rows: DataFrame) -> DataFrame:
    rows = wide_rows.withColumn("ctr", F.col("ctr").cast("double"))
    return profiles.correlation_matrix(rows, CORRELATED_COLUMNS)


def spend_revenue_regression(wide_rows: DataFrame) -> DataFrame:
    return profiles.linear_fit(wide_rows, "channel", "cost", "revenue")
