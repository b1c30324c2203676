"""Build the star schema from raw activity records.

Steps, in order:

1. keep the latest delivery of each activity record (``fact_records``);
2. repair the fact's audience labels ('ä€' to an en dash);
3. extract the audience and region dimensions, numbering distinct labels in
   code-point order;
4. swap the labels on the fact for their dimension keys;
5. add the stored row ratios (CTR, conversion rate, ROI) and the calendar key;
6. repair the audience names ('â€“' to a hyphen) without renumbering.

Every step is a pure ``DataFrame -> DataFrame`` function, so a rebuild gives
the same rows.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendsight.functions import (
    CALENDAR_END, CALENDAR_START, date_key, decimal_ratio, is_weekend,
    repair_audience_label, repair_dimension_name)
from spendsight.operators.broadcast import BROADCAST_LIMIT_BYTES, broadcast_if_small
from spendsight.operators.latest import latest_per_key
from spendsight.operators.numbering import Numbered, number_labels, number_rows
from spendsight.sources.tables import FUNNEL, Inputs

FACT_COLUMNS = ["performance_id", "date", "date_id", "campaign_id", "channel_id",
                "audience_id", "region_id", *FUNNEL, "cost", "revenue",
                "ctr", "conversion_rate", "roi"]
STAR_TABLES = ("fact", "campaign", "channel", "audience", "region", "calendar")


def fact_records(ad_performance: DataFrame) -> DataFrame:
    """One row per activity record: its latest delivery by ``loaded_at``."""
    return latest_per_key(ad_performance, "performance_id", "loaded_at")


def current_campaigns(campaign_meta: DataFrame) -> DataFrame:
    """One row per campaign: its latest version by ``updated_at``."""
    return latest_per_key(campaign_meta, "campaign_id", "updated_at")


def repair_fact_labels(fact: DataFrame) -> DataFrame:
    """Repair 'ä€' to an en dash in audience labels of rows with a positive id."""
    return fact.withColumn(
        "target_audience",
        F.when(F.col("performance_id") > 0, repair_audience_label(F.col("target_audience")))
         .otherwise(F.col("target_audience")))


# --- dimensions --------------------------------------------------------------

def audience_dimension(ad_performance: DataFrame) -> Numbered:
    """Distinct repaired audience labels, numbered 1..n in code-point order."""
    labels = ad_performance.select(
        repair_audience_label(F.col("target_audience")).alias("audience_name"))
    return number_labels(labels, "audience_name", "audience_id")


def repair_audience_names(audience: DataFrame) -> DataFrame:
    """Repair 'â€“' to a hyphen in audience names; ids stay as they are."""
    return audience.withColumn("audience_name",
                               repair_dimension_name(F.col("audience_name")))


def region_dimension(ad_performance: DataFrame) -> Numbered:
    """Distinct region labels, exact, numbered 1..n in code-point order."""
    labels = ad_performance.select(F.col("region").alias("region_name"))
    return number_labels(labels, "region_name", "region_id")


def calendar_dimension(spark: SparkSession, start: dt.date = CALENDAR_START,
                       end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day from ``start`` to ``end`` inclusive; empty if reversed."""
    days = max((end - start).days + 1, 0)
    full_date = F.date_add(F.lit(start), F.col("id").cast("int"))
    return (spark.range(days)
            .select(full_date.alias("full_date"))
            .select(date_key(F.col("full_date"), start, end).cast("int").alias("date_id"),
                    "full_date",
                    F.year("full_date").alias("year"),
                    F.month("full_date").alias("month"),
                    F.dayofmonth("full_date").alias("day"),
                    is_weekend(F.col("full_date")).alias("is_weekend")))


# --- keys and row metrics ----------------------------------------------------

def attach_label_key(fact: DataFrame, label: DataFrame | Numbered, label_col: str,
                     dim_label: str, key: str) -> DataFrame:
    """Left-join a dimension key by exact label; unmatched or NULL labels get NULL.

    The dimension is broadcast only after its size has been measured: a
    ``Numbered`` dimension carries its measured size, anything else is
    measured here.
    """
    if isinstance(label, Numbered):
        dim = label.df.select(key, F.col(dim_label).alias("_label"))
        if label.bytes is not None and label.bytes <= BROADCAST_LIMIT_BYTES:
            dim = F.broadcast(dim)
    else:
        dim = broadcast_if_small(label.select(key, F.col(dim_label).alias("_label")))
    return (fact.join(dim, fact[label_col] == dim["_label"], "left")
                .drop("_label"))


def with_audience_key(fact: DataFrame, audience: DataFrame | Numbered) -> DataFrame:
    """Add ``audience_id`` of the fact's repaired label (first repair only)."""
    labelled = fact.withColumn("_audience_label",
                               repair_audience_label(F.col("target_audience")))
    return (attach_label_key(labelled, audience, "_audience_label",
                             "audience_name", "audience_id")
            .drop("_audience_label"))


def with_region_key(fact: DataFrame, region: DataFrame | Numbered) -> DataFrame:
    return attach_label_key(fact, region, "region", "region_name", "region_id")


def with_ctr(fact: DataFrame) -> DataFrame:
    """``ctr = clicks / impressions``, half away from zero to 4 places."""
    return fact.withColumn("ctr", decimal_ratio(
        F.col("clicks"), F.col("impressions"), 4, precision=10,
        num_integral=True, den_integral=True))


def with_conversion_rate(fact: DataFrame) -> DataFrame:
    """``conversion_rate = enrollments / clicks``, half away from zero to 4 places."""
    return fact.withColumn("conversion_rate", decimal_ratio(
        F.col("enrollments"), F.col("clicks"), 4, precision=10,
        num_integral=True, den_integral=True))


def with_roi(fact: DataFrame) -> DataFrame:
    """``roi = (revenue - cost) / cost``, half away from zero to 2 places."""
    return fact.withColumn("roi", decimal_ratio(
        F.col("revenue") - F.col("cost"), F.col("cost"), 2, precision=12))


def with_row_ratios(fact: DataFrame) -> DataFrame:
    return with_roi(with_conversion_rate(with_ctr(fact)))


def with_date_key(fact: DataFrame, start: dt.date = CALENDAR_START,
                  end: dt.date = CALENDAR_END) -> DataFrame:
    """``date_id`` (yyyymmdd) when the date lies in the calendar, else NULL.

    The calendar is a contiguous range of days, so membership is a range test
    and no join (or shuffle) is needed.
    """
    return fact.withColumn("date_id", date_key(F.col("date"), start, end).cast("int"))


def with_report_columns(fact: DataFrame) -> DataFrame:
    """Cost per click, cost per lead and return on spend (6 places), year, month."""
    return fact.withColumns({
        "cpc": decimal_ratio(F.col("cost"), F.col("clicks"), 6, precision=18, den_integral=True),
        "cpl": decimal_ratio(F.col("cost"), F.col("leads"), 6, precision=18, den_integral=True),
        "roas": decimal_ratio(F.col("revenue"), F.col("cost"), 6, precision=18),
        "year": F.year("date"),
        "month": F.month("date"),
    })


def normalize_fact(fact: DataFrame, audience: DataFrame | Numbered,
                   region: DataFrame | Numbered) -> DataFrame:
    """Swap audience and region labels for their keys; drop the arrival time."""
    keyed = with_region_key(with_audience_key(fact, audience), region)
    return keyed.select("performance_id", "date", "campaign_id", "channel_id",
                        "audience_id", "region_id", *FUNNEL, "cost", "revenue")


# --- the star ----------------------------------------------------------------

@dataclass(frozen=True)
class Star:
    """The six tables of the star schema."""

    fact: DataFrame
    campaign: DataFrame
    channel: DataFrame
    audience: DataFrame
    region: DataFrame
    calendar: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in STAR_TABLES}


def star_fact(fact: DataFrame, audience: DataFrame | Numbered,
              region: DataFrame | Numbered) -> DataFrame:
    """The normalized fact with stored ratios and the calendar key."""
    normalized = normalize_fact(fact, audience, region)
    return with_date_key(with_row_ratios(normalized)).select(*FACT_COLUMNS)


def labelled_fact(star: Star) -> DataFrame:
    """The stored fact with its audience and region names in place of their keys."""
    audience = star.audience.select("audience_id", F.col("audience_name").alias("target_audience"))
    region = star.region.select("region_id", F.col("region_name").alias("region"))
    return (star.fact.join(broadcast_if_small(audience), "audience_id", "left")
            .join(broadcast_if_small(region), "region_id", "left"))


def build_star(inputs: Inputs) -> Star:
    """Build all six star tables from raw records, campaigns and channels."""
    spark = inputs.ad_performance.sparkSession
    audience = audience_dimension(inputs.ad_performance)
    region = region_dimension(inputs.ad_performance)
    fact = star_fact(fact_records(inputs.ad_performance), audience, region)
    return Star(fact=fact,
                campaign=current_campaigns(inputs.campaign_meta),
                channel=inputs.channel_rates,
                audience=repair_audience_names(audience.df),
                region=region.df,
                calendar=calendar_dimension(spark))


def assign_row_ids(fact: DataFrame, order: list[str], name: str = "row_number") -> DataFrame:
    """Number fact rows densely 1..N in the given order."""
    return number_rows(fact, order, name=name).df
