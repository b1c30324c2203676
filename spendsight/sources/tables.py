"""Declared schemas of the input tables and a typed reader.

Inputs are Parquet tables named ``<folder>/<table>.parquet``. Reading with an
explicit schema keeps column types stable across files and skips inference;
Spark still prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    DateType, DecimalType, DoubleType, IntegerType, LongType, StringType,
    StructField, StructType, TimestampType)

MONEY = DecimalType(12, 2)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


FUNNEL = ("impressions", "clicks", "leads", "applications", "enrollments")

AD_PERFORMANCE = _schema(
    ("performance_id", LongType()), ("date", DateType()), ("campaign_id", StringType()),
    ("channel_id", IntegerType()), ("target_audience", StringType()),
    ("impressions", IntegerType()), ("clicks", IntegerType()), ("leads", IntegerType()),
    ("applications", IntegerType()), ("enrollments", IntegerType()),
    ("cost", MONEY), ("revenue", MONEY), ("region", StringType()),
    ("loaded_at", TimestampType()))

CAMPAIGN_META = _schema(
    ("campaign_id", StringType()), ("campaign_name", StringType()), ("objective", StringType()),
    ("start_date", DateType()), ("end_date", DateType()), ("budget", MONEY),
    ("campaign_type", StringType()), ("creative_type", StringType()),
    ("creative_asset", StringType()), ("manager", StringType()),
    ("conversion_goal", StringType()), ("updated_at", TimestampType()))

CHANNEL_RATES = _schema(
    ("channel_id", IntegerType()), ("channel", StringType()), ("avg_cpm", DecimalType(6, 2)),
    ("avg_cpc", DecimalType(5, 2)), ("remarks", StringType()))

SHEET_PERFORMANCE = _schema(
    ("record_id", LongType()), ("campaign_id", StringType()), ("channel_id", IntegerType()),
    ("target_audience_id", IntegerType()), ("region_id", IntegerType()),
    ("impressions", LongType()), ("clicks", LongType()), ("leads", LongType()),
    ("applications", LongType()), ("enrollments", LongType()),
    ("cost_inr", DoubleType()), ("revenue_inr", DoubleType()),
    ("ctr", DoubleType()), ("roas", DoubleType()), ("cpc", DoubleType()), ("cpl", DoubleType()),
    ("date_year", IntegerType()), ("date_month_index", IntegerType()))

SHEET_AUDIENCES = _schema(("target_audience_id", IntegerType()), ("target_audience", StringType()))
SHEET_REGIONS = _schema(("region_id", IntegerType()), ("region", StringType()))

SCHEMAS = {
    "ad_performance": AD_PERFORMANCE,
    "campaign_meta": CAMPAIGN_META,
    "channel_rates": CHANNEL_RATES,
    "sheet_performance": SHEET_PERFORMANCE,
    "sheet_audiences": SHEET_AUDIENCES,
    "sheet_regions": SHEET_REGIONS,
}


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(folder, name))


@dataclass(frozen=True)
class Inputs:
    """The raw inputs of one dataset: activity records and their dimensions."""

    ad_performance: DataFrame
    campaign_meta: DataFrame
    channel_rates: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "Inputs":
        return cls(read_table(spark, folder, "ad_performance"),
                   read_table(spark, folder, "campaign_meta"),
                   read_table(spark, folder, "channel_rates"))


@dataclass(frozen=True)
class WorkbookInputs:
    """The workbook export: a fact sheet and its audience and region sheets."""

    performance: DataFrame
    audiences: DataFrame
    regions: DataFrame
    campaign_meta: DataFrame
    channel_rates: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> "WorkbookInputs":
        return cls(read_table(spark, folder, "sheet_performance"),
                   read_table(spark, folder, "sheet_audiences"),
                   read_table(spark, folder, "sheet_regions"),
                   read_table(spark, folder, "campaign_meta"),
                   read_table(spark, folder, "channel_rates"))
