"""The daily budget ledger lists the scheduled days of many campaigns in many tasks."""

import datetime as dt

from pyspark.sql import functions as F

from spendsight.plans import ledgers


def test_planned_days_are_spread_over_tasks(spark, monkeypatch):
    monkeypatch.setattr(ledgers, "DAYS_A_TASK", 1000)
    start, end = dt.date(2024, 1, 1), dt.date(2024, 12, 31)
    versions = spark.range(100).select(
        F.col("id").cast("string").alias("campaign_id"), F.lit(5).cast("decimal(12,2)").alias("budget"),
        F.lit(start).alias("start_date"), F.lit(end).alias("end_date"), F.lit(dt.datetime(2024, 1, 1)).alias("updated_at"))
    tasks = ledgers.planned_days(versions, start, end).groupBy(F.spark_partition_id()).count().collect()
    assert sum(t["count"] for t in tasks) == 100 * 366 and max(t["count"] for t in tasks) < 5000
