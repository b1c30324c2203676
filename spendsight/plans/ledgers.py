"""Books kept over time: closings of each month, daily budgets, and two sources side by side."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from spendsight.functions.calendar import CALENDAR_END, CALENDAR_START
from spendsight.operators.latest import latest_per_key
from spendsight.plans.star import fact_records
from spendsight.plans.workbook import finite
from spendsight.session import checkpoint_dir
from spendsight.sources.database import Database

TOTAL = DecimalType(22, 2)
DAYS_A_TASK = 1_000_000  # scheduled days that one task lists


def close_months(books: Database, ad_performance: DataFrame, months: list[dt.date] | None = None) -> None:
    """Close ``months`` (any day of each), or every month in which records were loaded.

    Two tables have a partition per closing. ``closing_records`` keeps what the month
    brought, the last delivery of each record loaded in it, so that the fact of any closing
    stays readable. ``closing_figures`` keeps the closing's cost and revenue per activity
    month. Closing a month again replaces its own partitions only.
    """
    closing = F.trunc("loaded_at", "month")
    wanted = F.lit(True) if months is None else closing.isin([m.replace(day=1) for m in months])
    brought = latest_per_key(ad_performance.where(wanted).withColumn("closing", closing),
                             ["performance_id", "closing"], "loaded_at")
    books.replace_partitions("closing_records", brought, ["closing"])
    figures = figures_at_closings(books.read("closing_records"))
    if months is not None:
        figures = figures.where(F.col("closing").isin([m.replace(day=1) for m in months]))
    books.replace_partitions("closing_figures", figures, ["closing"])


def fact_at_closing(books: Database, month: dt.date) -> DataFrame:
    """The fact as it was known at the end of ``month`` (any day of it)."""
    known = books.read("closing_records").where(F.col("closing") <= F.trunc(F.lit(month), "month"))
    return fact_records(known.drop("closing"))


def figures_at_closings(records: DataFrame) -> DataFrame:
    """Records, cost and revenue per closing and activity month.

    Every record adds its values at the closing that brought it and takes back those it had
    at an earlier one. The fact thus shrinks to one row per pair of months in one pass, and
    a closing is the sum of the changes up to it.
    """
    deliveries = Window.partitionBy("performance_id").orderBy("closing")
    values = F.struct(F.trunc("date", "month").alias("activity"), F.lit(1).alias("records"),
                      F.coalesce("cost", F.lit(0)).cast(TOTAL).alias("cost"),
                      F.coalesce("revenue", F.lit(0)).cast(TOTAL).alias("revenue"))
    signed = [F.struct(F.lit(sign).alias("sign"), F.col(c).alias("values"))
              for sign, c in ((1, "new"), (-1, "old"))]
    checkpoint_dir(records.sparkSession)  # makes sure that checkpoints have a folder
    changes = (records
               .select("performance_id", "closing", values.alias("new"))
               .select(F.col("closing").alias("loaded"), "new", F.lag("new").over(deliveries).alias("old"))
               .select("loaded", F.inline(F.array(*signed)))
               .where(F.col("values").isNotNull())
               .groupBy("loaded", "values.activity")
               .agg(*[F.sum(F.col("sign") * F.col(f"values.{m}")).alias(m)
                      for m in ("records", "cost", "revenue")])
               .checkpoint())  # a few rows per month, read twice below

    closings = changes.agg(F.collect_set("loaded")).scalar()
    return (changes.where(F.col("activity").isNotNull())
            .withColumn("closings", closings)
            .withColumn("closing", F.explode(F.filter("closings", lambda c: c >= F.col("loaded"))))
            .groupBy("closing", "activity")
            .agg(F.sum("records").cast("bigint").alias("records"), F.sum("cost").cast(TOTAL).alias("cost"),
                 F.sum("revenue").cast(TOTAL).alias("revenue")))


def month_end_closings(books: Database) -> DataFrame:
    """Cost and revenue of each activity month as stored at every month-end closing."""
    before = Window.partitionBy("activity").orderBy("closing")
    known = books.read("closing_figures").withColumn(
        "earlier", F.lag(F.when(F.col("records") > 0, F.col("revenue"))).over(before))
    return known.where(F.col("records") > 0).select(
        F.year("closing").alias("close_year"), F.month("closing").alias("close_month"),
        F.year("activity").alias("year"), F.month("activity").alias("month"),
        "records", "cost", "revenue",
        (F.col("revenue") - F.col("earlier")).cast(DecimalType(23, 2)).alias("revenue_change"))


def planned_days(campaign_versions: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """``planned`` spend per campaign and scheduled day, by the version in force.

    A few versions stand for very many days, so they are spread over tasks by their days
    before they are listed day by day.
    """
    versions = Window.partitionBy("campaign_id").orderBy("updated_at")
    first_day = F.when(F.row_number().over(versions) == 1, F.lit(start)).otherwise(F.to_date("updated_at"))
    next_version = F.to_date(F.lead("updated_at").over(versions))
    in_force = (campaign_versions
                .select("campaign_id", "budget", "start_date", "end_date", first_day.alias("first_day"),
                        F.coalesce(F.date_sub(next_version, 1), F.lit(end)).alias("last_day"))
                .where(F.col("start_date").isNotNull() & F.col("end_date").isNotNull())
                .withColumn("first_day", F.greatest("first_day", "start_date", F.lit(start)))
                .withColumn("last_day", F.least("last_day", "end_date", F.lit(end)))
                .where(F.col("first_day") <= F.col("last_day")))
    days = in_force.agg(F.sum(F.datediff("last_day", "first_day") + 1)).first()[0] or 0
    return (in_force.repartition(days // DAYS_A_TASK + 1, "campaign_id", "first_day")
            .select("campaign_id", F.explode(F.sequence("first_day", "last_day")).alias("day"),
                    F.coalesce("budget", F.lit(0)).alias("planned")))


def daily_budget_ledger(fact: DataFrame, campaign_versions: DataFrame,
                        start: dt.date = CALENDAR_START, end: dt.date = CALENDAR_END) -> DataFrame:
    """Planned and actual spend per campaign and day, with running totals.

    A day counts by the campaign version recorded last by its end; days before the first
    version count by that one. Days appear when the campaign is scheduled or has spend.
    """
    planned = planned_days(campaign_versions, start, end).withColumn("spent", F.lit(0))
    spent = (fact.where(F.col("date").between(F.lit(start), F.lit(end)))
             .groupBy("campaign_id", F.col("date").alias("day"))
             .agg(F.coalesce(F.sum("cost"), F.lit(0)).alias("spent"))
             .join(campaign_versions.select("campaign_id").distinct(), "campaign_id", "left_semi")
             .select("campaign_id", "day", F.lit(0).alias("planned"), "spent"))
    days = planned.union(spent).groupBy("campaign_id", "day").agg(
        F.sum("planned").cast(DecimalType(12, 2)).alias("planned"),
        F.sum("spent").cast(TOTAL).alias("spent"))
    to_date = Window.partitionBy("campaign_id").orderBy("day")
    return days.select("*", *[F.sum(c).over(to_date).cast(TOTAL).alias(f"{c}_to_date")
                              for c in ("planned", "spent")])


def reconcile_workbook(fact: DataFrame, sheet: DataFrame) -> DataFrame:
    """Workbook and star side by side per campaign, channel and month.

    Both sides are stacked and totalled together, so a missing key is a group of its own
    and a group found on one side only shows zeros on the other.
    """
    keys = ["campaign_id", "channel_id", "year", "month"]
    star = fact.select("campaign_id", "channel_id", F.year("date").alias("year"),
                       F.month("date").alias("month"), F.lit(1).alias("star_records"),
                       F.col("enrollments").alias("star_enrollments"), F.col("cost").alias("star_cost"),
                       F.col("revenue").alias("star_revenue"))
    workbook = sheet.select("campaign_id", "channel_id", F.col("date_year").alias("year"),
                            F.col("date_month_index").alias("month"), F.lit(1).alias("workbook_records"),
                            F.col("enrollments").alias("workbook_enrollments"),
                            finite("cost_inr").alias("workbook_cost"),
                            finite("revenue_inr").alias("workbook_revenue"))
    types = {"records": ("bigint", "bigint"), "enrollments": ("bigint", "bigint"),
             "cost": (TOTAL, "double"), "revenue": (TOTAL, "double")}
    sides = [(f"{side}_{m}", types[m][i]) for m in types for i, side in enumerate(("star", "workbook"))]
    totals = star.unionByName(workbook, allowMissingColumns=True).groupBy(*keys).agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast(t).alias(c) for c, t in sides])

    def close(measure: str):
        return F.abs(F.col(f"star_{measure}").cast("double") - F.col(f"workbook_{measure}")) < 0.01

    agrees = ((F.col("star_records") == F.col("workbook_records"))
              & (F.col("star_enrollments") == F.col("workbook_enrollments"))
              & close("cost") & close("revenue"))
    return totals.withColumn("agrees", agrees)
