"""Month-end closings: their figures, their facts, and closing a month again."""

import datetime as dt

from pyspark.sql import functions as F

from spendsight.plans.ledgers import close_months, fact_at_closing, month_end_closings
from spendsight.sources.database import Database
from spendsight.sources.tables import read_table


def _files(folder):
    return {p: p.stat().st_mtime_ns for p in folder.rglob("*.parquet")}


def test_fact_of_a_closing_adds_up(spark, odd, tmp_path):
    books = Database(spark, str(tmp_path))
    close_months(books, read_table(spark, odd, "ad_performance"))
    reported = {(r.close_year, r.close_month): (r.records, r.revenue) for r in
                month_end_closings(books).groupBy("close_year", "close_month")
                .agg(F.sum("records").alias("records"), F.sum("revenue").alias("revenue")).collect()}
    months = sorted(reported)
    for year, month in (months[0], months[len(months) // 2], months[-1]):
        fact = fact_at_closing(books, dt.date(year, month, 15))
        known = fact.where(F.col("date").isNotNull()).agg(F.count("*"), F.sum("revenue")).first()
        assert tuple(known) == reported[(year, month)]


def test_closing_a_month_again_replaces_only_that_closing(spark, odd, tmp_path):
    books, raw = Database(spark, str(tmp_path)), read_table(spark, odd, "ad_performance")
    close_months(books, raw)
    reported, before = sorted(month_end_closings(books).collect()), _files(tmp_path)
    month = dt.date(reported[len(reported) // 2].close_year, reported[len(reported) // 2].close_month, 20)
    close_months(books, raw, [month])
    after = _files(tmp_path)
    own = f"closing={month.replace(day=1)}"
    assert {p for p in before if after.get(p) != before[p]} == {p for p in before if own in str(p)} != set()
    assert sorted(month_end_closings(books).collect()) == reported

    # a delivery that turns up late in an old month changes that closing, and no later one
    late = raw.where(F.trunc("loaded_at", "month") == F.lit(month.replace(day=1))).where("revenue is not null").withColumn(
        "revenue", (F.col("revenue") + 1).cast("decimal(12,2)"))
    close_months(books, late, [month])

    def figures(rows, own):
        return {tuple(r)[:7] for r in rows if ((r.close_year, r.close_month) == (month.year, month.month)) == own}

    changed = month_end_closings(books).collect()
    assert figures(changed, own=False) == figures(reported, own=False)
    assert figures(changed, own=True) != figures(reported, own=True)


def test_closings_found_by_another_catalog(spark, odd, tmp_path):
    raw = read_table(spark, odd, "ad_performance")
    books = Database(spark, str(tmp_path), "first_books")
    close_months(books, raw)
    other = Database(spark, str(tmp_path), "other_books")
    assert other.has("closing_figures") and not other.has("nothing")
    assert sorted(other.read("closing_figures").collect()) == sorted(books.read("closing_figures").collect())
