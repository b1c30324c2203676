"""Cases at the edges of types, labels and storage."""

import datetime as dt
from decimal import Decimal as D

from pyspark.sql import functions as F

from spendsight import jobs
from spendsight.functions.labels import collation_key
from spendsight.functions.ratios import decimal_ratio
from spendsight.operators.numbering import number_labels
from spendsight.plans import reports
from spendsight.sources import conform
from spendsight.sources.database import Database
from spendsight.sources.tables import Inputs
from tests import fixtures


def test_labels_merge_by_case_and_accent_only(spark):
    groups = [["Éast", "east", "ÉAST"], ["Øst"], ["Ost", "ost"], ["æ"], ["ae"], ["कि", "क"], ["L"], ["Ł"], ["Ａ"], ["A"],
              ["a b"], ["a b"], ["east "]]
    rows = [(k, label) for k, group in enumerate(groups) for label in group]
    keyed = spark.createDataFrame(rows, "k int, label string").withColumn("key", collation_key(F.col("label")))
    per_key = keyed.groupBy("key").agg(F.collect_set("k").alias("k")).collect()
    assert sorted(r.k for r in per_key) == [[k] for k in range(len(groups))]


def test_extreme_ratio_is_null(spark):
    row = spark.sql("select 2000000 a, 1 b, 3 c").select(
        decimal_ratio(F.col("a"), F.col("b"), 4, precision=10, num_integral=True, den_integral=True),
        decimal_ratio(F.col("c"), F.col("b"), 4, precision=10, num_integral=True, den_integral=True)).first()
    assert tuple(row) == (None, D("3.0000"))


def test_mean_roi_is_rounded_once(spark, monkeypatch):
    # 5,050,000.50 over 10,000,001 rows is just below half a hundredth above 0.50
    totals = spark.createDataFrame([("a", D("5050000.50"), 10_000_001), ("b", D("-0.01"), 2), ("c", D("0.03"), 2), ("d", None, 0)],
                                   "campaign_name string, roi_sum decimal(38,2), roi_n long")
    monkeypatch.setattr(reports, "_by_campaign_name", lambda *a, **k: totals)
    means = reports._mean_roi_by_name(totals, totals)
    assert {r[0]: r[1] for r in means.collect()} == {"a": D("0.50"), "b": D("-0.01"), "c": D("0.02"), "d": None}


def test_validation_of_an_empty_delivery(spark, tmp_path):
    raw = fixtures.ad_performance(spark).where("false")
    accepted, rejected = conform.conform_and_quarantine(raw, str(tmp_path / "facts"))
    assert accepted.count() == 0 and rejected.count() == 0


def test_labels_are_numbered_over_several_partitions(spark):
    labels = spark.range(5000).select(F.concat(F.lit("x"), F.col("id") % 1700).alias("label"))
    numbered = number_labels(labels.repartition(7), "label", "key")
    got = [r.label for r in numbered.df.orderBy("key").collect()]
    assert got == sorted({f"x{i}" for i in range(1700)}) and numbered.rows == 1700


def test_republishing_replaces_and_read_finds_it(spark, sf_small):
    first = {r.table_name: r.row_count for r in jobs.publish_star_tables(spark, sf_small).collect()}
    again = {r.table_name: r.row_count for r in jobs.publish_star_tables(spark, sf_small).collect()}
    assert first == again and jobs.read_star_fact(spark, sf_small).count() == first["fact"]


def test_campaign_versions_in_any_order_and_twice(spark, sf_small, tmp_path):
    feed = Inputs.read(spark, sf_small).campaign_meta
    cut = F.lit(dt.datetime(2024, 9, 1))
    parts = [feed.where(F.col("updated_at") >= cut), feed.where(F.col("updated_at") < cut), feed.limit(50)]
    for part in parts:
        merged = Database(spark, str(tmp_path / "c")).merge_versions("campaign", part, "campaign_id", "updated_at")
    assert sorted(merged.collect(), key=str) == sorted(jobs.upsert_campaign_versions(spark, sf_small).collect(), key=str)
