"""The revenue forecast judged against held-out months it never sees."""

import pytest
from pyspark.sql import functions as F

from spendsight import jobs
from spendsight.plans import forecast, star, wide
from spendsight.sources.tables import Inputs


@pytest.mark.parametrize("dataset", ["sf0.01", "sf0.1"])
def test_forecast_error_on_held_out_quarter(spark, dataset):
    from tests.conftest import data_root

    folder = str(data_root() / dataset)
    predicted = jobs.monthly_revenue_forecast(spark, folder)
    rows = predicted.collect()
    raw = Inputs.read(spark, folder)
    src = wide.WideSource(star.fact_records(raw.ad_performance),
                          star.current_campaigns(raw.campaign_meta), raw.channel_rates)
    actual = (src.rollup(["channel", "year", "month"], sums=["revenue"])
                 .where((F.col("year") == 2025) & (F.col("month") >= 10))
                 .withColumn("revenue", F.col("revenue").cast("double")))
    channels = {r["channel"] for r in src.rollup(["channel"], sums=["revenue"]).collect()}
    assert {(r["channel"], r["year"], r["month"]) for r in rows} == {
        (c, 2025, m) for c in channels for m in (10, 11, 12)}
    assert all(r["predicted_revenue"] >= 0 for r in rows)
    assert forecast.weighted_absolute_percentage_error(predicted, actual) <= 0.35


def test_forecast_ignores_months_after_cutoff(spark, sf_medium):
    """Changing revenue after the cutoff must not change the prediction."""
    raw = Inputs.read(spark, sf_medium)
    fact = star.fact_records(raw.ad_performance)
    late = F.col("date") >= F.lit("2025-10-01").cast("date")
    doubled = fact.withColumn("revenue", F.when(late, F.col("revenue") * 2)
                              .otherwise(F.col("revenue")).cast("decimal(12,2)"))
    campaigns = star.current_campaigns(raw.campaign_meta)
    a = forecast.forecast_revenue(wide.WideSource(fact, campaigns, raw.channel_rates)).collect()
    b = forecast.forecast_revenue(wide.WideSource(doubled, campaigns, raw.channel_rates)).collect()
    assert a == b
