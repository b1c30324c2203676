"""Predicted return of planned spend: accuracy on unseen quarters, and small cases by hand."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from spendsight import jobs
from spendsight.plans.spend_return import planned_spend_return, prediction_errors, quarterly_totals
from spendsight.sources.database import open_database
from tests.conftest import data_root


@pytest.mark.parametrize("quarter", [dt.date(2025, 10, 1), dt.date(2025, 1, 1)])
def test_error_on_an_unseen_quarter(spark, quarter):
    totals = quarterly_totals(*jobs._inputs(spark, str(data_root() / "sf0.1")))
    errors = prediction_errors(planned_spend_return(totals, quarter), totals, quarter).first()
    assert errors.model_error < 0.6 * errors.plain_error


def test_one_row_per_campaign_with_planned_spend(spark, odd):
    rows = jobs.planned_spend_return(spark, odd).collect()
    fact, campaigns, channels = jobs._inputs(spark, odd)
    spent = (fact.where("date between '2025-10-01' and '2025-12-31' and target_audience is not null and region is not null")
             .join(campaigns, "campaign_id", "left_semi").join(channels, "channel_id", "left_semi")
             .groupBy("campaign_id").agg(F.coalesce(F.sum("cost"), F.lit(0))).collect())
    assert {r.campaign_id: r.planned_cost for r in rows} == {r[0]: r[1] for r in spent}
    assert all(0 <= r.predicted_revenue < float("inf") for r in rows)
    stored = open_database(spark, "forecasts", odd).read("planned_spend_errors").first()
    assert stored.model_error > 0 and stored.plain_error > 0


def test_campaigns_follow_their_history_and_new_ones_their_channel(spark):
    # made-up totals: channel 1 returns 2 overall, channel 2 returns 1; campaign a earns twice that
    past = [("a", 1, 100, 400), ("b", 1, 300, 400), ("b", 2, 100, 0), ("a", 2, 50, 150)]
    rows = [(c, ch, dt.date(2025, m, 1), Decimal(cost), Decimal(rev)) for m in (1, 4) for c, ch, cost, rev in past]
    quarter = dt.date(2025, 7, 1)
    rows += [("a", 1, quarter, Decimal(10), Decimal(1)), ("new", 1, quarter, Decimal(10), None),
             ("new", 2, quarter, Decimal(5), None), ("none", 9, quarter, Decimal(0), None)]
    totals = spark.createDataFrame(
        rows, "campaign_id string, channel_id int, quarter date, cost decimal(22,2), revenue decimal(22,2)")
    got = {r.campaign_id: r.predicted_revenue for r in planned_spend_return(totals, quarter).collect()}
    assert got == {"a": pytest.approx(10 * 2 * 550 / 250), "new": pytest.approx(25), "none": 0}
    only_planned = planned_spend_return(totals.where(F.col("quarter") == F.lit(quarter)), quarter).collect()
    assert {r.predicted_revenue for r in only_planned} == {0.0} and planned_spend_return(totals.where("false")).count() == 0
