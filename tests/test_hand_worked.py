"""Operators and reports on the hand-built case, with row order asserted."""

import datetime as dt
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from spendsight.plans import reports, star, wide
from spendsight.sources.tables import Inputs
from tests import fixtures


@pytest.fixture(scope="module")
def case(spark):
    raw = Inputs(fixtures.ad_performance(spark), fixtures.campaign_meta(spark),
                 fixtures.channel_rates(spark))
    fact = star.fact_records(raw.ad_performance)
    campaigns = star.current_campaigns(raw.campaign_meta)
    return raw, fact, campaigns, wide.WideSource(fact, campaigns, raw.channel_rates)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_label_repairs_and_audience_ids(case):
    raw, *_ = case
    audience = star.audience_dimension(raw.ad_performance).df.orderBy("audience_id")
    assert rows(audience) == [(1, "18â€“24"), (2, "35–44"), (3, "55+")]
    assert rows(star.repair_audience_names(audience).orderBy("audience_id")) == [
        (1, "18-24"), (2, "35–44"), (3, "55+")]


def test_row_ratios_round_half_away_from_zero(case):
    _, fact, _, _ = case
    ratios = star.with_row_ratios(fact).orderBy("performance_id")
    assert [r["ctr"] for r in ratios.collect()] == [
        D("0.0500"), D("0.0313"), None, D("0.6000"), D("0.0100"), D("0.0200")]
    assert [r["conversion_rate"] for r in ratios.collect()] == [
        D("0.0400"), D("0.0600"), None, D("0.0500"), D("0.1000"), D("0.2500")]
    assert [r["roi"] for r in ratios.collect()] == [
        D("1.00"), D("0.13"), D("0.38"), D("1.50"), None, D("-1.00")]


def test_star_keeps_every_record_and_money(case):
    raw, fact, _, _ = case
    built = star.build_star(raw)
    assert built.fact.count() == 6
    totals = built.fact.agg(F.sum("cost"), F.sum("revenue")).first()
    assert tuple(totals) == (D("12390.00"), D("19174.20"))
    keyed = {r["performance_id"]: (r["audience_id"], r["region_id"], r["date_id"])
             for r in built.fact.collect()}
    assert keyed[5] == (None, 2, None)        # NULL audience; date after the calendar
    assert keyed[6] == (3, None, 20240201)    # NULL region
    assert built.calendar.count() == 731
    assert built.calendar.where("is_weekend").count() == 208


def test_campaign_reports(case):
    _, fact, campaigns, _ = case
    assert rows(reports.campaign_profit(fact, campaigns)) == [
        ("Alpha", D("12090.00"), D("18874.20"), D("6784.20")),
        ("Beta", D("100.00"), D("300.00"), D("200.00"))]
    assert rows(reports.high_roi_campaigns(fact, campaigns)) == [("Beta", D("1.50"))]
    assert rows(reports.above_average_roi_campaigns(fact, campaigns)) == [
        ("Beta", D("1.50")), ("Alpha", D("0.50"))]
    assert rows(reports.budget_pacing(fact, campaigns)) == [
        ("K1", "Alpha", D("1300.00"), D("12000.00"), D("92.31"), dt.date(2024, 1, 10))]


def test_fact_reports(case):
    _, fact, _, _ = case
    assert rows(reports.audience_enrollments(fact)) == [("18-24", 8), ("55+", 8), ("35–44", 0)]
    assert rows(reports.ctr_outliers(fact)) == [(dt.date(2024, 2, 29), D("0.6000"), D("250.00"))]
    assert sorted(rows(reports.weekend_performance(fact))) == [
        (False, D("12250.00"), D("0.500000")), (True, D("6874.20"), D("0.255000"))]
    assert rows(reports.top_campaigns(fact)) == [("K1", 8), (None, 5), ("K3", 4)]
    assert [(r[0], r[3]) for r in rows(reports.lead_conversion(fact))] == [
        ("K2", None), ("K1", D("26.67")), ("K3", D("40.00")), (None, D("50.00"))]
    assert rows(reports.top_segments(fact)) == [("18-24", "North", D("1.56"), 8, D("12000.00"))]


def test_wide_reports(case):
    *_, src = case
    assert rows(wide.overall_performance(src)) == [(D("12190.00"), D("19124.20"), D("1.57"))]
    assert rows(wide.channel_spend_share(src)) == [
        ("Facebook", D("6090.00"), 50.0), ("Google Ads", D("100.00"), 0.8),
        ("LinkedIn", D("6000.00"), 49.2)]
    assert rows(wide.creative_performance(src)) == [
        ("Asset A", 150, 30, D("18750.00")), ("Asset B", 60, 6, D("250.00"))]
    stages = rows(wide.funnel_by_stage(src))
    assert [s[1] for s in stages] == ["impressions", "clicks", "leads", "applications",
                                      "enrollments"]
    assert stages[0][2:] == (1000, 100, 3200)


def test_empty_fact_gives_zero_totals(spark, case):
    raw, _, campaigns, _ = case
    empty = raw.ad_performance.limit(0)
    src = wide.WideSource(star.fact_records(empty), campaigns, raw.channel_rates)
    assert rows(wide.overall_performance(src)) == [(D("0.00"), D("0.00"), None)]
    assert rows(wide.channel_performance(src)) == []
    assert rows(reports.top_campaigns(star.fact_records(empty))) == []


def test_reversed_calendar_is_empty(spark):
    assert star.calendar_dimension(spark, dt.date(2025, 1, 2), dt.date(2025, 1, 1)).count() == 0
    one = star.calendar_dimension(spark, dt.date(2025, 1, 4), dt.date(2025, 1, 4)).collect()
    assert [tuple(r) for r in one] == [(20250104, dt.date(2025, 1, 4), 2025, 1, 4, True)]


def test_all_null_measure_is_null_in_sql_reports_and_zero_in_wide(spark, case):
    _, _, campaigns, _ = case
    nulls = [(*r[:11], None, r[12]) for r in fixtures.RECORDS]
    fact = star.fact_records(fixtures.ad_performance(spark, nulls))
    profit = {r[0]: r for r in rows(reports.campaign_profit(fact, campaigns))}
    assert profit["Alpha"][1] is None and profit["Alpha"][3] is None
    src = wide.WideSource(fact, campaigns, fixtures.channel_rates(spark))
    assert rows(wide.overall_performance(src))[0][0] == D("0.00")


def test_latest_delivery_wins_and_repeats_collapse(spark):
    later = fixtures.T0 + dt.timedelta(days=3)
    r = fixtures.RECORDS[0]
    corrected = (r[0], r[1], r[2], r[3], r[4], *r[6:11], D("5000.00"), r[12], r[5], later)
    repeat = (r[0], r[1], r[2], r[3], r[4], *r[6:13], r[5], fixtures.T0)
    fact = star.fact_records(fixtures.ad_performance(spark, extra=[corrected, repeat]))
    assert fact.count() == 6
    assert fact.where("performance_id = 1").first()["cost"] == D("5000.00")


def _pearson(pairs):
    """Brute-force sample correlation over (a, b) pairs with both present."""
    pairs = [(a, b) for a, b in pairs if a is not None and b is not None]
    n = len(pairs)
    if n < 2:
        return None
    ma = sum(a for a, _ in pairs) / n
    mb = sum(b for _, b in pairs) / n
    cov = sum((a - ma) * (b - mb) for a, b in pairs)
    va = sum((a - ma) ** 2 for a, _ in pairs)
    vb = sum((b - mb) ** 2 for _, b in pairs)
    return None if va == 0 or vb == 0 else cov / (va * vb) ** 0.5


def test_correlation_matrix_matches_brute_force(spark):
    from spendsight.operators import profiles

    data = [(1.0, 2.0, 5.0, None), (2.0, 4.5, 5.0, 1.0), (3.0, 5.0, 5.0, None),
            (4.0, None, 5.0, None), (None, 1.0, None, None)]
    cols = ["a", "b", "flat", "lonely"]
    df = spark.createDataFrame(data, "a double, b double, flat double, lonely double")
    got = rows(profiles.correlation_matrix(df, cols))
    assert [r[0] for r in got] == cols
    for i, row in enumerate(got):
        for j, value in enumerate(row[1:]):
            if i == j:
                column = [r[i] for r in data if r[i] is not None]
                spread = len(column) >= 2 and max(column) > min(column)
                assert value == (1.0 if spread else None)
            else:
                want = _pearson([(r[i], r[j]) for r in data])
                assert value == pytest.approx(want) if want is not None else value is None
    empty = profiles.correlation_matrix(df.limit(0), cols)
    assert rows(empty) == [(c, None, None, None, None) for c in cols]


def test_campaign_funnel_rates_by_hand(spark):
    # Gamma's only record has no clicks, so every step rate is NULL.
    gamma = (7, dt.date(2024, 1, 8), "K4", 1, "55+", 500, 0, 0, 0, 0, D("10.00"), D("0.00"),
             "North", fixtures.T0)
    fact = star.fact_records(fixtures.ad_performance(spark, extra=[gamma]))
    src = wide.WideSource(fact, star.current_campaigns(fixtures.campaign_meta(spark)),
                          fixtures.channel_rates(spark))
    assert rows(wide.campaign_funnel_rates(src)) == [
        ("Alpha", 150, 30, 15, 8, D("20.00"), D("50.00"), D("53.33")),
        ("Beta", 60, 6, 3, 3, D("10.00"), D("50.00"), D("100.00")),
        ("Gamma", 0, 0, 0, 0, None, None, None),
    ]


def test_late_arrival_profile_by_hand(spark):
    # Loaded at T0 (2026-02-01): 30 days after is on time, 31 days is late,
    # and a record without a date is never late.
    def record(pid, date, channel, revenue):
        return (pid, date, "K1", channel, "55+", 1, 1, 1, 1, 1, D("1.00"), revenue, "North",
                fixtures.T0)

    raw = fixtures.ad_performance(spark, records=[], extra=[
        record(1, dt.date(2026, 1, 2), 1, D("100.00")),
        record(2, dt.date(2026, 1, 1), 1, D("50.00")),
        record(3, None, 1, D("25.00")),
        record(4, dt.date(2025, 12, 1), None, None),
    ])
    got = reports.late_arrival_profile(star.fact_records(raw), fixtures.channel_rates(spark))
    assert rows(got) == [
        (None, None, 1, 1, D("100.00"), D("0.00"), D("0.00"), None),
        (1, "Facebook", 3, 1, D("33.33"), D("175.00"), D("50.00"), D("28.57")),
    ]
