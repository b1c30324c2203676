"""Small hand-built inputs with answers worked out by hand.

Made up for the tests: four campaigns (two share a name, one has a zero
budget), three channels and six activity records covering a zero-impression
row, a zero-cost row, a date after the calendar, a NULL audience, a NULL
campaign and region, and both kinds of broken dash in audience labels.
"""

import datetime as dt
from decimal import Decimal as D

from spendsight.sources.tables import AD_PERFORMANCE, CAMPAIGN_META, CHANNEL_RATES

T0 = dt.datetime(2026, 2, 1, 12, 0, 0)

CAMPAIGNS = [
    # campaign_id, campaign_name, start, end, budget, creative_asset
    ("K1", "Alpha", dt.date(2024, 1, 1), dt.date(2024, 1, 10), D("1300.00"), "Asset A"),
    ("K2", "Alpha", dt.date(2024, 1, 1), dt.date(2024, 1, 1), D("100.00"), None),
    ("K3", "Beta", dt.date(2024, 1, 1), dt.date(2024, 1, 10), D("0.00"), "Asset B"),
    ("K4", "Gamma", dt.date(2024, 1, 1), dt.date(2024, 1, 10), D("50.00"), "Asset A"),
]

CHANNELS = [(1, "Facebook", D("120.00"), D("8.50"), "Social"),
            (2, "LinkedIn", D("450.00"), D("35.00"), None),
            (3, "Google Ads", D("200.00"), D("15.25"), "Search")]

RECORDS = [
    # id, date, campaign, channel, audience, region, impressions, clicks, leads, apps, enrolls, cost, revenue
    (1, dt.date(2024, 1, 5), "K1", 1, "18â€“24", "North", 1000, 50, 10, 5, 2, D("6000.00"), D("12000.00")),
    (2, dt.date(2024, 1, 6), "K1", 2, "18â€“24", "North", 3200, 100, 20, 10, 6, D("6000.00"), D("6750.00")),
    (3, dt.date(2024, 1, 7), "K2", 1, "35ä€44", "South", 0, 0, 0, 0, 0, D("90.00"), D("124.20")),
    (4, dt.date(2024, 2, 29), "K3", 3, "55+", "South", 100, 60, 6, 3, 3, D("100.00"), D("250.00")),
    (5, dt.date(2026, 1, 1), "K3", 3, None, "South", 1000, 10, 4, 2, 1, D("0.00"), D("50.00")),
    (6, dt.date(2024, 2, 1), None, 2, "55+", None, 1000, 20, 10, 8, 5, D("200.00"), D("0.00")),
]


def ad_performance(spark, records=RECORDS, extra=()):
    rows = [(r[0], r[1], r[2], r[3], r[4], *r[6:13], r[5], T0) for r in records]
    return spark.createDataFrame([*rows, *extra], AD_PERFORMANCE)


def campaign_meta(spark):
    rows = [(c[0], c[1], "Acquisition", c[2], c[3], c[4], "Search", "Image", c[5], "Manager 1",
             "Enrollment", T0) for c in CAMPAIGNS]
    return spark.createDataFrame(rows, CAMPAIGN_META)


def channel_rates(spark):
    return spark.createDataFrame(CHANNELS, CHANNEL_RATES)
