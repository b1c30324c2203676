"""Running results over a stream, against a replay of the same deliveries in plain Python."""

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest
from spendsight.sources.tables import AD_PERFORMANCE
from spendsight.streaming import alerts
from spendsight.streaming.alerts import budget_alerts, raised_alerts

START = dt.datetime(2025, 3, 1, 9, 0)


def _delivery(record, minute, campaign, cost, clicks=1):
    """One made-up delivery, loaded ``minute`` minutes after the start."""
    row = dict.fromkeys(AD_PERFORMANCE.names)
    row.update(performance_id=record, campaign_id=campaign, clicks=clicks,
               cost=None if cost is None else Decimal(cost),
               loaded_at=START + dt.timedelta(minutes=minute))
    return tuple(row[name] for name in AD_PERFORMANCE.names)


BATCHES = [
    [_delivery(1, 0, "a", 40), _delivery(1, 0, "a", 40), _delivery(2, 10, "b", 10),
     _delivery(3, 20, None, None, None), _delivery(1, 30, "a", 95), _delivery(1, 40, "a", 20)],
    # a repeat of the counted delivery, an older one, a record that moves to another campaign
    [_delivery(1, 40, "a", 20), _delivery(1, 30, "a", 95), _delivery(2, 90, "c", 50),
     _delivery(4, 95, "c", 30)],
    [_delivery(4, 150, "c", 45), _delivery(5, 200, "c", 500), _delivery(5, 260, "c", 0)],
]


def _expected_totals():
    counted = {}
    for row in (r for batch in BATCHES for r in batch):
        row = dict(zip(AD_PERFORMANCE.names, row))
        known = counted.get(row["performance_id"])
        if known is None or row["loaded_at"] > known["loaded_at"]:
            counted[row["performance_id"]] = row
    groups = defaultdict(list)
    for row in counted.values():
        groups[row["campaign_id"]].append(row)

    def total(rows, name):
        values = [r[name] for r in rows if r[name] is not None]
        return sum(values) if values else None

    return {key: (len(rows), total(rows, "cost"), total(rows, "clicks"))
            for key, rows in groups.items()}


def _record(record, minute, audience, region, cost, day=dt.date(2025, 3, 1)):
    """One made-up delivery with labels."""
    row = dict(zip(AD_PERFORMANCE.names, _delivery(record, minute, "a", cost)))
    row.update(date=day, target_audience=audience, region=region, revenue=Decimal(10), impressions=4)
    return tuple(row[name] for name in AD_PERFORMANCE.names)


def test_delivery_times_are_followed_only_where_an_alert_may_be_raised(spark, monkeypatch):
    # made-up changes over six hours: spend rises and falls, several changes share a time
    draw = random.Random(5)
    limits = {f"c{i}": 100 * (i + 1) for i in range(12)}
    batches = [[(draw.choice([*limits, "c0", None, "none"]), START + dt.timedelta(minutes=180 * n + draw.randrange(180)),
                 draw.choice([1, 1, -1]), draw.choice([None, Decimal(draw.randrange(90))])) for _ in range(300)]
               for n in range(2)]
    campaigns = spark.createDataFrame([(c, START.date(), START.date(), Decimal(b)) for c, b in limits.items()],
                                      "campaign_id string, start_date date, end_date date, budget decimal(12,2)")
    followed, first_passed = [], alerts._first_passed

    def watched(steps, may_pass, passes):
        followed.append({r.campaign_id for r in may_pass.collect()})
        return first_passed(steps, may_pass, passes)

    monkeypatch.setattr(alerts, "_first_passed", watched)
    stored, spent, raised = None, dict.fromkeys(limits, 0), {}
    for batch in batches:
        rises = {c: sum(cost or 0 for k, _, sign, cost in batch if k == c and sign > 0) for c in limits}
        expected = {c for c in limits if c not in raised and (spent[c] + rises[c]) * 100 > 90 * limits[c]}
        for at in sorted({row[1] for row in batch}):
            for c, when, sign, cost in batch:
                if when == at and c in limits:
                    spent[c] += sign * (cost or 0)
            for c in limits:
                if c not in raised and spent[c] * 100 > 90 * limits[c]:
                    raised[c] = (at, spent[c], limits[c])
        changes = spark.createDataFrame(batch, "campaign_id string, loaded_at timestamp, sign int, cost decimal(12,2)")
        stored = budget_alerts(campaigns)(stored, changes).localCheckpoint()
        assert followed[-1] == expected
        assert {r[0]: tuple(r[1:]) for r in raised_alerts(stored).collect()} == raised
        assert {r.campaign_id: r.spent for r in stored.collect()} == spent
    assert 0 < len(raised) < len(limits) and followed[1] < set(limits)
