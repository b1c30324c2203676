"""The revenue backtest against a plain one that filters the deliveries month by month."""

import duckdb
import pytest

from spendsight import jobs
from spendsight.sources.tables import table_path

WIDE = """SELECT channel, region, sum(coalesce(revenue, 0))::double AS revenue FROM (
  SELECT * FROM '{fact}' WHERE loaded_at < TIMESTAMP '{known}'
  QUALIFY row_number() OVER (PARTITION BY performance_id ORDER BY loaded_at DESC) = 1)
JOIN (SELECT DISTINCT campaign_id FROM '{campaigns}') USING (campaign_id) JOIN '{channels}' USING (channel_id)
WHERE target_audience IS NOT NULL AND region IS NOT NULL AND date_trunc('month', date) = DATE '{month}' GROUP BY ALL"""


@pytest.mark.parametrize("dataset", ["sf_medium", "odd"])
def test_backtest_uses_only_what_had_arrived(spark, request, dataset):
    folder = request.getfixturevalue(dataset)
    rows = jobs.forecast_backtest(spark, folder).collect()
    tables = dict(zip(("fact", "campaigns", "channels"), (
        table_path(folder, t) for t in ("ad_performance", "campaign_meta", "channel_rates"))))
    series = {(r.channel, r.region_name) for r in rows}
    assert len(rows) == 3 * 12 * len(series)
    for month, before in ((1, "2024-12-01"), (7, "2025-06-01"), (12, "2025-11-01")):
        start = f"2025-{month:02d}-01"
        for column, known, of in (("predicted", start, before), ("actual", "2100-01-01", start)):
            want = {(c, r): v for c, r, v in duckdb.sql(WIDE.format(**tables, known=known, month=of)).fetchall()}
            got = {(r.channel, r.region_name): float(r[column]) for r in rows if r.model == "last_month" and r.month == month}
            assert set(got) == series and all(v == pytest.approx(want.get(s, 0)) for s, v in got.items())
    errors = {}
    for r in rows:
        errors.setdefault((r.model_rank, r.model), []).append(abs(r.predicted - float(r.actual)))
    totals = {k: sum(v) for k, v in sorted(errors.items())}
    assert list(totals.values()) == sorted(totals.values())
    if dataset == "sf_medium":
        assert min(totals.values()) <= 0.9 * next(v for (_, m), v in totals.items() if m == "last_month"), totals
