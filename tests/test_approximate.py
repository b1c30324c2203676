"""Approximate profiles stay within their stated error of the exact answers."""

import math

import duckdb

from spendsight import jobs
from tests.compare import duckdb_rows

FACT = ("WITH fact AS (SELECT * FROM ad_performance QUALIFY row_number() OVER "
        "(PARTITION BY performance_id ORDER BY loaded_at DESC) = 1) ")


def test_approx_distinct_campaigns_within_five_percent(spark, sf_medium):
    got = {r["channel_id"]: (r["records"], r["approx_campaigns"])
           for r in jobs.approx_distinct_campaigns(spark, sf_medium).collect()}
    _, exact = duckdb_rows(sf_medium, FACT + (
        "SELECT channel_id, COUNT(*), COUNT(DISTINCT campaign_id) FROM fact GROUP BY channel_id"))
    assert len(got) == len(exact)
    for channel, records, distinct in exact:
        assert got[channel][0] == records
        assert abs(got[channel][1] - distinct) <= max(0.05 * distinct, 1)


def test_approx_quartiles_are_values_within_one_percent_rank(spark, sf_medium):
    rows = {r["column_name"]: r for r in jobs.approx_describe_columns(spark, sf_medium).collect()}
    exact = {r["column_name"]: r for r in jobs.describe_columns(spark, sf_medium).collect()}
    con = duckdb.connect()
    con.execute(f"CREATE VIEW ad_performance AS SELECT * FROM "
                f"read_parquet('{sf_medium}/ad_performance.parquet')")
    for name, row in rows.items():
        for stat in ("count", "mean", "std", "min", "max"):
            a, b = row[stat], exact[name][stat]
            assert (a is None and b is None) or math.isclose(a, b, rel_tol=1e-9), (name, stat)
        values = sorted(v for (v,) in con.sql(
            FACT + f"SELECT CAST({name} AS DOUBLE) FROM fact WHERE {name} IS NOT NULL").fetchall())
        n = len(values)
        for p, q in ((0.25, row["q25"]), (0.5, row["q50"]), (0.75, row["q75"])):
            assert q in values
            lo = values.index(q)
            hi = n - 1 - values[::-1].index(q)
            target = p * n
            assert lo - 0.01 * n <= target <= hi + 1 + 0.01 * n, (name, p)
