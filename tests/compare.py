"""Compare Spark results with DuckDB results of the reference SQL."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

import duckdb

from spendsight.sources.tables import SCHEMAS, table_path

FLOAT_DIGITS = 9


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(folder, name)}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = rel.fetchall()
    con.close()
    return cols, rows


def norm_value(v):
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return float(f"{v:.{FLOAT_DIGITS}g}")
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, Decimal):
        return v
    return v


def norm_rows(rows) -> list[tuple]:
    return [tuple(norm_value(v) for v in r) for r in rows]


def sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same(spark_rows, ref_rows, ordered: bool, cols: list[str]):
    got, want = norm_rows(spark_rows), norm_rows(ref_rows)
    assert len(got) == len(want), f"row count {len(got)} != {len(want)}"
    if ordered:
        for i, (g, w) in enumerate(zip(got, want)):
            assert g == w, f"row {i}: {g} != {w} ({cols})"
    else:
        g_sorted, w_sorted = sorted(got, key=sort_key), sorted(want, key=sort_key)
        for g, w in zip(g_sorted, w_sorted):
            assert g == w, f"{g} != {w} ({cols})"
