"""Each job against its reference SQL (DuckDB) on two datasets."""

import re

import pytest

from spendsight import jobs
from spendsight.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same, duckdb_rows

# Jobs whose order is only partly fixed: ties in the stated order may come in
# any order, so rows are compared as a multiset and the order column checked.
PARTLY_ORDERED = {"ctr_outliers": "ctr"}

NAMES = sorted(n for n in REFERENCE_SQL if hasattr(jobs, n))


def _ordered(sql: str) -> bool:
    return bool(re.search(r"ORDER BY[^)]*$", sql))


@pytest.mark.parametrize("dataset", ["sf_medium", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, request, dataset, name):
    folder = request.getfixturevalue(dataset)
    df = getattr(jobs, name)(spark, folder)
    rows = [tuple(r) for r in df.collect()]
    cols, ref = duckdb_rows(folder, REFERENCE_SQL[name])
    assert df.columns == cols
    ordered = _ordered(REFERENCE_SQL[name]) and name not in PARTLY_ORDERED
    assert_same(rows, ref, ordered, cols)
    if name in PARTLY_ORDERED:
        i = cols.index(PARTLY_ORDERED[name])
        assert [r[i] for r in rows] == [r[i] for r in ref]
