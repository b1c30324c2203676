"""Exact quantiles against numpy, with bounds that need several scans and heavy ties."""

import numpy as np
import pytest

from spendsight.operators import quantiles
from spendsight.operators.profiles import describe_columns

SHARES = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]


def _columns():
    rng = np.random.default_rng(3)
    n = 20_000
    columns = {"smooth": rng.normal(size=n), "ties": np.floor(rng.exponential(size=n) * 3), "same": np.full(n, 2.5),
               "halves": np.repeat([0.0, 1.0], n // 2), "sparse": rng.normal(size=n), "once": np.full(n, np.nan),
               "none": np.full(n, np.nan), "far apart": np.exp(rng.normal(size=n) * 40)}
    columns["sparse"][rng.random(n) < 0.95] = np.nan
    columns["once"][11] = -7.0
    return columns


@pytest.fixture(scope="module")
def stored(spark, tmp_path_factory):
    import pandas as pd
    path = str(tmp_path_factory.mktemp("values") / "values.parquet")
    pd.DataFrame(_columns()).to_parquet(path, index=False)
    return spark.read.parquet(path).repartition(5)


@pytest.mark.parametrize("listed, margin", [(10_000, 0.005), (20, 0.005), (20, 0.0)])
def test_quantiles_equal_plain_ones(stored, monkeypatch, listed, margin):
    monkeypatch.setattr(quantiles, "LISTED", listed)
    monkeypatch.setattr(quantiles, "MARGIN", margin or 1e-9)  # bounds this close often miss their ranks
    got = quantiles.exact_quantiles(stored, stored.columns, SHARES)
    for name, values in _columns().items():
        values = values[~np.isnan(values)]
        want = [None] * len(SHARES) if not len(values) else list(np.quantile(values, SHARES))
        assert got[name] == (want if want[0] is None else pytest.approx(want, rel=1e-12)), name


def test_columns_without_rows(spark):
    empty = spark.createDataFrame([], "a double, b int")
    assert [tuple(r) for r in describe_columns(empty, ["a", "b"]).collect()] == [(c, 0, *[None] * 7) for c in "ab"]
