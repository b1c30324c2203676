"""Profiles and audits against plain computations over small made-up rows."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendsight import jobs
from spendsight.operators.profiles import correlation_matrix, value_counts


def test_correlations_equal_plain_ones(spark):
    rng = np.random.default_rng(5)
    base = rng.normal(size=3000)
    columns = {"a": base + 1e9, "b": base * 3 + rng.normal(size=3000), "c": rng.normal(size=3000), "same": np.full(3000, 0.1),
               "none": np.full(3000, np.nan), "once": np.full(3000, np.nan), "sparse": base.copy()}
    columns["once"][7] = 1.0
    columns["b"][rng.random(3000) < 0.3] = np.nan
    columns["sparse"][rng.random(3000) < 0.9] = np.nan
    names = list(columns)
    rows = [tuple(None if np.isnan(v) else float(v) for v in row) for row in zip(*columns.values())]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in names)).repartition(7)
    got = {r.column: tuple(r)[1:] for r in correlation_matrix(df, names).collect()}
    assert list(got) == names
    for x in names:
        for y, value in zip(names, got[x]):
            both = ~np.isnan(columns[x]) & ~np.isnan(columns[y])
            u, v = columns[x][both], columns[y][both]
            if both.sum() < 2 or len(set(u)) == 1 or len(set(v)) == 1:
                assert value is None, (x, y)
            else:
                assert value == pytest.approx(np.corrcoef(u, v)[0, 1], abs=1e-6), (x, y)
    assert all(v is None for r in correlation_matrix(df.where("false"), names).collect() for v in tuple(r)[1:])


def test_value_counts(spark):
    df = spark.createDataFrame([(1, "a"), (1, "A"), (None, "a"), (2, " a")], "n int, s string")
    assert {tuple(r) for r in value_counts(df).collect()} == {("n", 4, 3, 2), ("s", 4, 4, 3)}
    assert {tuple(r) for r in value_counts(df.where("false")).collect()} == {("n", 0, 0, 0), ("s", 0, 0, 0)}


def _shuffles_by_record(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return sum("Exchange hashpartitioning(performance_id" in line for line in plan.splitlines())


@pytest.mark.parametrize("name", ["orphan_keys", "correlation_matrix", "conform_raw_fact"])
def test_the_fact_is_resolved_once(spark, sf_small, name):
    assert _shuffles_by_record(getattr(jobs, name)(spark, sf_small)) <= 1


def test_stored_audit_finds_no_fault_in_a_built_star(spark, odd):
    from spendsight.sources.database import open_database

    jobs.build_campaign_star(spark, odd)
    found = {(r.audit, r.subject): r.violations for r in open_database(spark, "star", odd).read("audit").collect()}
    assert len(found) == 8 and found["duplicate_keys", "fact.performance_id"] == 0
    direct = {r.subject: r.violations for r in jobs.star_integrity_audit(spark, odd).where(F.col("audit") == "orphan_keys").collect()}
    assert {s: n for (a, s), n in found.items() if a == "orphan_keys"} == direct
