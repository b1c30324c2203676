"""Table profiles: column inventory, missing values, summaries, correlations.

Each profile is one or two aggregation jobs over the whole table. Results
are built with ``inline`` over arrays of structs, so per-column rows come out
of a single aggregate row without collecting anything to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, NumericType

from spendsight.operators.quantiles import exact_quantiles
from spendsight.session import scratch_path

QUARTILES = (0.25, 0.5, 0.75)


def _missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    if isinstance(df.schema[name].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def column_info(df: DataFrame) -> DataFrame:
    """Per column: 1-based position, name, Spark type, non-null count, total rows."""
    aggs = [F.count(F.lit(1)).alias("_rows")]
    aggs += [F.count_if(~_missing(df, f.name)).alias(f"_nn{i}") for i, f in enumerate(df.schema)]
    rows = F.array(*[
        F.struct(F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.col(f"_nn{i}").alias("non_null_count"), F.col("_rows").alias("total_rows"))
        for i, f in enumerate(df.schema)])
    return df.agg(*aggs).select(F.inline(rows))


def null_counts(df: DataFrame) -> DataFrame:
    """Per column: rows where the value is missing (NULL, or NaN for floats)."""
    aggs = [F.count_if(_missing(df, f.name)).alias(f"_m{i}") for i, f in enumerate(df.schema)]
    rows = F.array(*[F.struct(F.lit(f.name).alias("column_name"),
                              F.col(f"_m{i}").alias("null_count"))
                     for i, f in enumerate(df.schema)])
    return df.agg(*aggs).select(F.inline(rows))


def value_counts(df: DataFrame) -> DataFrame:
    """Per column: all rows, non-null values and different non-null values, compared exactly.

    Each column is grouped on its own, so a scan reads just that column and no row is
    copied for every column.
    """
    def counted(name: str) -> DataFrame:
        values = df.groupBy(F.col(name).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        filled = F.col("value").isNotNull()
        return values.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("row_count"),
                          F.coalesce(F.sum(F.when(filled, F.col("n"))), F.lit(0)).alias("filled_count"),
                          F.count_if(filled).alias("distinct_count")).select(F.lit(name).alias("column_name"), "*")

    return reduce(DataFrame.union, [counted(name) for name in df.columns])


def _as_doubles(df: DataFrame, columns: list[str]) -> DataFrame:
    return df.select(*[F.col(c).cast("double").alias(c) for c in columns])


def _summary(df: DataFrame, columns: list[str], quartiles: dict[str, list[Column]]) -> DataFrame:
    """Moments and the given quartiles of each column, from one aggregate row."""
    figures = df.agg(*[
        F.struct(F.lit(c).alias("column_name"), F.count(c).alias("count"), F.avg(c).alias("mean"),
                 F.stddev_samp(c).alias("std"), F.min(c).alias("min"),
                 *[q.cast("double").alias(name) for q, name in zip(quartiles[c], ("q25", "q50", "q75"))],
                 F.max(c).alias("max")).alias(str(i)) for i, c in enumerate(columns)])
    return figures.select(F.inline(F.array(*[F.col(f"`{i}`") for i in range(len(columns))])))


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder, for profiles that take several scans."""
    path = scratch_path(df.sparkSession, "profiled")
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _exact_summary(stored: DataFrame, columns: list[str]) -> DataFrame:
    quartiles = exact_quantiles(stored, columns, list(QUARTILES))
    return _summary(stored, columns, {c: [F.lit(q) for q in qs] for c, qs in quartiles.items()})


def describe_columns(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample std, min, exact interpolated quartiles and max per column."""
    return _exact_summary(_stored(_as_doubles(df, columns)), columns)


def approx_describe_columns(df: DataFrame, columns: list[str],
                            accuracy: int = 10000) -> DataFrame:
    """As ``describe_columns`` with quartiles from a bounded-memory sketch, in one scan.

    ``percentile_approx`` returns actual column values whose rank is within
    ``n / accuracy`` of the exact rank.
    """
    return _summary(_as_doubles(df, columns), columns, {
        c: [F.percentile_approx(c, q, accuracy) for q in QUARTILES] for c in columns})


def _pair_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Moments of every pair of columns over the rows of a task where both are present.

    Sums are taken of distances from the first value of each column, so large values lose
    no digits. ``constant`` tells that column ``i`` has one value only.
    """
    origin = None
    for batch in batches:
        values = np.column_stack([c.to_numpy(zero_copy_only=False).astype(float) for c in batch.columns])
        there = ~np.isnan(values)
        if origin is None:
            size = values.shape[1]
            origin, known = np.zeros(size), np.zeros(size, bool)
            n, sums, squares, products = (np.zeros((size, size)) for _ in range(4))
            low, high = np.full((size, size), np.inf), np.full((size, size), -np.inf)
        for i in np.flatnonzero(~known & there.any(axis=0)):
            origin[i], known[i] = values[there[:, i], i][0], True
        moved = np.where(there, values - origin, 0.0)
        n, sums = n + there.T.astype(float) @ there, sums + moved.T @ there
        squares, products = squares + (moved ** 2).T @ there, products + moved.T @ moved
        for j in range(len(origin)):
            rows = np.where(there[there[:, j]], values[there[:, j]], np.nan)
            low[:, j] = np.fmin(low[:, j], np.fmin.reduce(rows, axis=0, initial=np.inf))
            high[:, j] = np.fmax(high[:, j], np.fmax.reduce(rows, axis=0, initial=-np.inf))
    if origin is not None:
        i, j = np.nonzero(n)
        apart = sums / np.maximum(n, 1)
        spread = squares - n * apart ** 2
        yield pa.RecordBatch.from_pydict({
            "i": i, "j": j, "n": n[i, j], "mean_i": (origin[:, None] + apart)[i, j], "mean_j": (origin[:, None] + apart)[j, i],
            "spread_i": spread[i, j], "spread_j": spread[j, i], "joint": (products - n * apart * apart.T)[i, j],
            "low_i": low[i, j], "low_j": low[j, i], "high_i": high[i, j], "high_j": high[j, i]})


def correlation_matrix(df: DataFrame, columns: list[str]) -> DataFrame:
    """Pairwise sample Pearson correlations, each over rows where both are present.

    NULL when a pair has fewer than two such rows or either side has zero variance over
    them; the diagonal is 1 where the column itself qualifies.

    Each task reduces its rows to one matrix of co-moments by matrix products, without
    copying rows for each pair. The matrices are then merged: the joint spread of a pair is
    that within the tasks plus that between their means.
    """
    moments = df.select(*[F.col(c).cast("double").alias(c) for c in columns]).mapInArrow(
        _pair_moments, "i long, j long, n double, mean_i double, mean_j double, spread_i double, spread_j double, "
                       "joint double, low_i double, low_j double, high_i double, high_j double")
    pair = Window.partitionBy("i", "j")
    apart = {f"apart_{k}": F.col(f"mean_{k}") - F.sum(F.col("n") * F.col(f"mean_{k}")).over(pair) / F.sum("n").over(pair)
             for k in "ij"}
    spreads = [F.sum(F.col(f"spread_{k}") + F.col("n") * F.col(f"apart_{k}") ** 2).alias(f"spread_{k}") for k in "ij"]
    merged = moments.withColumns(apart).groupBy("i", "j").agg(
        F.sum("n").alias("n"), *spreads,
        F.sum(F.col("joint") + F.col("n") * F.col("apart_i") * F.col("apart_j")).alias("joint"),
        ((F.max("high_i") > F.min("low_i")) & (F.max("high_j") > F.min("low_j"))).alias("vary"))
    r = F.when(F.col("i") == F.col("j"), F.lit(1.0)).otherwise(
        F.col("joint") / (F.sqrt("spread_i") * F.sqrt("spread_j")))
    grid = (merged.withColumn("r", F.when((F.col("n") >= 2) & F.col("vary"), r))
            .groupBy("i").pivot("j", list(range(len(columns)))).agg(F.first("r")))
    # One row per correlated column: a fixed, small list, safe to broadcast.
    names = df.sparkSession.createDataFrame(list(enumerate(columns)), "i long, column string")
    return (F.broadcast(names).join(grid, "i", "left").orderBy("i")
            .select("column", *[F.col(f"`{j}`").alias(c) for j, c in enumerate(columns)]))


def profile_columns(df: DataFrame, correlated: list[str]) -> DataFrame:
    """Per column: filled and missing rows, its summary, and its correlations with ``correlated``.

    NaN and infinite numbers count as missing. Columns that aren't numeric have counts only, so
    just whether they are filled is stored, not their texts.
    """
    numeric = [f.name for f in df.schema if isinstance(f.dataType, NumericType)]
    finite = [F.when(F.abs(value) < float("inf"), value).alias(c) for c in numeric for value in [F.col(c).cast("double")]]
    texts = [c for c in df.columns if c not in numeric]
    stored = _stored(df.select(*finite, *[F.when(F.col(c).isNotNull(), True).alias(c) for c in texts]))
    counts = stored.agg(*[F.struct(F.lit(c).alias("column_name"), F.count(c).alias("filled"),
                                   (F.count(F.lit(1)) - F.count(c)).alias("missing")).alias(str(i))
                          for i, c in enumerate(df.columns)])
    counts = counts.select(F.inline(F.array(*[F.col(f"`{i}`") for i in range(len(df.columns))])))
    correlations = correlation_matrix(stored, correlated).select(
        F.col("column").alias("column_name"), *[F.col(c).alias(f"corr_{c}") for c in correlated])
    return (counts.join(_exact_summary(stored, numeric).drop("count"), "column_name", "left")
            .join(correlations, "column_name", "left"))


def preview(df: DataFrame, order: list[str], n: int = 5) -> DataFrame:
    """The first ``n`` rows in the given order."""
    return df.orderBy(*order).limit(n)


def linear_fit(df: DataFrame, group: str, x: str, y: str) -> DataFrame:
    """Per group, the least-squares line ``y = intercept + slope * x`` and its r².

    Over rows where both are present. Uses Spark's streaming moment
    aggregates (numerically stable, merged map-side); slope and intercept
    are NULL when n < 2 or x has zero variance, r² also when y has none.
    """
    rows = df.where(F.col(x).isNotNull() & F.col(y).isNotNull()).select(
        group, F.col(x).cast("double").alias("_x"), F.col(y).cast("double").alias("_y"))
    stats = rows.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"), F.covar_samp("_x", "_y").alias("_cxy"),
        F.var_samp("_x").alias("_vx"), F.var_samp("_y").alias("_vy"),
        F.avg("_x").alias("_mx"), F.avg("_y").alias("_my"))
    fit = F.col("n") >= 2
    slope = F.when(fit, F.try_divide(F.col("_cxy"), F.nullif(F.col("_vx"), F.lit(0.0))))
    r2 = F.when(fit, F.try_divide(F.col("_cxy") * F.col("_cxy"),
                                  F.nullif(F.col("_vx"), F.lit(0.0))
                                  * F.nullif(F.col("_vy"), F.lit(0.0))))
    return stats.select(group, "n", slope.alias("slope"),
                        (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
                        r2.alias("r2"))
