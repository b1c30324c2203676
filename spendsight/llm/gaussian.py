"""Mahalanobis distances as column expressions, from means and covariances per group.

``moments`` aggregates what a covariance needs, ``cholesky`` factors it with
plain column arithmetic, and ``squared_distance`` solves against the factor.
Nothing leaves the JVM, and a group is one row however many documents it has.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def moments(xs: list[str]) -> list[Column]:
    """Aggregates: the mean ``m_i`` of each column and the covariances ``c_i_j``."""
    means = [F.avg(x).alias(f"m_{i}") for i, x in enumerate(xs)]
    return means + [F.covar_pop(xs[i], xs[j]).alias(f"c_{i}_{j}")
                    for i in range(len(xs)) for j in range(i + 1)]


def cholesky(groups: DataFrame, floors: list[float], scale: float = 1.0) -> DataFrame:
    """Replace ``c_i_j`` by the factor ``l_i_j`` of ``scale * c + diag(floors ** 2)``.

    The floors are standard deviations below which a difference means nothing;
    they also keep the factor defined where a statistic is constant.
    """
    d, out = len(floors), groups
    for i in range(d):
        for j in range(i + 1):
            rest = F.col(f"c_{i}_{j}") * scale + F.lit(floors[i] ** 2 if i == j else 0.0)
            for k in range(j):
                rest = rest - F.col(f"l_{i}_{k}") * F.col(f"l_{j}_{k}")
            value = F.sqrt(rest) if i == j else rest / F.col(f"l_{j}_{j}")
            out = out.withColumn(f"l_{i}_{j}", value)
    return out.drop(*(f"c_{i}_{j}" for i in range(d) for j in range(i + 1)))


def squared_distance(rows: DataFrame, xs: list[str], name: str) -> DataFrame:
    """Add the squared Mahalanobis distance of ``xs`` from the row's ``m_i`` and ``l_i_j``."""
    out = rows
    for i, x in enumerate(xs):
        rest = F.col(x) - F.col(f"m_{i}")
        for j in range(i):
            rest = rest - F.col(f"l_{i}_{j}") * F.col(f"y_{j}")
        out = out.withColumn(f"y_{i}", rest / F.col(f"l_{i}_{i}"))
    total = sum((F.col(f"y_{i}") * F.col(f"y_{i}") for i in range(len(xs))), F.lit(0.0))
    return out.withColumn(name, total).drop(*(f"y_{i}" for i in range(len(xs))))


def chi_square_share(x: float, d: int) -> float:
    """Share of a chi-square distribution with ``d`` degrees of freedom that is below ``x``."""
    a, z = d / 2, x / 2
    if z <= 0:
        return 0.0
    term = total = 1 / a
    n = a
    while term > total * 1e-15:
        n += 1
        term *= z / n
        total += term
    return total * math.exp(a * math.log(z) - z - math.lgamma(a))


def chi_square_quantile(share: float, d: int) -> float:
    low, high = 0.0, 1000.0 + 10 * d
    for _ in range(80):
        middle = (low + high) / 2
        low, high = (middle, high) if chi_square_share(middle, d) < share else (low, middle)
    return high
