"""Exact quantiles by linear interpolation, without sorting whole columns.

An exact quantile needs the two values at neighbouring ranks. Until the range of values that
holds them has at most ``LISTED`` values, two scans narrow it:

1. a KLL sketch of the range's values proposes closer bounds around the wanted ranks;
2. exact counts below, at and between these bounds tell whether the ranks are inside.

Then one scan lists the values left. Each narrowing leaves about a hundredth of the values, so a
billion of them take seven scans. Sketches only choose bounds, and bounds that miss a rank are
dropped for wider ones, so results are exact.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

SKETCH_SIZE = 1000
MARGIN = 0.005  # how far bounds keep away from a rank, as a share of the sketched values
LISTED = 10_000


@dataclass
class Search:
    """A place between two ranks of a column (from 0), whose values lie in ``low .. high``.

    ``to_low`` values are at most ``low``, and ``to_high`` are below ``high``.
    """

    value: Column
    place: float
    to_high: int
    to_low: int = 0
    low: float = -math.inf
    high: float = math.inf
    margin: float = MARGIN

    @property
    def ranks(self) -> tuple[int, int]:
        return math.floor(self.place), math.ceil(self.place)

    @property
    def left(self) -> int:
        return self.to_high - self.to_low

    def between(self) -> Column:
        return F.when((self.value > self.low) & (self.value < self.high), self.value)

    def shares(self) -> list[float]:
        """Where to look for closer bounds, as shares of the values between the present ones."""
        first, last = self.ranks
        around = ((first - self.to_low) / self.left - self.margin, (last + 1 - self.to_low) / self.left + self.margin)
        return [min(max(share, 0.0), 1.0) for share in around]

    def closer(self, found: list[float]) -> tuple[float, float]:
        """Bounds from a sketch; a present bound that is a wanted value itself stays."""
        first, last = self.ranks
        return self.low if first < self.to_low else found[0], self.high if last >= self.to_high else found[1]

    def narrow(self, low: float, high: float, counts: Row) -> None:
        first, last = self.ranks
        if counts.below <= first and last < counts.up_to:
            self.low, self.high, self.to_low, self.to_high = low, high, counts.to_low, counts.to_high
            self.margin = MARGIN
        else:
            self.margin *= 4

    def result(self, between: list[float]) -> float:
        a, b = (self.low if r < self.to_low else self.high if r >= self.to_high else between[r - self.to_low]
                for r in self.ranks)
        return a + (b - a) * (self.place - self.ranks[0])


def _per_search(df: DataFrame, searches: list[Search], aggregate: Callable[[Column], Column]) -> DataFrame:
    """One aggregate per search over the values between its bounds; other rows are passed over."""
    wanted = reduce(Column.__or__, [s.between().isNotNull() for s in searches])
    return df.where(wanted).agg(*[aggregate(s.between()).alias(str(i)) for i, s in enumerate(searches)])


def _narrow(df: DataFrame, searches: list[Search]) -> None:
    sketches = _per_search(df, searches, lambda v: F.kll_sketch_agg_double(v, SKETCH_SIZE))
    found = sketches.select(*[F.array(*[F.kll_sketch_get_quantile_double(f"`{i}`", F.lit(p)) for p in s.shares()])
                              for i, s in enumerate(searches)]).first()
    bounds = [s.closer(f) for s, f in zip(searches, found)]
    counts = df.agg(*[F.struct(
        F.count_if(s.value < low).alias("below"), F.count_if(s.value <= low).alias("to_low"),
        F.count_if(s.value < high).alias("to_high"), F.count_if(s.value <= high).alias("up_to"))
        for s, (low, high) in zip(searches, bounds)]).first()
    for s, b, c in zip(searches, bounds, counts):
        s.narrow(*b, c)


def exact_quantiles(df: DataFrame, columns: list[str], shares: list[float]) -> dict[str, list[float | None]]:
    """Per column its quantiles at ``shares``, over values that are not null; None without values.

    The columns hold finite doubles. ``df`` is read several times, so store it before.
    """
    values = [F.col(f"`{c}`") for c in columns]
    sizes = df.agg(F.array(*[F.count(v) for v in values])).first()[0]
    searches = [Search(v, p * (n - 1), n) for v, n in zip(values, sizes) if n for p in shares]
    while wide := [s for s in searches if s.left > LISTED]:
        _narrow(df, wide)
    listed = _per_search(df, searches, lambda v: F.sort_array(F.collect_list(v))).first() if searches else []
    found = iter([s.result(between) for s, between in zip(searches, listed)])
    return {c: [next(found) if n else None for _ in shares] for c, n in zip(columns, sizes)}
