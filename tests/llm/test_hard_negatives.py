"""Table look-ups against plain products, and mining against a sorted list of all scores."""

import math

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from spendsight.llm.hard_negatives import bit_planes, fixed_point, mine_hard_negatives, subset_sums, table_scores

COMPONENT = st.floats(-5, 5, width=32)


@settings(max_examples=50, deadline=None)
@given(st.lists(st.lists(COMPONENT, max_size=20), min_size=2, max_size=8))
def test_looked_up_scores_are_exact_products(vectors):
    fixed = fixed_point(vectors)
    assert [[math.floor(256 * x) for x in v] for v in vectors] == [r[:len(v)].tolist() for r, v in zip(fixed, vectors)]
    assert np.array_equal(table_scores(subset_sums(fixed[:2]), bit_planes(fixed)), fixed @ fixed[:2].T)


def _plain(rows, every):
    usable = [(v, label, [math.floor(256 * x) for x in e]) for v, label, e in rows
              if None not in (v, label, e) and all(x is not None and math.isfinite(x) for x in e)]
    out = []
    for anchor in (r for r in usable if r[0] % every == 0):
        scored = sorted((-sum(x * y for x, y in zip(anchor[2], r[2])), r[0], r[1]) for r in usable)
        for positive in [s for s in scored if s[2] == anchor[1] and s[1] != anchor[0]][:5]:
            within = [s for s in scored if s[2] != anchor[1] and -30 * positive[0] <= -100 * s[0] <= -90 * positive[0]]
            out += [(anchor[0], positive[1], i, s[1], -positive[0], -s[0]) for i, s in enumerate(within[:10], 1)]
    return out


def test_mining_equals_sorted_scores(spark):
    rng = np.random.default_rng(3)
    rows = [(i, int(rng.integers(0, 3)), rng.normal(size=12).round(2).tolist()) for i in range(400)]
    same = [0.5] * 12
    rows += [(i, i % 2, same) for i in range(400, 700)]  # ties
    rows += [(-10, 1, [1.0] * 9), (710, None, same), (720, 1, None), (721, 1, [None] + same[1:]), (None, 1, same),
             (730, 0, [math.nan] + same[1:]), (740, 0, [math.inf] + same[1:]), (750, 9, same), (760, 1, [0.0] * 12), (770, 2, [])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").withColumns(
        {"slot": F.lit("x"), "rank": F.lit(1), "score": F.lit(2)})
    for chunk in (4096, 30):  # all anchors together, then in several passes
        got = mine_hard_negatives(table, lambda v: v % 10 == 0, anchors_at_once=chunk)
        assert sorted(map(tuple, got.collect())) == sorted(_plain(rows, 10))
    assert mine_hard_negatives(table.where("false"), lambda v: v % 10 == 0).count() == 0
    assert mine_hard_negatives(table, lambda v: v < -50).count() == 0
