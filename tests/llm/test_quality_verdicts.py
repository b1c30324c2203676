"""The robust verdict against the same estimate in plain NumPy, and groups of growing size."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from spendsight.llm.gaussian import chi_square_quantile, chi_square_share
from spendsight.llm.quality_rules import Limits, judge_quality, robust_distances

XS, FLOORS = ["x_0", "x_1"], [0.05, 0.1]


def _lower_quantile(values, share):
    """The smallest value that at least this share of all values doesn't exceed."""
    return np.sort(values)[int(np.ceil(share * len(values))) - 1]


def _plain_moments(x, limits):
    mean = np.array([_lower_quantile(c, 0.5) for c in x.T])
    spread = np.array([_lower_quantile(c, 0.5) for c in np.abs(x - mean).T])
    cov, widen, d = np.diag((1.4826 * spread) ** 2), 1.0, x.shape[1]
    for _ in range(limits.steps):
        distance = _plain_distance(x, mean, cov * widen)
        core = x[distance <= _lower_quantile(distance, limits.core_share)]
        mean, cov = core.mean(axis=0), np.cov(core.T, bias=True)
        share = limits.core_share
        widen = share / chi_square_share(chi_square_quantile(share, d), d + 2)
    return mean, cov, widen


def _plain_distance(x, mean, cov):
    inverse = np.linalg.inv(cov + np.diag(np.square(FLOORS)))
    return np.einsum("ni,ij,nj->n", x - mean, inverse, x - mean)


def test_distances_equal_plain_estimates(spark):
    rng, limits = np.random.default_rng(2), Limits()
    groups = {("en", "a"): rng.normal(size=(300, 2)), ("en", "b"): rng.normal(size=(41, 2)) * 2 + 1, ("de", "a"): rng.normal(size=(80, 2))}
    groups["en", "a"][:30] += 8  # junk
    rows = [(lang, source, i, float(a), float(b)) for (lang, source), x in groups.items() for i, (a, b) in enumerate(x)]
    df = spark.createDataFrame(rows, "lang string, source string, i int, x_0 double, x_1 double").select(
        F.struct("lang", "source").alias("_group"), "i", "x_0", "x_1", F.lit(False).alias("base_failed"))
    got = {(r._group.lang, r._group.source, r.i): r.distance for r in robust_distances(df, XS, FLOORS, limits).collect()}
    for (lang, source), x in groups.items():
        mean, cov, widen = _plain_moments(x, limits)
        every, every_cov, _ = _plain_moments(np.concatenate([g for (l, _), g in groups.items() if l == lang]), limits)
        w = len(x) ** 2 / (len(x) ** 2 + limits.prior_documents ** 2)
        blended = w * cov + (1 - w) * every_cov + w * (1 - w) * np.outer(mean - every, mean - every)
        want = _plain_distance(x, w * mean + (1 - w) * every, blended * widen)
        assert [got[lang, source, i] for i in range(len(x))] == pytest.approx(want.tolist(), rel=1e-6)


def test_one_more_document_does_not_flip_a_verdict(spark):
    rng = np.random.default_rng(4)

    def prose(i, marks):
        words = ["".join(chr(97 + c) for c in rng.integers(0, 26, rng.integers(3, 8))) for _ in range(80)]
        return i, " ".join(w + "!?!" * marks for w in words), "en", "new" if i < 1000 else "old"

    docs = [prose(i, i == 0) for i in range(100)] + [prose(i, False) for i in range(1000, 1300)]
    found = []
    for size in (98, 99, 100):
        table = spark.createDataFrame([d for d in docs if d[0] < size or d[0] >= 1000],
                                      "doc_id long, text string, lang string, source string")
        found.append({r.doc_id: (r.kept, r.distance) for r in judge_quality(table).collect()})
    assert not found[0][0][0] and sum(not kept for kept, _ in found[0].values()) == 1
    for before, after in zip(found, found[1:]):
        assert all(after[i][0] == kept and after[i][1] == pytest.approx(d, rel=0.25, abs=1) for i, (kept, d) in before.items())
