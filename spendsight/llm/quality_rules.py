"""Quality rules: fixed limits first, then robust outliers per language and source.

Documents that pass the fixed limits are described by a vector of transformed
statistics. For each language and source the minimum covariance determinant
method estimates what is usual there: starting from medians and median
deviations, it repeatedly keeps the most central three quarters of the group
and estimates mean and covariance from those alone, so junk can't widen the
estimate that is meant to expose it. A document is rejected if its Mahalanobis
distance exceeds a chi-square quantile.

Few documents tell little about what is usual. So each estimate is blended with that
of the whole language, which is made in the same way. The group's own weight grows
smoothly with its n documents: n² / (n² + prior_documents²).

Edge cases: a null or empty text has no words and fails the fixed limits. A
null language or source is a group of its own. Repeated rows are judged alike. An
empty table gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendsight.llm import gaussian, text
from spendsight.llm.tables import only, read_table, stored
from spendsight.operators.broadcast import broadcast_if_small

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


@dataclass(frozen=True)
class Limits:
    """Fixed limits and the settings of the robust estimate."""

    min_words: int = 10
    max_repeated_percent: int = 20
    core_share: float = 0.75        # part of a group that the estimate rests on
    steps: int = 3                  # concentration steps
    prior_documents: int = 100      # a group of so many counts as much as its whole language
    reject_share: float = 1e-6      # share of usual documents that may be lost


# The statistics: a rate per word, smoothed as if SMOOTHING typical words were
# added so that short texts don't stand out by chance. The second number is the
# typical rate, the third the smallest deviation (in logarithms) that counts.
SMOOTHING = 50
STATISTICS = {
    "word_chars": (5.0, 0.06),
    "n_symbols": (0.02, 0.35),
    "n_capitals": (0.1, 0.35),
    "n_marks": (0.15, 0.25),
}
MARKS = "!?.,;:\"'()"


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Replace ``text`` by counts over the whole text; all are 0 for a null text."""
    column, present = F.col("text"), F.coalesce(F.col("text"), F.lit(""))
    return docs.withColumn("_by_word", text.word_counts(column)).withColumns({
        "word_chars": F.length(F.translate(present, text.WHITE_SPACE, "")).cast("long"),
        "n_symbols": text.count_characters(column, text.SYMBOLS),
        "n_dup_lines": text.count_repeated_lines(column),
        "n_capitals": (F.length(present)
                       - F.length(F.regexp_replace(present, r"\p{Lu}", ""))).cast("long"),
        "n_marks": text.count_characters(column, MARKS),
    }).select("*", "_by_word.*").drop("text", "_by_word")


def _vectors(counted: DataFrame) -> DataFrame:
    rate = lambda name, usual: F.log(
        (F.col(name) + F.lit(usual * SMOOTHING)) / (F.col("n_words") + F.lit(SMOOTHING)))
    return counted.withColumns({f"x_{i}": rate(name, usual)
                                for i, (name, (usual, _)) in enumerate(STATISTICS.items())})


EVERY_SOURCE = ""


def _grouped(rows: DataFrame) -> DataFrame:
    """Add ``_group``, the language and source of a row; missing ones are a value of their own."""
    named = lambda c: F.coalesce(F.concat(F.lit("="), F.col(c)), F.lit("null"))
    return rows.withColumn("_group", F.struct(named("lang").alias("lang"), named("source").alias("source")))


def robust_moments(usable: DataFrame, xs: list[str], floors: list[float], limits: Limits) -> tuple[DataFrame, float]:
    """Means and covariances of the central part of each ``_group``, with its number of rows ``n``.

    The second result is the factor by which the central part underrates the covariance.
    A concentration step needs two small aggregates per group, a quantile and the moments,
    both with partial sums before the shuffle, so a hot group costs no more.
    """
    medians = usable.groupBy("_group").agg(
        F.count(F.lit(1)).alias("n"), *(F.percentile_approx(x, 0.5, 1000).alias(f"m_{i}") for i, x in enumerate(xs)))
    medians = stored(medians, "group-medians")
    sizes = medians.select("_group", "n")
    spread = usable.join(broadcast_if_small(medians), "_group").groupBy("_group").agg(
        *(F.percentile_approx(F.abs(F.col(x) - F.col(f"m_{i}")), 0.5, 1000).alias(f"s_{i}")
          for i, x in enumerate(xs)))
    start = medians.drop("n").join(spread, "_group")
    for i in range(len(xs)):
        for j in range(i + 1):
            # 1.4826 turns a median deviation into a standard deviation
            start = start.withColumn(f"c_{i}_{j}", F.pow(F.col(f"s_{i}") * 1.4826, 2) if i == j
                                     else F.lit(0.0))
    moments, widen = start.drop(*(f"s_{i}" for i in range(len(xs)))), 1.0
    d, share = len(xs), limits.core_share
    for _ in range(limits.steps):
        estimate = stored(gaussian.cholesky(moments, floors, widen), "group-estimate")
        near = gaussian.squared_distance(usable.join(broadcast_if_small(estimate), "_group"), xs, "d")
        edge = near.groupBy("_group").agg(F.percentile_approx("d", share, 1000).alias("edge"))
        edge = stored(edge, "group-edge")
        core = near.join(broadcast_if_small(edge), "_group").where(F.col("d") <= F.col("edge"))
        moments = core.groupBy("_group").agg(*gaussian.moments(xs))
        widen = share / gaussian.chi_square_share(gaussian.chi_square_quantile(share, d), d + 2)
    return stored(moments.join(sizes, "_group"), "group-moments"), widen


def blended_with_language(moments: DataFrame, d: int, prior: int) -> DataFrame:
    """Moments per language and source as those of a mixture of the group and its language."""
    names = [f"m_{i}" for i in range(d)] + [f"c_{i}_{j}" for i in range(d) for j in range(i + 1)]
    every = moments.where(F.col("_group.source") == EVERY_SOURCE).select(
        F.col("_group.lang").alias("_lang"), *(F.col(c).alias(f"all_{c}") for c in names))
    own = moments.where(F.col("_group.source") != EVERY_SOURCE).withColumn("_lang", F.col("_group.lang"))
    w = F.pow("n", F.lit(2)) / (F.pow("n", F.lit(2)) + prior ** 2)
    mixed = {c: w * F.col(c) + (1 - w) * F.col(f"all_{c}") for c in names}
    apart = [F.col(f"m_{i}") - F.col(f"all_m_{i}") for i in range(d)]
    for i in range(d):
        for j in range(i + 1):
            mixed[f"c_{i}_{j}"] = mixed[f"c_{i}_{j}"] + w * (1 - w) * apart[i] * apart[j]
    return own.join(every, "_lang").select("_group", *(value.alias(c) for c, value in mixed.items()))


def robust_distances(rows: DataFrame, xs: list[str], floors: list[float], limits: Limits) -> DataFrame:
    """Add ``distance``, the squared robust Mahalanobis distance within ``_group``.

    Only rows with ``base_failed`` false shape the estimates, each for its own group and
    for its language.
    """
    language = F.struct(F.col("_group.lang").alias("lang"), F.lit(EVERY_SOURCE).alias("source"))
    usable = rows.where(~F.col("base_failed")).select(F.explode(F.array("_group", language)).alias("_group"), *xs)
    moments, widen = robust_moments(usable, xs, floors, limits)
    blended = blended_with_language(moments, len(xs), limits.prior_documents)
    estimate = stored(gaussian.cholesky(blended, floors, widen), "blended-estimate")
    return gaussian.squared_distance(
        rows.join(broadcast_if_small(estimate), "_group", "left"), xs, "distance"
    ).drop(*(c for c in estimate.columns if c != "_group"))


def judge_quality(docs: DataFrame, limits: Limits = Limits()) -> DataFrame:
    """One row per document: its counts, ``base_failed``, ``distance`` and ``kept``."""
    plain = only(docs, "doc_id", "text", "lang", "source")
    counted = with_text_counts(plain)
    failed = ((F.col("n_words") < limits.min_words)
              | (100 * F.col("n_repeat_words") > limits.max_repeated_percent * F.col("n_words")))
    counted = stored(counted.withColumn("base_failed", failed), "text-counts")
    xs = [f"x_{i}" for i in range(len(STATISTICS))]
    floors = [floor for _, floor in STATISTICS.values()]
    rows = robust_distances(_grouped(_vectors(counted)), xs, floors, limits)
    cut = gaussian.chi_square_quantile(1 - limits.reject_share, len(xs))
    kept = ~F.col("base_failed") & (F.coalesce(F.col("distance"), F.lit(0.0)) <= cut)
    return rows.withColumn("kept", kept).drop("_group", *xs)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents of the corpus are usable text, and the counts behind it."""
    judged = judge_quality(read_table(spark, folder, "documents"))
    return judged.select("doc_id", *COUNTS, "base_failed", "kept", "distance")
