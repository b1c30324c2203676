"""Quality score by regularised quadratic discriminant analysis.

Each text becomes a vector of transformed statistics. For each label the
labelled texts give a mean and a covariance, shrunk towards the covariance of
both labels together; its Cholesky factor is inverted once and scoring is then
plain column arithmetic: the difference of two Mahalanobis log densities,
squeezed into 0 to 1. Language, source, id and labels are no inputs of a score.

Edge cases: a null or empty text is scored as a text without words. Null labels
teach nothing. If one label has no examples, every text gets the other label's
side (0.5 without any label). Repeated rows are scored alike, and an empty table
gives an empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendsight.llm import gaussian
from spendsight.llm.quality_rules import with_text_counts
from spendsight.llm.tables import only, read_table, stored

# Weight of the covariance of both labels together, and of a plain diagonal, in
# the covariance of each label.
POOLED_WEIGHT, DIAGONAL_WEIGHT = 0.2, 0.05
# Log density differences are divided by this before they become a score: the
# statistics are far from independent draws, so raw densities are overconfident.
TEMPERATURE = 4.0


def statistics() -> dict[str, Column]:
    """Transformed statistics of one text from its counts, each a double near 0 to 5."""
    n = F.col("n_words") + F.lit(10)
    per_word = lambda name, usual: F.log1p(10 * (F.col(name) + F.lit(10 * usual)) / n)
    return {
        "word_length": F.log((F.col("word_chars") + F.lit(50)) / n),
        "symbols": per_word("n_symbols", 0.0),
        "capitals": per_word("n_capitals", 0.1),
        "marks": per_word("n_marks", 0.15),
        "repeated_words": per_word("n_repeat_words", 0.0),
        "repeated_lines": F.log1p(F.col("n_dup_lines").cast("double")),
        "distinct_words": F.log((F.col("n_distinct_words") + F.lit(10)) / n) / F.log(n + F.lit(10)),
        "length": F.log(n.cast("double")) / 5,
    }


@dataclass(frozen=True)
class Discriminant:
    """For each label the inverse Cholesky factor, the mean and the log weight."""

    names: list[str]
    whiten: dict[int, np.ndarray]
    mean: dict[int, np.ndarray]
    log_weight: dict[int, float]

    def log_density(self, label: int) -> Column:
        """Log density of the row's statistics under ``label``, up to a shared constant."""
        total = F.lit(self.log_weight[label])
        for row, shift in zip(self.whiten[label], self.whiten[label] @ self.mean[label]):
            y = F.lit(-float(shift))
            for name, weight in zip(self.names, row):
                if weight:
                    y = y + F.col(name) * F.lit(float(weight))
            total = total - F.lit(0.5) * F.pow(y, F.lit(2.0))
        return total

    def score(self) -> Column:
        """0 to 1; higher means that label 1 is likelier."""
        if len(self.mean) < 2:
            return F.lit(float(next(iter(self.mean), 0.5)))
        difference = (self.log_density(1) - self.log_density(0)) / TEMPERATURE
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-F.greatest(F.least(difference, F.lit(500.0)), F.lit(-500.0))))


def fit_discriminant(examples: DataFrame, names: list[str], label: str) -> Discriminant:
    """Fit on all labelled rows; only one row of sums per label reaches the driver."""
    sums = (examples.where(F.col(label).isin(0, 1)).groupBy(F.col(label).alias("label"))
            .agg(F.count(F.lit(1)).alias("n"), *gaussian.moments(names)).collect())
    d = len(names)
    mean = {r["label"]: np.array([r[f"m_{i}"] for i in range(d)]) for r in sums}
    own = {r["label"]: np.array([[r[f"c_{max(i, j)}_{min(i, j)}"] for j in range(d)]
                                 for i in range(d)]) for r in sums}
    total = sum(r["n"] for r in sums)
    if not total:
        return Discriminant(names, {}, {}, {})
    pooled = sum(r["n"] / total * own[r["label"]] for r in sums)
    diagonal = np.diag(np.diag(pooled) + 1e-3)
    whiten, weight = {}, {}
    for r in sums:
        k = r["label"]
        mixed = ((1 - POOLED_WEIGHT - DIAGONAL_WEIGHT) * own[k] + POOLED_WEIGHT * pooled
                 + DIAGONAL_WEIGHT * diagonal)
        factor = np.linalg.cholesky(mixed)
        whiten[k] = np.linalg.inv(factor)
        weight[k] = float(np.log(r["n"] / total) - np.log(np.diag(factor)).sum())
    return Discriminant(names, whiten, mean, weight)


def score_quality(docs: DataFrame, labels: DataFrame, teaches: Column) -> DataFrame:
    """``doc_id`` and ``score`` for each document.

    ``labels`` holds ``doc_id`` and ``quality``; rows for which ``teaches`` (an
    expression over ``doc_id``) is false are never looked at.
    """
    columns = statistics()
    vectors = stored(with_text_counts(only(docs, "doc_id", "text")).select(
        "doc_id", *(c.alias(n) for n, c in columns.items())), "text-statistics")
    taught = only(labels, "doc_id", "quality").where(teaches)
    model = fit_discriminant(vectors.join(taught, "doc_id"), list(columns), "quality")
    return vectors.select("doc_id", model.score().alias("score"))


def quality_classifier(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, with a fifth of the ids held out from learning."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    scored = score_quality(read_table(spark, folder, "documents"),
                           read_table(spark, folder, "labels"), ~held_out)
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.3).cast("int").alias("predicted"))
