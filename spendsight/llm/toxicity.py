"""Toxicity by a chain of linear classifiers.

Toxic texts fall into categories. The chain predicts them in turn: each
logistic model sees how often the whole text uses each telling word and the
probabilities of all categories before it, and the last link is toxicity as a
whole. While the chain is trained, those earlier probabilities come from models
that have not seen the text (out of fold), so later links learn how far they can
be trusted. Toxicity out of fold also gives the threshold above which a text is
called toxic. Copies of a text share a fold.

The labels say only whether a text is toxic. In each language the words that mark
its toxic texts are split in two by which of them occur together, and a text
labelled toxic belongs to each category of which it holds a word. Categories
have no names, and those of different languages can't be compared.

Edge cases: a null or empty text holds no words and gets the base probability.
Null labels teach nothing. Texts without a language count as one language. A category that all or none of the examples have
gets a constant probability. Repeated rows are judged alike. An empty corpus gives
an empty result, and without labels nothing is called toxic.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendsight.llm.tables import only, read_table, stored
from spendsight.llm.text import let

CATEGORIES = ["category_1", "category_2"]
CHAIN = [*CATEGORIES, "toxic"]
USUAL_WORDS = 100   # added to a text's length, so that one word in a short text isn't a high rate


@dataclass(frozen=True)
class Training:
    """Bounds of the training sample and settings of the models."""

    max_examples: int = 20_000    # labelled texts, those with the smallest id hashes
    vocabulary: int = 256         # words that tell most about the label, shared out among the languages
    folds: int = 5
    ridge: float = 1.0


def _terms(text: Column) -> Column:
    """The words of a text in lower case, then the first four letters of each with a star.

    The beginnings let inflected and compounded forms count together.
    """
    own = F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"\p{L}+"), F.lit(0))
    return let(own, lambda words: F.concat(words, F.transform(
        words, lambda w: F.concat(F.substring(w, 1, 4), F.lit("*")))))


def _rates(terms: Column, words: list[str]) -> Column:
    """For each of ``words`` among the terms of a text its ``place`` and the root of its rate in percent."""
    vocabulary = F.array(*(F.lit(w) for w in words)).cast("array<string>")

    def rates(own: Column) -> Column:
        length = F.size(own) / 2 + USUAL_WORDS
        places = F.transform(F.filter(own, lambda t: t.isin(words)),
                             lambda t: F.array_position(vocabulary, t).cast("int") - 1)
        return let(places, lambda found: F.transform(F.array_distinct(found), lambda i: F.struct(
            i.alias("place"), F.sqrt(F.size(F.filter(found, lambda p: p == i)) * 100 / length).alias("rate"))))

    return let(terms, rates)


def fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float) -> np.ndarray:
    """Weights of ``x`` (last column 1) for the probability of ``y``, by Newton's method."""
    w = np.zeros(x.shape[1])
    if y.min() == y.max():  # nothing to tell apart: the smoothed share
        share = (y.sum() + 0.5) / (len(y) + 1)
        w[-1] = np.log(share / (1 - share))
        return w
    penalty = np.full(x.shape[1], ridge)
    penalty[-1] = 1e-6
    for _ in range(15):
        p = predict(x, w)
        gradient = x.T @ (p - y) + penalty * w
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(penalty), gradient)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


def predict(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))


def fit_chain(x: np.ndarray, labels: np.ndarray, fold: np.ndarray, ridge: float) -> tuple[list[np.ndarray], np.ndarray]:
    """One weight vector per column of ``labels``: words, earlier probabilities, constant.

    Also the probabilities of the last column, each from a model without the row's fold.
    """
    weights = []
    earlier = np.empty((len(x), 0))
    for y in labels.T:
        inputs = np.hstack([x, earlier, np.ones((len(x), 1))])
        weights.append(fit_logistic(inputs, y, ridge))
        unseen = np.empty(len(x))
        for k in np.unique(fold):
            held = fold == k
            if not held.all():
                unseen[held] = predict(inputs[held], fit_logistic(inputs[~held], y[~held], ridge))
            else:
                unseen[held] = y.mean()
        earlier = np.hstack([earlier, unseen[:, None]])
    return weights, earlier[:, -1]


def best_threshold(probability: np.ndarray, y: np.ndarray) -> float:
    """The threshold whose calls correlate most with ``y``; one half if none does."""
    order = np.argsort(-probability, kind="stable")
    p, hits = probability[order], np.cumsum(y[order])[:-1]
    called, n, positive = np.arange(1, len(p)), len(p), y.sum()
    spread = np.sqrt(called * (n - called) * max(positive * (n - positive), 1.0))
    correlation = np.where(p[:-1] > p[1:], (n * hits - called * positive) / spread, 0)
    if not len(correlation) or correlation.max() <= 0:
        return 0.5
    best = int(correlation.argmax())
    return float((p[best] + p[best + 1]) / 2)


def mark_categories(x: np.ndarray, toxic: np.ndarray, lang: np.ndarray) -> np.ndarray:
    """Which of the two categories of its language each toxic text belongs to."""
    marks = np.zeros((len(x), len(CATEGORIES)), bool)
    for own in (lang == name for name in np.unique(lang)):
        held, bad = x[own] > 0, toxic[own]
        n, share = held.sum(0), bad.mean()
        excess = (held[bad].sum(0) - n * share) / np.sqrt(np.maximum(n * share * (1 - share), 1e-9))
        telling = np.flatnonzero(excess > 3)  # in standard errors
        if not len(telling):
            continue
        rows = np.flatnonzero(own)[bad]
        amounts = x[np.ix_(rows, telling)]
        part = amounts[amounts.any(1)]
        part = part / part.sum(1, keepdims=True)
        # along the main direction in which the texts differ, cut where half of all use is on either side
        order = np.linalg.eigh(np.atleast_2d(np.cov(part.T, bias=True)))[1][:, -1].argsort(kind="stable")
        use = part.sum(0)[order]
        side = np.empty(len(telling), bool)
        side[order] = np.cumsum(use) - use / 2 < use.sum() / 2
        first = side == side[excess[telling].argmax()]
        marks[rows] = np.stack([amounts[:, first].any(1), amounts[:, ~first].any(1)], axis=1)
    return marks


@dataclass(frozen=True)
class Chain:
    """A trained chain: its words, one weight vector per category, and from where on a text is toxic."""

    words: list[str]
    names: list[str]
    weights: list[np.ndarray]
    threshold: float = 0.5

    def _link(self, rates: Column, earlier: list[Column]) -> Column:
        """The probabilities from the next link on, as a struct with those before it."""
        w = self.weights[len(earlier)]
        own = F.array(*(F.lit(float(v)) for v in w[:len(self.words)])).cast("array<double>")
        total = F.aggregate(rates, F.lit(float(w[-1])), lambda total, r: total + F.get(own, r["place"]) * r["rate"])
        for weight, probability in zip(w[len(self.words):-1], earlier):
            total = total + probability * F.lit(float(weight))
        here = F.lit(1.0) / (F.lit(1.0) + F.exp(-total))
        if len(earlier) + 1 == len(self.names):
            return F.struct(*(p.alias(n) for n, p in zip(self.names, [*earlier, here])))
        return let(here, lambda p: self._link(rates, [*earlier, p]))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add the probability of each category to ``docs``; runs where the texts are read."""
        rates = _rates(_terms(F.col("text")), self.words)
        scored = docs.withColumn("_chain", let(rates, lambda r: self._link(r, [])))
        return scored.select(*docs.columns, "_chain.*")


def train_chain(docs: DataFrame, labels: DataFrame, how: Training = Training()) -> Chain:
    """Train on a bounded sample of the labelled documents."""
    known = only(labels, "doc_id", "toxic").where(F.col("toxic").isin(0, 1)).dropDuplicates(["doc_id"])
    sample = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(how.max_examples)
    sample = stored(sample, "toxicity-sample")  # bounded by max_examples, so it may be broadcast
    lang = F.col("lang").cast("string") if "lang" in docs.columns else F.lit(None)
    texts = docs.select("doc_id", "text", F.coalesce(lang, F.lit("")).alias("lang"))
    examples = stored(texts.join(F.broadcast(sample), "doc_id").select(
        "doc_id", F.col("toxic").cast("int").alias("toxic"), "lang", F.xxhash64("text").alias("text_hash"),
        _terms(F.col("text")).alias("terms")), "toxicity-examples")
    shares = stored(examples.groupBy("lang").agg(F.avg("toxic").alias("share")), "toxicity-shares")
    if shares.isEmpty():
        return Chain([], CHAIN, [np.array([*[0.0] * k, -10.0]) for k in range(len(CHAIN))])
    with_word = examples.select("lang", "toxic", F.explode(F.array_distinct("terms")).alias("word")).groupBy(
        "lang", "word").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("toxic"))
    # how far the word's share of toxic texts is from the language's share, in standard errors
    telling = F.pow(F.col("toxic") - F.col("n") * F.col("share"), F.lit(2.0)) / F.col("n")
    toxic_langs = shares.where("share > 0")
    each = max(1, how.vocabulary // max(1, toxic_langs.count()))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(telling.desc(), "word"))
    best = with_word.join(F.broadcast(toxic_langs), "lang").withColumn("_place", place).where(F.col("_place") <= each)
    words = sorted({r["word"] for r in best.select("word").collect()})
    rows = examples.select("text_hash", "doc_id", "toxic", "lang", _rates(F.col("terms"), words).alias("rates")).toArrow()
    rows = rows.sort_by([(c, "ascending") for c in ("text_hash", "doc_id", "toxic")]).combine_chunks()
    rates = rows["rates"].combine_chunks()
    x = np.zeros((len(rows), len(words)))
    at = np.repeat(np.arange(len(rows)), np.diff(rates.offsets.to_numpy()))
    found = rates.flatten()
    x[at, found.field("place").to_numpy()] = found.field("rate").to_numpy()
    bad = rows["toxic"].to_numpy() == 1
    lang = np.array(rows["lang"].to_pylist())
    fold = rows["text_hash"].to_numpy() % how.folds
    y = np.column_stack([mark_categories(x, bad, lang), bad]).astype(float)
    weights, unseen = fit_chain(x, y, fold, how.ridge)
    return Chain(words, CHAIN, weights, best_threshold(unseen, y[:, -1]))


def judge_toxicity(docs: DataFrame, chain: Chain, threshold: float | None = None) -> DataFrame:
    """Per document: the probability of each category, ``toxicity``, and ``toxic``.

    The chain's own threshold holds unless another is given.
    """
    scored = chain.score(only(docs, "doc_id", "text"))
    return scored.select("doc_id", *CATEGORIES, F.col("toxic").alias("toxicity"),
                         (F.col("toxic") >= (chain.threshold if threshold is None else threshold)).alias("toxic"))


def remove_toxic(docs: DataFrame, chain: Chain, threshold: float | None = None) -> DataFrame:
    """The documents that aren't toxic, with all their columns."""
    scored = chain.score(docs.select(F.struct("*").alias("_row"), "text"))
    return scored.where(F.col("toxic") < (chain.threshold if threshold is None else threshold)).select("_row.*")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, with the categories it falls into."""
    docs = read_table(spark, folder, "documents")
    return judge_toxicity(docs, train_chain(docs, read_table(spark, folder, "labels")))
