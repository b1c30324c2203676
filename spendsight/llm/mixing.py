"""Mixing sources to target weights by repeating and thinning documents.

Each source gets a target number of words from its weight. The rate at which
the source is taken is its target divided by its size: every document is emitted
``floor(rate)`` times, plus one more copy with the probability of the remaining
fraction. That draw is a hash of a seed and the document id, so reruns agree
and no counter is shared between tasks.

One draw per document is coarse for a source of few, long texts. So each source
has its own seed: one aggregate totals the words that every seed of a list would
take from it, and the seed that comes nearest to the target is used.

Edge cases: a null or empty text has size 0 and follows the rate of its source.
A null source is a source of its own. A source without words has rate 0. Rows
that repeat a ``doc_id`` share its draw; rows without one are drawn by their text.
An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendsight.llm.tables import only, read_table, stored
from spendsight.llm.text import count_words
from spendsight.operators.broadcast import broadcast_if_small
from spendsight.operators.numbering import number_rows

MAX_REPEATS = 3
RANK_WEIGHTS = (5, 2, 1)
SEED = 20240229
SEEDS_TRIED = 64


def rank_weights(sources: DataFrame) -> DataFrame:
    """Add ``weight``: 5, 2, 1 and again from 5, by source name in code-point order, null last."""
    numbered = number_rows(sources, [F.col("source").isNull(), F.col("source")], "_rank", start=0).df
    cycle = F.array(*(F.lit(w) for w in RANK_WEIGHTS))
    return numbered.withColumn("weight", F.get(cycle, (F.col("_rank") % len(RANK_WEIGHTS)).cast("int"))).drop("_rank")


def source_targets(sizes: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to one row per source with ``source_size`` and ``weight``.

    All sizes together are shared by weight. No source can give more than
    ``max_repeats`` times its size; what is above goes to the others by weight.
    Each pass fixes the sources that are now at their limit, so the level (words
    per unit of weight) only rises and settles after a few passes; a pass moves
    three sums to the driver, however many sources there are.
    """
    limit = F.col("source_size") * max_repeats
    total = sizes.agg(F.sum("source_size")).first()[0] or 0
    level, full = 0.0, -1
    while True:
        reached = limit <= F.col("weight") * F.lit(level)
        r = sizes.agg(F.count_if(reached).alias("n"),
                      F.sum(F.when(reached, limit).otherwise(0)).alias("given"),
                      F.sum(F.when(reached, 0).otherwise(F.col("weight"))).alias("open")).first()
        if r["n"] == full or not r["open"]:
            break
        full, level = r["n"], (total - r["given"]) / r["open"]
    return sizes.withColumn("target", F.least(limit.cast("double"), F.col("weight") * F.lit(level)))


def _copies(seed: Column, max_repeats: int) -> Column:
    """How often a document is taken, from ``_rate`` and the draw that ``seed`` gives its ``_key``."""
    draw = (F.xxhash64(seed, F.col("_key")).cast("double") / F.lit(2.0 ** 64)) + F.lit(0.5)
    copies = F.floor("_rate") + (draw < F.col("_rate") - F.floor("_rate")).cast("long")
    return F.least(copies, F.lit(max_repeats).cast("long"))


def _join_source(docs: DataFrame, sources: DataFrame) -> DataFrame:
    return docs.join(broadcast_if_small(sources), F.col("source").eqNullSafe(F.col("_source")))


def nearest_seeds(sized: DataFrame, targets: DataFrame, max_repeats: int, seed: int) -> DataFrame:
    """``targets`` with the ``_seed`` under which the source's taken words come nearest to its target."""
    taken = [F.sum(F.col("size") * _copies(F.lit(seed + k), max_repeats)).alias(f"_t{k}") for k in range(SEEDS_TRIED)]
    totals = _join_source(sized, targets).groupBy("_source").agg(F.first("target").alias("_goal"), *taken)
    missed = F.array_min(F.array(*(F.struct(F.abs(F.col(f"_t{k}") - F.col("_goal")), F.lit(seed + k).alias("_seed"))
                                   for k in range(SEEDS_TRIED))))
    chosen = totals.select(F.col("_source").alias("_same"), missed["_seed"].alias("_seed"))
    return targets.join(chosen, F.col("_source").eqNullSafe(F.col("_same"))).drop("_same")


def with_copies(docs: DataFrame, weigh: Callable[[DataFrame], DataFrame] = rank_weights,
                max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """Add to each document its ``size`` and ``copies``, and ``source_size`` and ``target``.

    ``weigh`` adds ``weight`` to a table with one row per ``source``.
    """
    keyed = docs.withColumns({"size": count_words(F.col("text")), "_key": F.coalesce("doc_id", F.xxhash64("text"))})
    sized = stored(keyed.select("source", "_key", "size"), "document-sizes")
    sources = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    targets = source_targets(stored(weigh(sources), "source-weights"), max_repeats)
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    targets = stored(targets.select(F.col("source").alias("_source"), "source_size", "target", rate.alias("_rate")),
                     "source-targets")
    seeded = stored(nearest_seeds(sized, targets, max_repeats, seed), "source-seeds")
    return (_join_source(keyed, seeded).withColumn("copies", _copies(F.col("_seed"), max_repeats))
            .drop("_rate", "_source", "_key", "_seed"))


def mix_sources(docs: DataFrame, weigh: Callable[[DataFrame], DataFrame] = rank_weights,
                max_repeats: int = MAX_REPEATS, seed: int = SEED) -> DataFrame:
    """The mixed corpus: the columns of ``docs``, each document as often as it is taken."""
    names = docs.columns
    inner = docs.select(F.struct("*").alias("_row"), "doc_id", "source", "text")
    taken = with_copies(inner, weigh, max_repeats, seed).where(F.col("copies") > 0)
    return taken.select("_row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select(
        *(F.col("_row").getField(n).alias(n) for n in names))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes from each document, with the target of its source."""
    docs = only(read_table(spark, folder, "documents"), "doc_id", "source", "text")
    return with_copies(docs).select(
        "doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
