"""Filter interaction audit: what each filter removes, in every order of the filters.

Filters overlap: what one removes, another would have removed as well. The audit
applies all filters to every document once and counts documents by the set of filters
that they fail. From these few counts it derives all orders:

1. A mask matrix has a row per set: 0 for a filter that it fails, infinity otherwise.
   A position matrix, the inverse of the orders, has each filter's place in each order.
2. Their min-plus product (add, then take the minimum) is the step at which an order
   removes a document of that set; infinity if it is never removed.
3. Weighted by the counts, these steps are scattered into what each order removes at
   each step. All other figures follow: what is left, what a filter would also have
   removed, and each filter's share over all orders (its Shapley value times the orders).

Whether a text repeats an earlier document's is judged over the whole table, before
anything is removed. Only a digest of each text is shuffled.

Edge cases: a null text is empty, and equal to an empty one. Documents without an id
have no earlier document. Of documents with one id, none is earlier than the other.
Parts without documents don't appear, so an empty table gives an empty result. Several
labels of one document count as set if any of them is.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendsight.llm.tables import only, read_table, stored
from spendsight.operators.broadcast import broadcast_if_small

# A: few words. B: few different words. C: many capitals. D: markup characters. E: repeats an earlier text.
FILTERS = "ABCDE"
MIN_WORDS, MIN_DISTINCT_PERCENT, MAX_CAPITALS_PERCENT = 50, 65, 5
MARKUP = b"#$%&*|"
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
CONTINUATION = bytes(range(0x80, 0xC0))  # all but the first byte of a character in UTF-8


def failed_filters(text: bytes) -> int:
    """Bit i is set if the text fails filter i of A to D."""
    words = text.split()
    characters = len(text.translate(None, CONTINUATION))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    fails = (len(words) < MIN_WORDS, 100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words),
             100 * capitals > MAX_CAPITALS_PERCENT * characters, len(text.translate(None, MARKUP)) < len(text))
    return sum(1 << i for i, fail in enumerate(fails) if fail)


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [t.as_py() or b"" for t in batch.column(2).cast(pa.binary())]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array([failed_filters(t) for t in texts], pa.int32()),
             pa.array([hashlib.sha256(t).digest()[:16] for t in texts], pa.binary())],
            ["doc_id", "part", "failed", "digest"])


def judge_documents(docs: DataFrame) -> DataFrame:
    """Per document ``doc_id``, ``part`` and ``failed``, a bit per filter.

    Copies are found by the smallest id of each digest. The join back is on digest and
    id, so a text with very many copies is spread over all tasks.
    """
    judged = stored(only(docs, "doc_id", "source", "text").select(
        F.col("doc_id").cast("long"), F.coalesce("source", F.lit("")).alias("part"), "text").mapInArrow(
            _judge, "doc_id bigint, part string, failed int, digest binary"), "judged-documents")
    first = judged.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    repeats = F.col("doc_id").isNotNull() & F.col("first").isNull()
    return judged.join(first, ["digest", "doc_id"], "left").select(
        "doc_id", "part", (F.col("failed") + F.when(repeats, 1 << FILTERS.index("E")).otherwise(0)).alias("failed"))


def removal_steps(failed: np.ndarray, orders: np.ndarray) -> np.ndarray:
    """The step (from 0) at which each order removes each set of failed filters; infinity if none does."""
    filters = np.arange(orders.shape[1])
    mask = np.where(failed[:, None] >> filters & 1, 0.0, np.inf)
    position = np.argsort(orders, axis=1).T
    return np.min(mask[:, :, None] + position[None], axis=1)


RESULT = ("part string, filter_order string, step int, kept bigint, removed bigint, redundant bigint, "
          "unique_fails bigint, good_lost bigint, toxic_lost bigint, shapley bigint")


def audit_part(counts: pd.DataFrame) -> pd.DataFrame:
    """All orders and steps of one part, from its counts ``n``, ``good`` and ``toxic`` per ``failed``."""
    orders = np.array(list(permutations(range(len(FILTERS)))))
    failed = counts["failed"].to_numpy()
    steps = removal_steps(failed, orders)
    at, order = np.nonzero(np.isfinite(steps))
    step = steps[at, order].astype(int)

    def scattered(weight: str) -> np.ndarray:
        out = np.zeros(orders.shape, np.int64)
        np.add.at(out, (order, step), counts[weight].to_numpy()[at])
        return out

    n, removed = counts["n"].to_numpy(), scattered("n")
    fails = np.array([n[failed >> i & 1 == 1].sum() for i in range(len(FILTERS))])
    only_fails = np.array([n[failed == 1 << i].sum() for i in range(len(FILTERS))])
    share = np.bincount(orders.ravel(), removed.ravel(), len(FILTERS)).astype(np.int64)
    columns = {"kept": n.sum() - removed.cumsum(axis=1), "removed": removed, "redundant": fails[orders] - removed,
               "unique_fails": only_fails[orders], "good_lost": scattered("good"), "toxic_lost": scattered("toxic"),
               "shapley": share[orders]}
    names = ["".join(FILTERS[i] for i in o) for o in orders]
    return pd.DataFrame({"part": counts["part"].iloc[0], "filter_order": np.repeat(names, len(FILTERS)),
                         "step": np.tile(np.arange(1, len(FILTERS) + 1), len(orders)),
                         **{name: values.ravel() for name, values in columns.items()}})


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part (a document's source), order of the filters and step."""
    known = only(labels, "doc_id", "quality", "toxic").groupBy("doc_id").agg(
        F.max((F.col("quality") == 1).cast("int")).alias("good"), F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    counts = (judge_documents(docs).join(broadcast_if_small(known), "doc_id", "left").groupBy("part", "failed").agg(
        F.count(F.lit(1)).alias("n"), *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("good", "toxic")]))
    return counts.groupBy("part").applyInPandas(audit_part, RESULT)


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """The audit of all documents, part by part."""
    return audit_filters(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"))
