"""Benchmark decontamination: which documents hold items of a test set.

A test item has a few dozen words and may sit inside a text of many thousands,
so signatures of whole documents would miss it. The search therefore works by
containment, from the small side: items are partitioned by size, and each item is
sketched by its smallest shingle hashes (MinHash without replacement). A size
class keeps so many minima that an item contained to the wanted share must have
at least one of them in the document: with n shingles and a share s, more than
(1 - s) * n. A document that holds none of an item's minima is no candidate. Each
candidate is verified by containment: the share of the item's distinct shingles that
the document has. Documents report their shingles that any item has while they are
read, so texts are read once and never shuffled. Shingles are compared by 64-bit hashes;
as nearly all of an item's must be found, a chance match of one can't make a leak.

Words are runs of letters and digits in lower case, so a passage is also found
with other punctuation or spacing.

Edge cases: an item of fewer words than a shingle can't be told from ordinary
speech and matches nothing, like a null or empty one. Null and empty documents
hold nothing. Equal items of different ids each report their own match. Documents are
told apart by id and text, so ids may be missing or repeated; equal rows report one
match. Empty tables give an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendsight.llm.tables import is_row, only, read_table, row_key, stored
from spendsight.llm.text import let, shingle_hashes
from spendsight.operators.broadcast import broadcast_if_small

SHINGLE_WORDS = 5
MIN_CONTAINMENT = 0.8


def _terms(text: Column) -> Column:
    return F.regexp_extract_all(F.lower(F.coalesce(text, F.lit(""))), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def _shingles(text: Column, size: int) -> Column:
    """Hashes of the distinct shingles of a text."""
    return F.array_distinct(let(_terms(text), lambda w: shingle_hashes(w, size)))


def sketch_items(items: DataFrame, share: float, shingle: int) -> DataFrame:
    """One row per item and shingle: ``item_id``, ``item``, ``n_shingles``, ``hash`` and ``in_sketch``.

    Size classes double: 1, 2-3, 4-7 shingles and so on. The class fixes the
    sketch size from its largest member, so the guarantee holds for all of it.
    """
    hashed = items.select("item_id", F.xxhash64("text").alias("item"), F.sort_array(_shingles(F.col("text"), shingle)).alias("_h"))
    sized = hashed.withColumn("n_shingles", F.size("_h")).where(F.col("n_shingles") > 0)
    largest = F.pow(F.lit(2.0), F.floor(F.log2(F.col("n_shingles"))) + 1) - 1
    minima = F.floor((1 - share) * largest + F.lit(1e-9)).cast("int") + 1
    return sized.select("item_id", "item", "n_shingles", minima.alias("_minima"), F.posexplode("_h").alias("_place", "hash")).select(
        "item_id", "item", "n_shingles", "hash", (F.col("_place") < F.col("_minima")).alias("in_sketch")).distinct()


def find_leaks(docs: DataFrame, items: DataFrame, share: float = MIN_CONTAINMENT,
               shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Documents (``doc_id``, ``text_hash``) with each ``item_id`` that they hold, and its ``containment``."""
    items = only(items, "item_id", "text").where(F.col("item_id").isNotNull())
    known = stored(sketch_items(items, share, shingle), "item-shingles")
    probes = only(docs, "doc_id", "text").select(*row_key(), F.explode(_shingles(F.col("text"), shingle)).alias("hash"))
    hits = probes.join(broadcast_if_small(known), "hash").groupBy("doc_id", "text_hash", "item_id", "item", "n_shingles").agg(
        F.max("in_sketch").alias("candidate"), F.size(F.collect_set("hash")).alias("found"))
    return hits.where("candidate").select("doc_id", "text_hash", "item_id", "n_shingles", (
        F.col("found") / F.col("n_shingles")).alias("containment")).where(F.col("containment") >= share)


def remove_leaks(docs: DataFrame, items: DataFrame, share: float = MIN_CONTAINMENT,
                 shingle: int = SHINGLE_WORDS) -> DataFrame:
    """The documents that hold no test item, with all their columns."""
    leaks = stored(find_leaks(docs, items, share, shingle).select("doc_id", "text_hash").distinct(), "leaks")
    return docs.join(broadcast_if_small(leaks), is_row(docs, leaks), "left_anti")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Every test item found inside a document of the corpus."""
    return find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).drop("text_hash")
