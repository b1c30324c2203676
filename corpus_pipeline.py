"""From raw documents to token shards for training.

``STAGES`` names the steps in order. Each takes the session, the documents that the
step before it kept, and the folder of the other tables. All but the last return
documents with the columns they came with; the last returns the index of the shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from spendsight.llm.decontamination import remove_leaks
from spendsight.llm.mixing import mix_sources
from spendsight.llm.simhash import drop_near_duplicates
from spendsight.llm.tables import read_table, stored
from spendsight.llm.token_shards import shard_documents
from spendsight.llm.toxicity import remove_toxic, train_chain


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return remove_toxic(docs, train_chain(docs, read_table(spark, folder, "labels")))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return remove_leaks(docs, read_table(spark, folder, "benchmark"))


def mix_to_target_weights(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mix_sources(docs)


def write_token_shards(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return shard_documents(docs)


STAGES = [
    ("toxicity", drop_toxic_documents),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_to_target_weights),
    ("token shards", write_token_shards),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the documents in ``folder``; each result is stored before the next stage."""
    docs = read_table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-"))
    return docs
