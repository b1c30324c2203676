"""Reading the corpus tables and keeping intermediate results in shared storage."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from spendsight.session import scratch_path


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder once and read it back.

    This cuts the lineage: a lost executor costs the tasks it was running, not
    the steps before them, and later steps see fixed rows.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def only(df: DataFrame, *names: str) -> DataFrame:
    """The named columns, with a missing one as a clear error and all others dropped.

    Operators drop what they don't need first, so that extra columns of the
    input can't clash with the names they add.
    """
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {', '.join(missing)}")
    return df.select(*(F.col(f"`{n}`") for n in names))


def row_key() -> list[Column]:
    """What tells the rows of documents apart: ``doc_id`` and ``text_hash``.

    Ids may be missing or repeated; rows equal in both are copies of each other.
    """
    return [F.col("doc_id"), F.xxhash64("text").alias("text_hash")]


def is_row(docs: DataFrame, keys: DataFrame) -> Column:
    """Joins documents with rows that have their ``row_key``; a missing id equals a missing one."""
    return docs["doc_id"].eqNullSafe(keys["doc_id"]) & (F.xxhash64(docs["text"]) == keys["text_hash"])
