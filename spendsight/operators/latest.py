"""Keep the current version of each key from a feed of versions and repeats."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: list[str] | str, version: str) -> DataFrame:
    """One row per key: the row with the greatest ``version``.

    Rows sharing a key and a version must be identical copies, so which copy
    survives does not matter. Planned as ``row_number() = 1`` over a window
    partitioned by the key; Spark adds a partial per-key limit before the
    shuffle, so repeats are dropped map-side, and the shuffle is by the key,
    which holds only the versions of one record (no hot groups).
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    order = Window.partitionBy(*keys).orderBy(F.col(version).desc())
    return (df.withColumn("_version_rank", F.row_number().over(order))
              .where(F.col("_version_rank") == 1)
              .drop("_version_rank"))
