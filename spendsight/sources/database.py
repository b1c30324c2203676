"""A catalog database whose tables lie in one folder of shared storage.

SQL finds the tables by name, for example ``SELECT * FROM star_0f3a.fact``. Every table
is plain Parquet with a folder of its own, so an application whose catalog doesn't outlive
it finds them again by the database's folder.

Two ways of writing: ``save`` replaces a whole table, ``replace_partitions`` only those
partitions of a partitioned table that the new rows belong to.
"""

from __future__ import annotations

import hashlib

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendsight.operators.latest import latest_per_key
from spendsight.session import checkpoint_dir

FOLDER_SETTING = "spark.spendsight.databaseFolder"
OVERWRITE_MODE = "spark.sql.sources.partitionOverwriteMode"


class Database:
    """The database at ``folder``; it is created if it doesn't exist."""

    def __init__(self, spark: SparkSession, folder: str, name: str | None = None):
        self.spark, self.folder = spark, folder.rstrip("/")
        self.name = name or f"spend_{hashlib.sha256(self.folder.encode()).hexdigest()[:16]}"
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{self.name}` LOCATION '{self.folder}'")

    def table(self, name: str) -> str:
        return f"`{self.name}`.`{name}`"

    def has(self, name: str) -> bool:
        """Whether the table exists; one that only its folder remembers is entered in the catalog."""
        if self.spark.catalog.tableExists(self.table(name)):
            return True
        try:
            self.spark.catalog.createTable(self.table(name), path=f"{self.folder}/{name}", source="parquet")
        except AnalysisException as e:
            if e.getCondition() not in ("UNABLE_TO_INFER_SCHEMA", "PATH_NOT_FOUND"):
                raise
            return False
        if any(c.isPartition for c in self.spark.catalog.listColumns(self.table(name))):
            self.spark.catalog.recoverPartitions(self.table(name))
        return True

    def read(self, name: str) -> DataFrame:
        """The table or view as it is now, also if another session has written it since."""
        self.spark.catalog.refreshTable(self.table(name))
        return self.spark.table(self.table(name))

    def save(self, name: str, rows: DataFrame) -> int:
        """Replace the table by ``rows``, which must not be read from it; returns the rows stored."""
        rows.write.format("parquet").mode("overwrite").option("path", f"{self.folder}/{name}").saveAsTable(self.table(name))
        return self.read(name).count()

    def save_all(self, tables: dict[str, DataFrame]) -> DataFrame:
        """Replace several tables; one row per table with ``table_name`` and ``row_count``."""
        stored = [(name, self.save(name, rows)) for name, rows in tables.items()]
        return self.spark.createDataFrame(stored, "table_name string, row_count bigint")

    def _partitioned(self, name: str, rows: DataFrame, by: list[str]) -> list[str]:
        """Create the table if it doesn't exist; returns its columns."""
        columns = [c for c in rows.columns if c not in by] + by
        if not self.has(name):
            types = ", ".join(f"`{c}` {rows.schema[c].dataType.simpleString()}" for c in columns)
            rows.sparkSession.sql(f"CREATE TABLE {self.table(name)} ({types}) USING parquet "
                                  f"PARTITIONED BY ({', '.join(by)}) LOCATION '{self.folder}/{name}'")
        return columns

    def replace_partition(self, name: str, rows: DataFrame, at: dict[str, int]) -> None:
        """Replace one partition, ``at`` these values, by ``rows``, which must not be read from the table.

        The rows are written as they lie, neither dealt out nor sorted.
        """
        columns = self._partitioned(name, rows.withColumns({c: F.lit(v) for c, v in at.items()}), list(at))
        rows.sparkSession.sql(f"INSERT OVERWRITE {self.table(name)} "
                              f"PARTITION ({', '.join(f'`{c}` = {v}' for c, v in at.items())}) "
                              f"SELECT {', '.join(f'`{c}`' for c in columns if c not in at)} FROM {{rows}}", rows=rows)

    def replace_partitions(self, name: str, rows: DataFrame, by: list[str], gather: bool = True) -> None:
        """Replace the partitions that ``rows`` fall into, and leave all others untouched.

        Spark gathers the rows of a partition into few files and splits large ones over tasks.
        Rows that lie together already need no gathering.
        """
        spark = rows.sparkSession
        columns = self._partitioned(name, rows, by)
        before = spark.conf.get(OVERWRITE_MODE)
        spark.conf.set(OVERWRITE_MODE, "dynamic")
        try:
            rows = rows.select(*columns)
            (rows.hint("rebalance", *by) if gather else rows).write.insertInto(self.table(name), overwrite=True)
        finally:
            spark.conf.set(OVERWRITE_MODE, before)

    def merge_versions(self, name: str, feed: DataFrame, key: str, version: str) -> DataFrame:
        """Merge a feed of versions into the table, keeping the newest per key.

        Stored rows take part like any others, so batches may come in any order and more
        than once. The merged rows are stored before the table that they come from goes.
        """
        if self.has(name):
            checkpoint_dir(self.spark)
            feed = latest_per_key(self.read(name).unionByName(feed), key, version).checkpoint()
        self.save(name, latest_per_key(feed, key, version))
        return self.read(name)


def open_database(spark: SparkSession, purpose: str, source: str) -> Database:
    """The database kept for ``purpose`` about the data in the folder ``source``.

    It lies under the folder named in ``spark.spendsight.databaseFolder``, where later
    applications find it. Without that setting it lives as long as the application's
    checkpoint folder.
    """
    root = spark.conf.get(FOLDER_SETTING, None) or checkpoint_dir(spark)
    return Database(spark, f"{root}/{purpose}_{hashlib.sha256(source.encode()).hexdigest()[:16]}")


def newest(table: DataFrame, partition: str) -> DataFrame:
    """The rows of the greatest value of a partition column."""
    return table.where(F.col(partition) == table.agg(F.max(partition)).scalar()).drop(partition)
