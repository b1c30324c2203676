"""Keep the star fact current from arriving records.

The table ``fact_records`` holds the latest delivery of every record with its labels and
row ratios, in blocks of record ids; a batch rewrites the blocks that it touches. Audience
and region keys number all labels seen so far, so a new label can move every key. Labels
are therefore stored on the records, and the view ``fact`` swaps them for keys when it is
read: it always has the rows that a full rebuild from all records would give.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendsight.functions import repair_audience_label
from spendsight.operators.numbering import number_labels
from spendsight.plans import star
from spendsight.sources.database import Database
from spendsight.streaming.deliveries import Arrived

LABELS = {"audience": "target_audience", "region": "region"}


def _extend_dimensions(arrived: Arrived) -> None:
    """File the batch's labels; number all of them again if any is new."""
    database = arrived.database
    pairs = F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(c).alias("label")) for d, c in LABELS.items()])
    seen = (arrived.new.withColumn("target_audience", repair_audience_label(F.col("target_audience")))
            .select(F.inline(pairs)).where(F.col("label").isNotNull()).distinct())
    database.replace_partitions("labels", seen.withColumn("batch", F.lit(arrived.batch_id)), ["batch"])
    labels = database.read("labels")
    for dimension in LABELS:
        table = f"{dimension}_labels"
        own = labels.where(F.col("dimension") == dimension).select("label").distinct()
        if not database.has(table) or not own.join(database.read(table), "label", "left_anti").isEmpty():
            database.save(table, number_labels(own, "label", f"{dimension}_id").df)


def upsert_fact(arrived: Arrived) -> None:
    """Bring the fact up to date with one batch."""
    database = arrived.database
    records = star.with_date_key(star.with_row_ratios(arrived.latest)).withColumn(
        "target_audience", repair_audience_label(F.col("target_audience"))).drop("batch")
    # the deliveries lie in blocks already
    database.replace_partitions("fact_records", records, ["block"], gather=False)
    _extend_dimensions(arrived)
    stored = set(database.read("fact_records").columns)
    columns = ", ".join(f"r.{c}" if c in stored else c for c in star.FACT_COLUMNS)
    database.spark.sql(
        f"CREATE OR REPLACE VIEW {database.table('fact')} AS SELECT {columns} FROM {database.table('fact_records')} r "
        f"LEFT JOIN {database.table('audience_labels')} a ON r.target_audience = a.label "
        f"LEFT JOIN {database.table('region_labels')} g ON r.region = g.label")


def current_fact(database: Database) -> DataFrame:
    """The star fact after the last batch."""
    return database.read("fact")
