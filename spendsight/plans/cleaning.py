"""The cleaned activity dataset: one row per record with consistent codes and labels."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendsight.functions.labels import (
    FACT_DASH_BROKEN, FACT_DASH_FIXED, NAME_DASH_BROKEN, NAME_DASH_FIXED, collation_key)
from spendsight.operators.broadcast import broadcast_if_small
from spendsight.sources.tables import FUNNEL

CLEANED = ["campaign_id", "region", "target_audience"]
OUTER_SPACE = r"\A\p{IsWhite_Space}+|\p{IsWhite_Space}+\z"


def trimmed(text: Column) -> Column:
    """Text without leading and trailing white space of any script."""
    return F.regexp_replace(text, OUTER_SPACE, "")


def clean_audience(label: Column) -> Column:
    """Every broken or typographic dash becomes a hyphen."""
    for dash in (FACT_DASH_BROKEN, NAME_DASH_BROKEN, FACT_DASH_FIXED):
        label = F.replace(label, F.lit(dash), F.lit(NAME_DASH_FIXED))
    return trimmed(label)


def known_regions(labels: DataFrame, regions: DataFrame) -> DataFrame:
    """For each distinct label the known region equal to it but for spaces, case and accents."""
    known = (regions.select(collation_key(trimmed(F.col("region"))).alias("key"), "region")
             .groupBy("key").agg(F.min("region").alias("known_region")))
    keyed = (labels.where(F.col("region").isNotNull()).select("region").distinct()
             .withColumn("key", collation_key(trimmed(F.col("region")))))
    return keyed.join(known, "key").select("region", "known_region")


def clean_fact(fact: DataFrame, regions: DataFrame) -> DataFrame:
    """Clean codes and labels; ``repaired`` names the columns that changed.

    Missing values stay missing, and labels that no known region matches are kept.
    Only distinct region labels are compared with the known ones.
    """
    clean = {
        "campaign_id": F.translate(trimmed(F.col("campaign_id")), ascii_lowercase, ascii_uppercase),
        "region": F.coalesce("known_region", trimmed(F.col("region"))),
        "target_audience": clean_audience(F.col("target_audience")),
    }
    rows = fact.join(broadcast_if_small(known_regions(fact, regions)), "region", "left")
    rows = rows.withColumns({f"clean_{c}": F.nullif(value, F.lit("")) for c, value in clean.items()})
    repaired = F.array_compact(F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"clean_{c}")), F.lit(c)) for c in CLEANED]))
    return rows.select(
        "performance_id", "date", F.col("clean_campaign_id").alias("campaign_id"), "channel_id",
        F.col("clean_target_audience").alias("target_audience"), *FUNNEL, "cost", "revenue",
        F.col("clean_region").alias("region"), repaired.alias("repaired"))


def store_clean_fact(cleaned: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Store the cleaned rows in one pass; return those with a date and those without."""
    dated = cleaned.withColumn("dated", F.col("date").isNotNull())
    dated.write.partitionBy("dated").parquet(target)
    stored = cleaned.sparkSession.read.schema(dated.schema).parquet(target)
    return stored.where("dated").drop("dated"), stored.where("not dated").drop("dated")
