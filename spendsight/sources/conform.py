"""Validate raw activity records against the declared fact schema.

The declared schema gives names, types and limits: the activity date is
required, campaign ids hold at most 10 characters, audience and region labels
at most 20 (characters are Unicode code points), funnel counts and money are
never negative. A ``varchar(n)`` cast checks nothing in Spark, so the limits
are explicit predicates. Every record either conforms or goes to the
quarantine with each rule it breaks.

``conform_and_quarantine`` makes one pass over the input and writes both
outcomes under one folder, partitioned by outcome, so accepted rows and the
quarantine are persisted side by side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from spendsight.sources.tables import AD_PERFORMANCE, FUNNEL

# Alternative spellings accepted for the raw fact's columns: the database
# script's names and the workbook's names.
RAW_FACT_ALIASES = {
    "performance_id": ["PerformanceID"], "date": ["Date"], "campaign_id": ["CampaignID"],
    "channel_id": ["ChannelID"], "target_audience": ["TargetAudience"],
    "impressions": ["Impressions"], "clicks": ["Clicks"], "leads": ["Leads"],
    "applications": ["Applications"], "enrollments": ["Enrollments"],
    "cost": ["Cost", "Cost (₹)"], "revenue": ["Revenue", "Revenue (₹)"],
    "region": ["Region"], "loaded_at": ["LoadedAt"],
}

# Declared text limits, in characters.
TEXT_LIMITS = {"campaign_id": 10, "target_audience": 20, "region": 20}


def apply_schema(df: DataFrame, schema: StructType,
                 aliases: dict[str, list[str]] | None = None) -> DataFrame:
    """Select the declared columns by name or alias and cast them to their types."""
    aliases = aliases or {}
    present = set(df.columns)
    cols = []
    for field in schema.fields:
        source = next((n for n in [field.name, *aliases.get(field.name, [])] if n in present), None)
        if source is None:
            raise ValueError(f"missing column {field.name!r}")
        cols.append(F.col(f"`{source}`").cast(field.dataType).alias(field.name))
    return df.select(*cols)


def broken_rules(raw: DataFrame) -> Column:
    """Array of the rule codes a record breaks (empty when it conforms)."""
    checks = [
        (F.col("date").isNull(), "date_missing"),
        *[(F.char_length(F.col(c)) > n, f"{c}_too_long") for c, n in TEXT_LIMITS.items()],
        (F.exists(F.array(*[F.col(c) for c in FUNNEL]), lambda v: v < 0), "negative_count"),
        ((F.col("cost") < 0) | (F.col("revenue") < 0), "negative_money"),
    ]
    flags = F.array(*[F.when(cond, F.lit(code)) for cond, code in checks])
    return F.filter(flags, lambda v: v.isNotNull())


def validate_raw_fact(raw: DataFrame) -> DataFrame:
    """Typed records with a ``reasons`` array of broken rules."""
    typed = apply_schema(raw, AD_PERFORMANCE, RAW_FACT_ALIASES)
    return typed.withColumn("reasons", broken_rules(typed))


def conforming_rows(validated: DataFrame) -> DataFrame:
    return validated.where(F.size("reasons") == 0).drop("reasons")


def rejected_rows(validated: DataFrame) -> DataFrame:
    """One row per (record, broken rule)."""
    return validated.select("performance_id", "loaded_at",
                            F.explode("reasons").alias("reason"))


def conform_and_quarantine(raw: DataFrame, target: str) -> tuple[DataFrame, DataFrame]:
    """Validate once, persist accepted rows and the quarantine under ``target``.

    Returns the stored accepted rows and the stored quarantine, read back.
    """
    validated = validate_raw_fact(raw).withColumn(
        "outcome", F.when(F.size("reasons") == 0, F.lit("accepted")).otherwise(F.lit("rejected")))
    validated.write.mode("overwrite").partitionBy("outcome").parquet(target)
    spark = raw.sparkSession
    stored = spark.read.schema(validated.schema).parquet(target)  # also where no row was written
    accepted = stored.where(F.col("outcome") == "accepted").drop("reasons", "outcome")
    rejected = rejected_rows(stored.where(F.col("outcome") == "rejected"))
    return accepted.select(*[f.name for f in AD_PERFORMANCE.fields]), rejected


# Declared text limits of the dimensions, in characters.
DIMENSION_LIMITS = {
    "campaign_meta": {"campaign_id": 10, "campaign_name": 100, "objective": 50, "campaign_type": 30,
                      "creative_type": 30, "manager": 50, "conversion_goal": 30},
    "channel_rates": {"channel": 20, "remarks": 100},
}


def validate_dimension(table: DataFrame, name: str, target: str) -> DataFrame:
    """Store the rows of a dimension under ``target``, conforming or rejected with reasons.

    Both outcomes are written in one pass, as partitions of one table, so no row
    is lost or stored twice. Returns the stored rows with ``reasons`` and ``outcome``.
    """
    too_long = F.array(*(F.when(F.char_length(F.col(c)) > n, F.lit(f"{c}_too_long"))
                         for c, n in sorted(DIMENSION_LIMITS[name].items())))
    judged = table.withColumn("reasons", F.filter(too_long, F.isnotnull)).withColumn(
        "outcome", F.when(F.size("reasons") == 0, "conforming").otherwise("rejected"))
    judged.write.partitionBy("outcome").parquet(f"{target}/{name}")
    return table.sparkSession.read.schema(judged.schema).parquet(f"{target}/{name}")


def validate_dimensions(campaigns: DataFrame, channels: DataFrame, target: str) -> DataFrame:
    """Validate campaigns and channels; one row per input row with the rules it breaks."""
    first = validate_dimension(campaigns, "campaign_meta", target).select(
        F.lit("campaign_meta").alias("table_name"), F.col("campaign_id").alias("row_key"), "updated_at", "reasons")
    second = validate_dimension(channels, "channel_rates", target).select(
        F.lit("channel_rates").alias("table_name"), F.col("channel_id").cast("string").alias("row_key"),
        F.lit(None).cast("timestamp").alias("updated_at"), "reasons")
    return first.union(second)
