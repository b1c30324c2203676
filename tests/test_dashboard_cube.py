"""The dashboard cube deals a campaign out once, not once per subtotal."""

from pyspark.sql import functions as F

from spendsight.plans import wide


def test_campaigns_are_not_copied_for_each_subtotal(spark):
    fact = spark.range(40).select(
        F.concat(F.lit("c"), F.col("id") % 4).alias("campaign_id"), F.lit(1).alias("channel_id"),
        F.concat(F.lit("r"), F.col("id") % 2).alias("region"), F.lit("18-24").alias("target_audience"),
        F.when(F.col("id") > 3, F.lit("2024-05-01").cast("date")).alias("date"),
        *(F.lit(1).alias(m) for m in wide.FUNNEL), *(F.lit(2).cast("decimal(12,2)").alias(m) for m in ("cost", "revenue")))
    campaigns = fact.select("campaign_id").distinct()
    channels = spark.createDataFrame([(1, "Search")], "channel_id int, channel string")
    cube = wide.dashboard_cube(fact, campaigns, channels)
    assert "Expand" not in cube._jdf.queryExecution().executedPlan().toString()
    got = {(r.region_name, r.month): (r.campaigns, r.clicks) for r in cube.where("channel IS NULL AND audience_name IS NULL").collect()}
    assert got == {(None, None): (4, 40), ("r0", None): (2, 20), ("r1", None): (2, 20), (None, "2024-05"): (4, 36),
                   ("r0", "2024-05"): (2, 18), ("r1", "2024-05"): (2, 18)}
