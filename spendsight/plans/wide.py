"""The wide reporting table and the reports computed over it.

Wide rows are fact rows that match all four dimensions: a known campaign
(exact id), a known channel, and a non-null audience and region label. The
row-level view is ``wide_view``; the grouped reports read a ``WideSource``,
which gives the same numbers without materializing the wide rows:

1. filter the fact on what a row alone decides (non-null labels and keys);
2. total the measures per ``(campaign_id, channel_id, row-level keys)``
   (partial aggregation happens map-side, so a very hot campaign is reduced
   inside each task before the shuffle);
3. join the reduced rows to the campaign and channel tables, or semi-join
   when the report needs no attribute of theirs;
4. regroup by the report's keys.

Means of row ratios (a mean of ratios, not a ratio of sums) are carried as a
sum and a count and divided at the end. A batch of reports can share one
reduction through ``WideSource.cube()``.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from spendsight.functions import (
    collation_key, decimal_ratio, double_ratio, mean_from_parts, report_audience_name,
    share_pct)
from spendsight.operators.broadcast import broadcast_if_small
from spendsight.operators.numbering import number_labels
from spendsight.plans.star import attach_label_key, with_ctr
from spendsight.session import checkpoint_dir, scratch_path
from spendsight.sources.tables import FUNNEL

TOTAL = DecimalType(22, 2)

# Row-level grouping keys and how each is computed from a fact row.
ROW_KEYS = {
    "audience_name": lambda: report_audience_name(F.col("target_audience")),
    "region_name": lambda: F.col("region"),
    "year": lambda: F.year("date"),
    "month": lambda: F.month("date"),
    "date": lambda: F.col("date"),
}
CAMPAIGN_KEYS = ("campaign_name", "creative_asset")
CHANNEL_KEYS = ("channel",)

MEASURE_TYPES = {
    "cost": TOTAL, "revenue": TOTAL, **{c: "bigint" for c in FUNNEL},
}


def wide_rows(fact: DataFrame) -> DataFrame:
    """The conditions of the wide table that a fact row decides on its own."""
    return fact.where(F.col("target_audience").isNotNull() & F.col("region").isNotNull()
                      & F.col("campaign_id").isNotNull() & F.col("channel_id").isNotNull())


def wide_view(fact: DataFrame, campaigns: DataFrame, channels: DataFrame) -> DataFrame:
    """Fact rows joined to campaign, channel, audience and region, with report columns."""
    rows = with_ctr(wide_rows(fact))
    joined = (rows.join(campaigns.select("campaign_id", "campaign_name", "creative_asset"),
                        "campaign_id")
                  .join(channels.select("channel_id", "channel"), "channel_id"))
    return joined.select(
        "performance_id", "date", F.year("date").alias("year"), F.month("date").alias("month"),
        "campaign_id", "campaign_name", "creative_asset", "channel",
        report_audience_name(F.col("target_audience")).alias("audience_name"),
        F.col("region").alias("region_name"), *FUNNEL, "cost", "revenue", "ctr",
        double_ratio(F.col("revenue"), F.col("cost")).alias("roas"))


# Row-level ratios whose plain means reports use, by name.
ROW_RATIOS = {
    "ctr": lambda: decimal_ratio(F.col("clicks"), F.col("impressions"), 4, precision=10,
                                 num_integral=True, den_integral=True),
    "cpc": lambda: decimal_ratio(F.col("cost"), F.col("clicks"), 6, precision=18,
                                 den_integral=True),
    "cpl": lambda: decimal_ratio(F.col("cost"), F.col("leads"), 6, precision=18,
                                 den_integral=True),
}
ALL_SUMS = ["cost", "revenue", *FUNNEL]
CUBE_KEYS = ["campaign_name", "creative_asset", "channel", "audience_name", "region_name",
             "year", "month"]


def _reduce(fact: DataFrame, campaigns: DataFrame, channels: DataFrame, by: list[str],
            sums: list[str], ratios: list[str], not_null: list[str],
            drop_undated: bool = True) -> DataFrame:
    """Wide rows totalled per (campaign, channel, row keys), joined to names."""
    row_keys = [k for k in by if k in ROW_KEYS]
    campaign_keys = [k for k in by if k in CAMPAIGN_KEYS]
    unknown = set(by) - set(row_keys) - set(campaign_keys) - set(CHANNEL_KEYS)
    if unknown:
        raise ValueError(f"unknown grouping keys {sorted(unknown)}")
    rows = wide_rows(fact)
    if drop_undated and {"year", "month", "date"} & set(row_keys):
        rows = rows.where(F.col("date").isNotNull())
    projected = rows.select(
        "campaign_id", "channel_id", *[ROW_KEYS[k]().alias(k) for k in row_keys],
        *[F.col(m) for m in sums], *[ROW_RATIOS[r]().alias(f"_ratio_{r}") for r in ratios])
    partial = [F.sum(m).alias(m) for m in sums]
    for r in ratios:
        partial += [F.sum(f"_ratio_{r}").alias(f"_sum_{r}"),
                    F.count(f"_ratio_{r}").alias(f"_n_{r}")]
    reduced = projected.groupBy("campaign_id", "channel_id", *row_keys).agg(*partial)

    campaign_side = campaigns
    for k in not_null:
        if k in CAMPAIGN_KEYS:
            campaign_side = campaign_side.where(F.col(k).isNotNull())
    if campaign_keys:
        reduced = reduced.join(campaign_side.select("campaign_id", *campaign_keys), "campaign_id")
    else:
        reduced = reduced.join(campaign_side.select("campaign_id"), "campaign_id", "left_semi")
    if "channel" in by:
        reduced = reduced.join(channels.select("channel_id", "channel"), "channel_id")
    else:
        reduced = reduced.join(channels.select("channel_id"), "channel_id", "left_semi")
    return reduced.drop("campaign_id", "channel_id")


def _regroup(reduced: DataFrame, by: list[str], sums: list[str],
             means: dict[str, str]) -> DataFrame:
    final = [F.coalesce(F.sum(m), F.lit(0)).cast(MEASURE_TYPES.get(m, "double")).alias(m)
             for m in sums]
    final += [mean_from_parts(F.sum(f"_sum_{r}"), F.sum(f"_n_{r}")).alias(name)
              for name, r in means.items()]
    return reduced.groupBy(*by).agg(*final)


class WideSource:
    """Where wide-table reports get their rows.

    ``WideSource(fact, campaigns, channels)`` answers each report straight from
    the fact: it filters the rows a record decides alone, totals them per
    ``(campaign_id, channel_id, report keys)`` (partial aggregation map-side, so
    a hot campaign is reduced inside each task), joins the reduced rows to the
    campaign and channel tables (or semi-joins when no attribute is needed) and
    regroups by the report's keys.

    ``cube()`` does the reduction once at the finest grain every report needs
    and checkpoints it, so a batch of reports scans and shuffles the fact once.
    """

    def __init__(self, fact: DataFrame, campaigns: DataFrame, channels: DataFrame,
                 cube: DataFrame | None = None):
        self.fact, self.campaigns, self.channels, self._cube = fact, campaigns, channels, cube

    def cube(self) -> "WideSource":
        checkpoint_dir(self.fact.sparkSession)
        # Undated rows stay in the cube; reports by month drop them themselves.
        reduced = _reduce(self.fact, self.campaigns, self.channels, CUBE_KEYS, ALL_SUMS,
                          list(ROW_RATIOS), [], drop_undated=False)
        return WideSource(self.fact, self.campaigns, self.channels,
                          reduced.checkpoint(eager=True))

    def rollup(self, by: list[str], sums: list[str] = (), means: dict[str, str] | None = None,
               not_null: list[str] = (), undated: bool = False) -> DataFrame:
        """Group wide rows by ``by``: sums (0 when empty) and means of row ratios.

        ``means`` maps output names to ``ROW_RATIOS`` names; each mean is over
        non-null row values, NULL when there are none. ``not_null`` names keys
        whose NULL rows drop. Rows without a date drop from reports by month
        unless ``undated`` is set.
        """
        sums, means, not_null = list(sums), dict(means or {}), list(not_null)
        if self._cube is None:
            reduced = _reduce(self.fact, self.campaigns, self.channels, by, sums,
                              sorted(set(means.values())), not_null, drop_undated=not undated)
        else:
            reduced = self._cube
            drop_null = set(not_null) | (set() if undated else {"year", "month"} & set(by))
            for k in drop_null:
                reduced = reduced.where(F.col(k).isNotNull())
        return _regroup(reduced, by, sums, means)


def rollup(fact: DataFrame, campaigns: DataFrame, channels: DataFrame, by: list[str],
           sums: list[str] = (), means: dict[str, str] | None = None) -> DataFrame:
    """Group the wide rows of a fact by ``by``; see ``WideSource.rollup``."""
    return WideSource(fact, campaigns, channels).rollup(by, sums, means)


def overall_performance(src: WideSource) -> DataFrame:
    """Total cost, revenue and return on ad spend over all wide rows."""
    totals = src.rollup([], sums=["cost", "revenue"])
    return totals.select(
        F.col("cost").alias("total_cost"), F.col("revenue").alias("total_revenue"),
        decimal_ratio(F.col("revenue"), F.col("cost"), 2, mode="half_even").alias("roas"))


def campaign_performance(src: WideSource) -> DataFrame:
    return (src.rollup(["campaign_name"],
                   sums=["cost", "revenue", "leads", "enrollments"])
            .orderBy(F.col("revenue").desc(), "campaign_name"))


def channel_performance(src: WideSource) -> DataFrame:
    return (src.rollup(["channel"],
                   sums=["cost", "revenue", "clicks", "impressions"])
            .orderBy("channel"))


def region_performance(src: WideSource, by_revenue: bool = False) -> DataFrame:
    totals = src.rollup(["region_name"],
                    sums=["revenue", "cost", "enrollments"])
    order = ["revenue", "region_name"] if by_revenue else ["region_name"]
    return totals.orderBy(*order)


def channel_ctr(src: WideSource) -> DataFrame:
    return (src.rollup(["channel"], means={"avg_ctr": "ctr"})
            .orderBy(F.col("avg_ctr").desc_nulls_last(), "channel"))


def campaign_roas(src: WideSource, by_roas: bool = False) -> DataFrame:
    totals = src.rollup(["campaign_name"], sums=["cost", "revenue"])
    ratio = totals.select("campaign_name",
                          double_ratio(F.col("revenue"), F.col("cost")).alias("roas"))
    if by_roas:
        return ratio.orderBy(F.col("roas").asc_nulls_last(), "campaign_name")
    return ratio.orderBy("campaign_name")


def monthly_revenue(src: WideSource) -> DataFrame:
    return (src.rollup(["year", "month"], sums=["revenue"])
            .orderBy("year", "month"))


def audience_performance(src: WideSource) -> DataFrame:
    return (src.rollup(["audience_name"],
                   sums=["revenue", "enrollments", "leads"])
            .orderBy("audience_name"))


def region_cost_revenue(src: WideSource) -> DataFrame:
    return (src.rollup(["region_name"], sums=["cost", "revenue"])
            .orderBy("region_name"))


def channel_cost_revenue(src: WideSource) -> DataFrame:
    return (src.rollup(["channel"], sums=["cost", "revenue"])
            .orderBy("channel"))


def channel_funnel(src: WideSource) -> DataFrame:
    return src.rollup(["channel"], sums=list(FUNNEL)).orderBy("channel")


def funnel_by_stage(src: WideSource) -> DataFrame:
    """The channel funnel transposed: one row per stage, one column per channel.

    The totals, a row per channel, are stored first: the pivot reads them twice.
    """
    checkpoint_dir(src.fact.sparkSession)
    funnel = src.rollup(["channel"], sums=list(FUNNEL)).checkpoint()
    stages = F.array(*[F.struct(F.lit(i + 1).alias("stage_order"), F.lit(s).alias("stage"),
                                F.col(s).alias("volume")) for i, s in enumerate(FUNNEL)])
    long = funnel.select("channel", F.inline(stages))
    return (long.groupBy("stage_order", "stage").pivot("channel").agg(F.first("volume"))
                .orderBy("stage_order"))


def campaign_funnel(src: WideSource) -> DataFrame:
    return (src.rollup(["campaign_name"],
                   sums=["leads", "applications", "enrollments"])
            .orderBy("campaign_name"))


# Funnel steps whose conversion rates ``campaign_funnel_rates`` reports, in order.
FUNNEL_STEPS = (("click_to_lead_pct", "leads", "clicks"),
                ("lead_to_application_pct", "applications", "leads"),
                ("application_to_enrollment_pct", "enrollments", "applications"))


def campaign_funnel_rates(src: WideSource) -> DataFrame:
    """Per campaign name: step volumes and each step's conversion percentage.

    A step's rate is ``100 * next stage / stage`` over the campaign's totals
    (a ratio of sums), half to even at 2 places, NULL when the stage is 0.
    Shows at which step each campaign loses its prospects.
    """
    totals = src.rollup(["campaign_name"],
                        sums=["clicks", "leads", "applications", "enrollments"])
    rates = [decimal_ratio(F.col(num), F.col(den), 2, precision=24, scale_by=100,
                           mode="half_even", num_integral=True, den_integral=True).alias(name)
             for name, num, den in FUNNEL_STEPS]
    return totals.select("*", *rates).orderBy("campaign_name")


def _with_share(totals: DataFrame, measure: str) -> DataFrame:
    # The grouped result has one row per channel, so this unpartitioned window
    # spans only the handful of output rows, never the fact.
    whole = F.sum(measure).over(Window.partitionBy())
    return totals.withColumn("share_pct", share_pct(F.col(measure), whole, 1))


def channel_spend_share(src: WideSource) -> DataFrame:
    totals = src.rollup(["channel"], sums=["cost"])
    return _with_share(totals, "cost").orderBy("channel")


def channel_revenue_share(src: WideSource) -> DataFrame:
    totals = src.rollup(["channel"], sums=["revenue"])
    return _with_share(totals, "revenue").orderBy("channel")


def channel_ratios(src: WideSource) -> DataFrame:
    means = {"avg_ctr": "ctr", "avg_cpc": "cpc", "avg_cpl": "cpl"}
    return src.rollup(["channel"], means=means).orderBy("channel")


def audience_engagement(src: WideSource) -> DataFrame:
    return (src.rollup(["audience_name"],
                   sums=["clicks", "leads", "enrollments"])
            .orderBy("audience_name"))


def creative_performance(src: WideSource) -> DataFrame:
    totals = src.rollup(["creative_asset"], sums=["clicks", "leads", "revenue"],
                        not_null=["creative_asset"])
    return totals.orderBy("creative_asset")


def monthly_performance(src: WideSource) -> DataFrame:
    return (src.rollup(["year", "month"], sums=["revenue", "cost"])
            .orderBy("year", "month"))


def region_channel_performance(src: WideSource) -> DataFrame:
    totals = src.rollup(["region_name", "channel"],
                    sums=["cost", "revenue", "enrollments"])
    return (totals.withColumn("roas", decimal_ratio(F.col("revenue"), F.col("cost"), 2,
                                                    mode="half_even"))
                  .orderBy("region_name", "channel"))


def monthly_channel_trend(src: WideSource) -> DataFrame:
    """Monthly revenue and cost per channel with the change from the prior month.

    A channel's row before counts only when it is of the month before, so a gap month
    gives NULL rather than comparing with an older month.
    """
    totals = src.rollup(["channel", "year", "month"], sums=["revenue", "cost"])
    month_index = F.col("year") * 12 + F.col("month")
    before = Window.partitionBy("channel").orderBy("_m")
    prior = F.when(F.lag("_m").over(before) == F.col("_m") - 1, F.lag("revenue").over(before))
    change = decimal_ratio(F.col("revenue") - F.col("_prior"), F.col("_prior"), 1,
                           scale_by=100, mode="half_even").cast("double")
    return (totals.withColumn("_m", month_index).withColumn("_prior", prior)
            .select("channel", "year", "month", "revenue", "cost", change.alias("revenue_change_pct"))
            .orderBy("channel", "year", "month"))


def audience_region_roi_trend(src: WideSource) -> DataFrame:
    """Monthly cost, revenue and return on spend per audience and region.

    ``roas`` is revenue over cost (a ratio of sums), half to even at 2
    places, NULL without cost. ``rank_in_month`` ranks the segments of each
    month by ``roas`` (1 is best; ties share a rank; segments without a
    ratio come last), so a segment's rank over the months shows whether it
    stays among the best. The window runs over the monthly totals, which
    hold one row per segment and month, never over the fact.
    """
    totals = src.rollup(["audience_name", "region_name", "year", "month"],
                        sums=["cost", "revenue"])
    with_ratio = totals.withColumn("roas", decimal_ratio(F.col("revenue"), F.col("cost"), 2,
                                                         mode="half_even"))
    month = Window.partitionBy("year", "month").orderBy(F.col("roas").desc_nulls_last())
    return (with_ratio.withColumn("rank_in_month", F.rank().over(month))
            .orderBy("audience_name", "region_name", "year", "month"))


def region_performance_collated(src: WideSource) -> DataFrame:
    """Region totals with labels equal ignoring case and accents merged.

    Labels are totalled exactly first (few rows per label), then merged under
    a case- and accent-insensitive key; the group shows its smallest label.
    """
    exact = src.rollup(["region_name"],
                   sums=["revenue", "cost", "enrollments"])
    keyed = exact.withColumn("_key", collation_key(F.col("region_name")))
    return (keyed.groupBy("_key").agg(
                F.min(F.collate(F.col("region_name"), "UTF8_BINARY")).alias("region_name"),
                F.sum("revenue").cast(TOTAL).alias("revenue"),
                F.sum("cost").cast(TOTAL).alias("cost"),
                F.sum("enrollments").cast("bigint").alias("enrollments"))
            .drop("_key")
            .orderBy("region_name"))


DASHBOARD_KEYS = ("channel", "region_name", "audience_name", "month")


def dashboard_cube(fact: DataFrame, campaigns: DataFrame, channels: DataFrame) -> DataFrame:
    """All measures for every combination of channel, region, audience and month, with subtotals.

    A null key means all values. Each key's labels are numbered, and a cell of the cube is a
    number with some bits for each key, zero for all values. So a campaign is dealt out once,
    with the set of its cells, and finds the subtotals that it counts in by clearing bits.
    One empty row keeps the grand total in place when there are no wide rows.
    """
    spark, measures = fact.sparkSession, [*FUNNEL, "cost", "revenue"]
    path = scratch_path(spark, "dashboard")
    rows = (wide_rows(fact)
            .join(broadcast_if_small(campaigns.select("campaign_id")), "campaign_id")
            .join(broadcast_if_small(channels.select("channel_id", "channel")), "channel_id")
            .select("campaign_id", "channel", F.col("region").alias("region_name"),
                    report_audience_name(F.col("target_audience")).alias("audience_name"),
                    F.date_format("date", "yyyy-MM").alias("month"), *measures))
    rows.write.parquet(path)
    rows = spark.read.schema(rows.schema).parquet(path)
    totals = rows.groupBy(*DASHBOARD_KEYS).agg(*(F.sum(m).alias(m) for m in measures)).checkpoint()

    labels = {k: number_labels(totals, k, f"_{k}") for k in DASHBOARD_KEYS}
    bits, used = {}, 0  # per key: the lowest of its bits, and all of them at the lowest place
    for k, numbered in labels.items():
        bits[k] = used, (1 << numbered.rows.bit_length()) - 1
        used += numbered.rows.bit_length()
    subtotals = F.array(*(F.lit(sum(ones << low for low, ones in kept)).cast("long")
                          for n in range(len(bits) + 1) for kept in combinations(bits.values(), n)))

    def with_cell(df: DataFrame) -> DataFrame:
        for k, numbered in labels.items():
            df = attach_label_key(df, numbered, k, k, f"_{k}")
        return df.withColumn("cell", sum((F.shiftleft(F.coalesce(f"_{k}", F.lit(0)).cast("long"), low)
                                          for k, (low, _) in bits.items()), F.lit(0).cast("long")))

    def all_cells(cells: Column) -> Column:
        kept = F.transform(subtotals, lambda mask: F.transform(cells, lambda cell: cell.bitwiseAND(mask)))
        return F.explode(F.array_distinct(F.flatten(kept))).alias("cell")

    counted = (with_cell(rows.select("campaign_id", *DASHBOARD_KEYS))
               .groupBy("campaign_id").agg(F.collect_set("cell").alias("cells"))
               .select(all_cells(F.col("cells"))).groupBy("cell").agg(F.count("*").alias("campaigns")))
    nothing = spark.range(1).select(F.lit(0).cast("long").alias("cell"), *(
        F.lit(None).cast(totals.schema[m].dataType).alias(m) for m in measures))
    cube = (with_cell(totals).select(all_cells(F.array("cell")), *measures).union(nothing)
            .groupBy("cell").agg(*(F.coalesce(F.sum(m), F.lit(0)).cast(MEASURE_TYPES[m]).alias(m) for m in measures))
            .join(counted, "cell", "left"))
    for k, (low, ones) in bits.items():
        cube = attach_label_key(cube.withColumn("_number", F.shiftright("cell", low).bitwiseAND(F.lit(ones))),
                                labels[k].df.select(F.col(k).alias("_key"), F.col(f"_{k}").alias("_value")),
                                "_number", "_value", "_key").withColumnRenamed("_key", k)
    return cube.select(*DASHBOARD_KEYS, F.coalesce("campaigns", F.lit(0)).alias("campaigns"), *measures, decimal_ratio(
        F.col("revenue"), F.col("cost"), 2, mode="half_even").alias("roas"))
