"""The cleaned dataset and the reports stored beside the star."""

from pyspark.sql import functions as F

from spendsight import jobs
from spendsight.plans.cleaning import clean_fact
from spendsight.sources.database import open_database
from spendsight.sources.tables import AD_PERFORMANCE


def test_codes_and_labels_become_consistent(spark):
    # made-up labels with stray spaces, broken dashes, case and accents
    cases = [
        ((" cmp0000001 ", "18ä€24", "Éast "), ("CMP0000001", "18-24", "East", ["campaign_id", "region", "target_audience"])),
        (("CMP1", "35â€“44", "Øst"), ("CMP1", "35-44", "Øst", ["target_audience"])),
        ((None, " 25–34\n", " "), (None, "25-34", None, ["region", "target_audience"])),
        (("straße", None, None), ("STRAßE", None, None, ["campaign_id"])),
        (("A", "55+", "North"), ("A", "55+", "North", [])),
    ]
    rows = []
    for i, (given, _) in enumerate(cases):
        row = dict.fromkeys(AD_PERFORMANCE.names)
        row.update(performance_id=i, campaign_id=given[0], target_audience=given[1], region=given[2])
        rows.append(tuple(row[n] for n in AD_PERFORMANCE.names))
    regions = spark.createDataFrame([(1, "East"), (2, "North"), (3, "east")], "region_id int, region string")
    cleaned = clean_fact(spark.createDataFrame(rows, AD_PERFORMANCE), regions)
    columns = ["campaign_id", "target_audience", "region", "repaired"]
    got = cleaned.orderBy("performance_id").select(columns).collect()
    assert [tuple(r) for r in got] == [want for _, want in cases]
    again = clean_fact(cleaned.drop("repaired"), regions)
    assert again.where(F.size("repaired") > 0).count() == 0


def test_every_dated_record_is_delivered(spark, odd):
    fact = jobs._inputs(spark, odd)[0]
    assert jobs.clean_fact_dataset(spark, odd).count() == fact.where("date is not null").count()


def test_reports_of_the_published_star_equal_those_of_the_records(spark, odd):
    for _ in range(2):
        counts = {r.report_name: r.row_count for r in jobs.star_report_batch(spark, odd).collect()}
    database = open_database(spark, "star", odd)
    assert len(counts) == 11
    for name in counts:
        report = spark.sql(f"SELECT * FROM {database.name}.report_{name}")
        want = getattr(jobs, name)(spark, odd)
        assert report.columns == want.columns
        assert sorted(report.collect(), key=str) == sorted(want.collect(), key=str), name
        assert report.count() == counts[name]
