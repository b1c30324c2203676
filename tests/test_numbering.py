"""Running totals over several ranges of rows, in a descending order with missing values."""

import random

from pyspark.sql import functions as F

from spendsight.operators.numbering import running_total


def test_running_total_equals_a_plain_one(spark):
    rng = random.Random(4)
    rows = [(i, rng.choice([None, *range(9)]), rng.randrange(100)) for i in range(2000)]
    df = spark.createDataFrame(rows, "id int, score int, amount long").repartition(6)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        total = running_total(df, [F.col("score").desc_nulls_last(), F.col("id")], "amount", "so_far")
        got = {r.id: r.so_far for r in total.collect()}
        none = running_total(df.where("false"), [F.col("id")], "amount", "so_far").count()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    want, so_far = {}, 0
    for i, score, amount in sorted(rows, key=lambda r: (r[1] is None, -(r[1] or 0), r[0])):
        so_far += amount
        want[i] = so_far
    assert got == want and none == 0
