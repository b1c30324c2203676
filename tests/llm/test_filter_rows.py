"""Filters of the corpus on rows whose ids are missing or repeated, and leaks against brute force."""

import re
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from spendsight.llm.decontamination import find_leaks, remove_leaks
from spendsight.llm.simhash import drop_near_duplicates


def _prose(seed, n=200):
    return " ".join(f"w{i}" for i in np.random.default_rng(seed).integers(0, 10_000, n))


def test_one_row_of_each_group_stays(spark):
    a, b, c, d = map(_prose, range(4))
    near = a + " tail"
    rows = [(1, a), (1, a), (2, a), (3, near), (None, a),  # one group
            (3, b),                                        # shares its id with a dropped copy
            (None, c), (None, c), (None, c + " tail"),     # a group without ids
            (5, d), (5, _prose(9))]                        # one id, two texts
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({"bits": F.lit(1), "class": F.lit("x")})
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    left = Counter((r.doc_id, r.text) for r in kept.collect())
    without_id = [k for k in left if k[0] is None]
    assert len(without_id) == 1 and without_id[0][1].startswith(c)
    assert left == Counter([(1, a), (3, b), without_id[0], (5, d), (5, _prose(9))])
    assert drop_near_duplicates(docs.where("false")).count() == 0


def _shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def test_leaks_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    words = [f"v{i}" for i in range(30)]
    items = [(i, " ".join(rng.choice(words, rng.integers(3, 40)))) for i in range(25)] + [(90, None), (91, ""), (7, "a b c d e f")]
    items.append((92, items[0][1]))
    rows = []
    for i in range(120):
        own = str(items[i % 25][1]).split()
        own[int(rng.integers(0, len(own)))] = "changed" if i % 2 else own[0]
        text = " ".join([*rng.choice(words, 60), *own, *rng.choice(words, 60)])
        rows.append((None if i % 10 == 0 else i // 2, text))
    rows += [rows[1], (200, None), (201, ""), (202, "a, b; C d - e f")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("hash", F.lit("x"))
    table = spark.createDataFrame(items, "item_id long, text string")
    want = set()
    for doc_id, text in set(rows):
        for item_id, item in items:
            own = _shingles(item)
            share = len(own & _shingles(text)) / len(own) if own else 0
            if share >= 0.8:
                want.add((doc_id, text, item_id, round(share, 9)))
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).distinct()
    found = find_leaks(docs, table)
    got = [(r.doc_id, r.text, r.item_id, round(r.containment, 9)) for r in
           found.withColumnRenamed("doc_id", "id").join(texts, "text_hash").where(F.col("id").eqNullSafe(F.col("doc_id"))).collect()]
    assert len(got) == len(want) > 50 and set(got) == want
    leaking = {(d, t) for d, t, *_ in want}
    left = Counter((r.doc_id, r.text) for r in remove_leaks(docs, table).collect())
    assert left == Counter(r for r in rows if r not in leaking)
