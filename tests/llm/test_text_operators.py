"""Quality, mixing, decontamination and pseudonyms against plain Python on small rows."""

import re

import pytest
from pyspark.sql import functions as F

from spendsight.llm import gaussian
from spendsight.llm.decontamination import find_leaks, remove_leaks
from spendsight.llm.mixing import mix_sources, source_targets, with_copies
from spendsight.llm.pseudonyms import permute_pair, pseudonymize
from spendsight.llm.quality_classifier import quality_classifier, score_quality
from spendsight.llm.quality_rules import COUNTS, judge_quality


def plain_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = {}
    for i in range(len(words) - 4):
        windows.setdefault(tuple(words[i:i + 5]), []).append(i)
    covered = {j for at in windows.values() if len(at) > 1 for i in at for j in range(i, i + 5)}
    seen, repeated = set(), 0
    for line in (text or "").split("\n"):
        if line.strip(" \t\n\x0b\x0c\r"):
            repeated += line in seen
            seen.add(line)
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), repeated, len(covered)]


def test_counts_equal_plain_python(spark, odd_docs):
    more = ["a b c d e a b c d e f", "x y\nx y\n\n\nx y\r", "# * é\x0bü\x0c|", "a " * 40, "a b c d e x a b c d e y b c d e y"]
    docs = odd_docs.select("doc_id", "text", "lang", "source").union(
        spark.createDataFrame([(100 + i, t, "en", "a") for i, t in enumerate(more)], "doc_id long, text string, lang string, source string"))
    expected = {(r.doc_id, r.text): plain_counts(r.text) for r in docs.collect()}
    got = judge_quality(docs).select("doc_id", *COUNTS).collect()
    assert len(got) == docs.count()
    by_id = {k[0]: v for k, v in expected.items()}
    assert all(list(r[1:]) == by_id[r[0]] for r in got)


def test_robust_outliers_find_junk(spark):
    good = [(i, " ".join(f"word{(i * 7 + k) % 90}" for k in range(60 + i % 40)), "en", "a") for i in range(150)]
    junk = [(1000 + i, " ".join(f"#w{k}$" for k in range(50 + i)), "en", "a") for i in range(30)]
    docs = spark.createDataFrame(good + junk, "doc_id long, text string, lang string, source string")
    kept = {r[0] for r in judge_quality(docs).where("kept").select("doc_id").collect()}
    assert kept == {g[0] for g in good}


def test_chi_square():
    assert gaussian.chi_square_quantile(0.95, 4) == pytest.approx(9.4877, abs=1e-3)


def test_quality_score_on_held_out_rows(spark, sf_medium):
    labels = spark.read.parquet(f"{sf_medium}/labels.parquet")
    held = quality_classifier(spark, sf_medium).where("held_out").join(labels, "doc_id")
    right = held.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95


def test_quality_score_without_examples(spark, odd_docs):
    labels = spark.createDataFrame([(1, None)], "doc_id long, quality int")
    scores = {r.score for r in score_quality(odd_docs, labels, F.lit(True)).collect()}
    assert scores == {0.5}


def test_targets_stop_at_the_limit(spark):
    sizes = spark.createDataFrame([("a", 10, 5), ("b", 1000, 2), (None, 90, 1)], "source string, source_size long, weight int")
    targets = {r.source: r.target for r in source_targets(sizes).collect()}
    # a: 3 * 10; the other 1070 are shared 2 : 1, where the null source stops at 3 * 90
    assert targets == {"a": 30, "b": pytest.approx(800), None: pytest.approx(270)}


def test_mix_repeats_rows_and_keeps_columns(odd_docs, no_docs):
    mixed = mix_sources(odd_docs)
    assert mixed.columns == odd_docs.columns
    copies = {r.doc_id: r.copies for r in with_copies(odd_docs.select("doc_id", "source", "text")).collect()}
    taken = {r[0]: r[1] for r in mixed.groupBy("doc_id").count().collect()}
    assert taken.get(7, 0) == copies[7] and taken.get(2, 0) == 2 * copies[2]
    assert max(copies.values()) <= 3 and mix_sources(no_docs).count() == 0


def _plain_targets(sizes):
    """Shares by weight, where what exceeds three times a source's size goes to the others."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: (5, 2, 1)[i % 3] for i, s in enumerate(names)}
    targets, left = {}, sum(sizes.values())
    while len(targets) < len(names):
        rest = [s for s in names if s not in targets]
        share = {s: left * weights[s] / sum(weights[r] for r in rest) for s in rest}
        above = [s for s in rest if share[s] > 3 * sizes[s]]
        targets |= {s: 3 * sizes[s] for s in above} or share
        left -= sum(3 * sizes[s] for s in above)
    return targets


def test_taken_words_come_near_their_targets(spark, sf_medium):
    docs = spark.read.parquet(f"{sf_medium}/documents.parquet")
    rows = with_copies(docs.select("doc_id", "source", "text")).collect()
    sizes, taken = {}, {}
    for r in rows:
        assert r.size == len(re.findall(r"[^\x20\x09-\x0D]+", r.text or "")) and 0 <= r.copies <= 3
        sizes[r.source] = sizes.get(r.source, 0) + r.size
        taken[r.source] = taken.get(r.source, 0) + r.size * r.copies
    targets = _plain_targets(sizes)
    assert {r.source: r.source_size for r in rows} == sizes
    assert {r.source: r.target for r in rows} == {s: pytest.approx(t) for s, t in targets.items()}
    assert all(abs(taken[s] - t) < 0.1 * t for s, t in targets.items())


def test_leaks_equal_plain_containment(spark, odd_docs, no_docs):
    item = "one two three four five six seven eight nine ten eleven twelve"
    texts = ["intro " * 500 + item.upper().replace(" ", ", ") + " and more", item.replace("twelve", "dozen"),
             item.replace("six", "6"), "nothing of it"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    items = spark.createDataFrame([(1, item), (2, None), (3, "the"), (None, item), (5, "")], "item_id long, text string")
    found = {(r.doc_id, r.item_id): round(r.containment, 3) for r in find_leaks(docs, items).collect()}
    assert found == {(0, 1): 1.0, (1, 1): 0.875}
    assert {r.doc_id for r in remove_leaks(docs, items).collect()} == {2, 3}
    assert remove_leaks(odd_docs, items).count() == odd_docs.count() and find_leaks(no_docs, items).count() == 0


def test_pseudonyms_keep_formats_and_links(spark, odd_docs):
    # made-up personal data; the card and account numbers are public examples with valid check digits
    texts = ["card 4111111111111111 and 4111-1111-1111-1111, not 4111111111111112", "DE89370400440532013000", "10.0.0.1 999.1.1.1",
             "mail Jo.81@example.com or jo.81@example.com", "on 2024-02-29, 2023-02-30", "123-45-6789 000-12-3456", "+1 (017) 555-7713", "no data 12"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r.doc_id: r.text for r in pseudonymize(docs, "key").collect()}
    plain, spaced = re.findall(r"(\d{16}) and ([\d-]{19})", out[0])[0]
    assert plain == spaced.replace("-", "") != "4111111111111111" and out[0].endswith("4111111111111112")
    digits = [int(d) for d in plain[::-1]]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    moved = out[1][4:] + out[1][:4]
    assert int("".join(str(int(c, 36)) for c in moved)) % 97 == 1 and out[1] != texts[1]
    assert out[2].endswith(" 999.1.1.1") and all(int(p) < 256 for p in out[2].split()[0].split("."))
    first, second = re.findall(r"(\S+)@example.com", out[3])
    assert first.lower() == second and second != "jo.81" and first[0].isupper()
    assert re.fullmatch(r"on \d{4}-\d\d-\d\d, 2023-02-30", out[4]) and out[5].endswith("000-12-3456")
    assert re.fullmatch(r"\+1 \(\d{3}\) \d{3}-\d{4}", out[6]) and out[7] == texts[7]
    assert {r.doc_id: r.text for r in pseudonymize(odd_docs, "k").collect()} == {r.doc_id: r.text for r in odd_docs.collect()}


def test_permutation_is_one_to_one(spark):
    got = spark.range(600).select(permute_pair(F.col("id"), 20, 30, "k").alias("v")).collect()
    assert sorted(r.v for r in got) == list(range(600))
