"""Near duplicates, passages, toxicity, archives and shards against brute force and round trips."""

import hashlib
import os

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from spendsight.llm import token_shards
from spendsight.llm.components import connected_components
from spendsight.llm.fm_index import FmIndex
from spendsight.llm import passages
from spendsight.llm.passages import remove_repeated_passages
from spendsight.llm.simhash import drop_near_duplicates, fingerprint, near_duplicates, near_links
from spendsight.llm.toxicity import CATEGORIES, document_toxicity, judge_toxicity, train_chain
from spendsight.llm.warc import read_archives, write_archives
from spendsight.operators.broadcast import measured_bytes


def components(nodes, edges):
    root = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in edges:
            low = min(root[a], root[b])
            changed |= root[a] != low or root[b] != low
            root[a] = root[b] = low
    return root


def test_fingerprint_equals_its_definition():
    for text in ["One two  THREE\nfour five six", "a b", "", " \t", "É é x y z " * 200]:
        words = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text).encode().split()
        runs = [b" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(r, 42) for r in runs]
        expected = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert fingerprint(text.encode(), 4) == expected


@pytest.mark.parametrize("block", [20_000, 40])
def test_links_connect_all_within_the_distance(spark, block):
    r = np.random.default_rng(3)
    bits = {int(c) for c in r.integers(-2 ** 63, 2 ** 63, 150)}
    centre = next(iter(bits))
    for _ in range(250):  # a chain and a cloud around one value
        centre ^= 1 << int(r.integers(0, 60))
        bits.add(centre)
    own = list(enumerate(sorted(bits)))
    wanted = components(range(len(own)), [(i, j) for i, a in own for j, b in own[:i] if ((a ^ b) % 2 ** 64).bit_count() <= 4])
    links = near_links(spark.createDataFrame(own, "node long, bits long"), 4, block=block)
    got = {n: n for n, _ in own} | {r.node: r.component for r in connected_components(links).collect()}
    assert got == wanted


def test_near_duplicates_of_odd_rows(odd_docs, no_docs):
    found = {r.doc_id: r.component_id for r in near_duplicates(odd_docs).collect()}
    assert found[2] == 1 and found[9] == 7 and found[4] == found[5] == found[6] == 4 and found[8] == 8
    kept = drop_near_duplicates(odd_docs)
    assert kept.columns == odd_docs.columns and {1, 4, 7, 8} <= {r.doc_id for r in kept.collect()}
    assert near_duplicates(no_docs).count() == 0


def test_index_finds_the_first_owner_of_each_window():
    r = np.random.default_rng(1)
    for window in (2, 5, 8):
        texts = [r.integers(0, 3, int(n)) for n in r.integers(window, 14, 40)]
        owners = r.permutation(40)
        for text, found in zip(texts, FmIndex(texts, owners, window).owners(texts)):
            for j, owner in enumerate(found):
                part = text[j:j + window].tolist()
                assert owner == min(o for t, o in zip(texts, owners)
                                    for k in range(len(t) - window + 1) if t[k:k + window].tolist() == part)


def brute_removal(rows, window):
    first = {}
    for doc, text in rows:
        words = (text or "").encode().split()
        for i in range(len(words) - window + 1):
            key = tuple(words[i:i + window])
            first[key] = min(first.get(key, doc), doc)
    out = []
    for doc, text in rows:
        words = (text or "").encode().split()
        gone = {j for i in range(len(words) - window + 1) if first[tuple(words[i:i + window])] < doc for j in range(i, i + window)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in gone)
        out.append((doc, len(words), len(gone), hashlib.sha256(kept).hexdigest()))
    return sorted(out)


def test_passages_equal_brute_force(spark, odd_docs, no_docs, monkeypatch):
    r = np.random.default_rng(5)
    passage = " ".join(f"p{i}" for i in range(70))
    texts = [" ".join(f"x{k}" for k in r.integers(0, 40, int(n))) for n in r.integers(0, 90, 60)]
    rows = [(i, f"{t} {passage} {t}" if i % 3 == 0 else t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").union(odd_docs.select(F.col("doc_id") + 100, "text"))
    got = remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", "kept_sha256").collect()
    assert sorted(map(tuple, got)) == brute_removal([tuple(r) for r in docs.collect()], 50)
    assert remove_repeated_passages(no_docs).count() == 0
    # with so small an index all shared anchors are cut into windows
    cut = remove_repeated_passages(docs, shard_words=60).select("doc_id", "n_words", "n_removed", "kept_sha256").collect()
    assert sorted(map(tuple, cut)) == sorted(map(tuple, got))
    # large tables leave no side small enough for a broadcast
    monkeypatch.setattr(passages, "broadcast_if_small", lambda df: df.hint("merge"))
    apart = remove_repeated_passages(docs).select("doc_id", "n_words", "n_removed", "kept_sha256").collect()
    assert sorted(map(tuple, apart)) == sorted(map(tuple, got))


def test_texts_of_wanted_documents_only(spark):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), (F.col("id") % 3).alias("text_hash"), F.lit("t").alias("text"))
    wanted = docs.where("doc_id % 50 = 7").select("doc_id", "text_hash")
    for bits in (1 << 29, 64):  # a filter with room, and one that is full
        assert passages.with_texts(docs, wanted, bits).select("doc_id").distinct().count() == 100
    assert passages.with_texts(docs, wanted.where("false")).count() == 0


def test_measured_size_counts_what_arrays_hold(spark):
    rows = spark.range(3).select("id", F.sequence(F.lit(1), F.lit(10_000)).alias("a"),
                                 F.array(F.struct(F.lit("x" * 5_000).alias("s"))).alias("b"))
    assert measured_bytes(rows) > 3 * (10_000 * 4 + 5_000)
    nothing = spark.createDataFrame([(None, None, None)], "a array<int>, m map<string, int>, s struct<t: string>")
    assert 0 < measured_bytes(nothing) < 200


def test_toxicity_on_texts_it_has_not_seen(spark, sf_medium, odd_docs):
    docs, labels = (spark.read.parquet(f"{sf_medium}/{t}.parquet") for t in ("documents", "labels"))
    held = F.crc32(F.col("doc_id").cast("string")) % 4 == 0
    chain = train_chain(docs.where(~held), labels.where(~held))
    judged = judge_toxicity(docs.where(held), chain).withColumnRenamed("toxic", "called").join(labels, "doc_id").collect()
    assert np.mean([r.called == bool(r.toxic) for r in judged]) > 0.93
    assert not any(r.called for r in judged if not r.toxic)
    assert judge_toxicity(odd_docs, chain).count() == odd_docs.count()
    nothing = train_chain(docs, labels.where("false"))
    assert judge_toxicity(odd_docs, nothing).where("toxic").count() == 0
    assert document_toxicity(spark, sf_medium).count() == docs.count()


def test_toxicity_recall_in_each_language(spark, sf_medium):
    folder = os.path.join(os.path.dirname(sf_medium), "sf0.1")
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    held = F.xxhash64("text") % 2 == 0
    chain = train_chain(docs.where(~held), labels)
    toxic = docs.where(held).join(labels.where("toxic = 1"), "doc_id").select("doc_id", "lang")
    rows = judge_toxicity(docs.where(held), chain).join(toxic, "doc_id").collect()
    for lang in ["de", "en", "es", "fr"]:
        own = [r for r in rows if r.lang == lang]
        assert np.mean([r.toxic for r in own]) > 0.85, lang
        assert all(any(r[c] > 0.5 for r in own) for c in CATEGORIES), lang


def test_archives_round_trip(spark, tmp_path):
    html = ["<p>é</p>", "", None, "<p>é</p>", "x\r\n\r\ny" * 50_000, "<p>é</p>"]
    pages = spark.createDataFrame([(9 - i, None if i == 1 else f"http://a/ {i}\n", h) for i, h in enumerate(html)],
                                  "page_id long, url string, html string")
    index = write_archives(pages, str(tmp_path))
    got = {r.page_id: r for r in read_archives(index, str(tmp_path)).collect()}
    assert {k: r.refers_to for k, r in got.items()} == {9: 4, 8: 7, 7: None, 6: 4, 5: None, 4: None}
    assert all(r.payload_bytes == len((html[9 - k] or "").encode()) for k, r in got.items())
    assert got[4].payload == html[5].encode() and got[5].payload == html[4].encode()
    one = read_archives(index.where("page_id = 5"), str(tmp_path)).collect()
    assert [r.page_id for r in one] == [5]
    assert write_archives(pages.where("false"), str(tmp_path)).count() == 0


def test_shards_hold_every_token_in_slot_order(spark, odd_docs, no_docs, tmp_path):
    ranks = token_shards.load_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    layout = token_shards.Layout(length=64)
    rows = token_shards.write_shards(odd_docs, ranks, str(tmp_path), 3, layout).orderBy("slot").collect()
    assert [r.slot for r in rows] == list(range(len(rows)))
    encode = token_shards.encoder(ranks)
    expected = sum((encode(r.text).tolist() + [layout.end_mark] for r in odd_docs.collect() if r.text), [])
    got = [token_shards.read_sequences(str(tmp_path), r.file, r.byte_offset, 1, layout)[0][:r.n_tokens] for r in rows]
    assert sorted(np.concatenate(got).tolist()) == sorted(expected)
    assert token_shards.write_shards(no_docs, ranks, str(tmp_path), 3, layout).count() == 0


def test_training_order_is_a_permutation():
    assert sorted(token_shards.permute(np.arange(1000), 1000, 7).tolist()) == list(range(1000))


def test_pipeline_stages(spark, sf_small):
    docs = spark.read.parquet(f"{sf_small}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, docs, sf_small).columns == docs.columns, name
    assert corpus_pipeline.run(spark, sf_small).count() > 0
