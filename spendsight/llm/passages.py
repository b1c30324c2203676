"""Removal of long passages that an earlier document already has.

A window is a run of 50 words. A word goes if it lies in a window that also starts
in a document with a smaller id. Windows are judged on the input, so the result
doesn't depend on the order of work.

1. Each window is filed under its anchor, the smallest hash of the short word
   sequences in it. Equal windows have equal anchors, and neighbouring windows
   mostly share one, so a text falls into few stretches, each described by two
   hashes. Texts are not shuffled for this.
2. Anchors that only one document has are done. Of the rest, each distinct stretch is
   fetched once, from its first document, and sent to the shard of its anchor.
3. Each shard builds a compressed FM-index of its stretches and streams them through
   it: backward search finds for every window the first document that has it.
4. Where many different texts surround one passage, its anchor has more stretches
   than an index should hold. These are cut into windows instead, which are grouped
   by their hashes, so they spread over all tasks and equal windows still meet.
5. The found ranges go back to all documents with such a stretch.

Copies of one text cost one stretch each in steps 3 and 4, however many there are.

Edge cases: null, empty and short texts have no window and lose nothing. Rows that
repeat an id are one document to others and don't shorten each other. Rows without
an id are left alone and are no one's original. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendsight.llm.fm_index import FmIndex
from spendsight.llm.tables import only, read_table, stored
from spendsight.operators.broadcast import broadcast_if_small

WINDOW_WORDS, ANCHOR_WORDS = 50, 10
CHUNK_BYTES = 4 << 20       # texts are hashed together in chunks of about this size
SHARD_WORDS = 1_000_000     # a task starts a new index after this many words; an anchor with more is cut into windows
BLOCK_BITS, FILTER_BITS = 1 << 15, 1 << 29  # of the filter on documents: bits in a row, and in all (64 MiB)
WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
BASE, STEP = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93  # odd, so both have inverses modulo 2 ** 64


def _powers(base: int, n: int) -> np.ndarray:
    return np.cumprod(np.append(np.ones(1, np.uint64), np.full(n, base, np.uint64)))


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return x ^ (x >> np.uint64(29))


def hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """A 64-bit hash per word of all texts, and how many words each text has."""
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    white = WHITE[data]
    starts = np.flatnonzero(~white & np.concatenate([[True], white[:-1]]))
    ends = np.flatnonzero(white & np.concatenate([[False], ~white[:-1]]))
    power = _powers(BASE, len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum((data.astype(np.uint64) + np.uint64(1)) * power[:-1])])
    inverse = _powers(pow(BASE, -1, 1 << 64), len(data))
    words = _mixed((sums[ends] - sums[starts]) * inverse[starts])
    bounds = np.cumsum([len(t) + 1 for t in texts])
    return words, np.diff(np.searchsorted(starts, bounds), prepend=0)


def _sliding_least(x: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbours."""
    reach = 1
    while reach * 2 <= width:
        x, reach = np.minimum(x[:-reach], x[reach:]), reach * 2
    rest = width - reach
    return np.minimum(x[:-rest], x[rest:]) if rest else x


def stretches(words: np.ndarray, sizes: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: (text, first window, windows, anchor, hash of all words)."""
    if len(words) < window:
        return tuple(np.empty(0, t) for t in (int, int, int, np.uint64, np.uint64))
    power = _powers(STEP, max(anchor, len(words)))
    grams = sum((words[k:len(words) - anchor + 1 + k] * power[k] for k in range(anchor)), np.uint64(0))
    least = _sliding_least(_mixed(grams), window - anchor + 1)
    text = np.repeat(np.arange(len(sizes)), sizes)
    valid = text[:len(least)] == text[window - 1:]
    at = np.flatnonzero(valid)
    if not len(at):
        return stretches(words[:0], sizes, window, anchor)
    new = np.concatenate([[True], (least[at[1:]] != least[at[:-1]]) | (np.diff(at) > 1) | (np.diff(text[at]) != 0)])
    first = np.flatnonzero(new)
    count = np.diff(np.append(first, len(at)))
    begin = at[first]
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * power[:len(words)])])
    inverse = _powers(pow(STEP, -1, 1 << 64), len(words))
    content = _mixed((sums[begin + count + window - 1] - sums[begin]) * inverse[begin])
    return text[begin], begin - (np.cumsum(sizes) - sizes)[text[begin]], count, least[begin], content


def _chunks(texts: list[bytes]) -> Iterator[range]:
    start, size = 0, 0
    for i, t in enumerate(texts):
        size += len(t)
        if size >= CHUNK_BYTES:
            yield range(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield range(start, len(texts))


def kept_digest(text: bytes, ranges: list[tuple[int, int]]) -> tuple[int, str]:
    """How many words the ranges (start, end) cover, and the SHA-256 of the others joined by spaces."""
    words, kept, at = text.split(), [], 0
    for start, end in sorted(ranges):
        kept += words[at:start]
        at = max(at, end)
    kept += words[at:]
    return len(words) - len(kept), hashlib.sha256(b" ".join(kept)).hexdigest()


def _describe(window: int, anchor: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t or b"" for t in batch.column(2).cast(pa.binary()).to_pylist()]
            for chunk in _chunks(texts):
                own = [texts[i] for i in chunk]
                words, sizes = hash_words(own)
                text, start, count, key, content = stretches(words, sizes, window, anchor)
                offsets = np.searchsorted(text, np.arange(len(own) + 1))
                runs = pa.StructArray.from_arrays(
                    [pa.array(key.view(np.int64)), pa.array(content.view(np.int64)), pa.array(start.astype(np.int32)),
                     pa.array(count.astype(np.int32))], ["anchor", "content", "start", "windows"])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[chunk.start:chunk.stop], batch.column(1)[chunk.start:chunk.stop],
                     pa.array(sizes.astype(np.int64)), pa.array([kept_digest(t, [])[1] for t in own]),
                     pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), runs)],
                    ["doc_id", "text_hash", "n_words", "digest", "runs"])

    return run


def _fetch(window: int):
    """Reads texts with the stretches wanted from them; returns the hashes of their words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc_id, text, wanted in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary()), batch.column(2)):
                words = hash_words([text.as_py() or b""])[0].view(np.int64)
                rows = wanted.values
                start = rows.field("start").to_numpy()
                end = start + rows.field("windows").to_numpy() + window - 1
                yield pa.RecordBatch.from_arrays(
                    [rows.field("anchor"), rows.field("content"), rows.field("last"), pa.array([doc_id] * len(rows), pa.int64()),
                     pa.array([words[a:b].tobytes() for a, b in zip(start, end)], pa.binary())],
                    ["anchor", "content", "last", "doc_id", "words"])

    return run


def _window_hashes(window: int):
    """Cuts stretches into their windows, each with two hashes of its words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            texts = [np.frombuffer(t.as_py(), np.uint64) for t in batch.column(4)]
            words, sizes = np.concatenate(texts), np.array([len(t) for t in texts])
            count = sizes - window + 1
            row = np.repeat(np.arange(len(texts)), count)
            at = np.arange(len(row)) - (np.cumsum(count) - count)[row]
            start = (np.cumsum(sizes) - sizes)[row] + at
            hashes = []
            for base in (STEP, BASE):
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * _powers(base, len(words))[:-1])])
                inverse = _powers(pow(base, -1, 1 << 64), len(words))
                hashes.append(pa.array(_mixed((sums[start + window] - sums[start]) * inverse[start]).view(np.int64)))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i).take(pa.array(row)) for i in range(4)), pa.array(at), *hashes],
                ["anchor", "content", "last", "doc_id", "at", "hash", "other_hash"])

    return run


def _owners_by_window(fetched: DataFrame, window: int) -> DataFrame:
    """What ``_search`` finds, without holding the stretches of an anchor together."""
    windows = stored(fetched.mapInArrow(
        _window_hashes(window), "anchor bigint, content bigint, last bigint, doc_id bigint, at bigint, "
        "hash bigint, other_hash bigint"), "windows")
    same = ["anchor", "hash", "other_hash"]
    first = stored(windows.groupBy(*same).agg(F.min("doc_id").alias("owner"), F.max("last").alias("latest"))
                   .where("owner < latest").drop("latest"), "window-owners")
    found = windows.join(broadcast_if_small(first), same).where("owner < last")
    # neighbouring windows with one owner are at a constant distance from their rank
    rank = F.row_number().over(Window.partitionBy("anchor", "content", "owner").orderBy("at"))
    return found.withColumn("run", F.col("at") - rank).groupBy("anchor", "content", "owner", "run").agg(
        F.min("at").alias("from_window"), (F.max("at") + 1).alias("to_window")).drop("run")


def _search(window: int, shard_words: int):
    """Builds an index of each shard's stretches (sorted by anchor) and looks up all their windows.

    Only windows are reported that some document with the stretch has to lose.
    """
    def look_up(rows: list[tuple[int, int, int, int, bytes]]) -> pa.RecordBatch:
        texts = [np.frombuffer(r[4], np.int64) for r in rows]
        found = FmIndex(texts, np.array([r[3] for r in rows]), window).owners(texts)
        out: list[tuple[int, int, int, int, int]] = []
        for (anchor, content, last, _, _), owner in zip(rows, found):
            cuts = np.concatenate([[0], np.flatnonzero(np.diff(owner)) + 1, [len(owner)]])
            out += [(anchor, content, int(a), int(b), int(owner[a])) for a, b in zip(cuts[:-1], cuts[1:]) if owner[a] < last]
        names = ["anchor", "content", "from_window", "to_window", "owner"]
        columns = zip(*out) if out else [[]] * len(names)
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows: list[tuple[int, int, int, int, bytes]] = []
        size = 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if size >= shard_words and row[0] != rows[-1][0]:
                    yield look_up(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[4]) // 8
        if rows:
            yield look_up(rows)

    return run


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts, ranges = batch.column(2).cast(pa.binary()), batch.column(3).to_pylist()
        done = [kept_digest(t.as_py() or b"", [(r["start"], r["end"]) for r in own]) for t, own in zip(texts, ranges)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array([n for n, _ in done], pa.int64()), pa.array([d for _, d in done])],
            ["doc_id", "text_hash", "n_removed", "kept"])


def with_texts(docs: DataFrame, wanted: DataFrame, most_bits: int = FILTER_BITS) -> DataFrame:
    """``wanted``, a stored row per document, with the texts; only those texts are shuffled.

    Both sides are shuffled at every size, so that the work per document stays the same. A
    filter drops nearly all other texts before: a bit per hashed id, 16 bits for each wanted
    document and never more than ``most_bits`` in all. What passes it by chance finds no
    partner in the join.
    """
    bits = min(most_bits, 1 << (16 * wanted.count() + BLOCK_BITS).bit_length())
    place = F.pmod(F.xxhash64("doc_id"), F.lit(bits)) + 1
    block, bit = F.bitmap_bucket_number(place), F.bitmap_bit_position(place)
    known = wanted.groupBy(block.alias("_block")).agg(F.bitmap_construct_agg(bit).alias("_bits"))
    byte = F.conv(F.hex(F.substring("_bits", F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    likely = (docs.withColumn("_block", block).join(F.broadcast(known), "_block")
              .where(F.getbit(byte, (bit % 8).cast("int")) == 1).drop("_block", "_bits"))
    return likely.join(wanted.hint("shuffle_hash"), ["doc_id", "text_hash"])


def _first_texts(wanted: DataFrame, docs: DataFrame, window: int) -> DataFrame:
    """The wanted stretches with the hashes of their words, from the first document of each."""
    by_doc = stored(wanted.groupBy("doc_id", "text_hash").agg(
        F.collect_list(F.struct("anchor", "content", "last", "start", "windows")).alias("wanted")), "wanted-stretches")
    texts = with_texts(docs, by_doc)
    return texts.select("doc_id", "text", "wanted").mapInArrow(
        _fetch(window), "anchor bigint, content bigint, last bigint, doc_id bigint, words binary")


def repeated_ranges(described: DataFrame, docs: DataFrame, window: int, shard_words: int = SHARD_WORDS) -> DataFrame:
    """Per document the word ranges (``start``, ``end``) that an earlier document has."""
    runs = described.where(F.col("doc_id").isNotNull()).select("doc_id", "text_hash", F.explode("runs").alias("r")).select(
        "doc_id", "text_hash", "r.*")
    place = F.struct("doc_id", "text_hash", "start", "windows")
    distinct = stored(runs.groupBy("anchor", "content").agg(
        F.min(place).alias("first"), F.max("doc_id").alias("last")), "stretches")
    same = Window.partitionBy("anchor")
    n_words = F.sum(F.col("first.windows") + F.lit(window - 1)).over(same)
    wanted = stored(distinct.withColumns({"a": F.min("first.doc_id").over(same), "b": F.max("last").over(same),
                                          "large": n_words > shard_words})
                    .where("a < b").select("anchor", "content", "last", "large", "first.*"), "shared-stretches")
    found = _first_texts(wanted.where("not large"), docs, window).repartition("anchor").sortWithinPartitions(
        "anchor").mapInArrow(_search(window, shard_words),
                             "anchor bigint, content bigint, from_window bigint, to_window bigint, owner bigint")
    if not wanted.where("large").isEmpty():
        found = found.unionByName(_owners_by_window(_first_texts(wanted.where("large"), docs, window), window))
    owned = stored(found, "owners")
    hit = runs.join(broadcast_if_small(owned), ["anchor", "content"]).where(F.col("owner") < F.col("doc_id"))
    return hit.groupBy("doc_id", "text_hash").agg(F.collect_set(F.struct(
        (F.col("start") + F.col("from_window")).alias("start"),
        (F.col("start") + F.col("to_window") + F.lit(window - 1)).alias("end"))).alias("ranges"))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS, anchor: int = ANCHOR_WORDS,
                             shard_words: int = SHARD_WORDS) -> DataFrame:
    """Per document ``doc_id``, ``n_words``, ``n_removed`` and ``kept_sha256``."""
    plain = only(docs, "doc_id", "text").select(
        F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")
    described = stored(plain.mapInArrow(
        _describe(window, anchor), "doc_id bigint, text_hash bigint, n_words bigint, digest string, "
        "runs array<struct<anchor: bigint, content: bigint, start: int, windows: int>>"), "described-texts")
    ranges = stored(repeated_ranges(described, plain, window, shard_words), "repeated-ranges")
    affected = with_texts(plain, ranges).select("doc_id", "text_hash", "text", "ranges")
    cut = stored(affected.mapInArrow(_cut, "doc_id bigint, text_hash bigint, n_removed bigint, kept string")
                 .dropDuplicates(["doc_id", "text_hash"]), "shortened-texts")
    return described.join(broadcast_if_small(cut), ["doc_id", "text_hash"], "left").select(
        "doc_id", "n_words", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"),
        F.coalesce("kept", "digest").alias("kept_sha256"))


def passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of earlier documents."""
    return remove_repeated_passages(read_table(spark, folder, "documents"))
