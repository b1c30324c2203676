"""Near-duplicate documents by SimHash, linked at a maximum bit distance.

A fingerprint has 64 bits; a bit is set if most hashes of the text's word
shingles have it set. Texts that share most shingles differ in few bits. All
pairs within the distance are found by the general pigeonhole principle:

1. Bits that tend to agree are put into the same part, so that the other parts
   tell fingerprints apart better.
2. Each part i gets a threshold t_i with sum(t_i) = distance - parts + 1: two
   fingerprints within the distance must then agree up to t_i bits in some part
   (a threshold of -1 skips the part). A dynamic program picks the thresholds
   with the fewest expected candidates, from counts over all fingerprints.
3. Fingerprints meet in buckets: the bits of one part without t_i of them. Those
   in a bucket are compared in full.

Equal fingerprints are one node from the start, and a bucket reports only enough
links to connect what belongs together, never all pairs.

Edge cases: a text with fewer words than a shingle is one shingle; null, empty
and blank texts have fingerprint zero and are linked like any other. Repeated rows
fall together. Rows without an id keep their fingerprint and take the component of
its other documents. An empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendsight.llm.components import connected_components
from spendsight.llm.tables import is_row, only, read_table, row_key, stored
from spendsight.operators.broadcast import broadcast_if_small

SHINGLE_WORDS, MAX_DISTANCE, HASH_SEED = 4, 4, 42
# Fingerprints of one bucket that a task compares at once. A larger bucket is cut
# into blocks, and each pair of blocks is compared by a task of its own.
BLOCK = 20_000


def fingerprint(text: bytes | None, shingle: int) -> int:
    """The fingerprint of one UTF-8 text, A-Z in lower case, as an unsigned number."""
    words = (text or b"").lower().split()  # splits at the six white-space characters of ASCII
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    size = min(shingle, len(words))
    starts = np.concatenate([[0], ends[:-1] + 1])[:len(words) - size + 1]
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], HASH_SEED) for a, b in zip(starts.tolist(), ends[size - 1:].tolist())),
                         np.uint64, len(starts))
    # Bits k, k + 8, ... sit in the eight bytes of a number; 255 of these add up without carry.
    lanes = (hashes[None, :] >> np.arange(8, dtype=np.uint64)[:, None]) & np.uint64(0x0101010101010101)
    lanes = np.pad(lanes, ((0, 0), (0, -len(hashes) % 255)))
    sums = lanes.reshape(8, -1, 255).sum(axis=2, dtype=np.uint64)
    counts = sums.astype("<u8").view(np.uint8).reshape(8, -1, 8).sum(axis=1, dtype=np.int64)
    majority = counts * 2 > len(hashes)
    return sum(1 << (8 * byte + k) for k, byte in zip(*np.nonzero(majority)) for k, byte in [(int(k), int(byte))])


def add_fingerprints(docs: DataFrame, shingle: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id`` and ``bits``, the fingerprint as a signed 64-bit number."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(1).cast(pa.binary())
            bits = np.array([fingerprint(t.as_py(), shingle) for t in texts], np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(bits)], ["doc_id", "bits"])

    plain = only(docs, "doc_id", "text")
    kind = dict(plain.dtypes)["doc_id"]
    return plain.mapInArrow(run, f"doc_id {kind}, bits bigint")


def _agreement(nodes: DataFrame) -> np.ndarray:
    """Absolute correlation of each pair of bits over all fingerprints."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((65, 65))
        for batch in batches:
            own = batch.column(0).to_numpy(zero_copy_only=False).astype("<i8").view(np.uint8).reshape(-1, 8)
            bits = np.hstack([np.unpackbits(own, axis=1, bitorder="little"), np.ones((len(own), 1), np.uint8)])
            total += bits.astype(np.float32).T @ bits.astype(np.float32)
        i, j = np.triu_indices(65)
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "n"])

    together = np.zeros((65, 65))
    for r in nodes.select("bits").mapInArrow(run, "i bigint, j bigint, n double").groupBy("i", "j").sum("n").collect():
        together[r[0], r[1]] = together[r[1], r[0]] = r[2]
    n = max(together[64, 64], 1)
    mean = together[64, :64] / n
    spread = np.sqrt(np.maximum(mean * (1 - mean), 1e-9))
    return np.abs((together[:64, :64] / n - np.outer(mean, mean)) / np.outer(spread, spread))


def group_bits(agreement: np.ndarray, parts: int) -> list[list[int]]:
    """Split the 64 bits into even parts, each grown around its most agreeing pair."""
    free, out = set(range(64)), []
    for k in range(parts):
        size = len(free) // (parts - k)
        rest = sorted(free)
        own = agreement[np.ix_(rest, rest)] - 9 * np.eye(len(rest))
        part = [rest[i] for i in np.unravel_index(own.argmax(), own.shape)]
        while len(part) < size:
            part.append(max((b for b in rest if b not in part), key=lambda b: agreement[b, part].mean()))
        out.append(sorted(part[:size]))
        free -= set(out[-1])
    return out


def expected_pairs(counts: np.ndarray, threshold: int) -> float:
    """Pairs of fingerprints that share a bucket of a part, from the counts of its values.

    Pairs that differ in fewer bits share several buckets and count as often.
    """
    if threshold < 0:
        return 0.0
    width, total = int(np.log2(len(counts))), 0.0
    for off in combinations(range(width), threshold):
        folded = counts.reshape([2] * width)
        for bit in off:
            folded = folded.sum(axis=width - 1 - bit, keepdims=True)
        total += float((folded ** 2).sum()) / 2
    return total


def allocate(costs: list[dict[int, float]], total: int) -> list[int]:
    """One threshold per part, summing to ``total``, at the least cost."""
    best: dict[int, tuple[float, list[int]]] = {0: (0.0, [])}
    for options in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for spent, (cost, chosen) in best.items():
            for t, more in options.items():
                if spent + t not in step or cost + more < step[spent + t][0]:
                    step[spent + t] = (cost + more, [*chosen, t])
        best = step
    return best[total][1]


def bucket_masks(nodes: DataFrame, distance: int, parts: int) -> list[int]:
    """The bit masks whose values are the buckets, for links up to ``distance`` bits."""
    groups = group_bits(_agreement(nodes), parts)
    value = lambda bits: sum((F.shiftright("bits", b).bitwiseAND(1) * (1 << k) for k, b in enumerate(bits)), F.lit(0))
    seen = nodes.select(F.posexplode(F.array(*(value(g).cast("int") for g in groups)))).groupBy("pos", "col").count()
    counts = [np.zeros(1 << len(g)) for g in groups]
    for r in seen.collect():  # at most 2 ** (64 / parts) values for each part
        counts[r["pos"]][r["col"]] = r["count"]
    # a fingerprint in a bucket costs about as much to move as 50 comparisons
    cost = lambda c, t, g: expected_pairs(c, t) + 50 * c.sum() * (comb(len(g), t) if t >= 0 else 0)
    thresholds = allocate([{t: cost(c, t, g) for t in range(-1, 3)} for c, g in zip(counts, groups)],
                          distance - parts + 1)
    return [sum(1 << b for b in group if b not in off)
            for group, t in zip(groups, thresholds) if t >= 0 for off in combinations(group, t)]


def link_bucket(bits: np.ndarray, distance: int) -> list[tuple[np.ndarray, int]]:
    """Links that connect the members of one bucket: (their places, the place they hang on).

    ``bits`` are unsigned, as numpy counts the bits of absolute values. Members already reached are compared no more with each other, so copies of one
    text cost little even where there are many.
    """
    left, links = np.arange(len(bits)), []
    while len(left) > 1:
        queue, left = [int(left[0])], left[1:]
        while queue and len(left):
            at = queue.pop()
            near = np.bitwise_count(bits[left] ^ bits[at]) <= distance
            if near.any():
                links.append((left[near], at))
                queue.extend(left[near].tolist())
                left = left[~near]
    return links


def _linker(distance: int):
    """Reads rows sorted by bucket and returns links; a bucket may span batches."""
    def links_of(node: np.ndarray, bits: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        sizes = np.diff(np.append(starts, len(node)))
        found_a, found_b = [], []
        # small buckets all at once: each member with the k-th one after it
        small = np.repeat(sizes <= 12, sizes)
        ends = np.repeat(starts + sizes, sizes)
        at = np.flatnonzero(small)
        for k in range(1, 12):
            at = at[at + k < ends[at]]
            near = at[np.bitwise_count(bits[at] ^ bits[at + k]) <= distance]
            found_a.append(node[near])
            found_b.append(node[near + k])
        for start, size in zip(starts[sizes > 12].tolist(), sizes[sizes > 12].tolist()):
            own = node[start:start + size]
            for places, on in link_bucket(bits[start:start + size], distance):
                found_a.append(own[places])
                found_b.append(np.full(len(places), own[on]))
        a, b = (np.concatenate(x) if x else np.empty(0, np.int64) for x in (found_a, found_b))
        return pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            rows = np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns])
            if not rows.shape[1]:
                continue
            same = held and (held[-1][:4, -1] == rows[:4, 0]).all()
            if same and (rows[:4] == rows[:4, :1]).all():
                held.append(rows)  # still the same bucket
                continue
            rows = np.concatenate([*held, rows], axis=1)
            new = np.flatnonzero((rows[:4, 1:] != rows[:4, :-1]).any(axis=0)) + 1
            starts = np.concatenate([[0], new])
            held = [rows[:, starts[-1]:]]
            if len(starts) > 1:
                yield links_of(rows[4, :starts[-1]], rows[5, :starts[-1]].view(np.uint64), starts[:-1])
        if held:
            rows = np.concatenate(held, axis=1)
            yield links_of(rows[4], rows[5].view(np.uint64), np.array([0]))

    return run


def near_links(nodes: DataFrame, distance: int = MAX_DISTANCE, parts: int = 4, block: int = BLOCK) -> DataFrame:
    """Links ``a``, ``b`` that connect all ``node`` whose ``bits`` are within ``distance``.

    ``bits`` must be distinct. Buckets above ``block`` members are compared block by
    block, each pair of blocks in a bucket of its own.
    """
    masks = bucket_masks(nodes, distance, parts)
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    placed = nodes.select("node", "bits", F.posexplode(F.array(*(F.lit(m).cast("long") for m in signed))).alias("mask", "_m"))
    placed = placed.select("mask", F.col("bits").bitwiseAND(F.col("_m")).alias("value"), "node", "bits")
    large = (placed.groupBy("mask", "value").count().where(F.col("count") > block)
             .select("mask", "value", F.ceil(F.col("count") / block).cast("int").alias("_blocks")))
    large = broadcast_if_small(stored(large, "large-buckets"))
    cut = placed.join(large, ["mask", "value"], "left").withColumn("_blocks", F.coalesce("_blocks", F.lit(1)))
    own = F.pmod(F.xxhash64("bits"), F.col("_blocks")).cast("int")
    pairs = cut.withColumn("_own", own).withColumn("_other", F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)))
    keys = ["mask", "value", "low", "high"]
    rows = pairs.select("mask", "value", F.least("_own", "_other").alias("low"), F.greatest("_own", "_other").alias("high"),
                        "node", "bits")
    return rows.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_linker(distance), "a bigint, b bigint")


def near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id``, ``bits`` and ``component_id``, the smallest id the document is linked with."""
    marked = stored(add_fingerprints(docs, shingle), "fingerprints")
    nodes = stored(marked.where(F.col("doc_id").isNotNull()).groupBy("bits").agg(F.min("doc_id").alias("node")), "distinct-fingerprints")
    joined = connected_components(near_links(nodes, distance))
    classes = stored(nodes.join(joined, "node", "left").select(
        "bits", F.coalesce("component", "node").alias("component_id")), "fingerprint-classes")
    return marked.join(broadcast_if_small(classes), "bits", "left")


def drop_near_duplicates(docs: DataFrame, shingle: int = SHINGLE_WORDS, distance: int = MAX_DISTANCE) -> DataFrame:
    """One document of each group, with all its columns: that with the smallest id.

    Rows are told apart by id and text, so ids may be missing or repeated: a document without
    an id stays only if no other of its group has one, and of equal rows one stays.
    """
    keyed = docs.select(F.struct(*row_key()).alias("doc_id"), "text")
    marked = stored(add_fingerprints(keyed, shingle), "fingerprints")
    nodes = stored(marked.select(F.col("bits").alias("node"), "bits").distinct(), "distinct-fingerprints")
    joined = connected_components(near_links(nodes, distance))
    classes = nodes.join(joined, "node", "left").select("bits", F.coalesce("component", "node").alias("class"))
    rows = stored(marked.join(broadcast_if_small(stored(classes, "fingerprint-classes")), "bits").select(
        "class", F.struct(F.col("doc_id.doc_id").isNull().alias("unnamed"), "doc_id.*").alias("row")), "classed-documents")
    first = stored(rows.groupBy("class").agg(F.min("row").alias("first")), "first-of-class")
    judged = rows.join(broadcast_if_small(first), "class").groupBy("row").agg(
        F.count(F.lit(1)).alias("copies"), F.first(F.col("row") == F.col("first")).alias("stays"))
    judged = stored(judged.select("row.doc_id", "row.text_hash", "copies", "stays"), "judged-documents")
    others, repeated = judged.where("not stays"), judged.where("stays and copies > 1")
    kept = docs.join(broadcast_if_small(others), is_row(docs, others), "left_anti")
    if repeated.isEmpty():
        return kept
    repeated = broadcast_if_small(repeated)
    return kept.join(repeated, is_row(kept, repeated), "left_anti").union(
        kept.join(repeated, is_row(kept, repeated), "left_semi").dropDuplicates(["doc_id", "text"]))


def document_simhash(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = near_duplicates(read_table(spark, folder, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("bits")), 16, "0").alias("fingerprint"), "component_id")
