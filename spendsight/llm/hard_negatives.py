"""Hard negatives: rows of another label that score almost as high as an anchor's own kind.

Scores are exact inner products of fixed-point vectors, taken by the Four Russians'
method. The dimensions are cut into groups of eight. For each anchor and group a table
holds the sum of every subset of its eight components. A candidate's components are
written in two's complement and cut into bit planes, so a plane has one byte per group,
and that byte picks its subset's sum from the table. The planes are then shifted and
added, the sign plane with a minus. No multiplication is needed, and nothing is rounded.

Anchors are a stated set of queries; all rows are candidates. The work runs in two steps:
an anchor is first scored against the rows of its own label, which gives its positives
and with them the range in which a negative may score. It is then scored against all
rows. Tasks keep only the best rows of each anchor, so little is shuffled. Anchors reach
the tasks in chunks of bounded size, one pass over the rows for each.

Edge cases: rows without an id, a label or a vector, or with a component that is null or
not finite, take no part. Shorter vectors count as if filled with zeros. Rows that repeat
an id take part as often as they occur, but never as their own anchor's positive; an anchor
that occurs more than once is taken once, with its smallest label and vector. Components
so large that a score may not fit 64 bits are an error. Without anchors the result is empty.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendsight.llm.tables import only, stored

SCALE = 256                 # a component x becomes floor(SCALE * x)
POSITIVES, NEGATIVES = 5, 10
LEAST_PERCENT, MOST_PERCENT = 30, 90  # of the positive's score
ANCHORS_AT_ONCE = 4096      # anchors sent to the tasks together
TILE_ANCHORS, TILE_ROWS = 512, 512    # scored together, so that tables and sums stay in the cache
ROWS_A_TASK = 50_000


def fixed_point(vectors: list[list[float]] | pa.Array, scale: int = SCALE) -> np.ndarray:
    """One row of whole numbers per vector, filled with zeros to a multiple of eight."""
    lists = vectors if isinstance(vectors, pa.Array) else pa.array(vectors, pa.list_(pa.float64()))
    sizes = lists.value_lengths().to_numpy(zero_copy_only=False).astype(int)
    flat = np.floor(scale * lists.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
    if len(flat) and np.abs(flat).max() ** 2 * sizes.max() >= 2.0 ** 62:
        raise ValueError("components are too large for 64-bit scores")
    out = np.zeros((len(lists), -(-max(sizes.max(initial=0), 1) // 8) * 8), np.int64)
    out[np.arange(out.shape[1]) < sizes[:, None]] = flat
    return out


def subset_sums(anchors: np.ndarray) -> np.ndarray:
    """``[group, byte, anchor]``: the sum of the anchor's components whose bits the byte has."""
    groups = anchors.reshape(len(anchors), -1, 8).transpose(1, 2, 0)
    sums = np.zeros((len(groups), 256, len(anchors)), np.int64)
    for bit in range(8):
        sums[:, 1 << bit:2 << bit] = sums[:, :1 << bit] + groups[:, bit, None]
    return sums


def bit_planes(rows: np.ndarray) -> np.ndarray:
    """``[plane, row, group]``: the rows in two's complement, the sign plane last."""
    largest = max(int(rows.max(initial=0)), -int(rows.min(initial=0)) - 1)
    return np.array([np.packbits((rows >> b & 1).astype(np.uint8), axis=1, bitorder="little")
                     for b in range(largest.bit_length() + 1)])


def table_scores(sums: np.ndarray, planes: np.ndarray) -> np.ndarray:
    """``[row, anchor]``: exact inner products from looked-up sums, shifted and added."""
    total = None
    for plane in planes[::-1]:
        looked_up = reduce(np.add, (table[plane[:, g]] for g, table in enumerate(sums[:plane.shape[1]])))
        total = -looked_up if total is None else (total << 1) + looked_up
    return total


class Best:
    """The best entries of each slot: higher scores first, ties by smaller id.

    Entries must come by ascending id. ``above`` is the score that a slot's entries must exceed.
    """

    def __init__(self, size: int, above: np.ndarray):
        self.size, self.above = size, above.copy()
        self.slot, self.score, self.ids = (np.empty(0, np.int64) for _ in range(3))

    def add(self, slot: np.ndarray, score: np.ndarray, ids: np.ndarray) -> None:
        if not len(slot):
            return
        slot, score, ids = (np.concatenate(x) for x in ((self.slot, slot), (self.score, score), (self.ids, ids)))
        order = np.lexsort((ids, -score, slot))
        slot = slot[order]
        place = np.arange(len(slot)) - np.searchsorted(slot, slot)
        order, slot, last = order[place < self.size], slot[place < self.size], slot[place == self.size - 1]
        self.slot, self.score, self.ids = slot, score[order], ids[order]
        self.above[last] = self.score[np.searchsorted(slot, last, side="right") - 1]


class Anchors(NamedTuple):
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


class Slots(NamedTuple):
    """Lists to fill: ``owner`` is the anchor's place (ascending); rows must score more than ``above``, up to ``most``."""

    owner: np.ndarray
    above: np.ndarray
    most: np.ndarray


def _search(anchors: Anchors, lists: Slots, size: int, same_label: bool):
    """Streams rows (sorted by id) past the anchors; returns the best rows of every slot."""
    def tiles() -> Iterator[np.ndarray]:
        groups = [np.flatnonzero(anchors.labels == x) for x in np.unique(anchors.labels)] if same_label else [
            np.unique(lists.owner)]
        for own in groups:
            yield from (own[i:i + TILE_ANCHORS] for i in range(0, len(own), TILE_ANCHORS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = Best(size, lists.above)
        prepared = []
        for own in tiles():
            slots = np.flatnonzero(np.isin(lists.owner, own))
            prepared.append((own, slots, np.searchsorted(own, lists.owner[slots]), subset_sums(anchors.vectors[own])))
        for batch in batches:
            if not batch.num_rows:
                continue
            all_ids, all_labels = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            vectors = fixed_point(batch.column(2))
            for own, slots, column, sums in prepared:
                mine = np.flatnonzero(all_labels == anchors.labels[own[0]]) if same_label else np.arange(len(all_ids))
                for start in range(0, len(mine), TILE_ROWS):
                    at = mine[start:start + TILE_ROWS]
                    scores = table_scores(sums, bit_planes(vectors[at]))
                    if same_label:
                        allowed = all_ids[at][:, None] != anchors.ids[own]
                    else:
                        allowed = all_labels[at][:, None] != anchors.labels[own]
                    scores, allowed = scores[:, column], allowed[:, column]
                    row, slot = np.nonzero(allowed & (scores > best.above[slots]) & (scores <= lists.most[slots]))
                    best.add(slots[slot], scores[row, slot], all_ids[at][row])
        yield pa.RecordBatch.from_arrays([pa.array(best.slot), pa.array(best.ids), pa.array(best.score)],
                                         ["slot", "found_id", "score"])

    return run


def _best_rows(rows: DataFrame, anchors: Anchors, lists: Slots, size: int, same_label: bool) -> DataFrame:
    """``slot``, ``rank``, ``found_id`` and ``score`` of the best rows over all tasks."""
    found = rows.mapInArrow(_search(anchors, lists, size, same_label), "slot bigint, found_id bigint, score bigint")
    order = Window.partitionBy("slot").orderBy(F.desc("score"), "found_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)


def mine_hard_negatives(vectors: DataFrame, is_anchor: Callable[[Column], Column], positives: int = POSITIVES,
                        negatives: int = NEGATIVES, anchors_at_once: int = ANCHORS_AT_ONCE) -> DataFrame:
    """Per anchor and positive the best rows of other labels that score within the given range.

    ``vectors`` has ``vec_id``, ``embedding`` and ``label``; ``is_anchor`` tells from an id if it is an anchor.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    usable = only(vectors, "vec_id", "label", "embedding").where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
            F.col("vec_id").cast("long"), F.col("label").cast("long"), F.col("embedding").cast("array<double>"))
    chosen = stored(usable.where(is_anchor(F.col("vec_id"))).groupBy("vec_id").agg(
        F.min(F.struct("label", "embedding")).alias("row")).select("vec_id", "row.*"), "anchors")
    n_rows, n_anchors = usable.count(), chosen.count()
    tasks = max(usable.sparkSession.sparkContext.defaultParallelism, -(-n_rows // ROWS_A_TASK))
    rows = usable.repartition(tasks, "vec_id").sortWithinPartitions("vec_id")
    chunks = -(-n_anchors // anchors_at_once)
    result = usable.sparkSession.createDataFrame(
        [], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    for chunk in range(chunks):
        own = chosen.where(F.pmod(F.xxhash64("vec_id"), F.lit(chunks)) == chunk).orderBy("vec_id").collect()
        if not own:
            continue
        anchors = Anchors(np.array([r.vec_id for r in own]), np.array([r.label for r in own]),
                          fixed_point([r.embedding for r in own]))
        anything = np.iinfo(np.int64)
        every = Slots(np.arange(len(own)), np.full(len(own), anything.min), np.full(len(own), anything.max))
        first = _best_rows(rows, anchors, every, positives, same_label=True).orderBy("slot", "rank").collect()
        score = np.array([r.score for r in first], np.int64)
        within = Slots(np.array([r.slot for r in first], int), -(-LEAST_PERCENT * score // 100) - 1,
                       MOST_PERCENT * score // 100)
        slots = usable.sparkSession.createDataFrame(
            [(i, own[r.slot].vec_id, r.found_id, r.score) for i, r in enumerate(first)],
            "slot long, anchor_id long, positive_id long, positive_score long")
        found = _best_rows(rows, anchors, within, negatives, same_label=False).join(F.broadcast(slots), "slot")
        result = result.union(stored(found.select(
            "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score",
            F.col("score").alias("negative_score")), "hard-negatives"))
    return result
