"""Token shards in training order: binary files that a trainer reads from front to back.

Texts are tokenized, joined with an end mark and cut into sequences of equal
length. Each sequence is born with a unique number, from its task and its place
there, and a keyed Feistel permutation of the whole number range gives it its
place in the training order. Ranges of places are shards: each is shuffled to one
task, sorted and written with a fixed stride, so sequence k of a shard starts at
byte k * stride and training resumes anywhere with one seek.

The number range is not a power of four, as the permutation needs; places outside
are permuted again until they fall inside (cycle-walking). Far fewer sequences
exist than numbers, so ranks replace places at the end: slots run from 0 without gaps.

Edge cases: null and empty texts add no tokens. Repeated documents are written as
often as they come. The last sequence of a task is filled up with end marks. An
empty table gives no shard and an empty result. ``docs`` should be stored data, so
that a repeated task sees the same rows in the same order.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from spendsight.llm.files import create, new_name, store_of
from spendsight.llm.tables import only, read_table, stored
from spendsight.session import scratch_path

# How texts are split before byte pairs are merged, as the rank files expect it.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
MAX_TASKS, MAX_SEQUENCES_PER_TASK = 1_000_000, 10_000_000
PLACES = MAX_TASKS * MAX_SEQUENCES_PER_TASK


@dataclass(frozen=True)
class Layout:
    """Sequence length in tokens, end mark, and the key of the training order."""

    length: int = 2048
    end_mark: int = 50256
    key: int = 20240229
    token_bytes: int = 2

    @property
    def stride(self) -> int:
        return self.length * self.token_bytes

    @property
    def dtype(self) -> str:
        return f"<u{self.token_bytes}"


def load_ranks(path: str) -> bytes:
    """A rank file (base64 token and rank per line), read once and sent along with the tasks."""
    with open(path, "rb") as file:
        return file.read()


def encoder(ranks: bytes):
    """A function from text to token ids."""
    import tiktoken

    pairs = (line.split() for line in ranks.splitlines() if line)
    encoding = tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, special_tokens={},
                                 mergeable_ranks={base64.b64decode(a): int(b) for a, b in pairs})
    return encoding.encode_to_numpy


def permute(numbers: np.ndarray, size: int, key: int) -> np.ndarray:
    """A keyed permutation of 0 .. size - 1, applied to ``numbers``."""
    half = np.uint64(max(1, (int(size - 1).bit_length() + 1) // 2))
    mask = np.uint64((1 << int(half)) - 1)

    def once(x: np.ndarray) -> np.ndarray:
        left, right = x >> half, x & mask
        for r in range(6):
            mixed = (right + np.uint64((key * 8 + r) & (2 ** 64 - 1))) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
            left, right = right, left ^ ((mixed ^ (mixed >> np.uint64(32))) & mask)
        return (left << half) | right

    out = once(np.asarray(numbers, np.uint64))
    while (outside := out >= size).any():
        out[outside] = once(out[outside])
    return out.astype(np.int64)


def _cutter(ranks: bytes, layout: Layout):
    """Turns documents into sequences with their place in the training order."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, task = encoder(ranks), TaskContext.get().partitionId()
        mark, count = np.array([layout.end_mark], layout.dtype), 0
        parts: list[np.ndarray] = []   # tokens not yet in a sequence
        ids: list[int] = []            # and the document of each part
        held = 0

        def sequences(last: bool) -> pa.RecordBatch:
            nonlocal parts, ids, held, count
            tokens = np.concatenate(parts) if parts else np.empty(0, layout.dtype)
            bounds = np.cumsum([len(p) for p in parts])
            full = -(-len(tokens) // layout.length) if last else len(tokens) // layout.length
            if task >= MAX_TASKS or count + full > MAX_SEQUENCES_PER_TASK:
                raise ValueError("too many tasks or sequences for the number range")
            rows, docs, sizes = [], [], []
            for k in range(full):
                start, end = k * layout.length, min((k + 1) * layout.length, len(tokens))
                own = np.full(layout.length, layout.end_mark, layout.dtype)
                own[:end - start] = tokens[start:end]
                first, final = np.searchsorted(bounds, [start, end - 1], side="right")
                rows.append(own.tobytes())
                docs.append(list(dict.fromkeys(ids[first:final + 1])))
                sizes.append(end - start)
            places = permute(task * MAX_SEQUENCES_PER_TASK + count + np.arange(full), PLACES, layout.key)
            count += full
            used = min(full * layout.length, len(tokens))
            if used:
                first = int(np.searchsorted(bounds, used, side="right"))
                parts, ids = ([tokens[used:bounds[first]], *parts[first + 1:]], ids[first:]) if first < len(parts) else ([], [])
                held = len(tokens) - used
            return pa.RecordBatch.from_arrays(
                [pa.array(places, pa.int64()), pa.array(rows, pa.binary()), pa.array(docs, pa.list_(pa.int64())),
                 pa.array(sizes, pa.int32())], ["place", "tokens", "doc_ids", "n_tokens"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                if text.is_valid and (said := text.as_py()):
                    own = np.concatenate([encode(said).astype(layout.dtype), mark])
                    parts.append(own)
                    ids.append(doc_id.as_py())
                    held += len(own)
                    if held >= 256 * layout.length:
                        yield sequences(last=False)
        yield sequences(last=True)

    return run


def _writer(folder: str):
    """Writes each shard (rows come sorted by place) and reports where each sequence lies."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, name, shard, position = None, "", None, 0
        for batch in batches:
            if not len(batch):
                continue
            if out is None:
                shard = batch.column(0)[0].as_py()
                name = new_name(f"shard-{shard:06d}", ".bin")
                out = create(folder, name)
            for tokens in batch.column(2):
                out.write(tokens.as_buffer())
            n = len(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([name] * n), pa.array(np.arange(position, position + n)),
                 batch.column(3), batch.column(4)], ["shard", "file", "position", "n_tokens", "doc_ids"])
            position += n
        if out is not None:
            out.close()

    return run


def write_shards(docs: DataFrame, ranks: bytes, folder: str, shards: int, layout: Layout = Layout()) -> DataFrame:
    """Write ``shards`` files to ``folder``; one row per sequence says where it is.

    Texts are tokenized once and the tokens shuffled once. Columns: ``slot`` (place
    in the training order), ``file``, ``byte_offset``, ``n_tokens``, ``doc_ids``.
    """
    plain = only(docs, "doc_id", "text").select(F.col("doc_id").cast("long"), "text")
    cut = plain.mapInArrow(_cutter(ranks, layout), "place bigint, tokens binary, doc_ids array<bigint>, n_tokens int")
    width = -(-PLACES // shards)
    ranged = (cut.select(F.floor(F.col("place") / width).cast("int").alias("shard"), "place", "tokens", "n_tokens", "doc_ids")
              .repartitionById(shards, "shard").sortWithinPartitions("place"))
    written = stored(ranged.mapInArrow(
        _writer(folder), "shard int, file string, position bigint, n_tokens int, doc_ids array<bigint>"), "shard-index")
    sizes = written.groupBy("shard").agg(F.count(F.lit(1)).alias("n"))
    # one row per file
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    first = sizes.select("shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    return written.join(F.broadcast(first), "shard").select(
        (F.col("first") + F.col("position")).alias("slot"), "file",
        (F.col("position") * layout.stride).alias("byte_offset"), "n_tokens", "doc_ids")


def read_sequences(folder: str, file: str, byte_offset: int, count: int, layout: Layout = Layout()) -> np.ndarray:
    """Up to ``count`` sequences from ``byte_offset`` on, as a matrix of token ids."""
    store, path = store_of(folder)
    with store.open_input_file(f"{path}/{file}") as stream:
        stream.seek(byte_offset)
        return np.frombuffer(stream.read(count * layout.stride), layout.dtype).reshape(-1, layout.length)


def shard_documents(docs: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """Write the shards of ``docs`` to a new shared folder, as many as Spark has shuffle partitions."""
    spark = docs.sparkSession
    ranks = load_ranks(os.path.join(tokenizer_folder or os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    return write_shards(docs, ranks, scratch_path(spark, "token-shards"),
                        int(spark.conf.get("spark.sql.shuffle.partitions")))


def training_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Shards of the whole corpus in training order, one row per sequence."""
    return shard_documents(read_table(spark, folder, "documents"))
