"""WARC archives of web pages: written with an index, read back by byte range.

Every record is compressed on its own, so it can be read without what precedes
it. Writing returns an index with the file, offset, length, URL and digest of each
record. A reader starts from index rows (all, or those a query selects), sorts them
by place, joins neighbouring byte ranges into larger reads and checks each payload
against its digest.

Pages with equal payloads are stored once: the one with the smallest ``page_id`` as a
response, the others as revisits that refer to it.

Edge cases: a null payload is empty. A null URL is archived as ``about:blank``. Rows
without a ``page_id`` are archived as responses without a number. Rows that repeat a
``page_id`` and its payload are responses alike. Very large pages are one record each.
An empty table gives an empty index.
"""

from __future__ import annotations

import base64
import hashlib
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from spendsight.llm.files import create, new_name, store_of
from spendsight.llm.tables import only, read_table, stored
from spendsight.operators.broadcast import broadcast_if_small
from spendsight.session import scratch_path

MIN_REVISIT_BYTES = 0
FILE_BYTES = 1 << 30        # a task starts a new archive after this many bytes
READ_BYTES = 8 << 20        # joined ranges are read in pieces of about this size
GAP_BYTES = 64 << 10        # smaller gaps between wanted records are read too
BLOCK_BYTES = 64 << 20      # archive bytes that one reading task covers
CAPTURED = "1970-01-01T00:00:00Z"  # pages carry no capture time
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
INDEX = "page_id bigint, url string, digest string, file string, offset bigint, length bigint"


def record(page_id: int | None, url: str | None, payload: bytes, digest: str, first: int | None) -> bytes:
    """One compressed record; ``first`` is the page a revisit refers to."""
    http = (f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
            f"Content-Length: {len(payload)}\r\n\r\n").encode()
    block = http + (payload if first is None else b"")
    name = lambda page: f"<urn:page:{'unnumbered' if page is None else page}>"
    head = {
        "WARC-Type": "response" if first is None else "revisit",
        "WARC-Record-ID": name(page_id),
        "WARC-Date": CAPTURED,
        "WARC-Target-URI": quote(url or "about:blank", safe="%/:=&?~#+!$,;'@()*[]"),
        "WARC-Payload-Digest": f"sha1:{digest}",
        **({} if first is None else {"WARC-Refers-To": name(first), "WARC-Profile": REVISIT_PROFILE}),
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    said = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in head.items()) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(said.encode() + block + b"\r\n\r\n") + packer.flush()


def parse(packed: bytes) -> dict:
    """What a record says, with its payload; raises if the payload doesn't fit its digest."""
    head, _, block = zlib.decompress(packed, 31).partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    http, _, payload = block[:int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda k: int(n) if (n := fields.get(k, "").rpartition(":")[2].rstrip(">")).lstrip("-").isdigit() else None
    digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
    if kind == "response" and base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest:
        raise ValueError(f"the payload of {fields['WARC-Record-ID']} doesn't fit its digest")
    return {
        "page_id": number("WARC-Record-ID"), "record_type": kind, "refers_to": number("WARC-Refers-To"),
        "payload_digest": digest, "payload": payload if kind == "response" else None,
        "payload_bytes": int(http.decode().rpartition("Content-Length: ")[2].split("\r\n")[0]),
    }


def with_first_page(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``page_id``, ``url``, ``payload``, and ``first``: the page whose equal payload is archived.

    Only digests that occur more than once take part in the join.
    """
    plain = only(pages, "page_id", "url", "html").select(
        "page_id", "url", F.coalesce("html", F.lit("")).cast("binary").alias("payload"))
    marked = plain.withColumn("_sha1", F.sha1("payload"))
    shared = (marked.where((F.length("payload") >= min_bytes) & F.col("page_id").isNotNull()).groupBy("_sha1")
              .agg(F.min("page_id").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1").drop("_n"))
    shared = broadcast_if_small(stored(shared, "shared-payloads"))
    return marked.join(shared, "_sha1", "left").select(
        "page_id", "url", "payload", F.when(F.col("page_id") != F.col("_first"), F.col("_first")).alias("first"))


def write_archives(pages: DataFrame, folder: str, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """Archive ``pages`` in ``folder`` and return the index, one row per record."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, name, at = None, "", 0
        for batch in batches:
            index = []
            for page_id, url, payload, first in zip(*(c for c in batch.columns)):
                if out is None or at >= FILE_BYTES:
                    if out is not None:
                        out.close()
                    name, at = new_name("pages", ".warc.gz"), 0
                    out = create(folder, name)
                body = payload.as_py()
                digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
                packed = record(page_id.as_py(), url.as_py(), body, digest, first.as_py())
                out.write(packed)
                index.append((page_id.as_py(), url.as_py(), digest, name, at, len(packed)))
                at += len(packed)
            kinds = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64(), pa.int64())
            columns = zip(*index) if index else [[]] * len(kinds)
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)],
                                             ["page_id", "url", "digest", "file", "offset", "length"])
        if out is not None:
            out.close()

    rows = with_first_page(pages, min_bytes).withColumns({
        "page_id": F.col("page_id").cast("long"), "first": F.col("first").cast("long")})
    return stored(rows.mapInArrow(run, INDEX), "archive-index")


def read_archives(index: DataFrame, folder: str, with_payload: bool = True) -> DataFrame:
    """The records that ``index`` names, read in large pieces in the order of the files."""
    names = ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"] + ["payload"] * with_payload
    kinds = {"page_id": pa.int64(), "payload_bytes": pa.int64(), "refers_to": pa.int64(), "payload": pa.binary()}

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[list[tuple[str, int, int]]]:
        """Neighbouring records, to be read at once."""
        run: list[tuple[str, int, int]] = []
        for batch in batches:
            for file, offset, length in zip(*(c.to_pylist() for c in batch.columns)):
                if run and (file != run[-1][0] or offset - run[-1][1] - run[-1][2] > GAP_BYTES
                            or offset - run[0][1] > READ_BYTES):
                    yield run
                    run = []
                run.append((file, offset, length))
        if run:
            yield run

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = store_of(folder)
        opened, stream = None, None
        for run in pieces(batches):
            file, start, _ = run[0]
            if file != opened:
                if stream is not None:
                    stream.close()
                opened, stream = file, store.open_input_file(f"{path}/{file}")
            data = stream.read_at(run[-1][1] + run[-1][2] - start, start)
            said = [parse(data[offset - start:offset - start + length]) for _, offset, length in run]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[n] for x in said], kinds.get(n, pa.string())) for n in names], names)
        if stream is not None:
            stream.close()

    places = index.select("file", "offset", "length").repartition(
        "file", F.floor(F.col("offset") / BLOCK_BYTES)).sortWithinPartitions("file", "offset")
    return places.mapInArrow(read, "page_id bigint, payload_bytes bigint, payload_digest string, record_type string, "
                                   "refers_to bigint" + ", payload binary" * with_payload)


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages in a new shared folder, then read every record back."""
    target = scratch_path(spark, "archives")
    return read_archives(write_archives(read_table(spark, folder, "pages"), target), target, with_payload=False)
