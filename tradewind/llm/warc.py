"""Write web pages as WARC 1.1 archives and read archives back as a table of record chunks.

A payload longer than one segment becomes a run of records, as the format provides: the first with
``WARC-Segment-Number: 1``, the rest of type ``continuation``. Reading yields one row per record
identifier and segment number, so an oversized payload is never put together in memory: its digest is
carried from chunk to chunk. Pages whose payload equals that of another page are written as
``revisit`` records that name the page holding it.

Spark's text and binary-file sources write and read the archives, so any file system that Spark
reaches will do. Defined results for odd input: a null payload is empty; payloads below
``min_revisit_bytes`` are always written in full; of equal payloads, every row with the smallest page id is a response,
and so is a row without a page id; repeated rows become records of their own; an empty table gives
archives without records.
"""

from __future__ import annotations

import gzip
import hashlib
import uuid
from collections.abc import Iterator
from io import BytesIO
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradewind.session import new_work_dir

SEGMENT_BYTES = 256 << 10
RECORDS_PER_FILE = 2048
BETWEEN_RECORDS = "\r\n\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"

CHUNK_SCHEMA = (
    "record_id string, segment int, page_id long, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, chunk binary"
)
RECORD_SCHEMA = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def mark_revisits(pages: DataFrame, min_revisit_bytes: int = 100) -> DataFrame:
    """``page_id``, ``url``, ``payload``, its ``digest`` and, where another page holds it, ``refers_to``."""
    payload = F.coalesce(F.col("html"), F.lit(""))
    hashed = pages.select("page_id", "url", payload.alias("payload"), F.sha2(payload, 256).alias("digest"))
    holders = (
        hashed.where(F.octet_length("payload") >= min_revisit_bytes)
        .groupBy("digest").agg(F.min("page_id").alias("holder"), F.count("*").alias("n")).where("n > 1")
        .select("digest", "holder")
    )
    refers_to = F.when(F.col("page_id") > F.col("holder"), F.col("holder"))
    return hashed.join(holders, "digest", "left").select("page_id", "url", "payload", "digest", refers_to.alias("refers_to"))


def _head(fields: list[tuple[str, object]]) -> str:
    return "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields if v is not None) + "\r\n"


def _segments(payload: bytes, size: int) -> Iterator[bytes]:
    """Cut UTF-8 text into pieces of at most ``size`` bytes that each end with a whole character."""
    start = 0
    while start < len(payload) or start == 0:
        end = min(start + size, len(payload))
        while end < len(payload) and payload[end] & 0xC0 == 0x80:
            end -= 1
        yield payload[start:end]
        start = end
        if not payload:
            return


def _page_records(page_id, url, payload: str, digest: str, refers_to, segment_bytes: int) -> Iterator[str]:
    """The records of one page, as text without the blank lines that end them."""
    body = payload.encode()
    target = None if url is None else "".join(c for c in url if c.isprintable())
    page = [("WARC-Target-URI", target), ("X-Page-Id", page_id)]
    whole = [("WARC-Payload-Digest", f"sha256:{digest}"), ("X-Payload-Length", len(body))]
    date = ("WARC-Date", "1970-01-01T00:00:00Z")  # the pages carry no time of capture
    first = f"<urn:uuid:{uuid.uuid4()}>"
    if refers_to is not None:
        kind = [("WARC-Type", "revisit"), ("WARC-Record-ID", first), date, ("X-Refers-To-Page", refers_to)]
        profile = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield _head([*kind, ("WARC-Profile", profile), *page, *whole, ("Content-Length", 0)])
        return
    split = len(body) > segment_bytes
    for number, part in enumerate(_segments(body, segment_bytes), 1):
        if number == 1:
            kind = [("WARC-Type", "response"), ("WARC-Record-ID", first), date, *page, *whole]
            kind += [("Content-Type", "application/http; msgtype=response")]
            kind += [("WARC-Segment-Number", 1)] if split else []
            block = HTTP_HEAD + part
        else:
            kind = [("WARC-Type", "continuation"), ("WARC-Record-ID", f"<urn:uuid:{uuid.uuid4()}>"), date, *page]
            kind += [("WARC-Segment-Origin-ID", first), ("WARC-Segment-Number", number)]
            block = part
        yield _head([*kind, ("Content-Length", len(block))]) + block.decode()


def write_archives(marked: DataFrame, path: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write the output of ``mark_revisits`` as gzipped WARC files under ``path``."""

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in zip(*(batch.column(c) for c in ("page_id", "url", "payload", "digest", "refers_to")), strict=True):
                for record in _page_records(*(x.as_py() for x in row), segment_bytes):
                    yield pa.RecordBatch.from_arrays([pa.array([record])], ["value"])

    lines = marked.mapInArrow(records, "value string")
    lines.write.option("lineSep", BETWEEN_RECORDS).option("maxRecordsPerFile", RECORDS_PER_FILE).text(path, compression="gzip")


def _parse(archive: BinaryIO) -> Iterator[tuple]:
    """A ``CHUNK_SCHEMA`` row per record, as soon as it is read; a payload in one segment is digested at once, not passed on."""
    while archive.readline():
        lines = iter(archive.readline, b"\r\n")
        fields = dict(x.decode().removesuffix("\r\n").split(": ", 1) for x in lines)
        block = archive.read(int(fields["Content-Length"]))
        archive.read(len(BETWEEN_RECORDS))
        number = lambda name: int(fields[name]) if name in fields else None
        kind, page = fields["WARC-Type"], number("X-Page-Id")
        if kind == "revisit":
            digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
            yield fields["WARC-Record-ID"], 1, page, kind, number("X-Refers-To-Page"), number("X-Payload-Length"), digest, None
            continue
        segment = number("WARC-Segment-Number")
        if kind == "response":
            block = memoryview(block)[block.index(b"\r\n\r\n") + 4 :]
        if segment is None:
            yield fields["WARC-Record-ID"], 1, page, kind, None, len(block), hashlib.sha256(block).hexdigest(), None
        else:
            origin = fields.get("WARC-Segment-Origin-ID", fields["WARC-Record-ID"])
            yield origin, segment, page, kind, None, len(block), None, bytes(block)


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """The records of all archives under ``path``, a row per record identifier and segment number.

    ``chunk`` holds the bytes only of payloads that were split; others come with their digest.
    """

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [x.split()[0] for x in CHUNK_SCHEMA.split(", ")]
        types = [pa.string(), pa.int32(), pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
        schema = pa.schema(list(zip(names, types, strict=True)))
        for batch in batches:
            for content in batch.column("content"):
                rows, held = [], 0
                for row in _parse(gzip.GzipFile(fileobj=BytesIO(content.as_buffer()))):
                    rows.append(row)
                    held += len(row[-1] or b"")
                    if held > 4 << 20 or len(rows) >= 4096:
                        yield pa.RecordBatch.from_pylist([dict(zip(names, x, strict=True)) for x in rows], schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist([dict(zip(names, x, strict=True)) for x in rows], schema)

    archives = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path)
    return archives.select("content").mapInArrow(chunks, CHUNK_SCHEMA)


def join_segments(chunks: DataFrame) -> DataFrame:
    """One row per record, with the length and digest of its whole payload.

    Segments stream past in order; only the running digest of the current record is kept.
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([
            ("page_id", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()),
            ("record_type", pa.string()), ("refers_to", pa.int64()),
        ])
        current, row, digest = None, None, None

        def finished() -> list[dict]:
            if row is None:
                return []
            return [row | {"payload_digest": row["payload_digest"] or digest.hexdigest()}]

        for batch in batches:
            done = []
            for i, record_id in enumerate(batch.column("record_id").to_pylist()):
                chunk = batch.column("chunk")[i].as_py()
                if record_id != current:
                    done += finished()
                    current, digest = record_id, hashlib.sha256()
                    row = {name: batch.column(name)[i].as_py() for name in schema.names}
                else:
                    row["payload_bytes"] += batch.column("payload_bytes")[i].as_py()
                if chunk is not None:
                    digest.update(chunk)
            yield pa.RecordBatch.from_pylist(done, schema)
        yield pa.RecordBatch.from_pylist(finished(), schema)

    ordered = chunks.repartition("record_id").sortWithinPartitions("record_id", "segment")
    return ordered.mapInArrow(records, RECORD_SCHEMA)


def archive_round_trip(pages: DataFrame, segment_bytes: int = SEGMENT_BYTES) -> DataFrame:
    """Write all pages to archives in the shared folder and return what reading them back finds."""
    path = new_work_dir(pages.sparkSession, "warc")
    write_archives(mark_revisits(pages), path, segment_bytes)
    return join_segments(read_chunks(pages.sparkSession, path))
