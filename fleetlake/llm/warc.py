"""Web archives (WARC 1.1) written and read as tables of record chunks.

A payload longer than a chunk becomes a segmented record: the first segment, then
``continuation`` records that name it and their number.  So a row never holds more
than one chunk, whatever the size of the page, and long payloads are checked by a
digest that grows with each chunk.

Archives are written and read by Spark's text source, which works on every file
system that Spark reaches.  The version line that opens each record serves as line
end: no part of it repeats its start, so it is also found where a read buffer ends
inside it.  A payload that holds such a line itself is cut in the middle of it.
"""

from __future__ import annotations

import hashlib
import re
from base64 import b32encode
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.session import run_folder
from fleetlake.sources.tables import read_table

CHUNK_BYTES = 1 << 20
_BATCH_BYTES = 8 << 20
_VERSION = b"WARC/1.1\r\n"
_END = b"\r\n\r\n"
_ORIGIN = re.compile(r"<urn:page:(-?\d+)(?::\d+)?>")

_CHUNKS = (
    "page_id long, chunk_no int, last boolean, record_type string, refers_to long, "
    "payload_bytes long, payload_digest string, chunk binary"
)
_PAYLOADS = "page_id long, payload_bytes long, payload_digest string, record_type string, refers_to long"


def sha1_base32(digest: hashlib._Hash) -> str:
    return b32encode(digest.digest()).decode()


def payload_digest(payload: memoryview, chunk_bytes: int = CHUNK_BYTES) -> str:
    """A payload's digest, which grows chunk by chunk."""
    digest = hashlib.sha1()
    for start in range(0, len(payload), chunk_bytes):
        digest.update(payload[start : start + chunk_bytes])
    return sha1_base32(digest)


def cut_payload(payload: memoryview, chunk_bytes: int = CHUNK_BYTES) -> Iterator[memoryview]:
    """Chunks of a payload, at least one, none of which holds a version line or makes one with the line end after it."""
    start = 0
    while True:
        end = min(len(payload), start + chunk_bytes)
        version = b"".join((payload[start:end], _END)).find(_VERSION)
        if version >= 0:
            end = start + version + len(b"WARC")
        yield payload[start:end]
        start = end
        if start >= len(payload):
            return


def _header(fields: dict[str, object]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return _VERSION + "\r\n".join(lines).encode() + _END


def _escaped(url: str) -> str:
    """A URL for a header line: without blanks and control characters, and not ending like a version line."""
    return re.sub(r"[\x00-\x20\x7f]|(?<=WARC/1\.)1\Z", lambda m: f"%{ord(m[0]):02X}", url)


def records_of(page_id: int, url: str | None, payload: memoryview, refers_to: int | None, date: str, chunk_bytes: int) -> Iterator[bytes]:
    """The records of one page, without the blank lines that end each."""
    shared = {
        "WARC-Date": date,
        "WARC-Target-URI": _escaped(url) if url else None,
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload, chunk_bytes)}",
        "Payload-Length": len(payload),
    }
    if refers_to is not None:
        own = {"WARC-Type": "revisit", "WARC-Record-ID": f"<urn:page:{page_id}>", "WARC-Refers-To": f"<urn:page:{refers_to}>"}
        yield _header(own | shared | {"Content-Length": 0})
        return
    number, done = 0, 0
    for chunk in cut_payload(payload, chunk_bytes):
        number += 1
        done += len(chunk)
        segmented = number > 1 or done < len(payload)
        own = {"WARC-Type": "response" if number == 1 else "continuation"}
        own["WARC-Record-ID"] = f"<urn:page:{page_id}>" if number == 1 else f"<urn:page:{page_id}:{number}>"
        if segmented:
            own["WARC-Segment-Number"] = number
        if number > 1:
            own["WARC-Segment-Origin-ID"] = f"<urn:page:{page_id}>"
            own["WARC-Segment-Total-Length"] = len(payload) if done == len(payload) else None
        yield _header(own | shared | {"Content-Length": len(chunk)}) + bytes(chunk)


def _digests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        payloads = [memoryview(x.as_buffer() if x.is_valid else b"") for x in batch.column(1)]
        digests = [payload_digest(x) for x in payloads]
        sizes = [len(x) for x in payloads]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.string())], names=["page_id", "size", "digest"]
        )


def _records(date: str, chunk_bytes: int) -> object:
    def write(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for page_id, url, html, refers_to in zip(*batch.columns, strict=True):
                payload = memoryview(html.as_buffer() if html.is_valid else b"")
                for record in records_of(page_id.as_py(), url.as_py(), payload, refers_to.as_py(), date, chunk_bytes):
                    held.append(record)
                    size += len(record)
                    if size >= _BATCH_BYTES:
                        yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], names=["record"])
                        held, size = [], 0
        yield pa.RecordBatch.from_arrays([pa.array(held, pa.binary())], names=["record"])

    return write


def write_archive(
    pages: DataFrame, folder: str, min_revisit_bytes: int = 0, date: str = "1970-01-01T00:00:00Z", chunk_bytes: int = CHUNK_BYTES
) -> None:
    """Write ``page_id, url, html`` rows as gzipped WARC files into a new folder.

    The payload is the page's HTML in UTF-8; null is an empty payload.  Of pages
    with equal payloads of at least min_revisit_bytes the one with the largest id
    is written in full, the others as revisits that refer to it.  Every row gets its
    record, repeated rows too; rows that share an id but not the payload are all
    written in full.  Rows without an id are left out.
    """
    payloads = pages.select(F.col("page_id").cast("long"), F.col("url"), F.col("html").cast("binary").alias("html")).where("page_id is not null")
    digests = payloads.select("page_id", "html").mapInArrow(_digests, "page_id long, size long, digest string")
    digests.where(F.col("size") >= min_revisit_bytes).write.parquet(f"{folder}-digests")
    digests = digests.sparkSession.read.parquet(f"{folder}-digests")
    kept = digests.groupBy("digest", "size").agg(F.max("page_id").alias("refers_to"), F.count("*").alias("n")).where("n > 1")
    revisits = (
        digests.join(kept, ["digest", "size"])
        .where("page_id <> refers_to")
        .select(F.col("page_id").alias("revisit_id"), "refers_to")
    )
    mixed = digests.groupBy("page_id").agg(F.min("digest").alias("least"), F.max("digest").alias("greatest")).where("least <> greatest")
    revisits = revisits.distinct().join(mixed, F.col("revisit_id") == F.col("page_id"), "left_anti")
    (
        payloads.join(revisits, F.col("page_id") == F.col("revisit_id"), "left")
        .select("page_id", "url", "html", "refers_to")
        .mapInArrow(_records(date, chunk_bytes), "record binary")
        .select(F.col("record").cast("string"))
        .write.text(folder, compression="gzip", lineSep=_END.decode())
    )


def _page_id(field: str | None) -> int | None:
    found = _ORIGIN.fullmatch(field or "")
    return int(found[1]) if found else None


def parse_record(record: bytes) -> tuple:
    """One record, from after its version line to the blank lines that end it, as a row of the chunk table."""
    header, _, rest = record.partition(_END)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n"))
    length = int(fields["Content-Length"])
    if len(rest) != length + len(_END) or not rest.endswith(_END):
        raise ValueError(f"record {fields['WARC-Record-ID']} does not end after its {length} bytes")
    number = int(fields.get("WARC-Segment-Number", 1))
    kind = fields["WARC-Type"]
    last = "WARC-Segment-Number" not in fields or "WARC-Segment-Total-Length" in fields
    return (
        _page_id(fields["WARC-Record-ID"]),
        number,
        last,
        "response" if kind == "continuation" else kind,
        _page_id(fields.get("WARC-Refers-To")),
        int(fields["Payload-Length"]),
        fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        rest[:length],
    )


def _parsed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [x.split(" ")[0] for x in _CHUNKS.split(", ")]
    kinds = [pa.int64(), pa.int32(), pa.bool_(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()]
    for batch in batches:
        rows = [parse_record(x.as_py()) for x in batch.column(0) if len(x.as_buffer())]
        columns = zip(*rows, strict=True) if rows else [()] * len(names)
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def read_chunks(spark: SparkSession, folder: str) -> DataFrame:
    """The chunk table of archives that write_archive made: one row per record or segment."""
    lines = spark.read.text(folder, lineSep=_VERSION.decode())
    return lines.select(F.col("value").cast("binary")).mapInArrow(_parsed, _CHUNKS)


def _checked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Payload sizes and digests of records whose chunks follow each other in order.

    Chunks of a page that was stored several times stand next to their copies, which
    aren't digested again.
    """
    names = [x.split(" ")[0] for x in _PAYLOADS.split(", ")]
    digest, size, before = hashlib.sha1(), 0, None
    for batch in batches:
        rows = []
        for page_id, number, last, kind, refers_to, n_bytes, named, chunk in zip(*batch.columns, strict=True):
            here = (page_id.as_py(), named.as_py(), number.as_py())
            if here[2] == 1 and (last.as_py() or here != before):
                digest, size, before = hashlib.sha1(), 0, None
            if here != before:
                digest.update(chunk.as_buffer())
                size += len(memoryview(chunk.as_buffer()))
            before = here
            if not last.as_py():
                continue
            if kind.as_py() == "revisit":
                rows.append((page_id.as_py(), n_bytes.as_py(), named.as_py(), "revisit", refers_to.as_py()))
                continue
            found = sha1_base32(digest)
            if (size, found) != (n_bytes.as_py(), named.as_py()):
                raise ValueError(f"the payload of page {page_id} does not match its digest")
            rows.append((page_id.as_py(), size, found, "response", None))
        columns = zip(*rows, strict=True) if rows else [()] * len(names)
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.int64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)


def read_payloads(chunks: DataFrame) -> DataFrame:
    """One row per page of a chunk table, each full payload checked against its digest.

    Records of one chunk are checked where they are read; only the chunks of
    longer ones are brought together, in order, and never held at once.
    """
    whole = (F.col("chunk_no") == 1) & F.col("last")
    long_records = chunks.where(~whole).repartition("page_id").sortWithinPartitions("page_id", "payload_digest", "chunk_no")
    return chunks.where(whole).mapInArrow(_checked, _PAYLOADS).unionAll(long_records.mapInArrow(_checked, _PAYLOADS))


def archived_pages(spark: SparkSession, data: str) -> DataFrame:
    """Archive all crawled pages, repeated payloads once, and list what the archives hold."""
    folder = run_folder(spark, "archive")
    write_archive(read_table(spark, data, "pages"), folder)
    return read_payloads(read_chunks(spark, folder))
