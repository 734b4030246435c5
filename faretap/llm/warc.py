"""Web archives: ARC files converted to WARC, written and read back.

ARC records name their length in a header line whose fields depend on the
version that the archive's first block declares. The converter parses those
lines, steps through the archive by the declared lengths and gives each record
what WARC asks for: an identifier, an ISO timestamp, a type and digests.
Records with equal payloads are stored once; the others become ``revisit``
records that refer to it.

Archives pass through Spark's own file writer and reader, so they can lie in any
store that Spark reaches, and a failed task leaves no partial file.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faretap.llm.common import materialise

# Fields of an ARC header line by version.
ARC_FIELDS = {
    "1": ("url", "ip", "date", "type", "length"),
    "2": ("url", "ip", "date", "type", "status", "checksum", "location", "offset", "filename", "length"),
}
# A header line by its fields. Addresses and types can hold spaces; the fields between
# and after them can't.
ARC_LINES = {
    fields: re.compile(" ".join({"url": "(.+)", "type": "(.*)", "date": "([0-9]{4,14})"}.get(f, r"(\S+)") for f in fields) + "$")
    for fields in ARC_FIELDS.values()
}
RECORD_SCHEMA = ("record_id string, uri string, date string, http_headers string, "
                 "payload binary, payload_digest string, payload_bytes long")
READ_SCHEMA = ("record_id string, record_type string, uri string, date string, refers_to string, "
               "http_headers string, payload_digest string, payload_bytes long")
RECORDS_PER_FILE = 20_000
# Revisits take some 200 bytes each, so this many are broadcast; more are joined by shuffle.
BROADCAST_REVISITS = 200_000
ROWS_PER_BATCH = 200
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(data: bytes) -> str:
    """The SHA-1 digest of ``data`` in upper-case base32."""
    return base64.b32encode(hashlib.sha1(data).digest()).decode()


def iso_date(arc_date: str) -> str:
    """``20260501083000`` as ``2026-05-01T08:30:00Z``; missing parts are the
    earliest possible."""
    d = arc_date + "00000101000000"[len(arc_date):]
    return f"{d[:4]}-{d[4:6]}-{d[6:8]}T{d[8:10]}:{d[10:12]}:{d[12:14]}Z"


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """The header part of an HTTP response, its blank line included, and its
    body. A block that is no HTTP response is all body."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    head, blank, body = block.partition(b"\r\n\r\n")
    return head + blank, body


def arc_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """(offset, header fields, block) of every record after the version block.

    Archives may be compressed, whole or record by record. Records whose header line
    lacks a field are passed over.
    """
    stream = io.BytesIO(gzip.decompress(content) if content.startswith(b"\x1f\x8b") else content)
    fields = ARC_FIELDS["1"]
    while line := stream.readline():
        if not line.strip():
            continue
        offset = stream.tell() - len(line)
        text = line.decode("utf-8", "replace").rstrip("\r\n")
        length = text.rpartition(" ")[2]
        if not length.isascii() or not length.isdigit():
            # Not a header line; the next one that is takes up the archive again.
            continue
        block = stream.read(int(length))
        if line.startswith(b"filedesc://"):
            fields = ARC_FIELDS.get(block.split(b" ", 1)[0].decode("latin-1"), fields)
            continue
        header = ARC_LINES[fields].match(text)
        if header:
            yield offset, dict(zip(fields, header.groups(), strict=True)), block


def _batched(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []
    for row in rows:
        held.append(row)
        if len(held) == ROWS_PER_BATCH:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)
            held = []
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held, strict=True), schema.types, strict=True)], schema=schema)


def read_arc(archives: DataFrame) -> DataFrame:
    """The records of ARC files given as (path, content), the shape Spark's
    ``binaryFile`` source reads. A null content has no records."""
    schema = pa.schema([("record_id", pa.string()), ("uri", pa.string()), ("date", pa.string()),
                        ("http_headers", pa.string()), ("payload", pa.binary()), ("payload_digest", pa.string()),
                        ("payload_bytes", pa.int64())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for path, content in zip(*batch.columns, strict=True):
                for offset, header, block in arc_records(content.as_py() or b""):
                    head, body = split_http(block)
                    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{path.as_py()}#{offset}")
                    yield (f"<urn:uuid:{name}>", header["url"], iso_date(header["date"]),
                           head.decode("latin-1"), body, sha1_base32(body), len(body))

    return archives.select("path", "content").mapInArrow(lambda batches: _batched(rows(batches), schema), RECORD_SCHEMA)


def mark_revisits(records: DataFrame, order: Column) -> DataFrame:
    """``records`` plus ``refers_to``, ``refers_to_uri`` and ``refers_to_date``.

    Of records with equal payloads the first by ``order`` is the response and
    has nulls there; the others refer to it. Only the small columns are grouped,
    so payloads do not move unless revisits are too many to broadcast.
    """
    keys = materialise(records.select("record_id", "uri", "date", "payload_digest", order.alias("__order")), "payload-keys")
    first = keys.groupBy("payload_digest").agg(
        F.min(F.struct("__order", "record_id", "uri", "date")).alias("__first"), F.count(F.lit(1)).alias("__n"))
    first = first.where("__n > 1").drop("__n")
    revisits = keys.select("record_id", "payload_digest").join(first, "payload_digest").where(
        F.col("record_id") != F.col("__first.record_id")).select(
        "record_id", F.col("__first.record_id").alias("refers_to"), F.col("__first.uri").alias("refers_to_uri"),
        F.col("__first.date").alias("refers_to_date"))
    if revisits.count() <= BROADCAST_REVISITS:
        revisits = F.broadcast(revisits)
    return records.join(revisits, "record_id", "left")


def warc_record(record_type: str, record_id: str, date: str, headers: dict[str, str], block: bytes) -> bytes:
    """One WARC record, its closing blank lines included."""
    lines = ["WARC/1.1", f"WARC-Type: {record_type}", f"WARC-Record-ID: {record_id}", f"WARC-Date: {date}",
             *[f"{k}: {v}" for k, v in headers.items()], f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def write_warc(records: DataFrame, path: str) -> None:
    """Writes ``records`` (of ``mark_revisits``) as gzipped WARC files in ``path``.

    Spark's text writer ends each row with a line feed, which is the last byte
    of a WARC record, so the rows hold the records without it.
    """
    columns = ["record_id", "uri", "date", "http_headers", "payload", "payload_digest",
               "refers_to", "refers_to_uri", "refers_to_date"]
    schema = pa.schema([("value", pa.binary())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for record in zip(*batch.columns, strict=True):
                record_id, uri, date, head, payload, digest, refers_to, first_uri, first_date = (
                    v.as_py() for v in record)
                head = head.encode("latin-1")
                headers = {"WARC-Target-URI": uri, "WARC-Payload-Digest": f"sha1:{digest}"}
                if refers_to is None:
                    kind, block = "response", head + payload
                else:
                    kind, block = "revisit", head
                    headers |= {"WARC-Refers-To": refers_to, "WARC-Refers-To-Target-URI": first_uri,
                                "WARC-Refers-To-Date": first_date, "WARC-Profile": REVISIT_PROFILE}
                headers |= {"WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
                            "Content-Type": "application/http; msgtype=response"}
                yield (warc_record(kind, record_id, date, headers, block)[:-1],)

    made = records.select(*columns).mapInArrow(lambda batches: _batched(rows(batches), schema), "value binary")
    made.select(F.col("value").cast("string")).write.option("compression", "gzip").option(
        "maxRecordsPerFile", RECORDS_PER_FILE).text(path)


def warc_records(stream: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """(headers, block) of every record of an uncompressed WARC stream."""
    while line := stream.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {line[:40]!r}")
        headers: dict[str, str] = {}
        while (line := stream.readline()).strip():
            name, _, value = line.decode().partition(":")
            headers[name] = value.strip()
        yield headers, stream.read(int(headers["Content-Length"]))


def read_warc(spark: SparkSession, path: str) -> DataFrame:
    """The records of the gzipped WARC files in ``path``, without their payloads.

    A response's digest is computed from what was read and must equal the stored
    one. A revisit has the stored digest and null ``payload_bytes``.
    """
    schema = pa.schema([("record_id", pa.string()), ("record_type", pa.string()), ("uri", pa.string()),
                        ("date", pa.string()), ("refers_to", pa.string()), ("http_headers", pa.string()),
                        ("payload_digest", pa.string()), ("payload_bytes", pa.int64())])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            for content in batch.column(0):
                for headers, block in warc_records(gzip.GzipFile(fileobj=io.BytesIO(content.as_py()))):
                    head, body = split_http(block)
                    stored = headers.get("WARC-Payload-Digest", "").removeprefix("sha1:")
                    response = headers["WARC-Type"] == "response"
                    if response and sha1_base32(body) != stored:
                        raise ValueError(f"payload of {headers['WARC-Record-ID']} differs from its digest")
                    yield (headers["WARC-Record-ID"], headers["WARC-Type"], headers.get("WARC-Target-URI"),
                           headers["WARC-Date"], headers.get("WARC-Refers-To"), head.decode("latin-1"), stored,
                           len(body) if response else None)

    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.gz").load(path)
    return files.select("content").mapInArrow(lambda batches: _batched(rows(batches), schema), READ_SCHEMA)


def resolve_revisits(records: DataFrame) -> DataFrame:
    """``records`` with each revisit's response as ``response`` (null for others)."""
    responses = records.where("record_type = 'response'").select(F.struct("*").alias("response"))
    return records.join(responses, F.col("refers_to") == F.col("response.record_id"), "left")
