"""Writing and reading web archives (WARC 1.1) as Spark tables.

Archives are written uncompressed, so that Spark can split a large file
between tasks at the record line ``WARC/1.1``. The writer cuts a payload that
holds this text into HTTP chunks there, which keeps the line unique.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fundspark.session import reliable_checkpoint

RECORD_LINE = "WARC/1.1\r\n"
HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nTransfer-Encoding: chunked\r\n\r\n"
CHUNK_BYTES = 8192
SEGMENT_BYTES = 32768
# Shorter payloads are stored again rather than referred to.
LEAST_REVISIT_BYTES = 100


def add_revisits(records: DataFrame, order: str) -> DataFrame:
    """Add ``digest`` (SHA-256 of the payload) and ``refers_to``: the first record by ``order`` with an equal payload.

    Only the digests are shuffled, and only repeated ones are joined back.
    """
    hashed = records.withColumn("digest", F.sha2(F.coalesce("payload", F.lit(b"")), 256))
    long = hashed.where(F.length("payload") >= LEAST_REVISIT_BYTES)
    repeated = long.groupBy("digest").agg(F.min_by("record_id", order).alias("first"), F.count("*").alias("records")).where("records > 1")
    repeated = reliable_checkpoint(repeated.select("digest", "first"))
    return hashed.join(repeated, "digest", "left").withColumn("refers_to", F.when(F.col("first") != F.col("record_id"), F.col("first"))).drop("first")


def _chunked(payload: bytes) -> bytes:
    """HTTP chunks of a payload; none holds the text that begins a record."""
    out, text = [], RECORD_LINE.strip().encode()
    for part in re.split(b"(?<=WARC/)(?=1.1)", payload) if text in payload else [payload]:
        out += [b"%x\r\n%b\r\n" % (len(c), c) for c in (part[k : k + CHUNK_BYTES] for k in range(0, len(part), CHUNK_BYTES))]
    return b"".join(out) + b"0\r\n\r\n"


def _records(record_id: str, uri: str | None, payload: bytes, digest: str, refers_to: str | None) -> Iterator[bytes]:
    """The record of one payload: a revisit, a response, or a first segment with its continuations."""
    block = HTTP_HEAD + (b"" if refers_to else _chunked(payload))
    parts = [block[k : k + SEGMENT_BYTES] for k in range(0, len(block), SEGMENT_BYTES)]
    uri = re.sub(r"[\x00-\x20\x7f]", lambda c: f"%{ord(c[0]):02X}", uri or "about:blank")
    for number, part in enumerate(parts, 1):
        head = {"WARC-Type": "continuation", "WARC-Record-ID": f"<{record_id}.{number}>", "WARC-Segment-Origin-ID": f"<{record_id}>"}
        if number == 1:
            head = {"WARC-Type": "revisit" if refers_to else "response", "WARC-Record-ID": f"<{record_id}>", "WARC-Payload-Digest": f"sha256:{digest}"}
            if refers_to:
                head["WARC-Refers-To"] = f"<{refers_to}>"
        if len(parts) > 1:
            head["WARC-Segment-Number"] = str(number)
            if number == len(parts):
                head["WARC-Segment-Total-Length"] = str(len(block))
        head |= {"WARC-Date": "1970-01-01T00:00:00Z", "WARC-Target-URI": uri, "Content-Type": "application/http; msgtype=response", "Content-Length": str(len(part))}
        yield RECORD_LINE.encode() + "".join(f"{k}: {v}\r\n" for k, v in head.items()).encode() + b"\r\n" + part


def write_archives(records: DataFrame, path: str) -> None:
    """Write one record per row of ``record_id``, ``uri``, ``payload``, ``digest`` and ``refers_to``.

    Blocks over ``SEGMENT_BYTES`` are split into continuation records. A null
    payload is empty. Ids must be unique, as the format asks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 500) for k in range(0, batch.num_rows, 500)):
                rows = zip(*(part.column(k).to_pylist() for k in range(5)))
                yield pa.RecordBatch.from_arrays([pa.array([r for row in rows for r in _records(*row)], pa.binary())], ["value"])

    payload = F.coalesce("payload", F.lit(b"")).alias("payload")
    lines = records.select("record_id", "uri", payload, "digest", "refers_to").mapInArrow(run, "value binary")
    lines.select(F.col("value").cast("string")).write.option("lineSep", "\r\n\r\n").text(path)


def _field(name: str) -> Column:
    found = F.regexp_extract("head", rf"(?im)^{name}:[ \t]*<?([^>\r\n]*)", 1)
    return F.when(found != "", found)


def _payload(block: bytes) -> bytes | None:
    """The body of an HTTP message, without its chunk framing; null when the framing is broken."""
    head, _, body = block.partition(b"\r\n\r\n")
    if not re.search(rb"(?im)^transfer-encoding:[ \t]*chunked", head):
        return body
    out, at = [], 0
    while True:
        end = body.find(b"\r\n", at)
        size = re.match(rb"[0-9a-fA-F]+", body[at:end]) if end >= 0 else None
        if not size:
            return None
        length = int(size[0], 16)
        if not length:
            return b"".join(out)
        out.append(body[end + 2 : end + 2 + length])
        at = end + 4 + length
        if len(out[-1]) < length or body[at - 2 : at] != b"\r\n":
            return None


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Whole records of uncompressed archives, segments put together again.

    Returns ``record_id``, ``record_type``, ``uri``, ``refers_to``,
    ``payload_digest`` as stated, ``payload`` without HTTP head and chunk
    framing, and ``complete``. A record is complete if its block has the
    stated length, no segment is missing, the total length fits and the
    payload has the stated SHA-256; revisits have no payload of their own.
    """
    lines = spark.read.option("lineSep", RECORD_LINE).text(path).where("length(value) > 0")
    parts = lines.withColumn("head", F.substring_index("value", "\r\n\r\n", 1))
    length = _field("Content-Length").cast("int")
    block = F.substring(F.col("value").cast("binary"), F.octet_length("head") + 5, F.coalesce(length, F.lit(0)))
    identity = {"record_id": "WARC-Record-ID", "record_type": "WARC-Type", "uri": "WARC-Target-URI", "refers_to": "WARC-Refers-To", "payload_digest": "WARC-Payload-Digest"}
    parts = parts.select(
        *[_field(name).alias(column) for column, name in identity.items()], _field("WARC-Segment-Origin-ID").alias("origin"),
        _field("WARC-Segment-Number").cast("int").alias("number"), _field("WARC-Segment-Total-Length").cast("long").alias("total"),
        block.alias("block"), (F.length(block) == length).alias("complete"),
    )
    single = parts.where("number is null").select(*identity, "block", "complete")
    # A group holds one record, so it is as large as that record.
    first = F.col("number") == 1
    pieces = F.sort_array(F.collect_set(F.struct("number", "block")))
    joined = parts.where("number is not null").groupBy(F.coalesce("origin", "record_id").alias("origin")).agg(
        *[F.max(F.when(first, F.col(c))).alias(c) for c in identity], F.max("total").alias("total"), F.min("complete").alias("whole"), pieces.alias("pieces"),
    )
    text = F.array_join(F.transform("pieces", lambda p: p["block"].cast("string")), "").cast("binary")
    in_order = F.transform("pieces", lambda p: p["number"]) == F.sequence(F.lit(1), F.size("pieces"))
    joined = joined.withColumn("block", text).select(*identity, "block", (F.col("whole") & in_order & (F.length("block") == F.col("total"))).alias("complete"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            blocks, digests, kinds = (batch.column(c).to_pylist() for c in ("block", "payload_digest", "record_type"))
            payloads = [None if kind == "revisit" else _payload(block) for block, kind in zip(blocks, kinds)]
            right = [
                bool(ok) and (kind == "revisit" or p is not None and (not (d or "").startswith("sha256:") or hashlib.sha256(p).hexdigest() == d[7:]))
                for p, d, kind, ok in zip(payloads, digests, kinds, batch.column("complete").to_pylist())
            ]
            columns = [*(batch.column(c) for c in identity), pa.array(payloads, pa.binary()), pa.array(right)]
            yield pa.RecordBatch.from_arrays(columns, [*identity, "payload", "complete"])

    schema = ", ".join([*(f"{c} string" for c in identity), "payload binary, complete boolean"])
    return single.unionAll(joined).mapInArrow(run, schema)
