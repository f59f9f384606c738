"""Store pages in WARC 1.1 archives and read them back.

A page is an HTTP response in chunked transfer coding. A long one is cut into segments: a
response record and continuation records that name it. A payload that an earlier page has
already is stored once; later pages get a revisit record that refers to it.

Archives are written as text files whose line separator is the blank line that ends every
WARC record, so Spark commits them like any other table, on any file system it knows.
"""

from __future__ import annotations

import gzip
import io
import uuid
from collections.abc import Iterator
from hashlib import sha256
from urllib.parse import quote, unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from price_warehouse.llm.batches import small, with_small_batches

END = b"\r\n\r\n"
#: Bytes of a record's block at most, and records in an archive at most; together they bound an archive's size.
SEGMENT_BYTES = 1 << 16
ARCHIVE_RECORDS = 4096
CHUNK_BYTES = 1 << 14
#: Smaller payloads are stored again each time, as a revisit record would save little.
LEAST_REVISITED = 100
#: Bytes of records that a reading task holds unpacked before it passes them on.
BATCH_BYTES = 1 << 22


def classified(pages: DataFrame, key: str = "page_id", html: str = "html", url: str | None = None) -> DataFrame:
    """Key, url (null if there is no such column), payload, its size and digest, and ``refers_to``: the smallest key with the same payload.

    ``refers_to`` is null for payloads that are stored themselves: small ones, and each
    payload's first. Rows that repeat the first key are all stored.
    """
    payload = F.encode(F.coalesce(F.col(html), F.lit("")), "UTF-8")
    address = (F.col(url) if url else F.lit(None)).cast("string").alias("url")
    pages = (with_small_batches(pages).select(F.col(key).alias("key"), address, payload.alias("payload"))
             .withColumns({"size": F.octet_length("payload"), "digest": F.sha2("payload", 256)}))
    shared = (pages.filter(F.col("size") >= LEAST_REVISITED).groupBy("digest")
              .agg(F.min("key").alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n"))
    return (pages.join(shared, "digest", "left")
            .withColumn("refers_to", F.when(~F.col("key").eqNullSafe(F.col("first")), F.col("first"))).drop("first"))


def _headers(first_line: str, fields: dict) -> bytes:
    lines = [first_line, *(f"{name}: {value}" for name, value in fields.items() if value is not None)]
    return "\r\n".join(lines).encode() + END


def _quoted(value) -> str | None:
    """A value that can stand in a header: no line breaks, blanks or characters other than ASCII."""
    return None if value is None else quote(str(value), safe="%/:?#[]@!$&'()*+,;=~")


def _key_field(key) -> str | None:
    return None if key is None else quote(str(key), safe="")


def page_records(key, url: str | None, payload: bytes, size: int, digest: str, refers_to, date: str) -> Iterator[bytes]:
    """The records of one page, without the blank line that ends each.

    ``Page-Key`` and ``Refers-To-Page-Key`` are fields of our own, as several pages can have one url.
    """
    name = f"<urn:uuid:{uuid.uuid4()}>"
    common = {"WARC-Date": date, "WARC-Target-URI": _quoted(url) or f"urn:page:{_key_field(key) or ''}", "Page-Key": _key_field(key),
              "WARC-Payload-Digest": f"sha256:{digest}", "Content-Type": "application/http; msgtype=response"}
    if refers_to is not None:
        common |= {"WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
                   "Refers-To-Page-Key": _key_field(refers_to)}
        segments = [_headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=UTF-8", "Content-Length": size})]
    else:
        chunks = [payload[i : i + CHUNK_BYTES] for i in range(0, len(payload), CHUNK_BYTES)]
        block = (_headers("HTTP/1.1 200 OK", {"Content-Type": "text/html; charset=UTF-8", "Transfer-Encoding": "chunked"})
                 + b"".join(b"%x\r\n%b\r\n" % (len(c), c) for c in [*chunks, b""]))
        segments = [block[i : i + SEGMENT_BYTES] for i in range(0, len(block), SEGMENT_BYTES)]
    for number, segment in enumerate(segments, 1):
        fields = {"WARC-Type": "revisit" if refers_to is not None else "response", "WARC-Record-ID": name, **common}
        if number > 1:
            fields = {"WARC-Type": "continuation", "WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": date,
                      "WARC-Segment-Origin-ID": name}
        if len(segments) > 1:
            fields["WARC-Segment-Number"] = number
            if number == len(segments):
                fields["WARC-Segment-Total-Length"] = sum(map(len, segments))
        yield _headers("WARC/1.1", fields | {"Content-Length": len(segment)}) + segment


def write_archives(pages: DataFrame, path: str, key: str = "page_id", html: str = "html",
                   date: str = "2025-01-01T00:00:00Z", url: str | None = None) -> None:
    """Write every page to archives in the new folder ``path``; a null page has an empty payload.

    Rows that repeat a key are all stored. ``url`` names the column with the pages' addresses, which
    become the records' target; a page without one is stored under its key. Long pages are segmented.
    """
    def batches(parts):
        for part in small(parts):
            for page in part.to_pylist():
                records = list(page_records(page["key"], page["url"], page["payload"], page["size"], page["digest"], page["refers_to"], date))
                yield pa.RecordBatch.from_arrays([pa.array(records, pa.binary())], names=["record"])

    columns = ["key", "url", "payload", "size", "digest", "refers_to"]
    (classified(pages, key, html, url).select(*columns).mapInArrow(batches, "record binary")
     .select(F.col("record").cast("string").alias("value"))
     .write.option("lineSep", END.decode()).option("maxRecordsPerFile", ARCHIVE_RECORDS)
     .option("compression", "gzip").text(path))


_FIELDS = {"WARC-Type": "type", "WARC-Record-ID": "record_id", "WARC-Target-URI": "uri", "WARC-Payload-Digest": "digest",
           "Page-Key": "key", "Refers-To-Page-Key": "refers_to", "WARC-Segment-Number": "segment",
           "WARC-Segment-Origin-ID": "origin_id", "WARC-Segment-Total-Length": "total_length"}


def archive_records(archive: bytes) -> Iterator[dict]:
    """Fields and block of each record of an archive, compressed or not, unpacked one after the other."""
    stream = io.BytesIO(archive)
    if archive[:2] == b"\x1f\x8b":
        stream = gzip.GzipFile(fileobj=stream)
    while stream.readline():
        fields = {}
        while line := stream.readline().rstrip(b"\r\n"):
            name, _, value = line.decode().partition(": ")
            fields[name] = value
        length = int(fields["Content-Length"])
        block = stream.read(length)
        if len(block) != length or stream.read(len(END)) != END:
            raise ValueError(f"record {fields['WARC-Record-ID']} does not end where it says")
        yield {name: fields.get(field) for field, name in _FIELDS.items()} | {"block": block}


def payload_of(block: bytes) -> bytes | None:
    """The body of an HTTP response, out of its chunks; null if it has none."""
    headers, _, body = block.partition(END)
    if b"transfer-encoding: chunked" not in headers.lower():
        return None
    parts, start = [], 0
    while True:
        line = body.index(b"\r\n", start)
        size = int(body[start:line].partition(b";")[0], 16)
        if not size:
            return b"".join(parts)
        parts.append(body[line + 2 : line + 2 + size])
        start = line + 2 + size + 2


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Pages of the archives under ``path``: ``key``, ``uri``, ``record_type``, ``payload``, its ``size`` and ``digest``, ``refers_to``.

    Segments are put together by their origin record in the order of their numbers. A page
    whose segments are missing or of another total length than stated fails the job, and so
    does a payload that does not match its digest. A revisit has no payload, but its size and digest.
    """
    text = [*_FIELDS.values()]

    def records(parts):
        schema = pa.schema([*((n, pa.string()) for n in text), ("block", pa.binary())])
        for part in parts:
            for archive in part.column(0):
                held, size = [], 0
                for record in archive_records(archive.as_py()):
                    held.append(record)
                    size += len(record["block"])
                    if size >= BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(held, schema)
                        held, size = [], 0
                yield pa.RecordBatch.from_pylist(held, schema)

    def pages(parts):
        schema = pa.schema([("key", pa.string()), ("uri", pa.string()), ("record_type", pa.string()), ("payload", pa.binary()),
                            ("size", pa.int64()), ("digest", pa.string()), ("refers_to", pa.string())])
        for part in small(parts):
            rows = []
            for page in part.to_pylist():
                block, payload = page["block"], payload_of(page["block"])
                digest = page["digest"].removeprefix("sha256:")
                if payload is None:
                    size = int(block.lower().partition(b"content-length: ")[2].partition(b"\r\n")[0])
                elif sha256(payload).hexdigest() != digest:
                    raise ValueError(f"the payload of {page['uri']} does not match its digest")
                else:
                    size = len(payload)
                key, refers_to = (page[c] if page[c] is None else unquote(page[c]) for c in ("key", "refers_to"))
                rows.append((key, page["uri"], page["type"], payload, size, digest, refers_to))
            columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    schema = T.StructType([*(T.StructField(n, T.StringType()) for n in text), T.StructField("block", T.BinaryType())])
    found = spark.read.format("binaryFile").load(path).select("content").mapInArrow(records, schema)
    whole = found.filter("segment IS NULL").select("key", "uri", "type", "digest", "refers_to", "block")
    segment = F.struct(F.col("segment").cast("int").alias("number"), F.col("total_length").cast("long").alias("total"), "block")
    joined = (found.filter("segment IS NOT NULL").groupBy(F.coalesce("origin_id", "record_id").alias("origin"))
              .agg(F.max("key").alias("key"), F.max("uri").alias("uri"), F.max(F.when(F.col("segment") == "1", F.col("type"))).alias("type"),
                   F.max("digest").alias("digest"), F.max("refers_to").alias("refers_to"),
                   F.sort_array(F.collect_list(segment)).alias("segments"))
              .withColumn("block", F.expr("unhex(array_join(transform(segments, s -> hex(s.block)), ''))"))
              .withColumn("block", F.when(F.octet_length("block") == F.expr("element_at(segments, -1).total"), F.col("block"))
                          .otherwise(F.raise_error(F.concat(F.lit("segments are missing of "), "origin"))))
              .select("key", "uri", "type", "digest", "refers_to", "block"))
    return whole.unionByName(joined).mapInArrow(
        pages, "key string, uri string, record_type string, payload binary, size long, digest string, refers_to string")
