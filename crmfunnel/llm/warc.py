"""Deduplicated WARC archives: equal payloads are stored once and revisited by the other records.

Payload digests are counted with map-side aggregation, so a payload that a
third of all pages share costs one row per task.  Only digests that occur more
than once are joined back to the pages, each spread over several salts; the
page with the largest id keeps the payload as a ``response``, the others
become ``revisit`` records that name it.

The archives are plain WARC/1.1 text, compressed with gzip a file at a time,
written by Spark's text writer: a record ends in two line breaks, which is the
writer's line separator.  They are read back the same way, as a stream, so
an archive may be of any size and a task holds one record of it at a time.

A null payload is empty.  A null id never keeps a payload that a page with an
id shares.  Rows that repeat the largest id all keep the payload.  Other
columns are ignored; an empty table gives an empty archive.
"""

from __future__ import annotations

import hashlib
import io
import re
from base64 import b32encode
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crmfunnel.llm.storage import fresh_folder, read_table, stored

SALTS = 16
RECORD_END = "\r\n\r\n"
RECORDS = (
    "page_id long, url string, record_type string, payload_bytes long, "
    "payload_digest string, refers_to long, payload binary"
)


def base32_sha1(payload: Column) -> Column:
    """The SHA-1 of a binary column in upper-case base32."""
    digits = F.sha1(payload)
    groups = [F.lpad(F.conv(F.substring(digits, 5 * k + 1, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*groups), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def resolve_revisits(pages: DataFrame, least_bytes: int = 0) -> DataFrame:
    """Pages with their payload's size and digest, and for a revisit the page that keeps the payload.

    Payloads shorter than ``least_bytes`` are always kept.
    """
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    payloads = pages.select(
        F.col("page_id").cast("long").alias("page_id"),
        F.col("url").cast("string").alias("url"),
        html.alias("html"),
        F.octet_length(html).cast("long").alias("payload_bytes"),
        base32_sha1(F.encode(html, "UTF-8")).alias("payload_digest"),
    )
    originals = (
        payloads.filter(F.col("payload_bytes") >= least_bytes)
        .groupBy("payload_digest")
        .agg(F.count(F.lit(1)).alias("_copies"), F.max(F.struct("page_id", "url")).alias("original"))
        .filter(F.col("_copies") > 1)
        .select("payload_digest", "original")
    )
    # Read back, the shared payloads' size is known, and a small table is sent to the pages instead of moving them.
    originals = stored(originals, "originals").select(
        "payload_digest", "original", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("_salt")
    )
    salted = payloads.withColumn("_salt", F.pmod(F.xxhash64("page_id"), F.lit(SALTS)).cast("int"))
    keeps = F.col("original").isNull() | F.col("page_id").eqNullSafe(F.col("original.page_id"))
    return salted.join(originals, ["payload_digest", "_salt"], "left").select(
        "page_id", "url", "html", "payload_bytes", "payload_digest", F.when(~keeps, F.col("original")).alias("original")
    )


def write_archives(
    pages: DataFrame, path: str, *, least_bytes: int = 0, date: str = "1970-01-01T00:00:00Z", records_per_file: int = 10_000
) -> None:
    """Write one record per page to gzipped WARC files in the new folder ``path``."""
    resolved = resolve_revisits(pages, least_bytes)
    original, number = F.col("original"), lambda c: F.coalesce(c.cast("string"), F.lit(""))
    record_id = lambda page: F.concat(F.lit("<urn:x-page:"), number(page), F.lit(":"), F.col("payload_digest"), F.lit(">"))
    address = lambda url: F.regexp_replace(F.coalesce(url, F.lit("")), r"[\x00-\x20]", "")
    http = F.concat(
        F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
        F.col("payload_bytes").cast("string"),
        F.lit("\r\n\r\n"),
    )
    block = F.when(original.isNull(), F.concat(http, "html")).otherwise(http)
    head = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "),
        F.when(original.isNull(), F.lit("response")).otherwise(F.lit("revisit")),
        F.lit("\r\nWARC-Record-ID: "),
        record_id(F.col("page_id")),
        F.lit("\r\nWARC-Target-URI: "),
        address(F.col("url")),
        F.lit(f"\r\nWARC-Date: {date}\r\nWARC-Payload-Digest: sha1:"),
        F.col("payload_digest"),
        F.when(original.isNull(), F.lit("")).otherwise(
            F.concat(
                F.lit("\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                F.lit("\r\nWARC-Refers-To: "),
                record_id(original["page_id"]),
                F.lit("\r\nWARC-Refers-To-Target-URI: "),
                address(original["url"]),
            )
        ),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(block).cast("string"),
        F.lit("\r\n\r\n"),
    )
    (
        resolved.select(F.concat(head, block).alias("value"))
        .write.option("lineSep", RECORD_END)
        .option("compression", "gzip")
        .option("maxRecordsPerFile", records_per_file)
        .text(path)
    )


class _Joined(io.RawIOBase):
    """The bytes of archives that Spark's text reader has split at each record end."""

    def __init__(self, batches: Iterator[pa.RecordBatch]):
        self.parts = (part for batch in batches for line in batch.column(0) for part in (line.as_buffer(), RECORD_END.encode()))
        self.rest = memoryview(b"")

    def readable(self) -> bool:
        return True

    def readinto(self, target: memoryview) -> int:
        while not self.rest:
            part = next(self.parts, None)
            if part is None:
                return 0
            self.rest = memoryview(part).cast("B") if len(part) else memoryview(b"")
        size = min(len(target), len(self.rest))
        target[:size] = self.rest[:size]
        self.rest = self.rest[size:]
        return size


def _records(archive: io.BufferedIOBase) -> Iterator[tuple[dict[str, str], bytes]]:
    """Headers and content of each record of an archive."""
    while version := archive.readline():
        if not version.startswith(b"WARC/"):
            raise ValueError(f"not a WARC record: {version[:80]!r}")
        lines = iter(archive.readline, b"\r\n")
        fields = dict(line.decode().rstrip("\r\n").split(": ", 1) for line in lines)
        content = archive.read(int(fields["Content-Length"]))
        if archive.read(4) != b"\r\n\r\n":
            raise ValueError(f"record {fields['WARC-Record-ID']} does not end where its length says")
        yield fields, content


def read_archives(spark: SparkSession, path: str, *, payloads: bool = True) -> DataFrame:
    """Every record of the archives that :func:`write_archives` wrote; payloads are checked against their digests."""

    def page_of(record_id: str | None) -> int | None:
        number = record_id.split(":")[2] if record_id else ""
        return int(number) if number else None

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        for fields, block in _records(io.BufferedReader(_Joined(batches), 1 << 20)):
            head, _, payload = block.partition(b"\r\n\r\n")
            digest, kind = fields["WARC-Payload-Digest"].removeprefix("sha1:"), fields["WARC-Type"]
            if kind == "response" and b32encode(hashlib.sha1(payload).digest()).decode() != digest:
                raise ValueError(f"record {fields['WARC-Record-ID']} has a damaged payload")
            length = int(re.search(rb"Content-Length: (\d+)", head)[1])
            page, original = page_of(fields["WARC-Record-ID"]), page_of(fields.get("WARC-Refers-To"))
            kept = payload if payloads and kind == "response" else None
            rows.append((page, fields["WARC-Target-URI"] or None, kind, length, digest, original, kept))
            held += len(kept or b"")
            if held > 8 << 20 or len(rows) == 10_000:
                yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), types)), schema=schema)
                rows, held = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays(list(map(pa.array, zip(*rows), types)), schema=schema)

    types = [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.string(), pa.int64(), pa.binary()]
    schema = pa.schema(list(zip([f.split()[0] for f in RECORDS.split(", ")], types)))
    lines = spark.read.option("lineSep", RECORD_END).text(path)
    return lines.select(F.col("value").cast("binary")).mapInArrow(parse, RECORDS)


def archived_pages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all pages to new archives, read these back and describe each record."""
    path = fresh_folder(spark, "archives")
    write_archives(read_table(spark, source_dir, "pages"), path)
    return read_archives(spark, path, payloads=False).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
