"""Reads and writes web pages as WARC 1.1 archives, deduplicating identical payloads.

Each record is a separate gzip member, so it can be fetched using only an index entry's offset and length.
Extension fields hold values the standard does not define: page ids, and the size of the payload
omitted from a revisit record.
"""

from __future__ import annotations

import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tailback.llm import files
from tailback.llm.runtime import Columns, map_partitions
from tailback.operators.joins import skew_join_aggregate

MIN_REVISIT_BYTES = 100
MAX_ARCHIVE_BYTES = 1 << 30
DEFAULT_CRAWL_TIME = datetime(1970, 1, 1, tzinfo=UTC)

# Schema of a record's index entry.
CAPTURE_SCHEMA = (
    "page_id BIGINT, url STRING, record_type STRING, payload_bytes BIGINT, payload_digest STRING, "
    "refers_to BIGINT, file STRING, offset BIGINT, length BIGINT"
)

_PLACEHOLDER_URL = "about:blank"
_ID_FIELDS = ("Page-ID", "Refers-To-Page-ID")
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"
_UNSAFE_URL_CHARS = re.compile(r"[\x00-\x20\x7f]")
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 1 << 22
_INFLATE_BYTES = 1 << 13
_BATCH_BYTES = 1 << 22


@dataclass(frozen=True)
class WarcRecord:
    """A WARC record and its location in an archive."""

    file: str
    offset: int
    length: int
    fields: dict[str, str]
    block: bytes

    @property
    def fetched_at(self) -> datetime:
        """The page's capture timestamp."""
        return datetime.fromisoformat(self.fields["WARC-Date"])

    @property
    def payload(self) -> bytes | None:
        """The response body, or ``None`` for a revisit record."""
        return (
            self.block.partition(_BLANK_LINE)[2]
            if self.fields["WARC-Type"] == "response"
            else None
        )

    def capture(self) -> dict[str, Any]:
        """Return the record as a ``CAPTURE_SCHEMA`` row. Raises if a stored payload does not match its digest."""
        fields, payload = self.fields, self.payload
        digest = fields["WARC-Payload-Digest"].removeprefix("sha256:")
        if payload is not None and hashlib.sha256(payload).hexdigest() != digest:
            raise ValueError(
                f"The record at byte {self.offset} of {self.file} does not match its digest."
            )
        page_id, refers_to = (
            int(fields[name]) if name in fields else None for name in _ID_FIELDS
        )
        return {
            "page_id": page_id,
            "url": fields["WARC-Target-URI"],
            "record_type": fields["WARC-Type"],
            "payload_bytes": (
                int(fields["Payload-Length"]) if payload is None else len(payload)
            ),
            "payload_digest": digest,
            "refers_to": refers_to,
            "file": self.file,
            "offset": self.offset,
            "length": self.length,
        }


def write_archives(
    pages: DataFrame,
    folder: str,
    crawled_at: datetime = DEFAULT_CRAWL_TIME,
    time_column: str | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = MAX_ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per row of ``pages(page_id, url, html)`` to a new ``folder`` and return its manifest.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the smallest id is stored as a
    response and the rest as revisit records. Rows tied for the smallest id, including duplicate rows, are all
    responses, and null ids sort last. Timestamps come from ``time_column``, truncated to seconds, and fall
    back to ``crawled_at``. Null html is written as empty, a null URL as ``about:blank``, and spaces and control
    characters in URLs are percent-encoded. Other columns are ignored. Empty input produces no archives.
    """
    uri = files.resolve_absolute_uri(pages.sparkSession, folder)
    fetch_seconds = (
        F.unix_seconds(F.col(time_column).cast("timestamp"))
        if time_column
        else F.lit(None)
    )
    captures = pages.select(
        F.col("page_id").cast("bigint"),
        F.make_valid_utf8(F.coalesce("url", F.lit(_PLACEHOLDER_URL))).alias("url"),
        F.coalesce(fetch_seconds, F.lit(int(crawled_at.timestamp()))).alias("seconds"),
        F.coalesce("html", F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha2("payload", 256))
    # Use a join instead of a window so Spark can split skewed keys, such as a payload shared by a third of all pages.
    originals = (
        captures.where(F.length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.expr(
                "min(struct(page_id, seconds, url)) FILTER (WHERE page_id IS NOT NULL) AS original"
            ),
            F.count("*").alias("copies"),
        )
        .where("copies > 1")
    )
    records = skew_join_aggregate(captures, originals, "digest", "left").selectExpr(
        *captures.columns,
        "IF(page_id <=> original.page_id, NULL, original) AS original",
    )

    def write_partition(partition: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = (row for batch in partition for row in batch.to_pylist())
        for first_row in rows:
            yield _write_archive(uri, chain([first_row], rows), archive_bytes)

    manifest = map_partitions(
        records, write_partition, "file STRING, n_records BIGINT, n_bytes BIGINT"
    )
    return files.commit_manifest(manifest, folder)


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all page records in ``folder``, with the capture columns, ``fetched_at`` and, for responses, ``payload``."""
    uri = files.resolve_absolute_uri(spark, folder)

    def read_partition(partition: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        records = iter_manifest_records(uri, partition)
        for first_record in records:
            rows, batch_bytes = [], 0
            for record in chain([first_record], records):
                rows.append(
                    {
                        **record.capture(),
                        "fetched_at": record.fetched_at,
                        "payload": record.payload,
                    }
                )
                if (batch_bytes := batch_bytes + len(record.block)) >= _BATCH_BYTES:
                    break
            yield {name: [row[name] for row in rows] for name in rows[0]}

    archives = files.repartition_by_file(files.read_manifest(spark, folder))
    return map_partitions(
        archives,
        read_partition,
        f"{CAPTURE_SCHEMA}, fetched_at TIMESTAMP, payload BINARY",
    )


def iter_manifest_records(
    folder_uri: str, manifest: Iterator[pa.RecordBatch]
) -> Iterator[WarcRecord]:
    """Yield the response and revisit records of the archives listed in the given manifest batches."""
    for file_name in (
        file_name for batch in manifest for file_name in batch["file"].to_pylist()
    ):
        with files.open_file(folder_uri, file_name) as source:
            for offset, length, member in _iter_gzip_members(source):
                record = _parse_record(file_name, offset, length, member)
                if record.fields["WARC-Type"] != "warcinfo":
                    yield record


def fetch_record(folder_uri: str, file: str, offset: int, length: int) -> WarcRecord:
    """Read a single record using the file, offset and length from its index entry."""
    with files.open_file(folder_uri, file) as source:
        return _parse_record(
            file,
            offset,
            length,
            zlib.decompress(source.read_at(length, offset), _GZIP_WBITS),
        )


def _write_archive(
    folder_uri: str, rows: Iterator[dict[str, Any]], archive_bytes: int
) -> Columns:
    """Write rows to a new archive until the iterator is exhausted or the file reaches ``archive_bytes``."""
    file_name = files.generate_file_name(".warc.gz")
    n_records = 0
    warcinfo_fields = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": f"<{uuid.uuid4().urn}>",
        "WARC-Date": _format_warc_date(datetime.now(UTC).timestamp()),
        "WARC-Filename": file_name,
        "Content-Type": "application/warc-fields",
    }
    with files.create_file(folder_uri, file_name) as sink:
        n_bytes = sink.write(
            _serialize_record(
                warcinfo_fields,
                b"software: tailback\r\nformat: WARC File Format 1.1\r\n",
            )
        )
        for row in rows:
            n_bytes += sink.write(_serialize_page(row))
            n_records += 1
            if n_bytes >= archive_bytes:
                break
    return {"file": [file_name], "n_records": [n_records], "n_bytes": [n_bytes]}


def _serialize_page(page: dict[str, Any]) -> bytes:
    original = page["original"]
    payload = page["payload"]
    digest = page["digest"]
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _make_record_id(page, digest),
        "WARC-Date": _format_warc_date(page["seconds"]),
        "WARC-Target-URI": _target(page["url"]),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    if not original:
        return _serialize_record(fields, _HTTP_HEADER_TEMPLATE % len(payload) + payload)
    fields |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _make_record_id(original, digest),
        "WARC-Refers-To-Target-URI": _target(original["url"]),
        "WARC-Refers-To-Date": _format_warc_date(original["seconds"]),
        "Refers-To-Page-ID": original["page_id"],
        "Payload-Length": len(payload),
    }
    return _serialize_record(fields, _HTTP_HEADER_TEMPLATE % len(payload))


def _serialize_record(fields: dict[str, Any], block: bytes) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}"]).encode()
    return zlib.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, zlib.Z_BEST_SPEED, _GZIP_WBITS
    )


def _make_record_id(page: dict[str, Any], digest: str) -> str:
    """Build a deterministic record id, so a revisit can reference a response written by another task."""
    capture_key = f"{page['page_id']} {page['seconds']} {digest} {page['url']}"
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, capture_key).urn}>"


def _format_warc_date(seconds: float) -> str:
    return (
        datetime.fromtimestamp(seconds, UTC)
        .replace(tzinfo=None)
        .isoformat(timespec="seconds")
        + "Z"
    )


def _target(url: str) -> str:
    return _UNSAFE_URL_CHARS.sub(lambda match: quote(match[0]), url)


def _parse_record(file: str, offset: int, length: int, member: bytes) -> WarcRecord:
    header, _, body = member.partition(_BLANK_LINE)
    version, *lines = header.decode().split("\r\n")
    fields = dict(line.partition(": ")[::2] for line in lines)
    if not version.startswith("WARC/") or len(body) != int(
        fields["Content-Length"]
    ) + len(_BLANK_LINE):
        raise ValueError(f"There is no whole WARC record at byte {offset} of {file}.")
    return WarcRecord(file, offset, length, fields, body[: -len(_BLANK_LINE)])


def _iter_gzip_members(source: pa.NativeFile) -> Iterator[tuple[int, int, bytes]]:
    """Yield the offset, compressed length and decompressed content of each gzip member in a file."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    parts = []
    start = 0
    position = 0
    while buffer := memoryview(source.read(_READ_BYTES)):
        while buffer:
            chunk = buffer[:_INFLATE_BYTES]
            parts.append(decompressor.decompress(chunk))
            consumed = len(chunk) - len(decompressor.unused_data)
            buffer = buffer[consumed:]
            position = position + consumed
            if decompressor.eof:
                yield start, position - start, b"".join(parts)
                decompressor = zlib.decompressobj(_GZIP_WBITS)
                parts = []
                start = position
    if position != start:
        raise ValueError(f"The archive is cut off inside the record at byte {start}.")
