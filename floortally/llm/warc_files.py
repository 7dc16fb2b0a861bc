"""Write pages as WARC 1.1 archives (ISO 28500), and read archives back as a table of records."""

import io
import re
import zlib
from base64 import b32encode
from collections.abc import Iterator, Mapping
from datetime import datetime, timezone
from itertools import groupby
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    format_string,
    length,
    lit,
    md5,
    sha1,
    spark_partition_id,
    struct,
    to_json,
)
from pyspark.sql.pandas.types import from_arrow_schema

from floortally.llm.batches import SLICE_SIZE, get_offsets, spans
from floortally.sinks.store import FileStore, resolve_base_uri
from floortally.workspace import staged

MIN_REVISIT_BYTES = 1000
PAGE_ID_FIELD = "page-id"

# The standard WARC profile for a revisit whose payload is identical to an earlier record's.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_WARC_FIELDS_CONTENT_TYPE = "application/warc-fields"
_GZIP_LEVEL = 4
_RECORD_SCHEMA = pa.schema(
    {
        "archive": pa.string(),
        "position": pa.int64(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "concurrent_to": pa.list_(pa.string()),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "stated_digest": pa.string(),
        "start_line": pa.string(),
        "fields": pa.map_(pa.string(), pa.string()),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Write a request, a response and a metadata record per page; return each archive's ``path`` and ``pages``.

    The payload is the UTF-8 encoded ``html``, or empty if null. Payloads of at least ``min_revisit_bytes``
    are deduplicated: the one with the largest ``page_id`` is stored, and the others become revisit
    records. The metadata includes ``page_id`` unless it is null, and a null ``url`` defaults to
    ``about:blank``. Record ids are deterministic, so duplicate rows read back as one capture and task
    retries are idempotent. Other columns are ignored. Fails if ``output_dir`` was already used for a write.
    """
    base_uri = resolve_base_uri(pages.sparkSession, output_dir)
    date = (
        (captured_at or datetime.now())
        .astimezone(timezone.utc)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = coalesce("html", lit("")).cast("binary")
    captures = pages.select(
        "page_id",
        expr("nvl(url, 'about:blank') AS url"),
        payload.alias("payload"),
        sha1(payload).alias("digest"),
    ).withColumn("capture", md5(to_json(struct("page_id", "url", "digest"))))
    originals = (
        captures.where(length("payload") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "capture", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .where(col("copies") > 1)
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path, archive_batches in groupby(
            batches, lambda batch: batch["path"][0].as_py()
        ):
            chunks = (
                batch[span]
                for batch in archive_batches
                for span in spans(get_offsets(batch["payload"]), SLICE_SIZE)
            )
            page_count = 0
            with FileStore(base_uri).create(path) as file:
                for chunk in chunks:
                    file.write(
                        b"".join(
                            record
                            for page in chunk.to_pylist()
                            for record in _capture(page, date)
                        )
                    )
                    page_count += chunk.num_rows
            yield pa.record_batch({"path": [path], "pages": [page_count]})

    # Materialize the originals so Spark broadcasts them if small and otherwise splits partitions skewed by a digest.
    archive_rows = captures.join(
        staged(originals.drop("copies")), "digest", "left"
    ).withColumn("path", _archive_name())
    archive_rows.mapInArrow(write_partition, "path string, pages long").write.parquet(
        f"{output_dir}/manifest"
    )
    return pages.sparkSession.read.parquet(f"{output_dir}/manifest")


def read_records(archives: DataFrame, input_dir: str) -> DataFrame:
    """Stream the archive at each ``path`` under ``input_dir``, plain or ``.gz``, and return one row per record.

    An HTTP message is split into its ``start_line``, header ``fields`` and raw ``payload``; a WARC fields
    block populates only ``fields``. Field names are lowercased. A corrupt archive fails the job.
    """
    base_uri = resolve_base_uri(archives.sparkSession, input_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer, buffered_bytes = [], 0
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with pa.input_stream(
                FileStore(base_uri).open(path), "gzip" if path.endswith(".gz") else None
            ) as stream:
                for position, (header, block) in enumerate(
                    _split_records(io.BufferedReader(stream, 1 << 16), path)
                ):
                    buffer.append(
                        {
                            "archive": path,
                            "position": position,
                            **_parse_record(header, block),
                        }
                    )
                    buffered_bytes += len(header) + len(block)
                    if buffered_bytes >= SLICE_SIZE:
                        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)
                        buffer, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, _RECORD_SCHEMA)

    paths = archives.select("path").dropna()
    return paths.repartitionByRange(max(paths.count(), 1), "path").mapInArrow(
        read_partition, from_arrow_schema(_RECORD_SCHEMA)
    )


def _archive_name() -> Column:
    return format_string("pages-%05d.warc.gz", spark_partition_id())


def _capture(page: dict, date: str) -> Iterator[bytes]:
    """Yield a page's three records, each as a separate gzip member so that readers can seek to any of them."""
    uri = _encode_uri(page["url"])
    response_id = _record_id(page["capture"], "response")
    original = page["original"]

    def build_record(
        kind: str, content_type: str, block: bytes, fields: Mapping[str, str]
    ) -> bytes:
        fields = {
            "WARC-Type": kind,
            "WARC-Record-ID": _record_id(page["capture"], kind),
            "WARC-Date": date,
            "WARC-Target-URI": uri,
            **fields,
            "Content-Type": content_type,
            "Content-Length": len(block),
        }
        header = "".join(
            f"{name}: {value}\r\n" for name, value in fields.items()
        ).encode()
        return zlib.compress(
            b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header, block), _GZIP_LEVEL, wbits=31
        )

    host, target = re.match(
        r"(?:[^:/?#]+://(?:[^/?#@]*@)?([^/?#]*))?/?([^#]*)", uri
    ).groups("")
    concurrent_fields = {"WARC-Concurrent-To": response_id}
    request = f"GET /{target} HTTP/1.1\r\nHost: {host}\r\n\r\n".encode()
    yield build_record(
        "request", "application/http;msgtype=request", request, concurrent_fields
    )

    http_header = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    http_header %= len(page["payload"])
    warc_fields = {
        "WARC-Payload-Digest": "sha1:"
        + b32encode(bytes.fromhex(page["digest"])).decode()
    }
    if original and original["capture"] != page["capture"]:
        warc_fields |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(original["capture"], "response"),
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
        yield build_record(
            "revisit", "application/http;msgtype=response", http_header, warc_fields
        )
    else:
        yield build_record(
            "response",
            "application/http;msgtype=response",
            http_header + page["payload"],
            warc_fields,
        )

    metadata = (
        "" if page["page_id"] is None else f"{PAGE_ID_FIELD}: {page['page_id']}\r\n"
    )
    yield build_record(
        "metadata", _WARC_FIELDS_CONTENT_TYPE, metadata.encode(), concurrent_fields
    )


def _encode_uri(url: str) -> str:
    return quote(url, safe="%/:?#[]@!$&'()*+,;=")


def _record_id(capture_hash: str, kind: str) -> str:
    """Build a version 8 UUID from the capture hash. The variant digit distinguishes the capture's three records."""
    variant = {"request": "9", "metadata": "a"}.get(kind, "8")
    return f"<urn:uuid:{capture_hash[:8]}-{capture_hash[8:12]}-8{capture_hash[13:16]}-{variant}{capture_hash[17:20]}-{capture_hash[20:]}>"


def _split_records(stream: BinaryIO, path: str) -> Iterator[tuple[bytes, bytes]]:
    """Yield the header and content block of each record."""
    for version in filter(bytes.strip, stream):
        lines = []
        while (line := stream.readline()).strip(b"\r\n"):
            lines.append(line)
        header = b"".join(lines)
        length_match = re.search(rb"(?im)^content-length:\s*(\d+)", header)
        if (
            not version.startswith(b"WARC/")
            or not length_match
            or len(block := stream.read(int(length_match[1]))) < int(length_match[1])
        ):
            raise ValueError(f"{path} holds a record that is damaged or cut short.")
        yield header, block


def _parse_record(header: bytes, block: bytes) -> dict:
    warc_fields = _parse_named_fields(header)
    start_line = None
    fields = {}
    payload = block
    content_type = warc_fields.get("content-type", "").lower()
    if content_type.startswith("application/http"):
        http_header, payload = [*re.split(rb"\r?\n\r?\n", block, maxsplit=1), b""][:2]
        start_line, _, lines = http_header.partition(b"\n")
        start_line = start_line.decode(errors="replace").strip()
        fields = _parse_named_fields(lines)
    elif content_type.startswith(_WARC_FIELDS_CONTENT_TYPE):
        fields, payload = _parse_named_fields(block), b""
    return {
        "record_id": warc_fields.get("warc-record-id"),
        "record_type": warc_fields.get("warc-type"),
        "concurrent_to": re.findall(
            "<[^>]*>", warc_fields.get("warc-concurrent-to", "")
        ),
        "refers_to": warc_fields.get("warc-refers-to"),
        "target_uri": warc_fields.get("warc-target-uri"),
        "date": warc_fields.get("warc-date"),
        "stated_digest": warc_fields.get("warc-payload-digest"),
        "start_line": start_line,
        "fields": fields,
        "payload": payload,
    }


def _parse_named_fields(lines: bytes) -> dict[str, str]:
    """Parse ``name: value`` fields, unfolding continuation lines and joining repeated fields with commas."""
    fields: dict[str, str] = {}
    for line in re.sub(
        r"\n[ \t]+", " ", lines.decode(errors="replace").replace("\r\n", "\n")
    ).split("\n"):
        name, colon, value = line.partition(":")
        if colon:
            name, value = name.strip().lower(), value.strip()
            fields[name] = f"{fields[name]}, {value}" if name in fields else value
    return fields
