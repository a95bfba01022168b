"""Write web pages to Zstandard-compressed WARC archives and read them back."""

from __future__ import annotations

import hashlib
import re
import uuid
from collections.abc import Callable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, count
from typing import TypeVar
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from eurotally.llm.shards import (
    list_shards,
    create_output_dir,
    open_shard,
    publishing,
    shard_path,
)
from eurotally.llm.warc_format import (
    InvalidRecordError,
    Record,
    check_digest,
    format_record,
    format_sha1_digest,
    parse_digest,
    read_records,
    start_archive,
)
from eurotally.llm.words import SLICE_BYTES, slices
from eurotally.operators.grouping import summarize
from eurotally.operators.skew import skew_join
from eurotally.sources.scratch import stage_to_parquet

_SUFFIX = ".warc.zst"
_SAME_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_DICTIONARY_SAMPLE_BYTES = 2**20
_UNSAFE_URI_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7F]")
_CONTENT_LENGTH_PATTERN = re.compile(
    rb"^content-length:[ \t]*(\d{1,18})[ \t]*\r?$", re.IGNORECASE | re.MULTILINE
)
_PAGE_ID_PATTERN = re.compile(r"-?[0-9]{1,19}")

_RECORD_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_type": pa.string(),
        "record_id": pa.string(),
        "date": pa.string(),
        "url": pa.string(),
        "page_id": pa.int64(),
        "refers_to": pa.int64(),
        "refers_to_record": pa.string(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
        "error": pa.string(),
    }
)

Item = TypeVar("Item")


def write_archives(
    pages_df: DataFrame,
    folder: str,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    archive_bytes: int = 2**30,
    level: int = 3,
) -> DataFrame:
    """Write one record per ``page_id, url, html`` row to the empty ``folder`` and return ``path, n_records``.

    The payload is the UTF-8 encoded HTML, or empty if the HTML is null. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the largest ID is stored as a response record
    and the others as revisit records that refer to it. Null IDs sort lowest, and rows tied on the largest
    ID are all stored as responses. A null URL is written as ``about:blank``; spaces and control characters
    in a URL are percent-encoded. Other columns are ignored, and empty input produces no files.

    Pages are never split across records, so each page must fit in a task's memory.

    Args:
        captured_at: Capture timestamp for every record. Defaults to the current time.
        archive_bytes: File size at which a task rolls over to a new archive.
    """
    payloads_df = pages_df.selectExpr(
        "CAST(page_id AS bigint) AS page_id",
        "make_valid_utf8(coalesce(url, 'about:blank')) AS url",
        "CAST(coalesce(html, '') AS binary) AS payload",
    ).selectExpr(
        "*", "unhex(sha1(payload)) AS digest", "length(payload) AS payload_bytes"
    )
    canonical_pages_df = summarize(
        payloads_df.where(f"payload_bytes >= {min_revisit_bytes}"),
        ["digest"],
        "max(page_id) AS kept_id",
        "max(struct(page_id, url)).url AS kept_url",
        "count(*) AS copies",
    ).where("copies > 1")
    joined_df = skew_join(
        payloads_df,
        stage_to_parquet(canonical_pages_df, "originals"),
        ["digest"],
        "left",
        stored=True,
    )
    write_partition = partial(
        _write_archives,
        folder=create_output_dir(pages_df.sparkSession, folder),
        date=(captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ"),
        archive_bytes=archive_bytes,
        level=level,
    )
    return stage_to_parquet(
        joined_df.drop("copies").mapInArrow(
            write_partition, "path string, n_records bigint"
        ),
        "archives",
    )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the ``.warc.zst`` files in ``folder`` into one row per frame, streaming each file in a single task.

    ``path, offset, length`` locate the frame. ``payload`` is the block without its HTTP header,
    ``payload_bytes`` is its size and ``payload_digest`` is its hex SHA-1. A revisit record has no
    payload and reports the size and digest of the payload it refers to. ``page_id`` and ``refers_to``
    are null in archives written by other tools.

    A record with an invalid checksum, header, length or digest has only its location and an ``error``.
    """
    return list_shards(spark, folder, _SUFFIX).mapInArrow(
        _read_archives, from_arrow_schema(_RECORD_SCHEMA)
    )


def _write_archives(
    batches: Iterator[pa.RecordBatch],
    folder: str,
    date: str,
    archive_bytes: int,
    level: int,
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for row_slice in slices(batch["payload"])
        for page in batch[row_slice].to_pylist()
    )
    records = (_page_to_record(page, date) for page in pages)
    for shard_index in count():
        samples = _take_until_size(
            records, len, min(_DICTIONARY_SAMPLE_BYTES, archive_bytes)
        )
        if not samples:
            return
        path = shard_path(folder, shard_index, _SUFFIX)
        bytes_written = 0
        n_records = 0
        with publishing(path) as file:
            compressor = start_archive(file, samples, level)
            for n_records, record in enumerate(chain(samples, records), 1):
                bytes_written += file.write(compressor.compress(record))
                if bytes_written >= archive_bytes and n_records >= len(samples):
                    break
        yield pa.RecordBatch.from_pylist([{"path": path, "n_records": n_records}])


def _page_to_record(page: dict, date: str) -> bytes:
    page_id = page["page_id"]
    canonical_id = page["kept_id"]
    digest = page["digest"]
    is_revisit = canonical_id is not None and canonical_id != page_id
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, page["url"], digest),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_uri(page["url"]),
        "WARC-Payload-Digest": format_sha1_digest(digest),
        "Content-Type": "application/http;msgtype=response",
    }
    if page_id is not None:
        fields["Page-ID"] = page_id
    if is_revisit:
        fields |= {
            "WARC-Profile": _SAME_PAYLOAD_PROFILE,
            "WARC-Refers-To": _record_id(canonical_id, page["kept_url"], digest),
            "WARC-Refers-To-Target-URI": _escape_uri(page["kept_url"]),
            "WARC-Refers-To-Date": date,
            "Refers-To-Page-ID": canonical_id,
        }
    http_header_template = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    return format_record(
        fields,
        http_header_template % page["payload_bytes"]
        + (b"" if is_revisit else page["payload"]),
    )


def _record_id(page_id: int | None, url: str, digest: bytes) -> str:
    """Build a deterministic record ID, so a revisit written by another task can reference its response."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{url} {page_id} {digest.hex()}').urn}>"


def _escape_uri(url: str) -> str:
    return _UNSAFE_URI_CHAR_PATTERN.sub(lambda match: quote(match[0]), url)


def _read_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        with open_shard(path) as file:
            rows = (_record_to_row(path, record) for record in read_records(file))
            while chunk := _take_until_size(
                rows, lambda row: 1000 + len(row.get("payload") or b""), SLICE_BYTES
            ):
                yield pa.RecordBatch.from_pylist(chunk, _RECORD_SCHEMA)


def _record_to_row(path: str, record: Record) -> dict:
    location = {"path": path, "offset": record.offset, "length": record.length}
    try:
        return location | (
            {"error": record.error}
            if record.error
            else _extract_record_columns(record.fields, record.block)
        )
    except InvalidRecordError as error:
        return location | {"error": str(error)}


def _extract_record_columns(fields: dict[str, str], block: bytes) -> dict:
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    http_header, _, payload = (
        block.partition(b"\r\n\r\n") if is_http else (b"", b"", block)
    )
    declared_digest = fields.get("warc-payload-digest", "")
    if fields["warc-type"] == "revisit":
        length_match = _CONTENT_LENGTH_PATTERN.search(http_header)
        algorithm, value = parse_digest(declared_digest) or (None, None)
        payload = None
        size = int(length_match[1]) if length_match else None
        digest = value.hex() if algorithm == "sha1" else None
    else:
        if "warc-truncated" not in fields and b"chunked" not in http_header:
            check_digest(declared_digest, payload, "payload")
        size = len(payload)
        digest = hashlib.sha1(payload).hexdigest()
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "date": fields["warc-date"],
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_page_id(fields.get("page-id")),
        "refers_to": _parse_page_id(fields.get("refers-to-page-id")),
        "refers_to_record": fields.get("warc-refers-to"),
        "payload_bytes": size,
        "payload_digest": digest,
        "payload": payload,
    }


def _parse_page_id(value: str | None) -> int | None:
    return (
        int(value)
        if value
        and _PAGE_ID_PATTERN.fullmatch(value)
        and -(2**63) <= int(value) < 2**63
        else None
    )


def _take_until_size(
    items: Iterator[Item], size_of: Callable[[Item], int], limit: int
) -> list[Item]:
    """Consume items until their total size reaches ``limit``, including the item that reaches it."""
    chunk, total_size = [], 0
    for item in items:
        chunk.append(item)
        total_size += size_of(item)
        if total_size >= limit:
            break
    return chunk
