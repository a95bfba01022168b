"""Tests for WARC round trips and parsing of hand-built archives. All data is synthetic, some deliberately corrupted."""

from __future__ import annotations

import hashlib
import io
import random
import struct

import pytest
import zstandard

from eurotally.llm.warc import read_archives, write_archives
from eurotally.llm.warc_format import read_records
from tests.llm.support import make_df, in_order, generate_text, collect_sorted_tuples

PAGE_SCHEMA = "page_id bigint, url string, html string"
RECORD = (
    b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Record-ID: <urn:x:1>\r\nWARC-Date: 2020-01-02T03:04:05Z\r\n"
    b"Note: two\r\n\tlines\r\nWARC-Block-Digest: sha256:"
    + hashlib.sha256(b"hello").hexdigest().encode()
    + b"\r\n"
    b"Content-Length: 5\r\n\r\nhello\r\n\r\n"
)


def read_record_errors(archive):
    return [record.error for record in read_records(io.BytesIO(archive))]


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_round_trip_preserves_pages_and_deduplicates_payloads(
    request, session, tmp_path
):
    spark = request.getfixturevalue(session)
    rng = random.Random(1)
    duplicate_html = "é" * 500
    small_html = "x" * 999
    large_html = "\r\n\r\n" + generate_text(rng, 100_000)
    responses = [(n, generate_text(rng, 100)) for n in range(100, 300)]
    responses += [
        (9, duplicate_html),
        (9, duplicate_html),
        (1, small_html),
        (2, small_html),
        (3, None),
        (4, ""),
        (None, "a"),
        (5, large_html),
    ]
    revisits = [
        (-7, duplicate_html),
        (8, duplicate_html),
        (8, duplicate_html),
        (None, duplicate_html),
    ]
    rows = [
        (page_id, None if page_id == 3 else "http://a.test/ü x\r\n", html)
        for page_id, html in responses + revisits
    ]
    pages = (
        make_df(spark, rows, PAGE_SCHEMA)
        .selectExpr("*", "1 AS digest", "2 AS payload")
        .coalesce(2)
    )
    output_dir = str(tmp_path / "new archives")
    manifest = write_archives(pages, output_dir, archive_bytes=40_000).collect()

    def make_expected_row(page_id, html, record_type, refers_to):
        payload = (html or "").encode()
        return (
            page_id,
            record_type,
            refers_to,
            len(payload),
            hashlib.sha1(payload).hexdigest(),
            None if refers_to else payload,
        )

    records = read_archives(spark, output_dir)
    columns = (
        "page_id",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
        "payload",
    )
    assert collect_sorted_tuples(records, *columns) == in_order(
        [make_expected_row(*page, "response", None) for page in responses]
        + [make_expected_row(*page, "revisit", 9) for page in revisits]
    )
    actual = records.drop("payload").collect()
    assert {row.refers_to_record for row in actual} - {None} == {
        row.record_id for row in actual if row.page_id == 9
    }
    assert {row.url for row in actual} == {"about:blank", "http://a.test/ü%20x%0D%0A"}
    assert len(manifest) > 2 and sum(row.n_records for row in manifest) == len(rows)
    assert any(
        file.read_bytes().startswith(b"\x5d\x2a\x4d\x18")
        for file in tmp_path.glob("*/*.warc.zst")
    )
    with pytest.raises(FileExistsError):
        write_archives(pages, output_dir)


def test_empty_input_round_trip(spark, tmp_path):
    write_archives(make_df(spark, [], PAGE_SCHEMA), str(tmp_path / "none"))
    assert collect_sorted_tuples(read_archives(spark, str(tmp_path / "none"))) == []


@pytest.mark.parametrize("pack", [bytes, zstandard.compress])
def test_reads_external_archive_with_embedded_dictionary(pack):
    dictionary = zstandard.train_dictionary(
        1024, [RECORD + str(n).encode() for n in range(200)]
    )
    frame_bytes = zstandard.ZstdCompressor(
        dict_data=dictionary, write_content_size=False
    ).compress(RECORD)
    dict_bytes = pack(dictionary.as_bytes())
    dict_frame = struct.pack("<II", 0x184D2A5D, len(dict_bytes)) + dict_bytes
    extension_frame = struct.pack("<II", 0x184D2A50, 2) + b"hi"
    first, second = read_records(
        io.BytesIO(dict_frame + frame_bytes + extension_frame + frame_bytes)
    )
    assert (first.block, first.fields["note"], first.offset) == (
        b"hello",
        "two lines",
        len(dict_frame),
    )
    assert (second.error, second.offset) == (
        None,
        len(dict_frame + frame_bytes + extension_frame),
    )
    assert "ictionary" in read_record_errors(frame_bytes)[0]


@pytest.mark.parametrize(
    ("right", "wrong", "complaint"),
    [
        (b"WARC/1.0", b"WARC/9.9", "no WARC"),
        (b"Length: 5", b"Length: 4", "Content-Length is 4"),
        (b"Length: 5", b"Length: -5", "no number"),
        (b"warc-type", b"other", "lacks warc-type"),
        (b"Note:", b"Note", "no field"),
        (b"2020-01-02T", b"yesterday", "no date"),
        (b"hello\r\n\r\n", b"hello", "blank line"),
        (b"hello\r\n\r\n", b"hello\r\n\r\n" + RECORD, "Content-Length is 5"),
        (b"hello", b"jello", "digest"),
    ],
)
def test_reports_invalid_record_and_continues_reading(right, wrong, complaint):
    first_error, second_error = read_record_errors(
        zstandard.compress(RECORD.replace(right, wrong)) + zstandard.compress(RECORD)
    )
    assert complaint in first_error and second_error is None


def test_reports_corrupted_and_truncated_frames():
    valid_frame = zstandard.ZstdCompressor(write_checksum=True).compress(RECORD)
    corrupted_frame = valid_frame[:-1] + bytes([valid_frame[-1] ^ 1])
    checksum_error, valid_frame_error, truncation_error = read_record_errors(
        corrupted_frame + valid_frame + valid_frame[:-9]
    )
    assert (
        "checksum" in checksum_error
        and valid_frame_error is None
        and "ends inside" in truncation_error
    )
    assert read_record_errors(valid_frame + b"not a frame") == [
        None,
        "no Zstandard frame starts here",
    ]
    assert read_record_errors(b"") == []
