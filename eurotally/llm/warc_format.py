"""Serialize and parse WARC 1.1 records in a Zstandard archive.

An archive may start with a skippable frame containing its dictionary, either raw or compressed.
Each record is a separate Zstandard frame, so one corrupt record need not make the others unreadable.
"""

from __future__ import annotations

import base64
import hashlib
import re
import struct
from collections.abc import Iterator, Mapping, Sequence
from typing import BinaryIO, NamedTuple

import zstandard

_FRAME_MAGIC = 0xFD2FB528
_SKIPPABLE_MAGICS = range(0x184D2A50, 0x184D2A60)
_DICTIONARY_MAGIC = 0x184D2A5D
_RUN_LENGTH_BLOCK = 1
_DICTIONARY_BYTES = 64 * 2**10
_MIN_SAMPLES = 16
_MIN_SAMPLE_BYTES = 8 * 2**10

_BLANK_LINE = b"\r\n\r\n"
_VERSIONS = ("WARC/1.0", "WARC/1.1")
_REQUIRED_FIELDS = ("warc-type", "warc-record-id", "warc-date", "content-length")
_FIELD_PATTERN = re.compile(r"([!-9;-~]+):[ \t]*(.*)", re.DOTALL)
_LINE_FOLD_PATTERN = re.compile(r"\r\n[ \t]+")
_DATE_PATTERN = re.compile(r"\d{4}(-\d\d(-\d\d(T\d\d:\d\d(:\d\d(\.\d{1,9})?)?Z)?)?)?")
_DIGEST_ALGORITHMS = ("md5", "sha1", "sha256", "sha512")


class InvalidRecordError(ValueError):
    """Raised when a frame or record is malformed."""


class Record(NamedTuple):
    """One archive frame: its header fields (keyed by lowercase name) and content block, or an error message."""

    offset: int
    length: int
    fields: dict[str, str]
    block: bytes
    error: str | None = None


def format_record(fields: Mapping[str, str], block: bytes) -> bytes:
    """Serialize a record, adding the length and digest of ``block`` to the header ``fields``."""
    fields = {
        **fields,
        "WARC-Block-Digest": format_sha1_digest(hashlib.sha1(block).digest()),
        "Content-Length": len(block),
    }
    header = "\r\n".join(
        [_VERSIONS[-1], *(f"{name}: {value}" for name, value in fields.items())]
    )
    return b"".join([header.encode(), _BLANK_LINE, block, _BLANK_LINE])


def format_sha1_digest(digest: bytes) -> str:
    """Format a SHA-1 digest as a ``sha1:<base32>`` header value."""
    return f"sha1:{base64.b32encode(digest).decode()}"


def parse_digest(labelled_digest: str) -> tuple[str, bytes] | None:
    """Parse a base32 or hex digest into its algorithm and value. Return None for an unknown algorithm."""
    label, _, value = labelled_digest.partition(":")
    algorithm = label.lower().replace("-", "")
    if algorithm not in _DIGEST_ALGORITHMS:
        return None
    value = value.rstrip("=")
    try:
        if len(value) == 2 * hashlib.new(algorithm).digest_size:
            return algorithm, bytes.fromhex(value)
        return algorithm, base64.b32decode(
            value + "=" * (-len(value) % 8), casefold=True
        )
    except ValueError as error:
        raise InvalidRecordError(f"unreadable digest {labelled_digest!r}") from error


def check_digest(labelled_digest: str | None, data: bytes, part_name: str) -> None:
    """Raise if ``data`` does not match the digest. Missing digests and unknown algorithms are skipped."""
    expected = parse_digest(labelled_digest or "")
    if expected and hashlib.new(expected[0], data).digest() != expected[1]:
        raise InvalidRecordError(f"the {part_name} fails its digest")


def start_archive(
    file: BinaryIO, samples: Sequence[bytes], level: int
) -> zstandard.ZstdCompressor:
    """Train and write a dictionary if there is enough sample data, then return the record compressor."""
    dictionary = None
    sample_bytes = sum(map(len, samples))
    if len(samples) >= _MIN_SAMPLES and sample_bytes >= _MIN_SAMPLE_BYTES:
        dict_size = min(_DICTIONARY_BYTES, sample_bytes // 8)
        dictionary = zstandard.train_dictionary(
            dict_size, list(samples), k=256, d=8, split_point=1.0, level=level
        )
        compressed_dict = zstandard.compress(dictionary.as_bytes(), level)
        file.write(
            struct.pack("<II", _DICTIONARY_MAGIC, len(compressed_dict))
            + compressed_dict
        )
    return zstandard.ZstdCompressor(level, dict_data=dictionary, write_checksum=True)


def read_records(file: BinaryIO) -> Iterator[Record]:
    """Yield every record in an archive. If the next frame cannot be read, yield a final error record and stop."""
    decompressor = zstandard.ZstdDecompressor()
    offset = 0
    try:
        while magic := file.read(4):
            magic_number = int.from_bytes(magic, "little")
            if magic_number == _FRAME_MAGIC:
                frame = _read_frame(file, magic)
                yield _decode_frame(frame, offset, decompressor)
                offset += len(frame)
            elif magic_number in _SKIPPABLE_MAGICS:
                content = _read_exactly(
                    file, int.from_bytes(_read_exactly(file, 4), "little")
                )
                if magic_number == _DICTIONARY_MAGIC and offset == 0:
                    decompressor = zstandard.ZstdDecompressor(_load_dictionary(content))
                offset += 8 + len(content)
            else:
                raise InvalidRecordError("no Zstandard frame starts here")
    except (InvalidRecordError, zstandard.ZstdError) as error:
        yield Record(offset, 0, {}, b"", str(error))


def _load_dictionary(content: bytes) -> zstandard.ZstdCompressionDict:
    if content.startswith(zstandard.FRAME_HEADER):
        content = zstandard.ZstdDecompressor().decompressobj().decompress(content)
    return zstandard.ZstdCompressionDict(content)


def _read_frame(file: BinaryIO, magic: bytes) -> bytes:
    """Read one frame block by block, since only the block headers store a compressed size."""
    header = magic + _read_exactly(file, 1)
    header += _read_exactly(file, zstandard.frame_header_size(header) - len(header))
    parts, is_last = [header], False
    while not is_last:
        block_header = _read_exactly(file, 3)
        header_bits = int.from_bytes(block_header, "little")
        is_last = header_bits & 1
        block_type = header_bits >> 1 & 3
        block_size = header_bits >> 3
        parts += [
            block_header,
            _read_exactly(file, 1 if block_type == _RUN_LENGTH_BLOCK else block_size),
        ]
    if zstandard.get_frame_parameters(header).has_checksum:
        parts.append(_read_exactly(file, 4))
    return b"".join(parts)


def _read_exactly(file: BinaryIO, size: int) -> bytes:
    data = file.read(size)
    if len(data) < size:
        raise InvalidRecordError("the archive ends inside a frame")
    return data


def _decode_frame(
    frame: bytes, offset: int, decompressor: zstandard.ZstdDecompressor
) -> Record:
    try:
        return Record(
            offset,
            len(frame),
            *_parse_record(decompressor.decompressobj().decompress(frame)),
        )
    except (InvalidRecordError, zstandard.ZstdError) as error:
        return Record(offset, len(frame), {}, b"", str(error))


def _parse_record(data: bytes) -> tuple[dict[str, str], bytes]:
    header_end = data.find(_BLANK_LINE)
    version, *lines = _LINE_FOLD_PATTERN.sub(
        " ", data[: max(header_end, 0)].decode(errors="replace")
    ).split("\r\n")
    if version not in _VERSIONS:
        raise InvalidRecordError("the frame holds no WARC 1.0 or 1.1 header")
    matches = [_FIELD_PATTERN.fullmatch(line) for line in lines]
    if not all(matches):
        raise InvalidRecordError("a header line is no field")
    fields = {match[1].lower(): match[2].rstrip(" \t") for match in matches}
    if missing := [name for name in _REQUIRED_FIELDS if name not in fields]:
        raise InvalidRecordError(f"the header lacks {', '.join(missing)}")
    if not _DATE_PATTERN.fullmatch(fields["warc-date"]):
        raise InvalidRecordError("WARC-Date is no date")

    block_start = header_end + len(_BLANK_LINE)
    block_end = len(data) - len(_BLANK_LINE)
    if block_end < block_start or not data.endswith(_BLANK_LINE):
        raise InvalidRecordError("the record doesn't end in a blank line")
    if not re.fullmatch(r"[0-9]{1,19}", fields["content-length"]):
        raise InvalidRecordError("Content-Length is no number")
    block = data[block_start:block_end]
    if int(fields["content-length"]) != len(block):
        raise InvalidRecordError(
            f"Content-Length is {fields['content-length']}, but the block has {len(block)} bytes"
        )
    check_digest(fields.get("warc-block-digest"), block, "block")
    return fields, block
