"""The token file format: a sequence of independently decodable blocks, each containing whole documents.

All numbers are little-endian. Block layout:

    "TOK2" | body length, u64 | CRC-32 of the body, u32 | CRC-32 of the token ids as u32, u32 | body

Body layout:

    document count, u32 | table length, u32 | table | range-coded token ids

The table is a Zstandard frame that stores each document's id (i64), a null flag for that id (u8) and
its token count (u32). The first checksum detects file corruption; the second detects decoder bugs.
"""

from __future__ import annotations

import struct
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

import numpy as np
import pyarrow as pa
import zstandard

from eurotally.llm.range_coder import decode, encode
from eurotally.llm.words import lengths_to_offsets

_MAGIC = b"TOK2"
_BLOCK_HEADER_FORMAT = "<4sQII"
_BODY_HEADER_FORMAT = "<II"
_TABLE_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_ids", "<u4")])


class CorruptBlockError(ValueError):
    """Raised when a block is truncated or fails a checksum."""


class Block(NamedTuple):
    """A batch of tokenized documents. Document ``i`` has the token ids ``ids[bounds[i]:bounds[i + 1]]``."""

    doc_ids: pa.Array
    ids: np.ndarray
    bounds: np.ndarray


def pack_block(block: Block) -> bytes:
    """Serialize a block to bytes."""
    table = np.empty(len(block.doc_ids), _TABLE_ENTRY_DTYPE)
    table["doc_id"] = block.doc_ids.fill_null(0)
    table["is_null"] = block.doc_ids.is_null()
    table["n_ids"] = np.diff(block.bounds)
    compressed_table = zstandard.compress(table.tobytes())
    body = (
        struct.pack(_BODY_HEADER_FORMAT, len(table), len(compressed_table))
        + compressed_table
        + encode(block.ids)
    )
    ids_crc = zlib.crc32(np.ascontiguousarray(block.ids, "<u4"))
    return (
        struct.pack(_BLOCK_HEADER_FORMAT, _MAGIC, len(body), zlib.crc32(body), ids_crc)
        + body
    )


def read_blocks(file: BinaryIO) -> Iterator[Block]:
    """Yield the blocks of a file one at a time, verifying their checksums."""
    header_size = struct.calcsize(_BLOCK_HEADER_FORMAT)
    while header := file.read(header_size):
        if len(header) < header_size or not header.startswith(_MAGIC):
            raise CorruptBlockError("no block starts here")
        _, length, body_crc, ids_crc = struct.unpack(_BLOCK_HEADER_FORMAT, header)
        body = file.read(min(length, 2**31))
        if len(body) != length or zlib.crc32(body) != body_crc:
            raise CorruptBlockError("a block's bytes fail their checksum")
        block = _unpack_body(body)
        if zlib.crc32(block.ids) != ids_crc:
            raise CorruptBlockError("a block's ids fail their checksum")
        yield block


def _unpack_body(body: bytes) -> Block:
    n_docs, table_length = struct.unpack_from(_BODY_HEADER_FORMAT, body)
    table_start = struct.calcsize(_BODY_HEADER_FORMAT)
    table = np.frombuffer(
        zstandard.decompress(body[table_start : table_start + table_length]),
        _TABLE_ENTRY_DTYPE,
        n_docs,
    )
    doc_ids = pa.array(table["doc_id"].copy(), mask=table["is_null"].copy())
    return Block(
        doc_ids,
        decode(body[table_start + table_length :]),
        lengths_to_offsets(table["n_ids"]),
    )
