"""Tokenize Arrow batches of text using a ``tokenizers`` vocabulary file."""

from __future__ import annotations

import codecs
import json
import os
import re
from itertools import chain
from operator import attrgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from eurotally.llm.words import (
    PackedTexts,
    to_binary_array,
    lengths_to_offsets,
    decode_texts,
    concat_ranges,
    pack_utf8,
)

DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# A worker clears its cache of encoded pieces once it exceeds this size.
_MAX_CACHE_BYTES = 64 * 2**20
_HASH_TABLE_BITS = 23
_PIECES_PER_BATCH = 256
_PLAIN_WORD_PATTERN = (
    "^ ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u027f\u0400-\u047f]+$"
)
# A byte-level model maps printable Latin-1 bytes to themselves and all other bytes to characters starting at U+0100.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_ALPHABET = "".join(
    chr(
        0x100 + _NON_PRINTABLE_BYTES.index(byte)
        if byte in _NON_PRINTABLE_BYTES
        else byte
    )
    for byte in range(256)
)


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast the vocabulary file at ``path``, defaulting to the byte-level one in ``$TOKENIZER_DIR``."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    return spark.sparkContext.broadcast({"json": file.read_text(encoding="utf-8")})


def get_worker_tokenizer(vocabulary: Broadcast, plain: bool = False) -> BatchTokenizer:
    """Return the tokenizer for ``vocabulary``, cached on the worker's broadcast value for reuse by later tasks."""
    cache = vocabulary.value
    key = "plain tokenizer" if plain else "tokenizer"
    if key not in cache:
        cache[key] = BatchTokenizer(cache["json"], plain)
    return cache[key]


class BatchTokenizer:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, without truncation or padding.

    A standard byte-level tokenizer never merges across word boundaries, so texts are split there
    and each distinct piece is encoded only once, which is several times faster. Any other tokenizer
    falls back to encoding whole texts.

    Args:
        plain: Encode text that matches a special token as ordinary text instead of emitting that token's id.
    """

    def __init__(self, vocabulary: str, plain: bool = False) -> None:
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._tokenizer.encode_special_tokens = plain
        self._model = self._tokenizer.model
        self._piecewise = _splits_at_word_ends(self._tokenizer)
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of ``texts`` as one flat array, with per-text offsets. Nulls are treated as empty."""
        if not self._piecewise:
            return self._encode_texts(texts)
        packed_texts = pack_utf8(texts)
        boundaries = _find_word_boundaries(packed_texts)
        pieces = to_binary_array(packed_texts.units, boundaries).dictionary_encode()
        slots = self._slots_of(pieces.dictionary)
        packed_ids = pack_utf8(self._ids.values().take(slots).take(pieces.indices))
        return (
            packed_ids.units.view(np.uint32),
            packed_ids.bounds[np.searchsorted(boundaries, packed_texts.bounds)] // 4,
        )

    def _forget(self) -> None:
        """Reset the cache. Each slot holds a piece and its ids; the table maps a hash to its latest piece's slot."""
        self._table = np.zeros(2**_HASH_TABLE_BITS, np.int32)
        self._pieces, self._ids = _ByteStringPool(), _ByteStringPool()

    def _slots_of(self, unique_pieces: pa.Array) -> np.ndarray:
        """Return the cache slot of each piece, encoding and caching any misses."""
        if self._pieces.n_bytes() + self._ids.n_bytes() > _MAX_CACHE_BYTES:
            self._forget()
        hashes = _hash_pieces(pack_utf8(unique_pieces))
        slots = self._table.take(hashes)
        miss_indices = np.flatnonzero(
            pc.not_equal(self._pieces.values().take(slots), unique_pieces)
        )
        uncached = unique_pieces.take(miss_indices)
        is_plain_word = pc.match_substring_regex(
            uncached.view(pa.large_string()), _PLAIN_WORD_PATTERN
        ).to_numpy(zero_copy_only=False)
        for mask, encode in (
            (is_plain_word, self._encode_words),
            (~is_plain_word, self._encode_texts),
        ):
            pieces = uncached.filter(mask)
            self._ids.extend(*encode(pieces))
            slots[miss_indices[mask]] = self._pieces.extend(*pack_utf8(pieces))
        self._table[hashes[miss_indices]] = slots[miss_indices]
        return slots

    def _encode_texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        encodings = self._tokenizer.encode_batch_fast(
            decode_texts(texts), add_special_tokens=False
        )
        ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.uint32
        )
        return ids, lengths_to_offsets([len(encoding) for encoding in encodings])

    def _encode_words(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Map plain words to the byte-level alphabet and call the model directly, as they need no pre-tokenization."""
        words = pieces.to_numpy(zero_copy_only=False)
        ids = []
        lengths = []
        for start in range(0, len(words), _PIECES_PER_BATCH):
            mapped_text, _ = codecs.charmap_decode(
                b",".join(words[start : start + _PIECES_PER_BATCH]), "strict", _ALPHABET
            )
            tokens = list(map(self._model.tokenize, mapped_text.split(",")))
            lengths += map(len, tokens)
            ids += map(attrgetter("id"), chain.from_iterable(tokens))
        return np.array(ids, np.uint32), lengths_to_offsets(lengths)


class _ByteStringPool:
    """An append-only list of byte strings with no per-item Python objects. Index 0 is the empty string."""

    def __init__(self) -> None:
        self._bytes = np.empty(0, np.uint8)
        self._bounds = np.zeros(2, np.int64)
        self._count = 1

    def extend(self, units: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Append each segment of ``units`` as a byte string and return the new indices."""
        first_index = self._count
        used_bytes = self._bounds[self._count]
        self._bytes = _write_with_resize(self._bytes, used_bytes, units.view(np.uint8))
        self._bounds = _write_with_resize(
            self._bounds, first_index, used_bytes + offsets * units.itemsize
        )
        self._count += len(offsets) - 1
        return np.arange(first_index, self._count)

    def values(self) -> pa.Array:
        return to_binary_array(self._bytes, self._bounds[: self._count + 1])

    def n_bytes(self) -> int:
        return self._bounds[self._count] + self._bounds.itemsize * self._count


def _write_with_resize(array: np.ndarray, start: int, values: np.ndarray) -> np.ndarray:
    """Return ``array`` with ``values`` written at ``start``, grown to twice the required size if they don't fit."""
    end = start + len(values)
    if end > len(array):
        array, existing = np.empty(2 * end, array.dtype), array[:start]
        array[:start] = existing
    array[start:end] = values
    return array


def _hash_pieces(pieces: PackedTexts) -> np.ndarray:
    """Hash each piece by summing its bytes times fixed random per-position factors. Pieces must be non-empty."""
    lengths = np.diff(pieces.bounds)
    factors = np.random.default_rng(0).integers(2**32, size=64, dtype=np.uint32)
    terms = (
        factors.take(concat_ranges(np.zeros_like(lengths), lengths) & len(factors) - 1)
        * pieces.units
    )
    return (
        np.add.reduceat(terms, pieces.bounds[:-1], dtype=np.uint32)
        >> 32 - _HASH_TABLE_BITS
    )


def _splits_at_word_ends(tokenizer: Tokenizer) -> bool:
    """Return whether text reaches the standard byte-level pre-tokenizer unchanged and no added token can be split."""
    if tokenizer.normalizer is not None or tokenizer.pre_tokenizer is None:
        return False
    config = json.loads(tokenizer.pre_tokenizer.__getstate__())
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    return (
        config["type"] == "ByteLevel"
        and config["use_regex"]
        and not config["add_prefix_space"]
        and not any(
            token.lstrip or token.rstrip or token.single_word for token in added_tokens
        )
        and all(re.fullmatch(r"<[^\s,.]+>", token.content) for token in added_tokens)
    )


def _find_word_boundaries(texts: PackedTexts) -> np.ndarray:
    """Return offsets where the byte-level pre-tokenizer is guaranteed to split, including text boundaries.

    Splits fall before a space or line feed that follows a visible character, after such a line feed if
    a letter follows, and before a comma or full stop that follows a letter. Only ASCII and two-byte
    letters are recognised; a missed boundary only results in a longer piece.
    """
    units = texts.units
    lowered = units | 0x20
    is_letter = (lowered >= ord("a")) & (lowered <= ord("z"))
    lead, trail = units[:-1], units[1:]
    # Basic Cyrillic, plus Latin letters from U+00C0 to U+027F excluding the multiplication and division signs.
    is_letter[1:] |= ((lead >= 0xC3) & (lead <= 0xC9) & (trail | 0x20 != 0xB7)) | (
        lead | 1 == 0xD1
    )
    is_visible = is_letter | ((units > 0x20) & (units < 0x7F))
    is_boundary = np.ones(len(units) + 1, bool)
    is_boundary[1:-1] = is_visible[:-1] & ((trail == ord(" ")) | (trail == ord("\n")))
    is_boundary[1:-1] |= is_letter[:-1] & ((trail == ord(",")) | (trail == ord(".")))
    is_boundary[2:-1] |= is_visible[:-2] & (units[1:-1] == ord("\n")) & is_letter[2:]
    is_boundary[texts.bounds] = True
    return np.flatnonzero(is_boundary)
