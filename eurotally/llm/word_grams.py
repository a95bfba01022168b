"""Vectorize texts as sparse vectors of hashed word n-grams.

Texts are tokenized on ASCII whitespace. Each word has three representations: its ASCII-lowercased form; its word
shape, such as ``Aa,`` for "Hello," and ``A!`` for "BUY!!"; and whether it occurred earlier in the text. The last
two generalize to words and languages that are absent from the training data.
"""

from __future__ import annotations

import string

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash

from eurotally.llm.ftrl import SparseRows
from eurotally.llm.words import (
    PackedTexts,
    ascii_lower,
    to_binary_array,
    lengths_to_offsets,
    find_words,
    offsets_to_segment_ids,
    pack_utf8,
)

BIAS = 0

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Maps each byte to its word-shape character. Non-ASCII characters are treated as lowercase letters.
_SHAPE_LOOKUP = np.frombuffer(
    bytes.maketrans(
        (string.ascii_uppercase + string.digits + string.ascii_lowercase).encode()
        + bytes(range(128, 256)),
        b"A" * 26 + b"0" * 10 + b"a" * (26 + 128),
    ),
    np.uint8,
)


def word_grams(texts: pa.Array, max_words: int, bits: int) -> SparseRows:
    """Hash each text's n-grams of 1 to ``max_words`` words into ``2 ** bits`` features.

    A feature's value is the square root of its relative frequency in the text, which L2-normalizes the vector
    and keeps frequent words from dominating. Every text, including nulls, also gets a ``BIAS`` feature of 1.
    """
    text_ids, sequences = _hash_word_sequences(texts)
    packed_keys = [np.arange(len(texts)) << bits | BIAS]
    for word_hashes in sequences:
        ngram_hashes = np.zeros_like(word_hashes)
        for offset in range(min(max_words, len(word_hashes))):
            ngram_hashes = ngram_hashes[: len(word_hashes) - offset]
            ngram_hashes = (
                ngram_hashes ^ ngram_hashes >> 29 ^ word_hashes[offset:]
            ) * _HASH_MULTIPLIER
            start_text_ids = text_ids[: len(ngram_hashes)]
            feature_ids = np.maximum(
                (ngram_hashes >> 64 - bits).view(np.int64), BIAS + 1
            )
            packed_keys.append(
                (start_text_ids << bits | feature_ids)[
                    start_text_ids == text_ids[offset:]
                ]
            )
    packed_keys, counts = np.unique(np.concatenate(packed_keys), return_counts=True)
    row_ids = packed_keys >> bits
    feature_ids = packed_keys & 2**bits - 1
    row_offsets = np.searchsorted(row_ids, np.arange(len(texts) + 1))
    ngram_totals = np.maximum(np.add.reduceat(counts, row_offsets[:-1]) - 1, 1)
    values = np.sqrt(counts / ngram_totals.take(row_ids))
    values[row_offsets[:-1]] = 1
    return SparseRows(feature_ids, values, row_offsets)


def _hash_word_sequences(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each word's text index, and the sequences of word hashes, shape hashes and repeat indicators."""
    packed = pack_utf8(texts)
    spans, words = find_words(
        packed, (packed.units != 0x20) & ((packed.units < 0x09) | (packed.units > 0x0D))
    )
    encoded = words.dictionary_encode()
    text_ids = offsets_to_segment_ids(spans.bounds)
    codes = encoded.indices.to_numpy()
    vocabulary = pack_utf8(encoded.dictionary)
    word_hashes = _hashes(ascii_lower(vocabulary), 1).take(codes)
    shape_hashes = _hashes(_to_word_shapes(vocabulary), 2).take(codes)
    is_repeat = pd.Index(
        word_hashes + text_ids.view(np.uint64) * _HASH_MULTIPLIER
    ).duplicated()
    return text_ids, [word_hashes, shape_hashes, is_repeat + np.uint64(1)]


def _to_word_shapes(words: PackedTexts) -> PackedTexts:
    char_classes = _SHAPE_LOOKUP.take(words.units)
    is_run_start = np.ones(len(char_classes) + 1, bool)
    is_run_start[1:-1] = char_classes[1:] != char_classes[:-1]
    is_run_start[words.bounds] = True
    return PackedTexts(
        char_classes[is_run_start[:-1]],
        lengths_to_offsets(is_run_start[:-1])[words.bounds],
    )


def _hashes(words: PackedTexts, seed: int) -> np.ndarray:
    encoded = to_binary_array(*words).dictionary_encode()
    vocabulary_hashes = (
        xxhash.xxh3_64_intdigest(word, seed)
        for word in encoded.dictionary.to_numpy(False)
    )
    return np.fromiter(vocabulary_hashes, np.uint64).take(encoded.indices.to_numpy())
