"""Vectorized word tokenization of Arrow text batches, without creating a Python object per word."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Intermediate arrays take about 20 times the size of the text, so tasks process this many bytes at a time.
SLICE_BYTES = 2 * 2**20


class PackedTexts(NamedTuple):
    """Concatenated texts, as bytes or code points. Text ``i`` is ``units[bounds[i]:bounds[i + 1]]``."""

    units: np.ndarray
    bounds: np.ndarray


class WordSpans(NamedTuple):
    """Start and end offsets of words in packed texts. Text ``i`` has words ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def slices(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Return consecutive slices of about ``target_bytes``, never splitting a text. Empty input gives one empty slice."""
    starts = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[:-1]
    split_indices = np.flatnonzero(np.diff(starts // target_bytes)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *split_indices.tolist(), len(texts)])
    )


def pack_utf8(texts: pa.Array) -> PackedTexts:
    """Pack ``texts`` into a byte array with offsets, treating nulls as empty strings."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return PackedTexts(
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def decode_texts(texts: pa.Array) -> list[str]:
    """Decode ``texts`` to Python strings. Nulls become empty, and invalid UTF-8 becomes replacement characters."""
    return [
        text.decode(errors="replace")
        for text in texts.cast(pa.large_binary()).fill_null(b"").to_numpy(False)
    ]


def to_binary_array(units: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of each segment of ``units``."""
    buffers = [
        None,
        pa.py_buffer(offsets * units.itemsize),
        pa.py_buffer(np.ascontiguousarray(units)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array with one list per segment of ``values``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def find_words(
    texts: PackedTexts, char_classes: np.ndarray
) -> tuple[WordSpans, pa.Array]:
    """Return each word's span and bytes. A word is a run of the same nonzero character class within one text."""
    in_word = char_classes.astype(bool, copy=False)
    is_boundary = np.ones(len(char_classes) + 1, bool)
    is_boundary[1:-1] = char_classes[1:] != char_classes[:-1]
    is_boundary[texts.bounds] = True
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    words = to_binary_array(
        np.compress(in_word, texts.units), lengths_to_offsets(ends - starts)
    )
    return WordSpans(starts, ends, np.searchsorted(starts, texts.bounds)), words


def ascii_lower(texts: PackedTexts) -> PackedTexts:
    """Lowercase A-Z, leaving all other bytes unchanged."""
    is_upper = (texts.units >= ord("A")) & (texts.units <= ord("Z"))
    return PackedTexts(
        texts.units + is_upper * np.uint8(ord("a") - ord("A")), texts.bounds
    )
