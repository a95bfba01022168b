"""Detect benchmark contamination in documents in a single scan with an Aho-Corasick automaton."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, arrow_udf, col, explode

from eurotally.llm.automaton import TEXT_SEPARATOR, Automaton, build_automaton
from eurotally.llm.frames import unpack_row_struct, pack_row_struct
from eurotally.llm.words import (
    PackedTexts,
    WordSpans,
    ascii_lower,
    lengths_to_offsets,
    find_words,
    to_list_array,
    concat_ranges,
    slices,
    pack_utf8,
)

_CONTAMINATION_SCHEMA = """n_words bigint, n_hit bigint, item_ids array<string>,
    spans array<struct<start: bigint, end: bigint, first_word: bigint, n_words: bigint>>"""


class _BenchmarkIndex(NamedTuple):
    """The benchmark vocabulary, sorted item IDs and an inverted index from automaton patterns to items."""

    vocabulary: pa.Array
    ids: pa.Array
    holders: np.ndarray
    holder_bounds: np.ndarray


def find_contamination(
    docs_df: DataFrame,
    benchmark_df: DataFrame,
    item_columns: Sequence[str] = ("text",),
    window: int = 10,
    max_benchmark_bytes: int = 2**28,
) -> DataFrame:
    """Add ``n_words, n_hit, item_ids, spans`` to ``docs_df``, replacing existing columns with those names.

    A word is a run of ASCII alphanumeric or non-ASCII characters, with A-Z lowercased. A window is
    ``window`` consecutive words of a benchmark item, or the whole item if it is shorter. A word
    anywhere in ``text`` is a hit if it is part of a matching window. ``item_ids`` lists the items
    with a matching window, as sorted strings. ``spans`` lists the runs of consecutive hits: ``start``
    and ``end`` character offsets in the original text, ``first_word`` and ``n_words``.

    Null text in either table has no words, and text is never truncated. Duplicate items count once.
    Items with a null ID produce hits but are not listed. Rows are processed independently, without
    a shuffle, so duplicate rows get identical results. An empty benchmark produces no hits, and
    empty input produces empty output.

    Args:
        benchmark_df: The benchmark items, with an ``item_id`` column.
        item_columns: The text columns of an item, such as question and answer. Windows never span columns.
        max_benchmark_bytes: Larger benchmarks are rejected before the automaton is built, because every
            worker holds it in memory at about 35 bytes per benchmark word.
    """
    compiled = _compile_benchmark(
        _collect_benchmark_items(benchmark_df, item_columns, max_benchmark_bytes),
        window,
    )
    benchmark_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        [tuple(part) for part in compiled]
    )

    def scan(texts: pa.Array) -> pa.Array:
        automaton = Automaton(*benchmark_broadcast.value[0])
        index = _BenchmarkIndex(*benchmark_broadcast.value[1])
        return pa.concat_arrays(
            [
                _scan_batch(texts[batch_slice], automaton, index)
                for batch_slice in slices(texts)
            ]
        )

    # Mark the UDF nondeterministic so that the optimizer does not run it for both a filter and the projection.
    scanned_df = pack_row_struct(
        docs_df,
        found=arrow_udf(scan, _CONTAMINATION_SCHEMA).asNondeterministic()(
            col("text").cast("string")
        ),
    )
    return unpack_row_struct(
        scanned_df.select("row", "found.*"), "n_words", "n_hit", "item_ids", "spans"
    )


def drop_contaminated(
    docs_df: DataFrame, benchmark_df: DataFrame, **options
) -> DataFrame:
    """Return the rows of ``docs_df``, unchanged, for which ``find_contamination`` reports no hits."""
    scanned_df = find_contamination(
        pack_row_struct(docs_df, text=col("text")), benchmark_df, **options
    )
    return unpack_row_struct(scanned_df.filter("n_hit = 0"))


def _collect_benchmark_items(
    benchmark_df: DataFrame, columns: Sequence[str], max_bytes: int
) -> pa.Table:
    texts = explode(array(*(col(column).cast("binary") for column in columns)))
    texts_df = (
        benchmark_df.select(col("item_id").cast("string"), texts.alias("text"))
        .filter("length(text) > 0")
        .distinct()
    )
    size_bytes = texts_df.selectExpr(
        "coalesce(sum(length(text) + coalesce(octet_length(item_id), 0)), 0)"
    ).first()[0]
    if size_bytes > max_bytes:
        raise ValueError(
            f"The benchmark has {size_bytes:,} bytes. Raise max_benchmark_bytes if the workers have room."
        )
    return texts_df.toArrow()


def _compile_benchmark(
    items: pa.Table, window: int
) -> tuple[Automaton, _BenchmarkIndex]:
    texts = items["text"].combine_chunks()
    batches = [
        _tokenize_and_encode(texts[batch_slice]) for batch_slice in slices(texts)
    ]
    word_offsets = lengths_to_offsets(np.concatenate([counts for counts, _ in batches]))
    encoded = (
        pa.chunked_array([words for _, words in batches])
        .unify_dictionaries()
        .combine_chunks()
    )
    automaton, windows = build_automaton(
        np.insert(encoded.indices.to_numpy(), word_offsets, TEXT_SEPARATOR), window
    )
    item_ids = items["item_id"].drop_null().unique().sort()
    item_indices = (
        pc.index_in(items["item_id"], item_ids)
        .fill_null(-1)
        .to_numpy()
        .take(_text_indices_at(windows.places, word_offsets))
    )
    has_id = item_indices >= 0
    item_indices, offsets = _distinct_by_group(
        windows.patterns[has_id], item_indices[has_id], len(automaton.lengths)
    )
    return automaton, _BenchmarkIndex(
        encoded.dictionary, item_ids, item_indices, offsets
    )


def _tokenize_normalized(texts: PackedTexts) -> tuple[WordSpans, pa.Array]:
    lowercased = ascii_lower(texts)
    code_units = lowercased.units
    is_digit = (code_units >= ord("0")) & (code_units <= ord("9"))
    is_letter = (code_units >= ord("a")) & (code_units <= ord("z"))
    return find_words(lowercased, is_digit | is_letter | (code_units >= 0x80))


def _tokenize_and_encode(texts: pa.Array) -> tuple[np.ndarray, pa.DictionaryArray]:
    word_spans, tokens = _tokenize_normalized(pack_utf8(texts))
    return np.diff(word_spans.bounds), tokens.dictionary_encode()


def _text_indices_at(positions: np.ndarray, word_offsets: np.ndarray) -> np.ndarray:
    """Return the text index for each position in a word array with a ``TEXT_SEPARATOR`` around each text."""
    return np.searchsorted(word_offsets + np.arange(len(word_offsets)), positions) - 1


def _distinct_by_group(
    group_ids: np.ndarray, values: np.ndarray, n_groups: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each group's sorted distinct values as one flat array, along with the group offsets."""
    pairs = np.sort(group_ids.astype(np.int64) << 32 | values)
    pairs = pairs[np.diff(pairs, prepend=-1) > 0]
    return pairs.astype(np.int32), lengths_to_offsets(
        np.bincount(pairs >> 32, minlength=n_groups)
    ).astype(np.int32)


def _scan_batch(
    texts: pa.Array, automaton: Automaton, index: _BenchmarkIndex
) -> pa.Array:
    packed_texts = pack_utf8(texts)
    word_spans, tokens = _tokenize_normalized(packed_texts)
    word_ids = np.insert(
        pc.index_in(tokens, index.vocabulary).fill_null(TEXT_SEPARATOR).to_numpy(),
        word_spans.bounds,
        TEXT_SEPARATOR,
    )
    positions, patterns = automaton.search(word_ids)

    start_counts = np.bincount(
        positions + 1 - automaton.lengths.take(patterns), minlength=len(word_ids)
    )
    is_hit = (
        np.cumsum(start_counts - np.bincount(positions + 1, minlength=len(word_ids)))
        > 0
    )
    starts, ends = (np.flatnonzero(np.diff(is_hit)) + 1).reshape(-1, 2).T
    row_indices = _text_indices_at(starts, word_spans.bounds)
    span_offsets = np.searchsorted(row_indices, np.arange(len(texts) + 1))
    return pa.StructArray.from_arrays(
        [
            np.diff(word_spans.bounds),
            np.diff(lengths_to_offsets(ends - starts)[span_offsets]),
            _matched_item_ids(
                _text_indices_at(positions, word_spans.bounds),
                patterns,
                len(texts),
                index,
            ),
            to_list_array(
                _build_char_spans(
                    packed_texts,
                    word_spans,
                    row_indices,
                    starts - row_indices - 1,
                    ends - starts,
                ),
                span_offsets,
            ),
        ],
        ["n_words", "n_hit", "item_ids", "spans"],
    )


def _matched_item_ids(
    row_indices: np.ndarray, patterns: np.ndarray, n_rows: int, index: _BenchmarkIndex
) -> pa.Array:
    patterns, offsets = _distinct_by_group(row_indices, patterns, n_rows)
    starts = index.holder_bounds.take(patterns)
    counts = index.holder_bounds.take(patterns + 1) - starts
    row_indices = np.repeat(
        np.arange(n_rows), np.diff(lengths_to_offsets(counts)[offsets])
    )
    item_indices, offsets = _distinct_by_group(
        row_indices, index.holders.take(concat_ranges(starts, counts)), n_rows
    )
    return to_list_array(index.ids.take(item_indices), offsets)


def _build_char_spans(
    texts: PackedTexts,
    word_spans: WordSpans,
    row_indices: np.ndarray,
    first_words: np.ndarray,
    word_counts: np.ndarray,
) -> pa.Array:
    """Build a span for each run of words, converting byte offsets to character offsets within its text."""
    continuation_offsets = np.flatnonzero(texts.units & 0xC0 == 0x80)
    byte_offsets = np.stack(
        [
            texts.bounds[row_indices],
            word_spans.starts[first_words],
            word_spans.ends[first_words + word_counts - 1],
        ]
    )
    text_starts, starts, ends = byte_offsets - np.searchsorted(
        continuation_offsets, byte_offsets
    )
    columns = [
        starts - text_starts,
        ends - text_starts,
        first_words - word_spans.bounds[row_indices],
        word_counts,
    ]
    return pa.StructArray.from_arrays(
        columns, ["start", "end", "first_word", "n_words"]
    )
