"""The language identification model: character n-gram log-odds, common n-grams and scripts for each language."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from eurotally.functions.text import literal
from eurotally.llm.scripts import SCRIPTS, ScriptWords, split_words_by_script
from eurotally.llm.words import lengths_to_offsets, concat_ranges, slices
from eurotally.operators.grouping import summarize

MAX_NGRAM_LENGTH = 4
# Log-odds are quantized to one byte with this step size.
SCORE_STEP = 1 / 16

_NGRAM_BITS = 18
_TABLE_BITS = 27
_TRAINING_TASKS = 12
# An n-gram unseen in a language gets this fraction of its mean probability across languages.
_SMOOTHING = 0.02
# A language is a candidate for a script if its usage exceeds this fraction of the highest usage by any language.
_MIN_SCRIPT_SHARE = 0.1
# A language's common n-grams are its most frequent maximum-length n-grams, covering this fraction of occurrences.
_COMMON_NGRAM_COVERAGE = 0.99


class LanguageModel(NamedTuple):
    """A trained language identification model. Every array has one row per entry in ``languages``.

    Attributes:
        gram_scores: Quantized log-odds per n-gram bucket, relative to a language in which the bucket is unseen.
        writes_script: Whether the language is a candidate for each script.
        usual_grams: Bitmap of the buckets that contain the language's common n-grams.
        usual_shares: Expected fraction of maximum-length n-grams in unseen text that are common.
    """

    languages: list[str]
    gram_scores: np.ndarray
    writes_script: np.ndarray
    usual_grams: np.ndarray
    usual_shares: np.ndarray


def fit_language_model(
    labelled_df: DataFrame, texts_per_language: int = 4000
) -> LanguageModel:
    """Train a model on ``text`` and ``lang``, skipping rows where either is null. Duplicate texts count once.

    A language with more than ``texts_per_language`` distinct texts is downsampled by hash to about that many
    full texts. Languages whose texts contain no letters are omitted. Each language takes 288 KiB.
    Beyond 512 languages, the number of hash buckets is reduced to keep the model within 144 MiB.
    """
    training_df = labelled_df.selectExpr(
        "CAST(lang AS string) AS lang", "CAST(text AS string) AS text"
    ).dropna()
    text_counts = summarize(
        training_df, ["lang"], "approx_count_distinct(text, 0.02) AS n"
    ).collect()
    n_buckets = 2 ** min(_NGRAM_BITS, _TABLE_BITS - (len(text_counts) - 1).bit_length())
    map_entries = ", ".join(
        f"{literal(lang)}, {texts_per_language / n}D" for lang, n in text_counts
    )
    sample_fraction = expr(f"CAST(map({map_entries}) AS map<string, double>)[lang]")
    sample_df = training_df.filter(
        expr("pmod(hash(text), 1 << 30) / (1 << 30)") < sample_fraction
    ).distinct()
    counts_df = (
        sample_df.repartition(_TRAINING_TASKS)
        .sortWithinPartitions("lang")
        .mapInArrow(
            partial(_count_features, n_buckets=n_buckets),
            "lang string, feature int, n bigint",
        )
    )
    return _build_model_from_counts(
        summarize(counts_df, ["lang", "feature"], "sum(n) AS n").toArrow(), n_buckets
    )


def ngram_buckets(
    words: ScriptWords, n_buckets: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n-gram length, yield the hash buckets of each distinct word's n-grams and the per-word offsets.

    Words are padded with boundary markers. The upper half of the buckets is reserved for maximum-length n-grams.
    """
    letters, offsets = words.vocabulary
    lengths, half = np.diff(offsets), n_buckets // 2
    padded_offsets = lengths_to_offsets(lengths + MAX_NGRAM_LENGTH)
    padded = np.zeros(padded_offsets[-1] + MAX_NGRAM_LENGTH, np.uint64)
    padded[concat_ranges(padded_offsets[:-1] + 1, lengths)] = letters
    hash_state = np.ones(padded_offsets[-1], np.uint64)
    for length in range(1, MAX_NGRAM_LENGTH + 1):
        hash_state = (
            hash_state ^ hash_state >> 29 ^ padded[length - 1 :][: len(hash_state)]
        ) * np.uint64(0x9E3779B97F4A7C15)
        counts = lengths if length == 1 else np.maximum(lengths + 3 - length, 1)
        hashes = hash_state.take(
            concat_ranges(padded_offsets[:-1] + (length == 1), counts)
        )
        yield (hashes >> 65 - half.bit_length()).view(np.int64) + half * (
            length == MAX_NGRAM_LENGTH
        ), lengths_to_offsets(counts)


def _count_features(
    batches: Iterator[pa.RecordBatch], n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Count n-gram buckets and scripts per language, from rows sorted by language.

    Script feature ids start at ``n_buckets``.
    """
    lang_batches = (
        (lang.as_py(), batch["text"].filter(pc.equal(batch["lang"], lang)))
        for batch in batches
        for lang in batch["lang"].unique()
    )
    for lang, group in groupby(lang_batches, itemgetter(0)):
        counts = np.zeros(n_buckets + len(SCRIPTS) + 1, np.int64)
        for words in (
            split_words_by_script(texts[chunk])
            for _, texts in group
            for chunk in slices(texts)
        ):
            word_counts = np.bincount(words.codes, minlength=len(words.scripts))
            np.add.at(counts, n_buckets + words.scripts, word_counts * words.n_letters)
            for buckets, offsets in ngram_buckets(words, n_buckets):
                np.add.at(counts, buckets, np.repeat(word_counts, np.diff(offsets)))
        features = np.flatnonzero(counts).astype(np.int32)
        yield pa.record_batch(
            [pa.repeat(lang, len(features)), features, counts[features]],
            ["lang", "feature", "n"],
        )


def _build_model_from_counts(totals: pa.Table, n_buckets: int) -> LanguageModel:
    totals = totals.sort_by("lang")
    encoded_langs = totals["lang"].combine_chunks().dictionary_encode()
    languages = encoded_langs.dictionary.to_pylist()
    offsets = np.searchsorted(
        encoded_langs.indices.to_numpy(), np.arange(len(languages) + 1)
    )
    features = totals["feature"].to_numpy()
    counts = totals["n"].to_numpy()

    def iter_language_counts() -> Iterator[list[np.ndarray]]:
        for rows in map(slice, offsets[:-1], offsets[1:]):
            yield np.split(
                np.bincount(features[rows], counts[rows], n_buckets + len(SCRIPTS) + 1),
                [n_buckets],
            )

    mean_probs = sum(
        ngram_counts / ngram_counts.sum() for ngram_counts, _ in iter_language_counts()
    ) / max(len(languages), 1)
    ngram_scores, common_bitmaps = (
        np.zeros((len(languages), width), np.uint8)
        for width in (n_buckets, n_buckets // 8)
    )
    script_shares = np.zeros((len(languages), len(SCRIPTS) + 1))
    common_rates = np.zeros(len(languages))
    for row, (ngram_counts, script_counts) in enumerate(iter_language_counts()):
        (seen,) = ngram_counts.nonzero()
        odds = ngram_counts[seen] / ngram_counts.sum() / mean_probs[seen]
        ngram_scores[row, seen] = np.minimum(
            np.rint(np.log1p(odds * (1 - _SMOOTHING) / _SMOOTHING) / SCORE_STEP), 255
        )
        common_bitmaps[row, n_buckets // 16 :], common_rates[row] = (
            _find_common_buckets(ngram_counts[n_buckets // 2 :])
        )
        script_shares[row] = script_counts / script_counts.sum()
    writes_script = script_shares > _MIN_SCRIPT_SHARE * script_shares.max(
        axis=0, initial=0
    )
    return LanguageModel(
        languages, ngram_scores, writes_script, common_bitmaps, common_rates
    )


def _find_common_buckets(counts: np.ndarray) -> tuple[np.ndarray, float]:
    """Return a bitmap of the common buckets and their n-gram coverage, excluding each bucket's first occurrence."""
    sorted_counts = np.sort(counts[counts > 0])[::-1]
    is_common = (
        counts
        >= sorted_counts[
            np.searchsorted(
                sorted_counts.cumsum(), _COMMON_NGRAM_COVERAGE * sorted_counts.sum()
            )
        ]
    )
    return (
        np.packbits(is_common, bitorder="little"),
        (counts[is_common] - 1).sum() / sorted_counts.sum(),
    )
