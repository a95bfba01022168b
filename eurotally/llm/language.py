"""Document-level and span-level language identification.

A word's script determines its candidate languages, which are scored by naive Bayes over its character
n-grams. Viterbi decoding then labels all words of a text jointly, with a penalty for each language
switch, so that a quoted paragraph is detected but a loanword is not.

This only ranks the trained languages against each other. The predicted language is therefore also tested
against a background model of all other languages, based on how many of the text's n-grams are common in it.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col

from eurotally.llm.frames import unpack_row_struct, pack_row_struct
from eurotally.llm.language_model import (
    MAX_NGRAM_LENGTH,
    SCORE_STEP,
    LanguageModel,
    ngram_buckets,
)
from eurotally.llm.scripts import ScriptWords, split_words_by_script
from eurotally.llm.viterbi import viterbi_decode
from eurotally.llm.words import (
    SLICE_BYTES,
    lengths_to_offsets,
    to_list_array,
    offsets_to_segment_ids,
    concat_ranges,
    slices,
)

UNDETERMINED = "und"

# Floor on a word's score (natural log-odds) for any language that uses the word's script.
_MIN_WORD_SCORE = -6.0
_EXCLUDED_SCORE = -1e4
# Fraction of a language's expected common n-gram rate reached by text in that language (allowing for
# names and codes) and by any other text, respectively.
_OWN_FIT, _BACKGROUND_FIT = 0.75, 0.25
# Prior log-odds that a text is in none of the trained languages.
_BACKGROUND_PRIOR = -5.0

_PREDICTION_SCHEMA = "lang_pred string, score double, spans array<struct<start: bigint, end: bigint, lang: string>>"

NGrams = tuple[np.ndarray, np.ndarray]


def identify_languages(
    docs: DataFrame, model: LanguageModel, switch_penalty: float = 8.0
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``spans`` using only ``text``, replacing columns of those names.

    ``spans`` are ``(start, end, lang)`` in character offsets, from the first to the last letter of each
    single-language run. ``lang_pred`` is the language whose spans contain the most letters, with ties
    broken alphabetically. ``score``, from 0 to 1, is its fraction of the letters times the probability
    that those words are in that language; letters in a script that it doesn't use lower the score.
    A text in an unknown language gets the closest trained language and a score near 0.

    A text that is null or has no letters gets ``und``, 0 and no spans, as does every text if the
    model has no languages. Rows are scored independently, so duplicates get the same result.
    Empty input produces empty output.

    Texts are never truncated. Memory use per language is one byte per word plus a few bytes per
    distinct word. The words of a text are labelled sequentially, at about 100,000 per second.

    Args:
        switch_penalty: Cost of each language switch, in log-odds.
    """
    predictions_df = pack_row_struct(
        docs, found=_predict_language(docs, model, switch_penalty)
    ).select("row", "found.*")
    return unpack_row_struct(predictions_df, "lang_pred", "score", "spans")


def filter_by_language_score(
    docs: DataFrame,
    model: LanguageModel,
    min_score: float = 0.5,
    switch_penalty: float = 8.0,
) -> DataFrame:
    """Keep the rows, unchanged, whose detected language scores at least ``min_score`` (a majority by default)."""
    scored_df = pack_row_struct(
        docs, found=_predict_language(docs, model, switch_penalty)
    )
    return unpack_row_struct(
        scored_df.where(
            (col("found.lang_pred") != UNDETERMINED) & (col("found.score") >= min_score)
        )
    )


def _predict_language(
    docs: DataFrame, model: LanguageModel, switch_penalty: float
) -> Column:
    broadcast_model = docs.sparkSession.sparkContext.broadcast(tuple(model))
    slice_bytes = SLICE_BYTES * 8 // max(len(model.languages), 16)

    def predict(texts: pa.Array) -> pa.Array:
        local_model = LanguageModel(*broadcast_model.value)
        return pa.concat_arrays(
            [
                _predict(texts[chunk], local_model, switch_penalty)
                for chunk in slices(texts, slice_bytes)
            ]
        )

    return arrow_udf(predict, _PREDICTION_SCHEMA)(col("text").cast("string"))


def _word_scores(
    words: ScriptWords, ngrams: list[NGrams], model: LanguageModel
) -> np.ndarray:
    """Return log-odds per language and distinct word, relative to the word's best-scoring language.

    A word in a script that no language uses scores 0 for all of them. Languages are scored one at a time,
    skipping those that use none of the words' scripts.
    """
    is_candidate = model.writes_script.take(words.scripts, axis=1)
    scores = np.zeros(is_candidate.shape, np.float32)
    for language in np.flatnonzero(is_candidate.any(axis=1)):
        for buckets, offsets in ngrams:
            quantized = np.add.reduceat(
                model.gram_scores[language].take(buckets),
                offsets[:-1],
                dtype=np.float32,
            )
            scores[language] += (
                quantized * is_candidate[language] * np.float32(SCORE_STEP)
            )
    scores -= scores.max(axis=0)
    # N-grams of different lengths overlap, so average over the lengths to avoid overcounting evidence.
    scores /= MAX_NGRAM_LENGTH
    np.maximum(scores, _MIN_WORD_SCORE, out=scores)
    scores[is_candidate < is_candidate.any(axis=0)] = _EXCLUDED_SCORE
    return scores


def _background_scores(
    words: ScriptWords, longest_ngrams: NGrams, labels: np.ndarray, model: LanguageModel
) -> np.ndarray:
    """Return each word's log-odds of being in an unknown language rather than its labelled language."""
    pair_codes, pairs = pd.factorize(labels * len(words.scripts) + words.codes)
    (languages, codes), (buckets, offsets) = (
        np.divmod(pairs, max(len(words.scripts), 1)),
        longest_ngrams,
    )
    ngram_counts = np.diff(offsets)[codes]
    pair_buckets = buckets[concat_ranges(offsets[codes], ngram_counts)]
    is_common = (
        model.usual_grams[np.repeat(languages, ngram_counts), pair_buckets >> 3]
        >> (pair_buckets & 7)
        & 1
    )
    n_common = np.diff(lengths_to_offsets(is_common)[lengths_to_offsets(ngram_counts)])
    expected_rates = model.usual_shares[languages]
    rare_log_odds = np.log(
        (1 - _BACKGROUND_FIT * expected_rates) / (1 - _OWN_FIT * expected_rates)
    )
    return (
        n_common * np.log(_BACKGROUND_FIT / _OWN_FIT)
        + (ngram_counts - n_common) * rare_log_odds
    ).take(pair_codes)


def _predict(texts: pa.Array, model: LanguageModel, switch_penalty: float) -> pa.Array:
    n_texts = len(texts)
    if not model.languages:
        default_result = {"lang_pred": UNDETERMINED, "score": 0.0, "spans": []}
        span_type = pa.struct(
            {"start": pa.int64(), "end": pa.int64(), "lang": pa.string()}
        )
        result_type = pa.struct(
            {
                "lang_pred": pa.string(),
                "score": pa.float64(),
                "spans": pa.list_(span_type),
            }
        )
        return pa.array([default_result] * n_texts, result_type)

    words = split_words_by_script(texts)
    n_languages = len(model.languages)
    starts, ends, word_offsets = words.places
    ngrams = list(ngram_buckets(words, model.gram_scores.shape[1]))
    scores = _word_scores(words, ngrams, model)
    labels = viterbi_decode(scores.T, word_offsets, switch_penalty, words.codes)

    boundaries = np.union1d(np.flatnonzero(np.diff(labels)) + 1, word_offsets)
    span_starts = boundaries[:-1]
    span_labels = labels[boundaries[:-1]]
    span_offsets = np.searchsorted(boundaries, word_offsets)
    span_text_ids = offsets_to_segment_ids(span_offsets)
    letter_counts = words.n_letters[words.codes]
    in_script_counts = (
        letter_counts * model.writes_script[labels, words.scripts[words.codes]]
    )
    letters_by_language = np.zeros((n_texts, n_languages))
    np.add.at(
        letters_by_language,
        (span_text_ids, span_labels),
        np.add.reduceat(in_script_counts, span_starts),
    )
    top_labels = letters_by_language.argmax(axis=1)
    total_letters = np.diff(lengths_to_offsets(letter_counts)[word_offsets])

    has_top_label = span_labels == top_labels[span_text_ids]

    def sum_top_label_spans(word_values: np.ndarray) -> np.ndarray:
        return np.bincount(
            span_text_ids[has_top_label],
            np.add.reduceat(word_values, span_starts)[has_top_label],
            n_texts,
        )

    log_odds = np.array(
        [sum_top_label_spans(lang_scores.take(words.codes)) for lang_scores in scores],
        np.float64,
    )
    log_odds -= log_odds[top_labels, np.arange(n_texts)]
    background = sum_top_label_spans(
        _background_scores(words, ngrams[-1], labels, model) * (in_script_counts > 0)
    )
    posterior = np.exp(
        -np.logaddexp.reduce([*log_odds, background + _BACKGROUND_PRIOR])
    )

    label_names = pa.array([*model.languages, UNDETERMINED])
    spans = pa.StructArray.from_arrays(
        [starts[span_starts], ends[boundaries[1:] - 1], label_names.take(span_labels)],
        ["start", "end", "lang"],
    )
    return pa.StructArray.from_arrays(
        [
            label_names.take(np.where(total_letters > 0, top_labels, n_languages)),
            letters_by_language.max(axis=1) / np.maximum(total_letters, 1) * posterior,
            to_list_array(spans, span_offsets),
        ],
        ["lang_pred", "score", "spans"],
    )
