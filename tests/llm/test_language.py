"""Tests for language identification using synthetic languages."""

from __future__ import annotations

import random
import string
from itertools import pairwise, product

import numpy as np
import pytest

from eurotally.llm.language import identify_languages, filter_by_language_score
from eurotally.llm.language_model import fit_language_model
from eurotally.llm.viterbi import viterbi_decode
from eurotally.llm.words import lengths_to_offsets
from tests.llm.support import (
    DOC_SCHEMA,
    SYLLABLES,
    make_df,
    generate_text,
    collect_sorted_tuples,
)

LABELLED_SCHEMA = "lang string, text string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [
        (language, generate_text(rng, 50, language))
        for language in SYLLABLES
        for _ in range(30)
    ]
    invalid_rows = [(None, "kalo"), ("aa", None), ("digits", "1 2 3")]
    return fit_language_model(
        make_df(spark, rows + invalid_rows, LABELLED_SCHEMA), texts_per_language=20
    )


def random_words(rng):
    return ["".join(rng.choices(string.ascii_lowercase, k=6)) for _ in range(8)]


def predict_languages(spark, model, texts):
    return (
        identify_languages(make_df(spark, enumerate(texts), DOC_SCHEMA), model)
        .orderBy("doc_id")
        .collect()
    )


def test_predicts_language_of_unseen_texts(spark, model):
    rng = random.Random(2)
    languages = [language for language in SYLLABLES for _ in range(20)]
    predictions = predict_languages(
        spark,
        model,
        [generate_text(rng, rng.randint(3, 40), lang).upper() for lang in languages],
    )
    assert model.languages == sorted(SYLLABLES)
    assert [row.lang_pred for row in predictions] == languages
    assert min(row.score for row in predictions) > 0.99


def test_spans_split_original_text_at_language_boundaries(spark, model):
    rng = random.Random(3)
    segments = [
        ("aa", generate_text(rng, 12, "aa")),
        ("bb", generate_text(rng, 30, "bb")),
        ("cc", generate_text(rng, 1, "cc")),
    ]
    loanword_text = f"{generate_text(rng, 5)} werist {generate_text(rng, 5)}"
    monolingual, multilingual = predict_languages(
        spark,
        model,
        [loanword_text, "😀 " + " — ".join(text for _, text in segments) + "."],
    )
    assert [
        (span.lang, multilingual.text[span.start : span.end])
        for span in multilingual.spans
    ] == segments
    letter_counts = [len(text.replace(" ", "")) for _, text in segments]
    assert (multilingual.lang_pred, multilingual.score) == (
        "bb",
        pytest.approx(letter_counts[1] / sum(letter_counts)),
    )
    assert [span.lang for span in monolingual.spans] == ["aa"]


def test_long_text_is_not_truncated(spark, model):
    rng = random.Random(4)
    (prediction,) = predict_languages(
        spark,
        model,
        [f"{generate_text(rng, 20_000, 'aa')} {generate_text(rng, 30_000, 'bb')}"],
    )
    assert (prediction.lang_pred, prediction.spans[-1].end) == (
        "bb",
        len(prediction.text),
    )


@pytest.mark.parametrize("others", [[], ["kalo mina"]])
def test_texts_without_letters_are_undetermined(spark, model, others):
    docs = make_df(
        spark, enumerate([None, "", "12 + ½ = ²!", "́", *others]), DOC_SCHEMA
    ).coalesce(1)
    predictions = collect_sorted_tuples(
        identify_languages(docs, model).filter("doc_id < 4"),
        "lang_pred",
        "score",
        "spans",
    )
    assert predictions == [("und", 0.0, [])] * 4


def test_filter_preserves_columns_and_drops_unknown_scripts(spark, model):
    rows = [
        (None, "kalo mina tuke", "x", 1.5),
        (None, "kalo mina tuke", "x", 1.5),
        (2, "καλημέρα", "y", 0.0),
    ]
    docs = make_df(
        spark,
        [*rows, (3, None, None, None)],
        f"{DOC_SCHEMA}, found string, SCORE double",
    )
    assert collect_sorted_tuples(filter_by_language_score(docs, model)) == rows[:2]
    predictions = identify_languages(docs, model)
    assert predictions.columns == [
        "doc_id",
        "text",
        "found",
        "lang_pred",
        "score",
        "spans",
    ]
    assert collect_sorted_tuples(
        predictions.filter("doc_id = 2"), "lang_pred", "score"
    ) == [("aa", 0.0)]


def test_unknown_languages_in_known_script_and_random_letters_score_near_zero(
    spark, model
):
    rng = random.Random(5)
    texts = [" ".join(random_words(rng)) for _ in range(50)]
    texts += ["Kaikki ihmiset syntyvät vapaina ja tasavertaisina"]
    texts += ["Watu wote wamezaliwa huru, hadhi na haki zao ni sawa"]
    predictions = predict_languages(spark, model, texts)
    assert max(row.score for row in predictions) < 0.01
    assert {row.lang_pred for row in predictions} <= {"aa", "bb"}


@pytest.mark.parametrize("n_languages", [300, 600])
def test_fits_hundreds_of_languages_with_bounded_model_size(spark, n_languages):
    rng = random.Random(6)
    vocabularies = [random_words(rng) for _ in range(n_languages)]
    rows = [(f"l{i}", " ".join(words * 3)) for i, words in enumerate(vocabularies)]
    large_model = fit_language_model(make_df(spark, rows, LABELLED_SCHEMA))
    assert (
        large_model.gram_scores.nbytes + large_model.usual_grams.nbytes <= 144 * 2**20
    )
    eval_docs = make_df(
        spark,
        [(lang, " ".join(rng.sample(text.split(), 4))) for lang, text in rows],
        LABELLED_SCHEMA,
    )
    assert (
        identify_languages(eval_docs.coalesce(1), large_model)
        .filter("lang_pred = lang AND score > 0.9")
        .count()
        == n_languages
    )


def test_empty_model_predicts_undetermined(spark, model):
    empty_model = fit_language_model(make_df(spark, [], LABELLED_SCHEMA))
    assert [
        row.lang_pred for row in predict_languages(spark, empty_model, ["kalo"])
    ] == ["und"]
    assert predict_languages(spark, model, []) == []


@pytest.mark.parametrize("seed", range(10))
def test_viterbi_finds_highest_scoring_path(seed, monkeypatch):
    monkeypatch.setattr("eurotally.llm.viterbi._CELLS_AT_ONCE", 4**seed)
    rng = np.random.default_rng(seed)
    offsets = lengths_to_offsets(rng.integers(0, 7, 8))
    scores = rng.integers(-5, 1, (offsets[-1], 3)).astype(np.float32)
    labels = viterbi_decode(scores, offsets, 2.0)

    def score_path(start, path):
        return sum(
            scores[start + step, label] for step, label in enumerate(path)
        ) - 2 * np.count_nonzero(np.diff(path))

    for start, end in pairwise(offsets):
        assert score_path(start, labels[start:end]) == max(
            score_path(start, p) for p in product(range(3), repeat=end - start)
        )
