"""Tests for the quality classifier against a reference implementation and held-out data. All texts are synthetic."""

from __future__ import annotations

import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from eurotally.llm.ftrl import FtrlOptimizer, SparseRows
from eurotally.llm.model_files import load_model, save_model
from eurotally.llm.quality import (
    QualityModel,
    fit_quality_model,
    filter_by_quality,
    score_quality,
    with_sampled_labels,
)
from eurotally.llm.word_grams import BIAS, word_grams
from eurotally.llm.words import lengths_to_offsets
from tests.llm.support import DOC_SCHEMA, make_df, generate_text, collect_sorted_tuples

LABELLED_SCHEMA = "text string, label int"


def generate_labelled_examples(seed, count, language="aa"):
    """Generate equal numbers of clean and corrupted texts (all caps, a repeated word or a reordered phrase)."""
    rng, rows = random.Random(seed), []
    for _ in range(count):
        text = generate_text(rng, rng.randint(10, 30), language)
        corrupted = [
            text.upper().replace(" ", "!! "),
            f"{text.split()[0]} " * 30,
            f"{text} {'now buy , ' * 3}",
        ]
        rows += [
            (f"{text} {'buy now , ' * rng.choice([0, 3])}", 1),
            (rng.choice(corrupted), 0),
        ]
    return rows


def vectors(texts, max_words=2):
    rows = word_grams(pa.array(texts, pa.string()), max_words, 19)
    split_columns = (np.split(column, rows.bounds[1:-1]) for column in rows[:2])
    return [
        dict(zip(features.tolist(), values.tolist()))
        for features, values in zip(*split_columns)
    ]


@pytest.fixture(scope="module")
def model(spark):
    return fit_quality_model(
        make_df(spark, generate_labelled_examples(1, 300), LABELLED_SCHEMA),
        shard_examples=200,
    )


def test_ftrl_updates_match_published_algorithm():
    rng = random.Random(1)
    optimizer = FtrlOptimizer(alpha=0.5, beta=1, l1=0.4, l2=0.2)
    rows = [
        ({n: rng.random() for n in rng.sample(range(30), 5)}, rng.randint(0, 1))
        for _ in range(200)
    ]
    z, n = defaultdict(float), defaultdict(float)

    def compute_weight(i):
        return (
            0
            if abs(z[i]) <= 0.4
            else -(z[i] - math.copysign(0.4, z[i]))
            / ((1 + math.sqrt(n[i])) / 0.5 + 0.2)
        )

    for row, label in rows:
        error = (
            1
            / (
                1
                + math.exp(-sum(compute_weight(i) * value for i, value in row.items()))
            )
            - label
        )
        for i, value in row.items():
            z[i] += error * value - (
                math.sqrt(n[i] + (error * value) ** 2) - math.sqrt(n[i])
            ) / 0.5 * compute_weight(i)
            n[i] += (error * value) ** 2

    features, values = zip(*(entry for row, _ in rows for entry in row.items()))
    state = np.zeros((2, 30))
    sparse_rows = SparseRows(
        np.array(features), np.array(values), lengths_to_offsets([5] * len(rows))
    )
    optimizer.learn(*state, sparse_rows, np.array([label for _, label in rows]))
    assert optimizer.weights(*state).tolist() == pytest.approx(
        [compute_weight(i) for i in range(30)]
    )
    assert 0 < np.count_nonzero(optimizer.weights(*state)) < 30


def test_ngram_features_are_independent_of_other_texts_in_batch():
    texts = ["a b a", None, "", " \t\n", "É\0", "a b a", "x"]
    assert vectors(texts, 3) == [vectors([text], 3)[0] for text in texts]
    assert vectors(texts)[1:4] == [{BIAS: 1}] * 3
    # Feature counts: 3 for the lowercase word shape; 2 each for 'a', a first occurrence and the lowercase shape bigram;
    # 1 each for 'b', a repeated word and the four other bigrams.
    assert sorted(
        15 * value**2 for value in vectors(texts)[0].values()
    ) == pytest.approx([1] * 6 + [2] * 3 + [3, 15])


@pytest.mark.parametrize("language", ["aa", "bb"])
def test_classifies_held_out_texts_across_languages(spark, model, language):
    scored = score_quality(
        make_df(spark, generate_labelled_examples(2, 100, language), LABELLED_SCHEMA),
        model,
    ).collect()
    assert np.mean([row.predicted == row.label for row in scored]) > 0.95


def test_scoring_uses_full_text_dot_product_and_preserves_edge_case_rows(spark, model):
    prefix = generate_text(random.Random(3), 30)
    rows = [
        (1, None),
        (2, ""),
        (3, prefix),
        (3, prefix),
        (None, f"{prefix} {'BUY!! ' * 200_000}"),
    ]
    docs = make_df(spark, rows, DOC_SCHEMA).selectExpr(
        "*", "'mine' AS row", "7 AS Score"
    )
    scored = score_quality(docs, model)
    assert scored.columns == ["doc_id", "text", "row", "score", "predicted"]
    for row in scored.collect():
        log_odds = sum(
            float(model.weights[feature]) * value
            for feature, value in vectors([row.text])[0].items()
        )
        assert (row.score, row.predicted) == (
            pytest.approx(1 / (1 + math.exp(-log_odds))),
            row.score >= 0.3,
        )
    assert (
        collect_sorted_tuples(filter_by_quality(docs.filter("text != ''"), model))
        == [(3, prefix, "mine", 7)] * 2
    )
    assert collect_sorted_tuples(score_quality(docs.limit(0), model)) == []


def test_training_ignores_row_order_duplicates_and_invalid_labels(spark, model):
    rows = [
        *generate_labelled_examples(1, 300)[::-1],
        *generate_labelled_examples(1, 1) * 500,
        ("kalo", None),
        ("mina", 2),
    ]
    retrained_model = fit_quality_model(
        make_df(spark, rows, LABELLED_SCHEMA).selectExpr("*", "1 AS draw"),
        shard_examples=200,
    )
    assert np.allclose(retrained_model.weights, model.weights, atol=1e-6)


def test_training_respects_max_examples_and_empty_input_gives_neutral_score(spark):
    examples = spark.range(3000).selectExpr(
        "concat('w', id) AS text", "id % 2 AS label"
    )
    sampled_model = fit_quality_model(
        examples, max_examples=300, epochs=1, learner=FtrlOptimizer(l1=0)
    )
    assert np.count_nonzero(sampled_model.weights) == pytest.approx(300, rel=0.2)
    assert collect_sorted_tuples(
        score_quality(examples.limit(1), fit_quality_model(examples.limit(0))), "score"
    ) == [(0.5,)]


def test_labels_are_downsampled_and_joined_to_documents(spark):
    docs = spark.range(5000).selectExpr(
        "id AS doc_id", "string(id) AS text", "'mine' AS label"
    )
    labels = spark.range(6000).selectExpr("id DIV 2 AS doc_id", "id DIV 2 % 2 AS label")
    actual = collect_sorted_tuples(with_sampled_labels(docs, labels, max_labels=300))
    assert len(actual) == len(set(actual)) == pytest.approx(300, rel=0.2)
    assert all(int(text) % 2 == label for text, label in actual)


def test_reloaded_model_produces_same_scores(spark, model, tmp_path):
    save_model(spark, model, f"{tmp_path}/quality.npz")
    docs = make_df(spark, generate_labelled_examples(4, 3), LABELLED_SCHEMA)
    loaded_model = load_model(spark, QualityModel, f"{tmp_path}/quality.npz")
    assert collect_sorted_tuples(
        score_quality(docs, loaded_model)
    ) == collect_sorted_tuples(score_quality(docs, model))
