"""Tests for benchmark decontamination against a brute-force n-gram search. All texts are synthetic."""

from __future__ import annotations

import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eurotally.llm.automaton import TEXT_SEPARATOR, build_automaton
from eurotally.llm.decontamination import drop_contaminated, find_contamination
from tests.llm.brute_force import find_benchmark_hits
from tests.llm.support import DOC_SCHEMA, make_df, generate_text, collect_sorted_tuples

ITEM_SCHEMA = "item_id bigint, text string"


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.lists(st.integers(0, 2), max_size=12), max_size=6),
    st.integers(1, 6),
    st.integers(0, 99),
)
def test_automaton_matches_each_ngram_occurrence_once(texts, window, seed):
    words = np.array(
        [TEXT_SEPARATOR, *(word for text in texts for word in (*text, TEXT_SEPARATOR))],
        np.int32,
    )
    automaton, _ = build_automaton(words, window)
    doc_words = np.random.default_rng(seed).choice(words, 300)
    patterns = {
        tuple(text[i : i + window])
        for text in texts
        for i in range(max(len(text) - window, 0) + 1)
    }
    positions, matches = automaton.search(doc_words)
    assert sorted(zip(positions + 1, automaton.lengths[matches])) == [
        (end, n)
        for end in range(301)
        for n in range(1, min(window, end) + 1)
        if (*doc_words[end - n : end],) in patterns
    ]


def test_hits_match_brute_force(strained_spark):
    rng = random.Random(1)
    items = [
        (item_id, generate_text(rng, length, "bb"))
        for item_id, length in zip((9, 10, 100, 2, None), (30, 10, 14, 3, 11))
    ]
    items += [
        items[0],
        (9, generate_text(rng, 12, "cc")),
        (3, items[2][1][:-4]),
        (4, None),
        (5, "?!"),
        (6, "a a a"),
    ]
    texts = [
        None,
        "",
        "...",
        "a a",
        "a a a a, b a-a_a",
        "aa a a",
        f"{generate_text(rng, 40_000)} {items[1][1]}",
    ]
    for _ in range(60):
        item_words = (rng.choice(items)[1] or "").split()
        start = rng.choice([0, rng.randrange(len(item_words) + 1)])
        passage = rng.choice([" ", ",\n", "’"]).join(
            item_words[start : start + rng.randint(8, 30)]
        )
        texts.append(
            f"{generate_text(rng, 4)} {rng.choice([passage, passage.title()])} {rng.choice(items[:4])[1]}"
        )
    docs = [*enumerate(texts), (8, texts[8]), (None, texts[9])]
    result = find_contamination(
        make_df(strained_spark, docs, DOC_SCHEMA),
        make_df(strained_spark, items, ITEM_SCHEMA),
    )
    assert collect_sorted_tuples(
        result, "doc_id", "n_words", "n_hit", "item_ids"
    ) == find_benchmark_hits(docs, items)


def test_large_benchmark_scans_once_without_shuffle_and_enforces_size_limit(spark):
    word_ids = np.random.default_rng(1).zipf(1.2, (8000, 100)) % 100_000
    items = [
        (item_id, " ".join(f"w{word_id}" for word_id in row))
        for item_id, row in enumerate(word_ids.tolist())
    ]
    docs = [(item_id, f"clean {text[50:]} words") for item_id, text in items[::400]]
    input_dfs = make_df(spark, docs, DOC_SCHEMA), make_df(spark, items, ITEM_SCHEMA)
    result = find_contamination(*input_dfs)
    plan = result._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("ArrowEvalPython"), plan.count("Exchange")) == (1, 0)
    assert collect_sorted_tuples(
        result, "doc_id", "n_words", "n_hit", "item_ids"
    ) == find_benchmark_hits(docs, items)
    with pytest.raises(ValueError, match="max_benchmark_bytes"):
        find_contamination(*input_dfs, max_benchmark_bytes=3 * 10**6)


def test_spans_index_original_text_and_ngrams_do_not_cross_columns(spark):
    items = make_df(
        spark,
        [("q1", "Wie groß ist Öl?", "sehr groß")],
        "item_id string, question string, answer string",
    )
    docs = make_df(
        spark,
        [(0, "ist Öl sehr"), (1, "😀é WIE,  groß - ist Öl... nein: Sehr\ngroß!")],
        DOC_SCHEMA,
    ).coalesce(1)
    clean, contaminated = find_contamination(
        docs, items, ["question", "answer"], window=3
    ).collect()
    assert clean.spans == []
    assert [
        contaminated.text[span.start : span.end] for span in contaminated.spans
    ] == ["WIE,  groß - ist Öl", "Sehr\ngroß"]
    assert [(span.first_word, span.n_words) for span in contaminated.spans] == [
        (1, 4),
        (6, 2),
    ]


def test_filter_preserves_clean_rows_with_conflicting_column_names(spark):
    rows = [
        (1, "a clean text", 7, "x"),
        (2, None, None, None),
        (3, "the secret answer", 0, "y"),
    ]
    docs = make_df(spark, rows, f"{DOC_SCHEMA}, n_hit int, row string")
    assert (
        collect_sorted_tuples(
            drop_contaminated(docs, make_df(spark, [(1, "secret answer")], ITEM_SCHEMA))
        )
        == rows[:2]
    )
    assert (
        collect_sorted_tuples(drop_contaminated(docs, make_df(spark, [], ITEM_SCHEMA)))
        == rows
    )
    assert (
        collect_sorted_tuples(
            drop_contaminated(docs.limit(0), make_df(spark, [(1, "a")], ITEM_SCHEMA))
        )
        == []
    )
