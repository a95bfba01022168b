"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison. All texts are synthetic."""

from __future__ import annotations

import random
import re
import tracemalloc
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from eurotally.llm.components import connected_components
from eurotally.llm.jaccard import JaccardJoin, drop_near_duplicates
from eurotally.llm.set_trie import SetTrie, WeightedSets
from eurotally.llm.shingles import _bucket_counts_by_level, _compute_partial_stats
from tests.llm.support import (
    DOC_SCHEMA,
    replace_random_words,
    make_df,
    in_order,
    generate_text,
    collect_sorted_tuples,
)


def shingles(text):
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    return frozenset(
        tuple(words[start : start + 5])
        for start in range(max(len(words) - 4, 1))
        if words
    )


def brute_force(docs):
    """Return the expected rows of ``components`` and ``pairs`` by comparing every pair of documents."""
    shingle_sets = [(doc_id, shingles(text)) for doc_id, text in docs]
    min_doc_ids = {
        shingle_set: doc_id
        for doc_id, shingle_set in sorted(shingle_sets, key=lambda entry: -entry[0])
    }
    components = {doc_id: {doc_id} for doc_id, _ in shingle_sets}
    pairs = set()
    for (id_a, a), (id_b, b) in combinations(shingle_sets, 2):
        if a and 100 * len(a & b) >= 75 * len(a | b):
            merged = components[id_a] | components[id_b]
            components.update(dict.fromkeys(merged, merged))
            if a != b:
                pairs.add(
                    (
                        *sorted([min_doc_ids[a], min_doc_ids[b]]),
                        len(a & b),
                        len(a & b) / len(a | b),
                    )
                )
    return in_order(
        (doc_id, len(shingle_set), min(components[doc_id]))
        for doc_id, shingle_set in shingle_sets
    ), in_order(pairs)


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(1)
    texts = [None, "", " \t\n", "one", "ONE", "one two", "one\x0btwo ", "two one"]
    texts += ["É", "é", "a\xa0b", "a b", "x " * 9, "x " * 5]
    for length in (8, 20, 60, 200):
        base = generate_text(rng, length)
        texts += [
            base,
            base.upper(),
            *(replace_random_words(rng, base, rng.randint(1, 7)) for _ in range(25)),
        ]
    revision = generate_text(rng, 100)
    texts += [revision := replace_random_words(rng, revision, 2) for _ in range(30)]
    boilerplate = generate_text(rng, 60)
    texts += [
        f"{boilerplate} {generate_text(rng, rng.randint(1, 30))}" for _ in range(30)
    ]
    # Sharing 12 of 16 shingles exactly meets the similarity threshold; 12 of 17 falls below it.
    at_threshold = generate_text(rng, 20, "bb").split()
    below_threshold = generate_text(rng, 21, "bb").split()
    texts += [
        " ".join(words)
        for words in (
            at_threshold,
            at_threshold[:16],
            below_threshold,
            below_threshold[:16],
        )
    ]
    long_text = generate_text(rng, 30_000)
    texts += [
        long_text,
        replace_random_words(rng, long_text, 300),
        f"{long_text[:100_000]} {generate_text(rng, 15_000)}",
    ]
    docs = list(zip(rng.sample(range(-1000, 1000), len(texts)), texts))
    return [*docs, docs[20], docs[20], (docs[30][0], texts[-4])]


def test_components_match_brute_force(spark, corpus):
    assert (
        collect_sorted_tuples(
            JaccardJoin(make_df(spark, corpus, DOC_SCHEMA)).components()
        )
        == brute_force(corpus)[0]
    )


def test_matches_brute_force_with_small_tiles_salted_joins_and_three_bucket_levels(
    strained_spark, corpus, monkeypatch
):
    monkeypatch.setattr("eurotally.llm.shingles._MAX_FAN_OUT", 2)
    join = JaccardJoin(
        make_df(strained_spark, corpus, DOC_SCHEMA).repartition(3), tile_sets=6
    )
    assert (
        collect_sorted_tuples(join.components()),
        collect_sorted_tuples(join.pairs()),
    ) == brute_force(corpus)


def test_shared_boilerplate_connects_texts_only_through_a_standalone_copy(spark):
    rng = random.Random(4)
    standalone = generate_text(rng, 64)
    embedded_only = generate_text(rng, 64)
    texts = [
        f"{boilerplate} {generate_text(rng, 15, 'bb')}"
        for boilerplate in (standalone, embedded_only)
        for _ in range(40)
    ]
    result = JaccardJoin(
        make_df(spark, enumerate([*texts, standalone]), DOC_SCHEMA), tile_sets=5
    ).components()
    assert [component_id for *_, component_id in collect_sorted_tuples(result)] == [
        0
    ] * 40 + list(range(40, 80)) + [0]


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_deduplication_keeps_one_row_per_component_and_preserves_columns(
    request, session
):
    text = generate_text(random.Random(2), 80)
    rows = [
        (5, text, "a", 1),
        (3, text + " end", "b", 2),
        (3, text + " end", "b", 2),
        (None, text, "c", 3),
    ]
    rows += [(7, None, None, None), (8, None, "d", 4), (9, "other", "e", 5)]
    docs = make_df(
        request.getfixturevalue(session),
        rows + rows[:2] * 5,
        f"{DOC_SCHEMA}, row string, `set.id` int",
    )
    assert collect_sorted_tuples(drop_near_duplicates(docs)) == in_order(rows[2:])


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_tuples(JaccardJoin(make_df(spark, [], DOC_SCHEMA)).components())
        == []
    )


@pytest.mark.parametrize("n_groups", [1, 4096, 4097, 10**5, 10**7, 10**9])
def test_fan_out_per_level_is_at_most_4096(n_groups):
    bucket_counts = _bucket_counts_by_level(n_groups)
    assert n_groups <= bucket_counts[-1] < 1.1 * n_groups
    assert all(
        fine % coarse == 0 and fine // coarse <= 4096
        for coarse, fine in pairwise([1, *bucket_counts])
    )


@pytest.mark.parametrize(
    "texts", [[None, ""], ["a b c d e f g", "b c d e f", "h", None]]
)
def test_partial_stats_memory_is_bounded_for_small_batch_with_many_buckets(texts):
    batch = pa.record_batch(
        {"holder": np.arange(len(texts)), "text": pa.array(texts, pa.string())}
    )
    tracemalloc.start()
    try:
        partial_stats = [
            row
            for stats_batch in _compute_partial_stats(iter([batch]), 5, 10**7)
            for row in stats_batch.to_pylist()
        ]
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    frequencies = [
        n
        for stats in partial_stats
        for n in np.frombuffer(stats["frequency"], np.int64)
    ]
    shingle_sets = [shingles(text) for text in texts]
    assert sorted(frequencies) == sorted(
        sum(shingle in shingle_set for shingle_set in shingle_sets)
        for shingle in frozenset().union(*shingle_sets)
    )
    assert peak_bytes < 4 * 2**20


def test_shuffled_path_and_star_graphs_each_form_one_component(spark):
    path = random.Random(3).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((199, leaf) for leaf in range(100, 120)),
        (300, 300),
    ]
    expected = [(node, 0) for node in range(1, 40)] + [
        (node, 100) for node in (*range(101, 120), 199)
    ]
    assert (
        collect_sorted_tuples(
            connected_components(make_df(spark, edges, "a bigint, b bigint"))
        )
        == expected
    )


@settings(max_examples=200, deadline=None)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 7), min_size=1), st.integers(0, 3)),
        min_size=1,
        max_size=14,
    ),
    st.lists(st.integers(1, 6), min_size=8, max_size=8),
    st.integers(1, 100),
)
def test_trie_similarity_search_matches_brute_force(
    set_specs, weights, threshold_percent
):
    weights, set_ids = np.array(weights), np.arange(len(set_specs))
    paths = [np.array(sorted(tokens)) for tokens, _ in set_specs]
    sizes = np.array(
        [
            weights[path].sum() + n_unshared
            for path, (_, n_unshared) in zip(paths, set_specs)
        ]
    )
    matches = SetTrie(WeightedSets(paths, sizes, weights), set_ids).matches(
        set_ids, threshold_percent
    )
    result = {
        (query_id, match_id, overlap)
        for query_id, match_ids, overlaps in matches
        for match_id, overlap in zip(match_ids, overlaps)
    }
    all_pairs = {
        (a, b, weights[np.intersect1d(paths[a], paths[b])].sum())
        for a in set_ids
        for b in set_ids
    }
    assert result == {
        (a, b, n)
        for a, b, n in all_pairs
        if 100 * n >= threshold_percent * (sizes[a] + sizes[b] - n)
    }
