"""Tests for source mixing, checking targets against hand-computed values and thresholds against a sort by hash."""

from __future__ import annotations

import random
from collections import Counter
from itertools import accumulate

import pytest

from eurotally.llm.mixing import SourceMix
from tests.llm.support import make_df, collect_sorted_tuples

DOC_SCHEMA = "doc_id bigint, text string, source string"


def test_redistributes_excess_from_capped_sources_by_weight(strained_spark):
    # In code point order the weights are 1, 2, 3, 1, 2. With a 1,000-word budget, source a is capped first, then the
    # null source. Source é has no words, so Z and b split the remaining 700.
    source_sizes = {"Z": 600, "a": 10, "b": 300, None: 90}
    rows = [
        (n, "one\ttwo\n3 4\x0c5 6 7 8 9 t\xa0en", s)
        for s, size in source_sizes.items()
        for n in range(size // 10)
    ]
    rows += [(1, None, "é"), (2, " ", "é"), (None, "", "b")]
    mix = SourceMix(
        make_df(strained_spark, rows, DOC_SCHEMA).selectExpr(
            "*", "'mine' AS key", "-1 AS size"
        )
    )
    weights = mix.cyclic_weights([1, 2, 3])
    assert dict(collect_sorted_tuples(weights)) == {
        "Z": 1,
        "a": 2,
        "b": 3,
        "é": 1,
        None: 2,
    }

    plan = mix.plan(weights)
    result = mix.taken(plan).collect()
    assert {row.source: row.target for row in result} == {
        "Z": 175,
        "a": 30,
        "b": 525,
        "é": 0,
        None: 270,
    }
    word_counts = {
        source: sum(row.taken for row in result if row.source == source)
        for source in source_sizes
    }
    assert word_counts == {"Z": 180, "a": 30, "b": 530, None: 270}
    assert len(result) == len(rows) and max(row.copies for row in result) == 3
    copies = Counter(
        {(row.doc_id, row.source, "mine", -1): row.copies for row in result}
    )
    assert Counter(collect_sorted_tuples(mix.documents(plan).drop("text"))) == copies


def test_samples_lowest_hashes_to_best_fit_target_and_nests_across_budgets(spark):
    rng = random.Random(1)
    docs = make_df(
        spark,
        [(n, "w " * rng.randint(1, 60), "xxxyz"[n % 5]) for n in range(12_000)],
        DOC_SCHEMA,
    )
    weights = make_df(
        spark,
        [("x", 0.5), ("y", 1.0), ("x", 0.5), ("z", None), ("absent", 9.0)],
        "source string, weight double",
    )
    mix = SourceMix(docs, seed=7)
    budgets = (0.1, 0.37, 1.0)
    result = mix.taken(mix.plan(weights, budgets)).selectExpr(
        "*", "shiftrightunsigned(xxhash64(7L, doc_id), 4) AS draw"
    )
    rows = result.orderBy("draw", "budget").collect()
    total_words = sum(row.size for row in rows) / len(budgets)
    for budget in budgets:
        for source in "xy":
            source_rows = [
                row for row in rows if (row.budget, row.source) == (budget, source)
            ]
            target, copies = source_rows[0].target, [row.copies for row in source_rows]
            assert target == pytest.approx(budget * total_words / 2)
            assert (
                copies == sorted(copies, reverse=True) and copies[0] - copies[-1] <= 1
            )
            prefix_sums = accumulate([row.size for row in source_rows] * 3, initial=0)
            assert abs(sum(row.taken for row in source_rows) - target) == min(
                abs(n_words - target) for n_words in prefix_sums
            )
    assert all(
        a.copies <= b.copies <= c.copies
        for a, b, c in zip(rows[::3], rows[1::3], rows[2::3])
    )
    assert not any(row.taken for row in rows if row.source == "z")


def test_duplicates_are_sampled_together_and_empty_input_returns_no_rows(spark):
    docs = make_df(spark, [(1, "w " * 50_000, "a")] * 4, DOC_SCHEMA)
    for df, expected in (
        (docs, [(0.4, 0)] * 4 + [(0.6, 50_000)] * 4 + [(9.0, 150_000)] * 4),
        (docs.limit(0), []),
    ):
        mix = SourceMix(df)
        assert (
            collect_sorted_tuples(
                mix.taken(mix.plan(mix.cyclic_weights([1]), [0.4, 0.6, 9])),
                "budget",
                "taken",
            )
            == expected
        )
