"""Tests for fill-in-the-middle against a reference implementation using token lists. All texts are synthetic."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from eurotally.llm.boundary_set import (
    ArrayContainer,
    BitmapContainer,
    BoundarySet,
    RunContainer,
)
from eurotally.llm.infilling import (
    SentinelTokens,
    fill_in_middle,
    restore_original_text,
)
from tests.llm.support import (
    DOC_SCHEMA,
    make_df,
    in_order,
    generate_text,
    collect_sorted_tuples,
)

ADDED_COLUMNS = ("n_tokens", "form", "prefix_chars", "middle_chars", "output")


def expected_infilling_row(doc_id, text):
    text = text or ""
    tokens = re.findall("[A-Za-z]+|[^A-Za-z]", text)
    digest = hashlib.sha256(
        f"1:{text if doc_id is None else doc_id}".encode()
    ).hexdigest()
    hash_values = [int(digest[start : start + 8], 16) for start in range(0, 32, 8)]
    if not text or re.search("<[PSM]>", text) or hash_values[2] % 100 >= 90:
        return doc_id, len(tokens), "plain", None, None, text
    middle_start, middle_end = sorted(
        value % (len(tokens) + 1) for value in hash_values[:2]
    )
    prefix, middle, suffix = map(
        "".join,
        (tokens[:middle_start], tokens[middle_start:middle_end], tokens[middle_end:]),
    )
    form, context = (
        ("spm", f"<S>{suffix}<P>{prefix}")
        if hash_values[3] % 100 < 20
        else ("psm", f"<P>{prefix}<S>{suffix}")
    )
    return doc_id, len(tokens), form, len(prefix), len(middle), f"{context}<M>{middle}"


def test_boundary_set_uses_smallest_container_types_and_selects_every_member():
    chunk_size = 2**16
    parts = [
        range(0, 2 * 4096, 2),
        range(chunk_size + 1, 2 * chunk_size, 2),
        range(2 * chunk_size, 3 * chunk_size + 9),
        [9 * chunk_size - 1],
    ]
    positions = np.concatenate(
        [*parts[:3], range(3 * chunk_size + 50, 3 * chunk_size + 99), parts[3]]
    )
    boundaries = BoundarySet(positions)
    expected_types = [
        ArrayContainer,
        BitmapContainer,
        RunContainer,
        RunContainer,
        ArrayContainer,
    ]
    assert list(map(type, boundaries.containers)) == expected_types
    assert [
        boundaries.select(rank) for rank in range(len(boundaries))
    ] == positions.tolist()
    for rank in (-1, len(positions)):
        with pytest.raises(IndexError):
            boundaries.select(rank)


@given(st.sets(st.integers(0, 130) | st.integers(2**16 - 70, 2**16 - 1), min_size=1))
def test_select_is_consistent_across_container_types(members):
    for container_type in (ArrayContainer, BitmapContainer, RunContainer):
        container = container_type(np.array(sorted(members), np.uint16))
        assert [container.select(rank) for rank in range(len(members))] == sorted(
            members
        )


def test_edge_cases_and_long_texts_match_reference_and_round_trip(spark):
    rng = random.Random(1)
    fragments = [*"<>PSM[`@{ \n\r\0é😀", "word", "<P", "M>"]
    texts = [None, "", "a", " ", "a <M> b", "<P>", "x<S>"] * 3
    texts += ["".join(rng.choices(fragments, k=rng.randint(1, 30))) for _ in range(300)]
    texts += [
        generate_text(rng, 40_000),
        "é" * 150_000,
        f"{'a' * 140_000} b{'-' * 70_000}{generate_text(rng, 20_000)}",
    ] * 3
    docs = [
        *enumerate(texts, -5),
        (40, texts[45]),
        (None, "no id at all"),
        (None, None),
        (2**63 - 1, "the last id"),
    ]
    result = fill_in_middle(make_df(spark, docs, DOC_SCHEMA))
    assert collect_sorted_tuples(result, "doc_id", *ADDED_COLUMNS) == in_order(
        expected_infilling_row(*doc) for doc in docs
    )
    restored = result.select(
        "doc_id", restore_original_text(col("output"), col("form"))
    )
    assert collect_sorted_tuples(restored) == in_order(
        (doc_id, text or "") for doc_id, text in docs
    )


def test_supports_custom_options_and_conflicting_column_names(spark):
    sentinels = SentinelTokens("<|fim_prefix|>", "<|fim_suffix|>", "<|fim_middle|>")
    docs = spark.range(2000).selectExpr(
        "id AS doc_id", "'one <P> two' AS text", "1 AS FORM", "2 AS cuts", "3 AS row"
    )
    result = fill_in_middle(
        docs, seed=7, percent=50, suffix_first_percent=50, marks=sentinels
    )
    assert result.columns == ["doc_id", "text", "cuts", "row", *ADDED_COLUMNS]
    counts = Counter(
        collect_sorted_tuples(
            result.select(
                "form",
                "cuts",
                restore_original_text(col("output"), col("form"), sentinels),
            )
        )
    )
    expected = {
        (form, 2, "one <P> two"): n
        for form, n in (("plain", 1000), ("psm", 500), ("spm", 500))
    }
    assert counts == pytest.approx(expected, rel=0.15)
    assert collect_sorted_tuples(fill_in_middle(docs.limit(0))) == []


@pytest.mark.parametrize(
    "marks",
    [("<P>", "<P>", "<M>"), ("##", "<S>", "<M>"), ("<P>", ">S", "<M>"), ("", "a", "b")],
)
def test_rejects_sentinels_that_are_ambiguous_after_concatenation(marks):
    with pytest.raises(ValueError, match="told apart"):
        SentinelTokens(*marks)
