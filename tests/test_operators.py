"""Tests for the generic operators against pure-Python reference implementations."""

from __future__ import annotations

import random
from collections import Counter
from functools import partial

import pytest

from eurotally.operators.grouping import (
    SALT_COLUMN,
    replicate_aggregates_per_salt,
    with_salt,
    with_total_row,
)
from eurotally.operators.latest import latest_per_key, filter_new_or_newer
from eurotally.operators.links import resolve_roots
from eurotally.operators.lookup import KeySet
from eurotally.operators.matching import match_fifo
from eurotally.operators.ordered import (
    MAX_GROUP_ROWS_SETTING,
    highest,
    in_line_order,
    in_order,
    lowest,
    total,
)
from eurotally.operators.runs import RunSpec
from tests.support.tables import make_df, collect_sorted_tuples

LINE_SCHEMA = "key int, line_no bigint, value bigint, closes boolean"


@pytest.fixture(scope="module")
def groups():
    """Return sorted lines per key that cross block and span boundaries and include both 64-bit extremes."""
    rng = random.Random(7)
    random_line_nos = {
        rng.choice([0, 2**12, 2**36, -(2**40)]) * rng.randint(0, 3) + rng.randint(-9, 9)
        for _ in range(400)
    }
    line_nos_by_key = {
        0: [-(2**63), *sorted(random_line_nos), 2**63 - 1],
        1: [5],
        2: list(range(0, 2**40, 2**35)),
        3: list(range(4090, 4100)),
    }
    close_prob = {0: 0.2, 1: 1.0, 2: 0.0, 3: 1.0}
    return {
        key: [
            (
                key,
                line_no,
                rng.choice([None, -3, -1, 2, 4]),
                rng.random() < close_prob[key],
            )
            for line_no in line_nos
        ]
        for key, line_nos in line_nos_by_key.items()
    }


def groups_to_df(spark, groups):
    return make_df(
        spark, LINE_SCHEMA, [line for lines in groups.values() for line in lines]
    ).repartition(5)


def aggregate_values(agg_func, lines):
    values = [line[2] for line in lines if line[2] is not None]
    return agg_func(values) if values else None


@pytest.fixture
def session(spark):
    """Return a session whose group size limit splits the two large groups but not the two small ones."""
    session = spark.newSession()
    session.conf.set(MAX_GROUP_ROWS_SETTING, "12")
    return session


@pytest.mark.parametrize(
    "ordered",
    [in_line_order, partial(in_order, order=["line_no"])],
    ids=["blocks", "ranges"],
)
def test_running_aggregates_are_independent_of_slicing(session, groups, ordered):
    forward_pass = ordered(groups_to_df(session, groups), ["key"]).running(
        sum=total("value"), low=lowest("value").before()
    )
    result = forward_pass.backwards().running(high=highest("value").before()).rows
    assert collect_sorted_tuples(result, "key", "line_no", "sum", "low", "high") == [
        (
            key,
            line[1],
            aggregate_values(sum, lines[: i + 1]),
            aggregate_values(min, lines[:i]),
            aggregate_values(max, lines[i + 1 :]),
        )
        for key, lines in groups.items()
        for i, line in enumerate(lines)
    ]


def test_only_large_groups_are_sliced_and_slices_are_balanced_despite_ties(session):
    df = session.range(8010).selectExpr("int(id < 10) AS key", "0 AS moment", "id")
    small, large = in_order(df, ["key"], ["moment", "id"]).parts
    assert (small.rows.count(), small.slices) == (10, ())
    assert (
        max(row["count"] for row in large.rows.groupBy(*large.slices).count().collect())
        < 2000
    )


def test_runs_are_merged_across_blocks_and_spans(spark, groups):
    expected = []
    for key, lines in groups.items():
        run = []
        for line in lines:
            run.append(line)
            if line[3] or line is lines[-1]:
                expected.append(
                    (key, line[1], line[3], run[0][1], aggregate_values(sum, run))
                )
                run = []
    run_spec = RunSpec(
        ["key"], "closes", {"first": lowest("line_no"), "sum": total("value")}
    )
    assert (
        collect_sorted_tuples(
            run_spec.collapse(groups_to_df(spark, groups)),
            "key",
            "line_no",
            "closed",
            "first",
            "sum",
        )
        == expected
    )


def test_each_block_emits_at_most_two_partial_runs(spark):
    df = spark.range(40_000).selectExpr("1 AS key", "id AS line_no")
    segments_df = RunSpec(["key"], "line_no % 3 = 0", {}).within_blocks(df)
    assert segments_df.filter("NOT whole").count() <= 2 * 10


def test_matches_units_in_fifo_order(session, groups):
    expected = Counter()
    for key, lines in groups.items():
        units_in, units_out = (
            [line[1] for line in lines for _ in range(sign * (line[2] or 0))]
            for sign in (1, -1)
        )
        expected.update((key, *pair) for pair in zip(units_in, units_out, strict=False))
    flows = in_order(groups_to_df(session, groups).dropna(), ["key"], ["line_no"])
    pairs = match_fifo(flows, "value", ["line_no"])
    actual = collect_sorted_tuples(
        pairs, "key", "inflow.line_no", "outflow.line_no", "matched"
    )
    assert actual == sorted((*pair, units) for pair, units in expected.items())


def test_resolve_roots_handles_long_chains_and_cycles(spark):
    rng = random.Random(3)
    edges = {node: rng.randrange(330) for node in range(300)}
    edges |= {node: node + 1 for node in range(1000, 1150)} | {1150: 1100}
    edges |= {node: node - 1 for node in range(2001, 2100)} | {
        3000: 3000,
        2999: 3000,
        4000: 4001,
        4001: 4000,
    }

    def find_root(node):
        path = []
        while node in edges and node not in path:
            path.append(node)
            node = edges[node]
        return min(path[path.index(node) :]) if node in edges else node

    roots = resolve_roots(make_df(spark, "node bigint, target bigint", edges.items()))
    assert dict(roots.collect()) == {node: find_root(node) for node in edges}


def test_large_group_is_salted_and_its_aggregate_replicated_per_salt(spark):
    salted_df = with_salt(
        spark.range(400_000).selectExpr("if(id < 50, 2, 1) AS key", "id AS line_no")
    )
    replicated = replicate_aggregates_per_salt(
        salted_df, ["key"], "min", first="line_no"
    ).collect()
    assert {(row.key, row.first) for row in replicated} == {(1, 50), (2, 0)}
    assert len({row[SALT_COLUMN] for row in replicated if row.key == 1}) > 90
    assert len({row[SALT_COLUMN] for row in replicated if row.key == 2}) == 1


def test_total_row_is_distinct_from_key_with_same_label(spark):
    df = make_df(
        spark,
        "scope int, name string, amount bigint",
        [(1, "Sum", 2), (1, "a", 3), (1, "a", 4), (2, "a", None)],
    )
    assert collect_sorted_tuples(
        with_total_row(df, ["scope"], ["name"], ["amount"])
    ) == [
        (1, False, "Sum", 2),
        (1, False, "a", 7),
        (1, True, "Sum", 9),
        (2, False, "a", None),
        (2, True, "Sum", None),
    ]


def test_keeps_only_new_keys_and_higher_versions(spark):
    schema = "key int, version int, value string"
    existing_df = make_df(
        spark, schema, [(1, None, "old"), (2, 5, "old"), (3, 5, "old")]
    )
    incoming_df = make_df(
        spark,
        schema,
        [
            (1, None, "x"),
            (1, 1, "a"),
            (1, 2, None),
            (2, 5, "b"),
            (3, 4, "c"),
            (4, None, "d"),
        ],
    )
    latest_df = latest_per_key(incoming_df, ["key"], ["version"])
    assert collect_sorted_tuples(
        filter_new_or_newer(latest_df, existing_df, ["key"], ["version"])
    ) == [(1, 2, None), (4, None, "d")]


@pytest.mark.parametrize("session_name", ["spark", "strained_spark"])
def test_key_set_filters_exactly_with_and_without_broadcast(request, session_name):
    session = request.getfixturevalue(session_name)
    schema = "name string, number int"
    df = make_df(
        session,
        schema,
        [("a", 1), ("b", 1), ("b", 1), ("b", 2), ("c", 1), ("d", 2), (None, 1)],
    )
    keys = KeySet(
        make_df(session, schema, [("b", 1), ("b", 1), ("d", 2)]), ["name", "number"]
    )
    assert collect_sorted_tuples(keys.pick(df)) == [("b", 1), ("b", 1), ("d", 2)]
    assert collect_sorted_tuples(keys.omit(df)) == [
        ("a", 1),
        ("b", 2),
        ("c", 1),
        (None, 1),
    ]
    assert KeySet(df.limit(0), ["name"]).pick(df).isEmpty()
