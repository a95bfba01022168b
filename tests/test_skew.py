"""Tests that hot keys are distributed across tasks without adaptive query execution and without losing rows."""

from __future__ import annotations

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import spark_partition_id

from eurotally.ledgers.sections import StatementText
from eurotally.operators.lookup import MAX_BROADCAST_BYTES_SETTING
from eurotally.operators.ordered import MAX_GROUP_ROWS_SETTING
from eurotally.operators.skew import skew_join, deduplicate_within_batches
from tests.support.tables import make_df, collect_sorted_tuples


@pytest.fixture(scope="module")
def unaided_spark(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    session.conf.set(MAX_BROADCAST_BYTES_SETTING, "-1")
    session.conf.set(MAX_GROUP_ROWS_SETTING, "100")
    return session


def get_shuffle_bytes(plan):
    """Return the total uncompressed bytes shuffled by the exchanges of an executed plan."""
    node_bytes = (
        plan.metrics().apply("dataSize").value() if plan.nodeName() == "Exchange" else 0
    )
    return node_bytes + sum(
        get_shuffle_bytes(plan.children().apply(i))
        for i in range(plan.children().size())
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
@pytest.mark.parametrize("session_name", ["spark", "strained_spark"])
def test_skew_join_matches_regular_join(request, session_name, how):
    session = request.getfixturevalue(session_name)
    keys = (
        [("a", 1)] * 20
        + [(None, 1)] * 10
        + [("unlisted", 1)] * 10
        + [("a", 2), ("b", 1)]
    )
    left_df = make_df(session, "name string, number int", keys).repartition(4)
    right_rows = [
        ("a", 1, "x"),
        ("a", 1, "y"),
        ("b", 1, None),
        (None, 1, "z"),
        ("c", 1, "unused"),
    ]
    right_df = make_df(session, "name string, number bigint, value string", right_rows)
    assert collect_sorted_tuples(
        skew_join(left_df, right_df, ["name", "number"], how)
    ) == collect_sorted_tuples(left_df.join(right_df, ["name", "number"], how))


@pytest.mark.parametrize("hot_key", ["0", "NULL"])
def test_skew_join_distributes_hot_key_across_partitions(unaided_spark, hot_key):
    left_df = unaided_spark.range(0, 6400, numPartitions=32).selectExpr(
        f"if(id % 2 = 0, {hot_key}, id) AS key"
    )
    right_df = unaided_spark.range(6400).selectExpr("id AS key", "-id AS value")
    joined_df = skew_join(left_df, right_df, ["key"], "left", stored=True)
    partition_sizes = [
        row["count"]
        for row in joined_df.select(spark_partition_id().alias("n"))
        .groupBy("n")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 6400 and max(partition_sizes) < 800


def test_deduplicates_within_batches_and_preserves_distinct_rows(spark):
    df = spark.range(0, 60_000, numPartitions=2).selectExpr(
        "if(id < 3, id, NULL) AS line_no",
        "CAST(1.5 AS decimal(20, 6)) AS amount",
        "DATE'2020-01-02' AS day",
    )
    deduplicated = collect_sorted_tuples(deduplicate_within_batches(df))
    assert set(deduplicated) == {
        (line_no, Decimal("1.5"), date(2020, 1, 2)) for line_no in (None, 0, 1, 2)
    }
    assert len(deduplicated) == 3 + 6
    assert deduplicate_within_batches(df.filter("line_no > 3")).isEmpty()


def test_statement_lines_are_deduplicated_before_shuffle(unaided_spark):
    lines = unaided_spark.range(0, 60_000, numPartitions=4).selectExpr(
        "7L AS statement_id",
        "least(id, 1) AS line_no",
        "if(id = 0, 'Interest,Amount', 'Interest,5') AS line_text",
    )
    records = StatementText(lines).records()
    assert [tuple(row) for row in records.collect()] == [
        (7, 1, "Interest", ["Amount"], ["5"])
    ]
    assert 0 < get_shuffle_bytes(records._jdf.queryExecution().executedPlan()) < 10_000


def test_large_section_is_distributed_and_all_rows_use_first_header(unaided_spark):
    lines = unaided_spark.range(-100, 60_000, numPartitions=4).selectExpr(
        "7L AS statement_id", "id AS line_no", "concat('Interest,', id) AS line_text"
    )
    records = (
        StatementText(lines)
        .records()
        .filter("field_names[0] = '-100' AND field_values[0] = string(line_no)")
    )
    partition_sizes = [
        row["count"]
        for row in records.select(spark_partition_id().alias("n"))
        .groupBy("n")
        .count()
        .collect()
    ]
    assert sum(partition_sizes) == 60_099 and max(partition_sizes) < 10_000
