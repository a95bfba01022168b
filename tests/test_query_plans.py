"""Tests for physical plan properties that running on small datasets cannot reveal."""

from __future__ import annotations

import re

import pytest

from eurotally import DailyRates, StatementReports
from eurotally.ledgers.statements import ledger_layout
from eurotally.plans.inputs import Inputs
from eurotally.plans.registry import named_queries
from tests.support.worked_example import quotes

LINE_ORDERED_QUERIES = [
    "round_trip_totals",
    "cash_total_reconciliation",
    "trade_total_reconciliation",
    "derivative_leg_ledger",
    "first_option_round_trips",
    "unsound_round_trips",
    "domestic_option_check",
]
OTHER_QUERIES = [
    "category_remarks",
    "derivative_income_split",
    "book_pl_totals",
    "dividend_holdings",
    "heavy_symbols",
]


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plan(spark, sample_dir, plan_of):
    return lambda name: plan_of(named_queries()[name](spark, sample_dir))


@pytest.mark.parametrize("name", LINE_ORDERED_QUERIES + OTHER_QUERIES)
def test_queries_avoid_python_udfs_cross_joins_and_single_partitions(plan, name):
    assert not re.search(
        "Python|Pandas|MapInArrow|CartesianProduct|NestedLoop|SinglePartition",
        plan(name),
    )


@pytest.mark.parametrize("report", ["profit_and_loss", "payouts", "fx_effect"])
def test_reports_avoid_python_udfs_cross_joins_and_single_partitions(
    spark, sample_dir, plan_of, report
):
    df = getattr(StatementReports(Inputs(spark, sample_dir).parsed()), report)()
    assert not re.search(
        "Python|Pandas|MapInArrow|CartesianProduct|NestedLoop|SinglePartition",
        plan_of(df),
    )


def test_statement_text_is_scanned_and_shuffled_once_without_broadcasts(
    strained_spark, sample_dir
):
    records = Inputs(strained_spark, sample_dir).text.fields(
        ledger_layout(), keep_malformed=True
    )
    records.collect()
    final_plan = records._jdf.queryExecution().executedPlan().executedPlan().toString()
    assert (
        final_plan.count("FileScan"),
        final_plan.count("ReusedExchange"),
        final_plan.count("SortAggregate"),
    ) == (1, 1, 0)


@pytest.mark.parametrize("name", LINE_ORDERED_QUERIES)
def test_no_window_partition_covers_entire_statement(plan, name):
    partition_specs = re.findall(
        r"windowspecdefinition\(([^()]*), line_no#\d+L ASC", plan(name)
    )
    assert partition_specs
    assert all(
        re.search("_block#|stretch#|_salt#", columns) for columns in partition_specs
    )


def test_top_n_limit_is_applied_before_shuffle(plan):
    assert re.search(r"row_number\(\), 5, Partial", plan("top_symbols"))


def test_scans_use_predicate_pushdown_and_column_pruning(plan):
    pushed_filters, read_schema = re.search(
        r"trade_legs.parquet\]\nPushedFilters: (.*)\nReadSchema: (.*)",
        plan("worthless_option_losses"),
    ).groups()
    assert "StringContains(asset_category,Options)" in pushed_filters
    assert not re.search("symbol|price|fee|basis|sent_at", read_schema)


def test_line_is_split_once_regardless_of_field_count(spark, sample_dir, plan_of):
    splits = re.findall(
        r"regexp_extract_all\(concat\(text#",
        plan_of(Inputs(spark, sample_dir).parsed().trades.legs()),
    )
    assert len(splits) == 1


def test_rates_are_broadcast_only_if_daily_table_is_small(spark, sample_dir, plan_of):
    legs = Inputs(spark, sample_dir).table("trade_legs")
    long_range_quotes = spark.range(40).selectExpr(
        "string(id DIV 2) AS currency",
        "make_date(1000 + 1000 * int(id % 2), 1, 1) AS rate_date",
        "1D AS rate",
    )
    assert "BroadcastHashJoin" in plan_of(
        DailyRates.from_quotes(quotes(spark)).attach(legs, "trade_ts")
    )
    assert "BroadcastHashJoin" not in plan_of(
        DailyRates.from_quotes(long_range_quotes).attach(legs, "trade_ts")
    )
