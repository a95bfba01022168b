"""Tests that approximate aggregates, samples and numerically solved return rates stay within their error bounds."""

from __future__ import annotations

import math
from collections import defaultdict
from datetime import datetime
from decimal import Decimal

import pytest

from eurotally.audits.bookings import draw_audit_sample
from eurotally.plans.analytics import queries as analytics
from eurotally.plans.audits import queries as audits
from eurotally.plans.inputs import Inputs
from eurotally.plans.positions import queries as positions
from eurotally.reports.activity import QUANTILES
from tests.support.comparison import expected_rows
from tests.support.tables import collect_sorted_tuples, write_tables


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def legs(data_dir):
    return expected_rows("trade_legs_in_eur", data_dir).to_pylist()


def group_rows(rows, key_func):
    groups = defaultdict(list)
    for row in rows:
        groups[key_func(row)].append(row)
    return groups


def test_quantile_rank_error_is_within_half_a_percent(spark, data_dir, legs):
    groups = group_rows(
        (leg for leg in legs if leg["realized_pl"]),
        lambda leg: (leg["trade_ts"].year, leg["asset_category"]),
    )
    rows = analytics.pl_quantiles(spark, data_dir).collect()
    assert {(row.year, row.asset_category): row.legs for row in rows} == {
        key: len(group) for key, group in groups.items()
    }
    for row in rows:
        values = sorted(leg["pl_eur"] for leg in groups[row.year, row.asset_category])
        for name, quantile in QUANTILES.items():
            min_rank = max(math.floor((quantile - 0.005) * row.legs), 1)
            max_rank = min(math.ceil((quantile + 0.005) * row.legs) + 1, row.legs)
            assert values[min_rank - 1] <= row[name] <= values[max_rank - 1]


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    groups = defaultdict(list)
    for leg in expected_rows("distinct_legs", data_dir).to_pylist():
        if leg["trade_ts"] and leg["asset_category"]:
            for month in (0, leg["trade_ts"].month):
                groups[leg["trade_ts"].year, month, leg["asset_category"]].append(leg)
    approx_counts = {
        row[:3]: row[3:]
        for row in analytics.active_statement_counts(spark, data_dir).collect()
    }
    assert approx_counts.keys() == groups.keys()
    for key, group in groups.items():
        exact_counts = [
            len({leg[column] for leg in group} - {None})
            for column in ("statement_id", "symbol")
        ]
        assert approx_counts[key] == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_audit_sample_matches_inclusion_probabilities(spark, data_dir, legs):
    weights = {
        (row.statement_id, row.line_no): row.weight
        for row in audits.audit_sample(spark, data_dir).collect()
    }
    for group in [legs, *group_rows(legs, lambda leg: leg["currency"]).values()]:
        probabilities = {
            (leg["statement_id"], leg["line_no"]): min(1, abs(leg["pl_eur"]) / 5000)
            for leg in group
        }
        assert {key for key, p in probabilities.items() if p == 1} <= weights.keys()
        assert all(
            weights[key] * probabilities[key] == pytest.approx(1)
            for key in weights.keys() & probabilities.keys()
        )
        stddev = math.sqrt(sum(p * (1 - p) for p in probabilities.values()))
        assert (
            abs(
                len(weights.keys() & probabilities.keys()) - sum(probabilities.values())
            )
            <= 3 + 5 * stddev
        )


def test_audit_sample_depends_on_seed_but_not_partitioning(spark, sample_dir):
    legs_df = Inputs(spark, sample_dir).trades().legs()
    sample = collect_sorted_tuples(draw_audit_sample(legs_df))
    assert collect_sorted_tuples(draw_audit_sample(legs_df.repartition(7))) == sample
    assert collect_sorted_tuples(draw_audit_sample(legs_df, seed=1)) != sample


def test_return_rates_yield_zero_net_present_value(spark, sample_dir):
    stock_legs = [
        leg
        | {
            "day": leg["trade_ts"].toordinal(),
            "flow": float((leg["fee"] or 0) - leg["price"] * leg["quantity"])
            / leg["rate"],
        }
        for leg in expected_rows("trade_legs_in_eur", sample_dir).to_pylist()
        if "Stock" in leg["asset_category"]
        and leg["symbol"]
        and leg["price"] is not None
        and leg["quantity"]
    ]
    closed_positions = {
        key: group
        for key, group in group_rows(
            stock_legs,
            lambda leg: (leg["statement_id"], leg["symbol"], leg["currency"]),
        ).items()
        if sum(leg["quantity"] for leg in group) == 0
        and all(leg["flow"] * float(leg["quantity"]) < 0 for leg in group)
        and max(leg["day"] for leg in group if leg["flow"] < 0)
        < min(leg["day"] for leg in group if leg["flow"] > 0)
    }
    returns_by_position = {
        row[:3]: row
        for row in positions.position_return_rate(spark, sample_dir).collect()
    }
    assert returns_by_position.keys() == closed_positions.keys() != set()
    for key, group in closed_positions.items():
        first_day, rate = (
            min(leg["day"] for leg in group),
            returns_by_position[key].log_return,
        )
        assert (
            returns_by_position[key].days
            == max(leg["day"] for leg in group) - first_day
        )
        npv_at_lower_rate, npv_at_higher_rate = (
            math.fsum(
                leg["flow"] * math.exp(-(rate + delta) * (leg["day"] - first_day) / 365)
                for leg in group
            )
            for delta in (-1e-9, 1e-9)
        )
        assert npv_at_lower_rate > 0 > npv_at_higher_rate


def test_extreme_returns_are_computed_without_overflow_or_clamping(spark, tmp_path):
    trades_by_symbol = {
        "UP": [
            ("2000-01-01", "1", "0.000001"),
            ("2000-01-02", "-0.5", "2000000000000"),
            ("2030-01-01", "-0.5", "1"),
        ],
        "DOWN": [
            ("1970-01-01", "0.5", "1"),
            ("2000-01-01", "0.5", "2000000000000"),
            ("2000-01-02", "-1", "0.000001"),
        ],
        "EVEN": [
            ("2020-01-01", "1", "5"),
            ("2020-02-01", "1", "5"),
            ("2020-03-01", "-2", "5"),
        ],
        "SAME DAY": [("2020-01-01", "1", "5"), ("2020-01-01", "-1", "6")],
        "SHORT": [("2020-01-01", "-1", "5"), ("2020-01-02", "1", "6")],
        "GIFT": [("2020-01-01", "1", "0"), ("2020-01-02", "-1", "6")],
    }
    rows = [
        {
            "statement_id": statement_id,
            "line_no": line_no,
            "asset_category": "Stocks",
            "currency": "EUR",
            "symbol": symbol,
        }
        | {
            "trade_ts": datetime.fromisoformat(trade_date),
            "quantity": Decimal(quantity),
            "price": Decimal(price),
            "realized_pl": 0,
        }
        for statement_id, (symbol, trades) in enumerate(trades_by_symbol.items())
        for line_no, (trade_date, quantity, price) in enumerate(trades)
    ]
    returns_df = positions.position_return_rate(
        spark, write_tables(tmp_path, trade_legs=rows)
    )
    annualized_log_return = 365 * math.log(1e18)
    expected = {"UP": annualized_log_return, "DOWN": -annualized_log_return, "EVEN": 0}
    assert dict(returns_df.select("symbol", "log_return").collect()) == pytest.approx(
        expected, abs=1e-9
    )
