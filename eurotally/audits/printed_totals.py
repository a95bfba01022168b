"""Reconciliation of the broker's printed totals with their detail lines."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eurotally.functions.money import to_wide_decimal, is_within_one_cent
from eurotally.functions.parsing import try_parse_number
from eurotally.ledgers.sections import SECTION_KEY, StatementText
from eurotally.ledgers.statements import ledger_layout
from eurotally.operators.ordered import highest, total
from eurotally.operators.runs import RunSpec
from eurotally.schemas import LINE_KEY
from eurotally.vocabulary import CASH_SECTIONS, PAYOUT_FIELDS, TRADES


def reconcile_cash_totals(text: StatementText) -> DataFrame:
    """Reconcile each 'Total' line in a cash section with the records since the previous total or header."""
    records = text.fields(
        ledger_layout(CASH_SECTIONS).only("currency", "amount")
    ).selectExpr(
        *SECTION_KEY,
        "line_no",
        "amount",
        f"coalesce(contains(currency, 'Total') OR amount = '{PAYOUT_FIELDS['amount']}', false) AS is_marker",
        "currency <=> 'Total' AS is_checked",
    )
    return _reconcile(records, "section").selectExpr(
        *LINE_KEY,
        "section",
        "covered AS entries",
        "printed",
        "computed",
        "coalesce(agrees, false) AS agrees",
    )


def reconcile_trade_totals(text: StatementText) -> DataFrame:
    """Reconcile each printed 'SubTotal' and 'Total' of realized P/L with its legs.

    A total covers the legs since the previous total; a subtotal covers those since the previous total
    or subtotal. ``agrees`` is null if no amount is printed.
    """
    records = (
        text.fields(ledger_layout([TRADES]).only("row_kind", "amount"))
        .selectExpr(
            *LINE_KEY,
            "row_kind",
            "amount",
            "explode(array('SubTotal', 'Total')) AS level",
        )
        .filter("row_kind IN ('Data', 'Total', level)")
        .selectExpr(
            "*", "row_kind != 'Data' AS is_marker", "row_kind = level AS is_checked"
        )
    )
    return _reconcile(records, "level").selectExpr(
        *LINE_KEY, "level", "covered AS legs", "printed", "computed", "agrees"
    )


def _reconcile(records: DataFrame, group_column: str) -> DataFrame:
    block_totals = RunSpec(
        ["statement_id", group_column],
        closes="is_marker",
        folds={
            "is_checked": highest("is_checked"),
            "covered": total("bigint(NOT is_marker)"),
            "printed": highest("if(is_marker, value, NULL)"),
            "computed": total("if(is_marker, 0, value)"),
        },
    ).collapse(records.selectExpr("*", f"{try_parse_number('amount')} AS value"))
    return block_totals.filter("is_checked").selectExpr(
        *LINE_KEY,
        group_column,
        "covered",
        "printed",
        f"{to_wide_decimal('computed')} AS computed",
        f"{is_within_one_cent('printed', 'computed')} AS agrees",
    )
