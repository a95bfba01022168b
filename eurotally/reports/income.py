"""Dividend, withholding tax and interest reports, standalone and combined with trading P&L."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eurotally.functions.money import (
    sum_gains,
    sum_losses,
    sum_net,
    row_total,
    to_wide_decimal,
)
from eurotally.ledgers.cash import IS_DIVIDEND, IS_INTEREST, IS_WITHHOLDING, CashLedger
from eurotally.operators.grouping import summarize, with_total_row

PAYOUT_KEYS = ("currency", "asset", "country")
INCOME_KINDS = ("trades", "dividends", "withholding", "interest")


def aggregate_payouts_by_country(cash: CashLedger) -> DataFrame:
    """Aggregate each statement's 'dividends' and 'withholding' reports by currency, asset and issuer country.

    Ordinary and 871(m) withholding are combined in one report; a statement may have either or neither.
    """
    return summarize(
        cash.described().filter(f"NOT {IS_INTEREST}"),
        [
            "statement_id",
            f"if({IS_DIVIDEND}, 'dividends', 'withholding') AS report",
            *PAYOUT_KEYS,
        ],
        f"{to_wide_decimal('sum(amount)')} AS amount",
        "sum(amount_eur) AS amount_eur",
    )


def build_payout_report(cash: CashLedger) -> DataFrame:
    """Add a total row per statement and report to the output of ``aggregate_payouts_by_country``.

    The total row's ``amount`` mixes currencies.
    """
    return with_total_row(
        aggregate_payouts_by_country(cash),
        ["statement_id", "report"],
        PAYOUT_KEYS,
        ["amount", "amount_eur"],
    )


def interest_report(cash: CashLedger) -> DataFrame:
    """Sum interest received and paid per currency, split by each entry's sign, with a total row per statement."""
    by_currency = summarize(
        cash.entries().filter(IS_INTEREST),
        ["statement_id", "currency"],
        f"{to_wide_decimal(sum_gains('amount'))} AS received",
        f"{to_wide_decimal(sum_losses('amount'))} AS paid",
        f"{sum_gains('amount_eur')} AS received_eur",
        f"{sum_losses('amount_eur')} AS paid_eur",
    )
    return with_total_row(
        by_currency,
        ["statement_id"],
        ["currency"],
        ["received", "paid", "received_eur", "paid_eur"],
    )


def income_crosstab(legs: DataFrame, entries: DataFrame) -> DataFrame:
    """Cross-tabulate EUR income by currency and income kind, with row and column totals. Empty cells are null."""
    by_currency = summarize(
        _union_income(legs, entries),
        ["statement_id", "currency"],
        *(f"sum({kind}) AS {kind}" for kind in INCOME_KINDS),
    )
    return with_total_row(
        by_currency, ["statement_id"], ["currency"], INCOME_KINDS
    ).selectExpr(
        "statement_id",
        "is_total",
        "currency",
        *(
            f"if(is_total, coalesce({kind}, 0), {kind}) AS {kind}"
            for kind in INCOME_KINDS
        ),
        f"{row_total(INCOME_KINDS)} AS row_sum",
    )


def compute_monthly_income(
    legs: DataFrame, entries: DataFrame, statements: DataFrame
) -> DataFrame:
    """Compute income by kind and the year-to-date total for all twelve months of each statement's tax year."""
    monthly_totals = summarize(
        _union_income(legs, entries),
        [
            "statement_id",
            "year(booked_on) AS booked_year",
            "month(booked_on) AS booked_month",
        ],
        *(f"sum({kind}) AS {kind}" for kind in INCOME_KINDS),
    )
    month_grid = monthly_totals.join(
        statements.filter("tax_year IS NOT NULL"), "statement_id"
    ).selectExpr("*", "explode(sequence(1, 12)) AS month")
    in_month = "booked_year = tax_year AND booked_month = month"
    in_year_to_date = "booked_year = tax_year AND booked_month <= month"
    return summarize(
        month_grid,
        ["statement_id", "month", "tax_year"],
        *(f"{sum_net(kind, in_month)} AS {kind}_eur" for kind in INCOME_KINDS),
        f"{sum_net(row_total(INCOME_KINDS), in_year_to_date)} AS year_to_date_eur",
    )


def _union_income(legs: DataFrame, entries: DataFrame) -> DataFrame:
    trading_income = legs.selectExpr(
        "statement_id", "currency", "date(trade_ts) AS booked_on", "pl_eur AS trades"
    )
    cash_income = entries.selectExpr(
        "statement_id",
        "currency",
        "cash_date AS booked_on",
        f"if({IS_DIVIDEND}, amount_eur, NULL) AS dividends",
        f"if({IS_WITHHOLDING}, amount_eur, NULL) AS withholding",
        f"if({IS_INTEREST}, amount_eur, NULL) AS interest",
    )
    return trading_income.unionByName(cash_income, allowMissingColumns=True)
