"""Loss carryforwards and the flat tax on the remaining income."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eurotally.functions.money import sum_net
from eurotally.ledgers.cash import IS_DIVIDEND, IS_INTEREST, CashLedger
from eurotally.ledgers.trades import IS_STOCK
from eurotally.operators.grouping import union_by_name, summarize
from eurotally.reports.dividends import withholding_credit

# The flat tax rate on capital income, the solidarity surcharge on that tax, and the annual tax-free
# allowance per person in EUR, as in effect from 2009 to 2022.
FLAT_TAX_RATE = 0.25
SURCHARGE_RATE = 0.055
SAVER_ALLOWANCE = 801


def compute_stock_loss_carryforward(
    legs: DataFrame, statements: DataFrame
) -> DataFrame:
    """Compute net stock P&L per account and tax year, offsetting prior-year losses against later gains."""
    annual_totals = _sum_by_account_year(
        legs.filter(IS_STOCK).selectExpr("statement_id", "pl_eur AS net_eur"),
        statements,
    )
    return _with_loss_carryforward(
        annual_totals, "net_eur", "carried_in_eur"
    ).selectExpr(
        "*",
        "greatest(carried_in_eur + net_eur, 0) AS taxable_eur",
        "least(carried_in_eur + net_eur, 0) AS carried_out_eur",
    )


def estimate_tax(
    legs: DataFrame, cash: CashLedger, statements: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Estimate flat tax and surcharge per private account and year, assuming its holders have no other accounts.

    Stock losses offset stock gains only; other losses offset all income. Both carry forward.
    Interest paid is not deductible. A joint account has two allowances, and the foreign withholding
    tax credit is capped at the tax due.
    """
    income = union_by_name(
        legs.selectExpr(
            "statement_id",
            f"if({IS_STOCK}, pl_eur, 0) AS stock_eur",
            f"if({IS_STOCK}, 0, pl_eur) AS other_eur",
        ),
        cash.entries()
        .filter(f"{IS_DIVIDEND} OR ({IS_INTEREST} AND amount > 0)")
        .selectExpr("statement_id", "amount_eur AS other_eur"),
        withholding_credit(cash).select("statement_id", "creditable_eur"),
    )
    annual_totals = _with_loss_carryforward(
        _sum_by_account_year(income, statements), "stock_eur", "old_stock_losses"
    ).selectExpr(
        "*", "greatest(old_stock_losses + stock_eur, 0) + other_eur AS pooled_eur"
    )
    taxable_income = (
        _with_loss_carryforward(annual_totals, "pooled_eur", "old_other_losses")
        .join(accounts, "account_id", "left")
        .filter("NOT account_type <=> 'company'")
        .selectExpr(
            "*", f"if(account_type = 'joint', 2, 1) * {SAVER_ALLOWANCE} AS allowance"
        )
        .selectExpr(
            "*", "greatest(old_other_losses + pooled_eur - allowance, 0) AS taxable_eur"
        )
        .selectExpr(
            "*", f"least(creditable_eur, taxable_eur * {FLAT_TAX_RATE}) AS credited_eur"
        )
    )
    tax_expr = f"(taxable_eur * {FLAT_TAX_RATE} - credited_eur)"
    return taxable_income.selectExpr(
        "account_id",
        "tax_year",
        "stock_eur",
        "other_eur",
        "least(old_stock_losses + stock_eur, 0) AS stock_losses_left_eur",
        "least(old_other_losses + pooled_eur, 0) AS other_losses_left_eur",
        "taxable_eur",
        "credited_eur",
        f"{tax_expr} AS tax_eur",
        f"{tax_expr} * {SURCHARGE_RATE} AS surcharge_eur",
    )


def _sum_by_account_year(amounts: DataFrame, statements: DataFrame) -> DataFrame:
    """Sum amounts by account and tax year, pre-aggregating by statement so pooled statements don't skew the join."""
    sum_exprs = [
        f"{sum_net(name)} AS {name}"
        for name in amounts.columns
        if name != "statement_id"
    ]
    assigned_statements = statements.filter(
        "account_id IS NOT NULL AND tax_year IS NOT NULL"
    )
    by_statement = summarize(amounts, ["statement_id"], *sum_exprs).join(
        assigned_statements, "statement_id"
    )
    return summarize(by_statement, ["account_id", "tax_year"], *sum_exprs)


def _with_loss_carryforward(
    annual_totals: DataFrame, pl_col: str, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the account's unused ``pl_col`` losses from prior years.

    The carryforward resets in any year in which cumulative P&L reaches its high-water mark, so the
    amount carried into a year is the sum since the last reset.
    """
    running_window = "OVER (PARTITION BY account_id ORDER BY tax_year)"
    prior_years_frame = (
        "ORDER BY tax_year ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    return (
        annual_totals.selectExpr("*", f"sum({pl_col}) {running_window} AS running")
        .selectExpr(
            "*", f"running >= greatest(max(running) {running_window}, 0) AS is_settled"
        )
        .selectExpr(
            "*",
            f"count_if(is_settled) OVER (PARTITION BY account_id {prior_years_frame}) AS period",
        )
        .selectExpr(
            *annual_totals.columns,
            f"least(sum({pl_col}) OVER (PARTITION BY account_id, period {prior_years_frame}), 0) AS {output_col}",
        )
    )
