"""Stock holdings across all statements of an account."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eurotally.functions.money import cash_flow, sum_net, to_wide_decimal
from eurotally.ledgers.trades import IS_STOCK
from eurotally.operators.grouping import union_by_name, summarize
from eurotally.operators.ordered import OrderedRows, in_order, lowest, total
from eurotally.operators.skew import skew_join
from eurotally.schemas import LINE_KEY
from eurotally.sources.scratch import stage_to_parquet

# Leg columns required for stock positions, in addition to the common ledger columns.
STOCK_COLUMNS = ("symbol", "quantity", "price", "fee")
HOLDING_KEY = ("account_id", "symbol", "currency")


def get_stock_trades(legs: DataFrame) -> DataFrame:
    """Return stock legs with a symbol, price and non-zero quantity, adding their cash flow as ``flow_eur``."""
    return legs.filter(
        f"{IS_STOCK} AND symbol IS NOT NULL AND price IS NOT NULL AND quantity != 0"
    ).selectExpr(
        *LINE_KEY,
        "symbol",
        "currency",
        "trade_ts",
        "quantity",
        "price",
        "rate",
        f"{cash_flow('price', 'quantity', 'coalesce(fee, 0)')} / rate AS flow_eur",
    )


def with_account(df: DataFrame, statements: DataFrame, *columns: str) -> DataFrame:
    """Add ``account_id`` and the given statement ``columns``, dropping rows with no known account."""
    account_statements = statements.filter("account_id IS NOT NULL")
    return skew_join(
        df,
        account_statements.select("statement_id", "account_id", *columns),
        ["statement_id"],
    )


def build_ordered_holdings(legs: DataFrame, statements: DataFrame) -> OrderedRows:
    """Group stock trades by account, symbol and currency, and order them chronologically."""
    trades = stage_to_parquet(
        with_account(get_stock_trades(legs), statements), "stock-trades"
    )
    return in_order(trades, HOLDING_KEY, ["trade_ts", *LINE_KEY])


def compute_average_cost(holdings: OrderedRows) -> DataFrame:
    """Compute each holding's remaining cost basis and realized gain at moving average cost.

    Units sold in excess of the position are ``uncovered`` and realize no gain or loss. A closed form
    avoids iterating over the legs: uncovered units follow from the minimum of the running quantity,
    and each purchase's cost is scaled by the product of the fractions remaining after each later sale.
    """
    running_totals = (
        holdings.running(bought=total("quantity"))
        .running(dip=lowest("least(bought, 0)").before())
        .adding("bought - quantity - coalesce(dip, 0) AS held_before")
        .adding("least(greatest(-quantity, 0), held_before) AS covered")
        .adding(
            """CASE WHEN covered = 0 THEN 0
                    WHEN covered = held_before THEN double('-infinity')
                    ELSE -log1p(double(covered) / double(held_before - covered)) END AS log_share_left"""
        )
        .backwards()
        .running(log_survival=total("log_share_left"))
    )
    is_purchase = "quantity > 0"
    realized_expr = f"if({is_purchase}, -flow_eur * expm1(log_survival), flow_eur * double(covered) / double(-quantity))"
    return summarize(
        running_totals.rows,
        HOLDING_KEY,
        f"{to_wide_decimal('sum(greatest(quantity, 0) - covered)')} AS held",
        f"{to_wide_decimal('sum(greatest(-quantity, 0) - covered)')} AS uncovered",
        f"{sum_net('-flow_eur * exp(log_survival)', is_purchase)} AS cost_eur",
        f"sum({realized_expr}) AS realized_eur",
    )


def dividend_holdings(
    dividends: DataFrame, legs: DataFrame, statements: DataFrame
) -> DataFrame:
    """Join each stock dividend to the ``shares`` its account held at the start of the payment date.

    ``legs`` must be deduplicated. They are pre-aggregated by day to bound the window partition size.
    """
    day_key = ["account_id", "symbol", "cash_date"]
    payments = dividends.filter("symbol IS NOT NULL")
    events = union_by_name(
        legs.filter(IS_STOCK).selectExpr(
            "statement_id",
            "symbol",
            "date(trade_ts) AS cash_date",
            "quantity AS bought",
        ),
        payments.selectExpr("statement_id", "symbol", "cash_date", "true AS is_payday"),
    ).filter("cash_date IS NOT NULL")
    agg_exprs = ("sum(bought) AS bought", "bool_or(is_payday) AS is_payday")
    by_statement = summarize(
        events, ["statement_id", "symbol", "cash_date"], *agg_exprs
    )
    daily_totals = summarize(
        with_account(by_statement, statements), day_key, *agg_exprs
    )
    prior_shares_expr = """sum(bought) OVER (PARTITION BY account_id, symbol ORDER BY cash_date
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""
    holdings = daily_totals.selectExpr(
        "*", f"{to_wide_decimal(f'coalesce({prior_shares_expr}, 0)')} AS shares"
    ).filter("is_payday")
    payments_with_shares = with_account(payments, statements).join(holdings, day_key)
    return payments_with_shares.selectExpr(
        *LINE_KEY,
        *day_key,
        "shares",
        "try_divide(double(amount), double(shares)) AS amount_per_share",
    )
