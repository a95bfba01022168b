"""Realized profit and loss (P&L) as reported by the broker, converted to EUR per trade leg."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from eurotally.functions.money import sum_net, to_wide_decimal
from eurotally.functions.text import literal
from eurotally.ledgers.trades import TradeLedger
from eurotally.operators.grouping import summarize, with_total_row
from eurotally.vocabulary import BASE_CURRENCY

PL_MEASURES = ("realized_pl", "pl_eur", "profit_eur", "loss_eur")

# An asset maps to a tax form asset class if its name contains the class token.
ASSET_LABEL_TOKENS = ("Option", "Stock", "CFD", "Futures")

_SUM_EXPRS = (
    f"{to_wide_decimal('sum(realized_pl)')} AS realized_pl",
    *(f"sum({name}) AS {name}" for name in PL_MEASURES[1:]),
)


def class_label_expr(token: str) -> str:
    """Return SQL for the minimum asset name containing ``token`` per statement in ``TradeLedger.by_category``."""
    return f"min(if(contains(asset, {literal(token)}), asset, NULL)) OVER (PARTITION BY statement_id)"


def aggregate_pl_by_currency_asset(trades: TradeLedger) -> DataFrame:
    """Aggregate P&L by statement, currency and asset. Each leg counts as profit or loss by its own sign."""
    return summarize(
        trades.by_category(*_SUM_EXPRS),
        ["statement_id", "currency", "asset"],
        *_SUM_EXPRS,
    )


def aggregate_pl_by_asset(detail: DataFrame) -> DataFrame:
    """Sum ``aggregate_pl_by_currency_asset`` output across currencies; ``realized_pl`` then mixes currencies."""
    return summarize(detail, ["statement_id", "asset"], *_SUM_EXPRS)


def build_pl_report(trades: TradeLedger) -> DataFrame:
    """Build the 'detail' and 'summary' reports in one table, each with a total row per statement."""
    report_rows = (
        trades.by_category(*_SUM_EXPRS)
        .selectExpr("*", "explode(array('detail', 'summary')) AS report")
        .withColumn("currency", expr("if(report = 'summary', 'All', currency)"))
    )
    return with_total_row(
        report_rows, ["statement_id", "report"], ["currency", "asset"], PL_MEASURES
    )


def option_profit_by_currency(trades: TradeLedger) -> DataFrame:
    """Sum the profit under each statement's option label, split into EUR and non-EUR trades."""
    labelled = trades.by_category("sum(profit_eur) AS profit_eur").selectExpr(
        "*", f"{class_label_expr('Option')} AS label"
    )
    is_base_currency = f"currency = '{BASE_CURRENCY}'"
    return summarize(
        labelled.filter("asset = label"),
        ["statement_id", "asset"],
        f"{sum_net('profit_eur', is_base_currency)} AS eur_trades_profit",
        f"{sum_net('profit_eur', f'NOT {is_base_currency}')} AS other_trades_profit",
    )


def asset_class_labels(trades: TradeLedger) -> DataFrame:
    """Return the label per statement and asset class, and the P&L under other labels, which the form omits."""
    label_entries = ", ".join(
        f"{literal(token)}, {class_label_expr(token)}" for token in ASSET_LABEL_TOKENS
    )
    by_token = (
        trades.by_category("sum(pl_eur) AS pl_eur")
        .selectExpr("*", f"map({label_entries}) AS labels")
        .selectExpr("*", "explode(labels) AS (token, label)")
    )
    is_other_label = "contains(asset, token) AND asset != label"
    return summarize(
        by_token,
        ["statement_id", "token"],
        "bool_or(contains(asset_category, token)) AS present",
        "coalesce(min(label), '') AS label",
        f"count(DISTINCT if({is_other_label}, asset, NULL)) AS other_labels",
        f"{sum_net('pl_eur', is_other_label)} AS other_pl_eur",
    )


def category_remarks(trades: TradeLedger) -> DataFrame:
    """Return the untrimmed ``remark`` suffix, if any, and the P&L per statement and hyphenated category."""
    categories = trades.by_category("count(*) AS legs", "sum(pl_eur) AS pl_eur").filter(
        "contains(asset_category, '-')"
    )
    remark = "if(asset = asset_category, NULL, substr(asset_category, length(asset) + 2)) AS remark"
    return summarize(
        categories,
        ["statement_id", "asset_category", "asset", remark],
        "sum(legs) AS legs",
        "sum(pl_eur) AS pl_eur",
    )


def top_symbols(legs: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` symbols by gain and by loss per statement, ignoring totals below one cent."""
    totals = summarize(
        legs.filter("symbol IS NOT NULL"),
        ["statement_id", "symbol"],
        "count(*) AS legs",
        "sum(pl_eur) AS pl_eur",
    )
    # Round before ranking, since floating-point error depends on summation order.
    classified = totals.selectExpr(
        "*", "if(pl_eur > 0, 'gain', 'loss') AS side", "round(abs(pl_eur), 8) AS size"
    )
    ranked = classified.filter("size >= 0.01").selectExpr(
        "statement_id",
        "side",
        "row_number() OVER (PARTITION BY statement_id, side ORDER BY size DESC, symbol) AS place",
        "symbol",
        "legs",
        "pl_eur",
    )
    # Spark also pushes this limit below the shuffle, so the window never processes a whole statement.
    return ranked.filter(f"place <= {top_n}")


def compute_book_totals(trades: TradeLedger, statements: DataFrame) -> DataFrame:
    """Aggregate P&L across statements per tax year: by currency and asset, by each alone, and overall."""
    by_statement = trades.by_category("count(*) AS legs", *_SUM_EXPRS).join(
        statements.filter("tax_year IS NOT NULL"), "statement_id"
    )
    grouping_sets = [
        ["tax_year", "currency", "asset"],
        ["tax_year", "currency"],
        ["tax_year", "asset"],
        ["tax_year"],
    ]
    totals = by_statement.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        expr(
            "array('detail', 'currency', 'asset', 'year')[int(grouping_id())] AS level"
        ),
        expr("sum(legs) AS legs"),
        expr("count(DISTINCT account_id) AS account_count"),
        expr("sum(profit_eur) AS profit_eur"),
        expr("sum(loss_eur) AS loss_eur"),
    )
    return totals.selectExpr(
        "tax_year",
        "level",
        "coalesce(currency, 'All') AS currency",
        "coalesce(asset, 'All') AS asset",
        "legs",
        "account_count",
        "profit_eur",
        "loss_eur",
    )
