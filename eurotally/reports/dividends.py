"""Dividends by security, with creditable and reclaimable withholding tax."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eurotally.functions.money import sum_net
from eurotally.functions.securities import is_cfd_symbol
from eurotally.ledgers.cash import IS_DIVIDEND, IS_WITHHOLDING, CashLedger
from eurotally.operators.grouping import summarize
from eurotally.operators.links import resolve_roots
from eurotally.operators.lookup import broadcast_if_small, measure_size_bytes
from eurotally.vocabulary import DEFAULT_RULES, TaxRules

# Maximum creditable withholding tax, as a fraction of the gross foreign dividend.
CREDITABLE_SHARE = 0.15


def filter_stock_dividends(cash: CashLedger) -> DataFrame:
    """Return dividend entries for stocks, excluding CFDs."""
    return cash.described().filter(f"{IS_DIVIDEND} AND asset = 'Stocks'")


def aggregate_by_instrument_kind(cash: CashLedger, instruments: DataFrame) -> DataFrame:
    """Sum stock dividends per statement and instrument kind, since shares, REITs and funds are taxed differently.

    Entries are matched to instruments by security ID, falling back to symbol.
    """
    instrument_kinds = instruments.select("symbol", "security_id", "kind")
    size_bytes = measure_size_bytes(instrument_kinds)
    kind_expr = "coalesce(kind, 'unknown')"
    by_id = summarize(
        instrument_kinds, ["security_id"], f"min_by({kind_expr}, symbol) AS kind_by_id"
    )
    by_symbol = instrument_kinds.selectExpr("symbol", f"{kind_expr} AS kind_by_symbol")
    enriched = (
        filter_stock_dividends(cash)
        .join(broadcast_if_small(by_id, size_bytes), "security_id", "left")
        .join(broadcast_if_small(by_symbol, size_bytes), "symbol", "left")
    )
    return summarize(
        enriched,
        ["statement_id", "coalesce(kind_by_id, kind_by_symbol, 'unknown') AS kind"],
        "count(*) AS entries",
        "count_if(kind_by_id IS NULL AND kind_by_symbol IS NOT NULL) AS by_symbol",
        "sum(amount_eur) AS amount_eur",
    )


def aggregate_by_current_symbol(cash: CashLedger, instruments: DataFrame) -> DataFrame:
    """Sum stock dividends per year and current symbol, resolving all renames and mergers."""
    yearly_totals = summarize(
        filter_stock_dividends(cash).filter("symbol IS NOT NULL"),
        ["symbol AS node", "year(cash_date) AS year"],
        "count(*) AS entries",
        "sum(amount_eur) AS amount_eur",
    )
    renames = instruments.filter("successor_symbol IS NOT NULL").selectExpr(
        "symbol AS node", "successor_symbol AS target"
    )
    return summarize(
        yearly_totals.join(resolve_roots(renames), "node", "left"),
        ["coalesce(root, node) AS current_symbol", "year"],
        "count(*) AS symbols",
        "sum(entries) AS entries",
        "sum(amount_eur) AS amount_eur",
    )


def withholding_credit(cash: CashLedger, rules: TaxRules = DEFAULT_RULES) -> DataFrame:
    """Compute the withheld and creditable tax for each foreign dividend payment.

    Each tax entry is matched to the latest payment on or before its date with the same statement,
    currency and symbol. Entries are pre-aggregated by day to bound the window partition size.
    """
    security_key = ["statement_id", "currency", "symbol"]
    entries = cash.described()
    daily_totals = summarize(
        entries.filter("symbol IS NOT NULL").filter(
            entries.country != rules.domestic_country
        ),
        [*security_key, "cash_date"],
        f"bool_or({IS_DIVIDEND}) AS is_payday",
        f"{sum_net('amount_eur', IS_DIVIDEND)} AS gross_eur",
        f"{sum_net('-amount_eur', IS_WITHHOLDING)} AS withheld_eur",
    )
    payment_date_expr = f"max(if(is_payday, cash_date, NULL)) OVER (PARTITION BY {', '.join(security_key)} ORDER BY cash_date)"
    payments = summarize(
        daily_totals.selectExpr("*", f"{payment_date_expr} AS payday").filter(
            "payday IS NOT NULL"
        ),
        [*security_key, "payday AS cash_date"],
        "sum(gross_eur) AS gross_eur",
        "sum(withheld_eur) AS withheld_eur",
    )
    return payments.selectExpr(
        "*",
        f"greatest(least(withheld_eur, gross_eur * {CREDITABLE_SHARE}), 0) AS creditable_eur",
    )


def withholding_reclaims(
    cash: CashLedger, instruments: DataFrame, rules: TaxRules = DEFAULT_RULES
) -> DataFrame:
    """Compute reclaimable tax, withheld above the creditable limit, per statement and foreign country.

    Payments are netted per symbol first, and there is no minimum reclaim amount. The country is
    the two-letter prefix of the security ID, falling back to the issuer country of the symbol
    (or of a CFD's underlying stock), then to 'unknown'.
    """
    issuers = broadcast_if_small(
        instruments.selectExpr("symbol AS stock", "issuer_country")
    )
    stock_expr = f"if({is_cfd_symbol('symbol')}, left(symbol, length(symbol) - 1), symbol) AS stock"
    country_expr = "coalesce(nullif(regexp_extract(security_id, '^[A-Z]{2}', 0), ''), issuer_country, 'unknown') AS country"
    entries = (
        cash.described()
        .filter("symbol IS NOT NULL")
        .selectExpr("* EXCEPT (country)", stock_expr)
        .join(issuers, "stock", "left")
        .selectExpr("*", country_expr)
    )
    symbol_totals = summarize(
        entries.filter(entries.country != rules.domestic_country),
        ["statement_id", "country", "symbol"],
        f"{sum_net('amount_eur', IS_DIVIDEND)} AS gross_eur",
        f"{sum_net('-amount_eur', IS_WITHHOLDING)} AS withheld_eur",
    ).selectExpr(
        "*",
        f"withheld_eur - greatest(gross_eur, 0) * {CREDITABLE_SHARE} AS reclaimable_eur",
    )
    # Round to ignore floating-point error when the tax withheld equals the creditable limit.
    return summarize(
        symbol_totals.filter("round(reclaimable_eur, 6) > 0"),
        ["statement_id", "country"],
        "count(*) AS symbols",
        *(
            f"sum({column}) AS {column}"
            for column in ("gross_eur", "withheld_eur", "reclaimable_eur")
        ),
    )
