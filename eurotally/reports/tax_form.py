"""Lines 18, 19, 20, 22 and 23 of the German capital-income tax form.

All values are unrounded EUR, and losses stay negative. Withholding tax, interest paid and
futures profit are not included in any line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from eurotally.functions.money import sum_net, to_wide_decimal
from eurotally.functions.securities import has_flag
from eurotally.functions.text import contains_any, literal
from eurotally.ledgers.cash import IS_DIVIDEND, IS_INTEREST, CashLedger
from eurotally.ledgers.statements import ParsedStatements
from eurotally.ledgers.trades import TradeLedger
from eurotally.operators.grouping import union_by_name, summarize
from eurotally.reports.profit_loss import class_label_expr
from eurotally.reports.round_trips import get_derivative_legs, round_trips
from eurotally.vocabulary import DEFAULT_RULES, TaxRules

TERM_COLUMNS = (
    "stock_profit",
    "stock_loss",
    "futures_loss",
    "has_options",
    "option_profit",
    "option_loss",
    "domestic_options",
    "interest_received",
    "dividends",
    "domestic_dividends",
    "cfd_profit",
    "cfd_loss",
    "cfd_dividends",
)
ROW_COUNT_COLUMNS = ("trade_rows", "cash_rows", "rejected_rows")

# Maps each column name to its form line label.
LINE_NAMES = {
    "line_18": "Line 18",
    "line_19": "Line 19",
    "line_20": "Line 20",
    "line_22": "Line 22",
    "line_23": "Line 23",
}

HAS_FORM = "status = 'ok'"

_CLASS_FLAGS = [
    f"asset <=> {class_label_expr(token)} AS is_{token.lower()}"
    for token in ("Stock", "Futures", "CFD")
]


def compute_form_terms(
    trades: TradeLedger,
    cash: CashLedger,
    rules: TaxRules = DEFAULT_RULES,
    extra_rows: DataFrame | None = None,
    trips: DataFrame | None = None,
) -> DataFrame:
    """Return one row per statement with the form's ``TERM_COLUMNS`` and the ledger row counts.

    ``extra_rows`` can add statements that have no ledger rows; its additional columns are also summed.
    Pass ``trips`` to avoid recomputing round trips. All inputs are unioned and aggregated once, avoiding joins.
    """
    if trips is None:
        trips = round_trips(get_derivative_legs(trades.legs(), [rules.options]))
    term_dfs = [
        _compute_asset_terms(trades),
        _compute_option_terms(trips, rules),
        _compute_cash_terms(cash, rules),
    ]
    unioned = (
        union_by_name(*term_dfs)
        if extra_rows is None
        else union_by_name(*term_dfs, extra_rows)
    )
    amount_cols = [column for column in unioned.columns if column != "statement_id"]
    return summarize(
        unioned,
        ["statement_id"],
        *(f"{sum_net(name)} AS {name}" for name in amount_cols),
    ).selectExpr(
        "* EXCEPT (option_trips, plain_cfd_labels, cfd_dividends)",
        "option_trips > 0 AS has_options",
        "if(plain_cfd_labels > 0, cfd_dividends, 0) AS cfd_dividends",
    )


def with_form_lines(terms: DataFrame, rules: TaxRules = DEFAULT_RULES) -> DataFrame:
    """Add the five form line columns to ``compute_form_terms`` output.

    Futures losses count only if the statement also has options. When CFDs are included, their dividends
    count a second time in line 19, and their losses count only in line 22.
    """
    other_loss = "if(has_options, futures_loss + option_loss, 0)"
    cfd_income, cfd_loss = (
        ("cfd_profit + cfd_dividends", "cfd_loss") if rules.include_cfd else ("0", "0")
    )
    return terms.selectExpr(
        "*",
        "interest_received + domestic_options AS line_18",
        f"""stock_profit + stock_loss + {other_loss} + option_profit - domestic_options
            + dividends - domestic_dividends + {cfd_income} AS line_19""",
        "stock_profit AS line_20",
        f"{other_loss} + {cfd_loss} AS line_22",
        "stock_loss AS line_23",
    )


def unpivot_form_lines(forms: DataFrame, *id_cols: str) -> DataFrame:
    """Unpivot the five line columns into five rows of ``name`` and ``value``."""
    stack_args = ", ".join(f"'{name}', {column}" for column, name in LINE_NAMES.items())
    return forms.selectExpr(
        "statement_id",
        *id_cols,
        f"stack({len(LINE_NAMES)}, {stack_args}) AS (name, value)",
    )


def assess_statements(
    parsed: ParsedStatements,
    rules: TaxRules = DEFAULT_RULES,
    statements: DataFrame | None = None,
    trips: DataFrame | None = None,
) -> DataFrame:
    """Return each statement's ``status``, row counts, terms and, if the status is 'ok', its five form lines.

    A single missing input line invalidates every total, so a statement with a rejected line is marked
    'rejected' and gets no form. An entry in ``statements`` with no ledger rows is marked 'empty'.
    """
    extra_rows = parsed.rejected.selectExpr("statement_id", "1L AS rejected_rows")
    if statements is not None:
        extra_rows = extra_rows.unionByName(
            statements.select("statement_id"), allowMissingColumns=True
        )
    forms = with_form_lines(
        compute_form_terms(parsed.trades, parsed.cash, rules, extra_rows, trips), rules
    ).selectExpr(
        "*",
        """CASE WHEN rejected_rows > 0 THEN 'rejected'
                WHEN trade_rows + cash_rows = 0 THEN 'empty'
                ELSE 'ok' END AS status""",
    )
    return forms.selectExpr(
        "statement_id",
        "status",
        *ROW_COUNT_COLUMNS,
        *TERM_COLUMNS,
        *(f"if({HAS_FORM}, {line}, NULL) AS {line}" for line in LINE_NAMES),
    )


def left_off(assessment: DataFrame) -> DataFrame:
    """Return the assessed statements that get no form, with their status and row counts."""
    return assessment.filter(f"NOT {HAS_FORM}").selectExpr(
        "statement_id", "status", *ROW_COUNT_COLUMNS
    )


def find_form_omissions(
    trades: TradeLedger, cash: CashLedger, rules: TaxRules = DEFAULT_RULES
) -> DataFrame:
    """Sum the amounts omitted from the form per statement and ``omission`` type, assuming CFDs are excluded."""
    is_option = contains_any("asset_category", [rules.options.token])
    pl_amounts = (
        trades.by_category("sum(profit_eur) AS profit", "sum(loss_eur) AS loss")
        .selectExpr(
            "*",
            *_CLASS_FLAGS,
            f"bool_or({is_option}) OVER (PARTITION BY statement_id) AS has_options",
        )
        .selectExpr("*", "explode(array(profit, loss)) AS amount_eur")
    )
    trade_omissions = pl_amounts.filter(f"NOT {is_option} AND NOT is_stock").selectExpr(
        "statement_id",
        """CASE WHEN is_futures AND amount_eur > 0 THEN 'futures_profit'
                WHEN is_futures THEN if(has_options, NULL, 'futures_loss_without_options')
                WHEN contains(asset, 'Stock') OR contains(asset, 'Futures') THEN 'further_labels'
                WHEN contains(asset, 'CFD') THEN 'cfds'
                ELSE 'other_assets' END AS omission""",
        "amount_eur",
    )
    dividend_omissions = (
        cash.described()
        .filter(f"{IS_DIVIDEND} AND country = {literal(rules.domestic_country)}")
        .selectExpr("statement_id", "'domestic_dividends' AS omission", "amount_eur")
    )
    omissions = trade_omissions.unionByName(dividend_omissions).filter(
        "omission IS NOT NULL AND amount_eur != 0"
    )
    return summarize(
        omissions, ["statement_id", "omission"], "sum(amount_eur) AS amount_eur"
    )


def worthless_option_losses(
    legs: DataFrame, rules: TaxRules = DEFAULT_RULES
) -> DataFrame:
    """Sum each statement's losses from long options that expired worthless, as required for line 25."""
    return summarize(
        legs.filter(_expired_worthless_expr(rules)),
        ["statement_id"],
        "count(*) AS legs",
        f"{to_wide_decimal('-sum(quantity)')} AS contracts",
        "sum(pl_eur) AS loss_eur",
    )


def compute_derivative_income(
    legs: DataFrame, rules: TaxRules = DEFAULT_RULES
) -> DataFrame:
    """Split each statement's derivative income into the components that are taxed differently after 2020.

    Option writes and buybacks are measured by cash flow, so a premium counts while its option is
    still open; those without a basis are counted in ``incomplete_legs``. All other legs are measured by
    realized P&L. No leg is double-counted, and no annual cap is applied.
    """
    is_option = contains_any("asset_category", [rules.options.token])
    has_open_flag = has_flag("code", "O")
    has_close_flag = has_flag("code", "C")
    derivative_legs = legs.filter(
        contains_any(
            "asset_category", (derivative.token for derivative in rules.derivatives)
        )
    )
    classified_legs = derivative_legs.selectExpr(
        "*",
        "(realized_pl - basis) / rate AS cash_eur",
        f"""CASE WHEN {is_option} AND quantity < 0 AND {has_open_flag} AND NOT {has_close_flag} THEN 'writing'
                 WHEN {is_option} AND quantity > 0 AND {has_close_flag} AND NOT {has_open_flag} THEN 'buyback'
                 WHEN {_expired_worthless_expr(rules)} THEN 'worthless'
                 ELSE 'other' END AS kind""",
    )
    components = {
        "premium_eur": ("cash_eur", "writing"),
        "buyback_eur": ("cash_eur", "buyback"),
        "gain_eur": ("profit_eur", "other"),
        "worthless_eur": ("loss_eur", "worthless"),
        "other_loss_eur": ("loss_eur", "other"),
    }
    return summarize(
        classified_legs,
        ["statement_id"],
        *(
            f"{sum_net(amount, f'kind = {literal(kind)}')} AS {name}"
            for name, (amount, kind) in components.items()
        ),
        "count_if(kind IN ('writing', 'buyback') AND basis IS NULL) AS incomplete_legs",
    )


def _expired_worthless_expr(rules: TaxRules) -> str:
    is_option = contains_any("asset_category", [rules.options.token])
    return (
        f"{is_option} AND quantity < 0 AND realized_pl < 0 AND {has_flag('code', 'Ep')}"
    )


def _compute_asset_terms(trades: TradeLedger) -> DataFrame:
    """Compute the stock, futures and CFD terms, counting only the asset chosen as each class's label."""
    totals = trades.by_category(
        "count(*) AS trade_rows", "sum(profit_eur) AS profit", "sum(loss_eur) AS loss"
    )
    return totals.selectExpr("*", *_CLASS_FLAGS).selectExpr(
        "statement_id",
        "trade_rows",
        "if(is_stock, profit, 0) AS stock_profit",
        "if(is_stock, loss, 0) AS stock_loss",
        "if(is_futures, loss, 0) AS futures_loss",
        "if(is_cfd, profit, 0) AS cfd_profit",
        "if(is_cfd, loss, 0) AS cfd_loss",
        # CFD dividends are labelled 'CFDs' and count toward the class only if its trades use the same label.
        "int(is_cfd AND asset = 'CFDs') AS plain_cfd_labels",
    )


def _compute_option_terms(trips: DataFrame, rules: TaxRules) -> DataFrame:
    """Compute the option terms from round trips rather than the broker's realized P&L."""
    return trips.filter(f"asset_class = {literal(rules.options.name)}").selectExpr(
        "statement_id",
        "1 AS option_trips",
        "greatest(pnl_eur, 0) AS option_profit",
        "least(pnl_eur, 0) AS option_loss",
        f"if({contains_any('symbol', rules.domestic_symbols)}, pnl_eur, 0) AS domestic_options",
    )


def _compute_cash_terms(cash: CashLedger, rules: TaxRules) -> DataFrame:
    return cash.described().selectExpr(
        "statement_id",
        "1 AS cash_rows",
        f"if({IS_INTEREST}, greatest(amount_eur, 0), 0) AS interest_received",
        f"if({IS_DIVIDEND}, amount_eur, 0) AS dividends",
        f"if({IS_DIVIDEND} AND country = {literal(rules.domestic_country)}, amount_eur, 0) AS domestic_dividends",
        f"if({IS_DIVIDEND} AND asset = 'CFDs', amount_eur, 0) AS cfd_dividends",
    )
