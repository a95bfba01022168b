"""Income from funds and REITs, which is reported on a separate tax form.

In addition to distributions and sale gains, a fund with low distributions is taxed annually on an advance lump
sum: a notional return on its value. Amounts taxed this way are deducted from the gain when the units are sold.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from eurotally.functions.money import sum_net
from eurotally.functions.text import is_one_of
from eurotally.ledgers.cash import IS_DIVIDEND, CashLedger
from eurotally.ledgers.rates import DailyRates
from eurotally.operators.grouping import union_by_name, summarize
from eurotally.operators.skew import skew_join
from eurotally.positions.lots import aggregate_purchases_by_month
from eurotally.positions.stocks import HOLDING_KEY, build_ordered_holdings, with_account
from eurotally.positions.valuation import compute_unit_values
from eurotally.sources.scratch import stage_to_parquet

_YEAR_KEY = [*HOLDING_KEY, "calendar_year"]
_AMOUNT_COLUMNS = ("distributions_eur", "advance_eur", "gain_eur")


@dataclass(frozen=True)
class FundRules:
    """Configuration for the fund tax form.

    Attributes:
        kinds: The instrument kinds treated as investment funds.
        base_rates: The official base interest rate for each year with an advance lump sum. Must not be empty.
        taxed_share: The fraction of the base rate that a fund is assumed to earn.
    """

    kinds: Sequence[str] = ("fund", "reit")
    base_rates: Mapping[int, float] = field(
        default_factory=lambda: {2018: 0.0087, 2019: 0.0052, 2020: 0.0007}
    )
    taxed_share: float = 0.7


def compute_fund_income(
    legs: DataFrame,
    cash_ledger: CashLedger,
    statements: DataFrame,
    instruments: DataFrame,
    rates: DailyRates,
    rules: FundRules = FundRules(),
) -> DataFrame:
    """Compute ``distributions_eur``, ``advance_eur`` and ``gain_eur`` per account, fund, currency and year.

    A unit held at year end accrues the notional return on its prior year-end value, less its share of the
    year's distributions, capped at its increase in value and floored at zero. In the purchase year, this is
    reduced by one twelfth for each month before the purchase month. Nothing accrues without a prior price.

    Units are matched in FIFO order, and gains are recognized in the year of the closing leg. Short positions
    accrue nothing. A year is included if it has distributions, held units or matched units.
    """
    fund_symbols = instruments.filter(is_one_of("kind", rules.kinds)).select("symbol")
    holdings = build_ordered_holdings(
        skew_join(legs, fund_symbols, ["symbol"], "left_semi"), statements
    )
    dividends = with_account(
        skew_join(
            cash_ledger.described().filter(IS_DIVIDEND),
            fund_symbols,
            ["symbol"],
            "left_semi",
        ),
        statements,
    )
    annual_dividends = summarize(
        dividends,
        [*HOLDING_KEY, "year(cash_date) AS calendar_year"],
        "sum(amount_eur) AS distributions_eur",
    )
    distributions = stage_to_parquet(annual_dividends, "distributions")
    lots = stage_to_parquet(aggregate_purchases_by_month(holdings), "fund-lots")

    valuation_years = sorted(
        {*rules.base_rates, *(year - 1 for year in rules.base_rates)}
    )
    accruals = _compute_accruals(
        lots,
        distributions,
        compute_unit_values(holdings, rates, valuation_years),
        rules,
    )
    income_components = union_by_name(
        distributions,
        accruals.selectExpr(*_YEAR_KEY, "advance_eur"),
        lots.selectExpr(*HOLDING_KEY, "closed_year AS calendar_year", "gain_eur"),
        accruals.selectExpr(
            *HOLDING_KEY, "closed_year AS calendar_year", "-advance_eur AS gain_eur"
        ),
    )
    recognized_income = income_components.filter("calendar_year IS NOT NULL")
    return summarize(
        recognized_income,
        _YEAR_KEY,
        *(f"{sum_net(column)} AS {column}" for column in _AMOUNT_COLUMNS),
    )


def _compute_accruals(
    lots: DataFrame, distributions: DataFrame, unit_values: DataFrame, rules: FundRules
) -> DataFrame:
    """Compute ``advance_eur`` per lot and year end held. Lots are aggregated by month, so each holding has few rows."""
    base_rates_sql = ", ".join(
        f"({year}, {rate!r}D)" for year, rate in rules.base_rates.items()
    )
    held_lots = lots.selectExpr(
        "*", f"inline(array({base_rates_sql})) AS (calendar_year, base_rate)"
    ).filter(
        "bought_year <= calendar_year AND coalesce(calendar_year < closed_year, true)"
    )
    lots_with_distributions = held_lots.join(
        distributions, _YEAR_KEY, "left"
    ).selectExpr(
        "*",
        f"coalesce(distributions_eur, 0) / sum(units) OVER (PARTITION BY {', '.join(_YEAR_KEY)}) AS paid_per_unit",
    )
    lagged_values = unit_values.selectExpr(
        "symbol",
        "currency",
        "tax_year AS calendar_year",
        "unit_eur",
        "lag(unit_eur) OVER (PARTITION BY symbol, currency ORDER BY tax_year) AS earlier_eur",
    )
    valued_lots = skew_join(
        lots_with_distributions,
        stage_to_parquet(lagged_values, "fund-values"),
        ["symbol", "currency", "calendar_year"],
        "left",
    )
    net_notional_return_sql = (
        f"{rules.taxed_share!r}D * base_rate * earlier_eur - paid_per_unit"
    )
    unit_accrual_sql = (
        f"greatest(least({net_notional_return_sql}, unit_eur - earlier_eur), 0)"
    )
    months_held_sql = "if(bought_year = calendar_year, 13 - bought_month, 12)"
    advance_sql = (
        f"double(units) * {unit_accrual_sql} * {months_held_sql} / 12 AS advance_eur"
    )
    return stage_to_parquet(
        valued_lots.selectExpr(*_YEAR_KEY, "closed_year", advance_sql), "accruals"
    )
