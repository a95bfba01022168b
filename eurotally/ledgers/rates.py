"""Exchange rates: published quotes, daily interpolation and conversion to EUR.

Rates are currency units per EUR, so an amount is converted by dividing it by its rate.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from eurotally.functions.text import matches
from eurotally.operators.grouping import summarize
from eurotally.operators.latest import latest_per_key
from eurotally.operators.lookup import ROW_OVERHEAD_BYTES, broadcast_if_small
from eurotally.vocabulary import BASE_CURRENCY

# If a currency has several quotes for one day, the latest by these columns takes precedence.
QUOTE_ORDER_COLUMNS = ("published_at", "bulletin_id")
QUOTE_KEY = ("currency", "rate_date")

# NaN sorts above infinity, so this excludes it as well.
_IS_VALID_RATE = "rate > 0 AND rate < double('infinity')"
_MAX_BROADCAST_CURRENCIES = 10_000


def filter_valid_quotes(rates: DataFrame) -> DataFrame:
    """Return the foreign-currency quotes with a finite, positive rate."""
    return rates.filter(
        f"{_IS_VALID_RATE} AND currency != '{BASE_CURRENCY}'"
    ).selectExpr(*QUOTE_KEY, "rate")


def interpolate_daily_rates(quotes: DataFrame) -> DataFrame:
    """Return a daily rate from each currency's first valid quote to its last, interpolating gaps linearly.

    ``quoted`` flags days with a quote and ``last_quote`` is the forward-filled quote. A currency
    has at most one quote a day, so the date range bounds the size of each window partition.
    """
    window = "OVER (PARTITION BY currency ORDER BY rate_date)"
    gaps = quotes.selectExpr(
        "*",
        f"lead(rate) {window} AS next_rate",
        f"coalesce(datediff(lead(rate_date) {window}, rate_date), 1) AS gap",
    )
    return gaps.selectExpr("*", "explode(sequence(0, gap - 1)) AS age").selectExpr(
        "currency",
        "date_add(rate_date, age) AS rate_date",
        "if(age = 0, rate, rate + (next_rate - rate) * age / gap) AS rate",
        "age = 0 AS quoted",
        "rate AS last_quote",
    )


@dataclass(frozen=True)
class DailyRates:
    """Daily exchange rate lookup that can be joined to ledgers of any size.

    Attributes:
        quotes: The valid quotes.
        size: Estimated size in bytes of the daily rate table, which is broadcast only if small.
    """

    quotes: DataFrame
    size: float

    @classmethod
    def from_quotes(cls, rates: DataFrame) -> DailyRates:
        """Build the lookup from a table of ``currency``, ``rate_date`` and ``rate``, estimating its size."""
        quotes = filter_valid_quotes(rates)
        num_days = "datediff(max(rate_date), min(rate_date)) + 1L"
        size_expr = (
            f"({num_days}) * (octet_length(currency) + {ROW_OVERHEAD_BYTES}) AS size"
        )
        sizes = summarize(quotes, ["currency"], size_expr).take(
            _MAX_BROADCAST_CURRENCIES + 1
        )
        return cls(
            quotes,
            (
                sum(row.size for row in sizes)
                if len(sizes) <= _MAX_BROADCAST_CURRENCIES
                else math.inf
            ),
        )

    @cached_property
    def calendar(self) -> DataFrame:
        """The interpolated daily rate table, with a broadcast hint if it is small enough."""
        return broadcast_if_small(interpolate_daily_rates(self.quotes), self.size)

    def attach(
        self, df: DataFrame, date: str, output_column: str = "rate"
    ) -> DataFrame:
        """Add the rate for each row's ``currency`` and ``date``: 1 for EUR, null if there is none."""
        joined = self.lookup(df, date, "rate AS _rate")
        return joined.selectExpr(
            *df.columns,
            f"if(currency = '{BASE_CURRENCY}', 1D, _rate) AS {output_column}",
        )

    def lookup(self, df: DataFrame, date: str, *columns: str) -> DataFrame:
        """Left join the daily rate table on ``currency`` and ``date``, adding ``rate_date`` and ``columns``."""
        with_rate_date = df.selectExpr("*", f"CAST({date} AS date) AS rate_date")
        return with_rate_date.join(
            self.calendar.selectExpr(*QUOTE_KEY, *columns), list(QUOTE_KEY), "left"
        )


@dataclass(frozen=True)
class ParsedBulletins:
    """Parsed rate bulletins, split into valid ``quotes`` and invalid ``bad_cells``."""

    quotes: DataFrame
    bad_cells: DataFrame


def parse_bulletins(bulletins: DataFrame) -> ParsedBulletins:
    """Parse bulletins with one string column per currency after ``rate_date``. Blank and 'N/A' cells are skipped."""
    currencies = bulletins.columns[bulletins.columns.index("rate_date") + 1 :]
    is_numeric = matches("trim(cell)", r"[0-9]++(?:\.[0-9]++)?")
    cells = (
        bulletins.unpivot(
            ["rate_date", *QUOTE_ORDER_COLUMNS],
            [f"`{name}`" for name in currencies],
            "currency",
            "cell",
        )
        .filter("trim(cell) NOT IN ('', 'N/A')")
        .selectExpr(
            "bulletin_id",
            "upper(currency) AS currency",
            "rate_date",
            "published_at",
            f"CASE WHEN {is_numeric} THEN double(trim(cell)) END AS rate",
            "cell",
        )
    )
    is_valid_quote = f"coalesce({_IS_VALID_RATE}, false) AND rate_date IS NOT NULL"
    return ParsedBulletins(
        cells.filter(is_valid_quote).drop("cell"),
        cells.filter(f"NOT ({is_valid_quote})").drop("rate"),
    )


def as_unpublished_quotes(rates: DataFrame) -> DataFrame:
    """Convert a rate table to the bulletin quote schema, with lower precedence than any published quote."""
    return rates.selectExpr(
        "CAST(NULL AS bigint) AS bulletin_id",
        *QUOTE_KEY,
        "CAST(NULL AS timestamp_ntz) AS published_at",
        "rate",
    )


def apply_rate_revisions(rates: DataFrame, bulletins: DataFrame) -> DataFrame:
    """Return ``rates`` upserted with the latest quote in ``bulletins`` for each currency and day."""
    quotes = as_unpublished_quotes(rates).unionByName(parse_bulletins(bulletins).quotes)
    return latest_per_key(quotes, QUOTE_KEY, QUOTE_ORDER_COLUMNS)
