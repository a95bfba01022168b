"""Section and field names used in activity statements, and the tax form rules."""

from __future__ import annotations

from dataclasses import dataclass, replace
from typing import NamedTuple

BASE_CURRENCY = "EUR"

# Statement sections that feed the ledgers.
TRADES = "Trades"
DIVIDENDS = "Dividends"
WITHHOLDING_TAX = "Withholding Tax"
WITHHOLDING_871M = "871(m) Withholding"
INTEREST = "Interest"

WITHHOLDING_SECTIONS = (WITHHOLDING_TAX, WITHHOLDING_871M)
PAYOUT_SECTIONS = (DIVIDENDS, *WITHHOLDING_SECTIONS)
CASH_SECTIONS = (*PAYOUT_SECTIONS, INTEREST)
LEDGER_SECTIONS = (TRADES, *CASH_SECTIONS)

# Mappings from output column name to source field name in the section header.
TRADE_FIELDS = {
    "row_kind": "Header",
    "asset_category": "Asset Category",
    "currency": "Currency",
    "symbol": "Symbol",
    "booked_at": "Date/Time",
    "quantity": "Quantity",
    "price": "T. Price",
    "fee": "Comm/Fee",
    "basis": "Basis",
    "amount": "Realized P/L",
    "code": "Code",
}
INTEREST_FIELDS = {"currency": "Currency", "booked_at": "Date", "amount": "Amount"}
PAYOUT_FIELDS = {**INTEREST_FIELDS, "description": "Description"}
SECTION_FIELDS = {
    TRADES: TRADE_FIELDS,
    **dict.fromkeys(PAYOUT_SECTIONS, PAYOUT_FIELDS),
    INTEREST: INTEREST_FIELDS,
}

# The tax form rules are valid through this tax year.
LAST_SUPPORTED_YEAR = 2020


class DerivativeClass(NamedTuple):
    """A derivative asset class. A leg belongs to it if the leg's asset category contains ``token``."""

    name: str
    token: str
    multiplier: float


# Derivative classes and their contract multipliers (units of the underlying per contract).
FUTURES = DerivativeClass("futures", "Futures", 1)
OPTIONS = DerivativeClass("options", "Options", 100)
CFD = DerivativeClass("cfd", "CFD", 1)
DERIVATIVE_CLASSES = (FUTURES, OPTIONS, CFD)


@dataclass(frozen=True)
class TaxRules:
    """Configuration for computing the tax form and the round trips it is based on.

    Attributes:
        include_cfd: Add CFD profit, loss and dividends to lines 19 and 22.
        domestic_symbols: An option is domestic if its symbol contains one of these.
        domestic_country: Dividends from issuers in this country are domestic.
        options: How option legs are identified and valued.
        futures: The same for futures, whose round trips are reported but excluded from the tax form.
        cfd: The same for CFDs.
    """

    include_cfd: bool = False
    domestic_symbols: tuple[str, ...] = ("FRE", "SAP")
    domestic_country: str = "DE"
    options: DerivativeClass = OPTIONS
    futures: DerivativeClass = FUTURES
    cfd: DerivativeClass = CFD

    @property
    def derivatives(self) -> tuple[DerivativeClass, ...]:
        """The futures, options and CFD classes."""
        return self.futures, self.options, self.cfd

    def with_multipliers(self, **multipliers: float) -> TaxRules:
        """Return a copy with the multipliers overridden for any of ``futures``, ``options`` and ``cfd``."""
        overrides = {
            name: getattr(self, name)._replace(multiplier=value)
            for name, value in multipliers.items()
        }
        return replace(self, **overrides)


DEFAULT_RULES = TaxRules()
