"""Convert brokerage activity statements into EUR ledgers, reports and German tax-form lines with Spark."""

from eurotally.jobs.evidence import write_evidence
from eurotally.jobs.export import export_reports
from eurotally.jobs.tax_run import run_tax_year
from eurotally.ledgers.cash import CashLedger
from eurotally.ledgers.rates import DailyRates
from eurotally.ledgers.reading import Reading
from eurotally.ledgers.trades import TradeLedger
from eurotally.reports.bundle import StatementReports
from eurotally.session import build_session
from eurotally.sources.rate_files import read_rates
from eurotally.sources.statement_folder import StatementFolder
from eurotally.sources.tables import Table
from eurotally.vocabulary import TaxRules

__all__ = [
    "CashLedger",
    "DailyRates",
    "Reading",
    "StatementFolder",
    "StatementReports",
    "Table",
    "TaxRules",
    "TradeLedger",
    "build_session",
    "export_reports",
    "read_rates",
    "run_tax_year",
    "write_evidence",
]
