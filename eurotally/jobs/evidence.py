"""Write supporting schedules for the tax office, tracing each tax form value to its statement lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from eurotally.ledgers.rates import DailyRates
from eurotally.ledgers.reading import Reading
from eurotally.ledgers.sections import StatementText
from eurotally.operators.clustering import cluster_by_range
from eurotally.reports.evidence import compute_contributions, reconcile
from eurotally.reports.tax_form import HAS_FORM, assess_statements
from eurotally.schemas import LINE_KEY
from eurotally.sources.csv_set import CsvSet
from eurotally.sources.scratch import stage_to_parquet
from eurotally.vocabulary import DEFAULT_RULES, TaxRules

_SCHEMAS = {
    "schedules": (
        "statement_id bigint, name string, term string, line_no bigint, segment_id bigint, "
        "amount_eur double, line_text string"
    ),
    "totals": "statement_id bigint, name string, value double, entries bigint, entries_eur double",
}


class EvidenceMismatchError(ValueError):
    """Raised when a tax form value does not match the sum of its supporting lines."""


def write_evidence(
    text: StatementText,
    rates: DailyRates,
    output_dir: str,
    rules: TaxRules = DEFAULT_RULES,
    read_options: Reading = Reading(),
) -> None:
    """Write the ``schedules`` and ``totals`` of every statement that has a tax form as one set of CSV files.

    A schedule lists each entry that contributes to a form line, with its amount and original statement
    text. Rows are sorted across the numbered part files by statement, form line, term and line number,
    so a pooled statement spans consecutive part files. Any previous output is overwritten.

    Raises:
        EvidenceMismatchError: A schedule total differs from its form value by more than a cent. No output is written.
    """
    parsed = read_options.parse(text, rates, carried=["line_text AS printed"]).staged()
    forms = stage_to_parquet(assess_statements(parsed, rules).filter(HAS_FORM), "forms")
    source_lines = parsed.entries.selectExpr(*LINE_KEY, "printed AS line_text")
    schedules = stage_to_parquet(
        compute_contributions(parsed, forms, rules).join(source_lines, list(LINE_KEY)),
        "schedules",
    )
    totals = stage_to_parquet(reconcile(schedules, forms), "totals")
    if (mismatch := totals.filter("NOT agrees").first()) is not None:
        raise EvidenceMismatchError(
            f"{mismatch.name} of statement {mismatch.statement_id} is {mismatch.value}, but its lines add up to {mismatch.entries_eur}."
        )
    CsvSet(text.lines.sparkSession, output_dir, _SCHEMAS).replace(
        {
            "schedules": cluster_by_range(
                schedules, ["statement_id", "name", "term", "line_no"]
            ),
            "totals": cluster_by_range(totals, ["statement_id", "name"]),
        }
    )


def read_evidence(spark: SparkSession, output_dir: str) -> dict[str, DataFrame]:
    """Read the ``schedules`` and ``totals``. An incomplete or inconsistent set raises ``IncompleteCsvSetError``."""
    return CsvSet(spark, output_dir, _SCHEMAS).read()
