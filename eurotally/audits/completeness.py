"""Completeness check that accounts for every statement line, so none is silently dropped from the ledgers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eurotally.functions.cells import first_cell, is_malformed
from eurotally.functions.text import is_one_of
from eurotally.ledgers.rates import DailyRates
from eurotally.ledgers.sections import SECTION_KEY, StatementText
from eurotally.ledgers.statements import SKIP_REASON, parse_statements
from eurotally.operators.grouping import union_by_name, summarize
from eurotally.schemas import LINE_KEY
from eurotally.vocabulary import LEDGER_SECTIONS

_FIRST_LINE_EXPR = "min(line_no) AS first_line_no"


def count_lines_by_outcome(text: StatementText, rates: DailyRates) -> DataFrame:
    """Return the line count and first line number per statement, ledger ``section`` and outcome (``fate``).

    Lines in a ledger section are classified as 'header', 'booked' or 'rejected', or by their skip reason:
    'repeated_header', 'total' or 'no_amount'. A renamed amount field shows up as 'no_amount', since it
    empties a ledger without causing rejections. All other lines have a null ``section`` and are classified
    as 'rejected' (malformed quoting), 'other_section', or 'no_section' (empty first cell).

    Duplicate lines are counted once, so ``lines`` sums to each statement's count of distinct line numbers.
    """
    return union_by_name(
        _classify_ledger_records(text, rates), _classify_other_lines(text)
    )


def _classify_ledger_records(text: StatementText, rates: DailyRates) -> DataFrame:
    """Count records by the outcome that the ledger parser assigns."""
    entries = parse_statements(
        text, rates, carried=[f"{SKIP_REASON} AS skip_reason"]
    ).entries
    outcome = "CASE verdict WHEN 'booked' THEN verdict WHEN 'skipped' THEN skip_reason ELSE 'rejected' END AS fate"
    return summarize(
        entries, [*SECTION_KEY, outcome], "count(*) AS lines", _FIRST_LINE_EXPR
    )


def _classify_other_lines(text: StatementText) -> DataFrame:
    """Count headers and non-ledger lines without shuffling text. A ledger section contributes only its first line."""
    lines = text.lines.selectExpr(*LINE_KEY, f"coalesce({text.reading}, '') AS text")
    well_formed = lines.filter(f"NOT {is_malformed('text')}").selectExpr(
        *LINE_KEY, f"{first_cell('text')} AS name"
    )
    with_section = well_formed.selectExpr(
        "*", f"if({is_one_of('name', LEDGER_SECTIONS)}, name, NULL) AS section"
    )
    outcome = "CASE WHEN section IS NOT NULL THEN 'header' WHEN name = '' THEN 'no_section' ELSE 'other_section' END"
    line_count = "count(DISTINCT if(section IS NULL, line_no, 0)) AS lines"
    return summarize(
        with_section, [*SECTION_KEY, f"{outcome} AS fate"], line_count, _FIRST_LINE_EXPR
    )
