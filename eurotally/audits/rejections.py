"""Cell-level diagnostics for rejected lines, showing which fix would unblock the most tax forms.

The quarantine records only the first rejection reason per line, so further errors surface only after
a fix and a rerun. A single rejected line excludes its whole statement from the form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from eurotally.functions.cells import split_raw_cells
from eurotally.functions.parsing import is_number
from eurotally.functions.text import is_one_of, literal, count_occurrences
from eurotally.ledgers.rates import DailyRates
from eurotally.ledgers.sections import FieldLayout, StatementText
from eurotally.ledgers.statements import (
    IS_REJECTED,
    NUMBER_FIELDS,
    ledger_layout,
    parse_fields,
)
from eurotally.operators.grouping import summarize
from eurotally.operators.skew import skew_join
from eurotally.schemas import LINE_KEY
from eurotally.vocabulary import BASE_CURRENCY

CAUSE_KEY = ("section", "field", "reason", "cause")

# Maps each quarantine reason to its root causes.
CAUSES = {
    "malformed": ("unpaired_quote", "stray_quotes"),
    "missing": ("not_in_header", "line_too_short", "empty_cell"),
    "number": ("not_a_number",),
    "date": ("not_a_date",),
    "rate": ("never_quoted", "before_first_quote", "after_last_quote"),
}

_REQUIRED_FIELDS = ("asset_category", "currency", "booked_at")
_QUOTE_COUNT = count_occurrences("line_text", '"')
_CAUSE_EXPR = f"""CASE
    WHEN verdict = 'malformed' THEN if({_QUOTE_COUNT} % 2 = 1, 'unpaired_quote', 'stray_quotes')
    WHEN cell IS NULL AND field IS NOT NULL AND {is_one_of("column_name", _REQUIRED_FIELDS)} THEN
        CASE WHEN position < 0 THEN 'not_in_header' WHEN position >= width THEN 'line_too_short' ELSE 'empty_cell' END
    WHEN cell IS NULL THEN NULL
    WHEN {is_one_of("column_name", NUMBER_FIELDS)} AND NOT {is_number("cell")} THEN 'not_a_number'
    WHEN column_name = 'currency' AND cell != '{BASE_CURRENCY}' AND first_quote IS NULL THEN 'never_quoted'
    WHEN column_name = 'booked_at' THEN
        CASE WHEN booked_at IS NULL THEN 'not_a_date'
             WHEN rate IS NULL AND date(booked_at) < first_quote THEN 'before_first_quote'
             WHEN rate IS NULL AND date(booked_at) > last_quote THEN 'after_last_quote' END
END"""


def find_invalid_cells(text: StatementText, rates: DailyRates) -> DataFrame:
    """Return every ``cell`` that causes a rejection, with its ``field``, ``position``, ``reason`` and ``cause``.

    The result covers exactly the quarantined lines, and a line's first reason in ``CAUSES`` order matches
    its quarantine reason. ``position`` is zero-based, and null if the field is missing from the header.
    A malformed line yields one row with null section, field, position and cell. Dates are checked against
    the quoted date range only if the currency has quotes. Duplicate lines are counted once.
    """
    layout = ledger_layout()
    ranges = summarize(
        rates.quotes,
        ["currency"],
        "min(rate_date) AS first_quote",
        "max(rate_date) AS last_quote",
    )
    rejected = skew_join(
        _rejected_records(text, rates, layout),
        ranges,
        ["currency"],
        "left",
        size=rates.size,
    )
    explode_cells = (
        "posexplode_outer(if(verdict = 'malformed', NULL, cells)) AS (slot, cell)"
    )
    cells = rejected.selectExpr("*", explode_cells).selectExpr(
        "*",
        f"get(array({', '.join(map(literal, layout.columns))}), slot) AS column_name",
        f"get({layout.field_names()}, slot) AS field",
        "get(positions, slot) AS position",
    )
    invalid_cells = cells.selectExpr("*", f"{_CAUSE_EXPR} AS cause").filter(
        "cause IS NOT NULL"
    )
    return invalid_cells.selectExpr(
        *LINE_KEY,
        "section",
        "field",
        "nullif(position, -1) AS position",
        "cell",
        f"{_rejection_reason_expr()} AS reason",
        "cause",
    )


def summarize_rejection_causes(cells: DataFrame) -> DataFrame:
    """Aggregate the output of ``find_invalid_cells`` by section, field and cause.

    Each row has the ``lines`` and ``statements`` counts and the first example. ``sole_cause_of`` counts
    the statements with no other cause, which fixing this one would unblock.
    """
    per_statement = summarize(
        cells,
        ["statement_id", *CAUSE_KEY],
        "count(*) AS lines",
        "min(line_no) AS first_line_no",
    )
    # Window partitions stay under 100 rows regardless of statement size: one row per field and cause.
    flagged = per_statement.selectExpr(
        "*", "count(*) OVER (PARTITION BY statement_id) = 1 AS is_sole_cause"
    )
    return summarize(
        flagged,
        CAUSE_KEY,
        "sum(lines) AS lines",
        "count(*) AS statements",
        "count_if(is_sole_cause) AS sole_cause_of",
        "min(statement_id) AS example_statement_id",
        "min_by(first_line_no, statement_id) AS example_line_no",
    )


def _rejected_records(
    text: StatementText, rates: DailyRates, layout: FieldLayout
) -> DataFrame:
    """Return records rejected by the ledger parser, with their raw field values, positions and line ``width``."""
    lines = text.with_headers(layout.sections, layout.places(), keep_malformed=True)
    records = layout.extract(
        lines.selectExpr("*", "places AS positions", "text AS read_text")
    )
    passthrough_columns = [
        f"array({', '.join(layout.columns)}) AS cells",
        "positions",
        "read_text",
    ]
    rejected = parse_fields(records, rates, carried=passthrough_columns).entries.filter(
        IS_REJECTED
    )
    width = f"if(verdict = 'malformed', NULL, size({split_raw_cells('read_text')})) AS width"
    return rejected.selectExpr(
        *LINE_KEY,
        "section",
        "verdict",
        "line_text",
        "currency",
        "booked_at",
        "rate",
        "cells",
        "positions",
        width,
    )


def _rejection_reason_expr() -> str:
    when_clauses = (
        f"WHEN {is_one_of('cause', causes)} THEN '{reason}'"
        for reason, causes in CAUSES.items()
    )
    return f"CASE {' '.join(when_clauses)} END"
