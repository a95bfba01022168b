"""Read options and parsing modes for statement text."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from eurotally.functions.cells import is_malformed, join_cells, strip_byte_order_mark
from eurotally.functions.formats import (
    normalize_number_lenient,
    normalize_timestamp_lenient,
)
from eurotally.functions.parsing import read_free_form_timestamp, read_timestamp
from eurotally.functions.records import (
    ends_in_quotes,
    has_line_break,
    split_record_cells,
    split_if_truncated,
    unwrap_timestamps,
)
from eurotally.functions.text import with_pushdown_barrier
from eurotally.ledgers.localized import parse_localized
from eurotally.ledgers.rates import DailyRates
from eurotally.ledgers.sections import StatementText
from eurotally.ledgers.statements import (
    NUMBER_FIELDS,
    ParsedStatements,
    ledger_layout,
    parse_fields,
    parse_statements,
)
from eurotally.sources.statement_folder import StatementFolder, get_latest_uploads
from eurotally.vocabulary import LEDGER_SECTIONS

STRICT, LENIENT, LOCALIZED = FORMATS = ("strict", "lenient", "localized")


@dataclass(frozen=True)
class Reading:
    """Options for reading statements. Any combination is allowed.

    Attributes:
        formats: Selects the parser: ``parse_statements``, ``parse_leniently`` or ``parse_localized``.
        multiline: Allow line breaks in quoted cells of comma-separated files, and treat stray quotes as
            literal text. A record takes its first line's number. A record with an unclosed quote consumes
            the rest of its file and is rejected. A line truncated inside a quoted cell is also rejected,
            and the following lines up to the next quoted cell are parsed individually.
        free_form_dates: Also accept the date formats supported by ``read_free_form_timestamp``.
    """

    formats: str = STRICT
    multiline: bool = False
    free_form_dates: bool = False

    def __post_init__(self) -> None:
        if self.formats not in FORMATS:
            raise ValueError(
                f"formats is one of {', '.join(FORMATS)}, not {self.formats!r}."
            )

    def text(
        self, folder: StatementFolder, uploads: DataFrame | None = None
    ) -> StatementText:
        """Read the text of ``uploads`` from ``folder``, defaulting to each statement's latest upload."""
        uploads = get_latest_uploads(folder.uploads()) if uploads is None else uploads
        if not self.multiline:
            return StatementText(folder.lines(uploads), has_repeats=False)
        text = strip_byte_order_mark("line_text")
        records = _split_truncated_records(folder.records(uploads)).selectExpr(
            "*",
            f"if({has_line_break('line_text')}, {unwrap_timestamps(text)}, {text}) AS text",
        )
        # With a non-comma separator, an apparently stray quote may be valid cell quoting.
        has_stray_quote = f"{self.formats != LOCALIZED} AND {is_malformed('text')} AND NOT {ends_in_quotes('text')}"
        normalized_text = f"""CASE WHEN NOT unclosed AND {has_stray_quote} THEN {join_cells(split_record_cells("text"))}
                         WHEN text != line_text THEN text END"""
        normalized = records.selectExpr(
            "* EXCEPT (text)", f"{with_pushdown_barrier(normalized_text)} AS plain_text"
        )
        return StatementText(normalized, has_repeats=False, rewritten="plain_text")

    def parse(
        self,
        text: StatementText,
        rates: DailyRates,
        sections: Sequence[str] = LEDGER_SECTIONS,
        **options,
    ) -> ParsedStatements:
        """Parse at least the given ``sections``, forwarding ``options`` to ``parse_fields``."""
        options["read_time"] = (
            read_free_form_timestamp if self.free_form_dates else read_timestamp
        )
        if self.formats == LOCALIZED:
            return parse_localized(text, rates, **options)
        return (parse_leniently if self.formats == LENIENT else parse_statements)(
            text, rates, sections, **options
        )


def parse_leniently(
    text: StatementText,
    rates: DailyRates,
    sections: Sequence[str] = LEDGER_SECTIONS,
    **options,
) -> ParsedStatements:
    """Parse English statements, falling back to other date formats and decimal commas for unparseable cells.

    Cells that already parse are unchanged, so '1,000' is still one thousand. Lines booked only through
    a fallback keep their original text and are exposed as the result's ``recovered`` lines.
    """
    records = text.fields(ledger_layout(sections), keep_malformed=True)
    lenient_exprs = {
        name: normalize_number_lenient(name)
        for name in NUMBER_FIELDS
        if name in records.columns
    }
    lenient_exprs["booked_at"] = normalize_timestamp_lenient("booked_at")
    column_names = ", ".join(lenient_exprs)
    normalized = records.selectExpr(
        "*",
        with_pushdown_barrier(f"array({', '.join(lenient_exprs.values())})")
        + " AS plain",
    ).selectExpr(
        f"* EXCEPT (plain, {column_names})",
        f"NOT plain <=> array({column_names}) AS is_rewritten",
        *(f"plain[{index}] AS {name}" for index, name in enumerate(lenient_exprs)),
    )
    return parse_fields(normalized, rates, is_recovered="is_rewritten", **options)


def _split_truncated_records(records: DataFrame) -> DataFrame:
    explode_expr = f"posexplode({split_if_truncated('line_text')}) AS (place, part)"
    exploded = records.selectExpr(
        "* EXCEPT (last_line_no, line_text)", explode_expr
    ).filter("part != ''")
    return exploded.selectExpr(
        "* EXCEPT (line_no, place, part)",
        "line_no + place AS line_no",
        "part AS line_text",
    )
