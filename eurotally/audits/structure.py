"""Structural profiling of statement text: column counts, populated columns and header drift."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eurotally.functions.cells import split_raw_cells, split_cells
from eurotally.functions.text import count_occurrences
from eurotally.ledgers.sections import SECTION_KEY, StatementText
from eurotally.operators.grouping import summarize
from eurotally.schemas import LINE_KEY


def statement_width(lines: DataFrame) -> DataFrame:
    """Count the columns needed to read each statement as a table. Quoting is ignored, so this is an upper bound."""
    widths = lines.selectExpr(
        *LINE_KEY, f"coalesce({count_occurrences('line_text', ',')}, 0) + 1 AS width"
    ).distinct()
    return summarize(
        widths,
        ["statement_id"],
        "count(*) AS line_count",
        "max(width) AS width",
        "min_by(line_no, struct(-width, line_no)) AS widest_line_no",
    )


def profile_columns(text: StatementText) -> DataFrame:
    """Return the field name and non-empty record count for each position populated in any line of a section."""
    column_key = [*SECTION_KEY, "position"]
    # Most lines in a section populate the same cells, so pre-aggregate by that pattern before exploding.
    pattern = f"transform({split_raw_cells('text')}, raw -> raw != '') AS pattern"
    pattern_counts = summarize(
        text.sectioned().selectExpr(*SECTION_KEY, pattern),
        [*SECTION_KEY, "pattern"],
        "count(*) AS lines",
    )
    cells = pattern_counts.selectExpr(
        "*", "posexplode(pattern) AS (position, is_filled)"
    )
    non_empty_counts = summarize(
        cells.filter("is_filled"), column_key, "sum(lines) AS lines"
    )
    field_names = text.headers().selectExpr(
        *SECTION_KEY, "posexplode(header) AS (position, field_name)"
    )
    return non_empty_counts.join(field_names, column_key, "left").selectExpr(
        *column_key, "field_name", "lines - int(field_name IS NOT NULL) AS filled"
    )


def detect_header_drift(text: StatementText) -> DataFrame:
    """Return headers that differ from their section's first header, as the records below them may be misparsed.

    ``positions`` lists the indexes where the two headers differ, and ``moved_fields`` lists the fields
    that appear in both at different positions.
    """
    repeated_headers = (
        text.with_headers(None, "header")
        .filter("contains(line_text, 'Header')")
        .selectExpr("*", f"{split_cells('text')} AS cells")
        .filter("get(cells, 1) = 'Header'")
    )
    return repeated_headers.selectExpr(
        *LINE_KEY,
        "section",
        "header_line_no",
        """filter(sequence(0, greatest(size(cells), size(header)) - 1),
                  place -> NOT get(cells, place) <=> get(header, place)) AS positions""",
        """sort_array(filter(array_intersect(cells, header),
                             name -> array_position(cells, name) != array_position(header, name))) AS moved_fields""",
    ).filter("size(positions) > 0")
