"""Validation of uploaded files and diffs between successive uploads."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eurotally.functions.cells import (
    first_cell,
    is_malformed,
    split_cells,
    strip_byte_order_mark,
)
from eurotally.functions.text import is_one_of, literal, matches
from eurotally.operators.grouping import summarize
from eurotally.operators.ordered import highest, in_order
from eurotally.sources.statement_folder import (
    UPLOAD_KEY,
    UPLOAD_ORDER_COLUMNS,
    split_files_into_lines,
)
from eurotally.vocabulary import LAST_SUPPORTED_YEAR, LEDGER_SECTIONS, SECTION_FIELDS

# The section that holds statement metadata as field name/value pairs.
_TITLE_SECTION = "Statement"


def validate_uploads(
    uploads: DataFrame, lines: DataFrame, max_year: int = LAST_SUPPORTED_YEAR
) -> DataFrame:
    """Return one row per upload with its ``period_year``, the ``missing_fields`` of its headers and a ``status``.

    The status is the first match, in order, of 'empty', 'unsupported' (no section used by any
    report), 'missing_fields', 'malformed', 'no_period', 'too_recent' and 'accepted'.
    """
    required = " ".join(
        f"WHEN {literal(section)} THEN array({', '.join(map(literal, fields.values()))})"
        for section, fields in SECTION_FIELDS.items()
    )
    missing = f"transform(array_except(CASE section {required} END, cells), field -> concat(section, ':', field))"
    files = summarize(
        _extract_validation_lines(lines),
        UPLOAD_KEY,
        "bool_or(malformed) AS malformed",
        f"count_if({is_one_of('section', LEDGER_SECTIONS)}) AS ledger_sections",
        f"sort_array(flatten(collect_list({missing}))) AS missing_fields",
        f"first(if(section = '{_TITLE_SECTION}' AND period_place = 0, cells, NULL), true) AS title_header",
        "map_from_entries(collect_list(if(period_place > 0, struct(period_place, cells), NULL))) AS period_records",
    )
    name_idx, value_idx = (
        f"int(array_position(title_header, '{field}')) - 1"
        for field in ("Field Name", "Field Value")
    )
    with_year = files.selectExpr(
        "*",
        f"right(get(try_element_at(period_records, {name_idx}), {value_idx}), 4) AS year",
    )
    upload_summaries = uploads.join(with_year, UPLOAD_KEY, "left").selectExpr(
        "*",
        f"CASE WHEN {matches('year', '[0-9]{4}')} THEN int(year) END AS period_year",
    )
    return upload_summaries.selectExpr(
        "file_id",
        "statement_id",
        "period_year",
        "coalesce(missing_fields, array()) AS missing_fields",
        f"""CASE WHEN ledger_sections IS NULL THEN 'empty'
                 WHEN ledger_sections = 0 THEN 'unsupported'
                 WHEN size(missing_fields) > 0 THEN 'missing_fields'
                 WHEN malformed THEN 'malformed'
                 WHEN period_year IS NULL THEN 'no_period'
                 WHEN period_year > {max_year} THEN 'too_recent'
                 ELSE 'accepted' END AS status""",
    )


def diff_uploads(files: DataFrame) -> DataFrame:
    """Count each upload's unchanged, added and removed lines relative to the previous upload, ignoring line order."""
    uploads = files.selectExpr("statement_id", *UPLOAD_ORDER_COLUMNS)
    upload_pairs = (
        in_order(uploads, ["statement_id"], UPLOAD_ORDER_COLUMNS)
        .running(
            previous=highest(f"struct({', '.join(UPLOAD_ORDER_COLUMNS)})").before()
        )
        .rows.filter("previous IS NOT NULL")
        .selectExpr("file_id", "statement_id", "previous.file_id AS previous_file_id")
    )
    diff_sides = upload_pairs.selectExpr(
        "file_id AS compared",
        "stack(2, file_id, true, previous_file_id, false) AS (file_id, is_new)",
    )
    lines = split_files_into_lines(
        files.select("file_id", "file_text").join(diff_sides, "file_id")
    )
    line_counts = summarize(
        lines,
        ["compared", "line_text"],
        "count_if(is_new) AS new",
        "count_if(NOT is_new) AS old",
    )
    changes = summarize(
        line_counts,
        ["compared AS file_id"],
        "sum(least(new, old)) AS kept",
        "sum(greatest(new - old, 0)) AS added",
        "sum(greatest(old - new, 0)) AS removed",
    )
    return upload_pairs.join(changes, "file_id", "left").fillna(
        0, ["kept", "added", "removed"]
    )


def _extract_validation_lines(lines: DataFrame) -> DataFrame:
    """Extract the few lines needed to determine a file's status, in a single pass.

    Returns each known section's header, with ``period_place`` 0. Because the header's field order isn't
    known yet, it also returns, for each cell position, the first title line with 'Period' in that cell.
    """
    is_known = is_one_of("section", [_TITLE_SECTION, *LEDGER_SECTIONS])
    positions = f"array_distinct(transform({split_cells('line_text')}, (cell, place) -> if(cell = 'Period', place, 0)))"
    candidates = (
        lines.selectExpr(
            "* EXCEPT (line_text)", f"{strip_byte_order_mark('line_text')} AS line_text"
        )
        .selectExpr(
            "*",
            f"{is_malformed('line_text')} AS malformed",
            f"{first_cell('line_text')} AS section",
        )
        .selectExpr(
            "* EXCEPT (section)",
            f"if(NOT malformed AND {is_known}, section, NULL) AS section",
        )
        .selectExpr(
            "*",
            f"explode(if(section = '{_TITLE_SECTION}', {positions}, array(0))) AS period_place",
        )
    )
    first_lines = summarize(
        candidates,
        [*UPLOAD_KEY, "section", "malformed", "period_place"],
        "min_by(line_text, line_no) AS text",
    )
    return first_lines.selectExpr(
        "*", f"if(section IS NULL, NULL, {split_cells('text')}) AS cells"
    )
