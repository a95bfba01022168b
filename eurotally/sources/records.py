"""Read records from files in which a quoted cell may span multiple lines.

Both readers return ``line_no`` and ``last_line_no`` (the record's first and last line numbers),
``line_text``, and an ``unclosed`` flag that is set when the file ends inside a quoted cell. An unclosed
record may cover most of a very large file, so its text is truncated to its first line.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from eurotally.functions.cells import strip_byte_order_mark, drop_trailing_nulls
from eurotally.functions.records import (
    ends_in_quotes,
    first_line,
    count_continuation_lines,
    split_record_cells,
    split_records,
)
from eurotally.operators.grouping import union_by_name, summarize
from eurotally.operators.ordered import highest, in_line_order, total
from eurotally.operators.skew import skew_join
from eurotally.sources.scratch import stage_to_parquet


def split_files_into_records(files: DataFrame) -> DataFrame:
    """Explode each ``file_text`` into one row per record, without a shuffle."""
    # Pad each record with one null per continuation line so that its array position gives its line number.
    pad_record_expr = f"record -> concat(array(record), array_repeat(string(NULL), {count_continuation_lines('record')}))"
    padded_records_expr = f"flatten(transform({split_records(strip_byte_order_mark('file_text'))}, {pad_record_expr}))"
    return (
        files.selectExpr(
            "* EXCEPT (file_text)",
            f"posexplode({padded_records_expr}) AS (place, record)",
        )
        .filter("record != ''")
        .selectExpr("*", f"{ends_in_quotes('record')} AS unclosed")
        .selectExpr(
            "* EXCEPT (place, record, unclosed)",
            "place + 1L AS line_no",
            f"place + 1L + {count_continuation_lines('record')} AS last_line_no",
            f"if(unclosed, {first_line('record')}, record) AS line_text",
            "unclosed",
        )
    )


def assemble_multiline_records(lines: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Assemble records from the numbered lines of files read in splits. Each ``value`` includes its line ending.

    Only the lines of multiline records are concatenated. Those of an unclosed record are just counted.
    """
    lines_with_state = stage_to_parquet(_with_quote_state(lines, file_key), "quoting")
    single_line_records = lines_with_state.filter(
        "NOT starts_inside AND NOT ends_inside"
    ).selectExpr(
        *file_key,
        "line_no",
        "line_no AS last_line_no",
        f"{first_line('value')} AS line_text",
        "false AS unclosed",
    )
    ordered_parts = in_line_order(
        lines_with_state.filter("starts_inside OR ends_inside"), file_key
    )
    parts = stage_to_parquet(
        ordered_parts.running(start=highest("if(starts_inside, NULL, line_no)")).rows,
        "wrapped",
    )
    record_key = [*file_key, "start"]
    record_bounds = summarize(
        parts,
        record_key,
        "max(line_no) AS last_line_no",
        "bool_and(ends_inside) AS unclosed",
    )
    filtered_parts = skew_join(
        parts, stage_to_parquet(record_bounds, "extents"), record_key, stored=True
    ).filter("NOT unclosed OR line_no = start")
    part_expr = f"struct(line_no, if(unclosed OR NOT ends_inside, {first_line('value')}, value) AS text)"
    multiline_records = summarize(
        filtered_parts,
        [*record_key, "last_line_no", "unclosed"],
        f"array_join(sort_array(collect_list({part_expr})).text, '') AS line_text",
    )
    return union_by_name(
        single_line_records.filter("line_text != ''"),
        multiline_records.withColumnRenamed("start", "line_no"),
    )


def with_record_cells(records: DataFrame) -> DataFrame:
    """Replace ``line_text`` with a ``cells`` array without trailing nulls. It is null for unclosed records."""
    parsed = records.selectExpr(
        "* EXCEPT (line_text)",
        f"if(unclosed, NULL, {split_record_cells('line_text')}) AS cells",
    )
    return parsed.selectExpr(
        "* EXCEPT (cells, unclosed)",
        f"{drop_trailing_nulls('cells')} AS cells",
        "unclosed",
    )


def _with_quote_state(lines: DataFrame, file_key: Sequence[str]) -> DataFrame:
    """Add the ``starts_inside`` and ``ends_inside`` quote flags to each line using a prefix scan.

    A task cannot know the quote state at the start of its split, so each line is evaluated for both states.
    A line either preserves the state, toggles it, or resets it to a fixed value. Counting quotes is not
    enough: a stray quote is literal text outside a quoted cell but closes the cell when inside one.
    The state is derived from the most recent reset and the parity of the toggles since then.
    """
    transitions = lines.selectExpr(
        *file_key,
        "line_no",
        "value",
        f"{ends_in_quotes('value')} AS opens",
        f"{ends_in_quotes('value', starts_in_quotes=True)} AS stays_open",
    )
    prefix_scan = (
        in_line_order(transitions, file_key)
        .running(flips=total("int(opens AND NOT stays_open)"))
        .running(
            settled=highest(
                "if(opens = stays_open, struct(line_no, flips - int(opens) AS even), NULL)"
            ).before()
        )
        .adding(
            "(flips - int(opens AND NOT stays_open) - coalesce(settled.even, 0)) % 2 = 1 AS starts_inside"
        )
    )
    return prefix_scan.rows.selectExpr(
        *file_key,
        "line_no",
        "value",
        "starts_inside",
        "if(starts_inside, stays_open, opens) AS ends_inside",
    )
