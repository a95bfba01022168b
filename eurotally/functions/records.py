"""SQL expressions for parsing multiline CSV records, whose quoted cells may contain line breaks.

A line break is CRLF, LF or a lone CR. Outside quotes, a line break ends a record and a comma ends a
cell. A double quote opens quoting only as a cell's first character. Inside quotes, a doubled quote is
an escaped quote and an unescaped one closes quoting. The rest of the cell, and any other quote, is
literal text. Input is therefore malformed only if it ends inside quotes.
"""

from __future__ import annotations

from eurotally.functions.cells import QUOTED_TEXT_PATTERN
from eurotally.functions.text import literal, matches

_LINE_BREAK_PATTERN = r"(?:\r\n?+|\n)"
_CELL_REMAINDER_PATTERN = r"[^,\r\n]*+"
_CLOSED_CELL_PATTERN = f'(?:"{QUOTED_TEXT_PATTERN}"|(?!")){_CELL_REMAINDER_PATTERN}'
_ANY_CELL_PATTERN = f'(?:"{QUOTED_TEXT_PATTERN}"?+)?+{_CELL_REMAINDER_PATTERN}'


def split_records(text: str) -> str:
    """Split ``text`` into records without their line terminators, keeping empty records."""
    record_pattern = (
        rf"({_ANY_CELL_PATTERN}(?:,{_ANY_CELL_PATTERN})*+)(?:{_LINE_BREAK_PATTERN}|\z)"
    )
    return f"regexp_extract_all({text}, {literal(record_pattern)}, 1)"


def split_terminated_lines(text: str) -> str:
    """Split ``text``, which must end in a line break, into lines that keep their terminators."""
    return (
        f"regexp_extract_all({text}, {literal(rf'[^\r\n]*+{_LINE_BREAK_PATTERN}')}, 0)"
    )


def first_line(text: str) -> str:
    """Return ``text`` up to its first line break."""
    return f"substring_index(substring_index({text}, '\\n', 1), '\\r', 1)"


def count_continuation_lines(record: str) -> str:
    """Count the lines that a record spans after its first line."""
    return f"if({has_line_break(record)}, regexp_count({record}, {literal(rf'{_LINE_BREAK_PATTERN}(?!\z)')}), 0)"


def has_line_break(text: str) -> str:
    """Check whether ``text`` contains a line break."""
    return f"(contains({text}, '\\n') OR contains({text}, '\\r'))"


def ends_in_quotes(text: str, starts_in_quotes: bool = False) -> str:
    """Check whether ``text``, a record or one of its lines, ends inside an unclosed quote."""
    closed_pattern = (
        f"{_CLOSED_CELL_PATTERN}(?:,{_CLOSED_CELL_PATTERN})*+{_LINE_BREAK_PATTERN}?"
    )
    text_to_match = f"""concat('"', {text})""" if starts_in_quotes else text
    return f"""if(contains({text}, '"'), NOT {matches(text_to_match, closed_pattern)}, {starts_in_quotes})"""


def split_if_truncated(record: str) -> str:
    """Split ``record`` into lines if it is multiline only because a line was truncated inside quotes.

    Any other record is returned as a single-element array. After a truncation, the apparent closing quote
    actually opens a cell on a later line, so text follows it. A valid multiline cell is followed by a comma
    or the end of the record.
    """
    valid_cell_pattern = rf'(?:"{QUOTED_TEXT_PATTERN}"(?![^,])|(?:"(?:[^"\r\n]++|"")*+"|(?!")){_CELL_REMAINDER_PATTERN})'
    is_truncated = f"{has_line_break(record)} AND NOT {matches(record, f'{valid_cell_pattern}(?:,{valid_cell_pattern})*+')}"
    return f"if({is_truncated}, split({record}, {literal(_LINE_BREAK_PATTERN)}), array({record}))"


def split_record_cells(record: str) -> str:
    """Split a record with no unclosed quotes into cell values. Empty cells become null."""
    cell_pattern = literal(
        f'(?:"({QUOTED_TEXT_PATTERN})")?+({_CELL_REMAINDER_PATTERN}),'
    )
    quoted_parts, remainders = (
        f"regexp_extract_all(concat({record}, ','), {cell_pattern}, {group})"
        for group in (1, 2)
    )
    cells = f"""zip_with({quoted_parts}, {remainders}, (quoted, rest) -> concat(replace(quoted, '""', '"'), rest))"""
    return f"""transform(if(contains({record}, '"'), {cells}, split({record}, ',')),
                         cell -> if(cell = '', NULL, cell))"""


def unwrap_timestamps(record: str) -> str:
    """Replace each line break between a date and its time in ``record`` with a space."""
    return f"regexp_replace({record}, {literal(f'(?<=[0-9],?){_LINE_BREAK_PATTERN}(?=[0-9]{{2}}:[0-9]{{2}})')}, ' ')"
