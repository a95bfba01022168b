"""SQL expressions for parsing one line of a CSV file with a variable number of columns.

A whole cell may be enclosed in double quotes. Inside quotes, separators are literal and a doubled
quote is an escaped quote. Any other use of a quote makes the line malformed. ``from_csv`` is not
suitable here: it requires a fixed column count and silently repairs invalid quoting.
"""

from __future__ import annotations

import re

from eurotally.functions.text import literal, matches

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# The content of a quoted cell. Possessive quantifiers keep matching linear and avoid stack overflows.
QUOTED_TEXT_PATTERN = '(?:[^"]++|"")*+'


def strip_byte_order_mark(text: str) -> str:
    """Remove one leading byte-order mark from ``text``, if present."""
    return f"if(startswith({text}, '{BYTE_ORDER_MARK}'), substr({text}, 2), {text})"


def is_malformed(line: str, separator: str = ",") -> str:
    """Check whether ``line`` uses a double quote other than to enclose a whole cell."""
    sep = re.escape(separator)
    is_well_formed = matches(
        line, f'[^"]*+(?:(?<![^{sep}])"{QUOTED_TEXT_PATTERN}"(?![^{sep}])[^"]*+)*+'
    )
    return f"""(contains({line}, '"') AND NOT {is_well_formed})"""


def split_raw_cells(line: str, separator: str = ",") -> str:
    """Split a well-formed line into cells, removing enclosing quotes but leaving inner quotes escaped."""
    sep = re.escape(separator)
    cell_pattern = literal(f'"?+((?<="){QUOTED_TEXT_PATTERN}|[^{sep}]*+)"?+{sep}')
    return f"""if(contains({line}, '"'),
                  regexp_extract_all(concat({line}, {literal(separator)}), {cell_pattern}, 1),
                  split({line}, {literal(sep)}))"""


def cell_value(raw_cell: str) -> str:
    """Unescape the quotes in a raw cell, returning null if the cell is empty."""
    return f"""if({raw_cell} = '', NULL, replace({raw_cell}, '""', '"'))"""


def split_cells(line: str, separator: str = ",") -> str:
    """Split a well-formed line into unescaped cell values."""
    return f"transform({split_raw_cells(line, separator)}, raw -> {cell_value('raw')})"


def first_cell(line: str) -> str:
    """Extract the first cell of a well-formed line without splitting the rest. An empty cell yields ''."""
    quoted_text = (
        f"""regexp_extract({line}, {literal(f'"({QUOTED_TEXT_PATTERN})')}, 1)"""
    )
    return f"""if(startswith({line}, '"'), replace({quoted_text}, '""', '"'), substring_index({line}, ',', 1))"""


def drop_trailing_nulls(cells: str) -> str:
    """Remove trailing nulls from the array ``cells``."""
    trimmed_length = f"array_max(transform({cells}, (cell, place) -> if(cell IS NULL, 0, place + 1)))"
    return f"if(try_element_at({cells}, -1) IS NULL, slice({cells}, 1, {trimmed_length}), {cells})"


def join_cells(cells: str) -> str:
    """Serialize ``cells`` as a comma-separated line. This is the inverse of ``split_cells``."""
    quoted_cell = """concat('"', replace(cell, '"', '""'), '"')"""
    return f"""array_join(transform({cells}, cell -> if(cell RLIKE '[",]', {quoted_cell}, cell)), ',', '')"""
