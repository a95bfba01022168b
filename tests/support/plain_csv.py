"""Reference CSV parser built on Python's ``csv`` module."""

from __future__ import annotations

import csv
import io

from eurotally.functions.cells import BYTE_ORDER_MARK

_EOF_SENTINEL = "the line after the last"


def csv_records(text: str) -> list[tuple]:
    """Parse ``text`` into one ``(line_no, last_line_no, cells, unclosed)`` tuple per record."""
    csv.field_size_limit(2**31 - 1)
    lines = list(io.StringIO(text.removeprefix(BYTE_ORDER_MARK), newline=""))
    # Only a record with an unclosed quote consumes the sentinel line.
    reader = csv.reader([*lines, _EOF_SENTINEL])
    start_line_no = 1
    records = []
    for row in reader:
        cells = [cell or None for cell in row]
        while cells and cells[-1] is None:
            cells.pop()
        if row and start_line_no <= len(lines):
            unclosed = reader.line_num > len(lines)
            records.append(
                (
                    start_line_no,
                    min(reader.line_num, len(lines)),
                    None if unclosed else cells,
                    unclosed,
                )
            )
        start_line_no = reader.line_num + 1
    return records
