"""SQL expressions for parsing numbers and dates in statements. Unparseable text yields null."""

from __future__ import annotations

from eurotally.functions.text import literal, matches
from eurotally.schemas import MONEY

# One to thirteen digits, with optional thousands separators, sign and fractional part.
_NUMBER_PATTERN = r"[+-]?(?:[0-9]{1,13}|[0-9]{1,3}(?:,[0-9]{3}){1,3}|[0-9](?:,[0-9]{3}){4})(?:\.[0-9]++)?"
# YYYY-MM-DD, optionally followed by HH:MM:SS after a space or a comma and a space.
_TIMESTAMP_PATTERN = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(?:,? (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?"

# English month names.
_MONTHS = "JANUARY FEBRUARY MARCH APRIL MAY JUNE JULY AUGUST SEPTEMBER OCTOBER NOVEMBER DECEMBER".split()
# YYYY-MM-DD, 'Month D, YYYY' or D-Month-YYYY, optionally followed by HH:MM[:SS[.ffffff]].
_FREE_FORM_TIMESTAMP_PATTERN = (
    r"(?:((?!0000)[0-9]{4})-([0-9]{2})-([0-9]{2})"
    r"|[A-Za-z]{3,9} ([0-9]{1,2}), ((?!0000)[0-9]{4})"
    r"|([0-9]{1,2})-[A-Za-z]{3,9}-((?!0000)[0-9]{4}))"
    r"(?:(?:,? |T)((?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]{1,6})?)?))?"
)


def is_number(text: str) -> str:
    """Check whether ``text`` matches the number format used in statements."""
    return matches(text, _NUMBER_PATTERN)


def cast_to_decimal(text: str) -> str:
    """Cast text that satisfies ``is_number`` to a decimal with six places, rounding half away from zero."""
    return f"CAST(replace({text}, ',') AS {MONEY})"


def try_parse_number(text: str) -> str:
    """Parse ``text`` with ``cast_to_decimal``, returning null if it is not a valid number."""
    return f"CASE WHEN {is_number(text)} THEN {cast_to_decimal(text)} END"


def read_timestamp(text: str) -> str:
    """Parse ``text`` as a ``timestamp_ntz``. A date without a time defaults to midnight."""
    return f"CASE WHEN {matches(text, _TIMESTAMP_PATTERN)} THEN try_cast(replace({text}, ',') AS timestamp_ntz) END"


def read_free_form_timestamp(text: str) -> str:
    """Parse like ``read_timestamp``, also accepting month names, a 'T' separator, and fractional or omitted seconds.

    Month names are English, case-insensitive, and either full or three letters long. All accepted
    formats are unambiguous.
    """
    month_name = f"upper(regexp_extract({text}, '[A-Za-z]{{3,}}', 0))"
    month_names = ",".join([*(month[:3] for month in _MONTHS), *_MONTHS])
    month = f"if({text} LIKE '____-__-%', '$2', string((find_in_set({month_name}, '{month_names}') - 1) % 12 + 1))"
    normalized = f"regexp_replace({text}, {literal(_FREE_FORM_TIMESTAMP_PATTERN)}, concat('$1$5$7-', {month}, '-$3$4$6 $8'))"
    return f"CASE WHEN {matches(text, _FREE_FORM_TIMESTAMP_PATTERN)} THEN try_cast({normalized} AS timestamp_ntz) END"
