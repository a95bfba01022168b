"""SQL expressions that normalize locale-specific numbers and dates. Other text is left unchanged."""

from __future__ import annotations

from eurotally.functions.parsing import is_number
from eurotally.functions.text import literal, matches

# Spaces, no-break spaces and apostrophes are also accepted as thousands separators.
_GROUPING_CHARS = (
    " '\N{NO-BREAK SPACE}\N{NARROW NO-BREAK SPACE}\N{RIGHT SINGLE QUOTATION MARK}"
)
_DECIMAL_POINT_PATTERN = rf"[+-]?(?:[0-9]++|[1-9][0-9]{{0,2}}(?:[,{_GROUPING_CHARS}][0-9]{{3}})++)(?:\.[0-9]++)?"
_DECIMAL_COMMA_PATTERN = rf"[+-]?(?:[0-9]++|[1-9][0-9]{{0,2}}(?:[.{_GROUPING_CHARS}][0-9]{{3}})++)(?:,[0-9]++)?"
# Accounting-style negative numbers: parentheses, a trailing minus or a Unicode minus sign.
_NEGATIVE_PATTERN = "\\A(?:\\(([0-9][^()]*)\\)|([0-9].*)-|\N{MINUS SIGN}([0-9].*))\\z"

_ISO_TIMESTAMP_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}(?:,? [0-9:]{8})?"
_TIME_PATTERN = r"(?:(?:[,;]? |T)([0-9]{2}:[0-9]{2}:[0-9]{2}))?"
_YEAR_FIRST_DATE_PATTERN = r"([0-9]{4})[-/]([0-9]{1,2})[-/]([0-9]{1,2})" + _TIME_PATTERN
_DOTTED_DATE_PATTERN = r"([0-9]{1,2})\.([0-9]{1,2})\.([0-9]{4})" + _TIME_PATTERN
_SLASHED_DATE_PATTERN = r"([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})" + _TIME_PATTERN


def normalize_sign(text: str) -> str:
    """Rewrite negative numbers with a leading ASCII minus, and restore commas that were exported as semicolons."""
    return f"regexp_replace(replace({text}, ';', ','), {literal(_NEGATIVE_PATTERN)}, '-$1$2$3')"


def decimal_comma_vote(text: str) -> str:
    """Return 1 if ``text`` parses only with a decimal comma, -1 if only with a decimal point, otherwise 0."""
    return f"coalesce(int({matches(text, _DECIMAL_COMMA_PATTERN)}) - int({matches(text, _DECIMAL_POINT_PATTERN)}), 0)"


def normalize_number(text: str, comma_votes: str) -> str:
    """Rewrite a number with a decimal point and no thousands separators.

    Ambiguous values are assumed to use a decimal comma when ``comma_votes`` is positive.
    """
    is_point_format = matches(text, _DECIMAL_POINT_PATTERN)
    is_comma_format = matches(text, _DECIMAL_COMMA_PATTERN)
    return f"""CASE WHEN {comma_votes} <= 0 AND {matches(text, "[-0-9.]*+")} THEN {text}
                    WHEN {is_comma_format} AND ({comma_votes} > 0 OR NOT {is_point_format})
                        THEN translate({text}, {literal(",." + _GROUPING_CHARS)}, '.')
                    WHEN {is_point_format} THEN translate({text}, {literal("," + _GROUPING_CHARS)}, '')
                    ELSE {text} END"""


def day_first_vote(text: str) -> str:
    """Return 1 if ``text`` is a slash-separated date that must be day-first, -1 if month-first, otherwise 0."""
    first, second = (
        f"int({_extract_group(text, _SLASHED_DATE_PATTERN, group)})" for group in (1, 2)
    )
    return f"if({matches(text, _SLASHED_DATE_PATTERN)}, int({first} > 12) - int({second} > 12), 0)"


def normalize_timestamp(text: str, day_first_votes: str) -> str:
    """Rewrite a date and optional time as YYYY-MM-DD HH:MM:SS.

    Slash-separated dates ending in a year are parsed as day-first if ``day_first_votes`` is positive
    and month-first if it is negative. Otherwise they are left unchanged.
    """
    is_slashed = matches(text, _SLASHED_DATE_PATTERN)
    return f"""CASE WHEN {matches(text, _ISO_TIMESTAMP_PATTERN)} THEN {text}
                    WHEN {matches(text, _YEAR_FIRST_DATE_PATTERN)} THEN {_to_iso_format(text, _YEAR_FIRST_DATE_PATTERN, year=1, month=2, day=3)}
                    WHEN {matches(text, _DOTTED_DATE_PATTERN)} THEN {_to_iso_format(text, _DOTTED_DATE_PATTERN, year=3, month=2, day=1)}
                    WHEN {day_first_votes} > 0 AND {is_slashed} THEN {_to_iso_format(text, _SLASHED_DATE_PATTERN, year=3, month=2, day=1)}
                    WHEN {day_first_votes} < 0 AND {is_slashed} THEN {_to_iso_format(text, _SLASHED_DATE_PATTERN, year=3, month=1, day=2)}
                    ELSE {text} END"""


def normalize_number_lenient(text: str) -> str:
    """Swap the points and commas in ``text`` unless it is already a valid number."""
    return f"if({is_number(text)}, {text}, translate({text}, '.,', ',.'))"


def normalize_timestamp_lenient(text: str) -> str:
    """Rewrite D.M.YYYY, YYYY/M/D, YYYYMMDD and M/D/YYYY dates as YYYY-MM-DD.

    Falls back to D/M/YYYY when the first component cannot be a month.
    """
    day_or_month = "([0-9]{1,2})"
    year = "([0-9]{4})"
    time = "(?:,? ([0-9]{2}:[0-9]{2}:[0-9]{2}))?"
    # Maps each pattern to its (year, month, day) capture group indices.
    groups_by_pattern = {
        rf"{day_or_month}\.{day_or_month}\.{year}{time}": (3, 2, 1),
        f"{year}/{day_or_month}/{day_or_month}{time}": (1, 2, 3),
        f"{year}([0-9]{{2}})([0-9]{{2}}){time}": (1, 2, 3),
        f"(1[0-2]|0?[0-9])/{day_or_month}/{year}{time}": (3, 1, 2),
        f"{day_or_month}/{day_or_month}/{year}{time}": (3, 2, 1),
    }
    cases = (
        f"WHEN {matches(text, pattern)} THEN {_to_iso_format(text, pattern, *groups)}"
        for pattern, groups in groups_by_pattern.items()
    )
    return (
        f"CASE WHEN contains({text}, '-') THEN {text} {' '.join(cases)} ELSE {text} END"
    )


def _extract_group(text: str, pattern: str, group: int) -> str:
    return f"regexp_extract({text}, {literal(pattern)}, {group})"


def _to_iso_format(text: str, pattern: str, year: int, month: int, day: int) -> str:
    reordered = f"rtrim(regexp_replace({text}, {literal(pattern)}, '${year}-${month}-${day} $4'))"
    return f"regexp_replace({reordered}, '-([0-9])(?![0-9])', '-0$1')"
