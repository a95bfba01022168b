"""SQL expressions that derive security attributes from categories, symbols, trade codes and cash descriptions."""

from __future__ import annotations

from eurotally.functions.text import literal

# A leading 'C' in a trade code, not followed by a letter, digit or underscore.
_CLOSING_CODE_PATTERN = r"\AC(?![\p{L}\p{N}_])"
# Month abbreviations used in option symbols.
_MONTHS = "JAN,FEB,MAR,APR,MAY,JUN,JUL,AUG,SEP,OCT,NOV,DEC"


def is_closing(code: str) -> str:
    """Check whether a trade code closes a round trip: true for 'C' and 'C;Ep', false for 'A;C', 'Ca' and null."""
    return f"coalesce({code} RLIKE {literal(_CLOSING_CODE_PATTERN)}, false)"


def has_flag(code: str, flag: str) -> str:
    """Check whether the literal ``flag`` is one of a trade code's semicolon-separated flags."""
    return f"coalesce(array_contains(split({code}, ';'), {literal(flag)}), false)"


def extract_asset(category: str, max_hyphens: str) -> str:
    """Extract the asset class that a category is reported under.

    If no category in a statement has more than one hyphen, the hyphen starts a remark, which is removed
    without trimming whitespace. Otherwise, hyphens are part of the category names.
    """
    return f"if({max_hyphens} = 1, substring_index({category}, '-', 1), {category})"


def extract_underlying(symbol: str) -> str:
    """Extract the underlying from an option symbol such as 'ZUVOX 17JAN20 45 P'."""
    return f"substring_index({symbol}, ' ', 1)"


def extract_expiry(symbol: str) -> str:
    """Extract the expiry date from an option symbol such as 'ZUVOX 17JAN20 45 P'; null if absent."""
    day, month, year = (
        f"regexp_extract({symbol}, ' ([0-9]{{2}})([A-Z]{{3}})([0-9]{{2}}) ', {group})"
        for group in (1, 2, 3)
    )
    return f"try_cast(concat('20', {year}, '-', find_in_set({month}, '{_MONTHS}'), '-', {day}) AS date)"


def extract_symbol(description: str) -> str:
    """Extract the symbol from a 'SYMBOL(ID) text' description, removing spaces."""
    return f"replace(substring_index({description}, '(', 1), ' ')"


def extract_security_id(description: str) -> str:
    """Extract the ID from a 'SYMBOL(ID) text' description, removing spaces; null if empty or absent."""
    return rf"nullif(replace(regexp_extract({description}, r'\(([^)]*+)', 1), ' '), '')"


def issuer_country(security_id: str) -> str:
    """Extract the country prefix (leading non-digits) of a security ID. CFDs have numeric IDs and map to 'CFD'."""
    return (
        rf"coalesce(nullif(regexp_extract({security_id}, r'\A[^0-9]*+', 0), ''), 'CFD')"
    )


def is_cfd_symbol(symbol: str) -> str:
    """Check whether a symbol denotes a CFD, which uses the stock's symbol with a lowercase 'n' suffix."""
    return f"coalesce(endswith({symbol}, 'n'), false)"
