"""SQL string literals, string predicates and other small expression helpers."""

from __future__ import annotations

from collections.abc import Iterable


def literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal, also escaping ``${...}`` to prevent variable substitution."""
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def is_one_of(value: str, choices: Iterable[str]) -> str:
    """Check whether ``value`` equals one of the strings in ``choices``."""
    return f"({value} IN ({', '.join(map(literal, choices))}))"


def contains_any(value: str, substrings: Iterable[str]) -> str:
    """Check whether ``value`` contains any of ``substrings`` (case-sensitive)."""
    conditions = [
        f"contains({value}, {literal(substring)})" for substring in substrings
    ]
    return f"({' OR '.join(conditions)})" if conditions else "false"


def matches(value: str, pattern: str) -> str:
    """Check whether ``value`` fully matches the regular expression ``pattern``."""
    anchored = rf"\A(?:{pattern})\z"
    return f"({value} RLIKE {literal(anchored)})"


def count_occurrences(value: str, character: str) -> str:
    """Count the occurrences of the ASCII ``character`` in ``value``."""
    return f"(octet_length({value}) - octet_length(replace({value}, {literal(character)})))"


def with_pushdown_barrier(value: str) -> str:
    """Wrap an expensive expression in a single-row generator so predicate pushdown cannot duplicate its evaluation."""
    return f"explode(array({value}))"
