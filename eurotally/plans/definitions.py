"""Reference definitions of the queries, written in DuckDB SQL over the input tables.

Each ``.sql`` file in this package is one ``SELECT`` that may reference other files' results by
name. A ``-- Read a as b.`` comment overrides source ``b`` with result ``a`` in that file and all
its dependencies. The SQL is written for clarity, not for scale; the tests validate each query against it.
"""

from __future__ import annotations

import re
from collections.abc import Collection
from functools import cache
from pathlib import Path

_SOURCE_TABLE_PATTERN = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")
_SOURCE_OVERRIDE_PATTERN = re.compile(r"^-- Read (\w+) as (\w+)\.$", re.MULTILINE)


def list_defined_names() -> set[str]:
    """Return the names of all SQL definitions, including intermediate results."""
    return set(_load_sql_files())


def build_reference_sql(name: str, given: Collection[str] = ()) -> str:
    """Build a single SQL statement for ``name``, with every dependency not listed in ``given`` as a CTE."""
    query = _load_sql_files()[name]
    ctes = {
        source: build_reference_sql(override, given)
        for override, source in _SOURCE_OVERRIDE_PATTERN.findall(query)
    }
    _add_sources(query, ctes, given=[*given, *ctes])
    cte_sql = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_sql}\nSELECT * FROM (\n{query})\n" if ctes else query


def _add_sources(query: str, ctes: dict[str, str], given: Collection[str]) -> None:
    """Recursively add the dependencies of ``query`` to ``ctes`` in topological order."""
    for source in _SOURCE_TABLE_PATTERN.findall(query):
        if source not in _load_sql_files() or source in given or source in ctes:
            continue
        source_sql = _load_sql_files()[source]
        if _SOURCE_OVERRIDE_PATTERN.search(source_sql):
            # Overrides are scoped to the file that declares them, so it gets its own nested CTEs.
            ctes[source] = build_reference_sql(source, given)
        else:
            _add_sources(source_sql, ctes, given)
            ctes[source] = source_sql


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }
