"""Account hierarchies, consolidated tax forms and gaps in statement history."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eurotally.operators.grouping import summarize
from eurotally.operators.links import resolve_roots
from eurotally.operators.skew import skew_join


def resolve_account_roots(accounts: DataFrame) -> DataFrame:
    """Return the ``root_account_id`` of each account with a listed parent. Any other account is its own root."""
    children = accounts.selectExpr(
        "account_id AS node", "parent_account_id AS target"
    ).filter("target IS NOT NULL")
    edges = skew_join(
        children,
        accounts.selectExpr("account_id AS target"),
        ["target"],
        "left_semi",
        stored=True,
    )
    return resolve_roots(edges).selectExpr(
        "node AS account_id", "root AS root_account_id"
    )


def consolidate_forms(
    forms: DataFrame, statements: DataFrame, roots: DataFrame
) -> DataFrame:
    """Sum ``value`` per root account, tax year and form line ``name``."""
    statements_with_roots = statements.filter(
        "account_id IS NOT NULL AND tax_year IS NOT NULL"
    ).join(roots, "account_id", "left")
    return summarize(
        forms.join(statements_with_roots, "statement_id"),
        [
            "coalesce(root_account_id, account_id) AS root_account_id",
            "tax_year",
            "name",
        ],
        "sum(value) AS value",
        "count(*) AS statement_count",
        "count(DISTINCT account_id) AS account_count",
    )


def find_filing_gaps(statements: DataFrame) -> DataFrame:
    """Find each account's years with multiple statements and ranges of missing years between statements.

    Lots and loss carryforwards are unreliable across a gap, and multiple statements may double-count income.
    """
    valid_statements = statements.filter(
        "account_id IS NOT NULL AND tax_year IS NOT NULL"
    )
    yearly_counts = summarize(
        valid_statements, ["account_id", "tax_year"], "count(*) AS filed"
    ).selectExpr(
        "*",
        "lead(tax_year) OVER (PARTITION BY account_id ORDER BY tax_year) AS next_year",
    )
    return yearly_counts.selectExpr(
        "account_id",
        """stack(2, 'repeated', bigint(tax_year), bigint(tax_year), filed, 'missing', tax_year + 1L, next_year - 1L, 0L)
           AS (finding, first_year, last_year, statement_count)""",
    ).filter("statement_count != 1 AND first_year <= last_year")
