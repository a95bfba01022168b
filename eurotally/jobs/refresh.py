"""Incrementally refresh ledger tables from their statements and rates, rewriting only changed statements.

A regular load writes every input statement. After a rate revision or a few new uploads, nearly all of
those rows are unchanged, and the load does not report which statements need a new tax form.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from eurotally.jobs.loads import CASH_LEDGER, REJECTED_LINES, TRADE_LEDGER, LedgerTable
from eurotally.ledgers.statements import ParsedStatements
from eurotally.operators.grouping import union_by_name, summarize
from eurotally.operators.skew import skew_join
from eurotally.schemas import LINE_KEY
from eurotally.session import run_concurrently
from eurotally.sources.scratch import stage_to_parquet


def refresh_ledgers(
    parsed: ParsedStatements,
    statements: DataFrame,
    output_dir: str,
    ledgers: Sequence[LedgerTable] = (TRADE_LEDGER, CASH_LEDGER, REJECTED_LINES),
    dry_run: bool = False,
) -> DataFrame:
    """Update ``ledgers`` to match the output of ``load_ledgers``, writing only the ``statements`` that changed.

    Returns the ``added``, ``removed`` and ``changed`` row counts and the net ``change_eur`` per ``ledger``
    and changed statement. Stored statements that are not in ``statements`` are left untouched. Each ledger
    is diffed against its own stored rows, so a rerun completes an interrupted run and writes nothing after
    a successful one.

    Args:
        dry_run: Report the changes without applying them, to audit the stored ledgers.
    """
    spark = statements.sparkSession
    source, statement_ids = run_concurrently(
        spark,
        parsed.staged,
        lambda: stage_to_parquet(statements.select("statement_id"), "statements"),
    )

    def refresh_ledger(ledger: LedgerTable) -> DataFrame:
        table = ledger.open(spark, output_dir)
        current_df = stage_to_parquet(ledger.rows(source), ledger.name)
        diff_df = stage_to_parquet(
            _diff_ledger_rows(table.read(statement_ids), current_df, ledger.eur),
            "stale",
        )
        if not dry_run and not (table.exists() and diff_df.isEmpty()):
            changed_ids = diff_df.select("statement_id")
            table.replace(
                skew_join(
                    current_df, changed_ids, ["statement_id"], "left_semi", stored=True
                ),
                changed_ids,
            )
        return diff_df.selectExpr(f"'{ledger.name}' AS ledger", "*")

    return union_by_name(
        *run_concurrently(
            spark, *(partial(refresh_ledger, ledger) for ledger in ledgers)
        )
    )


def _diff_ledger_rows(
    stored_df: DataFrame, current_df: DataFrame, eur_expr: str
) -> DataFrame:
    """Summarize the added, removed and changed rows per statement.

    Comparing 64-bit row hashes keeps the shuffle small, and joining on the line key avoids skew from pooled statements.
    """
    # xxhash64 skips nulls. Without the null flags, a value that moved to an adjacent column would go undetected.
    hash_inputs = ", ".join(
        f"CAST({name} AS {dtype}), {name} IS NULL" for name, dtype in stored_df.dtypes
    )
    old_hashes, new_hashes = (
        df.selectExpr(
            *LINE_KEY, f"xxhash64({hash_inputs}) AS {side}", f"{eur_expr} AS {side}_eur"
        )
        for side, df in (("old", stored_df), ("new", current_df))
    )
    return summarize(
        old_hashes.join(new_hashes, list(LINE_KEY), "full").filter("NOT old <=> new"),
        ["statement_id"],
        "count_if(old IS NULL) AS added",
        "count_if(new IS NULL) AS removed",
        "count_if(old != new) AS changed",
        "sum(coalesce(new_eur, 0) - coalesce(old_eur, 0)) AS change_eur",
    )
