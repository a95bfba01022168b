"""Reparse rejected lines leniently and compute tax forms for fully recovered statements."""

from __future__ import annotations

from pyspark.sql import DataFrame

from eurotally.jobs.loads import REJECTED_LINES
from eurotally.ledgers.rates import DailyRates
from eurotally.ledgers.reading import parse_leniently
from eurotally.ledgers.sections import StatementText
from eurotally.ledgers.statements import ParsedStatements
from eurotally.operators.grouping import union_by_name, summarize
from eurotally.operators.lookup import KeySet
from eurotally.reports.tax_form import (
    HAS_FORM,
    LINE_NAMES,
    assess_statements,
    unpivot_form_lines,
)
from eurotally.session import run_concurrently
from eurotally.sources.scratch import stage_to_parquet
from eurotally.sources.tables import Table
from eurotally.vocabulary import DEFAULT_RULES, TaxRules


def recover_statements(
    text: StatementText,
    rates: DailyRates,
    output_dir: str,
    rules: TaxRules = DEFAULT_RULES,
) -> DataFrame:
    """Reparse lines that fail strict parsing, and return rejected and recovered counts per affected statement.

    If all of a statement's rejected lines are recovered, its row includes the five tax form lines for the whole
    statement. Overwrites the ``recovered_lines``, ``rejected_lines`` and ``tax_form`` tables in ``output_dir``.
    """
    spark = text.lines.sparkSession
    parsed = parse_leniently(text, rates).staged()
    affected_keys = KeySet(
        union_by_name(parsed.rejected, parsed.recovered), ["statement_id"]
    )
    assessment, *_ = run_concurrently(
        spark,
        lambda: stage_to_parquet(
            assess_statements(
                ParsedStatements(affected_keys.pick(parsed.entries), is_staged=True),
                rules,
            ),
            "assessment",
        ),
        lambda: Table(spark, f"{output_dir}/recovered_lines").replace_all(
            parsed.recovered
        ),
        lambda: REJECTED_LINES.open(spark, output_dir).replace_all(parsed.rejected),
    )
    Table(spark, f"{output_dir}/tax_form").replace_all(
        unpivot_form_lines(assessment.filter(HAS_FORM))
    )
    recovered_totals = summarize(
        parsed.recovered,
        ["statement_id"],
        "count(*) AS lines",
        "sum(amount_eur) AS amount_eur",
    )
    return assessment.join(recovered_totals, "statement_id", "left").selectExpr(
        "statement_id",
        "rejected_rows + coalesce(lines, 0) AS rejected_rows",
        "coalesce(lines, 0) AS recovered_rows",
        "coalesce(amount_eur, 0) AS recovered_eur",
        *LINE_NAMES,
    )
