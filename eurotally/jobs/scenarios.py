"""Evaluate multiple tax rule scenarios against statements that are parsed once."""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from eurotally.functions.money import sum_net
from eurotally.functions.text import literal
from eurotally.ledgers.statements import ParsedStatements
from eurotally.operators.grouping import union_by_name, summarize
from eurotally.reports.bundle import StatementReports
from eurotally.reports.tax_form import HAS_FORM, LINE_NAMES, unpivot_form_lines
from eurotally.session import run_concurrently
from eurotally.sources.scratch import stage_to_parquet
from eurotally.sources.tables import Table
from eurotally.vocabulary import TaxRules


def run_scenarios(
    parsed: ParsedStatements, scenarios: Mapping[str, TaxRules], output_dir: str
) -> DataFrame:
    """Run each scenario and return one row per scenario and statement that has a tax form.

    Each row holds the round-trip profit and loss per asset class and the five form lines. The
    ``round_trips`` and ``tax_form`` tables are written to ``<output_dir>/<scenario name>``.
    """
    if not scenarios or not all(
        re.fullmatch(r"\w[\w .-]*", name) for name in scenarios
    ):
        raise ValueError(
            "Give at least one scenario, named with letters, digits, spaces, '_', '.' and '-'."
        )
    parsed = parsed.staged()
    tasks = (
        partial(_run_scenario, name, StatementReports(parsed, rules), output_dir)
        for name, rules in scenarios.items()
    )
    return union_by_name(*run_concurrently(parsed.entries.sparkSession, *tasks))


def _run_scenario(name: str, reports: StatementReports, output_dir: str) -> DataFrame:
    reports = reports.staged()
    spark = reports.parsed.entries.sparkSession
    forms, _ = run_concurrently(
        spark,
        lambda: stage_to_parquet(reports.assessment().filter(HAS_FORM), "forms"),
        lambda: Table(spark, f"{output_dir}/{name}/round_trips").replace_all(
            reports.round_trips()
        ),
    )
    Table(spark, f"{output_dir}/{name}/tax_form").replace_all(unpivot_form_lines(forms))
    sum_exprs = {
        f"{derivative.name}_{side}": sum_net(
            side, f"asset_class = {literal(derivative.name)}"
        )
        for derivative in reports.rules.derivatives
        for side in ("profit_eur", "loss_eur")
    }
    agg_exprs = (f"{expr} AS {column}" for column, expr in sum_exprs.items())
    totals = summarize(reports.round_trip_totals(), ["statement_id"], *agg_exprs)
    return forms.join(totals, "statement_id", "left").selectExpr(
        f"{literal(name)} AS scenario",
        "statement_id",
        *(f"coalesce({column}, 0) AS {column}" for column in sum_exprs),
        *LINE_NAMES,
    )
