"""Command-line interface. Run with ``python -m eurotally`` or ``spark-submit eurotally/__main__.py``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import SparkSession

from eurotally.jobs.evidence import write_evidence
from eurotally.jobs.export import export_reports
from eurotally.jobs.refresh import refresh_ledgers
from eurotally.jobs.tax_run import run_tax_year
from eurotally.ledgers.rates import DailyRates
from eurotally.ledgers.reading import FORMATS, STRICT, Reading
from eurotally.operators.grouping import summarize
from eurotally.plans.registry import named_queries
from eurotally.session import build_session
from eurotally.sources.rate_files import read_rates
from eurotally.sources.scratch import stage_to_parquet
from eurotally.sources.statement_folder import StatementFolder, get_latest_uploads
from eurotally.sources.tables import Table
from eurotally.vocabulary import DEFAULT_RULES, TaxRules


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand, using ``spark`` if given and a new session otherwise."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("eurotally").setLevel(logging.INFO)
    if options.command == "list":
        for name, query in named_queries().items():
            print(f"{name}: {query.__doc__.splitlines()[0]}")
    else:
        options.run(spark or build_session(), options)


def _cmd_tax_run(spark: SparkSession, options: argparse.Namespace) -> None:
    quotes = read_rates(spark, options.rates)
    summary = run_tax_year(
        spark,
        options.input,
        quotes,
        options.output,
        run_id=options.run_id,
        rules=_rules(options),
        **_get_read_options(options),
    )
    summary.groupBy("status").count().orderBy("status").show()


def _cmd_export(spark: SparkSession, options: argparse.Namespace) -> None:
    export_reports(
        spark,
        options.input,
        read_rates(spark, options.rates),
        options.output,
        **_get_read_options(options),
    )


def _cmd_evidence(spark: SparkSession, options: argparse.Namespace) -> None:
    reader = Reading(**_get_read_options(options))
    rates = DailyRates.from_quotes(read_rates(spark, options.rates))
    write_evidence(
        reader.text(StatementFolder(spark, options.input)),
        rates,
        options.output,
        _rules(options),
        reader,
    )


def _cmd_refresh(spark: SparkSession, options: argparse.Namespace) -> None:
    reader = Reading(**_get_read_options(options))
    rates = DailyRates.from_quotes(read_rates(spark, options.rates))
    folder = StatementFolder(spark, options.input)
    uploads = stage_to_parquet(get_latest_uploads(folder.uploads()), "uploads")
    parsed = reader.parse(reader.text(folder, uploads), rates)
    changes = refresh_ledgers(parsed, uploads, options.output, dry_run=options.dry_run)
    if options.changes:
        Table(spark, options.changes).replace_all(changes)
    sum_exprs = (
        f"sum({name}) AS {name}"
        for name in ("added", "removed", "changed", "change_eur")
    )
    summarize(changes, ["ledger"], "count(*) AS statements", *sum_exprs).orderBy(
        "ledger"
    ).show()


def _rules(options: argparse.Namespace) -> TaxRules:
    return TaxRules(
        options.include_cfd, tuple(options.domestic_symbols), options.domestic_country
    ).with_multipliers(
        futures=options.futures_multiplier,
        options=options.options_multiplier,
        cfd=options.cfd_multiplier,
    )


def _get_read_options(options: argparse.Namespace) -> dict[str, object]:
    return {
        "formats": options.formats,
        "multiline": options.multiline,
        "free_form_dates": options.free_form_dates,
    }


def _cmd_query(spark: SparkSession, options: argparse.Namespace) -> None:
    query = named_queries()[options.name]
    if options.keep_in and "keep_in" not in inspect.signature(query).parameters:
        raise SystemExit(
            f"{options.name} writes no tables to keep; use --output to store its result."
        )
    result = (
        query(spark, options.data, options.keep_in)
        if options.keep_in
        else query(spark, options.data)
    )
    if options.output:
        Table(spark, options.output).replace_all(result)
    else:
        result.show(truncate=False)


def _cmd_show(spark: SparkSession, options: argparse.Namespace) -> None:
    Table(spark, options.table).read().show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="eurotally", description="Ledgers, reports and tax forms from statements."
    )
    commands = parser.add_subparsers(dest="command", required=True)

    io_args = argparse.ArgumentParser(add_help=False)
    io_args.add_argument("--input", required=True, help="folder of statement files")
    io_args.add_argument(
        "--rates", required=True, help="exchange rates, as Parquet or as a .csv file"
    )
    io_args.add_argument("--output", required=True, help="folder for the output tables")
    io_args.add_argument(
        "--formats",
        choices=FORMATS,
        default=STRICT,
        help="lenient also reads other dates and decimal commas; localized, other languages and separators too",
    )
    io_args.add_argument(
        "--multiline", action="store_true", help="let quoted cells hold line breaks"
    )
    io_args.add_argument(
        "--free-form-dates",
        action="store_true",
        help="also read month names, and fractional or no seconds",
    )

    tax_args = argparse.ArgumentParser(add_help=False)
    tax_args.add_argument(
        "--include-cfd", action="store_true", help="count CFD results on the form"
    )
    for name, _, multiplier in DEFAULT_RULES.derivatives:
        tax_args.add_argument(
            f"--{name}-multiplier",
            type=float,
            default=multiplier,
            help="units per contract",
        )
    tax_args.add_argument(
        "--domestic-symbols",
        nargs="*",
        default=DEFAULT_RULES.domestic_symbols,
        help="parts of domestic option symbols",
    )
    tax_args.add_argument(
        "--domestic-country",
        default=DEFAULT_RULES.domestic_country,
        help="two-letter code",
    )

    tax_run = commands.add_parser(
        "tax-run",
        parents=[io_args, tax_args],
        help="write all ledgers, reports and tax forms",
    )
    tax_run.add_argument(
        "--run-id", help="name of the run; give it again to resume after a stop"
    )
    tax_run.set_defaults(run=_cmd_tax_run)

    commands.add_parser(
        "export", parents=[io_args], help="write four reports as CSV"
    ).set_defaults(run=_cmd_export)

    evidence = commands.add_parser(
        "evidence",
        parents=[io_args, tax_args],
        help="write the lines behind each form as CSV",
    )
    evidence.set_defaults(run=_cmd_evidence)

    refresh = commands.add_parser(
        "refresh", parents=[io_args], help="rewrite the statements whose ledgers differ"
    )
    refresh.add_argument(
        "--dry-run", action="store_true", help="only report what would change"
    )
    refresh.add_argument("--changes", help="table to store each statement's changes in")
    refresh.set_defaults(run=_cmd_refresh)

    commands.add_parser("list", help="list the named queries")

    query = commands.add_parser("query", help="run a named query")
    query.add_argument("name", choices=list(named_queries()), metavar="name")
    query.add_argument("--data", required=True, help="folder of input tables")
    query.add_argument(
        "--output",
        help="table to store the result in; without it, the first rows are shown",
    )
    query.add_argument(
        "--keep-in", help="folder for the tables that the query writes on the way"
    )
    query.set_defaults(run=_cmd_query)

    show = commands.add_parser(
        "show", help="show the first rows of a Parquet output table"
    )
    show.add_argument("table", help="folder of the table")
    show.set_defaults(run=_cmd_show)
    return parser
