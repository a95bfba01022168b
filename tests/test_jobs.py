"""Tests for batch job outputs, recovery from interruptions and idempotent reruns."""

from __future__ import annotations

import csv
from datetime import datetime
from pathlib import Path

import pytest

from eurotally import DailyRates, Table, export_reports, run_tax_year
from eurotally.cli import main
from eurotally.jobs.export import read_exported_reports
from eurotally.jobs.loads import (
    CASH_LEDGER,
    REJECTED_LINES,
    TRADE_LEDGER,
    RecordStore,
    load_bulletins,
    load_ledgers,
)
from eurotally.jobs.merges import CorrectedLedger, RateStore, StatementStore
from eurotally.jobs.restatement import FeedFormStore
from eurotally.jobs.tax_run import write_tax_forms
from eurotally.ledgers.sections import StatementText
from eurotally.ledgers.statements import parse_statements
from eurotally.plans.inputs import Inputs
from tests.support.comparison import assert_same_rows, expected_rows
from tests.support.failures import stopped_at
from tests.support.tables import make_arrow_table, collect_sorted_tuples
from tests.support.worked_example import (
    EXPECTED_FORM,
    EXPECTED_FORM_WITH_CFD,
    STATEMENT,
    make_lines_df,
    quotes,
)

# Intentionally malformed: the last line is truncated inside a quoted field.
MALFORMED_STATEMENT = STATEMENT + 'Notes,Data,"cut off'
# Synthetic test data.
GERMAN_STATEMENT = """\
Geschäfte;Kopfzeile;Anlageklasse;Währung;Symbol;Datum/Zeit;Menge;Kurs;Gebühr;Kostenbasis;Realisierter G/V;Code
Geschäfte;Daten;Aktien - verliehen;EUR;AAA;25.03.2020, 10:00:00;-10;230,00;-1,50;-1.000,00;1.298,50;C
Geschäfte;Daten;Aktien - verliehen;USD;BBB;07.01.2020, 11:00:00;-10;38;0;-500;-120,00;C
Geschäfte;Daten;Aktien- und Indexoptionen - Eurex;EUR;SAP P100;02.01.2020, 12:00:00;-1;2,5;-2;-23;0;O
Geschäfte;Daten;Aktien- und Indexoptionen - Eurex;EUR;SAP P100;07.01.2020, 12:00:00;1;0;0;23;23;"C;Ep"
Dividenden;Kopfzeile;Währung;Datum;Beschreibung;Betrag
Dividenden;Daten;USD;02.01.2020;BBB(US0000000002) Bardividende;50,00
Dividenden;Daten;Gesamt;;;50,00
"""


def make_statement_folder(folder: Path, statements: dict[int, str]) -> str:
    folder.mkdir()
    for statement_id, text in statements.items():
        (folder / f"statement-{statement_id}-upload-{statement_id}0.csv").write_bytes(
            text.encode()
        )
    return str(folder)


def count_writes(table_path: Path) -> int:
    return len(list(table_path.glob("*/_SUCCESS")))


@pytest.fixture(scope="module")
def awkward(spark, awkward_dir):
    return Inputs(spark, awkward_dir)


def test_interrupted_tax_run_resumes_and_writes_each_table_once(spark, tmp_path):
    input_dir = make_statement_folder(
        tmp_path / "in", {1: STATEMENT, 2: MALFORMED_STATEMENT, 3: "<p>hello</p>"}
    )
    output_dir = tmp_path / "out"
    with stopped_at("tax_form"):
        run_tax_year(
            spark, input_dir, quotes(spark), str(output_dir), run_id="year-2020"
        )
    summary_df = run_tax_year(
        spark, input_dir, quotes(spark), str(output_dir), run_id="year-2020"
    )

    assert collect_sorted_tuples(summary_df) == [
        (1, 10, "ok", 19, 8, 0, *EXPECTED_FORM.values()),
        (2, 20, "rejected", 19, 8, 1, *[None] * 5),
        (3, 30, "empty", 0, 0, 0, *[None] * 5),
    ]
    assert {count_writes(table_path) for table_path in output_dir.iterdir()} == {1}
    tables = {
        table_path.name: Table(spark, str(table_path)).read()
        for table_path in output_dir.iterdir()
    }
    assert collect_sorted_tuples(tables["tax_form"]) == [
        (1, *line) for line in EXPECTED_FORM.items()
    ]
    assert collect_sorted_tuples(tables["left_off"], "statement_id", "status") == [
        (2, "rejected"),
        (3, "empty"),
    ]
    assert collect_sorted_tuples(
        tables["rejected_lines"], "statement_id", "reason"
    ) == [(2, "malformed")]
    assert (tables["trade_ledger"].count(), tables["cash_ledger"].count()) == (38, 16)
    expected_total_rows = {
        "profit_and_loss": 4,
        "dividends": 2,
        "withholding": 2,
        "interest": 2,
        "round_trips": 6,
        "fx_effect": 2,
    }
    assert {
        name: tables[name].filter("is_total").count() for name in expected_total_rows
    } == expected_total_rows


def test_cli_does_not_resume_run_when_flag_changes(spark, tmp_path, capsys):
    (tmp_path / "rates.csv").write_text(
        "Date,USD\n2020-01-02,1.25\n2020-01-03,1\n2020-01-06,1.75\n2020-01-07,2\n"
    )
    input_dir = make_statement_folder(tmp_path / "in", {1: STATEMENT})
    output_dir = tmp_path / "out"
    command = [
        "tax-run",
        f"--input={input_dir}",
        f"--rates={tmp_path}/rates.csv",
        f"--output={output_dir}",
        "--run-id=2020",
    ]
    main(command, spark)
    main([*command, "--include-cfd"], spark)
    main(["show", f"{output_dir}/tax_form"], spark)
    stdout = capsys.readouterr().out
    assert all(
        f"{name}|{value:.1f}" in stdout
        for name, value in EXPECTED_FORM_WITH_CFD.items()
    )


def test_german_tax_run_applies_custom_multiplier_and_rejects_unknown_category(
    spark, tmp_path
):
    (tmp_path / "rates.csv").write_text("Date,USD\n2020-01-02,1.25\n2020-01-07,2\n")
    input_dir = make_statement_folder(
        tmp_path / "in",
        {
            1: GERMAN_STATEMENT,
            2: GERMAN_STATEMENT.replace("Aktien - verliehen", "Anteile - verliehen"),
        },
    )
    path_args = [
        f"--input={input_dir}",
        f"--rates={tmp_path}/rates.csv",
        f"--output={tmp_path}/out",
    ]
    main(
        ["tax-run", *path_args, "--formats=localized", "--options-multiplier=10"], spark
    )

    def read_rows(table_name, *columns):
        return collect_sorted_tuples(
            Table(spark, f"{tmp_path}/out/{table_name}").read(), *columns
        )

    expected_form = {
        "Line 18": 23,
        "Line 19": 1278.5,
        "Line 20": 1298.5,
        "Line 22": 0,
        "Line 23": -60,
    }
    assert read_rows("tax_form") == [(1, *line) for line in expected_form.items()]
    assert (
        read_rows("round_trip_totals", "asset_class", "pnl_eur")
        == [("options", 23)] * 2
    )
    assert (
        read_rows("rejected_lines", "statement_id", "reason") == [(2, "category")] * 2
    )


def test_cli_lists_queries_and_writes_query_results(
    spark, awkward_dir, tmp_path, capsys
):
    main(["list"])
    assert "\nstatement_width: " in capsys.readouterr().out
    main(
        ["query", "statement_width", f"--data={awkward_dir}", f"--output={tmp_path}"],
        spark,
    )
    assert_same_rows(
        Table(spark, str(tmp_path)).read().toArrow(),
        expected_rows("statement_width", awkward_dir),
    )


def test_tax_form_job_records_excluded_statements(spark, tmp_path):
    text = StatementText(
        make_lines_df(spark, {1: STATEMENT, 2: MALFORMED_STATEMENT, 3: "Notes,Header"})
    )
    assert collect_sorted_tuples(
        write_tax_forms(text, quotes(spark), str(tmp_path))
    ) == [(1, *line) for line in EXPECTED_FORM.items()]
    assert collect_sorted_tuples(
        Table(spark, f"{tmp_path}/left_off").read(), "statement_id", "status"
    ) == [
        (2, "rejected"),
        (3, "empty"),
    ]
    assert collect_sorted_tuples(
        REJECTED_LINES.open(spark, str(tmp_path)).read(), "line_text"
    ) == [('Notes,Data,"cut off',)]


def test_export_preserves_special_characters_and_overwrites_previous_export(
    spark, tmp_path
):
    assets = [
        "Stocks ",
        " lead",
        'a,"b"',
        "ünï\U0001f600",
        "back\\",
        '\\"',
        "a\rb",
        "#x",
        "null",
        '"',
        "\t",
    ]
    header, leg = STATEMENT.splitlines()[2:4]
    legs = [
        leg.replace("Stocks", '"' + asset.replace('"', '""') + '"')
        for asset in [*assets, "-remark"]
    ]
    output_dir = str(tmp_path / "out")
    export_reports(
        spark,
        make_statement_folder(tmp_path / "first", {9: STATEMENT}),
        quotes(spark),
        output_dir,
    )
    # Simulate a first export with two part files and an unrelated user file in the same directory.
    summary_dir = Path(output_dir, "pl_summary")
    (summary_dir / "part-00001.csv").write_bytes(
        (summary_dir / "part-00000.csv").read_bytes()
    )
    (summary_dir / "_note.txt").write_text("keep me")
    statements = dict.fromkeys([1, 2], "\n".join([header, *legs]))
    export_reports(
        spark,
        make_statement_folder(tmp_path / "second", statements),
        quotes(spark),
        output_dir,
    )

    assert collect_sorted_tuples(
        read_exported_reports(spark, output_dir),
        "statement_id",
        "report",
        "asset",
        "amount",
    ) == [
        (statement_id, report, asset, 0)
        for statement_id in statements
        for report in ("pl_detail", "pl_summary")
        for asset in sorted([*assets, ""])
    ]
    raw_df = spark.read.csv(
        str(summary_dir), header=True, lineSep="\n", recursiveFileLookup=True
    )
    assert collect_sorted_tuples(raw_df.groupBy("statement_id").count()) == [
        ("1", len(legs)),
        ("2", len(legs)),
    ]
    assert (summary_dir / "_note.txt").exists()
    for part_file in summary_dir.glob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as stream:
            column_names, *rows = csv.reader(stream)
        assert column_names == [
            "statement_id",
            "asset",
            "realized_pl",
            "pl_eur",
            "profit_eur",
            "loss_eur",
        ]
        assert rows == sorted(rows)


def test_reloading_statement_replaces_only_its_rows(spark, tmp_path):
    def load_and_count_rows(statements):
        text = StatementText(make_lines_df(spark, statements))
        parsed = parse_statements(text, DailyRates.from_quotes(quotes(spark)))
        tables = load_ledgers(
            parsed,
            text.statements(),
            str(tmp_path),
            TRADE_LEDGER,
            CASH_LEDGER,
            REJECTED_LINES,
        )
        return [
            dict(table.read().groupBy("statement_id").count().collect())
            for table in tables
        ]

    assert load_and_count_rows(
        {1: STATEMENT, 2: MALFORMED_STATEMENT, 3: STATEMENT}
    ) == [{1: 19, 2: 19, 3: 19}, {1: 8, 2: 8, 3: 8}, {2: 1}]
    assert load_and_count_rows({2: STATEMENT, 3: "Notes,Header"}) == [
        {1: 19, 2: 19},
        {1: 8, 2: 8},
        {},
    ]


def test_reading_one_section_prunes_other_partitions(spark, tmp_path):
    RecordStore(spark, str(tmp_path)).write(
        StatementText(make_lines_df(spark, {1: STATEMENT}))
    )
    store = RecordStore(spark, str(tmp_path))
    assert store.read("Statement").first().field_values == [
        "Data",
        "Period",
        "January 1, 2020 - December 31, 2020",
    ]
    for part_file in tmp_path.glob("section_records/*/shelf=Trades/*.parquet"):
        part_file.write_bytes(b"made unreadable by the test")
    assert store.read("871(m) Withholding").count() == 1


def test_invalid_bulletin_cells_are_quarantined_but_blanks_are_not(
    spark, awkward, tmp_path
):
    load_bulletins(awkward.table("fx_bulletins"), str(tmp_path))
    quarantined_df = Table(spark, f"{tmp_path}/bad_rate_cells").read()
    assert {row.cell for row in quarantined_df.dropna().collect()} == {
        "n/a",
        "0",
        "-1",
        "1,25",
        "1.",
        "\t1",
        "9" * 400,
    }
    assert not quarantined_df.filter("rate_date IS NULL").isEmpty()


def test_feed_rows_with_an_amount_are_either_used_or_quarantined(awkward):
    trades, cash = awkward.trades(), awkward.cash()
    assert (
        trades.legs().count() + trades.unusable().count()
        == trades.records.filter("realized_pl IS NOT NULL").count()
    )
    assert cash.entries().count() + cash.unusable().count() == cash.records.count()
    assert (
        set(collect_sorted_tuples(trades.unusable(), "reason"))
        == set(collect_sorted_tuples(cash.unusable(), "reason"))
        == {
            ("missing",),
            ("rate",),
        }
    )


def test_rate_upsert_is_independent_of_bulletin_order(spark, awkward, tmp_path):
    rates_df = awkward.table("fx_rates")
    bulletins_df = awkward.table("fx_bulletins")
    store = RateStore(spark, str(tmp_path)).load(rates_df)
    with stopped_at("rates"):
        store.merge(bulletins_df)
    assert store.rates().count() == rates_df.count()
    for batch_filter in ("bulletin_id >= 20", "bulletin_id < 20", "bulletin_id < 30"):
        store.merge(bulletins_df.filter(batch_filter))
    assert_same_rows(
        store.load(rates_df).changes_since(rates_df).toArrow(),
        expected_rows("fx_rate_upsert", awkward.data_dir),
    )


def test_statement_upsert_handles_interruptions_replays_and_out_of_order_uploads(
    spark, awkward, tmp_path
):
    files_df = awkward.table("statement_files")
    StatementStore(spark, str(tmp_path)).apply(files_df.filter("file_id >= 100"))
    with stopped_at("applied_uploads"):
        StatementStore(spark, str(tmp_path)).apply_in_batches(files_df, 2)
    store = StatementStore(spark, str(tmp_path)).apply_in_batches(files_df, 2)
    assert_same_rows(
        store.lines().toArrow(),
        expected_rows("statement_store_upsert", awkward.data_dir),
    )
    assert collect_sorted_tuples(
        store.applied_uploads(), "file_id"
    ) == collect_sorted_tuples(files_df, "file_id")


def test_retried_batch_supersedes_older_upload_applied_after_interruption(
    spark, tmp_path
):
    def make_upload_df(day):
        row = {
            "file_id": day,
            "statement_id": 1,
            "uploaded_at": datetime(2021, 1, day),
            "file_text": f"day {day}",
        }
        return spark.createDataFrame(make_arrow_table("statement_files", [row]))

    store = StatementStore(spark, str(tmp_path))
    with stopped_at("applied_uploads"):
        store.apply(make_upload_df(2))
    store.apply(make_upload_df(1))
    store.apply(make_upload_df(2))
    assert collect_sorted_tuples(store.lines(), "line_text") == [("day 2",)]


def test_correction_merge_handles_interruptions_replays_and_out_of_order_batches(
    spark, awkward, tmp_path
):
    legs_df = awkward.table("trade_legs")
    corrections_df = awkward.table("trade_corrections")
    CorrectedLedger(spark, str(tmp_path)).merge(
        corrections_df.filter("correction_id > 80"), batches=1
    ).load(legs_df)
    with stopped_at("legs"):
        CorrectedLedger(spark, str(tmp_path)).merge(corrections_df, batches=2)
    ledger = (
        CorrectedLedger(spark, str(tmp_path))
        .merge(corrections_df, batches=2)
        .load(legs_df)
    )
    assert_same_rows(
        ledger.legs().toArrow(),
        expected_rows("trade_correction_merge", awkward.data_dir),
    )
    invalid_corrections_df = corrections_df.filter(
        "change_type IS NULL OR change_type IN ('Cancel', 'original')"
    ).distinct()
    assert collect_sorted_tuples(
        ledger.quarantined(), "correction_id"
    ) == collect_sorted_tuples(invalid_corrections_df, "correction_id")


def test_batch_with_same_id_range_and_size_as_earlier_batch_is_applied(spark, tmp_path):
    store = StatementStore(spark, str(tmp_path))
    ledger = CorrectedLedger(spark, str(tmp_path))
    timestamp = datetime(2021, 1, 1)
    for ids in ([1, 2, 9], [1, 5, 9]):
        files = [
            {
                "file_id": n,
                "statement_id": n,
                "uploaded_at": timestamp,
                "file_text": "line",
            }
            for n in ids
        ]
        corrections = [
            {
                "correction_id": n,
                "statement_id": n,
                "line_no": 1,
                "change_type": "add",
                "issued_at": timestamp,
            }
            for n in ids
        ]
        store.apply_in_batches(
            spark.createDataFrame(make_arrow_table("statement_files", files)), 1
        )
        ledger.merge(
            spark.createDataFrame(make_arrow_table("trade_corrections", corrections)), 1
        )
    assert (
        collect_sorted_tuples(store.lines(), "file_id")
        == collect_sorted_tuples(ledger.legs(), "correction_id")
        == [(1,), (2,), (5,), (9,)]
    )


def test_restatement_rewrites_only_corrected_statements(spark, awkward, tmp_path):
    form_store = FeedFormStore(
        awkward.table("trade_legs"),
        awkward.table("cash_entries"),
        awkward.rates,
        str(tmp_path),
    )
    initial_row_count = form_store.store_all().table.read().count()
    form_store.restate(
        form_store.recompute(
            awkward.table("trade_corrections").filter("statement_id = 1")
        )
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{form_store.table.path}/000002-delta"), "statement_id"
    ) == [(1,)]
    assert form_store.table.read().count() == initial_row_count > 1
