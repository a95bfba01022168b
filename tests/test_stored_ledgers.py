"""Tests for the line completeness audit and incremental ledger refresh. All statements are synthetic."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from eurotally import DailyRates
from eurotally.audits.completeness import count_lines_by_outcome
from eurotally.cli import main
from eurotally.jobs.loads import CASH_LEDGER, REJECTED_LINES, TRADE_LEDGER, load_ledgers
from eurotally.jobs.refresh import refresh_ledgers
from eurotally.ledgers.sections import StatementText
from eurotally.ledgers.statements import parse_statements
from tests.support.tables import collect_sorted_tuples
from tests.support.worked_example import STATEMENT, make_lines_df, quotes

LEDGERS = (TRADE_LEDGER, CASH_LEDGER, REJECTED_LINES)
# Deliberately malformed: a non-numeric amount, a line truncated inside a quoted field, and a renamed amount column.
MALFORMED_STATEMENT = """\
Interest,Header,Currency,Date,Amount
Interest,Data,EUR,2020-01-03,many
Notes,"cut
,,
Dividends,Header,Currency,Date,Description,Gross
Dividends,Data,EUR,2020-01-03,AAA(DE1),20"""


def test_each_line_is_counted_under_one_outcome_despite_duplicates(strained_spark):
    lines_df = make_lines_df(strained_spark, {1: STATEMENT, 2: MALFORMED_STATEMENT})
    text = StatementText(
        lines_df.union(lines_df).union(
            strained_spark.sql("VALUES (3L, 9L, string(NULL))")
        )
    )
    assert collect_sorted_tuples(
        count_lines_by_outcome(text, DailyRates.from_quotes(quotes(strained_spark)))
    ) == [
        (1, "871(m) Withholding", "booked", 1, 36),
        (1, "871(m) Withholding", "header", 1, 35),
        (1, "Dividends", "booked", 3, 28),
        (1, "Dividends", "header", 1, 27),
        (1, "Dividends", "total", 1, 31),
        (1, "Interest", "booked", 3, 38),
        (1, "Interest", "header", 1, 37),
        (1, "Interest", "total", 1, 41),
        (1, "Trades", "booked", 19, 4),
        (1, "Trades", "header", 1, 3),
        (1, "Trades", "no_amount", 1, 26),
        (1, "Trades", "repeated_header", 1, 10),
        (1, "Trades", "total", 2, 6),
        (1, "Withholding Tax", "booked", 1, 33),
        (1, "Withholding Tax", "header", 1, 32),
        (1, "Withholding Tax", "total", 1, 34),
        (1, None, "no_section", 1, 42),
        (1, None, "other_section", 2, 1),
        (2, "Dividends", "header", 1, 5),
        (2, "Dividends", "no_amount", 1, 6),
        (2, "Interest", "header", 1, 1),
        (2, "Interest", "rejected", 1, 2),
        (2, None, "no_section", 1, 4),
        (2, None, "rejected", 1, 3),
        (3, None, "no_section", 1, 9),
    ]


@pytest.mark.parametrize("session_name", ["spark", "strained_spark"])
def test_refresh_matches_full_load_and_writes_only_changes(
    request, session_name, tmp_path
):
    spark = request.getfixturevalue(session_name)
    rates = DailyRates.from_quotes(quotes(spark))

    def parse_and_stage(texts_by_id):
        text = StatementText(make_lines_df(spark, texts_by_id))
        return parse_statements(text, rates).staged(), text.statements()

    # In statement 5, a value moves from the fee to the basis column. Statement 6 is absent from the refresh input.
    initial = dict.fromkeys(range(1, 7), STATEMENT) | {
        5: STATEMENT.replace("100,-1,1001,", "100,-1,,")
    }
    updates = {
        1: STATEMENT,
        2: STATEMENT.replace("-1001,298,C", "-1001,300,C"),
        3: STATEMENT.replace("Debit interest,-3", "Debit interest,three"),
        4: "Notes,Header",
        5: STATEMENT.replace("100,-1,1001,", "100,,-1,"),
    }
    load_ledgers(*parse_and_stage(initial), f"{tmp_path}/kept", *LEDGERS)
    assert collect_sorted_tuples(
        refresh_ledgers(*parse_and_stage(updates), f"{tmp_path}/kept")
    ) == [
        ("cash_ledger", 3, 0, 1, 0, 3),
        ("cash_ledger", 4, 0, 8, 0, -63),
        ("rejected_lines", 3, 1, 0, 0, 0),
        ("trade_ledger", 2, 0, 0, 1, 2),
        ("trade_ledger", 4, 0, 19, 0, -491),
        ("trade_ledger", 5, 0, 0, 1, 0),
    ]
    delta = pq.read_table(tmp_path / "kept" / "trade_ledger" / "000002-delta")
    assert set(delta["statement_id"].to_pylist()) == {2, 4, 5}
    for ledger, expected in zip(
        LEDGERS,
        load_ledgers(
            *parse_and_stage(initial | updates), f"{tmp_path}/fresh", *LEDGERS
        ),
    ):
        assert collect_sorted_tuples(
            ledger.open(spark, f"{tmp_path}/kept").read()
        ) == collect_sorted_tuples(expected.read())


def test_repeated_refresh_and_dry_run_write_nothing(spark, tmp_path, capsys):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "statement-1-upload-1.csv").write_text(STATEMENT)
    command = ["refresh", f"--input={tmp_path}/in", f"--output={tmp_path}/out"]

    def run_refresh(last_rate, *extra_args):
        rates_path = tmp_path / f"rates-{last_rate}.csv"
        rates_path.write_text(
            f"Date,USD\n2020-01-02,1.25\n2020-01-03,1\n2020-01-06,1.75\n2020-01-07,{last_rate}\n"
        )
        main([*command, f"--rates={rates_path}", *extra_args], spark)
        return capsys.readouterr().out.replace(" ", "")

    assert "|trade_ledger|1|19|0|0|491.0|" in run_refresh(2)
    initial_paths = sorted(tmp_path.glob("out/*/*"))
    assert "_ledger" not in run_refresh(2)
    assert "|trade_ledger|1|0|0|3|-20.0|" in run_refresh(4, "--dry-run")
    assert sorted(tmp_path.glob("out/*/*")) == initial_paths
