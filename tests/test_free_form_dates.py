"""Tests for parsing dates with month names, fractional seconds or no seconds. All statements are synthetic."""

from __future__ import annotations

import re
from datetime import datetime

import pytest

from eurotally import DailyRates, Reading, Table
from eurotally.cli import main
from eurotally.functions.parsing import read_free_form_timestamp
from eurotally.jobs.export import read_exported_reports
from eurotally.jobs.tax_run import import_free_form_dates
from eurotally.ledgers.reading import FORMATS
from eurotally.ledgers.sections import StatementText
from tests.support.tables import make_df, collect_sorted_tuples
from tests.support.worked_example import EXPECTED_FORM, STATEMENT, make_lines_df, quotes

STATEMENT_WITH_MONTH_NAMES = re.sub(
    r"2020-01-0(\d)", r"\1-Jan-2020", STATEMENT
).replace(':00"', '"')

VALID_DATES = {
    "2019-03-05": datetime(2019, 3, 5),
    "2019-03-05, 14:07:09": datetime(2019, 3, 5, 14, 7, 9),
    "2019-03-05T14:07:09.25": datetime(2019, 3, 5, 14, 7, 9, 250_000),
    "March 5, 2019 14:07:09": datetime(2019, 3, 5, 14, 7, 9),
    "mAy 05, 2019, 00:00": datetime(2019, 5, 5),
    "AUGUST 31, 2019T23:59:59.999999": datetime(2019, 8, 31, 23, 59, 59, 999_999),
    "05-MAR-2019 14:07": datetime(2019, 3, 5, 14, 7),
    "29-february-2020": datetime(2020, 2, 29),
    "1-Dec-0001": datetime(1, 12, 1),
    "December 31, 9999": datetime(9999, 12, 31),
}
INVALID_DATES = [
    *(
        "29-Feb-2019",
        "0-Mar-2019",
        "April 31, 2019",
        "2019-13-01",
        "0000-01-01",
        "Jan 1, 0000",
        "1-Jan-0000",
    ),
    *(
        "2019-03-05 24:00",
        "2019-03-05 14:60",
        "2019-03-05 14:07:60",
        "2019-03-05 4:07",
        "2019-03-05 14",
    ),
    *(
        "2019-03-05 14:07.5",
        "2019-03-05 14:07:09.",
        "2019-03-05 14:07:09.1234567",
        "2019-03-05T14:07Z",
    ),
    *(
        "Sept 5, 2019",
        "5-Mai-2019",
        "March 5 2019",
        "5 March 2019",
        "5-Mar-19",
        "2019-3-5",
        "005-Mar-2019",
    ),
    *(" 2019-03-05", "2019-03-05\n", "2019-03-05t14:07", "2019-03-05,14:07", "", None),
]


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_parses_valid_dates_and_returns_null_for_invalid_dates(request, session):
    input_df = make_df(
        request.getfixturevalue(session),
        "text string",
        [(text,) for text in [*VALID_DATES, *INVALID_DATES]],
    )
    parsed = (
        input_df.selectExpr("text", f"{read_free_form_timestamp('text')} AS value")
        .toArrow()
        .to_pydict()
    )
    assert dict(zip(*parsed.values())) == VALID_DATES | dict.fromkeys(INVALID_DATES)


def test_import_preserves_tax_form_and_quarantines_invalid_dates(spark, tmp_path):
    # Intentionally invalid: January has no 32nd day.
    statements = {
        1: STATEMENT_WITH_MONTH_NAMES,
        2: STATEMENT_WITH_MONTH_NAMES.replace("5-Jan", "32-Jan"),
    }
    rates = DailyRates.from_quotes(quotes(spark))
    booked_df = import_free_form_dates(
        StatementText(make_lines_df(spark, statements)), rates, str(tmp_path)
    )
    assert collect_sorted_tuples(
        booked_df.filter("statement_id = 1 AND line_no IN (8, 39)")
    ) == [
        (1, 8, "Trades", "7-Jan-2020, 11:00", datetime(2020, 1, 7, 11), -60),
        (1, 39, "Interest", "5-Jan-2020", datetime(2020, 1, 5), 10),
    ]
    assert collect_sorted_tuples(Table(spark, f"{tmp_path}/tax_form").read()) == [
        (1, *line) for line in EXPECTED_FORM.items()
    ]
    assert collect_sorted_tuples(Table(spark, f"{tmp_path}/rejected_lines").read()) == [
        (2, 39, "Interest", "date", "Interest,Data,USD,32-Jan-2020,Credit interest,15")
    ]


@pytest.mark.parametrize("formats", FORMATS)
def test_free_form_dates_are_opt_in_for_all_formats(spark, formats):
    text = StatementText(make_lines_df(spark, {1: STATEMENT_WITH_MONTH_NAMES}))
    rates = DailyRates.from_quotes(quotes(spark))
    assert Reading(formats).parse(text, rates).rejected.count() == 27
    assert (
        Reading(formats, free_form_dates=True).parse(text, rates).rejected.count() == 0
    )


def test_tax_run_and_export_accept_free_form_dates_flag(spark, tmp_path):
    (tmp_path / "rates.csv").write_text(
        "Date,USD\n2020-01-02,1.25\n2020-01-03,1\n2020-01-06,1.75\n2020-01-07,2\n"
    )
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "mine.csv").write_text(
        STATEMENT_WITH_MONTH_NAMES.replace(", ", ",\n")
    )
    options = [
        f"--input={tmp_path}/in",
        f"--rates={tmp_path}/rates.csv",
        "--free-form-dates",
        "--multiline",
    ]
    main(["tax-run", *options, f"--output={tmp_path}/run"], spark)
    main(["export", *options, f"--output={tmp_path}/export"], spark)
    assert (
        dict(
            collect_sorted_tuples(
                Table(spark, f"{tmp_path}/run/tax_form").read(), "name", "value"
            )
        )
        == EXPECTED_FORM
    )
    dividends_df = read_exported_reports(spark, f"{tmp_path}/export").filter(
        "report = 'dividends'"
    )
    assert collect_sorted_tuples(dividends_df, "country", "amount_eur") == [
        ("CFD", 8),
        ("DE", 20),
        ("US", 40),
    ]
