"""Tests for queries on small synthetic datasets against manually calculated results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal

import pytest

from eurotally import Table
from eurotally.functions.cells import BYTE_ORDER_MARK
from eurotally.plans.registry import named_queries
from tests.support.tables import collect_sorted_tuples, write_tables
from tests.support.worked_example import EXPECTED_FORM, STATEMENT, USD_QUOTES

QUERIES = named_queries()
RATES = [
    {"currency": "USD", "rate_date": day, "rate": rate}
    for day, rate in USD_QUOTES.items()
]
# Each statement of account 1 uses its tax year as its statement ID.
YEARLY_STATEMENTS = [
    {"statement_id": year, "account_id": 1, "tax_year": year}
    for year in (2018, 2019, 2020)
]
_DECIMAL_COLUMNS = ("quantity", "price", "fee", "basis", "realized_pl", "amount")


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a query on the given tables. Legs and cash entries get line numbers in input order."""

    def run_query(name, *options, **tables):
        for table in tables.keys() & {"trade_legs", "carryover_legs", "cash_entries"}:
            tables[table] = [
                row | {"line_no": line_no}
                for line_no, row in enumerate(tables[table], 1)
            ]
        return QUERIES[name](
            spark,
            write_tables(
                tmp_path,
                **{"fx_rates": RATES, "statements": YEARLY_STATEMENTS} | tables,
            ),
            *options,
        )

    return run_query


def with_decimal_amounts(row):
    return {
        name: (
            Decimal(str(value))
            if name in _DECIMAL_COLUMNS and value is not None
            else value
        )
        for name, value in row.items()
    }


def leg(day, symbol, quantity, price, category="Stocks", **overrides):
    row = {
        "statement_id": int(day[:4]),
        "trade_ts": datetime.fromisoformat(day),
        "asset_category": category,
    }
    row |= {
        "currency": "EUR",
        "symbol": symbol,
        "quantity": quantity,
        "price": price,
        "fee": 0,
        "realized_pl": 0,
    }
    return with_decimal_amounts(row | overrides)


def entry(day, section, description, amount, currency="EUR"):
    row = {
        "statement_id": int(day[:4]),
        "cash_date": date.fromisoformat(day),
        "section": section,
    }
    return with_decimal_amounts(
        row | {"description": description, "amount": amount, "currency": currency}
    )


def lines(statements):
    return [
        {"statement_id": statement_id, "line_no": line_no, "line_text": line}
        for statement_id, text in statements.items()
        for line_no, line in enumerate(text.splitlines(), 1)
    ]


def make_upload(file_id, statement_id, text):
    return {
        "file_id": file_id,
        "statement_id": statement_id,
        "uploaded_at": datetime(2021, 1, file_id),
        "file_text": text,
    }


def test_carried_gains_include_only_positions_open_at_year_end(run):
    def make_two_round_trips(symbol, **first_close_overrides):
        trades = (
            ("2019-03-01", 1, 500),
            ("2019-04-01", -1, 510),
            ("2020-03-02", 1, 100),
            ("2020-04-01", -1, 110),
        )
        legs = [
            leg(day, symbol, quantity, price, "Futures", code="OC"[quantity < 0])
            for day, quantity, price in trades
        ]
        return [legs[0], legs[1] | first_close_overrides, *legs[2:]]

    null_columns = (
        "fee",
        "price",
        "realized_pl",
        "currency",
        "asset_category",
        "trade_ts",
    )
    closed_legs = [
        row
        for column in null_columns
        for row in make_two_round_trips(column, **{column: None})
    ]
    same_year_legs = [
        leg("2020-01-02", "SAME", 1, 5, "CFDs"),
        leg("2020-06-01", "SAME", -1, 9, "CFDs", statement_id=7),
    ]
    result_df = run(
        "carried_derivative_gains",
        trade_legs=[
            *closed_legs,
            *same_year_legs,
            leg("2019-12-02", "PUT", -3, 2, "Options", fee=None),
        ],
        carryover_legs=[
            leg("2020-01-10", "PUT", 2, 0.5, "Options", fee=-4),
            leg("2020-02-03", "PUT", 1, None, "Options"),
        ],
        statements=[
            *YEARLY_STATEMENTS,
            {"statement_id": 7, "account_id": 1, "tax_year": 2020},
        ],
    )
    assert collect_sorted_tuples(result_df) == [
        (1, "options", "PUT", 2019, 2020, "EUR", 3, 1, 400, -104, 296)
    ]


def test_withholding_reclaims_sum_small_excesses_by_issuer_country_or_unknown(run):
    descriptions = [
        "A(US1)",
        "B(US2)",
        "C(US3)",
        "Dn(123)",
        "En(456)",
        "Fn(789)",
        "G(DE1)",
    ]
    entries = [
        entry("2020-01-02", "Dividends", description, 10)
        for description in (*descriptions, "H(FR1)")
    ]
    entries += [
        entry("2020-01-02", "Withholding Tax", description, -2.1)
        for description in descriptions
    ]
    result_df = run(
        "withholding_reclaims",
        cash_entries=[*entries, entry("2020-01-02", "Withholding Tax", "H(FR1)", -1.5)],
        instruments=[
            {"symbol": "D", "issuer_country": "CH"},
            {"symbol": "F", "issuer_country": "DE"},
        ],
    )
    assert collect_sorted_tuples(
        result_df, "country", "symbols", "reclaimable_eur"
    ) == [("CH", 1, 0.6), ("US", 3, 1.8), ("unknown", 1, 0.6)]


def test_multiplier_check_preserves_fractional_contract_sizes(run):
    legs = []
    for symbol, basis in (("TENTH", 102), ("MORE", 2502), ("RIGHT", 1002.01)):
        legs.append(
            leg("2020-01-02", symbol, 1, 1000, "Futures", fee=-2, basis=basis, code="O")
        )
        legs.append(
            leg("2020-01-03", symbol, -1, 1100, "Futures", basis=-basis, code="C")
        )
    result_df = run("contract_multiplier_check", trade_legs=legs)
    assert collect_sorted_tuples(result_df, "symbol", "implied", "correction_eur") == [
        ("MORE", 2.5, 150),
        ("TENTH", 0.1, -90),
    ]


def test_tax_form_excludes_futures_profit_cfds_and_domestic_dividends(run):
    result_df = run("tax_form_omissions", statement_lines=lines({1: STATEMENT}))
    assert collect_sorted_tuples(result_df) == [
        (1, "cfds", 20),
        (1, "domestic_dividends", 20),
        (1, "futures_profit", 25),
    ]


def test_flat_tax_applies_both_loss_carryforwards_allowance_and_withholding_credit(run):
    legs = [
        leg("2018-05-02", "A", -1, 1, realized_pl=-1000),
        leg("2018-05-02", "F", -1, 1, "Futures", realized_pl=-300),
    ]
    entries = [
        entry("2019-05-02", "Dividends", "A(US1)", 1000),
        entry("2019-05-02", "Withholding Tax", "A(US1)", -300),
    ]
    entries += [
        entry("2019-06-03", "Interest", "", 101),
        entry("2019-06-03", "Interest", "", -50),
    ]
    result_df = run(
        "flat_tax_estimate",
        trade_legs=[*legs, leg("2019-05-02", "A", -1, 1, realized_pl=3000)],
        cash_entries=entries,
    )
    # Taxable income is 3,000 - 1,000 + 1,101 - 300 - 801 = 2,000. 15% of the dividend is credited against the tax of 500.
    assert collect_sorted_tuples(result_df) == [
        (1, 2018, -1000, -300, -1000, -300, 0, 0, 0, 0),
        (1, 2019, 3000, 1101, 0, 0, 2000, 150, 350, 19.25),
    ]


def test_withholding_is_matched_to_latest_dividend_and_credit_is_capped(run):
    transactions = [
        ("01-01", "Withholding Tax", -9),
        ("02-03", "Dividends", 100),
        ("02-05", "Withholding Tax", -30),
    ]
    transactions += [("05-04", "Dividends", 200), ("05-04", "Withholding Tax", -20)]
    entries = [
        entry(f"2020-{day}", section, "A(US1)", amount)
        for day, section, amount in transactions
    ]
    assert collect_sorted_tuples(
        run("withholding_credit", cash_entries=entries),
        "cash_date",
        "withheld_eur",
        "creditable_eur",
    ) == [
        (date(2020, 2, 3), 30, 15),
        (date(2020, 5, 4), 20, 20),
    ]


# 1 USD is worth 0.80, 1.00 and 0.50 EUR on these dates.
USD_LOTS = [
    leg("2020-01-02", "A", 10, 50, currency="USD"),
    leg("2020-01-03", "A", 10, 60, currency="USD", fee=-10),
    leg("2020-01-07", "A", -14, 70, currency="USD"),
    leg("2020-01-07", "SHORT", -2, 5),
]


def test_open_lots_have_prorated_cost_basis(run):
    result_df = run("open_stock_lots", trade_legs=USD_LOTS)
    assert collect_sorted_tuples(result_df, "line_no", "open_quantity", "cost_eur") == [
        (2, 6, 366),
        (4, -2, -10),
    ]


def test_usd_gain_can_be_eur_loss(run):
    # 980 - 500 - 244 USD is 118 EUR at the closing rate, but trade-date rates give 490 - 400 - 244 EUR.
    assert collect_sorted_tuples(run("stock_currency_gains", trade_legs=USD_LOTS)) == [
        (2020, "USD", 2, 118, -272)
    ]


def test_currency_lots_are_matched_fifo(run):
    cash_flows = (("2020-01-02", 100), ("2020-01-03", 50), ("2020-01-07", -120))
    result_df = run(
        "currency_lot_gains",
        cash_entries=[
            entry(day, "Interest", "", amount, "USD") for day, amount in cash_flows
        ],
    )
    assert collect_sorted_tuples(result_df) == [(2020, "USD", 120, 30, 100, 60)]


def test_filing_gaps_report_missing_and_duplicate_years(run):
    years = [2016, 2019, 2019, 2020, None]
    statements = [
        {"statement_id": n, "account_id": 1, "tax_year": year}
        for n, year in enumerate(years)
    ]
    result_df = run("account_filing_gaps", statements=statements)
    assert collect_sorted_tuples(result_df) == [
        (1, "missing", 2017, 2018, 0),
        (1, "repeated", 2019, 2019, 2),
    ]


def test_fx_fill_accuracy_uses_leave_one_out_on_interior_quotes(run):
    # Linear interpolation between adjacent quotes gives 1.375 for the quote of 1 and matches the quote of 1.75 exactly.
    assert collect_sorted_tuples(run("fx_fill_accuracy")) == [
        ("USD", 2020, 2, 0.1875, 0.375, round((1 / 4 + 3 / 7) / 2, 6))
    ]


def test_tax_forms_roll_up_to_root_account(run):
    result_df = run(
        "consolidated_tax_form",
        statement_lines=lines(dict.fromkeys([1, 2, 3], STATEMENT)),
        statements=[
            {"statement_id": n, "account_id": account_id, "tax_year": 2020}
            for n, account_id in ((1, 5), (2, 7), (3, 9))
        ],
        accounts=[
            {"account_id": account_id, "parent_account_id": parent_id}
            for account_id, parent_id in ((5, None), (6, 5), (7, 6), (9, 99))
        ],
    )
    assert collect_sorted_tuples(result_df) == [
        (root_id, 2020, name, n * value, n, n)
        for root_id, n in ((5, 2), (9, 1))
        for name, value in EXPECTED_FORM.items()
    ]


def test_restatement_reports_old_and_new_value_per_form_line(run):
    legs = [
        leg("2020-01-02", "A", -1, 1, realized_pl=100),
        leg("2020-01-02", "B", -1, 1, realized_pl=-30),
    ]
    common_fields = {"statement_id": 2020, "issued_at": datetime(2021, 1, 1)}
    corrections = [
        legs[0]
        | common_fields
        | {
            "correction_id": 1,
            "line_no": 1,
            "change_type": "amend",
            "realized_pl": Decimal(-5),
        },
        common_fields | {"correction_id": 2, "line_no": 2, "change_type": "cancel"},
    ]
    result_df = run(
        "tax_form_restatement", trade_legs=legs, trade_corrections=corrections
    )
    assert collect_sorted_tuples(result_df, "name", "old_value", "new_value") == [
        ("Line 18", 0, 0),
        ("Line 19", 70, -5),
        ("Line 20", 100, 0),
        ("Line 22", 0, 0),
        ("Line 23", -30, -5),
    ]


def test_reconciles_reported_cash_totals(run):
    result_df = run(
        "cash_total_reconciliation",
        statement_lines=lines({1: STATEMENT.replace("Total,,,-7.5", "Total,,,-7.52")}),
    )
    assert collect_sorted_tuples(result_df) == [
        (1, 31, "Dividends", 3, 86, 86, True),
        (1, 34, "Withholding Tax", 1, Decimal("-7.52"), Decimal("-7.5"), False),
    ]


def test_reconciles_reported_trade_totals(run):
    result_df = run("trade_total_reconciliation", statement_lines=lines({1: STATEMENT}))
    assert collect_sorted_tuples(result_df) == [
        (1, 6, "SubTotal", 2, 298, 298, True),
        (1, 9, "Total", 4, -120, 178, False),
    ]


def test_accepts_upload_with_byte_order_mark_before_later_header(run):
    text_with_bom = STATEMENT.replace(
        "Dividends,Header", f"{BYTE_ORDER_MARK}Dividends,Header"
    )
    assert collect_sorted_tuples(
        run("upload_acceptance", statement_files=[make_upload(1, 1, text_with_bom)])
    ) == [(1, 1, 2020, [], "accepted")]


@pytest.mark.parametrize(
    ("name", "line_no"),
    [
        ("trade_report", 4),
        ("round_trip_report", 4),
        ("fx_effect_report", 4),
        ("dividend_report", 28),
        ("interest_report", 38),
    ],
)
def test_each_report_is_written_with_its_rejected_lines(
    run, spark, tmp_path, name, line_no
):
    # Intentionally invalid: one line in each section has a currency with no FX rates.
    corrupted_lines = [
        line.replace("EUR", "XXX") if n in (4, 28, 38) else line
        for n, line in enumerate(STATEMENT.splitlines(), 1)
    ]
    report_df = run(
        name, f"{tmp_path}/kept", statement_lines=lines({1: "\n".join(corrupted_lines)})
    )
    assert (
        collect_sorted_tuples(Table(spark, f"{tmp_path}/kept/{name}").read())
        == collect_sorted_tuples(report_df)
        != []
    )
    assert collect_sorted_tuples(
        Table(spark, f"{tmp_path}/kept/{name}_rejected_lines").read(),
        "line_no",
        "reason",
    ) == [(line_no, "rate")]


def test_category_remark_extraction_matches_ledger(run):
    text_with_remarks = STATEMENT.replace("Stocks,", "Stocks - Lent,").replace(
        "CFDs,USD", "CFDs-,USD"
    )
    result_df = run(
        "category_remarks",
        statement_lines=lines(
            {
                1: text_with_remarks,
                2: text_with_remarks.replace("CFDs-", "C-F-D"),
                3: STATEMENT,
            }
        ),
    )
    assert collect_sorted_tuples(result_df) == [
        (1, "CFDs-", "CFDs", "", 1, 0),
        (1, "Stocks - Lent", "Stocks ", " Lent", 4, 238),
        (2, "C-F-D", "C-F-D", None, 1, 0),
        (2, "Stocks - Lent", "Stocks - Lent", None, 4, 238),
    ]


def test_derivative_income_split_does_not_double_count_legs(run):
    cases = [
        ("Options", -1, "O;P", -200, 0),
        ("Options On Futures", 1, "A;C", 200, 150),
        ("Options", 1, "C", None, 999),
        ("Options", -1, "C;Ep", -40, -40),
        ("Options", -1, "C;O", -70, -8),
        ("Options", 1, "C ", 5, 6),
        ("Futures", -1, "C;Ep", -90, -2),
        ("CFDs", -1, None, -90, 10),
        ("Stocks", -1, "O", -90, 1000),
    ]
    legs = [
        leg(
            "2020-01-07",
            "X",
            quantity,
            1,
            category,
            code=code,
            basis=basis,
            realized_pl=realized_pl,
            currency="USD",
        )
        for category, quantity, code, basis, realized_pl in cases
    ]
    assert collect_sorted_tuples(run("derivative_income_split", trade_legs=legs)) == [
        (2020, 100, -25, 8, -20, -5, 1)
    ]


def test_holdings_are_valued_as_of_each_year_end(run):
    legs = [
        leg("2018-03-01", "A", 10, 5, fee=-10),
        leg("2019-03-01", "A", 10, 8),
        leg("2019-04-01", "A", -4, 9),
        leg("2019-12-30", "A", 1, 11, statement_id=7),
        leg("2020-03-02", "A", -16, 20),
        leg("2020-01-02", "B", -5, 10, currency="USD"),
    ]
    result_df = run(
        "year_end_valuation",
        trade_legs=legs,
        statements=[*YEARLY_STATEMENTS, {"statement_id": 7, "account_id": 2}],
    )
    assert collect_sorted_tuples(result_df) == [
        (1, 2018, "A", "EUR", 10, 5, date(2018, 3, 1), 60, 50, -10),
        (1, 2019, "A", "EUR", 16, 11, date(2019, 12, 30), 116, 176, 60),
        (1, 2020, "B", "USD", -5, 10, date(2020, 1, 2), -40, -25, 15),
    ]


def test_multipliers_apply_to_both_round_trips_and_tax_form(run, spark, tmp_path):
    result_df = run(
        "tax_rule_scenarios",
        f"{tmp_path}/kept",
        statement_lines=lines({1: STATEMENT, 2: STATEMENT + '"cut'}),
    )
    # For a multiplier m, the option round trips have P&L of 2m - 2, -0.7m and 2.5m; the first is domestic.
    assert collect_sorted_tuples(result_df) == [
        ("custom", 1, 3700, 0, 223, -35, 30, -17, 108, 374, 298, -85, -60),
        ("resized", 1, 925, 0, 43, -7, 15, -8.5, 28, 264, 298, -47, -60),
        ("standard", 1, 185, 0, 448, -70, 30, -17, *EXPECTED_FORM.values()),
    ]
    assert (1, "Line 18", 28) in collect_sorted_tuples(
        Table(spark, f"{tmp_path}/kept/resized/tax_form").read()
    )
    assert (1, "options", 0, "SAP P100", 2, 18) in collect_sorted_tuples(
        Table(spark, f"{tmp_path}/kept/resized/round_trips").read()
    )


def test_reparsing_recovers_statement_only_if_all_lines_are_valid(run, spark, tmp_path):
    replacements = {
        'AAA,"2020-01-03, 10:00:00",-10,130,-1,-1001,298': 'AAA,"3.1.2020, 10:00:00",-10,130,-1,"-1.001,00","298,00"',
        "2020-01-04,BBB (": "2020/1/4,BBB (",
        "2020-01-05,Credit": "1/5/2020,Credit",
        "2020-01-03,Debit": "13/1/2020,Debit",
        "2020-01-06,Debit interest,-7": '20200106,Debit interest,"-7,000"',
    }
    text = STATEMENT
    for original, replacement in replacements.items():
        text = text.replace(original, replacement)
    # Intentionally invalid: this date does not exist in any format.
    unrecoverable_text = text + "Interest,Data,EUR,30.2.2020,Credit interest,1"
    result_df = run(
        "rejected_statement_recovery",
        f"{tmp_path}/kept",
        statement_lines=lines({1: text, 2: STATEMENT}),
        statement_files=[
            make_upload(1, 1, text),
            make_upload(2, 1, unrecoverable_text),
        ],
    )
    assert collect_sorted_tuples(result_df) == [
        ("lines", 1, 5, 5, -3655, *EXPECTED_FORM.values()),
        ("upload", 1, 6, 5, -3655, *[None] * 5),
    ]

    def read_rows(table_name, *columns):
        return collect_sorted_tuples(
            Table(spark, f"{tmp_path}/kept/{table_name}").read(), *columns
        )

    changed_lines = set(text.splitlines()) - set(STATEMENT.splitlines())
    assert read_rows("lines/recovered_lines", "line_text") == [
        (line,) for line in sorted(changed_lines)
    ]
    assert (
        read_rows("lines/tax_form", "name", "value"),
        read_rows("upload/tax_form"),
    ) == (list(EXPECTED_FORM.items()), [])
    assert (
        read_rows("lines/rejected_lines"),
        read_rows("upload/rejected_lines", "reason"),
    ) == ([], [("date",)])


def test_accrued_advance_lump_sum_is_deducted_from_fund_gains(run):
    instruments = [
        {"symbol": "FUND", "kind": "fund"},
        {"symbol": "REIT", "kind": "reit"},
        {"symbol": "S", "kind": "share"},
    ]
    legs = [
        # Another account's trades set the year-end prices: 100, 110 and 110.2.
        leg("2017-12-01", "FUND", -1, 100, statement_id=7),
        leg("2018-12-03", "FUND", -1, 110, statement_id=7),
        leg("2019-12-02", "FUND", 2, 110.2, statement_id=7),
        leg("2018-07-02", "FUND", 100, 104),
        leg("2019-03-01", "FUND", -40, 109, fee=-4),
        leg("2020-03-02", "FUND", -10, 90),
        leg("2020-02-03", "REIT", 5, 20),
        leg("2020-02-03", "S", 5, 20),
    ]
    entries = [
        entry("2018-09-03", "Dividends", "FUND(IE01) Cash Dividend", 20),
        entry("2018-09-03", "Withholding Tax", "FUND(IE01) Tax", -3),
        entry("2020-01-07", "Dividends", "REIT (US01) Cash Dividend", 8, "USD"),
        entry("2020-01-07", "Dividends", "S(US02) Cash Dividend", 8),
    ]
    statements = [*YEARLY_STATEMENTS, {"statement_id": 7, "account_id": 2}]
    result_df = run(
        "fund_income_form",
        trade_legs=legs,
        cash_entries=entries,
        instruments=instruments,
        statements=statements,
    )
    # Accrual per unit: half a year of (0.609 - 0.2 distributed), then the 0.2 price increase, then 0 as the price fell.
    accrued_per_unit = 0.2045 + 0.2
    assert collect_sorted_tuples(result_df) == [
        (1, "FUND", "EUR", 2018, 20, 20.45, 0),
        (1, "FUND", "EUR", 2019, 0, 12, round(196 - 40 * 0.2045, 6)),
        (1, "FUND", "EUR", 2020, 0, 0, round(-140 - 10 * accrued_per_unit, 6)),
        (1, "REIT", "EUR", 2020, 0, 0, 0),
        (1, "REIT", "USD", 2020, 4, 0, 0),
        (2, "FUND", "EUR", 2019, 0, 0, -10.4),
    ]
