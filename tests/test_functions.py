"""Tests for scalar expressions against Python reference implementations and hand-picked cases. All text is synthetic."""

from __future__ import annotations

import decimal
from datetime import date, datetime
from decimal import Decimal
from itertools import product

from hypothesis import given, settings
from hypothesis import strategies as st

from eurotally.functions import cells, formats, money, parsing, securities, text
from tests.support.tables import make_df

HYPOTHESIS_SETTINGS = settings(
    max_examples=6, deadline=None, database=None, derandomize=True
)


def evaluate(spark, expression, values, data_type="string"):
    """Evaluate ``expression`` for each of ``values``, bound to column ``x``, using Spark codegen as a job would."""
    df = make_df(spark, f"x {data_type}", [(value,) for value in values]).repartition(2)
    return dict(df.selectExpr("x", expression).collect())


def split_cells_reference(line):
    """Split a CSV line with a character-level state machine. Return None if it is malformed."""
    parsed_cells, cell, state = [], "", "start"
    for character in line + ",":
        if character == "," and state != "quoted":
            parsed_cells = [*parsed_cells, cell or None]
            cell = ""
            state = "start"
        elif character == '"':
            if state == "bare":
                return None
            cell += '"' if state == "closed" else ""
            state = "closed" if state == "quoted" else "quoted"
        elif state == "closed":
            return None
        else:
            cell = cell + character
            state = "quoted" if state == "quoted" else "bare"
    return parsed_cells if state == "start" else None


def test_split_cells_matches_reference_for_all_short_lines(spark):
    lines = [
        "".join(characters)
        for length in range(9)
        for characters in product('a,"', repeat=length)
    ]
    split_expr = f"struct({cells.split_cells('x')}, {cells.first_cell('x')})"
    results = evaluate(
        spark, f"if({cells.is_malformed('x')}, NULL, {split_expr})", lines
    )
    for line in lines:
        expected = split_cells_reference(line)
        assert results[line] == (expected and (expected, expected[0] or "")), line


def test_split_cells_handles_long_and_wide_lines(spark):
    long_line = '"' + 'ä,""' * 100_000 + '"'
    wide_line = ",".join(['"x"', "y"] * 20_000)
    assert evaluate(spark, cells.is_malformed("x"), [long_line, wide_line]) == {
        long_line: False,
        wide_line: False,
    }
    assert evaluate(spark, cells.split_cells("x"), [long_line, wide_line]) == {
        long_line: ['ä,"' * 100_000],
        wide_line: ["x", "y"] * 20_000,
    }


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.lists(st.none() | st.text('a ,;"\r\n\\ß\U0001f600', min_size=1), min_size=1),
        min_size=30,
    )
)
def test_join_and_split_cells_round_trip(spark, rows):
    lines_df = make_df(spark, "row array<string>", [(row,) for row in rows]).selectExpr(
        "row", f"{cells.join_cells('row')} AS x"
    )
    assert all(
        row == parsed_row
        for row, parsed_row in lines_df.selectExpr(
            "row", cells.split_cells("x")
        ).collect()
    )


def test_literal_preserves_special_characters(spark):
    special_text = 'it\'s \\ a "test" \\n\n%_ü\\u0041 ${spark.master}'
    assert (
        spark.range(1).selectExpr(text.literal(special_text)).first()[0] == special_text
    )


def test_number_parsing(spark):
    valid_numbers = {
        "0": "0",
        "+7": "7",
        "-1,234.5": "-1234.5",
        "007": "7",
        "0.0000005": "0.000001",
        "-0.0000005": "-0.000001",
    }
    valid_numbers |= {
        "9,999,999,999,999.9999999": "10000000000000",
        "0." + "4" * 80: "0.444444",
    }
    invalid_numbers = [
        "",
        "1.",
        ".5",
        "1e3",
        "NaN",
        " 1",
        "1\n",
        "12,34",
        "1,2345",
        "1234,567",
        "--1",
        "٣",
        "1" * 14,
        None,
    ]
    expected = {
        number: Decimal(value) for number, value in valid_numbers.items()
    } | dict.fromkeys(invalid_numbers)
    assert evaluate(spark, parsing.try_parse_number("x"), expected) == expected


def test_timestamp_parsing(spark):
    expected = {
        "2020-02-29": datetime(2020, 2, 29),
        "2020-03-29 02:30:00": datetime(2020, 3, 29, 2, 30),
        "2020-12-31, 23:59:59": datetime(2020, 12, 31, 23, 59, 59),
    }
    invalid_timestamps = [
        "2019-02-29",
        "2020-13-01",
        "2020-1-1",
        "0000-01-01",
        "2020-01-01,10:00:00",
        "2020-01-01 24:00:00",
    ]
    expected |= dict.fromkeys(
        [
            *invalid_timestamps,
            "2020-01-01 23:59:60",
            "2020-01-01 10:00",
            "2020-01-01T10:00:00",
            None,
        ]
    )
    assert evaluate(spark, parsing.read_timestamp("x"), expected) == expected


def test_round_to_cents_rounds_scaled_double_half_to_even(spark):
    expected = {
        0.125: Decimal("0.12"),
        0.375: Decimal("0.38"),
        1.015: Decimal("1.01"),
        -0.125: Decimal("-0.12"),
        None: None,
    }
    assert evaluate(spark, money.round_to_cents("x"), expected, "double") == expected


def exact_flows(spark, legs):
    legs_df = make_df(
        spark,
        "price decimal(20,6), quantity decimal(20,6), fee decimal(20,6), multiplier int",
        legs,
    )
    cash_flow_expr = money.exact_cash_flow("price", "quantity", "fee", "multiplier")
    with decimal.localcontext(prec=60, rounding=decimal.ROUND_HALF_UP):
        for price, quantity, fee, multiplier, result in (
            legs_df.repartition(2).selectExpr("*", cash_flow_expr).collect()
        ):
            yield result, (fee - price * multiplier * quantity).quantize(
                Decimal("0.000001")
            )


@HYPOTHESIS_SETTINGS
@given(
    st.lists(
        st.tuples(
            *[st.decimals(-(10**14) + 1, 10**14 - 1, places=6)] * 3,
            st.sampled_from([1, 100]),
        ),
        min_size=30,
    )
)
def test_exact_cash_flow_matches_python_decimal_at_any_magnitude(spark, legs):
    assert all(result == expected for result, expected in exact_flows(spark, legs))


def test_exact_cash_flow_rounds_ties_away_from_zero(spark):
    millionths = [Decimal(count).scaleb(-6) for count in (-3, -1, 0, 1, 3)]
    legs = product(
        millionths,
        map(Decimal, ["0.5", "-0.5", "1.5", "-2.5", "0.499999"]),
        millionths,
        [1],
    )
    assert all(result == expected for result, expected in exact_flows(spark, legs))


def test_closing_code_detection(spark):
    expected = dict.fromkeys(["C", "C;Ep", "C;O", "C ", "C\n"], True)
    expected |= dict.fromkeys(
        ["A;C", "Ca", "Cé", "C1", "C٣", "C_", "c", "O", " C", "", None], False
    )
    assert evaluate(spark, securities.is_closing("x"), expected) == expected


def test_option_expiry_extraction(spark):
    expected = {
        "ABC 17JAN20 45 P": date(2020, 1, 17),
        "ABC 03DEC21 8.5 C": date(2021, 12, 3),
    }
    expected |= dict.fromkeys(["ABC 30FEB20 45 P", "ABC 17XYZ20 45 P", "ABC", None])
    assert evaluate(spark, securities.extract_expiry("x"), expected) == expected


def test_security_description_parsing(spark):
    security_id_expr = securities.extract_security_id("x")
    expected = {
        "AB C (US 01) Dividend (Ordinary)": ("ABC", "US01", "US"),
        "ABCn(123) In lieu": ("ABCn", "123", "CFD"),
        "ABC(BMG1": ("ABC", "BMG1", "BMG"),
        "A)B(X(1)2)": ("A)B", "X(1", "X("),
        "ABC( )": ("ABC", None, "CFD"),
        "ABC\N{NO-BREAK SPACE} fix": ("ABC\N{NO-BREAK SPACE}fix", None, "CFD"),
        None: (None, None, "CFD"),
    }
    fields_expr = f"struct({securities.extract_symbol('x')}, {security_id_expr}, {securities.issuer_country(security_id_expr)})"
    assert evaluate(spark, fields_expr, expected) == expected


def test_localized_number_normalization(spark):
    unambiguous = {
        "1.234,5": "1234.5",
        "1,234.5": "1234.5",
        "0,123": "0.123",
        "1'234.5": "1234.5",
        "1 234,56": "1234.56",
    }
    unambiguous |= {
        "(7.5)": "-7.5",
        "7,5-": "-7.5",
        "\N{MINUS SIGN}7": "-7",
        "1;000.5": "1000.5",
        "9 pcs": "9 pcs",
        "--": "--",
    }
    number_expr = formats.normalize_sign("x")
    english = unambiguous | {"1,234": "1234", "1.234": "1.234"}
    continental = unambiguous | {"1,234": "1.234", "1.234": "1234"}
    assert (
        evaluate(spark, formats.normalize_number(number_expr, "0"), english) == english
    )
    assert (
        evaluate(spark, formats.normalize_number(number_expr, "1"), continental)
        == continental
    )


def test_localized_date_normalization(spark):
    unambiguous = {
        "4.3.2020": "2020-03-04",
        "2020/03/04T09:30:00": "2020-03-04 09:30:00",
        "pending": "pending",
    }
    unambiguous |= {"14.03.2020; 09:30:00": "2020-03-14 09:30:00"}
    for day_first_score, expected_date in (
        ("1", "2020-03-04"),
        ("-1", "2020-04-03"),
        ("0", "04/03/2020"),
    ):
        expected = unambiguous | {"04/03/2020": expected_date}
        assert (
            evaluate(spark, formats.normalize_timestamp("x", day_first_score), expected)
            == expected
        )
