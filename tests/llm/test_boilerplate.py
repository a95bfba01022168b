"""Tests for removing lines repeated across a host's pages. All pages are synthetic."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit

from eurotally.llm.boilerplate import drop_boilerplate
from eurotally.llm.markup import extract_html_lines
from tests.llm.support import make_df, collect_sorted_tuples

PAGE_SCHEMA = "page_id bigint, url string, text string"


@pytest.mark.parametrize("session", ["spark", "strained_spark"])
def test_drops_only_lines_above_max_ratio_per_host(request, session):
    long_text = "\n".join(f"line {n}" for n in range(20_000))
    cases = [
        (
            "http://a.test/1",
            "menu\nhalf\n\nown\nown\nown\nown",
            "half\n\nown\nown\nown\nown",
            1,
        ),
        ("https://A.test/2", " menu\t\r\nhalf\n\nmenu", "half\n", 2),
        ("http://a.test?3", f"{long_text}\nhalf\n\nmenu", f"{long_text}\nhalf\n", 1),
        ("http://a.test/4", "menu", "", 1),
        ("http://a.test/5", None, None, 0),
        ("http://a.test/6", "", "", 0),
        ("http://b.test/", "menu\nalone", "menu\nalone", 0),
        ("http://c.test/", "twice", "", 1),
        ("http://c.test/", "twice", "", 1),
        (None, "menu", "menu", 0),
        ("no address", "menu", "menu", 0),
    ]
    pages = make_df(
        request.getfixturevalue(session),
        [(n, *case[:2]) for n, case in enumerate(cases)],
        PAGE_SCHEMA,
    )
    cleaned = drop_boilerplate(
        pages.selectExpr("*", "'mine' AS lines", "0 AS host"), max_ratio=0.5
    )
    assert cleaned.columns == [
        "page_id",
        "url",
        "lines",
        "host",
        "text",
        "n_lines",
        "n_dropped",
    ]
    expected = [(n, *case[2:], "mine") for n, case in enumerate(cases)]
    assert (
        collect_sorted_tuples(cleaned, "page_id", "text", "n_dropped", "lines")
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        collect_sorted_tuples(drop_boilerplate(make_df(spark, [], PAGE_SCHEMA))) == []
    )


def test_extracts_one_line_per_html_block(spark):
    html = """<!DOCTYPE html><script>x="</p>"</script><P class=a>One <b
        class=c>line</b>, 1 < 2<br>two\np</p> <!-- <p>no --><li>3"""
    result = (
        spark.range(1)
        .select(extract_html_lines(lit(html)), extract_html_lines(lit(None)))
        .first()
    )
    assert tuple(result) == (["One line, 1 < 2", "two", "p", "3"], None)


def test_preserves_text_and_strips_markup_of_any_length(spark):
    cases = {
        "story 1\nHome > Shop": ["story 1", "Home > Shop"],
        f'a <a\nhref="{"x" * 600_000}">link</a>': ["a link"],
        f"<p {'a=b ' * 50_000}>many": ["many"],
        "<script>x</script >after<STYLE media=all>y</Style\n>too": ["after", "too"],
        "<style-guide>rules</style-guide> <p-card>stay</p-card><scripted>!": [
            "rules stay!"
        ],
        "<p title='a > b'>one <i data-x=\"1>2\">line</i><br/>it's <!-->two": [
            "one line",
            "it's",
            "two",
        ],
        "kept<script>never closed <p>x": ["kept"],
        "R&amp;D &lt;p&gt; &amp;lt; &#233;&#x1F600;&euro;&apos;": [
            "R&D <p> &lt; é😀€'"
        ],
        "AT&T; a & b &amp &#0; &#xD800; &#9999999;&": [
            "AT&T; a & b &amp &#0; &#xD800; &#9999999;&"
        ],
    }
    pages = make_df(spark, enumerate(cases), "page_id bigint, html string")
    assert collect_sorted_tuples(
        pages.select("page_id", extract_html_lines(col("html")))
    ) == list(enumerate(cases.values()))
