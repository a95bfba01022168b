"""Tests for URL rules, the blocklist and the Bloom filter, using synthetic URLs."""

from __future__ import annotations

import pytest

from eurotally.llm.bloom import BlockedBloomFilter
from eurotally.llm.url_filter import UrlFilter
from tests.llm.support import make_df, in_order, collect_sorted_tuples

RULE_SCHEMA = "host string, path string, verdict string"
RULES = [
    ("test", "/", "block"),
    ("Good.test", "/en/", "allow"),
    ("good.test", "/en/ad", "block"),
    ("a.tie", "/", "allow"),
    ("tie", "/ab", "block"),
    ("both.x", None, "allow"),
    ("both.x", None, None),
    (None, "/", "block"),
]
LISTED_URLS = [
    "https://www.spam.x/buy/?b=2&a=1#top",
    "http://good.test/en/listed",
    "http://good.test/en/listed",
    None,
    "x",
]
CASES = [
    ("http://shop.test/x", "shop.test", "/x", "test/", False, "block"),
    (
        "HTTP://M.GOOD.test/en/1?q=/de/#/x",
        "m.good.test",
        "/en/1",
        "good.test/en/",
        False,
        "allow",
    ),
    (
        "http://good.test/en/advert",
        "good.test",
        "/en/advert",
        "good.test/en/ad",
        False,
        "block",
    ),
    ("http://good.test/EN/", "good.test", "/EN/", "test/", False, "block"),
    ("http://nogood.test/en/", "nogood.test", "/en/", "test/", False, "block"),
    (
        "http://good.test/en/listed/",
        "good.test",
        "/en/listed/",
        "good.test/en/",
        True,
        "allow",
    ),
    ("http://shop.test?next=http://a.test/", "shop.test", "", None, False, "allow"),
    ("http://contest/", "contest", "/", None, False, "allow"),
    ("http://a.tie/ab", "a.tie", "/ab", "a.tie/", False, "allow"),
    ("http://both.x", "both.x", "", "both.x", False, "block"),
    (
        "http://me@SPAM.x.:80//buy?a=1&utm_source=m&b=2",
        "me@spam.x.:80",
        "//buy",
        None,
        True,
        "block",
    ),
    ("http://spam.x/buy?a=1", "spam.x", "/buy", None, False, "allow"),
    ("http://É.x/" + "a" * 100_000, "É.x", "/" + "a" * 100_000, None, False, "allow"),
    ("good.test/en/", "", "", None, False, "allow"),
    ("", "", "", None, False, "allow"),
    (None, "", "", None, False, "allow"),
]


@pytest.mark.parametrize(
    ("session", "bits_per_key"), [("spark", 16), ("strained_spark", 0.01)]
)
def test_verdicts_are_exact_even_with_saturated_bloom_filter(
    request, session, bits_per_key
):
    spark = request.getfixturevalue(session)
    blocklist = [
        (url,) for url in (*LISTED_URLS, *(f"http://filler.x/{n}" for n in range(2000)))
    ]
    classify_urls = UrlFilter(
        make_df(spark, RULES, RULE_SCHEMA),
        make_df(spark, blocklist, "url string"),
        bits_per_key,
    ).judge
    cases = CASES + CASES[:1] * 9
    pages = make_df(
        spark,
        [(case[0], "mine", 1) for case in cases],
        "url string, key string, verdict int",
    )
    result = classify_urls(pages)
    assert result.columns == ["url", "key", "host", "path", "rule", "listed", "verdict"]
    assert collect_sorted_tuples(result.drop("key")) == in_order(cases)


def test_empty_rules_and_blocklist_allow_all_urls(spark):
    classify_urls = UrlFilter(
        make_df(spark, [], RULE_SCHEMA), make_df(spark, [], "url string")
    ).judge
    assert collect_sorted_tuples(
        classify_urls(make_df(spark, [("http://a.test/",)], "url string")), "verdict"
    ) == [("allow",)]
    assert collect_sorted_tuples(classify_urls(make_df(spark, [], "url string"))) == []


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    marked = BlockedBloomFilter.of(spark.range(20_000), "id").mark(
        spark.range(120_000), "id"
    )
    true_positives, false_positives = (
        marked.filter("possible")
        .selectExpr("count_if(id < 20000)", "count_if(id >= 20000)")
        .first()
    )
    assert true_positives == 20_000 and false_positives < 300


@pytest.mark.parametrize(
    ("bits_per_key", "most_passing"), [(6, 0.07), (3, 0.27), (1, 0.67)]
)
def test_undersized_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, bits_per_key, most_passing
):
    bloom = BlockedBloomFilter.of(spark.range(20_000), "id", bits_per_key)
    candidates = bloom.mark(spark.range(60_000), "id").filter("possible")
    true_positives, false_positives = candidates.selectExpr(
        "count_if(id < 20000)", "count_if(id >= 20000)"
    ).first()
    assert true_positives == 20_000 and false_positives < most_passing * 40_000
