"""Tests that unmatched hot join keys do not cause partition skew. All rows are synthetic."""

from __future__ import annotations

from statistics import median

import pytest
from pyspark.sql.functions import spark_partition_id

from eurotally.llm.boilerplate import drop_boilerplate
from eurotally.llm.shingles import build_shingle_sets
from eurotally.llm.url_filter import UrlFilter
from eurotally.operators.lookup import MAX_BROADCAST_BYTES_SETTING
from eurotally.operators.ordered import MAX_GROUP_ROWS_SETTING

N_ROWS = 4000


@pytest.fixture(scope="module")
def half_hot(spark):
    """Return a DataFrame with ``is_hot`` set on every other row, in a session with broadcasts and AQE disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set(MAX_BROADCAST_BYTES_SETTING, "-1")
    session.conf.set(MAX_GROUP_ROWS_SETTING, "100")
    return session.range(0, N_ROWS, 1, 16).selectExpr("id", "id % 2 = 0 AS is_hot")


def assert_no_skew(df):
    partition_sizes = [
        size for _, size in df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == N_ROWS
    assert max(partition_sizes) <= 3 * median(partition_sizes)


@pytest.mark.parametrize("url", ["NULL", "'http://clean.test/'"])
def test_unmatched_urls_do_not_cause_skew(half_hot, url):
    pages = half_hot.selectExpr(
        f"if(is_hot, {url}, concat('http://a.test/', id)) AS url"
    )
    rules = half_hot.sparkSession.sql(
        "SELECT 'a.test' AS host, '/1' AS path, 'block' AS verdict"
    )
    assert_no_skew(UrlFilter(rules, pages.limit(0)).judge(pages))


def test_large_host_without_boilerplate_does_not_cause_skew(half_hot):
    pages = half_hot.selectExpr(
        "concat('http://', if(is_hot, 'large', string(id % 400)), '.test/') AS url",
        "concat('story ', id, if(is_hot, '', '\\nmenu')) AS text",
    )
    assert_no_skew(drop_boilerplate(pages))


def test_empty_texts_do_not_cause_skew(half_hot):
    docs = half_hot.selectExpr(
        "id AS doc_id", "if(is_hot, '', string(id % 1000)) AS text"
    )
    assert_no_skew(build_shingle_sets(docs, 5).members)
