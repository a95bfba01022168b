"""Tests that each query's result matches its reference SQL."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

import pytest

from eurotally.plans.definitions import list_defined_names
from eurotally.plans.registry import named_queries
from tests.support.comparison import assert_same_rows, expected_rows
from tests.support.tables import write_tables

QUERIES = named_queries()
DEFINED_QUERY_NAMES = [name for name in QUERIES if name in list_defined_names()]


def prefetched_queries(request, spark, data_dir):
    """Submit the queries of all selected tests that use this fixture to a thread pool and return futures by name."""
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(6)
    request.addfinalizer(lambda: pool.shutdown(cancel_futures=True))
    return {
        name: pool.submit(lambda query: query(spark, data_dir).toArrow(), QUERIES[name])
        for name in names
    }


@pytest.fixture(scope="module")
def sample_results(request, spark, sample_dir):
    return prefetched_queries(request, spark, sample_dir)


@pytest.fixture(scope="module")
def awkward_results(request, spark, awkward_dir):
    return prefetched_queries(request, spark, awkward_dir)


@pytest.fixture(scope="module")
def strained_results(request, strained_spark, awkward_dir):
    return prefetched_queries(request, strained_spark, awkward_dir)


@pytest.fixture(scope="module")
def empty_results(request, spark, tmp_path_factory):
    return prefetched_queries(
        request, spark, write_tables(tmp_path_factory.mktemp("empty"))
    )


@pytest.mark.parametrize("name", DEFINED_QUERY_NAMES)
def test_matches_reference_on_sample_data(name, sample_results, sample_dir):
    assert_same_rows(sample_results[name].result(), expected_rows(name, sample_dir))


@pytest.mark.parametrize("name", DEFINED_QUERY_NAMES)
def test_matches_reference_on_edge_cases_with_and_without_broadcasts_and_slices(
    name, awkward_results, strained_results, awkward_dir
):
    expected = expected_rows(name, awkward_dir)
    assert expected.num_rows > 0
    assert_same_rows(awkward_results[name].result(), expected)
    assert_same_rows(strained_results[name].result(), expected)


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows(name, empty_results):
    assert empty_results[name].result().num_rows == 0
