"""Tests for HNSW nearest-neighbour search against exact inner-product search."""

from __future__ import annotations

import numpy as np
import pytest

from eurotally.llm.hnsw import NO_NODE, HnswGraph
from eurotally.llm.neighbours import VectorIndex, recall
from tests.llm.brute_force import find_nearest_neighbours
from tests.llm.support import make_df, collect_sorted_tuples

VECTOR_SCHEMA = "vec_id bigint, embedding array<double>"


@pytest.mark.parametrize("shape", ["uniform", "clusters", "lengths", "crowd"])
def test_single_graph_reaches_90_percent_recall(shape):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 32))
    if shape == "clusters":
        vectors += 6 * rng.normal(size=(25, 32))[rng.integers(25, size=3000)]
    elif shape == "lengths":
        vectors *= rng.lognormal(sigma=0.7, size=(3000, 1))
    elif shape == "crowd":
        vectors[::3] = vectors[0] + 1e-4 * vectors[::3]
    graph = HnswGraph.build(vectors, degree=16, beam=80)
    exact = np.argsort(-vectors[:200] @ vectors.T, axis=1)[:, :20]
    approximate = graph.search(vectors[:200], beam=96)[:, :20]
    assert (
        np.mean(
            [
                np.isin(expected, actual).mean()
                for expected, actual in zip(exact, approximate)
            ]
        )
        >= 0.9
    )
    assert graph.layer_sizes.tolist() == [3000, 187, 11]
    assert (
        graph.neighbours.shape == (3000 * 32 + 198 * 16,)
        and graph.neighbours.min() == NO_NODE
    )


def test_results_merged_across_shards_and_query_blocks_match_brute_force(
    strained_spark,
):
    rows = list(enumerate(np.random.default_rng(2).normal(size=(900, 16)).tolist()))
    vectors = make_df(strained_spark, rows, VECTOR_SCHEMA)
    index = VectorIndex.build(vectors, shard_rows=300)
    queries = vectors.filter("vec_id % 20 = 0")
    exact = index.exact_search(queries, 5, block_rows=20)
    assert collect_sorted_tuples(exact) == find_nearest_neighbours(
        rows, range(0, 900, 20), 5
    )
    assert recall(index.search(queries, 5, beam=32, block_rows=20), exact) >= 0.95


def test_queries_probe_few_cells_for_clustered_vectors(spark):
    rng = np.random.default_rng(3)
    points = (
        rng.normal(size=(3200, 32))
        + 3 * rng.normal(size=(40, 32))[rng.integers(40, size=3200)]
    )
    vectors = make_df(spark, enumerate(points.tolist()), VECTOR_SCHEMA)
    index = VectorIndex.build(vectors, shard_rows=100)
    calibration = index.calibrate(vectors, 10, beam=32, min_recall=0.95)
    assert (
        len(index.centroids) == 32
        and calibration.cells <= 4
        and calibration.recall >= 0.95
    )


def test_calibration_increases_beam_width_until_min_recall_is_met(spark):
    vectors = make_df(
        spark,
        enumerate(np.random.default_rng(4).normal(size=(1500, 128)).tolist()),
        VECTOR_SCHEMA,
    )
    calibration = VectorIndex.build(vectors, degree=8, beam=20).calibrate(
        vectors, 20, beam=40, min_recall=0.9
    )
    assert 40 < calibration.beam < 1500 and calibration.recall >= 0.9


def test_breaks_ties_by_lowest_id_and_ignores_invalid_rows(spark):
    valid_rows = [(vec_id, [1.0, 0.5]) for vec_id in range(30)] + [
        (40, [-1.0, 0.0]),
        (41, [9.0, 1.0]),
    ]
    valid_rows += [(50, [1.0, 2.0, 3.0]), (51, [0.0, 0.0, -1.0]), (52, [2.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [float("nan"), 1.0],
        [-float("inf"), 1.0],
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        (40, [5.0, 5.0]),
        (None, [8.0, 8.0]),
        *enumerate(invalid_vectors, 60),
    ]
    vectors = make_df(spark, rows, VECTOR_SCHEMA).selectExpr(
        "*", "'x' AS shard", "1 AS score"
    )
    result = VectorIndex.build(vectors, shard_rows=20).search(vectors, 4)
    assert collect_sorted_tuples(result) == find_nearest_neighbours(
        valid_rows, dict(valid_rows), 4
    )


def test_empty_input_returns_no_rows(spark):
    empty_df = make_df(spark, [], VECTOR_SCHEMA)
    assert collect_sorted_tuples(VectorIndex.build(empty_df).search(empty_df, 3)) == []
