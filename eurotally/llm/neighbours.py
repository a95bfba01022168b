"""Approximate nearest neighbour search by inner product, merging the results of one HNSW graph per shard.

Vectors are clustered into cells, and a query probes only the shards of its nearest cells. The number of cells
to probe and the beam width of each graph search are calibrated by measuring recall against brute force.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property, partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema

from eurotally.llm.cells import as_matrix, fit_centroids, nearest_cells
from eurotally.llm.hnsw import NO_NODE, HnswGraph
from eurotally.llm.words import lengths_to_offsets, concat_ranges
from eurotally.operators.grouping import summarize
from eurotally.operators.skew import skew_join
from eurotally.sources.scratch import stage_to_parquet

_SHARD_SCHEMA = pa.schema(
    {
        "dimensions": pa.int32(),
        "cell": pa.int32(),
        "shard": pa.int32(),
        "n_rows": pa.int64(),
        "degree": pa.int32(),
        "layer_sizes": pa.list_(pa.int64()),
        "neighbours": pa.list_(pa.int32()),
        "vectors": pa.binary(),
        "vec_ids": pa.list_(pa.int64()),
        "ids_per_node": pa.list_(pa.int64()),
    }
)
_SEARCH_RESULT_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "cell": pa.int32(),
    }
)
_QUERY_BATCH_SIZE = 256
_CELL_KEY = ["dimensions", "cell"]

SearchFn = Callable[[HnswGraph, np.ndarray, int], np.ndarray]


class SearchParams(NamedTuple):
    """The number of ``cells`` to probe per query and the ``beam`` width per graph, with their measured ``recall``."""

    cells: int
    beam: int
    recall: float


@dataclass(frozen=True)
class VectorIndex:
    """A vector index made of the cell centroids and an ordinary, persistable DataFrame with one row per shard.

    A row holds the shard's graph as flat arrays, its distinct vectors as little-endian doubles, and
    the ids that map to each vector.

    Vectors and queries are rows of ``vec_id, embedding``; other columns are ignored. A row is dropped
    if its id or vector is null, or the vector is empty, zero, or has a null or non-finite component.
    Valid rows are deduplicated by id, keeping the smallest vector. A query only matches vectors of
    the same dimension, and never the one with its own id.
    """

    shards: DataFrame
    centroids: np.ndarray

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        shard_rows: int = 10_000,
        degree: int = 16,
        beam: int = 80,
    ) -> VectorIndex:
        """Index every valid row in the cell of its nearest centroid; see ``fit_centroids``.

        Large cells are hash-partitioned into shards by id, so dense clusters and duplicate vectors cause no task skew.

        Args:
            shard_rows: Approximate maximum number of vectors per graph.
            degree: Number of links that a new node gets in each layer.
            beam: Number of candidates that those links are chosen from.
        """
        valid_vectors = stage_to_parquet(_prepare_vectors(vectors), "vectors")
        centroids = fit_centroids(valid_vectors, shard_rows)
        rows = stage_to_parquet(
            valid_vectors.withColumn(
                "cell", nearest_cells(vectors.sparkSession, centroids, 1)[0]
            ),
            "placed",
        )
        shard_counts = summarize(
            rows, _CELL_KEY, f"int(ceil(count(*) / {shard_rows})) AS n_shards"
        )
        first_shard = "sum(n_shards) OVER (PARTITION BY dimensions ORDER BY cell) - n_shards AS first_shard"
        shard_counts = stage_to_parquet(
            shard_counts.selectExpr("*", first_shard), "sizes"
        )
        sharded = skew_join(rows, shard_counts, _CELL_KEY, stored=True).selectExpr(
            "*", "int(first_shard + pmod(xxhash64(vec_id), n_shards)) AS shard"
        )
        n_partitions = shard_counts.selectExpr(
            "coalesce(max(first_shard + n_shards), 1)"
        ).first()[0]
        groups = sharded.repartitionById(n_partitions, "shard").groupBy(
            "dimensions", "shard"
        )
        shards = groups.applyInArrow(
            lambda shard: _build_shard(shard, degree, beam),
            from_arrow_schema(_SHARD_SCHEMA),
        )
        return cls(stage_to_parquet(shards, "index"), centroids)

    def search(
        self,
        queries: DataFrame,
        k: int,
        beam: int = 96,
        block_rows: int = 20_000,
        min_recall: float = 0.95,
    ) -> DataFrame:
        """Return ``query_id, rank, vec_id, score`` for up to ``k`` of the largest inner products found per query.

        Ranks start at 1, ties are broken by the smaller id, and scores are exact, in double precision.

        Args:
            beam: Minimum number of candidates kept while traversing each graph.
            block_rows: Approximate maximum number of queries that one task runs against one shard.
            min_recall: The recall that ``calibrate`` must measure before the search is run.
        """
        valid_queries = stage_to_parquet(_prepare_vectors(queries), "queries")
        params = self.calibrate(valid_queries, k, beam, min_recall)
        return self._merged(
            valid_queries,
            k,
            block_rows,
            partial(_approximate_search, beam=params.beam),
            params.cells,
        ).drop("cell")

    def exact_search(
        self, queries: DataFrame, k: int, block_rows: int = 20_000
    ) -> DataFrame:
        """Run the brute-force equivalent of ``search``, which provides the ground truth for ``recall``."""
        valid_queries = stage_to_parquet(_prepare_vectors(queries), "queries")
        return self._merged(
            valid_queries, k, block_rows, _brute_force_search, len(self.centroids)
        ).drop("cell")

    def calibrate(
        self,
        queries: DataFrame,
        k: int,
        beam: int,
        min_recall: float,
        sample_size: int = 256,
    ) -> SearchParams:
        """Find the cell count and beam width needed to reach ``min_recall`` on a sample of the queries.

        Cell pruning may use half of the allowed recall loss. The beam width then doubles until the graph search
        loses no more than the rest. Unclustered vectors have neighbours in many cells, so most cells must be probed.
        """
        sample = stage_to_parquet(
            _prepare_vectors(queries).orderBy(xxhash64("vec_id")).limit(sample_size),
            "sample",
        )
        exact = stage_to_parquet(
            self._merged(
                sample, k, sample_size + 1, _brute_force_search, len(self.centroids)
            ),
            "exact",
        )
        ranked_cells = nearest_cells(
            queries.sparkSession, self.centroids, len(self.centroids)
        )
        with_cells = exact.join(
            sample.select(col("vec_id").alias("query_id"), ranked_cells.alias("cells")),
            "query_id",
        )
        n_cells_expr = (
            f"ceil(percentile(array_position(cells, cell), {(1 + min_recall) / 2}))"
        )
        n_cells = with_cells.selectExpr(n_cells_expr).first()[0] or 1
        max_shard_rows = self.shards.agg(F.max("n_rows")).first()[0]
        while True:
            measured_recall = recall(
                self._merged(
                    sample,
                    k,
                    sample_size + 1,
                    partial(_approximate_search, beam=beam),
                    n_cells,
                ),
                exact,
            )
            if measured_recall >= min_recall or beam >= max_shard_rows:
                return SearchParams(n_cells, beam, measured_recall)
            beam *= 2

    @cached_property
    def _cell_rows(self) -> np.ndarray:
        matching_shards = self.shards.where(
            col("dimensions") == self.centroids.shape[1]
        )
        cell_sizes = dict(summarize(matching_shards, ["cell"], "sum(n_rows)").collect())
        return np.array(
            [cell_sizes.get(cell, 0) for cell in range(len(self.centroids))]
        )

    def _merged(
        self,
        queries: DataFrame,
        k: int,
        block_rows: int,
        search_fn: SearchFn,
        n_cells: int,
    ) -> DataFrame:
        """Route blocks of queries to the shards of their nearest cells, then merge and rank the per-shard results."""
        cells = nearest_cells(
            queries.sparkSession,
            self.centroids,
            n_cells,
            self._cell_rows,
            min_rows=k + 1,
        )
        routed = queries.withColumn("cells", cells).selectExpr(
            "* EXCEPT (cells)", "explode(cells) AS cell"
        )
        block_counts = summarize(
            routed, _CELL_KEY, f"int(ceil(count(*) / {block_rows})) AS n_blocks"
        )
        first_task = "int(sum(n_blocks) OVER (PARTITION BY dimensions ORDER BY shard)) - n_blocks AS first_task"
        probed_shards = self.shards.select(*_CELL_KEY, "shard").join(
            block_counts, _CELL_KEY
        )
        plan = stage_to_parquet(probed_shards.selectExpr("*", first_task), "visits")
        n_partitions = plan.selectExpr(
            "coalesce(max(first_task + n_blocks), 1)"
        ).first()[0]
        task_queries = skew_join(routed, plan, _CELL_KEY, stored=True).selectExpr(
            "dimensions",
            "vec_id",
            "embedding",
            "first_task + int(pmod(xxhash64(vec_id), n_blocks)) AS task",
        )
        shard_replicas = self.shards.join(plan, [*_CELL_KEY, "shard"]).selectExpr(
            "*", "explode(sequence(first_task, first_task + n_blocks - 1)) AS task"
        )
        shards, blocks = (
            df.repartitionById(n_partitions, "task").groupBy("task", "dimensions")
            for df in (shard_replicas, task_queries)
        )
        candidates = shards.cogroup(blocks).applyInArrow(
            lambda shard, block: _search_shard(shard, block, k, search_fn),
            from_arrow_schema(_SEARCH_RESULT_SCHEMA),
        )
        rank = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
        return candidates.selectExpr("query_id", rank, "vec_id", "score", "cell").where(
            f"rank <= {k}"
        )


def recall(retrieved: DataFrame, exact: DataFrame) -> float:
    """Return the fraction of the ``exact`` neighbours present in ``retrieved``, or 1 if ``exact`` is empty."""
    with_hits = exact.join(
        retrieved.selectExpr("query_id", "vec_id", "1 AS hit"),
        ["query_id", "vec_id"],
        "left",
    )
    return with_hits.selectExpr("coalesce(avg(coalesce(hit, 0)), 1D)").first()[0]


def _prepare_vectors(vectors: DataFrame) -> DataFrame:
    valid_vectors = vectors.selectExpr(
        "CAST(vec_id AS bigint) AS vec_id", "embedding"
    ).where(
        """vec_id IS NOT NULL
        AND forall(embedding, x -> x IS NOT NULL AND abs(x) < double('infinity'))
        AND exists(embedding, x -> x != 0)"""
    )
    deduplicated = summarize(valid_vectors, ["vec_id"], "min(embedding) AS embedding")
    return deduplicated.selectExpr(
        "vec_id", "embedding", "size(embedding) AS dimensions"
    )


def _embedding_matrix(rows: pa.Table) -> np.ndarray:
    return as_matrix(rows["embedding"].combine_chunks())


def _build_shard(rows: pa.Table, degree: int, beam: int) -> pa.Table:
    """Build a shard's graph. Duplicate vectors share a node, or they would link only to each other and be disconnected."""
    unique_vectors, inverse = np.unique(
        _embedding_matrix(rows), axis=0, return_inverse=True
    )
    permutation = np.random.default_rng(0).permutation(len(unique_vectors))
    graph = HnswGraph.build(unique_vectors[permutation], degree, beam)
    nodes = np.argsort(permutation)[inverse]
    ids = rows["vec_id"].to_numpy()
    shard = {
        **rows.select([*_CELL_KEY, "shard"]).slice(0, 1).to_pylist()[0],
        "n_rows": len(rows),
        "degree": degree,
        "layer_sizes": graph.layer_sizes,
        "neighbours": graph.neighbours,
        "vectors": graph.vectors.astype("<f8").tobytes(),
        "vec_ids": ids[np.lexsort((ids, nodes))],
        "ids_per_node": np.bincount(nodes),
    }
    return pa.Table.from_pylist([shard], _SHARD_SCHEMA)


def _approximate_search(
    graph: HnswGraph, queries: np.ndarray, wanted: int, beam: int
) -> np.ndarray:
    return graph.search(queries, max(beam, wanted))


def _brute_force_search(
    graph: HnswGraph, queries: np.ndarray, wanted: int
) -> np.ndarray:
    """Return the top ``wanted`` nodes for each query, including any ties within floating-point tolerance."""
    scores = queries @ graph.vectors.T
    order = np.argsort(-scores, axis=1)
    cutoff = np.take_along_axis(scores, order[:, :wanted][:, -1:], axis=1)
    return order[
        :,
        : (scores >= cutoff - 1e-12 * np.abs(scores).max(axis=1, keepdims=True))
        .sum(axis=1)
        .max(),
    ]


def _search_shard(
    shard: pa.Table, block: pa.Table, k: int, search_fn: SearchFn
) -> pa.Table:
    if not len(shard) or not len(block):
        return _SEARCH_RESULT_SCHEMA.empty_table()
    layer_sizes, neighbours, vec_ids, ids_per_node = (
        shard[name][0].values.to_numpy()
        for name in ("layer_sizes", "neighbours", "vec_ids", "ids_per_node")
    )
    vectors = np.frombuffer(shard["vectors"][0].as_py(), "<f8").reshape(
        len(ids_per_node), -1
    )
    graph = HnswGraph(vectors, layer_sizes, shard["degree"][0].as_py(), neighbours)
    id_offsets = lengths_to_offsets(ids_per_node)
    vector_components = vectors.T.copy()
    batch_results = []
    for start in range(0, len(block), _QUERY_BATCH_SIZE):
        batch = block.slice(start, _QUERY_BATCH_SIZE)
        queries = _embedding_matrix(batch)
        # Fetch k + 1 candidates because a query may match itself.
        nodes = search_fn(graph, queries, k + 1)
        rows, nodes = np.nonzero(nodes != NO_NODE)[0], nodes[nodes != NO_NODE]
        # Sum component by component so that identical vectors get identical scores in every shard.
        scores = sum(
            query[rows] * vector[nodes]
            for query, vector in zip(queries.T, vector_components)
        )
        counts = np.minimum(ids_per_node[nodes], k + 1)
        query_ids = np.repeat(batch["vec_id"].to_numpy()[rows], counts)
        batch_results.append(
            _top_k_per_query(
                k,
                query_ids,
                vec_ids[concat_ranges(id_offsets[nodes], counts)],
                np.repeat(scores, counts),
            )
        )
    results = pa.concat_tables(batch_results)
    return results.append_column("cell", pa.repeat(shard["cell"][0], len(results)))


def _top_k_per_query(
    k: int, query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray
) -> pa.Table:
    order = np.lexsort((vec_ids, -scores, query_ids))
    order = order[query_ids[order] != vec_ids[order]]
    order = order[
        np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order]) < k
    ]
    return pa.table(
        [query_ids[order], vec_ids[order], scores[order]],
        ["query_id", "vec_id", "score"],
    )
