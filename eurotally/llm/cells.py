"""Cluster vectors into inverted file (IVF) cells with spherical k-means, and rank the cells for a query to probe."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, desc

from eurotally.llm.words import lengths_to_offsets, to_list_array
from eurotally.operators.grouping import summarize

_MAX_CELLS = 4096
_SAMPLES_PER_CELL = 256
_SAMPLE_COMPONENTS = 2**24
_KMEANS_ITERATIONS = 10
_ROW_BATCH_SIZE = 1024


def fit_centroids(df: DataFrame, rows_per_cell: int) -> np.ndarray:
    """Fit one unit-norm centroid per ``rows_per_cell`` vectors of the most common dimension, up to 4,096.

    The training sample is selected by ID hash. It has about 256 vectors per cell and is capped at
    about 16 million vector components.
    """
    top_dim = (
        summarize(df, ["dimensions"], "count(*) AS n")
        .orderBy(desc("n"), "dimensions")
        .first()
    )
    if top_dim is None or top_dim.n <= rows_per_cell:
        return np.zeros((1, 0))
    n_cells = min(-(-top_dim.n // rows_per_cell), _MAX_CELLS)
    sample_size = min(
        n_cells * _SAMPLES_PER_CELL, _SAMPLE_COMPONENTS // top_dim.dimensions
    )
    sample_df = df.filter(
        f"dimensions = {top_dim.dimensions} AND pmod(xxhash64(vec_id), {top_dim.n}) < {sample_size}"
    )
    sample = (
        sample_df.select("vec_id", "embedding")
        .toArrow()
        .sort_by("vec_id")["embedding"]
        .combine_chunks()
    )
    return _k_means(_l2_normalize(as_matrix(sample)), n_cells)


def nearest_cells(
    spark: SparkSession,
    centroids: np.ndarray,
    n_probes: int,
    cell_sizes: np.ndarray | None = None,
    min_rows: int = 0,
) -> Column:
    """Return the top ``n_probes`` cells by inner product of their centroid with ``embedding``, in descending order.

    More cells are added until their ``cell_sizes`` sum to at least ``min_rows``. A vector whose dimension differs
    from the centroids' is assigned only cell 0.
    """
    cells_broadcast = spark.sparkContext.broadcast(
        (centroids, np.zeros(len(centroids)) if cell_sizes is None else cell_sizes)
    )

    def rank_cells(vectors: pa.Array) -> pa.Array:
        centroid_matrix, row_counts = cells_broadcast.value
        has_matching_dim = (
            vectors.value_lengths().to_numpy() == centroid_matrix.shape[1]
        )
        scores = np.zeros((len(vectors), len(centroid_matrix)))
        if has_matching_dim.any():
            scores[has_matching_dim] = (
                _l2_normalize(as_matrix(vectors.filter(has_matching_dim)))
                @ centroid_matrix.T
            )
        order = np.argsort(-scores, axis=1, kind="stable").astype(np.int32)
        ranks = np.arange(len(centroid_matrix))
        preceding_rows = row_counts[order].cumsum(axis=1) - row_counts[order]
        probe_mask = np.where(
            has_matching_dim[:, None],
            (ranks < n_probes) | (preceding_rows < min_rows),
            ranks == 0,
        )
        return to_list_array(
            order[probe_mask], lengths_to_offsets(probe_mask.sum(axis=1))
        )

    def rank_cells_in_batches(vectors: pa.Array) -> pa.Array:
        batch_starts = range(0, len(vectors), _ROW_BATCH_SIZE)
        return pa.concat_arrays(
            [
                rank_cells(vectors.slice(start, _ROW_BATCH_SIZE))
                for start in batch_starts
            ]
        )

    # Mark the UDF nondeterministic so that the optimizer does not re-evaluate it for an inferred filter.
    return arrow_udf(rank_cells_in_batches, "array<int>").asNondeterministic()(
        "embedding"
    )


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a float64 matrix."""
    return vectors.flatten().cast(pa.float64()).to_numpy().reshape(len(vectors), -1)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


def _k_means(sample: np.ndarray, n_cells: int) -> np.ndarray:
    centroids = np.random.default_rng(0).permutation(np.unique(sample, axis=0))[
        :n_cells
    ]
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        for batch in np.array_split(sample, len(sample) // _ROW_BATCH_SIZE + 1):
            np.add.at(sums, (batch @ centroids.T).argmax(axis=1), batch)
        has_nonzero_sum = sums.any(axis=1)
        centroids[has_nonzero_sum] = _l2_normalize(sums[has_nonzero_sum])
    return centroids
