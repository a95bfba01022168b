"""Cluster statements by their trading mix of stocks, options, futures and CFDs."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame

from eurotally.ledgers.trades import deduplicate_legs
from eurotally.operators.grouping import summarize
from eurotally.session import run_concurrently
from eurotally.sources.scratch import checkpoint

# A leg counts towards every share whose token appears in its asset category.
SHARE_TOKENS = {
    "stock_share": "Stock",
    "option_share": "Options",
    "futures_share": "Futures",
    "cfd_share": "CFD",
}

_POINTS_PER_TASK = 100_000
_EXTRA_POINTS = 5000
# K-means converges when centroids move less than this fraction of the data's standard deviation.
_TOLERANCE = 0.02


def compute_trading_mix(feed_df: DataFrame) -> DataFrame:
    """Compute each asset class's share of the categorised legs in each statement."""
    share_exprs = (
        f"count_if(contains(asset_category, '{token}')) / count(*) AS {name}"
        for name, token in SHARE_TOKENS.items()
    )
    return summarize(
        deduplicate_legs(feed_df, "asset_category").dropna(),
        ["statement_id"],
        *share_exprs,
    )


def cluster_styles(
    mix_df: DataFrame, n_clusters: int = 5, seeds: Sequence[int] = (0, 1, 2)
) -> DataFrame:
    """Add a ``cluster_id`` to the output of ``compute_trading_mix``.

    Runs k-means once per seed and assigns each statement to the nearest centroid of the lowest-cost model.
    """
    points_df = checkpoint(summarize(mix_df, list(SHARE_TOKENS), "count(*) AS members"))
    n_points, n_statements = points_df.selectExpr("count(*)", "sum(members)").first()
    if n_points < 2:
        return mix_df.selectExpr("*", "0 AS cluster_id")
    variance = _round_total(
        mix_df.selectExpr(
            " + ".join(f"var_pop({share})" for share in SHARE_TOKENS)
        ).first()[0]
    )
    weighted_df = checkpoint(_build_weighted_points(points_df, n_points, n_statements))
    tolerance = _TOLERANCE * variance**0.5
    estimators = (
        KMeans(k=n_clusters, seed=seed, tol=tolerance, weightCol="weight", solver="row")
        for seed in seeds
    )
    models = run_concurrently(
        mix_df.sparkSession,
        *(partial(estimator.fit, weighted_df) for estimator in estimators),
    )
    best_model = min(models, key=lambda model: _round_total(model.summary.trainingCost))
    centroids = sorted(
        (centroid.round(12).tolist() for centroid in best_model.clusterCenters()),
        reverse=True,
    )
    distance_structs = (
        f"struct({_squared_distance_sql(centroid)} AS distance, {cluster_id} AS id)"
        for cluster_id, centroid in enumerate(centroids)
    )
    return mix_df.selectExpr(
        "*", f"array_min(array({', '.join(distance_structs)})).id AS cluster_id"
    )


def summarize_clusters(clustered_df: DataFrame) -> DataFrame:
    """Return the statement count and mean shares for each cluster."""
    return summarize(
        clustered_df,
        ["cluster_id"],
        "count(*) AS statements",
        *(f"avg({share}) AS {share}" for share in SHARE_TOKENS),
    )


def _build_weighted_points(
    points_df: DataFrame, n_points: int, n_statements: int
) -> DataFrame:
    """Build feature vectors from the distinct, unrounded mixes, weighted by statement count.

    Spark ignores weights when initializing centroids, so frequent mixes are replicated, with their weight
    split across the copies. Rows are partitioned and sorted by mix, so the result is independent of
    the input's order and partitioning.
    """
    return (
        points_df.selectExpr(f"array({', '.join(SHARE_TOKENS)}) AS point", "members")
        .repartition(n_points // _POINTS_PER_TASK + 1, "point")
        .sortWithinPartitions("point")
        .selectExpr(
            "*", f"int(ceil(members / {n_statements} * {_EXTRA_POINTS})) AS copies"
        )
        .selectExpr(
            "point", "explode(array_repeat(members / copies, copies)) AS weight"
        )
        .select(array_to_vector("point").alias("features"), "weight")
    )


def _round_total(total: float) -> float:
    """Round a sum to 9 significant digits to remove floating-point noise that depends on summation order."""
    return float(f"{total:.9g}")


def _squared_distance_sql(centroid: Sequence[float]) -> str:
    return " + ".join(
        f"pow({share} - {value}D, 2)"
        for share, value in zip(SHARE_TOKENS, centroid, strict=True)
    )
