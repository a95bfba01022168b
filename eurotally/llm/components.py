"""Distributed connected components for graphs of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from eurotally.operators.grouping import summarize
from eurotally.operators.links import resolve_roots
from eurotally.operators.lookup import measure_size_bytes
from eurotally.operators.skew import skew_join
from eurotally.sources.scratch import stage_to_parquet


def connected_components(
    edges_df: DataFrame, components_df: DataFrame | None = None
) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``edges_df`` has the non-null endpoints ``a`` and ``b``. If a previous result is passed as
    ``components_df``, the edges must refer to its roots, and the output covers both inputs.

    Each iteration points every node to its smallest neighbour and contracts the resulting trees to
    their roots. Every two iterations at least halve the number of nodes that still have edges.
    """
    edges_df = _canonicalize_edges(edges_df)
    while not edges_df.isEmpty():
        parents_df = summarize(edges_df, ["node"], "min(target) AS target")
        roots_df = stage_to_parquet(resolve_roots(parents_df), "roots")
        components_df = (
            roots_df
            if components_df is None
            else stage_to_parquet(
                relabel(components_df, roots_df, "root").unionByName(roots_df), "roots"
            )
        )
        edges_df = _canonicalize_edges(
            relabel(edges_df, roots_df, "node", "target").toDF("a", "b")
        )
    return edges_df.toDF("node", "root") if components_df is None else components_df


def relabel(df: DataFrame, roots_df: DataFrame, *columns: str) -> DataFrame:
    """Replace each node in ``columns`` of the materialized ``df`` with its root. Handles heavily skewed join keys."""
    size_bytes = measure_size_bytes(roots_df)
    relabeled_df = df
    for column in columns:
        lookup_df = roots_df.selectExpr(f"node AS {column}", "root AS _root")
        joined_df = skew_join(
            relabeled_df,
            lookup_df,
            [column],
            "left",
            size=size_bytes,
            stored=relabeled_df is df,
        )
        relabeled_df = joined_df.withColumn(column, coalesce("_root", column)).select(
            *df.columns
        )
    return relabeled_df


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    oriented_df = edges_df.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS target"
    )
    return stage_to_parquet(oriented_df.distinct(), "links")
