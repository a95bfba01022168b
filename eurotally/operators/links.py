"""Resolve chains of links, such as parent accounts or renamed symbols, to their root nodes."""

from __future__ import annotations

from itertools import count

from pyspark.sql import DataFrame

from eurotally.operators.lookup import total_bytes_sql
from eurotally.operators.skew import skew_join
from eurotally.sources.scratch import checkpoint, stage_to_parquet

# A checkpoint keeps the planner's size estimate, which every self-join squares; staging to Parquet resets it.
_PASSES_PER_TABLE = 8


def resolve_roots(edges_df: DataFrame) -> DataFrame:
    """Return the ``root`` of each ``node`` in ``edges_df``, which must have at most one non-null ``target`` per node.

    A path ends at a node with no outgoing edge. If it enters a cycle, the root is the smallest node
    in that cycle. Each iteration doubles the distance from a node to its target (pointer jumping),
    so the number of iterations is logarithmic in the length of the longest path.
    """
    # `smallest` is the minimum node on the path from `node` (inclusive) to `target` (exclusive).
    paths_df = checkpoint(
        edges_df.selectExpr(
            "node",
            "target",
            "node AS smallest",
            "if(node = target, node, NULL) AS root",
        )
    )
    for iteration in count(1):
        num_unresolved, size_bytes = paths_df.selectExpr(
            "count_if(root IS NULL)", total_bytes_sql(paths_df)
        ).first()
        if not num_unresolved:
            break
        doubled_df = _double_paths(paths_df, size_bytes)
        paths_df = (
            checkpoint(doubled_df)
            if iteration % _PASSES_PER_TABLE
            else stage_to_parquet(doubled_df, "paths")
        )
    return paths_df.select("node", "root")


def _double_paths(paths_df: DataFrame, size_bytes: int) -> DataFrame:
    """Extend each unresolved path with the path that starts at its target.

    If both halves have the same smallest node, that node was visited twice, so the path contains a
    full cycle and that node is the cycle's minimum. A resolved path joins only to itself, which
    prevents a widely shared root from becoming a hot key.
    """
    keyed_df = paths_df.selectExpr("*", "if(root IS NULL, target, node) AS via")
    next_hop_df = paths_df.selectExpr(
        "node AS via", "struct(target, smallest, root) AS onward"
    )
    return skew_join(
        keyed_df, next_hop_df, ["via"], "left", size=size_bytes, stored=True
    ).selectExpr(
        "node",
        "coalesce(onward.target, target) AS target",
        "least(smallest, onward.smallest) AS smallest",
        """CASE WHEN root IS NOT NULL THEN root
                WHEN onward IS NULL THEN target
                WHEN onward.root IS NOT NULL THEN onward.root
                WHEN smallest = onward.smallest THEN smallest END AS root""",
    )
