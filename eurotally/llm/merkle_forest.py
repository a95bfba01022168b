"""Merkle trees of arbitrary size that persist only every ``stride``-th level.

Two stored levels are connected by *aligned subtrees*: ``arity ** stride`` consecutive nodes of the lower level
and their common ancestor. Each subtree fits in one row. Building a tree reduces each subtree to its root;
generating a proof recomputes the internal nodes and keeps only the siblings. In both cases a task only needs
to hold individual subtrees in memory.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from eurotally.operators.grouping import union_by_name, summarize

# One step per level, from the bottom up: the concatenated digests of the left and of the right siblings.
PROOF_SCHEMA = "array<struct<before: string, after: string>>"
SUBTREE_KEY = ["tree", "subtree"]


@dataclass(frozen=True)
class TreeShape:
    """Tree layout: ``arity`` children per parent (the last may have fewer), with every ``stride``-th level stored."""

    arity: int = 3
    stride: int = 4

    def __post_init__(self) -> None:
        if self.arity < 2 or self.stride < 1:
            raise ValueError(
                "A node has room for at least two children, and the stride is at least one level."
            )

    @property
    def span(self) -> int:
        """The number of stored nodes at the bottom of a full subtree."""
        return self.arity**self.stride

    def levels(self, nodes: str) -> str:
        """Build the SQL expression for the levels of a ``subtree``, from the array ``nodes`` up to a single node.

        Hashing stops once a tree is reduced to one node. Only the first subtree can be an entire tree, so in
        any other subtree even a single node is hashed again at each level.
        """
        current_level = "element_at(done, -1)"
        parents = f"""transform(sequence(1, size({current_level}), {self.arity}),
                                start -> sha2(array_join(slice({current_level}, start, {self.arity}), ''), 256))"""
        merge_expr = f"if(subtree > 0 OR size({current_level}) > 1, array_append(done, {parents}), done)"
        initial_expr = f"CAST(array({nodes}) AS array<array<string>>)"
        return f"aggregate(sequence(1, {self.stride}), {initial_expr}, (done, step) -> {merge_expr})"

    def proof(self, offset: str) -> str:
        """Build the SQL for the proof of the stored node at ``offset``: its siblings in ``levels``, then ``above``."""
        widths = ", ".join(str(self.arity**height) for height in range(self.stride))
        node_index = f"int({offset} DIV array({widths})[height])"
        n_before = f"({node_index} % {self.arity})"
        siblings = f"""named_struct(
            'before', array_join(slice(level, {node_index} - {n_before} + 1, {n_before}), ''),
            'after', array_join(slice(level, {node_index} + 2, {self.arity - 1} - {n_before}), ''))"""
        return f"concat(transform(slice(levels, 1, size(levels) - 1), (level, height) -> {siblings}), above)"


@dataclass(frozen=True)
class MerkleForest:
    """Trees in ``folder``, as one Parquet table of ``tree, position, node`` per stored level up to ``top_level``.

    A tree that is shorter than the tallest repeats its root in the remaining levels.
    """

    spark: SparkSession
    folder: str
    shape: TreeShape
    top_level: int

    @classmethod
    def write(cls, leaves: DataFrame, folder: str, shape: TreeShape) -> MerkleForest:
        """Write ``leaves`` with any extra columns, then build the upper levels. Positions start at 0 in each tree."""
        spark, level = leaves.sparkSession, 0
        leaves.write.parquet(f"{folder}/level-0")
        last_position = (
            cls(spark, folder, shape, level)
            .nodes(0)
            .selectExpr("max(position)")
            .first()[0]
        )
        while last_position:
            subtree_roots = cls(spark, folder, shape, level)._tops(level)
            level = level + shape.stride
            last_position = last_position // shape.span
            subtree_roots.write.parquet(f"{folder}/level-{level}")
        return cls(spark, folder, shape, level)

    def nodes(self, level: int) -> DataFrame:
        """Read the nodes of a stored level."""
        return self.spark.read.parquet(f"{self.folder}/level-{level}")

    def roots(self) -> DataFrame:
        """Return each ``tree`` with its root ``node``."""
        return self.nodes(self.top_level).select("tree", "node")

    def lowest_subtrees(
        self, root_proofs: DataFrame, wanted: DataFrame | None = None
    ) -> DataFrame:
        """Return ``tree, subtree, levels, above, tree_root`` for all leaf-level subtrees, or only those in ``wanted``.

        ``root_proofs`` holds the ``proof`` for the root of each ``tree``. Proofs are propagated down one stored
        level at a time, each joined to the single subtree below its node, so even a tree that holds most of the
        leaves does not become a hot key.
        """
        parent_proofs = (
            self.roots()
            .join(root_proofs, "tree")
            .selectExpr("tree", "0L AS subtree", "proof AS above", "node AS tree_root")
        )
        for level in range(self.top_level - self.shape.stride, 0, -self.shape.stride):
            proofs = self.proofs(self._subtrees(level).join(parent_proofs, SUBTREE_KEY))
            parent_proofs = proofs.selectExpr(
                "tree", "position AS subtree", "proof AS above", "tree_root"
            )
        return self._subtrees(0, wanted).join(parent_proofs, SUBTREE_KEY)

    def proofs(self, subtrees: DataFrame) -> DataFrame:
        """Return ``tree, position, proof, tree_root`` for each stored node at the bottom of ``subtrees``."""
        proofs_expr = (
            f"transform(levels[0], (node, offset) -> {self.shape.proof('offset')})"
        )
        return subtrees.selectExpr(
            *SUBTREE_KEY, "tree_root", f"posexplode({proofs_expr}) AS (offset, proof)"
        ).selectExpr(
            "tree",
            f"subtree * {self.shape.span} + offset AS position",
            "proof",
            "tree_root",
        )

    def damaged_nodes(self) -> DataFrame:
        """Recompute each stored level from the one below and return ``level, tree, position`` for every mismatch."""
        stride = self.shape.stride
        empty_nodes = self.nodes(0).limit(0)
        levels = range(stride, self.top_level + 1, stride)
        mismatches = (
            find_node_mismatches(self.nodes(level), self._tops(level - stride), level)
            for level in levels
        )
        return union_by_name(
            find_node_mismatches(empty_nodes, empty_nodes, 0), *mismatches
        )

    def _tops(self, level: int) -> DataFrame:
        """Compute the roots of the subtrees over ``level``, which form the next stored level."""
        return self._subtrees(level).selectExpr(
            "tree", "subtree AS position", "element_at(levels, -1)[0] AS node"
        )

    def _subtrees(self, level: int, wanted: DataFrame | None = None) -> DataFrame:
        nodes = self.nodes(level).selectExpr(
            "tree", f"position DIV {self.shape.span} AS subtree", "position", "node"
        )
        filtered = (
            nodes if wanted is None else nodes.join(wanted, SUBTREE_KEY, "left_semi")
        )
        grouped = summarize(
            filtered,
            SUBTREE_KEY,
            "sort_array(collect_list(struct(position, node))).node AS nodes",
        )
        return grouped.selectExpr(
            *SUBTREE_KEY, f"{self.shape.levels('nodes')} AS levels"
        )


def find_node_mismatches(
    stored: DataFrame, recomputed: DataFrame, level: int
) -> DataFrame:
    """Return ``level, tree, position`` wherever the two tables differ in a ``node`` or its number of occurrences."""
    node_cols = ["tree", "position", "node"]
    signed = stored.selectExpr(*node_cols, "1 AS sign").union(
        recomputed.selectExpr(*node_cols, "-1")
    )
    deltas = summarize(signed, node_cols, "sum(sign) AS surplus").filter("surplus != 0")
    return deltas.selectExpr(f"{level} AS level", "tree", "position").distinct()


def compute_root_from_proof(node: str, proof: str) -> str:
    """Build the SQL expression that computes the root from ``node`` and its ``proof``, without reading the tree."""
    return f"aggregate({proof}, {node}, (below, step) -> sha2(concat(step.before, below, step.after), 256))"
