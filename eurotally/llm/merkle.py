"""A Merkle manifest that commits to a whole dataset with one hash and provides an inclusion proof for any row.

Each source has its own Merkle tree with one leaf per row. The roots of those trees, the *subroots*, are the
leaves of a top-level tree. All hashes are SHA-256 in lower-case hex, and a parent hashes its children's hex text.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, expr, lit, octet_length, sha2

from eurotally.llm.merkle_forest import (
    PROOF_SCHEMA,
    SUBTREE_KEY,
    MerkleForest,
    TreeShape,
    find_node_mismatches,
    compute_root_from_proof,
)
from eurotally.operators.grouping import union_by_name, summarize
from eurotally.operators.lookup import KeySet
from eurotally.operators.ordered import order_large_groups, total
from eurotally.operators.skew import skew_join
from eurotally.sources.files import Folder
from eurotally.sources.scratch import stage_to_parquet

_MANIFEST_FILE = "manifest.json"
# A null source gets its own tree, which sorts before those of all named sources.
_TREE_KEY_EXPR = "coalesce(concat('+', source), '') AS tree"


class MerkleManifest:
    """A completed manifest, stored in ``folder`` by ``write``.

    Attributes:
        root: The root hash to publish, or None for an empty dataset.
        columns: The columns included in each leaf hash.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        manifest_dir = Folder(spark, folder)
        if not manifest_dir.has(_MANIFEST_FILE):
            raise FileNotFoundError(f"{folder} holds no finished manifest.")
        metadata = json.loads(manifest_dir.read(_MANIFEST_FILE))
        self.root = metadata["root"]
        self.columns = metadata["columns"]
        self._shape = TreeShape(**metadata["shape"])
        self._rows, self._sources = (
            MerkleForest(
                spark, f"{folder}/{name}", self._shape, metadata["top_levels"][name]
            )
            for name in ("rows", "sources")
        )

    @classmethod
    def write(
        cls,
        docs: DataFrame,
        folder: str,
        columns: Sequence[str],
        shape: TreeShape = TreeShape(),
    ) -> MerkleManifest:
        """Write the manifest of ``docs``, which must have ``doc_id`` and ``source``, to a new ``folder``.

        A leaf hashes the row's ``columns`` without truncation. Null is encoded as ``-``, and any other value as
        its byte length, a colon and its text. Other columns are ignored. Each source's leaves are sorted by id,
        nulls first, and then by hash. Every row gets a leaf, including duplicates. Sources are sorted in byte
        order, null first. Hashes are shuffled instead of row contents, and ``manifest.json`` is written last.
        """
        leaves = stage_to_parquet(_build_leaves(docs, columns), "leaves")
        row_forest = MerkleForest.write(
            _with_leaf_positions(leaves, "doc_id", "node"), f"{folder}/rows", shape
        )
        subroots = row_forest.roots().selectExpr(
            "'' AS tree", "tree AS source_tree", "node"
        )
        source_forest = MerkleForest.write(
            _with_leaf_positions(subroots, "source_tree"), f"{folder}/sources", shape
        )
        root_row = source_forest.roots().first()
        metadata = {
            "root": root_row and root_row.node,
            "columns": list(columns),
            "shape": asdict(shape),
            "top_levels": {
                "rows": row_forest.top_level,
                "sources": source_forest.top_level,
            },
        }
        Folder(docs.sparkSession, folder).write(
            _MANIFEST_FILE, json.dumps(metadata, indent=2).encode()
        )
        return cls(docs.sparkSession, folder)

    def verify(self, docs: DataFrame) -> DataFrame:
        """Verify each row of ``docs``, a subset or the full dataset, against its leaf in the manifest.

        Returns ``doc_id``, the matched ``leaf`` with its ``subroot``, ``root`` and ``proof``, the ``folded_root``
        computed from the row's own hash and the proof, and ``verified``, which is true if the two roots match.
        Anyone can recompute the root from just the row and its proof.

        A row is matched to the first leaf with the same hash, falling back to the first with the same id.
        Unmatched rows get nulls and are not verified. Duplicate rows get the same result, and empty input
        gives empty output.
        """
        located = stage_to_parquet(self._locate(docs), "located")
        matched = located.filter("leaf IS NOT NULL")
        subtrees = self._rows.lowest_subtrees(
            self._subroot_proofs(), wanted=matched.select(*SUBTREE_KEY).distinct()
        )
        with_proofs = skew_join(
            matched, subtrees, SUBTREE_KEY, size=math.inf, stored=True
        ).selectExpr(
            "doc_id",
            "claimed",
            "leaf",
            "tree_root AS subroot",
            f"{self._shape.proof('offset')} AS proof",
        )
        rows = union_by_name(
            with_proofs, located.filter("leaf IS NULL").select("doc_id")
        )
        root = lit(self.root).cast("string")
        computed_root = expr(compute_root_from_proof("claimed", "proof"))
        with_roots = rows.select(
            "doc_id",
            "leaf",
            "subroot",
            root.alias("root"),
            "proof",
            computed_root.alias("folded_root"),
        )
        return with_roots.selectExpr("*", "(folded_root = root) IS TRUE AS verified")

    def compare(self, docs: DataFrame) -> DataFrame:
        """Diff the full dataset ``docs`` against the manifest. Unlike ``verify``, this detects missing rows.

        Returns each ``source`` and ``doc_id`` that differs, with its ``n_lost`` and ``n_gained`` row counts and
        the ``change``: 'removed', 'added' or, if both, 'changed'. Duplicates are counted, null is a valid source
        and id, and a moved row is reported as removed from one source and added to another. The result is empty
        if and only if ``docs`` would produce the same manifest. Hashes are shuffled instead of row contents.
        """
        return _diff_leaves(self._rows.nodes(0), _build_leaves(docs, self.columns))

    def changes_since(self, previous: MerkleManifest) -> DataFrame:
        """Return the result of ``previous.compare`` for this manifest's dataset, without reading either dataset.

        Sources with an unchanged subroot are skipped, so their leaves are not shuffled.

        Raises:
            ValueError: The two manifests cover different columns.
        """
        if previous.columns != self.columns:
            raise ValueError(
                f"Leaves of {previous.columns} cannot be compared with leaves of {self.columns}."
            )
        subroots = summarize(
            previous._rows.roots().union(self._rows.roots()),
            ["tree", "node"],
            "count(*) AS versions",
        )
        changed_trees = KeySet(
            stage_to_parquet(subroots.filter("versions = 1"), "altered"), ["tree"]
        )
        return _diff_leaves(
            changed_trees.pick(previous._rows.nodes(0)),
            changed_trees.pick(self._rows.nodes(0)),
        )

    def damaged_nodes(self) -> DataFrame:
        """Return ``part, level, tree, position`` for each stored node that is inconsistent with its descendants.

        A modified, missing or duplicated node is reported at its own position or in the stored level above.
        Subroots are checked against their trees, and the root against the one in ``manifest.json``.
        """
        spark = self._rows.spark
        top_level = self._sources.top_level
        stored_subroots = self._sources.nodes(0).selectExpr(
            "source_tree AS tree", "0L AS position", "node"
        )
        published_root = spark.range(int(self.root is not None)).select(
            lit("").alias("tree"),
            col("id").alias("position"),
            lit(self.root).cast("string").alias("node"),
        )
        mismatches = {
            "rows": self._rows.damaged_nodes(),
            "subroots": find_node_mismatches(
                stored_subroots, self._rows.nodes(self._rows.top_level), 0
            ),
            "sources": self._sources.damaged_nodes(),
            "root": find_node_mismatches(
                published_root, self._sources.nodes(top_level), top_level
            ),
        }
        return union_by_name(
            *(
                nodes.selectExpr(f"'{part}' AS part", "*")
                for part, nodes in mismatches.items()
            )
        )

    def _locate(self, docs: DataFrame) -> DataFrame:
        """Return each row's ``claimed`` hash and its matching leaf's ``tree``, ``subtree`` and ``offset``."""
        leaves = self._rows.nodes(0)
        first_leaf_expr = "min(struct(tree, position, node))"
        leaves_by_id = summarize(
            leaves,
            ["doc_id"],
            f"{first_leaf_expr} AS namesake",
            "min(node) != max(node) AS is_ambiguous",
        )
        row_hashes = docs.select("doc_id", leaf_hash(self.columns).alias("claimed"))
        joined_by_id = stage_to_parquet(
            skew_join(row_hashes, leaves_by_id, ["doc_id"], "left", size=math.inf),
            "claims",
        )
        resolved = joined_by_id.filter("is_ambiguous IS FALSE").selectExpr(
            "doc_id", "claimed", "namesake AS own"
        )
        unresolved = joined_by_id.filter("is_ambiguous IS NOT FALSE")
        if not unresolved.isEmpty():
            leaves_by_hash = summarize(
                leaves, ["node AS claimed"], f"{first_leaf_expr} AS equal"
            )
            joined_by_hash = skew_join(
                unresolved,
                leaves_by_hash,
                ["claimed"],
                "left",
                size=math.inf,
                stored=True,
            )
            resolved = resolved.union(
                joined_by_hash.selectExpr(
                    "doc_id", "claimed", "coalesce(equal, namesake)"
                )
            )
        return resolved.selectExpr(
            "doc_id",
            "claimed",
            "own.node AS leaf",
            "own.tree",
            f"own.position DIV {self._shape.span} AS subtree",
            f"own.position % {self._shape.span} AS offset",
        )

    def _subroot_proofs(self) -> DataFrame:
        root_proofs = self._sources.roots().selectExpr(
            "tree", f"CAST(array() AS {PROOF_SCHEMA}) AS proof"
        )
        proofs = self._sources.proofs(self._sources.lowest_subtrees(root_proofs))
        return (
            self._sources.nodes(0)
            .join(proofs, ["tree", "position"])
            .selectExpr("source_tree AS tree", "proof")
        )


def leaf_hash(columns: Sequence[str]) -> Column:
    """Return the row hash. Values are length-prefixed so that different rows never have the same encoding."""
    values = (col(column).cast("string") for column in columns)
    length_prefixed = (
        concat(octet_length(value).cast("string"), lit(":"), value) for value in values
    )
    return sha2(concat(*(coalesce(value, lit("-")) for value in length_prefixed)), 256)


def _build_leaves(docs: DataFrame, columns: Sequence[str]) -> DataFrame:
    return docs.select(expr(_TREE_KEY_EXPR), "doc_id", leaf_hash(columns).alias("node"))


def _diff_leaves(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff leaves with a signed sum rather than a join, so duplicates are pre-aggregated before the shuffle."""
    leaf_cols = ["tree", "doc_id", "node"]
    signed = before.selectExpr(*leaf_cols, "-1 AS sign").union(
        after.selectExpr(*leaf_cols, "1")
    )
    deltas = summarize(signed, leaf_cols, "sum(sign) AS surplus").filter("surplus != 0")
    return summarize(
        deltas,
        ["if(tree = '', NULL, substr(tree, 2)) AS source", "doc_id"],
        "sum(greatest(-surplus, 0)) AS n_lost",
        "sum(greatest(surplus, 0)) AS n_gained",
    ).selectExpr(
        "*",
        "CASE WHEN n_gained = 0 THEN 'removed' WHEN n_lost = 0 THEN 'added' ELSE 'changed' END AS change",
    )


def _with_leaf_positions(leaves: DataFrame, *order: str) -> DataFrame:
    """Add each leaf's ``position`` in its tree. The partition id tiebreaker lets duplicates span several ranges."""
    ordered = order_large_groups(
        leaves.selectExpr("*", "spark_partition_id() AS copy"),
        ["tree"],
        [*order, "copy"],
    )
    return ordered.running(so_far=total("1")).rows.selectExpr(
        *leaves.columns, "so_far - 1 AS position"
    )
