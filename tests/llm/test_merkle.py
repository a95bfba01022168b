"""Tests for the Merkle manifest against in-memory reference trees. All rows are synthetic."""

from __future__ import annotations

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from eurotally.llm.merkle import MerkleManifest
from eurotally.llm.merkle_forest import TreeShape
from tests.llm.brute_force import (
    compute_root_from_proof,
    hash_leaf,
    build_merkle_proofs,
)
from tests.llm.support import make_df, in_order, collect_sorted_tuples

COLUMNS = ["doc_id", "source", "text"]
ROW_SCHEMA = "doc_id bigint, source string, text string"


def make_corpus():
    """Build rows with source sizes at or near subtree boundaries and names whose UTF-8 and UTF-16 orders differ."""
    source_sizes = {None: 2, "": 1, "a": 9, "B": 10, "￮": 8, "😀": 82, "-": 3}
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    rows = [
        (i * 37 % 200 - 50, source, f"text\n{i}") for i, source in enumerate(sources)
    ]
    edge_cases = [
        (500, "z", None),
        (501, "z", ""),
        (502, "z", "-"),
        (503, "z", "é" * 500_000),
        (None, "z", "no id"),
    ]
    return [
        *rows,
        *edge_cases,
        *[(504, "z", "twice")] * 2,
        (504, "z", "same id"),
        (504, "y", "same id"),
    ]


def as_tuples(df):
    return in_order(
        (*row[:4], [tuple(step) for step in row.proof or []], *row[5:])
        for row in df.collect()
    )


@pytest.mark.parametrize(
    ("session", "shape"),
    [("spark", TreeShape(3, 2)), ("strained_spark", TreeShape(2, 3))],
)
def test_roots_and_proofs_match_reference_trees(request, tmp_path, session, shape):
    spark = request.getfixturevalue(session)
    rows = make_corpus()
    docs = make_df(spark, rows, ROW_SCHEMA).selectExpr(
        "*", "1 AS tree", "2 AS node", "3 AS leaf", "4 AS position"
    )
    MerkleManifest.write(docs, str(tmp_path), COLUMNS, shape)
    manifest, (root, proofs) = MerkleManifest(
        spark, str(tmp_path)
    ), build_merkle_proofs(rows, shape.arity)
    assert manifest.root == root

    # Simulate tampering: edit a text, replace a null with an empty string, change a row's source, and add a row.
    tampered = {
        (*rows[40][:2], "text40"): rows[40],
        (500, "z", ""): (500, "z", None),
        (501, "a", ""): (501, "z", ""),
    }
    expected = [(999, None, None, root, [], None, False)]
    for row, original in [*zip(rows, rows), *tampered.items()]:
        subroot, proof = proofs[hash_leaf(original)]
        expected.append(
            (
                row[0],
                hash_leaf(original),
                subroot,
                root,
                proof,
                compute_root_from_proof(row, proof),
                row == original,
            )
        )
    docs_to_verify = docs.unionByName(
        make_df(spark, [*tampered, (999, "a", "new")], ROW_SCHEMA),
        allowMissingColumns=True,
    )
    assert as_tuples(manifest.verify(docs_to_verify)) == in_order(expected)

    level_dirs = [
        f"level-{level}" for level in range(0, 4 * shape.stride, shape.stride)
    ]
    assert sorted(os.listdir(tmp_path / "rows")) == level_dirs
    assert pq.read_table(tmp_path / "rows" / level_dirs[1]).num_rows < len(rows) / 5


def test_dataframe_and_manifest_diffs_report_removed_added_and_changed_rows(
    spark, tmp_path
):
    unchanged_rows = [
        (1, "same", "a"),
        (2, "a", "é" * 100_000),
        (None, "a", None),
        (3, "a", "twice"),
    ]
    old_rows = [
        *unchanged_rows,
        (3, "a", "twice"),
        (4, "a", None),
        (5, "gone", "b"),
        (6, None, "moved"),
        (None, "", "c"),
    ]
    new_docs = make_df(
        spark,
        [*unchanged_rows, (4, "a", ""), (6, "", "moved"), *[(7, "new", "d")] * 3],
        ROW_SCHEMA,
    )
    old_manifest = MerkleManifest.write(
        make_df(spark, old_rows, ROW_SCHEMA), f"{tmp_path}/earlier", COLUMNS
    )
    new_manifest = MerkleManifest.write(new_docs, f"{tmp_path}/later", COLUMNS)
    expected = [
        (None, 6, 1, 0, "removed"),
        ("", None, 1, 0, "removed"),
        ("", 6, 0, 1, "added"),
        ("a", 3, 1, 0, "removed"),
        ("a", 4, 1, 1, "changed"),
        ("gone", 5, 1, 0, "removed"),
        ("new", 7, 0, 3, "added"),
    ]
    assert (
        collect_sorted_tuples(
            old_manifest.compare(
                new_docs.selectExpr("*", "1 AS node", "2 AS sign", "3 AS tree")
            )
        )
        == expected
    )
    assert collect_sorted_tuples(new_manifest.changes_since(old_manifest)) == expected
    assert (
        collect_sorted_tuples(new_manifest.compare(new_docs))
        == collect_sorted_tuples(new_manifest.changes_since(new_manifest))
        == []
    )
    new_manifest.columns = ["text"]
    with pytest.raises(ValueError, match="cannot be compared"):
        new_manifest.changes_since(old_manifest)


def test_locates_corrupted_manifest_nodes(spark, tmp_path):
    docs = make_df(
        spark,
        [(doc_id, "a" if doc_id < 9 else "b", "text") for doc_id in range(10)],
        ROW_SCHEMA,
    )
    valid_manifest = MerkleManifest.write(
        docs, f"{tmp_path}/sound", COLUMNS, TreeShape(2, 2)
    )
    assert collect_sorted_tuples(valid_manifest.damaged_nodes()) == []

    # Simulate corruption: overwrite one leaf, delete another, and replace the root.
    corrupt_dir = shutil.copytree(
        tmp_path / "sound", tmp_path / "damaged", ignore=shutil.ignore_patterns("*.crc")
    )
    for file in corrupt_dir.glob("rows/level-0/*.parquet"):
        table = pq.read_table(file)
        leaves = [leaf for leaf in table.to_pylist() if leaf["doc_id"] != 8]
        tampered = [
            leaf | {"node": "0" * 64} if leaf["doc_id"] == 5 else leaf
            for leaf in leaves
        ]
        pq.write_table(pa.Table.from_pylist(tampered, table.schema), file)
    (corrupt_dir / "manifest.json").write_text(
        (corrupt_dir / "manifest.json")
        .read_text()
        .replace(valid_manifest.root, "0" * 64)
    )
    assert collect_sorted_tuples(
        MerkleManifest(spark, str(corrupt_dir)).damaged_nodes()
    ) == [
        ("root", 2, "", 0),
        ("rows", 2, "+a", 1),
        ("rows", 2, "+a", 2),
    ]


def test_single_row_root_equals_leaf_hash(spark, tmp_path):
    docs = make_df(spark, [(1, None, "a")], ROW_SCHEMA)
    leaf = hash_leaf((1, None, "a"))
    manifest = MerkleManifest.write(docs, str(tmp_path), COLUMNS)
    assert collect_sorted_tuples(manifest.verify(docs)) == [
        (1, leaf, leaf, leaf, [], leaf, True)
    ]


def test_empty_manifest_has_no_root_and_rejects_all_rows(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        MerkleManifest(spark, str(tmp_path))
    manifest = MerkleManifest.write(
        make_df(spark, [], ROW_SCHEMA), str(tmp_path), COLUMNS
    )
    assert manifest.root is None
    assert (
        collect_sorted_tuples(manifest.damaged_nodes())
        == collect_sorted_tuples(manifest.compare(make_df(spark, [], ROW_SCHEMA)))
        == []
    )
    assert collect_sorted_tuples(manifest.verify(make_df(spark, [], ROW_SCHEMA))) == []
    assert collect_sorted_tuples(
        manifest.verify(make_df(spark, [(1, "a", "b")], ROW_SCHEMA))
    ) == [(1, *[None] * 5, False)]
