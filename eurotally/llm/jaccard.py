"""An exact, trie-based Jaccard similarity join on word shingles, and the connected components of its matches.

Candidates come from prefix filtering: two similar sets must share a token among the rarest of each (its
*prefix*), and for the smaller set that token lies in an even shorter prefix (its *core*). Each prefix
token maps to one *cell*, a blocking key equal to the smallest id of a set with that token in its prefix.
Each set is assigned to the cells of its prefix tokens; these assignments are staged as ``seats``. The
tokens of near-duplicates occur in nearly the same sets, so they span few cells. Each cell is partitioned
into *tiles* of bounded size, and each tile is one trie join in one task.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from eurotally.llm.components import connected_components, relabel
from eurotally.llm.frames import unpack_row_struct, pack_row_struct
from eurotally.llm.set_trie import SetTrie, WeightedSets
from eurotally.llm.shingles import build_shingle_sets
from eurotally.operators.grouping import summarize
from eurotally.operators.skew import skew_join
from eurotally.session import run_concurrently
from eurotally.sources.scratch import stage_to_parquet

_TILE_KEY = ["cell", "tile_row", "tile_column"]
# A set uses one unit of tile capacity, plus one per this many tokens, up to an extra eighth of the tile.
_TOKENS_PER_CAPACITY_UNIT = 1000


class JaccardJoin:
    """Matches the ``docs`` whose shingle sets satisfy ``100 * intersection >= percent * union``.

    Words are split on ASCII whitespace, with A-Z lowercased. A set contains the distinct runs of
    ``width`` words in the full text; a shorter text is one shingle. A null or blank text has an
    empty set and matches nothing. Shingles are compared by 64-bit hashes; nothing else is approximate.

    Only ``doc_id`` and ``text`` are read. Rows that share an id are treated as one document with several
    texts. A row with a null id creates no edges, but is still detected as a duplicate.

    Args:
        tile_sets: Approximate maximum number of sets in one task's trie; fewer if the sets are large.
            Does not affect the results.

    Attributes:
        members: ``doc_id, n_shingles, set_id`` per row; ``set_id`` is the smallest id with an identical set.
    """

    def __init__(
        self, docs: DataFrame, width: int = 5, percent: int = 75, tile_sets: int = 512
    ) -> None:
        if width < 1 or not 0 < percent <= 100:
            raise ValueError(
                "A shingle has at least one word, and the similarity is 1 to 100 percent."
            )
        self._percent = percent
        self._tile_sets = tile_sets
        members, sets = build_shingle_sets(docs, width)
        self.members, self._sets = run_concurrently(
            docs.sparkSession,
            lambda: stage_to_parquet(members, "members"),
            lambda: stage_to_parquet(
                _with_prefix_lengths(sets, percent).filter("prefix > 0"), "sets"
            ),
        )
        self._seats = stage_to_parquet(_seats(self._sets, percent, tile_sets), "seats")

    def components(self) -> DataFrame:
        """Return ``doc_id, n_shingles, component_id`` per row; ``component_id`` is the smallest id in the component.

        Pairs that are already connected are skipped, so the cost of a large near-duplicate cluster is
        roughly linear in its size. The first pass joins within each chunk of a cell. For cells with
        several chunks, a second pass compares the sets outside the largest component, or the core sets
        if there are fewer of those, against all the others.
        """
        roots = connected_components(
            self._spanning_links(self._chunks()).unionByName(self._links_by_id())
        )
        oversized = self._seats.filter(f"cell_room > {self._tile_sets}")
        if not oversized.isEmpty():
            assignments = _mark_indexed_sets(
                relabel(oversized.withColumn("label", col("set_id")), roots, "label")
            )
            roots = connected_components(
                self._spanning_links(self._grid(assignments)), roots
            )
        return relabel(self.members, roots, "set_id").withColumnRenamed(
            "set_id", "component_id"
        )

    def pairs(self) -> DataFrame:
        """Return all matches between distinct sets: ``set_id < other_id, n_shared, similarity``. See ``members``."""
        assignments = self._seats.selectExpr(
            "*", "set_id AS label", "is_core AS indexed", "core_room AS indexed_room"
        )
        percent = self._percent
        schema = "set_id bigint, other_id bigint, n_shared bigint, similarity double"
        return self._each_tile(
            self._grid(assignments),
            lambda tile: _find_tile_pairs(tile, percent),
            schema,
        ).distinct()

    def _chunks(self) -> DataFrame:
        """Build one self-join tile per chunk. Oversized cells are hash-partitioned twice so their chunks overlap."""
        is_oversized = f"cell_room > {self._tile_sets}"
        replicated = self._seats.selectExpr(
            "*", f"explode(sequence(0, int({is_oversized}))) AS tile_row"
        )
        chunk_expr = f"pmod(hash(set_id, cell, tile_row), {self._n_chunks('cell_room')}) AS tile_column"
        side_flags = ("is_core AS indexed", "true AS probes")
        return replicated.selectExpr(
            "cell", "tile_row", chunk_expr, "set_id", "set_id AS label", *side_flags
        )

    def _grid(self, assignments: DataFrame) -> DataFrame:
        """Build a grid of tiles that pairs each ``indexed`` set with every set in its cell."""
        n_rows = self._n_chunks("indexed_room")
        n_columns = self._n_chunks("cell_room")
        base_columns = ("cell", "set_id", "label")
        hash_sql = "pmod(hash(set_id), {})"
        replicate_sql = "explode(sequence(0, {} - 1))"
        build_side = assignments.filter("indexed").selectExpr(
            *base_columns,
            "true AS indexed",
            f"{hash_sql.format(n_rows)} AS tile_row",
            f"{replicate_sql.format(n_columns)} AS tile_column",
        )
        probe_side = assignments.selectExpr(
            *base_columns,
            "false AS indexed",
            f"{replicate_sql.format(n_rows)} AS tile_row",
            f"{hash_sql.format(n_columns)} AS tile_column",
        )
        return build_side.unionByName(probe_side).selectExpr(
            "*", "NOT indexed AS probes"
        )

    def _n_chunks(self, size_column: str) -> str:
        return f"int(ceil({size_column} / {self._tile_sets}))"

    def _spanning_links(self, tiles: DataFrame) -> DataFrame:
        percent = self._percent
        return self._each_tile(
            tiles, lambda tile: _merge_labels(tile, percent), "a bigint, b bigint"
        )

    def _each_tile(
        self, tiles: DataFrame, join_fn: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        return (
            tiles.join(self._sets.drop("prefix"), "set_id")
            .groupBy(*_TILE_KEY)
            .applyInArrow(join_fn, schema)
        )

    def _links_by_id(self) -> DataFrame:
        """Return edges between the different texts that share a ``doc_id``."""
        ids = summarize(
            self.members, ["doc_id"], "min(set_id) AS a", "max(set_id) AS last"
        ).filter("a < last")
        return skew_join(
            self.members, stage_to_parquet(ids, "ids"), ["doc_id"], stored=True
        ).selectExpr("a", "set_id AS b")


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 75
) -> DataFrame:
    """Deduplicate ``docs``, keeping the full row with the smallest id in each ``JaccardJoin`` component.

    Ties on the id are broken by the smallest text. All rows with a null id are kept.
    """
    components = JaccardJoin(docs, width, percent).components()
    ids = summarize(
        components.filter("doc_id IS NOT NULL"),
        ["doc_id"],
        "min(component_id) AS first_id",
        "count(*) AS n",
    )
    duplicate_ids = stage_to_parquet(ids.filter("first_id < doc_id OR n > 1"), "copies")
    packed_df = pack_row_struct(docs, doc_id=col("doc_id"))
    deduped_df = skew_join(
        packed_df, duplicate_ids.select("doc_id"), ["doc_id"], "left_anti", stored=True
    )
    tied_ids = duplicate_ids.filter("first_id = doc_id").select("doc_id")
    if not tied_ids.isEmpty():
        tied_df = skew_join(packed_df, tied_ids, ["doc_id"], "left_semi", stored=True)
        deduped_df = deduped_df.unionByName(
            summarize(
                tied_df,
                ["doc_id"],
                "min_by(row, struct(row.text, to_json(row))) AS row",
            )
        )
    return unpack_row_struct(deduped_df)


def _with_prefix_lengths(sets: DataFrame, percent: int) -> DataFrame:
    """Add the total token weight ``shared`` and the prefix lengths ``prefix`` and ``core``.

    Each length counts the leading positions from which the remaining weight can still reach the threshold:
    ``prefix`` for a match with any set, and ``core`` for a match with a set at least as large.
    """
    with_lengths = sets.selectExpr(
        "*",
        f"""aggregate(
            reverse(tokens),
            named_struct('shared', 0L, 'prefix', 0, 'core', 0),
            (rest, one) -> named_struct(
                'shared', rest.shared + one.weight,
                'prefix', rest.prefix + int(100 * (rest.shared + one.weight) >= {percent} * n_shingles),
                'core', rest.core + int({100 + percent} * (rest.shared + one.weight) >= {2 * percent} * n_shingles))
        ) AS measures""",
    )
    return with_lengths.selectExpr(*sets.columns, "inline(array(measures))")


def _seats(sets: DataFrame, percent: int, tile_sets: int) -> DataFrame:
    """Assign each set to the cells where it could have a match.

    Returns ``cell, set_id, room, is_core`` and the per-cell totals ``cell_room, core_room``, where ``room``
    is the tile capacity that a set uses.

    A set skips a token if its total shared weight is too low to match even the smallest set with that token
    in its prefix. This avoids comparing texts that only have long boilerplate in common.
    """
    prefix_tokens = sets.selectExpr(
        "set_id",
        "n_shingles",
        "shared",
        "core",
        f"1 + least(size(tokens) DIV {_TOKENS_PER_CAPACITY_UNIT}, {tile_sets // 8}) AS room",
        "posexplode(slice(tokens.token, 1, prefix)) AS (place, token)",
    )
    token_stats = summarize(
        prefix_tokens,
        ["token"],
        "min(set_id) AS cell",
        "min(n_shingles) AS smallest",
        "count(*) AS holders",
    )
    candidates = skew_join(
        prefix_tokens,
        token_stats.filter("holders > 1"),
        ["token"],
        size=math.inf,
        stored=True,
    ).filter(f"{100 + percent} * shared >= {percent} * (n_shingles + smallest)")
    assignments = stage_to_parquet(
        summarize(
            candidates, ["cell", "set_id", "room"], "bool_or(place < core) AS is_core"
        ),
        "seats",
    )
    cell_stats = summarize(
        assignments,
        ["cell"],
        "sum(room) AS cell_room",
        "sum(if(is_core, room, 0)) AS core_room",
    )
    return skew_join(
        assignments,
        cell_stats.filter("core_room > 0"),
        ["cell"],
        size=math.inf,
        stored=True,
    )


def _mark_indexed_sets(assignments: DataFrame) -> DataFrame:
    """Flag the sets to be ``indexed``, and drop cells that are already a single component.

    Every missing edge has an endpoint outside its cell's largest component, and also an endpoint that is
    a core set. Indexing either group is sufficient, so each cell uses the smaller one.
    """
    assignments = stage_to_parquet(assignments, "seats")
    cell_stats = summarize(
        summarize(assignments, ["cell", "label"], "sum(room) AS room"),
        ["cell"],
        "max(struct(room, label)).label AS largest",
        "sum(room) - max(room) AS outside_room",
    )
    return skew_join(
        assignments,
        cell_stats.filter("outside_room > 0"),
        ["cell"],
        size=math.inf,
        stored=True,
    ).selectExpr(
        "*",
        "if(core_room < outside_room, is_core, label != largest) AS indexed",
        "least(core_room, outside_room) AS indexed_room",
    )


def _unpack_tile(tile: pa.Table) -> tuple[WeightedSets, np.ndarray, np.ndarray]:
    """Return a tile's sets, with tokens ranked in global order, and the row indices of its build and probe sides."""
    token_lists = tile["tokens"].combine_chunks()
    frequencies, tokens, weights = (
        field.to_numpy() for field in token_lists.flatten().flatten()
    )
    _, first_indices, codes = np.unique(tokens, return_index=True, return_inverse=True)
    order = np.argsort(frequencies[first_indices], kind="stable")
    paths = np.split(
        np.argsort(order)[codes], np.cumsum(token_lists.value_lengths().to_numpy())[:-1]
    )
    sets = WeightedSets(
        paths, tile["n_shingles"].to_numpy(), weights[first_indices][order]
    )
    return (
        sets,
        np.flatnonzero(tile["indexed"].to_numpy()),
        np.flatnonzero(tile["probes"].to_numpy()),
    )


def _merge_labels(tile: pa.Table, percent: int) -> pa.Table:
    """Return at most one edge per set, from its label to the smallest label connected to it within the tile."""
    sets, indexed, probes = _unpack_tile(tile)
    old_labels = tile["label"].to_numpy()
    labels = old_labels.copy()
    if len(indexed):
        for probe, matches, _ in SetTrie(sets, indexed).matches(
            probes, percent, labels
        ):
            merged = np.append(labels[matches], labels[probe])
            labels[np.isin(labels, merged, kind="sort")] = merged.min()
    return pa.table(
        {"a": old_labels[labels != old_labels], "b": labels[labels != old_labels]}
    )


def _find_tile_pairs(tile: pa.Table, percent: int) -> pa.Table:
    sets, indexed, probes = _unpack_tile(tile)
    matches = SetTrie(sets, indexed).matches(probes, percent) if len(indexed) else ()
    match_arrays = [np.stack(np.broadcast_arrays(*match)) for match in matches]
    left, right, n_shared = np.concatenate(
        [np.empty((3, 0), np.int64), *match_arrays], axis=1
    )
    ids = tile["set_id"].to_numpy()
    similarity = n_shared / (sets.sizes[left] + sets.sizes[right] - n_shared)
    lower_ids, higher_ids = np.sort([ids[left], ids[right]], axis=0)
    pairs = pa.table(
        {
            "set_id": lower_ids,
            "other_id": higher_ids,
            "n_shared": n_shared,
            "similarity": similarity,
        }
    )
    return pairs.filter(pa.array(lower_ids < higher_ids))
