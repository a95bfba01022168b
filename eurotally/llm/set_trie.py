"""A trie-based similarity join, run by a single task on one tile of weighted sets."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np

# Probes are batched so that each token-by-probe table has at most this many cells.
_MAX_TABLE_CELLS = 2**22


class WeightedSets(NamedTuple):
    """Sets stored as ascending arrays of token ranks. Sizes include elements not represented by any token."""

    paths: list[np.ndarray]
    sizes: np.ndarray
    weights: np.ndarray


class _Node(NamedTuple):
    """A trie node for sets that share a token prefix. Single-child chains are compressed into one ``edge``."""

    edge: np.ndarray
    next_rank: int
    members: np.ndarray
    smallest_size: int
    longest_rest: int
    children: list


class SetTrie:
    """A prefix tree with one leaf for each set in ``set_ids``, which must not be empty."""

    def __init__(self, sets: WeightedSets, set_ids: np.ndarray) -> None:
        self._sets = sets
        members = np.array(
            sorted(
                set_ids, key=lambda member: sets.paths[member].astype(">u4").tobytes()
            )
        )
        paths = [sets.paths[member] for member in members]
        path_weights = np.array([sets.weights[path].sum() for path in paths])
        lcp_lengths = np.array(
            [_common_prefix_length(*neighbours) for neighbours in pairwise(paths)]
        )

        roots: list[_Node] = []
        stack = [(roots, 0, len(members), 0)]
        while stack:
            siblings, start, end, parent_depth = stack.pop()
            path, node_lcp_lengths = paths[start], lcp_lengths[start : end - 1]
            depth = node_lcp_lengths.min() if len(node_lcp_lengths) else len(path)
            node = _Node(
                edge=path[parent_depth:depth],
                next_rank=path[depth - 1] + 1 if depth else 0,
                members=members[start:end],
                smallest_size=sets.sizes[members[start:end]].min(),
                longest_rest=path_weights[start:end].max()
                - sets.weights[path[:depth]].sum(),
                children=[],
            )
            siblings.append(node)
            if len(node_lcp_lengths):
                split_points = [
                    start,
                    *(np.flatnonzero(node_lcp_lengths == depth) + start + 1),
                    end,
                ]
                stack.extend(
                    (node.children, *child_range, depth)
                    for child_range in pairwise(split_points)
                )
        self._root = roots[0]

    def matches(
        self, probes: np.ndarray, threshold_pct: int, groups: np.ndarray | None = None
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield ``(set id, matching probes, overlaps)`` where Jaccard similarity is at least ``threshold_pct`` percent.

        If ``groups`` is given (one label per set), a probe also skips subtrees that belong entirely to its
        own group. The caller may merge groups between matches.
        """
        batch_size = max(_MAX_TABLE_CELLS // len(self._sets.weights), 1)
        for start in range(0, len(probes), batch_size):
            yield from self._descend(
                probes[start : start + batch_size], threshold_pct, groups
            )

    def _descend(
        self, probes: np.ndarray, threshold_pct: int, groups: np.ndarray | None
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Traverse the trie, computing each edge's overlap with a probe once for the whole subtree.

        Further overlap is bounded by both the probe's remaining weight and the largest remaining weight in the
        subtree. A probe is pruned if that bound misses the threshold even for the subtree's smallest set size.
        """
        paths, sizes, weights = self._sets
        probe_weights = np.zeros((len(weights) + 1, len(probes)), np.int32)
        for column, probe in enumerate(probes):
            probe_weights[paths[probe], column] = weights[paths[probe]]
        suffix_weights = np.cumsum(probe_weights[::-1], axis=0, dtype=np.int32)[::-1]

        stack = [(self._root, np.arange(len(probes)), np.zeros(len(probes), np.int64))]
        while stack:
            node, active, overlaps = stack.pop()
            if (
                groups is not None
                and (groups[node.members] == groups[node.members[0]]).all()
            ):
                in_other_group = groups[probes[active]] != groups[node.members[0]]
                active, overlaps = active[in_other_group], overlaps[in_other_group]
            overlaps = overlaps + probe_weights[node.edge[:, None], active].sum(axis=0)
            max_overlaps = overlaps + np.minimum(
                suffix_weights[node.next_rank, active], node.longest_rest
            )
            is_candidate = 100 * max_overlaps >= threshold_pct * (
                sizes[probes[active]] + node.smallest_size - max_overlaps
            )
            active, overlaps = active[is_candidate], overlaps[is_candidate]
            if len(active) and node.children:
                stack.extend((child, active, overlaps) for child in node.children)
            elif len(active):
                yield node.members[0], probes[active], overlaps


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    min_length = min(len(left), len(right))
    mismatches = np.flatnonzero(left[:min_length] != right[:min_length])
    return mismatches[0] if len(mismatches) else min_length
