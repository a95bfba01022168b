"""A hierarchical navigable small-world (HNSW) graph over one shard of vectors, stored in flat arrays.

Based on Malkov and Yashunin, "Efficient and robust approximate nearest neighbor search using
Hierarchical Navigable Small World graphs" (2018). Searches and inserts are batched so that they
can be vectorised with NumPy.
"""

from __future__ import annotations

import numpy as np

from eurotally.llm.words import lengths_to_offsets

NO_NODE = -1

_BATCH_SIZE = 256
_EXPANSIONS_PER_STEP = 4
_PAIR_BATCH_SIZE = 1024


class HnswGraph:
    """An HNSW index with nodes numbered from the top layer down: layer ``l`` holds the first ``layer_sizes[l]``.

    ``neighbours`` concatenates the adjacency lists of all layers, from layer 0 up, with ``2 * degree``
    slots per node in layer 0 and ``degree`` above. Node 0 is the entry point.
    """

    def __init__(
        self,
        vectors: np.ndarray,
        layer_sizes: np.ndarray,
        degree: int,
        neighbours: np.ndarray | None = None,
    ):
        self.vectors = vectors
        self.layer_sizes = layer_sizes
        self.degree = degree
        widths = np.where(np.arange(len(layer_sizes)) == 0, 2 * degree, degree)
        offsets = lengths_to_offsets(layer_sizes * widths)
        self.neighbours = (
            np.full(offsets[-1], NO_NODE, np.int32)
            if neighbours is None
            else neighbours
        )
        layers = np.split(self.neighbours, offsets[1:-1])
        self._layers = [
            layer.reshape(-1, width) for layer, width in zip(layers, widths)
        ]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> HnswGraph:
        """Build a graph for maximum inner product search. ``vectors`` must be in random order.

        During construction, an extra coordinate gives all vectors the same norm, so that inner products
        rank them like a true distance metric. Query scores are unaffected, as queries are 0 in that coordinate.
        """
        squared_norms = np.einsum("ij,ij->i", vectors, vectors)
        sizes = [len(vectors)]
        while sizes[-1] >= 2 * degree:
            sizes.append(sizes[-1] // degree)
        graph = cls(
            np.column_stack([vectors, np.sqrt(squared_norms.max() - squared_norms)]),
            np.array(sizes),
            degree,
        )
        n_inserted = 1
        while n_inserted < len(vectors):
            top_layer = np.count_nonzero(graph.layer_sizes > n_inserted) - 1
            batch = np.arange(
                n_inserted,
                min(n_inserted + min(n_inserted, _BATCH_SIZE), sizes[top_layer]),
            )
            graph._insert(batch, top_layer, beam)
            n_inserted += len(batch)
        return cls(vectors, graph.layer_sizes, degree, graph.neighbours)

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return the top ``beam`` nodes found for each query, best first, padded with ``NO_NODE``."""
        results = np.empty((len(queries), beam), np.int64)
        for start in range(0, len(queries), _BATCH_SIZE):
            batch = queries[start : start + _BATCH_SIZE]
            nodes = np.zeros((len(batch), 1), np.int64)
            for layer in reversed(range(1, len(self._layers))):
                nodes, _ = self._explore(batch, nodes, layer, min(beam, self.degree))
            # Seed the beam with extra entry points, so a shard that fits in the beam is searched exhaustively.
            seeds = np.arange(min(beam, len(self.vectors)))
            nodes = np.column_stack(
                [
                    np.where(nodes < len(seeds), NO_NODE, nodes),
                    np.tile(seeds, (len(batch), 1)),
                ]
            )
            results[start : start + _BATCH_SIZE], _ = self._explore(
                batch, nodes, 0, beam
            )
        return results

    def _explore(
        self, queries: np.ndarray, nodes: np.ndarray, layer: int, beam: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Run a best-first search of one layer from ``nodes`` until the top ``beam`` have all been expanded."""
        adjacency = self._layers[layer]
        # NO_NODE (-1) indexes the extra last column.
        visited = np.zeros((len(queries), len(adjacency) + 1), bool)
        visited[:, NO_NODE] = True
        active = np.arange(len(queries))
        visited[active[:, None], nodes] = True
        nodes = np.pad(
            nodes, ((0, 0), (0, max(beam - nodes.shape[1], 0))), constant_values=NO_NODE
        )
        scores, nodes, unexpanded = _top_k(
            beam, self._scores(queries, nodes), nodes, nodes != NO_NODE
        )

        while len(active := active[unexpanded[active].any(axis=1)]):
            discovered = []
            for _ in range(min(_EXPANSIONS_PER_STEP, beam)):
                position = unexpanded[active].argmax(axis=1)
                unexpanded[active, position] = False
                neighbours = adjacency[nodes[active, position]]
                discovered.append(
                    np.where(visited[active[:, None], neighbours], NO_NODE, neighbours)
                )
                visited[active[:, None], neighbours] = True
            candidates = np.concatenate(discovered, axis=1)
            scores[active], nodes[active], unexpanded[active] = _top_k(
                beam,
                np.concatenate(
                    [scores[active], self._scores(queries[active], candidates)], axis=1
                ),
                np.concatenate([nodes[active], candidates], axis=1),
                np.concatenate([unexpanded[active], candidates != NO_NODE], axis=1),
            )
        return nodes, scores

    def _scores(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Return each query's inner products with its row of ``nodes``, or ``-inf`` for ``NO_NODE``."""
        scores = np.full(nodes.size, -np.inf)
        flat_indices = np.flatnonzero(nodes != NO_NODE)
        rows = flat_indices // nodes.shape[1]
        targets = nodes.ravel()[flat_indices]
        for start in range(0, len(flat_indices), _PAIR_BATCH_SIZE):
            batch = slice(start, start + _PAIR_BATCH_SIZE)
            pairs = queries.take(rows[batch], axis=0), self.vectors.take(
                targets[batch], axis=0
            )
            scores[flat_indices[batch]] = np.einsum("ij,ij->i", *pairs)
        return scores.reshape(nodes.shape)

    def _insert(self, batch: np.ndarray, top_layer: int, beam: int) -> None:
        """Insert a batch of nodes into layers ``top_layer`` to 0.

        The other nodes in the batch are added as candidates, because a search cannot reach them yet.
        """
        vectors = self.vectors[batch]
        peers = np.where(batch == batch[:, None], NO_NODE, batch)
        peer_scores = np.where(peers == NO_NODE, -np.inf, vectors @ vectors.T)
        nodes = np.zeros((len(batch), 1), np.int64)
        for layer in reversed(range(len(self._layers))):
            nodes, scores = self._explore(
                vectors,
                nodes,
                layer,
                beam if layer <= top_layer else _EXPANSIONS_PER_STEP,
            )
            if layer <= top_layer:
                candidates = _top_k(
                    beam,
                    np.column_stack([scores, peer_scores]),
                    np.column_stack([nodes, peers]),
                )
                selected = self._diverse(*candidates, self.degree)
                self._layers[layer][batch, : selected.shape[1]] = selected
                self._link_back(self._layers[layer], batch, selected)

    def _link_back(
        self, adjacency: np.ndarray, sources: np.ndarray, selected: np.ndarray
    ) -> None:
        """Add reverse edges from the ``selected`` neighbours to ``sources``, pruning adjacency lists that overflow."""
        rows, columns = np.nonzero(selected != NO_NODE)
        order = np.argsort(selected[rows, columns], kind="stable")
        sources = sources[rows[order]]
        targets = selected[rows, columns][order]
        is_new = ~(adjacency[targets] == sources[:, None]).any(axis=1)
        sources = sources[is_new]
        targets, offsets, counts = np.unique(
            targets[is_new], return_index=True, return_counts=True
        )
        width = adjacency.shape[1]
        by_count = np.argsort(counts, kind="stable")
        for start in range(0, len(targets), _BATCH_SIZE):
            batch = by_count[start : start + _BATCH_SIZE]
            positions = np.arange(counts[batch].max())
            added = sources.take(offsets[batch, None] + positions, mode="clip")
            added[positions >= counts[batch, None]] = NO_NODE
            merged = -np.sort(
                -np.column_stack([adjacency[targets[batch]], added]), axis=1
            )
            overflows = merged[:, width] != NO_NODE
            scores = self._scores(
                self.vectors[targets[batch][overflows]], merged[overflows]
            )
            merged[overflows, :width] = self._diverse(
                *_top_k(2 * width, scores, merged[overflows]), width
            )
            adjacency[targets[batch]] = merged[:, :width]

    def _diverse(
        self, scores: np.ndarray, candidates: np.ndarray, k: int
    ) -> np.ndarray:
        """Select ``k`` diverse neighbours from each row of ``candidates``, which must be sorted best first.

        Candidates that are closer to the node than to any already selected neighbour take priority. Their edges
        point in different directions, which keeps distant clusters reachable. The nearest pruned candidates
        fill any remaining slots.
        """
        vectors = self.vectors[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        is_selected = candidates != NO_NODE
        for rank in range(candidates.shape[1] - 1):
            is_selected[:, rank + 1 :] &= ~(
                dominates[:, rank, rank + 1 :] & is_selected[:, rank, None]
            )
        return np.take_along_axis(
            candidates, np.argsort(~is_selected, axis=1, kind="stable")[:, :k], axis=1
        )


def _top_k(k: int, scores: np.ndarray, *arrays: np.ndarray) -> list[np.ndarray]:
    """Return the top ``k`` ``scores`` of each row in descending order, and the matching elements of ``arrays``."""
    flat_indices = (
        np.argsort(-scores, axis=1)[:, :k]
        + scores.shape[1] * np.arange(len(scores))[:, None]
    )
    return [array.take(flat_indices) for array in (scores, *arrays)]
