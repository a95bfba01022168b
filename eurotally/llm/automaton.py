"""An Aho-Corasick automaton over all sliding windows of a set of word sequences, stored in flat integer arrays.

Windows overlap, so an explicit trie would need up to ten states per word. States are therefore implicit: each
is an n-gram identified by its length, ``depth``, and the ``end`` position of its first occurrence in the texts.
Its default transition is on the next word in that text, and its default failure link is the same position at
``depth - 1``. Only the exceptions are stored, which takes about 35 bytes per word.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd

# Precedes each text and replaces out-of-vocabulary words. Matches never cross it.
TEXT_SEPARATOR = -1

_ROOT = 0
_NO_PATTERN = -1
_WORDS_PER_LANE = 96


class Matches(NamedTuple):
    """Pattern occurrences, as parallel arrays of last-word positions and pattern IDs."""

    places: np.ndarray
    patterns: np.ndarray


class Automaton(NamedTuple):
    """An automaton over ``words``: zero-based word IDs with a ``TEXT_SEPARATOR`` before each text and after the last.

    Attributes:
        first_uses: The transition from the root for each word.
        branches: The sorted keys of the non-default transitions, whose targets are in ``branch_ends``.
        shallowest: The minimum depth of a state ending at each position. Its failure link is in ``failures``.
        outputs: The longest pattern ending at each position.
        shorter: For each pattern, its longest proper suffix that is also a pattern.
        lengths: The length of each pattern in words.
    """

    window: int
    words: np.ndarray
    first_uses: np.ndarray
    branches: np.ndarray
    branch_ends: np.ndarray
    shallowest: np.ndarray
    failures: np.ndarray
    outputs: np.ndarray
    shorter: np.ndarray
    lengths: np.ndarray

    def search(self, words: np.ndarray) -> Matches:
        """Find all pattern occurrences in ``words``."""
        ends, depths = self._states(words)
        positions = np.flatnonzero(self.outputs.take(ends) != _NO_PATTERN)
        patterns = self.outputs.take(ends[positions])
        matches = [np.empty((2, 0), np.int64)]
        while len(positions):
            matches.append(
                np.stack([positions, patterns])[
                    :, self.lengths.take(patterns) <= depths.take(positions)
                ]
            )
            patterns = self.shorter.take(patterns)
            positions = positions[patterns != _NO_PATTERN]
            patterns = patterns[patterns != _NO_PATTERN]
        return Matches(*np.concatenate(matches, axis=1))

    def _states(self, words: np.ndarray) -> np.ndarray:
        """Return the end position and depth of the state after each word.

        A state depends on at most one window of words, so the input is split into lanes that overlap by one window.
        All lanes advance in lockstep, which lets NumPy vectorize thousands of transitions per operation.
        """
        n_lanes = len(words) // _WORDS_PER_LANE + 1
        padded = np.pad(
            words,
            (self.window, n_lanes * _WORDS_PER_LANE - len(words)),
            constant_values=TEXT_SEPARATOR,
        )
        states = np.zeros((self.window + _WORDS_PER_LANE, 2, n_lanes), np.int64)
        for step in range(1, len(states)):
            states[step] = self._advance(
                *states[step - 1], padded[step::_WORDS_PER_LANE][:n_lanes]
            )
        return states[self.window :].transpose(1, 2, 0).reshape(2, -1)[:, : len(words)]

    def _advance(
        self, ends: np.ndarray, depths: np.ndarray, words: np.ndarray
    ) -> np.ndarray:
        """Advance each lane one word, following failure links until a transition exists. The root always has one."""
        next_states = np.stack([self.first_uses.take(words), words != TEXT_SEPARATOR])
        lanes = np.flatnonzero((words != TEXT_SEPARATOR) & (depths > 0))
        ends, depths, words = ends.take(lanes), depths.take(lanes), words.take(lanes)
        while len(lanes):
            keys = _edge_keys(ends, depths, words, self.window, len(self.first_uses))
            branch_indices = self.branches.searchsorted(keys)
            has_default_edge = (self.words.take(ends + 1) == words) & (
                depths < self.window
            )
            has_edge = has_default_edge | (self.branches.take(branch_indices) == keys)
            next_states[:, lanes[has_edge]] = (
                np.where(
                    has_default_edge, ends + 1, self.branch_ends.take(branch_indices)
                )[has_edge],
                depths[has_edge] + 1,
            )
            unmatched = np.flatnonzero(~has_edge & (depths > 1))
            lanes, ends, depths, words = (
                column.take(unmatched) for column in (lanes, ends, depths, words)
            )
            ends, depths = (
                np.where(
                    depths > self.shallowest.take(ends), ends, self.failures.take(ends)
                ),
                depths - 1,
            )
        return next_states


def build_automaton(words: np.ndarray, window: int) -> tuple[Automaton, Matches]:
    """Return an automaton over each text's windows and their positions in ``words``. A shorter text is one window."""
    builder = _AutomatonBuilder(words, window)
    for depth in range(1, window + 1):
        builder.add_states(depth)
        builder.add_patterns(depth)
    return builder.finish()


class _AutomatonBuilder:
    """Breadth-first builder. After each depth, ``_states`` holds the state of that depth ending at each position."""

    def __init__(self, words: np.ndarray, window: int) -> None:
        self._words = words
        self._window = window
        depth_dtype = np.min_scalar_type(window)
        self._places = np.arange(len(words), dtype=np.int32)
        words_since_separator = self._places - np.maximum.accumulate(
            np.where(words == TEXT_SEPARATOR, self._places, 0)
        )
        self._deepest = np.minimum(words_since_separator, window).astype(depth_dtype)
        self._states, self._failures = np.zeros_like(self._places), np.zeros_like(
            self._places
        )
        self._shallowest, self._outputs = np.zeros(
            len(words), depth_dtype
        ), np.full_like(self._places, _NO_PATTERN)
        # The extra last entry maps TEXT_SEPARATOR (index -1) to the root.
        self._first_uses = np.full(int(words.max()) + 2, _ROOT, np.int32)
        self._branches = [[np.iinfo(np.int64).max]]
        self._branch_ends = [np.array([_ROOT], np.int32)]
        self._shorter: list[np.ndarray] = []
        self._windows: list[np.ndarray] = []

    def add_states(self, depth: int) -> None:
        """Add a state, transition and failure link at the first occurrence of each n-gram of length ``depth``."""
        positions = self._places = self._places[self._deepest[self._places] >= depth]
        ngram_ids = pd.factorize(self._keys_into(positions, depth))[0].astype(np.int32)
        first_positions = positions[
            np.diff(np.maximum.accumulate(ngram_ids), prepend=np.int32(-1)) > 0
        ]
        if depth == 1:
            self._first_uses[self._words[first_positions]] = first_positions
        else:
            self._branch_ends.append(
                first_positions[
                    self._states[first_positions - 1] != first_positions - 1
                ]
            )
            self._branches.append(self._keys_into(self._branch_ends[-1], depth))
        new_positions = first_positions[self._shallowest[first_positions] == 0]
        self._shallowest[new_positions], self._failures[new_positions] = (
            depth,
            self._states[new_positions],
        )
        self._states[positions] = first_positions[ngram_ids]

    def add_patterns(self, depth: int) -> None:
        """Assign a pattern ID to each distinct window of ``depth`` words and set it as the output wherever it ends."""
        positions = window_ends = self._places
        if depth < self._window:
            window_ends = positions[
                (self._words[positions + 1] == TEXT_SEPARATOR)
                & (self._deepest[positions] == depth)
            ]
        pattern_by_state = np.full(len(self._words), _NO_PATTERN, np.int32)
        pattern_by_state[self._states[window_ends]] = 0
        is_pattern = pattern_by_state != _NO_PATTERN
        id_offset = sum(map(len, self._shorter))
        self._shorter.append(self._outputs[is_pattern])
        pattern_by_state[is_pattern] = np.arange(
            id_offset, id_offset + len(self._shorter[-1]), dtype=np.int32
        )
        self._windows.append(
            np.stack([window_ends, pattern_by_state[self._states[window_ends]]])
        )
        self._outputs[positions] = np.maximum(
            self._outputs[positions], pattern_by_state[self._states[positions]]
        )

    def finish(self) -> tuple[Automaton, Matches]:
        """Return the completed automaton and its window occurrences."""
        branches = np.concatenate(self._branches)
        self._branches.clear()
        branch_ends = np.concatenate(self._branch_ends)[np.argsort(branches)]
        branches.sort()
        automaton = Automaton(
            self._window,
            self._words,
            self._first_uses,
            branches,
            branch_ends,
            self._shallowest,
            self._failures,
            self._outputs,
            np.concatenate(self._shorter),
            np.repeat(
                np.arange(1, self._window + 1).astype(self._deepest.dtype),
                list(map(len, self._shorter)),
            ),
        )
        return automaton, Matches(*np.concatenate(self._windows, axis=1))

    def _keys_into(self, positions: np.ndarray, depth: int) -> np.ndarray:
        return _edge_keys(
            self._states[positions - 1],
            depth - 1,
            self._words[positions],
            self._window,
            len(self._first_uses),
        )


def _edge_keys(
    ends: np.ndarray,
    depths: np.ndarray | int,
    words: np.ndarray,
    window: int,
    vocab_size: int,
) -> np.ndarray:
    return (
        ends.astype(np.int64, copy=False) * (window + 1) + depths
    ) * vocab_size + words
