"""Batched Viterbi decoding with a constant penalty for each label change."""

from __future__ import annotations

from itertools import groupby, pairwise

import numpy as np

from eurotally.llm.words import lengths_to_offsets, offsets_to_segment_ids

# Approximate number of score cells (elements x labels) materialized at a time.
_CELLS_AT_ONCE = 2**21


def viterbi_decode(
    scores: np.ndarray,
    offsets: np.ndarray,
    penalty: float,
    row_indices: np.ndarray | None = None,
) -> np.ndarray:
    """Return each element's label (a ``scores`` column), maximizing its sequence's score minus ``penalty`` per change.

    Sequence ``i`` spans elements ``offsets[i]:offsets[i + 1]``. Each element has its own row of scores,
    unless ``row_indices`` maps elements to shared rows. Elements are reordered by time step, longest
    sequence first, so that each step across all sequences is a contiguous slice. Backtracking state
    takes one byte per element and label.
    """
    n_elements = offsets[-1]
    n_labels = scores.shape[1]
    lengths = np.diff(offsets)
    sequence_ids = offsets_to_segment_ids(offsets)
    steps = np.arange(n_elements) - offsets[sequence_ids]
    step_offsets = lengths_to_offsets(np.bincount(steps))
    positions = (
        step_offsets[steps]
        + np.argsort(np.argsort(-lengths, kind="stable"))[sequence_ids]
    )
    step_slices = [slice(start, end) for start, end in pairwise(step_offsets.tolist())]
    score_rows, labels = np.empty((2, n_elements), np.intp)
    score_rows[positions] = (
        np.arange(n_elements) if row_indices is None else row_indices
    )

    # Forward pass: score the best path to each label relative to the best path overall.
    scores_by_label = np.ascontiguousarray(scores.T)
    keep_label = np.empty((n_labels, n_elements), bool)
    previous = np.zeros((n_labels, len(lengths)), scores.dtype)
    for _, (*block_steps,) in groupby(
        step_slices, lambda step: step.start * n_labels // _CELLS_AT_ONCE
    ):
        block = slice(block_steps[0].start, block_steps[-1].stop)
        relative_scores = scores_by_label.take(score_rows[block], axis=1)
        for step in block_steps:
            current = relative_scores[
                :, step.start - block.start : step.stop - block.start
            ]
            current += np.maximum(previous[:, : current.shape[1]], -penalty)
            current -= np.maximum.reduce(current)
            previous = current
        labels[block], keep_label[:, block] = (
            relative_scores.argmax(axis=0),
            relative_scores >= -penalty,
        )

    # Backtrack: keep the next step's label unless switching from the top-scoring label scores higher.
    columns = np.arange(n_elements)
    for next_step, step in pairwise(reversed(step_slices)):
        next_labels = labels[next_step]
        continuing = slice(step.start, step.start + len(next_labels))
        np.copyto(
            labels[continuing],
            next_labels,
            where=keep_label[next_labels, columns[continuing]],
        )
    return labels[positions]
