"""Sparse logistic regression trained with follow-the-regularised-leader (FTRL) updates.

Based on McMahan et al., "Ad click prediction: a view from the trenches" (2013). Learning rates are per
feature, and L1 regularisation keeps a weight at exactly zero until its accumulator exceeds the threshold.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np


class SparseRows(NamedTuple):
    """Rows in CSR layout. Row ``i`` spans ``bounds[i]:bounds[i + 1]`` and has one or more distinct ``features``."""

    features: np.ndarray
    values: np.ndarray
    bounds: np.ndarray

    def dot(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with ``weights``."""
        return np.add.reduceat(
            weights.take(self.features) * self.values,
            self.bounds[:-1],
            dtype=np.float64,
        )


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal hyperparameters and update rule.

    The caller holds the state: two zero-initialised accumulators per feature, named as in the paper.
    ``z`` is the sum of adjusted gradients and ``n`` is the sum of squared gradients.

    Attributes:
        alpha: Learning rate scale.
        beta: Learning rate smoothing term, which damps a feature's first updates.
        l1: L1 regularisation strength. A weight is zero unless ``abs(z)`` exceeds it.
        l2: L2 regularisation strength.
    """

    alpha: float = 1.0
    beta: float = 0.1
    l1: float = 0.1
    l2: float = 0.01

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Return the weights that minimise the regularised loss, linearised at every step so far."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(
        self, z: np.ndarray, n: np.ndarray, rows: SparseRows, labels: np.ndarray
    ) -> None:
        """Train on one row at a time, updating ``z`` and ``n`` in place."""
        for start, end, label in zip(
            rows.bounds[:-1].tolist(), rows.bounds[1:].tolist(), labels.tolist()
        ):
            features = rows.features[start:end]
            values = rows.values[start:end]
            old_z, old_n = z.take(features), n.take(features)
            weights = self.weights(old_z, old_n)
            gradients = (sigmoid((weights * values).sum()) - label) * values
            n[features] = new_n = old_n + gradients**2
            z[features] = (
                old_z
                + gradients
                - (np.sqrt(new_n) - np.sqrt(old_n)) / self.alpha * weights
            )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities without overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2
