"""Isolation forest for anomaly detection: outliers take fewer random splits to isolate than normal rows.

See Liu, Ting and Zhou, "Isolation forest" (2008).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from typing import Self

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """An ensemble of complete binary trees, one per array row. Node ``n`` has children ``2n`` and ``2n + 1``.

    Leaves above the maximum depth route all rows to the left, so every traversal takes the same number of steps.
    """

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    weights: np.ndarray
    rows_per_tree: int

    @classmethod
    def grow(
        cls,
        sample: np.ndarray,
        weights: np.ndarray,
        trees: int,
        rows_per_tree: int,
        seed: int,
    ) -> Self:
        """Fit each tree on a random subset of ``sample``. Split features are drawn in proportion to ``weights``."""
        rng = np.random.default_rng(seed)
        rows_per_tree = min(rows_per_tree, len(sample))
        shape = (trees, 2 << max(rows_per_tree - 1, 0).bit_length())
        forest = cls(
            np.zeros(shape, np.intp),
            np.full(shape, np.inf),
            np.zeros(shape),
            weights,
            rows_per_tree,
        )
        for tree in range(trees):
            forest._split(
                tree, 1, sample[rng.permutation(len(sample))[:rows_per_tree]], rng
            )
        return forest

    @property
    def height(self) -> int:
        """The maximum tree depth, at which splitting stops even if rows are not yet isolated."""
        return self.cuts.shape[1].bit_length() - 2

    def anomaly(self, rows: np.ndarray) -> np.ndarray:
        """Return an anomaly score per row: near 1 for outliers, and 0.5 or less for normal rows."""
        if self.rows_per_tree < 2:
            return np.full(len(rows), 0.5)
        total_path_length = np.zeros(len(rows))
        row_indices = np.arange(len(rows))
        for features, thresholds, path_lengths in zip(
            self.features, self.cuts, self.path_lengths
        ):
            node = np.ones(len(rows), np.intp)
            for _ in range(self.height):
                node = 2 * node + (rows[row_indices, features[node]] > thresholds[node])
            total_path_length += path_lengths[node]
        return 2 ** (
            -total_path_length
            / len(self.cuts)
            / _average_path_length(self.rows_per_tree)
        )

    def _split(
        self, tree: int, node: int, rows: np.ndarray, rng: np.random.Generator
    ) -> None:
        depth = node.bit_length() - 1
        splittable_features = np.flatnonzero((rows != rows[:1]).any(axis=0))
        if depth == self.height or not len(splittable_features):
            self.path_lengths[tree, node << self.height - depth] = (
                depth + _average_path_length(len(rows))
            )
            return
        feature_weights = self.weights[splittable_features]
        feature = self.features[tree, node] = rng.choice(
            splittable_features, p=feature_weights / feature_weights.sum()
        )
        threshold = self.cuts[tree, node] = rng.uniform(
            rows[:, feature].min(), rows[:, feature].max()
        )
        self._split(tree, 2 * node, rows[rows[:, feature] <= threshold], rng)
        self._split(tree, 2 * node + 1, rows[rows[:, feature] > threshold], rng)


def _average_path_length(num_rows: int) -> float:
    """Return the expected number of splits needed to isolate one row out of ``num_rows``."""
    if num_rows <= 2:
        return max(num_rows - 1, 0)
    return 2 * (math.log(num_rows - 1) + np.euler_gamma) - 2 * (num_rows - 1) / num_rows
