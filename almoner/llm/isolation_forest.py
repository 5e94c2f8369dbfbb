"""Isolation forest (Liu, Ting and Zhou, 2008): outliers take fewer random splits to isolate than inliers."""

import math
from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class IsolationForest:
    """Complete binary trees in arrays indexed by tree and node. Node ``i`` has children ``2i`` and ``2i + 1``.

    An unsplit node routes every point to its left child, so all paths end on the last level.
    """

    feature: np.ndarray
    split: np.ndarray
    path_length: np.ndarray
    usual_length: float

    @classmethod
    def grow(
        cls, points: np.ndarray, tree_count: int, points_per_tree: int, seed: int
    ) -> "IsolationForest":
        rng = np.random.default_rng(seed)
        sample_size = min(points_per_tree, len(points))
        height = math.ceil(math.log2(max(sample_size, 2)))
        shape = (tree_count, 2 << height)
        forest = cls(
            np.zeros(shape, int),
            np.full(shape, np.inf),
            np.zeros(shape),
            _expected_path_length(sample_size),
        )
        for tree in range(tree_count):
            forest._grow_node(
                tree,
                1,
                points[rng.choice(len(points), sample_size, replace=False)],
                rng,
            )
        return forest

    @property
    def height(self) -> int:
        return self.split.shape[1].bit_length() - 2

    def scores(self, points: np.ndarray) -> np.ndarray:
        """Return anomaly scores from 0 to 1: up to about 0.5 for inliers, and approaching 1 for outliers."""
        if not self.usual_length:
            return np.full(len(points), 0.5)
        row_indices = np.arange(len(points))
        total_length = np.zeros(len(points))
        for feature, split, path_length in zip(
            self.feature, self.split, self.path_length
        ):
            nodes = np.ones(len(points), int)
            for _ in range(self.height):
                nodes = 2 * nodes + (points[row_indices, feature[nodes]] > split[nodes])
            total_length += path_length[nodes]
        return 2 ** (-total_length / len(self.split) / self.usual_length)

    def _grow_node(
        self, tree: int, node: int, points: np.ndarray, rng: np.random.Generator
    ) -> None:
        depth = node.bit_length() - 1
        candidate_features = (
            np.flatnonzero(np.ptp(points, axis=0))
            if len(points) and depth < self.height
            else []
        )
        if not len(candidate_features):
            self.path_length[tree, node << (self.height - depth)] = (
                depth + _expected_path_length(len(points))
            )
            return
        self.feature[tree, node] = feature = rng.choice(candidate_features)
        self.split[tree, node] = split = rng.uniform(
            points[:, feature].min(), points[:, feature].max()
        )
        self._grow_node(tree, 2 * node, points[points[:, feature] <= split], rng)
        self._grow_node(tree, 2 * node + 1, points[points[:, feature] > split], rng)


def _expected_path_length(sample_size: int) -> float:
    """Return the expected number of random splits needed to isolate one of ``sample_size`` points."""
    return 2 * sum(1 / count for count in range(2, sample_size + 1))
