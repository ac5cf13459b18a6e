"""Isolation forests (Liu, Ting and Zhou, 2008): anomalies take fewer random splits to isolate than normal points."""

from typing import NamedTuple

import numpy as np


def _expected_depth(n: int) -> float:
    """Return the expected number of additional splits needed to isolate one of ``n`` points."""
    return (
        2 * (np.log(n - 1) + np.euler_gamma - (n - 1) / n) if n > 2 else float(n == 2)
    )


class IsolationForest(NamedTuple):
    """Complete binary trees stored one per array row, where node ``i`` has children ``2i`` and ``2i + 1``."""

    features: np.ndarray
    cuts: np.ndarray
    path_lengths: np.ndarray
    usual_length: float = 1.0

    def anomaly_scores(self, points: np.ndarray) -> np.ndarray:
        """Return scores from 0 to 1: 0.5 at the mean training path length, and higher for shorter paths."""
        return 2 ** -(self.mean_path_lengths(points) / self.usual_length)

    def mean_path_lengths(self, points: np.ndarray) -> np.ndarray:
        trees = np.arange(len(self.cuts))
        rows = np.arange(len(points))[:, None]
        nodes = np.ones((len(points), len(trees)), np.int64)
        for _ in range(self.cuts.shape[1].bit_length() - 1):
            nodes = 2 * nodes + (
                points[rows, self.features[trees, nodes]] > self.cuts[trees, nodes]
            )
        return self.path_lengths[trees, nodes].mean(axis=1, dtype=float)


def fit_isolation_forest(
    points: np.ndarray, trees: int, points_per_tree: int, depth: int, seed: int
) -> IsolationForest:
    """Fit each tree on a random subsample of ``points``, which must lie in the unit hypercube.

    Split thresholds are sampled from the node's full bounding box rather than the range of its points. This lets a
    feature with little variance in the training data still isolate outliers.
    """
    rng = np.random.default_rng(seed)
    features = np.zeros((trees, 1 << depth), np.int8)
    thresholds = np.full((trees, 1 << depth), np.inf, np.float32)
    path_lengths = np.zeros((trees, 2 << depth), np.float32)
    for tree in range(trees):
        sample = points[rng.permutation(len(points))[:points_per_tree]]
        stack = [(1, sample, np.zeros(points.shape[1]), np.ones(points.shape[1]))]
        while stack:
            node, node_points, low, high = stack.pop()
            level = node.bit_length() - 1
            if level == depth or len(node_points) <= 1:
                # Thresholds below a leaf are infinite, so every point is routed to its leftmost descendant.
                path_lengths[tree, node << (depth - level)] = level + _expected_depth(
                    len(node_points)
                )
                continue
            feature = features[tree, node] = rng.integers(len(low))
            threshold = thresholds[tree, node] = np.float32(
                rng.uniform(low[feature], high[feature])
            )
            right_mask = node_points[:, feature] > threshold
            feature_mask = np.arange(len(low)) == feature
            stack.append(
                (
                    2 * node,
                    node_points[~right_mask],
                    low,
                    np.where(feature_mask, threshold, high),
                )
            )
            stack.append(
                (
                    2 * node + 1,
                    node_points[right_mask],
                    np.where(feature_mask, threshold, low),
                    high,
                )
            )
    forest = IsolationForest(features, thresholds, path_lengths)
    return (
        forest._replace(usual_length=float(forest.mean_path_lengths(sample).mean()))
        if len(sample) > 1
        else forest
    )
