"""Isolation forest: rows that random splits set apart quickly are unlike the rest."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

TREES = 200
TREE_ROWS = 256
#: Rows walked down all trees at once.
_ROWS = 2_000


def mean_path(n: np.ndarray) -> np.ndarray:
    """Mean depth at which random splits single out one of ``n`` rows; zero for fewer than two."""
    n = np.asarray(n, np.float64)
    return np.where(n > 1, 2 * (np.log(np.maximum(n - 1, 1)) + np.euler_gamma) - 2 * (n - 1) / np.maximum(n, 1), 0)


@dataclass
class IsolationForest:
    """Trees as arrays: the children of node ``i`` are ``2 i + 1`` and ``2 i + 2``.

    A node sends a row right if its ``feature`` exceeds ``split``.  Below a leaf everything
    goes left, and ``path`` holds the leaf's path length at whichever node a row ends.
    """

    feature: np.ndarray
    split: np.ndarray
    path: np.ndarray
    usual: float

    def anomaly(self, x: np.ndarray) -> np.ndarray:
        """From 0 to 1 for each row; the mean path length of ordinary rows gives one half, shorter paths more."""
        out = np.zeros(len(x))
        tree = np.arange(len(self.feature))
        depth = self.feature.shape[1].bit_length()
        for at in range(0, len(x), _ROWS):
            part = x[at : at + _ROWS]
            row = np.arange(len(part))[:, None]
            node = np.zeros((len(part), len(tree)), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (part[row, self.feature[tree, node]] > self.split[tree, node])
            out[at : at + _ROWS] = 2 ** -(self.path[tree, node].mean(axis=1) / self.usual)
        return out


def grow(x: np.ndarray, trees: int = TREES, tree_rows: int = TREE_ROWS, seed: int = 5) -> IsolationForest:
    """Each tree splits its own few rows of ``x`` at random places of random features.

    A tree ends at the depth that halving its rows would need.
    """
    rng = np.random.default_rng(seed)
    size = min(tree_rows, len(x))
    depth = max(1, int(np.ceil(np.log2(max(size, 2)))))
    inner = (1 << depth) - 1
    feature = np.zeros((trees, inner), np.int64)
    split = np.full((trees, inner), np.inf)
    path = np.zeros((trees, (2 << depth) - 1))
    for t in range(trees):
        rows = {0: x[rng.choice(len(x), size, replace=False)]}
        for node in range(2 * inner + 1):
            here = rows.pop(node, None)
            if here is None:
                continue
            level = (node + 1).bit_length() - 1
            low, high = here.min(axis=0), here.max(axis=0)
            varied = np.flatnonzero(high > low)
            if level == depth or not len(varied):
                # The leaf's length also stands at the node where falling left from it ends.
                while node < inner:
                    node = 2 * node + 1
                path[t, node] = level + mean_path(len(here))
                continue
            f = rng.choice(varied)
            feature[t, node] = f
            split[t, node] = rng.uniform(low[f], high[f])
            right = here[:, f] > split[t, node]
            rows[2 * node + 1], rows[2 * node + 2] = here[~right], here[right]
    return IsolationForest(feature, split, path, float(max(mean_path(size), 1)))
