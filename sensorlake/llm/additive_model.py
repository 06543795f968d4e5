"""Generalised additive model with pairwise interactions, boosted in NumPy.

Every feature is cut into bins, and the model is one table of values per
feature and per chosen pair of features.  A score adds up one value from each table.  The tables
are learned in cycles: each feature in turn gets a shallow tree fitted to what the others
leave unexplained, and only a small part of it is added, so no feature can take the credit of another.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import combinations

import numpy as np


@dataclass
class AdditiveModel:
    intercept: float
    cuts: list[np.ndarray]
    tables: list[np.ndarray]
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    def bins(self, x: np.ndarray) -> np.ndarray:
        """Bin numbers by feature (first axis) and row; a missing value is in the first bin."""
        return np.stack([np.searchsorted(c, np.nan_to_num(x[:, i], nan=-np.inf), "right") for i, c in enumerate(self.cuts)])

    def margin(self, bins: np.ndarray) -> np.ndarray:
        out = np.full(bins.shape[1], self.intercept)
        for table, b in zip(self.tables, bins):
            out += table[b]
        for (i, j), table in zip(self.pairs, self.pair_tables):
            out += table[bins[i], bins[j]]
        return out

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(self.bins(x)), -30, 30)))


def _gain(g: np.ndarray, h: np.ndarray, ridge: float) -> np.ndarray:
    return g**2 / (h + ridge)


def _shallow_tree(g: np.ndarray, h: np.ndarray, ridge: float, leaves: int = 3) -> np.ndarray:
    """Values of a tree with few leaves over ordered bins, from their summed gradients and curvatures."""
    edges = [0, len(g)]
    sum_g, sum_h = np.append(0, np.cumsum(g)), np.append(0, np.cumsum(h))
    while len(edges) <= leaves:
        best = (1e-9, 0)
        for a, b in zip(edges, edges[1:]):
            at = np.arange(a + 1, b)
            if len(at):
                left, right = (sum_g[at] - sum_g[a], sum_h[at] - sum_h[a]), (sum_g[b] - sum_g[at], sum_h[b] - sum_h[at])
                gain = _gain(*left, ridge) + _gain(*right, ridge) - _gain(sum_g[b] - sum_g[a], sum_h[b] - sum_h[a], ridge)
                best = max(best, (float(gain.max()), int(at[gain.argmax()])))
        if not best[1]:
            break
        edges = sorted([*edges, best[1]])
    out = np.zeros(len(g))
    for a, b in zip(edges, edges[1:]):
        out[a:b] = -(sum_g[b] - sum_g[a]) / (sum_h[b] - sum_h[a] + ridge)
    return out


def fit(x: np.ndarray, labels: np.ndarray, bins: int = 32, rounds: int = 150, pairs: int = 5, step: float = 0.1, ridge: float = 1.0) -> AdditiveModel:
    """Fit to 0/1 ``labels``; the ``pairs`` with the most left to explain get tables of their own."""
    rate = (labels.sum() + 0.5) / (len(labels) + 1)
    quantiles = np.linspace(0, 1, bins + 1)[1:-1]
    cuts = [np.unique(np.quantile(c, quantiles)) if len(c) else np.zeros(0) for c in np.nan_to_num(x.T)]
    model = AdditiveModel(float(np.log(rate / (1 - rate))), cuts, [np.zeros(len(c) + 1) for c in cuts])
    binned = model.bins(x)
    margin = model.margin(binned)

    def sums(at: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-margin))
        return np.bincount(at, p - labels, size), np.bincount(at, p * (1 - p), size)

    for _ in range(rounds):
        for table, b in zip(model.tables, binned):
            change = step * _shallow_tree(*sums(b, len(table)), ridge)
            table += change
            margin += change[b]
    left = []
    for i, j in combinations(range(len(cuts)), 2):
        size = (len(cuts[i]) + 1, len(cuts[j]) + 1)
        g, h = (s.reshape(size) for s in sums(binned[i] * size[1] + binned[j], size[0] * size[1]))
        corners = np.cumsum(np.cumsum(g, 0), 1), np.cumsum(np.cumsum(h, 0), 1)
        left.append((float(_gain(*corners, ridge * 10).max()), (i, j)))
    for _, (i, j) in sorted(left, reverse=True)[:pairs]:
        model.pairs.append((i, j))
        model.pair_tables.append(np.zeros((len(cuts[i]) + 1, len(cuts[j]) + 1)))
    for _ in range(rounds // 3):
        for (i, j), table in zip(model.pairs, model.pair_tables):
            g, h = (s.reshape(table.shape) for s in sums(binned[i] * table.shape[1] + binned[j], table.size))
            # One split of the first feature, then a tree over the second on either side.
            upto_g, upto_h = np.cumsum(g.sum(1))[:-1], np.cumsum(h.sum(1))[:-1]
            at = 1 + int(np.argmax(_gain(upto_g, upto_h, ridge) + _gain(g.sum() - upto_g, h.sum() - upto_h, ridge))) if len(upto_g) else 0
            change = np.zeros(table.shape)
            for part in (slice(0, at), slice(at, None)):
                change[part] = step * _shallow_tree(g[part].sum(0), h[part].sum(0), ridge * 10, 2)
            table += change
            margin += change[binned[i], binned[j]]
    return model
