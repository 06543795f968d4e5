"""Factorization machine over hashed terms, fitted with proximal gradient steps in NumPy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


@dataclass
class FactorizationMachine:
    """Weights of terms and of their pairs: a pair's weight is the product of two short vectors.

    ``bias + sum(w[i]) + sum over pairs(v[i] . v[j])`` over the terms present.
    """

    bias: float
    w: np.ndarray
    v: np.ndarray

    def margin(self, terms: np.ndarray, starts: np.ndarray) -> np.ndarray:
        """One value per row; row ``i`` has the terms from ``starts[i]`` to ``starts[i + 1]``."""
        vectors = self.v[terms]
        total = _sums(vectors, starts)
        pairs = 0.5 * ((total**2).sum(1) - _sums((vectors**2).sum(1), starts))
        return self.bias + _sums(self.w[terms], starts) + pairs

    def probability(self, terms: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.margin(terms, starts), -30, 30)))


def _sums(values: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Sums of row ranges that may be empty."""
    upto = np.zeros((len(values) + 1, *values.shape[1:]))
    np.cumsum(values, axis=0, out=upto[1:])
    return upto[starts[1:]] - upto[starts[:-1]]


def only(terms: np.ndarray, starts: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows without the terms that ``keep`` is false for."""
    kept = keep[terms]
    return terms[kept], np.append(0, np.cumsum(kept))[starts]


def fit(
    terms: np.ndarray,
    starts: np.ndarray,
    labels: np.ndarray,
    size: int,
    factors: int = 4,
    epochs: int = 20,
    batch_rows: int = 256,
    step: float = 0.1,
    sparsity: float = 3e-4,
    positive_weight: float = 2.0,
    seed: int = 7,
) -> FactorizationMachine:
    """Fit to 0/1 ``labels`` with AdaGrad steps.

    After each step every touched weight shrinks towards zero and stops there.
    So terms that do not matter drop out, and a long text does not gather noise from them.
    Rows with label 1 count ``positive_weight`` times, as they are rare and a miss costs more.
    """
    rng = np.random.default_rng(seed)
    n = len(labels)
    weights = np.where(labels == 1, positive_weight, 1.0)
    rate = (labels.sum() + 0.5) / (n + 1)
    model = FactorizationMachine(float(np.log(rate / (1 - rate))), np.zeros(size), rng.normal(0, 0.02, (size, factors)))
    seen_w, seen_v, seen_b = np.full(size, 1e-4), np.full(size, 1e-4), 1e-4
    present = np.bincount(terms, minlength=size)
    model.v[present < 2] = 0
    for _ in range(epochs):
        terms, starts = only(terms, starts, (model.w != 0) | model.v.any(axis=1) | (seen_w == seen_w.min()))
        order = rng.permutation(n)
        for at in range(0, n, batch_rows):
            rows = order[at : at + batch_rows]
            lengths = starts[rows + 1] - starts[rows]
            cuts = np.append(0, np.cumsum(lengths))
            idx = np.repeat(starts[rows] - cuts[:-1], lengths) + np.arange(cuts[-1])
            t = terms[idx]
            vectors = model.v[t]
            total = _sums(vectors, cuts)
            error = (model.probability(t, cuts) - labels[rows]) * weights[rows] / len(rows)
            each = np.repeat(error, lengths)
            used, where = np.unique(t, return_inverse=True)
            grad_w = np.bincount(where, each, len(used))
            grad = each[:, None] * (np.repeat(total, lengths, axis=0) - vectors)
            grad_v = np.stack([np.bincount(where, grad[:, f], len(used)) for f in range(factors)], 1)
            seen_b += error.sum() ** 2
            model.bias -= step * error.sum() / np.sqrt(seen_b)
            seen_w[used] += grad_w**2
            rate_w = step / np.sqrt(seen_w[used])
            w = model.w[used] - rate_w * grad_w
            model.w[used] = np.sign(w) * np.maximum(np.abs(w) - rate_w * sparsity, 0)
            seen_v[used] += (grad_v**2).mean(1)
            rate_v = step / np.sqrt(seen_v[used])
            v = model.v[used] - rate_v[:, None] * grad_v
            norm = np.sqrt((v**2).sum(1))
            model.v[used] = v * np.maximum(1 - rate_v * sparsity / np.maximum(norm, 1e-12), 0)[:, None]
    return model


def fit_selected(terms: np.ndarray, starts: np.ndarray, labels: np.ndarray, size: int) -> FactorizationMachine:
    """Fit with strong shrinkage to find the terms that matter, alone or in pairs, then those alone with little of it.

    One fit cannot do both: little shrinkage lets chance pairs of many thousand terms in, and much of it blunts the weights.
    """
    first = fit(terms, starts, labels, size, epochs=10, sparsity=1e-2)
    keep = (first.w != 0) | (np.linalg.norm(first.v, axis=1) > 0.06)  # beyond where vectors start
    place = np.cumsum(keep) - 1
    terms, starts = only(terms, starts, keep)
    last = fit(place[terms], starts, labels, int(keep.sum()))
    w, v = np.zeros(size), np.zeros((size, last.v.shape[1]))
    w[keep], v[keep] = last.w, last.v
    return FactorizationMachine(last.bias, w, v)
