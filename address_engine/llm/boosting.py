"""Histogram gradient-boosted trees for a yes/no target, in numpy.

Features are cut into at most 64 bins at quantiles of the training rows, and
every split is chosen from sums per bin.  All trees have the same depth and
are stored level by level in flat arrays, so that scoring a batch takes one
step per level and tree, without a branch for each row.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 64


@dataclass(frozen=True)
class Forest:
    """Trees in flat arrays: inner node ``k`` has children ``2k + 1`` and ``2k + 2``."""

    base: float
    feature: np.ndarray  # [tree, inner node]
    threshold: np.ndarray  # [tree, inner node]; larger values go right
    leaf: np.ndarray  # [tree, leaf]

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of the positive class for each row of ``x``."""
        total = np.full(len(x), self.base)
        row, inner = np.arange(len(x)), self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (x[row, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return 1 / (1 + np.exp(-total))


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, ridge: float = 1.0,
        least: int = 10) -> Forest:
    """Boost logistic loss; without both classes the forest has no trees and a constant score."""
    n, k = x.shape
    inner = (1 << depth) - 1
    rate0 = (y.sum() + 1) / (n + 2)
    base = float(np.log(rate0 / (1 - rate0)))
    if len(np.unique(y)) < 2:
        return Forest(base, np.zeros((0, inner), np.int64), np.zeros((0, inner)), np.zeros((0, inner + 1)))
    cuts = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, BINS)[1:-1])) for j in range(k)]
    binned = np.stack([np.searchsorted(c, x[:, j], side="left") for j, c in enumerate(cuts)], axis=1)
    total, out = np.full(n, base), ([], [], [])
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        grad, hess = y - p, p * (1 - p)
        node = np.zeros(n, dtype=np.int64)
        feature, threshold = np.zeros(inner, np.int64), np.full(inner, np.inf)
        for level in range(depth):
            first, width = (1 << level) - 1, 1 << level
            at = node - first
            best, choice = np.full(width, 1e-6), [None] * width
            for j, c in enumerate(cuts):
                if not len(c):
                    continue
                cell = at * BINS + binned[:, j]
                g, h, m = (np.bincount(cell, w, width * BINS).reshape(width, BINS).cumsum(axis=1) for w in (grad, hess, None))
                gl, hl, ml = (v[:, : len(c)] for v in (g, h, m))
                gt, ht, mt = (v[:, -1:] for v in (g, h, m))
                gain = gl**2 / (hl + ridge) + (gt - gl) ** 2 / (ht - hl + ridge) - gt**2 / (ht + ridge)
                gain[(ml < least) | (mt - ml < least)] = 0
                top = gain.argmax(axis=1)
                for q in np.flatnonzero(gain[np.arange(width), top] > best):
                    best[q], choice[q] = gain[q, top[q]], (j, c[top[q]])
            for q, found in enumerate(choice):
                if found:
                    feature[first + q], threshold[first + q] = found
            node = 2 * node + 1 + (x[np.arange(n), feature[node]] > threshold[node])
        at = node - inner
        leaf = rate * np.bincount(at, grad, inner + 1) / (np.bincount(at, hess, inner + 1) + ridge)
        total += leaf[at]
        for where, what in zip(out, (feature, threshold, leaf)):
            where.append(what)
    return Forest(base, *(np.stack(v) for v in out))
