"""Gradient-boosted trees over small integer features, fitted to counted feature rows."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Trees of (feature, limit, node below or at the limit, node above) with leaf values; the score is a probability."""

    base: float
    trees: list = field(default_factory=list)

    def score(self, rows: np.ndarray) -> np.ndarray:
        total = np.full(len(rows), self.base)
        for tree in self.trees:
            total += _values(tree, rows)
        return 1 / (1 + np.exp(-total))


def _values(node, rows: np.ndarray) -> np.ndarray:
    if not isinstance(node, tuple):
        return np.full(len(rows), node)
    feature, limit, low, high = node
    return np.where(rows[:, feature] > limit, _values(high, rows), _values(low, rows))


def _grow(rows: np.ndarray, gradient: np.ndarray, weight: np.ndarray, depth: int, rate: float, smooth: float):
    def gain(g, w):
        return g * g / (w + smooth)

    g, w = gradient.sum(), weight.sum()
    best = (1e-6, 0, 0)
    for f in range(rows.shape[1]) if depth else ():
        values = rows[:, f]
        size = int(values.max()) + 1
        gs, ws = np.bincount(values, gradient, size).cumsum()[:-1], np.bincount(values, weight, size).cumsum()[:-1]
        if len(gs):
            better = gain(gs, ws) + gain(g - gs, w - ws) - gain(g, w)
            at = int(better.argmax())
            best = max(best, (float(better[at]), f, at))
    if best[0] <= 1e-6:
        return float(rate * g / (w + smooth))
    _, f, limit = best
    high = rows[:, f] > limit
    return f, limit, *(_grow(rows[x], gradient[x], weight[x], depth - 1, rate, smooth) for x in (~high, high))


def fit_trees(rows: np.ndarray, positive: np.ndarray, total: np.ndarray, trees: int = 40, depth: int = 3,
              rate: float = 0.3, smooth: float = 1.0) -> BoostedTrees:
    """Fit to distinct feature rows (non-negative integers), each seen `total` times, `positive` of them positive."""
    share = np.clip(positive.sum() / max(total.sum(), 1), 1e-4, 1 - 1e-4)
    model = BoostedTrees(float(np.log(share / (1 - share))))
    for _ in range(trees if len(rows) else 0):
        p = model.score(rows)
        model.trees.append(_grow(rows, positive - total * p, total * p * (1 - p), depth, rate, smooth))
    return model
