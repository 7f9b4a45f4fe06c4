"""Gradient-boosted trees for yes-or-no labels, fitted on a bounded table of features."""

from __future__ import annotations

import numpy as np


class BoostedTrees:
    """Logistic boosting with shallow trees whose cuts lie at quantiles of the training values.

    Without rows, or with one label only, the score is that label's share.
    """

    def __init__(self, rounds: int = 40, depth: int = 3, rate: float = 0.3, cuts: int = 24, ridge: float = 1.0) -> None:
        self.rounds, self.depth, self.rate, self.cuts, self.ridge = rounds, depth, rate, cuts, ridge
        self.start, self.trees = 0.0, []

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        share = np.clip(y.mean() if len(y) else 0.0, 1e-6, 1 - 1e-6)
        self.start = float(np.log(share / (1 - share)))
        edges = [np.unique(np.quantile(column, np.linspace(0, 1, self.cuts + 1)[1:-1])) for column in x.T] if len(x) else []
        score = np.full(len(y), self.start)
        for _ in range(self.rounds if 0 < y.sum() < len(y) else 0):
            p = 1 / (1 + np.exp(-score))
            tree = self._grow(x, y - p, p * (1 - p), edges, self.depth)
            self.trees.append(tree)
            score += self._leaf(tree, x)
        return self

    def _grow(self, x: np.ndarray, slope: np.ndarray, weight: np.ndarray, edges: list, depth: int) -> tuple | float:
        """(feature, cut, below or at, above), or a leaf's value."""
        gain = lambda g, h: g * g / (h + self.ridge)
        total, best = gain(slope.sum(), weight.sum()), (1e-6, None, None)
        for feature, cuts in enumerate(edges if depth and len(x) > 1 else []):
            slot = np.searchsorted(cuts, x[:, feature])
            g = np.bincount(slot, slope, len(cuts) + 1).cumsum()
            h = np.bincount(slot, weight, len(cuts) + 1).cumsum()
            gains = (gain(g, h) + gain(g[-1] - g, h[-1] - h) - total)[:-1]
            if len(gains) and gains.max() > best[0]:
                best = (gains.max(), feature, cuts[gains.argmax()])
        if best[1] is None:
            return float(self.rate * slope.sum() / (weight.sum() + self.ridge))
        low = x[:, best[1]] <= best[2]
        return (best[1], best[2], *(self._grow(x[part], slope[part], weight[part], edges, depth - 1) for part in (low, ~low)))

    def _leaf(self, tree: tuple | float, x: np.ndarray) -> np.ndarray:
        if not isinstance(tree, tuple):
            return np.full(len(x), tree)
        feature, cut, low, high = tree
        return np.where(x[:, feature] <= cut, self._leaf(low, x), self._leaf(high, x))

    def predict(self, x: np.ndarray) -> np.ndarray:
        """The probability of a yes for each row."""
        return 1 / (1 + np.exp(-(self.start + sum((self._leaf(t, x) for t in self.trees), np.zeros(len(x))))))
