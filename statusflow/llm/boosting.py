"""Gradient-boosted regression trees for two classes, in numpy."""

from __future__ import annotations

from dataclasses import dataclass, field

import numpy as np


@dataclass
class BoostedTrees:
    """Trees of one depth, stored level by level: node ``i`` has the children ``2i + 1`` and ``2i + 2``."""

    depth: int = 4
    rounds: int = 40
    rate: float = 0.3
    min_weight: float = 1.0
    features: list[np.ndarray] = field(default_factory=list)
    limits: list[np.ndarray] = field(default_factory=list)
    values: list[np.ndarray] = field(default_factory=list)

    def fit(self, x: np.ndarray, y: np.ndarray) -> BoostedTrees:
        """Fit to rows ``x`` and labels ``y`` (0 or 1) by Newton steps on the log-loss."""
        cuts = [np.unique(np.quantile(column, np.linspace(0.02, 0.98, 33))) for column in x.T]
        binned = np.stack([np.searchsorted(c, column) for c, column in zip(cuts, x.T)], axis=1)
        scores = np.zeros(len(x))
        inner = 2**self.depth - 1
        for _ in range(self.rounds):
            p = 1 / (1 + np.exp(-scores))
            gradient, weight = y - p, p * (1 - p)
            feature, limit, cut = np.zeros(inner, int), np.full(inner, np.inf), np.full(inner, 99)
            at = np.zeros(len(x), int)
            for node in range(inner):
                rows = np.flatnonzero(at == node)
                best = 1e-6
                for f in range(x.shape[1]) if len(rows) else ():
                    size = len(cuts[f]) + 1
                    g = np.bincount(binned[rows, f], gradient[rows], size).cumsum()
                    h = np.bincount(binned[rows, f], weight[rows], size).cumsum()
                    gain = g**2 / (h + 1) + (g[-1] - g) ** 2 / (h[-1] - h + 1) - g[-1] ** 2 / (h[-1] + 1)
                    gain[(h < self.min_weight) | (h[-1] - h < self.min_weight)] = 0
                    k = int(gain[:-1].argmax()) if size > 1 else 0
                    if gain[k] > best:
                        best, feature[node], limit[node], cut[node] = gain[k], f, cuts[f][k], k
                at[rows] = 2 * node + 1 + (binned[rows, feature[node]] > cut[node])
            leaf = at - inner
            sums = np.bincount(leaf, gradient, inner + 1), np.bincount(leaf, weight, inner + 1)
            self.features.append(feature)
            self.limits.append(limit)
            self.values.append(self.rate * sums[0] / (sums[1] + 1))
            scores += self.values[-1][leaf]
        return self

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for every row."""
        scores, rows = np.zeros(len(x)), np.arange(len(x))
        for feature, limit, value in zip(self.features, self.limits, self.values):
            at = np.zeros(len(x), int)
            for _ in range(self.depth):
                at = 2 * at + 1 + (x[rows, feature[at]] > limit[at])
            scores += value[at - len(feature)]
        return 1 / (1 + np.exp(-scores))
