"""Gradient-boosted regression trees for a yes-or-no label, small enough to fit in one process."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Trees of one depth, stored level by level: node ``i`` has the children ``2 i + 1`` and ``2 i + 2``."""

    start: float
    feature: np.ndarray
    limit: np.ndarray
    leaf: np.ndarray

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        """The log odds of the label for each row of features."""
        total = np.full(len(rows), self.start)
        number = np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, limit, leaf in zip(self.feature, self.limit, self.leaf, strict=True):
            node = np.zeros(len(rows), dtype=np.int64)
            while len(node) and node[0] < inner:
                node = 2 * node + 1 + (rows[number, feature[node]] > limit[node])
            total += leaf[node - inner]
        return total


def fit(rows: np.ndarray, label: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.2, smooth: float = 1.0) -> BoostedTrees:
    """Trees that lower the logistic loss step by step; each split is the best over all features and bin edges."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, rows.T, strict=True)], axis=1)
    features, inner = rows.shape[1], 2**depth - 1
    share = np.clip(label.mean(), 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    odds = np.full(len(rows), start)
    feature, limit = np.zeros((trees, inner), dtype=np.int64), np.full((trees, inner), np.inf)
    leaf = np.zeros((trees, inner + 1))
    for tree in range(trees):
        chance = 1 / (1 + np.exp(-odds))
        slope, bend = label - chance, chance * (1 - chance)
        node = np.zeros(len(rows), dtype=np.int64)
        for current in range(inner):
            own = np.flatnonzero(node == current)
            best = 1e-6
            if len(own) > 1:
                cells = (binned[own] + np.arange(features) * BINS).ravel()
                g = np.bincount(cells, np.repeat(slope[own], features), features * BINS).reshape(features, BINS).cumsum(axis=1)
                h = np.bincount(cells, np.repeat(bend[own], features), features * BINS).reshape(features, BINS).cumsum(axis=1)
                all_g, all_h = g[:, -1:], h[:, -1:]
                gain = g**2 / (h + smooth) + (all_g - g) ** 2 / (all_h - h + smooth) - all_g**2 / (all_h + smooth)
                at = int(gain.argmax())
                if gain.flat[at] > best and at % BINS < len(edges[at // BINS]):
                    feature[tree, current], limit[tree, current] = at // BINS, edges[at // BINS][at % BINS]
            node[own] = 2 * current + 1 + (rows[own, feature[tree, current]] > limit[tree, current])
        place = node - inner
        leaf[tree] = rate * np.bincount(place, slope, inner + 1) / (np.bincount(place, bend, inner + 1) + smooth)
        odds += leaf[tree][place]
    return BoostedTrees(start, feature, limit, leaf)
