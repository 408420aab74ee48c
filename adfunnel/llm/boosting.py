"""Gradient-boosted classification trees in numpy, small enough to travel inside a task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

BINS = 32


@dataclass(frozen=True)
class BoostedTrees:
    """Complete trees of one depth; node ``k`` has the children ``2k + 1`` and ``2k + 2``."""

    features: np.ndarray  # trees x inner nodes
    cuts: np.ndarray  # trees x inner nodes; larger values go right
    leaves: np.ndarray  # trees x leaves
    base: float

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        rows, out = np.arange(len(x)), np.full(len(x), self.base)
        inner = self.features.shape[1]
        for feature, cut, leaf in zip(self.features, self.cuts, self.leaves, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range((inner + 1).bit_length() - 1):
                node = 2 * node + 1 + (x[rows, feature[node]] > cut[node])
            out += leaf[node - inner]
        return out


def fit(x: np.ndarray, y: np.ndarray, trees: int = 60, depth: int = 4, rate: float = 0.3, ridge: float = 2.0) -> BoostedTrees:
    """Fit by Newton steps on the log-loss, with cuts at up to ``BINS - 1`` quantiles of each feature."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T, strict=True)])
    inner = 2**depth - 1
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    odds = np.full(len(y), base)
    features, cuts = np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf)
    leaves = np.zeros((trees, inner + 1))
    for tree in range(trees):
        p = 1 / (1 + np.exp(-odds))
        slope, curve, node = y - p, p * (1 - p), np.zeros(len(y), np.int64)
        for level in range(depth):
            first, width = 2**level - 1, 2**level
            best = np.full(width, 1e-9)
            chosen = np.zeros(width, np.int64)
            split = np.full(width, BINS)
            for f, bins in enumerate(binned):
                cell = (node - first) * BINS + bins
                s = np.cumsum(np.bincount(cell, slope, width * BINS).reshape(width, BINS), axis=1)
                c = np.cumsum(np.bincount(cell, curve, width * BINS).reshape(width, BINS), axis=1)
                gain = s**2 / (c + ridge) + (s[:, -1:] - s) ** 2 / (c[:, -1:] - c + ridge) - s[:, -1:] ** 2 / (c[:, -1:] + ridge)
                gain[:, len(edges[f]) :] = 0
                at = gain.argmax(axis=1)
                better = gain[np.arange(width), at] > best
                best[better], chosen[better], split[better] = gain[better, at[better]], f, at[better]
            for k in range(width):
                if split[k] < BINS:
                    features[tree, first + k], cuts[tree, first + k] = chosen[k], edges[chosen[k]][split[k]]
            node = 2 * node + 1 + (binned[chosen[node - first], np.arange(len(y))] > split[node - first])
        total = np.bincount(node - inner, slope, inner + 1)
        leaves[tree] = rate * total / (np.bincount(node - inner, curve, inner + 1) + ridge)
        odds += leaves[tree][node - inner]
    return BoostedTrees(features, cuts, leaves, base)
