"""Gradient-boosted trees on histograms, kept as flat arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Forest(NamedTuple):
    """Complete trees: node i has the children 2i + 1 and 2i + 2, the last level the values."""

    feature: np.ndarray  # (trees, inner nodes)
    threshold: np.ndarray  # a row goes right if its feature exceeds this
    value: np.ndarray  # (trees, leaves), in log-odds
    start: float

    def predict(self, rows: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row, all rows walking each tree together."""
        total = np.full(len(rows), self.start)
        at_row = np.arange(len(rows))
        inner = self.feature.shape[1]
        for feature, threshold, value in zip(self.feature, self.threshold, self.value, strict=True):
            node = np.zeros(len(rows), np.int64)
            while inner and len(rows) and node[0] < inner:
                node = 2 * node + 1 + (rows[at_row, feature[node]] > threshold[node])
            total += value[node - inner]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def train(rows: np.ndarray, labels: np.ndarray, trees: int = 60, depth: int = 3, rate: float = 0.2,
          bins: int = 64, ridge: float = 2.0) -> Forest:
    """Fit log-loss. Features are cut at quantiles; each node takes the split that gains most.

    Without rows the forest answers 0.5, with one kind of label nearly that label.
    """
    n, width = rows.shape
    inner, leaves = 2 ** depth - 1, 2 ** depth
    rate_1 = (labels.sum() + 0.5) / (n + 1)
    start = float(np.log(rate_1 / (1 - rate_1)))
    if n == 0 or labels.min() == labels.max():
        return Forest(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, leaves)), start)
    cuts = [np.unique(np.quantile(rows[:, f], np.linspace(0, 1, bins + 1)[1:-1], method="lower")) for f in range(width)]
    binned = np.stack([np.searchsorted(c, rows[:, f], "left") for f, c in enumerate(cuts)], axis=1)
    total = np.full(n, start)
    out = Forest(np.zeros((trees, inner), int), np.full((trees, inner), np.inf), np.zeros((trees, leaves)), start)
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, bend = labels - p, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            best = np.full(count, 1e-6)
            for f, c in enumerate(cuts):
                at = (node - first) * (bins + 1) + binned[:, f]
                g = np.bincount(at, slope, count * (bins + 1)).reshape(count, -1)
                h = np.bincount(at, bend, count * (bins + 1)).reshape(count, -1)
                gl, hl = np.cumsum(g, 1), np.cumsum(h, 1)
                ga, ha = gl[:, -1:], hl[:, -1:]
                gain = gl ** 2 / (hl + ridge) + (ga - gl) ** 2 / (ha - hl + ridge) - ga ** 2 / (ha + ridge)
                gain = gain[:, :len(c)]
                if not len(c):
                    continue
                top = gain.argmax(1)
                better = gain[np.arange(count), top] > best + 1e-9
                best = np.where(better, gain[np.arange(count), top], best)
                spots = first + np.flatnonzero(better)
                out.feature[t, spots] = f
                out.threshold[t, spots] = c[top[better]]
            node = 2 * node + 1 + (rows[np.arange(n), out.feature[t, node]] > out.threshold[t, node])
        leaf = node - inner
        out.value[t] = rate * np.bincount(leaf, slope, leaves) / (np.bincount(leaf, bend, leaves) + ridge)
        total += out.value[t, leaf]
    return out
