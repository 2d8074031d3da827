"""Histogram gradient-boosted trees for a two-class target, in numpy.

Every tree is complete: node ``i`` has children ``2i + 1`` and ``2i + 2``.  All trees
together are three arrays, so scoring steps every row through one tree level at a time.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1.0 / (1.0 + np.exp(-np.clip(x, -35, 35)))


@dataclass(frozen=True)
class Forest:
    """``feature`` and ``threshold`` are (trees, inner nodes), ``leaf`` is (trees, leaves)."""

    feature: np.ndarray
    threshold: np.ndarray
    leaf: np.ndarray
    base: float

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Probability of class 1 for each row of ``x``."""
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        inner = self.feature.shape[1]
        for feature, threshold, leaf in zip(self.feature, self.threshold, self.leaf):
            node = np.zeros(len(x), dtype=np.int64)
            while inner and node[:1].size and node[0] < inner:
                node = 2 * node + 1 + (x[rows, feature[node]] > threshold[node])
            total += leaf[node - inner]
        return sigmoid(total)


def fit(x: np.ndarray, y: np.ndarray, trees: int = 80, depth: int = 4, rate: float = 0.15,
        bins: int = 64, smoothing: float = 1.0, fewest: float = 2.0) -> Forest:
    """Fit by second-order boosting on the log loss.

    Each feature is cut into ``bins`` at its quantiles.  A split needs at least ``fewest``
    rows on both sides.  Without rows the forest is empty and predicts 0.5; with one class
    only, it predicts close to that class.
    """
    inner, leaves = 2 ** depth - 1, 2 ** depth
    share = (y.sum() + 0.5) / (len(y) + 1.0)
    base = float(np.log(share / (1 - share)))
    if not len(y) or y.min() == y.max():
        return Forest(np.zeros((0, inner), int), np.zeros((0, inner)), np.zeros((0, leaves)), base)
    width = x.shape[1]
    cuts = np.quantile(x, np.linspace(0, 1, bins + 1)[1:-1], axis=0, method="lower").T
    codes = np.stack([np.searchsorted(np.unique(c), v, side="left") for c, v in zip(cuts, x.T)], axis=1)
    edges = [np.unique(c) for c in cuts]
    place = codes + np.arange(width) * bins
    margin = np.full(len(y), base)
    features, thresholds, leafs = [], [], []
    for _ in range(trees):
        p = sigmoid(margin)
        gradient, hessian = y - p, np.maximum(p * (1 - p), 1e-6)
        node = np.zeros(len(y), dtype=np.int64)
        feature, threshold = np.zeros(inner, dtype=np.int64), np.full(inner, np.inf)
        for level in range(depth):
            first, many = 2 ** level - 1, 2 ** level
            cell = ((node - first)[:, None] * (width * bins) + place).ravel()
            g, h, n = (np.bincount(cell, weights=None if w is None else np.repeat(w, width),
                                   minlength=many * width * bins).reshape(many, width, bins)
                       for w in (gradient, hessian, None))
            gl, hl, nl = g.cumsum(2), h.cumsum(2), n.cumsum(2)
            gt, ht, nt = gl[:, :1, -1:], hl[:, :1, -1:], nl[:, :1, -1:]
            gain = (gl ** 2 / (hl + smoothing) + (gt - gl) ** 2 / (ht - hl + smoothing)
                    - gt ** 2 / (ht + smoothing))
            gain[(nl < fewest) | (nt - nl < fewest)] = 0
            best = gain.reshape(many, -1).argmax(1)
            for k in range(many):
                f, b = divmod(int(best[k]), bins)
                if gain[k, f, b] > 1e-9 and b < len(edges[f]):
                    feature[first + k], threshold[first + k] = f, edges[f][b]
            node = 2 * node + 1 + (x[np.arange(len(y)), feature[node]] > threshold[node])
        at = node - inner
        leaf = rate * np.bincount(at, gradient, leaves) / (np.bincount(at, hessian, leaves) + smoothing)
        margin += leaf[at]
        features.append(feature)
        thresholds.append(threshold)
        leafs.append(leaf)
    return Forest(np.array(features), np.array(thresholds), np.array(leafs), base)
