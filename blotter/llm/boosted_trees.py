"""Gradient-boosted trees for two classes, in numpy: full trees of a fixed depth."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

DEPTH, TREES, RATE, BINS = 4, 40, 0.3, 32


class Forest(NamedTuple):
    """Trees in heap order: inner nodes ask feature > limit, leaves hold log-odds."""

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray


def fit(x: np.ndarray, y: np.ndarray, trees: int = TREES, depth: int = DEPTH) -> Forest:
    """Boost trees on the logistic loss; splits are sought at quantiles of each feature."""
    n, width = x.shape
    limits = np.stack([np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1]) for f in range(width)])
    binned = np.stack([np.searchsorted(limits[f], x[:, f], side="left") for f in range(width)])
    inner = 2 ** depth - 1
    found = Forest(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf), np.zeros((trees, inner + 1)))
    margin = np.zeros(n)
    for k in range(trees):
        p = 1 / (1 + np.exp(-margin))
        slope, bend = p - y, p * (1 - p)
        node = np.zeros(n, np.int64)
        for level in range(depth):
            first, count = 2 ** level - 1, 2 ** level
            best = np.full(count, 1e-6)
            for f in range(width):
                cell = (node - first) * BINS + binned[f]
                g, h = (np.bincount(cell, v, count * BINS).reshape(count, BINS).cumsum(1) for v in (slope, bend))
                rest_g, rest_h = g[:, -1:] - g, h[:, -1:] - h
                gain = (g ** 2 / (h + 1) + rest_g ** 2 / (rest_h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1))[:, :-1]
                at = gain.argmax(1)
                better = np.flatnonzero(gain[np.arange(count), at] > best)
                best[better] = gain[better, at[better]]
                found.features[k, first + better] = f
                found.limits[k, first + better] = limits[f, at[better]]
            node = 2 * node + 1 + (x[np.arange(n), found.features[k, node]] > found.limits[k, node])
        leaf = node - inner
        total_g, total_h = np.bincount(leaf, slope, inner + 1), np.bincount(leaf, bend, inner + 1)
        found.leaves[k] = -RATE * total_g / (total_h + 1)
        margin += found.leaves[k, leaf]
    return found


def log_odds(forest: Forest, x: np.ndarray) -> np.ndarray:
    """Log-odds of class 1 for each row."""
    inner, rows, total = forest.features.shape[1], np.arange(len(x)), np.zeros(len(x))
    for features, limits, leaves in zip(*forest):
        node = np.zeros(len(x), np.int64)
        while inner and len(node) and node[0] < inner:
            node = 2 * node + 1 + (x[rows, features[node]] > limits[node])
        total += leaves[node - inner]
    return total
