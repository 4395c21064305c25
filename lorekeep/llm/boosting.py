"""Gradient-boosted trees and isotonic calibration for small dense feature tables."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

TREES = 60
DEPTH = 3
RATE = 0.2
BINS = 48
LEAST_IN_LEAF = 5
PENALTY = 1.0


class Tree(NamedTuple):
    """A complete binary tree: node k has children 2k+1 and 2k+2; leaves hold values."""

    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray

    def predict(self, x: np.ndarray) -> np.ndarray:
        node = np.zeros(len(x), np.int64)
        for _ in range(DEPTH):
            node = 2 * node + 1 + (x[np.arange(len(x)), self.feature[node]] > self.threshold[node])
        return self.value[node - len(self.feature)]


def _best_split(binned: np.ndarray, gradient: np.ndarray, weight: np.ndarray) -> tuple[int, int] | None:
    """(feature, bin) whose split of the rows gains most, or None if none gains."""
    gain_of = lambda g, h: g * g / (h + PENALTY)
    best, most = None, 1e-9
    for f in range(binned.shape[1]):
        g, h, n = (np.cumsum(np.bincount(binned[:, f], w, BINS + 1)) for w in (gradient, weight, None))
        gain = gain_of(g, h) + gain_of(g[-1] - g, h[-1] - h) - gain_of(g[-1], h[-1])
        gain[(n < LEAST_IN_LEAF) | (n[-1] - n < LEAST_IN_LEAF)] = 0
        if gain.max() > most:
            best, most = (f, int(gain.argmax())), gain.max()
    return best


def _grow(binned: np.ndarray, edges: list[np.ndarray], gradient: np.ndarray, weight: np.ndarray) -> Tree:
    inner = 2**DEPTH - 1
    tree = Tree(np.zeros(inner, np.int64), np.full(inner, np.inf), np.zeros(inner + 1))
    rows = {0: np.arange(len(binned))}
    for node in range(inner):
        own = rows.pop(node)
        split = _best_split(binned[own], gradient[own], weight[own]) if len(own) >= 2 * LEAST_IN_LEAF else None
        right = np.zeros(len(own), bool)
        if split:
            f, at = split
            tree.feature[node], tree.threshold[node] = f, edges[f][at]
            right = binned[own, f] > at
        rows[2 * node + 1], rows[2 * node + 2] = own[~right], own[right]
    for node, own in rows.items():
        tree.value[node - inner] = -gradient[own].sum() / (weight[own].sum() + PENALTY)
    return tree


def boost(x: np.ndarray, y: np.ndarray) -> list[Tree]:
    """Trees whose summed values are the log-odds of ``y`` beyond even odds."""
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, BINS))) for column in x.T]
    binned = np.stack([np.searchsorted(e, column, side="left") for e, column in zip(edges, x.T)], axis=1)
    trees, odds = [], np.zeros(len(x))
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-odds))
        tree = _grow(binned, edges, p - y, p * (1 - p))
        trees.append(tree._replace(value=RATE * tree.value))
        odds += trees[-1].predict(x)
    return trees


def log_odds(trees: list[Tree], x: np.ndarray) -> np.ndarray:
    return sum((tree.predict(x) for tree in trees), np.zeros(len(x)))


def isotonic(score: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Points of the rising step function of ``score`` closest to ``y`` (pool adjacent violators)."""
    blocks: list[list[float]] = []  # mean of y, rows, first score, last score
    for s, value in sorted(zip(score.tolist(), y.tolist())):
        blocks.append([value, 1, s, s])
        while len(blocks) > 1 and (blocks[-2][0] >= blocks[-1][0] or blocks[-2][3] == blocks[-1][2]):
            mean, n, _, last = blocks.pop()
            before = blocks[-1]
            before[0] = (before[0] * before[1] + mean * n) / (before[1] + n)
            before[1] += n
            before[3] = last
    at = np.array([s for b in blocks for s in (b[2], b[3])])
    return at, np.array([b[0] for b in blocks for _ in (0, 1)])
