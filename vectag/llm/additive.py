"""A generalised additive model with pairwise interactions, boosted over binned features."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

BINS = 48
PAIR_BINS = 12


def _leaf(gradient, weight, ridge):
    return gradient / (weight + ridge)


def _split_gain(gradient, weight, axis, ridge):
    """Gain of cutting after each bin along ``axis``, from running sums."""
    left_g, left_w = np.cumsum(gradient, axis), np.cumsum(weight, axis)
    all_g, all_w = left_g.take([-1], axis), left_w.take([-1], axis)
    right_g, right_w = all_g - left_g, all_w - left_w
    return left_g**2 / (left_w + ridge) + right_g**2 / (right_w + ridge) - all_g**2 / (all_w + ridge)


def _tree(gradient: np.ndarray, weight: np.ndarray, ridge: float, leaves: int = 3) -> np.ndarray:
    """Leaf values per bin of a shallow regression tree over one binned feature."""
    parts = [(0, len(gradient))]
    while len(parts) < leaves:
        best = max(((gain[k := int(np.argmax(gain))], a, a + k + 1, b) for a, b in parts if b - a > 1
                    for gain in [_split_gain(gradient[a:b], weight[a:b], 0, ridge)[:-1]]), default=(0,))
        if best[0] <= 1e-9:
            break
        _, a, cut, b = best
        parts[parts.index((a, b))] = (a, cut)
        parts.append((cut, b))
    values = np.empty(len(gradient))
    for a, b in parts:
        values[a:b] = _leaf(gradient[a:b].sum(), weight[a:b].sum(), ridge)
    return values


def _pair_tree(gradient: np.ndarray, weight: np.ndarray, ridge: float) -> tuple[np.ndarray, float]:
    """Leaf values of the best tree that cuts the first feature once and each side by the second."""
    def sides(table):
        upper = np.cumsum(table, axis=0)
        return upper[:-1], upper[-1:] - upper[:-1]

    (g_low, g_high), (w_low, w_high) = sides(gradient), sides(weight)
    gains = [_split_gain(g, w, 1, ridge)[:, :-1] for g, w in ((g_low, w_low), (g_high, w_high))]
    row = int(np.argmax(gains[0].max(1) + gains[1].max(1)))
    values = np.empty(gradient.shape)
    for part, gain in zip((slice(0, row + 1), slice(row + 1, None)), gains):
        cut = int(np.argmax(gain[row])) + 1
        for columns in (slice(0, cut), slice(cut, None)):
            values[part, columns] = _leaf(gradient[part, columns].sum(), weight[part, columns].sum(), ridge)
    return values, float(gains[0][row].max() + gains[1][row].max())


@dataclass
class AdditiveModel:
    """Lookup tables per feature and per pair of features; their sum is the log-odds of label 1."""

    intercept: float
    edges: list[np.ndarray]
    tables: list[np.ndarray]
    pair_edges: list[np.ndarray]
    pairs: dict[tuple[int, int], np.ndarray]

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for rows of features: one table lookup per feature and pair."""
        total = np.full(len(features), self.intercept)
        for column, edges, table in zip(features.T, self.edges, self.tables):
            total += table[np.searchsorted(edges, column, side="right")]
        for (a, b), table in self.pairs.items():
            total += table[tuple(np.searchsorted(self.pair_edges[f], features[:, f], side="right") for f in (a, b))]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def _cut_points(column: np.ndarray, bins: int) -> np.ndarray:
    return np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1]))


def fit_additive(features: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.15,
                 n_pairs: int = 6, ridge: float = 2.0) -> AdditiveModel:
    """Boost shallow trees in turn over the features, then over the pairs that explain most of the rest.

    Each round visits every feature and adds a small tree, fitted to what is still unexplained, to
    that feature's table, so no feature takes credit early for what others explain as well. Without
    rows, every score is one half.
    """
    if not len(labels):
        return AdditiveModel(0.0, [], [], [], {})
    n_features = features.shape[1]
    edges = [_cut_points(c, BINS) for c in features.T]
    pair_edges = [_cut_points(c, PAIR_BINS) for c in features.T]
    bins = [np.searchsorted(e, c, side="right") for e, c in zip(edges, features.T)]
    coarse = [np.searchsorted(e, c, side="right") for e, c in zip(pair_edges, features.T)]
    tables = [np.zeros(len(e) + 1) for e in edges]
    share = (labels.sum() + 0.5) / (len(labels) + 1)
    intercept = float(np.log(share / (1 - share)))
    total = np.full(len(labels), intercept)

    def gradients():
        p = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        return labels - p, np.maximum(p * (1 - p), 1e-6)

    for _ in range(rounds):
        for f in range(n_features):
            g, w = gradients()
            size = len(tables[f])
            step = rate * _tree(np.bincount(bins[f], g, size), np.bincount(bins[f], w, size), ridge)
            tables[f] += step
            total += step[bins[f]]

    def pair_step(a, b):
        g, w = gradients()
        shape = len(pair_edges[a]) + 1, len(pair_edges[b]) + 1
        cell = coarse[a] * shape[1] + coarse[b]
        sums = [np.bincount(cell, v, shape[0] * shape[1]).reshape(shape) for v in (g, w)]
        return *_pair_tree(*sums, ridge), cell

    usable = [f for f in range(n_features) if len(pair_edges[f])]
    gains = sorted(((pair_step(a, b)[1], a, b) for a, b in combinations(usable, 2)), reverse=True)
    pairs = {(a, b): np.zeros((len(pair_edges[a]) + 1, len(pair_edges[b]) + 1)) for _, a, b in gains[:n_pairs]}
    for _ in range(rounds // 3):
        for pair, table in pairs.items():
            step, _, cell = pair_step(*pair)
            table += rate * step
            total += rate * step.ravel()[cell]
    return AdditiveModel(intercept, edges, tables, pair_edges, pairs)
