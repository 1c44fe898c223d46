"""Gradient-boosted trees on a small table, scored through flat numpy node arrays."""

from typing import NamedTuple

import numpy as np


class Trees(NamedTuple):
    """Full binary trees, one per row, nodes in level order: node n has children 2n+1 and 2n+2."""

    feature: np.ndarray
    limit: np.ndarray   # a row goes to the second child if its feature exceeds the limit
    value: np.ndarray   # of the leaves below the last level of ``feature``
    start: float

    def probability(self, features: np.ndarray) -> np.ndarray:
        """The chance of the positive class for every row of ``features``; all rows move down a tree at once."""
        total, rows = np.full(len(features), self.start), np.arange(len(features))
        depth = int(np.log2(self.value.shape[1]))
        for feature, limit, value in zip(self.feature, self.limit, self.value, strict=True):
            node = np.zeros(len(features), np.int64)
            for _ in range(depth):
                node = 2 * node + 1 + (features[rows, feature[node]] > limit[node])
            total += value[node - len(feature)]
        return 1 / (1 + np.exp(-total))


def fit(features: np.ndarray, labels: np.ndarray, directions: list[int], n_trees: int = 40, depth: int = 3,
        rate: float = 0.3, bins: int = 32, smoothing: float = 1.0) -> Trees:
    """Boost ``n_trees`` trees on the logistic loss of 0/1 ``labels``.

    ``directions`` holds +1 for a feature that may only raise the result, -1 for one that may
    only lower it, and 0 for a free one. A split against its feature's direction is not taken,
    and the two sides of a constrained split keep to their own side of its middle value further
    down, so the whole model is monotonic. Without both labels it returns their common value.
    """
    share = np.clip(labels.mean() if len(labels) else 1.0, 1e-3, 1 - 1e-3)
    start = float(np.log(share / (1 - share)))
    edges = [np.unique(np.quantile(column, np.linspace(0, 1, bins + 1)[1:-1])) if len(column) else np.zeros(1)
             for column in features.T]
    codes = [np.searchsorted(e, column) for e, column in zip(edges, features.T, strict=True)]
    n_nodes = (1 << depth) - 1
    feature, limit = np.zeros((n_trees, n_nodes), np.int64), np.full((n_trees, n_nodes), np.inf)
    value, total = np.zeros((n_trees, n_nodes + 1)), np.full(len(labels), start)
    for tree in range(n_trees):
        chance = 1 / (1 + np.exp(-total))
        slope, curve = labels - chance, chance * (1 - chance)
        open_nodes = {0: (np.arange(len(labels)), -np.inf, np.inf)}
        for node in range(2 * n_nodes + 1):
            rows, low, high = open_nodes.pop(node)
            if node >= n_nodes:
                step = slope[rows].sum() / (curve[rows].sum() + smoothing)
                value[tree, node - n_nodes] = rate * np.clip(step, low, high)
                total[rows] += value[tree, node - n_nodes]
                continue
            best, middle = 1e-6, None
            for k, direction in enumerate(directions):
                up = np.bincount(codes[k][rows], slope[rows], len(edges[k]) + 1).cumsum()
                down = np.bincount(codes[k][rows], curve[rows], len(edges[k]) + 1).cumsum()
                first = np.clip(up[:-1] / (down[:-1] + smoothing), low, high)
                second = np.clip((up[-1] - up[:-1]) / (down[-1] - down[:-1] + smoothing), low, high)
                gain = first * up[:-1] + second * (up[-1] - up[:-1]) - up[-1] ** 2 / (down[-1] + smoothing)
                gain[direction * (second - first) < 0] = 0
                if len(gain) and gain.max() > best:
                    cut = int(gain.argmax())
                    best, middle = gain[cut], (first[cut] + second[cut]) / 2
                    feature[tree, node], limit[tree, node] = k, edges[k][cut]
            k = feature[tree, node]
            right = features[rows, k] > limit[tree, node]
            bounds = [(low, high), (low, high)]
            if middle is not None and directions[k]:
                bounds = [(low, middle), (middle, high)][::directions[k]]
            open_nodes[2 * node + 1] = (rows[~right], *bounds[0])
            open_nodes[2 * node + 2] = (rows[right], *bounds[1])
    return Trees(feature, limit, value, start)
