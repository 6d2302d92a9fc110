"""A small boosted-tree classifier: fitted on a bounded sample, applied to arrays inside tasks."""

from dataclasses import dataclass

import numpy as np

BINS = 64
LEAF_PENALTY = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row of each array, with their nodes in breadth-first order."""

    prior_margin: float
    features: np.ndarray
    cuts: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        inputs: np.ndarray,
        labels: np.ndarray,
        rounds: int = 80,
        depth: int = 3,
        rate: float = 0.25,
        feature_share: float = 0.6,
    ) -> "BoostedTrees":
        """Minimise logistic loss by Newton steps. Without rows, every margin is 0."""
        edges = np.array([_bin_edges(column) for column in inputs.T])
        bins = np.column_stack(
            [np.searchsorted(*pair) for pair in zip(edges, inputs.T)]
        )
        prior = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        margins = np.full(len(labels), prior)
        random = np.random.default_rng(0)
        trees = []
        for _ in range(rounds):
            chances = sigmoid(margins)
            drawn = random.permutation(len(edges))[
                : max(round(feature_share * len(edges)), 1)
            ]
            features, splits, values, reached = _fit_tree(
                bins[:, drawn], labels - chances, chances * (1 - chances), depth
            )
            margins += rate * values[reached]
            trees.append(
                (drawn[features], edges[drawn[features], splits], rate * values)
            )
        return cls(prior, *map(np.array, zip(*trees)))

    def margins(self, inputs: np.ndarray) -> np.ndarray:
        """The log odds of label 1 for each row."""
        trees = np.arange(len(self.cuts))
        inner_nodes = self.cuts.shape[1]
        nodes = np.zeros((len(inputs), len(trees)), np.intp)
        for _ in range(inner_nodes.bit_length()):
            values = np.take_along_axis(inputs, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.cuts[trees, nodes])
        return self.prior_margin + self.leaves[trees, nodes - inner_nodes].sum(axis=1)


def _bin_edges(column: np.ndarray) -> np.ndarray:
    """Cuts halfway between observed values. The last is infinite and stands for "no split"."""
    values = np.unique(column)
    middles = (values[1:] + values[:-1]) / 2
    if len(middles) >= BINS:
        widest = np.argsort(-np.diff(values), kind="stable")[: BINS // 4]
        spread = np.linspace(0, len(middles) - 1, BINS - 1 - len(widest)).astype(int)
        middles = middles[np.union1d(widest, spread)]
    return np.concatenate([middles, np.full(BINS - len(middles), np.inf)])


def _fit_tree(
    bins: np.ndarray, residuals: np.ndarray, weights: np.ndarray, depth: int
) -> tuple:
    """One tree: each node's feature and last left bin, the leaf values, and each row's leaf."""
    count, width = bins.shape
    nodes, features, splits = np.zeros(count, np.intp), [], []
    for level in range(depth):
        cells = ((nodes[:, None] * width + np.arange(width)) * BINS + bins).ravel()
        residual, weight = (
            np.bincount(cells, np.repeat(values, width), (width * BINS) << level)
            .reshape(-1, width, BINS)
            .cumsum(axis=2)
            for values in (residuals, weights)
        )
        left = residual**2 / (weight + LEAF_PENALTY)
        right = (residual[..., -1:] - residual) ** 2 / (
            weight[..., -1:] - weight + LEAF_PENALTY
        )
        feature, split = np.divmod(
            (left + right).reshape(1 << level, -1).argmax(axis=1), BINS
        )
        nodes = 2 * nodes + (bins[np.arange(count), feature[nodes]] > split[nodes])
        features.append(feature)
        splits.append(split)
    sums, totals = (
        np.bincount(nodes, values, 1 << depth) for values in (residuals, weights)
    )
    return (
        np.concatenate(features),
        np.concatenate(splits),
        sums / (totals + LEAF_PENALTY),
        nodes,
    )
