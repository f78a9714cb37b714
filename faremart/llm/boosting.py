"""Two gradient-boosted classifiers over binned features, fitted in memory on a bounded sample."""

from dataclasses import dataclass
from itertools import combinations, pairwise

import numpy as np

BINS = 32
# L2 regularization shrinks the values of leaves with few rows or only well-predicted rows.
_L2_PENALTY = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log-odds to probabilities."""
    return 1 / (1 + np.exp(-np.clip(margins, -30, 30)))


def _compute_bin_edges(features: np.ndarray) -> list[np.ndarray]:
    """Compute bin edges for each feature, at midpoints of observed values near its quantiles."""
    edges = []
    for column in features.T:
        values = np.unique(column)
        midpoints = (values[:-1] + values[1:]) / 2
        if len(values) > BINS:
            # Also split at the widest gaps, since a quantile rarely falls between two clusters.
            quantiles = np.quantile(column, np.linspace(0, 1, BINS - 3)[1:-1])
            nearest = np.searchsorted(midpoints, quantiles).clip(max=len(midpoints) - 1)
            midpoints = midpoints[np.union1d(nearest, np.argsort(np.diff(values))[-4:])]
        edges.append(midpoints)
    return edges


def _bin_features(features: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    """Return bin indices with shape (n_features, n_rows)."""
    return np.array(
        [np.searchsorted(*pair) for pair in zip(edges, features.T, strict=True)]
    )


def _prior_log_odds(labels: np.ndarray) -> float:
    return float(np.log((labels.sum() + 0.25) / ((1 - labels).sum() + 0.25)))


def _residuals_and_hessians(labels: np.ndarray, margins: np.ndarray) -> np.ndarray:
    """Return each row's residual (negative gradient) and Hessian for the logistic loss."""
    predicted = sigmoid(margins)
    return np.array([labels - predicted, predicted * (1 - predicted)])


def _histogram(
    flat_bins: np.ndarray, grad_stats: np.ndarray, shape: tuple[int, ...]
) -> np.ndarray:
    size = int(np.prod(shape))
    return np.array(
        [np.bincount(flat_bins, weights, size).reshape(shape) for weights in grad_stats]
    )


def _newton_step(totals: np.ndarray, ridge: float = _L2_PENALTY) -> np.ndarray:
    return totals[0] / (totals[1] + ridge)


def _gain(totals: np.ndarray, ridge: float = _L2_PENALTY) -> np.ndarray:
    return totals[0] * _newton_step(totals, ridge)


def _split_gains(histogram: np.ndarray, ridge: float = _L2_PENALTY) -> np.ndarray:
    """Return the gain from splitting after each bin on the last axis; zero for the final bin."""
    left = histogram.cumsum(axis=-1)
    total = left[..., -1:]
    return _gain(left, ridge) + _gain(total - left, ridge) - _gain(total, ridge)


@dataclass(frozen=True)
class AdditiveModel:
    """Classifier whose log-odds are a sum of lookup tables, each over one or two binned features.

    This is the additive model with pairwise interactions of Lou et al. (2013).
    """

    edges: list[np.ndarray]
    intercept: float
    tables: dict[tuple[int, ...], np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row."""
        bins = _bin_features(features, self.edges)
        margins = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            margins += table[tuple(bins[list(term)])]
        return sigmoid(margins)


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    pairs: int = 8,
    num_rounds: int = 30,
    learning_rate: float = 0.05,
    ridge: float = 10.0,
) -> AdditiveModel:
    """Boost shallow trees on one feature at a time, then on the highest-gain feature pairs.

    Cyclic boosting with a low learning rate spreads the effect across correlated features.
    """
    model = AdditiveModel(_compute_bin_edges(features), _prior_log_odds(labels), {})
    bins = _bin_features(features, model.edges)
    margins = np.full(len(labels), model.intercept)

    def flatten_bins(term: tuple[int, ...]) -> np.ndarray:
        return np.ravel_multi_index(bins[list(term)], (BINS,) * len(term))

    def boost(terms: list[tuple[int, ...]]) -> None:
        flat_bins = {term: flatten_bins(term) for term in terms}
        for term in terms * num_rounds:
            histogram = _histogram(
                flat_bins[term],
                _residuals_and_hessians(labels, margins),
                (BINS,) * len(term),
            )
            tree = learning_rate * (
                _fit_three_leaf_tree if len(term) == 1 else _fit_interaction_tree
            )(histogram, ridge)
            model.tables[term] = model.tables.get(term, 0) + tree
            margins[:] += tree.ravel()[flat_bins[term]]

    boost([(feature,) for feature in range(len(bins))])
    grad_stats = _residuals_and_hessians(labels, margins)

    def score_interaction(pair: tuple[int, ...]) -> float:
        histogram = _histogram(flatten_bins(pair), grad_stats, (BINS, BINS))
        return float((histogram[0] * _fit_interaction_tree(histogram, ridge)).sum())

    boost(
        sorted(combinations(range(len(bins)), 2), key=score_interaction, reverse=True)[
            :pairs
        ]
    )
    return model


def _fit_three_leaf_tree(histogram: np.ndarray, ridge: float) -> np.ndarray:
    """Fit a tree with the two best splits on one feature and return its value for each bin."""
    bounds = {0, BINS}
    for _ in range(2):
        gains = [
            _split_gains(histogram[:, a:b], ridge) for a, b in pairwise(sorted(bounds))
        ]
        bounds.add(int(np.concatenate(gains).argmax()) + 1)
    bounds = sorted(bounds)
    return np.repeat(
        _newton_step(np.add.reduceat(histogram, bounds[:-1], axis=1), ridge),
        np.diff(bounds),
    )


def _fit_interaction_tree(histogram: np.ndarray, ridge: float) -> np.ndarray:
    """Fit the best tree with one split per feature and return its value for each pair of bins."""
    left_both = histogram.cumsum(axis=1).cumsum(axis=2)
    left_a = left_both[:, :, -1:]
    left_b = left_both[:, -1:, :]
    total = left_both[:, -1:, -1:]
    quadrants = np.stack(
        [
            left_both,
            left_a - left_both,
            left_b - left_both,
            total - left_a - left_b + left_both,
        ],
        axis=1,
    )
    row, column = divmod(int(_gain(quadrants, ridge).sum(axis=0).argmax()), BINS)
    quadrant_indices = 2 * (np.arange(BINS) > row)[:, None] + (np.arange(BINS) > column)
    return _newton_step(quadrants[:, :, row, column], ridge)[quadrant_indices]


@dataclass(frozen=True)
class BoostedTrees:
    """Classifier whose log-odds are a sum of full binary trees.

    Each tree stores the split features and thresholds of each level, and its leaf values.
    """

    edges: list[np.ndarray]
    intercept: float
    trees: list[tuple[list[tuple[np.ndarray, np.ndarray]], np.ndarray]]

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Predict the log-odds of label 1 for each row."""
        bins = _bin_features(features, self.edges)
        margins = np.full(len(features), self.intercept)
        for levels, leaf_values in self.trees:
            nodes = np.zeros(len(features), np.int64)
            for level in levels:
                nodes = _route_to_children(nodes, bins, *level)
            margins += leaf_values[nodes]
        return margins


def _route_to_children(
    nodes: np.ndarray,
    bins: np.ndarray,
    split_features: np.ndarray,
    thresholds: np.ndarray,
) -> np.ndarray:
    return 2 * nodes + (
        bins[split_features[nodes], np.arange(len(nodes))] > thresholds[nodes]
    )


def fit_boosted_trees(
    features: np.ndarray,
    labels: np.ndarray,
    num_trees: int = 40,
    depth: int = 5,
    learning_rate: float = 0.4,
) -> BoostedTrees:
    """Fit gradient-boosted trees, growing each level-wise from histograms of the residuals."""
    model = BoostedTrees(_compute_bin_edges(features), _prior_log_odds(labels), [])
    bins = _bin_features(features, model.edges)
    flat_bins = bins + BINS * np.arange(len(bins))[:, None]
    margins = np.full(len(labels), model.intercept)
    for _ in range(num_trees):
        grad_stats = _residuals_and_hessians(labels, margins)
        nodes = np.zeros(len(labels), np.int64)
        levels = []
        tiled_stats = np.tile(grad_stats, len(bins))
        for level in range(depth):
            shape = (2**level, len(bins), BINS)
            histogram = _histogram(
                (flat_bins + nodes * len(bins) * BINS).ravel(), tiled_stats, shape
            )
            levels.append(
                divmod(
                    _split_gains(histogram).reshape(2**level, -1).argmax(axis=1), BINS
                )
            )
            nodes = _route_to_children(nodes, bins, *levels[-1])
        leaf_values = learning_rate * _newton_step(
            _histogram(nodes, grad_stats, (2**depth,))
        )
        margins += leaf_values[nodes]
        model.trees.append((levels, leaf_values))
    return model
