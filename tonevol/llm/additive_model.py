"""A logistic additive model with pairwise interactions (Lou et al., 2013).

The log-odds are a sum of lookup tables, one per binned feature and one per selected feature
pair. Tables are learned by cyclic gradient boosting: shallow trees are fitted to the terms in
round-robin order, and each tree is added to its term's table.
"""

from dataclasses import dataclass
from itertools import combinations

import numpy as np


@dataclass(frozen=True)
class AdditiveSettings:
    """Binning and boosting hyperparameters."""

    bins: int = 64
    cycles: int = 80
    pairs: int = 8
    pair_bins: int = 16
    pair_cycles: int = 30
    depth: int = 2
    learning_rate: float = 0.05
    ridge: float = 1.0


@dataclass
class Term:
    """A lookup table of log-odds with one axis for each of its ``features``, binned at ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, rows: np.ndarray) -> np.ndarray:
        """Return each row's index into the flattened table."""
        bins = [
            edges.searchsorted(rows[:, feature])
            for feature, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model consisting of an intercept and additive terms."""

    intercept: float
    terms: list[Term]

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of features."""
        contributions = (term.table.ravel()[term.cells(rows)] for term in self.terms)
        return sigmoid(sum(contributions, np.full(len(rows), self.intercept)))


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return (1 + np.tanh(log_odds / 2)) / 2


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return bin edges near the quantiles, each at the midpoint of two observed values."""
    distinct, counts = np.unique(values, return_counts=True)
    lower_idx = np.unique(
        counts.cumsum().searchsorted(np.arange(1, bins) * len(values) / bins)
    )
    lower_idx = (
        np.unique(np.minimum(lower_idx, len(distinct) - 2))
        if len(distinct) > 1
        else lower_idx[:0]
    )
    return (distinct[lower_idx] + distinct[lower_idx + 1]) / 2


def _initialize_terms(rows: np.ndarray, order: int, bins: int) -> list[Term]:
    edges = [_compute_bin_edges(column, bins) for column in rows.T]
    return [
        Term(
            features,
            tuple(edges[f] for f in features),
            np.zeros([len(edges[f]) + 1 for f in features]),
        )
        for features in combinations(range(len(edges)), order)
    ]


def _fit_interval_tree(
    gradient: np.ndarray, hessian: np.ndarray, depth: int, ridge: float
) -> np.ndarray:
    """Fit a greedy tree to one feature's histograms and return the Newton step for each bin."""
    left_grad = gradient.cumsum()
    left_hess = hessian.cumsum()
    total_grad = left_grad[-1]
    total_hess = left_hess[-1]
    scores = left_grad**2 / (left_hess + ridge) + (total_grad - left_grad) ** 2 / (
        total_hess - left_hess + ridge
    )
    split = scores.argmax() + 1
    if depth == 0 or split == len(gradient):
        return np.full(len(gradient), total_grad / (total_hess + ridge))
    sides = slice(split), slice(split, None)
    return np.concatenate(
        [
            _fit_interval_tree(gradient[side], hessian[side], depth - 1, ridge)
            for side in sides
        ]
    )


def _quadrant_sums(histogram: np.ndarray) -> np.ndarray:
    """Return the four quadrant sums for every pair of split points in a 2D histogram."""
    corner = histogram.cumsum(axis=0).cumsum(axis=1)
    top, left = corner[:, -1:], corner[-1:]
    return np.array(
        [[corner, top - corner], [left - corner, corner[-1, -1] - top - left + corner]]
    )


def _fit_quadrant_tree(
    gradient: np.ndarray, hessian: np.ndarray, ridge: float
) -> np.ndarray:
    """Fit the best tree that splits each feature of a pair once and return each cell's Newton step.

    Both splits are searched jointly, because an interaction may not be visible in either feature alone.
    """
    grad_sums = _quadrant_sums(gradient)
    steps = grad_sums / (_quadrant_sums(hessian) + ridge)
    row, column = np.unravel_index(
        (steps * grad_sums).sum(axis=(0, 1)).argmax(), gradient.shape
    )
    rows, columns = np.indices(gradient.shape)
    return steps[1 * (rows > row), 1 * (columns > column), row, column]


def fit_additive_model(
    rows: np.ndarray,
    labels: np.ndarray,
    settings: AdditiveSettings = AdditiveSettings(),
) -> AdditiveModel:
    """Boost the main effects, then the feature pairs with the highest single-tree gain on the residuals.

    With no training rows, the model always predicts a probability of 0.5.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), intercept)

    def fit_tree(term: Term, cells: np.ndarray) -> tuple[np.ndarray, float]:
        predicted = sigmoid(log_odds)
        gradient, hessian = (
            np.bincount(cells, values, term.table.size).reshape(term.table.shape)
            for values in (labels - predicted, predicted * (1 - predicted))
        )
        if len(term.features) == 1:
            tree = _fit_interval_tree(gradient, hessian, settings.depth, settings.ridge)
        else:
            tree = _fit_quadrant_tree(gradient, hessian, settings.ridge)
        return tree, (tree * gradient).sum()

    def boost_terms(terms: list[Term], cycles: int) -> list[Term]:
        for term, cells in [(term, term.cells(rows)) for term in terms] * cycles:
            step = settings.learning_rate * fit_tree(term, cells)[0]
            term.table += step
            log_odds[:] += step.ravel()[cells]
        return terms

    main_effects = boost_terms(
        _initialize_terms(rows, 1, settings.bins), settings.cycles
    )
    pairs = _initialize_terms(rows, 2, settings.pair_bins)
    pairs.sort(key=lambda term: -fit_tree(term, term.cells(rows))[1])
    return AdditiveModel(
        intercept,
        main_effects + boost_terms(pairs[: settings.pairs], settings.pair_cycles),
    )
