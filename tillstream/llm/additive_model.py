"""A generalised additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

The log odds are a sum of lookup tables, each indexed by the bins of one or two features. Cyclic boosting updates
each table in turn with a shallow tree fitted to the histogram of the current gradients.
"""

import math
from dataclasses import dataclass
from itertools import combinations

import numpy as np

MAIN_BINS, PAIR_BINS = 64, 12
LEARNING_RATE = 0.05
L2_REGULARIZATION = 2.0
# Add an interaction term only if it reduces the deviance by more than the best of many pairs would by chance.
MIN_PAIR_GAIN = 20.0


@dataclass(frozen=True)
class Term:
    """A lookup table of log odds with one axis per feature. `cuts` holds the left-inclusive bin edges."""

    features: tuple[int, ...]
    cuts: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(
        cls, features: tuple[int, ...], edges_by_feature: list[np.ndarray]
    ) -> "Term":
        bin_edges = tuple(edges_by_feature[feature] for feature in features)
        return cls(
            features, bin_edges, np.zeros([len(edges) + 1 for edges in bin_edges])
        )

    def cells(self, rows: np.ndarray) -> np.ndarray:
        axes = zip(self.features, self.cuts, strict=True)
        return np.ravel_multi_index(
            [np.digitize(rows[:, feature], edges) for feature, edges in axes],
            self.table.shape,
        )


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def log_odds(self, rows: np.ndarray) -> np.ndarray:
        return sum(
            (term.table.take(term.cells(rows)) for term in self.terms),
            np.full(len(rows), self.intercept),
        )

    def probabilities(self, rows: np.ndarray) -> np.ndarray:
        return _logistic(self.log_odds(rows))


def fit_additive_model(
    rows: np.ndarray, labels: np.ndarray, n_rounds: int = 60, max_pairs: int = 6
) -> AdditiveModel:
    """Fit main effects, then the interactions that best explain the residuals. Empty input gives probability 0.5."""
    intercept = math.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5))
    if len(np.unique(labels)) < 2:
        return AdditiveModel(intercept, ())
    log_odds = np.full(len(labels), intercept)
    main_edges, pair_edges = (
        [_cuts(column, n_bins) for column in rows.T]
        for n_bins in (MAIN_BINS, PAIR_BINS)
    )
    main_terms = [
        Term.blank((feature,), main_edges) for feature in range(len(main_edges))
    ]
    _boost(main_terms, rows, labels, log_odds, n_rounds)

    derivatives = _compute_derivatives(labels, log_odds)
    candidates = [
        Term.blank(pair, pair_edges) for pair in combinations(range(len(pair_edges)), 2)
    ]
    gains = np.array(
        [
            _fit_pair_tree(_histogram(term, term.cells(rows), derivatives))[0]
            for term in candidates
        ]
    )
    pair_terms = [
        candidates[i]
        for i in np.argsort(-gains, kind="stable")[:max_pairs]
        if gains[i] > MIN_PAIR_GAIN
    ]
    _boost(pair_terms, rows, labels, log_odds, n_rounds)
    return AdditiveModel(intercept, (*main_terms, *pair_terms))


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)


def _cuts(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Put half the edges at quantiles to resolve dense regions, and space half evenly to separate clusters."""
    fractions = np.linspace(0, 1, n_bins // 2 + 1)[1:-1]
    return np.unique(
        np.concatenate(
            [np.quantile(values, fractions), values.min() + fractions * np.ptp(values)]
        )
    )


def _boost(
    terms: list[Term],
    rows: np.ndarray,
    labels: np.ndarray,
    log_odds: np.ndarray,
    n_rounds: int,
) -> None:
    """Run cyclic boosting, updating the terms' tables and `log_odds` in place."""
    term_cells = [(term, term.cells(rows)) for term in terms]
    for term, cells in term_cells * n_rounds:
        histogram = _histogram(term, cells, _compute_derivatives(labels, log_odds))
        step = LEARNING_RATE * (
            _fit_feature_tree(histogram, 2)
            if len(term.features) == 1
            else _fit_pair_tree(histogram)[1]
        )
        term.table[...] += step
        log_odds += step.take(cells)


def _compute_derivatives(
    labels: np.ndarray, log_odds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and negative Hessian of each row's log likelihood."""
    probabilities = _logistic(log_odds)
    return labels - probabilities, probabilities * (1 - probabilities)


def _histogram(
    term: Term, cells: np.ndarray, derivatives: tuple[np.ndarray, np.ndarray]
) -> np.ndarray:
    return np.stack(
        [
            np.bincount(cells, weights, term.table.size).reshape(term.table.shape)
            for weights in derivatives
        ]
    )


def _leaf_value(sums: np.ndarray) -> np.ndarray:
    return sums[0] / (sums[1] + L2_REGULARIZATION)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _leaf_value(sums)


def _fit_feature_tree(histogram: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy tree on one feature and return the leaf value for each bin."""
    total = histogram.sum(axis=1)
    if depth == 0 or histogram.shape[1] == 1:
        return np.full(histogram.shape[1], _leaf_value(total))
    left = histogram.cumsum(axis=1)[:, :-1]
    gains = _gain(left) + _gain(total[:, None] - left)
    # Splits within a run of empty bins have equal gain, so pick the middle one for the widest margin.
    split = int(np.median(np.flatnonzero(gains == gains.max()))) + 1
    return np.concatenate(
        [
            _fit_feature_tree(histogram[:, :split], depth - 1),
            _fit_feature_tree(histogram[:, split:], depth - 1),
        ]
    )


def _fit_pair_tree(histogram: np.ndarray) -> tuple[float, np.ndarray]:
    """Fit the best tree with one split on each of two features, and return its gain and per-cell leaf values."""
    upper_left = histogram.cumsum(axis=1).cumsum(axis=2)
    upper = upper_left[:, :, -1:]
    left = upper_left[:, -1:, :]
    total = upper_left[:, -1:, -1:]
    quadrants = [
        upper_left,
        upper - upper_left,
        left - upper_left,
        total - upper - left + upper_left,
    ]
    gains = sum(map(_gain, quadrants)) - _gain(total)
    split_row, split_col = np.unravel_index(gains.argmax(), gains.shape)
    leaf_values = np.array(
        [_leaf_value(quadrant[:, split_row, split_col]) for quadrant in quadrants]
    )
    row_indices, col_indices = np.indices(gains.shape)
    return (
        gains[split_row, split_col],
        leaf_values[2 * (row_indices > split_row) + (col_indices > split_col)],
    )
