"""A logistic generalised additive model with pairwise interactions.

The log-odds are a sum of lookup tables: one per binned feature and one per selected feature pair
(Lou et al., "Accurate Intelligible Models with Pairwise Interactions", 2013). The tables are fitted
by cyclic boosting of shallow trees, which spreads the effect across correlated features. Each
table is a shape function that can be plotted to show its feature's contribution to the score.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

_MAIN_BINS = 64
_PAIR_BINS = 16
_TREE_DEPTH = 2
_RIDGE = 1.0


@dataclass
class Term:
    """A log-odds lookup ``table`` with one axis per entry in ``features``, binned by ``edges``."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, X: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened lookup table."""
        bins = [
            np.searchsorted(edges, X[:, i])
            for i, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model whose log-odds are the sum of ``intercept`` and ``terms``."""

    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, X: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each row of the feature matrix ``X``."""
        log_odds = np.full(len(X), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(X)]
        return _sigmoid(log_odds)


def fit_additive_model(
    X: np.ndarray,
    labels: np.ndarray,
    n_pairs: int = 6,
    n_rounds: int = 80,
    rate: float = 0.05,
) -> AdditiveModel:
    """Fit the main effects, then the ``n_pairs`` interactions that best explain the residuals.

    Labels must be in [0, 1]. With no training samples, the model always predicts 0.5.
    """
    intercept = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    if not len(labels):
        return AdditiveModel(intercept, ())
    booster = _Booster(X, labels, intercept)
    main_edges, pair_edges = (
        [_bin_edges(column, n) for column in X.T] for n in (_MAIN_BINS, _PAIR_BINS)
    )
    main_terms = [
        _init_term((feature,), main_edges) for feature in range(len(main_edges))
    ]
    booster.boost(main_terms, n_rounds, rate)
    pair_terms = [
        _init_term(pair, pair_edges) for pair in combinations(range(len(pair_edges)), 2)
    ]
    pair_terms = booster.strongest(pair_terms, n_pairs)
    booster.boost(pair_terms, n_rounds, rate)
    return AdditiveModel(intercept, (*main_terms, *pair_terms))


class _Booster:
    """Newton boosting with logistic loss, fitting trees to each term's histograms."""

    def __init__(self, X: np.ndarray, labels: np.ndarray, intercept: float):
        self.rows = np.asfortranarray(X)
        self.labels = labels
        self.log_odds = np.full(len(labels), intercept)

    def boost(self, terms: list[Term], n_rounds: int, rate: float) -> None:
        terms_with_bins = [(term, term.cells(self.rows)) for term in terms]
        for _ in range(n_rounds):
            for term, bin_indices in terms_with_bins:
                step = rate * _fit_tree(*self._histograms(term, bin_indices))
                term.table += step
                self.log_odds += step.ravel()[bin_indices]

    def strongest(self, terms: list[Term], n_terms: int) -> list[Term]:
        def compute_gain(term: Term) -> float:
            residuals, hessians = self._histograms(term, term.cells(self.rows))
            return (residuals * _fit_tree(residuals, hessians)).sum()

        return sorted(terms, key=compute_gain, reverse=True)[:n_terms]

    def _histograms(self, term: Term, bin_indices: np.ndarray) -> list[np.ndarray]:
        probabilities = _sigmoid(self.log_odds)
        gradient_stats = self.labels - probabilities, probabilities * (
            1 - probabilities
        )
        return [
            np.bincount(bin_indices, x, term.table.size).reshape(term.table.shape)
            for x in gradient_stats
        ]


def _fit_tree(residuals: np.ndarray, hessians: np.ndarray) -> np.ndarray:
    """Fit a tree with at most four leaves and return its prediction for each histogram bin."""
    return _split(residuals, hessians, _TREE_DEPTH // residuals.ndim)


def _split(residuals: np.ndarray, hessians: np.ndarray, depth: int) -> np.ndarray:
    """Split on all axes jointly to capture interactions that a single-axis split would miss."""
    if depth == 0 or residuals.size <= 1:
        return np.full(residuals.shape, residuals.sum() / (hessians.sum() + _RIDGE))
    child_sums = zip(_split_sums(residuals), _split_sums(hessians))
    gains = sum(residual**2 / (hessian + _RIDGE) for residual, hessian in child_sums)
    regions = [()]
    for split_bin in np.unravel_index(gains.argmax(), gains.shape):
        regions = [
            (*region, side)
            for region in regions
            for side in (slice(split_bin + 1), slice(split_bin + 1, None))
        ]
    leaf_values = np.empty(residuals.shape)
    for region in regions:
        leaf_values[region] = _split(residuals[region], hessians[region], depth - 1)
    return leaf_values


def _split_sums(histogram: np.ndarray) -> list[np.ndarray]:
    """Compute the sum of each half or quadrant for a candidate split after every bin."""
    child_sums = [histogram]
    for axis in range(histogram.ndim):
        left_sums = [sums.cumsum(axis) for sums in child_sums]
        child_sums = left_sums + [sums.take([-1], axis) - sums for sums in left_sums]
    return child_sums


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Place bin edges at the quantiles and widest gaps, midway between adjacent distinct values."""
    sorted_values = np.sort(values)
    unique_values = sorted_values[np.append(True, np.diff(sorted_values) > 0)]
    midpoints = (unique_values[:-1] + unique_values[1:]) / 2
    quantile_indices = np.searchsorted(
        midpoints, sorted_values[len(sorted_values) * np.arange(n_bins) // n_bins]
    )
    gap_indices = np.argsort(-np.diff(unique_values), kind="stable")[: n_bins // 8]
    return midpoints[
        np.union1d(quantile_indices[quantile_indices < len(midpoints)], gap_indices)
    ]


def _init_term(features: tuple[int, ...], edges: list[np.ndarray]) -> Term:
    term_edges = tuple(edges[feature] for feature in features)
    return Term(
        features,
        term_edges,
        np.zeros([len(axis_edges) + 1 for axis_edges in term_edges]),
    )


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds))
