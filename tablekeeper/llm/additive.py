"""A generalized additive model with pairwise interactions (Lou, Caruana, Gehrke and Hooker, 2013).

A sample's log odds are a sum of lookup table entries: one table per feature and one per selected feature pair.
Each table is a sum of shallow trees, fitted by cyclic gradient boosting over the features or pairs.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np

_MAIN_EFFECT_BINS = 128
_PAIR_BINS = 16
_TREE_DEPTH = 2
# Shrinks the values of leaves with few samples or only high-confidence predictions.
_L2_REGULARIZATION = 1.0


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * log_odds)


@dataclass(frozen=True)
class Term:
    """A lookup ``table`` over one or two ``features``, with one axis per feature and bin edges in ``cuts``."""

    features: tuple[int, ...]
    cuts: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened table."""
        bins = [
            np.searchsorted(edges, samples[:, feature])
            for feature, edges in zip(self.features, self.cuts)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier made up of an intercept and additive terms."""

    intercept: float
    terms: tuple[Term, ...] = ()

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each sample."""
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(samples)]
        return sigmoid(log_odds)


def fit_additive_model(
    samples: np.ndarray,
    labels: np.ndarray,
    num_pairs: int = 8,
    num_rounds: int = 60,
    learning_rate: float = 0.1,
) -> AdditiveModel:
    """Boost the main effects, then the ``num_pairs`` pairwise interactions that best explain the residuals.

    If either class is missing, return an intercept-only model based on the smoothed class ratio.
    """
    intercept = float(np.log((labels.sum() + 1) / ((1 - labels).sum() + 1)))
    if len(np.unique(labels)) < 2:
        return AdditiveModel(intercept)
    log_odds = np.full(len(samples), intercept)

    def build_histograms(term: Term, cell_ids: np.ndarray) -> list[np.ndarray]:
        probs = sigmoid(log_odds)
        gradient_stats = (labels - probs, probs * (1 - probs))
        return [
            np.bincount(cell_ids, values, term.table.size).reshape(term.table.shape)
            for values in gradient_stats
        ]

    def boost(terms: list[Term], fit_tree: Callable) -> None:
        binned = [(term, term.cells(samples)) for term in terms]
        for term, cell_ids in binned * num_rounds:
            step = learning_rate * fit_tree(*build_histograms(term, cell_ids))
            term.table[:] += step
            log_odds[:] += step.ravel()[cell_ids]

    def score_interaction(term: Term) -> float:
        residuals, weights = build_histograms(term, term.cells(samples))
        return (residuals * _fit_quadrant_tree(residuals, weights)).sum()

    main_effects = _init_terms(samples, 1, _MAIN_EFFECT_BINS)
    boost(main_effects, _fit_interval_tree)
    interactions = sorted(
        _init_terms(samples, 2, _PAIR_BINS), key=score_interaction, reverse=True
    )[:num_pairs]
    boost(interactions, _fit_quadrant_tree)
    return AdditiveModel(intercept, (*main_effects, *interactions))


def _init_terms(samples: np.ndarray, size: int, num_bins: int) -> list[Term]:
    """Create a zero-initialized term for each combination of ``size`` features, using quantile bins."""
    bin_edges = [_compute_bin_edges(values, num_bins) for values in samples.T]
    return [
        Term(
            features,
            tuple(bin_edges[i] for i in features),
            np.zeros([len(bin_edges[i]) + 1 for i in features]),
        )
        for features in combinations(range(len(bin_edges)), size)
    ]


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Return bin edges at the midpoint between each quantile and the next distinct value."""
    distinct = np.unique(values)
    indices = np.unique(
        np.searchsorted(
            distinct,
            np.quantile(values, np.arange(1, num_bins) / num_bins, method="lower"),
        )
    )
    indices = indices[indices < len(distinct) - 1]
    return (distinct[indices] + distinct[indices + 1]) / 2


def _compute_gain(residuals: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return residuals**2 / (weights + _L2_REGULARIZATION)


def _fit_interval_tree(
    residuals: np.ndarray, weights: np.ndarray, depth: int = _TREE_DEPTH
) -> np.ndarray:
    """Fit a greedy tree on one feature and return the Newton step for each bin."""
    if not depth or len(residuals) == 1:
        return np.full(
            len(residuals), residuals.sum() / (weights.sum() + _L2_REGULARIZATION)
        )
    left = np.cumsum(residuals)[:-1], np.cumsum(weights)[:-1]
    split = (
        np.argmax(
            _compute_gain(*left)
            + _compute_gain(residuals.sum() - left[0], weights.sum() - left[1])
        )
        + 1
    )
    children = slice(split), slice(split, None)
    return np.concatenate(
        [
            _fit_interval_tree(residuals[child], weights[child], depth - 1)
            for child in children
        ]
    )


def _fit_quadrant_tree(residuals: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Find the best joint split of a feature pair and return the Newton step for each cell.

    Choosing the splits sequentially would miss interactions where neither feature has a marginal effect.
    """

    def sum_quadrants(histogram: np.ndarray) -> np.ndarray:
        top_left = histogram.cumsum(axis=0).cumsum(axis=1)
        top, left = top_left[:, -1:], top_left[-1:, :]
        return np.stack(
            [
                top_left,
                top - top_left,
                left - top_left,
                top_left[-1, -1] - top - left + top_left,
            ]
        )

    residual_sums = sum_quadrants(residuals)
    weight_sums = sum_quadrants(weights)
    row, col = np.unravel_index(
        _compute_gain(residual_sums, weight_sums).sum(axis=0).argmax(), residuals.shape
    )
    rows, cols = np.indices(residuals.shape)
    return (residual_sums / (weight_sums + _L2_REGULARIZATION))[
        2 * (rows > row) + (cols > col), row, col
    ]
