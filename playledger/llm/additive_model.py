"""A generalized additive model with pairwise interactions (Lou, Caruana, Gehrke, Hooker, 2013).

A sample's log-odds are a sum of lookup table entries: one table per feature, indexed by the
feature's bin, and one per selected feature pair. The tables are learned by cyclic boosting: for
each term in turn, a shallow tree is fitted to the residuals over its bins and added to its table.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations, combinations_with_replacement, product

import numpy as np

_BINS, _PAIR_BINS = 48, 8

# L2 regularization added to each leaf's Hessian to shrink updates for leaves with few samples.
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class Term:
    """The lookup table and bin edges for a single feature or a feature pair."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    def cells(self, samples: np.ndarray) -> np.ndarray:
        """Return each sample's index into the flattened lookup table."""
        bins = [
            np.searchsorted(edges, samples[:, i])
            for i, edges in zip(self.features, self.edges)
        ]
        return np.ravel_multi_index(bins, self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    terms: tuple[Term, ...]

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(samples), self.intercept)
        for term in self.terms:
            log_odds += term.table.ravel()[term.cells(samples)]
        return sigmoid(log_odds)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def fit_additive_model(
    samples: np.ndarray,
    labels: np.ndarray,
    pairs: int = 4,
    n_rounds: int = 60,
    learning_rate: float = 0.05,
) -> AdditiveModel:
    """Fit the main effects, then the top ``pairs`` interactions ranked by gain on the residuals.

    With no training samples, the model always predicts 0.5.
    """
    intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    log_odds = np.full(len(labels), intercept)
    features = range(samples.shape[1])

    def boost(learners: list[_TermLearner]) -> list[Term]:
        for _, learner in product(range(n_rounds), learners):
            step = learning_rate * learner.best_tree(labels, log_odds)[1]
            learner.term.table.ravel()[:] += step
            log_odds[:] += step[learner.cells]
        return [learner.term for learner in learners]

    main_effects = boost(
        [_TermLearner(samples, (feature,), _BINS) for feature in features]
    )
    candidates = [
        _TermLearner(samples, pair, _PAIR_BINS) for pair in combinations(features, 2)
    ]
    candidates.sort(key=lambda learner: -learner.best_tree(labels, log_odds)[0])
    return AdditiveModel(intercept, (*main_effects, *boost(candidates[:pairs])))


class _TermLearner:
    """A term and all its candidate trees: two splits on one feature, or one on each of a pair."""

    def __init__(
        self, samples: np.ndarray, features: tuple[int, ...], n_bins: int
    ) -> None:
        edges = tuple(
            _compute_bin_edges(samples[:, feature], n_bins) for feature in features
        )
        shape = [len(feature_edges) + 1 for feature_edges in edges]
        self.term = Term(features, edges, np.zeros(shape))
        self.cells = self.term.cells(samples)

        grid = np.indices(shape).reshape(len(shape), -1)
        splits = (
            np.ndindex(*shape)
            if shape[1:]
            else combinations_with_replacement(grid[0], 2)
        )
        leaves = np.array([(grid[0] > i) + 2 * (grid[-1] > j) for i, j in splits])
        self._in_leaf = (leaves[:, None, :] == np.arange(4)[:, None]).astype(float)

    def best_tree(
        self, labels: np.ndarray, log_odds: np.ndarray
    ) -> tuple[float, np.ndarray]:
        """Return the best tree's gain and its Newton step for each lookup table cell."""
        probs = sigmoid(log_odds)
        n_cells = self.term.table.size
        gradient = self._in_leaf @ np.bincount(self.cells, labels - probs, n_cells)
        hessian = self._in_leaf @ np.bincount(self.cells, probs * (1 - probs), n_cells)
        steps = gradient / (hessian + _L2_PENALTY)
        gains = (steps * gradient).sum(axis=1)
        best_idx = gains.argmax()
        return gains[best_idx], steps[best_idx] @ self._in_leaf[best_idx]


def _compute_bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Return half quantile and half equal-width edges, so some fall between value clusters."""
    if not len(values):
        return values
    fractions = np.linspace(0, 1, n_bins // 2 + 1)[1:-1]
    return np.union1d(
        np.quantile(values, fractions), values.min() + np.ptp(values) * fractions
    )
