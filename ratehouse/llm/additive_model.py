"""A generalised additive model with pairwise interactions (Lou et al., 2012 and 2013).

The log-odds are a sum of lookup tables: one per binned feature, and one for each of a few feature
pairs, using coarser bins. Training uses cyclic boosting: each table in turn gets a small update
from a shallow tree fitted to the residuals. Each table shows its feature's exact contribution.
"""

from dataclasses import dataclass
from itertools import combinations
from typing import Self

import numpy as np

# L2 regularisation added to each leaf's Hessian to shrink updates for leaves with few samples.
_L2_PENALTY = 0.3


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters.

    A split must reduce the deviance by ``min_gain`` times the current mean squared error. Boosting
    therefore stops early on noisy labels, but continues on small datasets that can be fit exactly.
    """

    rounds: int = 60
    learning_rate: float = 0.1
    min_gain: float = 40.0
    bins: int = 128
    pairs: int = 8
    pair_bins: int = 24


@dataclass(frozen=True)
class Term:
    """A lookup table over one or two features, with the upper bin edges of each."""

    features: tuple[int, ...]
    edges: tuple[np.ndarray, ...]
    table: np.ndarray

    @classmethod
    def blank(cls, features: tuple[int, ...], edges: list[np.ndarray]) -> Self:
        """Create a zero-initialised term, given the bin edges of all features."""
        term_edges = tuple(edges[feature] for feature in features)
        return cls(
            features, term_edges, np.zeros([len(bounds) + 1 for bounds in term_edges])
        )

    def cells(self, values: np.ndarray) -> np.ndarray:
        """Return the flat table index for each row of feature values."""
        bins = map(np.searchsorted, self.edges, values[:, self.features].T)
        return np.ravel_multi_index(tuple(bins), self.table.shape)


@dataclass(frozen=True)
class AdditiveModel:
    """A binary classifier whose intercept and terms sum to the log-odds of the positive class."""

    intercept: float
    terms: tuple[Term, ...]

    @classmethod
    def fit(
        cls,
        values: np.ndarray,
        labels: np.ndarray,
        params: BoostingParams = BoostingParams(),
    ) -> Self:
        """Fit to a feature matrix and labels in [0, 1]. With no rows, every prediction is 0.5."""
        intercept = float(np.log((labels.sum() + 0.5) / ((1 - labels).sum() + 0.5)))
        if not len(labels):
            return cls(intercept, ())
        features = range(values.shape[1])
        logits = np.full(len(labels), intercept)

        edges = [_compute_bin_edges(column, params.bins) for column in values.T]
        main_effects = [Term.blank((feature,), edges) for feature in features]
        _boost(main_effects, values, labels, logits, params)

        # Select the interactions whose best tree has the highest gain on the residuals.
        edges = [_compute_bin_edges(column, params.pair_bins) for column in values.T]
        grad_hess = _compute_gradients_and_hessians(labels, logits)
        interactions = [Term.blank(pair, edges) for pair in combinations(features, 2)]
        interactions.sort(
            key=lambda term: -_fit_interaction_tree(
                _sum_by_cell(grad_hess, term.cells(values), term), 0
            )[1]
        )
        del interactions[params.pairs :]
        _boost(interactions, values, labels, logits, params)
        return cls(
            intercept,
            tuple(term for term in (*main_effects, *interactions) if term.table.any()),
        )

    def predict(self, values: np.ndarray) -> np.ndarray:
        """Return the positive-class probability for each row of feature values."""
        logits = np.full(len(values), self.intercept)
        for term in self.terms:
            logits += term.table.take(term.cells(values))
        return _sigmoid(logits)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _compute_bin_edges(column: np.ndarray, num_bins: int) -> np.ndarray:
    """Return approximately equal-frequency bin edges at midpoints between adjacent values."""
    distinct, counts = np.unique(column, return_counts=True)
    quantile = np.cumsum(counts[:-1]) * num_bins // len(column)
    return ((distinct[:-1] + distinct[1:]) / 2)[np.diff(quantile, prepend=0) > 0]


def _compute_gradients_and_hessians(
    labels: np.ndarray, logits: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradient and negated Hessian of each row's log-likelihood."""
    predicted = _sigmoid(logits)
    return labels - predicted, predicted * (1 - predicted)


def _sum_by_cell(
    grad_hess: tuple[np.ndarray, ...], cells: np.ndarray, term: Term
) -> np.ndarray:
    sums = [np.bincount(cells, weights, term.table.size) for weights in grad_hess]
    return np.reshape(sums, (2, *term.table.shape))


def _boost(
    terms: list[Term],
    values: np.ndarray,
    labels: np.ndarray,
    logits: np.ndarray,
    params: BoostingParams,
) -> None:
    """Update ``terms`` and ``logits`` in place, stopping early when no split has enough gain."""
    cells_by_term = [term.cells(values) for term in terms]
    for _ in range(params.rounds):
        round_gain = 0.0
        for term, cells in zip(terms, cells_by_term):
            fit_tree = (
                _fit_feature_tree if len(term.features) == 1 else _fit_interaction_tree
            )
            grad_hess = _compute_gradients_and_hessians(labels, logits)
            step, gain = fit_tree(
                _sum_by_cell(grad_hess, cells, term),
                params.min_gain * np.mean(grad_hess[0] ** 2),
            )
            if not gain:
                continue
            term.table[...] += params.learning_rate * step
            logits += params.learning_rate * step.take(cells)
            round_gain += gain
        if not round_gain:
            return


def _newton_step(sums: np.ndarray) -> np.ndarray:
    """Return each leaf's Newton step from its gradient and Hessian sums."""
    return sums[0] / (sums[1] + _L2_PENALTY)


def _leaf_gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] * _newton_step(sums)


def _fit_feature_tree(
    sums: np.ndarray, min_gain: float, depth: int = 2
) -> tuple[np.ndarray, float]:
    """Fit a tree over one feature's bins. Return the per-bin steps and the total gain."""
    left = sums.cumsum(axis=1)
    total = sums.sum(axis=1, keepdims=True)
    gains = _leaf_gain(left) + _leaf_gain(total - left) - _leaf_gain(total)
    if not depth or gains[:-1].max(initial=0) <= min_gain:
        return _newton_step(total).repeat(len(gains)), 0.0
    children = np.split(sums, [gains.argmax() + 1], axis=1)
    steps, child_gains = zip(
        *(_fit_feature_tree(child, min_gain, depth - 1) for child in children)
    )
    return np.concatenate(steps), gains.max() + sum(child_gains)


def _fit_interaction_tree(
    sums: np.ndarray, min_gain: float
) -> tuple[np.ndarray, float]:
    """Fit a tree over a feature pair's bins. Return the per-cell steps and the total gain.

    Both splits are chosen jointly, because it is possible that neither has any gain on its own.
    """
    top_left = sums.cumsum(axis=1).cumsum(axis=2)
    top = top_left[:, :, -1:]
    left = top_left[:, -1:, :]
    total = top_left[:, -1:, -1:]
    leaves = [top_left, top - top_left, left - top_left, total - top - left + top_left]
    gains = sum(map(_leaf_gain, leaves)) - _leaf_gain(total)
    if gains.max() <= (len(leaves) - 1) * min_gain:
        return np.zeros(gains.shape), 0.0
    split, (row, column) = np.unravel_index(gains.argmax(), gains.shape), np.indices(
        gains.shape
    )
    steps = np.array([_newton_step(leaf)[split] for leaf in leaves])
    return steps[2 * (row > split[0]) + (column > split[1])], gains.max()
