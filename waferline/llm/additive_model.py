"""A generalised additive model with pairwise interactions for binary classification.

The method follows Lou et al., "Accurate Intelligible Models with Pairwise Interactions" (2013).
Features are binned. Cyclic boosting fits a shallow tree to one feature at a time, so each
feature's trees sum to a single lookup table. Two-dimensional tables are then fitted the same way
for the feature pairs that best explain the residuals. A score is a sum of table entries.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

Term = tuple[int, ...]


@dataclass(frozen=True)
class BoostingConfig:
    """Training hyperparameters. `penalty` is an L2 term that shrinks leaves with little support."""

    bins: int = 32
    rounds: int = 100
    pairs: int = 8
    pair_rounds: int = 50
    learning_rate: float = 0.05
    tree_depth: int = 2
    penalty: float = 3.0


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model. `tables` maps one or two feature indices to per-bin log-odds contributions."""

    edges: Sequence[np.ndarray]
    intercept: float
    tables: dict[Term, np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = _bin_features(features, self.edges)
        log_odds = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            log_odds += table[tuple(bins[feature] for feature in term)]
        return _logistic(log_odds)


def fit(
    features: np.ndarray, labels: np.ndarray, config: BoostingConfig = BoostingConfig()
) -> AdditiveModel:
    """Fit a model to a matrix with one row per sample. Single-class labels give a constant model."""
    n_positive = np.count_nonzero(labels)
    intercept = float(np.log((n_positive + 1) / (len(labels) - n_positive + 1)))
    edges = [_bin_edges(column, config.bins) for column in features.T]
    if n_positive in (0, len(labels)):
        return AdditiveModel(edges, intercept, {})

    booster = _Booster(_bin_features(features, edges), edges, labels, intercept, config)
    non_constant = [
        feature for feature, thresholds in enumerate(edges) if len(thresholds)
    ]
    tables = booster.cycle([(feature,) for feature in non_constant], config.rounds)
    tables |= booster.cycle(booster.strongest_pairs(non_constant), config.pair_rounds)
    return AdditiveModel(edges, intercept, tables)


class _Booster:
    """Newton boosting of the log loss, using gradient and Hessian histograms."""

    def __init__(
        self,
        bins: list[np.ndarray],
        edges: Sequence[np.ndarray],
        labels: np.ndarray,
        intercept: float,
        config: BoostingConfig,
    ) -> None:
        self._bins = bins
        self._labels = labels
        self._settings = config
        self._sizes = [len(thresholds) + 1 for thresholds in edges]
        self._log_odds = np.full(len(labels), intercept)

    def cycle(self, terms: Sequence[Term], rounds: int) -> dict[Term, np.ndarray]:
        """Run `rounds` boosting rounds, each adding one shallow tree to every term in turn."""
        cells = {term: self._cells(term) for term in terms}
        tables = {term: np.zeros(self._shape(term)) for term in terms}
        for _ in range(rounds):
            for term in terms:
                histograms = self._histograms(term, cells[term], self._derivatives())
                tree = _grow_tree(
                    histograms, self._settings.tree_depth, self._settings.penalty
                )
                step = self._settings.learning_rate * tree
                tables[term] += step
                self._log_odds += step.ravel()[cells[term]]
        return tables

    def strongest_pairs(self, features: Sequence[int]) -> list[Term]:
        """Return the feature pairs where one split on each feature reduces the loss the most."""
        derivatives = self._derivatives()

        def score_pair(pair: Term) -> float:
            histograms = self._histograms(pair, self._cells(pair), derivatives)
            return _quadrant_gains(histograms, self._settings.penalty).max()

        return sorted(combinations(features, 2), key=score_pair, reverse=True)[
            : self._settings.pairs
        ]

    def _shape(self, term: Term) -> tuple[int, ...]:
        return tuple(self._sizes[feature] for feature in term)

    def _cells(self, term: Term) -> np.ndarray:
        return np.ravel_multi_index(
            [self._bins[feature] for feature in term], self._shape(term)
        )

    def _derivatives(self) -> tuple[np.ndarray, np.ndarray]:
        predicted = _logistic(self._log_odds)
        return self._labels - predicted, predicted * (1 - predicted)

    def _histograms(
        self, term: Term, cells: np.ndarray, derivatives: tuple
    ) -> np.ndarray:
        shape = self._shape(term)
        histograms = [
            np.bincount(cells, values, np.prod(shape)) for values in derivatives
        ]
        return np.reshape(histograms, (2, *shape))


def _grow_tree(histograms: np.ndarray, depth: int, penalty: float) -> np.ndarray:
    """Grow a tree from gradient and Hessian histograms and return each bin's leaf value."""
    gradient, hessian = histograms
    if depth == 0 or gradient.size == 1:
        return np.full(gradient.shape, gradient.sum() / (hessian.sum() + penalty))
    axis, split_bin = _find_best_split(histograms, depth, penalty)
    children = np.split(histograms, [split_bin], axis=axis + 1)
    return np.concatenate(
        [_grow_tree(child, depth - 1, penalty) for child in children], axis=axis
    )


def _find_best_split(
    histograms: np.ndarray, depth: int, penalty: float
) -> tuple[int, int]:
    """Return the feature axis to split on and the first bin of the right child."""
    shape = histograms.shape[1:]
    if depth > 1 and len(shape) == 2 and min(shape) > 1:
        # A pure interaction has no marginal effect in either feature, so look one split ahead.
        return 0, 1 + int(_quadrant_gains(histograms, penalty).max(axis=1).argmax())
    candidates = []
    for axis, size in enumerate(shape):
        if size > 1:
            left_sums = (
                np.moveaxis(histograms, axis + 1, 1)
                .reshape(2, size, -1)
                .sum(axis=2)
                .cumsum(axis=1)
            )
            gains = _gain(left_sums[:, :-1], penalty) + _gain(
                left_sums[:, -1:] - left_sums[:, :-1], penalty
            )
            candidates.append((gains.max(), axis, 1 + int(gains.argmax())))
    return max(candidates)[1:]


def _quadrant_gains(histograms: np.ndarray, penalty: float) -> np.ndarray:
    """Compute the gain of every split of a two-dimensional histogram into four quadrants."""
    cumulative = histograms.cumsum(axis=1).cumsum(axis=2)
    corner = cumulative[:, :-1, :-1]
    total = cumulative[:, -1:, -1:]
    rows = cumulative[:, :-1, -1:]
    columns = cumulative[:, -1:, :-1]
    quadrants = [
        corner,
        rows - corner,
        columns - corner,
        total - rows - columns + corner,
    ]
    return sum(_gain(quadrant, penalty) for quadrant in quadrants)


def _gain(sums: np.ndarray, penalty: float) -> np.ndarray:
    gradient, hessian = sums
    return gradient**2 / (hessian + penalty)


def _bin_edges(values: np.ndarray, max_bins: int) -> np.ndarray:
    """Place bin edges midway between adjacent values, at the quantiles and in the widest gaps."""
    distinct, counts = np.unique(values, return_counts=True)
    midpoints = (distinct[:-1] + distinct[1:]) / 2
    if len(distinct) <= max_bins:
        return midpoints
    gap_indices = np.argsort(-np.diff(distinct), kind="stable")[: max_bins // 8]
    ranks = np.linspace(0, len(values), max_bins - len(gap_indices) + 1)[1:-1]
    quantile_indices = np.searchsorted(np.cumsum(counts), ranks).clip(
        max=len(midpoints) - 1
    )
    return midpoints[np.union1d(gap_indices, quantile_indices)]


def _bin_features(
    features: np.ndarray, edges: Sequence[np.ndarray]
) -> list[np.ndarray]:
    return [
        np.searchsorted(thresholds, column)
        for thresholds, column in zip(edges, features.T, strict=True)
    ]


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-log_odds.clip(min=-700)))
