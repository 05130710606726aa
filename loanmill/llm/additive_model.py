"""A generalised additive model with pairwise interactions.

Based on Lou, Caruana, Gehrke and Hooker, "Accurate Intelligible Models with Pairwise Interactions"
(2013). The log-odds of a row are a sum of lookup table entries: one table per feature, indexed by
the feature's bin, and one per selected feature pair. The tables can be inspected and plotted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np

from loanmill.llm.arrays import sigmoid

Features = Mapping[str, np.ndarray]
Term = tuple[str, ...]

# L2 regularisation on leaf values.
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters."""

    bins: int = 64
    depth: int = 2
    learning_rate: float = 0.1
    cycles: int = 30
    pairs: int = 8


@dataclass(frozen=True)
class AdditiveModel:
    intercept: float
    cuts: dict[str, np.ndarray]
    tables: dict[Term, np.ndarray]

    @classmethod
    def fit(
        cls,
        features: Features,
        labels: np.ndarray,
        params: BoostingParams = BoostingParams(),
    ) -> AdditiveModel:
        """Fit the main effects, then the pairwise interactions that best explain the residuals.

        A model fitted on an empty training set always predicts 0.5.
        """
        intercept = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
        edges = {
            name: _compute_bin_edges(values, params.bins)
            for name, values in features.items()
        }
        model = cls(intercept, edges, {})
        booster = _Booster(model, model._bins(features), labels, params)
        booster.cycle([(name,) for name in features])
        ranked_pairs = sorted(
            combinations(features, 2), key=booster.promise, reverse=True
        )
        booster.cycle(ranked_pairs[: params.pairs])
        return model

    def probabilities(self, features: Features) -> np.ndarray:
        bins = self._bins(features)
        contributions = (
            table[tuple(map(bins.get, term))] for term, table in self.tables.items()
        )
        return sigmoid(self.intercept + sum(contributions))

    def _bins(self, features: Features) -> dict[str, np.ndarray]:
        return {
            name: np.searchsorted(edges, features[name])
            for name, edges in self.cuts.items()
        }


class _Booster:
    """Updates a model's tables with shallow trees, each fitted on the bins of a single term."""

    def __init__(
        self,
        model: AdditiveModel,
        bins: Features,
        labels: np.ndarray,
        params: BoostingParams,
    ):
        self._model = model
        self._bins = bins
        self._labels = labels
        self._plan = params
        self._margins = np.full(len(labels), model.intercept)

    def cycle(self, terms: Sequence[Term]) -> None:
        """Boost the terms round-robin. A low learning rate minimises the effect of their order."""
        cell_indices = {term: self._cells(term) for term in terms}
        for term in list(terms) * self._plan.cycles:
            tree = _fit_tree(
                self._histograms(term, cell_indices[term]), self._plan.depth
            )
            update = self._plan.learning_rate * tree
            self._model.tables[term] = self._model.tables.get(term, 0) + update
            self._margins += update.take(cell_indices[term])

    def promise(self, term: Term) -> float:
        """Estimate the loss reduction from fitting one tree on a term."""
        histograms = self._histograms(term, self._cells(term))
        return float((histograms[0] * _fit_tree(histograms, self._plan.depth)).sum())

    def _shape(self, term: Term) -> list[int]:
        return [len(self._model.cuts[name]) + 1 for name in term]

    def _cells(self, term: Term) -> np.ndarray:
        return np.ravel_multi_index(
            [self._bins[name] for name in term], self._shape(term)
        )

    def _histograms(self, term: Term, cell_indices: np.ndarray) -> np.ndarray:
        """Sum the residuals and log-loss Hessians per cell."""
        shape = self._shape(term)
        probs = sigmoid(self._margins)
        sums = [
            np.bincount(cell_indices, weights, np.prod(shape))
            for weights in (self._labels - probs, probs * (1 - probs))
        ]
        return np.reshape(sums, (2, *shape))


def _fit_tree(histograms: np.ndarray, depth: int) -> np.ndarray:
    """Fit a greedy regression tree on the histograms and return the Newton step for each cell."""
    total = histograms.reshape(2, -1).sum(axis=1)
    best_gain, best_split = _gain(total), None
    for axis in range(1, histograms.ndim if depth else 1):
        sums = (
            np.moveaxis(histograms, axis, 1)
            .reshape(2, histograms.shape[axis], -1)
            .sum(axis=2)
        )
        left_sums = sums.cumsum(axis=1)[:, :-1]
        gains = _gain(left_sums) + _gain(total[:, None] - left_sums)
        if len(gains) and gains.max() > best_gain:
            best_gain = gains.max()
            best_split = (axis, gains.argmax() + 1)
    if best_split is None:
        return np.full(histograms.shape[1:], total[0] / (total[1] + _L2_PENALTY))
    axis, split_index = best_split
    subtrees = [
        _fit_tree(child, depth - 1)
        for child in np.split(histograms, [split_index], axis)
    ]
    return np.concatenate(subtrees, axis - 1)


def _gain(sums: np.ndarray) -> np.ndarray:
    return sums[0] ** 2 / (sums[1] + _L2_PENALTY)


def _compute_bin_edges(values: np.ndarray, bins: int) -> np.ndarray:
    """Return equal-frequency bin edges, each at the midpoint of two distinct values."""
    if not len(values):
        return np.empty(0)
    distinct = np.unique(values)
    quantiles = np.quantile(values, np.arange(1, bins) / bins, method="lower")
    indices = np.unique(
        np.minimum(np.searchsorted(distinct, quantiles) + 1, len(distinct) - 1)
    )
    return (distinct[indices - 1] + distinct[indices]) / 2
