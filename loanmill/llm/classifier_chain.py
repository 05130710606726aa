"""A chain of sparse logistic regression models, one per category.

Based on Read et al., "Classifier Chains for Multi-label Classification" (2009). Each classifier's
features are a text's terms and the probabilities from upstream classifiers. Training uses
out-of-fold probabilities, so their uncertainty matches what the classifier sees at inference time.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from loanmill.llm.arrays import sigmoid

_ENTRIES_PER_BATCH = 1 << 18
_TERMS_PER_PASS = 128
_MAX_PASSES = 40
_SWEEPS_PER_PASS = 4
_TOLERANCE = 0.05
_MAX_STEP = 2.0


@dataclass(frozen=True)
class TermMatrix:
    """A sparse COO matrix with ``height`` rows: ``values[i]`` is at ``(rows[i], terms[i])``."""

    height: int
    rows: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    def column(self, term: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and values of a term's entries."""
        start, stop = np.searchsorted(self._by_term, [term << 32, (term + 1) << 32])
        indices = self._by_term[start:stop] & 0xFFFFFFFF
        return self.rows[indices], self.values[indices].astype(np.float64)

    def parts(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield ``(rows, terms, values)`` in batches to limit memory usage."""
        for start in range(0, len(self.rows), _ENTRIES_PER_BATCH):
            batch = slice(start, start + _ENTRIES_PER_BATCH)
            yield self.rows[batch], self.terms[batch], self.values[batch]

    def weighted_sums(self, row_weights: np.ndarray) -> np.ndarray:
        """Return the sum of each term's values, weighted by ``row_weights``."""
        sums = np.zeros(self.terms.max(initial=0) + 1, np.float32)
        for rows, terms, values in self.parts():
            np.add.at(sums, terms, (row_weights[rows] * values).astype(np.float32))
        return sums

    @cached_property
    def _by_term(self) -> np.ndarray:
        """Sorted keys that pack each entry's term and index into one integer."""
        index = self.terms.astype(np.int64)
        index <<= 32
        index |= np.arange(len(index), dtype=np.int32)
        index.sort()
        return index


@dataclass(frozen=True)
class LinearClassifier:
    """A linear model with non-negative term weights, so padding a text cannot mask other terms."""

    intercept: float
    earlier_weights: np.ndarray
    terms: np.ndarray
    term_weights: np.ndarray

    def probabilities(self, matrix: TermMatrix, upstream: np.ndarray) -> np.ndarray:
        margins = self.intercept + upstream @ self.earlier_weights
        for rows, terms, values in matrix.parts():
            matches = np.flatnonzero(np.isin(terms, self.terms, kind="table"))
            weights = self.term_weights[np.searchsorted(self.terms, terms[matches])]
            np.add.at(margins, rows[matches], weights * values[matches])
        return sigmoid(margins)


@dataclass(frozen=True)
class ClassifierChain:
    links: dict[str, LinearClassifier]

    @classmethod
    def fit(
        cls,
        matrix: TermMatrix,
        labels: Mapping[str, np.ndarray],
        folds: np.ndarray,
        l1_penalty: float = 0.5,
    ) -> ClassifierChain:
        """Fit one classifier per entry of ``labels``, in order, excluding rows with a NaN label.

        ``folds`` holds each row's fold index. ``l1_penalty`` is the lasso penalty on every weight.
        """
        classifiers = {}
        upstream = np.empty((matrix.height, 0))
        for category, y in labels.items():
            labelled = ~np.isnan(y)
            classifiers[category] = _fit_classifier(
                matrix, upstream, y, labelled, l1_penalty
            )
            if len(classifiers) < len(labels):
                oof_probs = np.empty(matrix.height)
                for fold in np.unique(folds):
                    model = _fit_classifier(
                        matrix, upstream, y, labelled & (folds != fold), l1_penalty
                    )
                    oof_probs[folds == fold] = model.probabilities(matrix, upstream)[
                        folds == fold
                    ]
                upstream = np.column_stack([upstream, oof_probs])
        return cls(classifiers)

    def probabilities(self, matrix: TermMatrix) -> dict[str, np.ndarray]:
        probs = np.empty((matrix.height, 0))
        for classifier in self.links.values():
            probs = np.column_stack([probs, classifier.probabilities(matrix, probs)])
        return dict(zip(self.links, probs.T))


@dataclass
class _Coordinate:
    rows: np.ndarray | slice
    values: np.ndarray
    penalty: float
    least: float
    weight: float = 0.0

    def descend(
        self, margins: np.ndarray, y: np.ndarray, train_mask: np.ndarray
    ) -> float:
        """Apply one Newton step to this weight and return the absolute step size."""
        probs = sigmoid(margins[self.rows])
        values = self.values * train_mask[self.rows]
        hessian = (values * values * probs * (1 - probs)).sum() + 1e-9
        rho = self.weight * hessian + (values * (y[self.rows] - probs)).sum()
        target_weight = max(
            np.sign(rho) * max(abs(rho) - self.penalty, 0) / hessian, self.least
        )
        step = min(max(target_weight - self.weight, -_MAX_STEP), _MAX_STEP)
        self.weight += step
        margins[self.rows] += step * self.values
        return abs(step)


def _fit_classifier(
    matrix: TermMatrix,
    upstream: np.ndarray,
    y: np.ndarray,
    train_mask: np.ndarray,
    l1_penalty: float,
) -> LinearClassifier:
    """Fit by active-set coordinate descent, adding the steepest-gradient terms on each pass."""
    y, all_rows = np.where(train_mask, y, 0), slice(None)
    prior_log_odds = np.log((y.sum() + 0.5) / (train_mask.sum() - y.sum() + 1))
    margins = np.full(matrix.height, prior_log_odds)
    intercept = _Coordinate(
        all_rows, np.ones(matrix.height), 0, -np.inf, prior_log_odds
    )
    upstream_coords = [
        _Coordinate(all_rows, column, l1_penalty, -np.inf) for column in upstream.T
    ]
    active_set: dict[int, _Coordinate] = {}

    for _ in range(_MAX_PASSES if 0 < y.sum() < train_mask.sum() else 0):
        neg_grads = matrix.weighted_sums((y - sigmoid(margins)) * train_mask)
        neg_grads[list(active_set)] = 0
        candidates = np.flatnonzero(neg_grads > l1_penalty * (1 + _TOLERANCE))
        for term in candidates[
            np.argsort(-neg_grads[candidates], kind="stable")[:_TERMS_PER_PASS]
        ]:
            active_set[term] = _Coordinate(*matrix.column(term), l1_penalty, 0)
        for _ in range(_SWEEPS_PER_PASS):
            coordinates = (*upstream_coords, *active_set.values(), intercept)
            max_change = max(
                coord.descend(margins, y, train_mask) for coord in coordinates
            )
        active_set = {
            term: coord for term, coord in active_set.items() if coord.weight > 0
        }
        if max_change < _TOLERANCE and len(candidates) < _TERMS_PER_PASS:
            break

    terms = np.array(sorted(active_set), np.int64)
    return LinearClassifier(
        intercept.weight,
        np.array([coord.weight for coord in upstream_coords]),
        terms,
        np.array([active_set[term].weight for term in terms]),
    )
