"""Cluster texts by their frequent terms, which tends to group them by language or genre."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np

from loanmill.llm.bm25 import TERM_BITS

_FREQUENT_TERMS = 256
# Maximum number of texts sampled to estimate the principal component for a split.
_FIT_SAMPLE_SIZE = 1024
_POWER_ITERATIONS = 12


def cluster_texts(
    get_batches: Callable[[], Iterable[tuple[np.ndarray, np.ndarray]]],
    is_small_enough: Callable[[np.ndarray], bool],
) -> Iterator[np.ndarray]:
    """Yield the sorted text indices of each cluster. Every text belongs to exactly one cluster.

    ``get_batches()`` yields the texts as ``offsets, terms``. A cluster is bisected on its principal
    component until it holds a single text or ``is_small_enough`` accepts its per-text term counts.
    """
    counts = np.zeros(1 << TERM_BITS, np.int64)
    for _, terms in get_batches():
        np.add.at(counts, terms, 1)
    seen_terms = np.flatnonzero(counts > 0)
    top_terms = seen_terms[np.argsort(-counts[seen_terms])[:_FREQUENT_TERMS]]
    term_to_column = np.full(len(counts), len(top_terms), np.int16)
    term_to_column[top_terms] = np.arange(len(top_terms))

    def vectorize_batch(
        offsets: np.ndarray, terms: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.diff(offsets)
        features = np.zeros((len(lengths), len(top_terms) + 1), bool)
        features[
            np.repeat(np.arange(len(lengths)), lengths), term_to_column.take(terms)
        ] = True
        return lengths, features[:, :-1]

    lengths, features = map(
        np.concatenate, zip(*(vectorize_batch(*batch) for batch in get_batches()))
    )
    pending = [np.arange(len(lengths))]
    while pending:
        indices = pending.pop()
        if len(indices) == 1 or is_small_enough(lengths[indices]):
            yield np.sort(indices)
        else:
            pending += [indices[side] for side in _bisect_rows(features[indices])]


def _bisect_rows(features: np.ndarray) -> list[np.ndarray]:
    """Split row indices at the mean projection onto the principal component.

    Each side gets at least an eighth of the rows.
    """
    scales = np.maximum(features.sum(axis=1), 1) ** -0.5
    step = -(-len(features) // _FIT_SAMPLE_SIZE)
    sample = features[::step] * scales[::step, None]
    sample -= sample.mean(axis=0)
    direction = np.random.default_rng(0).normal(size=features.shape[1])
    for _ in range(_POWER_ITERATIONS):
        direction = sample @ direction @ sample
        direction /= np.linalg.norm(direction) or 1
    projections = np.einsum("ij,j->i", features, direction) * scales
    min_size = -(-len(features) // 8)
    split_index = np.clip(
        np.count_nonzero(projections < projections.mean()),
        min_size,
        len(features) - min_size,
    )
    return np.split(
        np.argsort(projections, kind="stable"),
        [split_index if np.ptp(projections) else len(features) // 2],
    )
