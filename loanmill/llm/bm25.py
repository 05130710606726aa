"""An inverted index over one corpus shard, with BM25 scoring based on corpus-wide statistics."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from loanmill.llm.arrays import (
    hash_to_buckets,
    run_start_mask,
    lengths_to_offsets,
    concat_ranges,
    count_pairs,
)
from loanmill.llm.texts import TextBatch

TERM_BITS = 20

_BM25_K1 = 1.2
_BM25_B = 0.75
# Approximate number of cells a matrix multiplication processes in the time of adding one posting.
_CELLS_PER_POSTING = 150
# Converting a posting list to a dense row costs as much as 2 uses of the list plus 32 of the row.
_LIST_USES_PER_ROW, _ROW_USES_PER_ROW = 2, 32
_MAX_DENSE_CELLS = 6 << 20
_SCORES_PER_BATCH = 3 << 18
# Sized to fit in the CPU cache.
_POSTINGS_PER_BATCH = 1 << 14
# Posting lists are padded with zero weights to full blocks, which are faster to fetch.
_BLOCK_SIZE = 4
# A float32 weight cast to float64 leaves these bits unused, so they can store the document index.
_TEXT_MASK = (1 << 29) - 1


def count_terms(texts: TextBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the document index, hashed term and frequency of each distinct document-term pair."""
    terms = texts.terms()
    return count_pairs(terms.owners, hash_to_buckets(terms.hashes(), TERM_BITS))


@dataclass(frozen=True)
class CorpusStatistics:
    rarities: np.ndarray
    mean_terms: float

    @classmethod
    def of(
        cls, num_docs: int, num_terms: int, doc_freqs: np.ndarray
    ) -> CorpusStatistics:
        odds = (num_docs - doc_freqs + 0.5) / (doc_freqs + 0.5)
        return cls(
            np.log1p(odds).astype(np.float32), max(num_terms, 1) / max(num_docs, 1)
        )


class QueryBatch:
    """Queries that are scored together, each a slice of ``terms`` between consecutive offsets.

    ``asks`` holds the query terms as indices into ``distinct``, and ``askers`` holds the number of
    queries that contain each distinct term.
    """

    def __init__(self, offsets: np.ndarray, terms: np.ndarray):
        terms = terms[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]
        self.distinct, self.askers = np.unique(terms, return_counts=True)
        term_to_index = np.empty(1 << TERM_BITS, np.int32)
        term_to_index[self.distinct] = np.arange(len(self.distinct))
        self.asks = term_to_index.take(terms)

    def __len__(self) -> int:
        return len(self.offsets) - 1


class InvertedIndex:
    """Scores all documents in a shard against queries. Posting lists are built lazily."""

    def __init__(self, texts: TextBatch, statistics: CorpusStatistics):
        batch_counts, doc_offset = [], 0
        for batch in texts.slices():
            doc_indices, terms, freqs = count_terms(batch)
            batch_counts.append((doc_offset + doc_indices, terms, freqs))
            doc_offset += len(batch)
        doc_indices, terms, freqs = map(np.concatenate, zip(*batch_counts))

        relative_lengths = (
            np.bincount(doc_indices, freqs, len(texts)) / statistics.mean_terms
        )
        self._counts = np.bincount(doc_indices, minlength=len(texts))
        self._damping = _BM25_K1 * (1 - _BM25_B + _BM25_B * relative_lengths)
        self._terms = terms.astype(np.int32)
        self._rarities = statistics.rarities.take(terms)
        self._uses = freqs.astype(np.min_scalar_type(freqs.max(initial=0)))

    @classmethod
    def joined(cls, parts: Iterable[InvertedIndex]) -> InvertedIndex:
        """Concatenate several indexes, preserving document order."""
        columns = [
            (part._counts, part._damping, part._terms, part._rarities, part._uses)
            for part in parts
        ]
        return cls._of(*map(np.concatenate, zip(*columns)))

    @classmethod
    def restored(
        cls, offsets: np.ndarray, terms: np.ndarray, weighting: tuple
    ) -> InvertedIndex:
        """Rebuild an index from its ``queries`` and ``weighting``."""
        (length_norms, idf, freqs), idf_by_term = weighting, np.empty(
            1 << TERM_BITS, np.float32
        )
        idf_by_term[_distinct_terms(terms)] = idf
        return cls._of(
            np.diff(offsets), length_norms, terms, idf_by_term.take(terms), freqs
        )

    def weighting(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return length norms, IDFs and term frequencies, which are far smaller than the weights."""
        idf_by_term = np.empty(1 << TERM_BITS, np.float32)
        idf_by_term[self._terms] = self._rarities
        return self._damping, idf_by_term[_distinct_terms(self._terms)], self._uses

    def only(self, mask: np.ndarray) -> InvertedIndex:
        """Return an index of the documents selected by ``mask``, preserving their order."""
        indices = concat_ranges(
            lengths_to_offsets(self._counts)[:-1][mask], self._counts[mask]
        )
        term_arrays = (
            column.take(indices) for column in (self._terms, self._rarities, self._uses)
        )
        return self._of(self._counts[mask], self._damping[mask], *term_arrays)

    @cached_property
    def queries(self) -> tuple[np.ndarray, np.ndarray]:
        """``(offsets, terms)``, where document ``i`` has ``terms[offsets[i]:offsets[i + 1]]``."""
        return lengths_to_offsets(self._counts), self._terms

    @cached_property
    def postings(self) -> Postings:
        weights = self._damping.repeat(self._counts)
        weights += self._uses
        np.divide(
            self._rarities * self._uses.astype(float) * (_BM25_K1 + 1), weights, weights
        )
        weights = weights.astype(np.float32)
        return Postings(self._counts, self._terms, weights)

    def scores(self, doc_index: int) -> np.ndarray:
        """Return each document's BM25 score, using document ``doc_index`` as the query."""
        offsets, terms = self.queries
        return self.score_table(offsets[doc_index : doc_index + 2], terms)[0]

    def score_table(self, offsets: np.ndarray, terms: np.ndarray) -> np.ndarray:
        """Return the query-by-document score matrix. ``offsets`` splits ``terms`` into queries."""
        return np.vstack(list(self.postings.score_blocks(QueryBatch(offsets, terms))))

    @classmethod
    def _of(cls, *columns: np.ndarray) -> InvertedIndex:
        index = cls.__new__(cls)
        index._counts, index._damping, index._terms, index._rarities, index._uses = (
            columns
        )
        return index


class Postings:
    """Posting lists of (document, weight) per term. ``counts`` is the term count of each document.

    Single-precision weights are accumulated in double precision and then rounded, so a score does
    not depend on the other documents in the index or on how queries are batched.
    """

    def __init__(self, counts: np.ndarray, terms: np.ndarray, weights: np.ndarray):
        order = terms.astype(np.int64) << 32
        order |= np.arange(len(terms), dtype=np.uint32)
        order.sort()
        order &= 0xFFFFFFFF
        terms = terms.take(order)
        index_dtype = np.min_scalar_type(len(counts))
        starts = np.flatnonzero(run_start_mask(terms))
        self._size = len(counts)
        self._terms = terms[starts]
        self._weights = weights.take(order)
        self._spread = np.diff(starts, append=len(terms)).astype(index_dtype)
        self._owners = (
            np.arange(len(counts), dtype=index_dtype).repeat(counts).take(order)
        )

    def only(self, mask: np.ndarray) -> Postings:
        """Return the postings of the documents selected by ``mask``, reindexed in order."""
        selected = mask[self._owners]
        doc_freqs = np.add.reduceat(
            selected, lengths_to_offsets(self._spread)[:-1], dtype=self._spread.dtype
        )
        indices = np.flatnonzero(selected)
        nonempty = np.flatnonzero(doc_freqs > 0)
        subset = Postings.__new__(Postings)
        subset._size, subset._terms, subset._spread = (
            int(mask.sum()),
            self._terms[nonempty],
            doc_freqs[nonempty],
        )
        subset._owners = lengths_to_offsets(mask).astype(self._owners.dtype)[
            self._owners.take(indices)
        ]
        subset._weights = self._weights.take(indices)
        return subset

    def score_blocks(self, queries: QueryBatch) -> Iterator[np.ndarray]:
        """Yield the query-by-document score matrix in batches of rows.

        Terms that are frequent in both the queries and the documents are scored with one dense
        matrix multiplication. Every other term adds its posting list to the queries containing it.
        """
        term_to_slot, doc_freqs, _, _ = self._layout
        slots = term_to_slot.take(queries.distinct)
        savings = (
            (queries.askers - _LIST_USES_PER_ROW)
            * doc_freqs.take(slots)
            * _CELLS_PER_POSTING
        )
        dense_terms = np.flatnonzero(
            savings > (len(queries) + _ROW_USES_PER_ROW) * self._size
        )
        dense_terms = dense_terms[
            np.argsort(-savings[dense_terms])[: _MAX_DENSE_CELLS // self._size]
        ]
        dense_weights = np.zeros((len(dense_terms), self._size))
        self._add_lists(
            dense_weights, np.arange(len(dense_weights) + 1), slots[dense_terms]
        )
        slots[dense_terms] = ~np.arange(len(dense_weights))

        batch_size = max(_SCORES_PER_BATCH // max(dense_weights.shape), 1)
        score_buffer = np.empty((min(batch_size, len(queries)), self._size))
        for start in range(0, len(queries), batch_size):
            offsets = queries.offsets[start : start + batch_size + 1]
            batch_slots = slots.take(queries.asks[offsets[0] : offsets[-1]])
            offsets = offsets - offsets[0]
            dense = np.flatnonzero(batch_slots < 0)
            sparse = np.flatnonzero(batch_slots > 0)
            query_matrix = np.zeros((len(offsets) - 1, len(dense_weights)))
            rows = np.repeat(
                np.arange(len(query_matrix)), np.diff(np.searchsorted(dense, offsets))
            )
            query_matrix[rows, ~batch_slots.take(dense)] = 1
            scores = np.matmul(
                query_matrix, dense_weights, out=score_buffer[: len(query_matrix)]
            )
            self._add_lists(
                scores, np.searchsorted(sparse, offsets), batch_slots.take(sparse)
            )
            yield scores.astype(np.float32)

    def _add_lists(
        self, matrix: np.ndarray, offsets: np.ndarray, slots: np.ndarray
    ) -> None:
        """Add the posting lists in ``slots[offsets[i]:offsets[i + 1]]`` to row ``i``, in place."""
        _, _, block_offsets, blocks = self._layout
        starts = block_offsets.take(slots)
        lengths = block_offsets[1:].take(slots) - starts
        list_offsets = lengths_to_offsets(lengths)
        shifts = starts - list_offsets[:-1]
        ends = list_offsets.take(offsets)
        batch_starts = np.flatnonzero(
            run_start_mask(ends[:-1] * _BLOCK_SIZE // _POSTINGS_PER_BATCH)
        ).tolist()
        ends, offsets = ends.tolist(), offsets.tolist()
        for start, stop in zip(batch_starts, [*batch_starts[1:], len(matrix)]):
            batch = slice(offsets[start], offsets[stop])
            base = ends[start]
            block_indices = shifts[batch].repeat(lengths[batch]) + np.arange(
                base, ends[stop]
            )
            postings = blocks.take(block_indices, axis=0).ravel()
            doc_indices = postings & _TEXT_MASK
            weights = np.bitwise_xor(postings, doc_indices, out=postings).view(
                np.float64
            )
            for row in range(start, stop):
                span = slice(
                    (ends[row] - base) * _BLOCK_SIZE,
                    (ends[row + 1] - base) * _BLOCK_SIZE,
                )
                np.add.at(matrix[row], doc_indices[span], weights[span])

    @cached_property
    def _layout(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The term-to-slot lookup, per-slot posting counts and block offsets, and packed blocks.

        Slot 0 is the empty posting list.
        """
        term_to_slot = np.zeros(1 << TERM_BITS, np.int32)
        term_to_slot[self._terms] = np.arange(1, len(self._terms) + 1, dtype=np.int32)
        doc_freqs = np.insert(self._spread, 0, 0).astype(np.int32)
        offsets = lengths_to_offsets(-(-doc_freqs // _BLOCK_SIZE)).astype(np.int32)
        postings = self._weights.astype(np.float64).view(np.int64)
        postings |= self._owners
        blocks = np.zeros((offsets[-1], _BLOCK_SIZE), np.int64)
        valid = np.ones(blocks.shape, bool)
        valid[offsets[2:] - 1] = (
            np.arange(_BLOCK_SIZE) <= (doc_freqs[1:, None] - 1) % _BLOCK_SIZE
        )
        blocks[valid] = postings
        return term_to_slot, doc_freqs, offsets, blocks


def _distinct_terms(terms: np.ndarray) -> np.ndarray:
    present = np.zeros(1 << TERM_BITS, bool)
    present[terms] = True
    return np.flatnonzero(present)
