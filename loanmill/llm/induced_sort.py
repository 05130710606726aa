"""External-memory suffix array and longest common prefix (LCP) construction by induced sorting.

Based on Bingmann, Fischer and Osipov, "Inducing Suffix and LCP Arrays in External Memory" (2013).
A suffix is *L-type* if it is greater than the next suffix and *S-type* if it is smaller. An S-type
suffix that follows an L-type suffix is an *LMS* (leftmost S-type) suffix. Once the LMS suffixes are
sorted, an ascending pass sorts the L-type suffixes and a descending pass sorts the S-type suffixes:
each suffix popped from the priority queue pushes its predecessor in the text. To sort the LMS
suffixes, the substrings between them are sorted and given lexicographic names, and the reduced
text of those names is sorted recursively. Reduced texts only need to provide ranks, so LCP values
are induced only in the two passes over the original bytes.

All data that grows with the text is held in paged arrays and queues that spill to disk. A run of
one repeated symbol is induced one suffix at a time, so callers should keep such runs short.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

from loanmill.llm.arrays import run_start_mask, concat_ranges
from loanmill.llm.spill import RadixQueue, SpillStore, PagedArray

MAX_LENGTH = 1 << 30

_BYTE_VALUES = 256
_KEY_LIMIT = 1 << 31

# Column layout of a suffix tuple.
_KEY_COL = 0  # 2 * first symbol (counted in the pass direction), plus 1 if not induced
_ORDER_COL = 1  # sort order among tuples with the same key
_POSITION_COL = 2
_LCP_COL = 3  # LCP length with the previous tuple
_PRECEDING_COL = (
    4  # preceding symbols, nearest first, cached so passes rarely reread the text
)
_CACHED_SYMBOLS = 6
_EXHAUSTED = -1


def iter_suffix_array(
    spill: SpillStore, text: PagedArray, max_lcp: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the suffix array of a byte string in blocks, in descending order.

    The text must end with a unique zero sentinel, whose suffix is omitted. Each block contains
    suffix positions and each suffix's LCP length with the previous one, capped at ``max_lcp``.
    """
    if len(text) > MAX_LENGTH:
        raise ValueError(
            f"Suffix tuples address {MAX_LENGTH} bytes; this text has {len(text)}."
        )
    for block in _RecursionLevel(spill, text, _BYTE_VALUES).sorted(max_lcp):
        yield block[:, _POSITION_COL], block[:, _LCP_COL]


@dataclass(frozen=True)
class _RecursionLevel:
    """The text at one recursion level. All symbols are less than ``alphabet``."""

    spill: SpillStore
    text: PagedArray
    alphabet: int

    def sorted(self, max_lcp: int = 0) -> Iterator[np.ndarray]:
        """Return blocks of suffix tuples in descending order, excluding the sentinel suffix."""
        substrings = PagedArray(self.spill, np.int32, self._stretches())
        ranks = self._reduced(substrings).ranks()
        return self._induce(self._ranked_seeds(substrings, ranks, max_lcp), max_lcp)

    def ranks(self) -> PagedArray:
        """Return the inverse suffix array: the rank of the suffix at each position."""
        length = len(self.text)
        if self.alphabet == length:
            return self.text
        queue = RadixQueue.for_rows(self.spill, range(length), length)
        queue.push(np.array([[length - 1, 0]], np.int32))
        for block in self.sorted():
            queue.push(
                np.column_stack(
                    [block[:, _POSITION_COL], length - block[:, _ORDER_COL]]
                )
            )
        return PagedArray(self.spill, np.int32, (block[:, 1] for block in queue))

    @property
    def _max_stretch(self) -> int:
        return 6 if self.alphabet <= _BYTE_VALUES else 5

    def _seed_positions(self) -> Iterator[np.ndarray]:
        run_starts = np.zeros(1, np.int64)
        follows_l_type = np.zeros(1, bool)
        for start in range(1, len(self.text), self.spill.block_rows):
            symbols = self.text.read(
                start - 1, min(start + self.spill.block_rows, len(self.text))
            )
            changes = np.flatnonzero(symbols[1:] != symbols[:-1])
            run_starts = np.append(run_starts[-1], start + changes)
            follows_l_type = np.append(
                follows_l_type[-1], symbols[changes + 1] < symbols[changes]
            )
            yield run_starts[:-1][follows_l_type[:-1] & ~follows_l_type[1:]]
        yield np.array([len(self.text) - 1])

    def _stretches(self) -> Iterator[np.ndarray]:
        """Yield ``2 * start`` per LMS substring, splitting long ones; continuations add 1."""
        lms = np.empty(0, np.int64)
        for block in self._seed_positions():
            lms = np.append(lms[-1:], block)
            n_parts = -(-np.diff(lms) // self._max_stretch)
            part_idx = concat_ranges(np.zeros_like(n_parts), n_parts)
            yield 2 * (np.repeat(lms[:-1], n_parts) + part_idx * self._max_stretch) + (
                part_idx > 0
            )
        yield 2 * lms[-1:]

    def _reduced(self, substrings: PagedArray) -> _RecursionLevel:
        """Build the reduced text, which has one symbol per substring and preserves suffix order.

        Substrings are named by a fixed-width window from their start, then by length. If only the
        lengths differ, the shorter one continues with an S-type suffix where the other is L-type.
        """
        width, count = self._max_stretch, len(substrings)
        weights, limits = _build_packing_matrix([self.alphabet] * width + [width + 1])

        def iter_keyed_blocks() -> Iterator[np.ndarray]:
            for first in range(0, count, self.spill.block_rows):
                stop = min(first + self.spill.block_rows, count)
                starts = substrings.read(first, stop + 1) >> 1
                length_keys = width - np.maximum(np.diff(starts), 0)
                digits = np.column_stack(
                    [self.text.windows(starts[:-1], width), length_keys]
                )
                yield np.column_stack(
                    [np.arange(first, stop, dtype=np.int32), digits @ weights]
                )

        # LSD radix sort: rotate each key column to the front in turn, least significant first.
        blocks = iter_keyed_blocks()
        for limit in reversed(limits):
            queue = RadixQueue.for_rows(self.spill, range(limit), count)
            for block in blocks:
                queue.push(np.roll(block, 1, axis=1))
            blocks = queue

        n_names = 0
        prev_key = np.full((1, len(limits)), -1, np.int32)
        names_by_index = RadixQueue.for_rows(self.spill, range(count), count)
        for block in blocks:
            keys = np.concatenate([prev_key, block[:, :-1]])
            is_new_key = np.logical_or.reduce(
                [column[1:] != column[:-1] for column in keys.T]
            )
            names = n_names - 1 + np.cumsum(is_new_key, dtype=np.int32)
            names_by_index.push(np.column_stack([block[:, -1], names]))
            n_names, prev_key = int(names[-1]) + 1, keys[-1:]
        reduced_text = PagedArray(
            self.spill, np.int32, (block[:, 1] for block in names_by_index)
        )
        return _RecursionLevel(self.spill, reduced_text, n_names)

    def _seed_tuples(self, positions: np.ndarray) -> np.ndarray:
        windows = self.text.windows(positions - _CACHED_SYMBOLS, _CACHED_SYMBOLS + 1)
        tuples = np.zeros((len(positions), _PRECEDING_COL + _CACHED_SYMBOLS), np.int32)
        tuples[:, _KEY_COL] = 2 * windows[:, -1].astype(np.int32) + 1
        tuples[:, _POSITION_COL] = positions
        tuples[:, _PRECEDING_COL:] = windows[:, -2::-1]
        return tuples

    def _ranked_seeds(
        self, substrings: PagedArray, ranks: PagedArray, max_lcp: int
    ) -> Iterator[np.ndarray]:
        """Yield sorted LMS tuples. Prefix bytes are carried through the sort to compute LCPs."""
        queue = RadixQueue.for_rows(self.spill, range(len(ranks)), 2 * len(ranks))
        for encoded_starts, block_ranks in zip(substrings, ranks):
            is_lms = encoded_starts & 1 == 0
            positions = encoded_starts[is_lms] >> 1
            columns = [block_ranks[is_lms], self._seed_tuples(positions)]
            if max_lcp:
                columns.append(
                    self.text.windows(positions, -4 * (-max_lcp // 4)).view(np.int32)
                )
            queue.push(np.column_stack(columns))
        prev_prefix = np.zeros((1, max_lcp), np.uint8)
        for block in queue:
            tuples, prefixes = np.hsplit(
                block[:, 1:], [_PRECEDING_COL + _CACHED_SYMBOLS]
            )
            tuples[:, _ORDER_COL] = block[:, 0]
            if max_lcp:
                prefixes = np.concatenate(
                    [prev_prefix, prefixes.view(np.uint8)[:, :max_lcp]]
                )
                tuples[:, _LCP_COL] = _common_prefix_lengths(
                    prefixes[1:], prefixes[:-1]
                )
                prev_prefix = prefixes[-1:]
            yield np.ascontiguousarray(tuples)

    def _induce(
        self, lms_blocks: Iterable[np.ndarray], max_lcp: int
    ) -> Iterator[np.ndarray]:
        """Run the ascending and descending induction passes from the sorted LMS suffixes."""
        ascending = _InductionPass(self, False, max_lcp).run(lms_blocks)
        l_blocks = filter(
            len, (block.compress(_is_induced(block), axis=0) for block in ascending)
        )
        stack = [self.spill.put(block) for block in l_blocks]

        def iter_reversed_blocks() -> Iterator[np.ndarray]:
            lcps = [0]
            while stack:
                block = self.spill.take(stack.pop())[::-1].copy()
                block[:, _KEY_COL] = 2 * self.alphabet - 1 - block[:, _KEY_COL]
                block[:, _ORDER_COL] = len(self.text) - block[:, _ORDER_COL]
                lcps = np.append(lcps[-1], block[:, _LCP_COL])
                block[:, _LCP_COL] = lcps[:-1]
                yield block

        return _InductionPass(self, True, max_lcp).run(iter_reversed_blocks())


class _InductionPass:
    """An ascending or descending pass over the suffixes, one queue block at a time."""

    def __init__(self, level: _RecursionLevel, descending: bool, max_lcp: int):
        self._level, self._downward = level, descending
        keys = range(2 * level.alphabet)
        self._prefixes = (
            _LcpInducer(level.text, len(keys), max_lcp) if max_lcp else None
        )
        if self._prefixes:
            self._queue = RadixQueue(level.spill, keys, bins=len(keys))
        else:
            self._queue = RadixQueue.for_rows(level.spill, keys, len(level.text))

    def run(self, input_blocks: Iterable[np.ndarray]) -> Iterator[np.ndarray]:
        """Yield the input tuples and all tuples they induce, sorted and numbered from 1."""
        for block in input_blocks:
            self._queue.push(block)
        n_processed = 0
        for block in self._queue:
            if block[0, _KEY_COL] != block[-1, _KEY_COL]:
                block = self._completed(block)
            block[:, _ORDER_COL] = np.arange(
                n_processed + 1, n_processed + 1 + len(block)
            )
            n_processed += len(block)
            keys = self._keys_before(block)
            inducers = np.flatnonzero(keys >= block[-1, _KEY_COL])
            induced = self._stepped_back(block, inducers, keys)
            if self._prefixes:
                induced[:, _LCP_COL] = self._prefixes.pass_on(
                    block, inducers, induced[:, _KEY_COL]
                )
            self._queue.push(induced)
            yield block

    def _completed(self, block: np.ndarray) -> np.ndarray:
        """Extend a multi-key block with the tuples it induces within its own key range.

        Inserting tuples preserves the relative order of existing ones, so each generation can be
        ordered by its parents' current ranks, after the tuples from earlier blocks.
        """
        last_key = block[-1, _KEY_COL]
        n_initial = len(block)
        generations = [block]
        priorities = _priorities(block)
        parents = np.empty(0, np.int64)
        order = np.arange(n_initial)
        while True:
            frontier = generations[-1]
            keys = self._keys_before(frontier)
            inducers = np.flatnonzero(
                (keys >= frontier[:, _KEY_COL]) & (keys < last_key)
            )
            if not len(inducers):
                return np.concatenate(generations).take(order, axis=0)
            ranks = np.empty(len(order), np.int64)
            ranks[order] = MAX_LENGTH + np.arange(len(order))
            priorities[n_initial:] = priorities[n_initial:] >> 32 << 32 | ranks[parents]
            generations.append(self._stepped_back(frontier, inducers, keys))
            inducers += len(order) - len(frontier)
            generations[-1][:, _ORDER_COL] = ranks[inducers]
            parents = np.append(parents, inducers)
            priorities = np.append(priorities, _priorities(generations[-1]))
            order = np.append(order, len(order) + np.argsort(priorities[len(order) :]))
            order = order[np.argsort(priorities[order], kind="stable")]

    def _keys_before(self, block: np.ndarray) -> np.ndarray:
        """Return each preceding suffix's key. It is induced if its key is at least the tuple's."""
        symbols = block[:, _PRECEDING_COL]
        if self._downward:
            return np.where(symbols > 0, 2 * (self._level.alphabet - 1 - symbols), -1)
        return 2 * symbols

    def _stepped_back(
        self, block: np.ndarray, indices: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Build tuples for the suffixes that precede ``block[indices]``, in the same order."""
        # A view offset by one element shifts all cached symbols left by one column.
        buffer = np.empty(len(indices) * block.shape[1] + 1, np.int32)
        inducers, tuples = (
            view.reshape(-1, block.shape[1]) for view in (buffer[:-1], buffer[1:])
        )
        block.take(indices, axis=0, out=inducers, mode="clip")
        orders = inducers[:, _ORDER_COL].copy()
        positions = inducers[:, _POSITION_COL] - 1
        tuples[:, _KEY_COL], tuples[:, _ORDER_COL] = keys.take(indices), orders
        tuples[:, _POSITION_COL], tuples[:, -1] = positions, _EXHAUSTED
        misses = np.flatnonzero(tuples[:, _PRECEDING_COL] == _EXHAUSTED)
        if len(misses):
            refill = self._level.text.windows(
                positions[misses] - _CACHED_SYMBOLS, _CACHED_SYMBOLS
            )
            tuples[misses, _PRECEDING_COL:] = refill[:, ::-1]
        return tuples


class _LcpInducer:
    """Induces LCP values during a pass in which every block has a single key.

    Adjacent suffixes with the same key share their first symbol, so their LCP is one more than
    that of their inducers, which is the minimum LCP over the range scanned between the two.
    """

    def __init__(self, text: PagedArray, n_keys: int, max_lcp: int):
        self._text, self._max_shared = text, max_lcp
        self._least_since_inducer = np.full(n_keys, -1, np.int32)
        self._last_key, self._last_position = -1, 0

    def pass_on(
        self, block: np.ndarray, inducers: np.ndarray, keys: np.ndarray
    ) -> np.ndarray:
        """Return each induced tuple's LCP with the previous tuple pushed under the same key."""
        self._settle_first(block)
        lcps = np.append(block[:, _LCP_COL], np.int32(self._max_shared))
        tail_min = np.minimum.accumulate(lcps[::-1])[::-1]

        key_order = np.argsort(keys.astype(np.uint16), kind="stable")
        keys = keys[key_order]
        stops = inducers[key_order] + 1
        is_first = run_start_mask(keys)
        is_last = np.roll(is_first, -1)
        starts = np.where(is_first, 0, np.roll(stops, 1))
        range_min = np.minimum.reduceat(lcps, np.column_stack([starts, stops]).ravel())[
            ::2
        ]

        running_min = self._least_since_inducer
        range_min[is_first] = np.minimum(
            range_min[is_first], running_min[keys[is_first]]
        )
        np.minimum(running_min, tail_min[0], out=running_min)
        running_min[keys[is_last]] = tail_min[stops[is_last]]

        induced_lcps = np.empty(len(keys), np.int32)
        induced_lcps[key_order] = np.minimum(range_min + 1, self._max_shared)
        return induced_lcps

    def _settle_first(self, block: np.ndarray) -> None:
        """Compute the LCP of a key's first tuple from the text, as it has no induced value."""
        key = block[0, _KEY_COL]
        position = block[0, _POSITION_COL]
        if key != self._last_key:
            pair = self._text.windows(
                np.array([position, self._last_position]), self._max_shared
            )
            same_symbol = key >> 1 == self._last_key >> 1
            block[0, _LCP_COL] = (
                _common_prefix_lengths(pair[:1], pair[1:])[0] if same_symbol else 0
            )
        self._last_key, self._last_position = key, block[-1, _POSITION_COL]


def _build_packing_matrix(bases: list[int]) -> tuple[np.ndarray, list[int]]:
    """Return a matrix packing mixed-radix digits into order-preserving keys, and the key limits."""
    weights = np.zeros((len(bases), len(bases)), np.int32)
    limits = [1]
    for digit, base in enumerate(bases):
        if limits[-1] * base >= _KEY_LIMIT:
            limits.append(1)
        weights[:, len(limits) - 1] *= base
        weights[digit, len(limits) - 1] = 1
        limits[-1] *= base
    return weights[:, : len(limits)], limits


def _priorities(block: np.ndarray) -> np.ndarray:
    return block[:, _KEY_COL].astype(np.int64) << 32 | block[:, _ORDER_COL]


def _is_induced(block: np.ndarray) -> np.ndarray:
    return block[:, _KEY_COL] & 1 == 0


def _common_prefix_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    mismatches = np.ones((len(left), left.shape[1] + 1), bool)
    np.not_equal(left, right, out=mismatches[:, :-1])
    return mismatches.argmax(axis=1)
