"""Text batches stored as a single UTF-8 byte array for vectorized tokenization."""

from __future__ import annotations

import string
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from loanmill.llm.arrays import mix64, lengths_to_offsets

# Texts are processed in slices of about this size so that scratch arrays fit in the CPU cache.
SLICE_BYTES = 1 << 18

_HASH_BASE = 0x9E3779B97F4A7C15


def byte_class(chars: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by byte value, for the given ASCII characters."""
    table = np.zeros(256, bool)
    table[list(chars.encode("ascii"))] = True
    return table


WHITESPACE = byte_class(" \t\n\v\f\r")
STARTS_CHARACTER = np.arange(256) >> 6 != 0b10
_IS_TERM_BYTE = byte_class(string.ascii_letters + string.digits) | (
    np.arange(256) >= 0x80
)


@dataclass(frozen=True)
class TextBatch:
    """A batch of texts in one byte array, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBatch:
        """Create a batch from a string or binary column, treating nulls as empty."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        data = np.frombuffer(data or b"", np.uint8)
        return cls(data[offsets[0] : offsets[-1]], offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self, type_: pa.DataType = pa.large_binary()) -> pa.Array:
        """Return a zero-copy ``large_binary`` or ``large_string`` view of the texts."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(type_, len(self), buffers)

    def slices(self) -> Iterator[TextBatch]:
        """Yield sub-batches of whole texts, up to ``SLICE_BYTES`` each; a longer text gets its own."""
        start = 0
        while start < len(self):
            byte_start = self.offsets[start]
            stop = max(
                np.searchsorted(self.offsets, byte_start + SLICE_BYTES, "right") - 1,
                start + 1,
            )
            offsets = self.offsets[start : stop + 1]
            yield TextBatch(self.data[byte_start : offsets[-1]], offsets - byte_start)
            start = stop

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def words(self) -> Runs:
        """Split the texts on ASCII whitespace."""
        return self._runs((~WHITESPACE).take(self.data))

    def lines(self) -> Runs:
        """Split the texts on line feeds, skipping empty lines."""
        return self._runs(self.data != ord("\n"))

    def terms(self) -> Runs:
        """Return lowercased words, split on ASCII, Latin-1 and typographic punctuation."""
        lowercased = TextBatch.of(pc.utf8_lower(self.to_arrow(pa.large_string())))
        mask = _IS_TERM_BYTE.take(lowercased.data)
        # In UTF-8, U+0080 to U+00BF have lead byte C2, and U+2000 to U+2FFF have lead byte E2.
        for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
            mask[
                np.flatnonzero(lowercased.data == lead_byte)[:, None] + np.arange(width)
            ] = False
        return lowercased._runs(mask)

    def _runs(self, mask: np.ndarray) -> Runs:
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        return Runs(self, mask, starts, np.flatnonzero(mask & ~continues_run[1:]) + 1)


@dataclass(frozen=True)
class Runs:
    """The words, lines or terms of a batch, in order, as maximal runs of the ``inside`` byte mask."""

    texts: TextBatch
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    @cached_property
    def per_text(self) -> np.ndarray:
        return np.diff(np.searchsorted(self.starts, self.texts.offsets))

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each run belongs to."""
        return np.repeat(np.arange(len(self.texts)), self.per_text)

    @cached_property
    def ids(self) -> np.ndarray:
        """The dictionary-encoded id of each run. Ids are only comparable within this batch."""
        runs = TextBatch(
            self.texts.data[self.inside], lengths_to_offsets(self.ends - self.starts)
        )
        return runs.to_arrow().dictionary_encode().indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each run that is stable across batches."""
        return mix64(self._hasher.between(self.starts, self.ends))

    def stems(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and ``length``-byte prefix hash of each run at least that long.

        Prefixes are hashed differently from whole runs, so the two count as separate terms.
        """
        run_indices = np.flatnonzero(self.ends - self.starts >= length)
        starts = self.starts[run_indices]
        return self.owners[run_indices], mix64(
            ~self._hasher.between(starts, starts + length)
        )

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the runs selected by ``mask`` in each text."""
        return np.bincount(self.owners[mask], minlength=len(self.texts))

    @cached_property
    def _hasher(self) -> RollingHash:
        return RollingHash(self.texts.data)


class RollingHash:
    """Polynomial hashes, modulo 2 ** 64, of arbitrary ranges of a byte array."""

    def __init__(self, data: np.ndarray):
        powers, self._inverses = _hash_powers(max(len(data), 2 * SLICE_BYTES))
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(data * powers[: len(data)], out=self._sums[1:])

    def between(
        self, starts: np.ndarray | slice, ends: np.ndarray | slice
    ) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverses[starts]


@lru_cache(maxsize=1)
def _hash_powers(count: int) -> tuple[np.ndarray, np.ndarray]:
    powers = np.cumprod(np.full(count + 1, _HASH_BASE, np.uint64))[1:]
    return powers, np.cumprod(np.full(count, pow(_HASH_BASE, -1, 1 << 64), np.uint64))
