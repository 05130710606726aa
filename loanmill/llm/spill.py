"""Per-task data structures that spill to disk: a paged array and a priority queue."""

from __future__ import annotations

import uuid
from collections import Counter, deque
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
from pyarrow import fs

from loanmill.llm.arrays import run_start_mask

_MAX_BINS = 64


class Block:
    """A handle to an array held in memory or at an offset in a spill file."""

    __slots__ = ("array", "dtype", "file", "offset", "shape")

    def __init__(self, array: np.ndarray):
        self.array = array
        self.dtype = array.dtype
        self.shape = array.shape

    def __len__(self) -> int:
        return self.shape[0]


class SpillStore:
    """A block store that spills to a file in ``spill_dir`` when it exceeds ``memory_bytes``.

    Files are written once and read by range, so ``spill_dir`` may be any URI that Arrow can open.
    File names are unique to this store, and each file is deleted once its last block is taken.
    """

    def __init__(self, spill_dir: str, memory_bytes: int):
        self.block_rows = min(max(memory_bytes >> 11, 16), 1 << 16)
        self.bytes_spilled = 0
        self._folder = spill_dir
        self._memory_bytes = memory_bytes
        self._resident: dict[Block, None] = {}
        self._resident_bytes = 0
        self._blocks_in_file = Counter()

    def __enter__(self) -> SpillStore:
        return self

    def __exit__(self, *_) -> None:
        for path in self._blocks_in_file:
            self._store[0].delete_file(path)

    def put(self, array: np.ndarray) -> Block:
        block = Block(array if array.base is None else array.copy())
        self._resident[block] = None
        self._resident_bytes += array.nbytes
        if self._resident_bytes > self._memory_bytes:
            self._write_out()
        return block

    def read(self, block: Block, start: int, stop: int) -> np.ndarray:
        """Read rows ``start:stop`` of a block."""
        if block.array is not None:
            return block.array[start:stop]
        rows = np.empty((stop - start, *block.shape[1:]), block.dtype)
        with self._store[0].open_input_file(block.file) as file:
            file.seek(block.offset + start * rows.strides[0])
            file.readinto(rows)
        return rows

    def take(self, block: Block) -> np.ndarray:
        """Read a whole block and remove it from the store."""
        array = self.read(block, 0, len(block))
        if block.array is not None:
            del self._resident[block]
            self._resident_bytes -= array.nbytes
        else:
            self._blocks_in_file[block.file] -= 1
            if not self._blocks_in_file[block.file]:
                del self._blocks_in_file[block.file]
                self._store[0].delete_file(block.file)
        return array

    @cached_property
    def _store(self) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(self._folder)

    def _write_out(self) -> None:
        filesystem, spill_dir = self._store
        path = f"{spill_dir}/{uuid.uuid4().hex}.spill"
        with filesystem.open_output_stream(path, buffer_size=1 << 20) as file:
            self._blocks_in_file[path] = len(self._resident)
            for block in self._resident:
                block.file, block.offset = path, file.tell()
                file.write(block.array.tobytes())
                block.array = None
        self.bytes_spilled += self._resident_bytes
        self._resident, self._resident_bytes = {}, 0


class PagedArray:
    """A write-once array stored in spillable pages. Out-of-bounds reads return zeros."""

    def __init__(self, spill: SpillStore, dtype: type, chunks: Iterable[np.ndarray]):
        self._spill = spill
        self._dtype = dtype
        self._page_rows = 32 * spill.block_rows
        self._pages, buffer = [], np.empty(0, dtype)
        for chunk in chunks:
            buffer = np.concatenate([buffer, np.asarray(chunk, dtype)])
            while len(buffer) > self._page_rows:
                self._pages.append(spill.put(buffer[: self._page_rows]))
                buffer = buffer[self._page_rows :]
        self._length = len(self._pages) * self._page_rows + len(buffer)
        self._pages.append(spill.put(buffer))

    def __len__(self) -> int:
        return self._length

    def __iter__(self) -> Iterator[np.ndarray]:
        """Yield the array in blocks. All arrays in a spill store use the same block size."""
        for start in range(0, len(self), self._spill.block_rows):
            yield self.read(start, min(start + self._spill.block_rows, len(self)))

    def read(self, start: int, stop: int) -> np.ndarray:
        chunks, pos = [], start
        while pos < stop:
            if 0 <= pos < len(self):
                page_index, offset = divmod(pos, self._page_rows)
                page = self._pages[page_index]
                chunks.append(
                    self._spill.read(page, offset, min(offset + stop - pos, len(page)))
                )
            else:
                chunks.append(
                    np.zeros((min(stop, 0) if pos < 0 else stop) - pos, self._dtype)
                )
            pos += len(chunks[-1])
        return _concat(chunks)

    def windows(self, starts: np.ndarray, width: int) -> np.ndarray:
        """Return a row of ``width`` values for each offset in ``starts``, with one read per page."""
        rows = np.empty(len(starts), (np.void, width * np.dtype(self._dtype).itemsize))
        for _, indices in _group_indices(np.maximum(starts, 0) // self._page_rows):
            page_starts = starts[indices]
            low = int(page_starts.min())
            high = int(page_starts.max())
            values = self.read(low, high + width)
            window_view = np.ndarray(
                high - low + 1, rows.dtype, values, strides=values.strides
            )
            rows[indices] = window_view[page_starts - low]
        return rows.view(self._dtype).reshape(-1, width)


class RadixQueue:
    """A disk-backed, monotone priority queue of 2-D array rows, keyed by column 0.

    Iteration pops blocks of rows in ascending key order, with ties in insertion order. Rows may be
    pushed during iteration if their key is at least the last key popped. A block that spans several
    keys contains every queued row for those keys.

    Rows are buffered unsorted in bins by key range. A bin that is too large for memory when reached
    is repartitioned into a child queue, so each row is written and read O(log n) times.
    """

    def __init__(self, spill: SpillStore, keys: range, bins: int):
        self._spill, self._first_key = spill, keys.start
        self._shift = max((len(keys) - 1).bit_length() - (bins - 1).bit_length(), 0)
        self._bins = [deque() for _ in range(0, len(keys), 1 << self._shift)]
        self._finer: dict[int, RadixQueue] = {}

    @classmethod
    def for_rows(cls, spill: SpillStore, keys: range, num_rows: int) -> RadixQueue:
        """Create a queue with a bin count sized for about ``num_rows`` rows."""
        return cls(spill, keys, min(1 + 2 * num_rows // spill.block_rows, _MAX_BINS))

    def push(self, rows: np.ndarray) -> None:
        for bin_index, indices in _group_indices(
            (rows[:, 0] - self._first_key) >> self._shift
        ):
            chunk = (
                rows[indices]
                if isinstance(indices, slice)
                else rows.take(indices, axis=0)
            )
            if bin_index in self._finer:
                self._finer[bin_index].push(chunk)
            else:
                self._bins[bin_index].append(self._spill.put(chunk))

    def __iter__(self) -> Iterator[np.ndarray]:
        for bin_index, pending in enumerate(self._bins):
            while pending:
                if not self._shift:
                    yield self._take(pending)
                elif (num_rows := sum(map(len, pending))) <= self._spill.block_rows:
                    rows = self._take(pending)
                    yield rows.take(_stable_argsort(rows[:, 0]), axis=0)
                else:
                    first_key = self._first_key + (bin_index << self._shift)
                    keys = range(first_key, first_key + (1 << self._shift))
                    child = self._finer[bin_index] = RadixQueue.for_rows(
                        self._spill, keys, num_rows
                    )
                    while pending:
                        child.push(self._take(pending))
                    yield from child
                    del self._finer[bin_index]

    def _take(self, pending: deque[Block]) -> np.ndarray:
        chunks, num_rows = [], 0
        while pending and num_rows < self._spill.block_rows:
            chunks.append(self._spill.take(pending.popleft()))
            num_rows += len(chunks[-1])
        return _concat(chunks)


def _concat(chunks: list[np.ndarray]) -> np.ndarray:
    return chunks[0] if len(chunks) == 1 else np.concatenate(chunks)


def _stable_argsort(keys: np.ndarray) -> np.ndarray:
    return np.sort(keys.astype(np.int64) << 32 | np.arange(len(keys))) & 0xFFFFFFFF


def _group_indices(keys: np.ndarray) -> Iterator[tuple[int, np.ndarray | slice]]:
    """Group small integer keys, yielding each distinct key and its indices in ascending order."""
    keys = keys.astype(np.min_scalar_type(keys.max(initial=0)))
    order = None
    if (keys[1:] < keys[:-1]).any():
        order = np.argsort(keys, kind="stable")
        keys = keys.take(order)
    starts = np.flatnonzero(run_start_mask(keys)).tolist()
    for key, start, stop in zip(keys[starts].tolist(), starts, [*starts[1:], None]):
        yield key, slice(start, stop) if order is None else order[start:stop]
