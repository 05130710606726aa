"""Test the external suffix sorter and radix queue against in-memory sorting."""

import heapq
import os
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from loanmill.llm.induced_sort import iter_suffix_array
from loanmill.llm.spill import RadixQueue, SpillStore, PagedArray
from tests.llm.corpus import prose


def assert_suffixes_sorted(text: bytes, max_lcp: int, spill: SpillStore) -> None:
    paged_text = PagedArray(spill, np.uint8, [np.frombuffer(text, np.uint8), [0]])
    actual = [
        pair
        for block in iter_suffix_array(spill, paged_text, max_lcp)
        for pair in zip(*block)
    ]
    suffix_array = sorted(range(len(text)), key=lambda pos: text[pos:], reverse=True)
    prefixes = [text[pos : pos + max_lcp] for pos in suffix_array]
    lcp_lengths = [
        len(os.path.commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]
    assert actual == list(zip(suffix_array, lcp_lengths))


def generate_fibonacci_word(length: int) -> bytes:
    previous, current = b"a", b"ab"
    while len(current) < length:
        previous, current = current, current + previous
    return current


@settings(deadline=None, database=None, max_examples=60)
@given(
    st.lists(st.sampled_from([1, 97, 98, 255]), max_size=40).map(bytes),
    st.integers(1, 3),
    st.sampled_from([1, 3, 200]),
)
def test_suffixes_and_common_prefixes_match_brute_force(text, repeats, max_lcp):
    assert_suffixes_sorted(text * repeats, max_lcp, SpillStore("never opened", 1 << 30))


@pytest.mark.parametrize(
    "text",
    [
        (prose(1, 900) * 2).encode(),
        generate_fibonacci_word(2500),
        bytes(range(1, 256)) * 6 + b"z" * 300,
    ],
    ids=["prose", "deepest recursion", "long slopes"],
)
def test_sort_spills_to_disk_when_text_exceeds_memory(tmp_path, text):
    memory_bytes = len(text) // 4
    with SpillStore(tmp_path.as_uri(), memory_bytes) as spill:
        spill.block_rows = 256
        assert_suffixes_sorted(text, 50, spill)
        assert spill.bytes_spilled > 100 * memory_bytes
    assert not list(tmp_path.iterdir())


def test_radix_queue_matches_stable_heap_with_interleaved_pushes(tmp_path):
    rng, heap, num_pushed = random.Random(1), [], 0
    with SpillStore(tmp_path.as_uri(), 500) as spill:
        queue = RadixQueue(spill, range(1000), bins=2)

        def push(count: int, min_key: int) -> None:
            nonlocal num_pushed
            keys = [
                rng.choice([min_key, rng.randrange(min_key, 1000)])
                for _ in range(count)
            ]
            rows = [[key, seq_num] for seq_num, key in enumerate(keys, num_pushed)]
            num_pushed += count
            queue.push(np.array(rows))
            for row in rows:
                heapq.heappush(heap, row)

        push(600, 0)
        for block in queue:
            assert len(block) < 600
            assert block.tolist() == [heapq.heappop(heap) for _ in block]
            if num_pushed < 1500:
                push(7, int(block[-1, 0]))
        assert not heap and spill.bytes_spilled
        assert not list(tmp_path.iterdir())
