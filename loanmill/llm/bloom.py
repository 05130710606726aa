"""A blocked Bloom filter built from Spark expressions, for pre-filtering rows before an exact join.

Based on Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom Filters" (2007).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bit_or, broadcast, col, expr, isnotnull, pmod

# A block is one cache line. Each key sets one bit in every word of its block; at 32 keys per block,
# the false positive rate is about 0.1%.
_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 32

MAX_BLOCKS = 1 << 19


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A Bloom filter on column ``key``. ``table`` has the ``words`` of each non-empty ``block``."""

    key: str
    blocks: int
    table: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, key: str, max_blocks: int = MAX_BLOCKS
    ) -> BlockedBloomFilter:
        """Build a filter with at most ``max_blocks`` 64-byte blocks. Scans ``df`` twice.

        Exceeding the filter's capacity only increases the false positive rate.
        """
        num_blocks = min(1 + df.count() // _KEYS_PER_BLOCK, max_blocks)
        words = array(*map(bit_or, _bit_masks(key))).alias("words")
        return cls(
            key,
            num_blocks,
            df.groupBy(_block_index(key, num_blocks).alias("block")).agg(words),
        )

    def probe(self, df: DataFrame) -> DataFrame:
        """Add ``possible_hit`` without a shuffle: true for every member, false for null keys."""
        bit_checks = (
            col("words")[i].bitwiseAND(mask) != 0
            for i, mask in enumerate(_bit_masks(self.key))
        )
        is_hit = reduce(and_, bit_checks, isnotnull(self.key)).eqNullSafe(True)
        return (
            df.withColumn("block", _block_index(self.key, self.blocks))
            .join(broadcast(self.table), "block", "left")
            .withColumn("possible_hit", is_hit)
            .drop("block", "words")
        )


def _block_index(key: str, num_blocks: int) -> Column:
    return pmod(F.hash(key), num_blocks)


def _bit_masks(key: str) -> list[Column]:
    """Return a single-bit mask per block word, each from a separate 6-bit slice of the key hash."""
    return [
        expr(f"shiftleft(1L, int(shiftright(xxhash64({key}), {6 * word_index}) & 63))")
        for word_index in range(_WORDS_PER_BLOCK)
    ]
