"""A blocked Bloom filter that is built and probed with SQL functions.

A key's hash selects one block of 512 bits, the size of a cache line, and sets one bit in each of
its eight words. A probe therefore reads a single row of the filter (Putze, Sanders and Singler,
"Cache-, Hash- and Space-Efficient Bloom Filters", 2007).
"""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    least,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from callmetry.sources.scratch import materialize

# Caps the broadcast bitset at 32 MB. Overfilling the filter only raises the false positive rate.
MAX_BLOCKS = 2**19

_WORD_COLUMNS = [f"_word{index}" for index in range(8)]
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)


@dataclass(frozen=True)
class BlockedBloomFilter:
    """A probabilistic set of keys that allows false positives but no false negatives."""

    blocks: DataFrame
    n_blocks: int

    @classmethod
    def of(
        cls, keys: DataFrame, key: str, n_keys: int, bits_per_key: float
    ) -> "BlockedBloomFilter":
        """Build and materialize a filter on ``key``. 16 bits per key give 0.1% false positives."""
        n_blocks = min(
            max(1, math.ceil(n_keys * bits_per_key / _BLOCK_BITS)), MAX_BLOCKS
        )
        one = lit(1).cast("long")
        words = [
            bit_or(call_function("shiftleft", one, bit)).alias(word)
            for word, bit in _bit_masks(key).items()
        ]
        blocks = keys.groupBy(_block(key, n_blocks).alias("_block")).agg(*words)
        return cls(materialize(blocks), n_blocks)

    def probe(self, df: DataFrame, key: str, output_col: str) -> DataFrame:
        """Add ``output_col``, true if the row's key may be in the filter. Null keys give false."""
        join_condition = _block(key, self.n_blocks) == col("_block")
        all_bits_set = (
            least(*(bit_get(word, bit) for word, bit in _bit_masks(key).items())) == 1
        )
        return (
            df.join(broadcast(self.blocks), join_condition, "left")
            .withColumn(
                output_col, col(key).isNotNull() & coalesce(all_bits_set, lit(False))
            )
            .drop("_block", *_WORD_COLUMNS)
        )


def _block(key: str, n_blocks: int) -> Column:
    return pmod(xxhash64(key), lit(n_blocks))


def _bit_masks(key: str) -> dict[str, Column]:
    """Return the key's bit position in each word, using six bits of a second hash per word."""
    second_hash = xxhash64(xxhash64(key))
    return {
        word: shiftright(second_hash, 6 * index).bitwiseAND(63).cast("int")
        for index, word in enumerate(_WORD_COLUMNS)
    }
