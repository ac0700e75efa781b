"""A split-block Bloom filter stored as a DataFrame, so that it can scale beyond one machine.

A key hashes to one block, a row of eight 64-bit words, and sets one bit in each word. The filter
is built with a `bit_or` aggregation and probed with a join on the block index.
"""

import math
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, col, expr, least, lit, pmod, xxhash64

WORDS = tuple(f"word_{position}" for position in range(8))

# 12 bits per key gives a false positive rate of about 0.4%.
BITS_PER_KEY = 12


class BloomFilter(NamedTuple):
    """A Bloom filter of `block_count` blocks. `blocks` holds the `WORDS` of each non-empty one."""

    blocks: DataFrame
    block_count: int

    @classmethod
    def build(cls, df: DataFrame, key: str, expected_keys: int) -> "BloomFilter":
        block_count = max(
            1, math.ceil(expected_keys * BITS_PER_KEY / (64 * len(WORDS)))
        )
        blocks = (
            _with_hash_columns(df.select(key), key, block_count)
            .groupBy("block")
            .agg(*(bit_or(bit).alias(word) for word, bit in _bit_masks().items()))
        )
        return cls(blocks, block_count)

    def flag_members(self, df: DataFrame, key: str, flag_col: str) -> DataFrame:
        """Add a membership flag. False positives are possible, but false negatives are not."""
        all_set = least(
            *(col(word).bitwiseAND(bit) != 0 for word, bit in _bit_masks().items())
        )
        return (
            _with_hash_columns(df, key, self.block_count)
            .join(self.blocks, "block", "left")
            .select(*df.columns, all_set.eqNullSafe(True).alias(flag_col))
        )


def _with_hash_columns(df: DataFrame, key: str, block_count: int) -> DataFrame:
    return df.withColumns(
        {"block": pmod(xxhash64(key), block_count), "_pattern": xxhash64(lit(1), key)}
    )


def _bit_masks() -> dict[str, Column]:
    """Return a single-bit mask per word, each from a separate 6-bit slice of the second hash."""
    return {
        word: expr(
            f"shiftleft(1L, CAST(shiftright(_pattern, {6 * position}) & 63 AS INT))"
        )
        for position, word in enumerate(WORDS)
    }
