"""Avoid shuffling unmatched rows in a join, using a Bloom filter implemented with built-in functions."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    broadcast,
    call_function,
    col,
    equal_null,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

_BITS_PER_KEY = 5
_MAX_FILTER_WORDS = 2**21


class BloomFilter:
    """A blocked Bloom filter in which each row of ``keys`` sets a few bits in one 64-bit word (a cell).

    The words are broadcast, and their number scales with the key count to keep the false positive rate
    below 1%. The size is capped at about two million words, after which the rate rises. There are no false
    negatives, provided the key columns have the same names and types. ``keys`` is read more than once.
    """

    def __init__(self, keys: DataFrame, keys_per_cell: int = 4):
        key_hash = col("sieve_hash")
        n_words = min(keys.count() // keys_per_cell + 1, _MAX_FILTER_WORDS)
        bit_positions = (
            shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(_BITS_PER_KEY)
        )
        bits = (
            call_function("shiftleft", lit(1).cast("long"), position)
            for position in bit_positions
        )
        self._hash = xxhash64(*keys.columns).alias("sieve_hash")
        self._bits = reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
        self._cell = shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % n_words
        hashes_by_word = keys.select(self._hash).groupBy(self._cell.alias("sieve_cell"))
        self._cells = broadcast(
            hashes_by_word.agg(bit_or(self._bits).alias("sieve_bits"))
        )

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches without shuffling it."""
        joined_df = df.select("*", self._hash).join(
            self._cells, self._cell == col("sieve_cell"), "left"
        )
        might_match = equal_null(
            self._bits.bitwiseAND(bitwise_not("sieve_bits")), lit(0)
        )
        return joined_df.filter(might_match).select(df.columns), joined_df.filter(
            ~might_match
        ).select(df.columns)

    def passing(self, df: DataFrame) -> DataFrame:
        return self.split(df)[0]


def sparse_left_join(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left join to a small ``right`` side, shuffling very few unmatched rows. Both sides are read more than once."""
    candidate_df, unmatched_df = BloomFilter(right.select(*key)).split(left)
    return candidate_df.join(right, list(key), "left").unionByName(
        unmatched_df, allowMissingColumns=True
    )
