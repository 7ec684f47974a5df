"""A Bloom filter that prunes most non-matching rows before a join to reduce shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from recordloom.operators.skew import get_broadcast_threshold

_WORDS_PER_BLOCK = 6
_KEYS_PER_BLOCK = 32
_BYTES_PER_BLOCK = 100
# A filter with this many blocks is small enough to broadcast regardless of the threshold.
_SMALL_FILTER_BLOCKS = 4_096


class BloomFilter:
    """A blocked Bloom filter over the ``keys`` columns of a table with about ``n_keys`` rows.

    There are no false negatives, but the false positive rate is about 0.5%, so an exact join must
    follow. The filter's size is capped by the broadcast threshold. By default the cap is reached
    at 40 million keys, beyond which the false positive rate grows.
    """

    def __init__(self, table: DataFrame, keys: Sequence[str], n_keys: int) -> None:
        max_blocks = max(
            get_broadcast_threshold(table.sparkSession) // _BYTES_PER_BLOCK,
            _SMALL_FILTER_BLOCKS,
        )
        n_blocks = min(n_keys // _KEYS_PER_BLOCK + 1, max_blocks)
        self._hash = F.xxhash64(*keys)
        self._block = F.pmod(F.xxhash64("_hash"), F.lit(n_blocks))
        words = F.array(*(F.bit_or(_bit_mask(i)) for i in range(_WORDS_PER_BLOCK)))
        hashes = table.select(self._hash.alias("_hash"))
        self._blocks = hashes.groupBy(self._block.alias("_block")).agg(
            words.alias("_words")
        )

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the table."""
        return self._where(df, True)

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the rows the filter rejects, whose key is definitely not in the table."""
        return self._where(df, False)

    def _where(self, df: DataFrame, keep_matches: bool) -> DataFrame:
        hashed = df.select(F.struct("*").alias("_row"), self._hash.alias("_hash"))
        probed = hashed.join(
            F.broadcast(self._blocks), self._block == F.col("_block"), "left"
        )
        bits = (
            F.col("_words")[i].bitwiseAND(_bit_mask(i)) for i in range(_WORDS_PER_BLOCK)
        )
        might_contain = F.coalesce(
            reduce(and_, (bit != 0 for bit in bits)), F.lit(False)
        )
        return probed.filter(might_contain == keep_matches).select("_row.*")


def _bit_mask(word_index: int) -> Column:
    """Return the single-bit mask that a key sets in the given word of its block."""
    return F.expr(f"shiftleft(1L, int(shiftright(_hash, {6 * word_index}) & 63))")
