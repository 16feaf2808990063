"""Bloom filter for ruling out rows whose key is not in a set, without a shuffle.

This is a blocked Bloom filter: all bits for a key fall in one 64-bit word (Putze et al.,
"Cache-, Hash- and Space-Efficient Bloom Filters", 2007). Only non-zero words are stored as rows,
so a small key set produces a small filter.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of (word, bits) rows, which bounds the broadcast size regardless of key count.
# Beyond tens of millions of keys, most rows pass the filter. That affects speed, not correctness.
MAX_WORDS = 1 << 20
_BITS_PER_KEY = 3


def build_bloom_filter(df: DataFrame, key: Column) -> DataFrame:
    """Build a Bloom filter over `key`, with one row per non-zero word."""
    word_index, mask = _word_index_and_mask(key)
    return df.groupBy(word_index.alias("word")).agg(F.bit_or(mask).alias("bits"))


def probe_bloom_filter(
    df: DataFrame, key: Column, bloom_df: DataFrame, flag_col: str
) -> DataFrame:
    """Add `flag_col`, true for every key in the filter and for occasional false positives.

    `key` must have the same data type as the key passed to `build_bloom_filter`.
    """
    word_index, mask = _word_index_and_mask(key)
    word_col = f"{flag_col}_word"
    bits_col = f"{flag_col}_bits"
    broadcast_filter = F.broadcast(bloom_df.toDF(word_col, bits_col))
    joined = df.join(broadcast_filter, word_index == F.col(word_col), "left")
    might_contain = F.col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    return joined.withColumn(flag_col, might_contain).drop(word_col, bits_col)


def _word_index_and_mask(key: Column) -> tuple[Column, Column]:
    """Return the key's word index and its bit mask within that word."""
    hashed = F.xxhash64(key)
    one = F.lit(1).cast("long")
    offsets = (
        F.shiftright(hashed, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    bits = (F.call_function("shiftleft", one, offset) for offset in offsets)
    word_index = F.shiftright(hashed, 32).bitwiseAND(MAX_WORDS - 1)
    return word_index, reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
