"""Bloom filter for pre-filtering a large table by a batch of keys without shuffling the table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Maximum filter size in 64-bit words, regardless of the number of keys. The false positive rate
# is about 6% with ten million keys and about 1 in 3,000 with one million.
NUM_WORDS = 1 << 20


def with_suspects(df: DataFrame, keys: DataFrame, on: Sequence[str]) -> DataFrame:
    """Add ``is_suspect``, true for every row whose key is in ``keys`` and a few false positives.

    Uses a blocked Bloom filter, whose fixed size makes it safe to broadcast.
    """
    key_hash = xxhash64(*on)
    word_index = pmod(shiftright(key_hash, 18), lit(NUM_WORDS)).alias("_word")

    def bit_mask(hash_index: int) -> Column:
        bit_position = shiftright(key_hash, 6 * hash_index).bitwiseAND(63).cast("int")
        return call_function("shiftleft", lit(1).cast("bigint"), bit_position)

    key_mask = bit_mask(0).bitwiseOR(bit_mask(1)).bitwiseOR(bit_mask(2))
    bloom_filter = keys.groupBy(word_index).agg(bit_or(key_mask).alias("_bits"))
    joined = df.select("*", word_index).join(broadcast(bloom_filter), "_word", "left")
    might_contain = col("_bits").bitwiseAND(key_mask).eqNullSafe(key_mask)
    return joined.select(*df.columns, might_contain.alias("is_suspect"))
