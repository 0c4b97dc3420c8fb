"""A Bloom filter built from DataFrame operations, to prefilter rows before a shuffle join."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_FILTER_WORDS = 2**22

_KEYS_PER_WORD = 4
_BITS_PER_KEY = 4


def shift_left_long(value: Column, num_bits: Column) -> Column:
    """Cast ``value`` to a 64-bit integer and shift it left by ``num_bits``."""
    return F.call_function("shiftleft", value.cast("long"), num_bits.cast("int"))


def apply_bloom_filter(
    probe_df: DataFrame,
    build_df: DataFrame,
    key: str,
    max_words: int = MAX_FILTER_WORDS,
) -> DataFrame:
    """Keep ``probe_df`` rows whose ``key`` is in ``build_df``, plus some false positives.

    ``build_df`` should be materialized; ``probe_df`` is not shuffled. At most ``max_words`` 64-bit
    words are broadcast. The false positive rate rises once there are over four keys per word.
    """
    num_words = min(build_df.count() // _KEYS_PER_WORD + 1, max_words)
    word_index = F.pmod(F.xxhash64(key), F.lit(num_words))
    bit_positions = (
        F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(64)) for seed in range(_BITS_PER_KEY)
    )
    mask = reduce(
        Column.bitwiseOR,
        (shift_left_long(F.lit(1), position) for position in bit_positions),
    )
    filter_df = build_df.groupBy(word_index.alias("filter_word")).agg(
        F.bit_or(mask).alias("filter_bits")
    )
    might_contain = (word_index == F.col("filter_word")) & (
        F.col("filter_bits").bitwiseAND(mask) == mask
    )
    return probe_df.join(F.broadcast(filter_df), might_contain, "left_semi")
