"""Bloom-style prefiltering that keeps unneeded long texts out of a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

MASK_WORDS = 2**19


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return all rows whose key is in ``keys_df``, plus some false positives, without shuffling ``df``.

    The keys are hashed into a bitmask of at most ``MASK_WORDS`` 64-bit words, which is broadcast. The false positive
    rate is below 10% for up to three million keys; with many more, the mask saturates and every row passes.
    """
    word_index = pmod(xxhash64(key), lit(MASK_WORDS))
    bit = call_function(
        "shiftleft",
        lit(1).cast("long"),
        shiftrightunsigned(xxhash64(key), 58).cast("int"),
    )
    mask = keys_df.groupBy(word_index.alias("mask_word")).agg(
        bit_or(bit).alias("mask_bits")
    )
    is_set = (word_index == col("mask_word")) & (bit.bitwiseAND(col("mask_bits")) != 0)
    return df.join(broadcast(mask), is_set, "left_semi")
