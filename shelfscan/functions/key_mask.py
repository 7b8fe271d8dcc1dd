"""A 512-bit, single-hash Bloom filter for strings, with no false negatives and occasional false positives."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

MASK_WORDS = 8


def build_key_mask(key_col: str) -> Column:
    """Aggregate the values of ``key_col`` into a bitmask."""
    word, bit = _bit_position(key_col)
    word_exprs = (
        f"bit_or(if({word} = {index}, shiftleft(1L, {bit}), 0))"
        for index in range(MASK_WORDS)
    )
    return expr(f"array({', '.join(word_exprs)})")


def might_contain(mask_col: str, key_col: str) -> Column:
    """Return false only if the value of ``key_col`` is definitely not in the bitmask ``mask_col``."""
    word, bit = _bit_position(key_col)
    return expr(f"getbit({mask_col}[{word}], {bit}) = 1")


def _bit_position(key_col: str) -> tuple[str, str]:
    return (
        f"pmod(hash({key_col}), {MASK_WORDS})",
        f"shiftrightunsigned(hash({key_col}), 26)",
    )
