"""BM25 scoring (Robertson and Zaragoza, 2009): a term's score is its ``idf`` times its ``tf_saturation``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, lit, log, rint, try_multiply

K1 = 1.2
B = 0.75
SCORE_DECIMALS = 6


def idf(doc_count: Column, doc_freq: Column) -> Column:
    """Return the inverse document frequency of a term that occurs in ``doc_freq`` of ``doc_count`` documents."""
    return log(1 + (doc_count - doc_freq + 0.5) / (doc_freq + 0.5))


def tf_saturation(
    tf: Column,
    length: Column,
    avg_length: Column,
    k1: Column | float = K1,
    b: Column | float = B,
) -> Column:
    """Return the weight of ``tf`` occurrences in a field of ``length`` tokens, saturating at ``k1 + 1``."""
    return (k1 + 1) * tf / (tf + k1 * (1 - b + b * length / avg_length))


def quantize_score(score: Column | str) -> Column:
    """Convert the score to whole millionths, so that floating-point summation order cannot reorder hits."""
    return rint(try_multiply(score, lit(10.0**SCORE_DECIMALS)))


def meets_min_score(score: Column | str, min_score: Column) -> Column:
    """Return whether the score, rounded as for sorting, is at least ``min_score``; true if ``min_score`` is null."""
    return min_score.isNull() | (
        quantize_score(score) / 10.0**SCORE_DECIMALS >= min_score
    )


def relevance_order(*tie_breakers: str) -> list[Column]:
    """Return sort columns that order hits by descending ``score``, then by ``tie_breakers``."""
    return [quantize_score("score").desc(), *map(col, tie_breakers)]
