"""Conversions between typed values and strings, and a common sort key for all field types."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    greatest,
    least,
    lit,
    log2,
    month,
    signum,
    struct,
    substring_index,
    when,
)

from shelfscan.schema import INTEGRAL_KINDS, Kind

# Accepted literal format for each field type; strings are used as is.
LITERAL_PATTERNS = {
    Kind.INTEGER: r"-?[0-9]+",
    Kind.LONG: r"-?[0-9]+",
    Kind.DOUBLE: r"-?[0-9]+(\.[0-9]+)?",
    Kind.BOOLEAN: r"true|false",
    Kind.DATE: r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}(T[0-9]{2}:[0-9]{2}:[0-9]{2})?",
}

SQL_TYPES = {
    Kind.TEXT: "string",
    Kind.KEYWORD: "string",
    Kind.INTEGER: "int",
    Kind.LONG: "bigint",
    Kind.DOUBLE: "double",
    Kind.BOOLEAN: "boolean",
    Kind.DATE: "timestamp_ntz",
}

ORDINAL = "struct<whole: bigint, fraction: double, text: string, nudge: int>"

# Values outside these limits are clamped to the first or last bucket.
MAX_BUCKET_MAGNITUDE = 2.0**32
BUCKET_YEAR_RANGE = (1990, 2050)


def read_text(text: Column, kind: Kind) -> Column:
    """Parse ``text`` as a value of the given type; return null if it is not a valid literal."""
    if kind not in LITERAL_PATTERNS:
        return text
    return when(
        text.rlike(rf"\A(?:{LITERAL_PATTERNS[kind]})\z"), text.try_cast(SQL_TYPES[kind])
    )


def as_term(value: Column, kind: Kind) -> Column:
    """Return a canonical string shared by two values if and only if they are equal. Adding zero turns -0.0 into 0.0."""
    typed_value = value.cast(SQL_TYPES[kind])
    return (typed_value + 0.0 if kind is Kind.DOUBLE else typed_value).cast("string")


def ordinal(value: Column, kind: Kind, nudge: Column | int = 0) -> Column:
    """Convert a value to an ``ORDINAL``, an order-preserving sort key with the same schema for every field type.

    This lets rows of one table compare different fields without losing precision. A ``nudge`` of 1 or
    -1 sorts immediately after or before the value, as required for exclusive range bounds.
    """
    if kind is Kind.DOUBLE:
        sort_key = _ordinal(fraction=value, nudge=nudge)
    elif kind in INTEGRAL_KINDS:
        sort_key = _ordinal(whole=value, nudge=nudge)
    else:
        sort_key = _ordinal(text=as_term(value, kind), nudge=nudge)
    return when(value.isNotNull(), sort_key)


def integer_range_bound(text: Column, nudge: Column) -> Column:
    """Convert a decimal string of any length to an ``ORDINAL`` that compares exactly against 64-bit integers."""
    truncated = substring_index(text, ".", 1).try_cast("bigint")
    is_negative = text.startswith("-")
    whole = coalesce(truncated, when(is_negative, -(2**63)).otherwise(2**63 - 1))
    is_inexact = truncated.isNull() | text.rlike(r"\.0*[1-9]")
    fraction = when(~is_inexact, 0.0).when(is_negative, -0.5).otherwise(0.5)
    return when(
        read_text(text, Kind.DOUBLE).isNotNull(), _ordinal(whole, fraction, nudge=nudge)
    )


def _ordinal(
    whole: Column | int = 0,
    fraction: Column | float = 0.0,
    text: Column | str = "",
    nudge: Column | int = 0,
) -> Column:
    return struct(*map(lit, (whole, fraction, text, nudge))).cast(ORDINAL)


def range_bucket(value: Column, kind: Kind) -> Column:
    """Return a non-decreasing bucket number: one bucket per month for dates, otherwise two per power of two.

    The bucket is the equi-join key between ranges and values.
    """
    if kind is Kind.DATE:
        min_bucket, max_bucket = (lit(12 * year) for year in BUCKET_YEAR_RANGE)
        return greatest(
            min_bucket, least(max_bucket, F.year(value) * 12 + month(value))
        )
    number = value.cast("double")
    return (
        signum(number) * 2 * log2(1 + least(F.abs(number), lit(MAX_BUCKET_MAGNITUDE)))
    ).cast("int")
