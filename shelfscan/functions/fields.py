"""Column expressions for accessing the values of mapped fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_max,
    array_min,
    col,
    get,
    transform,
)

from shelfscan.functions.columns import or_empty
from shelfscan.functions.json_read import json_scalar, values_at
from shelfscan.functions.json_tree import values_by_path
from shelfscan.functions.text import tokens
from shelfscan.functions.values import as_term
from shelfscan.schema import ALL_FIELDS, EXTRA, Field, Kind


def stored_value(field: Field) -> Column:
    """Return the field's stored value: an array if it is multi-valued, otherwise a scalar."""
    if field.undeclared and field.path == (ALL_FIELDS,):
        return get(values_by_path(EXTRA), 0)[field.kind.value]
    if field.undeclared:
        return transform(
            values_at(col(EXTRA), field.path),
            lambda value: json_scalar(value, field.kind),
        )
    value = col(".".join(f"`{name}`" for name in field.path))
    if field.single_precision:
        # Cast to double via string so that a stored float 19.99 equals the query value 19.99.
        for cast_type in ("string", "double"):
            value = value.cast(
                f"array<{cast_type}>" if field.multi_valued else cast_type
            )
    return value


def with_field_value(documents: DataFrame, field: Field, value: Column) -> DataFrame:
    """Return the documents with a declared, single-valued field set to ``value``."""
    column, *subfields = field.path
    nested_path = ".".join(f"`{name}`" for name in subfields)
    return documents.withColumn(
        column, col(f"`{column}`").withField(nested_path, value) if subfields else value
    )


def values(field: Field) -> Column:
    """Return the field's non-null values as an array."""
    value = stored_value(field)
    return array_compact(or_empty(value) if field.multi_valued else array(value))


def field_text(field: Field) -> Column:
    """Return a text field as a single string, joining multiple values with spaces."""
    return (
        array_join(stored_value(field), " ")
        if field.multi_valued
        else stored_value(field)
    )


def terms(field: Field) -> Column:
    """Return the field's search terms: tokens for text fields, otherwise whole values as strings."""
    if field.kind is Kind.TEXT:
        return (
            or_empty(stored_value(field))
            if field.analyzed
            else tokens(field_text(field))
        )
    return to_terms(values(field), field.kind)


def to_terms(field_values: Column, kind: Kind) -> Column:
    """Convert an array of values to search terms (see ``terms``)."""
    return (
        tokens(array_join(field_values, " "))
        if kind is Kind.TEXT
        else transform(field_values, lambda value: as_term(value, kind))
    )


def sort_value(field: Field, descending: bool) -> Column:
    """Return the field's sort key. Multi-valued fields use the maximum when descending, otherwise the minimum."""
    value = stored_value(field)
    if not field.multi_valued:
        return value
    return array_max(value) if descending else array_min(value)
