"""JSON serialization of documents. Whole numbers are written as integers and null fields are omitted."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    get,
    lit,
    map_filter,
    regexp_extract_all,
    regexp_replace,
    rint,
    struct,
    to_json,
    transform,
    transform_values,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DoubleType,
    FloatType,
    MapType,
    StructType,
)

from shelfscan.functions.json_read import json_object, exclude_entries
from shelfscan.functions.paging import page_count
from shelfscan.schema import CONTENT_SCHEMA, EXTRA

OPTIONS = {"ignoreNullFields": "true", "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss"}

# Each pattern consumes entire string literals so that their contents are never mistaken for JSON syntax.
STRING = r'"(?:[^"\\]++|\\.)*+"'
NULL_ENTRY = f"{STRING}:null,?|({STRING})"
DANGLING_COMMA = rf",(?=\}})|({STRING})"
NUMBER_OR_REST = f'[-0-9][-+.0-9E]*+|(?:{STRING}|[^-0-9"])++'


def document_json(
    schema: StructType = CONTENT_SCHEMA, extra: str | None = EXTRA
) -> Column:
    """Serialize the ``schema`` columns and the undeclared fields in the ``extra`` column as one JSON object."""
    members = [
        _normalize_numbers(col(f"`{field.name}`"), field.dataType).alias(field.name)
        for field in schema
    ]
    declared_json = to_json(struct(*members), OPTIONS)
    if extra is None:
        return declared_json
    return build_json_object(
        strip_braces(declared_json), strip_braces(_undeclared_json(extra, schema.names))
    )


def json_entry(name: str, json_text: Column | str) -> Column:
    """Build an entry for ``build_json_object`` from serialized JSON, or null if ``json_text`` is null."""
    return concat(lit(f'"{name}":'), json_text)


def entries_of(*columns: Column | str) -> Column:
    """Serialize columns as entries for ``build_json_object``."""
    return strip_braces(to_json(struct(*columns), OPTIONS))


def page_entry(page_num: Column, size: Column, total: Column) -> Column:
    """Build the ``page`` entry of a response."""
    page_info = {
        "page_num": page_num,
        "page_size": size,
        "total_num": total,
        "total_page": page_count(total, size),
    }
    return entries_of(
        struct(*[value.alias(name) for name, value in page_info.items()]).alias("page")
    )


def build_json_object(*entries: Column) -> Column:
    """Build a JSON object from the non-null entries."""
    return concat(lit("{"), concat_ws(",", *entries), lit("}"))


def build_json_array(json_texts: Column) -> Column:
    """Build a JSON array from already serialized elements. Null input produces an empty array."""
    return concat(lit("["), concat_ws(",", json_texts), lit("]"))


def strip_braces(object_text: Column) -> Column:
    """Strip the outer braces from a compact JSON object, returning null if the object is empty."""
    return get(regexp_extract_all(object_text, lit(r"(?s)\A\{(.+)\}\z"), 1), 0)


def _as_integer(number: Column) -> Column:
    return when(
        (number == rint(number)) & (number < 2.0**63), number.try_cast("bigint")
    )


def _normalize_numbers(value: Column, data_type: DataType) -> Column:
    """Recursively convert floating-point values to variants so whole numbers can become integers per row."""
    if isinstance(data_type, DoubleType | FloatType):
        finite = when(F.abs(value) < float("inf"), value)
        return coalesce(_as_integer(value).cast("variant"), finite.cast("variant"))
    if isinstance(data_type, StructType):
        members = [
            _normalize_numbers(value[field.name], field.dataType).alias(field.name)
            for field in data_type
        ]
        return when(value.isNotNull(), struct(*members))
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda element: _normalize_numbers(element, data_type.elementType)
        )
    if isinstance(data_type, MapType):
        non_null_entries = map_filter(value, lambda _, member: member.isNotNull())
        return transform_values(
            non_null_entries,
            lambda _, member: _normalize_numbers(member, data_type.valueType),
        )
    return value


def _undeclared_json(extra: str, declared_names: Collection[str]) -> Column:
    """Drop null fields and normalize whole numbers in schemaless JSON by rewriting Spark's compact output."""
    compact_json = to_json(exclude_entries(json_object(extra), declared_names))
    without_nulls = regexp_replace(
        regexp_replace(compact_json, NULL_ENTRY, "$1"), DANGLING_COMMA, "$1"
    )

    def normalize_token(token: Column) -> Column:
        # Decimals already have trailing zeros stripped; only doubles are still written as 100.0 or 1.0E10.
        double = when(token.rlike(r"\A[-0-9].*(?:E|\.0\z)"), token.try_cast("double"))
        return coalesce(_as_integer(double).cast("string"), token)

    return array_join(
        transform(
            regexp_extract_all(without_nulls, lit(NUMBER_OR_REST), 0), normalize_token
        ),
        "",
    )
