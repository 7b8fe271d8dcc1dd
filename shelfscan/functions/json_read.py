"""Schema-based JSON parsing. Uses the variant type, which preserves each value's JSON type."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    exists,
    expr,
    flatten,
    from_json,
    get,
    is_variant_null,
    lit,
    map_contains_key,
    map_filter,
    md5,
    named_struct,
    nullif,
    regexp_count,
    regexp_substr,
    schema_of_variant,
    sequence,
    size,
    struct,
    to_json,
    to_variant_object,
    transform,
    try_parse_json,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from shelfscan.functions.columns import any_of, let
from shelfscan.functions.values import SQL_TYPES, read_text
from shelfscan.schema import EXTRA, Kind, infer_kind

OBJECT = "map<string, variant>"
LIST = "array<variant>"

# Variant types that natively represent each field kind in JSON.
NATIVE_TYPES = {
    Kind.TEXT: "STRING",
    Kind.KEYWORD: "STRING",
    Kind.INTEGER: "BIGINT",
    Kind.LONG: "BIGINT",
    Kind.DOUBLE: "BIGINT|DECIMAL|DOUBLE",
    Kind.BOOLEAN: "BOOLEAN",
}

# Kinds that callers also send as quoted strings, mostly to avoid precision loss in JavaScript.
QUOTABLE_KINDS = (Kind.LONG, Kind.DOUBLE, Kind.BOOLEAN)

# Valid range of epoch milliseconds, covering years 1 to 9999.
EPOCH_MILLIS = (-62_135_596_800_000, 253_402_300_799_999)


def json_object(text: Column | str) -> Column:
    """Parse a JSON object into a map of variants, or return null for any other text.

    The parser stops after the first complete value, so the text is wrapped as the first element of a
    two-element array, where trailing content causes a parse failure. The second element is a sentinel
    containing a hash of the text, so the input cannot close the array by injecting its own element.
    """

    def parse(args: Column) -> Column:
        wrapped = try_parse_json(
            concat(lit("["), args.text, lit(',{"'), args.seal, lit('":0}]'))
        )
        return struct(
            wrapped.try_cast(f"array<{OBJECT}>").alias("elements"),
            args.seal.alias("seal"),
        )

    parsed = let(named_struct(lit("text"), text, lit("seal"), md5(text)), parse)
    return let(
        parsed,
        lambda x: when(map_contains_key(get(x.elements, 1), x.seal), x.elements[0]),
    )


def is_present(value: Column) -> Column:
    """Return true unless the value is missing or JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def json_string(value: Column) -> Column:
    """Return the value if it is a JSON string, otherwise null."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def json_scalar(value: Column, kind: Kind) -> Column:
    """Return the value if its JSON type matches ``kind``, else null. Dates are ISO strings or epoch milliseconds."""
    if kind is Kind.DATE:
        millis = json_scalar(value, Kind.LONG)
        since_epoch = when(millis.between(*EPOCH_MILLIS), millis) * expr(
            "INTERVAL 1 MILLISECOND"
        )
        return coalesce(
            read_text(json_string(value), kind),
            expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch,
        )
    return when(
        schema_of_variant(value).rlike(f"^(?:{NATIVE_TYPES[kind]})"),
        value.try_cast(SQL_TYPES[kind]),
    )


def json_id(text: Column, entries: Column, name: str) -> Column:
    """Extract a ``json_object`` property as a string ID, or null unless it is a non-empty string or an integer."""
    value = entries[name]
    # Integers beyond 64 bits are stored as decimals of at least 19 digits, and beyond 38 digits only as doubles.
    is_exact = schema_of_variant(value).rlike(
        r"^(?:STRING|BIGINT|DECIMAL\((?:19|[23][0-9]),0\))"
    )
    raw_value = from_json(text, StructType().add(name, StringType()))[name]
    digits = when(
        schema_of_variant(value) == "DOUBLE",
        regexp_substr(raw_value, lit(r"\A-?[0-9]+\z")),
    )
    return when(is_exact, nullif(value.cast("string"), lit(""))).otherwise(digits)


def read_value(value: Column, data_type: DataType) -> Column:
    """Convert a variant to ``data_type``, with nulls for mismatches. A single value counts as a one-element array."""
    if isinstance(data_type, StructType):
        return let(
            value.try_cast(OBJECT), lambda entries: _read_struct(entries, data_type)
        )
    if isinstance(data_type, ArrayType):
        elements = transform(
            _as_list(value), lambda element: read_value(element, data_type.elementType)
        )
        is_array = value.try_cast(LIST).isNotNull()
        return let(
            elements, lambda parsed: when(is_array | get(parsed, 0).isNotNull(), parsed)
        )
    if isinstance(data_type, StringType):
        return json_string(value)
    kind = infer_kind(data_type)
    scalar = json_scalar(value, kind)
    if kind in QUOTABLE_KINDS:
        scalar = coalesce(scalar, read_text(json_string(value), kind))
    return scalar.try_cast(data_type.simpleString())


def has_type_mismatch(value: Column, data_type: DataType) -> Column:
    """Return whether ``read_value`` would convert any non-null input value to null."""
    if isinstance(data_type, StructType):
        entries = value.try_cast(OBJECT)
        has_field_mismatch = any_of(
            has_type_mismatch(entries[field.name], field.dataType)
            for field in data_type
        )
        return is_present(value) & (entries.isNull() | has_field_mismatch)
    if isinstance(data_type, ArrayType):
        return exists(
            _as_list(value),
            lambda element: has_type_mismatch(element, data_type.elementType),
        )
    return is_present(value) & read_value(value, data_type).isNull()


def _read_struct(entries: Column, schema: StructType) -> Column:
    members = [
        read_value(entries[field.name], field.dataType).alias(field.name)
        for field in schema
    ]
    return when(entries.isNotNull(), struct(*members))


def _as_list(value: Column) -> Column:
    return coalesce(value.try_cast(LIST), array(value))


def exclude_entries(entries: Column, names: Collection[str]) -> Column:
    """Drop the map entries whose keys are in ``names``."""
    return map_filter(entries, lambda name, _: ~name.isin(*names))


def read_document(
    entries: Column, schema: StructType, ignored: Collection[str] = ()
) -> dict[str, Column]:
    """Return the stored columns of a JSON document: its declared fields, plus undeclared fields in ``extra``."""
    columns = {
        field.name: read_value(entries[field.name], field.dataType) for field in schema
    }
    undeclared = exclude_entries(entries, [*schema.names, *ignored])
    return columns | {
        EXTRA: let(undeclared, lambda extras: when(size(extras) > 0, to_json(extras)))
    }


def values_at(text: Column, path: Sequence[str]) -> Column:
    """Return all values at ``path`` in a JSON object, flattening arrays at every level."""
    # A nested array starts right after a bracket or comma, so counting those bounds the nesting depth.
    passes = sequence(lit(0), regexp_count(text, lit(r"[\[,]\s*(?=\[)")))

    def extract_field(values: Column, name: str) -> Column:
        members = transform(values, lambda value: value.try_cast(OBJECT)[name])
        return aggregate(
            passes, members, lambda acc, _: flatten(transform(acc, _as_list))
        )

    values = array(to_variant_object(json_object(text)))
    for name in path:
        values = extract_field(values, name)
    # The last key must appear literally unless it is escaped, so skip parsing text with neither the key nor escapes.
    return when(text.contains(path[-1]) | text.contains("\\"), values)
