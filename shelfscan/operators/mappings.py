"""Schemas of collections: declared, extended, applied and inferred."""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    inline,
    lit,
    map_from_entries,
    min_by,
    struct,
    transform,
    try_element_at,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    ByteType,
    DataType,
    DoubleType,
    FloatType,
    IntegerType,
    IntegralType,
    LongType,
    NumericType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

from shelfscan.errors import MappingError
from shelfscan.functions.json_tree import value_types
from shelfscan.schema import KEYWORD, is_keyword

# The type names of a JSON mapping.
FIELD_TYPES = {
    "text": StringType(),
    "keyword": StringType(),
    "byte": ByteType(),
    "short": ShortType(),
    "integer": IntegerType(),
    "long": LongType(),
    "float": FloatType(),
    "double": DoubleType(),
    "boolean": BooleanType(),
    "date": TimestampNTZType(),
}


def parse_declared_schema(mappings: str) -> StructType:
    """The schema that ``{"properties": {name: {"type": ...} or {"properties": ...}}}`` declares."""
    try:
        parsed = json.loads(mappings)
    except ValueError as error:
        raise MappingError(f"mappings are not JSON: {error}") from None
    schema = _parse_declared_field("the mapping", parsed).dataType
    if not isinstance(schema, StructType):
        raise MappingError("the mapping needs properties")
    return schema


def _parse_declared_field(name: str, entry: object) -> StructField:
    match entry:
        case {"properties": dict(members)} if members:
            return StructField(
                name,
                StructType(
                    [_parse_declared_field(*member) for member in members.items()]
                ),
            )
        case {"type": str(type_name)} if type_name in FIELD_TYPES:
            return StructField(
                name,
                FIELD_TYPES[type_name],
                metadata=KEYWORD if type_name == "keyword" else None,
            )
    raise MappingError(
        f"{name} needs properties or one of the types {', '.join(FIELD_TYPES)}"
    )


def extend_schema(existing: StructType, offered: StructType) -> StructType:
    """The existing fields followed by the new ones. A known field cannot change its type or become a keyword."""
    merged = {field.name: field for field in existing}
    for field in offered.toNullable():
        known = merged.setdefault(field.name, field)
        if isinstance(known.dataType, StructType) and isinstance(
            field.dataType, StructType
        ):
            merged[field.name] = StructField(
                field.name, extend_schema(known.dataType, field.dataType)
            )
        elif known.simpleString() != field.simpleString() or is_keyword(
            field
        ) > is_keyword(known):
            raise MappingError(f"the known field {field.name} cannot change its type")
    return StructType(list(merged.values()))


def union_widened(tables: Sequence[DataFrame]) -> DataFrame:
    """All rows with all fields. Where types differ, numbers take a wider type and everything else becomes text."""
    schema = reduce(_widen_type, (table.schema for table in tables))
    return reduce(
        lambda left, right: left.union(right),
        (table.select(*conform_to_schema(table, schema)) for table in tables),
    )


def _widen_type(left: DataType, right: DataType) -> DataType:
    match left, right:
        case StructType(), StructType():
            merged = {field.name: field for field in left}
            for field in right:
                known = merged.get(field.name, field)
                metadata = KEYWORD if is_keyword(known) and is_keyword(field) else None
                merged[field.name] = StructField(
                    field.name,
                    _widen_type(known.dataType, field.dataType),
                    True,
                    metadata,
                )
            return StructType(list(merged.values()))
        case ArrayType(), ArrayType():
            return ArrayType(_widen_type(left.elementType, right.elementType))
        case _ if left == right:
            return left
        case IntegralType(), IntegralType():
            return LongType()
        case NumericType(), NumericType():
            return DoubleType()
    return StringType()


def conform_to_schema(
    rows: DataFrame, schema: StructType | str, sources: dict[str, Column] | None = None
) -> list[Column]:
    """The columns that give ``rows`` the schema.

    A field comes from ``sources`` or else, at any depth, from the field of its name. It is null if there
    is neither or where the value does not convert.
    """
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    by_name = _members(lambda name: col(f"`{name}`"), rows.schema, schema)
    given = {
        name: value.try_cast(schema[name].dataType).alias(name)
        for name, value in (sources or {}).items()
        if name in by_name
    }
    return list((by_name | given).values())


def _members(
    member: Callable[[str], Column], present: StructType, wanted: StructType
) -> dict[str, Column]:
    columns = {}
    for field in wanted:
        held = present[field.name].dataType if field.name in present.names else None
        value = lit(None) if held is None else member(field.name)
        converted = _align_fields_by_name(value, held, field.dataType).try_cast(
            field.dataType
        )
        columns[field.name] = converted.alias(field.name, metadata=field.metadata)
    return columns


def _align_fields_by_name(
    value: Column, held: DataType | None, wanted: DataType
) -> Column:
    """A cast pairs the members of structs by position, so they are first put in the wanted order."""
    if isinstance(held, StructType) and isinstance(wanted, StructType):
        return when(
            value.isNotNull(), struct(*_members(value.getField, held, wanted).values())
        )
    if isinstance(held, ArrayType) and isinstance(wanted, ArrayType) and held != wanted:
        return transform(
            value,
            lambda element: _align_fields_by_name(
                element, held.elementType, wanted.elementType
            ),
        )
    return value


def infer_fields(lines: DataFrame) -> DataFrame:
    """Per collection and path: the type first seen, the lines with a value, and those with another type.

    Lines are counted per list of types, of which there are only a few, so no line is looked at twice.
    """
    field = ("index_name", "field_path")
    typed = lines.select("index_name", "line_id", inline(value_types("payload")))
    shapes = typed.groupBy(*field, "types").agg(
        F.min("line_id").alias("first_line"), count("*").alias("lines")
    )
    fields = shapes.groupBy(*field).agg(
        min_by(col("types")[0], "first_line").alias("field_type"),
        F.sum("lines").alias("line_count"),
        map_from_entries(collect_list(struct("types", "lines"))).alias(
            "lines_by_types"
        ),
    )
    conforming = zeroifnull(try_element_at("lines_by_types", array("field_type")))
    return fields.select(
        *field,
        "field_type",
        "line_count",
        (col("line_count") - conforming).alias("conflicts"),
    )
