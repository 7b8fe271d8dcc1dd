"""Document store schema and the mappings that define how each field is searched."""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator
from dataclasses import dataclass, replace
from enum import StrEnum

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    FloatType,
    FractionalType,
    IntegerType,
    IntegralType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from shelfscan.errors import MappingError

DOCUMENT_KEY = ("index_name", "index_type", "doc_id")
EXTRA = "extra"
ALL_FIELDS = "_all"

# Column metadata that marks a string as a keyword. Parquet preserves it, so the mapping is stored with the table.
KEYWORD = {"kind": "keyword"}


def is_keyword(column: StructField) -> bool:
    """Check whether the column has the ``KEYWORD`` metadata."""
    return KEYWORD.items() <= column.metadata.items()


def build_stored_schema(content_schema: StructType) -> StructType:
    """Build the store schema: the document key, the declared fields and a JSON column for undeclared fields."""
    key_fields = [StructField(name, StringType()) for name in DOCUMENT_KEY]
    return StructType(
        [
            *key_fields,
            *content_schema,
            StructField(EXTRA, StringType(), metadata=KEYWORD),
        ]
    )


def get_content_schema(stored_schema: StructType) -> StructType:
    """Extract the declared content fields from a store schema."""
    return StructType(
        [field for field in stored_schema if field.name not in (*DOCUMENT_KEY, EXTRA)]
    )


_SELLER_SCHEMA = (
    StructType()
    .add("name", StringType())
    .add("city", StringType(), metadata=KEYWORD)
    .add("shipping", StructType().add("days", IntegerType()).add("fee", DoubleType()))
)
CONTENT_SCHEMA = (
    StructType()
    .add("title", StringType())
    .add("body", StringType())
    .add("code", StringType(), metadata=KEYWORD)
    .add("status", StringType(), metadata=KEYWORD)
    .add("tags", ArrayType(StringType()), metadata=KEYWORD)
    .add("price", DoubleType())
    .add("stock", LongType())
    .add("ratings", ArrayType(IntegerType()))
    .add("active", BooleanType())
    .add("published_at", TimestampNTZType())
    .add("seller", _SELLER_SCHEMA)
)
TEXT_FIELDS = ("title", "body")


class Kind(StrEnum):
    """A field's search type. Text is matched by token, all other types by exact value."""

    TEXT = "text"
    KEYWORD = "keyword"
    INTEGER = "integer"
    LONG = "long"
    DOUBLE = "double"
    BOOLEAN = "boolean"
    DATE = "date"


STRING_KINDS = (Kind.TEXT, Kind.KEYWORD)
INTEGRAL_KINDS = (Kind.INTEGER, Kind.LONG)
JSON_KINDS = (Kind.TEXT, Kind.DOUBLE, Kind.BOOLEAN)
UNDECLARED_PREFIX = f"{EXTRA}/({'|'.join(JSON_KINDS)})/"


def undeclared_field_name(path: str, kind: Kind) -> str:
    """Return the field name for JSON values of the given kind at a dotted path in ``extra``."""
    return f"{EXTRA}/{kind}/{path}"


def infer_kind(data_type: DataType) -> Kind | None:
    """Return the default kind for a Spark type, or None if the type is not searchable."""
    match data_type:
        case StringType():
            return Kind.TEXT
        case LongType():
            return Kind.LONG
        case IntegralType():
            return Kind.INTEGER
        case FractionalType():
            return Kind.DOUBLE
        case BooleanType():
            return Kind.BOOLEAN
        case DateType() | TimestampType() | TimestampNTZType():
            return Kind.DATE
    return None


@dataclass(frozen=True)
class Field:
    """A searchable field.

    ``path`` is the nested struct path or, for an undeclared field, the JSON path within ``extra``.
    An ``analyzed`` text field is stored as an array of tokens. For a ``lenient`` field, a query value
    of the wrong type matches nothing instead of causing the request to be rejected.
    """

    name: str
    kind: Kind
    path: tuple[str, ...]
    multi_valued: bool = False
    single_precision: bool = False
    undeclared: bool = False
    analyzed: bool = False
    lenient: bool = False


@dataclass(frozen=True)
class Mapping:
    """The searchable fields of a table, and the ``key`` columns that identify a row and break ties."""

    fields: dict[str, Field]
    key: tuple[str, ...] = DOCUMENT_KEY

    @classmethod
    def from_schema(
        cls,
        schema: StructType,
        keywords: Collection[str] = (),
        key: Collection[str] = DOCUMENT_KEY,
    ) -> Mapping:
        """Infer a mapping from the data types of all columns and nested fields.

        Strings map to text unless they are marked with ``KEYWORD`` or listed in ``keywords`` or ``key``. Each
        text field also gets a ``<name>.keyword`` subfield for exact matching.
        """
        fields = {}
        for field in _leaf_fields(schema):
            if field.kind is Kind.TEXT and field.name in (*keywords, *key):
                field = replace(field, kind=Kind.KEYWORD)
            fields[field.name] = field
            if field.kind is Kind.TEXT:
                keyword_field = replace(
                    field, name=f"{field.name}.keyword", kind=Kind.KEYWORD
                )
                fields[keyword_field.name] = keyword_field
        if unknown := {*keywords, *key} - fields.keys():
            raise MappingError(f"no such fields: {', '.join(sorted(unknown))}")
        return cls(fields, tuple(key))

    def with_undeclared(self, kinds: dict[str, Kind]) -> Mapping:
        """Make dotted paths inside ``extra`` searchable; only JSON values of the given kind can match."""
        if declared := kinds.keys() & self.fields.keys():
            raise MappingError(f"already declared: {', '.join(sorted(declared))}")
        undeclared_fields = {
            name: Field(
                name,
                Kind(kind),
                tuple(name.split(".")),
                multi_valued=True,
                undeclared=True,
            )
            for name, kind in kinds.items()
        }
        return replace(self, fields=self.fields | undeclared_fields)

    def among(self, others: Collection[Mapping]) -> Mapping:
        """Return a copy for cross-collection search, marking fields lenient unless identical in all ``others``."""
        fields = {
            name: replace(
                field, lenient=any(other.fields.get(name) != field for other in others)
            )
            for name, field in self.fields.items()
        }
        return replace(self, fields=fields)

    def field(self, name: str | None) -> Field | None:
        """Look up a field by name. Also resolves names built by ``undeclared_field_name`` if ``extra`` is mapped."""
        if (
            name
            and EXTRA in self.fields
            and (prefix := re.match(UNDECLARED_PREFIX, name))
        ):
            path = tuple(name[prefix.end() :].split("."))
            return Field(
                name, Kind(prefix[1]), path, multi_valued=True, undeclared=True
            )
        return self.fields.get(name)

    def only(self, *names: str) -> Mapping:
        """Return a copy of the mapping restricted to the given fields."""
        return replace(self, fields={name: self.fields[name] for name in names})

    def names(self, *kinds: Kind) -> list[str]:
        """Return the names of all fields of the given kinds."""
        return [name for name, field in self.fields.items() if field.kind in kinds]

    @property
    def content(self) -> list[Field]:
        """The document content fields, excluding key columns, ``extra`` and ``.keyword`` subfields."""
        source_fields = (
            field
            for field in self.fields.values()
            if field.name == ".".join(field.path)
        )
        return [
            field for field in source_fields if field.name not in (*self.key, EXTRA)
        ]

    @property
    def sortable(self) -> list[str]:
        """The names of all sortable (non-text) fields."""
        return [
            name for name, field in self.fields.items() if field.kind is not Kind.TEXT
        ]


def _leaf_fields(
    schema: StructType, parent_path: tuple[str, ...] = (), in_array: bool = False
) -> Iterator[Field]:
    for column in schema:
        path = (*parent_path, column.name)
        data_type = column.dataType
        multi_valued = in_array
        if isinstance(data_type, ArrayType) and not in_array:
            data_type = data_type.elementType
            multi_valued = True
        if isinstance(data_type, StructType):
            yield from _leaf_fields(data_type, path, multi_valued)
        elif kind := Kind.KEYWORD if is_keyword(column) else infer_kind(data_type):
            yield Field(
                ".".join(path),
                kind,
                path,
                multi_valued,
                isinstance(data_type, FloatType),
            )


DOCUMENT_MAPPING = Mapping.from_schema(build_stored_schema(CONTENT_SCHEMA))
