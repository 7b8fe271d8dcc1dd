"""Resolve the field names in a request to the fields to search.

A name may be a declared field, a declared object, ``_id``, ``_type``, ``_index``, ``_all``, a ``*`` wildcard
pattern over the declared fields, or a dotted path into the undeclared fields.
"""

from __future__ import annotations

import re
from dataclasses import replace

from shelfscan.errors import RequestError
from shelfscan.functions.json_tree import path_matcher
from shelfscan.functions.nesting import Call, gather_calls, run_trampoline
from shelfscan.functions.values import LITERAL_PATTERNS
from shelfscan.plans.query import (
    MATCH_NONE,
    OCCURS,
    WORD_KINDS,
    Leaf,
    Query,
    iter_leaves,
    build_best_fields_query,
)
from shelfscan.schema import (
    ALL_FIELDS,
    EXTRA,
    STRING_KINDS,
    INTEGRAL_KINDS,
    Kind,
    Mapping,
    undeclared_field_name,
)

META_FIELD_COLUMNS = {"_index": "index_name", "_type": "index_type", "_id": "doc_id"}

# Field kinds compatible with each JSON type.
_COMPATIBLE_KINDS = {
    Kind.TEXT: STRING_KINDS,
    Kind.DOUBLE: (Kind.DOUBLE, *INTEGRAL_KINDS),
    Kind.BOOLEAN: (Kind.BOOLEAN,),
}


def bind_fields(query: Query, mapping: Mapping) -> Query:
    """Return the query with each leaf bound to the fields that its field name resolves to."""

    def bind_node(node: Query) -> Call:
        if isinstance(node, Leaf):
            return node if node.field is None else _bind_leaf(node, mapping)
        clause_lists = yield gather_calls(
            gather_calls(map(bind_node, getattr(node, occur))) for occur in OCCURS
        )
        return replace(node, **dict(zip(OCCURS, clause_lists)))

    return run_trampoline(bind_node(query))


def reject_wildcard_fields(query: Query) -> None:
    """Reject wildcard field names and ``_all``, which are unsafe in a delete as they may miss an intended field."""
    for leaf in iter_leaves(query):
        if leaf.field == ALL_FIELDS or "*" in (leaf.field or ""):
            raise RequestError(f"a delete must name its fields, not {leaf.field}")


def is_analyzed_field(name: str, mapping: Mapping) -> bool:
    """Return whether search values are tokenized for the named field."""
    field = mapping.fields.get(META_FIELD_COLUMNS.get(name, name))
    return field is None or field.kind is Kind.TEXT


def _bind_leaf(leaf: Leaf, mapping: Mapping) -> Query:
    names = _resolve_field_names(leaf, mapping)
    if leaf.json_type:
        names = [
            name
            for name in names
            if mapping.field(name).kind in _COMPATIBLE_KINDS[leaf.json_type]
        ]
    return build_best_fields_query(leaf, names) if names else MATCH_NONE


def _resolve_field_names(leaf: Leaf, mapping: Mapping) -> list[str]:
    for name in (leaf.field, META_FIELD_COLUMNS.get(leaf.field)):
        if name in mapping.fields:
            return [name]
    matches_path = path_matcher(["*" if leaf.field == ALL_FIELDS else leaf.field])
    declared = [field for field in mapping.content if matches_path(field.name)]
    names = [
        field.name
        for field in declared
        if leaf.kind == "exists" or field.kind in STRING_KINDS
    ]
    if "*" in leaf.field:
        return names
    if declared and leaf.field != ALL_FIELDS:
        return names if leaf.kind == "exists" else []
    return names + [
        undeclared_field_name(leaf.field, kind)
        for kind in _undeclared_kinds(leaf)
        if EXTRA in mapping.fields
    ]


def _undeclared_kinds(leaf: Leaf) -> list[Kind]:
    """Infer the kinds to search from what the value parses as, since an undeclared field has no fixed type."""

    def parses_as(kind: Kind, *texts: str | None) -> bool:
        return all(
            text is None or re.fullmatch(LITERAL_PATTERNS[kind], text) for text in texts
        )

    if leaf.kind == "range" and parses_as(Kind.DOUBLE, leaf.low, leaf.high):
        return [Kind.DOUBLE]
    non_string_kinds = (Kind.DOUBLE, Kind.BOOLEAN) if leaf.kind in WORD_KINDS else ()
    return [
        Kind.TEXT,
        *(kind for kind in non_string_kinds if parses_as(kind, leaf.value)),
    ]
