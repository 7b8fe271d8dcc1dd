"""Traversal of arbitrarily nested JSON, which requires recursion that column expressions do not support."""

from __future__ import annotations

import fnmatch
import json
import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator

from pyspark.sql import Column
from pyspark.sql.functions import to_json

from shelfscan.functions.nesting import Call, gather_calls, parse_object, run_trampoline
from shelfscan.functions.python_helpers import apply_helper
from shelfscan.schema import ALL_FIELDS, JSON_KINDS

VALUE_TYPES = {str: "text", bool: "boolean", int: "long", float: "double"}


def is_object(text: Column | str) -> Column:
    """Return whether the text is a JSON object of any depth, or null for null input."""
    return apply_helper(
        lambda json_text: parse_object(json_text) is not None, "boolean", text
    )


def values_by_path(text: Column | str) -> Column:
    """Return each dotted ``path`` that has a value at or below it, with its direct values grouped by kind.

    The first path is ``_all``, which holds every string. Non-object text and objects without values yield no entries.
    """
    values_ddl = "text: array<string>, double: array<double>, boolean: array<boolean>"
    return apply_helper(
        _values_by_path, f"array<struct<path: string, {values_ddl}>>", text
    )


def filter_source_fields(shown: Column | str, document: Column) -> Column:
    """Filter a JSON document by the ``includes`` and ``excludes`` patterns in ``shown``.

    A value is kept if its path matches an include (or there are no includes) and no exclude. The result contains
    the remaining ``paths``, their ``value_count`` and the filtered ``source``. It is null if ``shown`` is null.
    """

    def apply_filter(patterns_json: str, text: str) -> tuple:
        return _filter_source_fields(json.loads(patterns_json), text)

    filter_json = to_json(shown, {"ignoreNullFields": "false"})
    return apply_helper(
        apply_filter,
        "paths array<string>, value_count int, source string",
        filter_json,
        document,
    )


def path_matcher(patterns: Iterable[str]) -> Callable[[str], bool]:
    """Build a predicate testing whether any ``*`` wildcard pattern fully matches a dotted path or an ancestor."""
    globs = [
        re.sub(r"[?\[]", r"[\g<0>]", pattern) + suffix
        for pattern in patterns
        for suffix in ("", ".*")
    ]
    return lambda path: any(fnmatch.fnmatchcase(path, glob) for glob in globs)


def value_types(payload: Column | str) -> Column:
    """Return the distinct value types at each populated dotted path of a JSON object, in order of appearance.

    Arrays are flattened. Text that is not a JSON object yields no entries.
    """
    return apply_helper(
        _value_types, "array<struct<field_path: string, types: array<string>>>", payload
    )


def declared_fields(mappings: Column | str) -> Column:
    """Return the dotted path and type of each field declared at any depth in ``{"properties": ...}``."""
    return apply_helper(
        _declared_fields,
        "array<struct<field_path: string, field_type: string>>",
        mappings,
    )


def parse_update_edits(payload: Column) -> Column:
    """Parse a partial update ``{"doc": ...}`` into one edit per path.

    An edit either sets its path to ``value`` (JSON text) or, if ``merges`` is true, only ensures that
    an object exists there. The edit with an empty path represents the update as a whole.
    """
    return apply_helper(
        _parse_update_edits,
        "array<struct<path: array<string>, merges: boolean, value: string>>",
        payload,
    )


def apply_edits(edits: Column, document: Column) -> Column:
    """Apply the edits in order to the JSON object ``document``, or return null if ``edits`` is null."""
    return apply_helper(_apply_edits, "string", edits, document)


def _iter_scalars(document: dict | None) -> Iterator[tuple[str, object]]:
    """Yield each string, number and boolean with its dotted path, in document order."""
    stack = list(reversed((document or {}).items()))
    while stack:
        path, value = stack.pop()
        if isinstance(value, dict):
            stack += [
                (f"{path}.{name}", member) for name, member in reversed(value.items())
            ]
        elif isinstance(value, list):
            stack += [(path, element) for element in reversed(value)]
        elif value is not None:
            yield path, value


def _values_by_path(text: str) -> list[tuple]:
    path_values = defaultdict(lambda: {kind: [] for kind in JSON_KINDS})
    for path, value in _iter_scalars(parse_object(text)):
        path_values[ALL_FIELDS]["text"] += [value] if isinstance(value, str) else []
        value = float(str(value)) if type(value) is int else value
        path_values[path][VALUE_TYPES[type(value)]].append(value)
        while (path := path.rpartition(".")[0]) and path not in path_values:
            path_values[path] = path_values.default_factory()
    return [(path, *values.values()) for path, values in path_values.items()]


def _filter_source_fields(shown: dict, document: str) -> tuple:
    is_included = path_matcher(shown["includes"] or ["*"])
    is_excluded = path_matcher(shown["excludes"])

    def filter_node(path: str, value: object) -> Call:
        if isinstance(value, dict):
            members = yield gather_calls(
                filter_node(f"{path}.{name}", member) for name, member in value.items()
            )
            return {
                name: member
                for name, member in zip(value, members)
                if member is not None
            } or None
        if isinstance(value, list):
            elements = yield gather_calls(
                filter_node(path, element) for element in value
            )
            return [element for element in elements if element is not None] or None
        return value if is_included(path[1:]) and not is_excluded(path[1:]) else None

    filtered = (
        run_trampoline(filter_node("", parse_object(document, _finite_or_none))) or {}
    )
    paths = [path for path, _ in _iter_scalars(filtered)]
    return (
        sorted(set(paths)),
        len(paths),
        json.dumps(filtered, ensure_ascii=False, separators=(",", ":")),
    )


def _value_types(payload: str) -> list[tuple[str, list[str]]]:
    types_by_path = defaultdict(dict)
    for path, value in _iter_scalars(parse_object(payload)):
        types_by_path[path][VALUE_TYPES[type(value)]] = True
    return [(path, list(type_names)) for path, type_names in types_by_path.items()]


def _declared_fields(mappings: str) -> list[tuple[str, str]]:
    fields = {}

    def visit(prefix: str, properties: dict) -> Call:
        for name, entry in properties.items():
            match entry:
                case {"properties": dict(members)}:
                    yield visit(f"{prefix}{name}.", members)
                case {"type": str(field_type)}:
                    fields.setdefault(prefix + name, field_type)

    run_trampoline(visit("", parse_object(mappings)["properties"]))
    return list(fields.items())


def _parse_update_edits(payload: str) -> list[tuple]:
    edits = []
    stack = [([], parse_object(payload, _finite_or_none)["doc"])]
    while stack:
        path, value = stack.pop()
        if is_merge := isinstance(value, dict):
            stack += [([*path, name], member) for name, member in value.items()]
        edits.append((path, is_merge, None if is_merge else json.dumps(value)))
    return edits


def _apply_edits(edits: list[dict], document: str) -> str:
    root = json.loads(document, parse_float=_finite_or_none)
    for edit in edits:
        node = root
        for name in edit["path"] if edit["merges"] else edit["path"][:-1]:
            if not isinstance(node.get(name), dict):
                node[name] = {}
            node = node[name]
        if not edit["merges"]:
            node[edit["path"][-1]] = json.loads(edit["value"])
    return json.dumps(root)


def _finite_or_none(number: str) -> float | None:
    return value if math.isfinite(value := float(number)) else None
