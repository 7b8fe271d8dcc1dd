"""Type coercion of JSON documents using a per-row mapping."""

from __future__ import annotations

import json
import re
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import Column

from shelfscan.functions.nesting import Call, gather_calls, parse_object, run_trampoline
from shelfscan.functions.python_helpers import apply_helper
from shelfscan.functions.values import LITERAL_PATTERNS
from shelfscan.schema import Kind


class _FloatLiteral(str):
    """The original text of a JSON number with a fraction or an exponent."""


def convert(types: Column, payload: Column) -> Column:
    """Coerce the values at the dotted paths in the ``types`` map, or return null if ``types`` is null.

    The result contains the converted ``source`` and ``bad_field``, the first path in sort order with an invalid value.
    Arrays are converted element-wise. Nulls, unmapped paths and unknown types pass through unchanged.
    """
    return apply_helper(_convert, "bad_field string, source string", types, payload)


def _convert(types: list[tuple[str, str]], payload: str) -> tuple[str | None, str]:
    converters = {path: _CONVERTERS.get(type_name) for path, type_name in types}
    invalid_paths = []

    def convert_node(path: str, value: object) -> Call:
        if isinstance(value, list):
            return f"[{','.join((yield gather_calls(convert_node(path, element) for element in value)))}]"
        if path and value is not None and (converter := converters.get(path[1:])):
            try:
                value = converter(value)
            except ValueError:
                invalid_paths.append(path[1:])
        if isinstance(value, dict):
            members = yield gather_calls(
                convert_node(f"{path}.{name}", member) for name, member in value.items()
            )
            return (
                "{"
                + ",".join(
                    f"{json.dumps(name)}:{member}"
                    for name, member in zip(value, members)
                )
                + "}"
            )
        return (
            value
            if isinstance(value, _FloatLiteral)
            else json.dumps(value, ensure_ascii=False)
        )

    source = run_trampoline(convert_node("", parse_object(payload, _FloatLiteral)))
    return min(invalid_paths, default=None), source


def _to_text(value: object) -> str:
    if isinstance(value, dict):
        raise ValueError("an object is no value")
    return str(value).lower() if isinstance(value, bool) else f"{value}"


def _validate_literal(value: object, kind: Kind) -> str:
    if not re.fullmatch(LITERAL_PATTERNS[kind], _to_text(value)):
        raise ValueError(f"not a {kind}")
    return _to_text(value)


def _to_double(value: object) -> _FloatLiteral:
    if isinstance(value, _FloatLiteral):
        return value
    return _FloatLiteral(
        re.sub(r"\A(-?)0+(?=[0-9])", r"\1", _validate_literal(value, Kind.DOUBLE))
    )


def _make_int_converter(bits: int) -> Callable[[object], int]:
    def to_int(value: object) -> int:
        if (
            not -(2 ** (bits - 1))
            <= (number := int(_validate_literal(value, Kind.LONG)))
            < 2 ** (bits - 1)
        ):
            raise ValueError("out of range")
        return number

    return to_int


def _to_date(value: object) -> int | str:
    return (
        value
        if type(value) is int
        else datetime.fromisoformat(_validate_literal(value, Kind.DATE)).isoformat()
    )


_CONVERTERS: dict[str, Callable[[object], object]] = {
    Kind.TEXT: _to_text,
    Kind.KEYWORD: _to_text,
    Kind.DOUBLE: _to_double,
    Kind.INTEGER: _make_int_converter(32),
    Kind.LONG: _make_int_converter(64),
    Kind.BOOLEAN: lambda value: _validate_literal(value, Kind.BOOLEAN) == "true",
    Kind.DATE: _to_date,
}
