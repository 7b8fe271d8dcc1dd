"""Parsing and traversal of arbitrarily nested input, using an explicit stack to avoid Python's recursion limit."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Generator, Iterable
from typing import Any

# A recursive function written as a generator: it yields its sub-calls and is sent their results.
Call = Generator["Call", Any, Any]

_STRING_BRACKET_OR_REST = re.compile(
    r'"(?:[^"\\]++|\\.)*+"?|[\[\]{}]|[^\[\]{}"]++', re.DOTALL
)


def run_trampoline(call: Call) -> Any:
    """Run a generator-based recursive call to completion and return its result."""
    stack, result = [call], None
    while stack:
        try:
            stack.append(stack[-1].send(result))
            result = None
        except StopIteration as stop:
            stack.pop()
            result = stop.value
    return result


def gather_calls(calls: Iterable[Call]) -> Call:
    """Run the calls in order and collect their results in a list."""
    results = []
    for call in calls:
        results.append((yield call))
    return results


def parse_object(
    text: str, parse_float: Callable[[str], object] = float
) -> dict | None:
    """Parse a JSON object, or return None for any other text."""
    try:
        try:
            # int() rejects NaN and Infinity, which Python accepts by default although they are not valid JSON.
            parsed = json.loads(text, parse_float=parse_float, parse_constant=int)
        except RecursionError:
            parsed = _parse_iteratively(text, parse_float)
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def _parse_iteratively(text: str, parse_float: Callable[[str], object]) -> object:
    """Parse each array and object at its closing bracket, using NaN as a placeholder for nested containers."""

    def parse(tokens: list[str], nested: list) -> object:
        nested.reverse()
        return json.loads(
            "".join(tokens),
            parse_float=parse_float,
            parse_constant=lambda name: nested.pop() if nested else int(name),
        )

    stack = [([], [])]
    for token in _STRING_BRACKET_OR_REST.findall(text):
        if token in ("[", "{"):
            stack.append(([], []))
        stack[-1][0].append(token)
        if token in ("]", "}") and len(stack) > 1:
            container = parse(*stack.pop())
            stack[-1][0].append(" NaN ")
            stack[-1][1].append(container)
    return parse(*stack[-1])
