"""Small general-purpose column helpers."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce
from operator import add, and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    explode,
    lit,
    sha2,
    struct,
    substring,
    to_json,
    transform,
    unhex,
    when,
)


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND, returning true for empty input."""
    return _tree_reduce(and_, list(conditions) or [lit(True)])


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false for empty input."""
    return _tree_reduce(or_, list(conditions) or [lit(False)])


def sum_of(values: Iterable[Column]) -> Column:
    """Sum the columns, returning 0 for empty input."""
    return _tree_reduce(add, list(values) or [lit(0)])


def _tree_reduce(
    combine: Callable[[Column, Column], Column], columns: list[Column]
) -> Column:
    """Reduce columns as a balanced tree, since a chain of thousands of operators overflows the planner's stack."""
    mid = len(columns) // 2
    return (
        combine(
            _tree_reduce(combine, columns[:mid]), _tree_reduce(combine, columns[mid:])
        )
        if mid
        else columns[0]
    )


def count_true(conditions: Iterable[Column]) -> Column:
    """Count the conditions that are true, treating null as false."""
    return sum_of(when(condition, 1).otherwise(0) for condition in conditions)


def case_when(cases: Iterable[tuple[Column, object]]) -> Column:
    """Return the value paired with the first true condition, or null if none matches."""
    first, *rest = cases
    return reduce(lambda acc, case: acc.when(*case), rest, when(*first))


def switch(selector: Column, values: dict[str, Column]) -> Column:
    """Return the value whose key equals ``selector``, or null if none matches."""
    return case_when((selector == str(key), value) for key, value in values.items())


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass the result to ``body``.

    Spark re-evaluates an expression at every reference, and once per element inside a lambda.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def evaluate_once(value: Column) -> Column:
    """Wrap ``value`` for a ``select`` so that downstream filters reuse the result instead of recomputing it.

    ``value`` must not read multiple fields of the same struct column, or Spark 4.1 prunes the wrong columns.
    """
    return explode(array(value))


def or_empty(values: Column | str) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(values, array())


def digest(*columns: Column | str) -> Column:
    """Return a 128-bit hash of the columns, wide enough to replace them as a join key."""
    return unhex(substring(sha2(to_json(struct(*columns)), 256), 1, 32))
