"""Compile a single query to a filter column. Comparisons on plain columns are pushed down to the Parquet scan."""

from __future__ import annotations

import math
import re
from collections.abc import Callable
from datetime import datetime
from decimal import Decimal

from pyspark.errors import IllegalArgumentException
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    exists,
    levenshtein,
    lit,
    lower,
    regexp_like,
    size,
)

from shelfscan.errors import RequestError, InvalidFieldValueError
from shelfscan.functions import fields
from shelfscan.functions.columns import all_of, any_of, count_true, let
from shelfscan.functions.highlight import in_phrase, split_segments
from shelfscan.functions.json_tree import values_by_path
from shelfscan.functions.patterns import (
    BACKTRACKING_RISK_PATTERN,
    check_linear,
    linear_matches,
    full_match_regexp,
    wildcard_regexp,
    within_damerau_distance,
)
from shelfscan.functions.text import WORD_CHARACTERS, phrase_count, tokenize
from shelfscan.functions.values import LITERAL_PATTERNS
from shelfscan.plans.query import WORD_KINDS, Leaf, Query, iter_leaves
from shelfscan.schema import EXTRA, STRING_KINDS, INTEGRAL_KINDS, Field, Kind, Mapping

INTEGRAL_LIMITS = {Kind.INTEGER: 2**31, Kind.LONG: 2**63}

_TOKEN_START = rf"(?:\A|[^{WORD_CHARACTERS}])"
_TOKEN_END = f"(?![{WORD_CHARACTERS}])"

Test = Callable[[Column], Column]


def build_predicate(query: Query, mapping: Mapping) -> Column:
    """Build a predicate that is true for rows matching the query, and false or null otherwise."""
    if isinstance(query, Leaf):
        try:
            return _leaf_predicate(query, mapping)
        except InvalidFieldValueError:
            if not mapping.field(query.field).lenient:
                raise
            return lit(False)
    predicates = [build_predicate(clause, mapping) for clause in query.required]
    predicates += [
        ~coalesce(build_predicate(clause, mapping), lit(False))
        for clause in query.must_not
    ]
    should_predicates = [build_predicate(clause, mapping) for clause in query.should]
    if query.should_needed == 1:
        predicates.append(any_of(should_predicates))
    elif query.should_needed:
        predicates.append(count_true(should_predicates) >= query.should_needed)
    return all_of(predicates)


def get_query_terms(leaf: Leaf, field: Field) -> list[str]:
    """Return the terms that a term, match or phrase condition looks up in a string field."""
    return (
        tokenize(leaf.value)
        if field.kind is Kind.TEXT and leaf.kind != "term"
        else [leaf.value]
    )


def mark_matching_segments(query: Query, field: Field) -> Column:
    """Split a text field with ``split_segments``, marking tokens that match any condition outside must_not."""
    field_leaves = [
        leaf
        for leaf in iter_leaves(query, ("must", "filter", "should"))
        if leaf.field == field.name
    ]
    direct_leaves = [
        leaf
        for leaf in field_leaves
        if leaf.kind != "exists" and not _needs_automaton(leaf)
    ]

    def matches_leaf(
        leaf: Leaf, tokens: Column, token: Column, position: Column
    ) -> Column:
        if leaf.kind == "match_phrase" and not leaf.slack:
            return in_phrase(
                tokens,
                token,
                position,
                lit(get_query_terms(leaf, field)).cast("array<string>"),
            )
        if leaf.kind == "match_phrase_prefix":
            return token.isin(get_query_terms(leaf, field)) | any_of(
                map(token.startswith, get_query_terms(leaf, field)[-1:])
            )
        return (
            token.isin(get_query_terms(leaf, field))
            if leaf.kind in WORD_KINDS
            else _value_predicate(leaf, field)(token)
        )

    def build_segments(automaton_terms: Column) -> Column:
        def is_marked(tokens: Column, token: Column, position: Column) -> Column:
            return any_of(
                [
                    array_contains(automaton_terms, token),
                    *(
                        matches_leaf(leaf, tokens, token, position)
                        for leaf in direct_leaves
                    ),
                ]
            )

        return split_segments(fields.field_text(field), is_marked)

    return let(
        _automaton_matches(list(filter(_needs_automaton, field_leaves)), field),
        build_segments,
    )


def _needs_automaton(leaf: Leaf) -> bool:
    return leaf.kind == "regexp" and bool(
        re.search(BACKTRACKING_RISK_PATTERN, leaf.value)
    )


def _automaton_matches(regexps: list[Leaf], field: Field) -> Column:
    if not regexps:
        return array().cast("array<string>")
    return linear_matches(
        array(*(_validate_regexp(leaf.value) for leaf in regexps)), fields.terms(field)
    )


def _leaf_predicate(leaf: Leaf, mapping: Mapping) -> Column:
    if leaf.kind == "match_all":
        return lit(True)
    if (field := mapping.field(leaf.field)) is None:
        return lit(False)
    if leaf.kind == "exists" and field.name not in mapping.fields:
        return array_contains(values_by_path(EXTRA).path, ".".join(field.path))
    if field.kind in STRING_KINDS and _needs_automaton(leaf):
        return size(_automaton_matches([leaf], field)) > 0
    if field.kind is Kind.TEXT and leaf.kind != "exists":
        return (
            _word_predicate(leaf, field)
            if leaf.kind in WORD_KINDS
            else _token_predicate(leaf, field)
        )
    value = fields.stored_value(field)
    predicate = _value_predicate(leaf, field)
    return exists(value, predicate) if field.multi_valued else predicate(value)


def _word_predicate(leaf: Leaf, field: Field) -> Column:
    """Match terms and phrases directly against the text, so the search stops at the first occurrence.

    If a match requires a specific substring, a cheaper substring check filters out most rows first.
    """
    text = lower(fields.field_text(field))
    terms = get_query_terms(leaf, field)
    if not terms or terms != tokenize(leaf.value):
        return lit(False)
    if leaf.kind == "match" and len(terms) > 1:
        return text.rlike(
            f"{_TOKEN_START}(?:{'|'.join(dict.fromkeys(terms))}){_TOKEN_END}"
        )
    prefilter = text.contains(max(terms, key=len))
    if leaf.slack:
        return prefilter & (phrase_count(fields.terms(field), terms, leaf.slack) > 0)
    return prefilter & text.rlike(
        _TOKEN_START + f"[^{WORD_CHARACTERS}]+".join(terms) + _TOKEN_END
    )


def _token_predicate(leaf: Leaf, field: Field) -> Column:
    """Return whether any token of a text field matches a pattern or falls within a range."""
    text = lower(fields.field_text(field))
    if leaf.kind == "match_phrase_prefix":
        terms = get_query_terms(leaf, field)
        return (
            phrase_count(fields.terms(field), terms, leaf.slack, open_end=True) > 0
            if terms
            else lit(False)
        )
    if leaf.kind == "prefix" and tokenize(leaf.value) == [leaf.value]:
        return text.contains(leaf.value) & text.rlike(_TOKEN_START + leaf.value)
    has_matching_token = exists(fields.terms(field), _value_predicate(leaf, field))
    if leaf.kind == "wildcard":
        return (
            text.contains(max(re.split("[*?]", leaf.value), key=len))
            & has_matching_token
        )
    return has_matching_token


def _value_predicate(leaf: Leaf, field: Field) -> Test:
    """Build the predicate for a single token, keyword or typed value."""
    if leaf.kind == "exists":
        return lambda value: value.isNotNull()
    if leaf.kind in WORD_KINDS:
        literal = _to_typed_literal(leaf.value, field)
        return lambda value: value == literal
    if leaf.kind == "range":
        return _range_predicate(leaf, field)
    if field.kind not in STRING_KINDS:
        raise RequestError(
            f"{leaf.kind} needs a text or keyword field, but {field.name} is of type {field.kind}"
        )
    if leaf.kind in ("prefix", "match_phrase_prefix"):
        return lambda value: value.startswith(leaf.value)
    if leaf.kind == "fuzzy":
        return lambda value: value.startswith(
            leaf.value[: leaf.fixed]
        ) & _is_within_edit_distance(value, leaf)
    regexp = (
        wildcard_regexp(lit(leaf.value))
        if leaf.kind == "wildcard"
        else _validate_regexp(leaf.value)
    )
    return lambda value: regexp_like(value, regexp)


def _is_within_edit_distance(value: Column, leaf: Leaf) -> Column:
    if leaf.swaps:
        return within_damerau_distance(lit(leaf.value), value, lit(leaf.slack))
    return levenshtein(value, lit(leaf.value), leaf.slack) >= 0


def _validate_regexp(text: str) -> Column:
    """Validate a regex on the JVM, since Spark uses Java regex syntax, and return it as a full-match pattern."""
    try:
        SparkSession.active()._jvm.java.util.regex.Pattern.compile(text)
    except IllegalArgumentException:
        raise RequestError(f"malformed regular expression: {text!r}") from None
    check_linear(text)
    return full_match_regexp(lit(text))


def _range_predicate(leaf: Leaf, field: Field) -> Test:
    if field.kind in INTEGRAL_KINDS:
        min_value, max_value = _get_integer_bounds(leaf, field)
        return lambda value: (
            value.between(min_value, max_value)
            if min_value <= max_value
            else lit(False)
        )
    bound_checks = []
    if leaf.low is not None:
        low = _to_typed_literal(leaf.low, field)
        bound_checks.append(
            lambda value: value >= low if leaf.include_low else value > low
        )
    if leaf.high is not None:
        high = _to_typed_literal(leaf.high, field)
        bound_checks.append(
            lambda value: value <= high if leaf.include_high else value < high
        )
    return lambda value: all_of(
        [value.isNotNull(), *(check(value) for check in bound_checks)]
    )


def _get_integer_bounds(leaf: Leaf, field: Field) -> tuple[int, int]:
    """Convert decimal range bounds to inclusive integer bounds; comparing as doubles would lose precision."""
    min_value = -INTEGRAL_LIMITS[field.kind]
    max_value = INTEGRAL_LIMITS[field.kind] - 1
    if leaf.low is not None:
        low = Decimal(_validate_literal_format(leaf.low, field, Kind.DOUBLE))
        min_value = max(
            min_value, math.ceil(low) if leaf.include_low else math.floor(low) + 1
        )
    if leaf.high is not None:
        high = Decimal(_validate_literal_format(leaf.high, field, Kind.DOUBLE))
        max_value = min(
            max_value, math.floor(high) if leaf.include_high else math.ceil(high) - 1
        )
    return min_value, max_value


def _to_typed_literal(text: str, field: Field) -> Column:
    """Parse text as a literal of the field's type. Invalid values fail on the driver rather than in a task."""
    if field.kind in STRING_KINDS:
        return lit(text)
    if field.kind is Kind.DATE:
        try:
            timestamp = datetime.fromisoformat(
                _validate_literal_format(text.upper(), field, Kind.DATE)
            )
        except ValueError:
            raise _type_mismatch_error(text, field) from None
        return lit(timestamp.isoformat()).cast("timestamp_ntz")
    _validate_literal_format(text, field, field.kind)
    if field.kind in INTEGRAL_KINDS:
        if (
            not -INTEGRAL_LIMITS[field.kind]
            <= Decimal(text)
            < INTEGRAL_LIMITS[field.kind]
        ):
            raise _type_mismatch_error(text, field)
        return lit(int(text))
    return lit(float(text) if field.kind is Kind.DOUBLE else text == "true")


def _validate_literal_format(text: str, field: Field, kind: Kind) -> str:
    if not re.fullmatch(LITERAL_PATTERNS[kind], text):
        raise _type_mismatch_error(text, field)
    return text


def _type_mismatch_error(text: str, field: Field) -> InvalidFieldValueError:
    return InvalidFieldValueError(
        f"{text!r} does not suit {field.name}, which is of type {field.kind}"
    )
