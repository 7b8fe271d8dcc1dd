"""Convert clauses stored in columns to conditions that can be joined with documents.

A clause becomes a list of conditions combined with OR. The list is empty if the clause cannot match
anything (e.g. an unknown field), and null if the clause is incompatible with its field.

A condition reads one ``source`` of a document and applies one of these tests:

- ``equal``: the source contains the single key.
- ``phrase``: it contains all ``keys`` in sequence, within ``slack`` positions.
- ``between``: it contains a value from ``low`` to ``high``; the keys are the buckets covering that range.
- ``prefix``, ``regexp``, ``fuzzy``, ``swapping``, ``span``: it contains a term that satisfies ``matches_pattern``;
  the keys are anchors used to prefilter the vocabulary.
- ``automaton``: like ``regexp``, for expressions that must not be matched by backtracking.
- ``open_phrase``: a phrase whose last key is the anchor of a prefix.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Collection, Iterator, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_repeat,
    base64,
    coalesce,
    concat,
    element_at,
    exists,
    forall,
    greatest,
    least,
    left,
    levenshtein,
    lit,
    regexp_instr,
    regexp_replace,
    sequence,
    size,
    split_part,
    struct,
    transform,
    upper,
    when,
)

from shelfscan.functions import fields, patterns
from shelfscan.functions.columns import any_of, digest, case_when, let, switch
from shelfscan.functions.text import tokens
from shelfscan.functions.values import (
    ORDINAL,
    as_term,
    range_bucket,
    ordinal,
    read_text,
    integer_range_bound,
)
from shelfscan.schema import (
    EXTRA,
    JSON_KINDS,
    STRING_KINDS,
    UNDECLARED_PREFIX,
    INTEGRAL_KINDS,
    Kind,
    Mapping,
    undeclared_field_name,
)

CONDITION_TYPE = f"""struct<
    source: string, test: string, keys: array<string>, value: string, slack: int, start: string,
    low: {ORDINAL}, high: {ORDINAL}>"""
PATTERN_TESTS = (
    "prefix",
    "regexp",
    "automaton",
    "fuzzy",
    "swapping",
    "span",
    "open_phrase",
)
PHRASE_TESTS = ("phrase", "open_phrase")
_FULL_TEXT_KINDS = ("match", "match_phrase")

# A source name is one of these view prefixes followed by the field name.
TERMS = "terms:"
BANDS = "bands:"
PRESENCE = "presence:"
MATCH_ALL_SOURCE = PRESENCE + "doc_id"
_UNDECLARED_SOURCE_PATTERN = rf"(?s)\A(\w+:{UNDECLARED_PREFIX})(.*)"


class LeafColumns(NamedTuple):
    """The columns that describe a clause, mirroring the attributes of ``Leaf``."""

    kind: Column
    field: Column
    value: Column
    low: Column
    high: Column
    include_low: Column
    include_high: Column
    slack: Column
    swaps: Column
    fixed: Column


def leaf_columns(
    kind: Column | str, field: Column | str, value: Column, slack: Column | int = 0
) -> LeafColumns:
    """Build a clause from a single value (``low#high`` for a range). String arguments are treated as literals."""
    low, high = (
        coalesce(split_part(value, lit("#"), lit(part_num)), lit(""))
        for part_num in (1, 2)
    )
    return LeafColumns(
        *map(lit, (kind, field, value, low, high, False, False, slack, False, 0))
    )


def build_conditions(
    leaf: LeafColumns, kinds: Sequence[str], mapping: Mapping
) -> Column:
    """Build the conditions for a clause whose kind is one of ``kinds``."""

    def has_field_kind(*field_kinds: Kind) -> Column:
        undeclared_prefixes = [
            undeclared_field_name("", kind)
            for kind in field_kinds
            if kind in JSON_KINDS and EXTRA in mapping.fields
        ]
        return any_of(
            [
                leaf.field.isin(mapping.names(*field_kinds)),
                *map(leaf.field.startswith, undeclared_prefixes),
            ]
        )

    # On non-text fields, match and match_phrase are plain term queries, so they share one term expression.
    is_term = leaf.kind.isin(*_FULL_TEXT_KINDS) & ~has_field_kind(Kind.TEXT)
    required_kinds = dict.fromkeys(
        [*kinds, *(["term"] if set(kinds) & set(_FULL_TEXT_KINDS) else [])]
    )
    is_unknown = ~leaf.field.isin(list(mapping.fields))

    def build_for_kind(kind: str) -> Column:
        if kind == "match_all":
            return match_all_conditions()
        cases = [
            (has_field_kind(*field_kinds), conditions)
            for field_kinds, conditions in _BUILDERS[kind](leaf, mapping)
        ]
        return case_when([*cases, (is_unknown, array())])

    return switch(
        when(is_term, "term").otherwise(leaf.kind),
        {kind: build_for_kind(kind) for kind in required_kinds},
    )


def match_all_conditions() -> Column:
    """Build the conditions for a match_all query."""
    return array(_condition(lit(MATCH_ALL_SOURCE), "equal", array(lit(""))))


def word_conditions(field: Column | str, terms: Column | str) -> Column:
    """Build one condition per term for a known text field. A string ``field`` is treated as a literal."""
    return transform(
        terms, lambda term: _condition(_source(TERMS, field), "equal", array(term))
    )


def phrase_conditions(
    field: Column | str, terms: Column, slack: Column | int = 0
) -> Column:
    """Build the phrase condition for a text field, or an empty array if there are no terms."""

    def build_from_terms(bound_terms: Column) -> Column:
        test = when(size(bound_terms) > 1, "phrase").otherwise("equal")
        condition = _condition(
            _source(TERMS, field),
            test,
            bound_terms,
            slack=when(size(bound_terms) > 1, slack).otherwise(0),
        )
        return when(size(bound_terms) > 0, array(condition)).otherwise(array())

    return let(terms, build_from_terms)


def clause(
    conditions: Column, occur: Column | str = "should", boost: Column | float = 1.0
) -> Column:
    """Build one element of a query's ``clauses`` array."""
    struct_fields = map(lit, (occur, boost, conditions))
    return struct(*struct_fields).cast(
        f"struct<occur: string, boost: double, conditions: array<{CONDITION_TYPE}>>"
    )


def with_implicit_match_all(clauses: Column) -> Column:
    """Append a match_all filter if every clause is a must_not clause."""

    def add_match_all(bound_clauses: Column) -> Column:
        all_must_not = forall(bound_clauses.occur, lambda occur: occur == "must_not")
        return when(
            all_must_not,
            array_append(bound_clauses, clause(match_all_conditions(), "filter")),
        ).otherwise(bound_clauses)

    return let(clauses, add_match_all)


def field_mismatch_error(clauses: Column | str) -> Column:
    """Return an error message if any clause's type or value is incompatible with its field, otherwise null."""
    return when(
        exists(clauses, lambda query_clause: query_clause.conditions.isNull()),
        "a clause does not suit its field",
    )


def term_id(term: Column) -> Column:
    """Return the ``condition_id`` of a single-term lookup."""
    return concat(lit("="), term)


def condition_id(condition: Column) -> Column:
    """Return a short ID that identifies a condition within its source."""
    return when(condition.test == "equal", term_id(condition["keys"][0])).otherwise(
        base64(digest(condition))
    )


def source_family(source: Column) -> Column:
    """Strip any undeclared field path from a source. Families have low cardinality, whereas paths are unbounded."""
    return regexp_replace(source, _UNDECLARED_SOURCE_PATTERN, "$1")


def is_undeclared(family: str) -> bool:
    """Return whether the source family represents undeclared fields."""
    return bool(re.match(_UNDECLARED_SOURCE_PATTERN, family))


def source_entries(
    family: str, mapping: Mapping, path_entry: Column | None = None
) -> tuple[Column, Column]:
    """Return a document's keys for a source and, for range buckets, the value corresponding to each key.

    For an undeclared family, ``path_entry`` is one element of ``json_tree.values_by_path``.
    """
    view, _, name = family.partition(":")
    field = mapping.field(name)
    null_values = lit(None).cast(f"array<{ORDINAL}>")
    values = (
        fields.values(field) if path_entry is None else path_entry[field.kind.value]
    )
    if f"{view}:" == TERMS:
        return (
            fields.terms(field)
            if path_entry is None
            else fields.to_terms(values, field.kind)
        ), null_values
    if f"{view}:" == PRESENCE:
        return (
            array_repeat(
                lit(""), least(size(values), lit(1)) if path_entry is None else 1
            ),
            null_values,
        )
    buckets = transform(
        values, lambda value: range_bucket(value, field.kind).cast("string")
    )
    return buckets, transform(values, lambda value: ordinal(value, field.kind))


def get_anchors(condition: Column) -> Column:
    """Return the condition's anchor keys, or null if its test is not in ``PATTERN_TESTS``."""
    last_key = F.slice(condition["keys"], -1, 1)
    return when(condition.test == "open_phrase", last_key).when(
        condition.test.isin(*PATTERN_TESTS), condition["keys"]
    )


def is_within_bounds(condition: Column, value: Column) -> Column:
    """Return whether an ordinal is within the condition's bounds; true if it is unbounded."""
    return (condition.low.isNull() | (value >= condition.low)) & (
        condition.high.isNull() | (value <= condition.high)
    )


def matches_pattern(
    condition: Column, term: Column, active_tests: Collection[str]
) -> Column:
    """Return whether a term matches a condition whose pattern test is in ``active_tests``; null for an automaton."""
    has_prefix = term.startswith(condition.start)
    predicate_builders = {
        "prefix": lambda: term.startswith(condition.value),
        "open_phrase": lambda: term.startswith(condition.value),
        # Unlike rlike, regexp_instr only recompiles its pattern when the pattern changes.
        "regexp": lambda: regexp_instr(term, condition.value) > 0,
        "fuzzy": lambda: (
            has_prefix
            & levenshtein(term, condition.value, patterns.MAX_EDITS).between(
                0, condition.slack
            )
        ),
        "swapping": lambda: has_prefix
        & patterns.within_damerau_distance(condition.value, term, condition.slack),
        "span": lambda: is_within_bounds(condition, ordinal(term, Kind.KEYWORD)),
    }
    predicates = {
        name: build()
        for name, build in predicate_builders.items()
        if name in active_tests
    }
    return (
        switch(condition.test, predicates) if predicates else lit(None).cast("boolean")
    )


def _source(view: str, field: Column | str) -> Column:
    return concat(lit(view), lit(field))


def _condition(
    source: Column,
    test: Column | str,
    keys: Column,
    value: Column | None = None,
    slack: Column | int = 0,
    start: Column | None = None,
    low: Column | None = None,
    high: Column | None = None,
) -> Column:
    return struct(*map(lit, (source, test, keys, value, slack, start, low, high))).cast(
        CONDITION_TYPE
    )


# Each builder yields pairs of supported field kinds and the clause's conditions for those kinds.
Cases = Iterator[tuple[Sequence[Kind], Column]]


def _build_term(leaf: LeafColumns, mapping: Mapping) -> Cases:
    non_string_kinds = [
        [kind] for kind in Kind if kind not in STRING_KINDS and mapping.names(kind)
    ]
    for kinds in (STRING_KINDS, *non_string_kinds):
        key = as_term(_read(leaf.value, kinds[0]), kinds[0])
        yield kinds, when(
            key.isNotNull(),
            array(_condition(_source(TERMS, leaf.field), "equal", array(key))),
        )


def _build_match(leaf: LeafColumns, _: Mapping) -> Cases:
    yield [Kind.TEXT], word_conditions(leaf.field, tokens(leaf.value))


def _build_match_phrase(leaf: LeafColumns, _: Mapping) -> Cases:
    yield [Kind.TEXT], phrase_conditions(leaf.field, tokens(leaf.value), leaf.slack)


def _build_match_phrase_prefix(leaf: LeafColumns, mapping: Mapping) -> Cases:
    def build_from_terms(terms: Column) -> Column:
        last_term = element_at(terms, -1)
        is_phrase = size(terms) > 1
        keys = array_append(
            F.slice(terms, 1, size(terms) - 1), patterns.start_anchor(last_term)
        )
        test = when(is_phrase, "open_phrase").otherwise("prefix")
        slack = when(is_phrase, leaf.slack).otherwise(0)
        return when(
            size(terms) > 0,
            _build_pattern(leaf, test, keys, value=last_term, slack=slack),
        ).otherwise(array())

    yield [Kind.TEXT], let(tokens(leaf.value), build_from_terms)
    yield from _build_prefix(leaf, mapping)


def _build_exists(leaf: LeafColumns, _: Mapping) -> Cases:
    yield list(Kind), array(
        _condition(_source(PRESENCE, leaf.field), "equal", array(lit("")))
    )


def _build_pattern(
    leaf: LeafColumns, test: Column | str, anchors: Column, **kwargs: Column
) -> Column:
    return array(_condition(_source(TERMS, leaf.field), test, anchors, **kwargs))


def _build_prefix(leaf: LeafColumns, _: Mapping) -> Cases:
    yield STRING_KINDS, _build_pattern(
        leaf, "prefix", array(patterns.start_anchor(leaf.value)), value=leaf.value
    )


def _build_wildcard(leaf: LeafColumns, _: Mapping) -> Cases:
    anchors = patterns.wildcard_anchors(leaf.value)
    yield STRING_KINDS, _build_pattern(
        leaf, "regexp", anchors, value=patterns.wildcard_regexp(leaf.value)
    )


def _build_regexp(leaf: LeafColumns, _: Mapping) -> Cases:
    test = when(
        leaf.value.rlike(patterns.BACKTRACKING_RISK_PATTERN), "automaton"
    ).otherwise("regexp")
    conditions = _build_pattern(
        leaf,
        test,
        patterns.regexp_anchors(leaf.value),
        value=patterns.full_match_regexp(leaf.value),
    )
    yield STRING_KINDS, when(patterns.is_valid_regexp(leaf.value), conditions)


def _build_fuzzy(leaf: LeafColumns, _: Mapping) -> Cases:
    anchors = patterns.fuzzy_anchors(leaf.value, leaf.slack)
    test = when(leaf.swaps, "swapping").otherwise("fuzzy")
    prefix = left(leaf.value, leaf.fixed)
    yield STRING_KINDS, _build_pattern(
        leaf, test, anchors, value=leaf.value, slack=leaf.slack, start=prefix
    )


def _build_range(leaf: LeafColumns, mapping: Mapping) -> Cases:
    bounds = [
        (leaf.low, when(leaf.include_low, 0).otherwise(1)),
        (leaf.high, when(leaf.include_high, 0).otherwise(-1)),
    ]
    if mapping.names(*STRING_KINDS):
        low, high = (ordinal(text, Kind.KEYWORD, offset) for text, offset in bounds)
        yield STRING_KINDS, _build_pattern(
            leaf,
            "span",
            patterns.range_anchors(leaf.low, leaf.high),
            low=low,
            high=high,
        )
    if mapping.names(*INTEGRAL_KINDS):
        yield INTEGRAL_KINDS, _build_between(
            leaf,
            Kind.DOUBLE,
            *(integer_range_bound(text, offset) for text, offset in bounds),
        )
    for kind in (Kind.DOUBLE, Kind.DATE):
        if mapping.names(kind):
            yield [kind], _build_between(
                leaf,
                kind,
                *(ordinal(_read(text, kind), kind, offset) for text, offset in bounds),
            )


def _build_between(leaf: LeafColumns, kind: Kind, low: Column, high: Column) -> Column:
    min_value, max_value = (
        ("0001-01-01", "9999-12-31") if kind is Kind.DATE else (f"-{2**64}", f"{2**64}")
    )
    first_bucket = range_bucket(_read(coalesce(leaf.low, lit(min_value)), kind), kind)
    last_bucket = range_bucket(_read(coalesce(leaf.high, lit(max_value)), kind), kind)
    buckets = sequence(first_bucket, greatest(first_bucket, last_bucket)).cast(
        "array<string>"
    )
    has_valid_bounds = (leaf.low.isNull() | low.isNotNull()) & (
        leaf.high.isNull() | high.isNotNull()
    )
    return when(
        has_valid_bounds,
        array(
            _condition(
                _source(BANDS, leaf.field), "between", buckets, low=low, high=high
            )
        ),
    )


def _read(text: Column, kind: Kind) -> Column:
    """Parse a clause value, uppercasing dates to restore the T separator if the value was lowercased."""
    return read_text(upper(text) if kind is Kind.DATE else text, kind)


_BUILDERS: dict[str, Callable[[LeafColumns, Mapping], Cases]] = {
    "term": _build_term,
    "match": _build_match,
    "match_phrase": _build_match_phrase,
    "match_phrase_prefix": _build_match_phrase_prefix,
    "exists": _build_exists,
    "prefix": _build_prefix,
    "wildcard": _build_wildcard,
    "regexp": _build_regexp,
    "fuzzy": _build_fuzzy,
    "range": _build_range,
}
LEAF_KINDS = ("match_all", *_BUILDERS)
