"""Tokenization. A token is a maximal run of Unicode letters, marks, numbers and underscores in lowercased text."""

from __future__ import annotations

import unicodedata
from collections.abc import Callable, Sequence
from itertools import groupby

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    flatten,
    forall,
    get,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from shelfscan.functions.columns import all_of, any_of, let, or_empty

WORD_CHARACTERS = r"\p{L}\p{M}\p{N}_"
TOKEN = f"[{WORD_CHARACTERS}]+"


def tokens(text: Column | str) -> Column:
    """Tokenize a text column, preserving order and duplicates; return an empty array for null."""
    return or_empty(regexp_extract_all(lower(text), lit(TOKEN), 0))


def tokenize(text: str) -> list[str]:
    """Tokenize a Python string using the same rules as ``tokens``."""
    runs = groupby(
        text.lower(), lambda char: char == "_" or unicodedata.category(char)[0] in "LMN"
    )
    return ["".join(run) for is_word, run in runs if is_word]


def term_count(terms: Column, term: Column | str) -> Column:
    """Count the occurrences of ``term`` in ``terms``."""
    return size(terms) - size(array_remove(terms, term))


def phrase_count(
    terms: Column, phrase: Sequence[str], slack: int = 0, open_end: bool = False
) -> Column:
    """Count the positions at which the phrase starts, including overlapping matches.

    ``slack`` is the phrase slop: each term may occur up to that many positions after its expected position,
    provided at least one is at its exact position. With ``open_end``, the last term is matched as a prefix.
    """

    def matches_term(term: Column, offset: int) -> Column:
        return (
            term.startswith(phrase[offset])
            if open_end and offset == len(phrase) - 1
            else term == phrase[offset]
        )

    def find_exact_matches(doc_terms: Column) -> Column:
        return F.filter(
            doc_terms,
            lambda _, start: all_of(
                matches_term(get(doc_terms, start + i), i) for i in range(len(phrase))
            ),
        )

    def find_sloppy_matches(doc_terms: Column) -> Column:
        starts = sequence(lit(-len(phrase)), size(doc_terms))
        return F.filter(
            starts,
            lambda start: _matches_with_slop(
                doc_terms, start, matches_term, len(phrase), slack
            ),
        )

    return size(let(terms, find_sloppy_matches if slack else find_exact_matches))


def _matches_with_slop(
    terms: Column,
    start: Column,
    matches_term: Callable[[Column, int], Column],
    phrase_length: int,
    slack: int,
) -> Column:
    def find_positions(offset: int) -> Column:
        candidates = sequence(
            start + offset,
            start + offset + least(lit(slack), size(terms) + phrase_length),
        )
        return F.filter(candidates, lambda pos: matches_term(get(terms, pos), offset))

    def all_terms_match(positions_by_term: Column) -> Column:
        has_enough_positions = (
            size(array_distinct(flatten(positions_by_term))) >= phrase_length
        )
        return (
            forall(positions_by_term, lambda positions: size(positions) > 0)
            & has_enough_positions
        )

    has_exact_position = any_of(
        matches_term(get(terms, start + i), i) for i in range(phrase_length)
    )
    return has_exact_position & let(
        array(*map(find_positions, range(phrase_length))), all_terms_match
    )


def term_frequencies(terms: Column | str) -> Column:
    """Return the distinct terms and their counts as an array of ``struct<token, tf>`` in code point order."""

    def run_length_encode(sorted_terms: Column) -> Column:
        def build_term_counts(run_ends: Column) -> Column:
            return transform(
                run_ends,
                lambda end, i: struct(
                    sorted_terms[end - 1], end - zeroifnull(get(run_ends, i - 1))
                ),
            )

        end_markers = transform(
            sorted_terms,
            lambda term, i: when(~term.eqNullSafe(get(sorted_terms, i + 1)), i + 1),
        )
        return let(array_compact(end_markers), build_term_counts)

    return let(sort_array(terms), run_length_encode).cast(
        "array<struct<token: string, tf: int>>"
    )
