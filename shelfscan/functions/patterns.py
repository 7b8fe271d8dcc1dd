"""Term pattern matching, and anchors that turn a pattern search into an equi-join.

An anchor is a short join key that a pattern shares with every term it can match. Its first character
identifies the anchor type. The rest is a prefix, suffix or infix of the term, or a typo-tolerant sample of its
leading characters plus its length. Patterns are evaluated only against terms that share an anchor.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    char,
    coalesce,
    concat,
    exists,
    flatten,
    left,
    levenshtein,
    lit,
    overlay,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    replace,
    reverse,
    right,
    rpad,
    sequence,
    split,
    substr,
    substring,
    transform,
    translate,
    try_reflect,
    when,
)

from shelfscan.errors import RequestError
from shelfscan.functions.columns import case_when, or_empty
from shelfscan.functions.python_helpers import apply_helper
from shelfscan.functions.text import WORD_CHARACTERS

START, END, INSIDE, SAMPLE = "<", ">", "+", "~"
ANCHOR_LENGTH = 3
SAMPLE_LENGTH = 2
MAX_EDITS = 2

_LITERAL = f"[-{WORD_CHARACTERS}]"
_NOT_OPTIONAL = "(?![?*{])"

# Java's regex engine can overflow the stack or backtrack catastrophically. That requires a repeated group, three
# unbounded quantifiers or nine branch points. Regexes that may contain these use Arrow's linear-time engine instead.
BACKTRACKING_RISK_PATTERN = r"\)[*+{]|\A(?:[^*+,]*+[*+,]){3}|\A(?:[^?|]*+[?|]){9}"


def full_match_regexp(regexp: Column) -> Column:
    """Wrap a regex so that it must match the entire term, with DOTALL enabled."""
    return concat(lit(r"(?s)\A(?:"), regexp, lit(r")\z"))


def wildcard_regexp(pattern: Column) -> Column:
    """Convert a wildcard pattern to a regex. Only ``*`` (any sequence) and ``?`` (one character) are special.

    Every ``*`` except the last becomes an atomic group that stops at the first match of the text after it.
    This preserves all matches and prevents exponential backtracking on patterns with many wildcards.
    """
    escaped = translate(
        regexp_replace(pattern, r"[\p{Punct}&&[^*?]]", r"\\$0"), "?", "."
    )
    atomic = regexp_replace(escaped, r"\*([^*]*)(?=\*)", "(?>*?$1)")
    return full_match_regexp(replace(atomic, lit("*"), lit(".*")))


def is_valid_regexp(regexp: Column) -> Column:
    """Return whether the regex compiles; a malformed one would otherwise fail the whole job."""
    compile_method = (lit("java.util.regex.Pattern"), lit("compile"))
    return (
        try_reflect(*compile_method, regexp).isNotNull()
        & try_reflect(*compile_method, full_match_regexp(regexp)).isNotNull()
    )


def check_linear(regexp: str) -> None:
    """Reject a regex that matches ``BACKTRACKING_RISK_PATTERN`` and uses syntax Arrow lacks, such as lookahead."""
    if re.search(BACKTRACKING_RISK_PATTERN, regexp) and not _has_automaton(regexp):
        raise RequestError(
            f"regular expression cannot be matched in linear time: {regexp!r}"
        )


def is_linear(regexp: Column) -> Column:
    """Return whether ``check_linear`` would accept the regex."""
    return coalesce(
        apply_helper(
            _has_automaton,
            "boolean",
            when(regexp.rlike(BACKTRACKING_RISK_PATTERN), regexp),
        ),
        lit(True),
    )


def matches_linearly(regexp: Column, term: Column) -> Column:
    """Test the term against a ``full_match_regexp`` regex in linear time; false where the regex is null."""

    def match_batch(regexps: pa.Array, terms: pa.Array) -> pa.Array:
        match_mask = np.zeros(len(terms), bool)
        indexed_regexps = pa.table(
            {"regexp": regexps, "row": np.arange(len(terms))}
        ).drop_null()
        for group in (
            indexed_regexps.group_by("regexp", use_threads=False)
            .aggregate([("row", "list")])
            .to_pylist()
        ):
            match_mask[group["row_list"]] = pc.match_substring_regex(
                terms.take(group["row_list"]), group["regexp"]
            )
        return pa.array(match_mask)

    return arrow_udf(match_batch, "boolean")(regexp, term)


def linear_matches(regexps: Column, terms: Column) -> Column:
    """Return the terms that match any of the full-match regexes, in linear time; null if there are no regexes."""

    def filter_terms(_: bool, patterns: list[str], candidates: list[str]) -> list[str]:
        match_mask = pc.match_substring_regex(
            pa.array(candidates, pa.string()),
            "|".join(f"(?:{pattern})" for pattern in patterns),
        )
        return [
            term
            for term, is_match in zip(candidates, match_mask.to_pylist())
            if is_match
        ]

    has_regexps = F.size(regexps) > 0
    array_args = (or_empty(when(has_regexps, column)) for column in (regexps, terms))
    return apply_helper(
        filter_terms, "array<string>", when(has_regexps, True), *array_args
    )


def _has_automaton(regexp: str) -> bool:
    try:
        pc.match_substring_regex(pa.array([""]), rf"(?s)\A(?:{regexp})\z")
    except (pa.ArrowInvalid, UnicodeEncodeError):
        return False
    return True


def within_damerau_distance(word: Column, term: Column, max_edits: Column) -> Column:
    """Return whether the word is within ``max_edits`` (up to 2) of the term; an adjacent transposition is one edit."""

    def bigram(text: Column, pos: Column) -> Column:
        return substring(text, pos, 2)

    def any_bigram_position(
        text: Column, predicate: Callable[[Column], Column]
    ) -> Column:
        return (F.length(text) > 1) & exists(
            sequence(lit(1), F.length(text) - 1), predicate
        )

    def matches_transposed_at(word_pos: Column, term_pos: Column) -> Column:
        word_suffix = substr(word, word_pos + 2)
        term_suffix = substr(term, term_pos + 2)
        remaining_edits = (
            max_edits
            - 1
            - levenshtein(left(word, word_pos - 1), left(term, term_pos - 1))
        )
        has_second_transposition = any_bigram_position(
            word_suffix,
            lambda pos: overlay(word_suffix, reverse(bigram(word_suffix, pos)), pos)
            == term_suffix,
        )
        suffix_matches = (levenshtein(word_suffix, term_suffix) <= remaining_edits) | (
            (remaining_edits > 0) & has_second_transposition
        )
        return (
            (term_pos > 0)
            & (bigram(term, term_pos) == reverse(bigram(word, word_pos)))
            & suffix_matches
        )

    matches_transposed = any_bigram_position(
        word,
        lambda i: exists(sequence(i - 1, i + 1), lambda j: matches_transposed_at(i, j)),
    )
    distance = levenshtein(term, word, 2 * MAX_EDITS)
    return distance.between(0, 2 * max_edits) & (
        (distance <= max_edits) | matches_transposed
    )


def start_anchor(text: Column, length: int = ANCHOR_LENGTH) -> Column:
    """Return the prefix anchor shared by all terms that start with ``text``."""
    return concat(lit(START), substring(text, 1, length))


def end_anchor(text: Column, length: int = ANCHOR_LENGTH) -> Column:
    """Return the suffix anchor shared by all terms that end with ``text``."""
    return concat(lit(END), right(text, lit(length)))


def wildcard_anchors(pattern: Column) -> Column:
    """Anchor a wildcard pattern on the longer of its literal prefix and suffix, falling back to an infix."""
    prefix = start_anchor(regexp_extract(pattern, r"\A[^*?]*", 0))
    suffix = end_anchor(regexp_extract(pattern, r"[^*?]*+\z", 0))
    return array(
        when(F.length(suffix) > F.length(prefix), suffix).otherwise(
            _prefix_or_infix_anchor(prefix, pattern, "[^*?]")
        )
    )


def _prefix_or_infix_anchor(
    start: Column, pattern: Column, literal_regexp: str
) -> Column:
    """Return the prefix anchor or, if it is empty, the first literal infix. One character is not selective enough."""
    infix = coalesce(
        *(
            regexp_substr(pattern, lit(f"(?:{literal_regexp}){{{size}}}"))
            for size in (ANCHOR_LENGTH, 2)
        )
    )
    return coalesce(when(start == START, concat(lit(INSIDE), infix)), start)


def regexp_anchors(regexp: Column) -> Column:
    """Return a prefix or infix anchor per regex alternative; the empty prefix if no literal is guaranteed."""
    # Replace escapes, character classes and two levels of groups with a dot, leaving only top-level alternations.
    simplified = regexp
    for construct in (r"\\.", r"\[\^?+[^\[\]]+\]", r"\([^()\[]*\)", r"\([^()\[]*\)"):
        simplified = regexp_replace(simplified, construct, ".")
    leading_literal_group = rf"\A\((?:\?:)?((?:{_LITERAL}|\|)++)\){_NOT_OPTIONAL}"
    is_too_complex = regexp.rlike(r"\\[Qc]|\(\?[^:]") | simplified.rlike(r"[(\[]")
    alternatives = (
        when(is_too_complex, "")
        .when(
            regexp.startswith("(") & ~simplified.contains("|"),
            regexp_extract(regexp, leading_literal_group, 1),
        )
        .otherwise(simplified)
    )
    literal_prefix = rf"\A(?:{_LITERAL}{_NOT_OPTIONAL})*+"

    def branch_anchor(branch: Column) -> Column:
        # Escapes can span several characters, and the digits in a quantifier are not literals.
        infix_source = when(
            ~regexp.contains("\\"), regexp_replace(branch, r"\{[^}]*\}", "*")
        )
        return _prefix_or_infix_anchor(
            start_anchor(regexp_extract(branch, literal_prefix, 0)),
            infix_source,
            _LITERAL + _NOT_OPTIONAL,
        )

    return array_distinct(transform(split(alternatives, r"\|"), branch_anchor))


def range_anchors(low: Column, high: Column) -> Column:
    """Anchor a string range on the common prefix of its bounds."""
    prefix_cases = [
        (
            start_anchor(low, length) == start_anchor(high, length),
            start_anchor(low, length),
        )
        for length in range(ANCHOR_LENGTH, 0, -1)
    ]
    return array(case_when(prefix_cases).otherwise(START))


def fuzzy_anchors(word: Column, max_edits: Column) -> Column:
    """Return the word's sample anchors. Every term within ``max_edits`` shares at least one of them."""
    samples = case_when(
        (max_edits == edit_count, array(*_samples(word, edit_count)))
        for edit_count in range(MAX_EDITS + 1)
    )
    lengths = sequence(F.length(word) - max_edits, F.length(word) + max_edits)
    anchors = transform(
        samples,
        lambda sample: transform(lengths, lambda length: _with_length(sample, length)),
    )
    return array_distinct(flatten(anchors))


def _with_length(sample: Column, length: Column) -> Column:
    """Append the length encoded as one character, so that all sample anchors have the same shape."""
    return concat(sample, char(ord("0") + pmod(length, lit(64))))


def _samples(word: Column, max_edits: int) -> list[Column]:
    """Return subsequences of the leading ``SAMPLE_LENGTH + max_edits`` characters, where the first unedited ones lie."""
    prefix = rpad(word, SAMPLE_LENGTH + max_edits, " ")
    chars = [substring(prefix, i + 1, 1) for i in range(SAMPLE_LENGTH + max_edits)]
    return [
        concat(lit(SAMPLE), *subsequence)
        for subsequence in combinations(chars, SAMPLE_LENGTH)
    ]


def anchor_shape(anchor: Column) -> Column:
    """Return an anchor's type and length, such as ``<2``."""
    return concat(substring(anchor, 1, 1), (F.length(anchor) - 1).cast("string"))


def term_anchors(term: Column, shapes: Iterable[str]) -> Column:
    """Return a term's anchors for the given shapes."""
    anchors, infix_anchors = [], []
    for anchor_type, length in sorted(shapes):
        if anchor_type == SAMPLE:
            anchors += [
                _with_length(sample, F.length(term))
                for sample in _samples(term, MAX_EDITS)
            ]
        elif anchor_type == INSIDE:
            tagged_ngrams = regexp_replace(
                term, f"(?s)(?=(.{{{length}}})).", f"{INSIDE}$1"
            )
            infix_anchors.append(
                array_distinct(
                    regexp_extract_all(
                        tagged_ngrams, lit(f"(?s).{{{int(length) + 1}}}"), 0
                    )
                )
            )
        else:
            anchors.append(
                (start_anchor if anchor_type == START else end_anchor)(
                    term, int(length)
                )
            )
    return concat(array(*anchors), *infix_anchors)
