"""Highlighting of matched words. Case, whitespace and markup are preserved, and tags are inserted literally."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrays_zip,
    concat,
    concat_ws,
    floor,
    greatest,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from shelfscan.functions.columns import let
from shelfscan.functions.text import TOKEN, tokens

PRE_TAG = "<b>"
POST_TAG = "</b>"

# Predicate on (all tokens, token, zero-based position) that decides whether to highlight the token.
Marker = Callable[[Column, Column, Column], Column]


def split_segments(text: Column, marker: Marker) -> Column:
    """Split text into ``struct<gap, word, marked>`` segments, each an original word and its leading separator.

    The last segment has no word and holds the trailing text.
    """
    highlight_flags = let(
        tokens(text),
        lambda words: transform(words, lambda word, pos: marker(words, word, pos)),
    )
    segments = arrays_zip(
        split(text, TOKEN), regexp_extract_all(text, lit(TOKEN), 0), highlight_flags
    )
    return segments.cast("array<struct<gap: string, word: string, marked: boolean>>")


def in_phrase(words: Column, word: Column, pos: Column, phrase: Column) -> Column:
    """Return whether the word at position ``pos`` is part of an occurrence of the phrase."""

    def matches_at_offset(term: Column, offset: Column) -> Column:
        return when(
            (term == word) & (pos >= offset),
            F.slice(words, pos - offset + 1, size(phrase)) == phrase,
        )

    return size(F.filter(phrase, matches_at_offset)) > 0


def count_highlights(segments: Column) -> Column:
    """Count the highlighted segments."""
    return size(F.filter(segments, lambda segment: segment.marked))


def render_highlights(segments: Column, pre_tag: Column, post_tag: Column) -> Column:
    """Concatenate the segments, wrapping each highlighted word in its own pair of tags."""

    def render_segment(segment: Column) -> Column:
        word = when(segment.marked, concat(pre_tag, segment.word, post_tag)).otherwise(
            segment.word
        )
        return concat_ws("", segment.gap, word)

    return array_join(transform(segments, render_segment), "")


def top_fragments(segments: Column, fragment_size: int, max_fragments: int) -> Column:
    """Return the top highlighted fragments of ``fragment_size`` words each, as segment arrays in text order.

    Fragments are ranked by number of distinct highlighted words, then total highlights, then
    earliest position. Text without highlights has no fragments.
    """
    last_index = greatest(
        lit(0), floor((size(segments) - 2) / fragment_size).cast("int")
    )

    def get_fragment(i: Column) -> Column:
        return F.slice(
            segments,
            i * fragment_size + 1,
            when(i == last_index, fragment_size + 1).otherwise(fragment_size),
        )

    def score_fragment(i: Column) -> Column:
        matches = transform(
            F.filter(get_fragment(i), lambda seg: seg.marked),
            lambda seg: lower(seg.word),
        )
        return struct(
            size(array_distinct(matches)).alias("variety"),
            size(matches).alias("marks"),
            (-i).alias("early"),
        )

    candidates = F.filter(
        transform(sequence(lit(0), last_index), score_fragment),
        lambda score: score.marks > 0,
    )
    top_scores = F.slice(sort_array(candidates, asc=False), 1, max_fragments)
    return transform(
        sort_array(top_scores.early, asc=False),
        lambda negated_index: get_fragment(-negated_index),
    )
