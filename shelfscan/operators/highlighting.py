"""Highlight matched terms for a table of requests, each with its own field, conditions and tags."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    concat,
    exists,
    flatten,
    isnotnull,
    lit,
    size,
    when,
)

from shelfscan.functions.columns import let, evaluate_once, switch
from shelfscan.functions.fields import field_text
from shelfscan.functions.highlight import (
    POST_TAG,
    PRE_TAG,
    top_fragments,
    in_phrase,
    render_highlights,
    split_segments,
)
from shelfscan.functions.patterns import linear_matches
from shelfscan.functions.text import tokens
from shelfscan.plans.conditions import PATTERN_TESTS, TERMS, matches_pattern
from shelfscan.schema import DOCUMENT_MAPPING, Mapping


def with_highlighted_text(
    hits: DataFrame, fields: Sequence[str], mapping: Mapping = DOCUMENT_MAPPING
) -> DataFrame:
    """Add ``marked``, the full text of the requested field with its matches highlighted.

    Each row must contain the document and the request's ``highlight`` and ``clauses``. The result is null
    unless the requested field is in ``fields``.
    """
    return (
        _with_highlight_segments(hits, fields, mapping)
        .withColumn("marked", _apply_highlight_tags(col("_pieces")))
        .drop("_pieces")
    )


def with_highlighted_passages(
    hits: DataFrame,
    fields: Sequence[str],
    max_fragments: int,
    fragment_size: int,
    mapping: Mapping = DOCUMENT_MAPPING,
) -> DataFrame:
    """Like ``with_highlighted_text``, but keep only the top ``max_fragments`` fragments of ``fragment_size`` words.

    They are concatenated without a separator and counted in ``fragments``. Text without matches is returned in full.
    """
    segments = col("_pieces")
    fragments = col("_passages")
    with_fragments = _with_highlight_segments(hits, fields, mapping).withColumn(
        "_passages",
        evaluate_once(top_fragments(segments, fragment_size, max_fragments)),
    )
    output_segments = when(size(fragments) > 0, flatten(fragments)).otherwise(segments)
    return with_fragments.withColumns(
        {"marked": _apply_highlight_tags(output_segments), "fragments": size(fragments)}
    ).drop("_pieces", "_passages")


def _with_highlight_segments(
    hits: DataFrame, fields: Sequence[str], mapping: Mapping
) -> DataFrame:
    field = col("highlight.field_name")
    text = switch(field, {name: field_text(mapping.fields[name]) for name in fields})
    conditions = flatten(
        F.filter("clauses", lambda clause: clause.occur != "must_not").conditions
    )
    field_conditions = F.filter(
        conditions, lambda condition: condition.source == concat(lit(TERMS), field)
    )

    def segment_text(active_conditions: Column) -> Column:
        return split_segments(
            col("_text"),
            lambda *token_args: exists(
                active_conditions,
                lambda condition: _matches_condition(condition, *token_args),
            ),
        )

    with_conditions = hits.withColumn("_text", text).withColumn(
        "_wanted", when(isnotnull("_text"), field_conditions)
    )
    automata = F.filter(
        "_wanted", lambda condition: condition.test == "automaton"
    ).value
    with_automaton_matches = with_conditions.withColumn(
        "_accepted", linear_matches(automata, tokens("_text"))
    )
    segments = when(isnotnull("_text"), let(col("_wanted"), segment_text))
    return with_automaton_matches.withColumn("_pieces", evaluate_once(segments)).drop(
        "_text", "_wanted", "_accepted"
    )


def _matches_condition(
    condition: Column, field_tokens: Column, token: Column, position: Column
) -> Column:
    is_key = array_contains(condition["keys"], token)
    return (
        when(condition.test == "automaton", array_contains("_accepted", token))
        .when(
            condition.test.isin(*PATTERN_TESTS),
            is_key | matches_pattern(condition, token, PATTERN_TESTS),
        )
        .when(
            (condition.test == "phrase") & (condition.slack == 0),
            in_phrase(field_tokens, token, position, condition["keys"]),
        )
        .otherwise(is_key)
    )


def _apply_highlight_tags(segments: Column) -> Column:
    tags = coalesce("highlight.pre_tag", lit(PRE_TAG)), coalesce(
        "highlight.post_tag", lit(POST_TAG)
    )
    return render_highlights(segments, *tags)
