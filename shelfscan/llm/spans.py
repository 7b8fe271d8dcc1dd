"""Column expressions for text spans: structs with ``start`` and an exclusive ``end``, in code points.

Each expression operates on a single row and is roughly linear in the text length, regardless of the span count.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_prepend,
    call_function,
    concat,
    decode,
    encode,
    greatest,
    left,
    length,
    lit,
    log2,
    make_valid_utf8,
    regexp_extract_all,
    right,
    sequence,
    size,
    split,
    struct,
    substring,
    transform,
    when,
)

from shelfscan.functions.columns import let

CONTEXT_CHARS = 40
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def matches(text: Column, pattern: Column) -> Column:
    """Return the leftmost non-overlapping matches as ``start``, ``end``, ``value``, ``before`` and ``after``.

    ``before`` and ``after`` hold up to ``CONTEXT_CHARS`` characters of context and stop at the adjacent match.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        def build_match(end: Column, i: Column) -> Column:
            return struct(
                (end - length(values[i])).alias("start"),
                end.alias("end"),
                values[i].alias("value"),
                right(gaps[i], lit(CONTEXT_CHARS)).alias("before"),
                left(gaps[i + 1], lit(CONTEXT_CHARS)).alias("after"),
            )

        end_deltas = transform(values, lambda value, i: length(gaps[i]) + length(value))
        return transform(prefix_scan(end_deltas, add), build_match)

    def locate_matches(values: Column) -> Column:
        gaps = when(size(values) > 0, split(text, pattern))
        return let(gaps, lambda bound_gaps: build_matches(values, bound_gaps))

    return let(regexp_extract_all(text, pattern, 0), locate_matches)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an integer array, doubling the stride on each pass."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = call_function("shiftleft", lit(1), level)
        return transform(
            acc,
            lambda value, i: when(i < stride, value).otherwise(
                combine(value, acc[i - stride])
            ),
        )

    return let(
        values,
        lambda array: aggregate(
            sequence(lit(0), log2(size(array) + 1).cast("int")), array, scan_step
        ),
    )


def with_running_max_end(
    spans: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Call ``func`` with the sorted spans and the running maximum of their ends.

    Entry ``i`` is the maximum ``end`` of the spans before span ``i``. One extra, final entry covers all spans.
    """

    def running_max_end(bound_spans: Column) -> Column:
        return array_prepend(prefix_scan(bound_spans["end"], greatest), 0)

    return let(
        spans,
        lambda bound_spans: let(
            running_max_end(bound_spans), lambda max_ends: func(bound_spans, max_ends)
        ),
    )


def replace_spans(
    text: Column, spans: Column, label: Callable[[Column], Column]
) -> Column:
    """Replace each span with its label. Spans must be sorted by start; overlapping spans use the first one's label."""

    # UTF-32 is fixed-width, so a code point can be indexed without scanning the preceding text.
    def rebuild_text(utf32: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return decode(
                concat(
                    lit(_BYTE_ORDER_MARK),
                    substring(utf32, 4 * start + 1, 4 * (end - start)),
                ),
                "UTF-32",
            )

        def render_span(span: Column, i: Column) -> Column:
            return when(
                span["start"] >= max_ends[i],
                concat(slice_text(max_ends[i], span["start"]), label(span)),
            )

        return concat(
            array_join(transform(sorted_spans, render_span), ""),
            slice_text(max_ends[size(sorted_spans)], length(text)),
        )

    def apply_replacements(sorted_spans: Column, max_ends: Column) -> Column:
        utf32 = encode(make_valid_utf8(text), "UTF-32")
        return when(
            size(sorted_spans) > 0,
            let(utf32, lambda encoded: rebuild_text(encoded, sorted_spans, max_ends)),
        ).otherwise(text)

    return with_running_max_end(spans, apply_replacements)
