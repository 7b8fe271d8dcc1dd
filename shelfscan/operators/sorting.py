"""Build a single sort order for the hits of a batch in which each query has its own sort fields.

Each document gets a sort key for every field and direction used in the batch, and each hit selects the keys
its query sorts by. All keys share the same components and ordering, with nulls last.

Selecting a key takes one array lookup per component. Building a struct per hit would make the generated method
too large for the JVM to JIT-compile.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_position,
    asc_nulls_last,
    bitwise_not,
    coalesce,
    col,
    concat,
    desc_nulls_last,
    get,
    lit,
    when,
)

from shelfscan.functions.fields import sort_value
from shelfscan.functions.relevance import quantize_score
from shelfscan.functions.values import as_term
from shelfscan.operators.index import ShardedIndex
from shelfscan.plans.request import SCORE_FIELD
from shelfscan.schema import DOCUMENT_KEY, INTEGRAL_KINDS, Field, Kind

KEY_ORDER = {
    "whole": asc_nulls_last,
    "fraction": asc_nulls_last,
    "rising": asc_nulls_last,
    "falling": desc_nulls_last,
}
KEY_TYPES = {
    "whole": "bigint",
    "fraction": "double",
    "rising": "string",
    "falling": "string",
}


def resolve_sort_order(
    index: ShardedIndex, hits: DataFrame
) -> tuple[DataFrame, list[Column]]:
    """Return the hits and order for ``results.rank``, following each query's ``sort``. The document key breaks ties."""
    sort_entries = index.batch.queries.selectExpr("posexplode(sort) AS (place, entry)")
    num_positions, distinct_sorts = sort_entries.selectExpr(
        "coalesce(max(place) + 1, 0)", "sort_array(collect_set(entry))"
    ).collect()[0]
    field_sorts = [
        (name, descending) for name, descending in distinct_sorts if name != SCORE_FIELD
    ]

    enriched_hits = index.with_query(
        hits,
        *(
            column
            for position in range(num_positions)
            for column in _sort_key_selectors(position, field_sorts)
        ),
    )
    sort_keys = [
        _encode_sort_key(index.mapping.fields[name], descending)
        for name, descending in field_sorts
    ]
    key_arrays = [
        array(*(lit(key.get(part)) for key in sort_keys))
        .cast(f"array<{data_type}>")
        .alias(f"stored_{part}")
        for part, data_type in KEY_TYPES.items()
    ]
    enriched_hits = (
        index.with_document(enriched_hits, *key_arrays)
        if field_sorts
        else enriched_hits.select("*", *key_arrays)
    )

    key_parts = {
        f"key_{position}_{part}": (position, part)
        for position in range(num_positions)
        for part in KEY_ORDER
    }
    keyed_hits = enriched_hits.select(
        *hits.columns,
        *(_select_sort_key_part(*spec).alias(name) for name, spec in key_parts.items()),
    )
    return keyed_hits, [
        *(KEY_ORDER[part](name) for name, (_, part) in key_parts.items()),
        *map(col, DOCUMENT_KEY),
    ]


def _encode_sort_key(field: Field, descending: bool) -> dict[str, Column]:
    """Encode a value with its direction: numbers are inverted if descending, and text has one component per direction."""
    value = sort_value(field, descending)
    if field.kind in INTEGRAL_KINDS:
        return {
            "whole": (
                bitwise_not(value.cast("bigint"))
                if descending
                else value.cast("bigint")
            )
        }
    if field.kind is Kind.DOUBLE:
        return {
            "fraction": -value.cast("double") if descending else value.cast("double")
        }
    return {"falling" if descending else "rising": as_term(value, field.kind)}


def _sort_key_selectors(
    position: int, field_sorts: list[tuple[str, bool]]
) -> list[Column]:
    """Resolve a query's sort entry at ``position`` to the index of a field's sort key or a sign for the score."""
    entry = get("sort", position)
    labels = lit([f"{int(descending)}{name}" for name, descending in field_sorts]).cast(
        "array<string>"
    )
    key_index = (
        array_position(labels, concat(entry.descending.cast("int"), entry.field)).cast(
            "int"
        )
        - 1
    )
    score_sign = when(
        entry.field == SCORE_FIELD, 1.0 - 2 * entry.descending.cast("int")
    )
    return [key_index.alias(f"pick_{position}"), score_sign.alias(f"sign_{position}")]


def _select_sort_key_part(position: int, part: str) -> Column:
    field_value = get(f"stored_{part}", col(f"pick_{position}"))
    return (
        coalesce(field_value, col(f"sign_{position}") * quantize_score("score"))
        if part == "fraction"
        else field_value
    )
