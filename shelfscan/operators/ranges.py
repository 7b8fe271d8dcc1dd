"""Compute hit counts and first hits for many range queries without producing a row per range and document.

The range endpoints split a field's values into numbered cells, so each range maps to a span of cell numbers. Its hit
count is the difference of two prefix sums. Its first hits come from a segment tree over the cells, where every node
stores its first documents and a span is covered by a few nodes per level. Only the first documents of each cell enter
the tree, so its size scales with the number of ranges rather than the number of documents.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    concat_ws,
    dense_rank,
    desc,
    explode,
    expr,
    greatest,
    inline_outer,
    isnotnull,
    lit,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from shelfscan.functions.paging import collect_in_hit_order
from shelfscan.operators.sequences import with_previous_sum
from shelfscan.operators.skew import lookup_join, task_count, top_n_per_key
from shelfscan.plans.conditions import BANDS, source_entries
from shelfscan.schema import DOCUMENT_MAPPING, Mapping
from shelfscan.sources.scratch import materialize

# A node has 2**NODE_BITS children.
NODE_BITS = 2
FIELD_KEY = ("index_name", "source")
RANGE_KEY = (*FIELD_KEY, "low", "high")
DOCUMENT_KEY = ("index_type", "doc_id")


def run_range_queries(
    documents: DataFrame,
    ranges: DataFrame,
    fields: Sequence[str],
    limit: int,
    mapping: Mapping = DOCUMENT_MAPPING,
) -> DataFrame:
    """Add ``total`` and ``result`` (the first ``limit`` documents as ``type/id``) to each row of ``ranges``.

    ``ranges`` must have the ``RANGE_KEY`` columns: a collection and a ``between`` condition with both bounds.
    Where those are null, both output columns are null.
    """
    ranges = materialize(ranges)
    distinct_ranges = ranges.select(*RANGE_KEY).filter("low < high").distinct()
    field_values = _explode_field_values(documents, fields, mapping)
    points = _assign_cells(
        field_values,
        distinct_ranges,
        task_count(documents.sparkSession, documents.count() + ranges.count()),
    )
    points = materialize(_first_documents(points, ["number", "is_end"], limit))

    spans = distinct_ranges
    for bound in ("low", "high"):
        position = struct("before", "number").alias(f"at_{bound}")
        spans = spans.join(
            points.filter("is_end").select(
                *FIELD_KEY, col("value").alias(bound), position
            ),
            [*FIELD_KEY, bound],
        )
    spans = materialize(spans.filter("at_low.before < at_high.before"))
    max_width = spans.agg(F.max(expr("at_high.number - at_low.number"))).first()[0] or 1
    levels = explode(
        sequence(lit(0), lit(max_width.bit_length() - 1), lit(NODE_BITS))
    ).alias("level")

    cell_docs = points.filter("NOT is_end").select(
        *FIELD_KEY, *DOCUMENT_KEY, "number", levels
    )
    node_docs = _first_documents(
        cell_docs.withColumn("node", expr("number >> level")), ["level", "node"], limit
    )
    span_nodes = spans.select("*", levels).withColumn(
        "node", explode(_covering_nodes())
    )
    candidates = (
        span_nodes.join(node_docs, [*FIELD_KEY, "level", "node"])
        .select(*RANGE_KEY, *DOCUMENT_KEY)
        .distinct()
    )
    top_hits = top_n_per_key(candidates, RANGE_KEY, DOCUMENT_KEY, limit).select(
        *RANGE_KEY, "hit_no", concat_ws("/", *DOCUMENT_KEY).alias("hit")
    )

    counts = spans.select(
        *RANGE_KEY, expr("at_high.before - at_low.before AS total")
    ).union(_compute_overcounts(field_values, spans))
    results = top_hits.unionByName(counts, allowMissingColumns=True).groupBy(*RANGE_KEY)
    results = results.agg(
        F.sum("total").alias("total"), collect_in_hit_order(col("hit")).alias("result")
    )
    is_valid = isnotnull("source")
    defaults = {"total": lit(0), "result": array()}
    joined = lookup_join(ranges, results, RANGE_KEY, "left")
    return joined.withColumns(
        {
            name: when(is_valid, coalesce(name, value))
            for name, value in defaults.items()
        }
    )


def _explode_field_values(
    documents: DataFrame, fields: Sequence[str], mapping: Mapping
) -> DataFrame:
    def build_entry(source: str) -> Column:
        values = sort_array(array_distinct(source_entries(source, mapping)[1]))
        return struct(lit(source).alias("source"), values.alias("values"))

    with_entries = documents.select(
        "index_name",
        *DOCUMENT_KEY,
        array(*(build_entry(BANDS + name) for name in fields)).alias("entries"),
    )
    return with_entries.select("index_name", *DOCUMENT_KEY, inline_outer("entries"))


def _assign_cells(
    field_values: DataFrame, ranges: DataFrame, num_tasks: int
) -> DataFrame:
    """Label field values and range endpoints with their cell ``number`` and the count of field values ``before`` them.

    Each endpoint starts a new cell. Values below the first endpoint fall outside every range and are dropped.
    """
    doc_points = field_values.select(
        *FIELD_KEY,
        *DOCUMENT_KEY,
        explode("values").alias("value"),
        lit(False).alias("is_end"),
    )
    endpoints = ranges.select(
        *FIELD_KEY,
        explode(array("low", "high")).alias("value"),
        lit(True).alias("is_end"),
    )
    points = doc_points.unionByName(endpoints.distinct(), allowMissingColumns=True)
    endpoint_flag = col("is_end").cast("int")
    # Include the document key in the sort order to spread skewed values across several tasks.
    order = ["value", desc("is_end"), *DOCUMENT_KEY]
    prefix_sums = with_previous_sum(
        points,
        FIELD_KEY,
        order,
        num_tasks,
        before=1 - endpoint_flag,
        number=endpoint_flag,
    )
    return prefix_sums.withColumn("number", col("number") + endpoint_flag).filter(
        "number > 0"
    )


def _first_documents(df: DataFrame, group_cols: Sequence[str], limit: int) -> DataFrame:
    """Keep the first ``limit`` documents per group. A document with several values in a group counts only once."""
    doc_rank = dense_rank().over(
        Window.partitionBy(*FIELD_KEY, *group_cols).orderBy(*DOCUMENT_KEY)
    )
    return (
        df.withColumn("place", doc_rank)
        .filter(col("place") <= max(limit, 1))
        .drop("place")
    )


def _covering_nodes() -> Column:
    """Return a level's nodes that lie within the span but whose parent does not. All are near the span's endpoints."""
    start = "at_low.number"
    end = "at_high.number"
    fanout = 2**NODE_BITS

    def within_span(node: str, level: str) -> str:
        return (
            f"({node}) << ({level}) >= {start} AND (({node}) + 1) << ({level}) <= {end}"
        )

    boundary_nodes = f"""array_union(
        sequence({start} >> level, ({start} >> level) + {fanout}),
        sequence(({end} >> level) - {fanout}, {end} >> level))"""
    parent_within_span = within_span(f"node >> {NODE_BITS}", f"level + {NODE_BITS}")
    return expr(
        f"filter({boundary_nodes}, node -> {within_span('node', 'level')} AND NOT ({parent_within_span}))"
    )


def _compute_overcounts(field_values: DataFrame, spans: DataFrame) -> DataFrame:
    """Return negative count corrections for documents with several values in a range, per distinct value set."""
    value_sets = (
        field_values.filter(size("values") > 1).groupBy(*FIELD_KEY, "values").count()
    )
    num_in_range = size(
        F.filter("values", lambda value: value.between(col("low"), col("high")))
    )
    return lookup_join(spans, value_sets, FIELD_KEY).select(
        *RANGE_KEY, -greatest(num_in_range - 1, lit(0)) * col("count")
    )
