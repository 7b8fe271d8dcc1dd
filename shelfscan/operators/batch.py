"""Deduplicate a batch of search requests into the distinct queries to execute."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    col,
    explode_outer,
    expr,
    lit,
    sort_array,
    transform,
    when,
)

from shelfscan.functions.columns import digest
from shelfscan.functions.paging import DEFAULT_HIT_LIMIT
from shelfscan.functions.patterns import anchor_shape
from shelfscan.operators.skew import lookup_join
from shelfscan.plans.conditions import (
    PHRASE_TESTS,
    get_anchors,
    condition_id,
    source_family,
)
from shelfscan.sources.scratch import materialize

QUERY_COLUMNS = ("index_names", "index_types", "clauses", "groups", "sort")


@dataclass(frozen=True)
class BatchRequirements:
    """Summary of what a batch requires from the documents, used to skip unnecessary reads and computation.

    The first two fields are batch totals; ``clauses``, ``depth`` and ``phrase_slack`` are maximums across queries.
    The lists hold source families, tests and anchor shapes, all of which the mapping limits to a few values.
    """

    conditions: int
    conditions_everywhere: int
    clauses: int
    depth: int
    phrase_slack: int
    sources_by_name: list[str]
    sources_everywhere: list[str]
    tests: list[str]
    anchor_shapes: list[str]


class SearchBatch:
    """Search requests executed together. Requests that differ only in pagination share one query.

    ``requests`` has one row per request, with ``clauses`` (see ``plans.conditions``) and optionally:

    - ``index_names``, ``index_types``: the search scope; unrestricted if empty or absent.
    - ``skip``, ``size``: pagination offset and limit; defaults to the first 10 hits.
    - ``groups``, ``sort``: see ``matching.find_nested_hits`` and ``sorting.resolve_sort_order``.
    - ``fault``: the rejection reason, or null for a valid request.

    Other columns are passed through to the results. ``aggregates`` are computed over each query's requests
    and added as columns of that query.
    """

    def __init__(self, requests: DataFrame, aggregates: Sequence[Column] = ()):
        defaults = {
            "index_names": array().cast("array<string>"),
            "index_types": array().cast("array<string>"),
            "skip": lit(0),
            "size": lit(DEFAULT_HIT_LIMIT),
            "fault": lit(None).cast("string"),
        }
        requests = requests.withColumns(
            {
                name: value
                for name, value in defaults.items()
                if name not in requests.columns
            }
        )
        scope = {
            name: sort_array(array_distinct(name))
            for name in ("index_names", "index_types")
        }
        query_columns = [name for name in QUERY_COLUMNS if name in requests.columns]
        query_key = when(col("fault").isNull(), digest(*query_columns))

        self.requests = materialize(
            requests.withColumns(scope).withColumn("query_key", query_key)
        )
        self.queries = materialize(
            _deduplicate_queries(self.accepted, query_columns, aggregates)
        )
        self.needs = _needs(self.queries)

    @property
    def accepted(self) -> DataFrame:
        """Valid requests, which have no ``fault``."""
        return self.requests.filter(col("fault").isNull())

    @property
    def refused(self) -> DataFrame:
        """Rejected requests, which have a ``fault``."""
        return self.requests.filter(col("fault").isNotNull())

    def answer(self, query_results: DataFrame, **defaults: Column) -> DataFrame:
        """Join per-query results back to their requests.

        Requests whose query has no result row get the values in ``defaults``; rejected requests get nulls.
        """
        joined = lookup_join(self.requests, query_results, ["query_key"], "left")
        is_valid = col("fault").isNull()
        return joined.withColumns(
            {
                name: when(is_valid, coalesce(name, value))
                for name, value in defaults.items()
            }
        )


def _deduplicate_queries(
    requests: DataFrame, query_columns: list[str], aggregates: Sequence[Column]
) -> DataFrame:
    def add_condition_ids(clause: Column) -> Column:
        with_ids = transform(
            clause.conditions,
            lambda condition: condition.withField("id", condition_id(condition)),
        )
        return clause.withField("conditions", with_ids)

    queries = requests.groupBy("query_key").agg(
        expr("greatest(max(skip + size), 1) AS depth"),
        *[expr(f"first({name}) AS {name}") for name in query_columns],
        *aggregates,
    )
    required_count = expr(
        "size(filter(clauses.occur, occur -> occur IN ('must', 'filter')))"
    )
    return queries.withColumns(
        {"required": required_count, "clauses": transform("clauses", add_condition_ids)}
    )


def _needs(queries: DataFrame) -> BatchRequirements:
    conditions = queries.selectExpr(
        "size(index_names) AS collections",
        "size(clauses) AS length",
        "depth",
        "explode(flatten(clauses.conditions))",
    )
    anchors = conditions.select(
        "*", "col.*", explode_outer(get_anchors(col("col"))).alias("anchor")
    ).withColumns(
        {"shape": anchor_shape(col("anchor")), "source": source_family(col("source"))}
    )
    summary = anchors.selectExpr(
        "coalesce(sum(greatest(collections, 1)), 0) AS conditions",
        "count_if(collections = 0) AS conditions_everywhere",
        "coalesce(max(length), 0) AS clauses",
        "coalesce(max(depth), 0) AS depth",
        f"coalesce(max(slack) FILTER (WHERE test IN {PHRASE_TESTS}), 0) AS phrase_slack",
        "sort_array(collect_set(source) FILTER (WHERE collections > 0)) AS sources_by_name",
        "sort_array(collect_set(source) FILTER (WHERE collections = 0)) AS sources_everywhere",
        "sort_array(collect_set(test)) AS tests",
        "sort_array(collect_set(shape)) AS anchor_shapes",
    )
    return BatchRequirements(**summary.collect()[0].asDict())
