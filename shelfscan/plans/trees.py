"""Parse nested queries row by row into the batch columns ``clauses`` and ``groups``.

Column expressions cannot parse nested syntax, so a Python helper is used. It processes only requests, never documents.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit, struct, transform, when

from shelfscan.errors import RequestError
from shelfscan.functions.nesting import Call, gather_calls, run_trampoline
from shelfscan.functions.patterns import check_linear
from shelfscan.functions.python_helpers import apply_helper
from shelfscan.plans.conditions import (
    LEAF_KINDS,
    LeafColumns,
    clause,
    build_conditions,
    field_mismatch_error,
)
from shelfscan.plans.field_names import bind_fields
from shelfscan.plans.query import (
    MATCH_ALL,
    OCCURS,
    Group,
    Leaf,
    Query,
    matches_by_default,
    iter_leaves,
)
from shelfscan.plans.raw_query import (
    FULL_LANGUAGE,
    Language,
    RawRequest,
    read_raw_request,
)
from shelfscan.plans.request import CLAUSE_LISTS, build_clause_query
from shelfscan.schema import Mapping

QUERY_TREE_SCHEMA = """struct<
    fault: string, skip: bigint, size: bigint, sort: array<struct<field: string, descending: boolean>>,
    shown: struct<includes: array<string>, excludes: array<string>>,
    groups: array<struct<
        required: array<int>, excluded: array<int>, optional: array<int>, optional_needed: bigint,
        scoring: string, scoring_members: array<int>, boost: double, tie_breaker: double, min_score: double>>,
    leaves: array<struct<
        negated: boolean, boost: double, kind: string, field: string, value: string, low: string, high: string,
        include_low: boolean, include_high: boolean, slack: int, swaps: boolean, fixed: int>>>"""
PAGE_COLUMNS = ("skip", "size", "sort", "shown")


def with_raw_queries(
    requests: DataFrame,
    mapping: Mapping,
    language: Language = FULL_LANGUAGE,
    deletes: Column | bool = False,
) -> DataFrame:
    """Parse the ``raw_query`` column into ``clauses``, ``groups``, ``fault`` and the ``PAGE_COLUMNS``."""
    mapping = mapping if language.fields is None else mapping.only(*language.fields)

    def parse(request: dict) -> RawRequest:
        return read_raw_request(
            request["raw_query"] or "", mapping, language, request["deletes"]
        )

    input_col = struct("raw_query", lit(deletes).alias("deletes"))
    return _with_query_tree(
        requests, parse, input_col, language.kinds or LEAF_KINDS, mapping
    )


def with_raw_or_clause_queries(
    requests: DataFrame, raw_query: Column, resolved: Column, mapping: Mapping
) -> DataFrame:
    """Like ``with_raw_queries``, but fall back to the ``resolved`` clauses (of any type) when ``raw_query`` is null."""

    def parse(request: dict) -> RawRequest:
        if request["raw_query"] is not None:
            return read_raw_request(request["raw_query"], mapping)
        queries_by_occur = {occur: [] for occur in CLAUSE_LISTS}
        for entry in request["resolved"]:
            queries_by_occur[entry["occur"]].append(
                build_clause_query(
                    entry["query_type"], entry["field_name"], entry["value"]
                )
            )
        return RawRequest(bind_fields(Group(**queries_by_occur), mapping))

    input_col = struct(raw_query.alias("raw_query"), resolved.alias("resolved"))
    return _with_query_tree(requests, parse, input_col, LEAF_KINDS, mapping)


def _with_query_tree(
    requests: DataFrame,
    parse: Callable[[dict], RawRequest],
    input_col: Column,
    kinds: Sequence[str],
    mapping: Mapping,
) -> DataFrame:
    def parse_and_flatten(request: dict) -> dict:
        try:
            return _flatten_request(parse(request))
        except RequestError as error:
            return {"fault": str(error)}

    def to_clause(leaf: Column) -> Column:
        conditions = build_conditions(
            LeafColumns(*(leaf[name] for name in LeafColumns._fields)), kinds, mapping
        )
        return clause(
            conditions, when(leaf.negated, "must_not").otherwise("should"), leaf.boost
        )

    tree = apply_helper(
        parse_and_flatten, QUERY_TREE_SCHEMA, input_col, often_equal=True
    )
    parsed_df = requests.withColumn("tree", tree).select(*requests.columns, "tree.*")
    clauses_df = parsed_df.withColumn("clauses", transform("leaves", to_clause)).drop(
        "leaves"
    )
    return clauses_df.withColumn(
        "fault", coalesce("fault", field_mismatch_error("clauses"))
    )


def _flatten_request(request: RawRequest) -> dict:
    """Flatten the query tree, indexing leaves first and then groups in post-order (root last)."""
    root = (
        request.query
        if isinstance(request.query, Group)
        else Group(must=[request.query])
    )
    if matches_by_default(root):
        # Only documents that match at least one leaf are evaluated, so add match_all to include every document.
        root = Group(must=[root], filter=[MATCH_ALL])
    leaves = []
    groups = []
    group_offset = len(list(iter_leaves(root)))

    def visit(query: Query, negated: bool) -> Call:
        if isinstance(query, Leaf):
            if query.kind == "regexp":
                check_linear(query.value)
            leaves.append(vars(query) | {"negated": negated})
            return len(leaves) - 1
        must, filters, should, must_not = yield gather_calls(
            gather_calls(
                visit(child, negated or occur == "must_not")
                for child in getattr(query, occur)
            )
            for occur in OCCURS
        )
        groups.append(
            {
                "required": must + filters,
                "excluded": must_not,
                "optional": should,
                "optional_needed": query.should_needed,
                "scoring": query.scoring,
                "scoring_members": must + should,
                "boost": query.boost,
                "tie_breaker": query.tie_breaker,
                "min_score": request.min_score if query is root else None,
            }
        )
        return group_offset + len(groups) - 1

    run_trampoline(visit(root, False))
    return {
        "skip": request.skip,
        "size": request.size,
        "sort": list(request.sort),
        "shown": request.shown,
        "groups": groups,
        "leaves": leaves,
    }
