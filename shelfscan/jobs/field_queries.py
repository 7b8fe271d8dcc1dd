"""Batch jobs over single-clause query logs. A rejected query gets a null total and does not fail the batch."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    regexp_extract,
    substring_index,
    when,
)

from shelfscan.functions.paging import DEFAULT_HIT_LIMIT, collect_in_hit_order
from shelfscan.functions.patterns import is_linear
from shelfscan.functions.relevance import relevance_order
from shelfscan.functions.text import TOKEN
from shelfscan.operators.batch import SearchBatch
from shelfscan.operators.index import ShardedIndex
from shelfscan.operators.matching import (
    find_disjunctive_hits,
    find_boolean_hits,
    find_nested_hits,
)
from shelfscan.operators.ranges import run_range_queries
from shelfscan.operators.results import (
    rank,
    build_result_lists,
    count_hits,
    count_hits_and_variants,
)
from shelfscan.plans.conditions import (
    clause,
    build_conditions,
    leaf_columns,
    field_mismatch_error,
)
from shelfscan.plans.request_table import resolved_clause, parse_simple_query_strings
from shelfscan.plans.trees import PAGE_COLUMNS, with_raw_or_clause_queries
from shelfscan.schema import DOCUMENT_MAPPING, TEXT_FIELDS
from shelfscan.sources.workspace import Workspace

PATTERN_FIELDS = (*TEXT_FIELDS, "code", "status", "tags")
TERM_FIELDS = (*PATTERN_FIELDS, "seller.city", "price", "stock", "ratings", "active")
RANGE_FIELDS = ("price", "stock", "ratings", "published_at")
REJECTED_COLUMNS = ("query_id", "field_name", "field_value", "fault")


def _queries(workspace: Workspace, query_type: str) -> DataFrame:
    queries = workspace.read_calls("field_queries", col("query_type") == query_type)
    return queries.selectExpr(
        "query_id", "array(index_name) AS index_names", "field_name", "field_value"
    )


def _lowercase_field_value() -> Column:
    return lower(coalesce("field_value", lit("")))


def _with_conditions(
    workspace: Workspace, query_type: str, fields: Sequence[str], value: Column
) -> DataFrame:
    """Read queries of the given type and add a ``conditions`` column, which is null for fields not in ``fields``."""
    field = col("field_name")
    conditions = build_conditions(
        leaf_columns(query_type, field, col("value")),
        [query_type],
        DOCUMENT_MAPPING.only(*fields),
    )
    queries = _queries(workspace, query_type).withColumn("value", value)
    return queries.withColumn("conditions", when(field.isin(*fields), conditions)).drop(
        "value"
    )


def _get_top_hits(
    workspace: Workspace, query_type: str, fields: Sequence[str], value: Column
) -> DataFrame:
    """Return the hit count and first ten document keys for each query of the given type."""
    clauses = array(clause(col("conditions"))).alias("clauses")
    queries = _with_conditions(workspace, query_type, fields, value).select(
        "query_id", "index_names", clauses
    )
    batch = SearchBatch(queries.withColumn("fault", field_mismatch_error("clauses")))
    index = ShardedIndex(workspace.read("stored_docs"), batch)
    ranked_hits = rank(index, find_disjunctive_hits(index), ["index_type", "doc_id"])
    return build_result_lists(
        batch, ranked_hits, concat_ws("/", "index_type", "doc_id")
    ).select("query_id", "total", "result")


def batch_term_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all exact-match queries on text, keyword and typed fields."""
    return _get_top_hits(
        Workspace(spark, data_dir), "term", TERM_FIELDS, _lowercase_field_value()
    )


def batch_prefix_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all prefix queries."""
    return _get_top_hits(
        Workspace(spark, data_dir), "prefix", PATTERN_FIELDS, _lowercase_field_value()
    )


def batch_wildcard_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all wildcard queries, including those with a leading wildcard."""
    return _get_top_hits(
        Workspace(spark, data_dir), "wildcard", PATTERN_FIELDS, _lowercase_field_value()
    )


def batch_regexp_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all regex queries without lowercasing their patterns."""
    regexp = when(is_linear(col("field_value")), col("field_value"))
    return _get_top_hits(Workspace(spark, data_dir), "regexp", PATTERN_FIELDS, regexp)


def batch_range_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all range queries with numeric or date-only exclusive bounds, given as ``low#high``."""
    workspace = Workspace(spark, data_dir)
    has_time_of_day = substring_index("field_value", "#", 2).contains(":")
    queries = _with_conditions(
        workspace, "range", RANGE_FIELDS, when(~has_time_of_day, col("field_value"))
    )
    ranges = queries.selectExpr(
        "query_id", "index_names[0] AS index_name", "inline_outer(conditions)"
    ).drop("keys")
    results = run_range_queries(
        workspace.read("stored_docs"), ranges, RANGE_FIELDS, DEFAULT_HIT_LIMIT
    )
    return results.select("query_id", "total", "result")


def batch_fuzzy_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the matching documents and distinct term variants for fuzzy queries such as ``ketle~1``."""
    workspace = Workspace(spark, data_dir)
    term, max_edits = (
        regexp_extract(_lowercase_field_value(), rf"\A({TOKEN})~([12])\z", group)
        for group in (1, 2)
    )
    queries = _queries(workspace, "query_string").filter(
        col("field_name").isin(*TEXT_FIELDS) & (term != "")
    )
    leaf = leaf_columns("fuzzy", col("field_name"), term, max_edits.try_cast("int"))
    batch = SearchBatch(
        queries.withColumn(
            "clauses",
            array(clause(build_conditions(leaf, ["fuzzy"], DOCUMENT_MAPPING))),
        )
    )
    return count_hits_and_variants(
        ShardedIndex(workspace.read("stored_docs"), batch)
    ).select("query_id", "total", "variants")


def batch_query_string_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count hits for query strings of +/- terms, wildcards and phrases; write other queries to ``refused``."""
    workspace = Workspace(spark, data_dir, output_dir, run="simple search strings")
    batch = SearchBatch(
        parse_simple_query_strings(
            _queries(workspace, "query_string"), TEXT_FIELDS, DOCUMENT_MAPPING
        )
    )
    workspace.publish("refused", batch.refused.select(*REJECTED_COLUMNS))
    return count_hits(
        batch, find_boolean_hits(ShardedIndex(workspace.read("stored_docs"), batch))
    ).select("query_id", "total")


def _rank_query_strings(workspace: Workspace, queries: DataFrame) -> DataFrame:
    """Rank the hits of each query string by relevance. Like any clause value, the string is lowercased first."""
    clauses = array(
        resolved_clause(
            "must", 1, col("field_name"), "query_string", _lowercase_field_value()
        )
    )
    parsed_queries = with_raw_or_clause_queries(
        queries, lit(None).cast("string"), clauses, DOCUMENT_MAPPING
    )
    index = ShardedIndex(
        workspace.read("stored_docs"),
        SearchBatch(parsed_queries.drop(*PAGE_COLUMNS)),
        scored=True,
    )
    hit_lists = (
        rank(index, find_nested_hits(index), relevance_order("index_type", "doc_id"))
        .groupBy("query_key")
        .agg(
            F.max("total").alias("total"),
            collect_in_hit_order(concat_ws("/", "index_type", "doc_id")).alias(
                "result"
            ),
            collect_in_hit_order(col("score")).alias("scores"),
        )
    )
    results = index.batch.answer(
        hit_lists, total=lit(0), result=array(), scores=array()
    )
    return results.select("query_id", "fault", "total", "result", "scores")


def query_string_full_grammar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each query string's hit count and top ten hits, or its error if ``plans.search_string`` rejects it."""
    workspace = Workspace(spark, data_dir)
    return _rank_query_strings(workspace, _queries(workspace, "query_string"))


def rank_expert_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the log of expert users' query strings in the same way as ``query_string_full_grammar``."""
    workspace = Workspace(spark, data_dir)
    return _rank_query_strings(
        workspace,
        workspace.read_calls("search_strings").withColumn(
            "index_names", array("index_name")
        ),
    )
