"""Batch jobs that process logs of structured and raw search requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    desc_nulls_last,
    inline,
    isnull,
    size,
    when,
)

from shelfscan.functions.paging import collect_in_hit_order, page_count, page_slice
from shelfscan.functions.relevance import relevance_order
from shelfscan.operators import serving
from shelfscan.operators.batch import SearchBatch
from shelfscan.operators.documents import delete
from shelfscan.operators.highlighting import (
    with_highlighted_passages,
    with_highlighted_text,
)
from shelfscan.operators.index import ShardedIndex
from shelfscan.operators.matching import (
    find_disjunctive_hits,
    find_boolean_hits,
    find_nested_hits,
)
from shelfscan.operators.purging import (
    count_deleted,
    find_first_purges,
    build_purge_batch,
)
from shelfscan.operators.responses import build_response_parts
from shelfscan.operators.results import (
    rank_top_hits,
    pages,
    rank,
    build_result_lists,
    count_hits,
)
from shelfscan.operators.sorting import resolve_sort_order
from shelfscan.plans import request_table
from shelfscan.plans.conditions import clause, match_all_conditions
from shelfscan.plans.languages import Dialect, build_shorthand_language
from shelfscan.plans.trees import PAGE_COLUMNS, with_raw_queries
from shelfscan.schema import DOCUMENT_KEY, DOCUMENT_MAPPING, TEXT_FIELDS, Kind
from shelfscan.sources.workspace import Workspace

SCOPE_COLUMNS = ("request_id", "index_names", "index_types")
REJECTED_COLUMNS = ("request_id", "raw_query", "fault")

# Supported raw query types: value filters only, and value filters plus full-text match.
FILTER_DIALECT: Dialect = {
    "match_all": (),
    "term": ("status", "code", "tags"),
    "range": ("price", "stock"),
}
BASIC_DIALECT: Dialect = FILTER_DIALECT | {"match": TEXT_FIELDS}


def validate_search_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report each request's first validation error and publish the ``accepted`` and ``rejected`` tables."""
    workspace = Workspace(spark, data_dir, output_dir, run="validate")
    resolved_df = request_table.with_resolved_clauses(
        workspace.read_calls("search_requests")
    )
    validated_df = resolved_df.withColumns(
        {
            "verdict": request_table.verdict(),
            "clauses": size(request_table.concat_clause_lists()),
        }
    )
    accepted_df = workspace.publish(
        "accepted", validated_df.filter("verdict = 'ok'").drop("resolved")
    )
    rejected_df = workspace.publish(
        "rejected", validated_df.filter("verdict != 'ok'").drop("resolved")
    )
    return accepted_df.union(rejected_df).select("request_id", "verdict", "clauses")


def resolve_request_clauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the effective clauses of each structured request, one row per clause."""
    requests_df = Workspace(spark, data_dir).read_calls(
        "search_requests", "raw_query IS NULL"
    )
    clauses_df = request_table.with_resolved_clauses(requests_df).select(
        "request_id", inline("resolved")
    )
    return clauses_df.withColumnsRenamed({"occur": "clause", "value": "resolved_value"})


def _flat_batch(requests_df: DataFrame, dialect: Dialect) -> SearchBatch:
    flat_requests_df = request_table.select_flat_requests(
        requests_df, dialect, DOCUMENT_MAPPING
    )
    return SearchBatch(
        flat_requests_df.select(*SCOPE_COLUMNS, "clauses", "fault", "highlight")
    )


def request_hit_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits for requests that combine term, match, prefix, phrase and price range clauses."""
    workspace = Workspace(spark, data_dir)
    dialect = dict.fromkeys(("prefix", "match", "match_phrase"), TEXT_FIELDS)
    dialect |= {
        "term": (*TEXT_FIELDS, "status", "tags"),
        "range": ("price",),
        "match_all": (),
    }
    index = ShardedIndex(
        workspace.read("stored_docs"),
        _flat_batch(workspace.read_calls("search_requests"), dialect),
    )
    return (
        count_hits(index.batch, find_boolean_hits(index))
        .filter(col("fault").isNull())
        .select("request_id", "total")
    )


def request_top_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 hits for each match-only request, ranked by the sum of its clause scores."""
    workspace = Workspace(spark, data_dir)
    batch = _flat_batch(workspace.read_calls("search_requests"), {"match": TEXT_FIELDS})
    index = ShardedIndex(workspace.read("stored_docs"), batch, scored=True)
    ranked_df = rank_top_hits(
        index, find_boolean_hits(index), relevance_order(*DOCUMENT_KEY)
    )
    return pages(index.batch, ranked_df).select(
        "request_id", "hit_no", *DOCUMENT_KEY, "score"
    )


def request_highlights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Highlight matched terms in the first 10 hits, by document key, of each text request with highlighting enabled."""
    workspace = Workspace(spark, data_dir)
    requests_df = workspace.read_calls("search_requests", "highlight.enabled")
    batch = _flat_batch(
        requests_df, dict.fromkeys(("term", "prefix", "match"), TEXT_FIELDS)
    )
    index = ShardedIndex(workspace.read("stored_docs"), batch)
    first_page_df = pages(
        index.batch, rank_top_hits(index, find_boolean_hits(index), DOCUMENT_KEY)
    )
    hit_docs_df = first_page_df.join(
        workspace.read_spread("stored_docs"), list(DOCUMENT_KEY)
    )
    return with_highlighted_text(hit_docs_df, TEXT_FIELDS).select(
        "request_id", *DOCUMENT_KEY, "marked"
    )


def request_sorted_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run match_all requests, applying each request's scope, sort order and pagination."""
    workspace = Workspace(spark, data_dir)
    sortable_fields = ("price", "stock", "published_at", "status", "code", "ratings")
    match_all_df = workspace.read_calls(
        "search_requests", col("raw_query").isNull() & request_table.has_match_all()
    )
    requests_df = match_all_df.withColumns(
        page_slice(col("paging"), col("paging.enabled"))
    ).select(
        *SCOPE_COLUMNS,
        "skip",
        "size",
        array(clause(match_all_conditions())).alias("clauses"),
        F.filter(
            request_table.get_sort_entries(),
            lambda entry: entry.field.isin(*sortable_fields),
        ).alias("sort"),
    )
    index = ShardedIndex(workspace.read("stored_docs"), SearchBatch(requests_df))
    ranked_df = rank(index, *resolve_sort_order(index, find_disjunctive_hits(index)))
    return pages(index.batch, ranked_df).select(
        "request_id", "hit_no", *DOCUMENT_KEY, "total"
    )


def search_map_totals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each saved search's hit count and 10 newest hits across collections; empty searches go to ``refused``."""
    workspace = Workspace(spark, data_dir, output_dir, run="saved searches")
    batch = SearchBatch(
        request_table.prepare_saved_searches(
            workspace.read("saved_searches"), TEXT_FIELDS
        )
    )
    workspace.publish("refused", batch.refused.select("saved_id", "fault"))
    index = ShardedIndex(workspace.read("stored_docs"), batch)
    hits_df = index.with_document(find_boolean_hits(index), "published_at")
    ranked_df = rank(index, hits_df, [desc_nulls_last("published_at"), *DOCUMENT_KEY])
    results_df = build_result_lists(batch, ranked_df, concat_ws("/", *DOCUMENT_KEY))
    return results_df.filter(col("fault").isNull()).select(
        "saved_id", "total", "result"
    )


def raw_query_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run raw filter queries with each request's pagination and sort order; publish ``pages`` and ``refused``."""
    workspace = Workspace(spark, data_dir, output_dir, run="raw value queries")
    raw_df = workspace.read_calls("search_requests", "raw_query IS NOT NULL").select(
        *SCOPE_COLUMNS, "raw_query", "sort_by", "paging"
    )
    parsed_df = with_raw_queries(
        raw_df, DOCUMENT_MAPPING, build_shorthand_language(FILTER_DIALECT)
    )
    batch = SearchBatch(
        request_table.with_page_and_sort(parsed_df, ("price", "stock", "published_at"))
    )
    workspace.publish("refused", batch.refused.select(*REJECTED_COLUMNS))
    index = ShardedIndex(workspace.read("stored_docs"), batch)
    ranked_df = rank(index, *resolve_sort_order(index, find_nested_hits(index)))
    return workspace.publish(
        "pages",
        pages(batch, ranked_df).select("request_id", "hit_no", *DOCUMENT_KEY, "total"),
    )


def raw_bool_query_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count hits for raw queries whose leaf conditions are nested in bool queries to any depth."""
    workspace = Workspace(spark, data_dir)
    raw_df = workspace.read_calls("search_requests", "raw_query IS NOT NULL").select(
        *SCOPE_COLUMNS, "raw_query"
    )
    batch = SearchBatch(
        with_raw_queries(
            raw_df,
            DOCUMENT_MAPPING,
            build_shorthand_language(BASIC_DIALECT, nested=True),
        ).drop(*PAGE_COLUMNS)
    )
    totals_df = count_hits(
        batch, find_nested_hits(ShardedIndex(workspace.read("stored_docs"), batch))
    )
    return totals_df.filter(col("fault").isNull()).select("request_id", "total")


def raw_query_full_language(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all raw searches and delete-by-query requests, supporting every query type in ``plans.raw_query``.

    Returns one row per call, with ``fault`` set if it was rejected. For a search, ``total`` is the hit count and
    ``result`` lists the document keys on its page. For a purge, ``total`` counts the documents it was the first to
    delete. Searches run against the pre-purge store. Publishes ``purged`` and the remaining ``stored_docs``.
    """
    workspace = Workspace(spark, data_dir, output_dir, run="raw queries")
    documents_df = workspace.read("stored_docs")
    results = serving.answer(
        documents_df, workspace.read_calls("search_requests", "raw_query IS NOT NULL")
    )
    hit_lists_df = results.hits.groupBy("request_id").agg(
        collect_in_hit_order(concat_ws("/", *DOCUMENT_KEY)).alias("result")
    )
    searches_df = results.requests.join(hit_lists_df, "request_id", "left").selectExpr(
        "'search' AS call",
        "request_id AS call_id",
        "fault",
        "total",
        "if(fault IS NULL, coalesce(result, array()), NULL) AS result",
    )

    purge_batch = build_purge_batch(workspace.read_calls("purge_requests"))
    purged_docs_df = workspace.publish(
        "purged", find_first_purges(documents_df, purge_batch)
    )
    workspace.publish("stored_docs", delete(documents_df, purged_docs_df))
    purges_df = count_deleted(purge_batch, purged_docs_df).selectExpr(
        "'purge' AS call", "purge_id AS call_id", "fault", "deleted AS total"
    )
    return searches_df.unionByName(purges_df, allowMissingColumns=True)


def highlight_fragments(
    spark: SparkSession, data_dir: str, passages: int = 5, passage_words: int = 16
) -> DataFrame:
    """Return the best highlighted fragments for each hit on the page of a request with highlighting enabled."""
    workspace = Workspace(spark, data_dir)
    requests_df = workspace.read_calls(
        "search_requests", "highlight.enabled AND raw_query IS NULL"
    )
    hits_df = serving.answer(workspace.read("stored_docs"), requests_df).hits
    hit_docs_df = hits_df.join(workspace.read_spread("stored_docs"), list(DOCUMENT_KEY))
    highlighted_df = with_highlighted_passages(
        hit_docs_df, DOCUMENT_MAPPING.names(Kind.TEXT), passages, passage_words
    )
    return highlighted_df.select(
        "request_id",
        "hit_no",
        *DOCUMENT_KEY,
        "highlight.field_name",
        "fragments",
        "marked",
    )


def serve_search_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run all requests and publish the paginated ``hits``, JSON ``responses`` and ``rejected`` requests.

    Returns one row per returned hit. A request with a ``fault`` or an empty page gets one row with null hit columns.
    """
    workspace = Workspace(spark, data_dir, output_dir, run="serve")
    results = serving.answer(
        workspace.read("stored_docs"), workspace.read_calls("search_requests")
    )
    enriched_df = serving.with_source(
        serving.highlight_hits(workspace.read_spread("stored_docs"), results.hits)
    )
    hits_df = workspace.publish(
        "hits",
        enriched_df.select(
            "request_id", "hit_no", *DOCUMENT_KEY, "score", "marked", "source"
        ),
    )
    workspace.publish("responses", serving.build_responses(results.requests, hits_df))
    workspace.publish(
        "rejected",
        results.requests.filter(col("fault").isNotNull()).select(*REJECTED_COLUMNS),
    )

    total_pages = when(col("paging.enabled"), page_count(col("total"), col("size")))
    totals_df = results.requests.select(
        "request_id",
        "fault",
        col("total").alias("total_num"),
        total_pages.alias("total_page"),
    )
    return totals_df.join(hits_df.drop("source"), "request_id", "left")


def serve_composite_calls(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run multi-request calls: the first request populates ``data`` and ``page``, the last additional one ``data_att``.

    Publishes and returns the JSON ``responses``, split by ``part_no``. If any request in a call is invalid, only
    the ``fault`` is returned for that call.
    """
    workspace = Workspace(spark, data_dir, output_dir, run="composite calls")
    sections_df = serving.get_response_sections(
        serving.prepare(workspace.read_calls("composite_requests"))
    )
    results = serving.run(workspace.read("stored_docs"), sections_df)
    enriched_df = serving.with_source(
        serving.highlight_hits(workspace.read_spread("stored_docs"), results.hits)
    )
    responses_df = build_response_parts(
        results.requests.filter(isnull("fault")), enriched_df, "call_id", "request_id"
    )
    failed_df = sections_df.select("call_id", "fault").dropna()
    return workspace.publish(
        "responses", failed_df.unionByName(responses_df, allowMissingColumns=True)
    )
