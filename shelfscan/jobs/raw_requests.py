"""Batch jobs over logs of raw JSON requests, each scoped to one collection and optionally one type."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, coalesce, col, concat_ws, struct

from shelfscan.functions.json_tree import filter_source_fields
from shelfscan.functions.json_write import document_json
from shelfscan.functions.paging import collect_in_hit_order
from shelfscan.functions.relevance import relevance_order
from shelfscan.operators import serving
from shelfscan.operators.batch import SearchBatch
from shelfscan.operators.documents import delete
from shelfscan.operators.index import ShardedIndex
from shelfscan.operators.matching import find_disjunctive_hits, find_nested_hits
from shelfscan.operators.purging import (
    count_deleted,
    find_first_purges,
    build_purge_batch,
)
from shelfscan.operators.results import (
    rank_top_hits,
    pages,
    rank,
    build_result_lists,
    count_hits,
)
from shelfscan.plans import languages
from shelfscan.plans.raw_query import FULL_LANGUAGE, Language
from shelfscan.plans.request import SCORE_FIELD
from shelfscan.plans.request_table import (
    with_collection_scope,
    with_validated_page_and_sort,
)
from shelfscan.plans.trees import with_raw_queries
from shelfscan.schema import DOCUMENT_KEY, DOCUMENT_MAPPING, TEXT_FIELDS, Kind
from shelfscan.sources.workspace import Workspace

COLLECTION_DOC_KEY = ("index_type", "doc_id")


def _read(requests: DataFrame, language: Language) -> DataFrame:
    parsed_requests = with_raw_queries(
        with_collection_scope(requests),
        DOCUMENT_MAPPING,
        language,
        deletes=col("op") == "purge",
    )
    return with_validated_page_and_sort(
        parsed_requests, [*DOCUMENT_MAPPING.sortable, SCORE_FIELD]
    )


def _searches(
    workspace: Workspace, language: Language, scored: bool = False
) -> ShardedIndex:
    parsed_requests = _read(
        workspace.read_calls("raw_requests", "op = 'search'"), language
    )
    return ShardedIndex(
        workspace.read("stored_docs"), SearchBatch(parsed_requests), scored=scored
    )


def _delete_by_query(workspace: Workspace, language: Language) -> DataFrame:
    """Publish ``purged`` and the remaining ``stored_docs``, and count each deletion toward its first matching purge."""
    docs = workspace.read("stored_docs")
    purges = workspace.read_calls("raw_requests", "op = 'purge'")
    batch = build_purge_batch(
        purges.withColumnRenamed("raw_id", "purge_id"), language=language
    )
    purged_docs = workspace.publish("purged", find_first_purges(docs, batch))
    workspace.publish("stored_docs", delete(docs, purged_docs))
    return count_deleted(batch, purged_docs).withColumnRenamed("purge_id", "raw_id")


def any_field_search_and_purge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count and delete by term, range and exists queries on declared, undeclared, nested or document key fields.

    Values match only their own JSON type. Totals are computed before any purge. Other requests go to ``refused``.
    """
    workspace = Workspace(spark, data_dir, output_dir, run="any field")
    docs = workspace.read("stored_docs")
    batch = SearchBatch(
        _read(
            workspace.read_calls("raw_requests"),
            languages.build_typed_filter_language(),
        )
    )
    workspace.publish("refused", batch.refused.select("raw_id", "raw_query", "fault"))
    delete_counts = _delete_by_query(workspace, languages.build_typed_filter_language())
    hit_counts = count_hits(batch, find_nested_hits(ShardedIndex(docs, batch))).filter(
        col("fault").isNull()
    )
    return hit_counts.join(delete_counts, "raw_id", "left").select(
        "raw_id", "total", "deleted"
    )


def raw_match_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run match queries that require all or some terms, allow fuzziness, or match a phrase prefix."""
    index = _searches(
        Workspace(spark, data_dir), languages.match_query_language(TEXT_FIELDS)
    )
    hit_lists = build_result_lists(
        index.batch,
        rank(index, find_nested_hits(index), COLLECTION_DOC_KEY),
        concat_ws("/", *COLLECTION_DOC_KEY),
    )
    return hit_lists.filter(col("fault").isNull()).select("raw_id", "total", "result")


def raw_tuned_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hits using each request's field boosts, tie breaker, minimum score and non-scoring filter."""
    index = _searches(
        Workspace(spark, data_dir),
        languages.multi_match_language(DOCUMENT_MAPPING.names(Kind.TEXT)),
        scored=True,
    )
    ranked_hits = rank(
        index, find_nested_hits(index), relevance_order(*COLLECTION_DOC_KEY)
    )
    return pages(index.batch, ranked_hits).select(
        "raw_id", "hit_no", *COLLECTION_DOC_KEY, "score", "total"
    )


def raw_source_filtering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first documents of a collection, keeping only the source fields requested by each search."""
    workspace = Workspace(spark, data_dir)
    index = _searches(workspace, languages.source_filter_language())
    page_hits = pages(
        index.batch,
        rank_top_hits(index, find_disjunctive_hits(index), COLLECTION_DOC_KEY),
    )
    source_filter = coalesce(
        "shown", struct(array().alias("includes"), array().alias("excludes"))
    )
    hit_docs = page_hits.join(workspace.read("stored_docs"), list(DOCUMENT_KEY))
    projected_docs = hit_docs.withColumn(
        "chosen", filter_source_fields(source_filter, document_json())
    )
    return projected_docs.select("raw_id", *COLLECTION_DOC_KEY, "chosen.*")


def run_raw_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run every raw search and purge in the log, using the full syntax supported by ``plans.raw_query``.

    Return one row per request: its ``fault``, a search's ``total`` and ``result`` page, or a purge's ``deleted`` count.
    Searches run against the store before any purges. Their ``hits`` are published with the requested source fields.
    """
    workspace = Workspace(spark, data_dir, output_dir, run="raw requests")
    docs = workspace.read("stored_docs")
    responses = serving.run(
        docs,
        _read(workspace.read_calls("raw_requests", "op = 'search'"), FULL_LANGUAGE),
    )
    hits_with_source = serving.with_source(
        responses.hits.join(docs, list(DOCUMENT_KEY))
    )
    hits = workspace.publish(
        "hits",
        hits_with_source.select("raw_id", "hit_no", *DOCUMENT_KEY, "score", "source"),
    )
    hit_lists = hits.groupBy("raw_id").agg(
        collect_in_hit_order(concat_ws("/", *COLLECTION_DOC_KEY)).alias("result")
    )
    search_results = responses.requests.join(hit_lists, "raw_id", "left").selectExpr(
        "raw_id",
        "fault",
        "total",
        "if(fault IS NULL, coalesce(result, array()), NULL) AS result",
    )
    return search_results.unionByName(
        _delete_by_query(workspace, FULL_LANGUAGE), allowMissingColumns=True
    )
