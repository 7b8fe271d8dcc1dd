"""Batch jobs that each process an entire log of free-text searches."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    desc_nulls_last,
    greatest,
    least,
    lit,
    size,
    when,
)

from shelfscan.functions.paging import page_count, page_number, page_size, page_slice
from shelfscan.functions.relevance import relevance_order
from shelfscan.functions.text import tokens
from shelfscan.operators import passages, text_search
from shelfscan.operators.batch import SearchBatch
from shelfscan.operators.index import ShardedIndex
from shelfscan.operators.matching import find_disjunctive_hits, find_best_clause_hits
from shelfscan.operators.results import (
    rank_top_hits,
    pages,
    rank,
    count_hits,
    get_totals_from_ranked,
)
from shelfscan.operators.statistics import analyze, analyzed_mapping
from shelfscan.plans.conditions import clause, phrase_conditions
from shelfscan.plans.request_table import prepare_text_searches
from shelfscan.schema import DOCUMENT_KEY, DOCUMENT_MAPPING, TEXT_FIELDS, Mapping
from shelfscan.sources.scratch import materialize
from shelfscan.sources.workspace import Workspace

SEARCH_COLUMNS = ("search_id", "index_name", "search_text")
RANKED_HIT_COLUMNS = ("search_id", "hit_no", "index_type", "doc_id", "score")


def _with_pagination(searches_df: DataFrame) -> DataFrame:
    return searches_df.withColumns(page_slice(col("paging"), col("paging").isNotNull()))


def _get_top_hits(index: ShardedIndex, hits: DataFrame) -> DataFrame:
    return pages(
        index.batch, rank_top_hits(index, hits, relevance_order("index_type", "doc_id"))
    ).select(*RANKED_HIT_COLUMNS)


def _search_body_pages(
    workspace: Workspace, documents: DataFrame, mapping: Mapping
) -> DataFrame:
    searches_df = _with_pagination(workspace.read_calls("text_searches")).select(
        *SEARCH_COLUMNS, "skip", "size"
    )
    index = ShardedIndex(
        documents,
        SearchBatch(prepare_text_searches(searches_df, "body")),
        mapping,
        scored=True,
    )
    ranked_df = rank(
        index, find_disjunctive_hits(index), relevance_order("index_type", "doc_id")
    )
    return pages(index.batch, ranked_df).select(*RANKED_HIT_COLUMNS, "total")


def batch_match_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run each search on the body field and publish its relevance-ranked page and hit count as ``pages``."""
    workspace = Workspace(spark, data_dir, output_dir, run="match")
    return workspace.publish(
        "pages",
        _search_body_pages(workspace, workspace.read("stored_docs"), DOCUMENT_MAPPING),
    )


def search_analyzed_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the same searches as ``batch_match_search``, but against ``analyzed_docs`` in ``output_dir``.

    That table is written only if it is missing or the store has changed, so later runs with new
    searches avoid re-tokenizing the store.
    """
    workspace = Workspace(spark, data_dir, output_dir, run="analyze")
    analyzed_df = workspace.publish(
        "analyzed_docs", analyze(workspace.read_spread("stored_docs"), TEXT_FIELDS)
    )
    return workspace.publish(
        "pages",
        _search_body_pages(workspace, analyzed_df, analyzed_mapping(TEXT_FIELDS)),
    )


def batch_multi_match_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 hits for each search over title and body, ranked by the higher-scoring field."""
    workspace = Workspace(spark, data_dir)
    searches_df = prepare_text_searches(
        workspace.read_calls("text_searches").select(*SEARCH_COLUMNS), *TEXT_FIELDS
    )
    index = ShardedIndex(
        workspace.read("stored_docs"), SearchBatch(searches_df), scored=True
    )
    return _get_top_hits(index, find_best_clause_hits(index))


def batch_phrase_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each search as a phrase query and return its top 10 hits."""
    workspace = Workspace(spark, data_dir)
    searches_df = workspace.read_calls("text_searches").select(
        "search_id",
        array("index_name").alias("index_names"),
        array(clause(phrase_conditions("body", tokens("search_text")))).alias(
            "clauses"
        ),
    )
    index = ShardedIndex(
        workspace.read("stored_docs"), SearchBatch(searches_df), scored=True
    )
    return _get_top_hits(index, find_disjunctive_hits(index))


def batch_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each paginated search's total hit count, page count and number of hits on the requested page."""
    workspace = Workspace(spark, data_dir)
    paging, total = col("paging"), col("total")
    searches_df = _with_pagination(
        workspace.read_calls("text_searches", paging.isNotNull()).select(
            *SEARCH_COLUMNS, "paging"
        )
    )
    batch = SearchBatch(prepare_text_searches(searches_df, *TEXT_FIELDS))
    return count_hits(
        batch, find_disjunctive_hits(ShardedIndex(workspace.read("stored_docs"), batch))
    ).select(
        "search_id",
        page_number(paging).alias("page_num"),
        page_size(paging).alias("page_size"),
        total.alias("total_num"),
        page_count(total, col("size")).alias("total_page"),
        greatest(lit(0), least(col("size"), total - col("skip")))
        .cast("int")
        .alias("on_page"),
    )


def composite_search(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run multi-search calls on the title field, sort hits newest first, and publish the ``responses``.

    A call's first search is the primary one and gets pagination totals. Of the rest, only the last is kept.
    """
    workspace = Workspace(spark, data_dir, output_dir, run="composite")
    documents_df = workspace.read("stored_docs")
    sections_df = text_search.get_response_sections(
        workspace.read("text_searches").select("call_id", *SEARCH_COLUMNS, "paging")
    )
    batch = SearchBatch(prepare_text_searches(_with_pagination(sections_df), "title"))
    index = ShardedIndex(documents_df, batch)
    hits_df = index.with_document(find_disjunctive_hits(index), "published_at")
    ranked_df = rank(
        index, hits_df, [desc_nulls_last("published_at"), "index_type", "doc_id"]
    )
    ranked_df = materialize(
        ranked_df.select("query_key", "hit_no", "total", *DOCUMENT_KEY)
    )

    pages_df = pages(batch, ranked_df)
    workspace.publish(
        "responses",
        text_search.build_call_responses(
            documents_df, get_totals_from_ranked(batch, ranked_df), pages_df
        ),
    )
    total = when((col("section") == "data") & col("paging").isNotNull(), col("total"))
    pagination_columns = total.alias("total_num"), page_count(total, col("size")).alias(
        "total_page"
    )
    return pages_df.select(
        "call_id",
        "section",
        "hit_no",
        "search_id",
        "index_type",
        "doc_id",
        *pagination_columns,
    )


def zero_hit_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate searches with no hits by collection and normalized query text."""
    workspace = Workspace(spark, data_dir)
    searches_df = workspace.read_calls("text_searches").select(
        *SEARCH_COLUMNS, "sent_at"
    )
    zero_hit_df = text_search.find_zero_hit_searches(
        workspace.read("stored_docs"), searches_df, TEXT_FIELDS
    )
    normalized_df = zero_hit_df.withColumn(
        "words", array_join(tokens("search_text"), " ")
    ).filter(col("words") != "")
    return normalized_df.groupBy("index_name", "words").agg(
        F.count("*").alias("searches"), F.max("sent_at").alias("last_sent_at")
    )


def relax_searches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the terms each search must drop, rarest first, before a title contains all remaining terms."""
    workspace = Workspace(spark, data_dir)
    relaxed_df = text_search.relax(
        workspace.read("stored_docs"),
        workspace.read_calls("text_searches").select(*SEARCH_COLUMNS),
        "title",
    )
    dropped_count = size("words") - size("kept")
    return relaxed_df.select(
        "search_id",
        dropped_count.alias("rounds"),
        array_join("kept", " ").alias("kept"),
        "total",
    )


def long_query_search(spark: SparkSession, data_dir: str, count: int = 5) -> DataFrame:
    """Run each ``benchmark`` passage as a query against ``documents`` and return its top ``count`` hits."""
    workspace = Workspace(spark, data_dir)
    top_hits_df = passages.find_top_documents(
        workspace.read_spread("documents"), workspace.read("benchmark"), count
    )
    return top_hits_df.select("item_id", "hit_no", "doc_id", "score")
