"""Jobs for document analysis, term statistics and low-cost approximations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_max, array_position, col, get, size, zeroifnull
from pyspark.sql.types import StructType

from shelfscan.operators import approximate, documents, statistics
from shelfscan.operators.skew import broadcast_if_small
from shelfscan.schema import DOCUMENT_KEY, CONTENT_SCHEMA, TEXT_FIELDS
from shelfscan.sources.scratch import materialize
from shelfscan.sources.workspace import Workspace


def analyze_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish tokens and term frequencies as ``analyzed_docs`` and return a summary of each document."""
    workspace = Workspace(spark, data_dir, output_dir, run="analyze")
    analyzed_df = workspace.publish(
        "analyzed_docs",
        statistics.analyze(workspace.read_spread("stored_docs"), TEXT_FIELDS),
    )
    top_tf = array_max("body_counts.tf")
    top_token_index = (array_position("body_counts.tf", top_tf) - 1).cast("int")
    return analyzed_df.select(
        *DOCUMENT_KEY,
        "title_tokens",
        size("body_tokens").alias("body_length"),
        size("body_counts").alias("body_terms"),
        get("body_counts.token", top_token_index).alias("top_token"),
        zeroifnull(top_tf).alias("top_tf"),
    )


def build_term_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the per-collection ``token_statistics`` and ``field_statistics`` used for ranking."""
    workspace = Workspace(spark, data_dir, output_dir, run="statistics")
    term_counts_df = statistics.compute_store_term_counts(
        workspace.read("stored_docs"), TEXT_FIELDS
    )
    field_stats_df = workspace.publish(
        "field_statistics", statistics.field_statistics(term_counts_df)
    )
    return workspace.publish(
        "token_statistics",
        statistics.token_statistics(term_counts_df, broadcast_if_small(field_stats_df)),
    )


def refresh_term_statistics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update title ``term_counts`` after a bulk upsert and return the terms whose document frequency changed.

    The original and merged counts are published as consecutive table versions, so a restart sees either all of
    the changes or none. Only upserted titles and the titles they replace are analyzed to compute the deltas.
    """
    workspace = Workspace(spark, data_dir, output_dir, run="refresh")
    documents_df = workspace.read("stored_docs")
    lines_df = documents.parse_bulk_lines(workspace.read_spread("bulk_docs"))
    base_counts_df = workspace.publish(
        "term_counts",
        statistics.term_counts(statistics.postings(documents_df, ["title"])),
    )

    upserts_df = documents.get_latest_versions(
        lines_df, content=StructType([CONTENT_SCHEMA["title"]])
    )
    upserts_df = materialize(upserts_df.select(*DOCUMENT_KEY, "title"))
    deltas_df = statistics.compute_term_count_deltas(
        documents_df.join(upserts_df, list(DOCUMENT_KEY), "left_semi"),
        upserts_df,
        ["title"],
    )
    merged_counts_df = workspace.publish(
        "term_counts",
        statistics.merge_counts(base_counts_df.unionByName(deltas_df)),
        step=1,
    )

    old_df = base_counts_df.withColumnRenamed("df", "df_before")
    new_df = merged_counts_df.withColumnRenamed("df", "df_after")
    joined_df = old_df.join(new_df, list(statistics.TERM_KEY), "full").filter(
        col("token") != statistics.FIELD_TOTAL_TOKEN
    )
    return (
        joined_df.select("index_name", "token", "df_before", "df_after")
        .fillna(0)
        .filter("df_before != df_after")
    )


def approx_vocabulary_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct terms per collection and across the whole store."""
    return approximate.estimate_vocabulary_sizes(
        Workspace(spark, data_dir).read_spread("stored_docs"), TEXT_FIELDS
    )


def approx_search_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate latency percentiles for each collection from the search log."""
    return approximate.estimate_latency_percentiles(
        Workspace(spark, data_dir).read_calls("text_searches")
    )


def approx_total_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each search's hit count on the body field across all collections."""
    workspace = Workspace(spark, data_dir)
    searches_df = workspace.read_calls("text_searches").select(
        "search_id", "search_text"
    )
    estimates_df = approximate.estimate_totals(
        workspace.read_spread("stored_docs"), searches_df, "body"
    )
    return estimates_df.select("search_id", "estimated_total")


def approx_top_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate top 10 title hits for each search across all collections."""
    workspace = Workspace(spark, data_dir)
    searches_df = workspace.read_calls("text_searches").select(
        "search_id", "search_text"
    )
    top_hits_df = approximate.approximate_top_hits(
        workspace.read_spread("stored_docs"), searches_df, "title"
    )
    return top_hits_df.select("search_id", "hit_no", *DOCUMENT_KEY, "score")
