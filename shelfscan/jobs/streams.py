"""Streaming jobs. Each processes the data that has arrived since its last run on ``output_dir``, then stops."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscan.operators.statistics import FIELD_TOTAL_TOKEN, analyze
from shelfscan.schema import DOCUMENT_KEY, TEXT_FIELDS
from shelfscan.sources.buckets import bucket_by_keys
from shelfscan.sources.workspace import Workspace
from shelfscan.streaming.runner import DEFAULT_NUM_BATCHES, run_available_now
from shelfscan.streaming.searches import (
    DailyTrafficSink,
    SavedSearchAlertsSink,
    SearchResultsSink,
)
from shelfscan.streaming.store import BulkIngestSink, DocumentStoreSink, TermCountsSink


def stream_apply_writes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Apply upserts, updates and deletes to the document store, handling late and duplicate events.

    The store is copied once into the bucketed ``base_docs`` table, so a micro-batch reads only the affected buckets.
    """
    workspace = Workspace(spark, data_dir, output_dir)
    base_df = workspace.publish(
        "base_docs", bucket_by_keys(workspace.read("stored_docs"), DOCUMENT_KEY)
    )
    documents_df = run_available_now(
        workspace,
        "doc_writes",
        DocumentStoreSink(base_df, workspace.output_dir),
        batches,
    )
    return documents_df.select(*DOCUMENT_KEY, "last_write_id", "title", "status")


def stream_bulk_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Ingest incoming raw documents, keep the latest version of each, and count documents per collection."""
    workspace = Workspace(spark, data_dir, output_dir)
    return run_available_now(
        workspace, "bulk_docs", BulkIngestSink(spark, workspace.output_dir), batches
    )


def stream_term_statistics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Incrementally update title term statistics as documents are upserted."""
    workspace = Workspace(spark, data_dir, output_dir)
    counts_df = run_available_now(
        workspace,
        "bulk_docs",
        TermCountsSink(spark, workspace.output_dir, ["title"]),
        batches,
    )
    return counts_df.filter(counts_df.token != FIELD_TOTAL_TOKEN).select(
        "index_name", "token", "df", "total_tf"
    )


def stream_text_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Return the top 10 title hits for each incoming search. Titles are analyzed once and published as ``titles``."""
    workspace = Workspace(spark, data_dir, output_dir)
    analyzed_df = analyze(workspace.read("stored_docs"), ["title"]).drop("title_counts")
    titles_df = workspace.publish("titles", bucket_by_keys(analyzed_df, ["index_name"]))
    return run_available_now(
        workspace,
        "text_searches",
        SearchResultsSink(titles_df, workspace.output_dir, "title"),
        batches,
    )


def stream_saved_search_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Report which saved searches match each incoming document."""
    workspace = Workspace(spark, data_dir, output_dir)
    alerts_sink = SavedSearchAlertsSink(
        workspace.read("saved_searches"), workspace.output_dir, TEXT_FIELDS
    )
    return run_available_now(workspace, "bulk_docs", alerts_sink, batches)


def stream_search_traffic(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = DEFAULT_NUM_BATCHES,
) -> DataFrame:
    """Track daily search volume and latency per collection."""
    workspace = Workspace(spark, data_dir, output_dir)
    return run_available_now(
        workspace,
        "text_searches",
        DailyTrafficSink(spark, workspace.output_dir),
        batches,
    )
