"""Execute a table of full search requests: validate, match, score or sort, paginate, count and highlight."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    isnotnull,
    isnull,
    lit,
    nullif,
    struct,
    when,
)

from shelfscan.functions import json_write
from shelfscan.functions.fields import stored_value, with_field_value
from shelfscan.functions.json_tree import filter_source_fields
from shelfscan.operators.batch import SearchBatch
from shelfscan.operators.highlighting import with_highlighted_text
from shelfscan.operators.index import ShardedIndex
from shelfscan.operators.matching import find_nested_hits
from shelfscan.operators.responses import build_response_parts
from shelfscan.operators.results import pages, rank, get_totals_from_ranked
from shelfscan.operators.skew import lookup_join
from shelfscan.operators.sorting import resolve_sort_order
from shelfscan.plans.request import SCORE_FIELD
from shelfscan.plans.request_table import (
    verdict,
    with_page_and_sort,
    with_resolved_clauses,
)
from shelfscan.plans.trees import with_raw_or_clause_queries
from shelfscan.schema import DOCUMENT_KEY, DOCUMENT_MAPPING, Kind, Mapping
from shelfscan.sources.scratch import materialize


@dataclass(frozen=True)
class BatchResults:
    """All ``requests`` with their ``total`` or ``fault``, and the ``hits`` on their pages, one row per hit."""

    requests: DataFrame
    hits: DataFrame


def answer(
    documents: DataFrame, requests: DataFrame, mapping: Mapping = DOCUMENT_MAPPING
) -> BatchResults:
    """Execute deduplicated rows from the ``search_requests`` log, with arbitrary clauses or raw queries."""
    return run(documents, prepare(requests, mapping), mapping)


def prepare(requests: DataFrame, mapping: Mapping = DOCUMENT_MAPPING) -> DataFrame:
    """Parse and validate full requests, returning the input rows for a ``SearchBatch``."""
    validated_df = with_resolved_clauses(requests).withColumn("verdict", verdict())
    parsed_df = with_raw_or_clause_queries(
        validated_df, col("raw_query"), col("resolved"), mapping
    )
    flagged_df = parsed_df.withColumn(
        "fault", coalesce(nullif("verdict", lit("ok")), "fault")
    )
    prepared_df = with_page_and_sort(flagged_df, [*mapping.sortable, SCORE_FIELD])
    # Highlighting applies only to clause-based requests.
    enabled_flags = {
        "paging": col("paging.enabled"),
        "highlight": col("highlight.enabled") & isnull("raw_query"),
    }
    prepared_df = prepared_df.withColumns(
        {
            name: when(is_enabled, col(name))
            for name, is_enabled in enabled_flags.items()
        }
    )
    return prepared_df.drop(
        "must", "should", "must_not", "resolved", "sort_by", "verdict"
    )


def run(
    documents: DataFrame, prepared_df: DataFrame, mapping: Mapping = DOCUMENT_MAPPING
) -> BatchResults:
    """Match, sort, paginate and count the hits for prepared requests."""
    batch = SearchBatch(prepared_df)
    index = ShardedIndex(documents, batch, mapping, scored=True)
    ranked_hits = rank(index, *resolve_sort_order(index, find_nested_hits(index)))
    ranked_hits = materialize(
        ranked_hits.select("query_key", "hit_no", "total", *DOCUMENT_KEY, "score")
    )
    return BatchResults(
        get_totals_from_ranked(batch, ranked_hits), pages(batch, ranked_hits)
    )


def get_response_sections(prepared_df: DataFrame) -> DataFrame:
    """Select the first request per ``call_id`` as the ``data`` section and the last, if different, as ``data_att``.

    If any request in a call has a ``fault``, keep only the first request and give it the call's earliest error.
    """
    prepared_df = materialize(prepared_df)
    request_error = when(isnotnull("fault"), struct("request_id", "fault"))
    calls = prepared_df.groupBy("call_id").agg(
        F.min("request_id").alias("first"),
        F.max("request_id").alias("last"),
        F.min(request_error).fault.alias("fault"),
    )
    section = expr(
        "CASE WHEN request_id = first THEN 'data' WHEN request_id = last AND fault IS NULL THEN 'data_att' END"
    )
    sections = lookup_join(prepared_df.drop("fault"), calls, ["call_id"]).withColumn(
        "section", section
    )
    return sections.dropna(subset="section").drop("first", "last")


def highlight_hits(
    documents: DataFrame, hits: DataFrame, mapping: Mapping = DOCUMENT_MAPPING
) -> DataFrame:
    """Join hits to their documents and highlight the requested field's full text, both in place and as ``marked``."""
    hits = with_highlighted_text(
        hits.join(documents, list(DOCUMENT_KEY)), mapping.names(Kind.TEXT), mapping
    )
    for field in mapping.fields.values():
        if field.kind is Kind.TEXT and not field.multi_valued:
            display_value = when(
                col("highlight.field_name") == field.name, col("marked")
            ).otherwise(stored_value(field))
            hits = with_field_value(hits, field, display_value)
    return hits


def with_source(hits: DataFrame) -> DataFrame:
    """Add each hit's document as JSON in ``source``, filtered by the request's ``shown`` field patterns."""
    hits_with_source = hits.withColumn("source", json_write.document_json())
    filtered = filter_source_fields("shown", when(isnotnull("shown"), col("source")))
    return hits_with_source.withColumn("source", coalesce(filtered.source, "source"))


def build_responses(requests: DataFrame, hits_with_source: DataFrame) -> DataFrame:
    """Build the response parts for each valid request: ``page`` (if paginated) and ``data``."""
    valid_requests = requests.filter(col("fault").isNull()).withColumn(
        "section", lit("data")
    )
    return build_response_parts(
        valid_requests, hits_with_source, "request_id", "request_id"
    )
