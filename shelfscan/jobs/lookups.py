"""Unranked searches over the entire document store. All searches in a job share a single scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from shelfscan.operators.search import find, find_matches_per_request
from shelfscan.plans.request import Clause, SearchRequest
from shelfscan.schema import DOCUMENT_KEY, DOCUMENT_MAPPING, Kind, Mapping
from shelfscan.sources.collections import (
    PARTITION_COLUMN,
    filter_to_scope,
    partition_by_collection,
    union_collections,
)
from shelfscan.sources.workspace import Workspace

# (field, value) pairs.
Searches = Sequence[tuple[str, str]]


def _run_searches(
    spark: SparkSession, data_dir: str, query_type: str, searches: Searches
) -> DataFrame:
    requests = [
        SearchRequest(must=[Clause(field, value, query_type)])
        for field, value in searches
    ]
    return find_matches_per_request(
        Workspace(spark, data_dir).read("stored_docs"), requests
    )


def term_text_search(
    spark: SparkSession,
    data_dir: str,
    searches: Searches = (
        ("title", "Kettle"),
        ("body", "CAFÉ"),
        ("body", "x_200"),
        ("title", "copper kettle"),
    ),
) -> DataFrame:
    """Find documents whose text contains an exact token; the value is lowercased but not tokenized."""
    return _run_searches(spark, data_dir, "term", searches)


def term_keyword_search(
    spark: SparkSession,
    data_dir: str,
    searches: Searches = (
        ("status", "LIVE"),
        ("tags", "Sale"),
        ("tags", "Limited Edition"),
        ("seller.city", "Velmora"),
        ("title.keyword", "Copper Kettle"),
    ),
) -> DataFrame:
    """Find documents by exact keyword; the query value is lowercased but the stored keyword is not."""
    return _run_searches(spark, data_dir, "term", searches)


def term_typed_search(
    spark: SparkSession,
    data_dir: str,
    searches: Searches = (
        ("price", "20"),
        ("stock", "9007199254740993"),
        ("ratings", "1"),
        ("active", "FALSE"),
        ("published_at", "2025-02-01"),
    ),
) -> DataFrame:
    """Find documents by a number, boolean or date given as a string; unparseable values are rejected."""
    return _run_searches(spark, data_dir, "term", searches)


def prefix_search(
    spark: SparkSession,
    data_dir: str,
    searches: Searches = (
        ("title", "Lan"),
        ("body", "GRÖ"),
        ("code", "KX-1"),
        ("tags", "sale"),
    ),
) -> DataFrame:
    """Find documents by token or keyword prefix; typed fields are rejected."""
    return _run_searches(spark, data_dir, "prefix", searches)


def wildcard_search(
    spark: SparkSession,
    data_dir: str,
    searches: Searches = (
        ("title", "K?t*E"),
        ("body", "*ern"),
        ("code", "kx_*"),
        ("code", "?z-?????"),
        ("tags", "50%_*"),
    ),
) -> DataFrame:
    """Find documents by wildcard patterns (* and ?) that match an entire token or keyword."""
    return _run_searches(spark, data_dir, "wildcard", searches)


def regexp_search(
    spark: SparkSession,
    data_dir: str,
    searches: Searches = (
        ("title", "lamp|kettles?"),
        ("body", "gr[ae]y"),
        ("code", "kx-[0-9]{5}"),
        ("code", "(KX|AB)-[0-9]+"),
        ("title", "Lamp"),
    ),
) -> DataFrame:
    """Find documents by case-sensitive regular expressions that match an entire token or keyword."""
    return _run_searches(spark, data_dir, "regexp", searches)


def range_search(
    spark: SparkSession,
    data_dir: str,
    searches: Searches = (
        ("price", "5#20"),
        ("published_at", "2024-06-01#2024-09-01"),
        ("ratings", "2#4"),
        ("code", "KX-1#KX-3"),
        ("title", "lamp#lanyard"),
        ("seller.shipping.days", "2#10#99"),
    ),
) -> DataFrame:
    """Find documents with a number, date, keyword or token in the exclusive range ``low#high``."""
    return _run_searches(spark, data_dir, "range", searches)


def undeclared_field_search(
    spark: SparkSession,
    data_dir: str,
    searches: Sequence[tuple[str, str, str, str]] = (
        ("color", "text", "term", "red"),
        ("weight", "double", "range", "2#10"),
        ("box.inner.padded", "boolean", "term", "true"),
        ("variants.left", "double", "term", "0"),
    ),
) -> DataFrame:
    """Search JSON fields that are not declared in the schema. Each search is (path, kind, query type, value)."""
    mapping = DOCUMENT_MAPPING.with_undeclared(
        {path: Kind(kind) for path, kind, _, _ in searches}
    )
    requests = [
        SearchRequest(must=[Clause(path, value, query_type)])
        for path, _, query_type, value in searches
    ]
    return find_matches_per_request(
        Workspace(spark, data_dir).read_spread("stored_docs"), requests, mapping
    )


def must_not_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return documents that match no ``must_not`` clause; a missing field never excludes a document."""
    request = SearchRequest(
        must_not=[
            Clause("status", "archived"),
            Clause("tags", "clearance"),
            Clause("body", "out of stock", "match_phrase"),
            Clause("price", "0#5", "range"),
        ]
    )
    return find(Workspace(spark, data_dir).read("stored_docs"), request).select(
        *DOCUMENT_KEY, "status", "price"
    )


def scan_collections(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    index_names: Sequence[str] = ("market_main", "help_center", "market_main"),
    index_types: Sequence[str] = ("product", "article", "Review"),
    shelf_digits: int = 1,
) -> DataFrame:
    """Write the store as a partitioned table (``shelved_docs``) and read back only the given collections and types."""
    workspace = Workspace(spark, data_dir, output_dir, run=("shelve", shelf_digits))
    partitioned_docs = workspace.publish(
        "shelved_docs",
        partition_by_collection(workspace.read("stored_docs"), shelf_digits),
        partitionBy=PARTITION_COLUMN,
    )
    return filter_to_scope(partitioned_docs, index_names, index_types).select(
        *DOCUMENT_KEY,
        "title",
        "tags",
        "stock",
        "published_at",
        col("seller.shipping.days").alias("shipping_days"),
    )


def union_sources_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union three tables with different schemas and search them as one document store."""
    workspace = Workspace(spark, data_dir)
    projections = {
        "documents": ("lang AS index_type", "string(doc_id) AS doc_id", "text"),
        "pages": ("'page' AS index_type", "string(page_id) AS doc_id", "url"),
        "conversations": (
            "role AS index_type",
            "concat(conv_id, '-', turn) AS doc_id",
            "text",
        ),
    }
    docs = union_collections(
        {
            name: workspace.read(name).selectExpr(*exprs)
            for name, exprs in projections.items()
        }
    )
    request = SearchRequest(
        should=[Clause("text", "und"), Clause("url", "de")],
        must_not=[Clause("text", "nicht")],
    )
    hits = find(docs, request, Mapping.from_schema(docs.schema))
    return hits.select(*DOCUMENT_KEY, "url", length("text").alias("text_length"))
