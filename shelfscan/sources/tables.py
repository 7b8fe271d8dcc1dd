"""Schemas and readers for a search service's document store and request logs, stored as Parquet in one directory.

The first column of each log is an ID that reflects the order in which the service received the requests. Records
may arrive late or be duplicated; rows with the same ID are identical.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfscan.schema import CONTENT_SCHEMA, build_stored_schema
from shelfscan.sources import files
from shelfscan.sources.versions import VersionedTable

_CALL_COLUMNS = "sent_at timestamp_ntz, index_name string"
_CLAUSES_TYPE = (
    "array<struct<field_name string, field_value string, query_type string>>"
)
_REQUEST_COLUMNS = f"""
    index_names array<string>, index_types array<string>,
    raw_query string, search_value string, must {_CLAUSES_TYPE}, should {_CLAUSES_TYPE}, must_not {_CLAUSES_TYPE},
    sort_by array<struct<field_name string, direction string>>,
    paging struct<enabled boolean, page_num int, page_size int>,
    highlight struct<enabled boolean, field_name string, pre_tag string, post_tag string>"""

SCHEMAS = {
    "stored_docs": build_stored_schema(CONTENT_SCHEMA),
    "bulk_docs": f"line_id bigint, {_CALL_COLUMNS}, index_type string, batch_id bigint, payload string",
    "doc_writes": f"write_id bigint, {_CALL_COLUMNS}, index_type string, doc_id string, op string, payload string",
    "purge_requests": f"purge_id bigint, {_CALL_COLUMNS}, index_type string, raw_query string",
    "index_commands": f"command_id bigint, {_CALL_COLUMNS}, index_type string, op string, settings string, mappings string",
    "get_requests": f"get_id bigint, {_CALL_COLUMNS}, index_type string, doc_id string, doc_ids array<string>",
    "field_queries": f"query_id bigint, {_CALL_COLUMNS}, field_name string, query_type string, field_value string",
    "text_searches": f"""
        search_id bigint, {_CALL_COLUMNS}, call_id bigint, search_text string,
        paging struct<page_num int, page_size int>, took_ms int""",
    "search_requests": f"request_id bigint, sent_at timestamp_ntz, {_REQUEST_COLUMNS}",
    "composite_requests": f"request_id bigint, sent_at timestamp_ntz, call_id bigint, {_REQUEST_COLUMNS}",
    "raw_requests": f"raw_id bigint, {_CALL_COLUMNS}, index_type string, op string, raw_query string",
    "search_strings": f"query_id bigint, {_CALL_COLUMNS}, field_name string, field_value string",
    "doc_upserts": f"upsert_id bigint, {_CALL_COLUMNS}, index_type string, doc_id string, payload string",
    "saved_searches": """
        saved_id bigint, index_types array<string>, field_name string,
        must array<string>, should array<string>, must_not array<string>""",
    "judgments": """
        judgment_id bigint, search_id bigint, index_name string, index_type string, doc_id string, grade int""",
}


def table_path(spark: SparkSession, base_dir: str, name: str) -> str:
    """Return a table's path: ``<name>.parquet`` if it exists, otherwise the latest version published as ``<name>``."""
    unversioned_path = f"{base_dir}/{name}.parquet"
    if files.exists(spark, unversioned_path):
        return unversioned_path
    if version := VersionedTable(spark, f"{base_dir}/{name}").latest():
        return version.path
    raise FileNotFoundError(f"no table {name} in {base_dir}")


def read_files(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read a table's Parquet files with its declared schema, or infer the schema if none is declared."""
    return (
        spark.read.schema(SCHEMAS[name]) if name in SCHEMAS else spark.read
    ).parquet(path)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a table by name from an input or output directory."""
    return read_files(spark, table_path(spark, base_dir, name), name)
