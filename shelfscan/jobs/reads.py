"""Jobs that look up documents by ID and export them as JSON."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    get_json_object,
    json_object_keys,
    json_tuple,
    lit,
    regexp_substr,
    sort_array,
)

from shelfscan.functions import json_write
from shelfscan.operators import reads
from shelfscan.operators.write_log import validate_writes
from shelfscan.schema import DOCUMENT_KEY
from shelfscan.sources.workspace import Workspace


def _read_get_requests(workspace: Workspace) -> DataFrame:
    return workspace.read_calls("get_requests", "doc_id IS NOT NULL")


def get_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all single-document get requests; a missing document is not an error."""
    workspace = Workspace(spark, data_dir)
    results = reads.get(workspace.read("stored_docs"), _read_get_requests(workspace))
    return results.select(
        "get_id",
        "found",
        "title",
        "price",
        "tags",
        col("seller.city").alias("seller_city"),
    )


def multi_get_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all multi-get requests, preserving the requested ID order and dropping missing documents."""
    workspace = Workspace(spark, data_dir)
    results = reads.multi_get(
        workspace.read("stored_docs"),
        workspace.read_calls("get_requests", "doc_ids IS NOT NULL"),
    )
    return results.select("get_id", "result_no", "asked_no", "doc_id", "title", "stock")


def get_as_of_writes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest save or delete as of each single-document get request's timestamp."""
    workspace = Workspace(spark, data_dir)
    return reads.get_as_of(
        workspace.read("stored_docs"),
        validate_writes(workspace.read("doc_writes")),
        _read_get_requests(workspace),
        ["title"],
    )


def export_documents_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all documents and their keys as JSON Lines (``export``), and return the parsed output."""
    workspace = Workspace(spark, data_dir, output_dir, run="export")
    json_line = json_write.build_json_object(
        json_write.entries_of(*DOCUMENT_KEY),
        json_write.json_entry("source", json_write.document_json()),
    )
    json_lines = workspace.publish(
        "export",
        workspace.read_spread("stored_docs").select(json_line.alias("value")),
        format="text",
    )

    def extract_integer_literal(path: str) -> Column:
        return regexp_substr(get_json_object("source", path), lit(r"\A-?[0-9]+\z"))

    exported_docs = json_lines.select(
        json_tuple("value", *DOCUMENT_KEY, "source").alias(*DOCUMENT_KEY, "source")
    )
    return exported_docs.withColumns(
        {
            "field_names": sort_array(json_object_keys("source")),
            "whole_price": extract_integer_literal("$.price"),
            "whole_fee": extract_integer_literal("$.seller.shipping.fee"),
        }
    )
