"""Write jobs for the document store. Each job publishes its full result as a new version of ``stored_docs``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_compact,
    col,
    collect_list,
    expr,
    isnotnull,
    isnull,
    lit,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from shelfscan.functions.columns import or_empty
from shelfscan.jobs.requests import BASIC_DIALECT
from shelfscan.operators import catalog, documents, history, upserts, write_log
from shelfscan.operators.mappings import conform_to_schema
from shelfscan.operators.purging import find_first_purges, build_purge_batch
from shelfscan.operators.search import find
from shelfscan.operators.skew import latest
from shelfscan.plans.languages import build_shorthand_language
from shelfscan.plans.request import Clause, SearchRequest
from shelfscan.schema import DOCUMENT_KEY, Mapping
from shelfscan.sources.scratch import materialize
from shelfscan.sources.workspace import Workspace

SKIPPED_LINE_COLUMNS = (
    "line_id",
    "batch_id",
    "index_name",
    "index_type",
    "fault",
    "payload",
)
SUMMARY_COLUMNS = ("title", "status", "seller.city AS seller_city", "price")
REPLAY_COLUMNS = (*DOCUMENT_KEY, "last_write_id", *SUMMARY_COLUMNS)
WATCHED_REQUEST = SearchRequest(
    must=(Clause("title", "kettle lantern", "match"), Clause("status", "live"))
)
ORDER_SUMMARY = """doc_id string, o_totalprice double,
    customer struct<c_name string>, lines array<struct<l_partkey bigint>>"""
LARGE_RETURNS = SearchRequest(
    must=(
        Clause("lines.l_returnflag", "r"),
        Clause("lines.l_quantity", "40#50", "range"),
    ),
    must_not=(Clause("customer.c_mktsegment", "machinery"),),
)


def bulk_save_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the latest bulk line for each document into the store; lines without an id go to ``skipped``."""
    workspace = Workspace(spark, data_dir, output_dir, run="bulk save")
    store_df = workspace.read("stored_docs")
    lines_df = documents.parse_bulk_lines(workspace.read_spread("bulk_docs"))
    workspace.publish(
        "skipped",
        lines_df.filter(col("fault").isNotNull())
        .select(*SKIPPED_LINE_COLUMNS)
        .distinct(),
    )
    saved_df = workspace.publish(
        "stored_docs",
        documents.upsert(
            store_df, documents.get_latest_versions(lines_df).drop("saves")
        ),
    )
    return saved_df.select(*DOCUMENT_KEY, "line_id", "title", "status", "price")


def bulk_save_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each bulk request succeeded and what it created, replaced or skipped."""
    workspace = Workspace(spark, data_dir)
    lines_df = documents.parse_bulk_lines(workspace.read_spread("bulk_docs")).select(
        "line_id", "batch_id", *DOCUMENT_KEY, "fault"
    )
    return documents.build_bulk_report(
        workspace.read("stored_docs"), materialize(lines_df.distinct())
    )


def save_list_by_id_field(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    id_property: str = "code",
) -> DataFrame:
    """Save the bulk lines into empty collections, reading each document id from ``id_property``."""
    workspace = Workspace(spark, data_dir, output_dir, run=("save list", id_property))
    lines_df = documents.parse_bulk_lines(
        workspace.read_calls("bulk_docs"), id_property
    )
    saved_df = workspace.publish(
        "stored_docs", documents.get_latest_versions(lines_df, id_property)
    )
    return saved_df.select(*DOCUMENT_KEY, "line_id", "saves", "title")


def save_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply single-document saves, generating missing ids; invalid saves go to ``rejected``."""
    workspace = Workspace(spark, data_dir, output_dir, run="save")
    store_df = workspace.read("stored_docs")
    saves_df = write_log.validate_writes(
        workspace.read("doc_writes").filter("op = 'save'"), generates_ids=True
    )
    workspace.publish("rejected", saves_df.filter(col("fault").isNotNull()).distinct())

    doc_id = write_log.given_or_generated_id()
    keyed_df = saves_df.filter(col("fault").isNull()).withColumns(
        {"generated": col("doc_id").isNull(), "doc_id": doc_id}
    )
    latest_df = latest(
        keyed_df.select(*DOCUMENT_KEY, "write_id", "generated", "payload"),
        DOCUMENT_KEY,
        "write_id",
    )
    saved_df = workspace.publish(
        "stored_docs", documents.upsert(store_df, documents.decode(latest_df))
    )
    given_id = when(col("generated"), None).otherwise(col("doc_id"))
    return saved_df.select(
        *DOCUMENT_KEY, given_id.alias("given_id"), "write_id", "title"
    )


def save_nested_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    record: str = "",
    id_property: str = "o_orderkey",
    request: SearchRequest | dict = LARGE_RETURNS,
) -> DataFrame:
    """Denormalize orders, customers and line items into ``order_docs`` and search them by nested fields.

    ``record`` is the document schema in DDL; if omitted, all columns are kept. A clause on ``lines`` requires at
    least one matching line item, and different line items may satisfy different clauses.
    """
    request = SearchRequest.from_dict(request) if isinstance(request, dict) else request
    workspace = Workspace(
        spark, data_dir, output_dir, run=("nested records", record, id_property)
    )
    customers_df = workspace.read("customer").select(
        col("c_custkey").alias("o_custkey"), struct("*").alias("customer")
    )
    lines_by_order = workspace.read("lineitem").groupBy(
        col("l_orderkey").alias("o_orderkey")
    )
    lines_df = lines_by_order.agg(sort_array(collect_list(struct("*"))).alias("lines"))
    nested_df = (
        workspace.read("orders")
        .join(customers_df, "o_custkey", "left")
        .join(lines_df, "o_orderkey", "left")
    )
    nested_df = nested_df.withColumn("lines", or_empty("lines"))
    records_df = (
        nested_df.select(*conform_to_schema(nested_df, record)) if record else nested_df
    )

    saved_df = workspace.publish(
        "order_docs",
        documents.records_to_documents(records_df, "orders", "order", id_property),
    )
    hits_df = find(saved_df, request, Mapping.from_schema(saved_df.schema))
    return hits_df.select(*conform_to_schema(hits_df, ORDER_SUMMARY)).select(
        "doc_id",
        "o_totalprice",
        col("customer.c_name").alias("customer_name"),
        size("lines").alias("line_count"),
        sort_array(array_compact("lines.l_partkey")).alias("part_keys"),
    )


def update_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply partial updates in order; updates that are invalid or match no document go to ``failed``."""
    workspace = Workspace(spark, data_dir, output_dir, run="update")
    store_df = workspace.read("stored_docs")
    updates_df = materialize(
        write_log.validate_writes(workspace.read_calls("doc_writes", "op = 'update'"))
    )
    valid_df = updates_df.filter(col("fault").isNull())
    unmatched_df = valid_df.join(store_df, list(DOCUMENT_KEY), "left_anti").withColumn(
        "fault", lit("missing")
    )
    workspace.publish(
        "failed", updates_df.filter(col("fault").isNotNull()).unionByName(unmatched_df)
    )

    updated_df = workspace.publish(
        "stored_docs", write_log.replay(store_df, updates_df)
    )
    return updated_df.join(
        valid_df.groupBy(*DOCUMENT_KEY).count(), list(DOCUMENT_KEY), "left"
    ).select(
        *DOCUMENT_KEY,
        zeroifnull("count").alias("updates"),
        "title",
        "price",
        "tags",
        col("seller.city").alias("seller_city"),
        col("seller.shipping.days").alias("shipping_days"),
    )


def upsert_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply upserts (partial updates that may create the document) in order; unapplied ones go to ``failed``."""
    workspace = Workspace(spark, data_dir, output_dir, run="upsert")
    store_df = workspace.read("stored_docs")
    writes_df = materialize(
        upserts.upserts_to_writes(store_df, workspace.read_calls("doc_upserts"))
    )
    failed_df = writes_df.filter(isnotnull("fault"))
    workspace.publish(
        "failed",
        failed_df.select(
            col("write_id").alias("upsert_id"), *DOCUMENT_KEY, "payload", "fault"
        ),
    )

    write_stats_df = (
        writes_df.filter(isnull("fault"))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            expr("min(write_id) FILTER (WHERE op = 'save') AS created_by"),
            expr("count_if(op = 'update') AS updates"),
        )
    )
    saved_df = workspace.publish(
        "stored_docs", write_log.replay(store_df, writes_df)
    ).join(write_stats_df, list(DOCUMENT_KEY), "left")
    return saved_df.selectExpr(
        *DOCUMENT_KEY, "created_by", "zeroifnull(updates) AS updates", *SUMMARY_COLUMNS
    )


def delete_documents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Delete documents by id, ignoring unknown ids."""
    workspace = Workspace(spark, data_dir, output_dir, run="delete")
    remaining_df = documents.delete(
        workspace.read("stored_docs"),
        workspace.read("doc_writes").filter("op = 'delete'"),
    )
    return workspace.publish("stored_docs", remaining_df).select(*DOCUMENT_KEY, "title")


def delete_by_query(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run basic-dialect delete queries and return each document's deletion status; other queries go to ``refused``."""
    workspace = Workspace(spark, data_dir, output_dir, run="purge")
    store_df = workspace.read("stored_docs")
    purge_batch = build_purge_batch(
        workspace.read_calls("purge_requests"),
        language=build_shorthand_language(BASIC_DIALECT),
    )
    workspace.publish(
        "refused", purge_batch.refused.select("purge_id", "raw_query", "fault")
    )
    purged_df = workspace.publish("purged", find_first_purges(store_df, purge_batch))
    workspace.publish("stored_docs", documents.delete(store_df, purged_df))
    status_df = store_df.join(purged_df, list(DOCUMENT_KEY), "left")
    return status_df.select(
        *DOCUMENT_KEY, col("purge_id").isNotNull().alias("deleted"), "purge_id"
    )


def write_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outcome of each logged write and whether it was reported to the caller as successful."""
    workspace = Workspace(spark, data_dir)
    validated_df = write_log.validate_writes(
        workspace.read_calls("doc_writes"), generates_ids=True
    )
    return write_log.get_write_outcomes(
        workspace.read("stored_docs"), validated_df
    ).select("write_id", "outcome", "succeeded")


def replay_write_log(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Replay the log of saves, updates and deletes in order; unapplied writes go to ``failed``."""
    workspace = Workspace(spark, data_dir, output_dir, run="replay")
    store_df = workspace.read("stored_docs")
    validated_df = materialize(
        write_log.validate_writes(workspace.read_calls("doc_writes"))
    )
    workspace.publish("failed", write_log.find_failed_writes(store_df, validated_df))
    return workspace.publish(
        "stored_docs", write_log.replay(store_df, validated_df)
    ).selectExpr(*REPLAY_COLUMNS)


def search_after_writes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    request: SearchRequest | dict = WATCHED_REQUEST,
) -> DataFrame:
    """Replay the write log and report which documents entered, left or stayed in the search results."""
    request = SearchRequest.from_dict(request) if isinstance(request, dict) else request
    workspace = Workspace(spark, data_dir, output_dir, run="replay")
    store_df = workspace.read("stored_docs")
    updated_df = workspace.publish(
        "stored_docs",
        write_log.replay(
            store_df, write_log.validate_writes(workspace.read("doc_writes"))
        ),
    )

    before_df = find(store_df, request).select(*DOCUMENT_KEY, lit(True).alias("before"))
    after_df = find(updated_df, request).select(*DOCUMENT_KEY, lit(True).alias("after"))
    change_type = (
        when(col("before").isNull(), "entered")
        .when(col("after").isNull(), "left")
        .otherwise("stayed")
    )
    all_hits_df = before_df.join(after_df, list(DOCUMENT_KEY), "full")
    return all_hits_df.join(updated_df, list(DOCUMENT_KEY), "left").select(
        *DOCUMENT_KEY, change_type.alias("change"), "title"
    )


def replay_all_changes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the store by replaying all logs in id order, which is the order the service received the requests.

    Bulk lines are treated as saves. Each write must conform to the mapping in effect for its collection and type
    at that point in the log. Purges and collection deletes only remove documents that match at that point; a
    later save recreates the collection. Also publishes the declared ``schemas`` and writes the rejected
    requests from all logs to ``set_aside``.
    """
    workspace = Workspace(spark, data_dir, output_dir, run="replay all")
    store_df = workspace.read("stored_docs")
    commands_df = workspace.read_calls("index_commands")
    writes_df = history.build_write_log(
        workspace.read_calls("bulk_docs"), workspace.read_calls("doc_writes")
    )
    purge_batch = build_purge_batch(
        history.build_purge_log(workspace.read_calls("purge_requests"), commands_df)
    )

    schemas = catalog.declare_fields(catalog.trace_lifecycle(commands_df))
    workspace.publish("schemas", schemas.fields)
    write_ids_df = history.get_write_ids(
        workspace.read("bulk_docs"), workspace.read("doc_writes")
    )
    writes_df = materialize(
        history.validate_against_mappings(
            writes_df, commands_df, schemas.history, write_ids_df
        )
    )
    faults_df = (
        writes_df.select("log", col("write_id").alias("call_id"), "fault")
        .union(purge_batch.refused.select(lit("purge_requests"), "purge_id", "fault"))
        .union(schemas.refused.select(lit("index_commands"), "command_id", "fault"))
    )
    workspace.publish("set_aside", faults_df.dropna(subset="fault"))
    return workspace.publish(
        "stored_docs", history.rebuild_store(store_df, writes_df, purge_batch)
    ).selectExpr(*REPLAY_COLUMNS)
