"""Jobs that create and drop collections and declare, infer and migrate their schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    isnull,
    lit,
    lower,
    when,
)
from pyspark.sql.types import StructType

from shelfscan.functions.json_read import json_object, json_scalar
from shelfscan.operators import catalog, documents, governed
from shelfscan.operators.batch import SearchBatch
from shelfscan.operators.index import ShardedIndex
from shelfscan.operators.mappings import (
    conform_to_schema,
    parse_declared_schema,
    extend_schema,
    infer_fields,
)
from shelfscan.operators.matching import find_disjunctive_hits
from shelfscan.operators.results import rank, build_result_lists
from shelfscan.operators.search import find
from shelfscan.operators.skew import latest
from shelfscan.plans.conditions import clause, build_conditions, leaf_columns
from shelfscan.plans.request import Clause, SearchRequest
from shelfscan.schema import (
    DOCUMENT_KEY,
    CONTENT_SCHEMA,
    EXTRA,
    Kind,
    build_stored_schema,
)
from shelfscan.sources.scratch import materialize
from shelfscan.sources.workspace import Workspace

SHOP_MAPPINGS = """{"properties": {
    "price": {"type": "double"},
    "stock": {"type": "long"},
    "active": {"type": "boolean"},
    "published_at": {"type": "date"}}}"""
STRING_FIELDS = (
    "title",
    "body",
    "code",
    "status",
    "tags",
    "seller.name",
    "seller.city",
)


def _load_schemas(workspace: Workspace) -> catalog.Schemas:
    return catalog.declare_fields(
        catalog.trace_lifecycle(
            workspace.read_calls("index_commands", "op != 'exists'")
        )
    )


def manage_indexes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the result of each create, exists and delete command, and publish the remaining ``collections``."""
    workspace = Workspace(spark, data_dir, output_dir, run="commands")
    lifecycle_df = catalog.trace_lifecycle(
        workspace.read_calls("index_commands", "op != 'put_mapping'")
    )
    workspace.publish(
        "collections", catalog.get_active_collections(lifecycle_df).drop("life")
    )
    return catalog.get_command_results(lifecycle_df).select(
        "command_id", "index_name", "op", "succeeded", "exists_after"
    )


def put_mappings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build each collection's ``schemas`` from the submitted mappings; rejected mappings go to ``refused``."""
    workspace = Workspace(spark, data_dir, output_dir, run="mappings")
    schemas = _load_schemas(workspace)
    workspace.publish("refused", schemas.refused)
    return workspace.publish("schemas", schemas.fields)


def infer_mappings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer each collection's ``schemas`` from raw documents and count the lines with type drift."""
    workspace = Workspace(spark, data_dir, output_dir, run="infer")
    return workspace.publish("schemas", infer_fields(workspace.read_calls("bulk_docs")))


def create_index_and_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    mappings: str = SHOP_MAPPINGS,
) -> DataFrame:
    """Create ``collections`` with a declared schema and load the bulk lines into them as ``documents``.

    The schema is validated before anything is written. Lines with values that do not conform to it go to
    ``quarantine``. Returns the outcome of each line.
    """
    declared_schema = parse_declared_schema(mappings)
    workspace = Workspace(spark, data_dir, output_dir, run=("load", mappings))
    lines_df = documents.convert_strictly(
        documents.parse_bulk_lines(workspace.read_calls("bulk_docs")), declared_schema
    )
    lines_df = materialize(
        lines_df.withColumn("outcome", coalesce("fault", lit("loaded"))).drop("entries")
    )

    workspace.publish(
        "collections",
        lines_df.select(
            "index_name", "index_type", lit(mappings).alias("mappings")
        ).distinct(),
    )
    rejected_df = lines_df.filter(col("fault").isNotNull())
    workspace.publish(
        "quarantine",
        rejected_df.select("line_id", "index_name", "index_type", "outcome", "payload"),
    )
    workspace.publish(
        "documents", documents.get_latest_versions(lines_df, content=declared_schema)
    )
    return lines_df.select(
        "line_id",
        "outcome",
        when(col("fault").isNull(), col("doc_id")).alias("doc_id"),
        "converted.*",
    )


def load_under_mappings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load bulk lines, validating each against the mapping in effect for its collection and type at write time.

    Publishes the final ``schemas``, the rejected lines in ``quarantine``, and the ``documents`` of collections that
    have not since been dropped. A field's type may vary by collection, so documents are stored as converted JSON.
    """
    workspace = Workspace(spark, data_dir, output_dir, run="load under mappings")
    commands_df = workspace.read_calls("index_commands")
    lines_df = documents.parse_bulk_lines(workspace.read_calls("bulk_docs"))
    schemas = _load_schemas(workspace)
    workspace.publish("schemas", schemas.fields)

    writes_df = governed.with_generation(
        lines_df.drop("entries"), commands_df, "line_id"
    )
    validated_df = governed.convert_writes(
        writes_df, schemas.history, "line_id", when(isnull("fault"), col("payload"))
    )
    outcome = coalesce(
        "fault", when(isnull("bad_field"), "loaded").otherwise("bad_field")
    )
    validated_df = materialize(validated_df.withColumn("outcome", outcome))
    rejected_df = validated_df.filter("outcome != 'loaded'")
    workspace.publish(
        "quarantine",
        rejected_df.select(
            "line_id", "index_name", "index_type", "outcome", "bad_field", "payload"
        ),
    )
    loaded_df = governed.filter_current_generation(
        validated_df.filter("outcome = 'loaded'"), commands_df
    )
    workspace.publish(
        "documents",
        latest(
            loaded_df.select(*DOCUMENT_KEY, "line_id", "source"),
            DOCUMENT_KEY,
            "line_id",
        ),
    )
    return validated_df.select("line_id", "outcome", "bad_field")


def search_under_mappings(
    spark: SparkSession, data_dir: str, schemas_dir: str = ""
) -> DataFrame:
    """Run term and prefix queries, matching each field as text or keyword according to the document's mapping.

    Mappings are read from the ``schemas`` table that ``put_mappings`` published in ``schemas_dir``. If no
    directory is given, they are rebuilt by replaying the index commands.
    """
    workspace = Workspace(spark, data_dir)
    schemas_df = (
        Workspace(spark, schemas_dir).read("schemas")
        if schemas_dir
        else _load_schemas(workspace).fields
    )
    views_df, mapping = governed.build_typed_views(
        workspace.read("stored_docs"), schemas_df, STRING_FIELDS
    )

    query_types = ("term", "prefix")
    field = col("field_name")
    value = lower(coalesce("field_value", lit("")))
    view_leaves = (
        leaf_columns(col("query_type"), concat(field, lit(suffix)), value)
        for suffix in ("", governed.KEYWORD_SUFFIX)
    )
    queries_df = workspace.read_calls(
        "field_queries",
        col("query_type").isin(*query_types) & field.isin(*STRING_FIELDS),
    ).select(
        "query_id",
        array("index_name").alias("index_names"),
        array(
            *(
                clause(build_conditions(leaf, query_types, mapping))
                for leaf in view_leaves
            )
        ).alias("clauses"),
    )
    index = ShardedIndex(views_df, SearchBatch(queries_df), mapping)
    ranked_df = rank(index, find_disjunctive_hits(index), ["index_type", "doc_id"])
    results_df = build_result_lists(
        index.batch, ranked_df, concat_ws("/", "index_type", "doc_id")
    )
    return results_df.select("query_id", "total", "result")


def reindex_with_new_mapping(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    suffix: str = "_v2",
) -> DataFrame:
    """Copy non-archived documents into new collections (``reindexed_docs``) with an updated schema.

    The new schema narrows the type of ``stock``, which is not allowed on an existing collection. The job
    therefore fails if ``suffix`` is empty, since that would reindex in place.
    """
    new_fields = StructType.fromDDL(
        "stock int, published_on date, weight double, summary string"
    )
    content_schema = StructType(
        [
            *(
                field
                for field in CONTENT_SCHEMA
                if field.name not in ("stock", "published_at")
            ),
            *new_fields,
        ]
    )
    if not suffix:
        content_schema = extend_schema(CONTENT_SCHEMA, content_schema)

    workspace = Workspace(spark, data_dir, output_dir, run=("reindex", suffix))
    hits_df = find(
        workspace.read("stored_docs"),
        SearchRequest(must_not=[Clause("status", "archived")]),
    )
    source_columns = {
        "index_name": concat("index_name", lit(suffix)),
        "published_on": col("published_at"),
        "weight": json_scalar(json_object(EXTRA)["weight"], Kind.DOUBLE),
    }
    reindexed_df = workspace.publish(
        "reindexed_docs",
        hits_df.select(
            *conform_to_schema(
                hits_df, build_stored_schema(content_schema), source_columns
            )
        ),
    )
    if (written_count := reindexed_df.count()) != (hit_count := hits_df.count()):
        raise RuntimeError(f"wrote {written_count} documents for {hit_count} hits")
    return reindexed_df.select(*DOCUMENT_KEY, *new_fields.names)
