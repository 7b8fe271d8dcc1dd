"""Parse, upsert and delete whole documents."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import StructType

from shelfscan.functions.columns import case_when, evaluate_once
from shelfscan.functions.json_read import (
    json_id,
    json_object,
    json_string,
    has_type_mismatch,
    read_document,
    read_value,
)
from shelfscan.operators.skew import latest
from shelfscan.schema import DOCUMENT_KEY, CONTENT_SCHEMA


def parse_bulk_lines(lines: DataFrame, id_property: str = "id") -> DataFrame:
    """Parse each ``payload`` into ``entries`` and extract ``doc_id``. Set ``fault`` for invalid JSON or a missing id."""
    entries = col("entries")
    parsed = lines.withColumn(
        "entries", evaluate_once(json_object("payload"))
    ).withColumn("doc_id", json_id(col("payload"), entries, id_property))
    return parsed.withColumn(
        "fault",
        case_when([(entries.isNull(), "bad_json"), (col("doc_id").isNull(), "no_id")]),
    )


def extract_text_fields(lines: DataFrame, fields: Collection[str]) -> DataFrame:
    """Return the ``line_id``, document key and requested text fields of each valid bulk line."""
    text_columns = [json_string(col("entries")[field]).alias(field) for field in fields]
    return (
        parse_bulk_lines(lines)
        .filter(col("fault").isNull())
        .select("line_id", *DOCUMENT_KEY, *text_columns)
    )


def decode(
    df: DataFrame,
    content: StructType = CONTENT_SCHEMA,
    ignored_fields: Collection[str] = (),
) -> DataFrame:
    """Replace the JSON ``payload`` with the store's typed columns. Values of the wrong type become null."""
    parsed = df.withColumn("_entries", evaluate_once(json_object("payload"))).drop(
        "payload"
    )
    return parsed.withColumns(
        read_document(col("_entries"), content, ignored_fields)
    ).drop("_entries")


def get_latest_versions(
    parsed_lines: DataFrame,
    id_property: str = "id",
    content: StructType = CONTENT_SCHEMA,
) -> DataFrame:
    """Return the latest version of each document, with its ``line_id`` and the total number of ``saves``.

    Lines are deduplicated first, so only the latest payload per document key is decoded.
    """
    saves = parsed_lines.filter(col("fault").isNull()).select(
        *DOCUMENT_KEY, "line_id", "payload"
    )
    return decode(
        latest(saves, DOCUMENT_KEY, "line_id", count("*").alias("saves")),
        content,
        [id_property],
    )


def records_to_documents(
    records: DataFrame,
    index_name: str,
    index_type: str,
    id_column: str,
    order_column: str | None = None,
) -> DataFrame:
    """Convert typed records to documents of one collection and type, skipping rows without an id.

    Rows are deduplicated by id, keeping the greatest ``order_column``, or an arbitrary row if it is not given.
    """
    key_columns = map(lit, (index_name, index_type, col(id_column).cast("string")))
    keyed_records = records.withColumns(dict(zip(DOCUMENT_KEY, key_columns))).filter(
        col("doc_id") != ""
    )
    return latest(keyed_records, DOCUMENT_KEY, order_column or "doc_id")


def upsert(store: DataFrame, documents: DataFrame) -> DataFrame:
    """Return the store with ``documents`` inserted or fully replaced. Their document keys must be unique."""
    return delete(store, documents).unionByName(documents, allowMissingColumns=True)


def delete(store: DataFrame, document_keys: DataFrame) -> DataFrame:
    """Return the store without the given document keys. Unknown, null and duplicate keys are tolerated."""
    return store.join(
        document_keys.select(*DOCUMENT_KEY).distinct(), list(DOCUMENT_KEY), "left_anti"
    )


def convert_strictly(parsed_lines: DataFrame, schema: StructType) -> DataFrame:
    """Add the fields of ``schema`` as the struct ``converted``, or report the first type mismatch in ``fault``."""
    field_values = [(field, col("entries")[field.name]) for field in schema]
    type_error = case_when(
        (has_type_mismatch(value, field.dataType), f"bad_{field.name}")
        for field, value in field_values
    )
    converted = struct(
        *[
            read_value(value, field.dataType).alias(field.name)
            for field, value in field_values
        ]
    )
    validated = parsed_lines.withColumn(
        "fault", evaluate_once(coalesce("fault", type_error))
    )
    return validated.withColumn("converted", when(col("fault").isNull(), converted))


def build_bulk_report(store: DataFrame, parsed_lines: DataFrame) -> DataFrame:
    """Summarize the outcome of each bulk request. ``parsed_lines`` must contain every line exactly once.

    Only the first line for a document key can create the document, so one ``min_by`` per key classifies all its lines.
    """
    fault = col("fault")
    first_saves = (
        parsed_lines.filter(fault.isNull())
        .groupBy(*DOCUMENT_KEY)
        .agg(min_by("batch_id", "line_id").alias("batch_id"))
    )
    created = (
        first_saves.join(store, list(DOCUMENT_KEY), "left_anti")
        .groupBy("batch_id")
        .agg(count("*").alias("created"))
    )
    counts = parsed_lines.groupBy("batch_id").agg(
        count("*").alias("line_count"),
        count_if(fault == "bad_json").alias("invalid"),
        count_if(fault == "no_id").alias("skipped"),
        count_if(fault.isNull()).alias("saved"),
    )
    return counts.join(created, "batch_id", "left").select(
        "batch_id",
        "line_count",
        "invalid",
        "skipped",
        zeroifnull("created").alias("created"),
        (col("saved") - zeroifnull("created")).alias("replaced"),
        ((col("invalid") == 0) & (col("saved") > 0)).alias("succeeded"),
    )
