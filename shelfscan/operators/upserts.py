"""Convert partial-update upserts into a write log of plain saves and updates.

The log contains no deletes, so each document key is inserted at most once: by the first row eligible to insert it,
unless it already exists. The minimum eligible ``write_id`` per key therefore determines every row's operation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, isnotnull, isnull, lit, to_json, when

from shelfscan.functions.columns import let
from shelfscan.functions.json_read import OBJECT, json_object, json_scalar
from shelfscan.operators.skew import lookup_join
from shelfscan.operators.write_log import validate_writes
from shelfscan.schema import DOCUMENT_KEY, Kind
from shelfscan.sources.scratch import materialize


def upserts_to_writes(store: DataFrame, upserts: DataFrame) -> DataFrame:
    """Convert each distinct upsert to a row in the ``write_log.validate_writes`` output format.

    A missing document is created from ``doc`` if ``doc_as_upsert`` is true, otherwise from ``upsert`` if it is an object.
    Upserts that neither find nor create a document have ``fault`` set to ``missing``.
    """

    def build_insert_payload(payload: Column) -> Column:
        doc_as_upsert = json_scalar(payload["doc_as_upsert"], Kind.BOOLEAN)
        return to_json(
            when(doc_as_upsert, payload["doc"])
            .otherwise(payload["upsert"])
            .try_cast(OBJECT)
        )

    validated_df = validate_writes(
        upserts.selectExpr(
            "upsert_id AS write_id", *DOCUMENT_KEY, "'update' AS op", "payload"
        )
    )
    is_valid = col("fault").isNull()
    validated_df = materialize(
        validated_df.withColumn(
            "new", when(is_valid, let(json_object("payload"), build_insert_payload))
        )
    )

    # Documents already in the store predate every write and are marked with a null write_id.
    origins_df = (
        validated_df.filter(isnotnull("new"))
        .select(*DOCUMENT_KEY, "write_id")
        .union(store.select(*DOCUMENT_KEY, lit(None)))
    )
    origins_df = origins_df.groupBy(*DOCUMENT_KEY).agg(
        bool_or(isnull("write_id")).alias("stored"), F.min("write_id").alias("first")
    )
    is_insert = ~col("stored") & (col("write_id") == col("first"))
    document_exists = col("stored") | (col("write_id") >= col("first"))
    return lookup_join(validated_df, origins_df, DOCUMENT_KEY, "left").select(
        "write_id",
        *DOCUMENT_KEY,
        when(is_insert, "save").otherwise("update").alias("op"),
        when(is_insert, col("new")).otherwise(col("payload")).alias("payload"),
        when(~is_valid | document_exists, col("fault"))
        .otherwise("missing")
        .alias("fault"),
    )
