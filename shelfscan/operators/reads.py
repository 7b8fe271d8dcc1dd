"""Document lookups by id, implemented as joins on the document key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_first,
    col,
    forall,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)

from shelfscan.functions.json_read import json_object, read_value
from shelfscan.operators.sequences import with_previous_max
from shelfscan.operators.skew import lookup_join
from shelfscan.schema import DOCUMENT_KEY, CONTENT_SCHEMA


def get(store: DataFrame, requests: DataFrame) -> DataFrame:
    """Join each request to its document and add a ``found`` flag. The fields are null if the document is missing."""
    joined = requests.join(
        store.withColumn("found", lit(True)), list(DOCUMENT_KEY), "left"
    )
    return joined.withColumn("found", col("found").isNotNull())


def multi_get(store: DataFrame, requests: DataFrame) -> DataFrame:
    """Look up the ``doc_ids`` of each ``get_id``, dropping missing documents and preserving duplicates.

    ``asked_no`` is the position in the requested list and ``result_no`` the position in the results. A list that
    contains a null returns no rows. Each window partition covers one request's list, which already fits in a row.
    """
    valid_requests = requests.filter(
        forall("doc_ids", lambda doc_id: doc_id.isNotNull())
    )
    lookups = valid_requests.select(
        "get_id",
        "index_name",
        "index_type",
        posexplode("doc_ids").alias("asked_no", "doc_id"),
    )
    result_no = row_number().over(Window.partitionBy("get_id").orderBy("asked_no"))
    return lookups.join(store, list(DOCUMENT_KEY)).withColumns(
        {"asked_no": col("asked_no") + 1, "result_no": result_no}
    )


def get_by_ids(
    store: DataFrame, index_name: str, index_type: str, doc_ids: Sequence[object]
) -> DataFrame:
    """Run ``multi_get`` for a single Python list of ids, pushing the id filter down to the scan."""
    string_ids = [None if doc_id is None else str(doc_id) for doc_id in doc_ids]
    request = store.sparkSession.createDataFrame(
        [(0, index_name, index_type, string_ids)],
        "get_id int, index_name string, index_type string, doc_ids array<string>",
    )
    candidates = store.filter(
        (col("index_name") == index_name) & col("doc_id").isin(string_ids)
    )
    return multi_get(candidates, request).drop("get_id")


def get_as_of(
    store: DataFrame,
    validated_writes: DataFrame,
    requests: DataFrame,
    fields: Sequence[str],
) -> DataFrame:
    """As-of join each read to the latest save or delete sent at or before it, returning ``fields`` at that time.

    Reads and writes are unioned into one timeline per document key, where a running maximum finds the latest
    write. Each read joins to at most one write, even for hot keys.
    """
    writes = validated_writes.filter(col("fault").isNull() & (col("op") != "update"))
    timeline = writes.select(*DOCUMENT_KEY, "sent_at", "write_id").unionByName(
        requests.select(*DOCUMENT_KEY, "sent_at", "get_id"), allowMissingColumns=True
    )
    with_last_write = with_previous_max(
        timeline,
        DOCUMENT_KEY,
        ["sent_at", asc_nulls_first("get_id")],
        seen=col("write_id"),
    )
    reads = with_last_write.filter(col("get_id").isNotNull()).select(
        "get_id", *DOCUMENT_KEY, col("seen").alias("write_id")
    )

    is_save = col("op") == "save"
    saved_fields = struct(
        *[
            read_value(
                json_object("payload")[name], CONTENT_SCHEMA[name].dataType
            ).alias(name)
            for name in fields
        ]
    )
    versions = writes.select(
        "write_id", when(is_save, saved_fields).alias("saved")
    ).dropDuplicates(["write_id"])
    snapshot = store.select(*DOCUMENT_KEY, struct(*fields).alias("stored"))
    joined = lookup_join(
        reads.join(snapshot, list(DOCUMENT_KEY), "left"), versions, ["write_id"], "left"
    )
    visible_doc = when(col("write_id").isNull(), col("stored")).otherwise(col("saved"))
    return joined.select(
        "get_id",
        "write_id",
        visible_doc.isNotNull().alias("found"),
        *[visible_doc[name].alias(name) for name in fields],
    )
