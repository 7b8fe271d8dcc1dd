"""Apply an ordered log of saves, partial updates and deletes without processing it sequentially.

Each write is converted to *changes*: a save or delete sets the empty path (the whole document), and an
update sets or merges individual paths. Only the latest change to each path matters, so a regular
aggregation compacts the log to about one row per field, regardless of the number of writes per document key.
The aggregation is insensitive to row order and duplicates, so it also works for streams with late data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    collect_list,
    concat,
    expr,
    inline,
    lit,
    lower,
    size,
    sort_array,
    struct,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import StructType

from shelfscan.functions import json_write
from shelfscan.functions.columns import all_of, digest, case_when, evaluate_once
from shelfscan.functions.json_read import (
    OBJECT,
    json_object,
    exclude_entries,
    read_document,
)
from shelfscan.functions.json_tree import apply_edits, parse_update_edits
from shelfscan.operators.documents import delete
from shelfscan.operators.sequences import with_previous_max
from shelfscan.operators.skew import latest, lookup_join
from shelfscan.schema import DOCUMENT_KEY, CONTENT_SCHEMA, EXTRA

CHANGES_SCHEMA = """index_name string, index_type string, doc_id string,
    path array<string>, merges boolean, write_id bigint, value string"""


def validate_writes(writes: DataFrame, generates_ids: bool = False) -> DataFrame:
    """Add ``fault``: the reason a write is invalid regardless of the store's contents, or null if it is valid."""
    op, entries = col("op"), json_object("payload")
    needs_id = op != "save" if generates_ids else lit(True)
    error_cases = [
        (~op.isin("save", "update", "delete"), "unknown_op"),
        (needs_id & col("doc_id").isNull(), "no_id"),
        ((op != "delete") & entries.isNull(), "bad_json"),
        ((op == "update") & entries["doc"].try_cast(OBJECT).isNull(), "no_doc"),
    ]
    return writes.withColumn("fault", evaluate_once(case_when(error_cases)))


def given_or_generated_id() -> Column:
    """Return a write's ``doc_id``, or derive one deterministically from the write so that retries are idempotent."""
    return coalesce(
        "doc_id",
        concat(lit("auto-"), lower(F.hex(digest("write_id", "sent_at", "payload")))),
    )


def get_write_outcomes(store: DataFrame, validated_writes: DataFrame) -> DataFrame:
    """Return the outcome of each write, given the output of ``validate_writes`` for a deduplicated log.

    ``outcome`` is invalid or, depending on whether the document existed just before the write, replaced or
    created, updated or missing, deleted or not_found.
    """
    op = col("op")
    is_valid = col("fault").isNull()
    stored_keys = store.select(*DOCUMENT_KEY, lit(True).alias("stored"))
    writes = validated_writes.select("write_id", *DOCUMENT_KEY, "op", "fault").join(
        stored_keys, list(DOCUMENT_KEY), "left"
    )
    save_or_delete = when(
        is_valid & col("doc_id").isNotNull() & (op != "update"),
        struct("write_id", "op"),
    )
    with_previous = with_previous_max(
        writes, DOCUMENT_KEY, ["write_id"], previous=save_or_delete
    )

    existed = coalesce(col("previous.op") == "save", "stored")
    outcome = case_when(
        [
            (~is_valid, "invalid"),
            (op == "save", when(existed, "replaced").otherwise("created")),
            (op == "update", when(existed, "updated").otherwise("missing")),
            (op == "delete", when(existed, "deleted").otherwise("not_found")),
        ]
    )
    outcomes = with_previous.select(
        "write_id", *DOCUMENT_KEY, "op", "fault", outcome.alias("outcome")
    )
    return outcomes.withColumn("succeeded", ~col("outcome").isin("invalid", "missing"))


def find_failed_writes(store: DataFrame, validated_writes: DataFrame) -> DataFrame:
    """Return invalid writes and updates to missing documents, each with its ``fault``.

    Before a document's first save or delete, the store determines whether it exists; from a save until the first
    delete, it always exists. One aggregation resolves those writes, so only the remaining ones need sorting.
    """
    writes = validated_writes.select("write_id", *DOCUMENT_KEY, "op", "fault")
    valid_writes = writes.filter("fault IS NULL AND doc_id IS NOT NULL").withColumn(
        "address", struct(*DOCUMENT_KEY)
    )
    write_bounds = valid_writes.groupBy("address").agg(
        expr("min(write_id) FILTER (WHERE op != 'update') AS first_decisive"),
        expr("min(write_id) FILTER (WHERE op = 'delete') AS first_delete"),
        expr("max(write_id) FILTER (WHERE op = 'update') AS last_update"),
    )
    stored_keys = store.select(
        struct(*DOCUMENT_KEY).alias("address"), lit(True).alias("stored")
    )
    write_bounds = write_bounds.filter("last_update IS NOT NULL").join(
        stored_keys, "address", "left"
    )
    precedes_creation = expr(
        "stored IS NULL AND coalesce(write_id < first_decisive, true)"
    )
    candidates = lookup_join(valid_writes, write_bounds, ["address"]).filter(
        precedes_creation
        | col("write_id").between(col("first_delete"), col("last_update"))
    )
    save_or_delete = when(col("op") != "update", struct("write_id", "op"))
    with_previous = with_previous_max(
        candidates.select(*writes.columns),
        DOCUMENT_KEY,
        ["write_id"],
        previous=save_or_delete,
    )
    failed_updates = with_previous.filter(
        "op = 'update' AND NOT previous.op <=> 'save'"
    ).withColumn("fault", lit("missing"))
    return writes.filter("fault IS NOT NULL").unionByName(
        failed_updates.drop("previous")
    )


def writes_to_changes(validated_writes: DataFrame) -> DataFrame:
    """Convert valid writes to ``CHANGES_SCHEMA`` rows."""
    op, payload = col("op"), col("payload")
    root_change = struct(
        array().cast("array<string>").alias("path"),
        lit(False).alias("merges"),
        when(op == "save", payload).alias("value"),
    )
    edits = parse_update_edits(when((op == "update") & col("fault").isNull(), payload))
    valid_writes = validated_writes.filter(col("fault").isNull())
    return valid_writes.select(
        *DOCUMENT_KEY, "write_id", inline(coalesce(edits, array(root_change)))
    )


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return the latest change for each document key, path and ``merges`` flag."""
    return latest(changes, [*DOCUMENT_KEY, "path", "merges"], "write_id")


def sets_whole_document() -> Column:
    """Return true for changes produced by a save or delete."""
    return (size("path") == 0) & ~col("merges")


def build_changed_documents(
    store: DataFrame,
    changes: DataFrame,
    content: StructType = CONTENT_SCHEMA,
    versions: Sequence[str] = (),
) -> DataFrame:
    """Apply the output of ``get_latest_changes`` per document key, adding ``last_write_id`` and an ``exists`` flag.

    If ``versions`` columns are given, each group of changes produces a separate document.
    """
    root_change = col("_whole")
    edits = col("_edits")
    edit_struct = when(size("path") > 0, struct("write_id", "path", "merges", "value"))
    pending = changes.groupBy(*DOCUMENT_KEY, *versions).agg(
        F.max(when(sets_whole_document(), struct("write_id", "value"))).alias("_whole"),
        sort_array(collect_list(edit_struct)).alias("_edits"),
        F.max("write_id").alias("last_write_id"),
    )
    joined = pending.join(
        store.alias("stored"), list(DOCUMENT_KEY), "left"
    ).withColumns(
        {
            "exists": when(
                root_change.isNull(), col("stored.doc_id").isNotNull()
            ).otherwise(root_change.value.isNotNull()),
            "_edits": F.filter(
                edits,
                lambda edit: root_change.isNull()
                | (edit.write_id > root_change.write_id),
            ),
        }
    )

    is_edited = col("exists") & (size(edits) > 0)
    edited_json = apply_edits(
        when(is_edited, edits),
        when(is_edited, coalesce(root_change.value, _mergeable_json(content))),
    )
    parsed = joined.withColumn(
        "_entries", evaluate_once(json_object(coalesce(edited_json, root_change.value)))
    )
    parsed = parsed.withColumn("_names", transform(edits, lambda edit: edit.path[0]))

    is_modified = {name: array_contains("_names", name) for name in content.names}
    is_modified[EXTRA] = size(array_except("_names", lit(content.names))) > 0
    columns = [
        when(root_change.isNotNull() | is_modified[name], value)
        .otherwise(col(name))
        .alias(name)
        for name, value in read_document(col("_entries"), content).items()
    ]
    return parsed.select(*DOCUMENT_KEY, *columns, *versions, "last_write_id", "exists")


def _mergeable_json(content: StructType) -> Column:
    """Serialize the parts of a stored document that an update can merge into: structs and undeclared fields."""
    struct_names = [
        field.name for field in content if isinstance(field.dataType, StructType)
    ]
    undeclared = to_json(exclude_entries(json_object(EXTRA), content.names))
    return json_write.build_json_object(
        *map(json_write.entries_of, struct_names), json_write.strip_braces(undeclared)
    )


def merge_into_store(store: DataFrame, changed_docs: DataFrame) -> DataFrame:
    """Apply the upserts and deletes from ``build_changed_documents`` to the store."""
    return delete(store, changed_docs).unionByName(
        changed_docs.filter("exists").drop("exists"), allowMissingColumns=True
    )


def replay(
    store: DataFrame, validated_writes: DataFrame, content: StructType = CONTENT_SCHEMA
) -> DataFrame:
    """Apply all valid writes from ``validate_writes`` and return the store with each document's ``last_write_id``."""
    # The join with the changes implies this filter. Making it explicit lets both joins reuse one shuffle of the store.
    store = store.filter(all_of(col(name).isNotNull() for name in DOCUMENT_KEY))
    changed_docs = build_changed_documents(
        store, get_latest_changes(writes_to_changes(validated_writes)), content
    )
    unchanged_docs = delete(store, validated_writes.filter(col("fault").isNull()))
    return unchanged_docs.unionByName(
        changed_docs.filter("exists").drop("exists"), allowMissingColumns=True
    )
