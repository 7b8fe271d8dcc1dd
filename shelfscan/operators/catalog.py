"""Replay a log of collection commands: create, exists, delete and put_mapping."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    inline,
    lit,
    sort_array,
    struct,
    when,
)

from shelfscan.functions.columns import case_when, switch
from shelfscan.functions.json_read import OBJECT, json_object
from shelfscan.functions.json_tree import declared_fields
from shelfscan.operators.sequences import with_previous_max
from shelfscan.operators.skew import lookup_join
from shelfscan.sources.scratch import materialize

# A field is scoped to one type in one collection generation (``life``), which spans a create to the next delete.
FIELD_KEY = ("index_name", "life", "index_type", "field_path")


def trace_lifecycle(commands: DataFrame) -> DataFrame:
    """Annotate each distinct command with whether its collection ``existed`` just before and its generation (``life``).

    A collection always exists after a create and never after a delete, whether or not the command succeeds, so
    the most recent create or delete determines its state.
    """
    op, command_id = col("op"), col("command_id")
    lifecycle = with_previous_max(
        commands,
        ["index_name"],
        ["command_id"],
        created=when(op == "create", command_id),
        deleted=when(op == "delete", command_id),
    )
    existed = coalesce(col("created") > col("deleted"), col("created").isNotNull())
    well_formed = (
        col("index_type").isNotNull()
        & json_object("mappings")["properties"].try_cast(OBJECT).isNotNull()
    )
    state_columns = {
        "existed": existed,
        "life": concat_ws("", "deleted"),
        "well_formed": well_formed,
    }
    return lifecycle.withColumns(state_columns).drop("created", "deleted")


def get_command_results(lifecycle: DataFrame) -> DataFrame:
    """Return the create, exists and delete commands with ``succeeded`` and ``exists_after`` flags.

    A create with invalid mappings fails but still creates the collection.
    """
    op, existed = col("op"), col("existed")
    create_succeeded = ~existed & (col("mappings").isNull() | col("well_formed"))
    return lifecycle.filter(op.isin("create", "exists", "delete")).withColumns(
        {
            "succeeded": when(op == "create", create_succeeded).otherwise(existed),
            "exists_after": switch(
                op, {"create": lit(True), "exists": existed, "delete": lit(False)}
            ),
        }
    )


def get_active_collections(lifecycle: DataFrame) -> DataFrame:
    """Return the collections that exist at the end of the log, with the id and settings of their create command."""
    op = col("op")
    state_changes = lifecycle.filter(
        (op == "delete") | ((op == "create") & ~col("existed"))
    )
    latest = state_changes.groupBy("index_name").agg(
        F.max(struct("command_id", "op", "life", "settings")).alias("last")
    )
    active = latest.filter(col("last.op") == "create")
    return active.select(
        "index_name",
        "last.life",
        col("last.command_id").alias("created_by"),
        "last.settings",
    )


@dataclass(frozen=True)
class Schemas:
    """The final declared ``fields`` and the commands with rejected mappings (``refused``), each with a ``fault``.

    ``history`` holds the fields of every collection generation (``life``), with the declaring command in ``added_by``.
    """

    fields: DataFrame
    refused: DataFrame
    history: DataFrame


def declare_fields(lifecycle: DataFrame) -> Schemas:
    """Apply mapping updates in order, rejecting an entire update if it changes an existing field's type."""
    op, existed = col("op"), col("existed")
    rejection_rules = [
        ((op == "create") & existed, "collection_exists"),
        ((op == "put_mapping") & ~existed, "no_collection"),
        (col("index_type").isNull(), "no_type"),
        (~col("well_formed"), "no_properties"),
    ]
    updates = lifecycle.filter(
        (op == "put_mapping") | ((op == "create") & col("mappings").isNotNull())
    )
    updates = updates.withColumn("fault", case_when(rejection_rules))
    valid_mappings = when(col("fault").isNull(), col("mappings"))
    proposed = materialize(
        updates.select(
            "command_id", *FIELD_KEY[:-1], inline(declared_fields(valid_mappings))
        )
    )

    accepted = proposed.join(
        _find_rejected_commands(proposed), "command_id", "left_anti"
    )
    history = materialize(
        accepted.groupBy(*FIELD_KEY, "field_type").agg(
            F.min("command_id").alias("added_by")
        )
    )
    joined = lookup_join(
        proposed.withColumnRenamed("field_type", "offered_type"), history, FIELD_KEY
    )
    is_conflict = (col("offered_type") != col("field_type")) & (
        col("command_id") > col("added_by")
    )
    conflict_counts = joined.groupBy(*history.columns).agg(
        count_if(is_conflict).alias("conflicts")
    )
    fields = conflict_counts.join(
        get_active_collections(lifecycle), ["index_name", "life"], "left_semi"
    ).drop("life")

    command_columns = ("command_id", "index_name", "index_type")
    reason = concat(lit("type_conflict: "), F.min("field_path"))
    type_conflicts = (
        joined.filter(is_conflict).groupBy(*command_columns).agg(reason.alias("fault"))
    )
    rejected = (
        updates.filter(col("fault").isNotNull())
        .select(*command_columns, "fault")
        .unionByName(type_conflicts)
    )
    return Schemas(fields, rejected, history)


def _find_rejected_commands(proposed: DataFrame) -> DataFrame:
    """Find commands whose field types conflict with an earlier accepted mapping update.

    Only fields proposed with multiple types can conflict, and updates that declare those fields identically have the
    same outcome as the first. Deduplicating them leaves few updates to process sequentially, regardless of log size.
    """
    fields = proposed.groupBy(*FIELD_KEY).agg(
        (F.min("field_type") != F.max("field_type")).alias("disputed")
    )
    conflicting = lookup_join(proposed, fields.filter("disputed"), FIELD_KEY).groupBy(
        "command_id", *FIELD_KEY[:-1]
    )
    updates = conflicting.agg(
        sort_array(collect_list(array("field_path", "field_type"))).alias("claims")
    )
    updates = updates.select(
        "command_id", array(*FIELD_KEY[:-1]).alias("owner"), "claims"
    )
    deduplicated = updates.groupBy("owner", "claims").agg(
        F.min("command_id").alias("command_id")
    )
    ordered = (
        deduplicated.repartition("owner")
        .sortWithinPartitions("owner", "command_id")
        .drop("command_id")
    )
    return updates.join(
        ordered.mapInArrow(_flag_type_conflicts, ordered.schema),
        ["owner", "claims"],
        "left_semi",
    )


def _flag_type_conflicts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema_key, accepted_types = None, {}
    for batch in batches:
        conflict_mask = []
        for row in batch.to_pylist():
            if row["owner"] != schema_key:
                schema_key, accepted_types = row["owner"], {}
            conflict_mask.append(
                any(
                    accepted_types.get(path, dtype) != dtype
                    for path, dtype in row["claims"]
                )
            )
            accepted_types.update(() if conflict_mask[-1] else row["claims"])
        yield batch.filter(pa.array(conflict_mask, pa.bool_()))
