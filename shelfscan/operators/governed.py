"""Apply the mapping of each document's collection and type to writes and searches."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat_ws,
    isnull,
    lit,
    map_from_arrays,
    map_from_entries,
    struct,
    when,
)

from shelfscan.functions.fields import stored_value
from shelfscan.functions.json_convert import convert
from shelfscan.operators.sequences import with_previous_max
from shelfscan.operators.skew import broadcast_if_small
from shelfscan.schema import DOCUMENT_KEY, DOCUMENT_MAPPING, Kind, Mapping

KEYWORD_SUFFIX = ".keyword"


def with_generation(writes: DataFrame, commands: DataFrame, order: str) -> DataFrame:
    """Add ``life``, the generation of each write's collection as of ``order``. See ``catalog.trace_lifecycle``."""
    drops = commands.filter("op = 'delete'").select(
        "index_name", col("command_id").alias(order), "command_id"
    )
    timeline = writes.unionByName(drops, allowMissingColumns=True)
    event_order = [col(order), asc_nulls_last("command_id")]
    with_last_drop = with_previous_max(
        timeline, ["index_name"], event_order, life=col("command_id")
    )
    return with_last_drop.filter(isnull("command_id")).select(
        *writes.columns, concat_ws("", "life").alias("life")
    )


def filter_current_generation(writes: DataFrame, commands: DataFrame) -> DataFrame:
    """Filter ``with_generation`` output to the writes whose collection was not deleted afterwards."""
    drops = (
        commands.filter("op = 'delete'")
        .groupBy("index_name")
        .agg(F.max("command_id").alias("last_drop"))
    )
    with_last_drop = writes.join(broadcast_if_small(drops), "index_name", "left")
    return with_last_drop.filter(col("life") == concat_ws("", "last_drop")).select(
        *writes.columns
    )


def convert_writes(
    writes: DataFrame, schema_history: DataFrame, order: str, document: Column
) -> DataFrame:
    """Convert each JSON ``document`` of ``with_generation`` output using the fields declared as of that write.

    Adds ``bad_field`` and ``source``. ``schema_history`` is ``catalog.Schemas.history``. A mapping is itself
    a single document, so it is small enough to collect into one row.
    """
    mapping_key = ["index_name", "life", "index_type"]
    mappings = schema_history.groupBy(*mapping_key).agg(
        collect_list(struct("field_path", "field_type", "added_by")).alias("fields")
    )
    active_fields = F.filter("fields", lambda field: field.added_by <= col(order))
    types = when(
        document.isNotNull(),
        map_from_arrays(active_fields.field_path, active_fields.field_type),
    )
    converted = writes.join(
        broadcast_if_small(mappings), mapping_key, "left"
    ).withColumn("checked", convert(types, document))
    return converted.select(
        *writes.columns,
        "checked.bad_field",
        coalesce("checked.source", document).alias("source"),
    )


def build_typed_views(
    documents: DataFrame, schemas: DataFrame, fields: Sequence[str]
) -> tuple[DataFrame, Mapping]:
    """Route each string field to a text or keyword column, and return the documents with their search mapping.

    ``schemas`` has a ``field_type`` per ``index_name``, ``index_type`` and ``field_path``. Text and undeclared
    fields are searched by token under their own name. Keyword fields are matched on their whole value under
    their name plus ``KEYWORD_SUFFIX``. Fields of any other type are not searchable.
    """
    types = map_from_entries(collect_list(struct("field_path", "field_type"))).alias(
        "types"
    )
    type_lookup = (
        schemas.filter(col("field_path").isin(*fields))
        .groupBy("index_name", "index_type")
        .agg(types)
    )
    views = []
    mapped_fields = DOCUMENT_MAPPING.only(*DOCUMENT_KEY).fields
    for field in map(DOCUMENT_MAPPING.field, fields):
        field_type = coalesce(col("types")[field.name], lit(Kind.TEXT.value))
        for kind, name in (
            (Kind.TEXT, field.name),
            (Kind.KEYWORD, field.name + KEYWORD_SUFFIX),
        ):
            mapped_fields[name] = replace(
                field, name=name, kind=kind, path=(f"view_{len(views)}",)
            )
            views.append(
                when(field_type == kind.value, stored_value(field)).alias(
                    *mapped_fields[name].path
                )
            )
    joined = documents.join(
        broadcast_if_small(type_lookup), ["index_name", "index_type"], "left"
    )
    return joined.select(*DOCUMENT_KEY, *views), Mapping(mapped_fields)
