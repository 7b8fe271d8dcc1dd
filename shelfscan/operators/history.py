"""Rebuild a store by replaying interleaved writes and purges (delete-by-query requests).

Only a document's latest lifecycle matters: it starts at the last save, or from the stored document.
The lifecycle ends early if a purge matches the version that was current when the purge ran. The rebuild
therefore constructs every version in the lifecycle, matches all purges against all versions in one
batch, and keeps a match if the purge falls within that version's validity interval.

Stored documents are matched directly. Only the versions produced by writes are materialized.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    asc_nulls_last,
    coalesce,
    col,
    concat,
    explode,
    expr,
    greatest,
    isnotnull,
    isnull,
    least,
    lit,
    sequence,
    struct,
    to_json,
    when,
)

from shelfscan.functions.json_read import json_object
from shelfscan.operators import governed
from shelfscan.operators.batch import SearchBatch
from shelfscan.operators.documents import delete, parse_bulk_lines
from shelfscan.operators.index import ShardedIndex
from shelfscan.operators.matching import find_nested_hits
from shelfscan.operators.sequences import (
    number_rows,
    with_previous_max,
    with_previous_min,
)
from shelfscan.operators.skew import lookup_join, prefilter
from shelfscan.operators.write_log import (
    writes_to_changes,
    build_changed_documents,
    given_or_generated_id,
    sets_whole_document,
    validate_writes,
)
from shelfscan.schema import DOCUMENT_KEY, DOCUMENT_MAPPING, Mapping
from shelfscan.sources.scratch import materialize

VERSIONS_PER_BLOCK = 1024


def build_write_log(bulk_lines: DataFrame, single_writes: DataFrame) -> DataFrame:
    """Union bulk lines and single writes into one log, with each write's ``fault`` and source ``log``."""
    write_columns = (*DOCUMENT_KEY, "payload", "fault")
    saves = parse_bulk_lines(bulk_lines).selectExpr(
        "'bulk_docs' AS log", "line_id AS write_id", "'save' AS op", *write_columns
    )
    keyed_writes = validate_writes(single_writes, generates_ids=True).withColumn(
        "doc_id", given_or_generated_id()
    )
    return saves.union(
        keyed_writes.selectExpr("'doc_writes'", "write_id", "op", *write_columns)
    )


def get_write_ids(bulk_lines: DataFrame, single_writes: DataFrame) -> DataFrame:
    """Return the ``index_name`` and ``write_id`` of each ``build_write_log`` row without reading payloads."""
    return single_writes.select("index_name", "write_id").union(
        bulk_lines.select("index_name", "line_id")
    )


def validate_against_mappings(
    writes: DataFrame,
    commands: DataFrame,
    schema_history: DataFrame,
    write_ids: DataFrame | None = None,
) -> DataFrame:
    """Set ``fault`` on each ``build_write_log`` row that violates its collection's mapping as of that write.

    Only the write ids are sorted. Passing the output of ``get_write_ids`` avoids a second pass over the payloads.
    """
    document = when(col("op") == "save", col("payload"))
    document = document.when(
        col("op") == "update", to_json(json_object("payload")["doc"])
    )
    write_ids = (
        (writes if write_ids is None else write_ids)
        .select("index_name", "write_id")
        .distinct()
    )
    enriched_writes = writes.join(
        governed.with_generation(write_ids, commands, "write_id"),
        write_ids.columns,
        "left",
    )
    enriched_writes = enriched_writes.withColumn(
        "given", when(isnull("fault"), document)
    )
    validated = governed.convert_writes(
        enriched_writes, schema_history, "write_id", col("given")
    )
    return validated.withColumn(
        "fault", coalesce("fault", concat(lit("bad_field: "), "bad_field"))
    ).select(*writes.columns)


def build_purge_log(purges: DataFrame, commands: DataFrame) -> DataFrame:
    """Union the purge requests with collection deletes, expressed as ``match_all`` purges."""
    match_all_query = lit('{"query": {"match_all": {}}}').alias("raw_query")
    drops = commands.filter("op = 'delete'").select(
        col("command_id").alias("purge_id"), "index_name", match_all_query
    )
    return purges.unionByName(drops, allowMissingColumns=True)


def rebuild_store(
    store: DataFrame,
    validated_writes: DataFrame,
    purges: SearchBatch,
    mapping: Mapping = DOCUMENT_MAPPING,
) -> DataFrame:
    """Apply ``write_log.validate_writes`` output and purges to the store. Write and purge ids share one ordering."""
    changes = materialize(writes_to_changes(validated_writes))
    versioned_writes = materialize(_steps(changes))
    lifecycles = materialize(_get_document_lifecycles(versioned_writes))
    new_versions = materialize(
        _build_versions(store, changes, versioned_writes.drop("restart"), lifecycles)
    )
    purged_keys = _find_purged_addresses(
        store.unionByName(new_versions, allowMissingColumns=True),
        lifecycles,
        purges,
        mapping,
    )
    unchanged = delete(store, purged_keys.union(lifecycles.select(*DOCUMENT_KEY)))
    latest_versions = new_versions.filter(col("until").isNull()).drop("until")
    return unchanged.unionByName(
        delete(latest_versions, purged_keys), allowMissingColumns=True
    )


def _steps(changes: DataFrame) -> DataFrame:
    """Assign a ``version`` to each write in a document's latest lifecycle. ``restart`` is its last save or delete."""
    restarts = (
        changes.filter(sets_whole_document())
        .groupBy(*DOCUMENT_KEY)
        .agg(F.max("write_id").alias("restart"))
    )
    in_latest_lifecycle = col("restart").isNull() | (col("write_id") >= col("restart"))
    writes = lookup_join(
        changes.select(*DOCUMENT_KEY, "write_id"), restarts, DOCUMENT_KEY, "left"
    ).filter(in_latest_lifecycle)
    return number_rows(writes.distinct(), [col("write_id")], "version", DOCUMENT_KEY)


def _get_document_lifecycles(versioned_writes: DataFrame) -> DataFrame:
    """Summarize writes per document key. Without a ``restart``, the stored document is valid until ``first_write``."""
    aggregations = (
        "max(restart) AS restart",
        "min(write_id) AS first_write",
        "max(version) AS versions",
    )
    return versioned_writes.groupBy(*DOCUMENT_KEY).agg(*map(expr, aggregations))


def _build_versions(
    store: DataFrame,
    changes: DataFrame,
    versioned_writes: DataFrame,
    lifecycles: DataFrame,
) -> DataFrame:
    """Build a snapshot after each write, valid between ``last_write_id`` and ``until``. Null means unbounded."""
    key_hash = F.hash(*DOCUMENT_KEY).alias("_key")
    base_documents = prefilter(
        store.select("*", key_hash),
        lifecycles.filter(isnull("restart")).select(key_hash),
    ).drop("_key")
    snapshots = build_changed_documents(
        base_documents,
        _changes_per_version(changes, versioned_writes, lifecycles),
        versions=["version"],
    )
    version_ends = versioned_writes.select(
        *DOCUMENT_KEY,
        (col("version") - 1).alias("version"),
        col("write_id").alias("until"),
    )
    return (
        snapshots.filter("exists")
        .join(version_ends, [*DOCUMENT_KEY, "version"], "left")
        .drop("version", "exists")
    )


def _changes_per_version(
    changes: DataFrame, versioned_writes: DataFrame, lifecycles: DataFrame
) -> DataFrame:
    """Forward-fill each change in the latest lifecycle across versions until the next change to its path.

    This yields one row per version and path. Long version ranges are first split into blocks and rebalanced
    across the cluster. A save applies to its entire lifecycle, so only partial updates need to be sorted.
    """
    version = col("version")
    current_changes = (
        lookup_join(changes, lifecycles, DOCUMENT_KEY)
        .filter("write_id >= first_write")
        .drop("restart", "first_write")
    )
    updates = current_changes.filter(~sets_whole_document()).join(
        versioned_writes, [*DOCUMENT_KEY, "write_id"]
    )
    ranges = with_previous_min(
        updates,
        [*DOCUMENT_KEY, "path", "merges"],
        [version.desc()],
        replaced_in=version,
    )
    initial_changes = current_changes.filter(sets_whole_document()).withColumn(
        "version", lit(1)
    )
    ranges = ranges.unionByName(initial_changes, allowMissingColumns=True)
    last_version = greatest(version, coalesce(col("replaced_in") - 1, "versions"))
    blocks = ranges.withColumn(
        "first", explode(sequence(version, last_version, lit(VERSIONS_PER_BLOCK)))
    )
    block_versions = sequence(
        "first", least(last_version, col("first") + VERSIONS_PER_BLOCK - 1)
    )
    return blocks.hint("rebalance").withColumn("version", explode(block_versions))


def _find_purged_addresses(
    versions: DataFrame, lifecycles: DataFrame, purges: SearchBatch, mapping: Mapping
) -> DataFrame:
    """Return the keys of documents with a version that a purge matches within its validity interval.

    A hit only needs an as-of lookup against its query's purge requests if its interval lies between the first and
    last of them. A stored document is valid from the start, so only its earliest matching purge matters.
    """
    index = ShardedIndex(versions, purges, mapping, carried=["last_write_id", "until"])
    hits = index.with_query(
        find_nested_hits(index), "first_purge", "last_purge"
    ).filter(
        "coalesce(last_purge >= last_write_id, true) AND coalesce(first_purge < until, true)"
    )
    can_skip_lookup = expr(
        "coalesce(first_purge >= last_write_id, true) OR coalesce(last_purge < until, true)"
    )
    probe = when(
        ~can_skip_lookup,
        struct("query_key", col("until").alias("moment"), "last_write_id"),
    )
    grouped_hits = hits.groupBy(
        "shard",
        *DOCUMENT_KEY,
        probe.alias("probe"),
        isnull("last_write_id").alias("is_stored"),
    )
    candidates = materialize(
        grouped_hits.agg(F.min("first_purge").alias("first_purge"))
    )
    probes = candidates.filter(isnotnull("probe")).select("probe.*", *DOCUMENT_KEY)
    purge_events = purges.accepted.select(
        "query_key", col("purge_id").alias("moment"), "purge_id"
    )
    event_order = [asc_nulls_last("moment"), asc_nulls_first("purge_id"), *DOCUMENT_KEY]
    timeline = probes.unionByName(purge_events, allowMissingColumns=True)
    with_last_purge = with_previous_max(
        timeline, ["query_key"], event_order, last_purge=col("purge_id")
    )
    as_of_matches = with_last_purge.filter(
        "purge_id IS NULL AND last_purge >= last_write_id"
    )
    with_lifecycles = candidates.filter(isnull("probe")).join(
        lifecycles, list(DOCUMENT_KEY), "left"
    )
    direct_matches = with_lifecycles.filter(
        "NOT is_stored OR first_write IS NULL OR (restart IS NULL AND first_purge < first_write)"
    )
    return materialize(
        direct_matches.select(*DOCUMENT_KEY).union(as_of_matches.select(*DOCUMENT_KEY))
    )
