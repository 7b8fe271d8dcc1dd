"""Sinks that incrementally maintain documents and their statistics from streams of writes."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct, zeroifnull

from shelfscan.operators import write_log
from shelfscan.operators.documents import (
    parse_bulk_lines,
    get_latest_versions,
    extract_text_fields,
)
from shelfscan.operators.skew import latest, prefilter
from shelfscan.operators.statistics import compute_term_count_deltas, merge_counts
from shelfscan.schema import DOCUMENT_KEY, CONTENT_SCHEMA, build_stored_schema
from shelfscan.sources.buckets import BUCKET_COLUMN, bucket_by_keys, build_bucket_filter
from shelfscan.sources.scratch import materialize
from shelfscan.sources.versions import IncrementalTable
from shelfscan.streaming.runner import Sink

_DOCUMENT_KEY_SCHEMA = "index_name string, index_type string, doc_id string"


def _get_latest_lines(lines: DataFrame) -> DataFrame:
    return latest(lines, DOCUMENT_KEY, "line_id")


def _compact_lines(lines: DataFrame) -> DataFrame:
    return bucket_by_keys(_get_latest_lines(lines), DOCUMENT_KEY)


def _compact_changes(changes: DataFrame) -> DataFrame:
    return bucket_by_keys(write_log.get_latest_changes(changes), DOCUMENT_KEY)


class DocumentStoreSink(Sink):
    """Maintains a document store from a stream of saves, updates and deletes.

    The latest change to each field path is retained, including tombstones. Each batch rebuilds the affected
    documents from ``base`` and their changes, so late writes are applied in the correct order.
    Only those documents are written; ``read`` merges them into the base. Each batch reads only the affected
    buckets of the change log, and of the base if it is bucketed by document key with ``bucket_by_keys``.
    """

    def __init__(self, base: DataFrame, root: str):
        spark, self._base = base.sparkSession, base
        changed_docs_schema = (
            build_stored_schema(CONTENT_SCHEMA)
            .add("last_write_id", "long")
            .add("exists", "boolean")
            .add("batch_id", "long")
        )
        changes_schema = f"{write_log.CHANGES_SCHEMA}, {BUCKET_COLUMN} int"
        self._changes = IncrementalTable(
            spark, f"{root}/changes", changes_schema, _compact_changes
        )
        get_latest_docs = partial(latest, keys=DOCUMENT_KEY, order="batch_id")
        self._changed = IncrementalTable(
            spark, f"{root}/changed", changed_docs_schema, get_latest_docs
        )
        quarantine_schema = "write_id bigint, fault string"
        self.set_aside = IncrementalTable(
            spark, f"{root}/set_aside", quarantine_schema, lambda df: df.distinct()
        )

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        validated_df = write_log.validate_writes(batch_df)
        self.set_aside.append(
            validated_df.select("write_id", "fault").dropna(), batch_id
        )
        self._changes.append(
            _compact_changes(write_log.writes_to_changes(validated_df)), batch_id
        )

        affected_keys = batch_df.select(*DOCUMENT_KEY).distinct()
        bucket_filter = build_bucket_filter(affected_keys, DOCUMENT_KEY)
        changes = (
            self._changes.unmerged()
            .filter(bucket_filter)
            .join(affected_keys, list(DOCUMENT_KEY), "left_semi")
        )
        base = (
            self._base.filter(bucket_filter)
            if BUCKET_COLUMN in self._base.columns
            else self._base
        )
        changed_docs = write_log.build_changed_documents(
            prefilter(base, affected_keys), write_log.get_latest_changes(changes)
        )
        self._changed.append(
            changed_docs.withColumn("batch_id", lit(batch_id).cast("bigint")), batch_id
        )

    def read(self) -> DataFrame:
        return write_log.merge_into_store(
            self._base.drop(BUCKET_COLUMN), self._changed.read().drop("batch_id")
        )


class BulkIngestSink(Sink):
    """Ingests a stream of raw documents, keeping the row with the highest ``line_id`` per document key."""

    def __init__(self, spark: SparkSession, root: str):
        versions_schema = (
            build_stored_schema(CONTENT_SCHEMA)
            .add("line_id", "long")
            .add("saves", "long")
        )
        quarantine_schema = "line_id bigint, index_name string, index_type string, fault string, payload string"
        self.documents = IncrementalTable(
            spark, f"{root}/documents", versions_schema, self._merge_versions
        )
        self.quarantine = IncrementalTable(
            spark, f"{root}/quarantine", quarantine_schema
        )

    @staticmethod
    def _merge_versions(versions: DataFrame) -> DataFrame:
        merged_df = latest(
            versions, DOCUMENT_KEY, "line_id", F.sum("saves").alias("all_saves")
        )
        return merged_df.withColumn("saves", col("all_saves")).drop("all_saves")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.dropDuplicates(["line_id"])

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        lines = parse_bulk_lines(batch_df)
        rejected_df = lines.filter(col("fault").isNotNull())
        self.quarantine.append(
            rejected_df.select(
                "line_id", "index_name", "index_type", "fault", "payload"
            ),
            batch_id,
        )
        self.documents.append(get_latest_versions(lines), batch_id)

    def read(self) -> DataFrame:
        """Count stored ``documents``, ``accepted`` and ``rejected`` lines, and ``live`` documents per collection and type."""
        group_keys = ("index_name", "index_type")
        stored_df = self.documents.read().select(*group_keys, "saves", "status")
        rejected_df = self.quarantine.read().select(*group_keys, "fault")
        return (
            stored_df.unionByName(rejected_df, allowMissingColumns=True)
            .groupBy(*group_keys)
            .agg(
                count("saves").alias("documents"),
                zeroifnull(F.sum("saves")).alias("accepted"),
                count("fault").alias("rejected"),
                count_if(col("status") == "live").alias("live"),
            )
        )


class TermCountsSink(Sink):
    """Maintains term statistics from a stream of raw document upserts.

    Each batch adds the term counts of new document versions and subtracts those of the versions they replace.
    """

    def __init__(self, spark: SparkSession, root: str, fields: Sequence[str]):
        self._fields = fields
        texts_schema = f"{_DOCUMENT_KEY_SCHEMA}, {BUCKET_COLUMN} int, line_id bigint, {', '.join(f'`{field}` string' for field in fields)}"
        counts_schema = "index_name string, field_name string, token string, df bigint, total_tf bigint"
        self._texts = IncrementalTable(
            spark, f"{root}/texts", texts_schema, _compact_lines
        )
        self._counts = IncrementalTable(
            spark, f"{root}/term_counts", counts_schema, merge_counts
        )

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        incoming_df = materialize(
            _get_latest_lines(extract_text_fields(batch_df, self._fields))
        )
        # Read the texts as they were before this batch so that a retry computes the same deltas.
        candidates_df = self._texts.unmerged(before=batch_id).filter(
            build_bucket_filter(incoming_df, DOCUMENT_KEY)
        )
        existing_df = _get_latest_lines(
            candidates_df.join(incoming_df, list(DOCUMENT_KEY), "left_semi")
        )
        joined_df = incoming_df.join(
            existing_df.select(*DOCUMENT_KEY, struct("*").alias("known")),
            list(DOCUMENT_KEY),
            "left",
        )
        updates_df = joined_df.filter(
            col("known").isNull() | (col("line_id") > col("known.line_id"))
        )
        self._counts.append(
            compute_term_count_deltas(
                updates_df.select("known.*"), updates_df, self._fields
            ),
            batch_id,
        )
        self._texts.append(bucket_by_keys(incoming_df, DOCUMENT_KEY), batch_id)

    def read(self) -> DataFrame:
        return self._counts.read()
