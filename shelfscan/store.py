"""A directory-backed document store for applications that need a library API instead of jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when
from pyspark.sql.types import StructType

from shelfscan.operators import documents, write_log
from shelfscan.operators.mappings import (
    conform_to_schema,
    parse_declared_schema,
    extend_schema,
    union_widened,
)
from shelfscan.operators.purging import delete_matching
from shelfscan.operators.reads import get_by_ids
from shelfscan.operators.search import SearchResult, search_tables
from shelfscan.plans.request import SearchRequest
from shelfscan.schema import Mapping, get_content_schema, build_stored_schema
from shelfscan.session import configure
from shelfscan.sources import files
from shelfscan.sources.collections import filter_to_scope
from shelfscan.sources.scratch import materialize
from shelfscan.sources.versions import VersionedTable

# Sentinel for the table shared by all collections without a dedicated table.
SHARED_TABLE = None


class DocumentStore:
    """Document collections whose schemas evolve as mappings and documents are added.

    A collection gets a dedicated table and schema on its first ``save`` or ``put_mapping``, so the same field can
    have different types in different collections. All collections written only through ``apply`` share one table.

    Each change writes a new version of every affected table, so changes should be batched into large DataFrames
    and come from one writer at a time. Readers see a table's previous version until the new one is committed.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = configure(spark)
        self._root = root

    def documents(self, index_names: Sequence[str] = ()) -> DataFrame:
        """Return documents from the given collections (all by default), widening conflicting field types."""
        return filter_to_scope(
            union_widened(list(self._tables_of(index_names).values())), index_names
        )

    def exists(self, index_name: str) -> bool:
        """Return whether the collection contains any documents."""
        return not self.documents([index_name]).isEmpty()

    def get(
        self, index_name: str, index_type: str, doc_ids: Sequence[object]
    ) -> DataFrame:
        """Return documents by ID, numbered in request order. Missing IDs are omitted."""
        return get_by_ids(self.documents([index_name]), index_name, index_type, doc_ids)

    def search(self, request: SearchRequest) -> SearchResult:
        """Run a search request, evaluating each collection against its own schema."""
        tables = self._tables_of(request.index_names)
        if (
            len(tables) > 1
            and SHARED_TABLE in tables
            and tables[SHARED_TABLE].isEmpty()
        ):
            del tables[SHARED_TABLE]
        return search_tables(list(tables.values()), request)

    def put_mapping(self, mappings: str, index_name: str | None = None) -> None:
        """Add fields from JSON mappings to one collection or, by default, to all current and future collections.

        Existing fields keep their types. A type conflict in any collection leaves all collections unchanged.
        """
        tables = (
            self._tables_of()
            if index_name is None
            else {index_name: self.documents([index_name])}
        )
        self._write(
            {
                name: _evolve_schema(stored_df, parse_declared_schema(mappings))
                for name, stored_df in tables.items()
            },
            "mapping",
        )

    def save(
        self,
        index_name: str,
        index_type: str,
        df: DataFrame,
        id_column: str = "id",
        order_column: str | None = None,
    ) -> None:
        """Upsert each row as a document, fully replacing any existing one. Rows without an ID are skipped.

        For duplicate IDs, keep the row with the highest ``order_column``, or an arbitrary row if it is not set.
        """
        stored_df = _evolve_schema(
            self.documents([index_name]), get_content_schema(df.schema)
        )
        updates_df = documents.records_to_documents(
            df, index_name, index_type, id_column, order_column
        )
        self._write(
            {
                index_name: documents.upsert(
                    stored_df,
                    updates_df.select(*conform_to_schema(updates_df, stored_df.schema)),
                )
            },
            "save",
        )

    def apply(self, writes: DataFrame) -> DataFrame:
        """Apply writes in the ``doc_writes`` log format and return those that failed."""
        validated_df = materialize(
            write_log.validate_writes(
                writes.dropDuplicates(["write_id"]), generates_ids=True
            )
        )
        failed_df = write_log.find_failed_writes(self.documents(), validated_df)
        updated_tables = {
            name: write_log.replay(
                stored_df, table_writes, get_content_schema(stored_df.schema)
            ).drop("last_write_id")
            for name, stored_df, table_writes in self._dealt(
                validated_df.withColumn("doc_id", write_log.given_or_generated_id())
            )
        }
        self._write(updated_tables, "writes")
        return failed_df

    def delete(self, document_keys: DataFrame) -> None:
        """Delete documents by key, ignoring keys that do not exist."""
        self._write(
            {
                name: documents.delete(stored_df, table_keys)
                for name, stored_df, table_keys in self._dealt(document_keys)
            },
            "delete",
        )

    def delete_by_query(self, request: SearchRequest) -> None:
        """Delete all matching documents. Nothing is deleted if a query value is invalid for its field in any collection."""
        updated_tables = {
            name: delete_matching(
                stored_df, request, Mapping.from_schema(stored_df.schema)
            )
            for name, stored_df in self._tables_of(request.index_names).items()
        }
        self._write(updated_tables, "purge")

    def drop(self, index_name: str) -> None:
        """Drop a collection's documents and its collection-specific fields."""
        dedicated_collections = self._owners()
        shared_df = self._read(SHARED_TABLE, dedicated_collections)
        if index_name in dedicated_collections:
            self._write({index_name: shared_df.limit(0)}, "drop")
        else:
            self._write(
                {SHARED_TABLE: shared_df.filter(col("index_name") != index_name)},
                "drop",
            )

    def _table(self, name: str | None) -> VersionedTable:
        path = (
            self._root
            if name is SHARED_TABLE
            else f"{self._root}/collections/x{name.encode().hex()}"
        )
        return VersionedTable(self._spark, path)

    def _owners(self) -> list[str]:
        """List the collections that have a dedicated table."""
        folders = files.list_folder(self._spark, f"{self._root}/collections")
        names = (
            bytes.fromhex(folder[1:]).decode()
            for folder in folders
            if folder.startswith("x")
        )
        return [name for name in names if self._table(name).latest()]

    def _read(
        self, name: str | None, dedicated_collections: Sequence[str]
    ) -> DataFrame:
        """Read a table, excluding stale shared-table rows of collections that migrated to a dedicated table."""
        if not self._table(name).latest():
            return self._spark.createDataFrame(
                [], build_stored_schema(StructType())
            ).limit(0)
        stored_df = self._table(name).read()
        return (
            stored_df.filter(isnull(_owning_table_name(dedicated_collections)))
            if name is SHARED_TABLE
            else stored_df
        )

    def _tables_of(
        self, index_names: Sequence[str] = ()
    ) -> dict[str | None, DataFrame]:
        """Return the tables backing the given collections (all by default), keyed by table name."""
        dedicated_collections = self._owners()
        names = [
            name if name in dedicated_collections else SHARED_TABLE
            for name in index_names
        ] or [SHARED_TABLE, *dedicated_collections]
        return {
            name: self._read(name, dedicated_collections)
            for name in dict.fromkeys(names)
        }

    def _dealt(
        self, changes: DataFrame
    ) -> list[tuple[str | None, DataFrame, DataFrame]]:
        """Split changes by target table, returning (name, stored rows, changes) for each affected table."""
        dedicated_collections = self._owners()
        affected_tables = [
            name
            for (name,) in changes.select(_owning_table_name(dedicated_collections))
            .distinct()
            .collect()
        ]
        return [
            (
                name,
                self._read(name, dedicated_collections),
                changes.filter(
                    _owning_table_name(dedicated_collections).eqNullSafe(name)
                ),
            )
            for name in affected_tables
        ]

    def _write(self, tables: dict[str | None, DataFrame], label: str) -> None:
        for name, df in tables.items():
            self._table(name).add_next(df, label)


def _owning_table_name(dedicated_collections: Sequence[str]) -> Column:
    """Return an expression for each row's table name, which is null for the shared table."""
    return when(col("index_name").isin(list(dedicated_collections)), col("index_name"))


def _evolve_schema(stored_df: DataFrame, incoming_schema: StructType) -> DataFrame:
    return stored_df.select(
        *conform_to_schema(
            stored_df,
            build_stored_schema(
                extend_schema(get_content_schema(stored_df.schema), incoming_schema)
            ),
        )
    )
