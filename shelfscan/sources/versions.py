"""Immutable, versioned tables.

Each write goes to a new directory ``<number>-<label>-<attempt>`` and is committed by creating a marker
file in it. Readers therefore never see partial writes, earlier versions stay readable, and an
interrupted write can be retried without cleanup. This module never deletes files.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfscan.sources import files

COMMIT_MARKER = "_COMPLETE"
VERSION_FOLDER_PATTERN = re.compile(r"(\d{10})-(\w+)-[0-9a-f]{8}")
COMPACTION_INTERVAL = 16


@dataclass(frozen=True)
class Version:
    """A committed table version."""

    number: int
    label: str
    path: str


@dataclass(frozen=True)
class VersionedTable:
    """A table in which each version is a full snapshot."""

    spark: SparkSession
    root: str

    def newest_first(self) -> Iterator[Version]:
        """Yield committed versions from newest to oldest."""
        for name in reversed(files.list_folder(self.spark, self.root)):
            match = VERSION_FOLDER_PATTERN.fullmatch(name)
            if match and files.exists(
                self.spark, f"{self.root}/{name}/{COMMIT_MARKER}"
            ):
                yield Version(int(match[1]), match[2], f"{self.root}/{name}")

    def latest(self) -> Version | None:
        """Return the latest committed version, if any."""
        return next(self.newest_first(), None)

    def read(self, file_format: str = "parquet") -> DataFrame:
        """Read the latest committed version."""
        if (version := self.latest()) is None:
            raise FileNotFoundError(f"no complete version in {self.root}")
        return self.spark.read.load(version.path, file_format)

    def published(self, run: str, step: int = 0) -> Version | None:
        """Return the version for ``step`` if ``run`` committed it and is still the most recent writer."""
        run_versions = takewhile(
            lambda candidate: candidate.label.startswith(f"{run}_"), self.newest_first()
        )
        return next(
            (version for version in run_versions if version.label == f"{run}_{step}"),
            None,
        )

    def publish(
        self, df: DataFrame, run: str, step: int = 0, **options: object
    ) -> Version:
        """Write the next version, or return the existing one if this run and step are already ``published``."""
        return self.published(run, step) or self.add_next(
            df, f"{run}_{step}", **options
        )

    def add_next(self, df: DataFrame, label: str, **options: object) -> Version:
        """Write a version using the next version number."""
        latest = self.latest()
        return self.add(df, latest.number + 1 if latest else 0, label, **options)

    def add(self, df: DataFrame, number: int, label: str, **options: object) -> Version:
        """Write and commit version ``number``, passing ``options`` to ``DataFrameWriter.save``."""
        path = f"{self.root}/{number:010d}-{label}-{uuid.uuid4().hex[:8]}"
        df.write.format("parquet").save(path, **options)
        files.touch(self.spark, f"{path}/{COMMIT_MARKER}")
        return Version(number, label, path)


class IncrementalTable:
    """A merge-on-read table that a stream updates by appending micro-batches.

    ``merge`` reduces rows from multiple batches to the table's state, such as the latest row per key,
    and must accept its own output as input. It runs on read, and its result is written as a snapshot
    every ``compact_every`` batches to limit read amplification. Without ``merge``, the table is an
    append-only log.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        merge: Callable[[DataFrame], DataFrame] | None = None,
        compact_every: int = COMPACTION_INTERVAL,
    ):
        self._spark = spark
        self._versions = VersionedTable(spark, root)
        self._schema = schema
        self._merge = merge
        self._compact_every = compact_every

    def read(self, before: int | None = None) -> DataFrame:
        """Read the table's current state, or its state prior to batch ID ``before``."""
        df = self.unmerged(before)
        return self._merge(df) if self._merge else df

    def unmerged(self, before: int | None = None) -> DataFrame:
        """Read the stored rows without applying ``merge``, for callers that need only a few keys."""
        paths = [version.path for version in self._since_compaction(before)]
        return self._spark.read.schema(self._schema).parquet(*paths)

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch idempotently, ignoring committed batches that are replayed after a restart."""
        latest = self._versions.latest()
        if latest and latest.number >= batch_id:
            return
        if self._merge and len(self._since_compaction()) >= self._compact_every:
            self._versions.add(
                self._merge(self.unmerged().unionByName(df)), batch_id, "whole"
            )
        else:
            self._versions.add(df, batch_id, "batch")

    def _since_compaction(self, before: int | None = None) -> list[Version]:
        versions_by_number = {}
        for version in self._versions.newest_first():
            if before is None or version.number < before:
                versions_by_number.setdefault(version.number, version)
                if version.label == "whole":
                    break
        return list(versions_by_number.values())
