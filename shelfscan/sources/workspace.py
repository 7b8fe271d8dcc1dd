"""Input and output locations for a single job run."""

from __future__ import annotations

import hashlib
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id

from shelfscan.session import configure
from shelfscan.sources import files
from shelfscan.sources.scratch import new_scratch_path
from shelfscan.sources.tables import read_files, table_path
from shelfscan.sources.versions import VersionedTable

MIN_SPLIT_BYTES = 4 * 2**20


class Workspace:
    """Reads a job's tables from ``data_dir`` and publishes its results under ``output_dir``.

    Results are labelled with a fingerprint of the inputs and of ``run``, which identifies the job and its
    parameters. A restarted job reuses its committed tables and writes only the rest; any other run adds
    new versions. Without ``output_dir``, results go to a new directory under ``spark.checkpoint.dir``.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str | None = None,
        run: object = None,
    ):
        self.spark = configure(spark)
        self.data_dir = data_dir
        self._output_dir = output_dir
        self._run = run
        self._inputs: dict[str, files.PathSummary] = {}

    @cached_property
    def output_dir(self) -> str:
        """The root directory for published tables."""
        return self._output_dir or new_scratch_path(self.spark, "output")

    def locate(self, name: str) -> files.PathSummary:
        """Return an input table's path summary, cached on first access and unaffected by later writes."""
        if name not in self._inputs:
            self._inputs[name] = files.summarize_path(
                self.spark, table_path(self.spark, self.data_dir, name)
            )
        return self._inputs[name]

    def read(self, name: str) -> DataFrame:
        """Read an input table."""
        return read_files(self.spark, self.locate(name).path, name)

    def read_calls(self, name: str, condition: Column | str = "true") -> DataFrame:
        """Read a call log, filter it by ``condition`` and deduplicate on its first column, the call ID."""
        calls = self.read(name).filter(condition)
        return calls.dropDuplicates(calls.columns[:1])

    def read_spread(self, name: str) -> DataFrame:
        """Read an input table for expensive per-row work, repartitioning if it has too few splits to use most cores."""
        df = self.read(name)
        parallelism = self.spark.sparkContext.defaultParallelism
        summary = self.locate(name)
        if summary.files >= parallelism:
            return df
        # Files split only at row group boundaries. Counting non-empty splits reads just the footers.
        may_split = summary.bytes >= parallelism * MIN_SPLIT_BYTES
        num_splits = (
            df.select(spark_partition_id()).distinct().count() if may_split else 1
        )
        return df if num_splits >= 0.75 * parallelism else df.repartition(parallelism)

    def publish(
        self, name: str, df: DataFrame, step: int = 0, **options: object
    ) -> DataFrame:
        """Write ``df`` as the latest version of an output table and read it back.

        Use ``step`` to distinguish multiple versions of a table written by the same job.
        """
        table = VersionedTable(self.spark, f"{self.output_dir}/{name}")
        version = table.publish(df, self._fingerprint(), step, **options)
        return self.spark.read.load(
            version.path, options.get("format", "parquet"), df.schema
        )

    def published(self, name: str, step: int = 0) -> DataFrame | None:
        """Return the output of a previous attempt of this run, if any, so eager steps can skip recomputation."""
        version = VersionedTable(self.spark, f"{self.output_dir}/{name}").published(
            self._fingerprint(), step
        )
        return self.spark.read.parquet(version.path) if version else None

    def _fingerprint(self) -> str:
        serialized = repr((sorted(self._inputs.items()), self._run))
        return hashlib.sha256(serialized.encode()).hexdigest()[:16]
