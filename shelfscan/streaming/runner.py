"""Read a call log as a stream and write it to a sink in micro-batches."""

from __future__ import annotations

import math
from abc import ABC, abstractmethod

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shelfscan.session import configure
from shelfscan.sources import files
from shelfscan.sources.scratch import new_scratch_path
from shelfscan.sources.tables import SCHEMAS, read_files
from shelfscan.sources.workspace import Workspace

DEFAULT_NUM_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000


class Sink(ABC):
    """Base class for streaming sinks. ``add_batch`` must be idempotent."""

    output_mode = "append"

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply stateful transformations backed by the stream's checkpoint, such as deduplication."""
        return stream

    @abstractmethod
    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process the next micro-batch of the prepared stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result as of the last committed batch."""


def start(
    stream: DataFrame, sink: Sink, checkpoint_dir: str, **trigger: object
) -> StreamingQuery:
    """Start a streaming query that writes to the sink, passing ``trigger`` to ``DataStreamWriter.trigger``."""
    spark = configure(stream.sparkSession)
    prepared_stream = sink.prepare(stream)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        if prepared_stream is not stream:
            # A stateful batch must be computed exactly once, and its session has adaptive query execution
            # disabled. Stage it as Parquet and read it back through the caller's session for the sink.
            staging_path = new_scratch_path(spark, "batch")
            batch_df.write.parquet(staging_path)
            batch_df = spark.read.schema(batch_df.schema).parquet(staging_path)
        sink.add_batch(batch_df, batch_id)

    writer = prepared_stream.writeStream.outputMode(sink.output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    return writer.foreachBatch(process_batch).trigger(**trigger).start()


def read_log_stream(
    workspace: Workspace, name: str, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Read a log as a file stream, splitting its existing files into roughly ``num_batches`` micro-batches.

    The file source can only monitor one directory for new files. For single-file or versioned logs,
    new calls are first copied to a staging directory.
    """
    spark = workspace.spark
    log = workspace.locate(name)
    path = (
        log.path
        if log.is_folder and log.path.endswith(f"{name}.parquet")
        else _stage_log_files(workspace, name, num_batches)
    )
    num_files = len(spark.read.schema(SCHEMAS[name]).parquet(path).inputFiles())
    files_per_batch = min(max(num_files // num_batches, 1), MAX_FILES_PER_BATCH)
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(path)
    )


def _stage_log_files(workspace: Workspace, name: str, num_batches: int) -> str:
    staging_path = f"{workspace.output_dir}/deliveries"
    calls = workspace.read(name)
    if files.exists(workspace.spark, staging_path):
        calls = calls.join(
            read_files(workspace.spark, staging_path, name),
            calls.columns[0],
            "left_anti",
        )
    if (count := calls.count()) or not files.exists(workspace.spark, staging_path):
        calls.write.mode("append").option(
            "maxRecordsPerFile", math.ceil(count / num_batches)
        ).parquet(staging_path)
    return staging_path


def run_available_now(
    workspace: Workspace, name: str, sink: Sink, num_batches: int = DEFAULT_NUM_BATCHES
) -> DataFrame:
    """Stream all unprocessed log records to the sink, then stop and return the sink's result."""
    query = start(
        read_log_stream(workspace, name, num_batches),
        sink,
        f"{workspace.output_dir}/checkpoint",
        availableNow=True,
    )
    query.awaitTermination()
    return sink.read()
