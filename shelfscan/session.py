"""SparkSession creation and default job configuration."""

from __future__ import annotations

from pyspark.sql import SparkSession

SQL_DEFAULTS = {
    # Accept payloads with duplicate JSON keys; the last value wins.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Optimize skewed joins even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Requests and payloads are CPU-heavy for their size, so even small shuffles should use all cores.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Let identical stages reuse compiled code across jobs and batches.
    "spark.sql.codegen.useIdInClassName": "false",
    # Streaming state retains every ID seen, so use RocksDB to keep it off the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

STARTUP_SETTINGS = {
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def is_local(spark: SparkSession) -> bool:
    """Check whether Spark is running in single-process local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def configure(spark: SparkSession) -> SparkSession:
    """Apply ``SQL_DEFAULTS`` without overriding values already set on the session."""
    defaults = dict(SQL_DEFAULTS)
    if is_local(spark):
        # Streaming state is stored per shuffle partition; most of the default 200 would be nearly empty locally.
        defaults["spark.sql.shuffle.partitions"] = str(
            2 * spark.sparkContext.defaultParallelism
        )
    for key, value in defaults.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a configured session; ``master`` defaults to the value passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("shelfscan").config(
        map=STARTUP_SETTINGS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return configure(builder.getOrCreate())
