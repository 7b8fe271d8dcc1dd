"""Skew-resistant joins and aggregations that stay distributed when a hot key holds much of the data."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    max_by,
    octet_length,
    row_number,
    struct,
    to_json,
)

from shelfscan.sources.scratch import materialize

BROADCAST_THRESHOLD_CONF = "spark.shelfscan.broadcastBytes"
BROADCAST_THRESHOLD_BYTES = 32 * 2**20

DOCUMENTS_PER_TASK = 25_000


def task_count(spark: SparkSession, document_count: int) -> int:
    """Return the task count for at most ``DOCUMENTS_PER_TASK`` documents each, rounded up to a multiple of the cores.

    Adaptive query execution (AQE) sizes tasks by compressed input bytes and ignores how much that input expands.
    """
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * max(
        math.ceil(document_count / DOCUMENTS_PER_TASK / num_cores), 1
    )


def latest(
    rows: DataFrame, keys: Sequence[str], order: str, *aggregates: Column
) -> DataFrame:
    """Return the row with the highest ``order`` value for each key.

    Uses an aggregation instead of a window, so each task shuffles only one row per key.
    """
    value_cols = [name for name in rows.columns if name not in keys]
    aggregated_df = rows.groupBy(*keys).agg(
        max_by(struct(*value_cols), order).alias("_latest"), *aggregates
    )
    return aggregated_df.select(
        *keys, "_latest.*", *aggregated_df.columns[len(keys) + 1 :]
    )


def top_n_per_key(
    rows: DataFrame, keys: Sequence[Column | str], order: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first ``n`` rows for each key, numbered by ``hit_no``.

    Spark applies a small constant limit in each task before the shuffle, so a hot key shuffles at most
    ``n`` rows per task.
    """
    ranked_df = rows.withColumn(
        "hit_no", row_number().over(Window.partitionBy(*keys).orderBy(*order))
    )
    return ranked_df.filter(col("hit_no") <= n).withColumn(
        "hit_no", col("hit_no").cast("bigint")
    )


def lookup_join(
    rows: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join potentially skewed rows to a lookup table that was just aggregated on the join keys.

    AQE splits a skewed partition only if both sides come directly from a shuffle, but the lookup table
    would reuse its existing partitioning. A redundant join key forces it to be reshuffled.
    """
    extra_key = {"_key_hash": F.hash(*keys)}
    return (
        rows.withColumns(extra_key)
        .join(lookup_df.withColumns(extra_key), [*keys, *extra_key], how)
        .drop(*extra_key)
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Check whether the JSON-serialized size of the rows is below ``spark.shelfscan.broadcastBytes``."""
    threshold_bytes = int(
        rows.sparkSession.conf.get(
            BROADCAST_THRESHOLD_CONF, str(BROADCAST_THRESHOLD_BYTES)
        )
    )
    size_bytes = rows.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
    return (size_bytes or 0) < threshold_bytes


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Hint a broadcast join if the rows are small enough, otherwise a sort-merge join, which allows skew splitting."""
    rows = materialize(rows)
    return broadcast(rows) if fits_broadcast(rows) else rows.hint("merge")


def prefilter(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Drop rows whose keys are not in ``keys_df``, but only if it can be broadcast to avoid a shuffle.

    This reduces the input to an aggregation whose result is later joined to the same keys anyway.
    """
    keys_df = materialize(keys_df.distinct())
    return (
        rows.join(broadcast(keys_df), keys_df.columns, "left_semi")
        if fits_broadcast(keys_df)
        else rows
    )
