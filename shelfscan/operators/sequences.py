"""Row numbering and running aggregates that scale to groups of any size.

A window function processes each group in a single task. These operators instead range-partition rows by
group key and sort order, which splits a large group across consecutive partitions. Each partition is
processed independently and then combined with a carry-over from the preceding partitions. Only the first
group in a partition can have earlier rows, so there is at most one carry-over per partition, few enough
to broadcast.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    zeroifnull,
)

from shelfscan.sources.scratch import materialize

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
ROW_BITS = 33


def number_rows(
    df: DataFrame, order: Sequence[Column], output_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add a 1-based row number within each group, or across all rows if ``keys`` is empty."""
    sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    local_row_number = monotonically_increasing_id() % 2**ROW_BITS + 1
    partitioned_df = materialize(
        sorted_df.withColumns(
            {"_part": spark_partition_id(), output_col: local_row_number}
        )
    )
    offsets_df = _aggregate_previous_partitions(
        partitioned_df, keys, {"_earlier": lit(1)}, F.sum
    )
    if keys:
        partitioned_df = partitioned_df.withColumn(
            output_col,
            row_number().over(Window.partitionBy(*keys, "_part").orderBy(output_col)),
        )
    joined_df = partitioned_df.join(offsets_df, [*keys, "_part"], "left")
    return joined_df.select(
        *df.columns, (col(output_col) + coalesce("_earlier", lit(0))).alias(output_col)
    )


def with_previous_max(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], **values: Column
) -> DataFrame:
    """Add the maximum of each value over the preceding rows in the group, or null if there are none."""
    return _with_previous(df, keys, order, values, F.max, greatest)


def with_previous_min(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], **values: Column
) -> DataFrame:
    """Add the minimum of each value over the preceding rows in the group, or null if there are none."""
    return _with_previous(df, keys, order, values, F.min, least)


def with_previous_sum(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    num_partitions: int | None = None,
    **values: Column,
) -> DataFrame:
    """Add the sum of each value over the preceding rows in the group, or 0 if there are none.

    Spark chooses the partition count unless ``num_partitions`` is set.
    """

    def null_safe_add(local_sum: Column, carry_over: Column) -> Column:
        return zeroifnull(local_sum) + zeroifnull(carry_over)

    return _with_previous(df, keys, order, values, F.sum, null_safe_add, num_partitions)


def _with_previous(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    values: dict[str, Column],
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
    num_partitions: int | None = None,
) -> DataFrame:
    # Range boundaries are sampled, so materialize the partitions to keep them consistent across both reads.
    ranged_df = (
        df.repartitionByRange(num_partitions, *keys, *order)
        if num_partitions
        else df.repartitionByRange(*keys, *order)
    )
    partitioned_df = materialize(ranged_df.withColumn("_part", spark_partition_id()))
    carry_over_df = _aggregate_previous_partitions(
        partitioned_df,
        keys,
        {f"_{name}": value for name, value in values.items()},
        aggregate,
    )
    if num_partitions:
        partitioned_df = partitioned_df.repartitionById(num_partitions, "_part")
    preceding_window = (
        Window.partitionBy(*keys, "_part")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    running_cols = [
        combine(aggregate(value).over(preceding_window), col(f"_{name}")).alias(name)
        for name, value in values.items()
    ]
    return partitioned_df.join(carry_over_df, [*keys, "_part"], "left").select(
        *df.columns, *running_cols
    )


def _aggregate_previous_partitions(
    partitioned_df: DataFrame,
    keys: Sequence[str],
    values: dict[str, Column],
    aggregate: Callable[[Column], Column],
) -> DataFrame:
    partition_totals = partitioned_df.groupBy(*keys, "_part").agg(
        *[aggregate(value).alias(name) for name, value in values.items()]
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_over_df = partition_totals.withColumns(
        {"_continued": count("*").over(preceding_window) > 0}
        | {name: aggregate(col(name)).over(preceding_window) for name in values}
    )
    return broadcast(carry_over_df.filter("_continued").drop("_continued"))
