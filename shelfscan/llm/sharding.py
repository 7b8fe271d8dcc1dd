"""Deterministic shuffling and sharding using a Feistel permutation of global row numbers.

Row ``i`` of ``n`` maps to ``position = permute(i)``, which belongs to shard ``position % shards`` at slot
``position // shards``. The permutation is a Feistel network over a rectangular domain of just over ``n`` values,
reapplied until the result is below ``n`` (cycle walking; Black and Rogaway 2002). It uses only column expressions.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    call_function,
    col,
    lit,
    pmod,
    raise_error,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from shelfscan.operators.sequences import number_rows

FEISTEL_ROUNDS = 8

# A cycle walk visits each out-of-range value at most once. If there are more such values than this limit, they make
# up less than 1/64 of the domain, so a longer walk has probability below 2^-384. It would raise an error.
MAX_CYCLE_WALK_STEPS = 64


def assign_shards(
    df: DataFrame, shards: int, seed: int = 0, order: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Add ``shard`` (0 to ``shards - 1``) and ``slot`` (consecutive from 0), replacing columns with those names.

    Shard sizes differ by at most one row. The result depends on the data and the seed, not on the partitioning:
    rows are numbered by ``order``, nulls first, with ties broken by a hash of the whole row. Duplicate rows each get
    their own slot, text gets no special handling, and empty input gives empty output.
    """
    if shards < 1:
        raise ValueError("there must be at least one shard")
    wrapped_df = df.select(struct("*").alias("row"))
    sort_keys = [*(col("row")[name] for name in order), xxhash64(to_json("row"))]
    numbered_df = number_rows(wrapped_df, sort_keys, "number")
    permuted_df = numbered_df.select(
        "row", permute(col("number") - 1, numbered_df.count(), seed).alias("position")
    )
    position = col("position")
    row = col("row").withField("shard", (position % shards).cast("int"))
    return permuted_df.select(
        row.withField("slot", _integer_divide(position, shards)).alias("row")
    ).select("row.*")


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write ``assign_shards`` output to new ``shard=<n>`` partitions. Reading files by name gives slot order."""
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def permute(index: Column, count: int, seed: int = 0) -> Column:
    """Map ``index`` to its position in a seeded permutation of 0 to ``count - 1``."""
    height = math.isqrt(max(count - 1, 0)) + 1
    width = max(-(-count // height), 1)

    def feistel_round(value: Column, round_key: Column) -> Column:
        left = _integer_divide(value, width)
        right = value % width
        return (
            right * height
            + (left + pmod(xxhash64(lit(seed), round_key, right), lit(height))) % height
        )

    def encrypt(value: Column) -> Column:
        return aggregate(sequence(lit(1), lit(FEISTEL_ROUNDS)), value, feistel_round)

    return aggregate(
        array_repeat(lit(0), min(height * width - count, MAX_CYCLE_WALK_STEPS)),
        encrypt(index.cast("long")),
        lambda acc, _: when(acc < count, acc).otherwise(encrypt(acc)),
        lambda acc: when(acc < count, acc).otherwise(
            raise_error("the cycle walk did not end")
        ),
    )


def _integer_divide(dividend: Column, divisor: int) -> Column:
    return call_function("div", dividend, lit(divisor))
