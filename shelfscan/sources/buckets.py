"""Cluster tables by a hash of their key so that key lookups can avoid a full scan."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, pmod

BUCKET_COLUMN = "bucket"
# Sized so that each bucket of a 100 TB table is roughly one Parquet row group.
NUM_BUCKETS = 2**20
MAX_FILTER_BUCKETS = 50_000


def bucket_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the ``bucket`` column, then rebalance and sort each partition by it for writing."""
    return (
        df.withColumn(BUCKET_COLUMN, _bucket_id(keys))
        .hint("rebalance", BUCKET_COLUMN)
        .sortWithinPartitions(BUCKET_COLUMN)
    )


def build_bucket_filter(lookup_df: DataFrame, keys: Sequence[str]) -> Column:
    """Build a predicate that prunes a ``bucket_by_keys`` table to the buckets containing the keys in ``lookup_df``.

    Falls back to a full scan if the keys span more than ``MAX_FILTER_BUCKETS`` buckets.
    """
    bucket_ids = [
        str(bucket)
        for (bucket,) in lookup_df.select(_bucket_id(keys))
        .distinct()
        .head(MAX_FILTER_BUCKETS + 1)
    ]
    return (
        lit(True)
        if len(bucket_ids) > MAX_FILTER_BUCKETS
        else expr(f"{BUCKET_COLUMN} IN ({', '.join(bucket_ids) or 'NULL'})")
    )


def _bucket_id(keys: Sequence[str]) -> Column:
    return pmod(F.hash(*keys), lit(NUM_BUCKETS))
