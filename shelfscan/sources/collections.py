"""Filter, union and partition document collections."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, md5, substring

from shelfscan.functions.columns import all_of, any_of
from shelfscan.schema import DOCUMENT_KEY

PARTITION_COLUMN = "shelf"


def in_scope(index_names: Sequence[str], index_types: Sequence[str]) -> Column:
    """Build a predicate matching the given collections and types; an empty list means no restriction."""
    allowed_values = {"index_name": index_names, "index_type": index_types}
    return all_of(
        col(column).isin(*names) for column, names in allowed_values.items() if names
    )


def filter_to_scope(
    documents: DataFrame,
    index_names: Sequence[str] = (),
    index_types: Sequence[str] = (),
) -> DataFrame:
    """Filter documents by collection and type, pruning partitions if the store uses ``partition_by_collection``."""
    if index_names and PARTITION_COLUMN in documents.columns:
        documents = documents.filter(
            any_of(
                md5(lit(name)).startswith(col(PARTITION_COLUMN)) for name in index_names
            )
        )
    return documents.filter(in_scope(index_names, index_types))


def partition_by_collection(documents: DataFrame, prefix_length: int = 1) -> DataFrame:
    """Prepare documents for a write partitioned by ``shelf``, so that collections can be read separately.

    One partition per collection would create millions of small files. Instead, each collection is hashed to one
    of ``16 ** prefix_length`` partitions, sorted by document key so that Parquet statistics let scans skip
    other collections. The rebalance hint splits large collections across as many tasks as needed.
    """
    partitioned_df = documents.withColumn(
        PARTITION_COLUMN, substring(md5("index_name"), 1, prefix_length)
    )
    return partitioned_df.hint("rebalance", PARTITION_COLUMN).sortWithinPartitions(
        PARTITION_COLUMN, *DOCUMENT_KEY
    )


def union_collections(collections: dict[str, DataFrame]) -> DataFrame:
    """Union collections with different schemas into one store, filling missing columns with null."""
    collection_dfs = [
        df.withColumn("index_name", lit(name)) for name, df in collections.items()
    ]
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        collection_dfs,
    )
