"""Co-partition documents with the queries that search them.

Matching outputs far more rows than it reads: one per token, then one per query and hit. Documents and
queries are therefore shuffled into numbered shards before they are exploded. Every downstream join,
aggregation and window includes ``shard`` in its keys and needs no further shuffle.

A small collection fits in one shard. A collection with many documents is split across several (its width),
and each of its queries fans out to all of them. A collection with many queries is also replicated, and each
query is routed to one replica. ``scope`` identifies the collection replica that a row belongs to.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    col,
    desc,
    expr,
    greatest,
    lit,
    pmod,
    zeroifnull,
)

from shelfscan.operators.batch import SearchBatch
from shelfscan.operators.skew import prefilter
from shelfscan.sources.scratch import materialize

ROWS_PER_SHARD_CONF = "spark.shelfscan.rowsPerShard"
ROWS_PER_SHARD = 50_000
MAX_SHARDS = 100_000
SPLITS_PER_SHARD = 8

CONDITIONS_PER_SHARD_CONF = "spark.shelfscan.conditionsPerShard"
CONDITIONS_PER_SHARD = 500_000

# Above this ratio of documents to conditions, it is worth filtering out unqueried collections before the shuffle.
SPARSE_RATIO = 100

# Up to this many large collections are inlined in the plan as literals to avoid a join.
MAX_INLINED = 64

# Scope for queries that specify no collection. All other scopes start with a replica number.
GLOBAL_SCOPE = "*"
_SCOPE_SQL = f"coalesce(concat(replica, '/', index_name), '{GLOBAL_SCOPE}') AS scope"


class ShardLayout:
    """Assigns collections to ``count`` shards of about ``spark.shelfscan.rowsPerShard`` rows each.

    ``crowded`` is true if fanning each query out to all shards of its collections would exceed
    ``spark.shelfscan.conditionsPerShard`` conditions per shard. This happens when a collection has a
    large share of both the documents and the distinct queries.
    """

    def __init__(self, documents: DataFrame, batch: SearchBatch):
        spark = documents.sparkSession
        requirements = batch.needs
        document_count, top_loads = _collect_load_stats(documents, batch.queries)
        if (
            not requirements.conditions_everywhere
            and document_count > requirements.conditions * SPARSE_RATIO
        ):
            documents = prefilter(
                documents,
                batch.queries.selectExpr("explode(index_names) AS index_name"),
            )
            document_count, top_loads = _collect_load_stats(documents, batch.queries)
        self._documents = documents
        self._queries = batch.queries
        self._needs = requirements

        total_rows = max(document_count + requirements.conditions, 1)
        num_cores = spark.sparkContext.defaultParallelism
        num_waves = math.ceil(
            total_rows
            / int(spark.conf.get(ROWS_PER_SHARD_CONF, str(ROWS_PER_SHARD)))
            / num_cores
        )
        self.count = min(num_waves * num_cores, MAX_SHARDS)

        # A collection is large if it exceeds one split. There are therefore fewer large collections
        # than splits, and MAX_SHARDS bounds the number of splits regardless of data volume.
        split_size = math.ceil(total_rows / (self.count * SPLITS_PER_SHARD))
        self._few_large = self._large_collections(top_loads, split_size).collect()
        self._many_large = None
        condition_copies = sum(row.copies for row in self._few_large)
        if len(self._few_large) > MAX_INLINED:
            large_collections = materialize(
                self._large_collections(
                    _compute_collection_loads(documents, batch.queries), split_size
                )
            )
            self._many_large = broadcast(large_collections.drop("copies"))
            condition_copies = large_collections.agg(F.sum("copies")).first()[0]

        conditions_per_shard = (
            requirements.conditions + condition_copies
        ) / self.count + requirements.conditions_everywhere
        self.crowded = conditions_per_shard > int(
            spark.conf.get(CONDITIONS_PER_SHARD_CONF, str(CONDITIONS_PER_SHARD))
        )

    def join(
        self,
        df: DataFrame,
        lookup_df: DataFrame,
        keys: Sequence[str],
        how: str = "inner",
    ) -> DataFrame:
        """Hash join with ``lookup_df`` within each shard. If ``crowded``, use a sort-merge join, which can spill."""
        return df.join(
            lookup_df.hint("merge" if self.crowded else "shuffle_hash"),
            ["shard", *keys],
            how,
        )

    def gather(self, df: DataFrame) -> DataFrame:
        """Repartition rows using their ``shard`` column as the partition ID."""
        return df.repartitionById(self.count, "shard")

    def placed_documents(self, key_cols: Sequence[str]) -> DataFrame:
        """Route each document to one shard in every replica of its collection."""
        queried_df = self._with_shape(self._documents).filter("replicas > 0")
        replicated_df = queried_df.selectExpr(
            "*", "explode(sequence(0, replicas - 1)) AS replica"
        )
        bucketed_df = replicated_df.withColumn("part", pmod(F.hash(*key_cols), "width"))
        return self._send(
            bucketed_df, *self._documents.columns, "replica", expr(_SCOPE_SQL)
        )

    def scoped_queries(self) -> DataFrame:
        """Return one row per query and ``scope`` that it searches."""
        exploded_df = self._queries.selectExpr(
            "*", "explode_outer(index_names) AS index_name"
        )
        queries_with_layout = self._with_shape(
            exploded_df.filter("index_name IS NOT NULL OR size(index_names) = 0")
        )
        return queries_with_layout.selectExpr(
            "*", "pmod(hash(query_key), greatest(replicas, 1)) AS replica", _SCOPE_SQL
        )

    def placed_queries(self) -> DataFrame:
        """Fan each query out to all shards of its scopes."""
        part_expr = f"explode(sequence(0, if(index_name IS NULL, {self.count}, width) - 1)) AS part"
        return self._send(
            self.scoped_queries().selectExpr("*", part_expr),
            *self._queries.columns,
            "scope",
        )

    def _large_collections(self, loads: DataFrame, split_size: int) -> DataFrame:
        """Compute the width and replica count of each large collection. Unqueried ones get zero replicas."""
        min_replicas = min(self._needs.conditions_everywhere, 1)
        return loads.filter(
            f"NOT is_total AND greatest(documents, conditions) > {split_size}"
        ).selectExpr(
            "index_name",
            f"greatest(1, least(ceil(documents / {split_size}), {self.count})) AS width",
            f"greatest({min_replicas}, least(ceil(conditions / {split_size}), {self.count} div width)) AS replicas",
            "conditions * (width - 1) AS copies",
        )

    def _with_shape(self, df: DataFrame) -> DataFrame:
        """Add the ``width`` and ``replicas`` of each row's collection."""
        if self._many_large is not None:
            return df.join(self._many_large, "index_name", "left").fillna(
                1, ["width", "replicas"]
            )
        return df.select("*", *self._inlined_shape)

    @cached_property
    def _inlined_shape(self) -> list[Column]:
        index_names = lit([row.index_name for row in self._few_large]).cast(
            "array<string>"
        )
        position = zeroifnull(array_position(index_names, col("index_name")))

        def build_lookup_column(name: str) -> Column:
            values = [1, *(row[name] for row in self._few_large)]
            return expr(f"array({', '.join(map(str, values))})")[position].alias(name)

        return [build_lookup_column("width"), build_lookup_column("replicas")]

    def _send(self, df: DataFrame, *columns: Column | str) -> DataFrame:
        # Keep shard non-nullable so Spark infers no null filters, which would prevent shuffle reuse across passes.
        shard_expr = f"int(coalesce(pmod(bigint(hash(index_name)) + replica * width + part, {self.count}), 0))"
        return self.gather(df.select(*columns, expr(shard_expr).alias("shard")))


def _compute_collection_loads(documents: DataFrame, queries: DataFrame) -> DataFrame:
    """Count ``documents`` and ``conditions`` per collection, plus a grand total row flagged by ``is_total``."""
    document_loads = documents.selectExpr(
        "index_name", "1 AS documents", "0 AS conditions"
    )
    query_loads = queries.selectExpr(
        "explode(index_names)", "0", "size(flatten(clauses.conditions))"
    )
    agg_exprs = (
        "grouping_id() = 1 AS is_total",
        "sum(documents) AS documents",
        "sum(conditions) AS conditions",
    )
    return (
        document_loads.union(query_loads)
        .rollup("index_name")
        .agg(*map(expr, agg_exprs))
    )


def _collect_load_stats(
    documents: DataFrame, queries: DataFrame
) -> tuple[int, DataFrame]:
    """Collect the document count and the loads of the top ``MAX_INLINED + 1`` collections in a single pass."""
    sorted_loads = _compute_collection_loads(documents, queries).orderBy(
        desc("is_total"), greatest("documents", "conditions").desc()
    )
    top_loads = sorted_loads.limit(MAX_INLINED + 2).toArrow()
    return max(
        top_loads["documents"].to_pylist(), default=0
    ), documents.sparkSession.createDataFrame(top_loads)
