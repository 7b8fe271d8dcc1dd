"""Approximate nearest neighbours by inner product, for a table of queries against a table of vectors.

Vectors are hash-partitioned into shards and queries into blocks, both of bounded size. Each task builds the
``ProjectedIndex`` for one shard and searches it with one query block. A top-k per query merges the shards' results.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    desc,
    explode,
    isnotnull,
    lit,
    pmod,
    sequence,
    size,
)

from shelfscan.llm.groups import Columns, map_groups
from shelfscan.llm.projected_index import ProjectedIndex, chi_square_quantile
from shelfscan.operators.skew import top_n_per_key
from shelfscan.sources.scratch import materialize

# Queries per batch times their dimensions. This bounds memory even when all vectors in a leaf tie.
QUERY_VALUES_PER_BATCH = 2**15


@dataclass(frozen=True)
class IndexSettings:
    """``confidence`` is the minimum probability, over random projections, of finding any given true neighbour."""

    projected_dimensions: int = 8
    confidence: float = 0.98
    shard_rows: int = 16384
    block_rows: int = 16384
    seed: int = 0


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    settings: IndexSettings = IndexSettings(),
) -> DataFrame:
    """Return each query's approximate top ``k`` neighbours: ``query_id``, 1-based ``rank``, ``vec_id`` and ``score``.

    ``score`` is the exact inner product. Both tables need ``vec_id`` and ``embedding``; other columns are ignored.
    A query's candidates are all vectors of the same dimension except the one with its own id; if there are fewer
    than ``k``, all are returned. Ties go to the smaller id. Rows with a null id are dropped, as are vectors that are
    null, zero or contain a null or non-finite value. Rows are deduplicated by id, keeping the lexicographically
    smallest vector. Either table may be empty.
    """
    if k < 1 or not 0 < settings.confidence < 1:
        raise ValueError("k must be 1 or more, and the confidence between 0 and 1")
    vectors = _prepare_vectors(vectors)
    queries = _prepare_vectors(queries)
    num_shards = max(1, -(-vectors.count() // settings.shard_rows))
    num_blocks = max(1, -(-queries.count() // settings.block_rows))
    tiles = _assign_tiles(
        vectors, False, "shard", num_shards, "block", num_blocks
    ).unionByName(
        _assign_tiles(queries, True, "block", num_blocks, "shard", num_shards)
    )
    quantile = chi_square_quantile(settings.confidence, settings.projected_dimensions)
    search = partial(_search_tiles, k=k, quantile=quantile, settings=settings)
    schema = "query_id long, vec_id long, score double"
    candidates = map_groups(
        tiles, ["shard", "block", "length"], ["is_query", "vec_id"], search, schema
    )
    top_k = top_n_per_key(candidates, ["query_id"], [desc("score"), col("vec_id")], k)
    return top_k.select(
        "query_id", col("hit_no").cast("int").alias("rank"), "vec_id", "score"
    )


def _prepare_vectors(df: DataFrame) -> DataFrame:
    squared_norm = aggregate("embedding", lit(0.0), lambda acc, x: acc + F.pow(x, 2))
    # Spark orders NaN above infinity.
    valid_vectors = df.filter(
        isnotnull("vec_id") & (squared_norm > 0) & (squared_norm < float("inf"))
    )
    by_id = valid_vectors.groupBy(col("vec_id").cast("long").alias("vec_id"))
    return materialize(by_id.agg(F.min("embedding").alias("embedding")))


def _assign_tiles(
    df: DataFrame,
    is_query: bool,
    bucket_col: str,
    num_buckets: int,
    replica_col: str,
    num_replicas: int,
) -> DataFrame:
    return df.select(
        "vec_id",
        "embedding",
        lit(is_query).alias("is_query"),
        size("embedding").alias("length"),
        pmod(F.hash("vec_id", lit(bucket_col)), lit(num_buckets)).alias(bucket_col),
        explode(sequence(lit(0), lit(num_replicas - 1))).alias(replica_col),
    )


def _search_tiles(
    batch: pa.RecordBatch,
    bounds: np.ndarray,
    k: int,
    quantile: float,
    settings: IndexSettings,
) -> Iterator[Columns]:
    for tile in (batch[start:end] for start, end in zip(bounds, bounds[1:])):
        num_indexed = tile["is_query"].false_count
        if num_indexed in (0, len(tile)):
            continue
        ids = tile["vec_id"].to_numpy()
        vectors = (
            tile["embedding"]
            .flatten()
            .to_numpy()
            .astype(np.float64)
            .reshape(len(tile), -1)
        )
        seed = settings.seed + tile["shard"][0].as_py()
        index = ProjectedIndex(
            ids[:num_indexed],
            vectors[:num_indexed],
            settings.projected_dimensions,
            seed,
        )
        batch_size = max(1, QUERY_VALUES_PER_BATCH // vectors.shape[1])
        for start in range(num_indexed, len(tile), batch_size):
            top_k = index.search(
                ids[start : start + batch_size],
                vectors[start : start + batch_size],
                k,
                quantile,
            )
            rows, cols = np.nonzero(top_k.scores > -np.inf)
            yield ids[start + rows], top_k.ids[rows, cols], top_k.scores[rows, cols]
