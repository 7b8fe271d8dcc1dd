"""Count, rank and paginate the hits for each request in a batch."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    explode,
    floor,
    lit,
    log2,
    row_number,
    sequence,
    when,
)

from shelfscan.functions.paging import SHALLOW_PAGING_LIMIT, collect_in_hit_order
from shelfscan.operators.batch import SearchBatch
from shelfscan.operators.index import ShardedIndex
from shelfscan.operators.sequences import number_rows
from shelfscan.operators.skew import lookup_join, top_n_per_key
from shelfscan.schema import DOCUMENT_KEY
from shelfscan.sources.scratch import materialize

# Maximum number of top-hit lists merged by one task.
MERGE_FAN_IN = 256

# Number of hit positions covered by the first block in ``pages``.
INITIAL_BLOCK_SIZE = 32


def count_hits(batch: SearchBatch, hits: DataFrame) -> DataFrame:
    """Return every request with its hit count as ``total``; null for rejected requests."""
    return batch.answer(
        hits.groupBy("query_key").agg(count("*").alias("total")), total=lit(0)
    )


def count_hits_and_variants(index: ShardedIndex) -> DataFrame:
    """Like ``count_hits`` for disjunctive queries, adding ``variants``, the number of distinct matching terms."""
    # Split each match into a hit row and a term row, so that both can be deduplicated within the shard.
    stack_sql = (
        f"stack(2, struct({', '.join(DOCUMENT_KEY)}), NULL, NULL, key) AS (hit, key)"
    )
    per_shard = (
        index.matched_terms().selectExpr("shard", "query_key", stack_sql).distinct()
    )
    counts = per_shard.groupBy("query_key").agg(
        count("hit").alias("total"), count_distinct("key").alias("variants")
    )
    return index.batch.answer(counts, total=lit(0), variants=lit(0))


def rank(
    index: ShardedIndex, hits: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Return each query's top hits, up to its deepest requested page, with ``hit_no`` and ``total``.

    Each shard sorts and counts its hits in one pass and emits only the top ones. These are merged with
    bounded fan-in or, for queries with deep pagination, numbered by a distributed sort. No single task
    processes all hits of a query.
    """
    lists = _merge(
        hits.drop("scope").selectExpr("*", "1 AS hit_no", "1 AS total"),
        [col("shard")],
        order,
    )
    if index.batch.needs.depth <= SHALLOW_PAGING_LIMIT:
        return _merge_across_shards(index, lists, order, _merge)
    lists = materialize(lists)
    is_deep = col("depth") > SHALLOW_PAGING_LIMIT
    deep_hits = lists.filter(is_deep)
    deep_ranked = number_rows(
        deep_hits.drop("hit_no", "total"), order, "hit_no", ["query_key"]
    ).filter("hit_no <= depth")
    deep_totals = deep_hits.groupBy("query_key").agg(
        F.sum(_total_on_first_row()).alias("total")
    )
    shallow_ranked = _merge_across_shards(index, lists.filter(~is_deep), order, _merge)
    return shallow_ranked.unionByName(
        lookup_join(deep_ranked, deep_totals, ["query_key"])
    )


def rank_top_hits(
    index: ShardedIndex, hits: DataFrame, order: Sequence[Column | str]
) -> DataFrame:
    """Like ``rank``, but without totals. This allows a literal limit, which Spark pushes down below the window."""
    depth = index.batch.needs.depth
    if depth > SHALLOW_PAGING_LIMIT:
        return rank(index, hits, order).drop("total")

    def take_top_hits(
        lists: DataFrame, group: Sequence[Column], order: Sequence[Column | str]
    ) -> DataFrame:
        return top_n_per_key(lists, ["query_key", *group], order, depth).filter(
            "hit_no <= depth"
        )

    return _merge_across_shards(
        index,
        take_top_hits(hits.drop("scope"), [col("shard")], order),
        order,
        take_top_hits,
    )


def _merge_across_shards(
    index: ShardedIndex,
    lists: DataFrame,
    order: Sequence[Column | str],
    merge_fn: Callable[..., DataFrame],
) -> DataFrame:
    shards_per_group = MERGE_FAN_IN
    while shards_per_group < index.layout.count:
        lists = merge_fn(lists, [floor(col("shard") / shards_per_group)], order)
        shards_per_group *= MERGE_FAN_IN
    return merge_fn(lists, [], order)


def _merge(
    lists: DataFrame, group: Sequence[Column], order: Sequence[Column | str]
) -> DataFrame:
    window = Window.partitionBy("query_key", *group).orderBy(*order)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    columns = {
        "total": F.sum(_total_on_first_row()).over(full_window),
        "hit_no": row_number().over(window).cast("bigint"),
    }
    return lists.withColumns(columns).filter("hit_no <= depth")


def _total_on_first_row() -> Column:
    """Return ``total`` on a list's first row only. Every row repeats it, so summing all rows would overcount."""
    return when(col("hit_no") == 1, col("total"))


def get_totals_from_ranked(batch: SearchBatch, ranked: DataFrame) -> DataFrame:
    """Derive the ``count_hits`` result from ``rank`` output, including requests whose page is past the last hit."""
    return batch.answer(
        ranked.filter("hit_no = 1").select("query_key", "total"), total=lit(0)
    )


def pages(batch: SearchBatch, ranked: DataFrame) -> DataFrame:
    """Return one row per request and hit on its requested page.

    Positions are bucketed into blocks of doubling size for the join, so a request for the first page does not
    scan the thousands of hits needed by another request for the same query.
    """

    def get_block(position: Column) -> Column:
        return floor(log2(position / INITIAL_BLOCK_SIZE + 1))

    first = col("skip") + 1
    last = col("skip") + col("size")
    request_blocks = batch.accepted.drop(*DOCUMENT_KEY).withColumn(
        "block", explode(sequence(get_block(first), get_block(last)))
    )
    hit_blocks = ranked.withColumn("block", get_block(col("hit_no")))
    return (
        request_blocks.join(hit_blocks, ["query_key", "block"])
        .filter(col("hit_no").between(first, last))
        .drop("block")
    )


def build_result_lists(
    batch: SearchBatch, ranked: DataFrame, label: Column
) -> DataFrame:
    """Return every unpaginated request with ``total`` and ``result``, the labels of its top hits in rank order."""
    lists = ranked.groupBy("query_key").agg(
        F.max("total").alias("total"), collect_in_hit_order(label).alias("result")
    )
    return batch.answer(lists, total=lit(0), result=array())
