"""Delete by query. A table of raw queries is matched like any other search batch."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from shelfscan.operators.batch import SearchBatch
from shelfscan.operators.index import ShardedIndex
from shelfscan.operators.matching import find_nested_hits
from shelfscan.operators.search import matches
from shelfscan.plans.raw_query import FULL_LANGUAGE, Language
from shelfscan.plans.request import SearchRequest
from shelfscan.plans.request_table import with_collection_scope
from shelfscan.plans.trees import PAGE_COLUMNS, with_raw_queries
from shelfscan.schema import DOCUMENT_KEY, DOCUMENT_MAPPING, Mapping


def delete_matching(
    store: DataFrame, request: SearchRequest, mapping: Mapping = DOCUMENT_MAPPING
) -> DataFrame:
    """Return the store without the documents that match ``request``."""
    return store.filter(~coalesce(matches(request, mapping, deletes=True), lit(False)))


def build_purge_batch(
    purges: DataFrame,
    mapping: Mapping = DOCUMENT_MAPPING,
    language: Language = FULL_LANGUAGE,
) -> SearchBatch:
    """Build a search batch from purge requests, recording each query's ``first_purge`` and ``last_purge``."""
    parsed = with_raw_queries(
        with_collection_scope(purges), mapping, language, deletes=True
    ).drop(*PAGE_COLUMNS)
    return SearchBatch(
        parsed,
        [F.min("purge_id").alias("first_purge"), F.max("purge_id").alias("last_purge")],
    )


def find_first_purges(
    store: DataFrame, batch: SearchBatch, mapping: Mapping = DOCUMENT_MAPPING
) -> DataFrame:
    """Return the key of each purged document with the lowest matching ``purge_id``.

    Hits are pre-aggregated within each shard, so only one row per document and replica is shuffled.
    """
    index = ShardedIndex(store, batch, mapping)
    hits = index.with_query(find_nested_hits(index), "first_purge")
    per_shard = hits.groupBy("shard", *DOCUMENT_KEY).agg(
        F.min("first_purge").alias("purge_id")
    )
    return per_shard.groupBy(*DOCUMENT_KEY).agg(F.min("purge_id").alias("purge_id"))


def count_deleted(batch: SearchBatch, purged: DataFrame) -> DataFrame:
    """Return each purge's ``deleted`` count from the output of ``find_first_purges``; null for rejected purges."""
    counts = batch.requests.join(purged.groupBy("purge_id").count(), "purge_id", "left")
    return counts.selectExpr(
        "purge_id", "fault", "if(fault IS NULL, coalesce(count, 0), NULL) AS deleted"
    )
