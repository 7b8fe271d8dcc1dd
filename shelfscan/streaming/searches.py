"""Streaming sinks that match searches against stored documents, and documents against saved searches."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from shelfscan.functions.relevance import relevance_order
from shelfscan.operators.batch import SearchBatch
from shelfscan.operators.documents import extract_text_fields
from shelfscan.operators.index import ShardedIndex
from shelfscan.operators.matching import find_disjunctive_hits, find_boolean_hits
from shelfscan.operators.results import rank_top_hits, pages
from shelfscan.operators.skew import latest
from shelfscan.operators.statistics import analyzed_mapping
from shelfscan.plans.request_table import prepare_saved_searches, prepare_text_searches
from shelfscan.schema import DOCUMENT_KEY
from shelfscan.sources.buckets import build_bucket_filter
from shelfscan.sources.versions import IncrementalTable
from shelfscan.streaming.runner import Sink


class SearchResultsSink(Sink):
    """Writes the top hits for each incoming search on one field of the ``analyzed`` documents.

    The documents must be bucketed by collection with ``bucket_by_keys``.
    """

    def __init__(self, analyzed: DataFrame, root: str, field: str):
        self._analyzed, self._field = analyzed, field
        schema = "search_id bigint, hit_no bigint, index_type string, doc_id string, score double"
        self._answers = IncrementalTable(
            analyzed.sparkSession, f"{root}/answers", schema
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("search_id", "index_name", "search_text").dropDuplicates(
            ["search_id"]
        )

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        candidates_df = self._analyzed.filter(
            build_bucket_filter(batch_df, ["index_name"])
        )
        search_batch = SearchBatch(prepare_text_searches(batch_df, self._field))
        index = ShardedIndex(
            candidates_df, search_batch, analyzed_mapping([self._field]), scored=True
        )
        hits = pages(
            search_batch,
            rank_top_hits(
                index,
                find_disjunctive_hits(index),
                relevance_order("index_type", "doc_id"),
            ),
        )
        self._answers.append(
            hits.select("search_id", "hit_no", "index_type", "doc_id", "score"),
            batch_id,
        )

    def read(self) -> DataFrame:
        return self._answers.read()


class SavedSearchAlertsSink(Sink):
    """Writes one alert for each match between a saved search and an incoming document."""

    def __init__(self, saved_searches: DataFrame, root: str, fields: Sequence[str]):
        self._fields = fields
        self._searches = SearchBatch(prepare_saved_searches(saved_searches, fields))
        schema = "saved_id bigint, line_id bigint, index_name string, index_type string, doc_id string"
        self._alerts = IncrementalTable(
            saved_searches.sparkSession, f"{root}/alerts", schema
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return extract_text_fields(stream.dropDuplicates(["line_id"]), self._fields)

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        hits = find_boolean_hits(
            ShardedIndex(batch_df, self._searches, carried=["line_id"])
        )
        alerts = hits.join(self._searches.accepted, "query_key")
        self._alerts.append(
            alerts.select("saved_id", "line_id", *DOCUMENT_KEY), batch_id
        )

    def read(self) -> DataFrame:
        return self._alerts.read()


class DailyTrafficSink(Sink):
    """Aggregates search counts and latency per collection and day. Each batch writes only updated aggregates."""

    output_mode = "update"
    _DAY = ("index_name", "sent_on")

    def __init__(self, spark: SparkSession, root: str):
        schema = "index_name string, sent_on date, searches bigint, paged bigint, total_ms bigint, max_ms int"
        get_latest_totals = partial(latest, keys=self._DAY, order="searches")
        self._days = IncrementalTable(
            spark, f"{root}/traffic", schema, get_latest_totals
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        searches = stream.dropDuplicates(["search_id"]).withColumn(
            "sent_on", col("sent_at").cast("date")
        )
        return searches.groupBy(*self._DAY).agg(
            count("*").alias("searches"),
            count("paging").alias("paged"),
            F.sum("took_ms").alias("total_ms"),
            F.max("took_ms").alias("max_ms"),
        )

    def add_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self._days.append(batch_df, batch_id)

    def read(self) -> DataFrame:
        return self._days.read()
