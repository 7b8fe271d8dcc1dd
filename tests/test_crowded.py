"""Test batches with too many queries on one large collection to fan out to all of its shards."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col, exp

from shelfscan.operators.batch import SearchBatch
from shelfscan.operators.index import ShardedIndex
from shelfscan.operators.matching import find_disjunctive_hits
from shelfscan.operators.sharding import CONDITIONS_PER_SHARD_CONF
from shelfscan.plans.request_table import prepare_text_searches
from tests.expectations import assert_job_result
from tests.support import get_initial_plan, settings


@pytest.fixture(scope="module", autouse=True)
def crowded(spark):
    with settings(spark, {CONDITIONS_PER_SHARD_CONF: 0}):
        yield


@pytest.mark.parametrize("dataset", ["awkward-3"])
@pytest.mark.parametrize(
    "job", ["query_string_full_grammar", "request_top_hits", "request_sorted_pages"]
)
def test_job_returns_expected_rows(job, rows, tables):
    assert_job_result(job, rows, tables)


def test_rare_terms_route_to_matching_shard_and_score_with_collection_stats(spark):
    store_df = spark.range(400).selectExpr(
        "'hot' AS index_name", "'t' AS index_type", "string(id) AS doc_id"
    )
    searches_df = spark.sql(
        "SELECT 'hot' AS index_name, explode(array('7', '8', 'none')) AS search_text"
    )
    batch = SearchBatch(prepare_text_searches(searches_df, "title"))
    index = ShardedIndex(
        store_df.withColumn("title", col("doc_id")), batch, scored=True
    )
    hits_df = find_disjunctive_hits(index)

    assert index.queries.count() == 2
    assert dict(hits_df.select("doc_id", exp("score")).collect()) == pytest.approx(
        {"7": 401 / 1.5, "8": 401 / 1.5}
    )
    assert "HashJoin" not in get_initial_plan(hits_df)
