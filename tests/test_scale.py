"""Force large-data code paths and query plans on small test datasets."""

from __future__ import annotations

import re
from collections import Counter
from itertools import accumulate, product

import pytest
from pyspark.sql.functions import col, spark_partition_id

from shelfscan.functions.relevance import relevance_order
from shelfscan.jobs import field_queries, lookups, requests
from shelfscan.operators import history, matching, purging, results, sharding, write_log
from shelfscan.operators.batch import SearchBatch
from shelfscan.operators.index import ShardedIndex
from shelfscan.operators.passages import find_top_documents
from shelfscan.operators.sequences import (
    number_rows,
    with_previous_max,
    with_previous_sum,
)
from shelfscan.operators.skew import (
    BROADCAST_THRESHOLD_CONF,
    lookup_join,
    top_n_per_key,
)
from shelfscan.plans.request_table import prepare_saved_searches, prepare_text_searches
from shelfscan.sources.tables import read_table
from tests.expectations import assert_job_result
from tests.support import (
    assert_same_rows,
    get_final_plan,
    make_df,
    get_initial_plan,
    count_table_scans,
    settings,
    make_skewed_store,
)

LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    BROADCAST_THRESHOLD_CONF: 0,
    sharding.ROWS_PER_SHARD_CONF: 100,
}


@pytest.fixture(scope="module", autouse=True)
def like_large_data(spark):
    """Disable broadcasting, inlining and partition coalescing, and force multi-level merges."""
    with settings(spark, LARGE_DATA_CONF), pytest.MonkeyPatch.context() as patch:
        patch.setattr(sharding, "MAX_INLINED", 0)
        patch.setattr(results, "MERGE_FAN_IN", 3)
        patch.setattr(matching, "MAX_CLAUSE_COLUMNS", 0)
        patch.setattr(history, "VERSIONS_PER_BLOCK", 2)
        yield


@pytest.mark.parametrize("dataset", ["awkward-2"])
@pytest.mark.parametrize(
    "job",
    [
        "serve_search_requests",
        "replay_all_changes",
        "batch_multi_match_search",
        "batch_phrase_search",
        "export_all_pages",
        "get_as_of_writes",
        "write_outcomes",
        "put_mappings",
        "load_under_mappings",
        "batch_range_search",
        "tune_scoring_parameters",
    ],
)
def test_job_results_are_unchanged_with_large_data_config(job, rows, tables):
    assert_job_result(job, rows, tables)


def test_sharding_balances_document_and_query_skew(spark):
    """The collection ``hot`` has a third of the documents and ``c1`` a third of the searches."""
    searches_df = spark.range(900).selectExpr(
        "if(id = 1, 'hot', concat('c', if(id % 3 = 0, 1, id % 500))) AS index_name",
        "concat('w', id) AS search_text",
    )
    layout = sharding.ShardLayout(
        make_skewed_store(spark, 1500),
        SearchBatch(prepare_text_searches(searches_df, "title")),
    )
    for sharded_df, input_count in (
        (layout.placed_documents(["doc_id"]), 1500),
        (layout.placed_queries(), 900),
    ):
        partition_counts = Counter(
            partition_id
            for (partition_id,) in sharded_df.select(spark_partition_id()).collect()
        )
        assert max(partition_counts.values()) < 2 * input_count / layout.count
        assert input_count <= partition_counts.total() < 1.1 * input_count


def test_neither_tokens_nor_hits_are_shuffled(spark):
    searches_df = spark.sql("SELECT 'hot' AS index_name, 'common w1' AS search_text")
    index = ShardedIndex(
        make_skewed_store(spark, 300),
        SearchBatch(prepare_text_searches(searches_df, "title")),
    )
    exchanges = re.findall(
        r"\bExchange (\w+)", get_initial_plan(matching.find_boolean_hits(index))
    )
    assert set(exchanges) == {"shufflepartitionidpassthrough"}


def test_top_hits_without_totals_use_window_group_limit(spark, awkward):
    assert re.search(
        r"WindowGroupLimit \[query_key#\d+, shard#[^\n]*, 10,",
        get_initial_plan(requests.request_top_hits(spark, awkward.folder)),
    )


def test_purge_hits_are_aggregated_before_shuffle(spark, awkward):
    store_df, purges_df = (
        read_table(spark, awkward.folder, name)
        for name in ("stored_docs", "purge_requests")
    )
    plan = get_initial_plan(
        purging.find_first_purges(
            store_df, purging.build_purge_batch(purges_df.distinct())
        )
    )
    assert re.findall(r"Exchange hashpartitioning\((\w+)", plan) == ["index_name"]


def test_range_totals_do_not_enumerate_query_document_pairs(spark, given):
    """Enumerating the matching query-document pairs would produce over 50 million rows."""
    docs = [{"doc_id": f"{i:05d}", "price": float(i % 5000)} for i in range(15_000)]
    queries = [
        {
            "query_id": i,
            "query_type": "range",
            "field_name": "price",
            "field_value": f"{i / 4}#5000",
        }
        for i in range(4000)
    ]
    actual = field_queries.batch_range_search(
        spark, given(stored_docs=docs, field_queries=queries)
    ).collect()
    assert sorted(actual) == [
        (
            i,
            3 * (4999 - i // 4),
            [f"product/{i // 4 + offset:05d}" for offset in range(1, 11)],
        )
        for i in range(4000)
    ]


def test_single_range_filter_is_pushed_down(spark, awkward):
    assert "GreaterThan(price" in get_initial_plan(
        lookups.range_search(spark, awkward.folder, [("price", "5#20")])
    )


def test_vocabulary_and_postings_share_one_document_shuffle(spark, awkward):
    assert (
        count_table_scans(
            "stored_docs", field_queries.batch_prefix_search(spark, awkward.folder)
        )
        == 1
    )


def test_replay_shuffles_store_once(spark, awkward):
    store_df, writes_df = (
        read_table(spark, awkward.folder, name)
        for name in ("stored_docs", "doc_writes")
    )
    assert (
        count_table_scans(
            "stored_docs",
            write_log.replay(store_df, write_log.validate_writes(writes_df)),
        )
        == 1
    )


def test_failed_write_detection_is_exact_and_sorts_only_candidates(spark, monkeypatch):
    """Cover every sequence of four writes, for both an existing and a missing document."""
    docs, write_rows, expected_failed_ids = [], [], []
    for i, (exists, *ops) in enumerate(
        product((False, True), *[("save", "update", "delete")] * 4)
    ):
        docs += [{"doc_id": str(i)}] * exists
        for op in ops:
            expected_failed_ids += [len(write_rows)] * (op == "update" and not exists)
            write_rows.append(
                {
                    "write_id": len(write_rows),
                    "doc_id": str(i),
                    "op": op,
                    "payload": '{"doc": {}}',
                }
            )
            exists = exists if op == "update" else op == "save"
    sort_input_counts = []

    def with_previous_max_spy(df, *args, **kwargs):
        sort_input_counts.append(df.count())
        return with_previous_max(df, *args, **kwargs)

    monkeypatch.setattr(write_log, "with_previous_max", with_previous_max_spy)
    validated_df = write_log.validate_writes(make_df(spark, "doc_writes", write_rows))
    failed_df = write_log.find_failed_writes(
        make_df(spark, "stored_docs", docs), validated_df
    )
    assert sorted(failed_df.select("write_id", "fault").collect()) == [
        (write_id, "missing") for write_id in expected_failed_ids
    ]
    assert sort_input_counts[0] < len(write_rows) / 2


def test_deep_pagination_is_exact_beyond_single_task_merge_limit(spark):
    searches_df = spark.sql(
        """SELECT explode(array(0, 10998, 11000, 9000000000)) AS skip, 5 AS size,
                  'hot' AS index_name, 'common' AS search_text"""
    )
    batch = SearchBatch(prepare_text_searches(searches_df, "title"))
    with settings(spark, {sharding.ROWS_PER_SHARD_CONF: 5000}):
        index = ShardedIndex(make_skewed_store(spark, 33_000), batch, scored=True)
    pages_df = results.pages(
        batch,
        results.rank(
            index, matching.find_disjunctive_hits(index), relevance_order("doc_id")
        ),
    )
    expected = [
        (hit_no, f"{3 * (hit_no - 1):06d}", 11_000)
        for hit_no in (1, 2, 3, 4, 5, 10_999, 11_000)
    ]
    assert_same_rows(pages_df.select("hit_no", "doc_id", "total").collect(), expected)


def test_query_supports_any_number_of_clauses(spark):
    words = [f"w{i}" for i in range(130)]
    titles = {
        "all": words,
        **{
            word: [other for other in words if other != word]
            for word in ("w0", "w63", "w64", "w129")
        },
    }
    store_df = make_df(
        spark,
        "stored_docs",
        (
            {"doc_id": doc_id, "title": " ".join(tokens)}
            for doc_id, tokens in titles.items()
        ),
    )
    searches_df = make_df(
        spark,
        "saved_searches",
        [{"saved_id": 1, "index_types": [], "field_name": "title", "must": words}],
    )
    hits_df = matching.find_boolean_hits(
        ShardedIndex(
            store_df, SearchBatch(prepare_saved_searches(searches_df, ["title"]))
        )
    )
    assert [hit.doc_id for hit in hits_df.collect()] == ["all"]


def test_passage_hits_are_independent_of_block_and_group_size(spark, awkward):
    documents_df, passages_df = (
        read_table(spark, awkward.folder, name) for name in ("documents", "benchmark")
    )
    hits_df = find_top_documents(
        documents_df, passages_df, 5, block_size=15, group_size=7
    ).select("item_id", "hit_no", "doc_id", "score")
    assert_job_result("long_query_search", hits_df.toArrow().to_pylist(), awkward)


def test_running_aggregates_span_partitions_of_skewed_key(spark):
    df = spark.range(600).selectExpr(
        "id", "if(id % 2 = 0, 5, id % 11) AS key", "pmod(hash(id), 1000) AS value"
    )
    result_df = with_previous_max(df, ["key"], ["id"], highest=col("value"))
    result_df = number_rows(
        with_previous_sum(result_df, ["key"], ["id"], total=col("value")),
        [col("id")],
        "place",
        ["key"],
    )
    actual = sorted(result_df.collect())
    for key in range(11):
        group = [row for row in actual if row.key == key]
        preceding_values = [row.value for row in group[:-1]]
        assert [row.highest for row in group] == [
            None,
            *accumulate(preceding_values, max),
        ]
        assert [row.total for row in group] == [0, *accumulate(preceding_values)]
        assert [row.place for row in group] == list(range(1, len(group) + 1))


def test_lookup_join_allows_aqe_to_split_skewed_partitions(spark):
    df = spark.range(0, 60_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id % 1000) AS key", "md5(string(id)) AS load"
    )
    skew_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, skew_conf):
        assert "skew=true" in get_final_plan(
            lookup_join(df, df.groupBy("key").count(), ["key"], "left")
        )


def test_top_n_per_key_applies_partial_limit_before_shuffle(spark):
    plan = get_initial_plan(
        top_n_per_key(
            spark.range(9).selectExpr("id", "id % 2 AS key"), ["key"], [col("id")], 3
        )
    )
    assert re.search(r"(?s)Exchange.*WindowGroupLimit[^\n]*Partial", plan)
