"""Check on small datasets that work does not scale with the size of the whole store or batch."""

from __future__ import annotations

from collections import Counter

from pyspark.sql.functions import col, lit, raise_error, spark_partition_id, when

from shelfscan.functions import json_tree, patterns
from shelfscan.functions.python_helpers import apply_helper
from shelfscan.jobs import field_queries
from shelfscan.jobs.statistics import build_term_statistics
from shelfscan.operators import (
    history,
    index,
    matching,
    purging,
    ranges,
    serving,
    statistics,
    write_log,
)
from shelfscan.operators.batch import SearchBatch
from shelfscan.plans.conditions import source_entries
from shelfscan.sources.scratch import materialize
from tests.support import make_df


def make_raw_batch(spark, queries: dict[str, str]) -> SearchBatch:
    """Build a search batch from a mapping of collection name to raw query."""
    request_rows = [
        {
            "request_id": i,
            "index_names": [name],
            "index_types": [],
            "raw_query": f'{{"query": {query}}}',
        }
        for i, (name, query) in enumerate(queries.items())
    ]
    return SearchBatch(serving.prepare(make_df(spark, "search_requests", request_rows)))


def test_conditional_helpers_receive_no_null_arrays(spark, monkeypatch):
    helper_args = []

    def apply_helper_spy(helper, return_type, *args):
        helper_args.extend(args)
        return apply_helper(helper, return_type, *args)

    for module in (patterns, json_tree):
        monkeypatch.setattr(module, "apply_helper", apply_helper_spy)
    df = spark.createDataFrame(
        [
            (["a.*"], ["ab", "c"], (["x"], []), '{"x":1,"y":2}'),
            ([], ["ab"], None, None),
        ],
        "regexps array<string>, terms array<string>, "
        "shown struct<includes: array<string>, excludes: array<string>>, source string",
    )
    result_df = df.select(
        patterns.linear_matches(df.regexps, df.terms),
        json_tree.filter_source_fields("shown", "source"),
    )
    assert [
        (terms, selected and selected.paths) for terms, selected in result_df.collect()
    ] == [(["ab"], ["x"]), (None, None)]
    skipped_args_df = df.filter("shown IS NULL").select(*helper_args)
    assert all(
        value is not None
        for value, (_, dtype) in zip(skipped_args_df.first(), skipped_args_df.dtypes)
        if "array" in dtype
    )


def test_term_counting_splits_large_collection_across_tasks(spark, given, monkeypatch):
    original_postings = statistics.postings
    partition_counts = Counter()

    def postings_spy(documents, fields):
        partition_counts.update(
            partition_id
            for (partition_id,) in documents.select(spark_partition_id()).collect()
        )
        return original_postings(documents, fields)

    monkeypatch.setattr(statistics, "postings", postings_spy)
    docs = [{"doc_id": str(i), "title": f"lamp lamp w{i % 2}"} for i in range(400)]
    stats_df = build_term_statistics(spark, given(stored_docs=docs)).select(
        "token", "df", "total_tf", "doc_count"
    )
    assert sorted(stats_df.collect()) == [
        ("lamp", 400, 800, 400),
        ("w0", 200, 200, 400),
        ("w1", 200, 200, 400),
    ]
    assert max(partition_counts.values()) < len(docs)


def test_term_anchors_are_limited_to_shapes_queried_per_collection(spark, monkeypatch):
    def guarded_term_anchors(term, shapes):
        is_unneeded = (term == "kettle") & lit(
            any(shape.startswith(patterns.INSIDE) for shape in shapes)
        )
        return when(is_unneeded, raise_error("needless anchors")).otherwise(
            patterns.term_anchors(term, shapes)
        )

    monkeypatch.setattr(index, "term_anchors", guarded_term_anchors)
    docs = [
        {"index_name": name, "doc_id": "1", "title": title}
        for name, title in (("a", "kettle"), ("b", "lamps"))
    ]
    batch = make_raw_batch(
        spark,
        {"a": '{"prefix": {"title": "ket"}}', "b": '{"wildcard": {"title": "*amp*"}}'},
    )
    hits_df = matching.find_nested_hits(
        index.ShardedIndex(make_df(spark, "stored_docs", docs), batch)
    )
    assert sorted(hit.index_name for hit in hits_df.collect()) == ["a", "b"]


def test_rebuild_does_not_materialize_unmodified_documents(spark, monkeypatch):
    materialized_counts = []

    def materialize_spy(df):
        df = materialize(df)
        materialized_counts.append(df.count() if "body" in df.columns else 0)
        return df

    monkeypatch.setattr(history, "materialize", materialize_spy)
    store_df = make_df(
        spark,
        "stored_docs",
        ({"doc_id": str(i), "status": "old" if i < 4 else "new"} for i in range(20)),
    )
    write_rows = [
        {
            "write_id": 1,
            "doc_id": "0",
            "op": "update",
            "payload": '{"doc": {"status": "new"}}',
        },
        {
            "write_id": 3,
            "doc_id": "1",
            "op": "update",
            "payload": '{"doc": {"status": "new"}}',
        },
        {"write_id": 4, "doc_id": "2", "op": "save", "payload": '{"status": "old"}'},
    ]
    purges_df = make_df(
        spark,
        "purge_requests",
        [{"purge_id": 2, "raw_query": '{"query": {"term": {"status": "old"}}}'}],
    )
    rebuilt_df = history.rebuild_store(
        store_df,
        write_log.validate_writes(make_df(spark, "doc_writes", write_rows)),
        purging.build_purge_batch(purges_df),
    )
    assert sorted(int(row.doc_id) for row in rebuilt_df.collect()) == [
        0,
        2,
        *range(4, 20),
    ]
    assert sum(materialized_counts) == len(write_rows)


def test_range_cell_count_is_bounded_by_endpoint_count(spark, given, monkeypatch):
    cell_spans = []

    def materialize_spy(df):
        df = materialize(df)
        if "at_low" in df.columns:
            cell_spans.extend(
                row.at_high.number - row.at_low.number for row in df.collect()
            )
        return df

    monkeypatch.setattr(ranges, "materialize", materialize_spy)
    docs = [{"doc_id": f"{i:03d}", "price": float(i)} for i in range(500)]
    queries = [
        {
            "query_id": 1,
            "query_type": "range",
            "field_name": "price",
            "field_value": "9#400",
        }
    ]
    actual = field_queries.batch_range_search(
        spark, given(stored_docs=docs, field_queries=queries)
    ).collect()
    assert actual == [(1, 390, [f"product/{i:03d}" for i in range(10, 20)])]
    assert cell_spans == [1]


def test_field_is_tokenized_only_in_collections_that_query_it(spark, monkeypatch):
    def guarded_source_entries(family, *args):
        keys, values = source_entries(family, *args)
        is_unneeded = (col("index_name") == "a") & lit(family == "terms:body")
        return when(is_unneeded, raise_error("needless tokens")).otherwise(keys), values

    monkeypatch.setattr(index, "source_entries", guarded_source_entries)
    docs = [
        {"index_name": name, "doc_id": "1", "title": "lamp", "body": "red"}
        for name in "ab"
    ]
    batch = make_raw_batch(
        spark, {"a": '{"match": {"title": "lamp"}}', "b": '{"match": {"body": "red"}}'}
    )
    hits_df = matching.find_nested_hits(
        index.ShardedIndex(make_df(spark, "stored_docs", docs), batch)
    )
    assert sorted(hit.index_name for hit in hits_df.collect()) == ["a", "b"]
