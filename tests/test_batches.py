"""Test request batches on edge cases that the logs do not cover."""

from __future__ import annotations

import json

import pytest

from shelfscan.functions.json_tree import value_types
from shelfscan.operators import serving, sharding
from shelfscan.operators.batch import SearchBatch
from shelfscan.plans.request_table import prepare_text_searches
from tests.support import make_df, make_skewed_store


def test_edge_case_requests_are_isolated_and_do_not_fail_the_batch(spark):
    nested_query = {"term": {"status": "live"}}
    for _ in range(151):
        nested_query = {"bool": {"must_not": [nested_query]}}
    cases = [
        (nested_query, 2),
        ({"match": {"color": "RED"}}, 1),
        ({"range": {"box.width": {"gt": 2}}}, 2),
        (
            {
                "bool": {
                    "should": [
                        {"exists": {"field": name}} for name in ("color", "status")
                    ],
                    "minimum_should_match": 2,
                }
            },
            2,
        ),
        # Synthetic input with an unpaired surrogate.
        ({"term": {"code": "\ud83d"}}, 0),
        ({"regexp": {"code": "(x"}}, None),
        ({"prefix": {"box.width": "1"}}, 0),
        ({"prefix": {"price": "1"}}, None),
    ]
    stored_docs = [
        {
            "doc_id": "1",
            "status": "live",
            "extra": '{"color": ["dark red"], "box": [{"width": 1}, {"width": 3}]}',
        },
        {
            "doc_id": "2",
            "status": "sold",
            "extra": '{"color": 5, "box": {"width": 2.5}}',
        },
        {"doc_id": "3", "status": "draft"},
    ]
    requests = (
        {
            "request_id": i,
            "index_names": [],
            "index_types": [],
            "raw_query": json.dumps({"query": query}),
        }
        for i, (query, _) in enumerate(cases)
    )
    responses = serving.answer(
        make_df(spark, "stored_docs", stored_docs),
        make_df(spark, "search_requests", requests),
    )
    totals = dict(responses.requests.select("request_id", "total").collect())
    assert totals == {i: total for i, (_, total) in enumerate(cases)}


def test_infers_types_in_deeply_nested_json(spark):
    payloads_df = spark.createDataFrame(
        [('{"a":' * 990 + "[1, 2.0]" + "}" * 990,)], "payload string"
    )
    assert payloads_df.select(value_types("payload")).first()[0] == [
        (".".join("a" * 990), ["long", "double"])
    ]


@pytest.mark.parametrize(("words", "shuffled"), [(1, 2), (100, 1000)])
def test_unsearched_collections_are_pruned_before_shuffle(spark, words, shuffled):
    """A sparse batch prunes all unsearched collections; other batches prune at least the large ones."""
    searches_df = spark.range(words).selectExpr(
        "'c1' AS index_name", "concat('w', id) AS search_text"
    )
    no_tokens_df = spark.sql("SELECT 'hot' AS index_name, '?' AS search_text").limit(
        int(words > 1)
    )
    layout = sharding.ShardLayout(
        make_skewed_store(spark, 1500),
        SearchBatch(prepare_text_searches(searches_df.union(no_tokens_df), "title")),
    )
    assert (
        layout.placed_documents(["doc_id"]).select("doc_id").distinct().count()
        == shuffled
    )
    assert len(layout.placed_queries().collect()) >= words
