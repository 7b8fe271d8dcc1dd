"""Tests for running a single search request against a DataFrame."""

from __future__ import annotations

import json
from contextlib import suppress

import pytest

from shelfscan import (
    Clause,
    Highlight,
    Mapping,
    Order,
    Page,
    RequestError,
    SearchRequest,
)
from shelfscan.operators.purging import delete_matching
from shelfscan.operators.reads import get_by_ids
from shelfscan.operators.search import (
    find,
    find_matches_per_request,
    respond,
    search,
    search_all_pages,
    search_list,
    search_map,
)
from shelfscan.schema import DOCUMENT_KEY
from shelfscan.sources.tables import read_table
from tests.awkward_tables import FIELDS, VALUES
from tests.brute_force.common import address
from tests.brute_force.matching import Corpus
from tests.brute_force.reading import build_clause_query, parse_query_string
from tests.brute_force.searches import raw_hits
from tests.support import assert_same_rows, make_df, get_initial_plan

MATCH_ALL_CLAUSES = [Clause(query_type="match_all")]


@pytest.fixture(scope="module")
def store(spark, awkward):
    return read_table(spark, awkward.folder, "stored_docs")


@pytest.fixture(scope="module")
def corpus(awkward):
    return Corpus(awkward.rows("stored_docs"), pooled=True)


@pytest.fixture(scope="module")
def shop(spark):
    titles = {"1": "Copper Kettle", "2": "kettle, kettles & KETTLE", "3": None}
    return make_df(
        spark,
        "stored_docs",
        (
            {"doc_id": doc_id, "title": title, "price": float(doc_id)}
            for doc_id, title in titles.items()
        ),
    )


@pytest.mark.parametrize("query_type", VALUES)
def test_clause_hits_match_brute_force(store, corpus, query_type):
    requests, expected = [], []
    for field in dict.fromkeys(FIELDS.get(query_type, ("title", "body"))):
        for value in VALUES[query_type]:
            request = SearchRequest(must=[Clause(field, value, query_type)])
            with suppress(RequestError):
                hits = corpus.hits(
                    build_clause_query(
                        query_type,
                        field,
                        value if query_type == "regexp" else value.lower(),
                    )
                )
                requests.append(request)
                expected += [(len(requests), *address(hit)) for hit in hits]
    assert expected
    assert_same_rows(find_matches_per_request(store, requests).collect(), expected)


@pytest.mark.parametrize(
    "text",
    [
        '(oak +lamp)^2 "very very" "copper lamp"~3 tags:sale -(the -and)',
        "status:live^3 ketle~1 price:>=20",
    ],
)
def test_nested_query_scores_match_brute_force(store, corpus, text):
    request = SearchRequest(must=[Clause("body", text, "query_string")])
    expected = [
        (*address(hit), hit["score"])
        for hit in corpus.hits(parse_query_string(text, ["body"]))
    ]
    assert_same_rows(
        find(store, request, scored=True).select(*DOCUMENT_KEY, "score").collect(),
        expected,
    )


@pytest.mark.parametrize(
    "body",
    [
        {
            "query": {
                "query_string": {
                    "query": "color:red weight:5 weight:[9 TO 10] _exists_:box.inner _all:blue"
                }
            }
        },
        {
            "query": {
                "multi_match": {
                    "query": "oak",
                    "fields": ["title^2", "sel*"],
                    "tie_breaker": 0.3,
                }
            },
            "min_score": 4,
        },
        {
            "query": {"match": {"title": {"query": "ketlte lmap", "fuzziness": 1}}},
            "post_filter": {"term": {"_type": "review"}},
        },
        {
            "query": {
                "bool": {
                    "should": [
                        {"match_phrase_prefix": {"body": "free s"}},
                        {"regexp": {"title": "(a|b)+"}},
                    ]
                }
            }
        },
    ],
)
def test_raw_query_hits_and_scores_match_brute_force(store, corpus, body):
    expected = [(*address(hit), hit["score"]) for hit in raw_hits(corpus, body, (), ())]
    hits_df = find(store, SearchRequest(raw_query=json.dumps(body)), scored=True)
    assert expected
    assert_same_rows(hits_df.select(*DOCUMENT_KEY, "score").collect(), expected)


def test_response_includes_only_requested_fields(shop):
    result = search(shop, SearchRequest(raw_query='{"_source": "pr*", "size": 1}'))
    assert respond([result]).first().response == '{"data":[{"price":1}]}'


@pytest.mark.parametrize(
    "parts",
    [
        *(
            {"must": [Clause(field, "x")]}
            for field in ("price", "stock", "active", "published_at")
        ),
        *(
            {"must": [Clause(field, "1", "prefix")]}
            for field in ("price", "active", "published_at")
        ),
        *(
            {"must": [Clause("code", pattern, "regexp")]}
            for pattern in ("[a-", "a)|(.*")
        ),
        {"must": [Clause("ratings", 2**31)]},
        {"must": [Clause("published_at", "2023-02-30#2024-01-01", "range")]},
        {"must": MATCH_ALL_CLAUSES, "order": [Order("title")]},
    ],
)
def test_invalid_requests_are_rejected_before_execution(store, parts):
    with pytest.raises(RequestError):
        search(store, SearchRequest(**parts))


def test_concatenated_pages_match_unpaginated_order(store):
    def build_request(page):
        return SearchRequest(
            must=MATCH_ALL_CLAUSES,
            order=[Order("ratings", "desc"), Order("code")],
            page=page,
        )

    all_hits = sorted(
        search_all_pages(store, build_request(None))
        .select("hit_no", *DOCUMENT_KEY)
        .collect()
    )
    pages = [
        search(store, build_request(Page(page_num, 200)))
        .hits.select("hit_no", *DOCUMENT_KEY)
        .collect()
        for page_num in (1, 2, 3, 4)
    ]
    assert [hit for page in pages for hit in page] == all_hits
    assert [hit.hit_no for hit in all_hits] == list(range(1, store.count() + 1))


def test_deep_pagination_numbers_hits_without_single_partition_sort(spark):
    df = spark.range(30_000)
    request = SearchRequest(
        where="id % 2 = 0", order=[Order("id", "desc")], page=Page(6001, 2)
    )
    hits_df = search(df, request, Mapping.from_schema(df.schema, key=["id"])).hits
    assert sorted(hits_df.collect()) == [(5996, 12002), (5998, 12001)]
    assert "TakeOrdered" not in get_initial_plan(hits_df)


def test_sorted_search_pushes_down_filters_and_avoids_shuffle(store):
    request = SearchRequest(
        must=[Clause("price", "5#20", "range"), Clause("status", "live")],
        order=[Order("price")],
    )
    hits_df = search(store, request).hits.select("doc_id")
    plan = get_initial_plan(hits_df)
    assert "GreaterThan(price,5.0)" in plan and "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan and "body" not in plan


def test_ranked_search_shuffles_only_statistics(store):
    plan = get_initial_plan(
        search(store, SearchRequest(must=[Clause("title", "oak lamp", "match")])).hits
    )
    assert "hashpartitioning" not in plan and "Join" not in plan


def test_delete_matching_returns_complement_of_search_hits(store):
    request = SearchRequest(
        should=[Clause("tags", "sale"), Clause("price", "0#20", "range")],
        index_types=["product"],
    )
    union_df = delete_matching(store, request).union(find(store, request))
    assert_same_rows(
        union_df.select(*DOCUMENT_KEY).collect(), store.select(*DOCUMENT_KEY).collect()
    )


def test_highlighting_applies_to_search_list_but_not_search_map(shop):
    request = SearchRequest(
        must=[Clause("price", "0#9", "range")],
        should=[Clause("title", "kettle")],
        order=[Order("price")],
        highlight=Highlight("title", "$1\\", "]"),
    )
    record_schema = "doc_id int, title string, missing date"
    assert search_list(shop, request, record_schema).collect() == [
        (1, 1, "Copper $1\\Kettle]", None),
        (2, 2, "$1\\kettle], kettles & $1\\KETTLE]", None),
        (3, 3, None, None),
    ]
    records, total = search_map(shop, request, record_schema).first()
    assert (records[0], len(records), total) == ((1, "Copper Kettle", None), 3, 3)


def test_composite_response_includes_first_and_last_results(shop):
    main_result = search(
        shop,
        SearchRequest(must=MATCH_ALL_CLAUSES, order=[Order("price")], page=Page(2, 2)),
    )
    matched_result, empty_result = (
        search(shop, SearchRequest(must=[Clause("title", value)]))
        for value in ("copper", "oak")
    )
    assert json.loads(
        respond([main_result, matched_result, empty_result]).first().response
    ) == {
        "page": {"page_num": 2, "page_size": 2, "total_num": 3, "total_page": 2},
        "data": [{"price": 3}],
        "data_att": [],
    }
    assert (
        respond([matched_result]).first().response
        == '{"data":[{"title":"Copper Kettle","price":1}]}'
    )
    with pytest.raises(RequestError):
        respond([])


def test_get_by_ids_preserves_request_order(shop):
    result_df = get_by_ids(shop, "shop", "product", [3, "9", 1, 3]).select(
        "result_no", "asked_no", "doc_id"
    )
    assert sorted(result_df.collect()) == [(1, 1, "3"), (2, 3, "1"), (3, 4, "3")]


def test_custom_schema_supports_nested_highlighting_and_responses(spark):
    df = spark.sql(
        "SELECT 1 AS id, named_struct('name', 'Oak & Co', 'fee', 2D) AS maker"
    )
    mapping = Mapping.from_schema(df.schema, key=["id"])
    request = SearchRequest(
        must=[Clause("maker.name", "oak")], highlight=Highlight("maker.name")
    )
    assert (
        search_list(df, request, "maker struct<name: string>", mapping)
        .first()
        .maker.name
        == "<b>Oak</b> & Co"
    )
    response = respond([search(df, request, mapping)]).first().response
    assert response == '{"data":[{"id":1,"maker":{"name":"Oak & Co","fee":2}}]}'


def test_search_handles_large_term_list(shop):
    request = SearchRequest(
        raw_query=json.dumps({"query": {"ids": {"values": list(range(2, 2000))}}})
    )
    assert sorted(hit.doc_id for hit in find(shop, request).collect()) == ["2", "3"]


def test_search_uses_field_types_inferred_from_schema(spark):
    df = spark.sql(
        """SELECT 1 AS id, DATE '2024-06-01' AS day, 19.99F AS fee, 1.10BD AS rate,
                  array(named_struct('label', 'Dark red', 'left', 2),
                        named_struct('label', 'blue', 'left', 0)) AS kinds"""
    )
    clauses = [
        Clause("day", "2024-06-01"),
        Clause("fee", "19.99"),
        Clause("rate", "1.1"),
    ]
    clauses += [
        Clause("kinds.label", "RED"),
        Clause("kinds.left", 0),
        Clause("kinds.label.keyword", "blue"),
    ]
    clauses += [Clause("kinds.left", "0#2", "range"), Clause("colour", "red")]
    requests = [SearchRequest(must=[clause]) for clause in clauses]
    hits_df = find_matches_per_request(
        df, requests, Mapping.from_schema(df.schema, key=["id"])
    )
    assert [hit.search_no for hit in hits_df.collect()] == [1, 2, 3, 4, 5, 6]
