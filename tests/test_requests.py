"""Tests for parsing clauses, query strings and raw JSON into queries. These run no Spark jobs."""

from __future__ import annotations

import json
from datetime import date

import pytest

from shelfscan import Clause, Order, Page, RequestError, SearchRequest
from shelfscan.plans.query import MATCH_ALL, Group, Leaf, matches_by_default
from shelfscan.schema import DOCUMENT_MAPPING


def resolve_query(**kwargs):
    return SearchRequest(**kwargs).resolve(DOCUMENT_MAPPING).query


def word(value, field="body", **options):
    return Leaf("match", field, value, **options)


def test_clause_value_is_inherited_only_within_same_list():
    query = resolve_query(
        value="Start",
        must=[Clause("title"), Clause("body", "Own"), Clause("code")],
        should=[Clause("tags")],
    )
    assert [leaf.value for leaf in (*query.must, *query.should)] == [
        "start",
        "own",
        "own",
        "start",
    ]


def test_values_are_lowercased_unless_regexp_or_keep_case():
    clauses = [Clause("code", "KX", "regexp"), Clause("code")]
    assert [leaf.value for leaf in resolve_query(must=clauses).must] == ["KX", "kx"]
    assert [
        leaf.value for leaf in resolve_query(must=clauses, keep_case=True).must
    ] == ["KX", "KX"]


def test_python_values_are_converted_to_strings():
    clauses = [
        Clause("code", value) for value in (None, False, 0, 1e-7, date(2024, 6, 1))
    ]
    assert [leaf.value for leaf in resolve_query(must=clauses).must] == [
        "",
        "false",
        "0",
        "0.0000001",
        "2024-06-01",
    ]


def test_match_all_overrides_other_clauses_even_in_must_not():
    assert (
        resolve_query(
            must=[Clause("price", "5#", "range")],
            must_not=[Clause(query_type="match_all")],
        )
        == MATCH_ALL
    )


def test_field_lists_are_trimmed_and_extra_range_bounds_ignored():
    multi_match, range_leaf = resolve_query(
        must=[
            Clause("title, body,", "x", "multi_match"),
            Clause("stock", "1#2#3", "range"),
        ]
    ).must
    assert [leaf.field for leaf in multi_match.should] == ["title", "body"]
    assert range_leaf == Leaf("range", "stock", low="1", high="2")


@pytest.mark.parametrize(
    "clauses",
    [
        [],
        [Clause(None, "x")],
        [Clause("title", "x", "Term")],
        [Clause("title", None, "regexp")],
        *([Clause(fields, "x", "multi_match")] for fields in ("title", ",title,body")),
        *([Clause("price", value, "range")] for value in ("5#", "#5", "5", None)),
    ],
)
def test_malformed_requests_are_rejected(clauses):
    with pytest.raises(RequestError):
        resolve_query(must=clauses)


def test_page_and_order_override_raw_query():
    raw_query = '{"query": {"match_all": {}}, "from": 7, "size": 0, "sort": [{"stock": "desc"}]}'
    original = SearchRequest(raw_query=raw_query, order=[Order(None)]).resolve(
        DOCUMENT_MAPPING
    )
    overridden = SearchRequest(
        raw_query=raw_query, order=[Order("price", "DESC")], page=Page(3, -1)
    ).resolve(DOCUMENT_MAPPING)
    assert (original.skip, original.size, original.sort) == (7, 0, [("stock", True)])
    assert (overridden.skip, overridden.size, overridden.sort) == (
        40,
        20,
        [("price", False)],
    )


def test_invalid_offset_is_rejected_unless_page_is_set():
    raw_query = '{"query": {"match_all": {}}, "from": "x"}'
    assert (
        SearchRequest(raw_query=raw_query, page=Page()).resolve(DOCUMENT_MAPPING).skip
        == 0
    )
    with pytest.raises(RequestError):
        resolve_query(raw_query=raw_query)


def test_requests_are_parsed_from_json():
    payload = {
        "must": [{"field": "title", "value": "x"}],
        "page": {"number": 0},
        "order": [{"field": "price"}],
    }
    request = SearchRequest.from_dict(payload)
    assert (request.must, request.page, request.order) == (
        [Clause("title", "x")],
        Page(1, 20),
        [Order("price")],
    )
    with pytest.raises(RequestError):
        SearchRequest.from_dict({"mustnt": []})


def test_query_matches_by_default_only_without_required_positive_conditions():
    negated = Group(must_not=[word("a")])
    assert (
        matches_by_default(Group())
        and matches_by_default(negated)
        and matches_by_default(Group(should=[word("b"), negated]))
    )
    assert not matches_by_default(
        Group(must=[word("b"), negated])
    ) and not matches_by_default(Group(must_not=[negated]))
