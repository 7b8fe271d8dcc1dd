"""End-to-end job tests for edge-case requests and documents, with hand-written expected rows.

All test data is synthetic, including the malformed JSON and adversarial patterns.
"""

from __future__ import annotations

import json
import random

from shelfscan.jobs import (
    field_queries,
    raw_requests,
    requests,
    schemas,
    statistics,
    writes,
)
from shelfscan.sources.tables import read_table
from tests.brute_force.common import Tables
from tests.expectations import assert_job_result

RED = {
    "doc_id": "1",
    "title": "Copper kettle",
    "price": 9.0,
    "seller": {"name": "Oak"},
    "extra": '{"color": "red"}',
}
MINIMAL_DOC = {"doc_id": "2", "title": "iron kettle lid"}
UNRESTRICTED_SCOPE = {"index_names": [], "index_types": []}


def calls(id_col, bodies, **common_fields):
    return [
        {id_col: i, "raw_query": json.dumps(body)} | common_fields
        for i, body in enumerate(bodies)
    ]


def make_field_queries(query_type, field, values):
    common_fields = {"query_type": query_type, "field_name": field}
    return [
        common_fields | {"query_id": i, "field_value": value}
        for i, value in enumerate(values)
    ]


def test_purges_retain_documents_matching_must_not_on_any_field(spark, given, output):
    supported = [
        {"term": {"color": "red"}},
        {"exists": {"field": "seller"}},
        {"term": {"_id": 1}},
    ]
    unsupported = [
        {"match": {"_all": "red"}},
        {"multi_match": {"query": "red", "fields": ["col*"]}},
    ]
    bodies = [
        *(
            {"query": {"bool": {"must_not": [clause]}}}
            for clause in supported + unsupported
        ),
        {"size": 1},
    ]
    empty_logs = dict.fromkeys(
        ("search_requests", "index_commands", "bulk_docs", "doc_writes"), []
    )
    input_dir = given(
        stored_docs=[RED, MINIMAL_DOC],
        purge_requests=calls("purge_id", bodies),
        **empty_logs,
    )
    actual = sorted(
        requests.raw_query_full_language(spark, input_dir, output).collect()
    )
    assert [row.total for row in actual] == [1, 0, 0, None, None, None]
    assert [
        row.doc_id for row in read_table(spark, output, "stored_docs").collect()
    ] == ["1"]
    assert [
        row.doc_id for row in writes.replay_all_changes(spark, input_dir).collect()
    ] == ["1"]


def test_delete_by_query_rejects_unsupported_range_options(spark, given, output):
    bodies = [
        {"query": {"range": {"price": options}}}
        for options in ({"boost": 2}, {"slop": 0}, {"from": 5})
    ]
    outcomes_df = writes.delete_by_query(
        spark,
        given(stored_docs=[RED], purge_requests=calls("purge_id", bodies)),
        output,
    )
    assert (
        not outcomes_df.first().deleted
        and read_table(spark, output, "refused").count() == 3
    )


def test_common_raw_queries_return_expected_hits(spark, given, output):
    def make_body(query, **options):
        return {"query": query} | options

    cases = [
        ({"_source": ["color", "sel*"]}, "12"),
        (make_body({"term": {"color": "red"}}), "1"),
        (make_body({"match": {"_all": "RED lid"}}), "21"),
        (make_body({"multi_match": {"query": "iron", "fields": ["tit*"]}}), "2"),
        (make_body({"match": {"title": {"query": "ketlte", "fuzziness": 1}}}), "12"),
        (
            make_body(
                {
                    "match": {
                        "title": {
                            "query": "ketlte",
                            "fuzziness": 1,
                            "fuzzy_transpositions": False,
                        }
                    }
                }
            ),
            "",
        ),
        (make_body({"fuzzy": {"title": {"value": "settle", "prefix_length": 1}}}), ""),
        (
            make_body(
                {
                    "match": {
                        "title": {
                            "query": "kettle lid oak",
                            "minimum_should_match": "2",
                        }
                    }
                }
            ),
            "2",
        ),
        (
            make_body(
                {"query_string": {"query": "copper kettle", "default_operator": "AND"}}
            ),
            "1",
        ),
        (make_body({"match_phrase_prefix": {"title": "kettle l"}}), "2"),
        (
            make_body(
                {"match": {"title": "kettle"}},
                post_filter={"exists": {"field": "color"}},
            ),
            "1",
        ),
        (make_body({"match": {"title": "kettle lid"}}, min_score=0.5), "2"),
    ]
    input_dir = given(
        stored_docs=[RED, MINIMAL_DOC],
        raw_requests=calls("raw_id", [body for body, _ in cases], op="search"),
    )
    actual = sorted(raw_requests.run_raw_requests(spark, input_dir, output).collect())
    assert [row.result for row in actual] == [
        [f"product/{doc_id}" for doc_id in doc_ids] for _, doc_ids in cases
    ]
    first_hit = (
        read_table(spark, output, "hits").filter("raw_id = 0 AND hit_no = 1").first()
    )
    assert json.loads(first_hit.source) == {"color": "red", "seller": {"name": "Oak"}}


def test_each_query_string_returns_total_or_error(spark, given):
    expected_totals = {
        "color:red": 1,
        "_exists_:price": 1,
        "*:*": 3,
        "nothing": 0,
        '"a b"~500': 1,
        '"a b"~499': 0,
        "(a": None,
    }
    docs = [RED, MINIMAL_DOC, {"doc_id": "3", "title": "a " + "x " * 500 + "b"}]
    input_dir = given(
        stored_docs=docs,
        field_queries=make_field_queries("query_string", "title", expected_totals),
    )
    actual = sorted(field_queries.query_string_full_grammar(spark, input_dir).collect())
    assert [(row.total, row.fault is None) for row in actual] == [
        (total, total is not None) for total in expected_totals.values()
    ]


def test_bool_query_supports_arbitrary_nesting_depth(spark, given):
    def make_nested_query(depth):
        return (
            '{"query":'
            + '{"bool":{"must_not":[' * depth
            + '{"match":{"title":"copper"}}'
            + "]}}" * depth
            + "}"
        )

    queries = [
        make_nested_query(400),
        make_nested_query(2001),
        make_nested_query(5000),
        make_nested_query(5000)[:-1],
    ]
    request_rows = [
        UNRESTRICTED_SCOPE | {"request_id": i, "raw_query": query}
        for i, query in enumerate(queries)
    ]
    input_dir = given(
        stored_docs=[RED, MINIMAL_DOC, {"doc_id": "3"}], search_requests=request_rows
    )
    validated = sorted(requests.validate_search_requests(spark, input_dir).collect())
    assert [row.verdict for row in validated] == ["ok", "ok", "ok", "bad_json"]
    assert sorted(requests.raw_bool_query_totals(spark, input_dir).collect()) == [
        (0, 1),
        (1, 2),
        (2, 1),
    ]


def test_pathological_regexps_do_not_affect_other_queries(spark, given):
    expected_totals = {
        "(a|b)*": 2,
        "(a*)*c": 0,
        ".*a.*a.*a.*c": 0,
        "kettle": 1,
        r"(a|b)*\1": None,
    }
    docs = [
        RED,
        {"doc_id": "2", "title": "ab" * 10_000},
        {"doc_id": "3", "title": "a" * 60},
    ]
    result_df = field_queries.batch_regexp_search(
        spark,
        given(
            stored_docs=docs,
            field_queries=make_field_queries("regexp", "title", expected_totals),
        ),
    )
    assert [row.total for row in sorted(result_df.collect())] == list(
        expected_totals.values()
    )


def test_highlighting_covers_entire_field(spark, given):
    body = ("abab " + "word " * 19) * 20 + "ab" * 10_000
    clause = {"field_name": "body", "field_value": "(a|b)+", "query_type": "regexp"}
    request = UNRESTRICTED_SCOPE | {
        "request_id": 1,
        "must": [clause],
        "highlight": {"enabled": True, "field_name": "body"},
    }
    hits_df = requests.serve_search_requests(
        spark, given(stored_docs=[RED | {"body": body}], search_requests=[request])
    )
    assert (
        hits_df.first().marked
        == ("<b>abab</b> " + "word " * 19) * 20 + f"<b>{'ab' * 10_000}</b>"
    )


def test_bulk_save_rejects_trailing_garbage_and_accepts_long_ids(spark, given):
    payloads = [
        '{"id":1,"title":"new"},{}] junk',
        f'{{"id":{"7" * 40}}}',
        '{"id":1e40}',
        f'{{"id":{"7" * 40}.0}}',
    ]
    lines = [{"line_id": i, "payload": payload} for i, payload in enumerate(payloads)]
    saved_df = writes.bulk_save_documents(
        spark, given(stored_docs=[RED], bulk_docs=lines)
    )
    assert sorted(saved_df.select("doc_id", "title").collect()) == [
        ("1", "Copper kettle"),
        ("7" * 40, None),
    ]


def test_each_collection_is_written_with_its_own_mapping(spark, given, output):
    commands = [
        {
            "command_id": i,
            "op": "create",
            "index_name": name,
            "mappings": json.dumps({"properties": {"price": {"type": field_type}}}),
        }
        for i, (name, field_type) in enumerate(
            [("shop", "double"), ("blog", "keyword"), ("old", "text")]
        )
    ]
    lines = [
        {
            "line_id": i,
            "index_name": name,
            "payload": json.dumps({"id": 1, "price": price, "note": [0.10]}),
        }
        for i, (name, price) in enumerate(
            [("shop", "012.5"), ("shop", "abc"), ("blog", 7), ("old", 1)], 10
        )
    ]
    commands.append({"command_id": 20, "op": "delete", "index_name": "old"})
    input_dir = given(
        index_commands=commands,
        bulk_docs=lines,
        stored_docs=[],
        doc_writes=[],
        purge_requests=[],
    )

    outcomes = sorted(schemas.load_under_mappings(spark, input_dir, output).collect())
    assert outcomes == [
        (10, "loaded", None),
        (11, "bad_field", "price"),
        (12, "loaded", None),
        (13, "loaded", None),
    ]
    assert dict(
        read_table(spark, output, "documents").select("index_name", "source").collect()
    ) == {
        "shop": '{"id":1,"price":12.5,"note":[0.1]}',
        "blog": '{"id":1,"price":"7","note":[0.1]}',
    }
    assert (
        writes.replay_all_changes(spark, input_dir, output)
        .filter("index_name = 'shop'")
        .first()
        .price
        == 12.5
    )
    assert read_table(spark, output, "set_aside").collect() == [
        ("bulk_docs", 11, "bad_field: price")
    ]


def test_approx_top_hits_remain_accurate_for_long_titles(spark, given):
    rng = random.Random(1)
    words = [f"w{i}" for i in range(400)]
    docs = [
        {"doc_id": str(i), "title": " ".join(rng.sample(words, (20, 70)[i % 2]))}
        for i in range(1500)
    ]
    searches = [
        {"search_id": i, "search_text": " ".join(rng.sample(words, 2 + i % 4))}
        for i in range(60)
    ]
    input_dir = given(stored_docs=docs, text_searches=searches)
    assert_job_result(
        "approx_top_hits",
        statistics.approx_top_hits(spark, input_dir).toArrow().to_pylist(),
        Tables(input_dir),
    )
