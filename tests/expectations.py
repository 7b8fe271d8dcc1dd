"""Validate job results against reference SQL, a brute-force model, or job-specific invariants."""

from __future__ import annotations

import json
import math
from collections import Counter
from contextlib import suppress
from itertools import combinations
from pathlib import Path

import duckdb
import pytest

from shelfscan.cli import JOBS
from shelfscan.errors import RequestError
from shelfscan.jobs import get_sql_statements
from shelfscan.plans.query import MATCH_ALL, Leaf
from shelfscan.schema import CONTENT_SCHEMA
from tests.brute_force import raw_requests, searches, writes
from tests.brute_force.common import (
    address,
    get_path,
    group_by,
    parse_json_object,
    iter_scalars,
    string,
    tokens,
)
from tests.brute_force.matching import Corpus
from tests.brute_force.reading import raw_query
from tests.support import assert_same_rows

REFERENCE_SQL = get_sql_statements()
REFERENCE_MODELS = {
    name: model
    for module in (searches, raw_requests, writes)
    for name, model in vars(module).items()
    if name in JOBS
}


def _assert_matches_reference_sql(job, rows, tables):
    with duckdb.connect() as connection:
        for table_path in Path(tables.folder).glob("*.parquet"):
            connection.read_parquet(str(table_path)).create_view(table_path.stem)
        expected = connection.sql(REFERENCE_SQL[job])
        assert_same_rows((row.values() for row in rows), expected.fetchall())
        assert all(list(row) == expected.columns for row in rows[:1])


def _assert_matches_reference_model(job, rows, tables):
    """Compare rows with the reference model, which reports only whether ``fault`` is set."""
    actual = (
        [value is not None if name == "fault" else value for name, value in row.items()]
        for row in rows
    )
    assert_same_rows(actual, REFERENCE_MODELS[job](tables))


def _assert_analyzed_search_pages_match(rows, tables):
    _assert_matches_reference_sql("batch_match_search", rows, tables)


def _assert_missing_ids_are_generated(rows, tables):
    expected = {
        doc_key: (*doc_key, None, document["title"])
        for doc_key, document in tables.store().items()
    }
    for write in tables.calls("doc_writes"):
        if (
            write["op"] == "save"
            and (document := parse_json_object(write["payload"])) is not None
        ):
            upsert_key = (
                write["write_id"] if write["doc_id"] is None else address(write)
            )
            expected[upsert_key] = (
                *address(write),
                write["write_id"],
                string(document.get("title")),
            )
    assert_same_rows(
        ([value for name, value in row.items() if name != "doc_id"] for row in rows),
        expected.values(),
    )
    assert len(set(map(address, rows))) == len(rows)
    assert all(
        row["doc_id"] if row["given_id"] is None else row["doc_id"] == row["given_id"]
        for row in rows
    )


def _assert_exported_json_round_trips(rows, tables):
    def normalize(value):
        if isinstance(value, dict):
            return {
                name: normalize(member)
                for name, member in value.items()
                if member is not None
            }
        if isinstance(value, list):
            return list(map(normalize, value))
        return (
            int(value)
            if isinstance(value, float)
            and value.is_integer()
            and -(2**63) <= value < 2**63
            else value
        )

    expected = []
    for doc_key, document in tables.store().items():
        published_at = document["published_at"] and document["published_at"].isoformat(
            timespec="seconds"
        )
        schema_fields = {name: document[name] for name in CONTENT_SCHEMA.names} | {
            "published_at": published_at
        }
        source = normalize((parse_json_object(document["extra"]) or {}) | schema_fields)
        integer_strings = [
            str(value) if type(value) is int else None
            for value in (
                get_path(source, "price"),
                get_path(source, "seller.shipping.fee"),
            )
        ]
        expected.append(
            (
                *doc_key,
                json.dumps(source, sort_keys=True),
                sorted(source),
                *integer_strings,
            )
        )
    assert_same_rows(
        (
            (
                row | {"source": json.dumps(json.loads(row["source"]), sort_keys=True)}
            ).values()
            for row in rows
        ),
        expected,
    )


def _assert_sources_are_filtered(rows, tables):
    expected = {
        tuple(row[:3]): row[3] for row in raw_requests.get_filtered_sources(tables)
    }
    assert sorted(tuple(row.values())[:3] for row in rows) == sorted(expected)
    for *key, paths, value_count, source in (row.values() for row in rows):
        retained = expected[tuple(key)]
        assert (paths, value_count) == (
            sorted({path for path, _ in retained}),
            len(retained),
        )
        assert Counter(
            (".".join(path), value) for path, value in iter_scalars(json.loads(source))
        ) == Counter(retained)


def _assert_responses_have_sections_or_fault(rows, tables):
    def summarize(response):
        page = response.pop("page", None)
        sections = {
            name: [(hit.get("title"), hit.get("body")) for hit in hits]
            for name, hits in response.items()
        }
        return sections | (
            {"page": (page["total_num"], page["total_page"])} if page else {}
        )

    actual = [
        (
            row["call_id"],
            None if row["fault"] else summarize(json.loads(row["response"])),
        )
        for row in rows
    ]
    assert sorted(actual) == sorted(searches.composite_responses(tables))


def _assert_replay_matches_sequential_writes(rows, tables):
    store = tables.store()
    find_violation = writes.make_mapping_violation_finder(tables)

    def replay_write(call):
        generated_id = f"auto-{call['write_id']}" if call["op"] == "save" else None
        payload = parse_json_object(call["payload"])
        if not find_violation(
            call,
            call["write_id"],
            {"save": payload, "update": get_path(payload, "doc")}.get(call["op"]),
        ):
            writes.apply_write(
                store,
                call
                | {
                    "doc_id": generated_id if call["doc_id"] is None else call["doc_id"]
                },
            )

    def delete_by_query(query, call, index_types=()):
        index_docs = [
            writes.to_stored_document(key, doc)
            for key, doc in store.items()
            if key[0] == call["index_name"]
        ]
        for hit in Corpus(index_docs).hits(query, index_types=index_types):
            del store[address(hit)]

    def replay_purge(call):
        with suppress(RequestError):
            delete_by_query(
                raw_query(get_path(parse_json_object(call["raw_query"]), "query")),
                call,
                [call["index_type"]],
            )

    bulk_writes = [
        line | {"write_id": line["line_id"], "op": "save"}
        for line in writes.read_bulk_lines(tables)
        if line["doc_id"]
    ]
    calls = [
        (call["write_id"], replay_write, call)
        for call in bulk_writes + tables.calls("doc_writes")
    ]
    calls += [
        (call["purge_id"], replay_purge, call)
        for call in tables.calls("purge_requests")
    ]
    index_deletes = [
        call for call in tables.calls("index_commands") if call["op"] == "delete"
    ]
    calls += [
        (call["command_id"], lambda command: delete_by_query(MATCH_ALL, command), call)
        for call in index_deletes
    ]
    for _, handler, call in sorted(calls, key=lambda entry: entry[0]):
        handler(call)

    normalized_rows = (
        (
            row | {"doc_id": f"auto-{row['last_write_id']}"}
            if row["doc_id"].startswith("auto-")
            else row
        )
        for row in rows
    )
    assert_same_rows(
        (row.values() for row in normalized_rows),
        (writes.summarize_document(*entry) for entry in store.items()),
    )


def _assert_close_counts(estimates, exact_counts, worst):
    pairs = [(estimates[key], exact) for key, exact in exact_counts.items()]
    assert len(estimates) == len(exact_counts)
    assert all((estimate == 0) == (exact == 0) for estimate, exact in pairs)
    assert all(
        abs(estimate - exact) <= max(worst * exact, 5) for estimate, exact in pairs
    )
    assert sum(
        abs(estimate - exact) <= max(0.05 * exact, 2) for estimate, exact in pairs
    ) >= 0.95 * len(pairs)


def _assert_estimated_totals_close(rows, tables):
    bodies = enumerate(document["body"] for document in tables.rows("stored_docs"))
    postings = group_by(
        ((term, doc_idx) for doc_idx, body in bodies for term in set(tokens(body))),
        lambda pair: pair[0],
    )
    exact_counts = {
        search["search_id"]: len(
            {
                doc_idx
                for term in set(tokens(search["search_text"]))
                for _, doc_idx in postings[term]
            }
        )
        for search in tables.calls("text_searches")
    }
    assert len(rows) == len(exact_counts)
    _assert_close_counts(
        {row["search_id"]: row["estimated_total"] for row in rows},
        exact_counts,
        worst=0.25,
    )


def _assert_estimated_vocabularies_close(rows, tables):
    documents = tables.rows("stored_docs")
    groups = group_by(documents, lambda document: document["index_name"]) | {
        None: documents
    }
    terms = {
        name: [
            term
            for document in group
            for term in tokens(document["title"]) + tokens(document["body"])
        ]
        for name, group in groups.items()
    }
    assert_same_rows(
        (list(row.values())[:3] for row in rows),
        ((name, len(groups[name]), len(terms[name])) for name in groups),
    )
    estimates = {row["index_name"]: row["vocabulary"] for row in rows}
    exact_counts = {name: len(set(terms[name])) for name in groups}
    _assert_close_counts(estimates, exact_counts, worst=0.2)
    assert estimates[None] == pytest.approx(exact_counts[None], rel=0.05, abs=2)


def _assert_percentiles_within_tolerance(rows, tables):
    searches_by_index = group_by(
        (call for call in tables.calls("text_searches") if call["took_ms"] is not None),
        lambda call: call["index_name"],
    )
    assert sorted(row["index_name"] for row in rows) == sorted(searches_by_index)
    for row in rows:
        latencies = sorted(
            search["took_ms"] for search in searches_by_index[row["index_name"]]
        )
        assert (row["searches"], row["max_ms"]) == (len(latencies), latencies[-1])
        for pct in (50, 95, 99):
            min_rank = math.floor((pct - 0.5) * len(latencies) / 100)
            max_rank = math.ceil((pct + 0.5) * len(latencies) / 100)
            assert row[f"p{pct}_ms"] in latencies[max(min_rank, 1) - 1 : max_rank]


def _assert_approximate_top_hits_close(rows, tables):
    corpus = Corpus(tables.rows("stored_docs"), pooled=True)
    hits_by_search = group_by(rows, lambda row: row["search_id"])
    within_tolerance = []
    for terms, group in group_by(
        tables.calls("text_searches"), lambda search: tokens(search["search_text"])
    ).items():
        scores = {
            address(hit): hit["score"]
            for hit in corpus.hits(Leaf("match", "title", " ".join(terms)))
        }
        top_scores = sorted(scores.values(), reverse=True)[:10]
        for search in group:
            hits = sorted(
                hits_by_search[search["search_id"]], key=lambda row: row["hit_no"]
            )
            actual = [hit["score"] for hit in hits]
            assert [hit["hit_no"] for hit in hits] == list(
                range(1, len(top_scores) + 1)
            )
            assert len(set(map(address, hits))) == len(hits)
            assert (
                actual
                == sorted(actual, reverse=True)
                == pytest.approx([scores[address(hit)] for hit in hits])
            )
            within_tolerance += (
                [all(score >= 0.9 * top for score, top in zip(actual, top_scores))]
                if top_scores
                else []
            )
    assert sum(within_tolerance) >= 0.9 * len(within_tolerance)


def learned_agreement(rows, tables):
    """Validate learning-to-rank output and measure its pairwise agreement with the relevance judgments.

    Return the number of pairs with different gains (``couples``) and the agreement scores of the ``model`` and of a
    title term-overlap baseline (``words``). A correctly ordered pair scores 2 and a tie scores 1.
    """
    store = tables.store()
    searches_by_id = {
        search["search_id"]: search for search in tables.calls("text_searches")
    }
    holdout_ids = {
        search_id
        for search_id, search in searches_by_id.items()
        if search["sent_at"].isoformat() >= "2025-03-22"
    }
    judgments = [
        judgment
        for judgment in tables.rows("judgments")
        if judgment["grade"] is not None
        and judgment["search_id"] in holdout_ids
        and address(judgment) in store
    ]
    judgments_by_key = group_by(
        judgments, lambda judgment: (judgment["search_id"], *address(judgment))
    )
    gains = (
        (*key, sum(judgment["grade"] for judgment in group) / len(group))
        for key, group in judgments_by_key.items()
    )
    assert_same_rows((list(row.values())[:5] for row in rows), gains)
    assert all(math.isfinite(row["score"]) for row in rows)

    def count_title_matches(row):
        return len(
            set(tokens(searches_by_id[row["search_id"]]["search_text"]))
            & set(tokens(store[address(row)]["title"]))
        )

    agreement = Counter()
    for group in group_by(
        sorted(rows, key=lambda row: -row["gain"]), lambda row: row["search_id"]
    ).values():
        for higher, lower in combinations(group, 2):
            if higher["gain"] > lower["gain"]:
                agreement["couples"] += 1
                for name, scorer in (
                    ("model", lambda row: row["score"]),
                    ("words", count_title_matches),
                ):
                    agreement[name] += (scorer(higher) > scorer(lower)) + (
                        scorer(higher) >= scorer(lower)
                    )
    return agreement


CUSTOM_CHECKS = {
    "search_analyzed_documents": _assert_analyzed_search_pages_match,
    "save_documents": _assert_missing_ids_are_generated,
    "export_documents_json": _assert_exported_json_round_trips,
    "replay_all_changes": _assert_replay_matches_sequential_writes,
    "approx_total_hits": _assert_estimated_totals_close,
    "approx_vocabulary_size": _assert_estimated_vocabularies_close,
    "approx_search_latency": _assert_percentiles_within_tolerance,
    "approx_top_hits": _assert_approximate_top_hits_close,
    "learn_to_rank": learned_agreement,
    "raw_source_filtering": _assert_sources_are_filtered,
    "serve_composite_calls": _assert_responses_have_sections_or_fault,
}


def assert_job_result(job, rows, tables):
    """Assert that a job's output rows, given as dictionaries, are correct for the input tables."""
    if job in REFERENCE_SQL:
        _assert_matches_reference_sql(job, rows, tables)
    elif job in REFERENCE_MODELS:
        _assert_matches_reference_model(job, rows, tables)
    else:
        CUSTOM_CHECKS[job](rows, tables)
