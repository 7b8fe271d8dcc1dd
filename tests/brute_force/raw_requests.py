"""Reference implementations that replay the raw request log from its JSON bodies, one call and document at a time."""

from __future__ import annotations

import json
from contextlib import suppress

import regex

from shelfscan.errors import RequestError
from shelfscan.schema import CONTENT_SCHEMA
from tests.brute_force.common import (
    address,
    group_by,
    parse_json_object,
    iter_scalars,
    tokens,
)
from tests.brute_force.matching import TEXT_FIELDS, Corpus, distance
from tests.brute_force.reading import raw_query
from tests.brute_force.searches import raw_hits, raw_page

KEYWORD_FIELDS = ("_id", "_type", "_index", "code", "status", "tags", "seller.city")
COMPARISONS = {"gt": (1,), "gte": (0, 1), "lt": (-1,), "lte": (-1, 0)}


def _iter_raw_calls(tables, op=None):
    """Yield each call with its parsed body and the documents in its scope, ordered by document key."""
    collections = group_by(
        sorted(tables.rows("stored_docs"), key=address),
        lambda document: document["index_name"],
    )
    for call in tables.calls("raw_requests"):
        if op in (None, call["op"]):
            scoped_docs = [
                doc
                for doc in collections[call["index_name"]]
                if call["index_type"] in (None, doc["index_type"])
            ]
            yield call, parse_json_object(call["raw_query"]), scoped_docs


def _as_json(document):
    published_at = document["published_at"] and document["published_at"].isoformat(
        timespec="seconds"
    )
    declared_fields = {name: document[name] for name in CONTENT_SCHEMA.names} | {
        "published_at": published_at
    }
    return (parse_json_object(document["extra"]) or {}) | declared_fields


def _entries(value):
    return list(value.items()) if isinstance(value, dict) else None


def _format_document_keys(documents):
    return ["/".join(address(document)[1:]) for document in documents]


def _is_number(value):
    return type(value) in (int, float)


def _typed_filter(query):
    """Compile a query into a predicate over a document's (path, value) pairs."""
    ((kind, body),) = (
        _entries(query) if len(_entries(query) or ()) == 1 else [(None, None)]
    )
    match kind, _entries(body):
        case "bool", list(clause_groups) if all(
            name in ("must", "must_not") and type(clauses) is list
            for name, clauses in clause_groups
        ):
            predicates = [
                (name == "must", _typed_filter(clause))
                for name, clauses in clause_groups
                for clause in clauses
            ]
            return lambda pairs: all(
                predicate(pairs) == expected for expected, predicate in predicates
            )
        case "exists", [("field", str(field))]:
            return lambda pairs: any(
                f"{path}.".startswith(f"{field}.") for path, _ in pairs
            )
        case "term", [(field, str(term))] if field not in KEYWORD_FIELDS:
            return lambda pairs: any(
                path == field and type(scalar) is str and term in tokens(scalar)
                for path, scalar in pairs
            )
        case "term", [(field, str() | int() | float() as value)]:
            return lambda pairs: any(
                (path, scalar, _is_number(scalar)) == (field, value, _is_number(value))
                for path, scalar in pairs
            )
        case "range", [
            (field, dict(bounds))
        ] if bounds.keys() <= COMPARISONS.keys() and all(
            map(_is_number, bounds.values())
        ):
            return lambda pairs: any(
                all(
                    (scalar > bound) - (scalar < bound) in COMPARISONS[operator]
                    for operator, bound in bounds.items()
                )
                for path, scalar in pairs
                if path == field and _is_number(scalar)
            )
    raise RequestError(query)


def any_field_search_and_purge(tables):
    def flatten_document(document):
        content = _as_json(document) | dict(
            zip(("_index", "_type", "_id"), address(document))
        )
        return [(".".join(path), value) for path, value in iter_scalars(content)]

    deleted_keys = set()
    flattened_docs = {
        key: flatten_document(document) for key, document in tables.store().items()
    }
    for call, body, scoped_docs in _iter_raw_calls(tables):
        with suppress(RequestError):
            predicate = _typed_filter(
                body["query"] if list(body or ()) == ["query"] else None
            )
            matched_keys = {
                key
                for key in map(address, scoped_docs)
                if predicate(flattened_docs[key])
            }
            yield call["raw_id"], len(matched_keys), (
                len(matched_keys - deleted_keys) if call["op"] == "purge" else None
            )
            deleted_keys |= matched_keys if call["op"] == "purge" else set()


def _meets_minimum_should_match(words, field_terms, options):
    def has_match(word):
        max_edits = options.get("fuzziness", 0)
        max_edits = (
            (0 if len(word) <= 2 else 1 if len(word) <= 5 else 2)
            if max_edits == "AUTO"
            else int(max_edits)
        )
        candidates = (
            term for term in set(field_terms) if abs(len(term) - len(word)) <= max_edits
        )
        return any(
            distance(word, term, options.get("fuzzy_transpositions", True)) <= max_edits
            for term in candidates
        )

    threshold = (
        "100%"
        if options.get("operator", "").lower() == "and"
        else str(options.get("minimum_should_match", 1))
    )
    return sum(map(has_match, words)) >= max(
        1,
        len(words) * int(threshold[:-1]) // 100 if "%" in threshold else int(threshold),
    )


def raw_match_options(tables):
    supported_options = {
        "query",
        "operator",
        "minimum_should_match",
        "fuzziness",
        "fuzzy_transpositions",
    }
    for call, body, scoped_docs in _iter_raw_calls(tables, "search"):
        match [
            (kind, _entries(query_body))
            for kind, query_body in _entries((body or {}).get("query")) or ()
        ]:
            case [
                (
                    "match" | "match_phrase_prefix" as kind,
                    [("title" | "body" as field, {"query": str()} as options)],
                )
            ]:
                words = tokens(options["query"])
                if kind == "match":
                    hits = [
                        doc
                        for doc in scoped_docs
                        if _meets_minimum_should_match(
                            words, tokens(doc[field]), options
                        )
                    ]
                else:
                    hits = [
                        doc
                        for doc in scoped_docs
                        if words
                        and f" {' '.join(words)}" in f" {' '.join(tokens(doc[field]))}"
                    ]
                if len(body) == 1 and options.keys() <= supported_options:
                    yield call["raw_id"], len(hits), _format_document_keys(hits[:10])


def raw_tuned_ranking(tables):
    allowed_path_pattern = regex.compile(
        r"from|size|min_score|post_filter\.term\.(status|tags)|query\.multi_match\.(query|fields|tie_breaker)"
    )
    corpus = Corpus(tables.rows("stored_docs"))
    for call, body, _ in _iter_raw_calls(tables, "search"):
        fields = [
            value.split("^")[0]
            for path, value in iter_scalars(body)
            if path[-1] == "fields"
        ]
        if (
            fields
            and set(fields) <= set(TEXT_FIELDS)
            and all(
                allowed_path_pattern.fullmatch(".".join(path))
                for path, _ in iter_scalars(body)
            )
        ):
            hits = raw_hits(corpus, body, *_scope(call))
            for hit_no, hit in raw_page(body, hits) if "_source" not in body else ():
                yield call["raw_id"], hit_no, *address(hit)[1:], hit["score"], len(hits)


def _scope(call):
    return [call["index_name"]], [call["index_type"]] * (call["index_type"] is not None)


def get_filtered_sources(tables):
    """Yield each returned document's (path, value) pairs after applying the request's ``_source`` filter."""

    def matches_any_pattern(patterns, path):
        prefixes = [".".join(path[:length]) for length in range(1, len(path) + 1)]
        return any(
            regex.fullmatch(".*".join(map(regex.escape, pattern.split("*"))), prefix)
            for pattern in patterns
            for prefix in prefixes
        )

    for call, body, scoped_docs in _iter_raw_calls(tables, "search"):
        if body and "_source" in body and body.keys() <= {"_source", "size", "query"}:
            source_filter = {"true": {}, "false": {"excludes": ["*"]}}.get(
                json.dumps(body["_source"]), body["_source"]
            )
            source_filter = (
                source_filter
                if isinstance(source_filter, dict)
                else {
                    "includes": (
                        [source_filter]
                        if isinstance(source_filter, str)
                        else source_filter
                    )
                }
            )
            for doc in (
                scoped_docs[: body.get("size", 10)]
                if body.get("query") in (None, {"match_all": {}})
                else ()
            ):
                filtered_pairs = [
                    (".".join(path), value)
                    for path, value in iter_scalars(_as_json(doc))
                    if matches_any_pattern(source_filter.get("includes") or ["*"], path)
                    and not matches_any_pattern(source_filter.get("excludes", ()), path)
                ]
                yield call["raw_id"], *address(doc)[1:], filtered_pairs


def run_raw_requests(tables):
    corpus = Corpus(tables.rows("stored_docs"))
    deleted_keys = set()
    for call, body, _ in _iter_raw_calls(tables):
        response = True, None, None, None
        with suppress(RequestError):
            if call["op"] == "search":
                hits = raw_hits(corpus, body, *_scope(call))
                response = (
                    False,
                    len(hits),
                    _format_document_keys(hit for _, hit in raw_page(body, hits)),
                    None,
                )
            elif not regex.search(
                r'"_all"|"fields": \[[^\]]*\*|"min_score"', json.dumps(body)
            ):
                matched_keys = set(
                    map(
                        address,
                        corpus.hits(
                            raw_query((body or {}).get("query")), *_scope(call)
                        ),
                    )
                )
                response, deleted_keys = (
                    False,
                    None,
                    None,
                    len(matched_keys - deleted_keys),
                ), deleted_keys | matched_keys
        yield call["raw_id"], *response
