"""Brute-force reference implementations that run logged searches sequentially."""

from __future__ import annotations

from contextlib import suppress

import regex

from shelfscan.errors import RequestError
from shelfscan.plans.query import MATCH_ALL, MATCH_NONE, Group, Leaf
from tests.brute_force.common import (
    TOKEN,
    address,
    get_path,
    group_by,
    parse_json_object,
    iter_scalars,
    tokens,
)
from tests.brute_force.matching import (
    KEYWORD_FIELDS,
    TEXT_FIELDS,
    TYPED_FIELDS,
    Corpus,
    sort_hits,
    find_highlight_positions,
    unit_test,
    apply_highlight_tags,
)
from tests.brute_force.reading import (
    build_range_leaf,
    build_clause_query,
    expand_field,
    raw_query,
)

CLAUSE_LISTS = ("must", "should", "must_not")
WORDS = ("title", "body")
STRING_FIELDS = (*WORDS, "code", "status", "tags")
BY_SCORE = [("_score", True)]


def undeclared_field_search(tables):
    predicates = {
        ("color",): lambda value: isinstance(value, str) and "red" in tokens(value),
        ("weight",): lambda value: type(value) in (int, float) and 2 < value < 10,
        ("box", "inner", "padded"): lambda value: value is True,
        ("variants", "left"): lambda value: type(value) in (int, float) and value == 0,
    }
    for doc_key, document in tables.store().items():
        for search_no, (target_path, predicate) in enumerate(predicates.items(), 1):
            if any(
                path == target_path and predicate(value)
                for path, value in iter_scalars(parse_json_object(document["extra"]))
            ):
                yield search_no, *doc_key


def highlight_phrase(tables):
    query = Group(
        must=[Leaf("match_phrase", "body", "free shipping")],
        should=[Leaf("term", "body", "café")],
    )
    for hit in Corpus(tables.rows("stored_docs")).hits(query):
        positions = find_highlight_positions(hit["body"], query, "body")
        yield *address(hit), apply_highlight_tags(
            hit["body"], positions, '<em class="$1">', "</em>"
        ), len(positions)


def relax_searches(tables):
    collections = Corpus(tables.rows("stored_docs")).collections
    for search in tables.calls("text_searches"):
        titles = [
            set(tokens(document["title"]))
            for document in collections[search["index_name"]]
        ]
        terms, dropped_count = list(dict.fromkeys(tokens(search["search_text"]))), 0
        doc_freqs = {term: sum(term in title for title in titles) for term in terms}
        while terms and not any(title.issuperset(terms) for title in titles):
            terms.remove(min(reversed(terms), key=doc_freqs.get))
            dropped_count += 1
        yield search["search_id"], dropped_count, " ".join(terms), sum(
            title.issuperset(terms) for title in titles if terms
        )


def _run_field_queries(tables, query_type, fields):
    corpus = Corpus(tables.rows("stored_docs"))
    for query in tables.calls("field_queries"):
        if query["query_type"] == query_type:
            value, result = query["field_value"], (None, None)
            with suppress(RequestError):
                if query["field_name"] in fields:
                    leaf = build_clause_query(
                        query_type,
                        query["field_name"],
                        value if query_type == "regexp" else (value or "").lower(),
                    )
                    hits = corpus.hits(leaf, [query["index_name"]])
                    result = len(hits), [
                        "/".join(address(hit)[1:]) for hit in hits[:10]
                    ]
            yield query["query_id"], *result


def batch_term_search(tables):
    return _run_field_queries(
        tables,
        "term",
        (*STRING_FIELDS, "seller.city", "price", "stock", "ratings", "active"),
    )


def batch_regexp_search(tables):
    return _run_field_queries(tables, "regexp", STRING_FIELDS)


def batch_range_search(tables):
    return _run_field_queries(
        tables, "range", ("price", "stock", "ratings", "published_at")
    )


def _get_query_strings(tables):
    queries = tables.calls("field_queries")
    return [
        (query, (query["field_value"] or "").lower())
        for query in queries
        if query["query_type"] == "query_string"
    ]


def batch_fuzzy_search(tables):
    corpus = Corpus(tables.rows("stored_docs"))
    for query, text in _get_query_strings(tables):
        if (
            query["field_name"] in WORDS
            and text[-2:] in ("~1", "~2")
            and TOKEN.fullmatch(text[:-2])
        ):
            leaf = Leaf("fuzzy", query["field_name"], text[:-2], slack=int(text[-1]))
            hits = corpus.hits(leaf, [query["index_name"]])
            variants = {
                token
                for hit in hits
                for token in tokens(hit[leaf.field])
                if unit_test(leaf)(token)
            }
            yield query["query_id"], len(hits), len(variants)


def _parse_simple_query_string(text, default_field):
    clauses = {name: [] for name in CLAUSE_LISTS}
    for item in regex.findall(r'(?:"[^"]*"|[^ ])+', text):
        sign, field, value = regex.fullmatch(
            r"(?s)([+-]?)(?:(title|body):)?(.*)", item
        ).groups()
        is_phrase = regex.fullmatch('"[^"]*"', value) and tokens(value)
        if not is_phrase and not TOKEN.fullmatch(regex.sub("[*?]", "a", value)):
            return None
        occur = {"+": "must", "": "should", "-": "must_not"}[sign]
        clauses[occur].append(
            Leaf(
                "match_phrase" if is_phrase else "wildcard",
                field or default_field,
                value,
            )
        )
    return Group(**clauses) if any(clauses.values()) else MATCH_NONE


def batch_query_string_search(tables):
    corpus = Corpus(tables.rows("stored_docs"))
    for query, text in _get_query_strings(tables):
        group = (
            _parse_simple_query_string(text, query["field_name"])
            if query["field_name"] in WORDS
            else None
        )
        yield query["query_id"], group and len(
            corpus.hits(group, [query["index_name"]])
        )


def _rank_query_strings(tables, queries):
    corpus = Corpus(tables.rows("stored_docs"))
    for query in queries:
        result = True, None, None, None
        with suppress(RequestError):
            parsed_query = build_clause_query(
                "query_string",
                query["field_name"],
                (query["field_value"] or "").lower(),
            )
            hits = sort_hits(corpus.hits(parsed_query, [query["index_name"]]), BY_SCORE)
            result = (
                False,
                len(hits),
                ["/".join(address(hit)[1:]) for hit in hits[:10]],
                [hit["score"] for hit in hits[:10]],
            )
        yield query["query_id"], *result


def query_string_full_grammar(tables):
    return _rank_query_strings(
        tables, [query for query, _ in _get_query_strings(tables)]
    )


def rank_expert_strings(tables):
    return _rank_query_strings(tables, tables.calls("search_strings"))


def _resolve_clauses(request):
    """Return each clause as an (occur, clause number, field, query type, value) tuple."""
    clauses = []
    for occur in CLAUSE_LISTS:
        value = request["search_value"]
        for clause_no, clause in enumerate(request[occur] or (), 1):
            field, query_type, clause_value = (
                get_path(clause, name)
                for name in ("field_name", "query_type", "field_value")
            )
            value = value if clause_value is None else clause_value
            clauses.append(
                (
                    occur,
                    clause_no,
                    field,
                    query_type,
                    value if query_type == "regexp" else (value or "").lower(),
                )
            )
    return (
        [("must", 1, None, "match_all", None)]
        if any(clause[3] == "match_all" for clause in clauses)
        else clauses
    )


def _build_clause_group(request):
    clauses = _resolve_clauses(request)
    return Group(
        **{
            name: [
                build_clause_query(kind, field, value)
                for occur, _, field, kind, value in clauses
                if occur == name
            ]
            for name in CLAUSE_LISTS
        }
    )


def _validate_request(request):
    if request["raw_query"] is not None:
        return "bad_json" if parse_json_object(request["raw_query"]) is None else "ok"
    supported_kinds = (
        "term",
        "prefix",
        "query_string",
        "match",
        "match_phrase",
        "multi_match",
        "wildcard",
        "regexp",
        "range",
    )
    clauses = [clause[2:] for clause in _resolve_clauses(request)]
    checks = {
        "no_fields": not clauses,
        "ok": clauses == [(None, "match_all", None)],
        "bad_type": any(kind not in supported_kinds for _, kind, _ in clauses),
        "no_field_name": any(field is None for field, _, _ in clauses),
        "bad_multi_match": any(
            kind == "multi_match" and (field or "").find(",") < 1
            for field, kind, _ in clauses
        ),
        "bad_range": any(
            kind == "range" and not all(f"{value}#".split("#")[:2])
            for _, kind, value in clauses
        ),
        "null_regexp": any(
            kind == "regexp" and value is None for _, kind, value in clauses
        ),
    }
    return next((status for status, applies in checks.items() if applies), "ok")


def validate_search_requests(tables):
    for request in tables.calls("search_requests"):
        yield request["request_id"], _validate_request(request), sum(
            len(request[name] or ()) for name in CLAUSE_LISTS
        )


def resolve_request_clauses(tables):
    for request in tables.calls("search_requests"):
        yield from (
            (request["request_id"], *clause)
            for clause in _resolve_clauses(request)
            if request["raw_query"] is None
        )


def _run_structured_requests(tables, is_supported):
    """Yield (request, hits) for each structured request whose clauses all have a supported type and field."""
    corpus = Corpus(tables.rows("stored_docs"))
    for request in tables.calls("search_requests"):
        clauses = _resolve_clauses(request)
        if (
            request["raw_query"] is None
            and clauses
            and all(is_supported(kind, field) for _, _, field, kind, _ in clauses)
        ):
            with suppress(RequestError):
                yield request, corpus.hits(
                    _build_clause_group(request),
                    request["index_names"],
                    request["index_types"],
                )


def _get_sort_keys(request):
    entries = [
        entry
        for entry in request["sort_by"] or ()
        if get_path(entry, "field_name") is not None
    ]
    return [(entry["field_name"], entry["direction"] == "desc") for entry in entries]


def _paginate(request, hits, skip=None, size=None):
    """Return the requested page as (1-based position, hit) pairs."""
    skip = skip or 0
    size = 10 if size is None else size
    if get_path(request, "paging.enabled"):
        size = max(request["paging"]["page_size"] or 0, 0) or 20
        skip = (max(request["paging"]["page_num"] or 1, 1) - 1) * size
    return list(enumerate(hits, 1))[skip : skip + size]


def _get_highlight_tags(request):
    custom_tags = get_path(request, "highlight.pre_tag"), get_path(
        request, "highlight.post_tag"
    )
    return [
        default if tag is None else tag
        for tag, default in zip(custom_tags, ("<b>", "</b>"))
    ]


def request_hit_totals(tables):
    def is_supported(kind, field):
        non_text_clauses = (
            ("term", "status"),
            ("term", "tags"),
            ("range", "price"),
            ("match_all", None),
        )
        return (
            kind in ("term", "prefix", "match", "match_phrase") and field in WORDS
        ) or (kind, field) in non_text_clauses

    return (
        (request["request_id"], len(hits))
        for request, hits in _run_structured_requests(tables, is_supported)
    )


def request_top_hits(tables):
    for request, hits in _run_structured_requests(
        tables, lambda kind, field: kind == "match" and field in WORDS
    ):
        for hit_no, hit in enumerate(sort_hits(hits, BY_SCORE)[:10], 1):
            yield request["request_id"], hit_no, *address(hit), hit["score"]


def request_highlights(tables):
    for request, hits in _run_structured_requests(
        tables,
        lambda kind, field: kind in ("term", "prefix", "match") and field in WORDS,
    ):
        field = get_path(request, "highlight.field_name")
        for hit in hits[:10] if get_path(request, "highlight.enabled") else ():
            text = hit[field] if field in WORDS else None
            highlighted = text and apply_highlight_tags(
                text,
                find_highlight_positions(text, _build_clause_group(request), field),
                *_get_highlight_tags(request),
            )
            yield request["request_id"], *address(hit), highlighted


def request_sorted_pages(tables):
    for request, hits in _run_structured_requests(
        tables, lambda kind, _: kind == "match_all"
    ):
        sort_keys = [
            entry
            for entry in _get_sort_keys(request)
            if entry[0]
            in ("price", "stock", "published_at", "status", "code", "ratings")
        ]
        for hit_no, hit in _paginate(request, sort_hits(hits, sort_keys)):
            yield request["request_id"], hit_no, *address(hit), len(hits)


def _parse_short_form_query(query_dsl, kinds):
    """Parse a raw query DSL object, accepting only the short form of the given query kinds."""
    match (
        list(query_dsl.items())
        if isinstance(query_dsl, dict) and query_dsl.keys() <= set(kinds)
        else None
    ):
        case [("match_all", body)] if body == {}:
            return MATCH_ALL
        case [("bool", dict(clauses_by_occur))]:
            return Group(
                **{
                    occur: [
                        _parse_short_form_query(clause, kinds) for clause in clauses
                    ]
                    for occur, clauses in clauses_by_occur.items()
                }
            )
        case [(kind, dict(body))] if len(body) == 1:
            match kind, *next(iter(body.items())):
                case ("term", "status" | "code" | "tags" as field, str(value)) | (
                    "match",
                    "title" | "body" as field,
                    str(value),
                ):
                    return Leaf(kind, field, value)
                case "range", "price" | "stock" as field, dict(bounds):
                    return Group(
                        must=[
                            expand_field(build_range_leaf(operator, value), field)
                            for operator, value in bounds.items()
                        ]
                    )
    raise RequestError(query_dsl)


def _run_short_form_queries(tables, kinds):
    corpus = Corpus(tables.rows("stored_docs"))
    for request in tables.calls("search_requests"):
        with suppress(RequestError):
            body = parse_json_object(request["raw_query"])
            yield request, body, corpus.hits(
                _parse_short_form_query(get_path(body, "query"), kinds),
                request["index_names"],
                request["index_types"],
            )


def raw_bool_query_totals(tables):
    for request, _, hits in _run_short_form_queries(
        tables, ("match_all", "term", "range", "match", "bool")
    ):
        yield request["request_id"], len(hits)


def raw_query_search(tables):
    for request, body, hits in _run_short_form_queries(
        tables, ("match_all", "term", "range")
    ):
        sort_keys = _get_sort_keys(request) or [
            (field, direction == "desc")
            for entry in body.get("sort", ())
            for field, direction in entry.items()
        ]
        if all(field in ("price", "stock", "published_at") for field, _ in sort_keys):
            for hit_no, hit in _paginate(
                request, sort_hits(hits, sort_keys), body.get("from"), body.get("size")
            ):
                yield request["request_id"], hit_no, *address(hit), len(hits)


def delete_by_query(tables):
    corpus = Corpus(tables.rows("stored_docs"))
    first_purge_ids = {}
    for purge in tables.calls("purge_requests"):
        with suppress(RequestError):
            query = _parse_short_form_query(
                get_path(parse_json_object(purge["raw_query"]), "query"),
                ("match_all", "term", "range", "match"),
            )
            for hit in corpus.hits(query, [purge["index_name"]], [purge["index_type"]]):
                first_purge_ids.setdefault(address(hit), purge["purge_id"])
    return (
        (*doc_key, doc_key in first_purge_ids, first_purge_ids.get(doc_key))
        for doc_key in tables.store()
    )


def raw_hits(corpus, body, index_names, index_types):
    """Return all hits for a parsed raw request body, ordered by document key."""
    if body is None:
        raise RequestError("not a JSON object")
    query, post_filter = (
        raw_query(body.get(part, {"match_all": {}}))
        for part in ("query", "post_filter")
    )
    hits = corpus.hits(
        Group(must=[query], filter=[post_filter]), index_names, index_types
    )
    return [
        hit for hit in hits if round(hit["score"], 6) >= float(body.get("min_score", 0))
    ]


def raw_page(body, hits, request=None):
    """Sort and paginate hits for a raw body. The request's sort and paging take precedence when set."""
    entries = [
        entry if isinstance(entry, dict) else {entry: "desc" * (entry == "_score")}
        for entry in body.get("sort", ())
    ]
    body_sort_keys = [
        (field, "desc" in (spec, get_path(spec, "order")))
        for entry in entries
        for field, spec in entry.items()
    ]
    sort_keys = (request and _get_sort_keys(request)) or body_sort_keys or BY_SCORE
    if not all(
        field in (*KEYWORD_FIELDS, *TYPED_FIELDS, "_score") for field, _ in sort_keys
    ):
        raise RequestError(sort_keys)
    return _paginate(
        request, sort_hits(hits, sort_keys), body.get("from"), body.get("size")
    )


def _run_requests(tables, predicate, table_name="search_requests"):
    """Yield (request, query, total, page) per matching request; the last three are None if it is rejected."""
    corpus = Corpus(tables.rows("stored_docs"))
    for request in filter(predicate, tables.calls(table_name)):
        result = (None, None, None)
        scope = (request["index_names"], request["index_types"])
        with suppress(RequestError):
            is_raw = request["raw_query"] is not None
            body, query = (
                (parse_json_object(request["raw_query"]), MATCH_ALL)
                if is_raw
                else ({}, _build_clause_group(request))
            )
            if _validate_request(request) == "ok":
                hits = (
                    raw_hits(corpus, body, *scope)
                    if is_raw
                    else corpus.hits(query, *scope)
                )
                result = query, len(hits), raw_page(body, hits, request)
        yield request, *result


def _is_highlighted(request):
    return get_path(request, "highlight.enabled") and request["raw_query"] is None


def _passages(request, query, hit):
    """Return the number of highlight fragments selected for a hit and their concatenated text."""
    field = get_path(request, "highlight.field_name")
    text = (
        get_path(hit, field)
        if _is_highlighted(request) and field in TEXT_FIELDS
        else None
    )
    if text is None:
        return 0, None
    token_matches = list(TOKEN.finditer(text))
    positions = find_highlight_positions(text, query, field)
    boundaries = [0, *(token.end() for token in token_matches[15:-1:16]), len(text)]
    scored_fragments = []
    for fragment_no, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
        fragment_positions = [pos for pos in positions if pos // 16 == fragment_no]
        if fragment_positions:
            fragment = apply_highlight_tags(
                text[start:end],
                {pos % 16 for pos in fragment_positions},
                *_get_highlight_tags(request),
            )
            scored_fragments.append(
                (
                    -len({token_matches[pos][0].lower() for pos in fragment_positions}),
                    -len(fragment_positions),
                    fragment_no,
                    fragment,
                )
            )
    top_fragments = sorted(entry[2:] for entry in sorted(scored_fragments)[:5])
    return (
        len(top_fragments),
        "".join(fragment for _, fragment in top_fragments) or text,
    )


def highlight_fragments(tables):
    for request, query, _, page in _run_requests(tables, _is_highlighted):
        for hit_no, hit in page or ():
            field = request["highlight"]["field_name"]
            yield request["request_id"], hit_no, *address(hit), field, *_passages(
                request, query, hit
            )


def _highlight_hit(request, query, hit):
    field = get_path(request, "highlight.field_name")
    text = (
        get_path(hit, field)
        if _is_highlighted(request) and field in TEXT_FIELDS
        else None
    )
    return text and apply_highlight_tags(
        text,
        find_highlight_positions(text, query, field),
        *_get_highlight_tags(request),
    )


def _page_count(request, total):
    size = max(get_path(request, "paging.page_size") or 0, 0) or 20
    return (
        -(-total // size)
        if total is not None and get_path(request, "paging.enabled")
        else None
    )


def composite_responses(tables):
    """Yield (call ID, response): None on failure, else paging totals and each section's hit titles and bodies."""

    def render_hits(request, query, _, page):
        highlighted_hits = (
            (
                hit | {get_path(request, "highlight.field_name"): text}
                if (text := _highlight_hit(request, query, hit))
                else hit
            )
            for _, hit in page
        )
        return [(hit["title"], hit["body"]) for hit in highlighted_hits]

    for call_id, results in group_by(
        _run_requests(tables, bool, "composite_requests"),
        lambda result: result[0]["call_id"],
    ).items():
        (request, _, total, _), response = results[0], None
        if all(query for _, query, _, _ in results):
            response = {"data": render_hits(*results[0])} | {
                "data_att": render_hits(*last) for last in results[1:][-1:]
            }
            response |= (
                {"page": (total, _page_count(request, total))}
                if get_path(request, "paging.enabled")
                else {}
            )
        yield call_id, response


def serve_search_requests(tables):
    for request, query, total, page in _run_requests(tables, lambda _: True):
        summary = (
            request["request_id"],
            query is None,
            total,
            _page_count(request, total),
        )
        for hit_no, hit in page or ():
            yield *summary, hit_no, *address(hit), hit["score"], _highlight_hit(
                request, query, hit
            )
        if not page:
            yield *summary, *[None] * 6


def raw_query_full_language(tables):
    for request, query, total, page in _run_requests(
        tables, lambda request: request["raw_query"] is not None
    ):
        yield "search", request["request_id"], query is None, total, query and [
            "/".join(address(hit)) for _, hit in page
        ]
    corpus = Corpus(tables.rows("stored_docs"))
    deleted_keys = set()
    for purge in tables.calls("purge_requests"):
        total = None
        with suppress(RequestError):
            query = raw_query(get_path(parse_json_object(purge["raw_query"]), "query"))
            matched_keys = set(
                map(
                    address,
                    corpus.hits(query, [purge["index_name"]], [purge["index_type"]]),
                )
            )
            total = len(matched_keys - deleted_keys)
            deleted_keys |= matched_keys
        yield "purge", purge["purge_id"], total is None, total, None
