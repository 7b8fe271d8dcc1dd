"""Parse clauses, query strings and raw JSON into queries, independently of the library's parsers.

Unmapped fields are named ``<JSON type>:<path>`` here.
"""

from __future__ import annotations

from dataclasses import replace
from fnmatch import fnmatchcase

import regex

from shelfscan.errors import RequestError
from shelfscan.plans.query import MATCH_ALL, MATCH_NONE, Group, Leaf
from tests.brute_force.common import DECIMAL, tokens
from tests.brute_force.matching import (
    KEYWORD_FIELDS,
    TEXT_FIELDS,
    TYPED_FIELDS,
    WORD_KINDS,
)

METADATA_FIELD_COLUMNS = {
    "_id": "doc_id",
    "_type": "index_type",
    "_index": "index_name",
}
CONTENT_FIELDS = [
    name
    for name in (*TEXT_FIELDS, *KEYWORD_FIELDS, *TYPED_FIELDS)
    if name not in METADATA_FIELD_COLUMNS.values()
]

_PLAIN_CHAR = r'[^\s()\[\]{}"^~:/\\]'
_ITEM = regex.compile(
    rf"""(?<lead>(?:(?:AND|OR)\s+)?(?:NOT\s+)?[+-]?)(?:(?<field>[\w.*]+):)?
    (?<body>(?<group>\((?:"[^"]*"|/[^/]*/|[^()]|(?&group))*+\)) | "[^"]*"(?:~\d+)? | /[^/]*/
        | [\[{{]\S+\ (?i:to)\ [^\s\]}}]+[\]}}] | (?![+-]){_PLAIN_CHAR}+(?:~[0-2]?)?)
    (?:\^(?<boost>\d+(?:\.\d+)?))?(?:\s+|\Z|(?=\())""",
    regex.VERBOSE,
)


def expand_field(leaf, name):
    """Apply a leaf query to every field that the given name or pattern resolves to."""
    name = METADATA_FIELD_COLUMNS.get(name, name)
    if name in (*TEXT_FIELDS, *KEYWORD_FIELDS, *TYPED_FIELDS):
        return replace(leaf, field=name)
    matched_fields = [
        field
        for field in CONTENT_FIELDS
        if name == "_all" or fnmatchcase(field, name) or fnmatchcase(field, f"{name}.*")
    ]
    fields = [
        field
        for field in matched_fields
        if leaf.kind == "exists"
        or ("*" in name or name == "_all")
        and field not in TYPED_FIELDS
    ]
    if name == "_all" or not (matched_fields or "*" in name):
        is_numeric = leaf.kind == "range" and all(
            bound is None or DECIMAL.fullmatch(bound) for bound in (leaf.low, leaf.high)
        )
        fields.append(
            f"{'any' if leaf.kind == 'exists' else 'number' if is_numeric else 'string'}:{name}"
        )
        fields += [f"number:{name}"] * bool(
            leaf.kind in WORD_KINDS and DECIMAL.fullmatch(leaf.value)
        )
        fields += [f"truth:{name}"] * (
            leaf.kind in WORD_KINDS and leaf.value in ("true", "false")
        )
    return Group(
        should=[replace(leaf, field=field) for field in fields],
        min_should=1,
        scoring="best",
    )


def build_clause_query(kind, field, value):
    match kind, field, value:
        case "match_all", _, _:
            return MATCH_ALL
        case "query_string", str(), str():
            return parse_query_string(value, [field])
        case "multi_match", str(), str() if field.find(",") > 0:
            field_queries = [
                expand_field(Leaf("match", value=value), name.strip())
                for name in field.split(",")
                if name.strip()
            ]
            return Group(should=field_queries, min_should=1, scoring="best")
        case "range", str(), str() if bounds := regex.match("([^#]+)#([^#]+)", value):
            return expand_field(Leaf(kind, low=bounds[1], high=bounds[2]), field)
        case (
            "term" | "prefix" | "match" | "match_phrase" | "wildcard" | "regexp",
            str(),
            str(),
        ):
            return expand_field(Leaf(kind, value=value), field)
    raise RequestError(kind)


def parse_query_string(text, fields, operator="or"):
    items = list(iter(_ITEM.scanner(text.strip()).match, None))
    if "".join(item[0] for item in items) != text.strip():
        raise RequestError(text)
    clauses = {"must": [], "should": [], "must_not": []}
    for i, item in enumerate(items):
        item_fields = [item["field"]] if item["field"] else fields
        query = (
            parse_query_string(item["body"][1:-1], item_fields, operator)
            if item["body"][0] == "("
            else _parse_item(item["body"], item_fields)
        )
        adjacent_operators = "".join(
            neighbour["lead"] for neighbour in items[i : i + 2]
        )
        required = (
            "+" in item["lead"]
            or "AND" in adjacent_operators
            or (operator == "and" and "OR" not in adjacent_operators)
        )
        occur = (
            "must_not"
            if regex.search("NOT|-", item["lead"])
            else "must" if required else "should"
        )
        clauses[occur].append(Group(must=[query], boost=float(item["boost"] or 1)))
    return Group(**clauses) if items else MATCH_NONE


def _parse_item(body, fields):
    if fields == ["_exists_"]:
        return expand_field(Leaf("exists"), body)
    if body == "*":
        leaf = Leaf("exists")
    elif body[0] == '"':
        leaf = Leaf(
            "match_phrase",
            value=body.split('"')[1],
            slack=int(body.split('"')[2][1:] or 0),
        )
    elif body[0] == "/":
        leaf = Leaf("regexp", value=body[1:-1])
    elif body[0] in "[{":
        low, _, high = (None if bound == "*" else bound for bound in body[1:-1].split())
        leaf = Leaf(
            "range",
            low=low,
            high=high,
            include_low=body[0] == "[",
            include_high=body[-1] == "]",
        )
    elif comparison := regex.fullmatch("([<>])(=?)(.+)", body):
        leaf = build_range_leaf(
            {">": "gt", "<": "lt"}[comparison[1]] + "e" * len(comparison[2]),
            comparison[3],
        )
    elif "~" in body:
        leaf = Leaf(
            "fuzzy",
            value=body.split("~")[0].lower(),
            slack=int(body.split("~")[1] or 2),
        )
    else:
        leaf = (
            Leaf("wildcard", value=body.lower())
            if regex.search("[*?]", body)
            else Leaf("match", value=body)
        )
    best_fields_query = Group(
        should=[expand_field(leaf, field) for field in fields], scoring="best"
    )
    return MATCH_ALL if [body] == fields == ["*"] else best_fields_query


def format_value(value):
    return (
        str(value).lower()
        if isinstance(value, bool)
        else f"{value:f}" if isinstance(value, float) else str(value)
    )


def build_range_leaf(operator, value):
    side = {"gt": "low", "gte": "low", "lt": "high", "lte": "high"}[operator]
    return Leaf(
        "range",
        **{side: format_value(value), f"include_{side}": operator.endswith("e")},
    )


def raw_query(query_dsl):
    """Parse a raw query DSL object. Only the options used by the test tables are supported."""
    try:
        ((kind, body),) = query_dsl.items()
        if kind in (
            *WORD_KINDS,
            "match_phrase_prefix",
            "prefix",
            "wildcard",
            "regexp",
            "fuzzy",
            "range",
        ):
            ((field, body),) = body.items()
            body = body if isinstance(body, dict) else {"value": body}
            query = _parse_field_query(kind, field, body)
        else:
            query = _parse_other_query(kind, body)
    except (AttributeError, KeyError, ValueError) as error:
        raise RequestError(str(error)) from None
    return Group(must=[query], boost=float(body.get("boost", 1)))


def _parse_field_query(kind, field, options):
    def build_fuzzy_query(term, fuzziness, transpositions):
        max_edits = (
            (0 if len(term) <= 2 else 1 if len(term) <= 5 else 2)
            if fuzziness == "AUTO"
            else int(fuzziness)
        )
        prefix_length = int(options.get("prefix_length", 0))
        return expand_field(
            Leaf(
                "fuzzy" if max_edits else "term",
                value=term,
                slack=max_edits,
                swaps=transpositions,
                fixed=prefix_length,
            ),
            field,
        )

    if kind == "range":
        bounds = [
            build_range_leaf(name, value)
            for name, value in options.items()
            if name != "boost"
        ]
        lower_bounds, upper_bounds = (
            [bound for bound in bounds if getattr(bound, side) is not None]
            or [Leaf(kind)]
            for side in ("low", "high")
        )
        range_queries = [
            expand_field(
                replace(lower, high=upper.high, include_high=upper.include_high), field
            )
            for lower in lower_bounds
            for upper in upper_bounds
        ]
        return Group(must=range_queries[:1], filter=range_queries[1:])
    value = format_value(options["query" if "query" in options else "value"])
    if kind == "fuzzy":
        return build_fuzzy_query(
            value, options.get("fuzziness", 2), options.get("transpositions", False)
        )
    if kind == "match" and tokens(value) and field in TEXT_FIELDS:
        term_queries = [
            build_fuzzy_query(
                term,
                options.get("fuzziness", 0),
                options.get("fuzzy_transpositions", True),
            )
            for term in tokens(value)
        ]
        min_should_match = (
            "100%"
            if options.get("operator", "or").lower() == "and"
            else options.get("minimum_should_match", 1)
        )
        return Group(
            should=term_queries,
            min_should=_resolve_minimum_should_match(
                min_should_match, len(term_queries)
            ),
        )
    return expand_field(
        Leaf(kind, value=value, slack=int(options.get("slop", 0))), field
    )


def _parse_other_query(kind, options):
    def parse_clauses(name):
        clauses = options.get(name, [])
        return [
            raw_query(clause)
            for clause in (clauses if isinstance(clauses, list) else [clauses])
        ]

    match kind:
        case "match_all":
            return MATCH_ALL
        case "exists":
            return expand_field(Leaf("exists"), options["field"])
        case "ids" | "terms":
            ((field, values),) = options.items()
            terms = [
                expand_field(
                    Leaf("term", value=format_value(value)),
                    "_id" if kind == "ids" else field,
                )
                for value in values
            ]
            return Group(should=terms, min_should=1, scoring="constant")
        case "query_string":
            fields = (
                [options["default_field"]]
                if "default_field" in options
                else TEXT_FIELDS
            )
            return parse_query_string(
                options["query"], fields, options.get("default_operator", "or").lower()
            )
        case "bool":
            min_should_match = _resolve_minimum_should_match(
                options.get("minimum_should_match", 0), len(parse_clauses("should"))
            )
            return Group(
                *map(parse_clauses, ("must", "filter", "should", "must_not")),
                min_should_match,
            )
        case "constant_score":
            return Group(filter=parse_clauses("filter"), scoring="constant")
        case "dis_max":
            return Group(
                should=parse_clauses("queries"),
                scoring="best",
                tie_breaker=float(options.get("tie_breaker", 0)),
            )
        case "multi_match":
            match_kind = "match_phrase" if options.get("type") == "phrase" else "match"
            boosted_fields = (name.partition("^") for name in options["fields"])
            field_queries = [
                Group(
                    must=[_parse_field_query(match_kind, name, options)],
                    boost=float(boost or 1),
                )
                for name, _, boost in boosted_fields
            ]
            tie_breaker = float(
                options.get("tie_breaker", options.get("type") == "most_fields")
            )
            return Group(should=field_queries, scoring="best", tie_breaker=tie_breaker)
    raise KeyError(kind)


def _resolve_minimum_should_match(spec, clause_count):
    return (
        clause_count * int(spec[:-1]) // 100 if str(spec).endswith("%") else int(spec)
    )
