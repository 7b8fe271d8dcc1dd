"""Subsets of the raw query language, for jobs that support certain request types and skip the rest."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from decimal import Decimal

from shelfscan.plans.query import OCCURS
from shelfscan.plans.raw_query import RANGE_ENDS, Language
from shelfscan.plans.search_string import weighted_field

# Maps each leaf query kind to its allowed fields.
Dialect = dict[str, Sequence[str]]

MATCH_SETTINGS = {
    "query",
    "operator",
    "minimum_should_match",
    "fuzziness",
    "fuzzy_transpositions",
}


def build_shorthand_language(dialect: Dialect, nested: bool = False) -> Language:
    """Build a language of the dialect's shorthand queries, with strings or numeric bounds; ``nested`` allows bool."""

    def is_allowed(kind: str, entries: list[tuple]) -> bool:
        match entries:
            case [(field, value)] if field in dialect.get(kind, ()):
                return (
                    _are_numeric_bounds(value)
                    if kind == "range"
                    else isinstance(value, str)
                )
        return kind in dialect and not dialect[kind] and not entries

    return Language(
        lambda request: _is_composed_of(
            request.get("query"), is_allowed, OCCURS if nested else None
        ),
        kinds=list(dialect),
        fields=[name for names in dialect.values() for name in names],
        parts=("query", "from", "size", "sort"),
    )


def build_typed_filter_language() -> Language:
    """Build a query-only language of term, range and exists on any field, combined with must and must_not."""

    def is_filter(kind: str, entries: list[tuple]) -> bool:
        match kind, entries:
            case ("term", [(_, str() | int() | Decimal())]) | (
                "exists",
                [("field", str())],
            ):
                return True
            case "range", [(_, bounds)]:
                return _are_numeric_bounds(bounds)
        return False

    return Language(
        lambda request: request.keys() == {"query"}
        and _is_composed_of(request["query"], is_filter, ("must", "must_not")),
        kinds=("match_all", "term", "range", "exists"),
        typed=True,
    )


def match_query_language(fields: Sequence[str]) -> Language:
    """Build a query-only language for one long-form match or match_phrase_prefix, limited to ``MATCH_SETTINGS``."""

    def is_supported(request: dict) -> bool:
        match _entries(request), _unpack_query(request.get("query")):
            case [_], (
                "match" | "match_phrase_prefix",
                [(field, {"query": str()} as options)],
            ):
                return field in fields and options.keys() <= MATCH_SETTINGS
        return False

    return Language(
        is_supported, ("match", "term", "fuzzy", "match_phrase_prefix"), fields
    )


def multi_match_language(fields: Sequence[str]) -> Language:
    """Build a language for one weighted multi_match, with optional min_score, pagination and status or tags filter."""
    filter_language = build_shorthand_language({"term": ("status", "tags")})

    def is_supported(request: dict) -> bool:
        match _entries(request.get("query")):
            case [
                ("multi_match", {"query": str(), "fields": [_, *_] as names} as options)
            ]:
                return (
                    request.keys()
                    <= {"query", "min_score", "post_filter", "from", "size"}
                    and options.keys() <= {"query", "fields", "tie_breaker"}
                    and all(
                        isinstance(name, str) and weighted_field(name)[0] in fields
                        for name in names
                    )
                    and (
                        "post_filter" not in request
                        or filter_language.admits({"query": request["post_filter"]})
                    )
                )
        return False

    return Language(is_supported, ("match", "term"), (*fields, *filter_language.fields))


def source_filter_language() -> Language:
    """Build a language for selecting ``_source`` fields from the first documents, with match_all or no query."""

    def is_supported(request: dict) -> bool:
        is_match_all = "query" not in request or _unpack_query(request["query"]) == (
            "match_all",
            [],
        )
        return is_match_all and {"_source"} <= request.keys() <= {
            "_source",
            "size",
            "query",
        }

    return Language(is_supported, ("match_all",), ("doc_id",))


def _is_composed_of(
    query: object,
    is_leaf: Callable[[str, list[tuple]], bool],
    occurs: Sequence[str] | None,
) -> bool:
    stack = [query]
    while stack:
        match _unpack_query(stack.pop()):
            case "bool", entries if occurs and all(
                name in occurs and isinstance(clauses, list)
                for name, clauses in entries
            ):
                stack += [clause for _, clauses in entries for clause in clauses]
            case clause if not (clause and is_leaf(*clause)):
                return False
    return True


def _unpack_query(query: object) -> tuple[str, list[tuple]] | None:
    """Return a query's kind and the entries of its body, or None if it is malformed."""
    match _entries(query):
        case [(kind, dict(body))]:
            return kind, _entries(body)
    return None


def _entries(value: object) -> list[tuple] | None:
    return list(value.items()) if isinstance(value, dict) else None


def _are_numeric_bounds(bounds: object) -> bool:
    entries = _entries(bounds)
    return entries is not None and all(
        name in RANGE_ENDS and type(bound) in (int, Decimal) for name, bound in entries
    )
