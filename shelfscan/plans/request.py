"""Search request model for use by client applications."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import date
from decimal import Decimal

from shelfscan.errors import RequestError
from shelfscan.functions.highlight import POST_TAG, PRE_TAG
from shelfscan.functions.paging import DEFAULT_PAGE_SIZE, DEFAULT_HIT_LIMIT
from shelfscan.plans.field_names import bind_fields, reject_wildcard_fields
from shelfscan.plans.query import MATCH_ALL, Group, Leaf, Query, build_best_fields_query
from shelfscan.plans.raw_query import RawRequest, read_raw_request
from shelfscan.plans.search_string import read_search_string
from shelfscan.schema import Mapping

QUERY_TYPES = (
    "term",
    "prefix",
    "query_string",
    "match",
    "match_phrase",
    "multi_match",
    "wildcard",
    "regexp",
    "range",
    "match_all",
)
CLAUSE_LISTS = ("must", "should", "must_not")
SCORE_FIELD = "_score"


@dataclass(frozen=True)
class Clause:
    """A condition on a field.

    For multi_match, ``field`` is a comma-separated list. For range, ``value`` is ``low#high`` with exclusive bounds.
    A missing value is inherited from the last non-null value earlier in the same list, or else from the request.
    """

    field: str | None = None
    value: object = None
    query_type: str = "term"


@dataclass(frozen=True)
class Order:
    """A sort key, ascending unless ``direction`` is exactly ``desc``. Entries without a field are ignored."""

    field: str | None
    direction: str = "asc"


@dataclass(frozen=True)
class Page:
    """1-based pagination. If missing or non-positive, ``number`` defaults to 1 and ``size`` to 20."""

    number: int | None = None
    size: int | None = None

    def __post_init__(self) -> None:
        object.__setattr__(self, "number", max(self.number or 1, 1))
        object.__setattr__(
            self, "size", self.size if (self.size or 0) > 0 else DEFAULT_PAGE_SIZE
        )


@dataclass(frozen=True)
class Highlight:
    """The field to highlight and the tags that wrap each matched term."""

    field: str
    pre_tag: str = PRE_TAG
    post_tag: str = POST_TAG


@dataclass(frozen=True)
class SearchRequest:
    """A search query with its scope, sorting, pagination and highlighting options.

    The query is defined by clauses or by ``raw_query`` (JSON), which takes precedence. ``where``
    (Spark SQL) adds a filter to either, or can be used alone. Clause values other than regular expressions
    are lowercased unless ``keep_case`` is set. Without ``order``, hits are ranked by relevance.
    """

    must: Sequence[Clause] = ()
    should: Sequence[Clause] = ()
    must_not: Sequence[Clause] = ()
    value: object = None
    raw_query: str | None = None
    where: str | None = None
    index_names: Sequence[str] = ()
    index_types: Sequence[str] = ()
    order: Sequence[Order] = ()
    page: Page | None = None
    highlight: Highlight | None = None
    min_should: int = 0
    keep_case: bool = False

    @classmethod
    def from_dict(cls, data: dict) -> SearchRequest:
        """Build a request from parsed JSON whose keys match the attribute names."""
        try:
            parsed = {
                name: [Clause(**clause) for clause in data.get(name) or ()]
                for name in CLAUSE_LISTS
            }
            parsed["order"] = [Order(**entry) for entry in data.get("order") or ()]
            for name, option_cls in (("page", Page), ("highlight", Highlight)):
                parsed[name] = (
                    None if data.get(name) is None else option_cls(**data[name])
                )
            return cls(**(data | parsed))
        except TypeError as error:
            raise RequestError(str(error)) from None

    def resolve(self, mapping: Mapping, deletes: bool = False) -> RawRequest:
        """Return the effective query, sort and pagination; ``order`` and ``page`` override those in a raw query."""
        if self.raw_query is not None:
            base = read_raw_request(self.raw_query, mapping, deletes=deletes)
        else:
            query = self._clause_query()
            if deletes:
                reject_wildcard_fields(query)
            base = RawRequest(bind_fields(query, mapping))
        sort = [
            (entry.field, entry.direction == "desc")
            for entry in self.order
            if entry.field is not None
        ]
        if self.page:
            skip = (self.page.number - 1) * self.page.size
            size = self.page.size
        else:
            skip = base.skip or 0
            size = DEFAULT_HIT_LIMIT if base.size is None else base.size
        if min(skip, size) < 0:
            raise RequestError("from and size must be counts")
        return replace(
            base, skip=skip, size=size, sort=sort or base.sort or [(SCORE_FIELD, True)]
        )

    def _clause_query(self) -> Query:
        clauses = [*self.must, *self.should, *self.must_not]
        if not clauses and self.where is None:
            raise RequestError("a request needs at least one clause")
        # A match_all in any clause list overrides all other clauses.
        if not clauses or any(clause.query_type == "match_all" for clause in clauses):
            return MATCH_ALL
        queries_by_occur = {
            name: list(self._queries(getattr(self, name))) for name in CLAUSE_LISTS
        }
        return Group(**queries_by_occur, min_should=self.min_should)

    def _queries(self, clauses: Sequence[Clause]) -> Iterator[Query]:
        for index, clause in enumerate(clauses):
            candidates = [
                self.value,
                *(previous.value for previous in clauses[: index + 1]),
            ]
            text = next(
                (
                    _as_text(value)
                    for value in reversed(candidates)
                    if value is not None
                ),
                None,
            )
            if clause.query_type != "regexp":
                text = (text or "") if self.keep_case else (text or "").lower()
            yield build_clause_query(clause.query_type, clause.field, text)


def build_clause_query(query_type: str, field: str | None, text: str | None) -> Query:
    """Build the query for a single clause whose value has already been resolved."""
    if query_type not in QUERY_TYPES:
        raise RequestError(f"unknown query type: {query_type}")
    if query_type == "match_all":
        return MATCH_ALL
    if field is None or text is None:
        raise RequestError(f"a {query_type} clause needs a field and a value")
    if query_type == "query_string":
        return read_search_string(text, [field])
    if query_type == "multi_match":
        if "," not in field or field.startswith(","):
            raise RequestError(
                f"multi_match needs a comma list of fields, not {field!r}"
            )
        return build_best_fields_query(
            Leaf("match", value=text),
            [name for name in map(str.strip, field.split(",")) if name],
        )
    if query_type == "range":
        low, high, *_ = (*text.split("#"), "")
        if not (low and high):
            raise RequestError(f"a range needs both ends as low#high, not {text!r}")
        return Leaf("range", field, low=low, high=high)
    return Leaf(query_type, field, text)


def _as_text(value: object) -> str:
    if isinstance(value, date):
        return value.isoformat()
    if isinstance(value, float):
        return format(Decimal(repr(value)), "f")
    return str(value).lower() if isinstance(value, bool) else str(value)
