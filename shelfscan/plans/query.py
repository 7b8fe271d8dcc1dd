"""The query tree: single-field conditions combined in boolean groups."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

from shelfscan.functions.nesting import Call, gather_calls, run_trampoline
from shelfscan.schema import Kind

OCCURS = ("must", "filter", "should", "must_not")
WORD_KINDS = ("term", "match", "match_phrase")


@dataclass(frozen=True)
class Leaf:
    """A single query condition.

    ``kind`` is match_all, exists, term, match, match_phrase, match_phrase_prefix, prefix, wildcard,
    regexp, fuzzy or range. ``slack`` is the maximum edit distance for fuzzy and the slop for a phrase.
    The first ``fixed`` characters must match exactly, and with ``swaps`` an adjacent transposition counts as
    one edit. A range bound of None is unbounded. If ``json_type`` is set, only values of that type match.
    """

    kind: str
    field: str | None = None
    value: str = ""
    low: str | None = None
    high: str | None = None
    include_low: bool = False
    include_high: bool = False
    slack: int = 0
    boost: float = 1.0
    swaps: bool = False
    fixed: int = 0
    json_type: Kind | None = None


@dataclass(frozen=True)
class Group:
    """A boolean query that requires all must and filter clauses, no must_not clauses and enough should clauses.

    Depending on ``scoring``, its score is the ``sum`` or ``best`` of its matching must and should clauses,
    or the ``constant`` 1. With ``best``, the other clauses add ``tie_breaker`` times their scores.
    """

    must: Sequence[Query] = ()
    filter: Sequence[Query] = ()
    should: Sequence[Query] = ()
    must_not: Sequence[Query] = ()
    min_should: int = 0
    scoring: str = "sum"
    boost: float = 1.0
    tie_breaker: float = 0.0

    def __post_init__(self) -> None:
        for occur in OCCURS:
            object.__setattr__(self, occur, tuple(getattr(self, occur)))

    @property
    def required(self) -> Sequence[Query]:
        """The clauses that must all match."""
        return (*self.must, *self.filter)

    @property
    def should_needed(self) -> int:
        """The number of should clauses that must match; at least one if there are any and no clause is required."""
        return max(self.min_should, 1 if self.should and not self.required else 0)

    def members(self) -> Iterator[tuple[str, Query]]:
        """Iterate over the child clauses as ``(occur, clause)`` pairs."""
        return ((occur, clause) for occur in OCCURS for clause in getattr(self, occur))


Query = Leaf | Group

MATCH_ALL = Leaf("match_all")
MATCH_NONE = Group(min_should=1)


def build_best_fields_query(leaf: Leaf, fields: Sequence[str]) -> Query:
    """Apply the condition to each field, scoring by the best-matching one."""
    field_queries = [replace(leaf, field=field) for field in fields]
    return (
        field_queries[0]
        if len(field_queries) == 1
        else Group(should=field_queries, min_should=1, scoring="best")
    )


def iter_leaves(query: Query, occurs: Sequence[str] = OCCURS) -> Iterator[Leaf]:
    """Yield the query's leaves, traversing only the clause lists named in ``occurs``."""
    stack = [query]
    while stack:
        if isinstance(node := stack.pop(), Leaf):
            yield node
        else:
            stack += reversed(
                [child for occur, child in node.members() if occur in occurs]
            )


def matches_by_default(query: Query) -> bool:
    """Return whether the query matches a document that satisfies none of its leaf conditions."""

    def evaluate(node: Query) -> Call:
        if isinstance(node, Leaf):
            return False
        clause_lists = node.required, node.must_not, node.should
        required, excluded, optional = yield gather_calls(
            gather_calls(map(evaluate, clauses)) for clauses in clause_lists
        )
        return (
            all(required) and not any(excluded) and sum(optional) >= node.should_needed
        )

    return run_trampoline(evaluate(query))
