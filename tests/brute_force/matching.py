"""Reference query matching and scoring, evaluated one document at a time."""

from __future__ import annotations

import math
from collections import Counter
from datetime import datetime
from decimal import Decimal
from functools import cache

import regex

from shelfscan.errors import RequestError
from shelfscan.plans.query import Leaf, iter_leaves
from tests.brute_force.common import (
    DECIMAL,
    INTEGER,
    TOKEN,
    address,
    get_path,
    group_by,
    parse_json_object,
    iter_scalars,
    tokens,
)

TEXT_FIELDS = ("title", "body", "seller.name")
KEYWORD_FIELDS = (
    "code",
    "status",
    "tags",
    "seller.city",
    "doc_id",
    "index_type",
    "index_name",
)
TYPED_FIELDS = (
    "price",
    "stock",
    "ratings",
    "active",
    "published_at",
    "seller.shipping.days",
    "seller.shipping.fee",
)
WORD_KINDS = ("term", "match", "match_phrase")
JSON_TYPES = {"string": (str,), "number": (int, float), "truth": (bool,)}


@cache
def _get_undeclared_values(extra, field):
    kind, _, target_path = field.partition(":")
    scalars = [
        (".".join(path), value)
        for path, value in iter_scalars(parse_json_object(extra))
    ]
    if kind == "any":
        return [
            value
            for path, value in scalars
            if target_path == "_all" or f"{path}.".startswith(f"{target_path}.")
        ]
    return [
        value
        for path, value in scalars
        if target_path in (path, "_all") and type(value) in JSON_TYPES[kind]
    ]


def is_text(field):
    return field in TEXT_FIELDS or field.startswith("string:")


def is_typed(field):
    return field in TYPED_FIELDS or field.startswith(("number:", "truth:"))


def values(document, field):
    value = (
        _get_undeclared_values(document["extra"], field)
        if ":" in field
        else get_path(document, field)
    )
    return [
        item
        for item in (value if isinstance(value, list) else [value])
        if item is not None
    ]


def get_field_terms(document, field):
    return (
        tokens(" ".join(values(document, field)))
        if is_text(field)
        else values(document, field)
    )


def get_query_terms(leaf):
    return (
        tokens(leaf.value)
        if is_text(leaf.field) and leaf.kind != "term"
        else (leaf.value,)
    )


def _parse_typed_value(text, field, as_end=False):
    if field.startswith(
        ("price", "seller.shipping.fee", "number:")
    ) and DECIMAL.fullmatch(text):
        return float(text)
    if field in ("stock", "ratings", "seller.shipping.days"):
        limit = 2**63 if field == "stock" else 2**31
        if (
            DECIMAL.fullmatch(text)
            if as_end
            else INTEGER.fullmatch(text) and -limit <= int(text) < limit
        ):
            return Decimal(text)
    if field.startswith(("active", "truth:")) and text in ("true", "false"):
        return text == "true"
    if field == "published_at" and regex.fullmatch(
        r"\d{4}-\d\d-\d\d([tT]\d\d:\d\d:\d\d)?", text
    ):
        return datetime.fromisoformat(text)
    if field in TYPED_FIELDS:
        raise ValueError(text)
    return text


@cache
def distance(left, right, swaps=False):
    rows = [list(range(len(right) + 1))]
    for i, left_char in enumerate(left):
        prev_row, row = rows[-1], [i + 1]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    row[j] + 1,
                    prev_row[j + 1] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
            if (
                swaps
                and i
                and j
                and (left_char, left[i - 1]) == (right[j - 1], right_char)
            ):
                row[-1] = min(row[-1], rows[-2][j - 1] + 1)
        rows.append(row)
    return rows[-1][-1]


@cache
def unit_test(leaf):
    """Return a predicate that tests a token or value against the leaf query. Raise RequestError if the leaf is invalid."""
    try:
        return cache(_term_predicate(leaf))
    except (ValueError, regex.error) as error:
        raise RequestError(str(error)) from None


def _term_predicate(leaf):
    if leaf.kind in ("match_all", "exists"):
        return lambda term: False
    if leaf.kind == "match_phrase_prefix":
        return lambda term: term.startswith(get_query_terms(leaf)[-1:])
    if leaf.kind in WORD_KINDS:
        return [
            _parse_typed_value(term, leaf.field) for term in get_query_terms(leaf)
        ].__contains__
    if leaf.kind == "range":
        low, high = (
            (
                None
                if bound is None
                else _parse_typed_value(bound, leaf.field, as_end=True)
            )
            for bound in (leaf.low, leaf.high)
        )
        return lambda term: (
            low is None or term > low or (leaf.include_low and term == low)
        ) and (high is None or term < high or (leaf.include_high and term == high))
    if leaf.field in TYPED_FIELDS:
        raise ValueError(leaf.kind)
    if leaf.kind == "prefix":
        return lambda term: term.startswith(leaf.value)
    if leaf.kind == "fuzzy":
        return lambda term: (
            abs(len(term) - len(leaf.value)) <= leaf.slack
            and term.startswith(leaf.value[: leaf.fixed])
            and distance(term, leaf.value, leaf.swaps) <= leaf.slack
        )
    wildcard_pattern = "".join(
        {"*": ".*", "?": "."}.get(char, regex.escape(char)) for char in leaf.value
    )
    return regex.compile(
        wildcard_pattern if leaf.kind == "wildcard" else leaf.value, regex.DOTALL
    ).fullmatch


def find_phrase_starts(terms, phrase, slack=0):
    def matches_at(start):
        term_positions = [
            {
                position
                for position in range(
                    max(start + offset, 0), min(start + offset + slack + 1, len(terms))
                )
                if terms[position : position + 1] == (term,)
            }
            for offset, term in enumerate(phrase)
        ]
        is_anchored = any(
            start + offset in positions
            for offset, positions in enumerate(term_positions)
        )
        return (
            all(term_positions)
            and is_anchored
            and len(set().union(*term_positions)) >= len(phrase)
        )

    return (
        list(filter(matches_at, range(-len(phrase), len(terms))))
        if phrase and set(phrase) <= set(terms)
        else []
    )


class Corpus:
    """Documents and their BM25 statistics, computed per collection or globally if ``pooled`` is set."""

    def __init__(self, documents, pooled=False):
        self.collections = group_by(
            sorted(documents, key=address), lambda document: document["index_name"]
        )
        self.peers = cache(
            lambda name, field: self._statistics(
                documents if pooled else self.collections[name], field
            )
        )

    @staticmethod
    def _statistics(documents, field):
        terms_per_doc = [
            terms
            for document in documents
            if (terms := get_field_terms(document, field))
        ]
        return (
            len(terms_per_doc),
            sum(map(len, terms_per_doc)) / len(terms_per_doc),
            Counter(term for terms in terms_per_doc for term in set(terms)),
        )

    def hits(self, query, index_names=(), index_types=()):
        """Return the matching documents in scope, ordered by document key, each with its ``score``."""
        for leaf in iter_leaves(query):
            unit_test(leaf)
        selected_collections = [
            documents
            for name, documents in self.collections.items()
            if not index_names or name in index_names
        ]
        scoped_docs = (
            doc
            for documents in selected_collections
            for doc in documents
            if not index_types or doc["index_type"] in index_types
        )
        return [
            doc | {"score": score}
            for doc in scoped_docs
            if (score := self.score(query, doc)) is not None
        ]

    def score(self, query, document):
        """Return the document's score, or None if it does not match."""
        score = (
            self._leaf_score(query, document)
            if isinstance(query, Leaf)
            else self._group_score(query, document)
        )
        return None if score is None else score * query.boost

    def _group_score(self, group, document):
        must, filters, should, must_not = (
            [
                score
                for clause in clauses
                if (score := self.score(clause, document)) is not None
            ]
            for clauses in (group.must, group.filter, group.should, group.must_not)
        )
        if (
            must_not
            or len(must) + len(filters) < len(group.must) + len(group.filter)
            or len(should) < group.min_should
        ):
            return None
        if group.should and not (should or must or filters):
            return None
        total_score = sum(must + should)
        max_score = max([0.0, *must, *should])
        return {
            "sum": total_score,
            "best": max_score + group.tie_breaker * (total_score - max_score),
            "constant": 1.0,
        }[group.scoring]

    def _leaf_score(self, leaf, document):
        if leaf.kind in ("match_all", "exists"):
            return (
                1.0
                if leaf.kind == "match_all" or values(document, leaf.field)
                else None
            )
        field_terms = get_field_terms(document, leaf.field)
        if not any(map(unit_test(leaf), field_terms)):
            return None
        is_phrase_prefix = (
            leaf.kind == "match_phrase_prefix" and len(get_query_terms(leaf)) > 1
        )
        if not (leaf.kind in WORD_KINDS or is_phrase_prefix) or is_typed(leaf.field):
            return 1.0
        doc_count, avg_length, doc_freqs = self.peers(
            document["index_name"], leaf.field
        )

        def idf(term):
            return math.log(
                1 + (doc_count - doc_freqs[term] + 0.5) / (doc_freqs[term] + 0.5)
            )

        def tf_weight(tf):
            return (
                2.2 * tf / (tf + 1.2 * (0.25 + 0.75 * len(field_terms) / avg_length))
                if is_text(leaf.field)
                else 1
            )

        if is_phrase_prefix:
            tf = len(
                regex.findall(
                    f" {' '.join(get_query_terms(leaf))}",
                    f" {' '.join(field_terms)}",
                    overlapped=True,
                )
            )
            return (
                sum(map(idf, get_query_terms(leaf)[:-1])) * tf_weight(tf)
                if tf
                else None
            )
        if leaf.kind == "match_phrase" and is_text(leaf.field):
            tf = len(find_phrase_starts(field_terms, get_query_terms(leaf), leaf.slack))
            return sum(map(idf, get_query_terms(leaf))) * tf_weight(tf) if tf else None
        return sum(
            idf(term) * tf_weight(field_terms.count(term))
            for term in get_query_terms(leaf)
        )


def sort_hits(hits, sort_keys):
    """Sort hits by (field, descending) pairs, with missing values last. The input must be ordered by document key."""
    for field, descending in reversed(sort_keys):
        keyed_hits = [
            (values(hit, field) if field != "_score" else [round(hit["score"], 6)], hit)
            for hit in hits
        ]
        aggregate = max if descending else min
        sorted_non_null = sorted(
            (pair for pair in keyed_hits if pair[0]),
            key=lambda pair: aggregate(pair[0]),
            reverse=descending,
        )
        hits = [hit for _, hit in sorted_non_null] + [
            hit for sort_values, hit in keyed_hits if not sort_values
        ]
    return hits


def find_highlight_positions(text, query, field):
    """Return the positions of tokens that match a non-negated query clause on the field."""
    terms, positions = tokens(text), set()
    for leaf in iter_leaves(query, ("must", "filter", "should")):
        if leaf.field == field and leaf.kind == "match_phrase" and not leaf.slack:
            phrase = get_query_terms(leaf)
            positions |= {
                start + offset
                for start in find_phrase_starts(terms, phrase)
                for offset in range(len(phrase))
            }
        elif leaf.field == field:
            positions |= {
                position for position, term in enumerate(terms) if unit_test(leaf)(term)
            }
    return positions


def apply_highlight_tags(text, positions, pre_tag, post_tag):
    token_indices = iter(range(len(text)))
    return TOKEN.sub(
        lambda match: (
            f"{pre_tag}{match[0]}{post_tag}"
            if next(token_indices) in positions
            else match[0]
        ),
        text,
    )
