"""Compile a single query into a relevance score column."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_max,
    avg,
    coalesce,
    col,
    count_if,
    lit,
    signum,
    size,
    when,
)

from shelfscan.errors import RequestError
from shelfscan.functions import fields
from shelfscan.functions.columns import sum_of
from shelfscan.functions.relevance import idf, tf_saturation
from shelfscan.functions.text import phrase_count, term_count
from shelfscan.plans.predicates import build_predicate, get_query_terms
from shelfscan.plans.query import WORD_KINDS, Group, Leaf, Query, iter_leaves
from shelfscan.schema import STRING_KINDS, Field, Kind, Mapping


def with_score(
    hits: DataFrame, corpus: DataFrame, query: Query, mapping: Mapping
) -> DataFrame:
    """Add a ``score`` column to a query's hits, using term statistics from the entire ``corpus``.

    Terms and phrases are scored with BM25 and keywords with IDF; all other conditions score 1. The
    statistics are aggregated into a single row in one pass and attached as a scalar subquery to
    avoid shuffling the documents.
    """
    if "score" in hits.columns:
        raise RequestError(
            "a table that has a column named score cannot be ranked; rename that column"
        )
    scorer = _Scorer(query, mapping)
    if not scorer.term_columns:
        return hits.withColumn("score", scorer.score_of_hit(query))
    term_exprs = {
        column: fields.terms(field) for field, column in scorer.term_columns.items()
    }
    statistics = (
        corpus.withColumns(term_exprs).agg(array(*scorer.aggregates.values())).scalar()
    )
    prepared_df = hits.withColumns(term_exprs | {"_statistics": statistics})
    return prepared_df.withColumn("score", scorer.score_of_hit(query)).drop(
        "_statistics", *term_exprs
    )


class _Scorer:
    """Builds the corpus aggregations a query requires and the score expression that uses them."""

    def __init__(self, query: Query, mapping: Mapping):
        self._mapping = mapping
        self.term_columns: dict[Field, str] = {}
        self.aggregates: dict[tuple, Column] = {}
        for leaf in iter_leaves(query, ("must", "should")):
            if field := self._weighted_field(leaf):
                self._register(field, get_query_terms(leaf, field))

    def score_of_hit(self, query: Query) -> Column:
        """Build the score expression for a row that is known to match the query."""
        if isinstance(query, Leaf):
            field = self._weighted_field(query)
            return (self._word_score(query, field) if field else lit(1.0)) * query.boost
        if query.scoring == "constant":
            return lit(query.boost)
        scores = [
            lit(0.0),
            *map(self.score_of_hit, query.must),
            *map(self._score_or_zero, query.should),
        ]
        if query.scoring == "sum":
            return sum_of(scores) * query.boost
        max_score = array_max(array(*scores))
        return (
            max_score + (sum_of(scores) - max_score) * query.tie_breaker
            if query.tie_breaker
            else max_score
        ) * query.boost

    def _score_or_zero(self, query: Query) -> Column:
        if isinstance(query, Group) or not self._weighted_field(query):
            return when(
                build_predicate(query, self._mapping), self.score_of_hit(query)
            ).otherwise(0.0)
        return self.score_of_hit(query)

    def _weighted_field(self, leaf: Leaf) -> Field | None:
        field = self._mapping.field(leaf.field)
        if field and leaf.kind == "match_phrase_prefix":
            return field if len(get_query_terms(leaf, field)) > 1 else None
        return (
            field
            if field and field.kind in STRING_KINDS and leaf.kind in WORD_KINDS
            else None
        )

    def _register(self, field: Field, query_terms: list[str]) -> None:
        doc_terms = col(
            self.term_columns.setdefault(field, f"_terms_{len(self.term_columns)}")
        )
        field_length = when(size(doc_terms) > 0, size(doc_terms))
        self.aggregates[field, None] = coalesce(avg(field_length), lit(1.0))
        for term in query_terms:
            self.aggregates[field, term] = idf(
                F.count(field_length), count_if(array_contains(doc_terms, term))
            )

    def _statistic(self, field: Field, term: str | None) -> Column:
        """Return the term's IDF, or the average field length if ``term`` is None."""
        return col("_statistics")[list(self.aggregates).index((field, term))]

    def _word_score(self, leaf: Leaf, field: Field) -> Column:
        doc_terms = col(self.term_columns[field])
        query_terms = get_query_terms(leaf, field)

        def tf_weight(tf: Column) -> Column:
            if field.kind is Kind.KEYWORD:
                return signum(tf)
            return tf_saturation(tf, size(doc_terms), self._statistic(field, None))

        if leaf.kind != "match" and len(query_terms) > 1:
            is_prefix = leaf.kind == "match_phrase_prefix"
            phrase_idf = sum_of(
                self._statistic(field, term)
                for term in (query_terms[:-1] if is_prefix else query_terms)
            )
            return phrase_idf * tf_weight(
                phrase_count(doc_terms, query_terms, leaf.slack, is_prefix)
            )
        term_counts = Counter(query_terms).items()
        return sum_of(
            self._statistic(field, term)
            * tf_weight(term_count(doc_terms, term))
            * count
            for term, count in term_counts
        )
