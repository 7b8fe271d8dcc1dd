"""Joining the conditions of a whole batch with the documents' terms, shard by shard.

1. Each document is opened into *sources*, such as the tokens of its title, each a list of keys.
2. Each distinct condition becomes *lookups* of keys. A pattern gets its keys from the shard's vocabulary.
3. The two are joined into *postings*: the documents that meet each condition.
4. Postings are joined with the *uses* of their condition in queries, which gives the *matches*.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_position,
    bool_or,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    isnull,
    length,
    lit,
    shiftleft,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from shelfscan.functions.columns import case_when, or_empty
from shelfscan.functions.json_tree import values_by_path
from shelfscan.functions.key_mask import build_key_mask, might_contain
from shelfscan.functions.patterns import anchor_shape, matches_linearly, term_anchors
from shelfscan.functions.relevance import tf_saturation
from shelfscan.operators.batch import SearchBatch
from shelfscan.operators.sharding import GLOBAL_SCOPE, ShardLayout
from shelfscan.operators.weights import (
    CONDITION_KEY,
    WEIGHT_KEY,
    with_phrase_weights,
    compute_term_weights,
)
from shelfscan.plans.conditions import (
    MATCH_ALL_SOURCE,
    PATTERN_TESTS,
    PHRASE_TESTS,
    TERMS,
    matches_pattern,
    get_anchors,
    is_undeclared,
    source_entries,
    source_family,
    term_id,
    is_within_bounds,
)
from shelfscan.schema import (
    DOCUMENT_KEY,
    DOCUMENT_MAPPING,
    EXTRA,
    STRING_KINDS,
    Kind,
    Mapping,
    undeclared_field_name,
)
from shelfscan.sources.scratch import materialize

LOOKUP_KEY = ("scope", "source", "key")

# How often a phrase with slack starts in a document, given the sorted ``votes`` of its words there. The votes from
# a start to ``slack`` after it must come from every word of the phrase, and from as many positions.
SLOPPY_PHRASE_FREQ_SQL = """
    size(filter(votes, (vote, at) -> NOT vote.start <=> get(votes, at - 1).start AND exists(
        array(filter(
            transform(sequence(at, int(least(size(votes) - 1, at + (slack + 1L) * words))), later -> votes[later]),
            later -> later.start - vote.start <= slack)),
        near -> least(size(array_distinct(near.offset)), size(array_distinct(near.position))) = words)))"""


class ShardedIndex:
    """An inverted index that exists only for the conditions of one batch.

    Each distinct condition is looked up once per shard, however many queries share it.

    If ``scored``, words and phrases score by BM25 and keywords by their idf, both within the document's
    own collection; otherwise they score 1 like all other conditions. ``carried`` columns stay with the
    address from document to hit, and tell apart several versions of one document.
    """

    def __init__(
        self,
        documents: DataFrame,
        batch: SearchBatch,
        mapping: Mapping = DOCUMENT_MAPPING,
        scored: bool = False,
        carried: Sequence[str] = (),
    ):
        self.batch = batch
        self.mapping = mapping
        self.scored = scored
        self._needs = batch.needs
        self._identity = (*DOCUMENT_KEY, *carried)
        self.hit_keys = ("query_key", "shard", "scope", "depth", *self._identity)

        # There is a row per token, so a source goes by its family's position in this list instead of its name.
        self._families = sorted(
            {
                *batch.needs.sources_by_name,
                *batch.needs.sources_everywhere,
                MATCH_ALL_SOURCE,
            }
        )
        self._has_undeclared = any(map(is_undeclared, self._families))
        self._has_phrases = not set(PHRASE_TESTS).isdisjoint(batch.needs.tests)
        if self._has_undeclared:
            # A Python step forgets how rows are partitioned, so it has to come before they go to their shards.
            documents = documents.withColumn("_paths", or_empty(values_by_path(EXTRA)))
        self.layout = ShardLayout(documents, batch)
        self._documents = self.layout.placed_documents(self._identity)
        self.queries = (
            self._queries_by_key()
            if self.layout.crowded
            else self.layout.placed_queries()
        )

    def matches(self) -> DataFrame:
        """A row for each condition of a query and document that meets it; unless scored, rows may repeat.

        Beside ``hit_keys`` it has ``score``, the ``clause`` number, that clause's ``occur``, and the
        query's number of ``required`` clauses.
        """
        postings = self._postings()
        weighted = (
            self._with_score(postings)
            if self.scored
            else postings.selectExpr("*", "1D AS score")
        )
        return self._with_uses(weighted).withColumn("score", expr("score * boost"))

    def matched_queries(self) -> DataFrame:
        """The keys of the queries that meet a condition in some document, found without listing hits."""
        met = self._postings().select("shard", "index_type", *CONDITION_KEY).distinct()
        return self._with_uses(met).select("query_key").distinct()

    def matched_terms(self) -> DataFrame:
        """Like ``matches`` without scores, but with a row for each ``key`` through which a condition is met."""
        found = (
            self._found()
            .select("shard", *CONDITION_KEY, *self._identity, "key")
            .distinct()
        )
        return self._with_uses(found)

    def with_query(self, hits: DataFrame, *columns: Column | str) -> DataFrame:
        """Add columns of each hit's query."""
        queries = self.queries.select("shard", "scope", "query_key", *columns)
        return self.layout.join(hits, queries, ["scope", "query_key"])

    def with_document(self, hits: DataFrame, *columns: Column | str) -> DataFrame:
        """Add narrow columns of each hit's document, such as values to sort by."""
        return self.layout.join(
            hits,
            self._documents.select("shard", *self._identity, *columns),
            self._identity,
        )

    def _queries_by_key(self) -> DataFrame:
        """Each query in only those shards that hold one of its keys, so it is copied no more often than it matches.

        That takes one more pass over the documents and a shuffle of the shards' vocabularies.
        """
        held = (
            self._sources()
            .selectExpr("shard", "scope", "source", "explode(keys) AS key")
            .distinct()
        )
        if shapes := self._needs.anchor_shapes:
            key = col("key")
            held = held.withColumn(
                "key", explode(array_append(term_anchors(key, shapes), key))
            ).distinct()
        scoped = self.layout.scoped_queries().select(
            "scope", *self.batch.queries.columns
        )
        conditions = scoped.selectExpr(
            "scope", "query_key", "explode(flatten(clauses.conditions)) AS condition"
        )
        asked = conditions.select(
            "scope",
            "query_key",
            self._source_number(),
            expr("explode(condition.keys) AS key"),
        )
        visits = (
            asked.join(held, list(LOOKUP_KEY))
            .select("scope", "query_key", "shard")
            .distinct()
        )
        return self.layout.gather(
            materialize(scoped.join(visits, ["scope", "query_key"]))
        )

    def _source_number(self) -> Column:
        source = col("condition.source")
        family = source_family(source) if self._has_undeclared else source
        number = array_position(lit(self._families), family) - 1
        if self._has_undeclared:
            by_path = number + self._path_number(substr(source, length(family) + 1))
            number = when(
                family.isin(list(filter(is_undeclared, self._families))), by_path
            ).otherwise(number)
        return number.alias("source")

    def _path_number(self, path: Column) -> Column:
        """An undeclared path is hashed into the bits above those of its family."""
        return shiftleft(xxhash64(path), len(self._families).bit_length())

    @cached_property
    def _uses(self) -> DataFrame:
        """Where each condition stands in each query."""
        query = ("shard", "scope", "query_key", "index_types", "depth", "required")
        clauses = self.queries.selectExpr(
            *query, "posexplode(clauses) AS (clause, member)"
        )
        uses = clauses.selectExpr(
            *query, "clause", "member.*", "explode(member.conditions) AS condition"
        )
        return uses.select(
            "*", self._source_number(), expr("condition.id AS condition_id")
        )

    def _with_uses(self, postings: DataFrame) -> DataFrame:
        in_types = "size(index_types) = 0 OR array_contains(index_types, index_type)"
        return self.layout.join(postings, self._uses, CONDITION_KEY).filter(in_types)

    @cached_property
    def _conditions(self) -> DataFrame:
        """The distinct conditions of each shard and scope."""
        distinct = self._uses.groupBy("shard", *CONDITION_KEY).agg(
            expr("first(condition) AS condition")
        )
        return distinct.select("*", "condition.test", "condition.keys")

    def _sources(self, uses: DataFrame | None = None) -> DataFrame:
        """One row per document, scope and source, with its ``keys`` and ``values``.

        Given ``uses``, a document is opened into only those families on which one of them stands in its shard.
        """
        entries = []
        for number, family in enumerate(self._families):
            is_asked = array_contains("_by_name", number) | array_contains(
                "_everywhere", number
            )
            entries.append(or_empty(when(is_asked, self._entries(family))))
        kept = "shard", "scope", "_by_name", "_everywhere"
        listed = self._with_asked_families(uses).select(
            *kept, concat(*entries).alias("entries")
        )
        scopes = array(
            when(array_contains("_by_name", self._family_number()), col("scope")),
            when(array_contains("_everywhere", self._family_number()), GLOBAL_SCOPE),
        )
        filled = listed.selectExpr(*kept, "inline_outer(entries)").filter(
            "size(keys) > 0"
        )
        scoped = filled.select(
            "shard",
            "document",
            "source",
            "keys",
            "values",
            explode(scopes).alias("scope"),
        )
        return scoped.filter("scope IS NOT NULL")

    def _with_asked_families(self, uses: DataFrame | None) -> DataFrame:
        """The documents with the numbers of the families that are searched ``_by_name`` and ``_everywhere``."""
        if uses is None:
            asked = {
                "_by_name": self._needs.sources_by_name,
                "_everywhere": self._needs.sources_everywhere,
            }
            numbers = {
                name: [*map(self._families.index, families)]
                for name, families in asked.items()
            }
            documents = self._documents.withColumns(
                {name: lit(numbers[name]).cast("array<int>") for name in asked}
            )
        else:
            asked = uses.groupBy("shard", "scope").agg(
                collect_set(self._family_number()).alias("_by_name")
            )
            everywhere = asked.filter(col("scope") == GLOBAL_SCOPE).selectExpr(
                "shard", "_by_name AS _everywhere"
            )
            documents = self.layout.join(self._documents, asked, ["scope"], "left")
            documents = self.layout.join(documents, everywhere, [], "left")
        return documents.withColumn(
            "_everywhere", when(col("replica") == 0, col("_everywhere"))
        )

    def _entries(self, family: str) -> Column:
        def entry(number: Column, at_path: Column | None = None) -> Column:
            keys, values = source_entries(family, self.mapping, at_path)
            # With the address inside the entry, all passes read the same columns and share one shuffle.
            members = {
                "document": struct(*self._identity),
                "source": number,
                "keys": keys,
                "values": values,
            }
            return struct(*[member.alias(label) for label, member in members.items()])

        position = lit(self._families.index(family)).cast("bigint")
        if is_undeclared(family):
            return transform(
                "_paths", lambda at: entry(position + self._path_number(at.path), at)
            )
        return array(entry(position))

    @cached_property
    def _searched_sources(self) -> DataFrame:
        """The ``_sources`` on which some condition stands, with ``has_patterns`` and a ``mask`` of their keys."""
        keys = self._conditions.selectExpr(
            "shard", "scope", "source", "test", "explode(keys) AS key"
        )
        summaries = keys.groupBy("shard", "scope", "source").agg(
            bool_or(col("test").isin(*PATTERN_TESTS)).alias("has_patterns"),
            build_key_mask("key").alias("mask"),
        )
        # A shard that no query visits still counts for the statistics of its collection.
        if self.scored and self.layout.crowded:
            return self.layout.join(
                self._sources(), summaries, ["scope", "source"], "left"
            )
        return self.layout.join(
            self._sources(self._uses), summaries, ["scope", "source"]
        )

    @cached_property
    def _expansions(self) -> DataFrame:
        """The terms of the shard's vocabulary that each pattern accepts."""
        patterns = self._conditions.filter(col("test").isin(*PATTERN_TESTS))
        uses = self._uses.filter(col("condition.test").isin(*PATTERN_TESTS))
        searched = self.layout.join(
            self._sources(uses), uses, ["scope", "source"], "left_semi"
        )
        vocabulary = searched.selectExpr(
            "shard", "scope", "source", "explode(keys) AS key"
        ).distinct()
        condition, term = col("condition"), col("key")
        wanted = patterns.withColumn("anchor", explode(get_anchors(condition)))
        anchored = self._with_anchors(vocabulary, wanted)
        passes = matches_pattern(condition, term, self._needs.tests)
        if "automaton" in self._needs.tests:
            passes |= matches_linearly(
                when(condition.test == "automaton", condition.value), term
            )
        accepted = self.layout.join(
            anchored, wanted, ["scope", "source", "anchor"]
        ).filter(passes)
        return accepted.selectExpr(
            "shard", *CONDITION_KEY, "key", *_phrase_position_exprs("size(keys) - 1")
        ).distinct()

    def _with_anchors(self, vocabulary: DataFrame, wanted: DataFrame) -> DataFrame:
        """Each term once per ``anchor``, of only those shapes that are ``wanted`` in its own scope and source."""
        shapes = self._needs.anchor_shapes
        number = array_position(lit(shapes), anchor_shape(col("anchor")))
        asked = wanted.select(
            "shard", "scope", "source", number.alias("shape")
        ).distinct()
        cases = [
            (col("shape") == at, term_anchors(col("key"), [shape]))
            for at, shape in enumerate(shapes, 1)
        ]
        shaped = self.layout.join(vocabulary, asked, ["scope", "source"])
        return shaped.withColumn("anchor", explode(case_when(cases)))

    @cached_property
    def _phrase_words(self) -> DataFrame:
        """Each word of each phrase as a condition of its own, since a phrase's idf is the sum of theirs."""
        words = self._conditions.filter(f"test IN {PHRASE_TESTS}").selectExpr(
            "shard",
            "scope",
            "source",
            "condition_id AS phrase_id",
            "explode(keys) AS key",
        )
        return words.withColumn("condition_id", term_id(col("key")))

    def _lookups(self) -> DataFrame:
        """The keys to look for. A word of a phrase knows its ``offset`` and the number of ``words``."""
        direct = self._conditions.filter(
            f"test IN {PHRASE_TESTS} OR test NOT IN {PATTERN_TESTS}"
        )
        lookups = direct.selectExpr("*", "posexplode(keys) AS (place, key)").selectExpr(
            "shard",
            *CONDITION_KEY,
            "key",
            *_phrase_position_exprs("place"),
            "if(test = 'between', struct(condition.low, condition.high), NULL) AS ends",
        )
        derived = [self._expansions] if self._needs.anchor_shapes else []
        if self.scored and self._has_phrases:
            words = self._phrase_words.drop("phrase_id").distinct()
            derived.append(self.layout.join(words, direct, CONDITION_KEY, "left_anti"))
        for more in derived:
            lookups = lookups.unionByName(more, allowMissingColumns=True)
        # A union forgets how its parts were partitioned.
        return self.layout.gather(lookups) if derived else lookups

    def _found(self) -> DataFrame:
        """The occurrences of the keys that are looked for; the mask drops most others before the join.

        For scoring, each filled string field also has a row without key, which stands for the whole field.
        """
        keys = "array_append(keys, string(NULL))" if self.scored else "keys"
        sized = self._searched_sources.selectExpr("*", "size(keys) AS length")
        occurrences = sized.selectExpr("*", f"posexplode({keys}) AS (position, key)")
        is_wanted = when(isnull("key"), self._is_terms_of(*STRING_KINDS))
        candidates = occurrences.filter(
            is_wanted.otherwise(col("has_patterns") | might_contain("mask", "key"))
        ).selectExpr(
            "shard",
            *LOOKUP_KEY,
            "document",
            "position",
            "length",
            "get(`values`, position) AS value",
        )
        found = self.layout.join(
            candidates, self._lookups(), LOOKUP_KEY, "left" if self.scored else "inner"
        )
        if "between" in self._needs.tests:
            found = found.filter(is_within_bounds(col("ends"), col("value")))
        return found.filter("condition_id IS NOT NULL OR key IS NULL").select(
            "*", "document.*"
        )

    def _postings(self) -> DataFrame:
        """The documents that meet each condition; if scored once each, with ``tf`` and the field's ``length``."""
        found = self._found()
        posting = ("shard", *CONDITION_KEY, *self._identity, "length")
        if self._has_phrases:
            counted = self._phrase_starts(found, posting)
        else:
            counted = found.selectExpr(*posting, "1 AS tf")
        return (
            counted.groupBy(*posting).agg(expr("sum(tf) AS tf"))
            if self.scored
            else counted.select(*posting)
        )

    def _phrase_starts(self, found: DataFrame, posting: Sequence[str]) -> DataFrame:
        """Each word found votes for where its phrase would start; a start counts if all words vote for it.

        Rows of other conditions have no start and are simply counted. The votes for a phrase with slack are
        compared document by document.
        """
        start = "position - offset"
        loose = self._needs.phrase_slack > 0
        votes = expr(
            f"sort_array(collect_list(if(slack > 0, struct({start} AS start, offset, position), NULL)))"
        )
        grouped = found.groupBy(
            *posting,
            "words",
            "slack",
            expr(f"if(slack = 0, {start}, NULL) AS exact_start"),
        )
        counted = grouped.agg(
            expr("count(*) AS found"), *([votes.alias("votes")] if loose else [])
        )
        with_slack = f"WHEN slack > 0 THEN {SLOPPY_PHRASE_FREQ_SQL}" if loose else ""
        tf = f"CASE WHEN words IS NULL THEN found {with_slack} WHEN found = words THEN 1 END AS tf"
        return counted.selectExpr(*posting, tf).filter("tf > 0")

    def _with_score(self, postings: DataFrame) -> DataFrame:
        """The postings are a small part of all tokens, so storing them beats reading the texts twice."""
        postings = materialize(postings)
        is_word_or_field = col("condition_id").isNull() | col(
            "condition_id"
        ).startswith(term_id(lit("")))
        weights = compute_term_weights(
            postings.filter(self._is_terms_of(*STRING_KINDS) & is_word_or_field),
            self.layout,
        )
        if self._has_phrases:
            weights = with_phrase_weights(weights, self._phrase_words, self.layout)
        weighted = self.layout.join(
            self.layout.gather(postings), weights, WEIGHT_KEY, "left"
        )
        frequency = tf_saturation(col("tf"), col("length"), col("avg_length"))
        score = col("idf") * when(self._is_terms_of(Kind.TEXT), frequency).otherwise(
            1.0
        )
        return weighted.withColumn("score", coalesce(score, lit(1.0)))

    def _is_terms_of(self, *kinds: Kind) -> Column:
        names = [
            *self.mapping.names(*kinds),
            *(undeclared_field_name("", kind) for kind in kinds),
        ]
        numbers = [
            self._families.index(TERMS + name)
            for name in names
            if TERMS + name in self._families
        ]
        return self._family_number().isin(numbers)

    def _family_number(self) -> Column:
        return (
            col("source")
            .bitwiseAND(2 ** len(self._families).bit_length() - 1)
            .cast("int")
        )


def _phrase_position_exprs(offset: str) -> list[str]:
    """A key's ``offset`` in its phrase, and the phrase's ``words`` and ``slack``; all null for other conditions."""
    values = {"offset": offset, "words": "size(keys)", "slack": "condition.slack"}
    return [
        f"if(test IN {PHRASE_TESTS}, {value}, NULL) AS {name}"
        for name, value in values.items()
    ]
