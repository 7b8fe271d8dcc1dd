"""Approximations for queries whose exact results would require joining every search with most of the store."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    col,
    collect_list,
    concat,
    count,
    count_if,
    desc,
    element_at,
    explode,
    explode_outer,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_entries,
    percentile_approx,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from shelfscan.functions.columns import digest, evaluate_once, or_empty
from shelfscan.functions.relevance import tf_saturation
from shelfscan.functions.text import term_count, term_frequencies, tokens
from shelfscan.operators.skew import (
    broadcast_if_small,
    lookup_join,
    prefilter,
    top_n_per_key,
)
from shelfscan.operators.statistics import compute_term_statistics
from shelfscan.schema import DOCUMENT_KEY
from shelfscan.sources.scratch import materialize

# 2**13 registers give a HyperLogLog sketch a standard error of about 1.2%.
SKETCH_BITS = 13
ERROR_TOLERANCE = 0.03
PERCENTILE_ACCURACY = 2000


def estimate_vocabulary_sizes(documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Count ``documents`` and ``tokens`` and estimate ``vocabulary`` per collection and overall (null ``index_name``)."""
    all_tokens = concat(*map(tokens, fields))
    token_rows = documents.select(
        "index_name", posexplode_outer(all_tokens).alias("position", "token")
    )
    collection_stats = token_rows.groupBy("index_name").agg(
        count_if(zeroifnull("position") == 0).alias("documents"),
        count("token").alias("tokens"),
        hll_sketch_agg("token", SKETCH_BITS).alias("sketch"),
    )
    grand_total = collection_stats.selectExpr(
        "NULL", "sum(documents)", "sum(tokens)", "hll_union_agg(sketch)"
    )
    estimates = collection_stats.union(grand_total).withColumn(
        "vocabulary", hll_sketch_estimate("sketch")
    )
    return estimates.drop("sketch").fillna(0)


def estimate_latency_percentiles(
    searches: DataFrame, percentiles: Sequence[int] = (50, 95, 99)
) -> DataFrame:
    """Return the count of timed ``searches``, ``max_ms`` and approximate ``p<n>_ms`` percentiles per collection."""
    summary = (
        searches.dropna(subset="took_ms")
        .groupBy("index_name")
        .agg(
            count("*").alias("searches"),
            F.max("took_ms").alias("max_ms"),
            percentile_approx(
                "took_ms",
                [percent / 100 for percent in percentiles],
                PERCENTILE_ACCURACY,
            ).alias("marks"),
        )
    )
    percentile_columns = {
        f"p{percent}_ms": col("marks")[i] for i, percent in enumerate(percentiles)
    }
    return summary.withColumns(percentile_columns).drop("marks")


def estimate_totals(documents: DataFrame, searches: DataFrame, field: str) -> DataFrame:
    """Add ``estimated_total`` to each search: the number of documents in all collections matching any of its terms.

    The total is bounded by the maximum and the sum of the terms' exact document frequencies. HyperLogLog sketches
    are much more expensive to shuffle than counts, so they are merged only when those bounds are far apart.
    """
    tokenized_searches = searches.withColumn(
        "words", sort_array(array_distinct(tokens("search_text")))
    )
    tokenized_searches = materialize(
        tokenized_searches.withColumn("query_key", digest("words"))
    )
    query_terms = tokenized_searches.selectExpr(
        "query_key", "explode(words) AS token"
    ).distinct()

    hashed = documents.withColumn("document", xxhash64(*DOCUMENT_KEY))
    postings = hashed.select(
        "document", explode(array_distinct(tokens(field))).alias("token")
    )
    aggregates = count("*").alias("df"), hll_sketch_agg("document", SKETCH_BITS).alias(
        "sketch"
    )
    term_stats = materialize(
        prefilter(postings, query_terms.select("token"))
        .groupBy("token")
        .agg(*aggregates)
    )

    by_query = query_terms.join(term_stats, "token").groupBy("query_key")
    bounds = by_query.agg(
        F.max("df").alias("low"),
        F.sum("df").alias("high"),
        collect_list("token").alias("found"),
    )
    bounds = materialize(bounds)
    loose_bounds = bounds.filter(col("high") > col("low") * (1 + ERROR_TOLERANCE))
    sketches = loose_bounds.selectExpr("query_key", "explode(found) AS token").join(
        term_stats, "token"
    )
    union_counts = sketches.groupBy("query_key").agg(
        hll_sketch_estimate(hll_union_agg("sketch")).alias("united")
    )
    estimates = bounds.join(union_counts, "query_key", "left").selectExpr(
        "query_key", "greatest(low, least(high, united)) AS estimated_total"
    )
    return lookup_join(tokenized_searches, estimates, ["query_key"], "left").fillna(
        {"estimated_total": 0}
    )


def approximate_top_hits(
    documents: DataFrame,
    searches: DataFrame,
    field: str,
    top_n: int = 10,
    max_combination_size: int = 6,
) -> DataFrame:
    """Return the approximate top hits for each search across all collections, with exact scores.

    Single-term champion lists are not enough, since the top hits match several terms. Instead, a list of the
    ``top_n`` documents is built for each combination of query terms, from all matching texts regardless of length.
    A search scores only the documents on its lists, so cost scales with documents plus searches rather than their
    product. Results are exact for searches of up to ``max_combination_size`` terms. Longer searches only get lists
    for each sliding window of that many terms, ordered by weight, so their candidate set is approximate.
    """
    tokenized_searches = searches.withColumn(
        "counts", term_frequencies(tokens("search_text"))
    )
    tokenized_searches = materialize(
        tokenized_searches.withColumn("query_key", digest("counts"))
    )
    queries = materialize(_weighted_queries(documents, tokenized_searches, field))

    subset = explode(_combinations(col("terms"), max_combination_size)).alias("part")
    subsets = materialize(
        queries.select("query_key", "avg_length", subset).withColumn(
            "list_key", digest("part")
        )
    )
    champions = _build_champion_lists(
        documents, field, subsets.drop("query_key").dropDuplicates(["list_key"]), top_n
    )
    texts = champions.join(documents, list(DOCUMENT_KEY)).select(
        "list_key", *DOCUMENT_KEY, tokens(field).alias("words")
    )

    candidates = (
        subsets.select("query_key", "list_key")
        .join(texts, "list_key")
        .drop("list_key")
        .distinct()
    )
    score = _score(
        "terms", lambda token: term_count(col("words"), token), F.size("words")
    )
    scored = candidates.join(queries, "query_key").select(
        "query_key", *DOCUMENT_KEY, score.alias("score")
    )
    top_hits = top_n_per_key(
        scored, ["query_key"], [desc("score"), *DOCUMENT_KEY], top_n
    )
    return lookup_join(
        tokenized_searches.select("search_id", "query_key"), top_hits, ["query_key"]
    )


def _build_champion_lists(
    documents: DataFrame, field: str, subsets: DataFrame, top_n: int
) -> DataFrame:
    """Return the top documents containing every term of each subset (``part``), scored on those terms only.

    Each document's term combinations are extended one term at a time and pruned, Apriori-style, when no search
    uses them. The pruning is lossless because every subset of a searched combination is also searched.
    """
    subsets = subsets.withColumn(
        "combination", array_join(sort_array("part.token"), " ")
    )
    subset_lookup = broadcast_if_small(subsets)
    subset_keys = broadcast_if_small(subsets.select("combination").distinct())
    tokenized = documents.select(
        *DOCUMENT_KEY, evaluate_once(tokens(field)).alias("words")
    )
    term_counts = tokenized.select(
        *DOCUMENT_KEY,
        F.size("words").alias("length"),
        evaluate_once(term_frequencies("words")).alias("counts"),
    )
    candidates = term_counts.withColumn("held", F.slice("counts", 1, 0))
    for size in range(subset_lookup.agg(F.max(F.size("part"))).first()[0] or 1):
        extended = candidates.withColumn(
            "held", explode_outer(_extend_combinations(size))
        )
        candidates = extended.withColumn(
            "combination", array_join("held.token", " ")
        ).join(subset_keys, "combination", "left_semi")
    matched = candidates.join(subset_lookup, "combination")
    score = _score("part", lambda token: map_from_entries("held")[token], col("length"))
    scored = matched.select("list_key", *DOCUMENT_KEY, score.alias("score"))
    return top_n_per_key(scored, ["list_key"], [desc("score"), *DOCUMENT_KEY], top_n)


def _weighted_queries(
    documents: DataFrame, tokenized_searches: DataFrame, field: str
) -> DataFrame:
    """Return each distinct query with its ``terms`` that occur in the corpus, sorted by descending weight."""
    query_terms = tokenized_searches.select("query_key", inline("counts")).distinct()
    single_index = {"index_name": lit("")}
    term_stats = compute_term_statistics(
        documents.withColumns(single_index),
        [field],
        query_terms.withColumns(single_index),
    )
    terms = collect_list(struct((col("tf") * col("idf")).alias("weight"), "token"))
    return (
        query_terms.join(term_stats, "token")
        .groupBy("query_key")
        .agg(
            sort_array(terms, asc=False).alias("terms"),
            F.max("avg_length").alias("avg_length"),
        )
    )


def _extend_combinations(size: int) -> Column:
    """Return the ``held`` combination plus, if it has ``size`` terms, one extension per later-sorting document term."""
    current = col("held")
    next_terms = (
        F.filter("counts", lambda term: term.token > current[size - 1].token)
        if size
        else col("counts")
    )
    extensions = when(
        F.size(current) == size,
        transform(next_terms, lambda term: array_append(current, term)),
    )
    return array_prepend(or_empty(extensions), current)


def _combinations(items: Column, span: int) -> Column:
    """Combine each item with every subset of the next ``span - 1`` items, keeping output linear in query length."""
    patterns = lit(
        [
            [0, *offsets]
            for size in range(span)
            for offsets in combinations(range(1, span), size)
        ]
    )

    def build_combinations_at(_: Column, start: Column) -> Column:
        in_bounds = F.filter(
            patterns, lambda pattern: start + element_at(pattern, -1) < F.size(items)
        )
        return transform(
            in_bounds,
            lambda pattern: transform(pattern, lambda offset: items[start + offset]),
        )

    return flatten(transform(items, build_combinations_at))


def _score(
    terms_column: str, tf: Callable[[Column], Column], doc_length: Column
) -> Column:
    def add_term_score(acc: Column, term: Column) -> Column:
        return acc + term.weight * tf_saturation(
            tf(term.token), doc_length, col("avg_length")
        )

    return aggregate(terms_column, lit(0.0), add_term_score)
