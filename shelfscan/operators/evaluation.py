"""Evaluate ranking quality against relevance judgments."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    concat,
    count,
    count_if,
    desc,
    desc_nulls_last,
    inline_outer,
    lit,
    log2,
    posexplode,
    row_number,
    size,
    struct,
    transform,
    try_divide,
    when,
)

from shelfscan.functions.columns import let
from shelfscan.functions.relevance import (
    K1,
    B,
    relevance_order,
    quantize_score,
    tf_saturation,
)
from shelfscan.functions.text import term_count, term_frequencies, tokens
from shelfscan.operators.sequences import with_previous_sum
from shelfscan.operators.skew import lookup_join, top_n_per_key
from shelfscan.operators.statistics import TERM_KEY, compute_term_statistics
from shelfscan.schema import DOCUMENT_KEY
from shelfscan.sources.scratch import materialize

PAIR_KEY = ("search_id", *DOCUMENT_KEY)


def build_graded_pairs(
    judgments: DataFrame, searches: DataFrame, documents: DataFrame
) -> DataFrame:
    """Join each graded pair to its distinct search and stored document, with its mean grade as ``gain``."""
    gains = (
        judgments.dropna(subset="grade")
        .groupBy(*PAIR_KEY)
        .agg(avg("grade").alias("gain"))
    )
    with_searches = lookup_join(
        gains, searches.select("search_id", "sent_at", "search_text"), ["search_id"]
    )
    return with_searches.join(documents, list(DOCUMENT_KEY))


def compute_bm25_inputs(
    pairs: DataFrame,
    documents: DataFrame,
    fields: Sequence[str],
    *extra_columns: Column | str,
) -> DataFrame:
    """Return the statistics ``bm25`` needs, one row per search-document pair, field and distinct query term.

    A pair whose search has no terms keeps one row with null statistics.
    """

    def build_field_rows(field: str) -> Column:
        def build_term_row(field_tokens: Column, term: Column) -> Column:
            return struct(
                lit(field).alias("field_name"),
                term.token.alias("token"),
                term.tf.alias("repeats"),
                term_count(field_tokens, term.token).alias("tf"),
                size(field_tokens).alias("length"),
            )

        query_terms = term_frequencies(tokens("search_text"))
        return let(
            tokens(field),
            lambda field_tokens: transform(
                query_terms, lambda term: build_term_row(field_tokens, term)
            ),
        )

    term_counts = materialize(
        pairs.select(
            *PAIR_KEY,
            "gain",
            *extra_columns,
            inline_outer(concat(*map(build_field_rows, fields))),
        )
    )
    return term_counts.join(
        compute_term_statistics(documents, fields, term_counts.select(*TERM_KEY)),
        list(TERM_KEY),
        "left",
    )


def bm25(k1: float = K1, b: float = B) -> Column:
    """Return the contribution of a ``compute_bm25_inputs`` row to its pair's BM25 score."""
    weight = tf_saturation(col("tf"), col("length"), col("avg_length"), k1, b)
    return when(col("tf") > 0, col("repeats") * col("idf") * weight).otherwise(0.0)


def ndcg(scored: DataFrame, k: int = 10) -> DataFrame:
    """Compute NDCG@k per search, ranking by ``score``, along with the number of ``judged`` pairs."""

    def compute_dcg(order: list[Column], output_column: str) -> DataFrame:
        top_hits = top_n_per_key(scored, ["search_id"], order, k)
        return top_hits.groupBy("search_id").agg(
            F.sum(col("gain") / log2(col("hit_no") + 1)).alias(output_column)
        )

    counts = scored.groupBy("search_id").agg(count("*").alias("judged"))
    actual_dcg = compute_dcg(relevance_order(*DOCUMENT_KEY), "reached")
    ideal_dcg = compute_dcg([desc("gain")], "ideal")
    joined = counts.join(actual_dcg, "search_id").join(ideal_dcg, "search_id")
    return joined.select(
        "search_id", "judged", try_divide("reached", "ideal").alias("ndcg")
    )


def pairwise_agreement(scored: DataFrame) -> DataFrame:
    """Compute how often each ``ranker`` (an index into ``scores``) scores the higher-gain document higher.

    ``comparisons`` counts the document pairs that share a search and differ in gain. ``agreement``
    is the fraction of those pairs that are concordant, with tied scores counting half.

    Pairs are counted without enumerating them. The gains of each search are dense-ranked, and a pair is
    counted at the most significant bit in which its two ranks differ. That bit splits the documents into a
    higher and a lower group, and a running sum by score counts how many of the other group each one outscores.
    """
    gains = scored.select("search_id", "gain").distinct()
    levels = gains.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY search_id ORDER BY gain) - 1 AS level",
        "count(*) OVER (PARTITION BY search_id) AS levels",
    )
    bits = levels.filter("levels > 1").selectExpr(
        "*", "explode(sequence(0, length(bin(levels - 1)) - 1)) AS bit"
    )
    splits = bits.selectExpr(
        "*",
        "shiftright(level, bit + 1) AS above",
        "getbit(level, bit) = 1 AS is_higher",
    )

    group_keys = ("ranker", "search_id", "bit", "above")
    ranker_scores = scored.join(splits, ["search_id", "gain"]).select(
        "*", posexplode("scores").alias("ranker", "score")
    )
    per_score = ranker_scores.groupBy(
        *group_keys, quantize_score("score").alias("score")
    ).agg(
        count_if("is_higher").alias("higher"),
        count_if(~col("is_higher")).alias("lower"),
    )
    higher, lower = col("higher"), col("lower")
    running_counts = with_previous_sum(
        per_score, group_keys, ["score"], higher_below=higher, lower_below=lower
    )
    concordant = higher * col("lower_below")
    discordant = lower * col("higher_below")
    tied = higher * lower
    return running_counts.groupBy("ranker").agg(
        F.sum(concordant + discordant + tied).alias("comparisons"),
        (
            (F.sum(concordant) + F.sum(tied) / 2)
            / F.sum(concordant + discordant + tied)
        ).alias("agreement"),
    )


def compare_parameters(
    bm25_inputs: DataFrame, grid: Sequence[tuple[float, float]]
) -> DataFrame:
    """Grid-search ``(k1, b)`` by pairwise ``agreement``. ``best`` flags the highest, breaking ties by grid order."""
    scores = array(*[F.sum(bm25(k1, b)) for k1, b in grid])
    scored = materialize(
        bm25_inputs.groupBy(*PAIR_KEY, "gain").agg(scores.alias("scores"))
    )
    grid_rows = [
        {"ranker": ranker, "k1": k1, "b": b} for ranker, (k1, b) in enumerate(grid)
    ]
    grid_df = bm25_inputs.sparkSession.createDataFrame(pa.Table.from_pylist(grid_rows))
    # An unpartitioned window is safe here: there is only one row per grid entry.
    rank = row_number().over(Window.orderBy(desc_nulls_last("agreement"), "ranker"))
    results = grid_df.join(pairwise_agreement(scored), "ranker", "left").fillna(
        {"comparisons": 0}
    )
    return results.select(
        "k1", "b", "comparisons", "agreement", (rank == 1).alias("best")
    )
