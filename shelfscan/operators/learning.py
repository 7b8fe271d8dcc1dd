"""Linear learning-to-rank model trained on human relevance judgments."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_join,
    avg,
    bround,
    col,
    concat,
    explode,
    expr,
    lit,
    log1p,
    posexplode,
    signum,
    size,
    try_divide,
    when,
    zeroifnull,
    zip_with,
)

from shelfscan.functions.columns import sum_of
from shelfscan.functions.text import tokens
from shelfscan.operators.evaluation import PAIR_KEY, bm25, compute_bm25_inputs
from shelfscan.operators.skew import lookup_join
from shelfscan.schema import TEXT_FIELDS

WORD_FEATURES = ("score", "words", "share", "length")
DOCUMENT_FEATURES = (
    "phrase_in_title",
    "mean_rating",
    "is_rated",
    "is_live",
    "in_stock",
)
FEATURES = (
    *(f"{field}_{name}" for field in TEXT_FIELDS for name in WORD_FEATURES),
    *DOCUMENT_FEATURES,
)

RIDGE_PENALTY = 0.01
WEIGHT_DECIMALS = 6


def extract_features(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """Compute ``FEATURES`` for each pair from ``evaluation.build_graded_pairs``. No feature uses the grades."""
    doc_features = [
        zeroifnull(value.cast("double")).alias(name)
        for name, value in _document_features().items()
    ]
    bm25_inputs = compute_bm25_inputs(
        pairs, documents, TEXT_FIELDS, "sent_at", *doc_features
    )
    word_features = [
        zeroifnull(value).alias(f"{field}_{name}")
        for field in TEXT_FIELDS
        for name, value in _word_features(field).items()
    ]
    return bm25_inputs.groupBy(*PAIR_KEY, "gain", "sent_at", *DOCUMENT_FEATURES).agg(
        *word_features
    )


def _word_features(field: str) -> dict[str, Column]:
    in_field = col("field_name") == field
    match_indicator = when(in_field, signum("tf"))
    return {
        "score": F.sum(when(in_field, bm25())),
        "words": F.sum(match_indicator),
        "share": avg(match_indicator),
        "length": log1p(F.max(when(in_field, col("length")))),
    }


def _document_features() -> dict[str, Column]:
    def normalize_and_pad(column: str) -> Column:
        return concat(lit(" "), array_join(tokens(column), " "), lit(" "))

    ratings = array_compact("ratings")
    rating_sum = aggregate(ratings, lit(0.0), lambda acc, rating: acc + rating)
    return {
        "phrase_in_title": normalize_and_pad("title").contains(
            normalize_and_pad("search_text")
        ),
        "mean_rating": try_divide(rating_sum, size(ratings)),
        "is_rated": size(ratings) > 0,
        "is_live": col("status") == "live",
        "in_stock": col("stock") > 0,
    }


def train_ranker(examples: DataFrame) -> DataFrame:
    """Fit the ranking model and return it as a DataFrame of ``feature`` and ``weight``.

    Uses ridge regression on values mean-centred per search, which fits pairwise differences within a search
    without enumerating them. Spark computes the Gram matrix; only that small system is solved on the driver.
    """
    columns = (*FEATURES, "gain")
    means = examples.groupBy("search_id").agg(array(*map(avg, columns)).alias("means"))
    centred = zip_with(array(*columns), "means", lambda value, mean: value - mean)
    vectors = lookup_join(examples, means, ["search_id"]).select(
        explode(array(centred)).alias("centred")
    )
    by_row = vectors.select(
        "centred", posexplode("centred").alias("row", "value")
    ).groupBy("row")
    product_sums = by_row.agg(
        *[expr(f"sum(value * centred[{col_idx}])") for col_idx in range(len(columns))]
    )

    matrix = np.zeros((len(columns), len(columns)))
    for row_idx, *values in product_sums.collect():
        matrix[row_idx] = values
    gram, target = matrix[:-1, :-1], matrix[:-1, -1]
    weights = np.linalg.solve(gram + RIDGE_PENALTY * np.diag(np.diag(gram) + 1), target)
    # Floating-point sums vary slightly between runs, so round the weights to keep them reproducible.
    model = pa.table(
        {"feature": FEATURES, "weight": np.around(weights, WEIGHT_DECIMALS)}
    )
    return examples.sparkSession.createDataFrame(model).coalesce(1)


def with_learned_score(examples: DataFrame, model: DataFrame) -> DataFrame:
    """Add the ``score`` predicted by a ``train_ranker`` model, which has one row per feature."""
    score = sum_of(col(row.feature) * row.weight for row in sorted(model.collect()))
    return examples.withColumn("score", bround(score, 9))
