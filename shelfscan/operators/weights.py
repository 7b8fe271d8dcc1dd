"""Term and phrase weights for a batch, aggregated over entire collections and redistributed to their shards."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from shelfscan.functions.relevance import idf
from shelfscan.operators.sharding import ShardLayout

CONDITION_KEY = ("scope", "source", "condition_id")
WEIGHT_KEY = ("index_name", *CONDITION_KEY)


def compute_term_weights(postings: DataFrame, layout: ShardLayout) -> DataFrame:
    """Compute ``idf`` and ``avg_length`` for each term, with one row per shard that contains it.

    In ``postings``, a null condition represents the entire field. The first window has one row per
    shard, and the second is local to a shard.
    """
    shard_stats = postings.groupBy("shard", *WEIGHT_KEY).agg(
        expr("count(*) AS df"), expr("sum(length) AS tokens")
    )
    term_window = Window.partitionBy(*WEIGHT_KEY)
    global_stats = layout.gather(
        shard_stats.withColumns(
            {name: F.sum(name).over(term_window) for name in ("df", "tokens")}
        )
    )

    field_window = Window.partitionBy("index_name", "scope", "source", "shard")
    field_stats = expr(
        "max(if(condition_id IS NULL, struct(df, tokens / df AS avg_length), NULL))"
    ).over(field_window)
    term_idf = idf(col("field.df"), col("df"))
    return global_stats.withColumn("field", field_stats).select(
        "shard", *WEIGHT_KEY, term_idf.alias("idf"), "field.avg_length"
    )


def with_phrase_weights(
    weights: DataFrame, phrase_terms: DataFrame, layout: ShardLayout
) -> DataFrame:
    """Add a row for each phrase, with its IDF summed over its terms, including duplicates."""
    contributions = layout.join(
        weights, phrase_terms.drop("key"), CONDITION_KEY, "left"
    ).selectExpr(
        "*", "explode(array_compact(array(condition_id, phrase_id))) AS counted_for"
    )
    total_idf = expr(
        "if(bool_or(counted_for = condition_id), max(idf), sum(idf)) AS idf"
    )
    aggregated = contributions.groupBy("shard", *WEIGHT_KEY[:-1], "counted_for").agg(
        total_idf, expr("max(avg_length) AS avg_length")
    )
    return aggregated.withColumnRenamed("counted_for", "condition_id")
