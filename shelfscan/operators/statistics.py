"""Text analysis and term statistics for relevance ranking."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    broadcast,
    ceil,
    col,
    count,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    pmod,
    size,
    struct,
    xxhash64,
)

from shelfscan.functions.relevance import idf
from shelfscan.functions.text import term_frequencies, tokens
from shelfscan.operators.skew import prefilter, task_count
from shelfscan.schema import DOCUMENT_KEY, DOCUMENT_MAPPING, Field, Kind, Mapping
from shelfscan.sources.scratch import materialize

FIELD_KEY = ("index_name", "field_name")
TERM_KEY = (*FIELD_KEY, "token")

# Safe as a sentinel because real tokens are never empty.
FIELD_TOTAL_TOKEN = ""

SPLITS_PER_TASK = 4


def analyze(documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Tokenize each field into ordered ``<field>_tokens``, with term frequencies in ``<field>_counts``."""
    tokenized_df = documents.select(
        *DOCUMENT_KEY, *[tokens(field).alias(f"{field}_tokens") for field in fields]
    )
    return tokenized_df.withColumns(
        {f"{field}_counts": term_frequencies(f"{field}_tokens") for field in fields}
    )


def analyzed_mapping(fields: Sequence[str]) -> Mapping:
    """Return a mapping for searching the output of ``analyze`` like the original documents, without re-tokenizing."""
    analyzed_fields = {
        name: Field(
            name, Kind.TEXT, (f"{name}_tokens",), multi_valued=True, analyzed=True
        )
        for name in fields
    }
    return Mapping(DOCUMENT_MAPPING.only(*DOCUMENT_KEY).fields | analyzed_fields)


def postings(documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Explode each document into one row per ``field_name`` and distinct ``token``, with ``tf`` and field ``length``.

    Each field with tokens also gets a ``FIELD_TOTAL_TOKEN`` row whose ``tf`` is the field length.
    Aggregating that row like any other term yields the field-level statistics in the same pass.
    """
    field_total = struct(
        lit(FIELD_TOTAL_TOKEN).alias("token"), col("length").alias("tf")
    )
    exploded_terms = inline(array_append(term_frequencies("words"), field_total))
    return (
        _get_non_empty_fields(documents, fields)
        .select("*", exploded_terms)
        .drop("words")
    )


def _get_non_empty_fields(documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    field_structs = [
        struct(lit(field).alias("field_name"), tokens(field).alias("words"))
        for field in fields
    ]
    exploded_df = (
        documents.withColumn("_texts", array(*field_structs))
        .selectExpr("*", "inline_outer(_texts)")
        .drop("_texts")
    )
    return exploded_df.withColumn("length", size("words")).filter("length > 0")


def term_counts(
    postings_df: DataFrame, sign_col: str | None = None, within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``postings`` into ``df`` and ``total_tf`` per term. Rows where ``sign_col`` is -1 are subtracted.

    ``within`` lists additional grouping columns.
    """
    weight = col(sign_col) if sign_col else lit(1)
    return postings_df.groupBy(*TERM_KEY, *within).agg(
        F.sum(weight).alias("df"), F.sum(weight * col("tf")).alias("total_tf")
    )


def compute_store_term_counts(documents: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Compute ``term_counts`` once for an entire store, keeping task size bounded as the store grows.

    A small collection is aggregated in one task, so its terms are never shuffled. A large one is salted into splits
    whose partial counts are merged. There are fewer large collections than splits, few enough to broadcast.
    """
    document_count = documents.count()
    num_partitions = task_count(documents.sparkSession, document_count)
    num_splits = ceil(
        count("*") * num_partitions * SPLITS_PER_TASK / max(document_count, 1)
    ).alias("pieces")
    large_collections = (
        documents.groupBy("index_name").agg(num_splits).filter("pieces > 1")
    )
    salted_df = documents.join(
        broadcast(large_collections), "index_name", "left"
    ).select(
        "index_name", *fields, pmod(xxhash64(*DOCUMENT_KEY), "pieces").alias("piece")
    )
    postings_df = postings(
        salted_df.repartition(num_partitions, "index_name", "piece"), fields
    )
    counts = materialize(term_counts(postings_df, within=["piece"]))
    merged_counts = merge_counts(
        counts.filter(isnotnull("piece")).repartition(num_partitions, *TERM_KEY)
    )
    return counts.filter(isnull("piece")).drop("piece").unionByName(merged_counts)


def compute_term_count_deltas(
    removed_df: DataFrame, added_df: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Compute the net change in ``term_counts`` from removing and adding documents."""
    signed_dfs = [
        documents.select("index_name", *fields, lit(sign).alias("sign"))
        for documents, sign in ((removed_df, -1), (added_df, 1))
    ]
    return term_counts(
        postings(signed_dfs[0].union(signed_dfs[1]), fields), "sign"
    ).filter("df != 0 OR total_tf != 0")


def merge_counts(counts: DataFrame) -> DataFrame:
    """Sum ``term_counts`` and their deltas, dropping terms that no longer occur in any document."""
    return (
        counts.groupBy(*TERM_KEY)
        .agg(*[F.sum(name).alias(name) for name in ("df", "total_tf")])
        .filter("df > 0")
    )


def field_statistics(counts: DataFrame) -> DataFrame:
    """Return ``doc_count`` and ``avg_length`` per field, counting only documents with tokens in that field."""
    field_totals = counts.filter(col("token") == FIELD_TOTAL_TOKEN)
    return field_totals.select(
        *FIELD_KEY,
        col("df").alias("doc_count"),
        (col("total_tf") / col("df")).alias("avg_length"),
    )


def token_statistics(
    counts: DataFrame, field_stats: DataFrame | None = None
) -> DataFrame:
    """Add ``idf`` and ``field_statistics`` to stored ``term_counts``, using ``field_stats`` if provided."""
    field_stats = field_statistics(counts) if field_stats is None else field_stats
    joined_df = counts.filter(col("token") != FIELD_TOTAL_TOKEN).join(
        field_stats, list(FIELD_KEY)
    )
    return joined_df.withColumn("idf", idf(col("doc_count"), col("df")))


def compute_term_statistics(
    documents: DataFrame, fields: Sequence[str], requested_terms: DataFrame
) -> DataFrame:
    """Compute ``df``, ``idf`` and ``avg_length`` for at least the requested (``index_name``, ``token``) pairs."""
    distinct_tokens = explode(array_append(array_distinct("words"), FIELD_TOTAL_TOKEN))
    document_terms = _get_non_empty_fields(documents, fields).select(
        *FIELD_KEY, "length", distinct_tokens.alias("token")
    )
    filter_keys = requested_terms.select(
        "index_name", explode(array("token", lit(FIELD_TOTAL_TOKEN))).alias("token")
    )
    counts = (
        prefilter(document_terms, filter_keys)
        .groupBy(*TERM_KEY)
        .agg(count("*").alias("df"), F.sum("length").alias("total_tf"))
    )
    return token_statistics(materialize(counts)).select(
        *TERM_KEY, "df", "idf", "avg_length"
    )
