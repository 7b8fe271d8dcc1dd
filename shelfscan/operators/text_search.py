"""Zero-hit detection, query relaxation and response building for a log of free-text searches."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_position,
    col,
    collect_list,
    collect_set,
    count,
    create_map,
    explode,
    lit,
    max_by,
    min_by,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from shelfscan.functions import json_write
from shelfscan.functions.columns import or_empty
from shelfscan.functions.text import tokens
from shelfscan.operators.batch import SearchBatch
from shelfscan.operators.index import ShardedIndex
from shelfscan.operators.responses import build_response_parts
from shelfscan.operators.skew import lookup_join
from shelfscan.plans.conditions import clause, word_conditions
from shelfscan.plans.request_table import prepare_text_searches
from shelfscan.schema import DOCUMENT_KEY
from shelfscan.sources.scratch import materialize


def find_zero_hit_searches(
    documents: DataFrame, searches: DataFrame, fields: Sequence[str]
) -> DataFrame:
    """Return the searches with no matching term in the given fields of their collection."""
    batch = SearchBatch(prepare_text_searches(searches, *fields))
    return lookup_join(
        batch.requests,
        ShardedIndex(documents, batch).matched_queries(),
        ["query_key"],
        "left_anti",
    )


def relax(documents: DataFrame, searches: DataFrame, field: str) -> DataFrame:
    """Drop the rarest terms from each AND query until it has hits. Adds ``words``, ``kept`` and ``total``.

    The drop order does not depend on intermediate results, so no query has to be retried. A single pass
    counts the documents for each set of matched terms. With terms sorted by descending document frequency,
    the longest prefix contained in one of those sets is kept.
    """
    tokenized_df = searches.withColumn("words", array_distinct(tokens("search_text")))
    clauses = transform(
        "words", lambda term: clause(word_conditions(field, array(term)))
    )
    batch = SearchBatch(
        tokenized_df.withColumns(
            {"index_names": array("index_name"), "clauses": clauses}
        )
    )
    index = ShardedIndex(documents, batch)

    matched_terms = (
        index.matches()
        .groupBy(*index.hit_keys)
        .agg(sort_array(collect_set("clause")).alias("held"))
    )
    term_set_counts = materialize(
        matched_terms.groupBy("query_key", "held").agg(count("*").alias("documents"))
    )
    grouped_by_term = term_set_counts.withColumn("word_no", explode("held")).groupBy(
        "query_key", "word_no"
    )
    terms_by_frequency = sort_array(collect_list(struct(-col("df"), "word_no"))).word_no
    term_orders = (
        grouped_by_term.agg(F.sum("documents").alias("df"))
        .groupBy("query_key")
        .agg(terms_by_frequency.alias("order"))
    )

    missing_flags = transform(
        "order", lambda term_index: ~array_contains("held", term_index)
    )
    matched_prefix = F.slice(
        "order",
        1,
        (array_position(array_append(missing_flags, True), True) - 1).cast("int"),
    )
    grouped_by_prefix = lookup_join(
        term_set_counts, term_orders, ["query_key"]
    ).groupBy("query_key", matched_prefix.alias("run"))
    longest_prefixes = (
        grouped_by_prefix.agg(F.sum("documents").alias("total"))
        .groupBy("query_key")
        .agg(*[max_by(name, size("run")).alias(name) for name in ("run", "total")])
    )
    results_df = batch.answer(longest_prefixes, total=lit(0))
    return results_df.withColumn(
        "kept",
        F.filter(
            "words", lambda _, term_index: array_contains(or_empty("run"), term_index)
        ),
    )


def get_response_sections(searches: DataFrame) -> DataFrame:
    """Select the first search per ``call_id`` as the ``data`` section and the last, if different, as ``data_att``."""
    search_struct = struct(*[name for name in searches.columns if name != "call_id"])
    first_last_df = searches.groupBy("call_id").agg(
        min_by(search_struct, "search_id").alias("first"),
        max_by(search_struct, "search_id").alias("last"),
    )
    secondary_search = when(
        col("last.search_id") != col("first.search_id"), col("last")
    )
    section_entries = explode(
        create_map(lit("data"), col("first"), lit("data_att"), secondary_search)
    )
    sections = first_last_df.select(
        "call_id", section_entries.alias("section", "search")
    ).filter(col("search").isNotNull())
    return sections.select("call_id", "section", "search.*")


def build_call_responses(
    documents: DataFrame, sections: DataFrame, hits: DataFrame
) -> DataFrame:
    """Build each call's response parts from its ``sections`` (including ``total``) and their paginated ``hits``."""
    hit_documents = hits.select("search_id", "hit_no", *DOCUMENT_KEY).join(
        documents, list(DOCUMENT_KEY)
    )
    return build_response_parts(
        sections,
        hit_documents.withColumn("source", json_write.document_json()),
        "call_id",
        "search_id",
    )
