"""Top-k document retrieval using whole passages as queries.

A passage shares common terms with most of a collection, so producing a row per passage, document and term
would overload the cluster. Instead, Spark cogroups the postings of a block of documents with the terms of a
group of passages, keeping only terms present on both sides. Each task derives a score threshold from the rare
terms, prunes the postings of common terms that cannot reach it, and scores the remaining candidates
exactly (MaxScore; Turtle and Flood 1995).
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, inline, lit, pmod

from shelfscan.functions.relevance import (
    SCORE_DECIMALS,
    relevance_order,
    idf,
    tf_saturation,
)
from shelfscan.functions.text import term_frequencies, tokens
from shelfscan.operators.skew import broadcast_if_small, top_n_per_key
from shelfscan.operators.statistics import FIELD_TOTAL_TOKEN, postings
from shelfscan.sources.scratch import materialize

DOCUMENTS_PER_BLOCK = 10_000
PASSAGES_PER_GROUP = 20_000
PRUNING_FRACTION = 0.5


def find_top_documents(
    documents: DataFrame,
    passages: DataFrame,
    top_k: int,
    block_size: int = DOCUMENTS_PER_BLOCK,
    group_size: int = PASSAGES_PER_GROUP,
) -> DataFrame:
    """Return the exact top-k documents (``doc_id``, ``text``) by BM25 for each passage (``item_id``, ``text``)."""
    parallelism = documents.sparkSession.sparkContext.defaultParallelism
    block = pmod(
        F.hash("doc_id"),
        lit(max(math.ceil(documents.count() / block_size), parallelism)),
    )
    group = pmod(
        F.hash("item_id"), lit(max(math.ceil(passages.count() / group_size), 1))
    )

    query_terms = passages.select(
        "item_id", group.alias("group"), inline(term_frequencies(tokens("text")))
    )
    group_terms = query_terms.select(
        "group", explode(array("token", lit(FIELD_TOTAL_TOKEN))).alias("token")
    ).distinct()
    matches = postings(documents, ["text"]).join(
        broadcast_if_small(group_terms), "token"
    )
    matches = materialize(
        matches.select("group", block.alias("block"), "doc_id", "token", "tf", "length")
    )

    term_window = Window.partitionBy("group", "token")
    term_stats = materialize(
        matches.groupBy("group", "block", "token").agg(
            F.sum(count("*")).over(term_window).alias("df"),
            F.sum(F.sum("tf")).over(term_window).alias("total_tf"),
        )
    )
    field_stats = term_stats.filter(col("token") == FIELD_TOTAL_TOKEN).selectExpr(
        "max(df)", "max(total_tf / df)"
    )
    doc_count, avg_length = (lit(stat or 1) for stat in field_stats.first())

    query_weights = query_terms.join(term_stats, ["group", "token"]).select(
        "group",
        "block",
        "item_id",
        "token",
        (col("tf") * idf(doc_count, col("df"))).alias("weight"),
    )
    doc_weights = matches.select(
        "group",
        "block",
        "doc_id",
        "token",
        tf_saturation(col("tf"), col("length"), avg_length).alias("weight"),
    )
    cogrouped = query_weights.groupBy("group", "block").cogroup(
        doc_weights.groupBy("group", "block")
    )
    block_hits = cogrouped.applyInArrow(
        lambda left, right: _top_hits_in_block(left, right, top_k),
        "item_id bigint, doc_id bigint, score double",
    )
    return top_n_per_key(block_hits, ["item_id"], relevance_order("doc_id"), top_k)


def _top_hits_in_block(
    query_weights: pa.Table, doc_weights: pa.Table, top_k: int
) -> pa.Table:
    vocabulary = pc.unique(doc_weights["token"])
    doc_ids, doc_indices = np.unique(
        doc_weights["doc_id"].to_numpy(), return_inverse=True
    )
    block = _Postings(
        pc.index_in(doc_weights["token"], vocabulary).to_numpy(),
        doc_indices,
        doc_weights["weight"].to_numpy(),
    )
    encoded = query_weights.append_column(
        "word", pc.index_in(query_weights["token"], vocabulary)
    )
    passages = encoded.group_by("item_id", use_threads=False).aggregate(
        [("word", "list"), ("weight", "list")]
    )
    hits = []
    for passage in passages.to_pylist():
        top_docs, scores = block.best(
            np.array(passage["word_list"]), np.array(passage["weight_list"]), top_k
        )
        hits += [
            {"item_id": passage["item_id"], "doc_id": doc_ids[doc_idx], "score": score}
            for doc_idx, score in zip(top_docs, scores)
        ]
    return pa.Table.from_pylist(
        hits,
        pa.schema({"item_id": pa.int64(), "doc_id": pa.int64(), "score": pa.float64()}),
    )


class _Postings:
    """Weighted postings for one block, sorted by term and document."""

    def __init__(self, words: np.ndarray, documents: np.ndarray, weights: np.ndarray):
        keys = words.astype(np.int64) << 32 | documents
        order = np.argsort(keys)
        self._keys = keys[order]
        self._documents = documents[order]
        self._weights = weights[order]
        self._sizes = np.bincount(words)
        self._starts = np.cumsum(self._sizes) - self._sizes
        self._heaviest = np.maximum.reduceat(self._weights, self._starts)

    def best(
        self, words: np.ndarray, weights: np.ndarray, top_k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top-k documents and scores, ranked as in ``relevance_order``; ties go to the lowest index."""
        order = np.argsort(self._sizes[words], kind="stable")
        words, weights, num_rare = words[order], weights[order], len(words) // 2 + 1
        seed_docs = np.argsort(
            -self._partial_scores(words[:num_rare], weights[:num_rare])
        )[: 4 * top_k]
        seed_scores = np.sort(self._scores(words, weights, seed_docs))
        threshold = (
            seed_scores[-top_k] - 10.0**-SCORE_DECIMALS
            if len(seed_scores) >= top_k
            else 0.0
        )

        # Skip the most frequent terms while their combined upper bound is at most PRUNING_FRACTION of the threshold.
        upper_bounds = np.append(
            np.cumsum((weights * self._heaviest[words])[::-1])[::-1], 0
        )
        num_essential = np.count_nonzero(
            upper_bounds > PRUNING_FRACTION * max(threshold, 0)
        )
        partial_scores = self._partial_scores(
            words[:num_essential], weights[:num_essential]
        )
        candidates = np.flatnonzero(
            (partial_scores > 0)
            & (partial_scores + upper_bounds[num_essential] >= threshold)
        )
        scores = self._scores(words, weights, candidates)
        top_indices = np.argsort(
            -np.rint(scores * 10.0**SCORE_DECIMALS), kind="stable"
        )[:top_k]
        return candidates[top_indices], scores[top_indices]

    def _partial_scores(self, words: np.ndarray, weights: np.ndarray) -> np.ndarray:
        sizes = self._sizes[words]
        offsets = np.arange(sizes.sum()) + np.repeat(
            self._starts[words] + sizes - np.cumsum(sizes), sizes
        )
        return np.bincount(
            self._documents[offsets], np.repeat(weights, sizes) * self._weights[offsets]
        )

    def _scores(
        self, words: np.ndarray, weights: np.ndarray, documents: np.ndarray
    ) -> np.ndarray:
        lookup_keys = words[:, None] << 32 | documents
        offsets = np.minimum(
            np.searchsorted(self._keys, lookup_keys), len(self._keys) - 1
        )
        return weights @ np.where(
            self._keys[offsets] == lookup_keys, self._weights[offsets], 0
        )
