"""Tests for approximate nearest neighbours against exact inner-product search."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from shelfscan.llm.neighbours import IndexSettings, nearest_neighbours
from shelfscan.llm.projected_index import ProjectedIndex, chi_square_quantile
from shelfscan.llm.queries import find_embedding_neighbours
from tests.llm import corpus
from tests.llm.corpus import collect_rows

EMBEDDINGS_SCHEMA = pa.schema(
    [("vec_id", pa.int64()), ("embedding", pa.list_(pa.float32()))]
)


def embeddings(spark, rows: list[tuple]):
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(EMBEDDINGS_SCHEMA.names, row)) for row in rows], EMBEDDINGS_SCHEMA
        )
    )


def recall(
    neighbours: list[dict], vectors: np.ndarray, query_ids: range, k: int
) -> float:
    hits = 0
    for query_id in query_ids:
        scores = vectors @ vectors[query_id]
        scores[query_id] = -np.inf
        rows = sorted(
            (row for row in neighbours if row["query_id"] == query_id),
            key=lambda row: (-row["score"], row["vec_id"]),
        )
        assert [row["rank"] for row in rows] == list(range(1, k + 1)) and len(
            {row["vec_id"] for row in rows}
        ) == k
        assert [row["score"] for row in rows] == pytest.approx(
            [scores[row["vec_id"]] for row in rows], rel=1e-12
        )
        hits += len({row["vec_id"] for row in rows} & set(np.argsort(-scores)[:k]))
    assert len(neighbours) == k * len(query_ids)
    return hits / len(neighbours)


def test_chi_square_quantiles_match_reference_values():
    actual = [
        chi_square_quantile(0.95, 1),
        chi_square_quantile(0.95, 8),
        chi_square_quantile(0.99, 15),
    ]
    assert actual == pytest.approx([3.841, 15.507, 30.578], abs=1e-3)


def test_recall_on_shared_embeddings(spark):
    rows = sorted(
        corpus.read_shared_table("sf0.1", "embeddings"), key=lambda row: row["vec_id"]
    )
    neighbours = collect_rows(
        find_embedding_neighbours(spark, corpus.shared_folder("sf0.1"))
    )
    assert (
        recall(
            neighbours,
            np.array([row["embedding"] for row in rows]),
            range(0, len(rows), 20),
            20,
        )
        >= 0.95
    )


def test_recall_across_shards_with_varying_vector_norms(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(1500, 24)) * rng.lognormal(size=(1500, 1))).astype(
        np.float32
    )
    df = embeddings(spark, list(enumerate(vectors.tolist())))
    settings = IndexSettings(shard_rows=400, block_rows=20)
    neighbours = collect_rows(
        nearest_neighbours(df, df.filter("vec_id % 30 = 0"), 10, settings)
    )
    assert recall(neighbours, vectors.astype(float), range(0, 1500, 30), 10) >= 0.95


def test_early_termination_skips_most_vectors_in_clustered_shard():
    rng = np.random.default_rng(2)
    vectors = np.repeat(rng.normal(size=(100, 32)), 50, axis=0) + 0.1 * rng.normal(
        size=(5000, 32)
    )
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    ids = np.arange(5000)
    top_k = ProjectedIndex(ids, vectors, 8, 0).search(
        ids[::50], vectors[::50], 10, chi_square_quantile(0.98, 8)
    )
    assert (
        top_k.ids // 50 == np.arange(100)[:, None]
    ).all() and top_k.verified.mean() < 100


def test_handles_invalid_vectors_ties_and_fewer_than_k_candidates(spark):
    invalid_rows = [
        (10, None),
        (11, []),
        (12, [0, 0]),
        (13, [1, None]),
        (14, [np.nan, 1]),
        (15, [np.inf, 1]),
        (None, [9, 9]),
    ]
    df = embeddings(
        spark,
        [
            (0, [1, 0]),
            (3, [2, 5]),
            (2, [2, 5]),
            (2, [2, 5]),
            (4, [-1, 0]),
            (5, [1, 1, 1]),
            *invalid_rows,
        ],
    )
    df = corpus.with_conflicting_columns(df)
    neighbours = (
        nearest_neighbours(df, df.filter("vec_id IN (0, 5, 12, 14)"), 20)
        .orderBy("rank")
        .collect()
    )
    assert list(map(tuple, neighbours)) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 4, -1.0),
    ]


def test_breaks_ties_between_identical_vectors_by_smallest_id(spark):
    df = embeddings(spark, [(vec_id, [0.1, 0.7, 0.3]) for vec_id in range(900)])
    neighbours_df = nearest_neighbours(
        df, df.filter("vec_id = 1"), 3, IndexSettings(shard_rows=500)
    ).orderBy("rank")
    assert [row.vec_id for row in neighbours_df.collect()] == [0, 2, 3]


def test_empty_input_returns_no_rows(spark):
    assert (
        nearest_neighbours(embeddings(spark, []), embeddings(spark, []), 3).count() == 0
    )
