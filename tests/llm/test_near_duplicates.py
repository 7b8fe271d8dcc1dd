"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from shelfscan.llm import near_duplicates
from shelfscan.llm.components import connected_components
from shelfscan.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from shelfscan.llm.queries import find_near_duplicate_groups
from shelfscan.llm.sketches import EMPTY_BIN, ShingleSets
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, WORD, documents, random_text, collect_rows


def reference_groups(texts: list[str | None], shingle_size: int) -> list[tuple]:
    shingles = []
    for text in texts:
        words = WORD.findall(
            re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        )
        shingles.append(
            {
                tuple(words[i : i + shingle_size])
                for i in range(max(len(words) - shingle_size + 1, bool(words)))
            }
        )
    roots = list(range(len(texts)))
    for left, right in combinations(range(len(texts)), 2):
        if shingles[left] and 100 * len(shingles[left] & shingles[right]) >= 80 * len(
            shingles[left] | shingles[right]
        ):
            min_root, max_root = sorted((roots[left], roots[right]))
            roots = [min_root if root == max_root else root for root in roots]
    return [
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in enumerate(roots)
    ]


def apply_random_edits(text: str, num_edits: int, seed: int) -> str:
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), num_edits):
        words[position] = f"edit{seed}"
    return " ".join(words)


def test_sketches_fill_every_bin_and_estimate_similarity():
    words = random_text(1, 3000).split()
    texts = [
        "one",
        " ".join(words[:9]),
        " ".join(words[1:10]),
        " ".join(words[:2000]),
        " ".join(words[1000:]),
    ]
    sketches = ShingleSets.of(pa.array(texts), 1).sketch(512)
    assert not (sketches == EMPTY_BIN).any()
    assert np.mean(sketches[1] == sketches[2]) == pytest.approx(0.8, abs=0.06)
    assert np.mean(sketches[3] == sketches[4]) == pytest.approx(1 / 3, abs=0.06)
    assert (ShingleSets.of(pa.array(texts[1:2]), 1).sketch(512) == sketches[1]).all()


def test_groups_match_pairwise_comparison(spark, tmp_path):
    words = random_text(2, 400).split()
    texts = (
        [row["text"] for row in corpus.read_shared_table("sf0.001", "documents")]
        + 2 * EDGE_CASE_TEXTS
        + ["X", "É a", "é a"]
    )
    # Add a transitive chain with disjoint endpoints, a pair exactly at the threshold, one just below, and a long pair.
    texts += [" ".join(words[start : start + 60]) for start in range(0, 100, 5)]
    texts += [
        "a b c d e",
        "a b c d e f",
        " ".join(words[200:280]),
        " ".join(words[200:301]),
    ]
    texts += [random_text(3, 6000), apply_random_edits(random_text(3, 6000), 50, 1)]
    actual = collect_rows(
        find_near_duplicate_groups(
            spark,
            corpus.write_table(tmp_path, "documents", corpus.make_document_rows(texts)),
        )
    )
    assert sorted(tuple(row.values()) for row in actual) == reference_groups(texts, 2)


def test_large_cluster_split_into_small_blocks_misses_no_duplicates(spark):
    cluster = [
        apply_random_edits(random_text(4, 100), 1 + seed % 9, seed)
        for seed in range(120)
    ]
    # The outliers are too dissimilar to join the cluster, but each has one near-duplicate.
    outliers = [
        apply_random_edits(random_text(4, 100), 7, seed) for seed in range(200, 215)
    ]
    texts = outliers + cluster + [apply_random_edits(text, 1, 300) for text in outliers]
    actual = collect_rows(
        find_near_duplicates(
            documents(spark, texts),
            SimilarityConfig(2, band_bins=1, bands=8, block_seats=8),
        )
    )
    assert sorted(tuple(row.values()) for row in actual) == reference_groups(texts, 2)


def test_shared_boilerplate_does_not_trigger_all_pairs_comparison(spark, monkeypatch):
    texts = [
        f"{random_text(8, 100)} {random_text(seed, 14 + seed % 20)}"
        for seed in range(1000, 1200)
    ]
    texts.append(f"{texts[50]} more")
    tile_dfs = []
    original_fn = near_duplicates._stray_tiles
    monkeypatch.setattr(near_duplicates, "SEATS_PER_SLICE", 100)
    monkeypatch.setattr(
        near_duplicates,
        "_stray_tiles",
        lambda *args: tile_dfs.append(original_fn(*args)) or tile_dfs[0],
    )
    actual = collect_rows(
        find_near_duplicates(
            documents(spark, texts),
            SimilarityConfig(band_bins=1, bands=1, block_seats=8),
        )
    )
    assert sorted(tuple(row.values()) for row in actual) == reference_groups(texts, 5)
    assert tile_dfs[0].count() < 2 * len(texts)


def test_connected_components_of_shuffled_path_and_star_graphs(spark):
    path = random.Random(5).sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        *((200, leaf) for leaf in range(100, 150)),
        (300, 300),
    ]
    actual = dict(
        connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    )
    assert actual == dict.fromkeys(range(1, 40), 0) | dict.fromkeys(
        [*range(101, 150), 200], 100
    )


def test_deduplication_keeps_one_row_per_group(spark):
    text = random_text(6, 300)
    df = documents(
        spark,
        [text, text, apply_random_edits(text, 1, 1), text, None, random_text(7, 9)],
        doc_id=[4, 4, 9, None, 5, 6],
    )
    df = corpus.with_conflicting_columns(df)
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()] == [
        None,
        4,
        5,
        6,
    ]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).count() == 0
