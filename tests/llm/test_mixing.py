"""Tests for source mixing: targets against a water-filling reference, and dependent rounding invariants."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from shelfscan.llm.mixing import mix_sources, plan_mix, round_pairwise
from shelfscan.llm.queries import compute_source_mix
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, WORD, documents, collect_rows


def reference_targets(sizes: dict) -> dict:
    weights = {
        source: (3, 1, 2)[i % 3]
        for i, source in enumerate(sorted(sizes, key=lambda name: (name is None, name)))
    }
    targets, budget = {}, 1.5 * sum(sizes.values())
    while capped := [
        name
        for name in weights
        if budget * weights[name] / sum(weights.values()) > 2 * sizes[name]
    ]:
        for name in capped:
            targets[name], budget = 2 * sizes[name], budget - 2 * sizes[name]
            del weights[name]
    return targets | {
        name: budget * weight / sum(weights.values())
        for name, weight in weights.items()
    }


def test_source_totals_are_within_half_a_document_of_targets(spark, tmp_path):
    rng = random.Random(2)
    texts = (
        EDGE_CASE_TEXTS
        + ["w " * rng.randint(1, 80) for _ in range(900)]
        + ["w " * 5000, ""]
    )
    sources = rng.choices(
        ["hot", "b", "Z", "é", "😀", "\uffff", None],
        [30, 9, 9, 9, 1, 5, 9],
        k=len(texts) - 1,
    ) + ["void"]
    data_dir = corpus.write_table(
        tmp_path, "documents", corpus.make_document_rows(texts, source=sources)
    )
    actual = sorted(
        collect_rows(compute_source_mix(spark, data_dir)), key=lambda row: row["doc_id"]
    )
    assert [row["size"] for row in actual] == [
        len(WORD.findall(text or "")) for text in texts
    ]
    rows_by_source = {
        name: [row for row, source in zip(actual, sources) if source == name]
        for name in set(sources)
    }
    sizes = {
        name: sum(row["size"] for row in rows) for name, rows in rows_by_source.items()
    }
    for name, target in reference_targets(sizes).items():
        rows = rows_by_source[name]
        assert all(
            row["source_size"] == sizes[name] and row["target"] == pytest.approx(target)
            for row in rows
        )
        assert all(row["taken"] in (0, row["size"], 2 * row["size"]) for row in rows)
        assert (
            abs(sum(row["taken"] for row in rows) - target)
            <= max(row["size"] for row in rows) / 2 + 1e-6
        )


def test_pairwise_rounding_preserves_total_and_expected_values():
    trials = 20_000
    sizes = np.array([1, 50, 7, 7, 200, 3])
    fractions = np.array([0.3, 0.5, 0.9, 0.1, 0.25, 0.0])
    nodes = np.repeat(np.arange(trials), 6)
    rounded = round_pairwise(
        np.tile(fractions, trials), np.tile(sizes, trials), np.arange(6 * trials), nodes
    ).reshape(-1, 6)
    assert np.allclose(rounded @ sizes, fractions @ sizes)
    assert ((rounded > 0) & (rounded < 1)).sum(axis=1).max() == 1
    assert np.allclose(rounded.mean(axis=0), fractions, atol=0.015)


def test_deep_rounding_tree_is_independent_of_partitioning(spark):
    df = spark.range(200).selectExpr("id AS doc_id", "'s' AS source", "10L AS size")

    def get_copy_counts(num_partitions: int) -> dict:
        return {
            row["doc_id"]: row["copies"]
            for row in collect_rows(
                plan_mix(df.repartition(num_partitions), [1], 0.37, 2, fan_in=6)
            )
        }

    baseline = get_copy_counts(1)
    assert baseline == get_copy_counts(5) and Counter(baseline.values()) == {
        1: 74,
        0: 126,
    }


def test_mix_replicates_whole_rows_by_source_weight(spark):
    df = documents(
        spark,
        ["a b"] * 6,
        doc_id=[1, 1, None, None, 2, 3],
        source=["x", "x", None, None, "y", "y"],
    )
    df = corpus.with_conflicting_columns(df)
    mixed_df = mix_sources(df, {"x": 3, None: 1}, volume=4 / 3, max_copies=3)
    assert mixed_df.columns == df.columns
    assert Counter(
        (row["doc_id"], row["copies"]) for row in collect_rows(mixed_df)
    ) == {(1, "extra"): 6, (None, "extra"): 2}


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(documents(spark, []), [1], 1.5, 2).count() == 0
