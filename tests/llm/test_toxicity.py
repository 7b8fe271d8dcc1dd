"""Test the toxicity model's gradients against finite differences, and its accuracy on held-out texts."""

from __future__ import annotations

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest

from shelfscan.llm import toxicity
from shelfscan.llm.queries import fit_toxicity_model, score_document_toxicity
from shelfscan.llm.recurrent import AttentiveGru
from shelfscan.llm.toxicity import (
    TrainingConfig,
    drop_toxic,
    fit,
    score_toxicity,
    train_toxicity,
)
from tests.llm import corpus
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, random_text, collect_rows

# Synthetic placeholders for real insults.
INSULTS = ["zqwxjit", "zqwxjer", "zqwxjus", "vyxqo"]


def make_toxic_text(seed: int) -> str:
    words = random_text(seed, 150).split()
    rng = random.Random(seed)
    for i in rng.sample(range(150), 3):
        words[i] = rng.choice(INSULTS)
    return " ".join(words)


@pytest.fixture(scope="module")
def model():
    clean_texts = [random_text(seed, 20 + seed) for seed in range(200)]
    return fit(
        clean_texts,
        [make_toxic_text(seed) for seed in range(200, 260)],
        0.2,
        TrainingConfig(steps_per_pass=30),
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = AttentiveGru.untrained(3, 4, rng).weights
    inputs = rng.normal(size=(6, 3))
    network = AttentiveGru(
        {name: rng.normal(0, 0.5, values.shape) for name, values in weights.items()}
    )
    windows = np.array([[0, 1], [2, 1], [3, 5], [4, 5]])
    labels = np.array([1, 0])

    def compute_loss() -> float:
        logits = network.logits(network.project(inputs), windows)
        return np.mean(np.logaddexp(0, logits) - labels * logits)

    gradients, d_inputs = network.gradients(inputs, windows, labels)
    for values, gradient in [
        (inputs, d_inputs),
        *((network.weights[name], gradients[name]) for name in network.weights),
    ]:
        for index in np.ndindex(values.shape):
            baseline_loss = compute_loss()
            values[index] += 1e-7
            assert (compute_loss() - baseline_loss) / 1e-7 == pytest.approx(
                gradient[index], abs=1e-5
            )
            values[index] -= 1e-7


def test_accuracy_on_held_out_labels(spark):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in corpus.read_shared_table("sf0.1", "labels")
    }
    actual = collect_rows(score_document_toxicity(spark, corpus.shared_folder("sf0.1")))
    assert len(actual) == 10_000
    for row in actual:
        assert row["held_out"] == (zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2)
        assert 0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
    clean_predictions, toxic_predictions = (
        [
            row["predicted"]
            for row in actual
            if row["held_out"] and labels.get(row["doc_id"]) == label
        ]
        for label in (0, 1)
    )
    assert np.mean(toxic_predictions) > 0.9 and np.mean(clean_predictions) < 0.02


def test_detects_insults_in_long_texts_and_unseen_spellings(spark, model):
    long_text = random_text(1000, 150_000)
    texts = [
        random_text(1001, 150),
        f"{long_text} {make_toxic_text(1002)}",
        make_toxic_text(1003).upper(),
        "so «zqwxjolo», zqwxjaba and zqwxjen",
    ]
    actual = collect_rows(score_toxicity(documents(spark, texts), model))
    assert [row["score"] >= 0.3 for row in actual] == [False, True, True, True]


def test_handles_edge_case_tables(spark, model):
    scores = [
        row["score"]
        for row in collect_rows(
            score_toxicity(documents(spark, EDGE_CASE_TEXTS), model)
        )
    ]
    assert scores[:3] == [0, 0, 0] and max(scores) < 0.3
    assert score_toxicity(documents(spark, [None]), model).first().score == 0
    df = corpus.with_conflicting_columns(
        documents(
            spark, ["fine", "fine", make_toxic_text(1004), None], doc_id=[1, 1, 2, None]
        )
    )
    assert collect_rows(drop_toxic(df, model, 0.3)) == [
        row for row in collect_rows(df) if row["doc_id"] != 2
    ]
    assert score_toxicity(documents(spark, []), model).count() == 0


def test_falls_back_to_prior_when_a_class_is_missing(spark):
    docs_df = corpus.with_conflicting_columns(documents(spark, ["a b", None, "c"]))
    labels_df = spark.createDataFrame(
        [(0, 0), (0, 0), (1, 0), (2, None), (None, 1), (9, 1)], "doc_id long, toxic int"
    )
    scores = [
        row["score"]
        for row in collect_rows(
            score_toxicity(docs_df, train_toxicity(docs_df, labels_df))
        )
    ]
    assert scores == pytest.approx([0.1 / 3, 0, 0.1 / 3])
    assert train_toxicity(documents(spark, []), labels_df).score(
        pa.array(["a"])
    ).to_pylist() == pytest.approx([0.1])


def test_training_sample_is_bounded_and_excludes_held_out_rows(spark, monkeypatch):
    samples, original_sample = [], toxicity._sample
    monkeypatch.setattr(
        toxicity,
        "_sample",
        lambda *args: samples.append(original_sample(*args)) or samples[-1].limit(1),
    )
    docs_df = documents(spark, [f"{doc_id:010d}" for doc_id in range(100)])
    labels_df = spark.range(100).selectExpr("id AS doc_id", "int(id % 2) AS toxic")
    fit_toxicity_model(docs_df, labels_df)
    train_toxicity(docs_df, labels_df, TrainingConfig(sample_texts=7, sample_bytes=55))
    sampled_ids = sorted(int(row.text) for row in samples[0].collect())
    assert sampled_ids == [
        doc_id for doc_id in range(100) if zlib.crc32(str(doc_id).encode()) % 4 != 2
    ]
    assert sorted(row.toxic for row in samples[1].collect()) == [0] * 5 + [1] * 5
