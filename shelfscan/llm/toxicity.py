"""Toxicity scoring with a recurrent network applied to overlapping windows of each text.

A text's score is the maximum over its windows, so a toxic passage in a long text is not diluted. Labels are per
text, so training alternates between selecting each text's highest-scoring window and fitting on those. The model is
trained on a bounded sample on an executor and has a fixed size of about 5 MB. Scoring is one pass without a shuffle.
"""

from __future__ import annotations

import io
import json
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    lit,
    make_valid_utf8,
    octet_length,
    struct,
    xxhash64,
    zeroifnull,
)

from shelfscan.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    hash64,
    offsets_to_segment_ids,
    concat_ranges,
)
from shelfscan.llm.groups import Columns, map_partitions
from shelfscan.llm.recurrent import Adam, AttentiveGru, sigmoid
from shelfscan.llm.texts import Words, iter_blocks, hash_each, map_blocks
from shelfscan.llm.word_inputs import (
    NUM_BUCKETS,
    BUCKETS_PER_EMBEDDING,
    EMBEDDING_SIZE,
    NUM_FEATURES,
    SubwordBuckets,
    split_words,
    compute_bucket_evidence,
)
from shelfscan.sources.scratch import materialize

NUM_FOLDS = 8
WINDOW_BATCH_SIZE = 1024
VOCABULARY_BATCH_BYTES = 2**15


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters. The sample is capped at ``sample_texts`` texts and ``sample_bytes`` bytes per label."""

    sample_texts: int = 2000
    sample_bytes: int = 8 * 2**20
    window: int = 128
    stride: int = 112
    hidden: int = 8
    passes: int = 3
    steps_per_pass: int = 80
    batch: int = 32
    rate: float = 0.04
    embedding_rate: float = 0.05
    word_dropout: float = 0.3
    seed: int = 0

    def __post_init__(self) -> None:
        if not 0 < self.stride <= self.window:
            raise ValueError(
                "the stride must be from 1 to the window, so that every word is read"
            )


@dataclass(frozen=True)
class Windows:
    """Sliding windows over tokenized texts; the windows of text ``i`` begin at ``starts[bounds[i]:bounds[i + 1]]``."""

    words: Words
    length: int
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: Words, length: int, stride: int) -> Windows:
        """Build enough windows to cover every word."""
        sizes = np.diff(words.bounds)
        counts = np.where(sizes > 0, 1 + -(-np.maximum(sizes - length, 0) // stride), 0)
        starts = (
            np.repeat(words.bounds[:-1], counts) + concat_ranges(0, counts) * stride
        )
        return cls(
            words,
            length,
            starts,
            np.repeat(words.bounds[1:], counts),
            sizes_to_offsets(counts),
        )

    def ids(self, indices: np.ndarray) -> np.ndarray:
        """Return the word ids of the given windows, shaped ``[step, window]``. The padding id is the vocabulary size."""
        positions = self.starts[indices] + np.arange(self.length)[:, None]
        return np.where(
            positions < self.ends[indices],
            self.words.ids.take(positions, mode="clip"),
            len(self.words.vocabulary),
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A network and its word feature tables. ``prior`` is the log odds of a toxic text, added to the logits."""

    network: AttentiveGru
    evidence: np.ndarray
    embeddings: np.ndarray
    training: TrainingConfig
    prior: float

    def to_bytes(self) -> bytes:
        """Serialize the model in ``.npz`` format."""
        buffer = io.BytesIO()
        settings = json.dumps([asdict(self.training), self.prior])
        np.savez(
            buffer,
            settings=settings,
            evidence=self.evidence,
            embeddings=self.embeddings,
            **self.network.weights,
        )
        return buffer.getvalue()

    @classmethod
    def from_bytes(cls, content: bytes) -> ToxicityModel:
        """Deserialize a model written by ``to_bytes``."""
        arrays = dict(np.load(io.BytesIO(content)))
        training, prior = json.loads(arrays.pop("settings").item())
        evidence = arrays.pop("evidence")
        embeddings = arrays.pop("embeddings")
        return cls(
            AttentiveGru(arrays),
            evidence,
            embeddings,
            TrainingConfig(**training),
            prior,
        )

    def score(self, block: pa.Array) -> pa.Array:
        """Return a toxicity score from 0 to 1 for each text."""
        windows = Windows.of(
            split_words(block), self.training.window, self.training.stride
        )
        max_logits = np.full(len(block), -np.inf)
        np.maximum.at(
            max_logits, offsets_to_segment_ids(windows.bounds), self.logits(windows)
        )
        return pa.array(sigmoid(max_logits + self.prior))

    def logits(self, windows: Windows) -> np.ndarray:
        """Compute the network's logit for each window."""
        projected = self.network.project(self.inputs(windows.words))
        logits = np.empty(len(windows.starts))
        for start in range(0, len(logits), WINDOW_BATCH_SIZE):
            indices = np.arange(start, min(start + WINDOW_BATCH_SIZE, len(logits)))
            logits[indices] = self.network.logits(projected, windows.ids(indices))
        return logits

    def inputs(self, words: Words) -> np.ndarray:
        """Build the input features for each vocabulary word, plus a final padding row."""
        blocks = iter_blocks(words.vocabulary, VOCABULARY_BATCH_BYTES)
        features = [
            SubwordBuckets.of(block).inputs(self.evidence, self.embeddings)[:-1]
            for block in blocks
        ]
        return np.concatenate([*features, np.zeros((1, NUM_FEATURES), np.float32)])


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, name: str = "score", text: str = "text"
) -> DataFrame:
    """Add or replace column ``name`` with each full text's toxicity score, from 0 to 1.

    The score depends only on the text, so duplicate rows get the same score. Null texts and texts with no words score 0.
    """
    return documents.withColumn(
        name, map_blocks(model.score, "double", make_valid_utf8(text))
    )


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float
) -> DataFrame:
    """Return the rows that score below ``threshold``, preserving all input columns."""
    scored = score_toxicity(documents.select("text", struct("*").alias("row")), model)
    return scored.filter(col("score") < threshold).select("row.*")


def train_toxicity(
    documents: DataFrame, labels: DataFrame, training: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the ``documents`` whose ``doc_id`` has a ``toxic`` value of 0 or 1 in ``labels``.

    Sampling uses a hash of the id, so it is deterministic. Other label values, including null, are ignored, and an
    id with conflicting labels counts as toxic. Training needs both classes: if either is missing, every text with
    at least one word scores the smoothed fraction of toxic labels, or 0.1 if there are no labels.
    """
    known = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
    )
    known = known.join(documents.select("doc_id"), "doc_id", "left_semi")
    known = materialize(known.withColumn("lot", xxhash64("doc_id", lit(training.seed))))
    toxic_count, total_count = known.agg(zeroifnull(F.sum("toxic")), count("*")).first()
    toxic_fraction = (toxic_count + 0.1) / (total_count + 1)

    def fit_sample(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        texts_by_label = (
            sorted({row["text"] for row in rows if row["toxic"] == label})
            for label in (0, 1)
        )
        yield [pa.array([fit(*texts_by_label, toxic_fraction, training).to_bytes()])]

    model_rows = map_partitions(
        _sample(documents, known, training).coalesce(1), fit_sample, "model binary"
    ).collect()
    return (
        ToxicityModel.from_bytes(model_rows[0].model)
        if model_rows
        else fit([], [], toxic_fraction, training)
    )


def _sample(
    documents: DataFrame, known: DataFrame, training: TrainingConfig
) -> DataFrame:
    """Sample training rows (``toxic``, ``text``) within the per-label row and byte limits."""
    samples = [
        known.filter(col("toxic") == label).orderBy("lot").limit(training.sample_texts)
        for label in (0, 1)
    ]
    texts = documents.select("doc_id", "text").join(
        broadcast(samples[0].union(samples[1])), "doc_id"
    )
    texts = texts.filter(octet_length("text").between(1, training.sample_bytes))
    texts = materialize(texts.groupBy("toxic", "lot").agg(F.max("text").alias("text")))
    remaining_bytes = [training.sample_bytes] * 2
    selected_keys = []
    for sample_key, label, size in sorted(
        texts.select("lot", "toxic", octet_length("text")).collect()
    ):
        if size <= remaining_bytes[label]:
            remaining_bytes[label] -= size
            selected_keys.append(sample_key)
    keys_df = documents.sparkSession.createDataFrame(
        pa.table({"lot": pa.array(selected_keys, pa.int64())})
    )
    return texts.join(broadcast(keys_df), "lot").select(
        "toxic", make_valid_utf8("text").alias("text")
    )


def fit(
    clean: list[str],
    toxic: list[str],
    toxic_fraction: float,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Fit a model on in-memory texts. Batches are class-balanced, and ``toxic_fraction`` restores the class prior."""
    rng = np.random.default_rng(training.seed)
    network = AttentiveGru.untrained(NUM_FEATURES, training.hidden, rng)
    embeddings = np.zeros(
        (NUM_BUCKETS // BUCKETS_PER_EMBEDDING, EMBEDDING_SIZE), np.float32
    )
    folds = _build_folds(clean, toxic, training)
    doc_freqs = sum(
        (fold.holding for fold in folds), np.zeros((2, NUM_BUCKETS), np.int32)
    )
    class_counts = sum((fold.texts for fold in folds), np.zeros(2))
    prior = float(np.log(toxic_fraction / (1 - toxic_fraction)))
    model = ToxicityModel(
        network,
        compute_bucket_evidence(doc_freqs, class_counts),
        embeddings,
        training,
        prior,
    )
    if not class_counts.all():
        network.weights["readout"][:] = 0
        return model

    # Use out-of-fold evidence to avoid target leakage: as at inference, a text never contributes to its own evidence.
    fold_models = [
        replace(
            model,
            evidence=compute_bucket_evidence(
                doc_freqs - fold.holding, class_counts - fold.texts
            ),
        )
        for fold in folds
    ]
    optimizer = Adam(network.weights)
    for epoch in range(training.passes):
        top_windows = [
            fold.worst_windows(fold_model, by_evidence=epoch == 0)
            for fold, fold_model in zip(folds, fold_models)
        ]
        for step in range(training.steps_per_pass):
            fold_id = step % len(folds)
            fold, indices = folds[fold_id], folds[fold_id].draw(training.batch, rng)
            word_ids = fold.windows.ids(top_windows[fold_id][indices])
            pad_id = len(fold.windows.words.vocabulary)
            unique_ids = np.unique(word_ids[word_ids < pad_id])
            buckets = SubwordBuckets.of(fold.windows.words.vocabulary.take(unique_ids))
            buckets = buckets.with_words_hidden(training.word_dropout, rng)
            inputs = buckets.inputs(fold_models[fold_id].evidence, embeddings)
            gradients, d_inputs = network.gradients(
                inputs, np.searchsorted(unique_ids, word_ids), fold.labels[indices]
            )
            optimizer.step(gradients, training.rate / (1 + epoch))
            buckets.move_embeddings(embeddings, -training.embedding_rate * d_inputs)
    return model


class _Fold:
    """One fold of the training texts, with per-label document frequencies for each hash bucket."""

    def __init__(self, texts: pa.Array, labels: np.ndarray, training: TrainingConfig):
        words = split_words(texts)
        self.labels = labels
        self.texts = np.bincount(labels, minlength=2)
        self.windows = Windows.of(words, training.window, training.stride)
        self.holding = np.zeros((2, NUM_BUCKETS), np.min_scalar_type(len(labels)))
        buckets = SubwordBuckets.of(words.vocabulary)
        for label, word_ids in zip(labels, np.split(words.ids, words.bounds[1:-1])):
            # A fancy-indexed increment counts each bucket once, even if its index is repeated.
            positions = concat_ranges(
                buckets.bounds[word_ids],
                buckets.bounds[word_ids + 1] - buckets.bounds[word_ids],
            )
            bucket_ids = [
                *buckets.grams[:, positions],
                *buckets.checks[:, positions],
                buckets.words[word_ids],
            ]
            self.holding[label, np.concatenate(bucket_ids)] += 1

    def draw(self, batch_size: int, rng: np.random.Generator) -> np.ndarray:
        """Sample text indices so that both labels are equally likely."""
        weights = 1 / self.texts[self.labels]
        return rng.choice(len(self.labels), batch_size, p=weights / weights.sum())

    def worst_windows(self, model: ToxicityModel, by_evidence: bool) -> np.ndarray:
        """Return each text's most toxic window, by logit or, while the network is untrained, by max word evidence."""
        if by_evidence:
            word_ids = self.windows.ids(np.arange(len(self.windows.starts)))
            scores = model.inputs(self.windows.words).sum(axis=1)[word_ids].max(axis=0)
        else:
            scores = model.logits(self.windows)
        return np.lexsort((scores, offsets_to_segment_ids(self.windows.bounds)))[
            self.windows.bounds[1:] - 1
        ]


def _build_folds(
    clean: list[str], toxic: list[str], training: TrainingConfig
) -> list[_Fold]:
    texts = pa.array(clean + toxic, pa.string())
    labels = np.repeat([0, 1], [len(clean), len(toxic)])
    fold_ids = np.array(
        [
            fold_id
            for block in iter_blocks(texts)
            for fold_id in _assign_folds(split_words(block))
        ]
    )
    indices_by_fold = (
        np.flatnonzero(fold_ids == fold_id) for fold_id in range(NUM_FOLDS)
    )
    return [
        _Fold(texts.take(indices), labels[indices], training)
        for indices in indices_by_fold
        if len(indices)
    ]


def _assign_folds(words: Words) -> Iterator[int]:
    """Assign folds by the MinHash of word trigrams to keep near-duplicates together. Texts with no words get -1."""
    for hashes in np.split(hash_each(words.vocabulary)[words.ids], words.bounds[1:-1]):
        trigram_hashes = hash64(
            (hashes * GOLDEN_GAMMA + np.roll(hashes, 1)) * GOLDEN_GAMMA
            + np.roll(hashes, 2)
        )
        yield int(trigram_hashes.min()) % NUM_FOLDS if len(hashes) else -1
