"""Hashed word and subword features for the toxicity network.

Each feature maps to a learned embedding and an evidence value: the smoothed log-count ratio of the toxic and clean
training texts that contain it (as in Wang and Manning 2012). The evidence identifies predictive words from only a
few dozen labelled texts, and the subword features generalize to unseen spellings.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfscan.llm.arrays import GOLDEN_GAMMA, hash64, concat_ranges
from shelfscan.llm.recurrent import scatter_add_rows
from shelfscan.llm.texts import Texts, Words, hash_each

HASH_BITS = 19
NUM_BUCKETS = 2 << HASH_BITS
# Number of adjacent hash buckets that share an embedding.
BUCKETS_PER_EMBEDDING = 32
EMBEDDING_SIZE = 4
NUM_FEATURES = 4 + 2 * EMBEDDING_SIZE
GRAM_BYTES = (3, 5)
# Pseudo-count for smoothing the evidence, split between the labels by their overall proportions.
PRIOR_TEXTS = 10

_WORD_BYTES = np.array([value >= 128 or chr(value).isalnum() for value in range(256)])
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(8)], np.uint64)
# Non-ASCII punctuation and whitespace, which would otherwise be treated as word characters.
_UNICODE_PUNCTUATION = r"[\x{80}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"


def split_words(block: pa.Array) -> Words:
    """Split each text into lowercase alphanumeric words."""
    words = Texts.of(lowered := pc.utf8_lower(block)).words(_WORD_BYTES)
    if pc.match_substring_regex(
        words.vocabulary.view(pa.large_string()), _UNICODE_PUNCTUATION
    ).true_count:
        return Texts.of(
            pc.replace_substring_regex(lowered, _UNICODE_PUNCTUATION, " ")
        ).words(_WORD_BYTES)
    return words


@dataclass(frozen=True)
class SubwordBuckets:
    """Hash buckets for words and their subwords; word ``i`` has subwords ``grams[:, bounds[i]:bounds[i + 1]]``.

    For each byte of a word, the first row holds the prefix ending at that byte and the other rows hold the n-grams
    starting one byte earlier. As in a count-min sketch, each subword is also counted in a second bucket (``checks``)
    and takes the lower evidence of the two, so that a hash collision does not make a clean subword look toxic.
    """

    words: np.ndarray
    grams: np.ndarray
    checks: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, vocabulary: pa.Array) -> SubwordBuckets:
        """Hash a vocabulary into buckets, padding words with spaces to distinguish boundary n-grams from inner ones."""
        texts = Texts.of(vocabulary)
        lengths = np.diff(texts.bounds)
        offsets = concat_ranges(0, lengths)
        hash_cumsum = np.append(
            np.uint64(0), np.cumsum(hash64(offsets << 8 | texts.data))
        )
        prefix_hashes = hash_cumsum[1:] - np.repeat(
            hash_cumsum[texts.bounds[:-1]], lengths
        )

        padded = np.append(
            np.insert(texts.data, texts.bounds, ord(" ")), np.zeros(8, np.uint8)
        )
        positions = concat_ranges(texts.bounds[:-1] + np.arange(len(lengths)), lengths)
        next_bytes = np.ndarray(len(padded) - 7, "<u8", padded, strides=1)[positions]
        remaining = np.repeat(lengths + 2, lengths) - offsets
        grams = (
            np.stack(
                [
                    prefix_hashes,
                    *(
                        next_bytes & _LOW_BYTE_MASKS[np.minimum(remaining, size)]
                        for size in GRAM_BYTES
                    ),
                ]
            )
            * GOLDEN_GAMMA
        )
        shift = np.uint64(64 - HASH_BITS)
        words = (hash_each(vocabulary) >> shift).view(np.int64) + NUM_BUCKETS // 2
        return cls(
            words,
            (grams >> shift).view(np.int64),
            (grams * GOLDEN_GAMMA >> shift).view(np.int64),
            texts.bounds,
        )

    def with_words_hidden(
        self, dropout_rate: float, rng: np.random.Generator
    ) -> SubwordBuckets:
        """Apply word dropout by randomizing some word buckets, so the model also learns from subwords alone."""
        random_buckets = rng.integers(NUM_BUCKETS // 2, NUM_BUCKETS, len(self.words))
        return replace(
            self,
            words=np.where(
                rng.random(len(self.words)) < dropout_rate, random_buckets, self.words
            ),
        )

    def inputs(self, evidence: np.ndarray, embeddings: np.ndarray) -> np.ndarray:
        """Build one row of ``NUM_FEATURES`` features per word, plus a final row of zeros for padding."""
        starts = self.bounds[:-1]
        lengths = np.diff(self.bounds)
        min_evidence = np.minimum(evidence.take(self.grams), evidence.take(self.checks))
        gram_evidence = min_evidence[1:].max(axis=0)
        gram_vectors = embeddings.take(self.grams // BUCKETS_PER_EMBEDDING, axis=0).sum(
            axis=0
        )
        inputs = np.zeros((len(self.words) + 1, NUM_FEATURES), np.float32)
        inputs[:-1] = np.column_stack(
            [
                evidence[self.words],
                np.maximum.reduceat(min_evidence[0], starts),
                np.maximum.reduceat(gram_evidence, starts),
                np.add.reduceat(gram_evidence, starts) / lengths,
                embeddings[self.words // BUCKETS_PER_EMBEDDING],
                np.add.reduceat(gram_vectors, starts) / lengths[:, None],
            ]
        )
        return inputs

    def move_embeddings(
        self, embeddings: np.ndarray, input_updates: np.ndarray
    ) -> None:
        """Backpropagate updates for the rows of ``inputs`` to the underlying embeddings, in place."""
        word_updates, gram_updates = np.hsplit(
            input_updates[:-1, -2 * EMBEDDING_SIZE :], 2
        )
        lengths = np.diff(self.bounds)
        scatter_add_rows(embeddings, self.words // BUCKETS_PER_EMBEDDING, word_updates)
        for grams in self.grams:
            scatter_add_rows(
                embeddings,
                grams // BUCKETS_PER_EMBEDDING,
                np.repeat(gram_updates / lengths[:, None], lengths, 0),
            )


def compute_bucket_evidence(
    doc_freqs: np.ndarray, class_counts: np.ndarray
) -> np.ndarray:
    """Compute each bucket's smoothed log-count ratio from its clean and toxic document frequencies."""
    class_priors = (class_counts + 0.5) / (class_counts.sum() + 1)
    clean, toxic = doc_freqs / class_priors[:, None] + PRIOR_TEXTS
    return np.log(toxic / clean).astype(np.float32)
