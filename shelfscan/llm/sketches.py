"""Shingle sets, fast similarity sketching (Dahlgaard, Knudsen and Thorup 2017), and exact Jaccard comparison."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from shelfscan.llm.arrays import (
    GOLDEN_GAMMA,
    sizes_to_offsets,
    hash64,
    offsets_to_segment_ids,
    concat_ranges,
    run_starts,
    segment_sums,
)
from shelfscan.llm.texts import Texts, hash_each

EMPTY_BIN = np.iinfo(np.uint64).max
COLUMN_BATCH_SIZE = 4096


@dataclass(frozen=True)
class ShingleSets:
    """Sets of 64-bit shingle hashes; set ``i`` is ``hashes[bounds[i]:bounds[i + 1]]``, sorted."""

    hashes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, block: pa.Array, width: int) -> ShingleSets:
        """Build the set of ``width``-word shingles for each text, after ASCII lowercasing.

        A text with fewer words produces one shingle, and a text with no words produces an empty set.
        """
        words = Texts.of(pc.ascii_lower(block)).words()
        word_hashes = hash_each(words.vocabulary)[words.ids]
        word_counts = np.diff(words.bounds)
        sizes = np.maximum(word_counts - width + 1, word_counts > 0)
        starts = concat_ranges(words.bounds[:-1], sizes)
        text_lengths = np.repeat(word_counts, sizes)
        hashes = np.zeros(len(starts), np.uint64)
        for offset in range(width):
            hashes = hashes * GOLDEN_GAMMA + word_hashes.take(
                starts + offset, mode="clip"
            ) * (offset < text_lengths)
        bounds = sizes_to_offsets(sizes)
        for first, last in pairwise(bounds.tolist()):
            hashes[first:last].sort()
        is_distinct = run_starts(hashes)
        is_distinct[bounds[:-1][sizes > 0]] = True
        return cls(hashes[is_distinct], sizes_to_offsets(is_distinct)[bounds])

    def __getitem__(self, key: slice) -> ShingleSets:
        bounds = self.bounds[key.start : key.stop + 1]
        return ShingleSets(self.hashes[bounds[0] : bounds[-1]], bounds - bounds[0])

    def fingerprints(self) -> list[bytes]:
        """Return a 128-bit fingerprint of each set for equality checks."""
        return [
            xxhash.xxh3_128_digest(self.hashes[first:last])
            for first, last in pairwise(self.bounds.tolist())
        ]

    def sketch(self, bins: int) -> np.ndarray:
        """Return one row of ``bins`` values per set. A bin's collision probability equals the Jaccard similarity.

        Each round hashes every shingle to a bin and a value, and each bin keeps the minimum value from the earliest
        round. A set is finished once all its bins are filled, after about ``bins * log(bins)`` hashes. After ``bins``
        random rounds, each further round targets one fixed bin, so even a single shingle fills every bin.
        """
        sketches = np.full((len(self.bounds) - 1, bins), EMPTY_BIN)
        hashes = self.hashes
        set_ids = offsets_to_segment_ids(self.bounds)
        next_round = 0
        while len(hashes):
            # Later rounds never overwrite a filled bin, so rounds can be batched.
            rounds = np.arange(next_round, next_round + 1 + next_round // 3)[:, None]
            round_hashes = hash64(hashes ^ hash64(rounds))
            random_bins = (
                (round_hashes >> np.uint64(32)) * np.uint64(bins) >> np.uint64(32)
            ).view(np.int64)
            target_bins = (
                random_bins
                if rounds[-1] < bins
                else np.where(rounds < bins, random_bins, rounds % bins)
            )
            values = rounds.astype(np.uint64) << np.uint64(
                48
            ) | round_hashes & np.uint64(2**48 - 1)
            np.minimum.at(
                sketches.reshape(-1),
                (set_ids * bins + target_bins).ravel(),
                values.ravel(),
            )
            has_empty_bins = (sketches.max(axis=1) == EMPTY_BIN)[set_ids]
            hashes = hashes[has_empty_bins]
            set_ids = set_ids[has_empty_bins]
            next_round = next_round + len(rounds)
        return sketches

    def components(self, threshold: Fraction) -> np.ndarray:
        """Label each set with the lowest index in its connected component.

        Two sets share an edge if their Jaccard similarity is at least ``threshold``.
        """
        sizes = np.diff(self.bounds)
        roots = np.arange(len(self.bounds) - 1)
        order = np.argsort(self.hashes)
        is_run_start = run_starts(self.hashes[order])
        is_shared = np.empty(len(order), bool)
        is_shared[order] = ~(is_run_start & np.roll(is_run_start, -1))
        # Prune sets that have too many unshared shingles to reach the threshold.
        is_candidate = (
            segment_sums(is_shared, self.bounds) * threshold.denominator
            >= np.maximum(sizes, 1) * threshold.numerator
        )
        candidates = np.flatnonzero(is_candidate)
        set_ids = offsets_to_segment_ids(self.bounds)[order]
        if len(candidates) < 2:
            return roots
        mask = is_shared[order] & is_candidate[set_ids]
        columns = np.cumsum(run_starts(self.hashes[order[mask]])) - 1
        intersection = _count_intersections(
            np.searchsorted(candidates, set_ids[mask]), columns, len(candidates)
        )
        union = sizes[candidates] + sizes[candidates, None] - intersection
        roots[candidates] = candidates[
            _connected_components(
                intersection * threshold.denominator >= union * threshold.numerator
            )
        ]
        return roots


def band_keys(sketches: np.ndarray, bands: int) -> np.ndarray:
    """Return one LSH key per sketch and band. Keys match when two sketches agree in every bin of the band."""
    salted = hash64(sketches + hash64(np.arange(sketches.shape[1])))
    return salted.reshape(len(sketches), bands, -1).sum(axis=2).view(np.int64)


def deduplicate_hashes(
    hashes: np.ndarray, set_ids: np.ndarray, weights: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the sorted distinct hashes, each with its first set id and its weight (0 if the hash is duplicated)."""
    distinct, first_indices, counts = np.unique(
        hashes, return_index=True, return_counts=True
    )
    return distinct, set_ids[first_indices], weights[first_indices] * (counts == 1)


def _count_intersections(
    rows: np.ndarray, columns: np.ndarray, num_sets: int
) -> np.ndarray:
    """Compute ``A @ A.T`` for a binary matrix ``A``, given its nonzero coordinates sorted by column."""
    intersections = np.zeros((num_sets, num_sets), np.int64)
    for start in range(0, columns[-1] + 1, COLUMN_BATCH_SIZE):
        first, last = np.searchsorted(columns, [start, start + COLUMN_BATCH_SIZE])
        matrix = np.zeros((num_sets, columns[last - 1] - start + 1), np.float32)
        matrix[rows[first:last], columns[first:last] - start] = 1
        intersections += (matrix @ matrix.T).astype(np.int64)
    return intersections


def _connected_components(adjacency: np.ndarray) -> np.ndarray:
    roots = np.arange(len(adjacency), dtype=np.int32)
    while not np.array_equal(
        roots, min_roots := np.where(adjacency, roots, roots[:, None]).min(axis=1)
    ):
        roots = min_roots[min_roots]
    return roots
