"""Find maximal repeats in a few megabytes of text using an enhanced suffix array (Abouelhoda et al. 2004)."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from shelfscan.llm.arrays import sizes_to_offsets, offsets_to_segment_ids, run_starts
from shelfscan.llm.texts import Texts


class EnhancedSuffixArray:
    """Suffix array and longest common prefix (LCP) array over suffixes of at least ``min_length`` symbols.

    Suffix ``i`` starts at ``offsets[i]`` in text ``owners[i]``, and ``common[i]`` is its LCP length with the previous
    suffix. Each text ends with a unique sentinel, so matches never cross text boundaries.
    """

    def __init__(self, texts: Texts, min_length: int):
        num_texts = len(texts.bounds) - 1
        symbols = np.insert(
            texts.data.astype(np.int32) + num_texts,
            texts.bounds[1:],
            np.arange(num_texts),
        )
        bounds = texts.bounds + np.arange(num_texts + 1)
        text_ids = offsets_to_segment_ids(bounds)
        ranks = _ranks_by_doubling(symbols)
        positions = np.flatnonzero(
            bounds[1:][text_ids] - np.arange(len(symbols)) > min_length
        )
        positions = positions[np.argsort(ranks[-1][positions])]

        self.owners = text_ids[positions]
        self.offsets = positions - bounds[self.owners]
        self.common = np.zeros(len(positions) + 1, np.int64)
        self.common[1:-1] = _lcp_lengths(ranks, positions[:-1], positions[1:])
        self._shortest = min_length
        self._lengths = np.diff(texts.bounds)[self.owners] - self.offsets
        self._left_changes = sizes_to_offsets(run_starts(symbols[positions - 1]))

    def maximal_repeats(self, copies: np.ndarray) -> np.ndarray:
        """Return one ``length, first, last`` row per maximal repeat, whose occurrences are suffixes ``first:last``.

        An LCP interval cannot be extended to the right, and it is a maximal repeat if it is also left-diverse (its
        suffixes differ in their preceding symbol). ``copies`` holds each text's occurrence count, so a text with
        multiple copies is itself a repeat.
        """
        lcp = np.where(self.common >= self._shortest, self.common, 0)
        is_duplicate_text = (
            (self.offsets == 0)
            & (copies[self.owners] > 1)
            & (self._lengths > np.maximum(lcp[:-1], lcp[1:]))
        )
        leaves = np.flatnonzero(is_duplicate_text)
        # If a subtree's root is not left-diverse, neither are its descendants.
        roots = np.flatnonzero(lcp == 0)
        is_diverse = self._is_left_diverse(roots[:-1], roots[1:])
        subtrees = zip(roots[:-1][is_diverse].tolist(), roots[1:][is_diverse].tolist())
        intervals = np.fromiter(
            (
                interval
                for bounds in subtrees
                for interval in _iter_lcp_intervals(lcp, *bounds)
            ),
            (np.int64, 3),
        )
        intervals = intervals[self._is_left_diverse(intervals[:, 1], intervals[:, 2])]
        return np.concatenate(
            [intervals, np.column_stack([self._lengths[leaves], leaves, leaves + 1])]
        )

    def _is_left_diverse(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return self._left_changes[last] > self._left_changes[first + 1]


def _iter_lcp_intervals(
    lcp: np.ndarray, first: int, last: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the LCP intervals of one subtree in post-order, using a stack of open intervals."""
    stack = [(0, first)]
    for i, depth in enumerate(lcp[first + 1 : last + 1].tolist(), first + 1):
        start = i - 1
        while depth < stack[-1][0]:
            length, start = stack.pop()
            yield length, start, i
        if depth > stack[-1][0]:
            stack.append((depth, start))


def _ranks_by_doubling(symbols: np.ndarray) -> list[np.ndarray]:
    """Rank suffixes by prefix doubling. Entry ``k`` ranks by the first ``2**k`` symbols; the last has no ties."""
    ranks = [sizes_to_offsets(np.bincount(symbols)).astype(np.int32)[symbols]]
    tied = np.arange(len(symbols))
    while len(tied):
        keys = ranks[-1][tied].astype(np.int64) << 32 | ranks[-1].take(
            tied + 2 ** (len(ranks) - 1), mode="clip"
        )
        order = np.argsort(keys)
        tied, keys, indices = (
            tied[order],
            keys[order],
            np.arange(len(tied), dtype=np.int32),
        )
        prev_ranks = (keys >> 32).astype(np.int32)
        is_run_start = run_starts(keys)
        ranks.append(ranks[-1].copy())
        rank_offsets = np.maximum.accumulate(
            indices * is_run_start
        ) - np.maximum.accumulate(indices * run_starts(prev_ranks))
        ranks[-1][tied] = prev_ranks + rank_offsets
        tied = tied[~(is_run_start & np.roll(is_run_start, -1))]
    return ranks


def _lcp_lengths(
    ranks: list[np.ndarray], left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    lcp = np.zeros(len(left), np.int64)
    for level in reversed(range(len(ranks) - 1)):
        lcp += (ranks[level][left + lcp] == ranks[level][right + lcp]) << level
    return lcp
