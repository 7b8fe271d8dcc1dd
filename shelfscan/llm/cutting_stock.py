"""Solve the cutting-stock problem for a length histogram using column generation (Gilmore and Gomory 1961).

A pattern specifies how many pieces of each length are packed into one sequence. The linear program (LP) finds how
often to use each pattern to pack all pieces into the fewest sequences. Its size depends only on the sequence length.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np

# The solver stops once the number of sequences is provably within this relative gap of the optimum.
OPTIMALITY_GAP = 1e-4
MAX_PRICINGS = 100
SMOOTHING = 0.9
TOLERANCE = 1e-9


@dataclass(frozen=True)
class Plan:
    """Packing ``patterns`` over length classes, longest first; each has ``counts`` pieces of up to ``lengths``."""

    lengths: np.ndarray
    counts: np.ndarray
    patterns: list[tuple[np.ndarray, int]]


def plan_with_cuts(
    histogram: dict[int, int], capacity: int, max_classes: int, max_padding: float
) -> tuple[Plan, dict[int, list[int]]]:
    """Return a plan within a fraction ``max_padding`` of the minimum sequence count, and the cuts it requires.

    Usually no cuts are needed. Otherwise, a power of two is split off the longest piece of each underfilled pattern
    and the LP is solved again. This terminates because powers of two pack without gaps.
    """
    parts_by_length = {length: [length] for length in histogram}
    min_sequences = -(
        -sum(length * count for length, count in histogram.items()) // capacity
    )
    while True:
        piece_counts = cut_histogram(histogram, parts_by_length)
        lengths, counts = length_classes(
            *np.array(sorted(piece_counts.items(), reverse=True)).T, max_classes
        )
        patterns = choose_patterns(lengths, counts, capacity)
        underfilled = [
            pattern
            for pattern, _ in patterns
            if pattern @ lengths < (1 - max_padding / 2) * capacity
        ]
        lengths_to_cut = {
            lengths[(pattern > 0) & (lengths & (lengths - 1) > 0)].max(initial=0)
            for pattern in underfilled
        } - {0}
        if (
            not lengths_to_cut
            or sum(uses for _, uses in patterns) <= (1 + max_padding) * min_sequences
        ):
            return Plan(lengths, counts, patterns), {
                length: parts
                for length, parts in parts_by_length.items()
                if len(parts) > 1
            }
        for parts in parts_by_length.values():
            if parts[-1] in lengths_to_cut:
                head = 1 << parts[-1].bit_length() - 1
                parts[-1:] = head, parts[-1] - head


def cut_histogram(
    histogram: dict[int, int], cuts: dict[int, list[int]]
) -> Counter[int]:
    """Return the histogram after splitting each length in ``cuts`` into its listed parts."""
    piece_counts: Counter[int] = Counter()
    for length, count in histogram.items():
        for part in cuts.get(length, [length]):
            piece_counts[part] += count
    return piece_counts


def length_classes(
    lengths: np.ndarray, counts: np.ndarray, max_classes: int
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce a longest-first histogram to ``max_classes`` bins, rounding up the lengths that add the least padding."""
    counts = counts.copy()
    while len(lengths) > max_classes:
        merge_index = 1 + np.argmin(counts[1:] * (lengths[:-1] - lengths[1:]))
        counts[merge_index - 1] += counts[merge_index]
        lengths = np.delete(lengths, merge_index)
        counts = np.delete(counts, merge_index)
    return lengths, counts


def choose_patterns(
    lengths: np.ndarray, counts: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    """Return patterns and integer usage counts that together pack exactly ``counts`` pieces of each length.

    The LP solution is rounded down. The remainder, less than one sequence per length, is packed
    longest first.
    """
    selected, remaining = [], counts.copy()
    for pattern, uses in zip(*solve_relaxation(lengths, counts, capacity)):
        if integer_uses := min(int(uses + 1e-6), _max_pattern_uses(pattern, remaining)):
            selected.append((pattern, integer_uses))
            remaining -= integer_uses * pattern
    return selected + _pack_longest_first(lengths, remaining, capacity)


def solve_relaxation(
    lengths: np.ndarray, counts: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Solve the LP relaxation for one pattern per length and its fractional usage. Every iterate is feasible."""
    basis = _SimplexBasis(capacity // lengths, counts)
    basis.improve(
        np.array(
            [pattern for pattern, _ in _pack_longest_first(lengths, counts, capacity)]
        )
    )
    # Raw dual prices oscillate, so smooth them towards those that gave the best lower bound (Wentges 1997).
    best_prices = lengths / capacity
    smoothing = SMOOTHING
    for _ in range(MAX_PRICINGS):
        if basis.uses.sum() <= best_prices @ counts * (1 + OPTIMALITY_GAP):
            break
        prices = smoothing * best_prices + (1 - smoothing) * basis.prices()
        candidates = price_patterns(lengths, prices, capacity)
        feasible_prices = prices / (candidates @ prices).max()
        if feasible_prices @ counts > best_prices @ counts:
            best_prices = feasible_prices
        smoothing = SMOOTHING if basis.improve(candidates) else smoothing / 2
    return basis.patterns, basis.uses


class _SimplexBasis:
    """The LP basis for the revised simplex method, initialized with single-length patterns."""

    def __init__(self, pieces_per_sequence: np.ndarray, counts: np.ndarray):
        self.patterns = np.diag(pieces_per_sequence)
        self.uses = counts / pieces_per_sequence
        self._inverse = np.diag(1.0 / pieces_per_sequence)

    def prices(self) -> np.ndarray:
        """Return the dual price of each piece length, measured in sequences."""
        return self._inverse.sum(axis=0)

    def improve(self, candidates: np.ndarray) -> bool:
        """Pivot in candidates by steepest edge while they reduce the sequence count; return whether any entered."""
        tableau = np.hstack([self._inverse @ candidates.T.astype(float), self._inverse])
        directions, self._inverse = np.hsplit(tableau, [len(candidates)])
        untried = np.ones(len(candidates), bool)
        while len(
            improving := np.flatnonzero(
                untried & (directions.sum(axis=0) > 1 + OPTIMALITY_GAP / 2)
            )
        ):
            edges = directions[:, improving]
            entering = improving[
                np.argmax(
                    (edges.sum(axis=0) - 1) ** 2 / (1 + (edges * edges).sum(axis=0))
                )
            ]
            direction = directions[:, entering].copy()
            blocking = np.flatnonzero(direction > 1e-7)
            leaving = blocking[
                np.argmin((self.uses[blocking] + TOLERANCE) / direction[blocking])
            ]
            step = self.uses[leaving] / direction[leaving]
            pivot_row = tableau[leaving] / direction[leaving]
            nonzero_rows = np.flatnonzero(np.abs(direction) > 1e-13)
            tableau[nonzero_rows] -= np.outer(direction[nonzero_rows], pivot_row)
            self.uses = np.maximum(self.uses - step * direction, 0)
            self.patterns[leaving], self.uses[leaving], tableau[leaving] = (
                candidates[entering],
                step,
                pivot_row,
            )
            untried[entering] = False
        return not untried.all()


def price_patterns(
    lengths: np.ndarray, prices: np.ndarray, capacity: int
) -> np.ndarray:
    """Return the highest-value pattern containing each length (unbounded knapsack, by dynamic programming)."""
    best_value = np.zeros(capacity + 1)
    last_piece = np.full(capacity + 1, -1)
    for piece in np.argsort(lengths):
        length, price = int(lengths[piece]), prices[piece]
        if price <= best_value[length] + TOLERANCE:
            continue
        while length <= capacity:
            value_with_piece = best_value[:-length] + price
            is_better = value_with_piece > best_value[length:] + TOLERANCE
            best_value[length:][is_better], last_piece[length:][is_better] = (
                value_with_piece[is_better],
                piece,
            )
            length, price = 2 * length, 2 * price

    patterns = np.eye(len(lengths), dtype=np.int64)
    free_capacity = capacity - lengths
    while len(unfilled := np.flatnonzero(last_piece[free_capacity] >= 0)):
        pieces = last_piece[free_capacity[unfilled]]
        patterns[unfilled, pieces] += 1
        free_capacity[unfilled] -= lengths[pieces]
    return patterns


def _pack_longest_first(
    lengths: np.ndarray, counts: np.ndarray, capacity: int
) -> list[tuple[np.ndarray, int]]:
    selected, remaining = [], counts.copy()
    while remaining.any():
        pattern = np.zeros_like(remaining)
        free_capacity = capacity
        while len(
            candidates := np.flatnonzero(
                (remaining > pattern) & (lengths <= free_capacity)
            )
        ):
            piece = candidates[lengths[candidates].argmax()]
            pattern[piece] = min(remaining[piece], free_capacity // lengths[piece])
            free_capacity -= pattern[piece] * lengths[piece]
        selected.append((pattern, _max_pattern_uses(pattern, remaining)))
        remaining -= selected[-1][1] * pattern
    return selected


def _max_pattern_uses(pattern: np.ndarray, counts: np.ndarray) -> int:
    return int((counts[pattern > 0] // pattern[pattern > 0]).min())
