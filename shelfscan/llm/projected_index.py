"""Maximum inner product search within one shard, using stable random projections and a kd-tree (Sun et al. 2014).

An extra coordinate gives all vectors the same norm, so that the largest inner product is the smallest distance.
A Gaussian projection to ``m`` dimensions multiplies a squared distance by a chi-square variable with ``m`` degrees
of freedom. The search expands a ring around the projected query and verifies the points in it. It stops once, under
that distribution, a point closer than the current k-th best would have been found with the requested confidence.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from shelfscan.llm.arrays import concat_ranges, run_starts

MAX_LEAF_SIZE = 256
# The squared radius of the first ring in the projected space, and its growth factor per iteration.
FIRST_RING, RING_GROWTH = 0.05, 2.0
# A matrix product may differ from the individually computed inner product by this much, relative to the norms.
ROUNDING_TOLERANCE = 1e-12


def chi_square_quantile(probability: float, dof: int) -> float:
    """Return the quantile of the chi-square distribution with ``dof`` degrees of freedom, found by bisection."""

    def cdf(value: float) -> float:
        powers = (dof / 2 + term for term in range(200 + int(value)))
        return sum(
            math.exp(power * math.log(value / 2) - value / 2 - math.lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 100.0 + 4 * dof
    for _ in range(50):
        middle = (low + high) / 2
        low, high = (middle, high) if cdf(middle) < probability else (low, middle)
    return high


class KdTree:
    """A kd-tree split at the median of the widest dimension, down to leaves of at most ``MAX_LEAF_SIZE`` points."""

    def __init__(self, points: np.ndarray, point_idx: np.ndarray):
        node_points = points[point_idx]
        self._members = point_idx
        self._low = node_points.min(axis=0)
        self._high = node_points.max(axis=0)
        self._children = []
        if len(point_idx) > MAX_LEAF_SIZE:
            order = np.argsort(
                node_points[:, np.argmax(self._high - self._low)], kind="stable"
            )
            self._children = [
                KdTree(points, half) for half in np.array_split(point_idx[order], 2)
            ]

    def leaves_within(
        self, centres: np.ndarray, squared_radii: np.ndarray, query_idx: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each leaf within the radius of any query in ``query_idx``, yield those queries and its point indices."""
        box_offsets = (
            np.clip(centres[query_idx], self._low, self._high) - centres[query_idx]
        )
        query_idx = query_idx[
            _squared_norms(box_offsets) <= squared_radii[query_idx] * (1 + 1e-9)
        ]
        if len(query_idx) and not self._children:
            yield query_idx, self._members
        for child in self._children if len(query_idx) else ():
            yield from child.leaves_within(centres, squared_radii, query_idx)


class ProjectedIndex:
    """An index of vectors projected to ``num_dims`` dimensions. Requires finite, non-zero vectors and unique ids."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, num_dims: int, seed: int):
        self._ids, self._vectors = ids, vectors
        self._longest = math.sqrt(_squared_norms(vectors).max())
        self._projection = np.random.default_rng(seed).standard_normal(
            (vectors.shape[1] + 1, num_dims)
        )
        scaled = vectors / self._longest
        extra_coord = np.sqrt(np.maximum(1 - _squared_norms(scaled), 0))
        self._points = np.column_stack([scaled, extra_coord]) @ self._projection
        self._tree = KdTree(self._points, np.arange(len(ids)))

    def search(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, quantile: float
    ) -> TopKResults:
        """Return the top ``k`` results for each query, excluding self-matches.

        ``quantile`` is the chi-square quantile for the requested confidence.
        """
        top_k = TopKResults(len(queries), k)
        norms = np.sqrt(_squared_norms(queries))
        centres = queries / norms[:, None] @ self._projection[:-1]
        scales = norms * self._longest
        inner = np.full(len(queries), -np.inf)
        outer = np.full(len(queries), FIRST_RING)
        active_idx = np.arange(len(queries))
        while len(active_idx):
            for query_idx, point_idx in self._tree.leaves_within(
                centres, outer, active_idx
            ):
                points = self._points[point_idx]
                query_points = centres[query_idx]
                sq_dists = (
                    -2 * query_points @ points.T
                    + _squared_norms(points)
                    + _squared_norms(query_points)[:, None]
                )
                in_ring = (sq_dists > inner[query_idx, None]) & (
                    sq_dists <= outer[query_idx, None]
                )
                hit_counts = np.count_nonzero(in_ring, axis=1)
                top_k.verified[query_idx] += hit_counts
                query_idx = query_idx[hit_counts > 0]
                in_ring = in_ring[hit_counts > 0]
                cutoffs = (
                    top_k.scores[query_idx, -1] - ROUNDING_TOLERANCE * scales[query_idx]
                )
                rows, cols = np.nonzero(
                    in_ring
                    & (
                        queries[query_idx] @ self._vectors[point_idx].T
                        >= cutoffs[:, None]
                    )
                )
                not_self = query_ids[query_idx[rows]] != self._ids[point_idx[cols]]
                query_idx = query_idx[rows[not_self]]
                point_idx = point_idx[cols[not_self]]
                top_k.offer(
                    query_idx,
                    self._ids[point_idx],
                    (queries[query_idx] * self._vectors[point_idx]).sum(axis=1),
                )
            stop_sq_radii = quantile * np.maximum(
                2 - 2 * top_k.scores[:, -1] / scales, 0
            )
            active_idx = np.flatnonzero(
                (outer < stop_sq_radii) & (top_k.verified < len(self._ids))
            )
            inner = outer
            outer = np.maximum(outer, np.minimum(outer * RING_GROWTH, stop_sq_radii))
        return top_k


class TopKResults:
    """The running top ``k`` scores per query. Ties go to the smaller id; empty slots have a score of ``-inf``."""

    def __init__(self, queries: int, k: int):
        self.ids = np.zeros((queries, k), np.int64)
        self.scores = np.full((queries, k), -np.inf)
        self.verified = np.zeros(queries, np.int64)

    def offer(self, queries: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Merge candidates into the top ``k``. They must be sorted by query."""
        affected = queries[run_starts(queries)]
        k = self.ids.shape[1]
        queries = np.concatenate([queries, np.repeat(affected, k)])
        ids = np.append(ids, self.ids[affected])
        scores = np.append(scores, self.scores[affected])
        order = np.lexsort((ids, -scores, queries))
        top_idx = order[
            concat_ranges(
                np.searchsorted(queries[order], affected), np.full(len(affected), k)
            )
        ]
        self.ids[affected], self.scores[affected] = ids[top_idx].reshape(-1, k), scores[
            top_idx
        ].reshape(-1, k)


def _squared_norms(vectors: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", vectors, vectors)
