"""Multi-probe locality-sensitive hashing (LSH) for Euclidean distance (Datar et al., 2004; Lv et al., 2007).

Each table quantizes several Gaussian projections into slots, and a bucket is one slot per projection.
A near neighbour outside the query's bucket most likely lies just across the closest slot boundaries,
so buckets are probed in ascending order of the summed squared distances to the boundaries crossed.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np

from newsvet.llm.ragged import Ragged, row_indices_of, find_runs

_WIDTH_IN_RADII = 3.0
_TUNING_QUERIES = 200
_CACHE_BLOCK_ELEMENTS = 2**15


def probe_sequence(n_projections: int, limit: int) -> np.ndarray:
    """Return perturbation sets in order of expected score, as masks over boundaries ranked nearest first."""
    n = n_projections
    near_scores = np.arange(1, n + 1) * np.arange(2, n + 2) / (4 * (n + 1) * (n + 2))
    expected_scores = np.concatenate(
        [near_scores, (1 - np.arange(1, n + 1) / (n + 1) + near_scores)[::-1]]
    )
    perturbations = [()]
    heap = [(expected_scores[0], (0,))]
    while heap and len(perturbations) < limit:
        _, boundaries = heapq.heappop(heap)
        # The j-th nearest and j-th farthest boundaries are opposite sides of a slot, so a probe cannot cross both.
        if not any(2 * n - 1 - boundary in boundaries for boundary in boundaries):
            perturbations.append(boundaries)
        if boundaries[-1] + 1 < 2 * n:
            for successor in (
                (*boundaries[:-1], boundaries[-1] + 1),
                (*boundaries, boundaries[-1] + 1),
            ):
                heapq.heappush(
                    heap, (expected_scores[list(successor)].sum(), successor)
                )
    return np.array(
        [np.isin(np.arange(2 * n), boundaries) for boundaries in perturbations],
        np.int64,
    )


def distances(query: np.ndarray, vectors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Compute Euclidean distances from ``query`` to ``vectors[rows]``, in blocks that fit in the CPU cache."""
    squared_distances = np.empty(len(rows))
    block_size = max(1, _CACHE_BLOCK_ELEMENTS // len(query))
    for start in range(0, len(rows), block_size):
        diffs = vectors.take(rows[start : start + block_size], axis=0)
        diffs -= query
        diffs *= diffs
        squared_distances[start : start + block_size] = diffs.sum(axis=1)
    return np.sqrt(squared_distances)


@dataclass(frozen=True)
class HashFamily:
    """LSH parameters. ``shifts`` and ``factors`` have one row per table and one column per projection."""

    directions: np.ndarray
    shifts: np.ndarray
    factors: np.ndarray
    crossings: np.ndarray
    width: float
    n_probes: int

    @classmethod
    def draw(
        cls,
        dimension: int,
        n_tables: int,
        n_projections: int,
        max_probes: int,
        seed: int,
    ) -> HashFamily:
        rng = np.random.default_rng(seed)
        shape = (n_tables, n_projections)
        perturbations = probe_sequence(n_projections, max_probes)
        directions = rng.standard_normal((dimension, *shape))
        factors = rng.integers(2**62, size=shape) * 2 + 1
        return cls(
            directions,
            rng.random(shape),
            factors,
            perturbations,
            1.0,
            n_tables * len(perturbations),
        )

    @property
    def dimension(self) -> int:
        return len(self.directions)

    def _locate(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the bucket key in each table and each projection's fractional offset within its slot."""
        projections = np.clip(
            np.tensordot(vectors, self.directions, 1) / self.width + self.shifts,
            -(2.0**62),
            2.0**62,
        )
        slots = np.floor(projections)
        return (slots.astype(np.int64) * self.factors).sum(axis=-1) + np.arange(
            len(self.shifts)
        ), projections - slots

    def buckets(self, vectors: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                self._locate(chunk)[0]
                for chunk in np.array_split(vectors, 1 + len(vectors) // 4096)
            ]
        )

    def probes(self, query: np.ndarray) -> np.ndarray:
        """Return the keys of the ``n_probes`` best-scoring buckets across all tables, best first."""
        keys, slot_offsets = self._locate(query)
        boundary_distances = np.hstack([slot_offsets, 1 - slot_offsets])
        boundary_order = np.argsort(boundary_distances, axis=1)
        scores = (
            np.take_along_axis(boundary_distances, boundary_order, 1) ** 2
            @ self.crossings.T
        )
        key_deltas = np.take_along_axis(
            np.hstack([-self.factors, self.factors]), boundary_order, 1
        )
        table_ids, perturbation_ids = np.divmod(
            np.argsort(scores, axis=None)[: self.n_probes], len(self.crossings)
        )
        return keys[table_ids] + np.einsum(
            "ij,ij->i", key_deltas[table_ids], self.crossings[perturbation_ids]
        )


class HashTables:
    """An in-memory LSH index over a bounded number of vectors."""

    def __init__(self, family: HashFamily, vectors: np.ndarray):
        keys = family.buckets(vectors)
        order = np.argsort(keys, axis=None)
        starts, _ = find_runs(keys.ravel()[order])
        self._family = family
        self._keys = keys.ravel()[order[starts]]
        # Append an empty sentinel bucket for keys that are not in the index.
        self._members = Ragged(
            (order // keys.shape[1]).astype(np.int32),
            np.append(starts, [len(order)] * 2),
        )

    def visit(self, query: np.ndarray) -> Ragged:
        """Return the vector indices in each probed bucket, in probe order."""
        keys = self._family.probes(query)
        buckets = np.searchsorted(self._keys, keys, "right") - 1
        return self._members.take(
            np.where(self._keys[buckets] == keys, buckets, len(self._keys))
        )


def search(
    family: HashFamily,
    ids: np.ndarray,
    vectors: np.ndarray,
    queries: Iterator[tuple[int | None, np.ndarray]],
    k: int,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ids and exact distances of the ``k`` nearest candidates for each ``(excluded_id, vector)``.

    Falls back to brute force when the probed buckets contain fewer than ``k`` candidates.
    """
    tables = HashTables(family, vectors)
    for excluded_id, query in queries:
        is_candidate = np.zeros(len(ids), bool)
        is_candidate[tables.visit(query).values] = True
        candidates = np.flatnonzero(is_candidate)
        candidates = candidates[ids[candidates] != excluded_id]
        if len(candidates) < k:
            candidates = np.flatnonzero(ids != excluded_id)
        exact_distances = distances(query, vectors, candidates)
        if len(candidates) > k:
            in_top_k = exact_distances <= np.partition(exact_distances, k - 1)[k - 1]
            candidates = candidates[in_top_k]
            exact_distances = exact_distances[in_top_k]
        top_k = np.lexsort((ids[candidates], exact_distances))[:k]
        yield ids[candidates[top_k]], exact_distances[top_k]


def tune(family: HashFamily, sample: np.ndarray, k: int, recall: float) -> HashFamily:
    """Choose the slot width and the smallest probe count that reach the target ``recall`` on a sample."""
    sample = np.unique(sample, axis=0)
    if len(sample) < 2:
        return family
    queries = sample[:: max(1, len(sample) // _TUNING_QUERIES)]
    exact_distances = np.array(
        [distances(query, sample, np.arange(len(sample))) for query in queries]
    )
    neighbours = np.argsort(exact_distances, axis=1)[:, 1 : k + 1]
    radius = np.median(np.take_along_axis(exact_distances, neighbours[:, -1:], 1))
    family = replace(family, width=_WIDTH_IN_RADII * float(radius) or 1.0)
    while True:
        tables = HashTables(family, sample)
        required_probes = []
        for query, true_neighbours in zip(queries, neighbours):
            probed_buckets = tables.visit(query)
            first_hit = np.full(len(sample), family.n_probes, np.int32)
            np.minimum.at(
                first_hit, probed_buckets.values, row_indices_of(probed_buckets.lengths)
            )
            required_probes.append(first_hit[true_neighbours] + 1)
        n_probes = int(np.quantile(required_probes, recall, method="higher"))
        if n_probes <= family.n_probes:
            return replace(family, n_probes=max(n_probes, len(family.shifts)))
        family = replace(family, width=1.25 * family.width)
