"""T-occurrence search over an inverted index using DivideSkip (Li, Lu and Lu, 2008).

A set that appears in ``T`` of a query's posting lists appears in at least ``T - L`` of them once the
``L`` longest are excluded. The short lists are merged to find candidates; the long ones are only probed.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left

import numpy as np

from newsvet.llm.ragged import Ragged, row_indices_of, find_runs

# Cost of a probe relative to a merge step, from the paper. Determines how many lists are treated as long.
_PROBE_COST = 0.0085
_MAX_HEAP_POSTINGS = 512
_MAX_PROBES = 2**15


def merge_skip(
    posting_lists: list[list[int]], threshold: int
) -> tuple[list[int], list[int]]:
    """Return the ids that appear in at least ``threshold`` of the sorted posting lists, and their counts."""
    heap = [(ids[0], list_idx, 0) for list_idx, ids in enumerate(posting_lists)]
    heapq.heapify(heap)
    matches, counts = [], []
    while len(heap) >= threshold:
        min_id, popped = heap[0][0], []
        while heap and heap[0][0] == min_id:
            popped.append(heapq.heappop(heap))
        if len(popped) >= threshold:
            matches.append(min_id)
            counts.append(len(popped))
            target = min_id + 1
        else:
            # Skip ahead: no id below the head of the threshold-th list can appear in enough lists.
            popped += [heapq.heappop(heap) for _ in range(threshold - 1 - len(popped))]
            target = heap[0][0]
        for _, list_idx, position in popped:
            position = bisect_left(posting_lists[list_idx], target, position)
            if position < len(posting_lists[list_idx]):
                heapq.heappush(
                    heap, (posting_lists[list_idx][position], list_idx, position)
                )
    return matches, counts


def _merge(posting_lists: Ragged, threshold: int) -> tuple[np.ndarray, np.ndarray]:
    """Merge posting lists with ``merge_skip``, or by sorting if the input is large.

    With many near-duplicates there is nothing to skip, and sorting gives the same result faster.
    """
    if len(posting_lists.values) > _MAX_HEAP_POSTINGS:
        ids, counts = np.unique(posting_lists.values, return_counts=True)
        return ids[counts >= threshold], counts[counts >= threshold]
    ids, offsets = posting_lists.values.tolist(), posting_lists.offsets.tolist()
    matches, counts = merge_skip(
        [ids[start:end] for start, end in zip(offsets, offsets[1:]) if start < end],
        threshold,
    )
    return np.array(matches, np.int64), np.array(counts, np.int64)


class InvertedIndex:
    """Index over non-empty sets that maps each element to the sorted ids of the sets containing it."""

    def __init__(self, sets: Ragged):
        self.sizes = sets.lengths
        order = np.argsort(sets.values, kind="stable")
        starts, self._lengths = find_runs(sets.values[order])
        self._elements = sets.values[order[starts]]
        self._lists = Ragged(
            row_indices_of(self.sizes)[order], np.append(starts, len(order))
        )
        # Prefix each posting with its list id so that one binary search can find it in any list.
        self._postings = self._lists.keys()

    def similar(self, query: np.ndarray, percent: int, mask: np.ndarray) -> np.ndarray:
        """Return the ids of the sets in ``mask`` whose Jaccard similarity to ``query`` is at least ``percent``."""
        mask = mask & (
            100 * np.minimum(self.sizes, len(query))
            >= percent * np.maximum(self.sizes, len(query))
        )
        if not mask.any():
            return np.empty(0, np.int64)
        min_overlap = -(-percent * (self.sizes + len(query)) // (100 + percent))
        threshold = int(min_overlap[mask].min())

        list_ids = np.searchsorted(self._elements, query, "right") - 1
        list_ids = list_ids[self._elements[list_ids] == query]
        if len(list_ids) < threshold:
            return np.empty(0, np.int64)
        list_ids = list_ids[np.argsort(-self._lengths[list_ids])]
        n_long = min(
            threshold - 1,
            int(threshold / (_PROBE_COST * math.log2(self._lengths[list_ids[0]]) + 1)),
        )

        short_lists = self._lists.take(list_ids[n_long:])
        candidates, overlaps = _merge(
            short_lists.where(mask[short_lists.values]), threshold - n_long
        )
        return self._probe(
            list_ids[:n_long], candidates, min_overlap[candidates] - overlaps
        )

    def _probe(
        self, list_ids: np.ndarray, candidates: np.ndarray, hits_needed: np.ndarray
    ) -> np.ndarray:
        """Return the candidates that appear in at least ``hits_needed`` of the given posting lists.

        Lists are probed from last to first, until each candidate has enough hits or can no longer get them.
        """
        matches = [candidates[:0]]
        while True:
            matches.append(candidates[hits_needed <= 0])
            undecided = (hits_needed > 0) & (hits_needed <= len(list_ids))
            candidates = candidates[undecided]
            hits_needed = hits_needed[undecided]
            if not len(candidates):
                return np.concatenate(matches)
            list_ids, probe_batch = np.split(
                list_ids, [-max(1, _MAX_PROBES // len(candidates))]
            )
            postings = np.sort(probe_batch)[:, None] << 32 | candidates
            positions = np.searchsorted(self._postings, postings, "right") - 1
            hits_needed = hits_needed - (self._postings[positions] == postings).sum(
                axis=0
            )
