"""Benchmark contamination detection in training documents using approximate string matching.

An item that allows ``k`` edits is split into ``k + 1`` segments, at least one of which must match
exactly. An Aho-Corasick automaton finds the segments, and Myers' algorithm verifies the text around each.

Most hits are false positives, so they are prefiltered. Consecutive segments form groups that fit in a
machine word. By the same pigeonhole argument, some group of ``g`` segments has fewer than ``g`` edits and
an exact segment match, so dropping hits whose group does not match introduces no false negatives.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import chain, islice

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from newsvet.llm.frames import store, select_text_columns
from newsvet.llm.myers import closest_end, ending_distances
from newsvet.llm.ragged import Ragged, bounded_slices
from newsvet.llm.words import code_points, text_batches

_LEAK_TYPE = pa.struct(
    [(name, pa.int64()) for name in ("doc_id", "item_id", "distance", "start", "end")]
)
_GROUP_CHARS = 63
# The prefilter compares only these bits of a code point, which can add false positives but no false negatives.
_FOLDED = 127
_HITS_PER_SCREEN = 8192
_BATCH_BYTES = 1024 * 1024
# U+3000 is the highest whitespace code point, so all higher code points can share the final entry.
_IS_SPACE = np.array([chr(code_point).isspace() for code_point in range(0x3002)])


class NormalizedTexts:
    """Lowercased texts with each run of whitespace collapsed to one space, concatenated in ``joined``."""

    def __init__(self, texts: pa.Array):
        chars = code_points(pc.utf8_lower(texts))
        is_space = _IS_SPACE.take(chars.values, mode="clip")
        dropped = np.flatnonzero(is_space[1:] & is_space[:-1]) + 1
        self.points = np.delete(
            np.where(is_space, np.uint32(ord(" ")), chars.values), dropped
        )
        self.joined = self.points.astype("<u4").tobytes().decode("utf-32-le")
        self.offsets = chars.offsets - np.searchsorted(dropped, chars.offsets)
        self._original_offsets = chars.offsets
        self._drops = dropped - np.arange(len(dropped))

    def original_position(self, text_idx: int, position: int) -> int:
        """Map a ``position`` in ``joined`` back to its character offset in the original text."""
        return int(
            position
            + np.searchsorted(self._drops, position, "right")
            - self._original_offsets[text_idx]
        )


class ItemMatcher:
    """Searches batches of texts for approximate matches to a bounded set of benchmark items."""

    def __init__(self, items: Sequence[str], error_percent: int, min_chars: int):
        normalized = NormalizedTexts(pa.array(items, pa.string()))
        self._items = [
            normalized.joined[start:end].strip()
            for start, end in zip(normalized.offsets, normalized.offsets[1:])
        ]
        self._budgets = [len(item) * error_percent // 100 for item in self._items]
        segments = []
        groups = []
        segments_by_keyword = defaultdict(list)
        for i, (item, max_edits) in enumerate(zip(self._items, self._budgets)):
            if len(item) < max(1, min_chars):
                continue
            bounds = np.arange(max_edits + 2) * len(item) // (max_edits + 1)
            n_groups = math.ceil(
                (max_edits + 1) / max(1, _GROUP_CHARS // np.diff(bounds).max())
            )
            for group_segments in np.array_split(np.arange(max_edits + 1), n_groups):
                group_start = bounds[group_segments[0]]
                for segment_idx in group_segments:
                    segments_by_keyword[
                        item[bounds[segment_idx] : bounds[segment_idx + 1]]
                    ].append(len(segments))
                    segments.append(
                        (
                            i,
                            bounds[segment_idx + 1],
                            len(groups),
                            bounds[segment_idx + 1] - group_start,
                        )
                    )
                groups.append(
                    (
                        item[group_start : bounds[group_segments[-1] + 1]][
                            :_GROUP_CHARS
                        ],
                        len(group_segments) - 1,
                    )
                )

        self._item, self._end_in_item, self._group, self._end_in_group = (
            np.array(segments, np.int64).reshape(-1, 4).T
        )
        self._group_lengths = np.array([len(text) for text, _ in groups], np.uint64)
        self._group_budgets = np.array([max_edits for _, max_edits in groups], np.int64)
        self._group_bits = np.zeros((len(groups), _FOLDED + 1), np.uint64)
        for bitmasks, (text, _) in zip(self._group_bits, groups):
            masked_chars = np.frombuffer(text.encode("utf-32-le"), "<u4") & _FOLDED
            np.bitwise_or.at(
                bitmasks, masked_chars, 1 << np.arange(len(text), dtype=np.uint64)
            )

        self._pieces_by_spelling = Ragged.from_rows(
            list(segments_by_keyword.values()), np.int64
        )
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for i, keyword in enumerate(segments_by_keyword):
            self._automaton.add_word(keyword, i)
        self._automaton.make_automaton()

    def find(self, texts: pa.Array) -> Iterator[tuple[int, int, int, int, int]]:
        """Yield ``(text_idx, item_idx, distance, start, end)`` for each item's best match in each text."""
        normalized = NormalizedTexts(texts)
        candidates: dict[tuple[int, int], set[int]] = defaultdict(set)
        for ends, segments in self._hits(normalized.joined):
            is_candidate = self._group_matches(normalized.points, ends, segments)
            ends = ends[is_candidate]
            segments = segments[is_candidate]
            pairs = zip(
                (np.searchsorted(normalized.offsets, ends) - 1).tolist(),
                self._item[segments].tolist(),
            )
            for pair, candidate_start in zip(
                pairs, (ends - self._end_in_item[segments]).tolist()
            ):
                candidates[pair].add(candidate_start)
        for (text_idx, item_idx), starts in candidates.items():
            if best_match := min(
                self._occurrences(
                    normalized, text_idx, item_idx, np.array(sorted(starts))
                ),
                default=None,
            ):
                distance, start, end = best_match
                last_position = normalized.original_position(text_idx, end - 1)
                yield text_idx, item_idx, distance, normalized.original_position(
                    text_idx, start
                ), last_position + 1

    def _hits(self, text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the end offsets and segment indices of exact segment matches in bounded batches."""
        hit_iter = chain.from_iterable(
            self._automaton.iter(text) if len(self._automaton) else ()
        )
        n_segments = self._pieces_by_spelling.lengths
        while len(
            flat_hits := np.fromiter(islice(hit_iter, 2 * _HITS_PER_SCREEN), np.int64)
        ):
            ends = flat_hits[::2] + 1
            keyword_ids = flat_hits[1::2]
            for chunk in bounded_slices(n_segments[keyword_ids], 2 * _HITS_PER_SCREEN):
                segments = self._pieces_by_spelling.take(keyword_ids[chunk])
                yield np.repeat(ends[chunk], segments.lengths), segments.values

    def _group_matches(
        self, chars: np.ndarray, ends: np.ndarray, segments: np.ndarray
    ) -> np.ndarray:
        groups = self._group[segments]
        lengths = self._group_lengths[groups]
        max_edits = self._group_budgets[groups]
        starts = ends - self._end_in_group[segments] - max_edits
        row_offsets = groups * (_FOLDED + 1)
        match_masks = (
            self._group_bits.take(
                row_offsets + (chars.take(starts + step, mode="clip") & _FOLDED)
            )
            for step in range(int(lengths.max()) + 2 * max_edits.max())
        )
        return reduce(np.minimum, ending_distances(match_masks, lengths)) <= max_edits

    def _occurrences(
        self,
        normalized: NormalizedTexts,
        text_idx: int,
        item_idx: int,
        starts: np.ndarray,
    ) -> Iterator[tuple[int, ...]]:
        """Verify the full item around each candidate start offset, merging overlapping windows."""
        pattern = self._items[item_idx]
        max_edits = self._budgets[item_idx]
        for cluster in np.split(
            starts, np.flatnonzero(np.diff(starts) > len(pattern)) + 1
        ):
            window_start = max(cluster[0] - max_edits, normalized.offsets[text_idx])
            window = normalized.joined[
                window_start : min(
                    cluster[-1] + len(pattern) + max_edits,
                    normalized.offsets[text_idx + 1],
                )
            ]
            distance, end = closest_end(pattern, window)
            if distance <= max_edits:
                _, length = closest_end(pattern[::-1], window[:end][::-1])
                yield distance, window_start + end - length, window_start + end


def _search(
    docs: DataFrame, items: DataFrame, error_percent: int, min_chars: int
) -> DataFrame:
    broadcast_items = docs.sparkSession.sparkContext.broadcast(
        items.toArrow().to_pydict()
    )

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        item_ids = broadcast_items.value["item_id"]
        matcher = ItemMatcher(broadcast_items.value["text"], error_percent, min_chars)
        for batch in text_batches(batches, _BATCH_BYTES):
            doc_ids = batch["doc_id"].to_pylist()
            leaks = [
                (doc_ids[text_idx], item_ids[item_idx], *match)
                for text_idx, item_idx, *match in matcher.find(batch["text"])
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(leaks, _LEAK_TYPE))

    return docs.mapInArrow(search_partition, from_arrow_schema(pa.schema(_LEAK_TYPE)))


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_percent: int = 10,
    min_chars: int = 20,
    chars_per_pass: int = 2_000_000,
) -> DataFrame:
    """Return ``(doc_id, item_id, distance, start, end)`` for each benchmark item ``(item_id, text)`` in a document.

    Matching ignores case and collapses whitespace, then allows an edit distance of up to ``error_percent``
    of the item's length. ``text[start:end]`` is the best match, with ties broken by earliest position.
    Items that are null or shorter than ``min_chars`` are not evidence of contamination and never match,
    nor do null or empty documents. Benchmark items are deduplicated. Duplicate documents and null IDs
    are reported like any other row.

    Documents are never shuffled. They are scanned about once per ``chars_per_pass`` benchmark characters,
    which bounds the broadcast size and task memory (roughly 100 bytes per character).
    """
    if not 0 <= error_percent < 100:
        raise ValueError("error_percent must be at least 0 and below 100.")
    item_texts = select_text_columns(
        benchmark.select(F.col("item_id").alias("doc_id"), "text")
    ).toDF("item_id", "text")
    items = store(item_texts.distinct())
    n_passes = max(
        1,
        math.ceil(
            (items.agg(F.sum(F.length("text"))).first()[0] or 0) / chars_per_pass
        ),
    )
    shard_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_passes))
    shards = (items.where(shard_id == i) for i in range(n_passes))
    return reduce(
        DataFrame.union,
        (
            _search(select_text_columns(docs), shard, error_percent, min_chars)
            for shard in shards
        ),
    )
