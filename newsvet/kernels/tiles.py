"""Scoring for title search tiles: small groups of queries (``asks``) and documents (``holders``) that share a key."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsvet.functions.bm25 import SCORE_SCALE

# Queries are scored in chunks of about this many term matches to bound memory usage.
_MATCHES_PER_RUN = 1 << 18


def _factorize_pair(left: pa.ChunkedArray, right: pa.ChunkedArray) -> list[np.ndarray]:
    """Encode both columns as integer codes using a shared dictionary."""
    codes = pa.concat_arrays([*left.chunks, *right.chunks]).dictionary_encode().indices
    return np.split(codes.to_numpy().astype(np.int64), [len(left)])


def _concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )


def _align_by_tile(
    asks: pa.Table, holders: pa.Table
) -> tuple[pa.Table, np.ndarray, np.ndarray]:
    """Return the documents sorted by ``(tile, seq, doc_id)``, plus the offset and size of each query's tile."""
    doc_tiles, query_tiles = _factorize_pair(holders["tile"], asks["tile"])
    sort_keys = pa.table(
        {"tile": doc_tiles, "seq": holders["seq"], "doc_id": holders["doc_id"]}
    )
    order = pc.sort_indices(
        sort_keys, [(name, "ascending") for name in sort_keys.column_names]
    ).to_numpy()
    first, end = np.searchsorted(doc_tiles[order], [query_tiles, query_tiles + 1])
    return holders.take(order), first, end - first


def _iter_scores(
    asks: pa.Table, holders: pa.Table, first: np.ndarray, widths: np.ndarray
) -> Iterator[tuple]:
    """Yield ``(query slice, scores)`` per chunk, with each tile's document scores flattened in query order."""
    doc_terms, query_terms = _factorize_pair(
        pc.list_flatten(holders["terms"]), pc.list_flatten(asks["terms"])
    )
    doc_idx, query_idx = (
        pc.list_parent_indices(table["terms"]).to_numpy() for table in (holders, asks)
    )
    postings = doc_terms * len(holders) + doc_idx
    term_order = np.argsort(postings)
    doc_idx = doc_idx[term_order]
    term_weights = pc.list_flatten(holders["shares"]).to_numpy()[term_order]
    boosts = pc.list_flatten(asks["boosts"]).to_numpy()

    lower_bounds = query_terms * len(holders) + first[query_idx]
    starts, stops = np.searchsorted(
        postings[term_order], [lower_bounds, lower_bounds + widths[query_idx]]
    )
    n_matches = stops - starts
    chunk_starts = query_idx[
        np.searchsorted(
            np.cumsum(n_matches), np.arange(0, n_matches.sum(), _MATCHES_PER_RUN)
        )
    ]
    for begin, end in pairwise([*np.unique(chunk_starts), len(asks)]):
        chunk = slice(begin, end)
        term_slice = slice(*np.searchsorted(query_idx, [begin, end]))
        posting_idx = _concat_ranges(starts[term_slice], n_matches[term_slice])
        shifts = np.cumsum(widths[chunk]) - widths[chunk] - first[chunk]
        flat_idx = (
            np.repeat(shifts[query_idx[term_slice] - begin], n_matches[term_slice])
            + doc_idx[posting_idx]
        )
        term_scores = (
            np.repeat(boosts[term_slice], n_matches[term_slice])
            * term_weights[posting_idx]
        )
        yield chunk, np.bincount(flat_idx, term_scores, widths[chunk].sum())


def _quantize_scores(scores: np.ndarray) -> np.ndarray:
    return (scores * SCORE_SCALE + 0.5).astype(np.int64)


def pick_best(scores: np.ndarray, widths: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` scores for each query, breaking ties by lowest index."""
    max_width = widths.max()
    offsets = np.cumsum(widths) - widths
    rank_keys = _quantize_scores(scores) * max_width + (
        max_width - 1 - _concat_ranges(0, widths)
    )
    for _ in range(min(k, max_width)):
        rank_keys[
            offsets
            + (max_width - 1 - np.maximum.reduceat(rank_keys, offsets) % max_width)
        ] = -1
    return np.flatnonzero(rank_keys < 0)


def pick_records(scores: np.ndarray, widths: np.ndarray) -> np.ndarray:
    """Return the indices of the scores that set a new running maximum for their query."""
    quantized = _quantize_scores(scores)
    offset_scores = quantized + np.repeat(
        np.arange(len(widths)) * (quantized.max() + 1), widths
    )
    return np.flatnonzero(np.diff(np.maximum.accumulate(offset_scores), prepend=-1))


def score_tiles(
    asks: pa.Table,
    holders: pa.Table,
    pick: Callable[[np.ndarray, np.ndarray], np.ndarray],
) -> pa.Table:
    """Return ``(ask, doc_id, seq, score)`` for the documents that ``pick`` selects from each query's ``tile``.

    A score is the dot product of the query's ``boosts`` and the document's ``shares`` over their
    common ``terms``. Results scoring below the query's ``floor`` are dropped.
    """
    chunk_results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(asks) and len(holders):
        holders, first, widths = _align_by_tile(asks, holders)
        asks = asks.filter(widths > 0)
        first = first[widths > 0]
        widths = widths[widths > 0]
        offsets = np.cumsum(widths) - widths
        for chunk, scores in _iter_scores(asks, holders, first, widths):
            selected = pick(scores, widths[chunk])
            flat_idx = offsets[chunk.start] + selected
            query_idx = np.searchsorted(offsets, flat_idx, "right") - 1
            chunk_results.append(
                (
                    query_idx,
                    first[query_idx] + flat_idx - offsets[query_idx],
                    scores[selected],
                )
            )
    query_idx, doc_idx, score = map(np.concatenate, zip(*chunk_results))
    hits = holders.select(["doc_id", "seq"]).take(doc_idx)
    results = pa.table(
        {
            "ask": asks["ask"].take(query_idx),
            "doc_id": hits["doc_id"],
            "seq": hits["seq"],
            "score": score,
        }
    )
    return results.filter(score >= asks["floor"].to_numpy()[query_idx])
