"""Vectorized variational inference for LDA topic models (Hoffman, Blei and Bach 2010)."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa

# Convergence threshold for the mean absolute change in a document's topic parameters, as in Spark ML.
_TOLERANCE = 1e-3
# Documents are processed in chunks of about this many sparse entries to bound memory usage.
_ENTRIES_PER_RUN = 1 << 18
# The asymptotic series for digamma and trigamma are accurate for arguments at or above this value.
_SHIFT = 6
_INIT_GAMMA_SHAPE = 100


def init_dirichlet_params(draw: np.random.Generator, *size: int) -> np.ndarray:
    """Sample initial Dirichlet parameters near 1 from the same gamma distribution as Spark ML."""
    return draw.gamma(_INIT_GAMMA_SHAPE, 1 / _INIT_GAMMA_SHAPE, size)


def digamma(x: np.ndarray) -> np.ndarray:
    inv = 1 / (x + _SHIFT)
    inv_sq = inv * inv
    result = (
        -np.log(inv) - 0.5 * inv - inv_sq * (1 / 12 - inv_sq * (1 / 120 - inv_sq / 252))
    )
    for step in range(_SHIFT):
        result -= 1 / (x + step)
    return result


def exp_digamma(x: np.ndarray) -> np.ndarray:
    """Compute ``exp(digamma(x))`` without a logarithm, combining the six recurrence terms into one fraction."""
    shifted, product = x + 6, x * (x + 5)
    inv = 1 / shifted
    inv_sq = inv * inv
    exponent = ((inv_sq * (-1 / 252) + 1 / 120) * inv_sq - 1 / 12) * inv_sq - 0.5 * inv
    exponent -= (
        (2 * x + 5)
        * ((3 * product + 20) * product + 24)
        / (((product + 10) * product + 24) * product)
    )
    return np.exp(exponent, out=exponent) * shifted


def trigamma(x: np.ndarray) -> np.ndarray:
    inv = 1 / (x + _SHIFT)
    series = inv + inv**2 / 2 + inv**3 / 6 - inv**5 / 30 + inv**7 / 42
    return series + sum(1 / (x + step) ** 2 for step in range(_SHIFT))


def dirichlet_expectation(alpha: np.ndarray, axis: int = 0) -> np.ndarray:
    """Compute ``E[log(theta)]`` for ``theta ~ Dirichlet(alpha)`` along ``axis``."""
    return digamma(alpha) - digamma(alpha.sum(axis, keepdims=True))


class _DocumentChunk(NamedTuple):
    """A chunk of non-empty documents: their batch indices (``rows``) and concatenated sparse entries."""

    rows: np.ndarray
    lengths: np.ndarray
    terms: np.ndarray
    counts: np.ndarray


def _iter_chunks(
    indices: pa.ListArray, values: pa.ListArray
) -> Iterator[_DocumentChunk]:
    lengths = indices.value_lengths().to_numpy()
    terms = indices.flatten().to_numpy()
    counts = values.flatten().to_numpy()
    rows = np.flatnonzero(lengths)
    offsets = np.append(0, np.cumsum(lengths[rows]))
    starts = np.unique(offsets[:-1] // _ENTRIES_PER_RUN, return_index=True)[1]
    for begin, end in pairwise([*starts, len(rows)]):
        entries = slice(offsets[begin], offsets[end])
        yield _DocumentChunk(
            rows[begin:end], lengths[rows[begin:end]], terms[entries], counts[entries]
        )


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Coalesce batches up to the chunk size, since even a small chunk takes hundreds of iterations to converge."""
    buffer, n_entries = [], 0
    for batch in batches:
        size = len(batch) + len(batch["indices"].flatten())
        if buffer and n_entries + size > _ENTRIES_PER_RUN:
            yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()
            buffer, n_entries = [], 0
        buffer.append(batch)
        n_entries += size
    if buffer:
        yield from pa.Table.from_batches(buffer).combine_chunks().to_batches()


def _expected_topic_counts(
    elog_theta: np.ndarray,
    affinities: np.ndarray,
    counts: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Distribute each term count across topics in proportion to the document-topic and topic-term weights."""
    topic_counts = np.repeat(np.exp(elog_theta), lengths, axis=1)
    topic_counts *= affinities
    topic_counts *= counts / (topic_counts.sum(0) + 1e-100)
    return topic_counts


def _mixtures(
    run: _DocumentChunk,
    affinities: np.ndarray,
    prior: np.ndarray,
    start: np.ndarray | float = 1.0,
) -> np.ndarray:
    """Infer each document's variational Dirichlet parameters (gamma) independently, one column per document."""
    doc_idx = np.arange(len(run.rows))
    lengths = run.lengths
    counts = run.counts
    gamma = np.full((len(prior), len(doc_idx)), start)
    is_active = np.ones(len(doc_idx), bool)
    final_gamma = np.empty_like(gamma)
    while len(doc_idx):
        starts = np.cumsum(lengths) - lengths
        # Dropping converged documents costs about one iteration, so defer it until a quarter have converged.
        while 4 * np.count_nonzero(is_active) > 3 * len(doc_idx):
            doc_topic_weights = exp_digamma(gamma)
            entry_weights = np.repeat(doc_topic_weights, lengths, axis=1)
            np.multiply(
                affinities,
                counts / (np.einsum("te,te->e", entry_weights, affinities) + 1e-100),
                out=entry_weights,
            )
            prev_gamma = gamma
            gamma = (
                doc_topic_weights * np.add.reduceat(entry_weights, starts, axis=1)
                + prior[:, None]
            )
            converged = np.flatnonzero(
                is_active
                & ~(np.abs(gamma - prev_gamma).sum(0) > _TOLERANCE * len(prior))
            )
            final_gamma[:, doc_idx[converged]], is_active[converged] = (
                gamma[:, converged],
                False,
            )
        entry_mask = np.repeat(is_active, lengths)
        affinities = affinities.compress(entry_mask, axis=1)
        counts = counts[entry_mask]
        gamma = gamma.compress(is_active, axis=1)
        doc_idx = doc_idx[is_active]
        lengths = lengths[is_active]
        is_active = is_active[is_active]
    return final_gamma


def topic_weights(
    indices: pa.ListArray,
    values: pa.ListArray,
    affinities: np.ndarray,
    prior: np.ndarray,
) -> pa.Array:
    """Return the normalized topic distribution of each count vector, or zeros for an empty vector."""
    weights = np.zeros((len(indices), len(prior)))
    for chunk in _iter_chunks(indices, values):
        gamma = _mixtures(chunk, affinities.take(chunk.terms, axis=1), prior)
        weights[chunk.rows] = (gamma / gamma.sum(0)).T
    return pa.ListArray.from_arrays(
        np.arange(0, weights.size + 1, len(prior), np.int32), weights.ravel()
    )


def topic_statistics(
    batches: Iterable[pa.RecordBatch],
    affinities: np.ndarray,
    prior: np.ndarray,
    draw: np.random.Generator,
) -> np.ndarray:
    """Sum sufficient statistics over count vectors (``indices``, ``values``), each representing ``copies`` documents.

    Each topic's row contains its expected count for every term, then the sum of its expected log
    weights over non-empty documents, and finally the weighted count of those documents.

    Spark ML resamples documents in each iteration, which helps them escape their initial topic assignment.
    Here row weights are sampled around ``copies`` with the same variance but are never zero, so no document is skipped.
    """
    stats = np.zeros((len(prior), affinities.shape[1] + 2))
    initial_gamma = init_dirichlet_params(draw, len(prior), 1)
    for batch in _coalesce_batches(batches):
        for chunk in _iter_chunks(batch["indices"], batch["values"]):
            term_weights = affinities.take(chunk.terms, axis=1)
            sample_weights = draw.gamma(batch["copies"].to_numpy()[chunk.rows])
            elog_theta = dirichlet_expectation(_mixtures(chunk, term_weights, prior))
            expected_counts = _expected_topic_counts(
                elog_theta,
                term_weights,
                chunk.counts * np.repeat(sample_weights, chunk.lengths),
                chunk.lengths,
            )
            for topic_stats, topic_counts in zip(stats, expected_counts):
                np.add.at(topic_stats, chunk.terms, topic_counts)
            stats[:, -2] += (elog_theta * sample_weights).sum(1)
            stats[:, -1] += sample_weights.sum()
    return stats
