"""Distributed interpolated modified Kneser-Ney trigram models (Chen and Goodman, 1998).

Multiple models are trained together. A token is any 64-bit integer, so the vocabulary is unbounded.
An n-gram's key is a 64-bit hash of its model and tokens, and the key of the empty context is the
model id. Every text is padded with two ``START`` tokens and one ``END``.

At each order, ``p(w | context) = discounted_prob + backoff * p(w | shorter context)``. Its logarithm
is the sum of ``log p(w | shorter context)``, a per-context ``log backoff``, and a per-n-gram *gain*
that is zero for unseen n-grams. A text's log-probability is therefore a sum of weights over its keys,
and an unseen token gets only the backoff probability. The weights of all orders are sharded by key
and stored as fixed-point costs (negated log terms), so sums do not depend on summation order.

Hashed keys do not compress, so shuffling all n-grams at once would take many times the disk space of
the text. Fitting and scoring therefore run in a few slices, each of which frees its shuffle files.
Weight shards are co-partitioned with the count blocks, so most weights are computed without a shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsvet.llm.frames import store, materialize_result
from newsvet.llm.ngram_counts import Block, NgramCounts, Trigrams, extend, trigram_keys
from newsvet.llm.parcels import (
    PAYLOAD_SCHEMA,
    Columns,
    add_up,
    split_by_range,
    shuffle_by_slice,
    delta_encode,
    to_local_indices,
    pack,
    to_payload_batch,
    partial_sums,
    buffer_parts,
    range_of,
    iter_shard_rows,
    sum_by_key,
    unpack,
    assign_slices,
)
from newsvet.llm.ragged import (
    Ragged,
    argsort_hashes,
    offsets_of,
    row_indices_of,
    concat_ranges,
    find_runs,
)
from newsvet.llm.words import chain_hash
from newsvet.scratch import scratch_path, scratch_scope

START, END = 0, 1

_COSTS_SCHEMA = "key bigint, cost bigint"
_UNITS_PER_NAT = 4096
# This many words produce up to about a million weights.
_WORDS_PER_SHARD = 400_000
_DOCS_PER_SHARD = 1_000_000
_MIN_SHARDS = 8
_WORDS_PER_SLICE = 1_000_000
_DOCS_PER_SLICE = 10_000
# Every slice rescans its input, so cap the slice count and let the slices grow instead.
_MAX_SLICES = 4
# Discounts for n-gram counts of 1, 2 and 3+, used when there is too little data to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)


class TokenBatch(NamedTuple):
    """A batch of tokenized documents, each with its model id."""

    doc_ids: np.ndarray
    models: np.ndarray
    tokens: Ragged

    def padded_keys(self) -> Ragged:
        """Pad each document and map its tokens to unigram keys."""
        padded = self.tokens.padded([START, START], [END])
        seeds = np.repeat(
            chain_hash(self.models.astype(np.uint64), np.uint64(2**32)), padded.lengths
        )
        keys = chain_hash(chain_hash(seeds, padded.values.astype(np.uint64)), seeds)
        return Ragged(keys.view(np.int64), padded.offsets)


Tokenize = Callable[[Iterable[pa.RecordBatch]], Iterable[TokenBatch]]


def _count_trigrams(batch: TokenBatch) -> Trigrams:
    keys, offsets = batch.padded_keys()
    n_trigrams = batch.tokens.lengths + 1
    starts = concat_ranges(offsets[:-1], n_trigrams)
    tokens = (keys[shift:][starts] for shift in range(3))
    return Trigrams.merged(
        [Trigrams(*tokens, np.repeat(batch.models, n_trigrams), np.ones_like(starts))]
    )


def _slice_count(size: int, size_per_slice: int) -> int:
    return min(_MAX_SLICES, max(1, math.ceil(size / size_per_slice)))


def _reducer_count(spark: SparkSession, size: float, size_per_shard: int) -> int:
    """Derive the shard count from data size and cores only, as each map task emits a payload per shard."""
    return max(
        _MIN_SHARDS,
        spark.sparkContext.defaultParallelism,
        math.ceil(size / size_per_shard),
    )


def _estimate_discounts(n: np.ndarray) -> np.ndarray:
    """Estimate a column of three discounts per family from its counts of counts, ``n[1]`` to ``n[4]``."""
    discounts = []
    for count, fallback in enumerate(_FALLBACK_DISCOUNTS, 1):
        with np.errstate(divide="ignore", invalid="ignore"):
            estimate = count - (count + 1) * (n[1] / (n[1] + 2 * n[2])) * (
                n[count + 1] / n[count]
            )
        discounts.append(
            np.where((estimate > 0) & (estimate < count), estimate, fallback)
        )
    return np.stack(discounts)


def _quantize_costs(log_probabilities: np.ndarray) -> np.ndarray:
    return np.rint(-_UNITS_PER_NAT * log_probabilities).astype(np.int64)


class _SmoothingStats(NamedTuple):
    """Global statistics shared by all blocks: discounts and totals per family (model and n-gram order)."""

    discounts: np.ndarray
    totals: np.ndarray
    uniform: float

    @classmethod
    def of(cls, count_histograms: np.ndarray, n_tokens: int) -> _SmoothingStats:
        return cls(
            _estimate_discounts(count_histograms),
            np.stack([*count_histograms[:3], count_histograms[3:].sum(axis=0)]),
            1 / n_tokens,
        )

    def _backoffs(self, families: np.ndarray, context_totals: np.ndarray) -> np.ndarray:
        return (
            sum(
                discounts[families] * n
                for discounts, n in zip(self.discounts, context_totals[1:])
            )
            / context_totals[0]
        )

    def _interpolate(
        self,
        families: np.ndarray,
        counts: np.ndarray,
        context_totals: np.ndarray,
        lower_probs: np.ndarray | float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's probability and gain, given its context totals and lower-order probability."""
        discounted_probs = (
            counts - self.discounts[np.minimum(counts, 3) - 1, families]
        ) / context_totals[0]
        backoff_probs = self._backoffs(families, context_totals) * lower_probs
        return discounted_probs + backoff_probs, np.log1p(
            discounted_probs / backoff_probs
        )

    def _unigrams(
        self, families: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return self._interpolate(
            families, counts, self.totals[:, families], self.uniform
        )

    def empty_context_costs(self) -> pa.Table:
        models = np.flatnonzero(self.totals[0, ::3])
        return pa.table(
            {
                "key": models,
                "cost": _quantize_costs(
                    np.log(self._backoffs(3 * models, self.totals[:, 3 * models]))
                ),
            }
        )

    def unigram_costs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield ``(key, cost)`` batches for the unigrams aggregated in these blocks."""
        for block in map(Block, iter_shard_rows(batches)):
            keys, families, totals = block.own_totals(of_unigrams=True)
            yield pa.record_batch(
                {
                    "key": ~keys,
                    "cost": _quantize_costs(self._unigrams(families, totals[0])[1]),
                }
            )

    def own_costs(self, block: Block) -> Iterator[Columns]:
        """Yield ``(keys, costs)`` for the bigrams, trigrams and their contexts in a block's key range."""
        for ngrams, totals in block.ngrams():
            if ngrams.shorter is None:
                lower_probs, _ = self._unigrams(ngrams.families, totals[0])
            else:
                lower_probs, gains = self._interpolate(
                    ngrams.families, ngrams.counts, totals, lower_probs[ngrams.shorter]
                )
                yield ngrams.keys, _quantize_costs(gains)
        keys, families, totals = block.own_totals(of_unigrams=False)
        yield keys, _quantize_costs(np.log(self._backoffs(families, totals)))


def _shard_replica_counts(loads: np.ndarray) -> np.ndarray:
    """Return the replica count per shard: one, or more for hot shards whose load is far above the mean."""
    return np.maximum(1, loads // max(1, 2 * loads.mean())).astype(np.int64)


def _weight_payloads(
    weights: list[Columns], first_copies: np.ndarray
) -> Iterator[pa.RecordBatch]:
    keys, costs = add_up(weights)
    for shard, shard_range in split_by_range(keys, len(first_copies) - 1):
        payload = pack(
            delta_encode(keys[shard_range]),
            costs[shard_range] < 0,
            np.abs(costs[shard_range]),
        )
        for replica in range(first_copies[shard], first_copies[shard + 1]):
            yield to_payload_batch([(replica, payload)])


def _sharded_costs(entries: DataFrame, first_copies: np.ndarray) -> DataFrame:
    """Pack weights into payloads, repartitioning first so each shard gets one payload per million weights."""
    n_shards = len(first_copies) - 1

    def build_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for weights in buffer_parts(
            (batch["key"].to_numpy(), batch["cost"].to_numpy()) for batch in batches
        ):
            yield from _weight_payloads(weights, first_copies)

    partition_id = range_of(F.col("key"), n_shards).cast("int")
    return entries.repartitionById(n_shards, partition_id).mapInArrow(
        build_payloads, PAYLOAD_SCHEMA
    )


def _local_cost_payloads(
    blocks: DataFrame, smoothing: _SmoothingStats, first_copies: np.ndarray
) -> DataFrame:
    """Build payloads for the weights that are computed within their own shard and need no shuffle."""

    def build_payloads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in map(Block, iter_shard_rows(batches)):
            yield from _weight_payloads(list(smoothing.own_costs(block)), first_copies)

    return blocks.mapInArrow(build_payloads, PAYLOAD_SCHEMA)


def _build_lookup_requests(
    batch: TokenBatch, first_copies: np.ndarray, task: int
) -> Iterator[tuple[int, bytes]]:
    """Yield a request per shard with its distinct keys in the batch and their per-document counts.

    A task always uses the same replica of a shard, so retries are safe even if batch boundaries change.
    """
    unigrams, offsets = batch.padded_keys()
    bigrams = extend(unigrams[:-1], unigrams[1:])
    trigrams = trigram_keys(bigrams[:-1], bigrams[1:], unigrams[2:])
    n_predicted = batch.tokens.lengths + 1
    # Each lower order has one extra key per text, used only as the context of the first token.
    positions = concat_ranges(offsets[:-1], n_predicted + 1)
    lower_order_docs = row_indices_of(n_predicted + 1)
    keys = [
        batch.models,
        unigrams[positions + 1],
        bigrams[positions],
        trigrams[concat_ranges(offsets[:-1], n_predicted)],
    ]
    docs = [
        np.arange(len(n_predicted)),
        lower_order_docs,
        lower_order_docs,
        row_indices_of(n_predicted),
    ]
    keys = np.concatenate(keys)
    docs = np.concatenate(docs)
    # Documents are already ordered within each key, so a stable sort makes equal (key, doc) pairs adjacent.
    order = argsort_hashes(keys)
    keys, docs = keys[order], docs[order]
    run_starts, counts = find_runs(keys, docs)
    keys, docs = keys[run_starts], docs[run_starts]
    empty_contexts = slice(*np.searchsorted(keys, [0, batch.models.max(initial=0) + 1]))
    counts[empty_contexts] = n_predicted[docs[empty_contexts]]
    for shard, shard_range in split_by_range(keys, len(first_copies) - 1):
        shard_docs, local_indices = to_local_indices(
            docs[shard_range], len(batch.doc_ids)
        )
        key_starts, docs_per_key = find_runs(keys[shard_range])
        replicas = range(first_copies[shard], first_copies[shard + 1])
        payload = pack(
            delta_encode(batch.doc_ids[shard_docs]),
            delta_encode(keys[shard_range][key_starts]),
            docs_per_key,
            local_indices,
            counts[shard_range],
        )
        yield replicas[task % len(replicas)], payload


def _answer(rows: Iterator[dict], n_models: int) -> Iterator[Columns]:
    """Join a shard's weights, which must come first, with its requests. Yield ``(doc_ids, costs, n_predicted)``."""
    weights = [(np.array([-1]), np.array([0]))]
    key_index = None
    for row in rows:
        if not row["is_request"]:
            key_deltas, is_negative, magnitudes = unpack(row["parcel"])
            weights.append(
                (key_deltas.cumsum(), np.where(is_negative, -magnitudes, magnitudes))
            )
            continue
        if key_index is None:
            keys, costs = add_up(weights)
            # Unknown keys map to index -1, which selects the appended zero cost.
            weights = []
            key_index = pd.Index(keys)
            costs = np.append(costs, 0)
        doc_id_deltas, key_deltas, docs_per_key, docs, counts = unpack(row["parcel"])
        keys = key_deltas.cumsum()
        doc_costs = np.bincount(
            docs, counts * np.repeat(costs[key_index.get_indexer(keys)], docs_per_key)
        )
        # Every predicted token backs off to the empty context once.
        empty_contexts = slice(
            *(
                docs_per_key[:bound].sum()
                for bound in np.searchsorted(keys, [0, n_models])
            )
        )
        n_predicted = np.bincount(
            docs[empty_contexts], counts[empty_contexts], len(doc_costs)
        )
        yield doc_id_deltas.cumsum(), doc_costs.astype(np.int64), n_predicted.astype(
            np.int64
        )


def aggregate_perplexities(costs: DataFrame, n_tokens: int) -> DataFrame:
    """Aggregate the output of ``TrigramModels.costs`` by document into ``(doc_id, perplexity)``."""
    perplexity = n_tokens * F.exp(F.sum("cost") / _UNITS_PER_NAT / F.sum("n_predicted"))
    return costs.groupBy("doc_id").agg(perplexity.alias("perplexity"))


@dataclass(frozen=True)
class TrigramModels:
    """Fitted trigram models. Weights stay sharded; nothing that grows with the vocabulary is collected."""

    shards: DataFrame
    first_copies: np.ndarray
    n_slices: int
    n_models: int
    n_tokens: int

    @classmethod
    def fit(
        cls,
        texts: DataFrame,
        tokenize: Tokenize,
        n_models: int,
        n_tokens: int,
        n_words: int,
    ) -> TrigramModels:
        """Fit the models on all trigrams of ``texts``, which contains about ``n_words`` words.

        Unigrams back off to ``1 / n_tokens``. A model with no training text gives every token that probability.
        """
        spark = texts.sparkSession
        n_shards = _reducer_count(spark, n_words, _WORDS_PER_SHARD)
        n_slices = _slice_count(n_words, _WORDS_PER_SLICE)
        paths = [scratch_path(spark, "weights") for _ in range(n_slices)]
        shards = []
        with scratch_scope(spark):
            counts = NgramCounts.of(
                texts,
                lambda batches: map(_count_trigrams, tokenize(batches)),
                n_shards,
                n_slices,
            )
            smoothing = _SmoothingStats.of(counts.spectra(n_models), n_tokens)
            replica_offsets = offsets_of(_shard_replica_counts(counts.loads()))
            for blocks, path in zip(counts.slices(), paths):
                costs = blocks.mapInArrow(smoothing.unigram_costs, _COSTS_SCHEMA)
                if not shards:
                    costs = costs.union(
                        spark.createDataFrame(smoothing.empty_context_costs())
                    )
                payloads = _local_cost_payloads(
                    blocks, smoothing, replica_offsets
                ).union(_sharded_costs(costs, replica_offsets))
                shards.append(store(assign_slices(payloads, n_slices), path, "slice"))
        return cls(
            reduce(DataFrame.union, shards),
            replica_offsets,
            n_slices,
            n_models,
            n_tokens,
        )

    def perplexities(self, texts: DataFrame, tokenize: Tokenize) -> DataFrame:
        """Return ``(doc_id, perplexity)`` over each document's tokens and ``END``, pooling rows with the same id."""
        return aggregate_perplexities(
            self.costs(texts, tokenize, F.lit(True), texts.count()), self.n_tokens
        )

    def costs(
        self, texts: DataFrame, tokenize: Tokenize, predicate: Column, n_docs: int
    ) -> DataFrame:
        """Return ``(doc_id, cost, n_predicted)``: each document's summed weights and token count, including ``END``.

        Only rows matching ``predicate``, about ``n_docs``, are scored. Each slice evaluates it on its own rows only.
        """
        spark = texts.sparkSession
        replica_offsets = self.first_copies
        n_models = self.n_models
        n_doc_slices = _slice_count(n_docs, _DOCS_PER_SLICE)
        n_doc_shards = _reducer_count(spark, n_docs / n_doc_slices, _DOCS_PER_SHARD)

        def build_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in tokenize(batches):
                yield to_payload_batch(
                    _build_lookup_requests(
                        batch, replica_offsets, TaskContext.get().partitionId()
                    )
                )

        def serve_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for rows in iter_shard_rows(batches):
                yield from partial_sums(_answer(rows, n_models), n_doc_shards)

        def score_slice(slice_id: int) -> DataFrame:
            slice_texts = texts.where(
                (F.pmod(F.xxhash64("doc_id"), n_doc_slices) == slice_id) & predicate
            )
            requests = assign_slices(
                slice_texts.mapInArrow(build_requests, PAYLOAD_SCHEMA), self.n_slices
            ).withColumn("is_request", F.lit(True))
            if self.n_slices > 1:
                # Shuffling all shards at once would write a second copy of all weights to disk.
                requests = store(requests, partition_by="slice")
            weights_and_requests = self.shards.withColumn(
                "is_request", F.lit(False)
            ).unionByName(requests)
            slices = shuffle_by_slice(
                weights_and_requests,
                int(replica_offsets[-1]),
                self.n_slices,
                "is_request",
            )
            responses = reduce(
                DataFrame.union,
                (
                    store(payloads.mapInArrow(serve_requests, PAYLOAD_SCHEMA))
                    for payloads in slices
                ),
            )
            return sum_by_key(responses, n_doc_shards, "doc_id", "cost", "n_predicted")

        return reduce(
            DataFrame.union,
            (
                materialize_result(spark, partial(score_slice, slice_id))
                for slice_id in range(n_doc_slices)
            ),
        )
