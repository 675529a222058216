"""Build word shingle sets and count the shingles that are unique to each document."""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsvet.llm.frames import shard_count
from newsvet.llm.parcels import (
    PAYLOAD_SCHEMA,
    Columns,
    group_by_shard,
    shuffle_to_shards,
    delta_encode,
    to_local_indices,
    pack,
    to_payload_batch,
    partial_sums,
    buffer_parts,
    iter_shard_rows,
    sum_by_key,
    unpack,
)
from newsvet.llm.ragged import (
    Ragged,
    offsets_of,
    row_indices_of,
    concat_ranges,
    run_start_mask,
    find_runs,
)
from newsvet.llm.words import chain_hash, split_words, text_batches

# Each shingle takes at least two bytes of text and typically six, giving about three million shingles per shard.
_TEXT_BYTES_PER_SHARD = 20_000_000
_TEXTS_PER_TOTAL = 2_000_000
_HASH_BITS = 28
_BITS_PER_HOP = 11


def shingle_sets(texts: pa.Array, size: int) -> Ragged:
    """Return the distinct 64-bit hashes of each text's ``size``-word shingles, after ASCII lowercasing.

    A text with fewer than ``size`` words produces one shingle of all its words. A text with no words produces none.
    """
    vocab, word_ids = split_words(pc.ascii_lower(texts))
    word_bytes = vocab.cast(pa.binary()).to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(vocab)
    )
    padded = Ragged(word_hashes[word_ids.values], word_ids.offsets).padded(
        after=[0] * (size - 1)
    )
    hashes = np.zeros(len(padded.values) - size + 1, np.uint64)
    for offset in range(size):
        hashes = chain_hash(hashes, padded.values[offset : offset + len(hashes)])
    n_shingles = np.maximum(word_ids.lengths - size + 1, word_ids.lengths > 0)
    shingles = Ragged(
        hashes.view(np.int64)[concat_ranges(padded.offsets[:-1], n_shingles)],
        offsets_of(n_shingles),
    )
    for row_index in range(len(texts)):
        shingles.row(row_index).sort()
    return shingles.where(run_start_mask(shingles.values, row_indices_of(n_shingles)))


def _encode_payloads(
    doc_ids: np.ndarray, keys: np.ndarray, holders: np.ndarray, bits: int
) -> Iterator[tuple[int, bytes]]:
    """Deduplicate ``keys`` and encode them as ``(shard, payload)`` pairs.

    ``holders`` gives each key's index into ``doc_ids``, or -1 if the key is already known to be shared.
    Each distinct key is encoded with a 1-based reference to its only document, or 0 if it is shared.

    The payload stores the low ``bits`` bits of each key. The remaining high bits determine the shard.
    """
    order = np.argsort(keys)
    starts, key_counts = find_runs(keys[order])
    keys = keys[order[starts]]
    holders = np.where(key_counts == 1, holders[order[starts]], -1)
    for shard, in_shard in group_by_shard(keys >> bits):
        is_unshared = holders[in_shard] >= 0
        doc_indices, local_indices = to_local_indices(
            holders[in_shard][is_unshared], len(doc_ids)
        )
        doc_refs = np.zeros(len(in_shard), np.int64)
        doc_refs[is_unshared] = local_indices + 1
        yield shard, pack(
            delta_encode(doc_ids[doc_indices]),
            delta_encode(keys[in_shard] & (1 << bits) - 1),
            doc_refs,
        )


def _reshard_payloads(
    payloads_df: DataFrame, n_shards: int, bits: int, next_bits: int
) -> DataFrame:
    """Merge the payloads for each shard range and split them into narrower ranges.

    Each range gets one task per shard. All payloads from one source partition for a range go to the same
    task, so every posting is delivered exactly once even if a retry produces different batch boundaries.
    """

    def decode_payload(row: dict) -> Columns:
        id_deltas, key_deltas, doc_refs = unpack(row["parcel"])
        return (
            row["shard"] << bits | key_deltas.cumsum(),
            np.append(0, id_deltas.cumsum())[doc_refs],
            doc_refs > 0,
        )

    def reshard_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for parts in buffer_parts(
            decode_payload(row) for batch in batches for row in batch.to_pylist()
        ):
            keys, posting_doc_ids, is_unshared = map(np.concatenate, zip(*parts))
            doc_ids, doc_indices = np.unique(posting_doc_ids, return_inverse=True)
            yield to_payload_batch(
                _encode_payloads(
                    doc_ids, keys, np.where(is_unshared, doc_indices, -1), next_bits
                )
            )

    range_size = 1 << bits - _HASH_BITS
    salted_df = payloads_df.withColumn(
        "relay", F.col("shard") * range_size + F.spark_partition_id() % range_size
    )
    return salted_df.repartitionById(n_shards, "relay").mapInArrow(
        reshard_partition, PAYLOAD_SCHEMA
    )


def _unshared_counts(rows: Iterator[dict]) -> Columns:
    """Return the document ids referenced in a shard's payloads and their unshared shingle counts."""
    doc_ids = [np.zeros(1, np.int64)]
    postings = []
    n_doc_ids = 0
    for row in rows:
        id_deltas, key_deltas, doc_refs = unpack(row["parcel"])
        doc_ids.append(id_deltas.cumsum())
        postings.append(
            key_deltas.cumsum() << 32 | np.where(doc_refs > 0, n_doc_ids + doc_refs, 0)
        )
        n_doc_ids += len(id_deltas)
    postings = np.concatenate(postings)
    postings.sort()
    is_run_start = run_start_mask((postings >> 32).astype(np.int32))
    unshared_postings = postings[is_run_start & np.append(is_run_start[1:], True)]
    return (
        np.concatenate(doc_ids)[1:],
        np.bincount(unshared_postings.astype(np.int32), minlength=n_doc_ids + 1)[1:],
    )


def count_unshared_shingles(
    texts_df: DataFrame, size: int, n_texts: int, n_bytes: int
) -> DataFrame:
    """Return ``(doc_id, n_private)``, a lower bound on the number of shingles found in no other row of ``texts_df``.

    Only 28 bits of each hash are sent to its shard. A collision can make an unshared shingle look shared,
    but never the reverse. Shingles are deduplicated per batch before the shuffle, which avoids hot keys.

    ``n_texts`` and ``n_bytes`` determine the shard counts. Each batch is split into at most 2,048 payloads,
    because overhead would dominate smaller ones. Higher shard counts use additional shuffle stages.
    """
    n_shards = shard_count(texts_df.sparkSession, n_bytes, _TEXT_BYTES_PER_SHARD)
    n_sum_shards = shard_count(texts_df.sparkSession, n_texts, _TEXTS_PER_TOTAL)
    stage_bits = range(
        _HASH_BITS, _HASH_BITS + max(1, (n_shards - 1).bit_length()), _BITS_PER_HOP
    )[::-1]

    def encode_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            shingles = shingle_sets(batch["text"], size)
            keys = (
                shingles.values >> 32
            ) % n_shards << _HASH_BITS | shingles.values & (1 << _HASH_BITS) - 1
            yield to_payload_batch(
                _encode_payloads(
                    batch["doc_id"].to_numpy(),
                    keys,
                    row_indices_of(shingles.lengths),
                    stage_bits[0],
                )
            )

    def count_unshared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return partial_sums(
            map(_unshared_counts, iter_shard_rows(batches)), n_sum_shards
        )

    payloads_df = texts_df.mapInArrow(encode_shingles, PAYLOAD_SCHEMA)
    for bits, next_bits in pairwise(stage_bits):
        payloads_df = _reshard_payloads(payloads_df, n_shards, bits, next_bits)
    return sum_by_key(
        shuffle_to_shards(payloads_df, n_shards).mapInArrow(
            count_unshared, PAYLOAD_SCHEMA
        ),
        n_sum_shards,
        "doc_id",
        "n_private",
    )
