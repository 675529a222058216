"""Utilities for shuffling integer arrays as compressed binary payloads.

One Spark row per n-gram would take several times the size of the corpus text. Instead, tasks
send each shard one *payload*: a row with compressed arrays in its ``parcel`` column.
"""

from __future__ import annotations

import math
import struct
from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsvet.llm.ragged import find_runs

PAYLOAD_SCHEMA = "shard int, parcel binary"

# Header written before each array: element count and bytes per element.
_HEADER_FORMAT = "<IB"
_BUFFERED_KEYS = 1_000_000
# Number of leading hash bits used for range partitioning.
_RANGE_BITS = 20

Columns = tuple[np.ndarray, ...]


def pack(*arrays: np.ndarray) -> bytes:
    """Compress integer arrays one byte plane at a time, which is efficient for small values."""
    stream = zstandard.ZstdCompressor(level=1).compressobj()
    chunks = []
    for array in arrays:
        uint64_values = array.astype("<u8")
        width = (int(uint64_values.max(initial=0)).bit_length() + 7) // 8
        chunks.append(
            stream.compress(struct.pack(_HEADER_FORMAT, len(uint64_values), width))
        )
        for plane in uint64_values.view(np.uint8).reshape(-1, 8).T[:width]:
            chunks += [
                stream.compress(plane.copy()),
                stream.flush(zstandard.COMPRESSOBJ_FLUSH_BLOCK),
            ]
    return b"".join([*chunks, stream.flush()])


def unpack(parcel: bytes) -> list[np.ndarray]:
    """Decompress a payload written by ``pack`` into int64 arrays."""
    data = zstandard.ZstdDecompressor().decompressobj().decompress(parcel)
    arrays, offset = [], 0
    while offset < len(data):
        length, width = struct.unpack_from(_HEADER_FORMAT, data, offset)
        offset += struct.calcsize(_HEADER_FORMAT)
        byte_matrix = np.zeros((length, 8), np.uint8)
        for plane in range(width):
            byte_matrix[:, plane] = np.frombuffer(data, np.uint8, length, offset)
            offset += length
        arrays.append(byte_matrix.view("<i8").ravel())
    return arrays


def delta_encode(values: np.ndarray) -> np.ndarray:
    """Delta-encode ``values``; decode with ``cumsum``. Ascending input gives small deltas."""
    return np.diff(values, prepend=0)


def group_by_shard(shards: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each shard id with the indices of its elements in ascending order."""
    order = np.argsort(
        shards.astype(np.min_scalar_type(shards.max(initial=0))), kind="stable"
    )
    for start, length in zip(*find_runs(shards[order])):
        yield int(shards[order[start]]), order[start : start + length]


def to_local_indices(rows: np.ndarray, n_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct row ids and each element's index into them, so a payload lists only the rows it uses."""
    if 8 * len(rows) < n_rows:
        return np.unique(rows, return_inverse=True)
    is_present = np.bincount(rows, minlength=n_rows) > 0
    return np.flatnonzero(is_present), (np.cumsum(is_present) - 1)[rows]


def to_payload_batch(payloads: Iterable[tuple[int, bytes]]) -> pa.RecordBatch:
    schema = pa.struct([("shard", pa.int32()), ("parcel", pa.binary())])
    return pa.RecordBatch.from_struct_array(pa.array(list(payloads), schema))


def shuffle_to_shards(payloads: DataFrame, n_shards: int, *sort_cols: str) -> DataFrame:
    """Repartition the payloads into one partition per shard, sorted by ``sort_cols``."""
    return payloads.repartitionById(n_shards, "shard").sortWithinPartitions(
        "shard", *sort_cols
    )


def assign_slices(payloads: DataFrame, n_slices: int) -> DataFrame:
    """Assign shards to slices round-robin. Storing the result partitioned by ``slice`` enables partition pruning."""
    return payloads.withColumn("slice", F.col("shard") % n_slices)


def shuffle_by_slice(
    payloads: DataFrame, n_shards: int, n_slices: int, *sort_cols: str
) -> Iterator[DataFrame]:
    """Like ``shuffle_to_shards`` for each slice from ``assign_slices``, limiting shuffle disk usage to one slice."""
    n_partitions = math.ceil(n_shards / n_slices)
    partition_id = F.expr(f"int(shard DIV {n_slices})")
    for slice_id in range(n_slices):
        slice_payloads = payloads.where(F.col("slice") == slice_id)
        yield slice_payloads.repartitionById(
            n_partitions, partition_id
        ).sortWithinPartitions("shard", *sort_cols)


def iter_shard_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[Iterator[dict]]:
    """Yield a row iterator for each shard in this partition."""
    rows = (row for batch in batches for row in batch.to_pylist())
    return (shard_rows for _, shard_rows in groupby(rows, itemgetter("shard")))


def add_up(parts: list[Columns]) -> Columns:
    """Merge ``(keys, *values)`` columns, returning the sorted distinct keys and the sums of their values."""
    keys, *values = (np.concatenate(column) for column in zip(*parts))
    order = np.argsort(keys, kind="stable")
    starts, _ = find_runs(keys[order])
    return keys[order[starts]], *(
        np.add.reduceat(column[order], starts) for column in values
    )


def buffer_parts(
    parts: Iterable[Columns], buffer_size: int | None = None
) -> Iterator[list[Columns]]:
    """Group consecutive parts into batches of about ``buffer_size`` keys (one million by default)."""
    buffered, n_keys = [], 0
    for part in parts:
        buffered.append(part)
        n_keys += len(part[0])
        if n_keys >= (buffer_size or _BUFFERED_KEYS):
            yield buffered
            buffered, n_keys = [], 0
    if n_keys:
        yield buffered


def _buffered_sums(parts: Iterable[Columns]) -> Iterator[Columns]:
    return map(add_up, buffer_parts(parts))


def partial_sums(
    parts: Iterable[Columns], n_shards: int, locality_bits: int = 6
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate a task's ``(keys, *values)`` columns in bounded memory, yielding payloads for ``sum_by_key``.

    Keys that differ only in their lowest ``locality_bits`` bits go to the same shard, which keeps their deltas small.
    """
    for keys, *values in _buffered_sums(parts):
        yield to_payload_batch(
            (shard, pack(delta_encode(keys[idx]), *(column[idx] for column in values)))
            for shard, idx in group_by_shard(shard_of(keys >> locality_bits, n_shards))
        )


def sum_by_key(payloads: DataFrame, n_shards: int, key: str, *values: str) -> DataFrame:
    """Aggregate the output of ``partial_sums`` into one row per key."""
    names = [key, *values]

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in iter_shard_rows(batches):
            unpacked = (unpack(row["parcel"]) for row in rows)
            total = (np.empty(0, np.int64),) * len(names)
            for part in _buffered_sums(
                (deltas.cumsum(), *columns) for deltas, *columns in unpacked
            ):
                total = add_up([total, part])
            yield pa.record_batch(list(total), names)

    return shuffle_to_shards(payloads, n_shards).mapInArrow(
        sum_partition, ", ".join(f"{name} bigint" for name in names)
    )


def shard_of(keys, n_shards: int):
    """Hash-partition integer keys evenly. Arrays and Spark columns give the same shards for non-negative keys."""
    prime = 2**31 - 1
    return keys % prime * 1_583_458_089 % prime % n_shards


def range_of(hashes, n_ranges: int):
    """Map signed 64-bit hashes to ascending, equal-width ranges. Arrays and Spark columns give the same result."""
    shift = F.shiftright if isinstance(hashes, Column) else np.right_shift
    return shift(
        (shift(hashes, 64 - _RANGE_BITS) + 2 ** (_RANGE_BITS - 1)) * n_ranges,
        _RANGE_BITS,
    )


def colocate_hashes(hashes: np.ndarray, targets: np.ndarray) -> np.ndarray:
    """Replace each hash's leading bits with its target's, so both share a range for any number of ranges."""
    return hashes ^ (hashes ^ targets) & -(2 ** (64 - _RANGE_BITS))


def split_by_range(hashes: np.ndarray, n_ranges: int) -> Iterator[tuple[int, slice]]:
    """Yield the id of each non-empty range with its slice of ``hashes``, which must be in ascending order."""
    leading_bits = (
        (np.arange(n_ranges) << _RANGE_BITS) + n_ranges - 1
    ) // n_ranges - 2 ** (_RANGE_BITS - 1)
    bounds = np.append(
        np.searchsorted(hashes, leading_bits << (64 - _RANGE_BITS)), len(hashes)
    )
    for range_id in np.flatnonzero(np.diff(bounds)):
        yield int(range_id), slice(bounds[range_id], bounds[range_id + 1])
