"""Unigram, bigram and trigram counts for multiple models, partitioned into task-sized blocks.

Nearly every trigram in a text is distinct, so one Spark row per trigram would take several times the disk
space of the text. Trigrams are instead shuffled and stored as binary payloads with dictionary-encoded tokens.

Trigrams are range-partitioned into *blocks* by the hash of their last two tokens, so each block also has the
complete counts for those bigrams. Unigrams and contexts span blocks. Each block sends its partial counts for
such a key to the block that owns the key's range and receives the global totals. This avoids skew, because
the n-grams of a frequent word are never collected in a single task.

A *family* is the set of n-grams for one model and order. Its id is ``3 * model + order - 1``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsvet.llm.frames import store
from newsvet.llm.parcels import (
    PAYLOAD_SCHEMA,
    colocate_hashes,
    split_by_range,
    shuffle_to_shards,
    shuffle_by_slice,
    delta_encode,
    pack,
    to_payload_batch,
    buffer_parts,
    iter_shard_rows,
    unpack,
    assign_slices,
)
from newsvet.llm.ragged import (
    argsort_hashes,
    offsets_of,
    row_indices_of,
    run_start_mask,
    find_runs,
)

_PARTS_SCHEMA = f"{PAYLOAD_SCHEMA}, part int, spectrum map<int, bigint>"
_PARTS_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "parcel": pa.binary(),
        "part": pa.int32(),
        "spectrum": pa.map_(pa.int32(), pa.int64()),
    }
)
# Reserved ids for a block's first two parts. Any other part id is the id of the sending block.
_TRIGRAMS, _OWN_TOTALS = -2, -1
# A family's frequency spectrum is its total count, then the number of n-grams with count 1, 2, 3, 4 and 5+.
_SPECTRUM_SIZE = 6
_BUFFERED_TRIGRAMS = 500_000


def extend(keys: np.ndarray, unigrams: np.ndarray) -> np.ndarray:
    """Return the keys of the n-grams formed by appending one token."""
    return (keys << 1 | keys >> 63 & 1) ^ unigrams


def trigram_keys(
    contexts: np.ndarray, suffixes: np.ndarray, unigrams: np.ndarray
) -> np.ndarray:
    """Build trigram keys from the keys of the first two tokens, the last two tokens and the last token.

    Each trigram key falls in the same hash range as its suffix bigram.
    """
    return colocate_hashes(extend(contexts, unigrams), suffixes)


def _factorize_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the dense rank of each key and the index of one occurrence of each distinct key."""
    order = argsort_hashes(keys)
    is_run_start = run_start_mask(keys[order])
    ranks = np.empty(len(keys), np.int64)
    ranks[order] = is_run_start.cumsum() - 1
    return ranks, order[is_run_start]


def _sum_by_rank(ranks: np.ndarray, values: np.ndarray) -> np.ndarray:
    return np.bincount(ranks, values).astype(np.int64)


class Ngrams(NamedTuple):
    """A block's distinct n-grams of one order. Lower orders use continuation counts (distinct preceding tokens)."""

    keys: np.ndarray
    families: np.ndarray
    counts: np.ndarray
    # Aggregation key of each n-gram: its context key or, for a unigram, the bitwise complement of its own key.
    tally_keys: np.ndarray
    # Index of each n-gram's suffix (first token dropped) in the next lower order.
    shorter: np.ndarray | None


class Trigrams(NamedTuple):
    """Trigrams with each token represented by its model-specific unigram key."""

    first: np.ndarray
    second: np.ndarray
    third: np.ndarray
    models: np.ndarray
    counts: np.ndarray

    @classmethod
    def merged(cls, parts: Iterable[Trigrams]) -> Trigrams:
        """Sum the counts per distinct trigram and sort by suffix key. All other methods rely on this order."""
        combined = cls(*map(np.concatenate, zip(*parts)))
        suffixes = combined.endings()
        ranks, unique_idx = _factorize_keys(
            trigram_keys(
                extend(combined.first, combined.second), suffixes, combined.third
            )
        )
        order = argsort_hashes(suffixes[unique_idx])
        return combined.take(unique_idx[order])._replace(
            counts=_sum_by_rank(ranks, combined.counts)[order]
        )

    @classmethod
    def unpacked(cls, payload: bytes) -> Trigrams:
        deltas, models, first, second, third, n_preceding, counts = unpack(payload)
        tokens = deltas.cumsum()
        suffix_tokens = (
            np.repeat(tokens[ranks], n_preceding) for ranks in (second, third)
        )
        return cls(tokens[first], *suffix_tokens, models[first], counts)

    def packed(self) -> bytes:
        bigram_idx, n_preceding = find_runs(self.second, self.third)
        tokens = np.concatenate(
            [self.second[bigram_idx], self.third[bigram_idx], self.first]
        )
        models = np.concatenate(
            [self.models[bigram_idx], self.models[bigram_idx], self.models]
        )
        ranks, unique_idx = _factorize_keys(tokens)
        second, third, first = np.split(ranks, [len(bigram_idx), 2 * len(bigram_idx)])
        return pack(
            delta_encode(tokens[unique_idx]),
            models[unique_idx],
            first,
            second,
            third,
            n_preceding,
            self.counts,
        )

    def endings(self) -> np.ndarray:
        return extend(self.second, self.third)

    def take(self, rows: np.ndarray | slice) -> Trigrams:
        return Trigrams(*(column[rows] for column in self))

    def orders(self) -> list[Ngrams]:
        """Return the suffix unigrams, the suffix bigrams and the trigrams themselves."""
        contexts = extend(self.first, self.second)
        suffixes = self.endings()
        bigram_idx, n_preceding = find_runs(suffixes)
        to_unigram, unigram_idx = _factorize_keys(self.third[bigram_idx])
        unigram_idx = bigram_idx[unigram_idx]
        families = 3 * self.models
        to_bigram = row_indices_of(n_preceding)
        return [
            Ngrams(
                self.third[unigram_idx],
                families[unigram_idx],
                np.bincount(to_unigram),
                ~self.third[unigram_idx],
                None,
            ),
            Ngrams(
                suffixes[bigram_idx],
                families[bigram_idx] + 1,
                n_preceding,
                self.second[bigram_idx],
                to_unigram,
            ),
            Ngrams(
                trigram_keys(contexts, suffixes, self.third),
                families + 2,
                self.counts,
                contexts,
                to_bigram,
            ),
        ]


ReadTrigrams = Callable[[Iterator[pa.RecordBatch]], Iterable[Trigrams]]


class CountStats(NamedTuple):
    """Per-key statistics. The rows of ``sums`` are the total count and the number of n-grams with count 1, 2 and 3+."""

    keys: np.ndarray
    families: np.ndarray
    sums: np.ndarray

    @classmethod
    def added_up(
        cls, keys: np.ndarray, families: np.ndarray, sums: Iterable[np.ndarray]
    ) -> tuple[CountStats, np.ndarray]:
        """Aggregate by key. Return the statistics sorted by key and the index of each input key in them."""
        ranks, unique_idx = _factorize_keys(keys)
        return (
            cls(
                keys[unique_idx],
                families[unique_idx],
                np.stack([_sum_by_rank(ranks, row) for row in sums]),
            ),
            ranks,
        )

    @classmethod
    def unpacked(cls, payload: bytes) -> CountStats:
        deltas, families, *sums = unpack(payload)
        return cls(deltas.cumsum(), families, np.stack(sums))

    def packed(self, rows: slice = slice(None)) -> bytes:
        return pack(
            delta_encode(self.keys[rows]), self.families[rows], *self.sums[:, rows]
        )


class Block:
    """The parts of one block. Either the trigrams or the totals for its key range may be absent."""

    def __init__(self, rows: Iterable[dict]):
        self._parts = {row["part"]: row["parcel"] for row in rows}

    def ngrams(self) -> list[tuple[Ngrams, np.ndarray]]:
        """Return the n-grams of each order, unigrams first, with the global ``CountStats.sums`` of their ``tally_keys``."""
        if _TRIGRAMS not in self._parts:
            return []
        orders = Trigrams.unpacked(self._parts[_TRIGRAMS]).orders()
        sums = np.hstack(
            [
                unpack(self._parts[sender])
                for sender in sorted(self._parts)
                if sender >= 0
            ]
        )
        ranks, _ = _factorize_keys(
            np.concatenate([ngrams.tally_keys for ngrams in orders])
        )
        bounds = offsets_of([len(ngrams.keys) for ngrams in orders])
        return [
            (ngrams, sums.take(idx, axis=1))
            for ngrams, idx in zip(orders, np.split(ranks, bounds[1:-1]))
        ]

    def own_totals(self, of_unigrams: bool) -> CountStats:
        """Return the totals for this block's key range: unigram totals if ``of_unigrams``, otherwise context totals."""
        if _OWN_TOTALS not in self._parts:
            return CountStats(*np.empty((2, 0), np.int64), np.empty((4, 0), np.int64))
        totals = CountStats.unpacked(self._parts[_OWN_TOTALS])
        selected_idx = np.flatnonzero((totals.families % 3 == 0) == of_unigrams)
        return CountStats(*(column.take(selected_idx, axis=-1) for column in totals))


def _frequency_spectrum(
    families: np.ndarray, counts: np.ndarray
) -> list[tuple[int, int]]:
    """Return ``(index, value)`` for each nonzero cell in the flattened frequency spectra of all families."""
    cells = np.bincount(
        _SPECTRUM_SIZE * families + np.minimum(counts, _SPECTRUM_SIZE - 1)
    )
    cells[::_SPECTRUM_SIZE] = _sum_by_rank(families, counts)
    return [(cell, cells[cell]) for cell in np.flatnonzero(cells)]


def _parts(*rows: dict) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(rows, _PARTS_ARROW_SCHEMA)


def _merge_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in iter_shard_rows(batches):
        first_row = next(rows)
        block = Trigrams.unpacked(first_row["parcel"])
        for parts in buffer_parts(Trigrams.unpacked(row["parcel"]) for row in rows):
            block = Trigrams.merged([block, *parts])
        bigram_idx, n_preceding = find_runs(block.endings())
        spectrum = _frequency_spectrum(
            3 * block.models[bigram_idx] + 1, n_preceding
        ) + _frequency_spectrum(3 * block.models + 2, block.counts)
        yield _parts(
            {
                "shard": first_row["shard"],
                "parcel": block.packed(),
                "part": _TRIGRAMS,
                "spectrum": spectrum,
            }
        )


def _compute_count_stats(block: Trigrams) -> CountStats:
    columns = [
        (ngrams.tally_keys, ngrams.families, ngrams.counts) for ngrams in block.orders()
    ]
    keys, families, counts = map(np.concatenate, zip(*columns))
    return CountStats.added_up(
        keys, families, [counts, counts == 1, counts == 2, counts > 2]
    )[0]


def _send_totals_to_blocks(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate the partial counts and send the totals back to each contributing block.

    Totals are returned in the order of the block's partial counts, so the keys can be omitted.
    """
    for rows in map(list, iter_shard_rows(batches)):
        partial_stats = [CountStats.unpacked(row["parcel"]) for row in rows]
        bounds = offsets_of([len(stats.keys) for stats in partial_stats])
        totals, ranks = CountStats.added_up(*map(np.hstack, zip(*partial_stats)))
        payloads = (
            pack(*totals.sums.take(idx, axis=1))
            for idx in np.split(ranks, bounds[1:-1])
        )
        yield _parts(
            *(
                {"shard": row["part"], "parcel": payload, "part": row["shard"]}
                for row, payload in zip(rows, payloads)
            )
        )
        is_unigram = totals.families % 3 == 0
        spectrum = _frequency_spectrum(
            totals.families[is_unigram], totals.sums[0, is_unigram]
        )
        yield _parts(
            {
                "shard": rows[0]["shard"],
                "parcel": totals.packed(),
                "part": _OWN_TOTALS,
                "spectrum": spectrum,
            }
        )


def _totals_by(cells: DataFrame, index_col: str, length: int) -> np.ndarray:
    totals = np.zeros(length, np.int64)
    for idx, total in cells.groupBy(index_col).sum("value").collect():
        totals[idx] = total
    return totals


@dataclass(frozen=True)
class NgramCounts:
    """The materialized parts of all blocks."""

    parts: DataFrame
    n_blocks: int
    n_slices: int

    @classmethod
    def of(
        cls, texts: DataFrame, read_trigrams: ReadTrigrams, n_blocks: int, n_slices: int
    ) -> NgramCounts:
        """Count the trigrams that ``read_trigrams`` extracts from the batches of ``texts``."""

        def partition_trigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for merged in map(
                Trigrams.merged,
                buffer_parts(read_trigrams(batches), _BUFFERED_TRIGRAMS),
            ):
                blocks = split_by_range(merged.endings(), n_blocks)
                yield to_payload_batch(
                    (block, merged.take(rows).packed()) for block, rows in blocks
                )

        def partition_stats(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for (row,) in iter_shard_rows(batches):
                stats = _compute_count_stats(Trigrams.unpacked(row["parcel"]))
                payloads = (
                    (block, stats.packed(rows))
                    for block, rows in split_by_range(stats.keys, n_blocks)
                )
                yield _parts(
                    *(
                        {"shard": block, "parcel": payload, "part": row["shard"]}
                        for block, payload in payloads
                    )
                )

        def store_by_slice(parts: DataFrame) -> DataFrame:
            return store(assign_slices(parts, n_slices), partition_by="slice")

        trigrams = store_by_slice(
            shuffle_to_shards(
                texts.mapInArrow(partition_trigrams, PAYLOAD_SCHEMA), n_blocks
            ).mapInArrow(_merge_blocks, _PARTS_SCHEMA)
        )
        totals = store_by_slice(
            shuffle_to_shards(
                trigrams.mapInArrow(partition_stats, _PARTS_SCHEMA), n_blocks
            ).mapInArrow(_send_totals_to_blocks, _PARTS_SCHEMA)
        )
        return cls(trigrams.union(totals), n_blocks, n_slices)

    def _cells(self) -> DataFrame:
        return self.parts.select("shard", F.explode("spectrum").alias("cell", "value"))

    def spectra(self, n_models: int) -> np.ndarray:
        """Return one column per family: its total count and the number of n-grams with count 1, 2, 3, 4 and 5+."""
        return (
            _totals_by(self._cells(), "cell", 3 * n_models * _SPECTRUM_SIZE)
            .reshape(-1, _SPECTRUM_SIZE)
            .T
        )

    def loads(self) -> np.ndarray:
        """Return the total number of trigram occurrences in each block."""
        trigram_sums = self._cells().where(
            F.col("cell") % (3 * _SPECTRUM_SIZE) == 2 * _SPECTRUM_SIZE
        )
        return _totals_by(trigram_sums, "shard", self.n_blocks)

    def slices(self) -> Iterator[DataFrame]:
        """Yield the parts of each slice, partitioned so that all rows of a ``Block`` reach the same task."""
        return shuffle_by_slice(
            self.parts.drop("spectrum"), self.n_blocks, self.n_slices
        )
