"""Ragged arrays: variable-length rows stored as a flat NumPy array plus row offsets."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import chain
from typing import NamedTuple

import numpy as np


def offsets_of(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each row, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def row_indices_of(lengths: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(lengths), dtype=np.int32), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + length)`` into a single array."""
    offsets = offsets_of(lengths)
    positions = np.repeat(starts - offsets[:-1], lengths)
    positions += np.arange(offsets[-1])
    return positions


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask that is True at the first element and wherever any column changes value."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return is_run_start


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of elements that are equal in all columns."""
    starts = np.flatnonzero(run_start_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def argsort_hashes(hashes: np.ndarray) -> np.ndarray:
    """Return the stable argsort of signed 64-bit hashes, several times faster than ``np.argsort``.

    The hashes are presorted with their indices packed into the low bits, so the final stable sort
    only has to reorder hashes whose high bits are equal.
    """
    index_mask = (1 << len(hashes).bit_length()) - 1
    approx_order = hashes & ~index_mask
    approx_order |= np.arange(len(hashes))
    approx_order.sort()
    approx_order &= index_mask
    return approx_order[np.argsort(hashes[approx_order], kind="stable")]


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices whose sizes sum to at most ``limit``. An oversized element gets its own slice."""
    offsets = offsets_of(sizes)
    start = 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


class Ragged(NamedTuple):
    """A ragged array in which row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_rows(cls, rows: Sequence[Sequence[int]], dtype: type) -> Ragged:
        offsets = offsets_of(np.fromiter(map(len, rows), np.int64, len(rows)))
        return cls(np.fromiter(chain.from_iterable(rows), dtype, offsets[-1]), offsets)

    @classmethod
    def from_pairs(
        cls, row_indices: np.ndarray, values: np.ndarray, n_rows: int
    ) -> Ragged:
        """Build sorted, deduplicated rows from (row index, value) pairs of non-negative 32-bit integers."""
        keys = row_indices.astype(np.int64) << 32 | values
        keys.sort()
        return cls.from_keys(keys[run_start_mask(keys)], n_rows)

    @classmethod
    def from_keys(cls, keys: np.ndarray, n_rows: int) -> Ragged:
        """Build rows from packed keys sorted in ascending order. This is the inverse of ``keys``."""
        return cls(
            keys.astype(np.int32), np.searchsorted(keys, np.arange(n_rows + 1) << 32)
        )

    def keys(self) -> np.ndarray:
        """Pack each element into a 64-bit key with its row index in the upper 32 bits."""
        return row_indices_of(self.lengths).astype(np.int64) << 32 | self.values

    def distinct(self) -> Ragged:
        return Ragged.from_pairs(
            row_indices_of(self.lengths), self.values, len(self.offsets) - 1
        )

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def row(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    def take(self, row_indices: np.ndarray) -> Ragged:
        starts = self.offsets[row_indices]
        lengths = self.offsets[row_indices + 1] - starts
        return Ragged(self.values[concat_ranges(starts, lengths)], offsets_of(lengths))

    def where(self, mask: np.ndarray) -> Ragged:
        """Filter elements by a boolean ``mask``, preserving the number of rows."""
        return Ragged(self.values[mask], offsets_of(mask)[self.offsets])

    def followed_by(self, other: Ragged) -> Ragged:
        offsets = np.concatenate([self.offsets, other.offsets[1:] + self.offsets[-1]])
        return Ragged(np.concatenate([self.values, other.values]), offsets)

    def substitute(self, lookup_table: Ragged) -> Ragged:
        """Replace each element with the entire row of ``lookup_table`` that it indexes."""
        replacements = lookup_table.take(self.values)
        return Ragged(replacements.values, replacements.offsets[self.offsets])

    def padded(self, before: Sequence[int] = (), after: Sequence[int] = ()) -> Ragged:
        """Prepend ``before`` and append ``after`` to every row."""
        offsets = self.offsets + (len(before) + len(after)) * np.arange(
            len(self.offsets)
        )
        values = np.empty(offsets[-1], self.values.dtype)
        data_mask = np.ones(offsets[-1], bool)
        for pad_starts, padding in (
            (offsets[:-1], before),
            (offsets[1:] - len(after), after),
        ):
            for i, value in enumerate(padding):
                values[pad_starts + i] = value
                data_mask[pad_starts + i] = False
        values[data_mask] = self.values
        return Ragged(values, offsets)
