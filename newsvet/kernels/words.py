"""Vectorized token lookups against a broadcast word list."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Struct fields of Spark ML's VectorUDT; type 0 denotes a sparse vector.
_VECTOR_FIELDS = ("type", "size", "indices", "values")


def replace_words(
    token_lists: pa.ListArray, words: pa.Array, replacements: pa.Array
) -> pa.ListArray:
    """Replace tokens found in ``words``, using the first entry for duplicates. Other tokens are unchanged."""
    replaced = replacements.take(pc.index_in(token_lists.values, words))
    return pa.ListArray.from_arrays(
        token_lists.offsets, pc.coalesce(replaced, token_lists.values)
    )


def count_vectors(token_lists: pa.ListArray, vocabulary: pa.Array) -> pa.StructArray:
    """Convert each token list to a sparse vector of term counts over ``vocabulary``."""
    size = max(len(vocabulary), 1)
    indices = pc.index_in(token_lists.flatten(), vocabulary).fill_null(-1).to_numpy()
    flat_idx = pc.list_parent_indices(token_lists).to_numpy() * size + indices
    flat_idx, counts = np.unique(flat_idx[indices >= 0], return_counts=True)
    offsets = np.searchsorted(flat_idx, np.arange(len(token_lists) + 1) * size).astype(
        np.int32
    )
    fields = (
        np.zeros(len(token_lists), np.int8),
        np.full(len(token_lists), size, np.int32),
        pa.ListArray.from_arrays(offsets, (flat_idx % size).astype(np.int32)),
        pa.ListArray.from_arrays(offsets, counts.astype(np.float64)),
    )
    return pa.StructArray.from_arrays(fields, _VECTOR_FIELDS)
