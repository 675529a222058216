"""Split text batches into dictionary-encoded words, so each distinct word is processed once per batch."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from newsvet.llm.ragged import Ragged, bounded_slices, offsets_of, row_indices_of

BATCH_BYTES = 2 * 1024 * 1024

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def _release_unused_memory() -> None:
    """Return unused memory to the OS.

    The Arrow and NumPy allocators both retain freed memory, so a worker would otherwise hold the sum of their peaks.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = BATCH_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches to hold at most about ``max_bytes`` of text each. A longer text is kept whole in its own batch."""
    for batch in batches:
        _release_unused_memory()
        # Spark batches exceed their size limit by one row. Allow headroom so that row does not get its own batch.
        for row_slice in bounded_slices(
            pc.binary_length(batch["text"]).to_numpy(), max_bytes + max_bytes // 16
        ):
            yield batch[row_slice]
    _release_unused_memory()


def factorize(strings: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Dictionary-encode ``strings``, returning the distinct values and each string's index into them."""
    encoded = strings.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy()


def lookup_indices(strings: pa.Array, vocab: pa.Array) -> np.ndarray:
    """Return each string's index in ``vocab``, or -1 if it is not found."""
    return (
        pc.index_in(strings, value_set=vocab)
        .fill_null(-1)
        .to_numpy(zero_copy_only=False, writable=True)
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Split texts on ASCII whitespace, returning the vocabulary and one row of vocabulary indices per text."""
    word_lists = pc.ascii_split_whitespace(texts)
    vocab, word_ids = factorize(word_lists.flatten())
    is_nonempty = pc.binary_length(vocab).to_numpy() > 0
    return vocab, Ragged(
        word_ids, offsets_of(word_lists.value_lengths().to_numpy())
    ).where(is_nonempty[word_ids])


def code_points(strings: pa.Array) -> Ragged:
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(strings)], strings.cast(pa.string())), ""
    )[0].as_py()
    return Ragged(
        np.frombuffer(joined.encode("utf-32-le"), "<u4"),
        offsets_of(pc.utf8_length(strings).to_numpy()),
    )


def chain_hash(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Update each sequence's 64-bit hash with its next value."""
    mixed = (hashes ^ values) * _GOLDEN_RATIO
    mixed ^= mixed >> np.uint64(29)
    return mixed


def hash_buckets(hashes: np.ndarray, bits: int) -> np.ndarray:
    return ((hashes * _GOLDEN_RATIO) >> np.uint64(64 - bits)).astype(np.int32)


def character_ngrams(
    words: pa.Array, sizes: range
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each size, yield the word index and hash of every character n-gram, in order.

    Words are padded with a space on each side to mark word boundaries.
    """
    chars = code_points(
        pc.binary_join_element_wise("", words.cast(pa.string()), "", " ")
    )
    word_ids = row_indices_of(chars.lengths)
    hashes = np.ones(len(word_ids), np.uint64)
    for size in range(1, sizes.stop):
        last_chars = chars.values[size - 1 :]
        hashes = chain_hash(hashes[: len(last_chars)], last_chars)
        if size in sizes:
            within_word = word_ids[: len(hashes)] == word_ids[size - 1 :]
            yield word_ids[size - 1 :][within_word], hashes[within_word]
