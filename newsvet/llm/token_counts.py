"""Count byte-pair encoding (BPE) tokens, with merges vectorised across pre-tokens in NumPy."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from newsvet.llm.encoding import (
    ChunkEncoder,
    SharedTokenizer,
    build_word_pretokenizer,
    supports_word_chunking,
)
from newsvet.llm.frames import select_text_columns
from newsvet.llm.ragged import Ragged, offsets_of, row_indices_of, find_runs
from newsvet.llm.words import code_points, text_batches

_UNSUPPORTED_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)


class MergeTable:
    """BPE merge rules, built from ``(left, right, merged)`` token id rows in rank order."""

    def __init__(self, merges: np.ndarray):
        left, right, self._merged = merges.astype(np.int64).reshape(-1, 3).T
        self._pairs = pd.Index(left << 32 | right)
        self._no_rank = len(self._pairs)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        ranks = self._pairs.get_indexer(left << 32 | right)
        return np.where(ranks < 0, self._no_rank, ranks)

    def merge(self, sequences: Ragged) -> Ragged:
        """Apply the merge rules to each sequence and return the resulting token ids.

        In each iteration, every sequence merges all occurrences of its lowest-ranked pair from left to right.
        Only pairs adjacent to a merge are re-ranked, and finished sequences are dropped from the working arrays.
        """
        symbols = sequences.values.astype(np.int64)
        seq_ids = row_indices_of(sequences.lengths)
        ranks = np.empty(len(symbols), np.int64)
        is_stale = np.ones(len(symbols), bool)
        finished = [(seq_ids[:0], symbols[:0])]
        while len(symbols):
            ranks[is_stale] = self._no_rank
            pair_starts = np.flatnonzero(is_stale[:-1] & (seq_ids[:-1] == seq_ids[1:]))
            ranks[pair_starts] = self._ranks(
                symbols[pair_starts], symbols[pair_starts + 1]
            )

            starts, lengths = find_runs(seq_ids)
            min_ranks = np.repeat(np.minimum.reduceat(ranks, starts), lengths)
            active = min_ranks < self._no_rank
            finished.append((seq_ids[~active], symbols[~active]))

            merge_positions = _drop_overlaps(
                np.flatnonzero(active & (ranks == min_ranks))
            )
            symbols[merge_positions] = self._merged[ranks[merge_positions]]
            active[merge_positions + 1] = False
            is_stale = np.zeros(len(symbols), bool)
            is_stale[merge_positions] = is_stale[merge_positions - 1] = True
            symbols = symbols[active]
            seq_ids = seq_ids[active]
            ranks = ranks[active]
            is_stale = is_stale[active]

        seq_ids, symbols = (np.concatenate(column) for column in zip(*finished))
        lengths = np.bincount(seq_ids, minlength=len(sequences.offsets) - 1)
        return Ragged(
            symbols[np.argsort(seq_ids, kind="stable")].astype(np.uint32),
            offsets_of(lengths),
        )


def _drop_overlaps(positions: np.ndarray) -> np.ndarray:
    """Keep every other position in each consecutive run, so ``a a a`` merges only its first pair."""
    starts, lengths = find_runs(positions - np.arange(len(positions)))
    return positions[(positions - np.repeat(positions[starts], lengths)) % 2 == 0]


class ArrayTokenizer:
    """A vectorised BPE tokenizer that uses ``tokenizers`` only for normalisation and pre-tokenisation."""

    def __init__(self, definition: dict):
        model = definition["model"]
        self._ids = model["vocab"]
        self._word_end = model.get("end_of_word_suffix") or ""
        pairs = (
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        )
        self._table = MergeTable(
            np.array([(self._ids[a], self._ids[b], self._ids[a + b]) for a, b in pairs])
        )

        self._added = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(self._added, key=len, reverse=True)
        self._added_pattern = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )

        preprocessor = Tokenizer.from_str(
            json.dumps({**definition, "model": {**model, "vocab": {}, "merges": []}})
        )
        self._normalize = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self._split = preprocessor.pre_tokenizer.pre_tokenize_str
        self._spell = build_word_pretokenizer(definition, preprocessor)

    def encode(self, texts: list[str]) -> Ragged:
        pre_tokens = []
        added_token_ids = {}
        text_offsets = [0]
        for text in texts:
            for part in self._added_pattern.split(text):
                if part in self._added:
                    # Use a one-character placeholder, which cannot be merged. It gets the added token's id below.
                    added_token_ids[len(pre_tokens)] = self._added[part]
                    pre_tokens.append("?")
                elif word := self._spell(part):
                    pre_tokens.append(word)
                else:
                    pre_tokens += [
                        word for word, _ in self._split(self._normalize(part))
                    ]
            text_offsets.append(len(pre_tokens))
        symbols = self._symbols(code_points(pa.array(pre_tokens, pa.string())))
        symbols.values[symbols.offsets[list(added_token_ids)]] = list(
            added_token_ids.values()
        )
        merged = self._table.merge(symbols.where(symbols.values >= 0))
        return Ragged(merged.values, merged.offsets[text_offsets])

    def _symbols(self, chars: Ragged) -> Ragged:
        """Map each character to its token id, or -1 if unknown. Word-final characters use the end-of-word suffix."""
        char_keys = chars.values.astype(np.int64) * 2
        char_keys[chars.offsets[1:] - 1] += 1
        key_indices, unique_keys = pd.factorize(char_keys)
        ids = [
            self._ids.get(chr(key // 2) + self._word_end * (key % 2), -1)
            for key in unique_keys.tolist()
        ]
        return Ragged(np.array(ids, np.int64)[key_indices], chars.offsets)


def _array_encoder(definition: str) -> ChunkEncoder:
    parsed = json.loads(definition)
    return ChunkEncoder(ArrayTokenizer(parsed).encode, supports_word_chunking(parsed))


def _require_plain_bpe(definition: dict) -> None:
    model = definition["model"]
    added_tokens = definition["added_tokens"]
    if (
        model["type"] != "BPE"
        or not definition["pre_tokenizer"]
        or any(map(model.get, _UNSUPPORTED_OPTIONS))
    ):
        raise ValueError(
            f"Counting needs a BPE model with a pre-tokenizer and none of {_UNSUPPORTED_OPTIONS}."
        )
    if any(
        token[option]
        for token in added_tokens
        for option in ("lstrip", "rstrip", "single_word", "normalized")
    ):
        raise ValueError(
            "Counting needs added tokens that match exactly as they are written."
        )


def count_tokens(docs_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` for every row, matching the ``tokenizers`` count for the full text.

    BOS and EOS tokens are not added, and a special token in the text counts as one token. Null or empty
    text has a count of zero. Duplicate rows and null ids are preserved. No shuffle is required.
    """
    tokenizer = SharedTokenizer(docs_df.sparkSession, tokenizer_path, _array_encoder)
    _require_plain_bpe(json.loads(tokenizer.definition))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer.encoder()
        for batch in text_batches(batches):
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            n_tokens = encoder.count(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    return select_text_columns(docs_df).mapInArrow(
        count_partition, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )
