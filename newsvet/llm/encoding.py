"""Text encoding with a ``tokenizers`` file, cached to avoid re-encoding common words."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from newsvet.llm.ragged import Ragged, offsets_of
from newsvet.llm.words import factorize, lookup_indices

# Tokenizer steps that never cross a word boundary.
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"},
    "behavior": "Removed",
    "invert": True,
}
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False}

# A tokenizer built from these steps maps a plain word to a single pre-token, character by character.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")


def tokenizer_file(name: str) -> str:
    """Return the path of the file ``name`` under ``TOKENIZER_DIR``."""
    if "TOKENIZER_DIR" not in os.environ:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _component_steps(component: dict | None, children_key: str) -> list[dict]:
    return component.get(children_key, [component]) if component else []


def supports_word_chunking(definition: dict) -> bool:
    """Return whether the tokenizer is known to produce the same ids for a text and its ``word_chunks``."""
    pretokenizers = _component_steps(definition["pre_tokenizer"], "pretokenizers")
    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in _component_steps(definition["normalizer"], "normalizers")
        )
        and any(step == _WORD_SPLIT or step.get("use_regex") for step in pretokenizers)
        and all(
            step == _WORD_SPLIT or step.items() >= _BYTE_LEVEL.items()
            for step in pretokenizers
        )
        and not any(
            token["lstrip"]
            or token["rstrip"]
            or token["single_word"]
            or re.search(r"[\s.,]", token["content"])
            for token in definition["added_tokens"]
        )
    )


def build_word_pretokenizer(
    definition: dict, tokenizer: Tokenizer
) -> Callable[[str], str | None]:
    """Build a function that returns the pre-token for a plain word, or None for any other text.

    The library takes three times as long to normalize and pre-tokenize a word as to apply its merges.
    For a plain word, both steps reduce to a per-character lookup table.
    """
    if not supports_word_chunking(definition) or any(
        token["content"].isalpha() for token in definition["added_tokens"]
    ):
        return lambda text: None

    def pretokenize(text: str) -> str:
        normalized = (
            tokenizer.normalizer.normalize_str(text) if tokenizer.normalizer else text
        )
        return tokenizer.pre_tokenizer.pre_tokenize_str(normalized)[0][0]

    table = {
        codepoint: pretokenize(chr(codepoint))
        for codepoint in range(256)
        if _PLAIN_WORD.fullmatch(chr(codepoint))
    }
    table[ord(" ")] = pretokenize(" a").removesuffix(pretokenize("a"))
    return lambda text: text.translate(table) if _PLAIN_WORD.fullmatch(text) else None


def _word_ends(data: np.ndarray) -> np.ndarray:
    """Find each space or line feed after a visible character, and each ``.`` or ``,`` after an ASCII letter."""
    spaces = np.flatnonzero((data == ord(" ")) | (data == ord("\n")))
    prev1, prev2, prev3 = (data.take(spaces - lag, mode="clip") for lag in (1, 2, 3))
    # In UTF-8, non-ASCII whitespace has the lead byte C2, E1, E2 or E3.
    maybe_space = (prev1 >= 0x80) & (
        (prev2 == 0xC2) | ((prev3 >= 0xE1) & (prev3 <= 0xE3))
    )
    punct = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    letter = data.take(punct - 1, mode="clip") | 0x20
    return np.concatenate(
        [
            spaces[(prev1 > ord(" ")) & ~maybe_space],
            punct[(letter >= ord("a")) & (letter <= ord("z"))],
        ]
    )


def word_chunks(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at word ends. Return all chunks and the offset of each text's first chunk."""
    texts = texts.cast(pa.large_string())
    _, offsets, content = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
    data = np.frombuffer(content or b"", np.uint8)[bounds[0] : bounds[-1]]
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[bounds - bounds[0]] = True
    is_boundary[_word_ends(data)] = True
    chunk_offsets = np.flatnonzero(is_boundary)
    chunks = pa.LargeStringArray.from_buffers(
        len(chunk_offsets) - 1, pa.py_buffer(chunk_offsets), pa.py_buffer(data)
    )
    return chunks, np.searchsorted(chunk_offsets, bounds - bounds[0])


class ChunkEncoder:
    """Batch text encoder that calls ``encode_new`` only for uncached chunks.

    A chunk is a word if the tokenizer supports word chunking, otherwise a whole text. When the cache
    exceeds ``max_bytes``, its newer half is evicted, since common words tend to be cached first.
    """

    def __init__(
        self,
        encode_new: Callable[[list[str]], Ragged],
        by_words: bool,
        max_bytes: int = 32 * 1024 * 1024,
    ):
        self._encode_new = encode_new
        self._by_words = by_words
        self._max_bytes = max_bytes
        self._chunks = pa.array([], pa.large_string())
        self._ids = Ragged.from_rows([], np.uint32)

    def encode(self, texts: pa.Array) -> Ragged:
        cache_indices = self._remember(texts)
        return cache_indices.substitute(self._ids)

    def count(self, texts: pa.Array) -> np.ndarray:
        cache_indices = self._remember(texts)
        return np.diff(
            offsets_of(self._ids.lengths[cache_indices.values])[cache_indices.offsets]
        )

    def _remember(self, texts: pa.Array) -> Ragged:
        """Cache any new chunks and return the cache indices of each text's chunks."""
        while self._chunks.nbytes + self._ids.values.nbytes > self._max_bytes:
            retained = np.arange(len(self._chunks) // 2)
            self._chunks, self._ids = self._chunks.take(retained), self._ids.take(
                retained
            )
        unsplit = texts.cast(pa.large_string()), np.arange(len(texts) + 1)
        chunks, offsets = word_chunks(texts) if self._by_words else unsplit
        unique_chunks, codes = factorize(chunks)
        cached_codes = lookup_indices(self._chunks, unique_chunks)
        cache_indices = np.full(len(unique_chunks), -1)
        cache_indices[cached_codes[cached_codes >= 0]] = np.flatnonzero(
            cached_codes >= 0
        )
        new_chunks = unique_chunks.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._chunks) + np.arange(
            len(new_chunks)
        )
        ids = self._ids.followed_by(self._encode_new(new_chunks.to_pylist()))
        self._chunks, self._ids = pa.concat_arrays([self._chunks, new_chunks]), ids
        return Ragged(cache_indices[codes], offsets)


def library_encoder(definition: str) -> ChunkEncoder:
    """Build an encoder that matches ``tokenizers`` without adding special tokens, truncating or padding."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    config = json.loads(definition)
    model = tokenizer.model
    pretokenize = build_word_pretokenizer(config, tokenizer)

    def encode(chunk: str) -> list[int]:
        if word := pretokenize(chunk):
            return [token.id for token in model.tokenize(word)]
        return tokenizer.encode(chunk, add_special_tokens=False).ids

    return ChunkEncoder(
        lambda chunks: Ragged.from_rows(list(map(encode, chunks)), np.uint32),
        supports_word_chunking(config),
    )


class SharedTokenizer:
    """A tokenizer definition (a few megabytes), broadcast so that executors do not need the file."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        make_encoder: Callable[[str], ChunkEncoder] = library_encoder,
    ):
        self._shipped = spark.sparkContext.broadcast(
            {"definition": Path(path).read_text(encoding="utf-8")}
        )
        self._make_encoder = make_encoder

    @property
    def definition(self) -> str:
        return self._shipped.value["definition"]

    def encoder(self) -> ChunkEncoder:
        """Return this worker's encoder. It is stored in the broadcast value, so its cache persists across tasks."""
        worker_state = self._shipped.value
        if "encoder" not in worker_state:
            worker_state["encoder"] = self._make_encoder(self.definition)
        return worker_state["encoder"]
