"""Pack documents into training sequences with the Harmonic bin-packing algorithm (Lee and Lee, 1985).

A piece whose length is in ``(capacity / (k + 1), capacity / k]`` belongs to size class ``k``, and a
sequence of that class holds exactly ``k`` pieces. There is no need to search for a sequence with free
space, so each task packs its own documents with one open sequence per class and no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from newsvet.llm.encoding import SharedTokenizer
from newsvet.llm.frames import select_text_columns
from newsvet.llm.words import text_batches

_PIECE_TYPE = pa.struct(
    [
        (name, pa.int64())
        for name in ("doc_id", "start", "length", "doc_tokens", "offset")
    ]
)
_SEQUENCE_SCHEMA = pa.schema(
    [("n_tokens", pa.int64()), ("ids", pa.binary()), ("pieces", pa.list_(_PIECE_TYPE))]
)
_SEQUENCES_PER_BATCH = 512


class Piece(NamedTuple):
    """A contiguous span of a document's token ``ids``, beginning at position ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def split(self, length: int) -> tuple[Piece, Piece]:
        """Split after ``length`` tokens. The head is copied so that it does not keep its batch in memory."""
        head = Piece(self.doc_id, self.doc_tokens, self.start, self.ids[:length].copy())
        return head, Piece(
            self.doc_id, self.doc_tokens, self.start + length, self.ids[length:]
        )


@dataclass(frozen=True)
class HarmonicPacker:
    """Packs a stream of documents into sequences of at most ``capacity`` tokens.

    Pieces of size class ``n_classes`` or higher are packed next-fit: a sequence closes when the next piece
    does not fit. A piece that would leave more than ``max_slack`` tokens of its slot unused is split to
    fill a slot of the next class. Set ``max_slack=capacity`` to disable these slack-based splits.
    """

    capacity: int = 2048
    n_classes: int = 32
    max_slack: int = 16

    def __post_init__(self):
        if self.capacity < 1 or self.n_classes < 1 or self.max_slack < 0:
            raise ValueError(
                "capacity and n_classes must be positive, and max_slack must not be negative."
            )

    def class_of(self, length: int) -> int:
        return min(self.capacity // length, self.n_classes)

    def cut(self, remainder: Piece) -> Iterator[Piece]:
        while len(remainder.ids):
            length = min(len(remainder.ids), self.capacity)
            size_class = self.class_of(length)
            if (
                size_class < self.n_classes
                and self.capacity // size_class - length > self.max_slack
            ):
                length = self.capacity // (size_class + 1)
            piece, remainder = remainder.split(length)
            yield piece

    def pack(self, documents: Iterable[Piece]) -> Iterator[list[Piece]]:
        open_sequences: dict[int, list[Piece]] = defaultdict(list)
        free_space = self.capacity
        for piece in (piece for document in documents for piece in self.cut(document)):
            size_class = self.class_of(len(piece.ids))
            if size_class == self.n_classes:
                if len(piece.ids) > free_space:
                    yield open_sequences.pop(size_class)
                    free_space = self.capacity
                free_space -= len(piece.ids)
            open_sequences[size_class].append(piece)
            if (
                size_class < self.n_classes
                and len(open_sequences[size_class]) == size_class
            ):
                yield open_sequences.pop(size_class)
        yield from self._pour(
            piece for pieces in open_sequences.values() for piece in pieces
        )

    def _pour(self, pending_pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Repack the sequences still open at the end of the input, so that at most one is underfilled."""
        sequence, free_space = [], self.capacity
        for remainder in pending_pieces:
            while len(remainder.ids):
                if free_space < len(remainder.ids) and free_space <= self.max_slack:
                    yield sequence
                    sequence, free_space = [], self.capacity
                piece, remainder = remainder.split(min(free_space, len(remainder.ids)))
                sequence.append(piece)
                free_space -= len(piece.ids)
        if sequence:
            yield sequence


def _sequence_row(pieces: list[Piece], capacity: int, pad_id: int) -> dict:
    *offsets, n_tokens = accumulate((len(piece.ids) for piece in pieces), initial=0)
    ids = np.full(n_tokens if n_tokens.bit_count() == 1 else capacity, pad_id, "<u4")
    np.concatenate([piece.ids for piece in pieces], out=ids[:n_tokens])
    piece_metadata = [
        (p.doc_id, p.start, len(p.ids), p.doc_tokens, offset)
        for p, offset in zip(pieces, offsets)
    ]
    return {"n_tokens": n_tokens, "ids": ids.tobytes(), "pieces": piece_metadata}


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    pad_id: int = 0,
    packer: HarmonicPacker = HarmonicPacker(),
) -> DataFrame:
    """Tokenize and pack documents into ``(sequence_id, n_tokens, ids, pieces)`` rows.

    ``end_id`` is appended to each document, and every token belongs to exactly one piece.
    ``ids`` holds unsigned 32-bit little-endian integers, padded to capacity with ``pad_id`` unless
    ``n_tokens`` is a power of two. Sequence ids are unique but not consecutive. Null or empty text
    produces only ``end_id``. Duplicate rows and rows with a null id are packed like any other.
    Each partition is sorted first, so task retries are deterministic.
    """
    tokenizer = SharedTokenizer(docs.sparkSession, tokenizer_path)

    def encode_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        encoder = tokenizer.encoder()
        for batch in text_batches(batches):
            encoded = encoder.encode(batch["text"]).padded(after=[end_id])
            for row_idx, doc_id in enumerate(batch["doc_id"].to_pylist()):
                ids = encoded.row(row_idx)
                yield Piece(doc_id, len(ids), 0, ids)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            _sequence_row(pieces, packer.capacity, pad_id)
            for pieces in packer.pack(encode_documents(batches))
        )
        while batch_rows := list(islice(rows, _SEQUENCES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, _SEQUENCE_SCHEMA)

    sequences = (
        select_text_columns(docs)
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(pack_partition, from_arrow_schema(_SEQUENCE_SCHEMA))
    )
    return sequences.select(F.monotonically_increasing_id().alias("sequence_id"), "*")


def explode_pieces(sequences: DataFrame) -> DataFrame:
    """Return one ``(sequence_id, doc_id, start, length, doc_tokens, offset, ids)`` row per piece."""
    piece_token_ids = F.col("ids").substr(F.col("offset") * 4 + 1, F.col("length") * 4)
    return sequences.select("sequence_id", F.inline("pieces"), "ids").withColumn(
        "ids", piece_token_ids
    )
