import zlib
from collections import defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsvet.llm import queries
from newsvet.llm.encoding import tokenizer_file
from newsvet.llm.packing import HarmonicPacker, Piece, pack_documents, explode_pieces
from newsvet.llm.queries import BYTE_TOKENIZER
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    documents,
    reference_token_ids,
)


def packed(packer: HarmonicPacker, lengths: list[int]) -> list[list[Piece]]:
    return list(
        packer.pack(
            Piece(doc_id, n, 0, np.arange(n)) for doc_id, n in enumerate(lengths)
        )
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(1, 150)),
    st.integers(1, 64),
    st.integers(1, 12),
    st.integers(0, 64),
)
def test_packs_each_token_once_without_exceeding_capacity(
    lengths, capacity, n_classes, max_slack
):
    sequences = packed(HarmonicPacker(capacity, n_classes, max_slack), lengths)
    assert all(
        0 < sum(len(piece.ids) for piece in pieces) <= capacity for pieces in sequences
    )
    pieces = [piece for pieces in sequences for piece in pieces]
    assert all(piece.ids[0] == piece.start for piece in pieces)
    actual = sorted(
        (piece.doc_id, token) for piece in pieces for token in piece.ids.tolist()
    )
    assert actual == [
        (doc_id, token) for doc_id, n in enumerate(lengths) for token in range(n)
    ]


def test_sequence_of_size_class_k_holds_k_whole_documents():
    sequences = packed(
        HarmonicPacker(capacity=60, max_slack=60), [31, 30, 16, 21, 20, 17, 60]
    )
    assert [[len(piece.ids) for piece in pieces] for pieces in sequences] == [
        [31],
        [30, 21],
        [16, 20, 17],
        [60],
    ]


def test_packs_edge_case_rows_without_losing_tokens(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (6, "same text twice"), (None, "no id")]
    pieces = explode_pieces(
        pack_documents(documents(spark, rows), tokenizer_file(BYTE_TOKENIZER), 1)
    ).collect()
    actual = [
        (str(p.doc_id), *indexed_token)
        for p in pieces
        for indexed_token in enumerate(np.frombuffer(p.ids, "<u4"), p.start)
    ]
    expected = [
        (str(i), *indexed_token)
        for i, text in rows
        for indexed_token in enumerate([*reference_token_ids(BYTE_TOKENIZER, text), 1])
    ]
    assert sorted(actual) == sorted(expected)


@pytest.mark.parametrize(
    ("rows", "expected"),
    [
        ([], []),
        ([(1, "a a")], [[64, 257, 1, 9, 9, 9, 9, 9]]),
        ([(1, "a a a")], [[64, 257, 257, 1]]),
    ],
)
def test_pads_sequences_unless_length_is_power_of_two(spark, rows, expected):
    sequences_df = pack_documents(
        documents(spark, rows), tokenizer_file(BYTE_TOKENIZER), 1, 9, HarmonicPacker(8)
    )
    assert [
        np.frombuffer(row.ids, "<u4").tolist() for row in sequences_df.collect()
    ] == expected


def test_packs_sample_corpus_losslessly_with_little_padding(spark, sample_dir):
    texts = read_column_by_id(sample_dir, "documents", "text")
    tokens_by_doc = {
        doc_id: [*reference_token_ids(BYTE_TOKENIZER, text), 1]
        for doc_id, text in texts.items()
    }
    pieces = queries.packing_plan(spark, sample_dir).collect()
    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        tokens = tokens_by_doc[piece.doc_id]
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(tokens),
        )
        assert piece.ids_crc32 == zlib.crc32(
            np.array(tokens[piece.start :][: piece.length], "<u4")
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    assert max(sequence_lengths.values()) <= 2048
    assert sum(sequence_lengths.values()) > 0.97 * 2048 * len(sequence_lengths)
