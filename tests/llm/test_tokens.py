"""Test encoding, token counts and token files against the ``tokenizers`` library."""

import json
import zlib
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from newsvet.llm import queries
from newsvet.llm.encoding import (
    ChunkEncoder,
    library_encoder,
    supports_word_chunking,
    tokenizer_file,
)
from newsvet.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from newsvet.llm.token_counts import ArrayTokenizer, count_tokens
from newsvet.llm.token_files import read_token_files, write_token_files
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    documents,
    reference_token_ids,
    generate_text,
)
from tests.support import collect_sorted_rows

FRAGMENTS = [
    *"aAeZßÉÿ×µ .,'\n\t1!é́Σİ \u0085 　᠎\x1c日😀",
    "'s",
    "'ll",
    "the",
    "  ",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(),
    min_size=1,
    max_size=5,
)
EDGE_CASE_ROWS = [
    *enumerate(EDGE_CASE_TEXTS),
    (6, "same text twice"),
    (-(2**63), "first"),
    (None, "no id"),
]


def read_tokenizer_definition(name: str) -> str:
    return Path(tokenizer_file(name)).read_text()


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_word_chunking_and_array_tokenizer_match_reference_ids(name):
    definition = json.loads(read_tokenizer_definition(name))
    assert supports_word_chunking(definition)
    small_cache_encoder = ChunkEncoder(
        ArrayTokenizer(definition).encode, by_words=True, max_bytes=500
    )
    encoders = [library_encoder(read_tokenizer_definition(name)), small_cache_encoder]

    @settings(max_examples=300, deadline=None)
    @given(TEXTS)
    @example([f"{chr(code_point)}x x{chr(code_point)}" for code_point in range(256)])
    def assert_matches_reference(texts):
        for encoder in encoders:
            encoded = encoder.encode(pa.array(["skipped", *texts])[1:])
            assert [encoded.row(i).tolist() for i in range(len(texts))] == [
                reference_token_ids(name, text) for text in texts
            ]

    assert_matches_reference()


def test_cross_word_normalizer_disables_word_chunking():
    definition = json.loads(read_tokenizer_definition(BYTE_TOKENIZER))
    definition["normalizer"] = {
        "type": "Replace",
        "pattern": {"String": "a b"},
        "content": "c",
    }
    assert not supports_word_chunking(definition)
    encoded = library_encoder(json.dumps(definition)).encode(pa.array(["a b a", ""]))
    assert (
        encoded.values.tolist()
        == Tokenizer.from_str(json.dumps(definition)).encode("a b a").ids
    )


def test_count_tokens_rejects_unsupported_model(spark, tmp_path):
    definition = json.loads(read_tokenizer_definition(BYTE_TOKENIZER))
    definition["model"]["byte_fallback"] = True
    (tmp_path / "tokenizer.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="byte_fallback"):
        count_tokens(documents(spark, []), str(tmp_path / "tokenizer.json"))


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_counts_tokens_for_every_row(spark, rows):
    counts = count_tokens(
        documents(spark, rows), tokenizer_file(WORD_TOKENIZER)
    ).collect()
    expected = [
        (
            doc_id,
            len((text or "").encode()),
            len(reference_token_ids(WORD_TOKENIZER, text)),
        )
        for doc_id, text in rows
    ]
    assert list(map(tuple, counts)) == expected


def test_sample_corpus_token_counts_and_files_match_reference(spark, sample_dir):
    texts = sorted(read_column_by_id(sample_dir, "documents", "text").items())
    tokens_by_doc = {
        doc_id: reference_token_ids(WORD_TOKENIZER, text) for doc_id, text in texts
    }
    counts = collect_sorted_rows(
        queries.token_counts(spark, sample_dir), "doc_id", "n_tokens", "over_limit"
    )
    assert counts == [
        (doc_id, len(tokens), len(tokens) > 2048)
        for doc_id, tokens in tokens_by_doc.items()
    ]

    offsets = accumulate(
        (len(tokens) + 1 for tokens in tokens_by_doc.values()), initial=0
    )
    assert collect_sorted_rows(queries.token_file_contents(spark, sample_dir)) == [
        (doc_id, offset, len(tokens) + 1, zlib.crc32(np.array([*tokens, 2], "<u4")))
        for (doc_id, tokens), offset in zip(tokens_by_doc.items(), offsets)
    ]


@pytest.mark.parametrize(("end_id", "dtype"), [(2, "<u2"), (70_000, "<u4")])
def test_token_files_are_flat_sorted_and_round_trip(spark, tmp_path, end_id, dtype):
    output_dir = tmp_path / "token files"
    manifest_df = write_token_files(
        documents(spark, EDGE_CASE_ROWS),
        str(output_dir),
        tokenizer_file(WORD_TOKENIZER),
        end_id,
    )
    sorted_rows = sorted(
        (doc_id, text or "") for doc_id, text in EDGE_CASE_ROWS if doc_id is not None
    )
    expected = [
        (doc_id, [*reference_token_ids(WORD_TOKENIZER, text), end_id])
        for doc_id, text in sorted_rows
    ]

    shards = manifest_df.sort("base").collect()
    flat_ids = np.concatenate(
        [np.memmap(output_dir / f"{shard.name}.ids", dtype, "r") for shard in shards]
    )
    assert flat_ids.tolist() == [token for _, ids in expected for token in ids]

    # Simulate a partial file left behind by a failed task.
    (output_dir / "shard-000000-stray.ids").write_bytes(b"\x01")
    actual = read_token_files(spark, str(output_dir)).sort("start").collect()
    assert [
        (row.doc_id, np.frombuffer(row.ids, "<u4").tolist()) for row in actual
    ] == expected
    assert [
        flat_ids[row.start : row.start + row.n_tokens].tolist() for row in actual
    ] == [ids for _, ids in expected]


def test_large_corpus_is_split_into_shards_of_bounded_size(spark, tmp_path):
    text = generate_text(1, 200)[:984]
    docs_df = documents(spark, [(doc_id, text) for doc_id in range(200)])
    manifest_df = write_token_files(
        docs_df, str(tmp_path), tokenizer_file(WORD_TOKENIZER), 2, shard_bytes=10_000
    )
    tokens_per_shard = 10 * (len(reference_token_ids(WORD_TOKENIZER, text)) + 1)
    assert collect_sorted_rows(manifest_df, "base", "n_docs") == [
        (shard * tokens_per_shard, 10) for shard in range(20)
    ]


def test_empty_corpus_round_trips_and_is_not_overwritten(spark, tmp_path):
    write_args = documents(spark, []), str(tmp_path), tokenizer_file(WORD_TOKENIZER), 2
    write_token_files(*write_args)
    assert read_token_files(spark, str(tmp_path)).count() == 0
    with pytest.raises(FileExistsError):
        write_token_files(*write_args)
