"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable
from functools import cache

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from newsvet.llm.encoding import tokenizer_file
from tests.support import make_df

# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "count",
    "label",
    "score",
    "shard",
    "rank",
    "ids",
    "n_tokens",
    "half",
    "text_id",
    "keep",
    "host",
    "row",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "It's  WE'LL    ΟΔΟΣ é İ ǅ 12345 ½ 😀 日本語 . ,a,.b\x00",
    "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|> <|endoftext|>",
    "a" * 5001 + " " + "!" * 3000,
    "same text twice",
    "same text twice",
    "line one\n\n\n  line two \n" * 8000,
]


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, lang)`` rows, adding ``CONFLICTING_COLUMNS``."""
    rows_with_lang = [(*row, "en")[:3] for row in rows]
    return with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string, lang string", rows_with_lang)
    )


def generate_text(
    seed: int, n_words: int, syllables: str = "ka lo mi nu pe ra so ti"
) -> str:
    """Generate random words of one to four syllables. Shorter words repeat more often."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(n_words)
    )


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_file(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return _load_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def read_column_by_id(data_dir: str, table_name: str, column: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(zip(table.column(0).to_pylist(), table[column].to_pylist()))


def run_duckdb_query(data_dir: str, table_name: str, query: str) -> pa.Table:
    """Run a DuckDB query against one Parquet table in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
            table_name
        )
        return connection.sql(query).to_arrow_table()
