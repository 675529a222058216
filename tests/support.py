"""Helpers for building small test tables and comparing results regardless of row order."""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from newsvet.sources.channels import MESSAGE_SCHEMA, FileChannel
from newsvet.sources.tables import SCHEMAS

START = datetime(2031, 5, 4, 22, tzinfo=UTC)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<double>": pa.list_(pa.float64()),
    "array<string>": pa.list_(pa.string()),
}


def timestamp_at(seconds: float) -> datetime:
    return START + timedelta(seconds=seconds)


def encode_json(**fields) -> bytes:
    return json.dumps(fields).encode()


def make_factcheck_response(*ratings: str, text: str = "a claim") -> str:
    """Build a JSON fact-check response with one claim per rating."""
    return json.dumps(
        {
            "claims": [
                {"text": text, "claimReview": [{"textualRating": rating}]}
                for rating in ratings
            ]
        }
    )


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = pa.schema(
        (name, _ARROW_TYPES[dtype])
        for name, dtype in map(str.split, schema.split(", "))
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def write_table(path: Path, schema: str, rows: Iterable[Sequence]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(schema, rows), path)


class FileStreamFeeder:
    """Wrap a ``FileChannel`` and write rows to it one Parquet file at a time."""

    def __init__(self, spark: SparkSession, folder: Path, schema: str = MESSAGE_SCHEMA):
        self.channel = FileChannel(spark, str(folder), schema)
        self._n_files = 0

    def send(self, rows: Iterable[Sequence]) -> None:
        self._n_files += 1
        staging_path = Path(self.channel.path) / "_incoming"
        write_table(staging_path, self.channel.schema, rows)
        staging_path.rename(staging_path.with_name(f"{self._n_files}.parquet"))


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]) -> Iterator[None]:
    original_values = {name: spark.conf.get(name) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def run_sql(data_dir: str, statement: str, **own_rows: Iterable[Sequence]) -> pa.Table:
    """Run SQL in DuckDB against the tables in ``data_dir``, overriding any table named in ``own_rows``."""
    with duckdb.connect() as connection:
        for name, schema in SCHEMAS.items():
            if name in own_rows:
                connection.register(name, make_arrow_table(schema, own_rows[name]))
            else:
                connection.sql(
                    f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
                )
        return connection.sql(statement).to_arrow_table()


def _normalize_value(value):
    return (
        value.astimezone(UTC).replace(tzinfo=None)
        if isinstance(value, datetime) and value.tzinfo
        else value
    )


def collect_sorted_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Return the rows as tuples, sorted with nulls first. Doubles are used only as tie-breakers."""
    table = (
        result.select(*columns or "*").toArrow()
        if isinstance(result, DataFrame)
        else result
    )
    rows = zip(
        *(
            map(_normalize_value, table[name].to_pylist())
            for name in columns or table.column_names
        )
    )

    def sort_key(row: tuple) -> list:
        cells = (repr(cell) if isinstance(cell, list) else cell for cell in row)
        doubles_last = sorted(cells, key=lambda cell: isinstance(cell, float))
        return [(cell is not None, type(cell).__name__, cell) for cell in doubles_last]

    return sorted(rows, key=sort_key)


def assert_same_rows(result: DataFrame | pa.Table, expected: pa.Table) -> None:
    columns = result.columns if isinstance(result, DataFrame) else result.column_names
    assert sorted(columns) == sorted(expected.column_names)
    expected_approx = [
        tuple(
            pytest.approx(cell, rel=1e-9) if isinstance(cell, float) else cell
            for cell in row
        )
        for row in collect_sorted_rows(expected, *columns)
    ]
    assert collect_sorted_rows(result, *columns) == expected_approx
