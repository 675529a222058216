"""DataFrame utilities shared by the corpus operators."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsvet.llm.bloom import BlockedBloomFilter
from newsvet.scratch import scratch_path, scratch_scope

MAX_BROADCAST_ROWS = 1_000_000
# At this row count, the largest Bloom filter has eight bits per id and a false positive rate of about 3%.
MAX_SCREENED_ROWS = 2**26

_MAX_HASHED_ROWS_PER_TASK = 1_000_000
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

JoinType = Literal["inner", "left", "left_semi", "left_anti"]


def sanitize_text(column: str = "text") -> Column:
    """Return ``column`` as ``text``, replacing null with an empty string and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit(""))).alias(
        "text"
    )


def select_text_columns(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select only ``doc_id``, ``text`` and ``extra_cols`` to avoid name collisions with intermediate columns."""
    return docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"), sanitize_text(), *extra_cols
    )


def drop_null_ids(docs: DataFrame) -> DataFrame:
    return docs.where(F.isnotnull("doc_id"))


def shard_count(spark: SparkSession, size: float, size_per_shard: int) -> int:
    """Return the session's shuffle partition count, increased if needed to keep shards within ``size_per_shard``."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(size / size_per_shard),
    )


def has_low_hash(key: str, sample_size: int, n_keys: Column) -> Column:
    """Match the roughly ``4 * sample_size`` keys with the lowest ``xxhash64``, out of about ``n_keys`` distinct keys.

    Applying this filter before ranking a sample avoids sending ``sample_size`` rows from every task to the final one.
    """
    return (F.xxhash64(key) / 2.0**64 + 0.5) * n_keys <= 4 * sample_size + 64


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup, unless the option is already set.

    Without it, shuffle files stay on disk until garbage collection.
    """
    is_unset = spark.conf.get(_SHUFFLE_CLEANUP_CONF, None) is None
    if is_unset:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if is_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_CONF)


def store(
    df: DataFrame, path: str | None = None, partition_by: str | None = None
) -> DataFrame:
    """Materialize ``df`` as Parquet, by default in shared scratch storage, and free its shuffle files immediately."""
    spark = df.sparkSession
    path = path or scratch_path(spark, "table")
    with _shuffle_cleanup(spark):
        df.write.parquet(path, partitionBy=partition_by, compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and clean up its intermediate tables."""
    path = scratch_path(spark, "result")
    with scratch_scope(spark):
        return store(compute(), path)


def _hint_hash_join(df: DataFrame, n_rows: int) -> DataFrame:
    """Hint a broadcast or shuffle hash join if ``df`` is small enough, to avoid sorting the other side."""
    if n_rows <= MAX_BROADCAST_ROWS:
        return F.broadcast(df)
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.hint("shuffle_hash")
        if n_rows <= n_partitions * _MAX_HASHED_ROWS_PER_TASK
        else df
    )


def lookup_table(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame, such as a few numbers per document, for a join with a much larger table.

    Up to ``MAX_BROADCAST_ROWS`` it is broadcast, so the larger table is not shuffled. Above that
    the join shuffles both sides, with the same result.
    """
    stored_df = store(df)
    return _hint_hash_join(stored_df, stored_df.count())


@dataclass(frozen=True)
class IdTable:
    """A narrow table for a subset of documents, materialized for joins that shuffle as little text as possible.

    Up to ``MAX_BROADCAST_ROWS`` the table is broadcast and no text is shuffled. Up to ``MAX_SCREENED_ROWS``
    a Bloom filter of its ids is broadcast instead, and only the texts that pass it are shuffled,
    regardless of corpus size. Above that, all texts are shuffled. The result is the same in each case.
    """

    rows: DataFrame
    screen: BlockedBloomFilter | None

    @classmethod
    def of(cls, df: DataFrame) -> IdTable:
        stored_df = store(df.withColumn("doc_id", F.col("doc_id").cast("bigint")))
        n_rows, bloom_filter = stored_df.count(), None
        if MAX_BROADCAST_ROWS < n_rows <= MAX_SCREENED_ROWS:
            lazy_filter = BlockedBloomFilter.build(stored_df, "doc_id")
            bloom_filter = replace(lazy_filter, blocks=store(lazy_filter.blocks))
        return cls(_hint_hash_join(stored_df, n_rows), bloom_filter)

    def join(self, docs: DataFrame, how: JoinType) -> DataFrame:
        """Join on ``doc_id`` with ``docs`` as the left side. Its columns come first, in their original order."""
        if self.screen is None:
            return self._join_exactly(docs, how)
        # Wrap the document columns in a struct so they cannot collide with the Bloom filter's probe columns.
        wrapped = docs.select(
            F.struct("*").alias("row"), F.col("doc_id").cast("bigint").alias("doc_id")
        )
        probed = self.screen.probe(wrapped, "doc_id", "possible")
        joined = self._join_exactly(probed.where("possible").select("row.*"), how)
        if how in ("inner", "left_semi"):
            return joined
        return joined.unionByName(
            probed.where("NOT possible").select("row.*"), allowMissingColumns=True
        )

    def _join_exactly(self, docs: DataFrame, how: JoinType) -> DataFrame:
        return docs.join(self.rows, docs["doc_id"] == self.rows["doc_id"], how).drop(
            self.rows["doc_id"]
        )


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is non-null and not in ``rejected``, keeping all columns."""
    return IdTable.of(rejected.select("doc_id").distinct()).join(
        drop_null_ids(docs), "left_anti"
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Keep the row with the smallest text MD5 for each ``doc_id``, breaking ties by the MD5 of the whole row.

    Only rows with duplicate ids are sorted.
    """
    duplicate_ids = IdTable.of(
        docs.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    row = F.struct("*")
    first_row = F.min_by(
        row, F.concat(F.md5(sanitize_text()), F.md5(F.to_json(row)))
    ).alias("row")
    deduplicated = (
        duplicate_ids.join(docs, "left_semi")
        .groupBy("doc_id")
        .agg(first_row)
        .select("row.*")
    )
    return duplicate_ids.join(docs, "left_anti").union(deduplicated)
