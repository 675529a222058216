"""Parallelism helpers: skew-tolerant joins and repartitioning of small inputs and heavily duplicated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsvet.functions.text import digest
from newsvet.locations import get_input_size_bytes
from newsvet.scratch import materialize

MEBIBYTE = 1024 * 1024

_MIN_BYTES_PER_TASK = 64 * 1024
_COPIES_PER_CHUNK = 1_000


def skew_join(
    df: DataFrame, lookup: DataFrame, key: str, how: str = "left"
) -> DataFrame:
    """Join on a ``key`` that may be heavily skewed in ``df``. Null keys never match.

    Adaptive query execution broadcasts ``lookup`` if it is small at runtime. Otherwise it splits
    skewed partitions across tasks, but only if both sides read directly from a shuffle. A table
    that was just aggregated by ``key`` does not, which would leave the hot key in one task.
    Null-safe equality hashes differently from the aggregation and therefore forces that shuffle.
    """
    lookup_key = f"_{key}"
    keyed = lookup.withColumnRenamed(key, lookup_key).where(F.isnotnull(lookup_key))
    return df.join(keyed, F.col(key).eqNullSafe(F.col(lookup_key)), how).drop(
        lookup_key
    )


def join_by_text_hash(df: DataFrame, lookup: DataFrame, text_col: str) -> DataFrame:
    """Left join ``lookup`` on a hash of ``text_col``, so only the hash is compared and shuffled on both sides."""
    keyed = lookup.withColumn("_digest", digest(text_col)).drop(text_col)
    return skew_join(df.withColumn("_digest", digest(text_col)), keyed, "_digest").drop(
        "_digest"
    )


def repartition_small_input(
    df: DataFrame, scan: DataFrame | None = None, max_bytes_per_core: int = 2 * MEBIBYTE
) -> DataFrame:
    """Repartition an input with too few row groups to use all cores, keyed by its first column.

    Only file sizes are known, so the input is shuffled only if it is within ``max_bytes_per_core``.
    ``df`` must be a file scan, or a stream over the same files as ``scan``.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    n_bytes = get_input_size_bytes(df if scan is None else scan)
    n_tasks = min(n_cores, n_bytes // _MIN_BYTES_PER_TASK)
    return (
        df.repartition(n_tasks, df.columns[0])
        if n_tasks > 1 and n_bytes <= n_cores * max_bytes_per_core
        else df
    )


def explode_copies(corpus: DataFrame, n_partitions: int) -> DataFrame:
    """Repeat each row ``copies`` times, splitting large counts into chunks first to keep partitions balanced.

    The chunks are materialized to make their order deterministic. If an executor is lost, Spark aborts
    a job that samples directly from a shuffle, because it cannot reproduce the sample.
    """
    chunks = corpus.selectExpr(
        "*", f"explode(sequence(copies, 1, -{_COPIES_PER_CHUNK})) AS _left"
    )
    materialized = materialize(chunks.repartition(n_partitions)).coalesce(n_partitions)
    repeat_expr = (
        f"explode(array_repeat(0, int(least(_left, {_COPIES_PER_CHUNK})))) AS _copy"
    )
    return materialized.selectExpr("*", repeat_expr).drop("copies", "_left", "_copy")
