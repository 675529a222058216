"""Order-dependent operations that avoid sorting an entire table or key in a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from newsvet.scratch import materialize

Order = Sequence[Column | str]


def latest_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the latest row per key according to ``order_by``, with ``aggregates`` over all of the key's rows.

    Partial aggregation runs before the shuffle, so a hot key shuffles only one row per task.
    """
    value_cols = [
        name for name in df.columns if name not in keys and name not in aggregates
    ]
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order_by)).alias("_latest")
    return (
        df.groupBy(*keys)
        .agg(latest, *agg_exprs)
        .select(*keys, "_latest.*", *aggregates)
    )


def with_position(
    df: DataFrame, order_by: Order, output_col: str, start: int = 0
) -> DataFrame:
    """Number the rows from ``start``, with gaps between partitions. ``order_by`` must be a total order."""
    return df.orderBy(*order_by).withColumn(
        output_col, F.monotonically_increasing_id() + start
    )


def select_leading_ranges(
    df: DataFrame, order_by: Order, k: int, n_rows: int
) -> DataFrame:
    """Return the range partitions that contain the first ``k`` of ``n_rows`` rows.

    May include about ``k`` extra rows. Use when ``k`` is too large for a per-task limit.
    """
    partitioned = materialize(
        df.repartitionByRange(-(-n_rows // k), *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    running_counts = (
        partitioned.groupBy("_range")
        .count()
        .withColumn("n", F.sum("count").over(Window.orderBy("_range")))
    )
    last_partition = (
        running_counts.where(F.col("n") >= k).agg(F.min("_range")).first()[0]
    )
    return partitioned.where(F.col("_range") <= last_partition).drop("_range")


def top_rows(df: DataFrame, order_by: Order, k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based ``rank``. Intended for small ``k``."""
    rank = F.row_number().over(Window.orderBy(*order_by))
    return df.orderBy(*order_by).limit(k).select(rank.alias("rank"), "*")


def top_rows_by_key(
    df: DataFrame, keys: Sequence[str], order_by: Order, k: int
) -> DataFrame:
    """Return the top ``k`` rows per key with a 1-based ``rank``.

    For ``k`` up to 1,000, Spark also applies the limit before the shuffle, which reduces skew from hot keys.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def forward_fill(
    df: DataFrame, key: str, order_by: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Add the last non-null ``value_col`` from the preceding rows with the same non-null ``key``.

    This is the core of an as-of join. A plain window would sort a hot key in one task. Instead, the
    table is range-partitioned by key and sort order, and each partition is filled independently.
    When a key spans partitions, its last value is carried over to the next partition.
    """
    partitioned = materialize(
        df.repartitionByRange(key, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )

    def previous_non_null(column: str, window: WindowSpec) -> Column:
        return F.last(column, ignorenulls=True).over(
            window.rowsBetween(Window.unboundedPreceding, -1)
        )

    last_entry = F.max_by(
        F.struct(key, value_col),
        F.when(F.isnotnull(value_col), F.struct(key, *order_by)),
    )
    last_entries = partitioned.groupBy("_range").agg(last_entry.alias("_closing"))
    carryovers = last_entries.select(
        "_range",
        previous_non_null("_closing", Window.orderBy("_range")).alias("_opening"),
    )
    # Safe to broadcast: there is one row per shuffle partition, regardless of data size.
    joined = partitioned.join(F.broadcast(carryovers), "_range")
    carryover = F.when(
        F.col("_opening")[key] == F.col(key), F.col("_opening")[value_col]
    )
    filled = F.coalesce(
        previous_non_null(
            value_col, Window.partitionBy(key, "_range").orderBy(*order_by)
        ),
        carryover,
    )
    return joined.select(*df.columns, filled.alias(output_col))
