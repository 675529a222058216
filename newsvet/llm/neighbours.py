"""Approximate nearest neighbour search with multi-probe LSH, reranked by exact Euclidean distance.

Vectors are hash-partitioned by id into shards of bounded size, which splits skewed buckets, and queries
into blocks. Each task indexes one shard, probes it with one block, and emits up to ``k`` rows per query.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsvet.llm.frames import has_low_hash, store
from newsvet.llm.multiprobe import HashFamily, search, tune
from newsvet.operators.ordering import top_rows_by_key

_ELEMENTS_PER_SHARD = 2**22
_ELEMENTS_PER_BLOCK = 2**20
_MAX_ROWS_PER_PART = 2**16


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return the ``(vec_id, embedding)`` rows with a non-null id and a finite, non-zero embedding."""
    is_finite = F.forall("embedding", lambda x: F.abs(x) < float("inf"))
    is_valid = (
        F.isnotnull("vec_id") & is_finite & F.exists("embedding", lambda x: x != 0)
    )
    return df.select(F.col("vec_id").cast("bigint"), "embedding").where(is_valid)


def _to_matrix(table: pa.Table, dimension: int) -> np.ndarray:
    return (
        table["embedding"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), dimension)
    )


def fit_hash_family(
    vectors: DataFrame,
    k: int = 10,
    recall: float = 0.97,
    sample_size: int = 4096,
    n_tables: int = 16,
    n_projections: int = 14,
    max_probes_per_table: int = 256,
    seed: int = 0,
) -> HashFamily:
    """Tune a hash family against brute-force search on at most ``sample_size`` vectors, sampled by id hash.

    The family uses the most common vector dimension, with ties going to the smallest.
    """
    valid_vectors = filter_valid_vectors(vectors).withColumn(
        "dimension", F.size("embedding")
    )
    dimension_counts = valid_vectors.groupBy("dimension").agg(
        F.count("*").alias("n"), F.approx_count_distinct("vec_id", 0.1)
    )
    dimension, _, n_ids = dimension_counts.orderBy(
        F.desc("n"), "dimension"
    ).first() or (1, 0, 0)
    candidates = valid_vectors.where(
        (F.col("dimension") == dimension)
        & has_low_hash("vec_id", sample_size, F.lit(n_ids))
    )
    sample = candidates.orderBy(F.xxhash64("vec_id")).limit(sample_size).toArrow()
    family = HashFamily.draw(
        dimension, n_tables, n_projections, max_probes_per_table, seed
    )
    return tune(family, _to_matrix(sample, dimension), k, recall)


def _deduplicate_vectors(df: DataFrame, dimension: int) -> DataFrame:
    valid_vectors = filter_valid_vectors(df).where(F.size("embedding") == dimension)
    return store(
        valid_vectors.groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    )


def _partition_and_replicate(
    df: DataFrame,
    partition_col: str,
    n_partitions: int,
    replica_col: str,
    n_replicas: int,
) -> DataFrame:
    """Assign each row a hash partition in ``partition_col`` and replicate it for every ``replica_col`` value."""
    partition_id = F.pmod(
        F.xxhash64(F.lit(partition_col), "vec_id"), F.lit(n_partitions)
    ).cast("int")
    return df.withColumn(partition_col, partition_id).withColumn(
        replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
    )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    family: HashFamily,
    k: int = 10,
    exclude_self: bool = True,
    numbers_per_shard: int = _ELEMENTS_PER_SHARD,
) -> DataFrame:
    """Return ``(query_id, rank, vec_id, distance)`` for each query's ``k`` approximate nearest neighbours.

    Both inputs have ``(vec_id, embedding)`` rows. Every vector is indexed, and all are returned if there
    are fewer than ``k``. Distances are exact, in double precision, and ties go to the smaller id. A row
    is dropped if its id or vector is null, or if the vector is zero, has a null or non-finite component,
    or does not match the family's dimension. Duplicate ids keep the lexicographically smallest vector.
    """
    spark = vectors.sparkSession
    dimension = family.dimension
    vectors = _deduplicate_vectors(vectors, dimension)
    queries = _deduplicate_vectors(queries, dimension)

    def get_partition_count(df: DataFrame, elements_per_partition: int) -> int:
        return max(
            1,
            math.ceil(
                df.count() / min(_MAX_ROWS_PER_PART, elements_per_partition / dimension)
            ),
        )

    n_shards = get_partition_count(vectors, numbers_per_shard)
    n_blocks = max(
        get_partition_count(queries, _ELEMENTS_PER_BLOCK),
        math.ceil(spark.sparkContext.defaultParallelism / n_shards),
    )

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        query_ids = []
        results = [(np.empty(0, np.int64), np.empty(0))]
        if len(shard):
            query_ids = block["vec_id"].to_pylist()
            block_queries = zip(
                query_ids if exclude_self else [None] * len(block),
                _to_matrix(block, dimension),
            )
            results += search(
                family,
                shard["vec_id"].to_numpy(),
                _to_matrix(shard, dimension),
                block_queries,
                k,
            )
        neighbour_ids, distances = zip(*results)
        repeated_query_ids = np.repeat(
            np.array(query_ids, np.int64), [len(ids) for ids in neighbour_ids[1:]]
        )
        return pa.table(
            {
                "query_id": repeated_query_ids,
                "vec_id": np.concatenate(neighbour_ids),
                "distance": np.concatenate(distances),
            }
        )

    shards = _partition_and_replicate(
        vectors, "shard", n_shards, "block", n_blocks
    ).groupBy("shard", "block")
    blocks = _partition_and_replicate(
        queries, "block", n_blocks, "shard", n_shards
    ).groupBy("shard", "block")
    candidates = shards.cogroup(blocks).applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, distance double"
    )
    nearest = top_rows_by_key(candidates, ["query_id"], ["distance", "vec_id"], k)
    return nearest.select("query_id", "rank", "vec_id", "distance")
