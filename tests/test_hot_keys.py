"""Tests for operators that mitigate data skew by spreading hot keys across tasks."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from newsvet.operators.graphs import connected_components, find_roots
from newsvet.operators.ordering import forward_fill, latest_by_key
from newsvet.operators.partitioning import explode_copies, skew_join
from tests.support import make_df, collect_sorted_rows, settings


def _count_rows_per_partition(df) -> Counter:
    return Counter(
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_pylist()
    )


def test_skew_join_splits_hot_key_when_joined_to_aggregate(spark):
    skewed_df = spark.range(0, 120_000, 1, 16).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "sha2(string(id), 256) AS payload"
    )
    counts_df = spark.range(120_000).groupBy(F.col("id").alias("key")).count()
    large_table_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, large_table_conf):
        partition_sizes = _count_rows_per_partition(
            skew_join(skewed_df, counts_df, "key")
        )
    assert (
        partition_sizes.total() == 120_000
        and max(partition_sizes.values()) < 120_000 / 6
    )


def test_skew_join_does_not_match_null_keys(spark):
    left_df = make_df(spark, "key string", [(None,), ("",), ("a",)])
    right_df = make_df(spark, "key string, n int", [(None, 1), ("", 2)])
    assert collect_sorted_rows(skew_join(left_df, right_df, "key")) == [
        (None, None),
        ("", 2),
        ("a", None),
    ]


def test_explode_copies_balances_partitions(spark):
    copy_counts = [("hot", 80_001), ("once", 1), ("two pieces", 2_000)]
    exploded_df = explode_copies(
        make_df(spark, "name string, copies bigint", copy_counts), 8
    )
    assert collect_sorted_rows(exploded_df.groupBy("name").count()) == copy_counts
    partition_sizes = _count_rows_per_partition(exploded_df)
    assert max(partition_sizes.values()) < partition_sizes.total() / 6


def test_latest_by_key_keeps_latest_row_with_null_values(spark):
    df = make_df(
        spark,
        "key string, seq bigint, value string",
        [("a", 1, "x"), ("a", 3, None), (" a", 2, "y")],
    )
    assert collect_sorted_rows(latest_by_key(df, ["key"], ["seq"], n=F.count("*"))) == [
        (" a", 2, "y", 1),
        ("a", 3, None, 2),
    ]


@pytest.mark.parametrize("share_with_value", [0.3, 0.003])
def test_forward_fill_spans_range_partitions_of_hot_key(spark, share_with_value):
    rng = random.Random(3)
    keys = sorted(
        rng.choice(["hot", "hot", "hot", f"a{n % 40}", f"z{n % 40}"])
        for n in range(3_000)
    )
    events = [
        (key, seq, seq if rng.random() < share_with_value else None)
        for seq, key in enumerate(keys)
    ]
    expected, last_value_by_key = [], {}
    for key, seq, value in events:
        expected.append((key, seq, last_value_by_key.get(key)))
        if value is not None:
            last_value_by_key[key] = value
    df = make_df(
        spark, "key string, at bigint, value bigint", rng.sample(events, len(events))
    )
    assert (
        collect_sorted_rows(
            forward_fill(df, "key", ["at"], "value", "known"), "key", "at", "known"
        )
        == expected
    )


def test_find_roots_resolves_long_chain(spark):
    edges = [(node, node - 1) for node in range(1, 300)] + [
        (node, 1_000) for node in range(1_001, 1_100)
    ]
    expected = [
        (node, 0, node) if node < 1_000 else (node, 1_000, 1) for node, _ in edges
    ]
    assert (
        collect_sorted_rows(
            find_roots(make_df(spark, "node bigint, parent bigint", edges))
        )
        == expected
    )


def test_connected_components_match_set_union_reference(spark):
    rng = random.Random(4)
    path = rng.sample(range(40), 40)
    edges = [
        *zip(path, path[1:]),
        (7, 7),
        *((rng.randrange(40, 200), rng.randrange(40, 200)) for _ in range(90)),
    ]
    components = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    expected = sorted(
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    )
    assert (
        collect_sorted_rows(
            connected_components(make_df(spark, "a bigint, b bigint", edges)),
            "node",
            "component",
        )
        == expected
    )
