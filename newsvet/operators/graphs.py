"""Graph operations that traverse paths of any length in a logarithmic number of iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsvet.operators.partitioning import skew_join
from newsvet.scratch import materialize

# Joins per iteration. All read the same table, and together they quadruple the known path length.
_JUMPS_PER_PASS = 3


def _extend_paths(paths: DataFrame, known_paths: DataFrame) -> DataFrame:
    """Extend each path with the known path that starts at its end node."""
    next_paths = known_paths.select(
        F.col("node").alias("root"), F.struct("root", "depth", "done").alias("next")
    )
    return skew_join(paths, next_paths, "root").select(
        "node",
        F.coalesce("next.root", "root").alias("root"),
        (F.col("depth") + F.coalesce("next.depth", F.lit(0))).alias("depth"),
        F.coalesce("next.done", F.lit(True)).alias("done"),
    )


def find_roots(parent_links: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each node in a forest of ``(node, parent)`` links.

    Roots have no parent link and are omitted. Uses pointer jumping, extending only unfinished paths.
    """
    paths = parent_links.select(
        "node",
        F.col("parent").alias("root"),
        F.lit(1).cast("bigint").alias("depth"),
        F.lit(False).alias("done"),
    )
    while True:
        active_paths = paths.where(~F.col("done"))
        for _ in range(_JUMPS_PER_PASS):
            active_paths = _extend_paths(active_paths, paths)
        paths = materialize(paths.where("done").unionByName(active_paths))
        if paths.where(~F.col("done")).count() == 0:
            return paths.drop("done")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge so that ``a > b``, and deduplicate."""
    endpoints = (F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    return materialize(
        edges.where(F.col("a") != F.col("b")).select(*endpoints).distinct()
    )


def _relabel_nodes(df: DataFrame, node_col: str, roots: DataFrame) -> DataFrame:
    node_to_root = roots.select(
        F.col("node").alias(node_col), F.col("root").alias("_renamed")
    )
    return (
        skew_join(df, node_to_root, node_col)
        .withColumn(node_col, F.coalesce("_renamed", node_col))
        .drop("_renamed")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of undirected ``(a, b)`` edges with the smallest node in its ``component``.

    The smallest node itself is omitted. Each iteration links every node to its smallest neighbour and
    contracts the resulting trees, which at least halves the graph every two iterations.
    """
    edges = _canonicalize_edges(edges)
    labels = edges.select(
        F.col("a").alias("node"), F.col("b").alias("component")
    ).limit(0)
    while edges.count():
        parent_links = edges.groupBy(F.col("a").alias("node")).agg(
            F.min("b").alias("parent")
        )
        roots = find_roots(materialize(parent_links))
        new_labels = roots.select("node", F.col("root").alias("component"))
        labels = _relabel_nodes(labels, "component", roots).unionByName(new_labels)
        edges = _canonicalize_edges(
            _relabel_nodes(_relabel_nodes(edges, "a", roots), "b", roots)
        )
    return labels
