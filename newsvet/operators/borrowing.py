"""Content reuse and lineage. A submitted headline inherits its best match's content, which can then be reused again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsvet.functions.ratings import FALSE, TRUE, count_verdicts, verdict
from newsvet.functions.text import digest, null_if_empty
from newsvet.operators.graphs import connected_components, find_roots
from newsvet.operators.partitioning import skew_join
from newsvet.operators.requests import filter_valid_content, filter_valid_titles
from newsvet.operators.search import TitleSearch
from newsvet.operators.title_index import TitleIndex
from newsvet.scratch import materialize


def shared_content_groups(articles: DataFrame) -> DataFrame:
    """Find content shared by multiple headlines and flag conflicting verdicts."""
    with_verdicts = filter_valid_content(articles).withColumn(
        "verdict", verdict("fake_news_rating")
    )
    groups = with_verdicts.groupBy("content").agg(
        F.min_by(F.struct("doc_id", "title"), "seq").alias("first"),
        F.count("*").alias("n_docs"),
        F.count_distinct("title").alias("n_titles"),
        *count_verdicts(FALSE, TRUE),
    )
    return groups.where(F.col("n_titles") > 1).select(
        F.col("first.doc_id").alias("first_doc_id"),
        F.col("first.title").alias("first_title"),
        "content",
        "n_docs",
        "n_titles",
        "n_false",
        "n_true",
        (F.least("n_false", "n_true") > 0).alias("conflict"),
    )


def _build_parent_links(articles: DataFrame) -> DataFrame:
    """Build an edge from each article to its best earlier title match with identical content."""
    hashed = articles.withColumn("text", F.base64(digest("content")))
    search = TitleSearch(
        TitleIndex.build(hashed, keep=["text"]), scope="text", earlier_only=True
    )
    candidates = filter_valid_content(hashed).selectExpr(
        "doc_id AS node", "seq AS before", "title", "text"
    )
    first_seen = candidates.groupBy("text").agg(F.min("before").alias("first"))
    duplicates = skew_join(candidates, first_seen, "text").where("before > first")
    return materialize(
        search.hits(duplicates, "node").selectExpr("node", "doc_id AS parent")
    )


def trace_content_lineage(articles: DataFrame) -> DataFrame:
    """Follow parent links to the origin of each article's content, returning its parent, root and depth."""
    links = _build_parent_links(articles)
    lineage = links.join(find_roots(links), "node").withColumnRenamed("node", "doc_id")
    return (
        filter_valid_content(articles)
        .join(lineage, "doc_id", "left")
        .select(
            "doc_id",
            F.col("parent").alias("parent_doc_id"),
            F.coalesce("root", "doc_id").alias("root_doc_id"),
            F.coalesce("depth", F.lit(0)).cast("int").alias("depth"),
        )
    )


def cluster_headlines(requests: DataFrame) -> DataFrame:
    """Cluster requested headlines into connected components linked by identical content.

    A headline's node id is its lowest ``seq``. For each of its texts, it is linked only to the first
    headline with that text, so the number of edges grows linearly rather than quadratically.
    """
    title_content_counts = materialize(
        filter_valid_titles(requests)
        .groupBy("title", digest(null_if_empty("content")).alias("text"))
        .agg(F.min("seq").alias("seq"), F.count("*").alias("n"))
    )
    headlines = materialize(
        title_content_counts.groupBy("title").agg(
            F.min("seq").alias("node"), F.sum("n").alias("n")
        )
    )
    content_hashes = title_content_counts.where(F.isnotnull("text")).select(
        "title", "text"
    )
    node_hashes = skew_join(
        content_hashes, headlines.select("title", F.col("node").alias("a")), "title"
    )
    edges = skew_join(
        node_hashes, node_hashes.groupBy("text").agg(F.min("a").alias("b")), "text"
    )
    labelled = headlines.join(
        connected_components(edges.select("a", "b")), "node", "left"
    )
    members = materialize(
        labelled.select(
            "title", F.coalesce("component", "node").alias("family_id"), "n"
        )
    )
    cluster_sizes = members.groupBy("family_id").agg(
        F.count("*").alias("n_titles"), F.sum("n").alias("n_messages")
    )
    return skew_join(members.drop("n"), cluster_sizes, "family_id")
