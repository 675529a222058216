"""Combined views and integrity checks for the ratings and topics stores."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsvet.functions.ratings import or_unknown
from newsvet.functions.text import title_terms
from newsvet.operators.requests import filter_valid_titles

RATING_FIELDS = ("title", "content", "fake_news_rating")


def union_stores(stores: Mapping[str, DataFrame]) -> DataFrame:
    """Union all stores, tagging rows with ``index_name`` and filling missing columns with null."""
    tagged = (
        df.select(F.lit(name).alias("index_name"), "*") for name, df in stores.items()
    )
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), tagged
    )


def title_key_variants(ratings: DataFrame) -> DataFrame:
    """Find titles stored under multiple variants that differ in case, spacing or punctuation."""
    normalized = ratings.withColumn(
        "canonical", F.array_join(title_terms("title"), " ")
    )
    groups = normalized.groupBy("canonical").agg(
        F.count_distinct("title").alias("n_titles"),
        F.count("*").alias("n_docs"),
        F.sum("version").alias("writes"),
        F.count_distinct(or_unknown("fake_news_rating")).alias("n_ratings"),
        F.max_by("doc_id", "seq").alias("latest_doc_id"),
    )
    return groups.where((F.col("canonical") != "") & (F.col("n_titles") > 1))


def audit_store_consistency(ratings: DataFrame, topics: DataFrame) -> DataFrame:
    """Compare per-title write counts across both stores to detect lost or duplicate writes.

    Relayed results, whose id differs from their title, bypass the topic job and are excluded.
    """
    rating_docs = filter_valid_titles(ratings).where(F.col("doc_id") == F.col("title"))
    topic_counts = (
        filter_valid_titles(topics)
        .groupBy("title")
        .agg(F.count("*").alias("topic_rows"))
    )
    joined = rating_docs.select("title", F.col("version").alias("writes")).join(
        topic_counts, "title", "full"
    )
    writes = F.col("writes")
    topic_rows = F.col("topic_rows")
    status = (
        F.when(writes.isNull(), "topics_only")
        .when(topic_rows.isNull(), "ratings_only")
        .when(topic_rows > writes, "more_topics")
        .when(topic_rows < writes, "fewer_topics")
        .otherwise("equal")
    )
    return joined.withColumn("status", status).fillna(0, ["writes", "topic_rows"])


def join_stores_by_title(ratings: DataFrame, topics: DataFrame) -> DataFrame:
    """Full outer join ratings to per-title topic counts, treating null titles in ``topics`` as empty strings."""
    topic_counts = topics.groupBy(F.coalesce("title", F.lit("")).alias("title")).agg(
        F.count("*").alias("topic_rows"),
        F.count_if(F.col("bigrams") != "").alias("bigram_rows"),
    )
    joined = ratings.select("title", "version", "fake_news_rating").join(
        topic_counts, "title", "full"
    )
    return joined.fillna(0, ["version", "topic_rows", "bigram_rows"])


def diff_store_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Diff two ratings store snapshots, adding each document's ``old_rating`` and ``change`` type to ``after``."""
    old = before.select(
        "doc_id",
        F.col("version").alias("_version"),
        F.struct(*RATING_FIELDS).alias("_fields"),
    )
    change = (
        F.when(F.isnull("_version"), "created")
        .when(F.col("_version") == F.col("version"), "untouched")
        .when(F.col("_fields") == F.struct(*RATING_FIELDS), "same")
        .otherwise("replaced")
    )
    return after.join(old, "doc_id", "left").select(
        *after.columns,
        F.col("_fields.fake_news_rating").alias("old_rating"),
        change.alias("change"),
    )


def reconcile(export_df: DataFrame, bulk_df: DataFrame) -> DataFrame:
    """Compare rating documents from exports and bulk files by ``doc_id``."""
    fields = F.struct(*RATING_FIELDS)
    joined = export_df.select("doc_id", fields.alias("export")).join(
        bulk_df.select("doc_id", fields.alias("bulk")), "doc_id", "full"
    )
    export, bulk = F.col("export"), F.col("bulk")
    is_matched = export.isNotNull() & bulk.isNotNull()
    differences = (
        F.when(is_matched & ~export[name].eqNullSafe(bulk[name]), name)
        for name in RATING_FIELDS
    )
    status = (
        F.when(bulk.isNull(), "export_only")
        .when(export.isNull(), "bulk_only")
        .when(F.size("differing") > 0, "differs")
        .otherwise("same")
    )
    return joined.withColumn(
        "differing", F.array_compact(F.array(*differences))
    ).select(
        "doc_id",
        status.alias("status"),
        "differing",
        export["fake_news_rating"].alias("export_rating"),
        bulk["fake_news_rating"].alias("bulk_rating"),
    )
