"""Aggregations for the dashboard panels."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsvet.functions.ratings import or_unknown, verdict
from newsvet.functions.text import split_bigrams
from newsvet.functions.weights import is_valid_weights
from newsvet.operators.ordering import top_rows
from newsvet.operators.requests import filter_valid_titles
from newsvet.operators.stored_topics import with_dominant_topic
from newsvet.operators.vocabulary import bigram_frequencies

PERCENTILES = (5, 25, 50, 75, 95, 99)
TOP_TITLES = 20
TOP_BIGRAMS = 100


def rating_counts(rated_articles: DataFrame) -> DataFrame:
    """Count articles by raw rating, treating missing ratings as "Unknown"."""
    return rated_articles.groupBy(or_unknown("fake_news_rating").alias("rating")).agg(
        F.count("*").alias("n")
    )


def with_share(counts: DataFrame) -> DataFrame:
    """Add ``share``, each row's ``n`` as a fraction of the total."""
    return counts.withColumn("share", F.col("n") / counts.agg(F.sum("n")).scalar())


def verdict_counts(rated_articles: DataFrame) -> DataFrame:
    """Count articles and total writes per verdict."""
    by_verdict = rated_articles.groupBy(verdict("fake_news_rating").alias("verdict"))
    return by_verdict.agg(F.count("*").alias("n"), F.sum("version").alias("writes"))


def top_titles(topics: DataFrame, k: int = TOP_TITLES) -> DataFrame:
    """Return the ``k`` most frequently submitted headlines."""
    counts = filter_valid_titles(topics).groupBy("title").agg(F.count("*").alias("n"))
    return top_rows(counts, [F.desc("n"), "title"], k)


def top_bigrams(topics: DataFrame, k: int = TOP_BIGRAMS) -> DataFrame:
    """Return the ``k`` most frequent bigrams with their document frequencies."""
    counts = bigram_frequencies(
        topics.select(
            split_bigrams("bigrams").alias("bigrams"), F.lit(1).alias("copies")
        )
    )
    return top_rows(
        counts.withColumnsRenamed({"tf": "n", "df": "n_docs"}),
        [F.desc("n"), "bigram"],
        k,
    )


def rating_topic_matrix(
    rated_articles: DataFrame, topics: DataFrame, sign: Column | int = 1
) -> DataFrame:
    """Count articles by dominant topic and rating, joining each title to a rated article's ``doc_id``.

    Counts are pre-aggregated by title and topic to limit join skew, leaving at most five rows per hot key.
    Articles that match a document with ``sign`` -1 are subtracted instead of added.
    """
    counts = (
        with_dominant_topic(topics)
        .groupBy(F.col("title").alias("doc_id"), "topic")
        .count()
    )
    ratings = rated_articles.select(
        "doc_id",
        or_unknown("fake_news_rating").alias("rating"),
        F.lit(sign).alias("sign"),
    )
    return (
        counts.join(ratings, "doc_id")
        .groupBy("rating", "topic")
        .agg(F.expr("sum(sign * count) AS n"))
    )


def _explode_topic_weights(topics: DataFrame) -> DataFrame:
    valid_topics = topics.where(is_valid_weights("topic_distribution"))
    return valid_topics.select(
        F.posexplode("topic_distribution").alias("topic", "weight")
    )


def topic_weight_histogram(topics: DataFrame, n_buckets: int = 10) -> DataFrame:
    """Count each topic's weights in equal-width buckets. A weight of 1 falls in the last bucket."""
    bucket = F.least(F.floor(F.col("weight") * n_buckets), F.lit(n_buckets - 1)).cast(
        "int"
    )
    return (
        _explode_topic_weights(topics)
        .groupBy("topic", bucket.alias("bucket"))
        .agg(F.count("*").alias("n"))
    )


def weight_percentiles(
    topics: DataFrame, percentiles: Sequence[int] = PERCENTILES
) -> DataFrame:
    """Compute approximate percentiles of each topic's weights, with a relative rank error of at most 0.01%."""
    estimates = F.percentile_approx(
        "weight", [percentile / 100 for percentile in percentiles], 10_000
    )
    stats = (
        _explode_topic_weights(topics)
        .groupBy("topic")
        .agg(F.count("*").alias("n"), estimates.alias("weight"))
    )
    percentile_pairs = F.arrays_zip(
        F.lit(list(percentiles)).alias("percentile"), "weight"
    )
    return stats.select("topic", "n", F.inline(percentile_pairs)).select(
        "topic", "percentile", "n", "weight"
    )


def as_panel(name: str, df: DataFrame, label: str, slot: str = "0") -> DataFrame:
    """Project an aggregate to the common panel schema: ``panel``, ``label``, numeric ``slot`` and count ``n``."""
    return df.selectExpr(
        f"'{name}' AS panel", f"string({label}) AS label", f"{slot} AS slot", "n"
    )


def build_all_panels(rated_articles: DataFrame, topics: DataFrame) -> DataFrame:
    """Build all six panels and union them into one DataFrame."""
    panels = (
        as_panel("rating_share", rating_counts(rated_articles), "rating"),
        as_panel("verdict_counts", verdict_counts(rated_articles), "verdict"),
        as_panel("top_titles", top_titles(topics), "title", "rank"),
        as_panel("top_bigrams", top_bigrams(topics), "bigram", "rank"),
        as_panel(
            "rating_topic_matrix",
            rating_topic_matrix(rated_articles, topics),
            "rating",
            "topic",
        ),
        as_panel(
            "topic_weight_histogram", topic_weight_histogram(topics), "topic", "bucket"
        ),
    )
    return reduce(DataFrame.unionByName, panels)
