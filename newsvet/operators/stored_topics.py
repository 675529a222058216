"""Summaries and stability checks for the topic distributions in the topics store."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsvet.functions.text import split_bigrams
from newsvet.functions.weights import dominant_topic, is_valid_weights, lead_margin
from newsvet.operators.ordering import top_rows_by_key
from newsvet.operators.requests import filter_valid_content


def with_dominant_topic(topics: DataFrame) -> DataFrame:
    """Filter to articles with valid weights and add the highest-weighted ``topic``."""
    return topics.where(is_valid_weights("topic_distribution")).withColumn(
        "topic", dominant_topic("topic_distribution")
    )


def dominant_topics(topics: DataFrame) -> DataFrame:
    """Return each article's dominant topic with its weight and margin, or nulls if the weights are invalid."""
    valid_weights = F.when(
        is_valid_weights("topic_distribution"), F.col("topic_distribution")
    )
    return topics.withColumn("weights", valid_weights).select(
        "doc_id",
        "title",
        dominant_topic("weights").alias("topic"),
        F.array_max("weights").alias("weight"),
        lead_margin("weights").alias("margin"),
    )


def topic_top_bigrams(topics: DataFrame, k: int = 10) -> DataFrame:
    """Return each topic's ``k`` most frequent bigrams and its share of their occurrences (``exclusivity``)."""
    bigrams = with_dominant_topic(topics).select(
        "topic", F.explode(split_bigrams("bigrams")).alias("bigram")
    )
    counts = bigrams.groupBy("topic", "bigram").agg(F.count("*").alias("n"))
    stats = counts.withColumn(
        "exclusivity", F.col("n") / F.sum("n").over(Window.partitionBy("bigram"))
    )
    top_bigrams = top_rows_by_key(stats, ["topic"], [F.desc("n"), "bigram"], k)
    return top_bigrams.select("topic", "rank", "bigram", "n", "exclusivity")


def topic_instability(topics: DataFrame) -> DataFrame:
    """Return texts assigned to different topics by separate model fits, with their agreement rate."""
    counts = (
        with_dominant_topic(filter_valid_content(topics))
        .groupBy("content", "topic")
        .agg(F.count("*").alias("n"))
    )
    text_stats = counts.groupBy("content").agg(
        F.sort_array(F.collect_list("topic")).alias("topics"),
        F.sum("n").alias("n_rows"),
        F.min_by("topic", F.struct(-F.col("n"), "topic")).alias("usual_topic"),
        (F.max("n") / F.sum("n")).alias("agreement"),
    )
    return text_stats.where(F.size("topics") > 1)
