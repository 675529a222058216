"""Fit one topic model per day and align topics across days with stable theme ids."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from functools import partial, reduce
from itertools import product

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsvet.operators.topics import DESCRIPTION_SCHEMA, TopicModel, TopicSettings
from newsvet.parallel import MAX_CONCURRENT_STEPS, run_concurrently
from newsvet.scratch import materialize

# Number of top bigrams used to match topics across models.
SIGNATURE_LENGTH = 200


def fit_daily_topics(
    corpus: DataFrame, n_bigrams: int = 10, settings: TopicSettings = TopicSettings()
) -> DataFrame:
    """Fit a vocabulary and topic model for each ``day`` of a corpus, and return each topic's top bigrams.

    Each fit is a separate distributed job, so the data can be arbitrarily skewed by day. Fits run concurrently
    and share cores in proportion to their message counts, because each task costs a dense matrix per iteration.
    """
    by_day = materialize(corpus.select("bigrams", "copies", "day"), "day")
    daily_counts = by_day.groupBy("day").agg(F.sum("copies")).collect()
    total_messages = sum(n_messages for _, n_messages in daily_counts)

    def fit_and_describe(day: date, n_messages: int) -> DataFrame:
        core_fraction = max(
            n_messages / max(total_messages, 1), 1 / MAX_CONCURRENT_STEPS
        )
        model = TopicModel.fit(
            by_day.where(F.col("day") == day), settings, core_fraction
        )
        return model.describe(n_bigrams).select(
            F.lit(day).alias("day"),
            "*",
            F.lit(n_messages).cast("bigint").alias("n_messages"),
            F.lit(model.vocabulary.size).alias("vocabulary_size"),
        )

    schema = f"day date, {DESCRIPTION_SCHEMA}, n_messages bigint, vocabulary_size int"
    descriptions = run_concurrently(
        *(partial(fit_and_describe, *row) for row in daily_counts)
    )
    return reduce(
        DataFrame.unionByName,
        descriptions or [corpus.sparkSession.createDataFrame([], schema)],
    )


def _compute_topic_similarities(signatures: DataFrame) -> DataFrame:
    """Compute cosine similarity between topics of consecutive models, for topic pairs that share a bigram."""
    l2_norm = F.sqrt(
        F.sum(F.col("weight") ** 2).over(Window.partitionBy("day", "topic"))
    )
    normalized = signatures.select(
        "day", "topic", "bigram", (F.col("weight") / l2_norm).alias("unit")
    )
    next_days = (
        signatures.select("day")
        .distinct()
        .withColumn("next_day", F.lead("day").over(Window.orderBy("day")))
    )
    previous_weights = normalized.join(next_days, "day").select(
        F.col("next_day").alias("day"),
        "bigram",
        F.struct("topic", "unit").alias("earlier"),
    )
    return (
        normalized.join(previous_weights, ["day", "bigram"])
        .groupBy("day", "topic", F.col("earlier.topic").alias("previous_topic"))
        .agg(F.sum(F.col("unit") * F.col("earlier.unit")).alias("similarity"))
    )


def _match_topics(
    day: date, similarity: Mapping[tuple, float], n_topics: int
) -> list[int]:
    """Greedily match topics one-to-one with the previous model's topics, in descending order of similarity."""
    matches: dict[int, int] = {}
    for topic, prev in sorted(
        product(range(n_topics), repeat=2),
        key=lambda pair: -similarity.get((day, *pair), 0.0),
    ):
        if topic not in matches and prev not in matches.values():
            matches[topic] = prev
    return [matches[topic] for topic in range(n_topics)]


def _assign_theme_ids(
    days: list[date], similarity: Mapping[tuple, float], n_topics: int
) -> list[tuple]:
    """Use the first day's topic ids as theme ids and propagate them to matched topics on later days."""
    theme_ids = list(range(n_topics))
    rows = [(day, topic, topic, None, None) for day in days[:1] for topic in theme_ids]
    for day in days[1:]:
        matches = _match_topics(day, similarity, n_topics)
        theme_ids = [theme_ids[prev] for prev in matches]
        for topic, prev in enumerate(matches):
            rows.append(
                (
                    day,
                    topic,
                    theme_ids[topic],
                    prev,
                    similarity.get((day, topic, prev), 0.0),
                )
            )
    return rows


def align_topics(descriptions: DataFrame) -> DataFrame:
    """Assign each topic from ``fit_daily_topics`` a ``theme`` id that is stable across days.

    Each row also has the matched ``previous_topic``, their cosine ``similarity``, and the topic's
    top ``bigram``. Only a small similarity table per day is collected to the driver.
    """
    signatures = materialize(descriptions)
    labels = signatures.where(F.col("rank") == 1).select("day", "topic", "bigram")
    n_topics_by_day = dict(labels.groupBy("day").count().collect())
    similarity = {
        tuple(key): value
        for *key, value in _compute_topic_similarities(signatures).collect()
    }
    rows = _assign_theme_ids(
        sorted(n_topics_by_day), similarity, max(n_topics_by_day.values(), default=0)
    )
    schema = "day date, topic int, theme int, previous_topic int, similarity double"
    return descriptions.sparkSession.createDataFrame(rows, schema).join(
        labels, ["day", "topic"]
    )
