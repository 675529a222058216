"""Recurring maintenance jobs that refresh the stores, recorded fact-check responses, models and dashboard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsvet.operators.classifier import StoryClassifier, evaluate
from newsvet.operators.dashboard import build_all_panels
from newsvet.operators.ratings import refresh_article_ratings
from newsvet.operators.requests import distinct_titles
from newsvet.operators.text import TextPreparation
from newsvet.operators.title_index import TitleIndex
from newsvet.operators.topics import (
    TopicModel,
    TopicSettings,
    rescored_records,
    stored_corpus,
)
from newsvet.parallel import run_concurrently
from newsvet.scratch import materialize
from newsvet.sources.batch_table import Batch, BatchTable
from newsvet.sources.factcheck import ClaimSearch, fetch_replies
from newsvet.sources.outputs import VersionedOutput
from newsvet.sources.stores import RatingsStore
from newsvet.sources.tables import SCHEMAS


def reply_log(spark: SparkSession, path: str) -> BatchTable:
    """Return the log of live fact-check API responses, in the schema that ``create_replay_source`` expects."""
    return BatchTable(spark, path, f"{SCHEMAS['factcheck_responses']}, error string")


def record_replies(
    requests: DataFrame, claim_search: ClaimSearch, response_log: BatchTable
) -> None:
    """Query the API once per distinct headline, and append responses and errors with increasing IDs."""
    last_id = response_log.read().agg(F.max("response_id")).first()[0] or 0
    response_log.append(
        fetch_replies(distinct_titles(requests), claim_search, first_id=last_id + 1),
        Batch.single(),
    )


def refresh_ratings(store: RatingsStore, responses: DataFrame) -> None:
    """Upsert the documents whose headline has a newer non-placeholder rating. Reruns write no rows."""
    store.upsert(
        refresh_article_ratings(store.read(), responses).withColumn(
            "version", F.lit(1)
        ),
        Batch.single(),
    )


def backfill_topics(
    topics: DataFrame, output_path: str, settings: TopicSettings = TopicSettings()
) -> VersionedOutput:
    """Rescore a topics store with a single newly fitted model and write the ``topics`` and ``model`` outputs."""
    corpus = materialize(stored_corpus(topics))
    model = TopicModel.fit(corpus, settings)
    output = VersionedOutput(topics.sparkSession, output_path)
    with output.replace() as version:
        run_concurrently(
            lambda: model.save(f"{version.path}/model"),
            lambda: rescored_records(topics, corpus, model).write.parquet(
                f"{version.path}/topics"
            ),
        )
    return output


def train_classifier(
    labeled_df: DataFrame, preprocessor: TextPreparation, output_path: str
) -> VersionedOutput:
    """Train the classifier on non-holdout articles and write the ``model`` and ``evaluation`` outputs."""
    classifier = StoryClassifier.train(
        labeled_df.where(~F.col("holdout")), preprocessor
    )
    output = VersionedOutput(labeled_df.sparkSession, output_path)
    with output.replace() as version:
        classifier.save(f"{version.path}/model")
        evaluate(classifier.score(labeled_df)).write.parquet(
            f"{version.path}/evaluation"
        )
    return output


def index_titles(articles: DataFrame, output_path: str) -> VersionedOutput:
    """Index the stored headlines and write the ``postings`` output for ``TitleIndex.load`` to read."""
    output = VersionedOutput(articles.sparkSession, output_path)
    with output.replace() as version:
        TitleIndex.build(articles).save(f"{version.path}/postings")
    return output


def refresh_dashboard(
    rated_articles: DataFrame, topics: DataFrame, output_path: str
) -> None:
    """Atomically replace all six dashboard panels in one Spark query, partitioning the output by panel."""
    with VersionedOutput(rated_articles.sparkSession, output_path).replace() as version:
        build_all_panels(rated_articles, topics).write.partitionBy("panel").parquet(
            f"{version.path}/panels"
        )


def read_dashboard(spark: SparkSession, output_path: str) -> DataFrame:
    """Read the current dashboard panels. Filters on ``panel`` benefit from partition pruning."""
    reader = spark.read.schema("label string, slot int, n bigint, panel string")
    return reader.parquet(VersionedOutput(spark, output_path).path("panels")).select(
        "panel", "label", "slot", "n"
    )
