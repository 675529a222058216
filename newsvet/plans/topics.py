"""Queries that fit topic models and score texts with them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsvet.jobs.upkeep import backfill_topics
from newsvet.operators.daily_topics import (
    SIGNATURE_LENGTH,
    align_topics,
    fit_daily_topics,
)
from newsvet.operators.store_audits import join_stores_by_title
from newsvet.operators.topics import TopicModel, stored_corpus
from newsvet.plans.service import create_service
from newsvet.plans.text import request_corpus
from newsvet.scratch import materialize, scratch_path
from newsvet.sources.stores import open_topics_store
from newsvet.sources.tables import Tables
from newsvet.streaming.runner import StreamOptions, await_all
from newsvet.streaming.topics import start_topic_job


def fit_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five topics on all requests and return the top ten bigrams of each topic."""
    return TopicModel.fit(
        materialize(request_corpus(Tables(spark, data_dir)).drop("content"))
    ).describe()


def topic_refit_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit five topics on each day's requests and return the top ten bigrams of each topic."""
    return fit_daily_topics(request_corpus(Tables(spark, data_dir), "day"))


def align_topics_across_refits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align topics across the daily fits so that topic IDs stay stable from day to day."""
    return align_topics(
        fit_daily_topics(
            request_corpus(Tables(spark, data_dir), "day"), SIGNATURE_LENGTH
        )
    )


def topic_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescore the entire topics store with a single model so that topic IDs are comparable."""
    output = backfill_topics(
        Tables(spark, data_dir).read("topic_articles"), scratch_path(spark, "backfill")
    )
    return output.read("topics").select(
        "doc_id", "n_known", "topic_distribution", "topic"
    )


def _run_topic_job(tables: Tables, model: TopicModel | None = None) -> DataFrame:
    run_dir = scratch_path(tables.spark, "topics")
    store = open_topics_store(tables.spark, f"{run_dir}/topics")
    options = StreamOptions(f"{run_dir}/progress")
    requests = tables.channel("request_messages")
    text_prep = tables.text_preparation()
    await_all(start_topic_job(requests, text_prep, store, options, model=model))
    return store.read()


def topic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the requests into a topics store, fitting a new model for each micro-batch."""
    topics_df = _run_topic_job(Tables(spark, data_dir))
    return topics_df.select(
        "seq", "batch_id", "title", "content", "bigrams", "topic_distribution"
    )


def topic_scoring_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit and save a model on the stored articles, then reload it to score the request stream."""
    tables = Tables(spark, data_dir)
    path = scratch_path(spark, "topic-model")
    TopicModel.fit(materialize(stored_corpus(tables.read("topic_articles")))).save(path)
    return _run_topic_job(tables, TopicModel.load(spark, path)).select(
        "seq", "n_known", "topic_distribution", "topic"
    )


def request_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rating and topic jobs on the same stream, then join their stores by headline."""
    service = create_service(Tables(spark, data_dir))
    await_all(*service.start().values())
    return join_stores_by_title(service.ratings.read(), service.topics.read())
