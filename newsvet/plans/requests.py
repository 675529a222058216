"""Queries on the request and result messages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsvet.jobs.headlines import republish
from newsvet.operators import borrowing, requests
from newsvet.scratch import scratch_path
from newsvet.sources.batch_table import Batch
from newsvet.sources.channels import MESSAGE_SCHEMA, FileChannel
from newsvet.sources.stores import RatingsStore, open_quarantine_table
from newsvet.sources.tables import Tables
from newsvet.streaming.intake import (
    request_archive_table,
    start_archive_job,
    start_relay_job,
)
from newsvet.streaming.monitors import IntakeCounts, TrendingHeadlines
from newsvet.streaming.result_matching import ResultMatcher
from newsvet.streaming.runner import StreamOptions, await_all


def decode_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each request's title and content. Malformed messages are kept with null fields."""
    return Tables(spark, data_dir).requests().drop("value")


def request_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and list the messages rejected by the rating or topic job."""
    quarantine = open_quarantine_table(spark, scratch_path(spark, "quarantine"))
    quarantine.append(
        requests.get_rejected_requests(Tables(spark, data_dir).requests()),
        Batch.single(),
    )
    return quarantine.read().select(
        "seq", "job", "reason", F.length("value").alias("n_bytes")
    )


def latest_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest request and resubmission count for each headline."""
    return requests.latest_requests(Tables(spark, data_dir).requests())


def approx_distinct_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct headline and text counts per day and overall, for sizing quotas and caches."""
    return requests.estimate_distinct(Tables(spark, data_dir).requests())


def headline_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster requested headlines that are linked by shared body texts."""
    clusters = borrowing.cluster_headlines(Tables(spark, data_dir).requests())
    return clusters.select("title", "family_id", "n_titles", "n_messages")


def republish_stored_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Republish the stored articles as requests, and return the published messages."""
    channel = FileChannel(
        spark, scratch_path(spark, "requests"), f"{MESSAGE_SCHEMA}, doc_id string"
    )
    republish(Tables(spark, data_dir).read("rated_articles"), channel)
    published = requests.decode_requests(channel.read())
    return published.select(
        "doc_id", F.col("value").cast("string").alias("message"), "title", "content"
    )


def request_archive_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all requests into an archive table, and return its contents."""
    tables = Tables(spark, data_dir)
    run_dir = scratch_path(spark, "archive")
    archive = request_archive_table(spark, f"{run_dir}/archive")
    await_all(
        start_archive_job(
            tables.channel("request_messages"),
            archive,
            StreamOptions(f"{run_dir}/progress"),
        )
    )
    return archive.read().select("seq", "doc_id", "day", "title", "content")


def results_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream external results into a copy of the ratings store, and return the added documents."""
    tables = Tables(spark, data_dir)
    run_dir = scratch_path(spark, "relay")
    store = RatingsStore(spark, f"{run_dir}/ratings").seed(
        tables.read("rated_articles")
    )
    options = StreamOptions(f"{run_dir}/progress")
    await_all(
        start_relay_job(
            tables.channel("result_messages"), store, f"{run_dir}/rejects", options
        )
    )
    field_names = F.sort_array(F.json_object_keys("doc")).alias("field_names")
    return store.writes().select(
        "seq", "doc_id", "title", "content", "fake_news_rating", field_names, "doc"
    )


def intake_counts_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the request stream into hourly counts of messages, articles and verdicts."""
    tables = Tables(spark, data_dir)
    run_dir = scratch_path(spark, "intake")
    counts = IntakeCounts(spark, f"{run_dir}/hours")
    await_all(
        counts.start(
            tables.channel("request_messages"),
            tables.checker(),
            StreamOptions(f"{run_dir}/progress"),
        )
    )
    return counts.read()


def trending_headlines_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the top five headlines in each six-hour window of the request stream, with their ratings."""
    tables = Tables(spark, data_dir)
    run_dir = scratch_path(spark, "trending")
    trending = TrendingHeadlines(spark, f"{run_dir}/trending")
    await_all(
        trending.start(
            tables.channel("request_messages"),
            tables.checker(),
            StreamOptions(f"{run_dir}/progress"),
        )
    )
    return trending.read()


def request_result_match_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream requests and results, and match each request to its first result within five seconds."""
    tables = Tables(spark, data_dir)
    run_dir = scratch_path(spark, "matching")
    matcher = ResultMatcher(spark, f"{run_dir}/matches")
    options = StreamOptions(f"{run_dir}/progress")
    await_all(
        matcher.start(
            tables.channel("request_messages"),
            tables.channel("result_messages"),
            options,
        )
    )
    return matcher.read()
