"""Queries on fact-check replies and the ratings derived from them for requests and stored articles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsvet.functions.times import utc_day
from newsvet.jobs.upkeep import record_replies, refresh_ratings, reply_log
from newsvet.operators import factchecks, ratings
from newsvet.operators.requests import request_counts
from newsvet.operators.store_audits import diff_store_snapshots
from newsvet.scratch import materialize, scratch_path
from newsvet.sources.channels import EARLIEST, Position
from newsvet.sources.factcheck import RatingCache, claim_search_from_env
from newsvet.sources.stores import RatingsStore
from newsvet.sources.tables import Tables
from newsvet.streaming.dashboard import RatingSharePanel
from newsvet.streaming.rating import start_rating_job
from newsvet.streaming.runner import StreamOptions, await_all


def _read_latest_replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return factchecks.get_latest_replies(
        Tables(spark, data_dir).read("factcheck_responses")
    )


def first_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each headline's rating, taken from the first review of the first claim in its latest reply."""
    return factchecks.extract_ratings(_read_latest_replies(spark, data_dir))


def flatten_claims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per claim in each headline's latest reply, with its rating, verdict, publisher and URL."""
    return factchecks.flatten_claims(_read_latest_replies(spark, data_dir))


def publisher_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each publisher's claims by verdict, and how often it determines a headline's rating."""
    return factchecks.publisher_verdicts(flatten_claims(spark, data_dir))


def disputed_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return headlines whose claims have conflicting verdicts, with their request counts."""
    headline_counts = request_counts(Tables(spark, data_dir).requests())
    return factchecks.disputed_headlines(
        flatten_claims(spark, data_dir), headline_counts
    )


def factcheck_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the reply for each distinct requested headline, keeping failed lookups in the result."""
    tables = Tables(spark, data_dir)
    return factchecks.look_up_headlines(
        materialize(request_counts(tables.requests())), tables.checker()
    )


def live_factcheck_fetch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the service at FACTCHECK_ENDPOINT for each requested headline, and record replies and failures."""
    log = reply_log(spark, scratch_path(spark, "replies"))
    record_replies(Tables(spark, data_dir).requests(), claim_search_from_env(), log)
    return log.read().drop("feed", "batch_id")


def factcheck_outcomes_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly health and coverage metrics for the fact-check service."""
    return factchecks.hourly_outcomes(
        Tables(spark, data_dir).read_spread("factcheck_responses")
    )


def rating_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every change to a headline's rating, flagging those that overturned the verdict."""
    return factchecks.rating_changes(
        Tables(spark, data_dir).read_spread("factcheck_responses")
    )


def enrich_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each request with its headline's current rating and verdict."""
    requests = Tables(spark, data_dir).requests().select("seq", "title", "content")
    return ratings.attach_ratings(requests, first_ratings(spark, data_dir))


def headline_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the request count, current rating and verdict of each requested headline."""
    return ratings.attach_ratings(
        request_counts(Tables(spark, data_dir).requests()),
        first_ratings(spark, data_dir),
    )


def rating_as_of_request(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's rating as of its send time, and whether the current rating differs."""
    tables = Tables(spark, data_dir)
    return ratings.ratings_as_of(
        tables.requests(), tables.read_spread("factcheck_responses")
    )


def refresh_stored_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge newer ratings into a copy of the ratings store, and flag the updated documents."""
    tables = Tables(spark, data_dir)
    articles = tables.read("rated_articles")
    store = RatingsStore(spark, scratch_path(spark, "ratings")).seed(articles)
    refresh_ratings(store, tables.read_spread("factcheck_responses"))
    is_updated = (F.col("change") != "untouched").alias("updated")
    return diff_store_snapshots(articles, store.read()).select(
        "doc_id", "old_rating", "fake_news_rating", "version", is_updated
    )


def _run_rating_job(
    tables: Tables, *, seeded: bool, start: Position = EARLIEST, **job_kwargs
) -> RatingsStore:
    """Run the rating job to completion against a new store, optionally seeded with the stored articles."""
    run_dir = scratch_path(tables.spark, "rating")
    store = RatingsStore(tables.spark, f"{run_dir}/ratings")
    if seeded:
        store.seed(tables.read("rated_articles"))
    requests = tables.channel("request_messages")
    options = StreamOptions(f"{run_dir}/progress", start)
    await_all(
        start_rating_job(
            requests,
            tables.checker(),
            store,
            f"{run_dir}/rejects",
            options,
            **job_kwargs,
        )
    )
    return store


def rating_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the requests into a copy of the ratings store, and return its contents."""
    store = _run_rating_job(Tables(spark, data_dir), seeded=True)
    return store.read().select(
        "doc_id", "title", "content", "fake_news_rating", "version"
    )


def start_of_last_day(tables: Tables) -> Position:
    """Return the stream position of the first request sent on the last UTC day in the data."""
    day_starts = (
        tables.read("request_messages")
        .groupBy(utc_day("sent_at").alias("day"))
        .agg(F.min("seq").alias("seq"))
    )
    first_seq = day_starts.agg(F.max_by("seq", "day")).first()[0]
    return EARLIEST if first_seq is None else first_seq


def rating_stream_from_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rating job from the start of the last day, skipping the backlog, and return the stored documents."""
    tables = Tables(spark, data_dir)
    store = _run_rating_job(tables, seeded=False, start=start_of_last_day(tables))
    return store.read().select(
        "title",
        "content",
        F.col("seq").alias("last_seq"),
        "fake_news_rating",
        "version",
    )


def rating_cache_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rating job with a cache, and return each headline's request and lookup counts."""
    cache = RatingCache(spark, scratch_path(spark, "cache"))
    store = _run_rating_job(Tables(spark, data_dir), seeded=False, cache=cache)
    headlines = store.read().select(
        "title", F.col("version").alias("n_requests"), "fake_news_rating"
    )
    return headlines.join(cache.usage(), "title")


def rating_share_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the rating job with a live dashboard panel of rating shares, and return the panel's data."""
    panel = RatingSharePanel(spark, scratch_path(spark, "panel"))
    _run_rating_job(Tables(spark, data_dir), seeded=True, panel=panel)
    return panel.read()
