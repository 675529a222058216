"""Streaming commands. Each resumes from its progress directory and writes every micro-batch exactly once."""

from __future__ import annotations

from pyspark.sql import SparkSession

from newsvet.cli.inputs import open_articles, open_checker, open_followers, open_index
from newsvet.jobs.transfer import resume_from_bulk
from newsvet.operators.classifier import StoryClassifier
from newsvet.operators.text import TextPreparation
from newsvet.operators.topics import TopicModel
from newsvet.sources.channels import FileChannel, Position, open_channel
from newsvet.sources.factcheck import RatingCache
from newsvet.sources.files import BulkFolder
from newsvet.sources.outputs import VersionedOutput
from newsvet.sources.stores import RatingsStore, open_topics_store
from newsvet.sources.tables import SCHEMAS
from newsvet.streaming import intake
from newsvet.streaming.dashboard import LiveDashboard
from newsvet.streaming.fan_out import FanOut
from newsvet.streaming.monitors import FrequentBigrams, IntakeCounts, TrendingHeadlines
from newsvet.streaming.rating import start_rating_job
from newsvet.streaming.result_matching import ResultMatcher
from newsvet.streaming.runner import StreamOptions, await_all
from newsvet.streaming.submissions import (
    served_submissions_table,
    start_live_loop,
    start_submission_job,
)
from newsvet.streaming.title_index import LiveTitleIndex
from newsvet.streaming.topics import start_topic_job
from newsvet.streaming.verdicts import start_verdict_job, verdict_table


def rate_requests(
    spark: SparkSession,
    requests: str,
    factchecks: str,
    store: str,
    rejects: str,
    options: StreamOptions,
    cache: str | None = None,
    panel: str | None = None,
    kept_index: str | None = None,
) -> None:
    """Run the rating job: upsert each request into the ratings store with its fact-check rating."""
    source = open_channel(spark, requests)
    checker = open_checker(spark, factchecks)
    options = options.then(*open_followers(spark, store, panel, kept_index))
    rating_cache = RatingCache(spark, cache) if cache else None
    await_all(
        start_rating_job(
            source,
            checker,
            RatingsStore(spark, store),
            rejects,
            options,
            cache=rating_cache,
        )
    )


def score_topics(
    spark: SparkSession,
    requests: str,
    words: str,
    topics: str,
    options: StreamOptions,
    model: str | None = None,
) -> None:
    """Run the topic job: append each request that has content to the topics store with its topic weights."""
    source = open_channel(spark, requests)
    text_prep = TextPreparation.load(spark, words)
    topic_model = (
        TopicModel.load(spark, VersionedOutput(spark, model).path("model"))
        if model
        else None
    )
    await_all(
        start_topic_job(
            source,
            text_prep,
            open_topics_store(spark, topics),
            options,
            model=topic_model,
        )
    )


def fan_out(
    spark: SparkSession,
    requests: str,
    factchecks: str,
    words: str,
    store: str,
    topics: str,
    rejects: str,
    options: StreamOptions,
    results: str | None = None,
    bulk: str | None = None,
    dashboard: str | None = None,
    ratings_start: Position | None = None,
    topics_start: Position | None = None,
    relay_start: Position | None = None,
) -> None:
    """Run the rating and topic jobs concurrently, plus the relay job if a results channel is given."""
    ratings_store = RatingsStore(spark, store)
    topics_store = open_topics_store(spark, topics)
    if dashboard:
        live_dashboard = LiveDashboard(spark, dashboard, ratings_store, topics_store)
        live_dashboard.catch_up()
        options = options.then(live_dashboard.catch_up)
    start_positions = {
        "ratings": ratings_start,
        "topics": topics_start,
        "relay": relay_start,
    }
    service = FanOut(
        requests=open_channel(spark, requests),
        checker=open_checker(spark, factchecks),
        text=TextPreparation.load(spark, words),
        ratings=ratings_store,
        topics=topics_store,
        rejects_path=rejects,
        options=options,
        results=open_channel(spark, results) if results else None,
        starts={
            job: start for job, start in start_positions.items() if start is not None
        },
    )
    if bulk:
        resume_from_bulk(bulk, service)
    else:
        await_all(*service.start().values())


def relay_results(
    spark: SparkSession,
    results: str,
    store: str,
    rejects: str,
    options: StreamOptions,
    panel: str | None = None,
    kept_index: str | None = None,
) -> None:
    """Ingest results from external checkers into the ratings store."""
    options = options.then(*open_followers(spark, store, panel, kept_index))
    await_all(
        intake.start_relay_job(
            open_channel(spark, results), RatingsStore(spark, store), rejects, options
        )
    )


def forward_requests(
    spark: SparkSession, source: str, requests: str, options: StreamOptions
) -> None:
    """Forward another producer's requests to the request stream."""
    await_all(
        intake.start_forwarding(
            open_channel(spark, source), open_channel(spark, requests), options
        )
    )


def archive_requests(
    spark: SparkSession, requests: str, output: str, options: StreamOptions
) -> None:
    """Archive each request with its raw payload."""
    await_all(
        intake.start_archive_job(
            open_channel(spark, requests),
            intake.request_archive_table(spark, output),
            options,
        )
    )


def merge_bulk(
    spark: SparkSession,
    folder: str,
    store: str,
    rejects: str,
    options: StreamOptions,
    topics: str | None = None,
    panel: str | None = None,
    kept_index: str | None = None,
) -> None:
    """Merge incoming bulk files into the ratings store and, if given, the topics store."""
    source = BulkFolder(spark, folder)
    topics_store = open_topics_store(spark, topics) if topics else None
    options = options.then(*open_followers(spark, store, panel, kept_index))
    await_all(
        intake.start_bulk_merge_job(
            source, RatingsStore(spark, store), rejects, options, topics_store
        )
    )


def publish_submissions(
    spark: SparkSession,
    submissions: str,
    articles: str,
    factchecks: str,
    requests: str,
    rejects: str,
    options: StreamOptions,
    index: str | None = None,
) -> None:
    """Enrich incoming submissions with body text and publish each one once."""
    source = FileChannel(spark, submissions, SCHEMAS["submissions"])
    articles_df = open_articles(spark, articles)
    checker = open_checker(spark, factchecks)
    channel = open_channel(spark, requests)
    await_all(
        start_submission_job(
            source,
            articles_df,
            checker,
            channel,
            rejects,
            options,
            open_index(spark, index),
        )
    )


def live_loop(
    spark: SparkSession,
    submissions: str,
    factchecks: str,
    store: str,
    output: str,
    rejects: str,
    options: StreamOptions,
    requests: str | None = None,
) -> None:
    """Enrich, rate and store submissions, making earlier writes visible to later submissions."""
    source = FileChannel(spark, submissions, SCHEMAS["submissions"])
    checker = open_checker(spark, factchecks)
    sink = served_submissions_table(spark, output)
    channel = open_channel(spark, requests) if requests else None
    await_all(
        start_live_loop(
            source, RatingsStore(spark, store), checker, sink, rejects, options, channel
        )
    )


def classify_requests(
    spark: SparkSession,
    requests: str,
    factchecks: str,
    classifier: str,
    output: str,
    options: StreamOptions,
) -> None:
    """Label each request with its fact-check verdict, falling back to the classifier's prediction."""
    source = open_channel(spark, requests)
    checker = open_checker(spark, factchecks)
    model = StoryClassifier.load(
        spark, VersionedOutput(spark, classifier).path("model")
    )
    await_all(
        start_verdict_job(source, checker, model, verdict_table(spark, output), options)
    )


def index_requests(
    spark: SparkSession,
    requests: str,
    articles: str,
    output: str,
    options: StreamOptions,
) -> None:
    """Maintain a live index of stored and requested headlines."""
    index = LiveTitleIndex(spark, output).seed(open_articles(spark, articles))
    await_all(index.start(open_channel(spark, requests), options))


def count_intake(
    spark: SparkSession,
    requests: str,
    factchecks: str,
    output: str,
    options: StreamOptions,
) -> None:
    """Count messages, articles and verdicts per hour."""
    source = open_channel(spark, requests)
    checker = open_checker(spark, factchecks)
    await_all(IntakeCounts(spark, output).start(source, checker, options))


def track_trending(
    spark: SparkSession,
    requests: str,
    factchecks: str,
    output: str,
    options: StreamOptions,
) -> None:
    """Track the five most requested headlines per six-hour window."""
    source = open_channel(spark, requests)
    checker = open_checker(spark, factchecks)
    await_all(TrendingHeadlines(spark, output).start(source, checker, options))


def track_bigrams(
    spark: SparkSession, requests: str, words: str, output: str, options: StreamOptions
) -> None:
    """Track approximate counts of the most frequent bigrams."""
    source = open_channel(spark, requests)
    text_prep = TextPreparation.load(spark, words)
    await_all(FrequentBigrams(spark, output).start(source, text_prep, options))


def match_results(
    spark: SparkSession,
    requests: str,
    results: str,
    output: str,
    options: StreamOptions,
) -> None:
    """Match each request with the first result that follows it within five seconds."""
    await_all(
        ResultMatcher(spark, output).start(
            open_channel(spark, requests), open_channel(spark, results), options
        )
    )


COMMANDS = (
    rate_requests,
    score_topics,
    fan_out,
    relay_results,
    forward_requests,
    archive_requests,
    merge_bulk,
    publish_submissions,
    live_loop,
    classify_requests,
    index_requests,
    count_intake,
    track_trending,
    track_bigrams,
    match_results,
)
