"""Queries that run multiple jobs against a shared store or request stream, as in the deployed service."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsvet.jobs import headlines, transfer
from newsvet.operators.bulk import TEXT_FIELDS
from newsvet.operators.ordering import with_position
from newsvet.operators.partitioning import skew_join
from newsvet.operators.requests import filter_valid_titles
from newsvet.parallel import run_concurrently
from newsvet.plans.ratings import start_of_last_day
from newsvet.scratch import materialize, scratch_path
from newsvet.sources.batch_table import Batch
from newsvet.sources.channels import FileChannel
from newsvet.sources.stores import (
    RatingsStore,
    append_loaded_topics,
    open_topics_store,
    is_seed_feed,
)
from newsvet.sources.tables import RATINGS_INDEX, TOPICS_INDEX, Tables
from newsvet.streaming.dashboard import LiveDashboard
from newsvet.streaming.fan_out import FanOut
from newsvet.streaming.intake import (
    request_archive_table,
    start_archive_job,
    start_forwarding,
    start_relay_job,
)
from newsvet.streaming.rating import start_rating_job
from newsvet.streaming.runner import StreamOptions, await_all
from newsvet.streaming.store_index import StoreIndex
from newsvet.streaming.submissions import start_submission_job

# Panels that do not depend on learned topic weights.
_COUNTED_PANELS = ("rating_share", "verdict_counts", "top_titles", "top_bigrams")


def create_service(tables: Tables) -> FanOut:
    """Configure the rating and topic jobs on the request stream, with new, empty stores."""
    spark = tables.spark
    run_dir = scratch_path(tables.spark, "service")
    return FanOut(
        requests=tables.channel("request_messages"),
        checker=tables.checker(),
        text=tables.text_preparation(),
        ratings=RatingsStore(spark, f"{run_dir}/ratings"),
        topics=open_topics_store(spark, f"{run_dir}/topics"),
        rejects_path=f"{run_dir}/rejects",
        options=StreamOptions(f"{run_dir}/progress"),
    )


def live_service_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update a live dashboard while streaming ratings from the last day, and topics and results from the start."""
    tables = Tables(spark, data_dir)
    service = create_service(tables)
    _, _, start_time = run_concurrently(
        lambda: service.ratings.seed(tables.read(RATINGS_INDEX)),
        lambda: append_loaded_topics(service.topics, tables.read_spread(TOPICS_INDEX)),
        lambda: start_of_last_day(tables),
    )
    dashboard = LiveDashboard(
        spark, scratch_path(spark, "dashboard"), service.ratings, service.topics
    )
    dashboard.catch_up()
    options = service.options.then(dashboard.catch_up)
    results = tables.channel("result_messages")
    await_all(
        *replace(
            service, options=options, results=results, starts={"ratings": start_time}
        )
        .start()
        .values()
    )
    return dashboard.read().where(F.col("panel").isin(*_COUNTED_PANELS))


def serve_from_kept_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update an index as results and requests are stored, then serve submissions from it."""
    tables = Tables(spark, data_dir)
    run_dir = scratch_path(spark, "kept-index")
    store = RatingsStore(spark, f"{run_dir}/ratings").seed(tables.read(RATINGS_INDEX))
    index = StoreIndex(spark, f"{run_dir}/index")
    rejects_path = f"{run_dir}/rejects"

    def make_options(job: str) -> StreamOptions:
        return StreamOptions(f"{run_dir}/progress/{job}").then(
            lambda: index.catch_up(store)
        )

    index.catch_up(store)
    await_all(
        start_relay_job(
            tables.channel("result_messages"),
            store,
            rejects_path,
            make_options("relay"),
        )
    )
    await_all(
        start_rating_job(
            tables.channel("request_messages"),
            tables.checker(),
            store,
            rejects_path,
            make_options("rating"),
        )
    )

    requests = FileChannel(spark, f"{run_dir}/requests")
    output = headlines.serve(
        tables.read("submissions"),
        store,
        index,
        tables.checker(),
        requests,
        f"{run_dir}/output",
    )
    hit_source = (
        F.when(is_seed_feed(F.col("hit.feed")), RATINGS_INDEX)
        .when(F.isnotnull("hit.doc"), "result_messages")
        .when(F.isnotnull("hit"), "request_messages")
    )
    hit_columns = (
        F.col(f"hit.{name}").alias(f"hit_{name}")
        for name in ("seq", "title", "content")
    )
    hits = output.read("matches").select(
        "title", hit_source.alias("hit_source"), *hit_columns, "score"
    )
    requests_with_hits = skew_join(
        headlines.read_published(spark, requests.path), hits, "title"
    )
    return requests_with_hits.select(
        "submission_id", *hits.columns, "content", "origin"
    )


def request_fan_in(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish stored articles, submissions and external requests to one stream, then rate and archive its messages."""
    tables = Tables(spark, data_dir)
    run_dir = scratch_path(spark, "fan-in")
    articles = tables.read(RATINGS_INDEX)
    checker = tables.checker()
    requests = FileChannel(spark, f"{run_dir}/requests")
    submissions = tables.channel("submissions")

    def make_options(job: str) -> StreamOptions:
        return StreamOptions(f"{run_dir}/progress/{job}")

    headlines.republish(articles, requests, Batch("republished"))
    await_all(
        start_submission_job(
            submissions,
            articles,
            checker,
            requests,
            f"{run_dir}/untitled",
            make_options("submit"),
        )
    )
    await_all(
        start_forwarding(
            tables.channel("request_messages"), requests, make_options("forward")
        )
    )

    store = RatingsStore(spark, f"{run_dir}/ratings").seed(articles)
    archive = request_archive_table(spark, f"{run_dir}/archive")
    await_all(
        start_rating_job(
            requests, checker, store, f"{run_dir}/rejects", make_options("rating")
        ),
        start_archive_job(requests, archive, make_options("archive")),
    )

    source_ids = replace(
        requests, schema="seq bigint, doc_id string, submission_id bigint"
    ).read()
    publisher = F.when(F.isnotnull("doc_id"), "republished").when(
        F.isnotnull("submission_id"), "submitted"
    )
    sources = source_ids.select("seq", publisher.otherwise("sent").alias("last_source"))
    archive_counts = (
        filter_valid_titles(archive.read())
        .groupBy("title")
        .agg(F.count_distinct("doc_id"))
        .toDF("doc_id", "n_archived")
    )
    documents = store.read().withColumn(
        "seq", F.when(~is_seed_feed(F.col("feed")), F.col("seq"))
    )
    enriched = skew_join(
        documents.join(archive_counts, "doc_id", "left"), sources, "seq"
    ).fillna({"n_archived": 0})
    return enriched.select(
        "doc_id",
        "title",
        "content",
        "fake_news_rating",
        "version",
        "last_source",
        "n_archived",
    )


def _with_origin(
    documents: DataFrame, index_name: str, request_ref: Column
) -> DataFrame:
    is_bulk_loaded = is_seed_feed(F.col("feed"))
    return documents.withColumns(
        {
            "index_name": F.lit(index_name),
            "source": F.when(is_bulk_loaded, "bulk").otherwise("request"),
            "ref": F.when(is_bulk_loaded, F.col("doc_id")).otherwise(request_ref),
        }
    )


def documents_after_resuming(tables: Tables, bulk_dir: str) -> DataFrame:
    """Restore the service from bulk files, process all requests, and return the documents in every index."""
    service = create_service(tables)
    bulk_docs = transfer.resume_from_bulk(bulk_dir, service).read().drop("seq")
    ordered_ratings = with_position(
        service.ratings.read(), ["last_write"], "write_order"
    )
    rating_docs = _with_origin(
        materialize(ordered_ratings), RATINGS_INDEX, F.col("doc_id")
    )
    topic_docs = _with_origin(
        service.topics.read(), TOPICS_INDEX, F.col("seq").cast("string")
    )
    keys = ["index_name", "source", "ref", "doc_id"]

    # Stores retain only their own fields, so use the bulk-loaded record for documents that no request overwrote.
    stored_keys = rating_docs.select(*keys, "write_order").unionByName(
        topic_docs.select(*keys), allowMissingColumns=True
    )
    other_index_docs = bulk_docs.where(
        ~F.col("index_name").isin(RATINGS_INDEX, TOPICS_INDEX)
    )
    parts = (
        stored_keys.where("source = 'bulk'").join(bulk_docs, ["index_name", "doc_id"]),
        other_index_docs.withColumns({"source": F.lit("bulk"), "ref": F.col("doc_id")}),
        rating_docs.where("source = 'request'"),
        topic_docs.where("source = 'request'").withColumn("version", F.lit(1)),
    )
    documents = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    )
    return documents.select(
        *keys, "version", "write_order", *TEXT_FIELDS, "topic_distribution"
    )
