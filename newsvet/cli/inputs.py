"""Helpers that resolve command-line paths and URLs to job inputs."""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from newsvet.operators.factchecks import FactCheckSource
from newsvet.operators.title_index import TitleIndex
from newsvet.sources.factcheck import (
    API_KEY_VARIABLE,
    ClaimSearch,
    claim_search,
    create_replay_source,
    create_remote_source,
)
from newsvet.sources.outputs import VersionedOutput, read_folders
from newsvet.sources.stores import RatingsStore
from newsvet.sources.tables import RATINGS_INDEX, SCHEMAS
from newsvet.streaming.dashboard import RatingSharePanel
from newsvet.streaming.store_index import StoreIndex


def open_table(spark: SparkSession, location: str, table_name: str) -> DataFrame:
    return read_folders(spark, [location], SCHEMAS[table_name])


def open_articles(spark: SparkSession, location: str) -> DataFrame:
    """Read the current articles from a ratings store, falling back to a plain Parquet table."""
    store = RatingsStore(spark, location)
    return (
        store.articles()
        if store.exists()
        else open_table(spark, location, RATINGS_INDEX)
    )


def open_index(spark: SparkSession, location: str | None) -> TitleIndex | None:
    """Load a store's incremental index, falling back to an index saved by ``index-titles``."""
    if location is None:
        return None
    index = StoreIndex(spark, location)
    return (
        index.searchable()
        if index.exists()
        else TitleIndex.load(spark, VersionedOutput(spark, location).path("postings"))
    )


def open_followers(
    spark: SparkSession, store: str, panel: str | None, index: str | None
) -> list[Callable[[], None]]:
    """Return callbacks that sync the given panel and incremental index with a ratings store."""
    followers = [
        panel and RatingSharePanel(spark, panel),
        index and StoreIndex(spark, index),
    ]
    return [
        partial(follower.catch_up, RatingsStore(spark, store))
        for follower in followers
        if follower
    ]


def open_service(endpoint: str) -> ClaimSearch:
    if API_KEY_VARIABLE not in os.environ:
        raise SystemExit(
            f"Set {API_KEY_VARIABLE} to the key of the fact-check service."
        )
    return claim_search(endpoint, os.environ[API_KEY_VARIABLE])


def open_checker(spark: SparkSession, location: str) -> FactCheckSource:
    """Return a live fact-check source for a URL; otherwise replay a table of recorded responses."""
    if location.startswith(("https://", "http://")):
        return create_remote_source(open_service(location))
    return create_replay_source(open_table(spark, location, "factcheck_responses"))
