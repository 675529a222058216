"""Fact-check sources backed by a table of recorded responses or by the remote claim search API."""

from __future__ import annotations

import os
import urllib.request
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from urllib.error import HTTPError
from urllib.parse import urlencode

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsvet.functions.ratings import HTTP_OK
from newsvet.operators.factchecks import FactCheckSource, get_latest_replies
from newsvet.operators.ratings import fetch_ratings
from newsvet.scratch import materialize
from newsvet.sources.batch_table import Batch, BatchTable

TIMEOUT_SECONDS = 10

ENDPOINT_VARIABLE = "FACTCHECK_ENDPOINT"
# An API key passed on the command line would be exposed in process lists and Spark logs.
API_KEY_VARIABLE = "FACTCHECK_API_KEY"

# Looks up one headline and returns the HTTP status and response body, or raises.
ClaimSearch = Callable[[str], tuple[int, str]]


def create_replay_source(responses: DataFrame) -> FactCheckSource:
    """Create a source that returns the latest recorded response for each headline."""

    def lookup_responses(headlines: DataFrame) -> DataFrame:
        return get_latest_replies(responses.join(headlines, "title", "left_semi"))

    return lookup_responses


def claim_search(
    endpoint: str,
    api_key: str,
    timeout: float = TIMEOUT_SECONDS,
    open_url: Callable = urllib.request.urlopen,
) -> ClaimSearch:
    """Create a claim search client that calls ``GET <endpoint>?query=<headline>&key=<api_key>``."""

    def search(title: str) -> tuple[int, str]:
        try:
            response = open_url(
                f"{endpoint}?{urlencode({'query': title, 'key': api_key})}",
                timeout=timeout,
            )
        except HTTPError as http_error:
            response = http_error
        with response:
            return response.status, response.read().decode(errors="replace")

    return search


def claim_search_from_env() -> ClaimSearch:
    """Create a client from environment variables. If no endpoint is set, every call raises ``NoEndpoint``."""
    if endpoint := os.environ.get(ENDPOINT_VARIABLE):
        return claim_search(endpoint, os.environ.get(API_KEY_VARIABLE, ""))

    # Defined locally so that it is pickled by value with the task, like the function that raises it.
    class NoEndpoint(ConnectionError):
        pass

    def search(title: str) -> tuple[int, str]:
        raise NoEndpoint

    return search


def fetch_replies(
    headlines: DataFrame,
    ask: ClaimSearch,
    *,
    tasks: int | None = None,
    threads: int = 8,
    first_id: int = 0,
) -> DataFrame:
    """Look up distinct headlines from the executors, with at most ``tasks * threads`` concurrent requests.

    ``tasks`` defaults to one per core; lower it if the service's quota requires.

    A request that raises produces a null status and the exception type in ``error``. The exception
    message is dropped because it may contain the API key. Responses are materialized before they are
    returned, so that neither downstream actions nor executor loss repeat a completed task's requests.
    """
    schema = "fetched_at timestamp, title string, status int, body string, error string"
    arrow_types = (
        pa.timestamp("us", "UTC"),
        pa.string(),
        pa.int32(),
        pa.string(),
        pa.string(),
    )

    def fetch_one(title: str) -> tuple:
        try:
            result = (*ask(title), None)
        except Exception as exc:
            result = (None, None, type(exc).__name__)
        return datetime.now(UTC), title, *result

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = [field.split()[0] for field in schema.split(", ")]
        with ThreadPoolExecutor(threads) as pool:
            for batch in batches:
                columns = zip(*pool.map(fetch_one, batch["title"].to_pylist()))
                yield pa.record_batch(
                    [
                        pa.array(values, dtype)
                        for values, dtype in zip(columns, arrow_types)
                    ],
                    names,
                )

    tasks = tasks or headlines.sparkSession.sparkContext.defaultParallelism
    responses = (
        headlines.select("title")
        .repartition(tasks, "title")
        .mapInArrow(fetch_partition, schema)
    )
    return materialize(
        responses.select(
            (F.monotonically_increasing_id() + first_id).alias("response_id"), "*"
        )
    )


def create_remote_source(
    ask: ClaimSearch, *, tasks: int | None = None, threads: int = 8
) -> FactCheckSource:
    """Create a source that calls the remote service for every input headline."""

    def fetch_responses(headlines: DataFrame) -> DataFrame:
        responses = fetch_replies(headlines, ask, tasks=tasks, threads=threads)
        return responses.select("title", "response_id", "status", "body")

    return fetch_responses


class RatingCache:
    """A rating cache that persists across batches and restarts, so that each headline is looked up once.

    Only successful responses are cached, so an outage cannot permanently rate a headline as "Unknown".
    """

    def __init__(self, spark: SparkSession, path: str):
        self._lookups = BatchTable(
            spark,
            f"{path}/lookups",
            "title string, status int, fake_news_rating string",
        )
        self._answers = BatchTable(
            spark, f"{path}/answers", "title string, fake_news_rating string"
        )

    def ratings(
        self, headlines: DataFrame, checker: FactCheckSource, batch: Batch
    ) -> DataFrame:
        """Return the available ratings for distinct headlines, fetching cache misses from ``checker``."""
        headlines = headlines.select("title")
        cache_hits = materialize(
            self._answers.read(without=batch).join(headlines, "title", "left_semi")
        )
        if not self._lookups.holds(batch):
            cache_misses = materialize(headlines.join(cache_hits, "title", "left_anti"))
            self._lookups.append(
                cache_misses.join(
                    fetch_ratings(cache_misses, checker), "title", "left"
                ),
                batch,
            )
        self._answers.append(
            self._lookups.read_batch(batch).where(F.col("status") == HTTP_OK), batch
        )
        return cache_hits.unionByName(self._answers.read_batch(batch))

    def usage(self) -> DataFrame:
        """Return a ``cached`` flag and the number of ``lookups`` for each headline."""
        lookups = (
            self._lookups.read().groupBy("title").agg(F.count("*").alias("lookups"))
        )
        cached = self._answers.read().select("title", F.lit(True).alias("cached"))
        return lookups.join(cached, "title", "left").select(
            "title", F.isnotnull("cached").alias("cached"), "lookups"
        )
