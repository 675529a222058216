"""The rating job: look up each requested headline and upsert it into the ratings store, keyed by title."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsvet.functions.text import is_non_empty
from newsvet.operators.factchecks import FactCheckSource
from newsvet.operators.ordering import latest_by_key
from newsvet.operators.ratings import fetch_ratings, attach_ratings
from newsvet.operators.requests import (
    decode_requests,
    get_rejected_requests,
    filter_valid_titles,
)
from newsvet.parallel import run_concurrently
from newsvet.sources.batch_table import Batch
from newsvet.sources.channels import Source
from newsvet.sources.factcheck import RatingCache
from newsvet.sources.stores import RatingsStore, open_quarantine_table
from newsvet.streaming.dashboard import RatingSharePanel
from newsvet.streaming.runner import StreamOptions, read_stream, start_foreach_batch


def rate_documents(
    documents: DataFrame,
    checker: FactCheckSource,
    batch: Batch,
    cache: RatingCache | None = None,
) -> DataFrame:
    """Attach ratings to materialized documents with distinct titles, looking up each title at most once."""
    ratings = (
        cache.ratings(documents, checker, batch)
        if cache
        else fetch_ratings(documents, checker)
    )
    return attach_ratings(documents, ratings)


def _deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Keep the latest request per headline. Rejected requests are not merged and retain their raw payloads."""
    invalid = ~is_non_empty("title")
    flagged = requests.withColumns(
        {
            "refusal": F.when(invalid, F.col("seq")),
            "value": F.when(invalid, F.col("value")),
        }
    )
    return latest_by_key(
        flagged,
        ["title", "refusal"],
        ["seq"],
        version=F.count("*"),
        first_seq=F.min("seq"),
    )


def start_rating_job(
    requests: Source,
    checker: FactCheckSource,
    store: RatingsStore,
    rejects_path: str,
    options: StreamOptions,
    *,
    cache: RatingCache | None = None,
    panel: RatingSharePanel | None = None,
) -> StreamingQuery:
    """Rate requests that have a title and upsert them into ``store``. Quarantine the rest.

    If given, ``cache`` avoids repeat lookups across batches, and ``panel`` is kept in sync with all store writes.
    """
    quarantine = open_quarantine_table(requests.spark, rejects_path)
    if panel:
        panel.catch_up(store)
        options = options.then(lambda: panel.catch_up(store))

    def upsert_documents(batch_df: DataFrame, batch: Batch) -> None:
        if store.holds(batch):
            return
        documents = rate_documents(
            filter_valid_titles(batch_df).withColumn("doc_id", F.col("title")),
            checker,
            batch,
            cache,
        )
        store.upsert(documents, batch)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        run_concurrently(
            lambda: quarantine.append(
                get_rejected_requests(batch_df, ["ratings"]), batch
            ),
            lambda: upsert_documents(batch_df, batch),
        )

    return start_foreach_batch(
        "ratings",
        decode_requests(read_stream(requests, options)),
        process_batch,
        options,
        _deduplicate_requests,
    )
