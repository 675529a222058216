"""Streaming jobs that process headline submissions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsvet.operators.factchecks import FactCheckSource
from newsvet.operators.matching import ArticleMatcher
from newsvet.operators.partitioning import skew_join
from newsvet.operators.ratings import build_headline_documents
from newsvet.operators.requests import (
    distinct_titles,
    encode_requests,
    filter_valid_titles,
    filter_missing_titles,
)
from newsvet.operators.submissions import (
    as_requests,
    resolve_content,
    resolve_content_sequentially,
)
from newsvet.operators.title_index import TitleIndex
from newsvet.parallel import run_concurrently
from newsvet.scratch import materialize
from newsvet.sources.batch_table import Batch, BatchTable
from newsvet.sources.channels import Channel, Source
from newsvet.sources.stores import RatingsStore
from newsvet.sources.tables import SCHEMAS
from newsvet.streaming.rating import rate_documents
from newsvet.streaming.runner import (
    BatchHandler,
    StreamOptions,
    read_stream,
    start_foreach_batch,
)
from newsvet.streaming.store_index import StoreIndex


def rejected_submissions_table(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(spark, path, f"{SCHEMAS['submissions']}, reason string")


def served_submissions_table(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(
        spark,
        path,
        f"{SCHEMAS['submissions']}, content string, origin string, borrowed_from bigint",
    )


def _start_serving(
    job_name: str,
    submissions: Source,
    handler: BatchHandler,
    rejects_path: str,
    options: StreamOptions,
) -> StreamingQuery:
    """Deduplicate submissions across batches, pass those with a title to ``handler`` and reject the rest.

    Duplicates can arrive arbitrarily late, so streaming state could never be evicted. Seen ids are
    stored in a table instead. Ids increase over time, so each batch can prune nearly all its row groups.
    """
    seen_table = BatchTable(
        submissions.spark, f"{options.progress}/seen", SCHEMAS["submissions"]
    )
    rejects_table = rejected_submissions_table(submissions.spark, rejects_path)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        min_id, max_id = batch_df.agg(
            F.min("submission_id"), F.max("submission_id")
        ).first()
        seen_df = seen_table.read().where(
            F.col("submission_id").between(min_id, max_id)
        )
        seen_table.append(
            skew_join(batch_df, seen_df, "submission_id", "left_anti").distinct(), batch
        )
        new_df = seen_table.read_batch(batch).select(*batch_df.columns)
        run_concurrently(
            lambda: rejects_table.append(filter_missing_titles(new_df), batch),
            lambda: handler(filter_valid_titles(new_df), batch),
        )

    return start_foreach_batch(
        job_name, read_stream(submissions, options), process_batch, options
    )


def start_submission_job(
    submissions: Source,
    articles: DataFrame,
    checker: FactCheckSource,
    requests: Channel,
    rejects_path: str,
    options: StreamOptions,
    index: TitleIndex | None = None,
) -> StreamingQuery:
    """Publish one request per submission with a title, resolving content from ``articles`` as of job start."""
    matcher = ArticleMatcher(articles, index)

    def publish_requests(batch_df: DataFrame, batch: Batch) -> None:
        resolved_df = resolve_content(
            batch_df, matcher.match(distinct_titles(batch_df)), checker
        )
        requests.publish(encode_requests(as_requests(resolved_df)), batch)

    return _start_serving(
        "submissions", submissions, publish_requests, rejects_path, options
    )


def start_live_loop(
    submissions: Source,
    store: RatingsStore,
    checker: FactCheckSource,
    served_table: BatchTable,
    rejects_path: str,
    options: StreamOptions,
    requests: Channel | None = None,
) -> StreamingQuery:
    """Resolve, rate and upsert submissions in one job, so each one sees the writes of earlier submissions.

    ``served_table`` records the content resolved for each submission. It is written before the store,
    so a replay upserts the same content even if other jobs have since modified the store. Requests are
    also published to ``requests``, if given, for the topic job and the archive; this job already rates them.
    """
    index = StoreIndex(submissions.spark, f"{options.progress}/index")

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if store.holds(batch):
            return
        if not served_table.holds(batch):
            index.catch_up(store)
            served_table.append(
                resolve_content_sequentially(
                    batch_df, index.searchable("first_write"), store.read, checker
                ),
                batch,
            )
        resolved_df = as_requests(
            served_table.read_batch(batch).drop("feed", "batch_id")
        )
        if requests:
            requests.publish(encode_requests(resolved_df), batch)
        store.upsert(
            rate_documents(
                materialize(build_headline_documents(resolved_df)), checker, batch
            ),
            batch,
        )

    return _start_serving(
        "live loop", submissions, process_batch, rejects_path, options
    )
