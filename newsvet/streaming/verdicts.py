"""Assign a verdict to each incoming request from its fact checks, falling back to the classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from newsvet.operators.classifier import StoryClassifier, assign_verdicts
from newsvet.operators.factchecks import FactCheckSource
from newsvet.operators.ratings import fetch_ratings, attach_ratings
from newsvet.operators.requests import (
    decode_requests,
    distinct_titles,
    filter_valid_titles,
)
from newsvet.sources.batch_table import Batch, BatchTable
from newsvet.sources.channels import Source
from newsvet.streaming.runner import (
    StreamOptions,
    read_stream,
    start_foreach_batch,
    whole,
)


def verdict_table(spark: SparkSession, path: str) -> BatchTable:
    schema = "seq bigint, checked_verdict string, n_known int, probability double, basis string, verdict string"
    return BatchTable(spark, path, schema)


def start_verdict_job(
    requests: Source,
    checker: FactCheckSource,
    classifier: StoryClassifier,
    verdicts: BatchTable,
    options: StreamOptions,
) -> StreamingQuery:
    """Append a verdict for each request with a title. The classifier is never refitted in the stream."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if verdicts.holds(batch):
            return
        scored_df = classifier.score(batch_df)
        verdicts.append(
            assign_verdicts(
                attach_ratings(
                    scored_df, fetch_ratings(distinct_titles(batch_df), checker)
                )
            ),
            batch,
        )

    valid_df = filter_valid_titles(
        decode_requests(read_stream(requests, options))
    ).select("seq", "title", "content")
    return start_foreach_batch("verdicts", valid_df, process_batch, options, whole)
