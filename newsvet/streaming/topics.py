"""The topic job: preprocess each request's text, score its topics and append it to the topics store."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsvet.operators.requests import decode_requests, filter_valid_content
from newsvet.operators.text import TextPreparation
from newsvet.operators.topics import TopicModel, TopicSettings, topic_records
from newsvet.scratch import materialize
from newsvet.sources.batch_table import Batch, BatchTable
from newsvet.sources.channels import Source
from newsvet.streaming.runner import (
    StreamOptions,
    read_stream,
    start_foreach_batch,
    whole,
)

log = logging.getLogger(__name__)


def start_topic_job(
    requests: Source,
    text_preparation: TextPreparation,
    store: BatchTable,
    options: StreamOptions,
    *,
    model: TopicModel | None = None,
    settings: TopicSettings = TopicSettings(),
) -> StreamingQuery:
    """Append every request with content to ``store``, with its bigrams and topic distribution.

    If ``model`` is omitted, a new vocabulary and model are fitted per batch, so topic ids are not
    comparable across batches. The query progress reports each batch's row count as the ``articles`` metric.
    """

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        if store.holds(batch):
            return
        log.info("topics: batch %d has %d articles", batch.number, batch_df.count())
        corpus = (
            text_preparation.corpus(batch_df)
            if model
            else materialize(text_preparation.corpus(batch_df))
        )
        records = topic_records(
            batch_df, corpus, model or TopicModel.fit(corpus, settings)
        )
        store.append(records.withColumn("doc_id", batch.row_id()), batch)

    articles = filter_valid_content(
        decode_requests(read_stream(requests, options))
    ).select("seq", "title", "content")
    return start_foreach_batch(
        "topics",
        articles.observe("articles", F.count("*").alias("n")),
        process_batch,
        options,
        whole,
    )
