"""Streaming ingestion jobs for the request archive, external results, and bulk files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsvet.functions.times import utc_day
from newsvet.operators.bulk import (
    load_documents,
    pair_lines,
    parse_pairs,
    rejected_pairs,
)
from newsvet.operators.requests import decode_requests
from newsvet.operators.results import decode_results
from newsvet.parallel import run_concurrently
from newsvet.scratch import materialize
from newsvet.sources.batch_table import Batch, BatchTable
from newsvet.sources.channels import MESSAGE_SCHEMA, Channel, Source
from newsvet.sources.files import BulkFolder
from newsvet.sources.stores import (
    RatingsStore,
    append_loaded_topics,
    open_quarantine_table,
)
from newsvet.sources.tables import RATINGS_INDEX, TOPICS_INDEX
from newsvet.streaming.runner import (
    StreamOptions,
    read_stream,
    start_foreach_batch,
    whole,
)


def request_archive_table(spark: SparkSession, path: str) -> BatchTable:
    return BatchTable(
        spark,
        path,
        f"doc_id string, {MESSAGE_SCHEMA}, day date, title string, content string",
    )


def start_archive_job(
    requests: Source, archive: BatchTable, options: StreamOptions
) -> StreamingQuery:
    """Archive all requests, including malformed ones, with their raw payloads before broker retention expires."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        archive.append(batch_df.withColumn("doc_id", batch.row_id()), batch)

    decoded = decode_requests(read_stream(requests, options)).withColumn(
        "day", utc_day("sent_at")
    )
    return start_foreach_batch("archive", decoded, process_batch, options)


def start_forwarding(
    source: Source, requests: Channel, options: StreamOptions
) -> StreamingQuery:
    """Forward another producer's messages to a channel unchanged, in order and exactly once."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        # Range-partition the raw rows so the channel can sort them without decoding twice or staging a copy.
        keyed = decode_requests(batch_df.repartitionByRange("seq")).withColumn(
            "key", F.col("title").cast("binary")
        )
        requests.publish(keyed.select("seq", "sent_at", "key", "value"), batch)

    return start_foreach_batch(
        "forwarding", read_stream(source, options), process_batch, options
    )


def start_relay_job(
    results: Source, store: RatingsStore, rejects_path: str, options: StreamOptions
) -> StreamingQuery:
    """Insert each external result into the ratings store under a new id, so no document is overwritten."""
    quarantine = open_quarantine_table(results.spark, rejects_path)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        malformed = batch_df.where(F.isnull("doc")).withColumns(
            {"job": F.lit("relay"), "reason": F.lit("malformed")}
        )
        documents = batch_df.where(F.isnotnull("doc")).withColumns(
            {"doc_id": batch.row_id(), "version": F.lit(1)}
        )
        run_concurrently(
            lambda: quarantine.append(malformed, batch),
            lambda: store.upsert(documents, batch),
        )

    decoded = decode_results(read_stream(results, options))
    rejected_payload = F.when(F.isnull("doc"), F.col("value"))
    return start_foreach_batch(
        "relay",
        decoded.withColumn("value", rejected_payload),
        process_batch,
        options,
        whole,
    )


def bulk_quarantine_table(spark: SparkSession, path: str) -> BatchTable:
    schema = "file_id bigint, pair_no int, line_no int, reason string, action_line string, document_line string"
    return BatchTable(spark, path, schema)


def start_bulk_merge_job(
    files: Source,
    store: RatingsStore,
    rejects_path: str,
    options: StreamOptions,
    topics: BatchTable | None = None,
) -> StreamingQuery:
    """Upsert rating documents from incoming bulk files, and append topic articles to ``topics`` if given.

    ``files`` is a ``BulkFolder`` or a source of ``file_id`` and ``body`` rows. The highest file id takes precedence.
    """
    quarantine = bulk_quarantine_table(files.spark, rejects_path)

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        lines = (
            files.pairs(batch_df, batch)
            if isinstance(files, BulkFolder)
            else pair_lines(batch_df)
        )
        pairs = materialize(parse_pairs(lines))

        def load_index_documents(index_name: str) -> DataFrame:
            documents = load_documents(pairs.where(F.col("index_name") == index_name))
            return documents.withColumnsRenamed({"file_id": "seq", "pair_no": "part"})

        run_concurrently(
            lambda: quarantine.append(rejected_pairs(pairs), batch),
            lambda: store.upsert(load_index_documents(RATINGS_INDEX), batch),
            lambda: topics
            and append_loaded_topics(topics, load_index_documents(TOPICS_INDEX), batch),
        )

    return start_foreach_batch(
        "bulk merge", read_stream(files, options), process_batch, options
    )
