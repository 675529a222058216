"""Shared helpers for streaming jobs: checkpointing, batch identifiers, and skipping empty batches."""

from __future__ import annotations

import json
import logging
from collections.abc import Callable
from contextlib import suppress
from dataclasses import dataclass, replace
from typing import TypeVar

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from newsvet.locations import Location
from newsvet.scratch import materialize, scratch_scope
from newsvet.sources.batch_table import Batch, new_feed
from newsvet.sources.channels import EARLIEST, Position, Source

log = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, Batch], None]
_Value = TypeVar("_Value")


@dataclass(frozen=True)
class StreamOptions:
    progress: str
    """Per-job progress directory on shared storage. Restarting with the same directory resumes the job."""
    start: Position = EARLIEST
    """Starting position for the first run. Later runs resume from saved progress."""
    interval: str | None = None
    """Processing-time trigger interval. If None, the job stops once all available data is processed."""
    console: bool = False
    """Print the first rows of every batch."""
    after_batch: tuple[Callable[[], None], ...] = ()
    """Callbacks to run after a batch is stored, such as refreshing a panel. They run again on replay."""

    def then(self, *callbacks: Callable[[], None]) -> StreamOptions:
        return replace(self, after_batch=(*self.after_batch, *callbacks))


def _load_or_initialize(
    spark: SparkSession, options: StreamOptions, name: str, decide: Callable[[], _Value]
) -> _Value:
    """Load a value from the progress directory, initializing it with ``decide`` on the first run."""
    progress_dir = Location(spark, options.progress)
    if not (progress_dir / name).exists():
        with progress_dir.committed_child(name) as staging_dir:
            (staging_dir / "value.json").write_text(json.dumps(decide()))
    return json.loads((progress_dir / name / "value.json").read_text())


def read_stream(
    source: Source, options: StreamOptions, name: str = "source"
) -> DataFrame:
    """Stream the source from the job's original starting position. ``name`` must be unique within the job."""
    return source.stream(
        _load_or_initialize(
            source.spark,
            options,
            f"{name}-start",
            lambda: source.fix_position(options.start),
        )
    )


def whole(rows: DataFrame) -> DataFrame:
    """Stage a batch unchanged."""
    return rows


def start_foreach_batch(
    job: str,
    stream: DataFrame,
    handler: BatchHandler,
    options: StreamOptions,
    stage: Callable[[DataFrame], DataFrame] | None = None,
) -> StreamingQuery:
    """Call ``handler`` on every non-empty micro-batch. If it raises, the batch is not committed.

    After a crash, the last batch is replayed with the same identifier. If the handler reads its input
    more than once, pass a ``stage`` transform: its output is materialized in a scratch table and
    passed to the handler, so the source is read and decoded only once.
    """
    spark = stream.sparkSession
    feed = _load_or_initialize(spark, options, "feed", new_feed)

    def run_batch(rows: DataFrame, batch_id: int) -> None:
        with scratch_scope(spark):
            if options.console:
                rows = materialize(rows)
                rows.show()
            if stage:
                rows = materialize(stage(rows))
            if rows.isEmpty():
                log.info("%s: batch %d is empty", job, batch_id)
                return
            handler(rows, Batch(feed, batch_id))
            for callback in options.after_batch:
                callback()
            log.info("%s: batch %d is stored", job, batch_id)

    trigger = (
        {"processingTime": options.interval}
        if options.interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(run_batch).trigger(**trigger)
    return writer.option("checkpointLocation", f"{options.progress}/checkpoint").start()


def await_all(*queries: StreamingQuery) -> None:
    """Wait for all queries to terminate, then raise the first failure. A failed query does not stop the others."""
    try:
        for query in queries:
            with suppress(StreamingQueryException):
                query.awaitTermination()
    finally:
        for query in queries:
            query.stop()
    for query in queries:
        if failure := query.exception():
            raise failure
