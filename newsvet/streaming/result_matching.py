"""Match requests to external results sent before the report page timed out."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsvet.operators.partitioning import skew_join
from newsvet.operators.requests import decode_requests, filter_valid_titles
from newsvet.operators.results import match_first_results
from newsvet.sources.batch_table import Batch, BatchTable
from newsvet.sources.channels import Source
from newsvet.streaming.runner import StreamOptions, read_stream, start_foreach_batch

RESULT_TIMEOUT = timedelta(seconds=5)


class ResultMatcher:
    """Matches two streams on title and event time, allowing arbitrarily late data on either side.

    A stream-stream join would need a watermark, which drops late rows, and would pair all requests
    and results for a hot title key in a single task. Instead, events are persisted, and each batch is
    matched against itself and the stored events close to it in event time.
    """

    def __init__(
        self, spark: SparkSession, path: str, timeout: timedelta = RESULT_TIMEOUT
    ):
        self._wait = timeout // timedelta(microseconds=1)
        self._events = BatchTable(
            spark,
            f"{path}/events",
            "title string, at bigint, is_request boolean, seq bigint",
        )
        self._offers = BatchTable(
            spark, f"{path}/offers", "seq bigint, result_seq bigint, wait_micros bigint"
        )

    def read(self) -> DataFrame:
        """Return every request so far with its first result within the timeout, or nulls if unmatched."""
        earliest = (
            self._offers.read()
            .groupBy("seq")
            .agg(F.min(F.struct("wait_micros", "result_seq")).alias("first"))
        )
        joined = self._events.read().where("is_request").join(earliest, "seq", "left")
        return joined.select("seq", "title", "first.result_seq", "first.wait_micros")

    def start(
        self, requests: Source, results: Source, options: StreamOptions
    ) -> StreamingQuery:
        def read_events(source: Source, name: str) -> DataFrame:
            valid_messages = filter_valid_titles(
                decode_requests(read_stream(source, options, name))
            )
            is_request = F.lit(name == "requests").alias("is_request")
            return valid_messages.select(
                "title", F.unix_micros("sent_at").alias("at"), is_request, "seq"
            )

        def process_batch(batch_df: DataFrame, batch: Batch) -> None:
            self._events.append(batch_df, batch)
            if not self._offers.holds(batch):
                new_events = self._events.read_batch(batch)
                candidates = new_events.unionByName(
                    self._counterparts(new_events, batch)
                ).select(*batch_df.columns)
                self._offers.append(match_first_results(candidates, self._wait), batch)

        events = read_events(requests, "requests").unionByName(
            read_events(results, "results")
        )
        return start_foreach_batch("result matching", events, process_batch, options)

    def _counterparts(self, new_events: DataFrame, batch: Batch) -> DataFrame:
        """Return stored results sent shortly after a new request, and requests sent shortly before a new result."""
        min_ts, max_ts = new_events.agg(F.min("at"), F.max("at")).first()
        stored = self._events.read(without=batch).where(
            F.col("at").between(min_ts - self._wait, max_ts + self._wait)
        )
        bucket_width = max(self._wait, 1)
        bucket = F.col("at") - F.pmod("at", F.lit(bucket_width))
        adjacent_bucket = bucket + F.when(F.col("is_request"), bucket_width).otherwise(
            -bucket_width
        )
        join_keys = (
            new_events.withColumn("slot", F.explode(F.array(bucket, adjacent_bucket)))
            .select(
                F.struct(
                    "title", (~F.col("is_request")).alias("is_request"), "slot"
                ).alias("place")
            )
            .distinct()
        )
        keyed_events = stored.withColumn(
            "place", F.struct("title", "is_request", bucket.alias("slot"))
        )
        return skew_join(keyed_events, join_keys, "place", "left_semi").drop("place")
