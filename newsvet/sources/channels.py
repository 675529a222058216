"""Message channels backed by a Kafka topic or by a Parquet directory that emulates one."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsvet.locations import Location
from newsvet.operators.ordering import with_position
from newsvet.operators.partitioning import repartition_small_input
from newsvet.sources.batch_table import Batch, BatchTable
from newsvet.sources.outputs import read_folders

MESSAGE_SCHEMA = "seq bigint, sent_at timestamp, value binary"

EARLIEST = "earliest"
LATEST = "latest"

# A job's starting position: ``EARLIEST``, ``LATEST``, or the first ``seq`` to read.
Position = str | int

# Per-core input limits for each micro-batch when processing a backlog.
_BATCH_BYTES_PER_CORE = 256 * 1024 * 1024
_BATCH_MESSAGES_PER_CORE = 2_000_000

# The library publishes to this subdirectory of a file channel. External producers write alongside it.
_PUBLISHED = "published"

_KAFKA_PARTITION_BITS = 16
_KAFKA_SCHEME = "kafka://"


class Source(Protocol):
    """An input source for a streaming job."""

    spark: SparkSession

    def fix_position(self, start: Position) -> Position:
        """Resolve ``start`` to a position that stays stable as new messages arrive."""

    def stream(self, start: Position = EARLIEST) -> DataFrame:
        """Return a streaming DataFrame that starts at a resolved position."""


class Channel(Source, Protocol):
    """A source that also supports publishing."""

    def publish(self, messages: DataFrame, batch: Batch) -> None:
        """Publish ``sent_at``, ``key`` and ``value`` in ``seq`` order, passing any other columns as metadata.

        The channel assigns each message a new ``seq``, greater than those of all earlier messages.
        """


def _next_position(messages: DataFrame) -> int:
    """Return the maximum ``seq`` plus one, or 0 if there are no messages."""
    return messages.selectExpr("coalesce(max(seq) + 1, 0)").first()[0]


@dataclass(frozen=True)
class FileChannel:
    """A channel backed by a Parquet file or append-only directory. The schema's first column is the position."""

    spark: SparkSession
    path: str
    schema: str = MESSAGE_SCHEMA
    files_per_batch: int | None = None

    def read(self) -> DataFrame:
        """Read the channel's current contents as a batch DataFrame."""
        return read_folders(
            self.spark,
            [self.path] if Location(self.spark, self.path).exists() else [],
            self.schema,
        )

    def fix_position(self, start: Position) -> Position:
        if start != LATEST:
            return start
        backlog = self.read()
        last_position = backlog.agg(F.max(backlog.columns[0])).first()[0]
        return EARLIEST if last_position is None else last_position + 1

    def stream(self, start: Position = EARLIEST) -> DataFrame:
        if self.files_per_batch:
            rate_limit = {"maxFilesPerTrigger": self.files_per_batch}
        else:
            rate_limit = {
                "maxBytesPerTrigger": _BATCH_BYTES_PER_CORE
                * self.spark.sparkContext.defaultParallelism
            }
        reader = self.spark.readStream.schema(self.schema).options(
            recursiveFileLookup=True, **rate_limit
        )
        df = reader.parquet(self._watched_path())
        return repartition_small_input(
            df if start == EARLIEST else df.where(F.col(df.columns[0]) >= int(start)),
            self.read(),
        )

    def _watched_path(self) -> str:
        """Return the path to stream from. A single file needs a glob, as file streams reject plain file paths."""
        location = Location(self.spark, self.path)
        if not location.exists():
            location.make_folder()
        parent_dir, _, name = location.path.rpartition("/")
        return (
            f"{parent_dir or '.'}/{{{name}}}" if location.is_file() else location.path
        )

    def publish(self, messages: DataFrame, batch: Batch) -> None:
        """Append the batch's messages atomically and exactly once, even if the batch is replayed."""
        schema_ddl = (
            messages.withColumn("seq", F.lit(0).cast("bigint"))
            .schema.toNullable()
            .toDDL()
        )
        published_table = BatchTable(
            self.spark, f"{self.path}/{_PUBLISHED}", schema_ddl, merge=False
        )

        def assign_seq(end: int) -> DataFrame:
            names = Location(self.spark, self.path).child_names()
            external_paths = [
                f"{self.path}/{name}"
                for name in names
                if name != _PUBLISHED and name[0] not in "._"
            ]
            next_seqs_desc = (
                _next_position(published_table.read_between(n - 1, n))
                for n in range(end, 0, -1)
            )
            next_published_seq = next(filter(None, next_seqs_desc), 0)
            next_external_seq = (
                _next_position(read_folders(self.spark, external_paths, "seq bigint"))
                if external_paths
                else 0
            )
            return with_position(
                messages, ["seq"], "seq", max(next_published_seq, next_external_seq)
            )

        published_table.append_next(assign_seq, batch)


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. ``seq`` is unique and increases per partition, and therefore per key."""
    seq = F.shiftleft("offset", _KAFKA_PARTITION_BITS) + F.col("partition")
    return records.select(
        seq.alias("seq"), F.col("timestamp").alias("sent_at"), "value"
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records, encoding all columns except ``key`` and ``value`` as headers."""
    headers = (
        F.struct(
            F.lit(name).alias("key"),
            F.col(name).cast("string").cast("binary").alias("value"),
        )
        for name in messages.columns
        if name not in ("key", "value")
    )
    return messages.select("key", "value", F.array(*headers).alias("headers"))


@dataclass(frozen=True)
class KafkaChannel:
    """A Kafka topic with at-least-once publishing. Requires Spark's ``spark-sql-kafka-0-10`` package."""

    spark: SparkSession
    servers: str
    topic: str
    options: Mapping[str, str] = field(default_factory=dict)

    def _options(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.servers, **self.options}

    def fix_position(self, start: Position) -> Position:
        """Validate that ``start`` is ``EARLIEST`` or ``LATEST``. Spark checkpoints the resolved offsets itself."""
        if start not in (EARLIEST, LATEST):
            raise ValueError(
                f"A Kafka topic starts at '{EARLIEST}' or '{LATEST}', not at {start!r}."
            )
        return start

    def stream(self, start: Position = EARLIEST) -> DataFrame:
        num_cores = self.spark.sparkContext.defaultParallelism
        reader = self.spark.readStream.format("kafka").options(
            subscribe=self.topic,
            startingOffsets=start,
            minPartitions=num_cores,
            maxOffsetsPerTrigger=_BATCH_MESSAGES_PER_CORE * num_cores,
        )
        return from_kafka_records(reader.options(**self._options()).load())

    def publish(self, messages: DataFrame, batch: Batch) -> None:
        sorted_df = messages.repartitionByRange("key").sortWithinPartitions("seq")
        to_kafka_records(sorted_df).write.format("kafka").options(
            topic=self.topic, **self._options()
        ).save()


def open_channel(spark: SparkSession, location: str) -> Channel:
    """Open a Kafka channel for ``kafka://<servers>/<topic>``, or a file channel for any other ``location``."""
    if not location.startswith(_KAFKA_SCHEME):
        return FileChannel(spark, location)
    servers, _, topic = location.removeprefix(_KAFKA_SCHEME).partition("/")
    if not servers or not topic:
        raise ValueError(
            f"Expected {_KAFKA_SCHEME}<servers>/<topic>, not {location!r}."
        )
    return KafkaChannel(spark, servers, topic)
