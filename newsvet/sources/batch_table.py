"""An append-only Parquet table with exactly-once batch writes."""

from __future__ import annotations

import json
import time
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from newsvet.locations import Location, NumberedFolders, get_input_size_bytes
from newsvet.sources.outputs import VersionedOutput, read_folders

# Tiered merging: this many directories are merged into one at each level, unless they exceed the size limit.
_MERGED_AT_ONCE = 32
_MAX_MERGED_BYTES = 8 * 1024**3

_FOLLOWED = "followed"


def new_feed() -> str:
    """Generate a feed ID for one writer's sequence of batches. IDs sort by creation time."""
    return f"{time.time_ns() // 1_000:014x}{uuid.uuid4().hex[:8]}"


@dataclass(frozen=True)
class Batch:
    """A batch identifier. Batch numbers increase within a feed and reset with each new checkpoint."""

    feed: str
    number: int = 0

    @classmethod
    def single(cls) -> Batch:
        """Create the identifier for the only batch of a non-streaming job."""
        return cls(new_feed())

    def __str__(self) -> str:
        return f"{self.feed}.{self.number}"

    def row_id(self, seq: str = "seq") -> Column:
        """Build a row ID that is unique across feeds and stable when a message is replayed."""
        return F.concat_ws("-", F.lit(self.feed), seq)

    def wrote_row(self) -> Column:
        return (F.col("feed") == self.feed) & (F.col("batch_id") == self.number)


class _CommitState(NamedTuple):
    """The count of committed batches, plus the number and position of each feed's latest batch."""

    end: int
    feeds: dict[str, list[int]]

    def last_of(self, feed: str) -> list[int]:
        return self.feeds.get(feed, [-1, 0])

    def holds(self, batch: Batch) -> bool:
        return batch.number <= self.last_of(batch.feed)[0]


class BatchTable:
    """A table with one atomically committed directory per batch. Adds ``feed`` and ``batch_id`` columns.

    A batch's *position* is its 1-based index in commit order. The latest directory holds the table
    metadata, and ranges of small directories are merged as they complete, so appending to and opening
    the table do not slow down as it grows. Any number of jobs may append concurrently.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, merge: bool = True):
        self._spark = spark
        self._batches = NumberedFolders(Location(spark, path), "batch-")
        self._merged = self._batches.parent / "_merged"
        self._compacted = VersionedOutput(spark, f"{path}/_compacted")
        self._columns = schema
        self._schema = StructType.fromDDL(f"{schema}, feed string, batch_id bigint")
        self._merges = merge

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> BatchTable:
        """Open an existing table using the schema of its latest batch."""
        batches = NumberedFolders(Location(spark, path), "batch-")
        if not batches.last():
            raise FileNotFoundError(f"No batch has been stored in {path}.")
        return cls(
            spark,
            path,
            json.loads((batches[batches.last()] / "_table.json").read_text())[
                "columns"
            ],
        )

    def end(self) -> int:
        """Return the position of the latest batch, or 0 if none has been committed."""
        return self._batches.last()

    def feeds(self) -> list[str]:
        """Return the IDs of the feeds that have written to the table, ordered by first commit."""
        return list(self._head().feeds)

    def holds(self, batch: Batch) -> bool:
        return self._head().holds(batch)

    def append(self, df: DataFrame, batch: Batch) -> None:
        """Append the batch idempotently. A failed write leaves no partial data."""
        state = self._head()
        if state.holds(batch):
            return
        with self._batches.parent.draft() as staging_dir:
            self._write(df, batch, staging_dir)
            while not state.holds(batch) and not self._commit(
                staging_dir, batch, state
            ):
                state = self._head()

    def append_next(self, build_df: Callable[[int], DataFrame], batch: Batch) -> None:
        """Like ``append``, for rows that depend on the table's ``end``. Rebuilds them on a commit conflict."""
        while not (state := self._head()).holds(batch):
            self._try_append(build_df(state.end), batch, state)

    def follow(self, through: int, build_df: Callable[[int, int], DataFrame]) -> None:
        """Incrementally append ``build_df(after, through)`` for an upstream table's unprocessed batches."""
        batch = Batch(_FOLLOWED, through)
        while through and not (state := self._head()).holds(batch):
            self._try_append(
                build_df(max(0, state.last_of(_FOLLOWED)[0]), through), batch, state
            )

    def followed(self) -> int:
        """Return the last upstream position processed by ``follow``, which is also its latest ``batch_id``."""
        return max(0, self._head().last_of(_FOLLOWED)[0])

    def read(self, without: Batch | None = None) -> DataFrame:
        """Read all rows. A batch that also writes here passes itself as ``without`` to keep replays consistent."""
        df = self.read_between(0, self.end())
        return df.where(~without.wrote_row()) if without else df

    def read_between(self, after: int, through: int) -> DataFrame:
        """Read the batches with positions in the range ``(after, through]``."""
        snapshot = None if after else self._compacted.current()
        if (
            snapshot
            and (snapshot_end := int((snapshot / "_covered").read_text())) <= through
        ):
            return read_folders(
                self._spark,
                [snapshot.path, *self._folders(snapshot_end, through)],
                self._schema,
            )
        return read_folders(
            self._spark, list(self._folders(after, through)), self._schema
        )

    def read_batch(self, batch: Batch) -> DataFrame:
        last_number, position = self._head().last_of(batch.feed)
        if last_number != batch.number:
            return self.read().where(batch.wrote_row())
        return read_folders(self._spark, [self._batches[position].path], self._schema)

    def compact(
        self, reduce_fn: Callable[[DataFrame], DataFrame] | None = None
    ) -> None:
        """Compact all committed batches into one snapshot, optionally shrinking it with ``reduce_fn``."""
        end = self.end()
        df = self.read_between(0, end)
        with self._compacted.replace() as staging_dir:
            (reduce_fn(df) if reduce_fn else df).to(self._schema).write.parquet(
                staging_dir.path
            )
            (staging_dir / "_covered").write_text(str(end))

    def _head(self) -> _CommitState:
        end = self.end()
        return _CommitState(
            end,
            (
                json.loads((self._batches[end] / "_table.json").read_text())["feeds"]
                if end
                else {}
            ),
        )

    def _write(self, df: DataFrame, batch: Batch, staging_dir: Location) -> None:
        tagged_df = df.withColumns(
            {"feed": F.lit(batch.feed), "batch_id": F.lit(batch.number)}
        )
        tagged_df.to(self._schema).write.parquet(staging_dir.path)

    def _try_append(self, df: DataFrame, batch: Batch, state: _CommitState) -> None:
        with self._batches.parent.draft() as staging_dir:
            self._write(df, batch, staging_dir)
            self._commit(staging_dir, batch, state)

    def _commit(self, staging_dir: Location, batch: Batch, state: _CommitState) -> bool:
        position = state.end + 1
        metadata = {
            "columns": self._columns,
            "feeds": {**state.feeds, batch.feed: [batch.number, position]},
        }
        (staging_dir / "_table.json").write_text(json.dumps(metadata), overwrite=True)
        committed = self._batches.commit(staging_dir, position)
        if committed and self._merges and position % _MERGED_AT_ONCE == 0:
            self._merge(position - max(_run_lengths(0, position)), position)
        return committed

    def _merge(self, after: int, through: int) -> None:
        df = read_folders(
            self._spark, list(self._folders(after, through)), self._schema
        )
        if get_input_size_bytes(df) <= _MAX_MERGED_BYTES:
            with self._merged.committed_child(f"{after + 1}-{through}") as staging_dir:
                df.hint("rebalance").write.parquet(staging_dir.path)

    def _folders(self, after: int, through: int) -> Iterator[str]:
        """Yield the fewest directory paths that cover the batches in ``(after, through]``."""
        while through > after:
            merged_dirs = {
                n: self._merged / f"{through - n + 1}-{through}"
                for n in _run_lengths(after, through)
            }
            num_batches = max(
                (n for n, directory in merged_dirs.items() if directory.exists()),
                default=1,
            )
            yield merged_dirs.get(num_batches, self._batches[through]).path
            through -= num_batches


def _run_lengths(after: int, through: int) -> Iterator[int]:
    """Yield the sizes of the batch ranges that end at ``through`` and may have been merged."""
    num_batches = _MERGED_AT_ONCE
    while through % num_batches == 0 and through - num_batches >= after:
        yield num_batches
        num_batches *= _MERGED_AT_ONCE
