"""Versioned outputs that each rerun replaces atomically."""

from __future__ import annotations

import json
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from newsvet.locations import Location, NumberedFolders
from newsvet.scratch import scratch_scope

_PREFIX = "version-"


def read_folders(
    spark: SparkSession, paths: Sequence[str], schema: StructType | str
) -> DataFrame:
    """Recursively read the Parquet files under ``paths``, or return an empty DataFrame if there are no paths."""
    if not paths:
        return spark.createDataFrame([], schema).limit(0)
    return spark.read.schema(schema).parquet(*paths, recursiveFileLookup=True)


class VersionedOutput:
    """A directory of numbered versions, where the highest version is the current output.

    Each run writes to a hidden staging directory and commits it with a single rename. Readers never
    see partial output, a failed run leaves the previous version intact, and a run can read the output
    that it replaces. This class never deletes superseded versions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._versions = NumberedFolders(Location(spark, path), _PREFIX)

    def current(self) -> Location | None:
        version = self._versions.last()
        return self._versions[version] if version else None

    @contextmanager
    def replace(self) -> Iterator[Location]:
        """Yield a staging directory and commit it as the next version if the block succeeds.

        Scratch tables created inside the block are deleted on exit.
        """
        next_version = self._versions.last() + 1
        with scratch_scope(self._spark), self._versions.parent.draft() as staging_dir:
            yield staging_dir
            if not self._versions.commit(staging_dir, next_version):
                raise FileExistsError(
                    f"Another run has written {self._versions[next_version].path} meanwhile."
                )

    def path(self, part: str) -> str:
        """Return the path of the named part in the current version."""
        version_dir = self.current()
        if version_dir is None:
            raise FileNotFoundError(
                f"No run has finished in {self._versions.parent.path}."
            )
        return f"{version_dir.path}/{part}"

    def read(self, part: str) -> DataFrame:
        return self._spark.read.parquet(self.path(part))


class RunningTable:
    """A small table that a stream rewrites after every micro-batch, such as a dashboard panel's counts."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._versions = NumberedFolders(Location(spark, path), _PREFIX)
        self._schema = StructType.fromDDL(schema)
        self._turn = threading.Lock()

    def read(self) -> DataFrame:
        return self._read(self._versions.last())

    def update(
        self, marker: object, update_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Commit ``update_fn(table)`` with an idempotency ``marker``. Repeating the latest marker is a no-op."""
        while self._stamp(version := self._versions.last()) != str(marker):
            self._try_replace(version, str(marker), update_fn)

    def follow(
        self,
        end_getters: Sequence[Callable[[], int]],
        update_fn: Callable[..., DataFrame],
    ) -> None:
        """Incrementally update the table to the end positions of the upstream logs that it aggregates.

        ``update_fn`` receives the table and, for each log, the unprocessed range as ``(after, through)``.
        """
        # The lock only avoids redundant work. Across processes, a writer retries on a commit conflict.
        with self._turn:
            while True:
                version = self._versions.last()
                after, through = self._stamp(version) or [0] * len(end_getters), [
                    get_end() for get_end in end_getters
                ]
                if after == through or self._try_replace(
                    version, through, update_fn, *zip(after, through)
                ):
                    return

    def _read(self, version: int) -> DataFrame:
        return read_folders(
            self._spark, [self._versions[version].path] if version else [], self._schema
        )

    def _stamp(self, version: int) -> str | list[int] | None:
        return (
            json.loads((self._versions[version] / "_stamp").read_text())
            if version
            else None
        )

    def _try_replace(
        self,
        version: int,
        marker: str | list[int],
        update_fn: Callable[..., DataFrame],
        *args,
    ) -> bool:
        with scratch_scope(self._spark), self._versions.parent.draft() as staging_dir:
            update_fn(self._read(version), *args).to(self._schema).write.parquet(
                staging_dir.path
            )
            (staging_dir / "_stamp").write_text(json.dumps(marker))
            return self._versions.commit(staging_dir, version + 1)
