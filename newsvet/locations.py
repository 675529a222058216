"""Hadoop file system utilities for operations that the DataFrame API does not cover."""

from __future__ import annotations

import copy
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager, suppress

from py4j.protocol import Py4JJavaError
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def decoded_file_name(uri: str = "_metadata.file_path") -> Column:
    """Return the URL-decoded last segment of a URI, by default the row's source file name."""
    return F.expr(f"url_decode(replace(substring_index({uri}, '/', -1), '+', '%2B'))")


def list_input_file_names(df: DataFrame) -> DataFrame:
    """Return the ``name`` of each input file, including empty files. The listing stays in the JVM."""
    spark = df.sparkSession
    input_files = spark._jvm.scala.Predef.genericWrapArray(
        df._jdf.inputFiles()
    ).toList()
    uris = spark._jsparkSession.createDataset(
        input_files, spark._jvm.org.apache.spark.sql.Encoders.STRING()
    ).toDF()
    return DataFrame(uris, spark).select(decoded_file_name("value").alias("name"))


def get_input_size_bytes(df: DataFrame) -> int:
    """Return the input size of a file scan from plan statistics, without reading the files."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


class Location:
    """A file or directory path, resolved through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> Location:
        child = copy.copy(self)
        child.path, child._path = f"{self.path}/{name}", self._path.suffix(f"/{name}")
        return child

    @property
    def uri(self) -> str:
        """The fully qualified URI, including the scheme that ``path`` may omit."""
        return self._files.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def make_folder(self) -> Location:
        self._files.mkdirs(self._path)
        return self

    def child_names(self) -> list[str]:
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str, overwrite: bool = False) -> None:
        """Write a small text file. Fails if the file exists, unless ``overwrite`` is set."""
        stream = self._files.create(self._path, overwrite)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename_to(self, target: Location) -> bool:
        """Atomically rename this directory. If ``target`` exists, change nothing and return False."""
        if target.exists():
            return False
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not rename {self.path} to {target.path}.")
        # If a concurrent writer created the target after the check, Hadoop moves the source *into* it. Roll that back.
        nested_dir = target / self._path.getName()
        return not (nested_dir.exists() and nested_dir.rename_to(self))

    def session_child(self, prefix: str) -> Location:
        """Create a uniquely named subdirectory that is deleted when the application exits."""
        child = (self / f"{prefix}-{uuid.uuid4().hex}").make_folder()
        self._files.deleteOnExit(child._path)
        return child

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator[Location]:
        """Yield a unique subdirectory path without creating it, and delete it when the context exits."""
        child = self / f"{prefix}-{uuid.uuid4().hex}"
        try:
            yield child
        finally:
            self._files.delete(child._path, True)

    def draft(self) -> AbstractContextManager[Location]:
        """Provide a temporary staging directory, ignored by Spark readers, to write to and then rename."""
        return self.temporary_child("_draft")

    @contextmanager
    def committed_child(self, name: str) -> Iterator[Location]:
        """Yield a staging directory and atomically rename it to ``name`` if the block succeeds.

        Readers never see partial output, and an existing directory is never modified.
        """
        with self.draft() as staging_dir:
            yield staging_dir
            if not staging_dir.rename_to(self / name):
                raise FileExistsError(f"Another job has written {self.path}/{name}.")


class NumberedFolders:
    """Consecutively numbered directories starting at ``<prefix>000001``, each committed by exactly one writer.

    The name of an empty marker directory in ``_last`` points at or near the highest number. Looking it
    up therefore takes a constant number of file system calls, even after early directories are deleted.
    """

    def __init__(self, parent: Location, prefix: str):
        self.parent = parent
        self._prefix = prefix
        self._pointers = parent / "_last"

    def __getitem__(self, number: int) -> Location:
        return self.parent / f"{self._prefix}{number:06d}"

    def last(self) -> int:
        """Return the highest committed number, or 0 if there is none."""
        number = self._highest(self._pointers) or self._highest(self.parent)
        while self[number + 1].exists():
            number += 1
        return number

    def commit(self, staging_dir: Location, number: int) -> bool:
        """Commit ``staging_dir`` as ``number``. Return False if another writer committed that number first."""
        if not staging_dir.rename_to(self[number]):
            return False
        # The pointer is only a hint, so losing a race to update it is harmless.
        with suppress(OSError, Py4JJavaError):
            pointer_number = self._highest(self._pointers)
            old_pointer, new_pointer = (
                self._pointers / f"{self._prefix}{n}" for n in (pointer_number, number)
            )
            if not pointer_number:
                new_pointer.make_folder()
            elif pointer_number < number:
                old_pointer.rename_to(new_pointer)
        return True

    def _highest(self, directory: Location) -> int:
        names = (
            name for name in directory.child_names() if name.startswith(self._prefix)
        )
        return max((int(name.removeprefix(self._prefix)) for name in names), default=0)
