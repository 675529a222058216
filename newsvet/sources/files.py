"""Readers and writers for directories of export and bulk files."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from newsvet.locations import decoded_file_name, list_input_file_names
from newsvet.operators.bulk import bulk_record, pair_lines, pair_split_lines
from newsvet.sources.batch_table import Batch
from newsvet.sources.channels import EARLIEST, LATEST, Position

# Bulk files up to this size are read as a single row, so pairing their lines needs no shuffle.
MAX_WHOLE_FILE_BYTES = 64 * 1024 * 1024
DOCUMENTS_PER_BULK_FILE = 20_000

# Base for the IDs that a stream generates for files with non-numeric names.
_FIRST_UNNUMBERED = 2**62
_FILES_PER_BATCH = 10_000

_NUMBERED_NAME = r"^(-?[0-9]+)(\.[A-Za-z].*)?$"
_COMPRESSED_NAME = r"(?i)\.(bz2|deflate|gz|gzip|lz4|lzo|lzo_deflate|snappy|zst|zstd)$"


def _file_number(file_name: Column) -> Column:
    """Extract the number from a file name like ``17.json``, or return null if the name is not numeric."""
    return F.regexp_extract(file_name, _NUMBERED_NAME, 1).try_cast("bigint")


def _natural_sort_key(file_name: Column) -> Column:
    """Build a struct of a natural sort key and the file name, so that ``part-9`` sorts before ``part-10``."""
    padded = F.regexp_replace(file_name, "([0-9]+)", "0" * 11 + "$1")
    return F.struct(
        F.regexp_replace(padded, "0*([0-9]{12,})", "$1").alias("place"),
        file_name.alias("name"),
    )


def _file_id(file_name: Column, all_names: DataFrame) -> Column:
    """Return the file's number if all names are numeric, like ``17.json``, otherwise a struct with its ``name``.

    In both cases the IDs sort in the files' natural order.
    """
    all_numeric = all_names.where(F.isnull(_file_number(F.col("name")))).isEmpty()
    return (
        _file_number(file_name) if all_numeric else _natural_sort_key(file_name)
    ).alias("file_id")


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read each file in a directory, including empty files, as one row of ``file_id`` and full-text ``body``.

    An export is a single, unsplittable JSON value, so parallelism depends on the file count. Spark's
    multi-line JSON reader is not used because it would parse a top-level array as several valid exports.
    """
    binary_df = spark.read.format("binaryFile").load(path)
    file_names = list_input_file_names(binary_df)
    files = binary_df.select(
        decoded_file_name().alias("name"), F.col("content").cast("string").alias("body")
    )
    # Spark lists empty files but never scans them.
    empty_files = file_names.join(files, "name", "left_anti").withColumn(
        "body", F.lit("")
    )
    return files.unionByName(empty_files).select(
        _file_id(F.col("name"), file_names), "body"
    )


def read_bulk_pairs(
    spark: SparkSession, path: str, max_whole_bytes: int = MAX_WHOLE_FILE_BYTES
) -> DataFrame:
    """Read line pairs from a directory of bulk files. Large files are split across tasks."""
    files = spark.read.format("binaryFile").load(path)
    return _pairs(
        files,
        [path],
        _file_id(decoded_file_name(), list_input_file_names(files)),
        max_whole_bytes,
    )


def _pairs(
    files: DataFrame, paths: list[str], file_id: Column, max_whole_bytes: int
) -> DataFrame:
    """Read line pairs from ``files``, a ``binaryFile`` scan of ``paths``.

    The text reader lists the files again and copies the entire Hadoop configuration per file, which
    costs more than reading a small file. It is only used for files that must be decompressed or split.
    """
    spark = files.sparkSession
    is_large = F.col("_metadata.file_size") > max_whole_bytes
    is_compressed = F.col("_metadata.file_name").rlike(_COMPRESSED_NAME)
    bodies = files.where(~is_large & ~is_compressed).select(
        file_id, F.col("content").cast("string").alias("body")
    )
    if not files.where(~is_large & is_compressed).isEmpty():
        compressed_df = spark.read.text(paths, wholetext=True).where(
            ~is_large & is_compressed
        )
        bodies = bodies.union(compressed_df.select(file_id, "value"))
    pairs = pair_lines(bodies)
    if files.where(is_large).isEmpty():
        return pairs
    large_files_df = spark.read.text(paths, lineSep="\n").where(is_large)
    lines = large_files_df.select(
        file_id, "_metadata.file_block_start", F.monotonically_increasing_id(), "value"
    )
    return pairs.unionByName(
        pair_split_lines(lines.toDF("file_id", "split", "row", "text"))
    )


@dataclass(frozen=True)
class BulkFolder:
    """A streaming source of bulk files of any name and size. ``stream`` emits only paths; ``pairs`` reads them.

    A file named like ``17.ndjson`` uses that number as its ``file_id``. Other files sort after all
    numbered files, first by batch and then by the natural order of their names.
    """

    spark: SparkSession
    folder: str
    max_whole_bytes: int = MAX_WHOLE_FILE_BYTES

    def fix_position(self, start: Position) -> Position:
        """Resolve ``LATEST`` to a modification time, since not all files are numbered.

        A numeric position is the first ``file_id`` to read.
        """
        if start != LATEST:
            return start
        max_mtime = (
            self.spark.read.format("binaryFile")
            .load(self.folder)
            .agg(F.max(F.unix_micros("modificationTime")))
        )
        return f"{LATEST} {max_mtime.first()[0] or 0}"

    def stream(self, start: Position = EARLIEST) -> DataFrame:
        schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        files = self.spark.readStream.load(
            self.folder, "binaryFile", schema, maxFilesPerTrigger=_FILES_PER_BATCH
        )
        if isinstance(start, int):
            files = files.where(
                F.coalesce(
                    _file_number(F.substring_index("path", "/", -1)) >= start,
                    F.lit(True),
                )
            )
        elif start != EARLIEST:
            files = files.where(
                F.unix_micros("modificationTime") > int(start.removeprefix(LATEST))
            )
        return files.select("path")

    def pairs(self, paths_df: DataFrame, batch: Batch) -> DataFrame:
        """Read line pairs from a batch's files. A batch has at most ``_FILES_PER_BATCH`` files."""
        # If any name looks like a glob pattern, Spark's file stream duplicates the other files in the batch.
        paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
            for (path,) in paths_df.distinct().collect()
        ]
        files = self.spark.read.format("binaryFile").load(paths)
        rank = F.row_number().over(Window.orderBy(_natural_sort_key(F.col("name"))))
        file_id = F.coalesce(
            _file_number(F.col("name")),
            rank + (_FIRST_UNNUMBERED + batch.number * _FILES_PER_BATCH),
        )
        file_ids = list_input_file_names(files).select("name", file_id.alias("file_id"))
        pairs_by_name = _pairs(
            files, paths, decoded_file_name().alias("file_id"), self.max_whole_bytes
        )
        return (
            pairs_by_name.withColumnRenamed("file_id", "name")
            .join(F.broadcast(file_ids), "name")
            .drop("name")
        )


def bulk_records(documents: DataFrame) -> DataFrame:
    """Replace the ``document`` struct with ``record``, its two-line bulk file representation."""
    record = bulk_record(F.col("index_name"), F.col("doc_id"), F.col("document"))
    return documents.withColumn("record", record).drop("document")


def write_bulk_files(
    records: DataFrame, path: str, documents_per_file: int = DOCUMENTS_PER_BULK_FILE
) -> None:
    """Write the ``record`` column to a new directory. The files' natural order matches the row order."""
    records.select("record").write.option("maxRecordsPerFile", documents_per_file).text(
        path
    )
