"""Read and write a tokenised corpus as flat files that a trainer can memory-map.

A corpus folder contains shards of consecutive documents. All numbers are little-endian.

* ``<shard>.ids``: unsigned token ids, 16-bit if the vocabulary fits and 32-bit otherwise.
* ``<shard>.offsets``: the unsigned 64-bit start offset of each document, followed by the final end offset.
* ``<shard>.docs``: the signed 64-bit ``doc_id`` of each document.
* ``manifest/``: a Parquet table with each shard's ``name``, ``dtype``, sizes and ``base``, which is
  the total number of tokens in all preceding shards.

Each task attempt writes to a unique file name. The manifest is written last and lists only
successful attempts, so a lost executor can leave orphaned files but cannot corrupt a shard.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from newsvet.llm.encoding import SharedTokenizer
from newsvet.llm.frames import drop_null_ids, shard_count, store, select_text_columns
from newsvet.llm.ragged import Ragged, bounded_slices
from newsvet.llm.words import text_batches
from newsvet.locations import Location

_IDS_PER_BATCH = 1_000_000
# Per-document overhead of one offset and one doc_id, which applies even to empty texts.
_INDEX_BYTES = 16


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


def _write_shard(
    uri: str, batches: Iterable[tuple[np.ndarray, Ragged]], dtype: str
) -> tuple[int, int]:
    """Stream ``(doc_ids, token_ids)`` batches to a shard's files and return the document and token counts."""
    filesystem, path = _file_system(uri)
    n_docs = n_tokens = 0
    with (
        filesystem.open_output_stream(f"{path}.ids") as ids_file,
        filesystem.open_output_stream(f"{path}.offsets") as offsets_file,
        filesystem.open_output_stream(f"{path}.docs") as docs_file,
    ):
        offsets_file.write(np.zeros(1, "<u8"))
        for doc_ids, token_ids in batches:
            ids_file.write(token_ids.values.astype(dtype))
            offsets_file.write((n_tokens + token_ids.offsets[1:]).astype("<u8"))
            docs_file.write(doc_ids.astype("<i8"))
            n_docs += len(doc_ids)
            n_tokens += len(token_ids.values)
    return n_docs, n_tokens


def write_token_files(
    docs_df: DataFrame,
    folder: str,
    tokenizer_path: str,
    eos_id: int,
    shard_bytes: int = 256 * 1024 * 1024,
) -> DataFrame:
    """Write each text's token ids followed by ``eos_id``, in ascending ``doc_id`` order, and return the manifest.

    Uses one shard per ``shard_bytes`` of text or one per shuffle partition, whichever gives more shards.
    ``folder`` must not already contain a corpus. Null or empty text is written as just ``eos_id``.
    Rows with duplicate ids are all written, ordered by text. Rows with a null id cannot be ordered and
    are dropped.
    """
    spark = docs_df.sparkSession
    output_dir = Location(spark, folder).make_folder()
    if (output_dir / "manifest").exists():
        raise FileExistsError(f"{folder} already holds token files.")
    uri = output_dir.uri
    tokenizer = SharedTokenizer(spark, tokenizer_path)
    max_token_id = max(
        eos_id, *Tokenizer.from_str(tokenizer.definition).get_vocab().values()
    )
    dtype = "<u2" if max_token_id < 2**16 else "<u4"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_batch = next(batches, None)
        if first_batch is None:
            return
        encoder = tokenizer.encoder()
        encoded_batches = (
            (
                batch["doc_id"].to_numpy(),
                encoder.encode(batch["text"]).padded(after=[eos_id]),
            )
            for batch in text_batches(chain([first_batch], batches))
        )
        shard = TaskContext.get().partitionId()
        name = f"shard-{shard:06d}-{uuid.uuid4().hex}"
        n_docs, n_tokens = _write_shard(f"{uri}/{name}", encoded_batches, dtype)
        yield pa.record_batch(
            {
                "shard": [shard],
                "name": [name],
                "n_docs": [n_docs],
                "n_tokens": [n_tokens],
            }
        )

    texts_df = drop_null_ids(select_text_columns(docs_df))
    n_shards = shard_count(
        spark,
        texts_df.agg(F.sum(F.octet_length("text") + _INDEX_BYTES)).first()[0] or 0,
        shard_bytes,
    )
    sorted_df = texts_df.repartitionByRange(n_shards, "doc_id").sortWithinPartitions(
        "doc_id", "text"
    )
    shards_df = store(
        sorted_df.mapInArrow(
            write_partition, "shard bigint, name string, n_docs bigint, n_tokens bigint"
        )
    )
    # An unpartitioned window is fine here: the prefix sum runs over just one row per shard.
    base_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - F.col("n_tokens")
    return store(
        shards_df.withColumns({"base": base_offset, "dtype": F.lit(dtype)}),
        (output_dir / "manifest").path,
    )


def _open(uri: str) -> pa.NativeFile:
    """Memory-map a file on a locally mounted file system, or open a remote file for range reads."""
    filesystem, path = _file_system(uri)
    return (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    )


def _read_shard(
    uri: str, base_offset: int, dtype: np.dtype
) -> Iterator[pa.RecordBatch]:
    with (
        _open(f"{uri}.ids") as ids_file,
        _open(f"{uri}.offsets") as offsets_file,
        _open(f"{uri}.docs") as docs_file,
    ):
        offsets = np.frombuffer(offsets_file.read_buffer(), "<u8").astype(np.int64)
        doc_ids = np.frombuffer(docs_file.read_buffer(), "<i8")
        for row_slice in bounded_slices(np.diff(offsets), _IDS_PER_BATCH):
            bounds = offsets[row_slice.start : row_slice.stop + 1]
            ids_file.seek(bounds[0] * dtype.itemsize)
            ids = np.frombuffer(
                ids_file.read_buffer((bounds[-1] - bounds[0]) * dtype.itemsize), dtype
            )
            buffers = [
                None,
                pa.py_buffer(((bounds - bounds[0]) * 4).astype(np.int32)),
                pa.py_buffer(ids.astype("<u4")),
            ]
            yield pa.record_batch(
                {
                    "doc_id": doc_ids[row_slice],
                    "start": base_offset + bounds[:-1],
                    "n_tokens": np.diff(bounds),
                    "ids": pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers),
                }
            )


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(doc_id, start, n_tokens, ids)`` for every document in ``folder``.

    ``start`` is the document's token offset within the corpus. ``ids`` contains unsigned 32-bit
    little-endian integers, regardless of their width on disk.
    """
    uri = Location(spark, folder).uri
    manifest_df = spark.read.parquet(f"{folder}/manifest")

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard in batch.to_pylist():
                yield from _read_shard(
                    f"{uri}/{shard['name']}", shard["base"], np.dtype(shard["dtype"])
                )

    shards_df = manifest_df.repartitionById(
        max(1, manifest_df.count()), F.col("shard").cast("int")
    )
    return shards_df.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )
