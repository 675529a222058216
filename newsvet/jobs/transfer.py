"""Jobs that transfer documents between search exports, bulk files and the stores.

Exports are rows of ``file_id`` and ``body``, read from a directory (``read_export_files``) or a table.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsvet.operators.bulk import load_documents, parse_pairs, rejected_pairs
from newsvet.operators.exports import CONVERTERS, parse_exports
from newsvet.parallel import run_concurrently
from newsvet.scratch import materialize
from newsvet.sources.batch_table import BatchTable
from newsvet.sources.files import (
    bulk_records,
    read_bulk_pairs,
    read_export_files,
    write_bulk_files,
)
from newsvet.sources.outputs import VersionedOutput
from newsvet.sources.stores import IndexedDocuments, RatingsStore, append_loaded_topics
from newsvet.sources.tables import RATINGS_INDEX, TOPICS_INDEX
from newsvet.streaming.fan_out import FanOut
from newsvet.streaming.runner import await_all

# Maps bulk document fields to their source columns, for each store.
DUMPED_FIELDS = {
    RATINGS_INDEX: {
        "title": "title",
        "content": "content",
        "fake_news_rating": "fake_news_rating",
    },
    TOPICS_INDEX: {
        "title": "title",
        "content": "content",
        "bigrams": "bigrams",
        "topicDistribution": "topic_distribution",
    },
}


def _write_conversion(records: DataFrame, output_dir: str) -> None:
    """Write invalid records to ``rejects`` and valid ones to ``bulk`` files that load in export and hit order."""
    rejects = records.where(F.isnotnull("reason")).select("file_id", "hit_no", "reason")
    sorted_records = records.where(F.isnull("reason")).orderBy("file_id", "hit_no")
    run_concurrently(
        lambda: rejects.write.parquet(f"{output_dir}/rejects"),
        lambda: write_bulk_files(sorted_records, f"{output_dir}/bulk"),
    )


def _write_load(spark: SparkSession, bulk_dir: str, output_dir: str) -> None:
    """Load bulk files into ``stores``, one directory per index, and write invalid pairs to ``rejected_pairs``."""
    pairs = materialize(parse_pairs(read_bulk_pairs(spark, bulk_dir)))
    run_concurrently(
        lambda: rejected_pairs(pairs).write.parquet(f"{output_dir}/rejected_pairs"),
        lambda: IndexedDocuments(spark, f"{output_dir}/stores").write(
            load_documents(pairs)
        ),
    )


def convert_exports(
    spark: SparkSession, export_dir: str, kind: str, output_path: str
) -> DataFrame:
    """Convert a directory of exports of one kind and write the ``bulk`` and ``rejects`` outputs.

    Returns the converted hits, each with the fields of its output document.
    """
    exports = parse_exports(read_export_files(spark, export_dir))
    converted = materialize(CONVERTERS[kind].convert(exports))
    with VersionedOutput(spark, output_path).replace() as version:
        _write_conversion(bulk_records(converted), version.path)
    return converted.where(F.isnull("reason")).select(
        "file_id", "hit_no", "index_name", "doc_id", "document.*"
    )


def load_bulk(spark: SparkSession, bulk_dir: str, output_path: str) -> IndexedDocuments:
    """Load a directory of bulk files and write the ``stores`` and ``rejected_pairs`` outputs."""
    output = VersionedOutput(spark, output_path)
    with output.replace() as version:
        _write_load(spark, bulk_dir, version.path)
    return IndexedDocuments(spark, output.path("stores"))


def initialize_stores(
    loaded_docs: IndexedDocuments,
    ratings: RatingsStore | None,
    topics: BatchTable | None,
) -> None:
    """Seed the ratings and topics stores with the loaded documents.

    Each store is seeded only once, so reruns are no-ops. Use ``start_bulk_merge_job`` for later files.
    """
    run_concurrently(
        lambda: ratings and ratings.seed(loaded_docs.read(RATINGS_INDEX)),
        lambda: topics and append_loaded_topics(topics, loaded_docs.read(TOPICS_INDEX)),
    )


def resume_from_bulk(bulk_dir: str, service: FanOut) -> IndexedDocuments:
    """Seed the service's empty stores from a directory of bulk files, then run its streaming jobs.

    The loaded data, including rejects and any other indexes, is persisted in ``loaded`` under the
    service's checkpoint directory, so a restart resumes where the previous run stopped.
    """
    spark = service.requests.spark
    path = f"{service.options.progress}/loaded"
    if VersionedOutput(spark, path).current() is None:
        load_bulk(spark, bulk_dir, path)
    loaded_docs = IndexedDocuments(spark, VersionedOutput(spark, path).path("stores"))
    initialize_stores(loaded_docs, service.ratings, service.topics)
    await_all(*service.start().values())
    return loaded_docs


def restore_stores(files: DataFrame, output_path: str) -> DataFrame:
    """Convert each export according to its ``kind``, write bulk files, and load them into new stores.

    Returns the stored documents, each with the ``file_id`` of its source export.
    """
    spark = files.sparkSession
    is_known_kind = F.coalesce(F.col("kind").isin(*CONVERTERS), F.lit(False))
    record_dfs = [
        files.where(~is_known_kind).select(
            "file_id", F.lit("unknown_kind").alias("reason")
        )
    ]
    for kind, converter in CONVERTERS.items():
        record_dfs.append(
            bulk_records(
                converter.convert(parse_exports(files.where(F.col("kind") == kind)))
            )
        )
    records = materialize(
        reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            record_dfs,
        )
    )

    output = VersionedOutput(spark, output_path)
    with output.replace() as version:
        _write_conversion(records, version.path)
        _write_load(spark, f"{version.path}/bulk", version.path)
    source_files = (
        records.where(F.isnull("reason"))
        .groupBy("index_name", "doc_id")
        .agg(F.max("file_id").alias("file_id"))
    )
    return (
        IndexedDocuments(spark, output.path("stores"))
        .read()
        .join(source_files, ["index_name", "doc_id"])
    )


def dump_stores(
    spark: SparkSession, stores: Mapping[str, DataFrame], output_path: str
) -> VersionedOutput:
    """Back up ``stores``, keyed by index name, as bulk files in the ``bulk`` output."""
    record_dfs = []
    for index_name, df in stores.items():
        document = F.struct(
            *(
                F.col(column).alias(field)
                for field, column in DUMPED_FIELDS[index_name].items()
            )
        )
        record_dfs.append(
            bulk_records(
                df.select(
                    F.lit(index_name).alias("index_name"),
                    "doc_id",
                    document.alias("document"),
                )
            )
        )
    output = VersionedOutput(spark, output_path)
    with output.replace() as version:
        write_bulk_files(
            reduce(DataFrame.unionByName, record_dfs), f"{version.path}/bulk"
        )
    return output


def read_dump(spark: SparkSession, dump_dir: str) -> DataFrame:
    """Read a backup's rows exactly as stored. Unlike a bulk load, this fails on any malformed record."""
    json_options = {"mode": "FAILFAST"}
    document_schema = "title string, content string, fake_news_rating string, bigrams string, topicDistribution array<double>"
    pairs = read_bulk_pairs(spark, dump_dir).select(
        F.from_json(
            "action_line", "index struct<_index string, _id string>", json_options
        )["index"].alias("key"),
        F.from_json("document_line", document_schema, json_options).alias("document"),
    )
    column_mapping = {
        "_index": "index_name",
        "_id": "doc_id",
        "topicDistribution": "topic_distribution",
    }
    return pairs.select("key.*", "document.*").withColumnsRenamed(column_mapping)
