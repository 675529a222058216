"""The service's stores: ratings keyed by document id, scored topics, and documents partitioned by index."""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsvet.functions.sequence import seq_in_era
from newsvet.functions.weights import dominant_topic
from newsvet.operators.ordering import latest_by_key, with_position
from newsvet.scratch import materialize
from newsvet.sources.batch_table import Batch, BatchTable

_RATING_WRITE_SCHEMA = (
    "doc_id string, title string, content string, fake_news_rating string, doc string, "
    "first_seq bigint, seq bigint, part int, version bigint, written_at bigint"
)
_TOPIC_RECORD_SCHEMA = (
    "doc_id string, seq bigint, title string, content string, bigrams string, "
    "n_known int, topic_distribution array<double>, topic int"
)
_QUARANTINE_SCHEMA = (
    "seq bigint, sent_at timestamp, value binary, job string, reason string"
)

# The seed feed sorts before all other feeds.
_SEED_BATCH = Batch("0")


def is_seed_feed(feed: Column) -> Column:
    """Return whether a row in the ratings or topics store is part of the seed data."""
    return feed == _SEED_BATCH.feed


def open_topics_store(spark: SparkSession, path: str) -> BatchTable:
    """Open the append-only table of articles with their bigrams and topic weights."""
    return BatchTable(spark, path, _TOPIC_RECORD_SCHEMA)


def append_loaded_topics(
    store: BatchTable, documents: DataFrame, batch: Batch = _SEED_BATCH
) -> None:
    """Idempotently append articles with precomputed topic weights, skipping ids already in the store."""
    if not store.holds(batch):
        missing_cols = {
            "seq": F.lit(None),
            "n_known": F.lit(None),
            "topic": dominant_topic("topic_distribution"),
        }
        store.append(
            documents.join(store.read(), "doc_id", "left_anti").withColumns(
                missing_cols
            ),
            batch,
        )


def open_quarantine_table(spark: SparkSession, path: str) -> BatchTable:
    """Open the append-only table of rejected messages and their raw payloads."""
    return BatchTable(spark, path, _QUARANTINE_SCHEMA)


class RatingsStore:
    """Merge-on-read store with one document per ``doc_id``, backed by a write log.

    The cost of an upsert depends on the batch size, not the store size. Within a feed, the write
    with the highest ``seq`` and ``part`` takes precedence, regardless of delivery order. Sequence
    numbers are not comparable across feeds, so there the most recently stored write takes precedence.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._log = BatchTable(spark, path, _RATING_WRITE_SCHEMA)

    def seed(self, articles: DataFrame) -> RatingsStore:
        """Seed the store with existing articles, at most once. Any other write overrides seed data."""
        self._append(articles, _SEED_BATCH, written_at=0)
        return self

    def exists(self) -> bool:
        return self.end() > 0

    def end(self) -> int:
        """Return the end offset: the number of batches committed by all jobs. See ``changes``."""
        return self._log.end()

    def holds(self, batch: Batch) -> bool:
        return self._log.holds(batch)

    def upsert(self, documents: DataFrame, batch: Batch) -> None:
        """Insert or replace whole documents. A row's ``version`` is the number of writes it represents.

        Optional columns: ``first_seq`` identifies the first of those writes, ``part`` breaks ties on
        ``seq``, and ``doc`` holds additional fields as JSON.
        """
        self._append(documents, batch, written_at=time.time_ns())

    def _append(self, documents: DataFrame, batch: Batch, written_at: int) -> None:
        defaults = {
            "doc": F.lit(None).cast("string"),
            "part": F.lit(0),
            "first_seq": F.col("seq"),
        }
        missing_cols = {
            name: default
            for name, default in defaults.items()
            if name not in documents.columns
        }
        self._log.append(
            documents.withColumns({**missing_cols, "written_at": F.lit(written_at)}),
            batch,
        )

    def read(
        self, doc_ids: DataFrame | None = None, through: int | None = None
    ) -> DataFrame:
        """Return the current documents, or those as of offset ``through``, optionally limited to ``doc_ids``.

        ``first_write`` and ``last_write`` order the documents' writes across all feeds.
        """
        writes = self._log.read_between(0, self.end() if through is None else through)
        if doc_ids is not None:
            writes = writes.join(doc_ids.select("doc_id"), "doc_id", "left_semi")
        era = F.array_position(
            F.split(F.lit(" ".join([_SEED_BATCH.feed, *self._log.feeds()])), " "),
            F.col("feed"),
        )
        # doc_id is unique within a batch, so there is no key skew. Both aggregations reuse this shuffle.
        by_feed = _latest_by_feed(writes.repartition("doc_id"))
        aggregations = {
            "version": F.sum("version"),
            "first_write": F.min(seq_in_era(era, F.col("first_seq"))),
        }
        documents = latest_by_key(
            by_feed, ["doc_id"], ["written_at", "feed"], **aggregations
        )
        return documents.withColumn(
            "last_write", seq_in_era(era, F.col("seq"), F.col("part"))
        )

    def changes(self, after: int, through: int) -> DataFrame:
        """Return the changelog between two offsets: ``sign`` is 1 for new versions and -1 for replaced ones."""
        if not after:
            return self.read(through=through).withColumn("sign", F.lit(1))
        writes = self._log.read_between(after, through)
        new_docs = self.read(writes, through)
        old_docs = self.read(writes, after)
        return new_docs.withColumn("sign", F.lit(1)).unionByName(
            old_docs.withColumn("sign", F.lit(-1))
        )

    def writes(self) -> DataFrame:
        """Return the write log, excluding seed data."""
        return self._log.read().where(~is_seed_feed(F.col("feed")))

    def articles(self) -> DataFrame:
        """Return a snapshot of the current documents for search, with ``seq`` giving their last-write order."""
        seq = F.col("last_write").alias("seq")
        return materialize(
            self.read().select(
                "doc_id", seq, "version", "title", "content", "fake_news_rating"
            )
        )

    def compact(self) -> None:
        """Compact the log into a single table without changing the documents that reads return."""
        self._log.compact(_latest_by_feed)


def _latest_by_feed(writes: DataFrame) -> DataFrame:
    aggregations = {"version": F.sum("version"), "first_seq": F.min("first_seq")}
    return latest_by_key(writes, ["doc_id", "feed"], ["seq", "part"], **aggregations)


def _index_folder(index_name: Column) -> Column:
    """Return the index name if it is a portable directory name, otherwise its SHA-256 hash."""
    return F.when(index_name.rlike(r"\A[a-z][a-z0-9_-]{0,62}\z"), index_name).otherwise(
        F.sha2(index_name, 256)
    )


class IndexedDocuments:
    """Loaded documents partitioned by index, so that reading an index scans only its partition.

    ``seq`` orders documents by last write: first by file, then by position within the file.
    """

    SCHEMA = (
        "index_name string, doc_id string, seq bigint, version bigint, title string, content string, "
        "fake_news_rating string, bigrams string, topic_distribution array<double>, index string"
    )

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path

    def write(self, documents: DataFrame) -> None:
        numbered = with_position(documents, ["file_id", "pair_no"], "seq")
        output_df = numbered.drop("file_id", "pair_no").withColumn(
            "index", _index_folder(F.col("index_name"))
        )
        output_df.write.partitionBy("index").parquet(self._path)

    def read(self, index_name: str | None = None) -> DataFrame:
        documents = self._spark.read.schema(self.SCHEMA).parquet(self._path)
        if index_name is not None:
            documents = documents.where(
                F.col("index") == _index_folder(F.lit(index_name))
            )
        return documents.drop("index")
