"""A headline index updated incrementally from the request stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsvet.functions.sequence import ERA_SEQ, LAST_ERA, seq_in_era
from newsvet.operators.requests import decode_requests, filter_valid_titles
from newsvet.operators.title_index import (
    TitleIndex,
    count_terms,
    build_postings,
    term_statistics,
)
from newsvet.scratch import materialize
from newsvet.sources.batch_table import Batch, BatchTable
from newsvet.sources.channels import Source
from newsvet.streaming.runner import StreamOptions, read_stream, start_foreach_batch

_SEED_BATCH = Batch("seed")


class LiveTitleIndex:
    """Append-only inverted index. Term statistics are computed on read, since every new title changes them."""

    def __init__(self, spark: SparkSession, path: str):
        documents_schema = (
            f"doc_id string, seq {ERA_SEQ}, title string, dl int, replaces {ERA_SEQ}"
        )
        postings_schema = f"term string, doc_id string, seq {ERA_SEQ}, tf int, dl int"
        self._documents = BatchTable(spark, f"{path}/documents", documents_schema)
        self._postings = BatchTable(spark, f"{path}/postings", postings_schema)

    def seed(self, articles: DataFrame) -> LiveTitleIndex:
        """Seed the index with the titles of existing articles, unless it is already seeded."""
        if not self._documents.holds(_SEED_BATCH):
            seq_columns = {
                "seq": F.col("seq").cast(ERA_SEQ),
                "replaces": F.lit(None).cast(ERA_SEQ),
            }
            self._add(
                articles.select("doc_id", "seq", "title").withColumns(seq_columns),
                _SEED_BATCH,
            )
        return self

    def start(self, requests: Source, options: StreamOptions) -> StreamingQuery:
        """Index each requested headline with its title as ``doc_id``, skipping documents whose title is unchanged."""

        def deduplicate_by_title(df: DataFrame) -> DataFrame:
            return df.groupBy(F.col("title").alias("doc_id")).agg(
                seq_in_era(LAST_ERA, F.min("seq")).alias("seq")
            )

        def process_batch(batch_df: DataFrame, batch: Batch) -> None:
            if self._documents.holds(batch):
                return
            existing_df = self._current(self._documents).join(
                batch_df, "doc_id", "left_semi"
            )
            existing_df = existing_df.select(
                "doc_id",
                F.col("title").alias("old_title"),
                F.col("seq").alias("replaces"),
            )
            changed_df = batch_df.join(existing_df, "doc_id", "left").where(
                ~F.col("doc_id").eqNullSafe(F.col("old_title"))
            )
            self._add(changed_df.withColumn("title", F.col("doc_id")), batch)

        valid_df = filter_valid_titles(
            decode_requests(read_stream(requests, options))
        ).select("seq", "title")
        return start_foreach_batch(
            "title index", valid_df, process_batch, options, deduplicate_by_title
        )

    def _add(self, documents: DataFrame, batch: Batch) -> None:
        term_counts_df = materialize(count_terms(documents))
        self._postings.append(
            build_postings(term_counts_df).sortWithinPartitions("term"), batch
        )
        self._documents.append(term_counts_df, batch)

    def _current(self, table: BatchTable) -> DataFrame:
        superseded_df = (
            self._documents.read()
            .select("doc_id", F.col("replaces").alias("seq"))
            .where(F.isnotnull("seq"))
        )
        return table.read().join(superseded_df, ["doc_id", "seq"], "left_anti")

    def searchable(self) -> TitleIndex:
        """Return the current index for use with ``TitleSearch``."""
        return TitleIndex.from_postings(self._current(self._postings))

    def terms(self) -> DataFrame:
        """Return the current ``df``, ``total_tf`` and ``idf`` of each term."""
        n_documents = (
            self._current(self._documents).agg(F.count_if(F.col("dl") > 0)).scalar()
        )
        return term_statistics(self._current(self._postings), n_documents)
