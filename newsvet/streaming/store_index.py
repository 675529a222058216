"""A search index updated incrementally from the ratings store, regardless of which job writes to it."""

from __future__ import annotations

from typing import Literal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsvet.functions.sequence import ERA_SEQ
from newsvet.operators.title_index import TitleIndex, count_terms
from newsvet.scratch import scratch_scope
from newsvet.sources.batch_table import BatchTable
from newsvet.sources.stores import RatingsStore

_DOCUMENTS_SCHEMA = (
    f"doc_id string, version bigint, last_write {ERA_SEQ}, first_write {ERA_SEQ}, "
    "terms array<string>, tfs array<int>, dl int, sign int"
)


class StoreIndex:
    """Two append-only tables: per-document term frequencies, and document counts by term, frequency and length.

    A replaced document is retracted by a row with ``sign`` -1. Only changed documents are tokenized,
    and corpus statistics are aggregated from the second table rather than from the documents.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._documents = BatchTable(spark, f"{path}/documents", _DOCUMENTS_SCHEMA)
        self._holdings = BatchTable(
            spark, f"{path}/holdings", "term string, tf int, dl int, n bigint"
        )

    def exists(self) -> bool:
        return self._holdings.end() > 0

    def catch_up(self, store: RatingsStore) -> None:
        """Index the changes since the last call. Safe to call from any job at any time."""

        def tokenize_changes(after: int, through: int) -> DataFrame:
            return count_terms(store.changes(after, through)).where("dl > 0")

        with scratch_scope(self._spark):
            self._documents.follow(store.end(), tokenize_changes)
            self._holdings.follow(self._documents.end(), self._changed_holdings)

    def _changed_holdings(self, after: int, through: int) -> DataFrame:
        """Return document count deltas. A null sentinel term added to every document counts documents by length."""
        explode_expr = (
            "inline(arrays_zip(array_append(terms, NULL), tfs)) AS (term, tf)"
        )
        postings = self._documents.read_between(after, through).selectExpr(
            explode_expr, "dl", "sign"
        )
        return (
            postings.groupBy("term", "tf", "dl")
            .agg(F.sum("sign").alias("n"))
            .where("n != 0")
        )

    def searchable(
        self, tie_breaker: Literal["last_write", "first_write"] = "last_write"
    ) -> TitleIndex:
        """Return a snapshot of the index. On equal scores, the earliest ``tie_breaker`` value ranks first."""
        through = self._holdings.followed()
        changelog = self._documents.read_between(0, through)
        current = changelog.where("sign > 0").join(
            changelog.where("sign < 0"), ["doc_id", "version"], "left_anti"
        )
        documents = current.select(
            "doc_id", F.col(tie_breaker).alias("seq"), "terms", "tfs", "dl"
        )
        return TitleIndex.from_holdings(
            documents, self._holdings.read().where(F.col("batch_id") <= through)
        )
