"""The service's input tables, each a Parquet file or directory under a shared data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsvet.operators.factchecks import FactCheckSource
from newsvet.operators.partitioning import MEBIBYTE, repartition_small_input
from newsvet.operators.requests import decode_requests
from newsvet.operators.stop_words import StopWords
from newsvet.operators.text import TextPreparation
from newsvet.session import configure
from newsvet.sources.channels import MESSAGE_SCHEMA, FileChannel
from newsvet.sources.factcheck import create_replay_source

RATINGS_INDEX = "rated_articles"
TOPICS_INDEX = "topic_articles"

SCHEMAS = {
    "request_messages": MESSAGE_SCHEMA,
    "result_messages": MESSAGE_SCHEMA,
    "submissions": "submission_id bigint, submitted_at timestamp, title string",
    "factcheck_responses": "response_id bigint, fetched_at timestamp, title string, status int, body string",
    RATINGS_INDEX: "doc_id string, seq bigint, version bigint, title string, content string, fake_news_rating string",
    TOPICS_INDEX: "doc_id string, title string, content string, bigrams string, topic_distribution array<double>",
    "export_files": "file_id bigint, kind string, body string",
    "bulk_files": "file_id bigint, body string",
    "labeled_articles": "article_id bigint, title string, content string, label int, holdout boolean",
    "lemma_forms": "form string, lemma string",
    "stop_words": "word string",
}


class Tables:
    """Opens the tables ``<data_dir>/<name>.parquet`` and applies the library's session settings."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = configure(spark)
        self._data_dir = str(data_dir).rstrip("/")

    def _path(self, name: str) -> str:
        return f"{self._data_dir}/{name}.parquet"

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self._path(name))

    def read_spread(self, name: str) -> DataFrame:
        """Read a table, repartitioning small inputs across all cores for expensive per-row processing."""
        return repartition_small_input(self.read(name))

    def read_files(self, name: str) -> DataFrame:
        """Read a table of whole files across all cores. Its rows are large, so it has few row groups."""
        return repartition_small_input(
            self.read(name), max_bytes_per_core=128 * MEBIBYTE
        )

    def channel(self, name: str) -> FileChannel:
        """Open the table as a streaming source that also picks up files added later."""
        return FileChannel(self.spark, self._path(name), SCHEMAS[name])

    def requests(self) -> DataFrame:
        return decode_requests(self.read_spread("request_messages"))

    def checker(self) -> FactCheckSource:
        return create_replay_source(self.read("factcheck_responses"))

    def stop_words(self) -> StopWords:
        return StopWords(self.read("stop_words"))

    def text_preparation(self) -> TextPreparation:
        return TextPreparation(self.read("stop_words"), self.read("lemma_forms"))
