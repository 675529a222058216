"""Readers for a corpus and its auxiliary tables, each a Parquet file or directory in a shared data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsvet.llm.frames import IdTable, select_text_columns
from newsvet.llm.words import BATCH_BYTES
from newsvet.operators.partitioning import repartition_small_input
from newsvet.session import configure

_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"


def with_corpus_settings(spark: SparkSession) -> SparkSession:
    """Apply the library's Spark defaults and a smaller Arrow batch size without overriding user settings.

    A default-sized batch would hold 32 times as much text as the operators process at once.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES, BATCH_BYTES)
    return configure(spark)


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark``, ``embeddings`` or ``pages`` with the corpus settings applied."""
    df = with_corpus_settings(spark).read.parquet(f"{data_dir}/{table_name}.parquet")
    return repartition_small_input(df) if table_name == "documents" else df


def trusted_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IDs of documents labeled as high quality."""
    return read_table(spark, data_dir, "labels").where("quality = 1").select("doc_id")


def toxicity_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ``(doc_id, text, label)`` for documents with a non-null toxicity label."""
    labels = (
        read_table(spark, data_dir, "labels")
        .selectExpr("doc_id", "toxic AS label")
        .dropna()
        .distinct()
    )
    return IdTable.of(labels).join(
        select_text_columns(read_table(spark, data_dir, "documents")), "inner"
    )
