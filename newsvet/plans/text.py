"""Text preprocessing and vocabulary queries on request content."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsvet.functions.text import join_bigrams
from newsvet.functions.times import utc_day
from newsvet.operators.partitioning import join_by_text_hash
from newsvet.operators.requests import filter_valid_content
from newsvet.operators.text import with_tokens
from newsvet.operators.topics import stored_corpus
from newsvet.operators.vocabulary import (
    Vocabulary,
    bigram_frequencies,
    select_top_bigrams,
)
from newsvet.scratch import materialize, scratch_path
from newsvet.sources.tables import Tables
from newsvet.streaming.monitors import FrequentBigrams
from newsvet.streaming.runner import StreamOptions, await_all


def request_corpus(tables: Tables, *group_cols: str) -> DataFrame:
    """Build a corpus from all requests with content; ``group_cols`` may include their UTC ``day``."""
    articles = filter_valid_content(tables.requests()).withColumn(
        "day", utc_day("sent_at")
    )
    return tables.text_preparation().corpus(articles, *group_cols)


def content_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each request's content into alphabetic tokens, preserving case and accents."""
    return with_tokens(filter_valid_content(Tables(spark, data_dir).requests())).select(
        "seq", "n_raw", "tokens"
    )


def content_lemmas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove stop words from each request's tokens and lemmatize the rest."""
    tables = Tables(spark, data_dir)
    lemmatized = tables.text_preparation().with_lemmas(
        filter_valid_content(tables.requests())
    )
    return lemmatized.select("seq", "lemmas", "n_stop", "n_changed")


def content_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's bigrams in the format used by the topics store."""
    tables = Tables(spark, data_dir)
    texts = tables.text_preparation().with_bigrams(
        filter_valid_content(tables.requests())
    )
    return texts.select(
        "seq",
        join_bigrams("bigrams").alias("bigrams"),
        F.size("bigrams").alias("n_bigrams"),
    )


def lemma_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request tokens missing from the lemma dictionary, with their frequencies."""
    tables = Tables(spark, data_dir)
    return tables.text_preparation().lemma_gaps(tables.requests())


def bigram_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent bigrams across all requests, with stable indices."""
    vocabulary = select_top_bigrams(
        bigram_frequencies(request_corpus(Tables(spark, data_dir)))
    )
    return vocabulary.select("bigram", "idx", "tf", "df")


def bigram_count_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each request's content as a sparse count vector, using a vocabulary fitted on all requests."""
    tables = Tables(spark, data_dir)
    articles = materialize(
        filter_valid_content(tables.requests()).select("seq", "content")
    )
    corpus = materialize(tables.text_preparation().corpus(articles))
    vectors = join_by_text_hash(
        articles, Vocabulary.fit(corpus).with_counts(corpus), "content"
    )
    return vectors.select("seq", "indices", "counts", "n_unknown")


def vocabulary_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each day's request content is covered by the stored articles' vocabulary."""
    tables = Tables(spark, data_dir)
    vocabulary = Vocabulary.fit(stored_corpus(tables.read("topic_articles")))
    return vocabulary.coverage(request_corpus(tables, "day"), "day")


def approx_frequent_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream requests into a frequency sketch and return bigrams that meet the 0.1% frequency threshold."""
    tables = Tables(spark, data_dir)
    run_dir = scratch_path(spark, "frequent")
    sketch = FrequentBigrams(spark, f"{run_dir}/summary")
    options = StreamOptions(f"{run_dir}/progress")
    await_all(
        sketch.start(
            tables.channel("request_messages"), tables.text_preparation(), options
        )
    )
    return sketch.read()
