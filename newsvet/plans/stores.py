"""Dashboard and audit queries on the ratings and topics stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from newsvet.jobs.upkeep import read_dashboard, refresh_dashboard
from newsvet.operators import borrowing, dashboard, store_audits, stored_topics
from newsvet.scratch import scratch_path
from newsvet.sources.tables import RATINGS_INDEX, TOPICS_INDEX, Tables


def _read_rated_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read(RATINGS_INDEX)


def _topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read(TOPICS_INDEX)


def _read_repartitioned_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables(spark, data_dir).read_spread(TOPICS_INDEX)


def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all six dashboard panels in one run and return them."""
    path = scratch_path(spark, "dashboard")
    refresh_dashboard(
        _read_rated_articles(spark, data_dir), _topics(spark, data_dir), path
    )
    return read_dashboard(spark, path)


def rating_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of stored articles with each rating."""
    return dashboard.with_share(
        dashboard.rating_counts(_read_rated_articles(spark, data_dir))
    )


def verdict_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored articles and their submissions by verdict."""
    return dashboard.verdict_counts(_read_rated_articles(spark, data_dir))


def top_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most frequently submitted headlines."""
    return dashboard.top_titles(_topics(spark, data_dir))


def top_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 most frequent stored bigrams."""
    return dashboard.top_bigrams(_read_repartitioned_topics(spark, data_dir))


def rating_topic_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored articles by rating and dominant topic."""
    return dashboard.rating_topic_matrix(
        _read_rated_articles(spark, data_dir), _topics(spark, data_dir)
    )


def topic_weight_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of each topic's stored weights."""
    return dashboard.topic_weight_histogram(_topics(spark, data_dir))


def approx_weight_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of each topic's stored weights."""
    return dashboard.weight_percentiles(_topics(spark, data_dir))


def dominant_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored article's dominant topic and its margin over the second-ranked topic."""
    return stored_topics.dominant_topics(_topics(spark, data_dir))


def topic_top_bigrams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most frequent bigrams per topic, grouping stored articles by dominant topic."""
    return stored_topics.topic_top_bigrams(_read_repartitioned_topics(spark, data_dir))


def topic_instability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return texts that were assigned different dominant topics across model fits."""
    return stored_topics.topic_instability(_topics(spark, data_dir))


def union_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union both stores, tagging each row with its source index."""
    rated_articles = _read_rated_articles(spark, data_dir).drop("seq", "version")
    return store_audits.union_stores(
        {RATINGS_INDEX: rated_articles, TOPICS_INDEX: _topics(spark, data_dir)}
    )


def title_key_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return normalized headlines that have multiple variants in the ratings store."""
    return store_audits.title_key_variants(_read_rated_articles(spark, data_dir))


def store_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two stores by headline to detect missing and duplicate writes."""
    return store_audits.audit_store_consistency(
        _read_rated_articles(spark, data_dir), _topics(spark, data_dir)
    )


def shared_content_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return content stored under multiple headlines, flagging conflicting verdicts."""
    return borrowing.shared_content_groups(_read_rated_articles(spark, data_dir))
