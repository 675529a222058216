"""Live metrics for the request stream.

Messages can arrive days late and must still be counted, which rules out watermarks. Each batch is
therefore merged into persisted aggregate tables, avoiding window state that could never be evicted.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from newsvet.functions.ratings import VERDICTS
from newsvet.functions.text import is_non_empty, null_if_empty
from newsvet.functions.times import HOUR_SECONDS, utc_hour
from newsvet.operators.factchecks import FactCheckSource
from newsvet.operators.ordering import top_rows, top_rows_by_key
from newsvet.operators.ratings import fetch_ratings, attach_ratings
from newsvet.operators.requests import (
    decode_requests,
    distinct_titles,
    filter_valid_content,
    filter_valid_titles,
)
from newsvet.operators.text import TextPreparation
from newsvet.scratch import materialize
from newsvet.sources.batch_table import Batch, BatchTable
from newsvet.sources.channels import Source
from newsvet.sources.outputs import RunningTable
from newsvet.streaming.runner import StreamOptions, read_stream, start_foreach_batch

log = logging.getLogger(__name__)


class IntakeCounts:
    """Counts of messages, malformed messages, articles and verdicts per UTC hour."""

    COUNTS = (
        "n_messages",
        "n_malformed",
        "n_articles",
        *(f"n_{name}" for name in VERDICTS),
    )

    def __init__(self, spark: SparkSession, path: str):
        schema = ", ".join(
            ["hour_start timestamp", *(f"{name} bigint" for name in self.COUNTS)]
        )
        self._hours = RunningTable(spark, path, schema)

    def read(self) -> DataFrame:
        return self._hours.read()

    def start(
        self, requests: Source, checker: FactCheckSource, options: StreamOptions
    ) -> StreamingQuery:
        """Start the query that updates the counts. Its progress reports an ``articles`` metric per batch."""

        def count_by_title(df: DataFrame) -> DataFrame:
            return df.groupBy(
                utc_hour("sent_at").alias("hour_start"),
                null_if_empty("title").alias("title"),
            ).agg(
                F.count("*").alias("n_messages"),
                F.count_if(~F.col("parsed")).alias("n_malformed"),
                F.count_if(is_non_empty("content")).alias("n_articles"),
            )

        def process_batch(title_counts: DataFrame, batch: Batch) -> None:
            log.info(
                "intake: batch %d has %d articles",
                batch.number,
                title_counts.agg(F.sum("n_articles")).first()[0],
            )
            self._hours.update(
                batch,
                lambda hourly_counts: self._add(hourly_counts, title_counts, checker),
            )

        messages = decode_requests(read_stream(requests, options))
        observed = messages.observe(
            "articles", F.count_if(is_non_empty("content")).alias("n")
        )
        return start_foreach_batch(
            "intake", observed, process_batch, options, count_by_title
        )

    def _add(
        self,
        hourly_counts: DataFrame,
        title_counts: DataFrame,
        checker: FactCheckSource,
    ) -> DataFrame:
        rated = attach_ratings(
            title_counts, fetch_ratings(distinct_titles(title_counts), checker)
        )
        verdict_cols = {
            f"n_{name}": F.when(
                F.isnotnull("title") & (F.col("verdict") == name), F.col("n_messages")
            ).otherwise(0)
            for name in VERDICTS
        }
        combined = hourly_counts.unionByName(
            rated.withColumns(verdict_cols).select(*hourly_counts.columns)
        )
        return combined.groupBy("hour_start").agg(
            *(F.sum(name).alias(name) for name in self.COUNTS)
        )


class TrendingHeadlines:
    """Tracks the ``k`` most requested headlines per sliding window of ``hours`` hours, starting on each hour."""

    def __init__(self, spark: SparkSession, path: str, hours: int = 6, k: int = 5):
        self._hours = hours
        self._k = k
        self._counts = BatchTable(
            spark, f"{path}/counts", "hour bigint, title string, n bigint"
        )
        schema = "window_start timestamp, rank int, title string, n bigint, fake_news_rating string"
        self._leaders = RunningTable(spark, f"{path}/leaders", schema)

    def read(self) -> DataFrame:
        return self._leaders.read()

    def start(
        self, requests: Source, checker: FactCheckSource, options: StreamOptions
    ) -> StreamingQuery:
        def process_batch(batch_df: DataFrame, batch: Batch) -> None:
            self._counts.append(
                batch_df.groupBy("hour", "title").agg(F.count("*").alias("n")), batch
            )
            self._leaders.update(
                batch, lambda top_k: self._challenge(top_k, batch, checker)
            )

        valid_requests = filter_valid_titles(
            decode_requests(read_stream(requests, options))
        )
        hourly_titles = valid_requests.select(
            F.unix_seconds(utc_hour("sent_at")).alias("hour"), "title"
        )
        return start_foreach_batch("trending", hourly_titles, process_batch, options)

    def _challenge(
        self, top_k: DataFrame, batch: Batch, checker: FactCheckSource
    ) -> DataFrame:
        """Update each window's top k. Counts never decrease, so only this batch's headlines can enter it.

        Windows at the edges of the scanned range are undercounted. This is safe because the batch
        does not affect them and the higher count is kept.
        """
        batch_counts = self._counts.read_batch(batch)
        min_hour, max_hour = batch_counts.agg(F.min("hour"), F.max("hour")).first()
        span = (self._hours - 1) * HOUR_SECONDS
        counts_in_range = self._counts.read().where(
            F.col("hour").between(min_hour - span, max_hour + span)
        )
        window_starts = F.explode(
            F.sequence(F.col("hour") - span, "hour", F.lit(HOUR_SECONDS))
        )
        candidates = (
            counts_in_range.join(
                batch_counts.select("title").distinct(), "title", "left_semi"
            )
            .withColumn("start", window_starts)
            .groupBy(F.timestamp_seconds("start").alias("window_start"), "title")
            .agg(F.sum("n").alias("n"))
        )
        merged = (
            top_k.unionByName(candidates, allowMissingColumns=True)
            .groupBy("window_start", "title")
            .agg(F.max("n").alias("n"), F.max("fake_news_rating").alias("known_rating"))
        )
        new_top_k = materialize(
            top_rows_by_key(merged, ["window_start"], [F.desc("n"), "title"], self._k)
        )
        unrated_titles = distinct_titles(new_top_k.where(F.isnull("known_rating")))
        rated = attach_ratings(new_top_k, fetch_ratings(unrated_titles, checker))
        return rated.withColumn(
            "fake_news_rating", F.coalesce("known_rating", "fake_news_rating")
        )


class FrequentBigrams:
    """Tracks the stream's most frequent bigrams in a fixed-size summary (Misra and Gries 1982).

    Each batch is counted exactly and merged in (Agarwal et al. 2012). Regardless of batch boundaries,
    counts are underestimated by at most ``total / (capacity + 1)``. The null-bigram row holds the total.
    """

    def __init__(self, spark: SparkSession, path: str, capacity: int = 4_000):
        self._capacity = capacity
        self._summary = RunningTable(spark, path, "bigram string, n bigint")

    def read(self, min_share: float = 0.001) -> DataFrame:
        """Return every bigram whose share may reach ``min_share``, with its estimated count and the total."""
        summary = self._summary.read()
        with_total = summary.withColumn(
            "total", summary.where(F.isnull("bigram")).select("n").scalar()
        )
        threshold = F.col("total") * (min_share - 1 / (self._capacity + 1))
        return with_total.where(F.isnotnull("bigram") & (F.col("n") >= threshold))

    def start(
        self, requests: Source, text_prep: TextPreparation, options: StreamOptions
    ) -> StreamingQuery:
        def process_batch(articles: DataFrame, batch: Batch) -> None:
            self._summary.update(
                batch, lambda summary: self._merge(summary, text_prep.corpus(articles))
            )

        articles = filter_valid_content(decode_requests(read_stream(requests, options)))
        return start_foreach_batch("frequent bigrams", articles, process_batch, options)

    def _merge(self, summary: DataFrame, corpus: DataFrame) -> DataFrame:
        is_total = F.isnull("bigram")
        explode_with_total = "explode(array_append(bigrams, NULL)) AS bigram"
        exploded = corpus.selectExpr(
            "copies", "size(bigrams) AS length", explode_with_total
        )
        batch_counts = exploded.selectExpr(
            "bigram", "copies * if(bigram IS NULL, length, 1) AS n"
        )
        merged = (
            summary.unionByName(batch_counts)
            .groupBy("bigram")
            .agg(F.sum("n").alias("n"))
        )
        cutoff_rank = self._capacity + 2
        ranked = top_rows(merged, [F.desc("n"), "bigram"], cutoff_rank)
        cutoff = F.max(
            F.when(F.col("rank") == cutoff_rank, F.col("n")).otherwise(0)
        ).over(Window.partitionBy())
        return ranked.select(
            "bigram", (F.col("n") - F.when(is_total, 0).otherwise(cutoff)).alias("n")
        ).where("n > 0")
