"""Dashboard panels updated incrementally from store changes instead of being recomputed.

``catch_up`` applies new batches from every job that writes to a store. It is safe to call at any
time and from anywhere, typically as a stream's ``after_batch`` callback, and never counts a batch twice.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsvet.functions.ratings import or_unknown, verdict
from newsvet.functions.text import split_bigrams
from newsvet.operators.dashboard import (
    TOP_BIGRAMS,
    TOP_TITLES,
    as_panel,
    rating_topic_matrix,
    topic_weight_histogram,
    with_share,
)
from newsvet.operators.ordering import top_rows
from newsvet.operators.requests import filter_valid_titles
from newsvet.operators.text import count_copies
from newsvet.scratch import materialize
from newsvet.sources.batch_table import BatchTable
from newsvet.sources.outputs import RunningTable
from newsvet.sources.stores import RatingsStore

_PANEL_KEY_COLUMNS = ("panel", "label", "slot")


def _rating_deltas(changes: DataFrame) -> DataFrame:
    return changes.select(
        or_unknown("fake_news_rating").alias("rating"), F.col("sign").alias("n")
    )


class RatingSharePanel:
    """Tracks the share of each rating in a store."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = RunningTable(spark, path, "rating string, n bigint, share double")

    def read(self) -> DataFrame:
        return self._table.read()

    def catch_up(self, store: RatingsStore) -> None:
        def apply_changes(panel: DataFrame, offsets: tuple[int, int]) -> DataFrame:
            combined = panel.select("rating", "n").unionByName(
                _rating_deltas(store.changes(*offsets))
            )
            return with_share(
                materialize(
                    combined.groupBy("rating").agg(F.sum("n").alias("n")).where("n > 0")
                )
            )

        self._table.follow([store.end], apply_changes)


class LiveDashboard:
    """Maintains all six panels of ``build_all_panels`` over a ratings store and a topics store."""

    def __init__(
        self, spark: SparkSession, path: str, ratings: RatingsStore, topics: BatchTable
    ):
        self._ratings = ratings
        self._topics = topics
        self._panels = RunningTable(
            spark, f"{path}/panels", "panel string, label string, slot int, n bigint"
        )
        self._counts = BatchTable(
            spark, f"{path}/counts", "panel string, label string, n bigint"
        )

    def read(self) -> DataFrame:
        return self._panels.read()

    def catch_up(self) -> None:
        self._panels.follow([self._ratings.end, self._topics.end], self._adjust)

    def _adjust(
        self,
        panels: DataFrame,
        rating_range: tuple[int, int],
        topic_range: tuple[int, int],
    ) -> DataFrame:
        is_ranking = F.col("panel").isin("top_titles", "top_bigrams")
        counts = [panels.where(~is_ranking)]
        top_k = panels.where(is_ranking)
        if rating_range[0] < rating_range[1]:
            counts += self._after_ratings(
                self._ratings.changes(*rating_range),
                self._topics.read_between(0, topic_range[0]),
            )
        if topic_range[0] < topic_range[1]:
            counts += self._after_articles(
                self._topics.read_between(*topic_range), rating_range[1]
            )
            top_k = self._challenge(top_k, *topic_range)
        totals = (
            reduce(DataFrame.unionByName, counts)
            .groupBy(*_PANEL_KEY_COLUMNS)
            .agg(F.sum("n").alias("n"))
        )
        return totals.where("n > 0").unionByName(top_k)

    @staticmethod
    def _after_ratings(changes: DataFrame, articles: DataFrame) -> list[DataFrame]:
        """Return the panel deltas caused by rating changes, given the articles already counted."""
        changes = materialize(changes.select("doc_id", "fake_news_rating", "sign"))
        deltas = _rating_deltas(changes)
        affected = articles.join(
            changes.select(F.col("doc_id").alias("title")), "title", "left_semi"
        )
        return [
            as_panel("rating_share", deltas, "rating"),
            as_panel(
                "verdict_counts",
                deltas.withColumn("verdict", verdict("rating")),
                "verdict",
            ),
            as_panel(
                "rating_topic_matrix",
                rating_topic_matrix(changes, affected, F.col("sign")),
                "rating",
                "topic",
            ),
        ]

    def _after_articles(
        self, articles: DataFrame, rating_offset: int
    ) -> list[DataFrame]:
        ratings = self._ratings.read(
            articles.select(F.col("title").alias("doc_id")).distinct(), rating_offset
        )
        return [
            as_panel(
                "rating_topic_matrix",
                rating_topic_matrix(ratings, articles),
                "rating",
                "topic",
            ),
            as_panel(
                "topic_weight_histogram",
                topic_weight_histogram(articles),
                "topic",
                "bucket",
            ),
        ]

    def _count(self, after: int, through: int) -> DataFrame:
        articles = self._topics.read_between(after, through)
        titles = filter_valid_titles(articles).selectExpr(
            "'top_titles' AS panel", "title AS label", "1L AS copies"
        )
        text_counts = count_copies(articles, "bigrams")
        bigrams = text_counts.select(
            F.lit("top_bigrams"), F.explode(split_bigrams("bigrams")), "copies"
        )
        return (
            titles.union(bigrams)
            .groupBy("panel", "label")
            .agg(F.sum("copies").alias("n"))
        )

    def _challenge(self, top_k: DataFrame, after: int, through: int) -> DataFrame:
        """Update the top-k rankings. Counts never decrease, so only labels from new articles can enter them.

        Filtering to those labels reshuffles the new counts, so it only pays off if they are the minority of rows.
        """
        self._counts.follow(through, self._count)
        counts = self._counts.read()
        is_new = F.col("batch_id") > after
        n_new, n_existing = counts.agg(F.count_if(is_new), F.count_if(~is_new)).first()
        if n_new < n_existing:
            counts = counts.join(counts.where(is_new), ["panel", "label"], "left_semi")
        totals = counts.groupBy("panel", "label").agg(F.sum("n").alias("n"))
        order = [F.desc("n"), "label"]

        def rank_panel(panel: str, k: int) -> DataFrame:
            in_panel = F.col("panel") == panel
            candidates = totals.where(in_panel).orderBy(*order).limit(k)
            combined = top_k.where(in_panel).drop("slot").unionByName(candidates)
            return top_rows(
                combined.groupBy("panel", "label").agg(F.max("n").alias("n")), order, k
            )

        ranked = rank_panel("top_titles", TOP_TITLES).unionByName(
            rank_panel("top_bigrams", TOP_BIGRAMS)
        )
        return ranked.withColumnRenamed("rank", "slot")
