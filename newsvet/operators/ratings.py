"""Attach fact-check ratings to requests and stored articles."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsvet.functions.arrays import pushdown_barrier
from newsvet.functions.ratings import UNKNOWN_RATING, or_unknown, verdict
from newsvet.operators.factchecks import FactCheckSource, extract_ratings
from newsvet.operators.ordering import forward_fill, latest_by_key
from newsvet.operators.partitioning import skew_join
from newsvet.operators.requests import filter_valid_titles
from newsvet.parallel import run_concurrently
from newsvet.scratch import materialize


def fetch_ratings(headlines: DataFrame, source: FactCheckSource) -> DataFrame:
    """Look up distinct headlines and return ``title``, ``status`` and ``fake_news_rating`` per response."""
    return extract_ratings(source(headlines.select("title"))).select(
        "title", "status", "fake_news_rating"
    )


def attach_ratings(df: DataFrame, ratings: DataFrame) -> DataFrame:
    """Add ``fake_news_rating`` and its ``verdict`` by exact title match. The rating defaults to "Unknown"."""
    rated = skew_join(df, ratings.select("title", "fake_news_rating"), "title")
    return rated.withColumns(
        {
            "fake_news_rating": or_unknown("fake_news_rating"),
            "verdict": verdict("fake_news_rating"),
        }
    )


def build_headline_documents(requests: DataFrame) -> DataFrame:
    """Build one ratings store document per headline, with its latest content and write count."""
    messages = filter_valid_titles(requests).select("title", "seq", "content")
    latest = latest_by_key(
        messages, ["title"], ["seq"], version=F.count("*"), first_seq=F.min("seq")
    )
    return latest.withColumn("doc_id", F.col("title"))


def ratings_as_of(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return each request with its rating as of the time it was sent, and its current rating.

    Responses and requests are merged into one timeline per headline, so each request matches at most
    one response. When timestamps are equal, the response sorts before the request.
    """
    ratings, request_events = run_concurrently(
        lambda: materialize(extract_ratings(filter_valid_titles(responses)).distinct()),
        lambda: materialize(
            filter_valid_titles(requests).selectExpr(
                "title", "sent_at AS at", "true AS is_request", "seq"
            )
        ),
    )
    response_events = ratings.select(
        "title",
        F.col("fetched_at").alias("at"),
        F.lit(False).alias("is_request"),
        F.col("response_id").alias("seq"),
        F.struct("response_id", "fake_news_rating").alias("reply"),
    )
    timeline = response_events.unionByName(request_events, allowMissingColumns=True)
    filled = forward_fill(
        timeline, "title", ["at", "is_request", "seq"], "reply", "known"
    ).where("is_request")
    rated = attach_ratings(filled, latest_by_key(ratings, ["title"], ["response_id"]))
    as_of_rating = or_unknown("known.fake_news_rating")
    current_rating = F.col("fake_news_rating")
    return rated.select(
        "seq",
        "title",
        "known.response_id",
        as_of_rating.alias("rating_then"),
        current_rating.alias("rating_now"),
        (as_of_rating != current_rating).alias("changed"),
    )


def refresh_article_ratings(articles: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the articles with a stale rating, updated to their headline's latest known rating.

    Failed and empty lookups are ignored, so they never overwrite an existing rating.
    """
    ratings = extract_ratings(responses).select(
        "title",
        "response_id",
        pushdown_barrier(F.col("fake_news_rating")).alias("fresh"),
    )
    latest_ratings = latest_by_key(
        ratings.where(F.col("fresh") != UNKNOWN_RATING), ["title"], ["response_id"]
    )
    return (
        skew_join(articles, latest_ratings, "title", "inner")
        .where(~F.col("fresh").eqNullSafe(F.col("fake_news_rating")))
        .withColumn("fake_news_rating", F.col("fresh"))
        .select(*articles.columns)
    )
