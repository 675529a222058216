"""Match headlines to stored articles and audit the search results."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsvet.functions.bm25 import quantize_score
from newsvet.functions.ratings import verdict
from newsvet.functions.text import shared_terms
from newsvet.operators.ordering import top_rows_by_key
from newsvet.operators.partitioning import skew_join
from newsvet.operators.requests import distinct_titles
from newsvet.operators.search import TitleSearch
from newsvet.operators.stop_words import StopWords
from newsvet.operators.tiling import TilingConfig
from newsvet.operators.title_index import TitleIndex
from newsvet.parallel import run_concurrently

# Minimum score, excluding stop words, for a matched article's text to count as related.
STRICT_MIN_SCORE = 5.0

_COMMON_TERM_THRESHOLD = 48


class ArticleMatcher:
    """Finds stored articles by title. If no ``index`` is given, one is built and reused across calls."""

    def __init__(self, articles: DataFrame, index: TitleIndex | None = None):
        self._articles = articles.select(
            "doc_id", F.struct(*articles.columns).alias("hit")
        )
        self._search = TitleSearch(index or TitleIndex.build(articles))

    def match(self, headlines: DataFrame) -> DataFrame:
        """Add the best-matching article as the struct ``hit``, with its ``score``. Titles must be distinct.

        Any shared term counts as a hit, regardless of score. Unmatched headlines get nulls.
        """
        hits = skew_join(self._search.hits(headlines), self._articles, "doc_id")
        return headlines.join(hits.select("title", "score", "hit"), "title", "left")


def search_titles(headlines: DataFrame, articles: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` most relevant articles for each distinct headline."""
    return TitleSearch(TitleIndex.build(articles), k).hits(headlines)


def find_approx_best_hits(
    headlines: DataFrame, articles: DataFrame, quality: float = 0.9
) -> DataFrame:
    """For each distinct headline, find an article scoring at least ``quality`` times the best score.

    Terms that are frequent on both sides use only their highest-weight postings. Term pairs are
    searched only for headlines whose score could still improve by more than the allowed error.
    """
    search = TitleSearch(
        TitleIndex.build(articles),
        quality=quality,
        tiling=TilingConfig(crowd=_COMMON_TERM_THRESHOLD),
    )
    hits = search.hits(headlines)
    return headlines.join(hits.drop("rank"), "title", "left")


def describe_best_hits(queries: DataFrame, articles: DataFrame) -> DataFrame:
    """Add each query's best-matching article, its rating, and the overlap between the two titles."""
    hit_details = (
        ArticleMatcher(articles)
        .match(distinct_titles(queries))
        .select(
            "title",
            "hit.doc_id",
            F.col("hit.title").alias("hit_title"),
            "hit.fake_news_rating",
            "score",
            F.size(shared_terms("title", "hit.title")).alias("shared_terms"),
            F.col("title").eqNullSafe(F.col("hit.title")).alias("same_title"),
        )
    )
    return skew_join(queries, hit_details, "title")


def strict_best_hits(
    headlines: DataFrame,
    articles: DataFrame,
    stop_words: StopWords,
    min_score: float = STRICT_MIN_SCORE,
) -> DataFrame:
    """Return each distinct headline's best hit that reaches ``min_score`` with stop words removed.

    ``changed`` flags results that differ from the plain search.
    """
    plain_hits, strict_hits = run_concurrently(
        lambda: TitleSearch(TitleIndex.build(articles)).hits(headlines),
        lambda: TitleSearch(TitleIndex.build(articles, stop_words)).hits(headlines),
    )
    qualifying_hits = strict_hits.where(
        quantize_score(F.col("score")) >= quantize_score(F.lit(min_score))
    )
    return (
        headlines.join(qualifying_hits, "title", "left")
        .join(
            plain_hits.select("title", F.col("doc_id").alias("plain_doc_id")),
            "title",
            "left",
        )
        .select(
            "title",
            "doc_id",
            "score",
            (~F.col("doc_id").eqNullSafe(F.col("plain_doc_id"))).alias("changed"),
        )
    )


def stop_word_matches(
    submissions: DataFrame, articles: DataFrame, stop_words: StopWords
) -> DataFrame:
    """Return the submitted headlines that share only stop words with their best-matching article."""
    headlines = submissions.groupBy("title").agg(
        F.count_distinct("submission_id").alias("n_submissions")
    )
    matches = ArticleMatcher(articles).match(headlines).where(F.isnotnull("score"))
    hit_details = matches.select(
        "title",
        "hit.doc_id",
        F.col("hit.title").alias("hit_title"),
        "score",
        shared_terms("title", "hit.title").alias("shared_terms"),
        "n_submissions",
    )
    return (
        stop_words.remove(hit_details, "shared_terms", "telling")
        .where(F.size("telling") == 0)
        .drop("telling")
    )


def related_articles(articles: DataFrame, k: int = 3) -> DataFrame:
    """Return the ``k`` most relevant other articles for each article, and whether their verdicts agree."""
    queries = articles.select(F.col("doc_id").alias("own_id"), "title")
    hits = TitleSearch(TitleIndex.build(articles), k + 1).hits(queries, "own_id")
    candidates = hits.toDF("doc_id", "rank_with_own", "related_doc_id", "score").where(
        "doc_id <> related_doc_id"
    )
    related = top_rows_by_key(candidates, ["doc_id"], ["rank_with_own"], k)
    verdicts = articles.select("doc_id", verdict("fake_news_rating").alias("verdict"))
    with_verdicts = skew_join(
        related.join(verdicts, "doc_id"),
        verdicts.toDF("related_doc_id", "other"),
        "related_doc_id",
    )
    return with_verdicts.selectExpr(
        "doc_id", "rank", "related_doc_id", "score", "verdict = other AS same_verdict"
    )
