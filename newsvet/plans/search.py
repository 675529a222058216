"""Search queries over the stored headlines, and the submission jobs that use them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsvet.jobs import headlines
from newsvet.jobs.upkeep import index_titles
from newsvet.operators import borrowing, matching
from newsvet.operators.ratings import attach_ratings
from newsvet.operators.requests import distinct_titles
from newsvet.operators.submissions import get_accepted_submissions
from newsvet.scratch import scratch_path
from newsvet.sources.channels import FileChannel
from newsvet.sources.stores import RatingsStore
from newsvet.sources.tables import Tables
from newsvet.streaming.runner import StreamOptions, await_all
from newsvet.streaming.submissions import (
    served_submissions_table,
    start_live_loop,
    start_submission_job,
)
from newsvet.streaming.title_index import LiveTitleIndex


def title_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the inverted index of stored headlines and return each term's weight per document."""
    output = index_titles(
        Tables(spark, data_dir).read("rated_articles"),
        scratch_path(spark, "title-index"),
    )
    return output.read("postings").drop("seq")


def title_index_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream requests into an index seeded with the stored headlines and return its term statistics."""
    tables = Tables(spark, data_dir)
    run_dir = scratch_path(spark, "live-index")
    index = LiveTitleIndex(spark, f"{run_dir}/index").seed(
        tables.read_spread("rated_articles")
    )
    await_all(
        index.start(
            tables.channel("request_messages"), StreamOptions(f"{run_dir}/progress")
        )
    )
    return index.terms()


def title_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 10 most relevant stored articles for each submitted headline."""
    tables = Tables(spark, data_dir)
    return matching.search_titles(
        distinct_titles(tables.read("submissions")), tables.read("rated_articles")
    )


def best_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submission's most relevant stored article and its rating, with no score threshold."""
    tables = Tables(spark, data_dir)
    submissions = get_accepted_submissions(
        tables.read("submissions").select("submission_id", "title")
    )
    return matching.describe_best_hits(submissions, tables.read("rated_articles"))


def approx_best_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an article with at least 90% of the top score for each submitted headline."""
    tables = Tables(spark, data_dir)
    return matching.find_approx_best_hits(
        distinct_titles(tables.read("submissions")), tables.read("rated_articles")
    )


def strict_best_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each submitted headline's best match, ignoring stop words, if it meets the score threshold."""
    tables = Tables(spark, data_dir)
    titles = distinct_titles(tables.read("submissions"))
    return matching.strict_best_hits(
        titles, tables.read("rated_articles"), tables.stop_words()
    )


def stop_word_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return submitted headlines that would reuse content from an article matched only on stop words."""
    tables = Tables(spark, data_dir)
    return matching.stop_word_matches(
        tables.read("submissions"), tables.read("rated_articles"), tables.stop_words()
    )


def related_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 3 related articles for each stored article and whether their verdicts match."""
    return matching.related_articles(Tables(spark, data_dir).read("rated_articles"))


def content_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each stored article's content back to the article it originated from."""
    return borrowing.trace_content_lineage(
        Tables(spark, data_dir).read_spread("rated_articles")
    )


def submit_headlines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each submission's content, publish it as a request, and return the published requests."""
    tables = Tables(spark, data_dir)
    run_dir = scratch_path(spark, "submit")
    requests = FileChannel(spark, f"{run_dir}/requests")
    submissions = tables.read("submissions")
    articles = tables.read("rated_articles")
    headlines.submit(
        submissions, articles, tables.checker(), requests, f"{run_dir}/output"
    )
    return headlines.read_published(spark, requests.path).drop("submitted_at")


def verification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a report of each submitted headline's best stored match and all its fact-check claims."""
    tables = Tables(spark, data_dir)
    submissions = tables.read("submissions")
    articles = tables.read("rated_articles")
    return headlines.report(
        submissions, articles, tables.checker(), scratch_path(spark, "report")
    ).read("report")


def check_headlines_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish, rate and store the submitted headlines, then look each up in the updated store."""
    tables = Tables(spark, data_dir)
    run_dir = scratch_path(spark, "check")
    submissions = tables.read("submissions")
    articles = tables.read("rated_articles")
    return headlines.check_end_to_end(
        submissions, articles, tables.checker(), run_dir
    ).read("checks")


def submission_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the streaming submission job and return the published requests."""
    tables = Tables(spark, data_dir)
    run_dir = scratch_path(spark, "serve")
    requests = FileChannel(spark, f"{run_dir}/requests")
    options = StreamOptions(f"{run_dir}/progress")
    submissions = tables.channel("submissions")
    articles = tables.read("rated_articles")
    await_all(
        start_submission_job(
            submissions,
            articles,
            tables.checker(),
            requests,
            f"{run_dir}/rejects",
            options,
        )
    )
    return headlines.read_published(spark, requests.path)


def live_submission_loop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alternate between serving and storing submissions, and return each one's content source and rating."""
    tables = Tables(spark, data_dir)
    run_dir = scratch_path(spark, "live")
    store = RatingsStore(spark, f"{run_dir}/ratings").seed(
        tables.read("rated_articles")
    )
    served = served_submissions_table(spark, f"{run_dir}/served")
    options = StreamOptions(f"{run_dir}/progress")
    submissions = tables.channel("submissions")
    requests = FileChannel(spark, f"{run_dir}/requests")
    await_all(
        start_live_loop(
            submissions,
            store,
            tables.checker(),
            served,
            f"{run_dir}/rejects",
            options,
            requests,
        )
    )
    ratings = store.read().where(F.col("doc_id") == F.col("title"))
    return attach_ratings(served.read().drop("feed", "batch_id"), ratings)
