"""Batch jobs for submitted headlines: request publishing, verification reports and end-to-end checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsvet.operators.factchecks import FactCheckSource
from newsvet.operators.matching import ArticleMatcher
from newsvet.operators.requests import (
    decode_requests,
    distinct_titles,
    encode_requests,
    filter_valid_titles,
    filter_missing_titles,
)
from newsvet.operators.submissions import (
    get_accepted_submissions,
    as_requests,
    resolve_content,
    verification_report,
)
from newsvet.operators.title_index import TitleIndex
from newsvet.parallel import run_concurrently
from newsvet.sources.batch_table import Batch
from newsvet.sources.channels import MESSAGE_SCHEMA, Channel, FileChannel
from newsvet.sources.outputs import VersionedOutput
from newsvet.sources.stores import RatingsStore
from newsvet.streaming.rating import start_rating_job
from newsvet.streaming.runner import StreamOptions, await_all
from newsvet.streaming.store_index import StoreIndex


def _match_titles(
    submissions: DataFrame,
    articles: DataFrame,
    index: TitleIndex | None,
    output_dir: str,
) -> DataFrame:
    """Return the best article match per distinct title, concurrently writing untitled submissions to ``rejects``."""
    return run_concurrently(
        lambda: ArticleMatcher(articles, index).match(distinct_titles(submissions)),
        lambda: filter_missing_titles(submissions)
        .distinct()
        .write.parquet(f"{output_dir}/rejects"),
    )[0]


def _publish(
    submissions: DataFrame,
    matches: DataFrame,
    checker: FactCheckSource,
    requests: Channel,
) -> None:
    resolved = resolve_content(get_accepted_submissions(submissions), matches, checker)
    requests.publish(encode_requests(as_requests(resolved)), Batch.single())


def _write_report(
    submissions: DataFrame,
    matches: DataFrame,
    checker: FactCheckSource,
    output_dir: str,
) -> None:
    verification_report(distinct_titles(submissions), matches, checker).write.parquet(
        f"{output_dir}/report"
    )


def submit(
    submissions: DataFrame,
    articles: DataFrame,
    checker: FactCheckSource,
    requests: Channel,
    output_path: str,
    index: TitleIndex | None = None,
) -> VersionedOutput:
    """Publish one request per submission with a title, and write the rest to the ``rejects`` output.

    Each run publishes its entire input; use ``start_submission_job`` for incremental processing.
    If no saved or incrementally maintained ``index`` is provided, one is built from the articles.
    """
    output = VersionedOutput(submissions.sparkSession, output_path)
    with output.replace() as version:
        _publish(
            submissions,
            _match_titles(submissions, articles, index, version.path),
            checker,
            requests,
        )
    return output


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the requests in a file channel and decode them back into submissions."""
    messages = FileChannel(
        spark, path, f"{MESSAGE_SCHEMA}, submission_id bigint, origin string"
    ).read()
    requests = decode_requests(messages.where(F.isnotnull("submission_id")))
    return requests.select(
        "submission_id",
        F.col("sent_at").alias("submitted_at"),
        "title",
        "content",
        "origin",
    )


def report(
    submissions: DataFrame,
    articles: DataFrame,
    checker: FactCheckSource,
    output_path: str,
    index: TitleIndex | None = None,
) -> VersionedOutput:
    """Write each submitted headline's match and claims to ``report``, and untitled submissions to ``rejects``."""
    output = VersionedOutput(submissions.sparkSession, output_path)
    with output.replace() as version:
        _write_report(
            submissions,
            _match_titles(submissions, articles, index, version.path),
            checker,
            version.path,
        )
    return output


def serve(
    submissions: DataFrame,
    store: RatingsStore,
    index: StoreIndex,
    checker: FactCheckSource,
    requests: Channel,
    output_path: str,
) -> VersionedOutput:
    """Combine ``submit`` and ``report`` using a single index search, without modifying the index or the store.

    The ``matches`` output contains each headline's ``hit``, as stored, and its ``score``.
    """
    output = VersionedOutput(submissions.sparkSession, output_path)
    with output.replace() as version:
        _match_titles(
            submissions, store.read(), index.searchable(), version.path
        ).write.parquet(f"{version.path}/matches")
        matches = submissions.sparkSession.read.parquet(f"{version.path}/matches")
        run_concurrently(
            lambda: _publish(submissions, matches, checker, requests),
            lambda: _write_report(submissions, matches, checker, version.path),
        )
    return output


def check_end_to_end(
    submissions: DataFrame,
    articles: DataFrame,
    checker: FactCheckSource,
    output_path: str,
) -> VersionedOutput:
    """Publish the submissions, stream them into a copy of the store, then search the updated copy.

    The ``checks`` output contains each headline's stored document and its best match, which may be a
    different document. Intermediate results are written to ``requests``, ``ratings`` and ``rejects``.
    """
    spark = submissions.sparkSession
    output = VersionedOutput(spark, output_path)
    with output.replace() as version:
        requests = FileChannel(spark, f"{version.path}/requests")
        _publish(
            submissions,
            _match_titles(submissions, articles, None, version.path),
            checker,
            requests,
        )

        store = RatingsStore(spark, f"{version.path}/ratings").seed(articles)
        options = StreamOptions(f"{version.path}/progress")
        await_all(
            start_rating_job(
                requests, checker, store, f"{version.path}/refused", options
            )
        )

        updated_articles = store.articles()
        origins = (
            read_published(spark, requests.path)
            .select(F.col("title").alias("doc_id"), "origin")
            .distinct()
        )
        submitted_docs = updated_articles.join(origins, "doc_id").select(
            "title", "content", "origin", "fake_news_rating", "version"
        )
        hit_cols = (
            F.col("hit.doc_id").alias("hit_doc_id"),
            F.col("hit.content").alias("hit_content"),
        )
        ArticleMatcher(updated_articles).match(submitted_docs).select(
            *submitted_docs.columns, *hit_cols
        ).write.parquet(f"{version.path}/checks")
    return output


def republish(
    articles: DataFrame, requests: Channel, batch: Batch | None = None
) -> None:
    """Republish every article with a title as a request, oldest first, for reprocessing.

    Reruns with the same ``batch`` are idempotent.
    """
    replay_df = filter_valid_titles(articles).select(
        "seq", F.current_timestamp().alias("sent_at"), "doc_id", "title", "content"
    )
    requests.publish(encode_requests(replay_df), batch or Batch.single())
