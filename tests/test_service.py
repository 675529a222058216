"""Tests for jobs that share a request stream or a store."""

import json
from dataclasses import replace
from functools import partial

import pytest

from newsvet.jobs import headlines
from newsvet.jobs.upkeep import refresh_ratings
from newsvet.operators.dashboard import build_all_panels, rating_counts, with_share
from newsvet.operators.title_index import TitleIndex
from newsvet.parallel import run_concurrently
from newsvet.plans import (
    ratings,
    ratings_sql,
    requests,
    requests_sql,
    service,
    service_sql,
)
from newsvet.sources.batch_table import Batch
from newsvet.sources.channels import LATEST, MESSAGE_SCHEMA
from newsvet.sources.files import BulkFolder
from newsvet.sources.stores import append_loaded_topics, open_topics_store
from newsvet.sources.tables import SCHEMAS
from newsvet.streaming import intake
from newsvet.streaming.dashboard import LiveDashboard, RatingSharePanel
from newsvet.streaming.fan_out import FanOut
from newsvet.streaming.runner import StreamOptions, await_all
from newsvet.streaming.store_index import StoreIndex
from newsvet.streaming.submissions import start_submission_job
from tests.awkward_rows import TABLES
from tests.support import (
    FileStreamFeeder,
    assert_same_rows,
    timestamp_at,
    encode_json,
    make_df,
    collect_sorted_rows,
    run_sql,
)
from tests.test_streams import StreamTestHarness, crash_before_commit


@pytest.fixture
def rig(spark, awkward_dir, tmp_path):
    return StreamTestHarness(spark, awkward_dir, tmp_path)


def test_publishers_share_one_sequence_so_latest_request_wins(spark, rig, tmp_path):
    def make_articles(content: str):
        rows = [
            (title, 9 - n, 1, title, content, None) for n, title in enumerate("abc")
        ]
        return make_df(spark, SCHEMAS["rated_articles"], rows)

    submissions = FileStreamFeeder(
        spark, tmp_path / "submitted", SCHEMAS["submissions"]
    )
    submissions.send([(1, timestamp_at(0), "a"), (0, timestamp_at(0), "b")])
    job_args = (
        rig.checker,
        rig.requests,
        str(tmp_path / "untitled"),
        StreamOptions(str(tmp_path / "serving")),
    )
    start_job = partial(
        start_submission_job, submissions.channel, make_articles("newest"), *job_args
    )

    for _ in range(2):
        headlines.republish(make_articles("old"), rig.requests, Batch("again"))
    batch_submissions = make_df(
        spark,
        SCHEMAS["submissions"],
        [(2, timestamp_at(0), "a"), (1, timestamp_at(0), "c")],
    )
    headlines.submit(
        batch_submissions, make_articles("newer"), rig.checker, rig.requests, rig.output
    )
    crash_before_commit(start_job)
    published = collect_sorted_rows(rig.requests.read(), "seq", "value")
    await_all(start_job())

    assert (
        collect_sorted_rows(rig.requests.read(), "seq", "value") == published
        and len(dict(published)) == 7
    )
    assert "".join(json.loads(value)["title"] for _, value in published) == "cbacaba"
    archive = intake.request_archive_table(spark, str(tmp_path / "archive"))
    archive_options = StreamOptions(str(tmp_path / "own"))
    await_all(
        rig.start_rating(),
        intake.start_archive_job(rig.requests, archive, archive_options),
    )
    assert collect_sorted_rows(rig.store.read(), "title", "content") == [
        ("a", "newest"),
        ("b", "newest"),
        ("c", "newer"),
    ]
    assert len(set(collect_sorted_rows(archive.read(), "doc_id"))) == 7


def test_seq_stays_unique_after_concurrent_publishes_and_empty_batch(spark, rig):
    messages = make_df(
        spark, MESSAGE_SCHEMA, [(seq, timestamp_at(0), b"{}") for seq in range(5)]
    )
    run_concurrently(
        *(partial(rig.requests.publish, messages, Batch(feed)) for feed in "abc")
    )
    rig.requests.publish(messages.limit(0), Batch("a", 1))
    rig.requests.publish(messages, Batch("a", 2))
    assert len(set(collect_sorted_rows(rig.requests.read(), "seq"))) == 20


def test_panels_and_store_index_stay_in_sync_with_all_writers(
    spark, awkward, rig, tmp_path
):
    store = rig.store.seed(rig.articles)
    topics = open_topics_store(spark, str(tmp_path / "topics"))
    panel = RatingSharePanel(spark, str(tmp_path / "panel"))
    index = StoreIndex(spark, str(tmp_path / "index"))
    dashboard = LiveDashboard(spark, rig.output, store, topics)
    articles = awkward.read("topic_articles")

    def catch_up() -> None:
        run_concurrently(
            lambda: panel.catch_up(store),
            lambda: index.catch_up(store),
            dashboard.catch_up,
        )

    def make_options(job_name: str) -> StreamOptions:
        return StreamOptions(str(tmp_path / job_name)).then(catch_up)

    append_loaded_topics(topics, articles.where("doc_id IN ('a', 'c', 'f')"))
    start_relay = partial(
        intake.start_relay_job,
        awkward.channel("result_messages"),
        store,
        rig.rejects,
        make_options("a"),
    )
    crash_before_commit(start_relay)
    await_all(start_relay())
    refresh_ratings(store, awkward.read("factcheck_responses"))
    store.compact()
    append_loaded_topics(topics, articles, Batch.single())
    files = awkward.channel("bulk_files")
    quarantine_path = str(tmp_path / "refused")
    await_all(
        intake.start_bulk_merge_job(
            files, store, quarantine_path, make_options("b"), topics
        )
    )

    assert_same_rows(panel.read(), with_share(rating_counts(store.read())).toArrow())
    assert collect_sorted_rows(dashboard.read()) == collect_sorted_rows(
        build_all_panels(store.read(), topics.read())
    )
    assert_same_rows(
        index.searchable().postings(),
        TitleIndex.build(store.articles()).postings().toArrow(),
    )


def test_fan_out_jobs_have_independent_starting_offsets(spark, text, rig):
    topics = open_topics_store(spark, rig.output)
    jobs = FanOut(
        rig.requests, rig.checker, text, rig.store, topics, rig.rejects, rig.options
    )
    rig.feeder.send(
        [(1, timestamp_at(0), encode_json(title="backlog", content="word"))]
    )
    await_all(*replace(jobs, starts={"ratings": LATEST}).start(["ratings"]).values())
    rig.feeder.send([(2, timestamp_at(0), encode_json(title="new", content="word"))])
    await_all(*jobs.start().values())
    assert collect_sorted_rows(rig.store.read(), "title") == [("new",)]
    assert collect_sorted_rows(topics.read(), "title") == [("backlog",), ("new",)]


def test_bulk_files_of_any_name_and_size_are_merged_in_order(spark, rig, tmp_path):
    def write_and_merge(*names: str) -> list[tuple]:
        for name in names:
            bulk_entry = f'{{"index": {{"_index": "rated_articles", "_id": "d"}}}}\n{{"title": "{name}"}}\n'
            (tmp_path / "bulk" / name).write_text(
                bulk_entry * (5 if "large" in name else 1)
            )
        files = BulkFolder(spark, str(tmp_path / "bulk"), max_whole_bytes=200)
        await_all(
            intake.start_bulk_merge_job(
                files, rig.store, rig.rejects, replace(rig.options, start=LATEST)
            )
        )
        return collect_sorted_rows(rig.store.read(), "title", "version")

    (tmp_path / "bulk").mkdir()
    assert write_and_merge("backlog.txt") == []
    assert write_and_merge("99.ndjson", "part 9+é%.txt", "part 10 [large].txt") == [
        ("part 10 [large].txt", 7)
    ]
    assert write_and_merge("a later one") == [("a later one", 8)]


def test_service_bootstraps_from_bulk_files(awkward, awkward_dir, tmp_path):
    for file_id, body in TABLES["bulk_files"]:
        (tmp_path / f"{file_id}.ndjson").write_bytes((body or "").encode())
    documents = service.documents_after_resuming(awkward, str(tmp_path))
    comparable_df = documents.drop("doc_id", "write_order", "topic_distribution")
    assert_same_rows(
        comparable_df, run_sql(awkward_dir, service_sql.DOCUMENTS_AFTER_RESUMING)
    )


def test_relay_query_drops_only_transport_metadata(spark, sample_dir):
    valid_messages = run_sql(
        sample_dir,
        f"SELECT seq, value FROM ({requests_sql.RESULTS}) WHERE doc IS NOT NULL",
    )
    expected = []
    for seq, value in collect_sorted_rows(valid_messages):
        payload = {
            name: field
            for name, field in json.loads(value).items()
            if name not in ("@version", "host")
        }
        expected.append((seq, sorted(payload), payload))
    relayed = collect_sorted_rows(
        requests.results_relay(spark, sample_dir), "seq", "field_names", "doc"
    )
    assert (
        [(seq, names, json.loads(doc)) for seq, names, doc in relayed] == expected != []
    )


def test_cache_query_looks_up_each_title_once_and_caches_only_successes(
    spark, awkward_dir
):
    expected_sql = f"""
        SELECT title, v.n_requests, fake_news_rating, outcome = 'answered' AS cached, 1 AS lookups
        FROM ({ratings_sql.HEADLINE_VERDICTS}) v JOIN ({ratings_sql.FACTCHECK_LOOKUP}) USING (title)
    """
    assert_same_rows(
        ratings.rating_cache_stream(spark, awkward_dir),
        run_sql(awkward_dir, expected_sql),
    )
