"""Check that streaming results are unaffected by micro-batch boundaries, input order, restarts and replays."""

import random
from collections import Counter
from contextlib import contextmanager
from dataclasses import replace
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from newsvet.jobs.headlines import read_published
from newsvet.operators.classifier import StoryClassifier
from newsvet.operators.search import TitleSearch
from newsvet.operators.store_audits import diff_store_snapshots, join_stores_by_title
from newsvet.plans import files_sql, ratings_sql, requests_sql, search_sql, topics_sql
from newsvet.scratch import scratch_scope
from newsvet.sources.channels import EARLIEST, LATEST, FileChannel
from newsvet.sources.factcheck import RatingCache
from newsvet.sources.files import BulkFolder
from newsvet.sources.stores import (
    RatingsStore,
    open_quarantine_table,
    open_topics_store,
)
from newsvet.sources.tables import SCHEMAS, Tables
from newsvet.streaming import intake, runner
from newsvet.streaming.dashboard import RatingSharePanel
from newsvet.streaming.fan_out import FanOut
from newsvet.streaming.monitors import FrequentBigrams, IntakeCounts, TrendingHeadlines
from newsvet.streaming.rating import start_rating_job
from newsvet.streaming.result_matching import ResultMatcher
from newsvet.streaming.runner import StreamOptions, await_all
from newsvet.streaming.submissions import (
    rejected_submissions_table,
    start_submission_job,
)
from newsvet.streaming.title_index import LiveTitleIndex
from newsvet.streaming.verdicts import start_verdict_job, verdict_table
from tests.awkward_rows import MOON_TITLE, TABLES
from tests.support import (
    FileStreamFeeder,
    assert_same_rows,
    timestamp_at,
    encode_json,
    make_df,
    collect_sorted_rows,
    run_sql,
)

STORE_COLUMNS = ("doc_id", "title", "content", "fake_news_rating", "version")


def split_out_of_order(rows):
    """Split rows into two interleaved batches in reverse order, with the last row in the first batch."""
    return rows[::-2], rows[-2::-2]


def generate_skewed_messages(seed, n, span_seconds):
    """Generate messages with out-of-order timestamps, about a third of which share one title."""
    rng = random.Random(seed)
    titles = rng.choices(["hot", *"abcdefghijkl"], [6, *[1] * 12], k=n)
    return [
        (seq, timestamp_at(rng.randrange(span_seconds)), encode_json(title=title))
        for seq, title in enumerate(titles)
    ]


def crash_before_commit(start_job):
    """Run a job and make it fail after writing its batch but before committing the checkpoint."""

    @contextmanager
    def failing_scope(spark):
        with scratch_scope(spark):
            yield
        raise RuntimeError("simulated crash")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated crash"
    ):
        patch.setattr(runner, "scratch_scope", failing_scope)
        await_all(start_job())


def run_with_restart_and_replay(start_job, send, batches):
    """Restart the job after the first batch, then force a replay of the second by crashing before commit."""
    first_batch, second_batch = batches
    send(first_batch)
    await_all(start_job())
    send(second_batch)
    crash_before_commit(start_job)
    await_all(start_job())


class StreamTestHarness:
    """Provides the edge-case tables and fresh directories for a job's inputs, outputs and checkpoint."""

    def __init__(self, spark, data_dir, folder):
        tables = Tables(spark, data_dir)
        self.articles = tables.read("rated_articles")
        self.checker = tables.checker()
        self.feeder = FileStreamFeeder(spark, folder / "requests")
        self.requests = self.feeder.channel
        self.store = RatingsStore(spark, str(folder / "store"))
        self.rejects = str(folder / "rejects")
        self.output = str(folder / "output")
        self.options = StreamOptions(str(folder / "progress"))
        self.sql = partial(run_sql, data_dir)

    def run_on_requests(self, start_job):
        run_with_restart_and_replay(
            start_job, self.feeder.send, split_out_of_order(TABLES["request_messages"])
        )

    def start_rating(self, **kwargs):
        return start_rating_job(
            self.requests,
            self.checker,
            self.store,
            self.rejects,
            self.options,
            **kwargs,
        )


@pytest.fixture
def rig(spark, awkward_dir, tmp_path):
    return StreamTestHarness(spark, awkward_dir, tmp_path)


def test_rating_job_with_cache_and_panel(spark, awkward, rig):
    lookups = Counter()

    def counting_checker(headlines):
        lookups.update(title for (title,) in collect_sorted_rows(headlines))
        return awkward.checker()(headlines)

    rig.checker = counting_checker
    rig.store.seed(rig.articles)
    cache = RatingCache(spark, f"{rig.output}/cache")
    panel = RatingSharePanel(spark, f"{rig.output}/panel")
    rig.run_on_requests(lambda: rig.start_rating(cache=cache, panel=panel))

    assert_same_rows(
        rig.store.read().select(*STORE_COLUMNS),
        rig.sql(ratings_sql.RATINGS_STORE_AFTER_REQUESTS),
    )
    assert_same_rows(panel.read(), rig.sql(ratings_sql.RATING_SHARE_AFTER_REQUESTS))
    rejects_sql = f"SELECT seq, reason, value FROM ({requests_sql.REQUEST_REJECTS}) JOIN request_messages USING (seq)"
    quarantined = (
        open_quarantine_table(spark, rig.rejects)
        .read()
        .select("seq", "reason", "value")
    )
    assert_same_rows(quarantined, rig.sql(f"{rejects_sql} WHERE job = 'ratings'"))
    outcomes = collect_sorted_rows(
        rig.sql(ratings_sql.FACTCHECK_LOOKUP), "title", "outcome"
    )
    assert collect_sorted_rows(cache.usage()) == [
        (title, outcome == "answered", lookups[title]) for title, outcome in outcomes
    ]
    assert lookups[MOON_TITLE] == 1


def test_failed_lookup_is_retried_in_next_batch(spark, rig):
    for seq in (1, 2):
        rig.feeder.send([(seq, timestamp_at(0), encode_json(title="Failing"))])
    rig.requests = replace(rig.requests, files_per_batch=1)
    cache = RatingCache(spark, rig.output)
    await_all(rig.start_rating(cache=cache))
    assert collect_sorted_rows(cache.usage()) == [("Failing", False, 2)]


def test_starting_from_latest_skips_only_initial_backlog(rig):
    for seq, starting_offset in enumerate([LATEST, LATEST, EARLIEST]):
        rig.feeder.send([(seq, timestamp_at(0), encode_json(title=f"message {seq}"))])
        rig.options = replace(rig.options, start=starting_offset)
        await_all(rig.start_rating())
    assert collect_sorted_rows(rig.store.read(), "title", "version") == [
        ("message 1", 1),
        ("message 2", 1),
    ]


def test_job_with_trigger_interval_keeps_processing_new_data(rig):
    rig.options = replace(rig.options, interval="200 milliseconds")
    job = rig.start_rating()
    try:
        for seq in (1, 2):
            rig.feeder.send([(seq, timestamp_at(0), encode_json(title="Wolves"))])
            # The first call may return based on a file listing taken before the new file arrived.
            job.processAllAvailable()
            job.processAllAvailable()
            assert collect_sorted_rows(rig.store.read(), "title", "version") == [
                ("Wolves", seq)
            ]
    finally:
        job.stop()


def test_micro_batches_use_aqe_to_handle_skew(rig, capsys):
    def explain_join(batch_df, batch):
        batch_df.join(batch_df.groupBy("seq").count(), "seq").explain()

    rig.feeder.send(TABLES["request_messages"])
    await_all(
        runner.start_foreach_batch(
            "explain",
            runner.read_stream(rig.requests, rig.options),
            explain_join,
            rig.options,
        )
    )
    assert "AdaptiveSparkPlan" in capsys.readouterr().out


def test_empty_batch_skips_lookup_and_write(rig, tmp_path):
    rig.feeder.send([])
    rig.checker = lambda _: pytest.fail("asked")
    await_all(rig.start_rating())
    assert sorted(path.name for path in tmp_path.iterdir()) == ["progress", "requests"]


def test_batch_is_replayed_after_write_failure(rig):
    def failing_upsert(*_):
        raise OSError("disk full")

    rig.feeder.send([(1, timestamp_at(0), encode_json(title="Wolves"))])
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        StreamingQueryException, match="disk full"
    ):
        patch.setattr(rig.store, "upsert", failing_upsert)
        await_all(rig.start_rating())
    await_all(rig.start_rating())
    assert collect_sorted_rows(rig.store.read(), "title", "version") == [("Wolves", 1)]


def test_archive_job_stores_messages_exactly_once_and_prints_to_console(
    spark, rig, capsys
):
    archive = intake.request_archive_table(spark, rig.output)
    start_job = partial(
        intake.start_archive_job,
        rig.requests,
        archive,
        replace(rig.options, console=True),
    )
    rig.run_on_requests(start_job)
    expected = [
        (seq, sent_at.date(), value)
        for seq, sent_at, value in TABLES["request_messages"]
    ]
    assert collect_sorted_rows(archive.read(), "seq", "day", "value") == expected
    assert "Wolves" in capsys.readouterr().out
    doc_ids = collect_sorted_rows(archive.read(), "doc_id")
    await_all(start_job())
    assert collect_sorted_rows(archive.read(), "doc_id") == doc_ids and len(
        set(doc_ids)
    ) == len(expected)


def test_relay_job_inserts_documents_without_overwriting(spark, rig):
    store = rig.store.seed(rig.articles)
    start_job = partial(
        intake.start_relay_job, rig.feeder.channel, store, rig.rejects, rig.options
    )
    run_with_restart_and_replay(
        start_job, rig.feeder.send, split_out_of_order(TABLES["result_messages"])
    )
    assert collect_sorted_rows(
        store.read().where("doc IS NULL"), *STORE_COLUMNS
    ) == collect_sorted_rows(rig.articles, *STORE_COLUMNS)
    assert collect_sorted_rows(
        store.read().where("doc IS NOT NULL"),
        "seq",
        "title",
        "fake_news_rating",
        "version",
    ) == [
        (-2, MOON_TITLE, "False", 1),
        (-1, MOON_TITLE, "3", 1),
        (0, "Cats ran", None, 1),
        (1, "Dogs ran", None, 1),
        (2, None, None, 1),
    ]
    assert collect_sorted_rows(
        open_quarantine_table(spark, rig.rejects).read(), "seq", "value"
    ) == [(3, b'"a string"'), (4, None)]


def test_bulk_files_are_merged_exactly_once_regardless_of_arrival_order(
    spark, rig, tmp_path
):
    def write_files(files):
        for file_id, body in files:
            (tmp_path / "bulk" / f"{file_id}.ndjson").write_bytes((body or "").encode())

    (tmp_path / "bulk").mkdir()
    source = BulkFolder(spark, str(tmp_path / "bulk"))
    store = rig.store.seed(rig.articles)
    start_job = partial(
        intake.start_bulk_merge_job, source, store, rig.rejects, rig.options
    )
    run_with_restart_and_replay(
        start_job, write_files, split_out_of_order(TABLES["bulk_files"])
    )
    merged = diff_store_snapshots(rig.articles, store.read()).select(
        *STORE_COLUMNS, "change"
    )
    assert_same_rows(merged, rig.sql(files_sql.RATINGS_STORE_AFTER_BULK))
    quarantined = (
        intake.bulk_quarantine_table(spark, rig.rejects)
        .read()
        .select("file_id", "pair_no", "line_no", "reason")
    )
    assert_same_rows(quarantined, rig.sql(files_sql.BULK_REJECTS))


def test_redelivered_submission_is_not_republished(spark, rig, tmp_path):
    feeder = FileStreamFeeder(spark, tmp_path / "submitted", SCHEMAS["submissions"])
    sink = FileChannel(spark, rig.output)

    def start_job():
        return start_submission_job(
            feeder.channel, rig.articles, rig.checker, sink, rig.rejects, rig.options
        )

    run_with_restart_and_replay(
        start_job, feeder.send, (TABLES["submissions"][::-2], TABLES["submissions"])
    )
    assert_same_rows(
        read_published(spark, rig.output), rig.sql(search_sql.SERVED_SUBMISSIONS)
    )
    rejected = rejected_submissions_table(spark, rig.rejects).read()
    assert collect_sorted_rows(rejected, "title", "reason") == [
        (None, "missing"),
        ("", "empty"),
    ]


def test_fan_out_jobs_progress_independently(spark, text, rig):
    topics = open_topics_store(spark, rig.output)
    jobs = FanOut(
        rig.requests, rig.checker, text, rig.store, topics, rig.rejects, rig.options
    )
    first_batch, second_batch = split_out_of_order(TABLES["request_messages"])
    rig.feeder.send(first_batch)
    queries = jobs.start()
    await_all(*queries.values())
    assert (
        queries["topics"].lastProgress.observedMetrics["articles"]["n"]
        == topics.read().count()
    )

    rig.feeder.send(second_batch)
    await_all(jobs.start(["ratings"])["ratings"])
    crash_before_commit(lambda: jobs.start(["topics"])["topics"])
    await_all(*jobs.start().values())
    assert_same_rows(
        join_stores_by_title(rig.store.read(), topics.read()),
        rig.sql(topics_sql.STORES_BY_TITLE),
    )
    doc_ids, batch_ids = zip(*collect_sorted_rows(topics.read(), "doc_id", "batch_id"))
    assert len(set(doc_ids)) == len(doc_ids) and set(batch_ids) == {0, 1}


def test_streaming_verdicts_match_batch_scoring(spark, awkward, text, rig):
    classifier = StoryClassifier.train(awkward.read("labeled_articles"), text)
    verdicts = verdict_table(spark, rig.output)
    rig.run_on_requests(
        lambda: start_verdict_job(
            rig.requests, rig.checker, classifier, verdicts, rig.options
        )
    )
    scored = collect_sorted_rows(
        classifier.score(awkward.requests().where("title <> ''")),
        "seq",
        "n_known",
        "probability",
    )
    verdict_by_seq = dict(
        collect_sorted_rows(rig.sql(ratings_sql.ENRICH_REQUESTS), "seq", "verdict")
    )
    assert collect_sorted_rows(
        verdicts.read(), "seq", "checked_verdict", "n_known", "probability"
    ) == [
        (seq, verdict_by_seq[seq], n_known, probability if n_known else None)
        for seq, n_known, probability in scored
    ]


def test_intake_counts_include_each_message_exactly_once(spark, rig):
    counts = IntakeCounts(spark, rig.output)
    rig.run_on_requests(lambda: counts.start(rig.requests, rig.checker, rig.options))
    assert_same_rows(counts.read(), rig.sql(requests_sql.INTAKE_COUNTS))


def test_streamed_headlines_become_searchable(spark, rig):
    index = LiveTitleIndex(spark, rig.output).seed(rig.articles)
    rig.run_on_requests(lambda: index.start(rig.requests, rig.options))
    assert_same_rows(index.terms(), rig.sql(search_sql.TERMS_AFTER_REQUESTS))
    hits = TitleSearch(index.searchable()).hits(
        make_df(spark, "title string", [("wolves!",)])
    )
    assert collect_sorted_rows(hits, "doc_id") == [("Wolves",)]


def test_late_data_updates_trending_headline_ranking(spark, rig):
    trending = TrendingHeadlines(spark, rig.output)
    messages = generate_skewed_messages(6, 300, 20 * 3_600)
    late = [
        (1_000 + n, timestamp_at(10 * 3_600), encode_json(title="l")) for n in range(4)
    ]
    run_with_restart_and_replay(
        lambda: trending.start(rig.requests, rig.checker, rig.options),
        rig.feeder.send,
        (messages, late),
    )
    assert_same_rows(
        trending.read(),
        rig.sql(requests_sql.TRENDING_HEADLINES, request_messages=messages + late),
    )


def test_requests_and_results_match_regardless_of_arrival_order(spark, rig, tmp_path):
    def send(batch_pair):
        rig.feeder.send(batch_pair[0])
        result_feeder.send(batch_pair[1])

    result_feeder = FileStreamFeeder(spark, tmp_path / "results")
    matcher = ResultMatcher(spark, rig.output)
    requests = generate_skewed_messages(7, 400, 100)
    results = generate_skewed_messages(8, 150, 100)
    batches = zip(split_out_of_order(requests), split_out_of_order(results))
    run_with_restart_and_replay(
        lambda: matcher.start(rig.requests, result_feeder.channel, rig.options),
        send,
        batches,
    )
    expected = rig.sql(
        requests_sql.REQUEST_RESULT_MATCHES,
        request_messages=requests,
        result_messages=results,
    )
    assert_same_rows(matcher.read(), expected)


def test_bigram_summary_at_capacity_stays_within_error_bound(spark, text, rig):
    rng = random.Random(9)
    bigrams = rng.choices(
        [f"x{'y' * n} z" for n in range(200)],
        [1 / (n + 1) for n in range(200)],
        k=3_000,
    )
    messages = [
        (seq, timestamp_at(0), encode_json(content=bigram))
        for seq, bigram in enumerate(bigrams)
    ]
    summary = FrequentBigrams(spark, rig.output, capacity=49)
    run_with_restart_and_replay(
        lambda: summary.start(rig.requests, text, rig.options),
        rig.feeder.send,
        split_out_of_order(messages),
    )
    exact_counts = Counter(bigrams)
    estimates = collect_sorted_rows(summary.read(min_share=0.04))
    assert (
        {row[0] for row in estimates}
        >= {bigram for bigram, n in exact_counts.items() if n >= 120}
        != set()
    )
    assert all(
        total == 3_000 and exact_counts[bigram] - 60 <= n <= exact_counts[bigram]
        for bigram, n, total in estimates
    )
