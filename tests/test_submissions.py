import random

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from newsvet.jobs import headlines
from newsvet.operators.submissions import PLACEHOLDER, resolve_content_sequentially
from newsvet.operators.title_index import TitleIndex
from newsvet.parallel import run_concurrently
from newsvet.plans.requests import republish_stored_articles
from newsvet.plans.search import live_submission_loop
from newsvet.sources.channels import FileChannel
from newsvet.sources.outputs import VersionedOutput
from newsvet.sources.stores import RatingsStore
from newsvet.sources.tables import SCHEMAS
from newsvet.streaming.runner import StreamOptions, await_all
from newsvet.streaming.submissions import served_submissions_table, start_live_loop
from tests.brute_force import Document, BruteForceSearch
from tests.support import FileStreamFeeder, timestamp_at, make_df, collect_sorted_rows


def test_publish_failure_fails_job(spark, awkward, tmp_path):
    class FailingChannel(FileChannel):
        def publish(self, messages, batch):
            raise OSError("broker is down")

    inputs = (
        awkward.read("submissions"),
        awkward.read("rated_articles"),
        awkward.checker(),
    )
    with pytest.raises(OSError, match="broker is down"):
        headlines.submit(
            *inputs,
            FailingChannel(spark, str(tmp_path / "requests")),
            str(tmp_path / "out"),
        )
    assert VersionedOutput(spark, str(tmp_path / "out")).current() is None


def test_only_headlines_without_stored_content_are_fact_checked(
    spark, awkward, tmp_path
):
    checked_titles = []

    def recording_checker(titles):
        checked_titles.extend(title for (title,) in collect_sorted_rows(titles))
        return awkward.checker()(titles)

    requests = FileChannel(spark, str(tmp_path / "requests"))
    submissions = awkward.read("submissions")
    articles = awkward.read("rated_articles")
    output = headlines.submit(
        submissions, articles, recording_checker, requests, str(tmp_path / "out")
    )
    published = collect_sorted_rows(
        headlines.read_published(spark, requests.path), "title", "origin"
    )
    assert checked_titles == [
        title for title, origin in published if origin != "stored"
    ]
    assert {origin for _, origin in published} == {"stored", "claim", "placeholder"}
    assert collect_sorted_rows(output.read("rejects"), "title", "reason") == [
        (None, "missing"),
        ("", "empty"),
    ]


def test_republished_articles_match_stored_articles(spark, awkward, awkward_dir):
    columns = ("doc_id", "title", "content")
    stored = awkward.read("rated_articles").where("title <> ''")
    assert collect_sorted_rows(
        republish_stored_articles(spark, awkward_dir), *columns
    ) == collect_sorted_rows(stored, *columns)


def test_republish_assigns_sequence_numbers_after_existing_messages(
    spark, awkward, tmp_path
):
    requests = FileStreamFeeder(spark, tmp_path)
    requests.send([(2**50, timestamp_at(0), b"{}")])
    headlines.republish(awkward.read("rated_articles"), requests.channel)
    seq_numbers = [
        seq for (seq,) in collect_sorted_rows(requests.channel.read(), "seq")
    ]
    assert seq_numbers[0] == 2**50 and len(set(seq_numbers)) == 10


def test_batch_content_resolution_matches_sequential_reference(spark, awkward):
    rng = random.Random(10)
    titles = [
        " ".join(rng.choices([f"w{n}" for n in range(25)], k=rng.randint(1, 3)))
        for _ in range(60)
    ]
    stored = {title: rng.choice([f"text of {title}", "", None]) for title in titles[:8]}
    submitted = rng.choices([*titles, "?"], k=200)

    first_seq_by_title = {}
    for seq, title in [*enumerate(stored, -len(stored)), *enumerate(submitted)]:
        first_seq_by_title.setdefault(title, seq)
    documents = [
        Document(title, seq, title) for title, seq in first_seq_by_title.items()
    ]
    search = BruteForceSearch(
        documents[: len(stored)], uncounted=documents[len(stored) :]
    )
    content_by_title, expected = dict(stored), []
    for submission_id, title in enumerate(submitted):
        matched_content = next(
            (
                content_by_title[hit.doc_id]
                for hit, _ in search.hits(title)
                if hit.seq < submission_id
            ),
            None,
        )
        content_by_title[title] = matched_content or PLACEHOLDER % title
        expected.append(
            (
                submission_id,
                content_by_title[title],
                "stored" if matched_content else "placeholder",
            )
        )

    submissions = make_df(
        spark,
        SCHEMAS["submissions"],
        [(i, timestamp_at(0), title) for i, title in enumerate(submitted)],
    )
    rows = [
        (title, 2**60 + first_seq_by_title[title], 1, title, content, None)
        for title, content in stored.items()
    ]
    articles = make_df(spark, SCHEMAS["rated_articles"], rows)
    resolved = resolve_content_sequentially(
        submissions, TitleIndex.build(articles), lambda _: articles, awkward.checker()
    )
    assert (
        collect_sorted_rows(resolved, "submission_id", "content", "origin") == expected
    )


def test_live_loop_reuses_content_from_earlier_batch(spark, awkward, tmp_path):
    submissions = FileStreamFeeder(
        spark, tmp_path / "submissions", SCHEMAS["submissions"]
    )
    store = RatingsStore(spark, str(tmp_path / "store"))
    served = served_submissions_table(spark, str(tmp_path / "served"))
    rejects_path = str(tmp_path / "rejects")
    options = StreamOptions(str(tmp_path / "progress"))
    for submission_id, title in enumerate(["Unheard claimed", "Claimed again"]):
        submissions.send([(submission_id, timestamp_at(0), title)])
        await_all(
            start_live_loop(
                submissions.channel,
                store,
                awkward.checker(),
                served,
                rejects_path,
                options,
            )
        )
    assert collect_sorted_rows(served.read(), "submission_id", "origin") == [
        (0, "claim"),
        (1, "stored"),
    ]
    assert collect_sorted_rows(
        store.read(), "title", "content", "fake_news_rating"
    ) == [
        ("Claimed again", "Text of the claim", "Unknown"),
        ("Unheard claimed", "Text of the claim", "Half True"),
    ]


def test_live_loop_publishes_requests_with_batch_independent_tie_breaking(
    spark, awkward, tmp_path
):
    articles = [
        (title, seq, 1, title, f"text of {title}", None)
        for seq, title in enumerate(["x a", "x b"])
    ]
    rows = [(1, timestamp_at(0), "x a"), (2, timestamp_at(0), "x")]

    def run_and_collect_requests(name: str, batches: list[list[tuple]]) -> list[tuple]:
        run_dir = tmp_path / name
        submissions = FileStreamFeeder(
            spark, run_dir / "submissions", SCHEMAS["submissions"]
        )
        requests = FileChannel(spark, f"{run_dir}/requests")
        store = RatingsStore(spark, f"{run_dir}/store").seed(
            make_df(spark, SCHEMAS["rated_articles"], articles)
        )
        loop_args = (
            served_submissions_table(spark, f"{run_dir}/served"),
            f"{run_dir}/rejects",
            StreamOptions(f"{run_dir}/progress"),
        )
        for batch in batches:
            submissions.send(batch)
            await_all(
                start_live_loop(
                    submissions.channel, store, awkward.checker(), *loop_args, requests
                )
            )
        return collect_sorted_rows(
            headlines.read_published(spark, requests.path), "title", "content"
        )

    single_batch, multi_batch = run_concurrently(
        lambda: run_and_collect_requests("a", [rows]),
        lambda: run_and_collect_requests("b", [rows[:1], rows[1:]]),
    )
    assert single_batch == multi_batch == [("x", "text of x a"), ("x a", "text of x a")]


def test_later_submissions_do_not_change_earlier_live_loop_results(
    spark, sample_dir, tmp_path
):
    for name in ("rated_articles.parquet", "factcheck_responses.parquet"):
        (tmp_path / name).symlink_to(f"{sample_dir}/{name}")
    submissions = pq.read_table(f"{sample_dir}/submissions.parquet")
    median_id = sorted(submissions["submission_id"].to_pylist())[len(submissions) // 2]
    pq.write_table(
        submissions.filter(pc.field("submission_id") < median_id),
        tmp_path / "submissions.parquet",
    )
    partial_results, full_results = run_concurrently(
        lambda: collect_sorted_rows(live_submission_loop(spark, str(tmp_path))),
        lambda: collect_sorted_rows(live_submission_loop(spark, sample_dir)),
    )
    assert partial_results and partial_results == [
        row for row in full_results if row[0] < median_id
    ]
