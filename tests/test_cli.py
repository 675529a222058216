"""End-to-end CLI tests in which later commands consume the output of earlier ones."""

import pytest

from newsvet.cli import main
from newsvet.jobs.transfer import DUMPED_FIELDS
from newsvet.jobs.upkeep import read_dashboard
from newsvet.operators.text import TextPreparation
from newsvet.parallel import run_concurrently
from newsvet.sources.factcheck import API_KEY_VARIABLE
from newsvet.sources.outputs import VersionedOutput
from newsvet.sources.stores import IndexedDocuments, RatingsStore, open_topics_store
from tests.awkward_rows import MOON_TITLE, TABLES
from tests.support import make_df, collect_sorted_rows


@pytest.fixture
def run(spark, awkward_dir, tmp_path):
    """Run commands concurrently, resolving ``@name`` to an input table and ``/name`` to a temporary path."""

    def resolve_path(arg: str) -> str:
        if arg.startswith("@"):
            return f"{awkward_dir}/{arg[1:]}.parquet" if arg[1:] else awkward_dir
        return f"{tmp_path}{arg}" if arg.startswith("/") else arg

    return lambda *commands: run_concurrently(
        *(
            lambda command=command: main([*map(resolve_path, command.split())])
            for command in commands
        )
    )


def test_submissions_propagate_to_stores_dashboard_and_backup(spark, run, tmp_path):
    factcheck_args = "--factchecks @factcheck_responses"
    dump_dir = "/dump/version-000001/bulk"
    run("seed-store --articles @rated_articles --store /store")
    run(
        f"submit --submissions @submissions --articles /store {factcheck_args} --requests /requests --output /submitted"
    )
    run(
        f"fan-out --requests /requests {factcheck_args} --words @ --store /store --topics /topics --rejects /a --progress /b",
        "relay-results --results @result_messages --store /store --rejects /c --progress /d",
    )
    run("refresh-ratings --store /store --replies @factcheck_responses")
    run(
        "compact-store --store /store",
        "compact-table --table /topics",
        "follow-store --store /store --kept-index /k",
    )
    run(
        "refresh-dashboard --articles /store --topics /topics --output /dashboard",
        "dump-stores --articles /store --topics /topics --output /dump",
        "index-titles --articles /store --output /index",
        "republish --articles /store --requests /requests",
    )
    run(
        f"load-bulk --folder {dump_dir} --output /loaded --store /restored --topics /restored-topics",
        f"merge-bulk --folder {dump_dir} --store /merged --topics /merged-topics --rejects /e --progress /f",
        f"report --submissions @submissions --articles /store {factcheck_args} --index /index --output /from-saved",
        f"serve --submissions @submissions --store /store --kept-index /k {factcheck_args} --requests /g --output /from-kept",
        "search --submissions @submissions --index /index --output /hits --k 1",
    )

    ratings = RatingsStore(spark, f"{tmp_path}/store").read()
    topics = open_topics_store(spark, f"{tmp_path}/topics").read()
    assert (MOON_TITLE, "Neither true nor false", 6) in collect_sorted_rows(
        ratings, "doc_id", "fake_news_rating", "version"
    )
    assert ("top_titles", MOON_TITLE, 1, 2) in collect_sorted_rows(
        read_dashboard(spark, f"{tmp_path}/dashboard")
    )
    assert ("Is unheard", "Is unheard") in collect_sorted_rows(
        VersionedOutput(spark, f"{tmp_path}/hits").read("hits"), "title", "doc_id"
    )
    loaded = IndexedDocuments(
        spark, VersionedOutput(spark, f"{tmp_path}/loaded").path("stores")
    )
    for index_name, original in (
        ("rated_articles", ratings),
        ("topic_articles", topics),
    ):
        columns = ("doc_id", *DUMPED_FIELDS[index_name].values())
        assert collect_sorted_rows(
            loaded.read(index_name), *columns
        ) == collect_sorted_rows(original, *columns)
        for name in ("restored", "merged"):
            store_copy = RatingsStore(spark, f"{tmp_path}/{name}")
            store_copy = (
                store_copy
                if original is ratings
                else open_topics_store(spark, f"{tmp_path}/{name}-topics")
            )
            assert collect_sorted_rows(
                store_copy.read(), *columns
            ) == collect_sorted_rows(original, *columns)
    reports = [
        collect_sorted_rows(
            VersionedOutput(spark, f"{tmp_path}/from-{name}").read("report")
        )
        for name in ("saved", "kept")
    ]
    assert reports[0] == reports[1] != []


def test_batch_and_stream_commands_write_output(run, tmp_path):
    for name, body in (
        ("exports/1.json", TABLES["export_files"][0][2]),
        ("bulk/1.ndjson", TABLES["bulk_files"][0][1]),
    ):
        (tmp_path / name).parent.mkdir()
        (tmp_path / name).write_text(body)
    factcheck_args = "--factchecks @factcheck_responses"
    request_args = "--requests @request_messages"
    submission_args = (
        f"--submissions @submissions --articles @rated_articles {factcheck_args}"
    )
    batch_commands = [
        f"check {submission_args} --output",
        f"report {submission_args} --output",
        "backfill-topics --topics @topic_articles --output",
        "train-classifier --labeled @labeled_articles --words @ --output",
        "convert-exports --folder /exports --kind mixed --output",
        "restore-stores --exports @export_files --output",
        "query --name rating_share --data @ --output",
    ]
    stream_commands = [
        f"live-loop --submissions @submissions {factcheck_args} --store /live --rejects /a --output",
        f"publish-submissions {submission_args} --rejects /b --requests",
        f"rate-requests {request_args} {factcheck_args} --rejects /c --cache /cache --panel /panel --start 5 --store",
        f"score-topics {request_args} --words @ --model /backfill-topics --topics",
        f"classify-requests {request_args} {factcheck_args} --classifier /train-classifier --output",
        "forward-requests --source @request_messages --requests",
        f"archive-requests {request_args} --output",
        f"index-requests {request_args} --articles @rated_articles --output",
        f"count-intake {request_args} {factcheck_args} --output",
        f"track-trending {request_args} {factcheck_args} --output",
        f"track-bigrams {request_args} --words @ --output",
        f"match-results {request_args} --results @result_messages --output",
        "merge-bulk --folder /bulk --rejects /d --store",
    ]
    run(*(f"{command} /{command.split()[0]}" for command in batch_commands))
    run(
        *(
            f"{command} /{command.split()[0]} --progress /progress/{command.split()[0]}"
            for command in stream_commands
        )
    )
    for command in batch_commands + stream_commands:
        assert any((tmp_path / command.split()[0]).rglob("*.parquet")), command


def test_prepare_words_builds_word_lists_from_lemma_file(spark, run, tmp_path):
    (tmp_path / "lemmas.txt").write_text(
        "; a heading\nfly\t->\tflew\tflying\r\n\ncar->cars\nalone ->\n"
    )
    run("prepare-words --lemmas /lemmas.txt --words /words")
    articles = make_df(
        spark, "content string", [("Both of his first flying cars, in 2031.",)]
    )
    prepared = TextPreparation.load(spark, f"{tmp_path}/words").with_bigrams(articles)
    assert prepared.first()["bigrams"] == ["first fly", "fly car"]


def test_fetch_replies_requires_api_key_env_var(run, monkeypatch):
    monkeypatch.delenv(API_KEY_VARIABLE, raising=False)
    with pytest.raises(SystemExit, match=API_KEY_VARIABLE):
        run(
            "fetch-replies --requests @request_messages --endpoint https://factcheck.invalid --replies /replies"
        )


@pytest.mark.parametrize(
    "line",
    [
        "query --name nope --data @",
        "convert-exports --folder /a --kind nope --output /b",
    ],
)
def test_rejects_invalid_choice(run, capsys, line):
    with pytest.raises(SystemExit):
        run(line)
    assert "invalid choice: 'nope'" in capsys.readouterr().err
