import io
from functools import partial
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qs, urlsplit
from urllib.response import addinfourl

from newsvet.jobs.upkeep import record_replies, reply_log
from newsvet.operators.factchecks import look_up_headlines
from newsvet.operators.requests import request_counts
from newsvet.plans import ratings, ratings_sql
from newsvet.sources import factcheck
from newsvet.sources.factcheck import (
    claim_search,
    create_replay_source,
    create_remote_source,
)
from tests.support import make_df, collect_sorted_rows, run_sql

# Dummy API key and endpoint. These tests never open a network connection.
API_KEY = "made-up-key"
ENDPOINT = "https://factcheck.invalid/search"

TITLES = ["a&b=c é?", "a&b=c é?", "slow", "refused", "unreachable", "", None]


def _make_fake_service(call_count, suffix=""):
    """Create a fake fact-check service that echoes the headline and counts its calls."""

    def open_url(url, timeout):
        call_count.add(1)
        query = parse_qs(urlsplit(url).query)
        (title,) = query["query"]
        if title == "slow" and timeout == 10:
            raise TimeoutError
        if title == "unreachable":
            raise URLError(url)
        if title == "refused" or query["key"] != [API_KEY]:
            raise HTTPError(url, 429, "Too Many Requests", {}, io.BytesIO(b"quota"))
        return addinfourl(io.BytesIO((title + suffix).encode()), {}, url, 200)

    return claim_search(ENDPOINT, API_KEY, open_url=open_url)


def test_looks_up_each_headline_once_and_returns_failures_as_rows(spark):
    call_count = spark.sparkContext.accumulator(0)
    requests = make_df(spark, "title string", [(title,) for title in TITLES])
    replies = look_up_headlines(
        request_counts(requests), create_remote_source(_make_fake_service(call_count))
    )
    for _ in range(2):
        assert collect_sorted_rows(
            replies, "title", "n_requests", "status", "body", "outcome"
        ) == [
            ("a&b=c é?", 2, 200, "a&b=c é?", "answered"),
            ("refused", 1, 429, "quota", "failed"),
            ("slow", 1, None, None, "failed"),
            ("unreachable", 1, None, None, "failed"),
        ]
    assert call_count.value == 4


def test_replay_uses_latest_reply_and_api_key_is_not_stored(spark, tmp_path):
    requests = make_df(spark, "title string", [(title,) for title in TITLES])
    log = reply_log(spark, str(tmp_path))
    for suffix in (" old", " new"):
        record_replies(
            requests, _make_fake_service(spark.sparkContext.accumulator(0), suffix), log
        )
    recorded = collect_sorted_rows(log.read(), "response_id", "error", "body")
    assert len({row[0] for row in recorded}) == 8 and API_KEY not in repr(recorded)
    assert {row[1] for row in recorded} == {None, "TimeoutError", "URLError"}
    assert ("a&b=c é?", "a&b=c é? new") in collect_sorted_rows(
        create_replay_source(log.read())(requests), "title", "body"
    )


def test_live_fetch_calls_configured_endpoint_or_records_failure(
    spark, awkward_dir, monkeypatch
):
    def fetch_replies() -> list[tuple]:
        return collect_sorted_rows(
            ratings.live_factcheck_fetch(spark, awkward_dir),
            "title",
            "status",
            "body",
            "error",
        )

    def echo_endpoint_and_key(url, timeout):
        return addinfourl(
            io.BytesIO(f"{url.partition('?')[0]} {url.rpartition('=')[2]}".encode()),
            {},
            url,
            200,
        )

    titles = collect_sorted_rows(
        run_sql(awkward_dir, ratings_sql.HEADLINE_VERDICTS), "title"
    )
    monkeypatch.delenv(factcheck.ENDPOINT_VARIABLE, raising=False)
    assert fetch_replies() == [(title, None, None, "NoEndpoint") for (title,) in titles]

    monkeypatch.setenv(factcheck.ENDPOINT_VARIABLE, ENDPOINT)
    monkeypatch.setenv(factcheck.API_KEY_VARIABLE, API_KEY)
    monkeypatch.setattr(
        factcheck, "claim_search", partial(claim_search, open_url=echo_endpoint_and_key)
    )
    assert fetch_replies() == [
        (title, 200, f"{ENDPOINT} {API_KEY}", None) for (title,) in titles
    ]
