import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsvet.functions.ratings import verdict
from newsvet.operators.factchecks import flatten_claims, extract_ratings
from newsvet.operators.requests import decode_requests, encode_requests
from newsvet.operators.results import decode_results
from tests.support import make_df, collect_sorted_rows

UNREADABLE = (False, None, None)

# The malformed messages below are synthetic test data.
MESSAGES = {
    b'{"title": "a", "title": "b"}': (True, "b", None),
    b'{"title": "a", "title": null}': (True, None, None),
    b" \t{ }\r\n": (True, None, None),
    b'{"title": "}", "content": "{\\"_seal\\": 1}"}': (True, "}", '{"_seal": 1}'),
    b'{"title": 5.0, "content": {"b": [1, null], "a": "\\u00e9"}}': (
        True,
        "5.0",
        '{"b":[1,null],"a":"é"}',
    ),
    b'{"title": false, "content": []}': (True, "false", "[]"),
    b'{"\\u0074itle": "\\ud83d\\ude42"}': (True, "🙂", None),
    b'{"title": "a", "_seal": "own", "_broken": "own"}': (True, "a", None),
    b'{"title": "a"} trailing': UNREADABLE,
    b'{"title": "a"}}': UNREADABLE,
    b'{"title": "a", "_seal": 1} {}': UNREADABLE,
    b'{"title": "a", "nested": {"b": 1}': UNREADABLE,
    b'{"title": "a",}': UNREADABLE,
    b'{"title": "a", "skipped": NaN}': UNREADABLE,
    b'{"title": "a", "skipped": 01}': UNREADABLE,
    b'{"title": "a", "skipped": "\\x"}': UNREADABLE,
    b'{"title": "raw\nbreak"}': UNREADABLE,
    b'{title: "a"}': UNREADABLE,
    b'{"title": "a" /* remark */}': UNREADABLE,
    b'\xef\xbb\xbf{"title": "a"}': UNREADABLE,
    b"{,}": UNREADABLE,
    b"}": UNREADABLE,
    b"null": UNREADABLE,
}


def test_decode_requests_requires_single_strict_json_object(spark):
    decoded = decode_requests(
        make_df(spark, "value binary", [(value,) for value in MESSAGES])
    )
    assert {
        value: tuple(fields) for value, *fields in collect_sorted_rows(decoded)
    } == MESSAGES


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(st.none() | st.text(), st.none() | st.text()),
        min_size=30,
        max_size=60,
    )
)
def test_request_encoding_round_trips(spark, requests):
    rows = [(seq, *request) for seq, request in enumerate(requests)]
    messages = encode_requests(
        make_df(spark, "seq bigint, title string, content string", rows)
    )
    decoded = collect_sorted_rows(
        decode_requests(messages), "seq", "title", "content", "value"
    )
    assert [row[:3] for row in decoded] == rows
    assert [json.loads(row[3]) for row in decoded] == [
        {"title": title, "content": text} for title, text in requests
    ]


def test_decode_results_drops_only_top_level_transport_fields(spark):
    payload = {
        "Host": 1,
        "a.b": {"host": "h"},
        "none": None,
        "": [1.5, True],
        "big": 2**63,
        "tiny": 1e-9,
        "title": "t",
    }
    values = [
        json.dumps({"@version": "1", "host": "h", **payload}).encode(),
        b'{"host": 1}',
        b"[]",
        b'{"a": 1} x',
    ]
    decoded = decode_results(
        make_df(spark, "seq bigint, value binary", enumerate(values))
    )
    assert [
        doc and json.loads(doc) for _, doc in collect_sorted_rows(decoded, "seq", "doc")
    ] == [payload, {}, None, None]


def test_decode_results_preserves_numeric_precision(spark):
    numbers = f"[{'9' * 45},1e400,-0.10,1E-400]"
    text = 'say \\"12\\" \\\\' * 20_000
    value = (
        f'{{"host": 7, "a": {numbers}, "b 3": {{"c": "{text}", "d": true, "e": -1}}}}'
    )
    (doc,) = (
        decode_results(make_df(spark, "value binary", [(value.encode(),)]))
        .select("doc")
        .first()
    )
    assert doc == f'{{"a":{numbers},"b 3":{{"c":"{text}","d":true,"e":-1}}}}'


@pytest.mark.parametrize(
    "rating", ["5", "2.5", "5.0", "false", '["a",1]', '{"z":1,"a":{"y":"é"}}']
)
def test_non_string_rating_is_read_as_json_text(spark, rating):
    claim = f'{{"claimReview": [{{"textualRating": "overruled", "textualRating": {rating}}}]}}'
    body = f'{{"claims": [{claim}, 1, {claim}]}}'
    replies = make_df(
        spark, "title string, status int, body string", [("t", 200, body)]
    )
    assert extract_ratings(replies).first()["fake_news_rating"] == rating
    assert collect_sorted_rows(flatten_claims(replies), "claim_no", "rating") == [
        (1, rating),
        (2, "Unknown"),
        (3, rating),
    ]


def test_verdict_matches_false_substring_before_true(spark):
    expected = {
        "Mostly FALSE": "false",
        "Neither true nor false": "false",
        "Untrue": "true",
        "Falso": "unverifiable",
        "": "unverifiable",
        None: "unverifiable",
    }
    ratings = make_df(spark, "rating string", [(rating,) for rating in expected])
    assert (
        dict(collect_sorted_rows(ratings.withColumn("verdict", verdict("rating"))))
        == expected
    )
