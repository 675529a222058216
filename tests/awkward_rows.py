"""Small tables of edge cases and malformed records. All rows are synthetic test data."""

import json

from tests.support import timestamp_at, encode_json, make_factcheck_response

SECONDS_PER_DAY = 86_400
MOON_TITLE = "The moon is cheese"
SPECIAL_CHARS_TEXT = 'Say "no" \\ 100%s\nnow 🙂'

_REQUEST_VALUES = [
    (
        0,
        encode_json(
            title=MOON_TITLE, content="The moons are made of cheese, cheese and CHEESE."
        ),
    ),
    (
        1,
        encode_json(
            title=MOON_TITLE, content="The moons are made of cheese, cheese and CHEESE."
        ),
    ),
    (
        2,
        encode_json(
            title=f" {MOON_TITLE}",
            content="end-to-end VORA-27 2031 naïve café\tcats\x0bran",
        ),
    ),
    (3, encode_json(title=MOON_TITLE.lower(), content=" ")),
    (3_599, encode_json(title="Cats ran", content="cats ran cats ran cats")),
    (3_600, encode_json(title="Dogs ran", content="cats ran cats ran cats")),
    (3_601, encode_json(title="Dogs ran", content="dogs bark loudly")),
    (3_602, encode_json(title="Wolves", content="dogs bark loudly")),
    (7_200, encode_json(title="", content="untitled text stays here")),
    (7_201, encode_json(title=None, content="Единственное слово")),
    (7_202, encode_json(title=" ", content="")),
    (
        7_203,
        encode_json(title=5, content={"code": [1, True]}, extra={"title": "nested"}),
    ),
    (7_204, encode_json(Title="miscased", content="one")),
    (
        7_205,
        json.dumps(
            {"content": SPECIAL_CHARS_TEXT, "title": SPECIAL_CHARS_TEXT},
            ensure_ascii=False,
            indent=2,
        ).encode()
        + b"\r\n",
    ),
    (7_206, b"{}"),
    (7_207, None),
    (7_208, b""),
    (7_209, b'{"title": "cut'),
    (7_210, b'[{"title": "in a list"}]'),
    (7_211, b'{"title": "twice"}{"title": "over"}'),
    (7_212, b'{"title": "\xff\xfe"}'),
    (7_213, b"{'title': 'single quotes'}"),
    (2 * SECONDS_PER_DAY, encode_json(title="Failing", content="the of a")),
    (
        2 * SECONDS_PER_DAY + 1,
        encode_json(title="relayed-1", content="takes the id of another document"),
    ),
    (-SECONDS_PER_DAY, encode_json(title=MOON_TITLE)),
]

_RESULT_VALUES = [
    (
        1,
        encode_json(
            title=MOON_TITLE,
            fake_news_rating="False",
            **{"@version": "1", "host": "h", "Host": "kept"},
        ),
    ),
    (
        1,
        encode_json(
            title=MOON_TITLE,
            fake_news_rating=3,
            meta={"host": "kept", "a.b": [1, None]},
            gone=None,
        ),
    ),
    (3_604, encode_json(title="Cats ran")),
    (3_606.000001, encode_json(title="Dogs ran")),
    (5, encode_json(**{"@version": "1", "host": {"name": "h"}})),
    (6, b'"a string"'),
    (7, None),
]

_SUBMITTED_TITLES = [
    MOON_TITLE,
    MOON_TITLE,
    "cheese MOON moon moon",
    "the",
    "Is unheard",
    "Unheard claimed",
    "Unheard blank",
    "Hollow story",
    "Cats ran",
    SPECIAL_CHARS_TEXT,
    " ",
    "?!",
    "",
    None,
]

_FACTCHECK_RESPONSES = [
    (-10, MOON_TITLE, 200, make_factcheck_response("True")),
    (1, MOON_TITLE, 200, make_factcheck_response("Mostly False")),
    (1, MOON_TITLE, 503, make_factcheck_response("True")),
    (
        -5,
        MOON_TITLE,
        200,
        make_factcheck_response("Neither true nor false", "Untrue", "Untrue", "Falso"),
    ),
    (0, "Failing", 200, make_factcheck_response("False")),
    (9, "Failing", None, None),
    (
        0,
        "Cats ran",
        200,
        '{"claims": [{}, {"claimReview": []}, 7, null, {"claimReview": {"url": "x"}}]}',
    ),
    (
        0,
        "Dogs ran",
        200,
        '{"claims": [{"text": 1, "claimReview": [{"textualRating": true, "publisher": "p"}]}]}',
    ),
    (0, "Wolves", 200, '{"claims": {"text": "no list"}}'),
    (0, "5", 200, make_factcheck_response("False")[:-3]),
    (0, " ", 200, make_factcheck_response("")),
    (
        0,
        "Unheard claimed",
        200,
        make_factcheck_response("Half True", text="Text of the claim"),
    ),
    (0, "Unheard blank", 200, make_factcheck_response("False", text="")),
    (
        0,
        "Hollow story",
        200,
        '{"claims": [{"claimReview": [{"publisher": {"name": "P"}, "url": ""}]}]}',
    ),
    (4_000, "", 200, "{}"),
    (4_000, None, 200, make_factcheck_response("False")),
    (4_000, "Html", 200, "<html></html>"),
]


def _make_export_body(hits, **envelope) -> str:
    return json.dumps(
        {**envelope, "response": {"timed_out": False, "hits": {"hits": hits}}}, indent=1
    )


def _make_hit(index, doc_id, version=1, **fields) -> dict:
    return {"_index": index, "_id": doc_id, "_version": version, "fields": fields}


_HITS = [
    _make_hit(
        "rated_articles",
        MOON_TITLE,
        2,
        title=[MOON_TITLE, "second"],
        content=[SPECIAL_CHARS_TEXT],
        fake_news_rating=["False"],
    ),
    _make_hit(
        "rated_articles",
        MOON_TITLE,
        1,
        title="lone",
        content=[],
        fake_news_rating=[None],
        **{"title.keyword": ["x"]},
    ),
    _make_hit(
        "topic_articles",
        "t1",
        "3",
        title=None,
        content=[""],
        bigrams=["a b, b c"],
        topicDistribution=[0.1, 0.9],
    ),
    _make_hit(
        "topic_articles",
        7,
        None,
        title=[12.0],
        content={"z": [1], "a": 2},
        topicDistribution=0.5,
    ),
    _make_hit("Other/Index", "t3", topicDistribution=[]),
    _make_hit("topic_articles", "t4", topicDistribution=[None]),
    _make_hit("topic_articles", "t5", topicDistribution=["0.5"]),
    {"_id": "no index", "fields": []},
    {"_index": "rated_articles", "_id": None},
    "no object",
    None,
]

_EXPORT_BODIES = [
    _make_export_body(_HITS, is_partial=True, start_time_in_millis=1_900_000_000_123),
    _make_export_body(_HITS[:1], is_partial="true", start_time_in_millis="soon"),
    _make_export_body([]),
    _make_export_body(None),
    _make_export_body({"total": 1}),
    '{"response": 3}',
    f"[{_make_export_body(_HITS)}]",
    _make_export_body(_HITS)[:-20],
    "",
    None,
]


def _make_bulk_entry(index, doc_id, document) -> str:
    return f"{json.dumps({'index': {'_index': index, '_id': doc_id}})}\n{json.dumps(document)}\n"


_BULK_BODIES = [
    _make_bulk_entry(
        "rated_articles",
        MOON_TITLE,
        {"title": MOON_TITLE, "content": "first", "fake_news_rating": "True"},
    )
    + _make_bulk_entry(
        "rated_articles", MOON_TITLE, {"title": MOON_TITLE, "fake_news_rating": 4}
    ),
    "\n \t\r\n"
    + _make_bulk_entry(
        "topic_articles", "t1", {"bigrams": "a b", "topicDistribution": 1}
    ).replace("\n", "\r\n\n"),
    _make_bulk_entry(
        "rated_articles", "Hollow story", {"title": "Hollow story", "content": ""}
    ).rstrip(),
    _make_bulk_entry(
        "rated_articles",
        "new",
        {"content": SPECIAL_CHARS_TEXT, "topicDistribution": [0.5, "x"]},
    )
    + _make_bulk_entry("rated_articles", 7, {})
    + _make_bulk_entry("rated_articles", "listed", [])
    + '{"delete": {"_index": "a", "_id": "b"}}\n{}\n'
    + _make_bulk_entry("rated_articles", "left over", {}).splitlines()[0],
    '{"title": "its action was lost"}\n'
    + _make_bulk_entry("rated_articles", "shifted", {"title": "x"}),
    _make_bulk_entry("", "", {"topicDistribution": []}),
    "",
    None,
]

TABLES = {
    "request_messages": [
        (2**40 + 3 * n, timestamp_at(seconds), value)
        for n, (seconds, value) in enumerate(_REQUEST_VALUES)
    ],
    "result_messages": [
        (n - 2, timestamp_at(seconds), value)
        for n, (seconds, value) in enumerate(_RESULT_VALUES)
    ],
    "submissions": [
        (2**35 + n, timestamp_at(n), title)
        for n, title in [*enumerate(_SUBMITTED_TITLES), (0, MOON_TITLE), (13, None)]
    ],
    "factcheck_responses": [
        (n, timestamp_at(seconds), *row)
        for n, (seconds, *row) in [
            *enumerate(_FACTCHECK_RESPONSES),
            (3, _FACTCHECK_RESPONSES[3]),
        ]
    ],
    "rated_articles": [
        (MOON_TITLE, 2**45, 4, MOON_TITLE, "Borrowed moon text here", "FALSE"),
        (
            "the Moon is cheese!",
            10,
            1,
            "the Moon is cheese!",
            "Borrowed moon text here",
            "Half true",
        ),
        ("relayed-1", 11, 1, MOON_TITLE, "Relayed moon text", None),
        ("Cheese prices", 2**46, 2, "Cheese prices", "Borrowed moon text here", ""),
        (
            "Prices of cats",
            2**47,
            1,
            "Prices of cats",
            "Borrowed moon text here",
            "Unknown",
        ),
        ("Hollow story", -4, 1, "Hollow story", "", None),
        (
            "Hollow story two",
            12,
            1,
            "Hollow story two",
            "The second hit is never tried",
            "True",
        ),
        ("Failing", 13, 1, "Failing", None, "True"),
        ("relayed-2", 5, 1, None, "Borrowed moon text here", "Falso"),
        ("...", 14, 1, "...", "No terms", "False "),
    ],
    "topic_articles": [
        (
            "a",
            MOON_TITLE,
            "same",
            "moon cheese, moon cheese, , x y",
            [0.6, 0.1, 0.1, 0.1, 0.1],
        ),
        ("b", MOON_TITLE, "same", "moon cheese,x y,  x y", [0.1, 0.4, 0.4, 0.05, 0.05]),
        (
            "c",
            "Cheese prices",
            "same",
            "Éclair shop, zebra shop",
            [0.0, 0.0, 0.0, 0.0, 1.0],
        ),
        ("d", "relayed-1", "", "", [0.2] * 5),
        ("e", None, None, None, [0.3, 0.7, 0.0, 0.0, 0.0]),
        ("f", "", SPECIAL_CHARS_TEXT, "x y", None),
        ("g", " ", "other", "x y", []),
        ("h", "Failing", "other", "x y", [0.0] * 5),
        ("i", "Failing", "other", "x y", [0.5, None, 0.5, 0.0, 0.0]),
        ("j", "Hollow story", "other", "x y", [1.5, -0.5, 0.0, 0.0, 0.0]),
        (MOON_TITLE, "Wolves", "other", "x y", [1.0]),
    ],
    "export_files": [
        (100 * k + n - 5, kind, body)
        for k, kind in enumerate(["ratings", "topics", "mixed", "Ratings", None])
        for n, body in enumerate(_EXPORT_BODIES)
    ],
    "bulk_files": [(2**33 + n, body) for n, body in enumerate(_BULK_BODIES)],
    "labeled_articles": [
        (1, "a", "moon made of cheese", 1, False),
        (2, "b", "moon made of cheese", 1, False),
        (3, None, "moon made of cheese", 0, False),
        (4, "d", "cats ran home", 0, False),
        (5, "e", None, 0, False),
        (6, "f", "made of cheese", 1, True),
        (7, "g", "", None, True),
        (8, "h", "never seen words", 2, False),
        (9, "i", "cats ran", 0, None),
    ],
    "lemma_forms": [
        ("moons", "moon"),
        ("made", "make"),
        ("made", "make"),
        ("ran", "run"),
        ("ran", "Run"),
        ("cats", "cat"),
        ("cat", "feline"),
        ("loudly", "the"),
    ],
    "stop_words": [
        ("the",),
        ("THE",),
        ("Of",),
        ("a",),
        ("is",),
        ("are",),
        ("and",),
        ("don't",),
        ("back\\",),
    ],
}
