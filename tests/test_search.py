import random
from functools import partial

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from newsvet.kernels import tiles
from newsvet.operators.matching import find_approx_best_hits, search_titles
from newsvet.operators.search import TitleSearch
from newsvet.operators.tiling import TilingConfig
from newsvet.operators.title_index import TitleIndex
from newsvet.parallel import run_concurrently
from tests.brute_force import Document, BruteForceSearch
from tests.support import make_df, collect_sorted_rows

DOCUMENT_SCHEMA = "doc_id string, seq bigint, title string, shelf string"

HOT_KEY_TILING = TilingConfig(side=6, rows_per_group=50)
TWO_WAY_SPLIT_TILING = TilingConfig(side=6, eager_key_terms=0, crowd=10**6)
LOW_MAX_TERMS_TILING = TilingConfig(max_terms=3)

SEARCH_CASES = {
    "best": {},
    "all": {"k": 500},
    "best, crowded": {"tiling": HOT_KEY_TILING},
    "ten, crowded": {"k": 10, "tiling": HOT_KEY_TILING},
    "three, cut both ways": {"k": 3, "tiling": TWO_WAY_SPLIT_TILING},
    "scoped, crowded": {"k": 2, "scope": "shelf", "tiling": HOT_KEY_TILING},
    "past": {"scope": "shelf", "earlier_only": True},
    "past, crowded": {"scope": "shelf", "earlier_only": True, "tiling": HOT_KEY_TILING},
    "three, many long": {"k": 3, "tiling": LOW_MAX_TERMS_TILING},
    "past, many long": {
        "scope": "shelf",
        "earlier_only": True,
        "tiling": LOW_MAX_TERMS_TILING,
    },
    "relaxed": {"quality": 0.6},
    "relaxed, crowded": {"quality": 0.6, "tiling": HOT_KEY_TILING},
}


def _generate_headlines(seed: int, n: int) -> list[Document]:
    """Generate headlines from a small vocabulary, with many ties and repeated words. A third share one title."""
    rng = random.Random(seed)
    words = [f"w{rank}" for rank in range(40)]
    weights = [1 / (rank + 1) for rank in range(40)]
    titles = [
        " ".join(rng.choices(words, weights, k=rng.randint(1, 7)))
        for _ in range(2 * n // 3)
    ]
    titles += ["W0 w3, w9!"] * (n // 3) + [
        None,
        "",
        "?",
        f"only{seed}",
        " ".join(words * 2),
    ]
    rng.shuffle(titles)
    return [
        Document(f"d{n}", rng.randrange(-200, 200) << 50, title, rng.choice("aab"))
        for n, title in enumerate(titles)
    ]


DOCUMENTS = _generate_headlines(1, 400)
PROBES = _generate_headlines(2, 150)
REFERENCE_SEARCH = BruteForceSearch(DOCUMENTS)


@pytest.fixture(scope="module")
def index(spark):
    return TitleIndex.build(make_df(spark, DOCUMENT_SCHEMA, DOCUMENTS), keep=["shelf"])


@pytest.fixture(scope="module")
def probes(spark):
    return make_df(
        spark, "probe_id string, before bigint, title string, shelf string", PROBES
    )


@pytest.fixture(scope="module")
def found(index, probes):
    """Return the hits for each search case. Searches run concurrently because a single one leaves most cores idle."""

    def run_search(name):
        return collect_sorted_rows(
            TitleSearch(index, **SEARCH_CASES[name]).hits(probes, "probe_id")
        )

    return dict(
        zip(
            SEARCH_CASES,
            run_concurrently(*(partial(run_search, name) for name in SEARCH_CASES)),
        )
    )


def _expected_results(k, is_candidate=lambda probe, document: True):
    ranked = []
    for probe in PROBES:
        hits = [
            hit
            for hit in REFERENCE_SEARCH.hits(probe.title)
            if is_candidate(probe, hit[0])
        ][:k]
        ranked += [
            (probe.doc_id, rank, hit.doc_id, pytest.approx(score))
            for rank, (hit, score) in enumerate(hits, 1)
        ]
    return sorted(ranked)


@pytest.mark.parametrize(
    "name",
    [
        "best",
        "all",
        "best, crowded",
        "ten, crowded",
        "three, cut both ways",
        "three, many long",
    ],
)
def test_hits_match_brute_force_search(found, name):
    assert found[name] == _expected_results(SEARCH_CASES[name].get("k", 1))


def test_scoped_search_returns_only_documents_in_scope(found):
    assert found["scoped, crowded"] == _expected_results(
        2, lambda probe, doc: doc.shelf == probe.shelf
    )


@pytest.mark.parametrize("name", ["past", "past, crowded", "past, many long"])
def test_earlier_only_search_returns_only_earlier_documents(found, name):
    assert found[name] == _expected_results(
        1, lambda probe, doc: doc.shelf == probe.shelf and doc.seq < probe.seq
    )


def test_earlier_only_search_emits_one_candidate_per_query(spark, monkeypatch):
    captured, original = [], TitleSearch._answer
    monkeypatch.setattr(
        TitleSearch,
        "_answer",
        lambda *args: captured.append(original(*args)) or captured[-1],
    )
    rising_score_docs = [
        Document(f"d{n}", n, "word" + " filler" * (30 - n)) for n in range(30)
    ]
    search = TitleSearch(
        TitleIndex.build(make_df(spark, DOCUMENT_SCHEMA, rising_score_docs)),
        earlier_only=True,
    )
    hits = search.hits(
        make_df(spark, "before bigint, title string", [(n, "word") for n in range(31)]),
        "before",
    )
    assert collect_sorted_rows(hits, "before", "doc_id") == [
        (n + 1, f"d{n}") for n in range(30)
    ]
    assert [df.count() for df in captured] == [30]


@pytest.fixture
def scored(spark, monkeypatch):
    """Return an accumulator that counts the query-document pairs scored in tiles."""
    n_pairs = spark.sparkContext.accumulator(0)

    def score_tiles_spy(queries, postings, pick, score_tiles=tiles.score_tiles):
        return score_tiles(
            queries,
            postings,
            lambda scores, widths: n_pairs.add(len(scores)) or pick(scores, widths),
        )

    monkeypatch.setattr("newsvet.operators.tiling.score_tiles", score_tiles_spy)
    return n_pairs


def test_approximate_search_scores_far_fewer_pairs_for_common_terms(spark, scored):
    rng = random.Random(3)
    titles = [
        " ".join(f"w{n}" for n in rng.sample(range(300), 7)) for _ in range(10_000)
    ]
    articles = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [Document(f"d{n}", n, title) for n, title in enumerate(titles[::2])],
    )
    headlines = make_df(spark, "title string", [(title,) for title in titles[1::2]])
    exact_scores = dict(
        collect_sorted_rows(search_titles(headlines, articles, 1), "title", "score")
    )
    exact_pairs, scored.value = scored.value, 0
    approx_scores = dict(
        collect_sorted_rows(
            find_approx_best_hits(headlines, articles), "title", "score"
        )
    )
    assert all(
        0.9 * score <= approx_scores[title] <= score + 1e-9
        for title, score in exact_scores.items()
    )
    assert 0 < scored.value < exact_pairs / 5


def test_tiles_exclude_raw_ids_raw_terms_and_unmatched_documents(spark, monkeypatch):
    n_bytes, n_postings = (spark.sparkContext.accumulator(0) for _ in range(2))

    def score_tiles_spy(queries, postings, pick, score_tiles=tiles.score_tiles):
        n_bytes.add(postings.nbytes)
        n_postings.add(len(postings))
        return score_tiles(queries, postings, pick)

    monkeypatch.setattr("newsvet.operators.tiling.score_tiles", score_tiles_spy)
    titles = [
        " ".join(f"{'w' * 200}{n}x{position}" for position in range(8))
        for n in range(500)
    ]
    articles = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [Document(title, n, title) for n, title in enumerate(titles)],
    )
    query_titles = sorted(titles[:100])
    hits = search_titles(
        make_df(spark, "title string", [(title,) for title in query_titles]),
        articles,
        1,
    )
    assert collect_sorted_rows(hits, "title", "doc_id") == list(
        zip(query_titles, query_titles)
    )
    assert n_postings.value == 8 * len(query_titles)
    assert n_bytes.value / n_postings.value < len(titles[0].split()[0])


def test_hot_keys_are_extended_at_any_depth_unless_tiling_is_cheaper(spark):
    key_stats = [
        (10**6, 10**6, 2.0**4),
        (10**6, 2_000, 2.0**4),
        (10**6, 10**6, 2.0**40),
    ]
    sizes = make_df(
        spark, "n_asks bigint, n_holders bigint, offspring double", key_stats
    )
    assert [
        row[0]
        for row in sizes.selectExpr(TilingConfig().is_crowded(key_terms=9)).collect()
    ] == [True, False, False]


@pytest.mark.parametrize(
    "arguments", [{"k": 3}, {"earlier_only": True}], ids=["top", "earlier"]
)
def test_scored_pairs_scale_linearly_with_duplicate_headlines(spark, scored, arguments):
    n_copies, n_terms = 3_000, 7
    title_expr = (
        f"concat('a b c d e f ', if(id < {n_copies // 2}, '', string(id))) AS title"
    )
    copies = spark.range(n_copies).selectExpr(
        "string(id) AS doc_id", "id AS seq", "id AS before", title_expr
    )
    hits = TitleSearch(
        TitleIndex.build(copies), tiling=TilingConfig(side=50), **arguments
    ).hits(copies, "seq")
    assert len(hits.toArrow()) >= n_copies - 1
    assert 0 < scored.value <= n_copies * n_terms


@pytest.mark.parametrize("name", ["relaxed", "relaxed, crowded"])
def test_approximate_search_meets_quality_bound_and_reports_exact_scores(found, name):
    hits = found[name]
    assert [hit[0] for hit in hits] == [hit[0] for hit in _expected_results(1)]
    titles = {probe.doc_id: probe.title for probe in PROBES}
    for probe_id, _, doc_id, score in hits:
        scores = {
            document.doc_id: exact_score
            for document, exact_score in REFERENCE_SEARCH.hits(titles[probe_id])
        }
        assert score == pytest.approx(scores[doc_id])
        assert score >= 0.6 * max(scores.values())


def test_very_long_query_is_scored_on_all_terms(spark):
    words = [f"w{n}" for n in range(20_000)]
    documents = [
        Document("most", 1, " ".join(words[:-1] + ["other"])),
        Document("all", 2, " ".join(words)),
    ]
    index = TitleIndex.build(make_df(spark, DOCUMENT_SCHEMA, documents))
    hits = TitleSearch(index, 2).hits(
        make_df(spark, "n int, title string", [(0, documents[1].title)]), "n"
    )
    expected = enumerate(BruteForceSearch(documents).hits(documents[1].title), 1)
    assert collect_sorted_rows(hits) == [
        (0, rank, hit.doc_id, pytest.approx(score)) for rank, (hit, score) in expected
    ]


def test_reloaded_index_returns_same_hits(spark, index, probes, tmp_path):
    index.save(str(tmp_path / "index"))
    loaded = TitleIndex.load(spark, str(tmp_path / "index"))
    assert collect_sorted_rows(
        TitleSearch(loaded, 2).hits(probes, "probe_id")
    ) == _expected_results(2)


@pytest.mark.parametrize(
    "arguments",
    [{"k": 0}, {"quality": 0}, {"quality": 1.1}, {"k": 2, "earlier_only": True}],
)
def test_rejects_unsupported_settings(index, arguments):
    with pytest.raises(ValueError):
        TitleSearch(index, **arguments)


_TILE = st.sampled_from("xy")
_WEIGHTS = st.dictionaries(st.sampled_from("abcd"), st.sampled_from([0.5, 1.0, 2.0]))


@settings(deadline=None, database=None)
@given(
    asks=st.lists(st.tuples(_TILE, st.sampled_from([0.0, 3.0]), _WEIGHTS), min_size=1),
    holders=st.lists(
        st.tuples(_TILE, st.integers(0, 5), _WEIGHTS), min_size=1, max_size=30
    ),
    k=st.integers(1, 4),
    run_length=st.sampled_from([1, 7, 1_000]),
)
def test_tile_scores_match_dot_products(asks, holders, k, run_length):
    def make_table(rows, *names):
        cells = (
            (n, *fields, ["key", *weights], [1.0, *weights.values()])
            for n, (*fields, weights) in enumerate(rows)
        )
        return pa.table(list(map(list, zip(*cells))), names)

    top_k, running_best = [], []
    for n, (tile, min_score, boosts) in enumerate(asks):
        ranked = sorted(
            (
                -1
                - sum(
                    boost * doc_weights.get(term, 0) for term, boost in boosts.items()
                ),
                seq,
                doc_id,
            )
            for doc_id, (doc_tile, seq, doc_weights) in enumerate(holders)
            if doc_tile == tile
        )
        hits = [
            (n, doc_id, seq, -neg_score)
            for neg_score, seq, doc_id in ranked
            if -neg_score >= min_score
        ]
        top_k += hits[:k]
        order_keys = [(seq, doc_id) for _, doc_id, seq, _ in hits]
        running_best += [
            hit
            for rank, hit in enumerate(hits)
            if order_keys[rank] == min(order_keys[: rank + 1])
        ]

    queries = make_table(asks, "ask", "tile", "floor", "terms", "boosts")
    postings = make_table(holders, "doc_id", "tile", "seq", "terms", "shares")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(tiles, "_MATCHES_PER_RUN", run_length)
        assert collect_sorted_rows(
            tiles.score_tiles(queries, postings, partial(tiles.pick_best, k=k))
        ) == sorted(top_k)
        assert collect_sorted_rows(
            tiles.score_tiles(queries, postings, tiles.pick_records)
        ) == sorted(running_best)
