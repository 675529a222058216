import random
from collections import Counter, defaultdict
from datetime import date

import pytest

from newsvet.operators.daily_topics import align_topics, fit_daily_topics
from newsvet.parallel import run_concurrently
from newsvet.plans import requests_sql, text_sql, topics
from tests.support import make_df, collect_sorted_rows, run_sql

CORPUS_SCHEMA = "theme int, bigrams array<string>, copies bigint"


def _generate_topic_texts(seed: int, n: int) -> list[tuple]:
    rng = random.Random(seed)
    themes = (rng.randrange(2) for _ in range(n))
    return [
        (
            theme,
            [f"t{theme} w{rng.randrange(15)}" for _ in range(20)],
            rng.randint(1, 3),
        )
        for theme in themes
    ]


def assert_valid_topic_scores(scored):
    for n_known, weights, topic in collect_sorted_rows(
        scored, "n_known", "topic_distribution", "topic"
    ):
        if n_known == 0:
            assert (weights, topic) == ([0.0] * 5, None)
        else:
            assert (
                len(weights) == 5
                and min(weights) >= 0
                and sum(weights) == pytest.approx(1)
            )
            assert topic == weights.index(max(weights))


def assert_valid_topic_description(rows, n_ranks):
    terms_by_topic = defaultdict(list)
    for topic, rank, bigram, weight in rows:
        terms_by_topic[topic].append((rank, bigram, weight))
    assert sorted(terms_by_topic) == [0, 1, 2, 3, 4]
    for ranks, bigrams, weights in (zip(*terms) for terms in terms_by_topic.values()):
        assert ranks == tuple(range(1, n_ranks + 1)) and len(set(bigrams)) == n_ranks
        assert (
            list(weights) == sorted(weights, reverse=True)
            and min(weights) > 0
            and sum(weights) <= 1 + 1e-9
        )


def test_fitted_topics_are_distinct_and_contain_frequent_bigrams(spark, sample_dir):
    descriptions = collect_sorted_rows(topics.fit_topics(spark, sample_dir))
    assert_valid_topic_description(descriptions, 10)
    term_freq = dict(
        collect_sorted_rows(
            run_sql(sample_dir, text_sql.BIGRAM_VOCABULARY), "bigram", "tf"
        )
    )
    assert sum(term_freq[row[2]] for row in descriptions) / 50 > sum(
        term_freq.values()
    ) / len(term_freq)
    assert (
        len(
            {
                tuple(row[2] for row in descriptions if row[0] == topic)
                for topic in range(5)
            }
        )
        == 5
    )


def test_backfill_scores_every_stored_article_using_only_bigrams(spark, awkward_dir):
    scored = topics.topic_backfill(spark, awkward_dir)
    assert_valid_topic_scores(scored)
    rows = {doc_id: rest for doc_id, *rest in collect_sorted_rows(scored)}
    assert [rows[doc_id][0] for doc_id in "abcdef"] == [3, 2, 2, 0, 0, 1] and len(
        rows
    ) == 11
    assert rows["f"] == rows["g"] == rows["j"]


def test_texts_with_shared_bigrams_have_higher_topic_agreement(
    spark, sample, sample_dir
):
    scored = topics.topic_backfill(spark, sample_dir).join(
        sample.read("topic_articles"), "doc_id"
    )
    texts = [
        (set(bigram_str.split(", ")), topic)
        for bigram_str, topic in set(collect_sorted_rows(scored, "bigrams", "topic"))
        if bigram_str
    ]
    pair_counts = Counter(
        (not bigrams.isdisjoint(other_bigrams), topic == other_topic)
        for i, (bigrams, topic) in enumerate(texts)
        for other_bigrams, other_topic in texts[:i]
    )
    agreement = {
        overlaps: pair_counts[overlaps, True]
        / (pair_counts[overlaps, True] + pair_counts[overlaps, False])
        for overlaps in (True, False)
    }
    assert agreement[True] > agreement[False] + 0.1


def test_topic_stream_stores_each_article_with_bigrams(spark, awkward_dir):
    expected = collect_sorted_rows(
        run_sql(awkward_dir, text_sql.CONTENT_BIGRAMS), "seq", "bigrams"
    )
    stored = collect_sorted_rows(
        topics.topic_stream(spark, awkward_dir), "seq", "bigrams", "topic_distribution"
    )
    assert [row[:2] for row in stored] == expected
    assert [sum(weights) for *_, weights in stored] == pytest.approx(
        [float(bool(bigrams)) for _, bigrams in expected]
    )


def test_saved_model_ignores_out_of_vocabulary_bigrams(spark, sample_dir):
    scored = topics.topic_scoring_stream(spark, sample_dir)
    assert_valid_topic_scores(scored)
    coverage = run_sql(
        sample_dir,
        f"SELECT sum(n_messages), sum(n_known) FROM ({text_sql.VOCABULARY_DRIFT})",
    )
    assert collect_sorted_rows(
        scored.selectExpr("count(*) AS n", "sum(n_known) AS known")
    ) == collect_sorted_rows(coverage)


def test_fits_separate_vocabulary_and_model_per_day(spark):
    monday, tuesday, wednesday = (date(2031, 5, day) for day in (5, 6, 7))
    corpus = [
        (monday, ["a b", "b c", "c d"], 3),
        (monday, [], 2),
        (tuesday, ["x y"], 1),
        (wednesday, [], 9),
    ]
    descriptions = collect_sorted_rows(
        fit_daily_topics(
            make_df(spark, "day date, bigrams array<string>, copies bigint", corpus)
        )
    )
    assert {(row[0], *row[5:]) for row in descriptions} == {
        (monday, 5, 3),
        (tuesday, 1, 1),
    }
    for day, bigrams in ((monday, {"a b", "b c", "c d"}), (tuesday, {"x y"})):
        assert {row[3] for row in descriptions if row[0] == day} == bigrams
        assert_valid_topic_description(
            [row[1:5] for row in descriptions if row[0] == day], len(bigrams)
        )


def test_daily_queries_describe_and_align_topics_per_request_day(spark, awkward_dir):
    n_messages = Counter()
    vocabularies = defaultdict(set)
    texts_sql = (
        f"({requests_sql.REQUESTS}) JOIN ({text_sql.CONTENT_BIGRAMS}) USING (seq)"
    )
    for day, bigrams in collect_sorted_rows(
        run_sql(awkward_dir, f"SELECT sent_at::DATE AS day, bigrams FROM {texts_sql}")
    ):
        n_messages[day] += 1
        if bigrams:
            vocabularies[day].update(bigrams.split(", "))
    descriptions, aligned = run_concurrently(
        lambda: collect_sorted_rows(topics.topic_refit_daily(spark, awkward_dir)),
        lambda: topics.align_topics_across_refits(spark, awkward_dir).collect(),
    )
    assert len(vocabularies) > 1
    expected_sizes = {
        (day, n_messages[day], len(vocabulary))
        for day, vocabulary in vocabularies.items()
    }
    assert {(row[0], *row[5:]) for row in descriptions} == expected_sizes
    previous_themes = {}
    for day, vocabulary in sorted(vocabularies.items()):
        assert_valid_topic_description(
            [row[1:5] for row in descriptions if row[0] == day],
            min(10, len(vocabulary)),
        )
        day_rows = [row for row in aligned if row.day == day]
        assert {row[3] for row in descriptions if row[0] == day} | {
            row.bigram for row in day_rows
        } <= vocabulary
        assert sorted(row.theme for row in day_rows) == [0, 1, 2, 3, 4]
        assert all(
            row.theme == previous_themes.get(row.previous_topic, row.topic)
            for row in day_rows
        )
        previous_themes = {row.topic: row.theme for row in day_rows}


def test_theme_ids_are_stable_when_refits_renumber_topics(spark):
    themes_by_day = {
        date(2031, 5, 5): [0, 1, 2],
        date(2031, 5, 6): [2, 0, 1],
        date(2031, 5, 9): [1, 2, 0],
    }
    descriptions = [
        (day, topic, rank, bigram, weight)
        for day, themes in themes_by_day.items()
        for topic, theme in enumerate(themes)
        for rank, bigram, weight in [
            (1, f"theme {theme}", 0.5),
            (2, "common pair", 0.2),
            (3, f"on {day}", 0.1),
        ]
    ]
    aligned = align_topics(
        make_df(
            spark,
            "day date, topic int, rank int, bigram string, weight double",
            descriptions,
        )
    )
    expected = [
        (day, topic, theme)
        for day, themes in themes_by_day.items()
        for topic, theme in enumerate(themes)
    ]
    assert collect_sorted_rows(aligned, "day", "topic", "theme") == expected


@pytest.mark.parametrize(
    "query",
    [
        topics.fit_topics,
        topics.topic_backfill,
        topics.topic_stream,
        topics.topic_scoring_stream,
        topics.align_topics_across_refits,
    ],
    ids=lambda query: query.__name__,
)
def test_empty_tables_produce_no_topics(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
