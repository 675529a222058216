"""Tests that approximate queries stay within their documented error bounds."""

import pytest

from newsvet.plans import (
    requests,
    requests_sql,
    search,
    search_sql,
    stores,
    text,
    text_sql,
)
from tests.support import collect_sorted_rows, run_sql


@pytest.fixture(params=["awkward_dir", "empty_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    exact_sql = f"""
        SELECT period, count(*) AS n, count(DISTINCT nullif(title, '')) AS titles, count(DISTINCT nullif(content, ''))
        FROM (SELECT *, unnest(['all', sent_at::DATE::VARCHAR]) AS period FROM ({requests_sql.REQUESTS}))
        GROUP BY period
    """
    assert collect_sorted_rows(requests.approx_distinct_headlines(spark, data_dir)) == [
        (
            period,
            n,
            pytest.approx(n_titles, rel=0.05),
            pytest.approx(n_contents, rel=0.05),
        )
        for period, n, n_titles, n_contents in collect_sorted_rows(
            run_sql(data_dir, exact_sql)
        )
    ]


def test_approx_percentiles_are_stored_weights_within_one_percent_rank_error(
    spark, data_dir
):
    distributions = (
        run_sql(data_dir, "SELECT topic_distribution FROM topic_articles")
        .column(0)
        .to_pylist()
    )
    complete_rows = (
        row for row in distributions if row and len(row) == 5 and None not in row
    )
    valid_rows = [row for row in complete_rows if min(row) >= 0 and 0 < max(row) <= 1]
    estimates = collect_sorted_rows(stores.approx_weight_percentiles(spark, data_dir))
    assert len(estimates) == (30 if valid_rows else 0)
    for topic, percentile, n, estimate in estimates:
        weights = [row[topic] for row in valid_rows]
        assert n == len(weights) and estimate in weights
        assert (
            sum(weight < estimate for weight in weights) <= (percentile + 1) / 100 * n
        )
        assert (
            sum(weight <= estimate for weight in weights) >= (percentile - 1) / 100 * n
        )


def test_approx_frequent_bigrams_have_full_recall_and_bounded_count_error(
    spark, data_dir
):
    exact_counts = dict(
        collect_sorted_rows(
            run_sql(data_dir, text_sql.BIGRAM_VOCABULARY), "bigram", "tf"
        )
    )
    total = sum(exact_counts.values())
    estimates = collect_sorted_rows(text.approx_frequent_bigrams(spark, data_dir))
    assert {row[0] for row in estimates} >= {
        bigram for bigram, n in exact_counts.items() if n >= 0.001 * total
    }
    for bigram, n, reported_total in estimates:
        assert reported_total == total and exact_counts[bigram] >= 0.0005 * total
        assert abs(n - exact_counts[bigram]) <= 0.0005 * total


def test_approx_best_hits_score_at_least_ninety_percent_of_exact(spark, data_dir):
    best_scores = dict(
        collect_sorted_rows(run_sql(data_dir, search_sql.BEST_HITS), "title", "score")
    )
    approx_hits = collect_sorted_rows(search.approx_best_hits(spark, data_dir))
    assert [row[0] for row in approx_hits] == sorted(best_scores)
    for title, doc_id, score in approx_hits:
        if best_scores[title] is None:
            assert (doc_id, score) == (None, None)
        else:
            assert 0.9 * best_scores[title] <= score <= best_scores[title] + 1e-9
