import math

import pytest

from newsvet.operators.classifier import StoryClassifier, assign_verdicts, evaluate
from newsvet.plans import classifier, ratings_sql
from tests.support import make_df, collect_sorted_rows, run_sql

ARTICLE_SCHEMA = "content string, label int"


def _auc(scored: list[tuple[int, float]]) -> float:
    positives, negatives = (
        [probability for label, probability in scored if label == target]
        for target in (1, 0)
    )
    return sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ) / (len(positives) * len(negatives))


def _log_loss(scored: list[tuple[int, float]]) -> float:
    return -sum(
        math.log(max(probability if label else 1 - probability, 1e-15))
        for label, probability in scored
    )


def test_classifier_separates_holdout_classes_and_beats_baseline_loss(
    spark, sample_dir
):
    scored = collect_sorted_rows(
        classifier.classify_articles(spark, sample_dir),
        "holdout",
        "label",
        "probability",
        "prediction",
    )
    assert all(
        prediction == (probability > 0.5) for *_, probability, prediction in scored
    )
    labeled = [row for row in scored if row[1] is not None]
    holdout, training = (
        [row[1:3] for row in labeled if row[0] is is_holdout]
        for is_holdout in (True, False)
    )
    assert _auc(holdout) >= 0.75
    positive_rate = sum(label for label, _ in training) / len(training)
    assert _log_loss(training) < _log_loss(
        [(label, positive_rate) for label, _ in training]
    )


def test_evaluation_counts_all_labeled_articles_and_beats_baseline(spark, sample_dir):
    metrics = (
        classifier.classifier_evaluation(spark, sample_dir).sort("holdout").collect()
    )
    counts_sql = "SELECT holdout, count(*), sum(label)::BIGINT FROM labeled_articles WHERE label IN (0, 1) GROUP BY ALL"
    assert [
        (row.holdout, row.n, row.n_positive) for row in metrics
    ] == collect_sorted_rows(run_sql(sample_dir, counts_sql))
    for row in metrics:
        assert (row.tp + row.fn, row.fp + row.tn) == (
            row.n_positive,
            row.n - row.n_positive,
        )
        assert row.auc >= 0.75 and row.accuracy > row.baseline


def test_streamed_requests_use_factcheck_verdict_with_model_fallback(spark, sample_dir):
    rows = classifier.classify_request_stream(spark, sample_dir).sort("seq").collect()
    expected = run_sql(
        sample_dir,
        f"SELECT seq, verdict FROM ({ratings_sql.ENRICH_REQUESTS}) WHERE title <> ''",
    )
    assert [(row.seq, row.checked_verdict) for row in rows] == collect_sorted_rows(
        expected
    )
    assert {row.basis for row in rows} == {"factcheck", "model", "none"}
    for row in rows:
        if row.checked_verdict != "unverifiable":
            assert (row.basis, row.verdict) == ("factcheck", row.checked_verdict)
        elif row.n_known:
            assert (row.basis, row.verdict) == (
                "model",
                "false" if row.probability > 0.5 else "true",
            )
        else:
            assert (row.basis, row.verdict, row.probability) == (
                "none",
                "unverifiable",
                None,
            )


def test_training_counts_duplicates_and_ignores_non_training_rows(spark, awkward_dir):
    rows = {
        article_id: rest
        for article_id, *rest in collect_sorted_rows(
            classifier.classifier_reload(spark, awkward_dir)
        )
    }
    assert [rows[article_id][0] for article_id in range(1, 10)] == [
        2,
        2,
        2,
        2,
        0,
        1,
        0,
        0,
        1,
    ]
    assert rows[1][1] == pytest.approx(2 / 3, abs=1e-3)
    assert rows[5] == rows[7] == rows[8]
    assert all(
        after == pytest.approx(before, abs=1e-12) and matches
        for _, before, after, matches in rows.values()
    )


def test_single_class_model_predicts_null_after_reload(spark, text, tmp_path):
    articles = make_df(spark, ARTICLE_SCHEMA, [("cats ran", 1), ("dogs bark", None)])
    StoryClassifier.train(articles, text).save(str(tmp_path / "model"))
    scored = StoryClassifier.load(spark, str(tmp_path / "model")).score(articles)
    assert collect_sorted_rows(scored, "n_known", "probability", "prediction") == [
        (0, None, None),
        (1, None, None),
    ]


def test_labels_rated_articles_and_scores_unverifiable_articles(spark, awkward_dir):
    scored = collect_sorted_rows(
        classifier.classify_unverifiable(spark, awkward_dir),
        "doc_id",
        "label",
        "probability",
    )
    rows = {doc_id: rest for doc_id, *rest in scored}
    assert [
        rows[doc_id][0]
        for doc_id in ("...", "Hollow story two", "relayed-2", "relayed-1")
    ] == [1, 0, None, None]
    assert rows["..."][1] > 0.99 and rows["Hollow story two"][1] < 0.01
    assert rows["relayed-2"][1] == pytest.approx(0.5, abs=1e-3)


def test_auc_counts_ties_as_half_and_requires_both_classes(spark):
    training = [(1, 0.9), (1, 0.4), (1, 0.4), (0, 0.4), (0, 0.6), (0, 0.1), (0, 0.1)]
    rows = [(False, *row) for row in training] + [
        (True, 1, 0.7),
        (True, None, 0.2),
        (True, 2, 0.2),
        (None, 0, 0.3),
    ]
    schema = "holdout boolean, label int, probability double, prediction int"
    scored = make_df(spark, schema, [(*row, int(row[2] > 0.5)) for row in rows])
    assert collect_sorted_rows(evaluate(scored)) == [
        (False, 7, 3, 1, 1, 3, 2, 4 / 7, 4 / 7, pytest.approx(_auc(training))),
        (True, 1, 1, 1, 0, 0, 0, 1.0, 1.0, None),
    ]


def test_factcheck_takes_precedence_and_model_abstains_on_unknown_text(spark):
    rows = [
        (1, "true", 3, 0.9, 1),
        (2, "unverifiable", 3, 0.9, 1),
        (3, "unverifiable", 1, 0.5, 0),
        (4, "unverifiable", 0, 0.9, 1),
    ]
    scored = make_df(
        spark,
        "seq int, verdict string, n_known int, probability double, prediction int",
        rows,
    )
    assert collect_sorted_rows(
        assign_verdicts(scored), "seq", "probability", "basis", "verdict"
    ) == [
        (1, 0.9, "factcheck", "true"),
        (2, 0.9, "model", "false"),
        (3, 0.5, "model", "true"),
        (4, None, "none", "unverifiable"),
    ]


@pytest.mark.parametrize(
    "query",
    [classifier.classifier_evaluation, classifier.classify_request_stream],
    ids=lambda query: query.__name__,
)
def test_empty_tables_return_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).isEmpty()
