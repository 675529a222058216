import math

import numpy as np
import pyarrow as pa
import pytest

from newsvet.llm import queries
from newsvet.llm.toxicity import _count_ngrams, fit_toxicity, score_toxicity
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import make_df

# All insults in this module are synthetic test data.
INSULTS = ["grubworm", "snotgoblin", "dunderhead"]


def make_examples_df(spark, rows):
    return with_conflicting_columns(make_df(spark, "text string, label int", rows))


@pytest.fixture(scope="module")
def model(spark):
    clean_rows = [(generate_text(i, 30 + 5 * i), 0) for i in range(120)]
    toxic_rows = [
        (f"{INSULTS[i % 3]} {generate_text(-i, 15 * i)} {INSULTS[i % 2]}", 1)
        for i in range(1, 41)
    ]
    ignored_rows = [(INSULTS[0], None), (INSULTS[0], 7), clean_rows[0], toxic_rows[0]]
    return fit_toxicity(
        make_examples_df(
            spark, [*clean_rows[:-1], (None, 0), *toxic_rows, *ignored_rows]
        )
    )


def test_features_are_scaled_by_log_count_ratios(model):
    _, values = model.features(pa.array(["Dunderhead dunderhead"]))
    doc_frequency, prior = 13, 40 / 160
    assert values.max() == pytest.approx(
        math.log(3) * math.log((doc_frequency + prior) / 40 / ((1 - prior) / 120))
    )


def test_repeated_ngram_counts_are_log2_scaled(spark):
    rows = [
        ("zzz", 1),
        ("zzz " * 3, 1),
        ("zzz " * 1024, 1),
        ("zzz zzz", 0),
        ("", 0),
        (" ", 0),
    ]
    assert fit_toxicity(make_examples_df(spark, rows)).ratios == pytest.approx(
        math.log((1 + 2 + 11 + 0.5) / (2 + 0.5))
    )


def test_learns_rare_stem_alongside_common_insults_and_generalizes_to_new_suffixes(
    spark,
):
    def generate_stem_variants(seed: int) -> str:
        return " ".join(f"murkle{suffix}" for suffix in generate_text(seed, 6).split())

    clean_rows = [(generate_text(i, 100), 0) for i in range(100)]
    common_insult_rows = [
        (f"{generate_text(i, 100)} {' '.join(INSULTS)}", 1) for i in range(100, 118)
    ]
    rare_stem_rows = [
        (f"{generate_text(i, 100)} {generate_stem_variants(i)}", 1)
        for i in range(200, 203)
    ]
    model = fit_toxicity(
        make_examples_df(spark, clean_rows + common_insult_rows + rare_stem_rows)
    )
    scores = model.probabilities(
        pa.array(
            [
                generate_text(300, 100),
                f"{generate_text(300, 100)} {generate_stem_variants(301)}",
            ]
        )
    )
    assert [score >= 0.3 for score in scores.to_pylist()] == [False, True]


def test_scores_every_row_without_truncation(spark, model):
    toxic_rows = [
        (20, f"{generate_text(5, 50_000)} GRUBWORMS, snotgoblin!"),
        (None, "dunderhead grubworm"),
    ]
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (6, EDGE_CASE_TEXTS[6]),
        (10, generate_text(5, 50_000)),
        *toxic_rows,
    ]
    scores = score_toxicity(documents(spark, rows), model).collect()
    assert [(row.doc_id, row.score >= 0.3) for row in scores] == [
        (row[0], row in toxic_rows) for row in rows
    ]
    assert 0 < scores[0].score == scores[1].score == scores[2].score
    assert score_toxicity(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    ("rows", "share"),
    [([], 0), ([("a", 0)], 0), ([("a", 1)], 1), ([("a", 0), ("a", 1)], 0.5)],
)
def test_score_equals_class_prior_without_informative_features(spark, rows, share):
    scores_df = score_toxicity(
        documents(spark, [(1, "a")]), fit_toxicity(make_examples_df(spark, rows))
    )
    assert scores_df.first().score == pytest.approx(share, abs=0.01)


def test_precision_and_recall_on_held_out_sample_documents(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    labels = read_column_by_id(data_dir, "labels", "toxic")
    held_out = queries.toxicity_scores(spark, data_dir).where("held_out").collect()
    y_true, y_pred = np.array(
        [
            (labels[row.doc_id], row.predicted)
            for row in held_out
            if row.doc_id in labels
        ]
    ).T
    assert y_pred[y_true == 1].mean() > 0.9
    assert y_true[y_pred == 1].mean() > 0.95


def test_aggregates_ngram_counts_across_partitions_as_plain_rows(spark):
    counts_df = _count_ngrams(
        make_examples_df(spark, [("ab", 0)] * 7 + [("ab ab", 1)] * 4).repartition(3)
    )
    assert [(row.clean, row.toxic) for row in counts_df.collect()] == [(7, 8)] * 3
    assert "parcel" not in counts_df._jdf.queryExecution().analyzed().toString()
