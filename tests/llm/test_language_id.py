from itertools import pairwise, product

import numpy as np
import pytest

from newsvet.llm import queries
from newsvet.llm.crf import forward_backward
from newsvet.llm.language_id import fit_language_crf, identify_languages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    documents,
    generate_text,
)
from tests.support import collect_sorted_rows

# Synthetic languages. The word "ka" is shared by the first two.
SYLLABLES = {
    "aa": "ka lo mi nu pe ra so ti",
    "bb": "ka sch ung ei ber ach tz ü",
    "cc": "жи да ко ну ле мы",
}


def test_forward_backward_matches_sum_over_all_label_sequences():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 4, 1, 4, 3])
    scores = rng.normal(size=(3, lengths.sum())) * 2
    transitions = rng.normal(size=(3, 3))
    expected_marginals = np.zeros_like(scores)
    expected_transition_counts = np.zeros_like(transitions)
    for positions in np.split(np.arange(lengths.sum()), lengths.cumsum()[:-1]):
        paths = list(product(range(3), repeat=len(positions)))
        weights = np.exp(
            [
                scores[path, positions].sum() + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            expected_marginals[path, positions] += probability
            for transition in pairwise(path):
                expected_transition_counts[transition] += probability
    marginals, transition_counts = forward_backward(scores, lengths, transitions)
    assert np.allclose(marginals, expected_marginals) and np.allclose(
        transition_counts, expected_transition_counts
    )


@pytest.fixture(scope="module")
def field(spark):
    rows = [
        (i, generate_text(i, 150, SYLLABLES[lang]), lang)
        for i, lang in enumerate(list(SYLLABLES) * 30)
    ]
    return fit_language_crf(
        documents(
            spark,
            [
                *rows,
                rows[0],
                (200, None, "aa"),
                (201, "abc", None),
                (202, "12 !", "dd"),
            ],
        )
    )


def test_labels_code_switched_text_and_disambiguates_shared_word_by_context(
    spark, field
):
    aa_text = "lomi nupe ka raso tilo"
    bb_text = "schung eiber achtz ka berü ungei schach"
    result = identify_languages(
        documents(spark, [(1, f"{aa_text} 42 {bb_text}, Жида коМы!")]), field
    ).first()
    assert [tuple(span) for span in result.spans] == [
        (0, 5, "aa"),
        (5, 7, "bb"),
        (12, 2, "cc"),
    ]
    assert (result.lang, result.score) == ("bb", pytest.approx(0.5, abs=0.03))
    assert (field.transitions.argmax(axis=1) == np.arange(3)).all()


def test_labels_every_row_using_full_text(spark, field):
    mostly_cc_text = f"{generate_text(1, 9_000, SYLLABLES['aa'])} {generate_text(2, 21_000, SYLLABLES['cc'])}"
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (20, "12 ½ !? 😀"),
        (21, mostly_cc_text),
        (21, mostly_cc_text),
        (None, "lomi"),
    ]
    results = identify_languages(documents(spark, rows), field).collect()
    assert [row.doc_id for row in results] == [doc_id for doc_id, _ in rows]
    assert [tuple(row) for row in results if row.lang not in SYLLABLES] == [
        (i, "und", 0, []) for i in (0, 1, 2, 20)
    ]
    assert all(0 <= row.score <= 1 for row in results)
    assert (results[-2].lang, results[-2].score) == ("cc", pytest.approx(0.7, abs=0.01))
    assert identify_languages(documents(spark, []), field).count() == 0


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(1, "lomi", "aa")], ("aa", 1))]
)
def test_crf_handles_zero_or_one_training_language(spark, rows, expected):
    result = identify_languages(
        documents(spark, [(1, "any words")]), fit_language_crf(documents(spark, rows))
    )
    assert collect_sorted_rows(result, "lang", "score") == [expected]


def test_max_languages_excludes_rare_labels_from_training_sample(spark):
    rows = [
        (i, generate_text(i, 50, SYLLABLES[lang]), lang)
        for i, lang in enumerate(["cc", "bb", "aa"] * 5 + ["cc"])
    ]
    rare_label_rows = [(i, generate_text(i, 50), f"stray {i}") for i in range(300)]
    assert fit_language_crf(
        documents(spark, rows + rare_label_rows), max_languages=2
    ).languages == ["aa", "cc"]


def test_predicts_languages_of_held_out_sample_documents(spark, sample_dir):
    languages = read_column_by_id(sample_dir, "documents", "lang")
    results = queries.document_languages(spark, sample_dir).collect()
    assert len(results) == len(languages)
    assert (
        np.mean(
            [row.lang_pred == languages[row.doc_id] for row in results if row.held_out]
        )
        > 0.98
    )
