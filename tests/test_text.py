import random
from collections import Counter

import pytest
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from newsvet.functions.text import join_bigrams, ngrams, split_bigrams, title_terms
from newsvet.functions.weights import vector_values
from newsvet.operators.lemmatizer import Lemmatizer
from newsvet.operators.stop_words import StopWords
from newsvet.operators.vocabulary import Vocabulary, select_top_bigrams
from tests.support import make_df, collect_sorted_rows


def test_text_is_cleaned_then_filtered_then_lemmatized_once(spark, text):
    expected = {
        "The Earth is flat.": ["Earth flat"],
        "gain-of-function VORA-27, 2031!": ["gainoffunction VORA"],
        "“Cats” and cats ran": ["Cats cat", "cat Run"],
        "barks loudly. Moons": ["barks the", "the Moons"],
        "contradicție între éte": ["contradicțieîntre ete"],
        "THE of 12": [],
        "alone": [],
        " ": [],
        None: [],
    }
    articles = make_df(spark, "content string", [(content,) for content in expected])
    assert dict(collect_sorted_rows(text.with_bigrams(articles))) == expected


def test_preprocessing_does_not_truncate_long_text(spark, text):
    articles = make_df(spark, "content string", [("cats ran " * 100_000 + "finally",)])
    bigrams = text.with_bigrams(articles).first()["bigrams"]
    assert (len(bigrams), bigrams[-1]) == (200_000, "Run finally")


def test_title_terms_are_lowercase_alphanumeric_tokens(spark):
    terms = (
        spark.range(1).select(title_terms(F.lit("VORA-27's Café: the THE"))).first()[0]
    )
    assert terms == ["vora", "27", "s", "café", "the", "the"]


def test_ngrams_of_any_length(spark):
    words = make_df(spark, "words array<string>", [(["a", "b", "c"],)])
    assert tuple(words.select(*(ngrams("words", n) for n in (1, 3, 4))).first()) == (
        ["a", "b", "c"],
        ["a b c"],
        [],
    )


def test_null_input_returns_empty_value(spark):
    null_df = make_df(spark, "listed array<string>, joined string", [(None, None)])
    assert tuple(
        null_df.select(join_bigrams("listed"), split_bigrams("joined")).first()
    ) == ("", [])
    schema = StructType([StructField("v", VectorUDT())])
    vectors = spark.createDataFrame([(None,), (Vectors.sparse(2, [1], [3]),)], schema)
    assert collect_sorted_rows(
        vectors.select(vector_values(F.col("v")).alias("values"))
    ) == [([0.0, 3.0],), ([],)]


@pytest.mark.parametrize("max_broadcast_forms", [1_000, 2], ids=["broadcast", "joined"])
def test_broadcast_and_join_lemmatization_match_dict_lookup(
    spark, awkward, max_broadcast_forms
):
    lemmas = {
        "moons": "moon",
        "made": "make",
        "ran": "Run",
        "cats": "cat",
        "cat": "feline",
        "loudly": "the",
    }
    rng = random.Random(1)
    texts = [
        (n, rng.choices([*lemmas, "Cats", "other"], k=rng.randrange(5)))
        for n in range(300)
    ]
    lemmatizer = Lemmatizer(awkward.read("lemma_forms"), max_broadcast_forms)
    result = lemmatizer.with_lemmas(make_df(spark, "n int, words array<string>", texts))
    assert collect_sorted_rows(result, "n", "lemmas") == [
        (n, [lemmas.get(word, word) for word in words]) for n, words in texts
    ]


@pytest.mark.parametrize(("size", "min_df"), [(7, 1), (1_000, 1), (1_000, 12)])
def test_vocabulary_keeps_and_counts_only_most_frequent_bigrams(spark, size, min_df):
    rng = random.Random(2)
    candidate_bigrams = [
        f"{first} {second}" for first in "aZé😀￮" for second in "abcdef"
    ]
    corpus = [
        (n, rng.choices(candidate_bigrams, k=rng.randrange(6)), rng.randint(1, 3))
        for n in range(60)
    ]
    term_freq, doc_freq = Counter(), Counter()
    for _, bigrams, copies in corpus:
        term_freq.update(bigrams * copies)
        doc_freq.update([*set(bigrams)] * copies)
    top_bigrams = sorted(
        (bigram for bigram in term_freq if doc_freq[bigram] >= min_df),
        key=lambda bigram: (-term_freq[bigram], bigram),
    )[:size]

    texts = make_df(spark, "n int, bigrams array<string>, copies bigint", corpus)
    vocabulary = Vocabulary.fit(texts, size, min_df)
    assert collect_sorted_rows(vocabulary.table, "idx", "bigram", "tf") == [
        (idx, bigram, term_freq[bigram]) for idx, bigram in enumerate(top_bigrams)
    ]
    for n, indices, counts, n_unknown in collect_sorted_rows(
        vocabulary.with_counts(texts), "n", "indices", "counts", "n_unknown"
    ):
        expected_counts = Counter(
            top_bigrams.index(bigram)
            for bigram in corpus[n][1]
            if bigram in top_bigrams
        )
        assert list(zip(indices, counts)) == sorted(expected_counts.items())
        assert n_unknown == len(corpus[n][1]) - expected_counts.total()


def test_top_bigrams_breaks_many_ties_at_cutoff_by_code_point(spark):
    counts = spark.range(2_000).selectExpr(
        "string(id) AS bigram", "if(id = 999, 2L, 1L) AS tf"
    )
    expected = ["999", *sorted(map(str, range(2_000)))[:49]]
    assert collect_sorted_rows(select_top_bigrams(counts, 50), "idx", "bigram") == list(
        enumerate(expected)
    )


@pytest.mark.parametrize(
    "max_inline", [1_000, 2, 1], ids=["inline", "inline once distinct", "joined"]
)
def test_stop_word_removal_supports_any_list_size(spark, max_inline):
    stop_words = StopWords(
        make_df(spark, "word string", [("The",), ("of",), ("the",), (None,)] * 5),
        max_inline,
    )
    texts = make_df(
        spark,
        "n int, tokens array<string>",
        enumerate([["b", "THE", "a", "b"], ["of"], [], ["of"]]),
    )
    assert collect_sorted_rows(stop_words.remove(texts, "tokens", "tokens")) == [
        (0, ["b", "a", "b"]),
        (1, []),
        (2, []),
        (3, []),
    ]
