import math
import random
import string
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from newsvet.llm import kneser_ney, quality, queries
from newsvet.llm.corpus import read_table, trusted_ids
from newsvet.llm.kneser_ney import END, START, TokenBatch, TrigramModels
from newsvet.llm.parcels import unpack
from newsvet.llm.quality import classify_quality, word_shapes
from newsvet.llm.ragged import Ragged
from newsvet.parallel import run_concurrently
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_column_by_id,
    documents,
    generate_text,
)
from tests.support import settings

N_TOKENS = 40


class ReferenceKneserNeyModel:
    """Recursive reference implementation of interpolated modified Kneser-Ney smoothing."""

    def __init__(self, texts: list[list[int]]):
        counts = Counter(ngram for text in texts for ngram in self.trigrams(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        for order in (3, 2, 1):
            n = Counter(counts.values())
            for count, fallback in ((1, 0.5), (2, 1.0), (3, 1.5)):
                can_estimate = n[count] and n[1] + n[2]
                estimate = (
                    count
                    - (count + 1) * n[1] / (n[1] + 2 * n[2]) * n[count + 1] / n[count]
                    if can_estimate
                    else 0
                )
                self.discounts[order, count] = (
                    estimate if 0 < estimate < count else fallback
                )
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)

    @staticmethod
    def trigrams(text: list[int]) -> list[tuple]:
        padded = [START, START, *text, END]
        return list(zip(padded, padded[1:], padded[2:]))

    def probability(self, ngram: tuple) -> float:
        lower_order_prob = (
            self.probability(ngram[1:]) if len(ngram) > 1 else 1 / N_TOKENS
        )
        next_token_counts = self.followers[ngram[:-1]]
        if not next_token_counts:
            return lower_order_prob
        discounts = {
            token: self.discounts[len(ngram), min(count, 3)]
            for token, count in next_token_counts.items()
        }
        discounted_count = next_token_counts.get(ngram[-1], 0) - discounts.get(
            ngram[-1], 0
        )
        return (discounted_count + sum(discounts.values()) * lower_order_prob) / sum(
            next_token_counts.values()
        )

    def perplexity(self, text: list[int]) -> float:
        return math.exp(
            -np.mean(
                [math.log(self.probability(ngram)) for ngram in self.trigrams(text)]
            )
        )


def test_sharded_models_match_reference_with_skewed_context(spark):
    def tokenize(batches):
        for batch in batches:
            tokens = Ragged.from_rows(batch["tokens"].to_pylist(), np.int32)
            yield TokenBatch(
                batch["doc_id"].to_numpy(), batch["model"].to_numpy(), tokens
            )

    rng = random.Random(1)
    weights = [12, *(1 / rank for rank in range(1, N_TOKENS - 2))]
    rows = [
        (i, i % 2, rng.choices(range(2, N_TOKENS), weights, k=rng.randrange(60)))
        for i in range(200)
    ]
    rows += [(i, 0, [2] * 900) for i in range(200, 210)]
    held_out = [
        (-i, i % 3, rng.choices(range(2, N_TOKENS), k=rng.randrange(20)))
        for i in range(1, 40)
    ]
    schema = "doc_id long, model int, tokens array<int>"
    train_df = spark.createDataFrame(rows, schema)
    eval_df = spark.createDataFrame(rows + held_out, schema)

    models = TrigramModels.fit(
        train_df, tokenize, n_models=3, n_tokens=N_TOKENS, n_words=6000
    )
    references = [
        ReferenceKneserNeyModel([text for _, model, text in rows if model == model_id])
        for model_id in range(3)
    ]
    assert np.diff(models.first_copies).max() > 1
    assert sum(
        references[0].probability((2, 3, token)) for token in range(N_TOKENS)
    ) == pytest.approx(1)
    expected = {
        doc_id: references[model].perplexity(text)
        for doc_id, model, text in rows + held_out
    }
    assert dict(models.perplexities(eval_df, tokenize).collect()) == pytest.approx(
        expected, rel=1e-3
    )


def test_merges_weights_from_all_tasks_into_one_parcel_per_shard(spark):
    entries_df = spark.range(0, 2_000, numPartitions=20).selectExpr(
        "xxhash64(id % 1000) AS key", "id - 900 AS cost"
    )
    parcels = sorted(
        kneser_ney._sharded_costs(entries_df, np.array([0, 1, 2, 4])).collect()
    )
    assert [row.shard for row in parcels] == [0, 1, 2, 3] and parcels[
        2
    ].parcel == parcels[3].parcel
    weights = []
    for key_deltas, is_negative, magnitudes in (
        unpack(row.parcel) for row in parcels[:3]
    ):
        weights += zip(
            key_deltas.cumsum(), np.where(is_negative, -magnitudes, magnitudes)
        )
    assert sorted(weights) == sorted(entries_df.groupBy("key").sum("cost").collect())


def test_small_model_shard_count_does_not_grow_with_shuffle_partitions(spark):
    def tokenize(batches):
        for ids in (batch["id"].to_numpy() for batch in batches):
            yield TokenBatch(ids, 0 * ids, Ragged(ids + 2, np.arange(len(ids) + 1)))

    n_partitions = 50 + spark.sparkContext.defaultParallelism
    with settings(spark, {"spark.sql.shuffle.partitions": str(n_partitions)}):
        models = TrigramModels.fit(
            spark.range(20), tokenize, n_models=1, n_tokens=N_TOKENS, n_words=20
        )
    assert len(models.first_copies) - 1 == max(8, spark.sparkContext.defaultParallelism)


def get_shuffle_bytes_written(spark) -> int:
    sc = spark.sparkContext._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return (
        sc.env()
        .metricsSystem()
        .getSourcesByName("executor")
        .head()
        .METRIC_SHUFFLE_BYTES_WRITTEN()
        .getCount()
    )


def test_fit_shuffles_few_bytes_per_distinct_trigram(spark):
    n_docs, n_words, n_tokens = 200, 1_000, 5_000

    def tokenize(batches):
        for ids in (batch["id"].to_numpy() for batch in batches):
            tokens = np.random.default_rng(ids).integers(
                2, n_tokens, len(ids) * n_words
            )
            yield TokenBatch(
                ids, 0 * ids, Ragged(tokens, n_words * np.arange(len(ids) + 1))
            )

    bytes_before = get_shuffle_bytes_written(spark)
    TrigramModels.fit(
        spark.range(0, n_docs, numPartitions=2), tokenize, 1, n_tokens, n_docs * n_words
    )
    assert (
        0 < (get_shuffle_bytes_written(spark) - bytes_before) / (n_docs * n_words) < 50
    )


def test_sliced_model_with_fewer_ngrams_than_shards_matches_reference(
    spark, monkeypatch
):
    def tokenize(batches):
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            yield TokenBatch(
                ids, 0 * ids, Ragged.from_rows(batch["tokens"].to_pylist(), np.int32)
            )

    monkeypatch.setattr(kneser_ney, "_WORDS_PER_SLICE", 1)
    texts = [[2, 3, 2], [3, 2, 3, 4], []]
    docs_df = spark.createDataFrame(enumerate(texts), "doc_id long, tokens array<int>")
    models = TrigramModels.fit(docs_df.where("doc_id = 0"), tokenize, 1, N_TOKENS, 3)
    reference = ReferenceKneserNeyModel(texts[:1])
    expected = dict(enumerate(map(reference.perplexity, texts)))
    assert dict(models.perplexities(docs_df, tokenize).collect()) == pytest.approx(
        expected, rel=1e-3
    )


def test_word_shapes_preserve_case_and_punctuation():
    assert word_shapes(pa.array(["Éole,", "WOW!!", "x2024", "|"])).to_pylist() == [
        " Aa,",
        " A!!",
        " a0",
        " |",
    ]
    assert word_shapes(pa.array([], pa.string())).to_pylist() == []


def test_rejects_low_quality_and_keeps_clean_text_despite_label_noise(spark):
    # Synthetic low-quality text, generated by corrupting clean text.
    low_quality_texts = [
        generate_text(1, 80).upper().replace(" ", "!! "),
        generate_text(2, 80).replace(" ", " | "),
        "kalomi " * 90,
    ]
    clean_rows = [(i, generate_text(i, 120)) for i in range(100, 220)] + [
        (220, generate_text(220, 40_000)),
        (100, generate_text(100, 120)),
    ]
    rows = [
        *clean_rows,
        *enumerate(low_quality_texts, 20),
        (30, generate_text(3, 80).replace(" ", " | ")),
        *enumerate(EDGE_CASE_TEXTS),
    ]
    rare_lang_rows = [
        (40, low_quality_texts[0], None),
        (41, low_quality_texts[0], "xx"),
        (42, generate_text(42, 120), None),
        (43, generate_text(43, 120), "xx"),
    ]
    docs_df = documents(spark, [*rows, *rare_lang_rows, (None, "no id")])
    trusted_df = documents(
        spark, [(i, "") for i in (*range(100, 180), 100, 30, 43, 0, 999, None)]
    )

    result, without_trusted, without_docs = run_concurrently(
        lambda: classify_quality(docs_df, trusted_df).collect(),
        lambda: classify_quality(docs_df, trusted_df.limit(0)).collect(),
        lambda: classify_quality(docs_df.limit(0), trusted_df).collect(),
    )
    result_by_id = {row.doc_id: row for row in result}
    assert len(result) == len(result_by_id) == len(dict(rows)) + len(rare_lang_rows)
    assert all(result_by_id[doc_id].keep for doc_id, _ in clean_rows)
    assert not any(result_by_id[doc_id].keep for doc_id in (20, 21, 22, 30))
    assert [
        (result_by_id[doc_id].perplexity, result_by_id[doc_id].keep)
        for doc_id in (0, 1, 2)
    ] == [(None, False)] * 3
    pooled = [result_by_id[doc_id] for doc_id, _, _ in rare_lang_rows]
    assert [(row.lang, row.keep) for row in pooled] == [
        ("", False),
        ("xx", False),
        ("", True),
        ("xx", True),
    ]
    assert all(row.threshold == pooled[0].threshold > 0 for row in pooled)
    assert {row.doc_id for row in without_trusted if not row.keep} == {0, 1, 2}
    assert without_docs == []


def test_sliced_scoring_matches_single_pass_with_fewer_peak_rows(spark, monkeypatch):
    # The last rows share a doc_id, and their texts are spread across both folds.
    docs_df = documents(spark, [(min(i, 40), generate_text(i, 30)) for i in range(50)])
    entry_counts = []
    original_sharded_costs = kneser_ney._sharded_costs

    def spy_sharded_costs(entries, first_copies):
        entry_counts.append(entries.count())
        return original_sharded_costs(entries, first_copies)

    def run_classifier():
        entry_counts.clear()
        return sorted(
            classify_quality(docs_df, docs_df.where("doc_id < 30")).collect()
        ), max(entry_counts)

    monkeypatch.setattr(kneser_ney, "_sharded_costs", spy_sharded_costs)
    single_pass_result, single_pass_peak_rows = run_classifier()
    monkeypatch.setattr(quality, "_WORDS_AT_ONCE", 0)
    for name, value in {
        "_WORDS_PER_SLICE": 1,
        "_DOCS_PER_SLICE": 1,
        "_MAX_SLICES": 2,
    }.items():
        monkeypatch.setattr(kneser_ney, name, value)
    sliced_result, sliced_peak_rows = run_classifier()
    assert sliced_result == single_pass_result and len(single_pass_result) == 41
    assert 2 * sliced_peak_rows < single_pass_peak_rows


def test_sample_corpus_classification_matches_labels(spark, sample_dir):
    keep_by_id = {
        row.doc_id: row.keep
        for row in queries.document_quality(spark, sample_dir).collect()
    }
    labels = read_column_by_id(sample_dir, "labels", "quality")
    assert (
        np.mean([keep_by_id[doc_id] for doc_id, label in labels.items() if label == 1])
        > 0.97
    )
    assert (
        np.mean([keep_by_id[doc_id] for doc_id, label in labels.items() if label == 0])
        < 0.15
    )


def generate_gibberish(seed: int, n_words: int) -> str:
    """Generate ``n_words`` synthetic words of random lowercase letters."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=rng.randint(4, 9)))
        for _ in range(n_words)
    )


def test_rejects_random_letters(spark, sample_dir):
    texts = [generate_gibberish(i, 150) for i in range(10)]
    gibberish_df = documents(
        spark, enumerate([*texts, *(f"{text.capitalize()}." for text in texts)], -20)
    )
    docs_df = read_table(spark, sample_dir, "documents").unionByName(
        gibberish_df, allowMissingColumns=True
    )
    result = (
        classify_quality(docs_df, trusted_ids(spark, sample_dir))
        .where("doc_id < 0")
        .collect()
    )
    assert [row.keep for row in result] == [False] * 20


def test_large_vocabulary_retains_rare_trusted_words(spark):
    # Each text has its own vocabulary. Trailing spaces spread its copies across both folds without changing any word.
    texts = [generate_gibberish(i, 400) for i in range(100)]
    rows = list(enumerate(text + " " * n for text in texts for n in range(16)))
    excerpts = [
        (-i, " ".join(text.split()[100:300])) for i, text in enumerate(texts, 2)
    ]
    docs_df = documents(spark, [*rows, *excerpts, (-1, generate_gibberish(100, 400))])
    result_df = classify_quality(docs_df, docs_df.where("doc_id >= 0")).where(
        "doc_id < 0"
    )
    perplexities = {row.doc_id: row.perplexity for row in result_df.collect()}
    assert len(set(" ".join(texts).split())) > 2**15
    assert perplexities.pop(-1) > 100 * max(perplexities.values())


def test_rejects_most_documents_with_shuffled_words(spark, sample_dir):
    # Generate synthetic negatives by shuffling the words of clean documents held out from training.
    texts = read_column_by_id(sample_dir, "documents", "text")
    labels = read_column_by_id(sample_dir, "labels", "quality")
    languages = read_column_by_id(sample_dir, "documents", "lang")
    rng = random.Random(1)
    held_out = {
        i: texts[i].split() for i, label in labels.items() if label == 1 and i % 4 == 0
    }
    shuffled_docs = [
        (-1 - i, " ".join(rng.sample(words, len(words))), languages[i])
        for i, words in held_out.items()
    ]
    docs_df = read_table(spark, sample_dir, "documents").unionByName(
        documents(spark, shuffled_docs), allowMissingColumns=True
    )
    result_df = classify_quality(
        docs_df, trusted_ids(spark, sample_dir).where("doc_id % 4 != 0")
    )
    keep_by_id = {row.doc_id: row.keep for row in result_df.collect()}
    assert np.mean([keep_by_id[i] for i in held_out]) > 0.95
    assert np.mean([keep_by_id[-1 - i] for i in held_out]) < 0.5
