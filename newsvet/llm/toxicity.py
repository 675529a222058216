"""Score toxicity using logistic regression on naive Bayes features (Wang and Manning, 2012).

Each feature is ``log(1 + count)`` of a hashed character n-gram in a text's lowercased words. Unlike a
relative frequency, this is not diluted in long texts. Features are scaled by the n-gram's log-count ratio
between toxic and clean texts, so regularisation is weakest on the n-grams that naive Bayes finds most
discriminative. The ratio uses log-scaled term frequencies: this separates a stem that recurs in a few
toxic texts from an n-gram they share by chance, without letting any long text dominate.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsvet.llm.frames import store, sanitize_text
from newsvet.llm.parcels import add_up
from newsvet.llm.ragged import Ragged, row_indices_of
from newsvet.llm.words import character_ngrams, hash_buckets, split_words, text_batches
from newsvet.scratch import scratch_scope

NGRAM_SIZES = range(3, 8)

_HASH_BITS = 22
_BUCKETS_PER_BATCH = 500_000
_FEATURES_PER_EXAMPLE = 12
_COUNTING_BATCH_BYTES = 256 * 1024


def _hashed_ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    return (
        (word_ids, hash_buckets(hashes, _HASH_BITS))
        for word_ids, hashes in character_ngrams(words, NGRAM_SIZES)
    )


def _group_ngrams_by_word(
    pairs: Iterator[tuple[np.ndarray, np.ndarray]], n_words: int
) -> Ragged:
    return Ragged.from_pairs(
        *(np.concatenate(column) for column in zip(*pairs)), n_words
    )


def _count_ngrams_by_text(
    word_ids: Ragged, word_ngrams: Ragged
) -> tuple[Ragged, np.ndarray]:
    """Return each text's sorted, distinct n-grams and the number of word occurrences containing each one."""
    n_texts = len(word_ids.lengths)
    keys, word_counts = np.unique(
        word_ids.where((word_ngrams.lengths > 0)[word_ids.values]).keys(),
        return_counts=True,
    )
    distinct_words = Ragged.from_keys(keys, n_texts)
    weights = np.repeat(word_counts, word_ngrams.lengths[distinct_words.values])
    keys, ngram_counts = add_up(
        [(distinct_words.substitute(word_ngrams).keys(), weights)]
    )
    return Ragged.from_keys(keys, n_texts), ngram_counts


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic regression model with the hash ``buckets`` and log-count ``ratios`` of its selected n-grams."""

    buckets: np.ndarray
    ratios: np.ndarray
    coefficients: np.ndarray
    intercept: float

    def _chosen_ngrams(
        self, words: pa.Array
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        is_selected = np.zeros(2**_HASH_BITS, bool)
        is_selected[self.buckets] = True
        bucket_index = pd.Index(self.buckets)
        for word_ids, buckets in _hashed_ngrams(words):
            matches = np.flatnonzero(is_selected.take(buckets))
            yield word_ids[matches], bucket_index.get_indexer(buckets[matches])

    def features(self, texts: pa.Array) -> tuple[Ragged, np.ndarray]:
        """Return the sorted feature indices of the selected n-grams in each text, and their scaled values."""
        features = Ragged.from_rows([], np.int32)
        counts = [np.empty(0)]
        for batch in text_batches([pa.record_batch({"text": texts})]):
            vocab, word_ids = split_words(pc.utf8_lower(batch["text"]))
            batch_features, term_freqs = _count_ngrams_by_text(
                word_ids, _group_ngrams_by_word(self._chosen_ngrams(vocab), len(vocab))
            )
            features = features.followed_by(batch_features)
            counts.append(term_freqs)
        return features, self.ratios[features.values] * np.log1p(np.concatenate(counts))

    def vectors(self, texts: pa.Array) -> pa.Array:
        """Return the features as a struct array matching Spark's sparse vector schema."""
        features, values = self.features(texts)
        offsets = features.offsets.astype(np.int32)
        fields = {
            "type": np.zeros(len(texts), np.int8),
            "size": np.full(len(texts), len(self.buckets), np.int32),
            "indices": pa.ListArray.from_arrays(offsets, features.values),
            "values": pa.ListArray.from_arrays(offsets, values),
        }
        return pa.StructArray.from_arrays(list(fields.values()), list(fields))

    def probabilities(self, texts: pa.Array) -> pa.Array:
        features, values = self.features(texts)
        margins = np.bincount(
            row_indices_of(features.lengths),
            values * self.coefficients[features.values],
            len(texts),
        )
        return pa.array(np.exp(-np.logaddexp(0, -self.intercept - margins)))


def _count_ngrams(examples_df: DataFrame) -> DataFrame:
    """Return ``clean`` and ``toxic`` counts per ``bucket``. Each matching text adds ``1 + floor(log2(count))``."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * 2**_HASH_BITS, np.int32)
        for batch in text_batches(batches, _COUNTING_BATCH_BYTES):
            vocab, word_ids = split_words(pc.utf8_lower(batch["text"]))
            buckets, term_freqs = _count_ngrams_by_text(
                word_ids, _group_ngrams_by_word(_hashed_ngrams(vocab), len(vocab))
            )
            _, bit_lengths = np.frexp(term_freqs)
            np.add.at(
                counts,
                2 * buckets.values
                + np.repeat(batch["label"].to_numpy(), buckets.lengths),
                bit_lengths,
            )
        clean_counts, toxic_counts = counts.reshape(-1, 2).T
        nonzero_buckets = np.flatnonzero(clean_counts | toxic_counts)
        for chunk in np.array_split(
            nonzero_buckets, 1 + len(nonzero_buckets) // _BUCKETS_PER_BATCH
        ):
            yield pa.record_batch(
                {
                    "bucket": chunk,
                    "clean": clean_counts[chunk],
                    "toxic": toxic_counts[chunk],
                }
            )

    partial_counts_df = examples_df.mapInArrow(
        count_partition, "bucket bigint, clean int, toxic int"
    )
    return partial_counts_df.groupBy("bucket").agg(
        F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")
    )


def _select_ngram_features(
    counts_df: DataFrame, n_clean: int, n_toxic: int, limit: int, min_ratio: float
) -> pa.Table:
    """Select the top ``limit`` n-grams by log-likelihood ratio, among those with ``|log-count ratio| >= min_ratio``.

    Smoothing splits one pseudo-count according to the class priors, so an unseen n-gram would have a ratio of 0.
    """
    prior = n_toxic / (n_clean + n_toxic)
    clean_count = F.col("clean")
    toxic_count = F.col("toxic")
    ratio = F.log((toxic_count + prior) / n_toxic) - F.log(
        (clean_count + 1 - prior) / n_clean
    )
    log_likelihood_ratio = sum(
        F.when(
            observed > 0,
            observed * F.log(observed / (class_prior * (clean_count + toxic_count))),
        ).otherwise(0)
        for observed, class_prior in ((toxic_count, prior), (clean_count, 1 - prior))
    )
    scored_df = counts_df.select(
        "bucket", ratio.alias("ratio"), log_likelihood_ratio.alias("evidence")
    )
    return (
        scored_df.where(F.abs("ratio") >= min_ratio)
        .orderBy(F.desc("evidence"), "bucket")
        .limit(limit)
        .toArrow()
    )


def fit_toxicity(
    examples_df: DataFrame,
    max_features: int = 16_384,
    min_ratio: float = 1.0,
    penalty: float = 4.0,
) -> ToxicityModel:
    """Fit a toxicity model on all ``(text, label)`` rows labelled 1 (toxic) or 0 (clean).

    Rows with a null or any other label are ignored, null text is treated as empty, and rows are deduplicated.
    Selects twelve n-grams per minority-class example, up to ``max_features``. If no n-gram qualifies,
    the model scores every text with the fraction of toxic examples, which is 0 if there are none.
    """
    with scratch_scope(examples_df.sparkSession):
        valid_df = examples_df.where(F.col("label").isin(0, 1))
        labelled_df = store(
            valid_df.select(sanitize_text(), F.col("label").cast("int")).distinct()
        )
        n_clean, n_toxic = labelled_df.agg(
            *(F.count_if(F.col("label") == label) for label in (0, 1))
        ).first()
        log_odds = math.log((n_toxic + 1e-9) / (n_clean + 1e-3))
        model = ToxicityModel(np.empty(0, np.int64), np.empty(0), np.empty(0), log_odds)
        limit = min(max_features, _FEATURES_PER_EXAMPLE * min(n_clean, n_toxic))
        selected = (
            _select_ngram_features(
                _count_ngrams(labelled_df), n_clean, n_toxic, limit, min_ratio
            )
            if limit
            else ()
        )
        if not len(selected):
            return model
        model = replace(
            model,
            buckets=selected["bucket"].to_numpy(),
            ratios=selected["ratio"].to_numpy(),
        )
        vectors = F.arrow_udf(model.vectors, VectorUDT())("text")
        training_df = store(labelled_df.select("label", vectors.alias("features")))
        estimator = LogisticRegression(
            regParam=penalty / (n_clean + n_toxic), standardization=False, maxIter=60
        )
        lr_model = estimator.fit(training_df)
    return replace(
        model,
        coefficients=lr_model.coefficients.toArray(),
        intercept=lr_model.intercept,
    )


def toxicity(model: ToxicityModel, text_col: str = "text") -> Column:
    """Return the probability that the full text is toxic. Null or empty text is scored as having no features."""
    return F.arrow_udf(model.probabilities, "double")(sanitize_text(text_col))


def score_toxicity(docs_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``(doc_id, score)`` for every row, including duplicate rows and null ids. No shuffle is required."""
    return docs_df.select("doc_id", toxicity(model).alias("score"))
