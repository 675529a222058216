"""Word-level language identification with a linear-chain conditional random field (CRF).

A word's features are its prefixes, suffixes, character n-grams and lexicon memberships. Only
document-level labels are available, so the CRF is trained on synthetic chains spliced from
passages in different languages, where the language of every word is known.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from newsvet.llm.crf import forward_backward
from newsvet.llm.frames import has_low_hash, lookup_table, select_text_columns
from newsvet.llm.ragged import (
    Ragged,
    offsets_of,
    row_indices_of,
    concat_ranges,
    find_runs,
)
from newsvet.llm.words import (
    BATCH_BYTES,
    chain_hash,
    character_ngrams,
    code_points,
    factorize,
    hash_buckets,
    lookup_indices,
    split_words,
    text_batches,
)
from newsvet.operators.ordering import top_rows_by_key

UNDETERMINED = "und"
# Longer texts are split into consecutive chains that are labelled independently.
CHAIN_WORDS = 512

_HASH_BITS = 17
_NGRAM_SIZES = range(1, 5)
_LONGEST_AFFIX = 4
_LEXICON_WORDS = 500
_PASSAGE_WORDS = 40
_SWITCH_RATE = 0.3
_SPANS_PER_CHAIN = 4
_CHAINS_PER_STEP = 128
_LEARNING_RATE = 0.1
_TRANSITION_LEARNING_RATE = 0.3
_FEATURE_DROPOUT = 0.5

_SPAN_TYPE = "struct<first_word: bigint, n_words: bigint, lang: string>"


def split_letter_words(texts: pa.Array) -> tuple[pa.Array, Ragged]:
    """Tokenize with ``split_words``, then lowercase, strip non-letters and drop empty words."""
    tokens, token_ids = split_words(texts)
    tokens = pc.utf8_lower(tokens)
    has_non_letters = pc.invert(pc.utf8_is_alpha(tokens))
    cleaned = pc.replace_substring_regex(tokens.filter(has_non_letters), r"\PL+", "")
    words, token_to_word = factorize(
        pc.replace_with_mask(tokens, has_non_letters, cleaned)
    )
    word_ids = token_to_word[token_ids.values]
    return words, Ragged(word_ids, token_ids.offsets).where(
        (pc.binary_length(words).to_numpy() > 0)[word_ids]
    )


def _affixes(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    letters = code_points(words)
    for starts, direction in ((letters.offsets[:-1], 1), (letters.offsets[1:] - 1, -1)):
        word_ids = np.arange(len(words))
        hashes = np.full(len(words), (3 + direction) << 32, np.uint64)
        for offset in range(_LONGEST_AFFIX):
            long_enough = letters.lengths[word_ids] > offset
            word_ids = word_ids[long_enough]
            hashes = chain_hash(
                hashes[long_enough],
                letters.values[starts[word_ids] + direction * offset],
            )
            yield word_ids, hashes


@dataclass(frozen=True)
class LanguageCRF:
    """CRF parameters. ``weights`` has one row per language; ``listings`` maps ``lexicon`` words to languages."""

    languages: list[str]
    lexicon: pa.Array
    listings: Ragged
    weights: np.ndarray
    transitions: np.ndarray

    def features(self, words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield ``(word_ids, feature_ids)`` arrays. Hashed features come first, then one feature per lexicon."""
        for hashed_features in (_affixes(words), character_ngrams(words, _NGRAM_SIZES)):
            yield from (
                (word_ids, hash_buckets(hashes, _HASH_BITS))
                for word_ids, hashes in hashed_features
            )
        lexicon_indices = lookup_indices(words, self.lexicon)
        matched_word_ids = np.flatnonzero(lexicon_indices >= 0)
        word_languages = self.listings.take(lexicon_indices[matched_word_ids])
        yield np.repeat(
            matched_word_ids, word_languages.lengths
        ), 2**_HASH_BITS + word_languages.values

    def marginals(self, words: pa.Array, texts: Ragged) -> np.ndarray:
        """Return marginal probabilities, with one row per language and one column per word of ``texts``."""
        scores = np.zeros((len(self.languages), len(words)), np.float32)
        for word_ids, feature_ids in self.features(words):
            for language_scores, weights in zip(scores, self.weights):
                language_scores += np.bincount(
                    word_ids, weights.take(feature_ids), len(words)
                )
        n_chains = -(-texts.lengths // CHAIN_WORDS)
        n_remaining = np.repeat(texts.lengths, n_chains) - CHAIN_WORDS * concat_ranges(
            np.zeros_like(n_chains), n_chains
        )
        return forward_backward(
            scores.take(texts.values, axis=1),
            np.minimum(n_remaining, CHAIN_WORDS),
            self.transitions,
        )[0]

    def label(self, texts: pa.Array) -> dict[str, pa.Array]:
        words, word_ids = split_letter_words(texts)
        marginals = self.marginals(words, word_ids)
        doc_indices = row_indices_of(word_ids.lengths)
        has_words = word_ids.lengths > 0
        expected_counts = np.array(
            [
                np.bincount(doc_indices, language_probs, len(texts))
                for language_probs in marginals
            ]
        )
        language_codes = pa.array([*self.languages, UNDETERMINED])

        labels = marginals.argmax(axis=0)
        starts, n_words = find_runs(doc_indices, labels)
        fields = [
            starts - word_ids.offsets[doc_indices[starts]],
            n_words,
            language_codes.take(labels[starts]),
        ]
        spans = pa.StructArray.from_arrays(fields, ["first_word", "n_words", "lang"])
        is_known = has_words & (self.languages != [UNDETERMINED])
        return {
            "lang": language_codes.take(
                np.where(is_known, expected_counts.argmax(axis=0), len(self.languages))
            ),
            "score": pa.array(
                is_known
                * np.minimum(
                    1, expected_counts.max(axis=0) / np.maximum(1, word_ids.lengths)
                )
            ),
            "spans": pa.ListArray.from_arrays(
                np.searchsorted(starts, word_ids.offsets).astype(np.int32), spans
            ),
        }


def _sample_passages(
    docs: DataFrame, per_language: int, max_languages: int
) -> pa.Table:
    """Hash-sample up to ``per_language`` passages, from at most as many documents, for each top language."""
    labelled = select_text_columns(docs, F.col("lang").cast("string")).dropna(
        subset=["doc_id", "lang"]
    )
    counts = labelled.groupBy("lang").agg(
        F.count("*"), F.approx_count_distinct("doc_id", 0.1)
    )
    top_languages = lookup_table(
        counts.toDF("lang", "n_rows", "n_ids")
        .orderBy(F.desc("n_rows"), "lang")
        .limit(max_languages)
    )
    candidates = labelled.join(top_languages, "lang").where(
        has_low_hash("doc_id", per_language, F.col("n_ids"))
    )
    sampled_ids = top_rows_by_key(
        candidates.select("doc_id", "lang"),
        ["lang"],
        [F.xxhash64("doc_id")],
        per_language,
    )
    texts = labelled.join(
        lookup_table(sampled_ids.select("doc_id", "lang")),
        ["doc_id", "lang"],
        "left_semi",
    )
    passage_array = F.regexp_extract_all(
        "text", F.lit(rf"(?:\S{{1,200}}+\s*+){{1,{_PASSAGE_WORDS}}}"), 0
    )
    passages = texts.select("lang", F.explode(passage_array).alias("text")).where(
        F.col("text").rlike(r"\p{L}")
    )
    sample = top_rows_by_key(
        passages.distinct(), ["lang"], [F.xxhash64("text"), "text"], per_language
    )
    return sample.toArrow().sort_by([("lang", "ascending"), ("rank", "ascending")])


def _build_lexicons(
    passages: Ragged, labels: np.ndarray, n_languages: int
) -> tuple[np.ndarray, Ragged]:
    """Return the ids of every language's most frequent words, and the languages each word is frequent in."""
    frequent_words = []
    for language in range(n_languages):
        counts = np.bincount(
            passages.take(np.flatnonzero(labels == language)).distinct().values
        )
        top_word_ids = np.argsort(-counts, kind="stable")[:_LEXICON_WORDS]
        frequent_words.append(top_word_ids[counts[top_word_ids] > 2])
    word_ids, lexicon_indices = np.unique(
        np.concatenate(frequent_words), return_inverse=True
    )
    return word_ids, Ragged.from_pairs(
        lexicon_indices,
        row_indices_of(np.array([len(words) for words in frequent_words])),
        len(word_ids),
    )


def _sample_training_chains(
    passages: Ragged, labels: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, ...]:
    """Sample random chains and return their word ids, labels and lengths. Passages must be sorted by label."""
    language_starts, n_passages = find_runs(labels)
    span_languages = rng.integers(
        len(n_passages), size=(_CHAINS_PER_STEP, _SPANS_PER_CHAIN)
    )
    for span in range(1, _SPANS_PER_CHAIN):
        keep_language = rng.random(_CHAINS_PER_STEP) > _SWITCH_RATE
        span_languages[keep_language, span] = span_languages[keep_language, span - 1]
    passage_indices = language_starts[span_languages.ravel()] + rng.integers(
        n_passages[span_languages.ravel()]
    )
    span_starts = rng.integers(passages.lengths[passage_indices])
    lengths = 1 + rng.integers(passages.lengths[passage_indices] - span_starts)
    word_ids = passages.values[
        concat_ranges(passages.offsets[passage_indices] + span_starts, lengths)
    ]
    return (
        word_ids,
        np.repeat(labels[passage_indices], lengths),
        lengths.reshape(span_languages.shape).sum(axis=1),
    )


def _train(
    model: LanguageCRF,
    words: pa.Array,
    passages: Ragged,
    labels: np.ndarray,
    n_steps: int,
) -> None:
    """Maximize the conditional likelihood in place with AdaGrad. Feature dropout limits overfitting to words."""
    rng = np.random.default_rng(0)
    word_ids, feature_ids = (
        np.concatenate(column) for column in zip(*model.features(words))
    )
    word_features = Ragged(
        feature_ids[np.argsort(word_ids, kind="stable")],
        offsets_of(np.bincount(word_ids)),
    )
    grad_sq_sum = np.ones_like(model.weights)
    transition_grad_sq_sum = np.ones_like(model.transitions)
    for _ in range(n_steps):
        chain_words, targets, lengths = _sample_training_chains(passages, labels, rng)
        active_features = word_features.take(chain_words)
        active_features = active_features.where(
            rng.random(len(active_features.values)) >= _FEATURE_DROPOUT
        )
        positions = row_indices_of(active_features.lengths)
        unique_features, columns = np.unique(
            active_features.values, return_inverse=True
        )
        scores = np.array(
            [
                np.bincount(positions, row[active_features.values], len(targets))
                for row in model.weights
            ]
        )
        score_grad, transition_grad = forward_backward(
            scores / (1 - _FEATURE_DROPOUT), lengths, model.transitions
        )

        score_grad[targets, np.arange(len(targets))] -= 1
        transition_starts = np.flatnonzero(np.diff(row_indices_of(lengths)) == 0)
        np.subtract.at(
            transition_grad,
            (targets[transition_starts], targets[transition_starts + 1]),
            1,
        )

        grad = np.array([np.bincount(columns, row[positions]) for row in score_grad])
        grad_sq_sum[:, unique_features] += grad**2
        model.weights[:, unique_features] -= (
            _LEARNING_RATE * grad / np.sqrt(grad_sq_sum[:, unique_features])
        )
        transition_grad_sq_sum += transition_grad**2
        model.transitions[:] -= (
            _TRANSITION_LEARNING_RATE
            * transition_grad
            / np.sqrt(transition_grad_sq_sum)
        )


def fit_language_crf(
    docs: DataFrame,
    passages_per_language: int = 1000,
    n_epochs: int = 3,
    max_languages: int = 256,
) -> LanguageCRF:
    """Fit a CRF on ``(doc_id, text, lang)`` rows, ignoring those with a null id, null language or no letters.

    Training runs on the driver, using at most ``passages_per_language`` distinct passages of up to
    40 words for each of the ``max_languages`` languages with the most rows. Ties are broken
    alphabetically. If there are no passages, the model labels every text as undetermined.
    """
    sample = _sample_passages(docs, passages_per_language, max_languages)
    words, passages = split_letter_words(sample["text"].combine_chunks())
    non_empty_rows = np.flatnonzero(passages.lengths)
    language_codes, labels = factorize(
        sample["lang"].combine_chunks().take(non_empty_rows)
    )
    passages = passages.take(non_empty_rows)
    languages = language_codes.to_pylist() or [UNDETERMINED]
    lexicon_word_ids, word_languages = _build_lexicons(passages, labels, len(languages))
    weights = np.zeros((len(languages), 2**_HASH_BITS + len(languages)), np.float32)
    model = LanguageCRF(
        languages,
        words.take(lexicon_word_ids),
        word_languages,
        weights,
        np.zeros((len(languages),) * 2),
    )
    if len(languages) > 1:
        words_per_step = _CHAINS_PER_STEP * _SPANS_PER_CHAIN * _PASSAGE_WORDS / 4
        _train(
            model,
            words,
            passages,
            labels,
            max(30, math.ceil(n_epochs * len(passages.values) / words_per_step)),
        )
    return model


def identify_languages(docs: DataFrame, model: LanguageCRF) -> DataFrame:
    """Return ``(doc_id, lang, score, spans)`` for each row, based only on its full text. Requires no shuffle.

    ``lang`` is the language with the largest expected fraction of the words, with ties broken
    alphabetically, and ``score`` is that fraction. ``spans`` lists the runs of words with the same most
    likely language, counting only words that contain a letter. A text that is null or has no letters
    gets ``und``, score 0 and no spans. Duplicate rows and null ids are labelled like any other row.
    The model is serialized in the task closure and takes half a megabyte per language.
    """
    batch_bytes = BATCH_BYTES * 4 // max(4, len(model.languages))

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches, batch_bytes):
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], **model.label(batch["text"])}
            )

    return select_text_columns(docs).mapInArrow(
        label_batches,
        f"doc_id bigint, lang string, score double, spans array<{_SPAN_TYPE}>",
    )
