"""Filter documents by their perplexity under language models trained on trusted text.

Trusted documents are split into two folds by a hash of the text, and Kneser-Ney models are trained
per language and fold. Each document is scored out of fold, which prevents leakage from the document
itself or an exact duplicate and lets the trusted documents also be used to calibrate the thresholds.

The word model covers every training word verbatim and assigns the back-off probability to unseen words.
The shape model sees only word shapes (``Mole,`` becomes ``Aa,``). In both, a word that repeats the previous
word is a separate token. A document's perplexity is the product of the two, so all-caps text, runs of
symbols and malformed sentences add to the word cost, and a common shape cannot offset an unseen word.

Junk text is so regular that a single example in the trusted set would make all similar text look
likely. A trusted document is therefore excluded from training if more than a third of its words are
repeats or have a shape that is uncommon in every language.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from newsvet.llm.frames import (
    IdTable,
    drop_null_ids,
    lookup_table,
    store,
    materialize_result,
    select_text_columns,
)
from newsvet.llm.kneser_ney import TokenBatch, TrigramModels, aggregate_perplexities
from newsvet.llm.ragged import Ragged, row_indices_of, run_start_mask
from newsvet.llm.words import (
    code_points,
    factorize,
    lookup_indices,
    split_words,
    text_batches,
)

# Languages beyond this limit share one pair of models, which bounds the size of the model broadcast.
MAX_LANGUAGES = 255

_BUFFERED_ENTRIES = 500_000
# Maximum number of trusted words for which both folds are fitted in a single pass.
_WORDS_AT_ONCE = 1_000_000
# A shape is common if it occurs in at least this fraction of any one language's trusted documents.
_COMMON_SHAPE_FRACTION = 0.2


def _shape_of(character: str) -> str:
    return (
        "A"
        if character.isupper()
        else "a" if character.isalpha() else "0" if character.isdigit() else character
    )


def word_shapes(words: pa.Array) -> pa.Array:
    """Return each word's shape, collapsing runs of uppercase letters, other letters and digits to ``A``, ``a`` and ``0``.

    Shapes are prefixed with a space so that they never collide with a word.
    """
    chars = code_points(pc.binary_join_element_wise("\n ", words, "")).values
    shape_lookup = np.zeros(chars.max(initial=0) + 1, "<u4")
    distinct_chars = np.flatnonzero(np.bincount(chars))
    shape_lookup[distinct_chars] = [
        ord(_shape_of(chr(code_point))) for code_point in distinct_chars
    ]
    shape_chars = shape_lookup[chars]
    collapsed = shape_chars[
        run_start_mask(shape_chars) | ~np.isin(shape_chars, list(b"Aa0"))
    ]
    return pc.split_pattern(collapsed.tobytes().decode("utf-32-le"), "\n").values[1:]


def _hash_tokens(entries: pa.Array) -> np.ndarray:
    entry_bytes = entries.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(
        map(xxhash.xxh3_64_intdigest, entry_bytes), np.uint64, len(entries)
    )


@dataclass(frozen=True)
class Vocabulary:
    """The languages with dedicated models, the common word shapes and the vocabulary size of the trusted text.

    Tokens are hashes of words or shapes, so no token list is stored.
    """

    languages: pa.Array
    usual_shapes: pa.Array
    n_tokens: int

    @property
    def n_models(self) -> int:
        return 4 * (len(self.languages) + 1)

    def _read(self, batch: pa.RecordBatch) -> tuple[list[TokenBatch], np.ndarray]:
        """Return the word and shape token batches, and a mask of words that are repeats or have an uncommon shape."""
        words, word_ids = split_words(batch["text"])
        shapes, word_to_shape = factorize(word_shapes(words))
        shape_ids = word_to_shape[word_ids.values]
        is_repeat = ~run_start_mask(word_ids.values, row_indices_of(word_ids.lengths))
        models = (
            4 * (lookup_indices(batch["lang"], self.languages) + 1)
            + 2 * batch["half"].to_numpy()
        )
        token_batches = [
            TokenBatch(
                batch["doc_id"].to_numpy(),
                models + model_offset,
                Ragged(tokens ^ is_repeat, word_ids.offsets),
            )
            for model_offset, tokens in enumerate(
                [_hash_tokens(words)[word_ids.values], _hash_tokens(shapes)[shape_ids]]
            )
        ]
        return (
            token_batches,
            is_repeat | (lookup_indices(shapes, self.usual_shapes) < 0)[shape_ids],
        )

    def tokenize(self, batches: Iterable[pa.RecordBatch]) -> Iterator[TokenBatch]:
        return (
            token_batch
            for batch in text_batches(batches)
            for token_batch in self._read(batch)[0]
        )

    def tokenize_plausible(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[TokenBatch]:
        """Like ``tokenize``, but skip documents where over a third of the words are repeats or have uncommon shapes."""
        for batch in text_batches(batches):
            token_batches, is_anomalous = self._read(batch)
            for doc_ids, models, tokens in token_batches:
                valid_idx = np.flatnonzero(
                    3 * tokens.where(is_anomalous).lengths <= tokens.lengths
                )
                yield TokenBatch(
                    doc_ids[valid_idx], models[valid_idx], tokens.take(valid_idx)
                )


def _count_entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate the document frequency of each word and shape by language and fold, in bounded memory."""

    def merge_counts(counts: list[pa.Table]) -> list[pa.RecordBatch]:
        grouped = pa.concat_tables(counts).group_by(
            ["lang", "entry"], use_threads=False
        )
        return grouped.aggregate([("first", "sum"), ("second", "sum")]).to_batches()

    counts = []
    for batch in text_batches(batches):
        languages, lang_ids = factorize(batch["lang"])
        for lang_id, language in enumerate(languages):
            lang_batch = batch.filter(lang_ids == lang_id)
            words, word_ids = split_words(lang_batch["text"])
            shapes, word_to_shape = factorize(word_shapes(words))
            shape_ids = Ragged(word_to_shape[word_ids.values], word_ids.offsets)
            for entries, entry_ids in (
                (words, word_ids.distinct()),
                (shapes, shape_ids.distinct()),
            ):
                bins = entry_ids.values + len(entries) * np.repeat(
                    lang_batch["half"].to_numpy(), entry_ids.lengths
                )
                first, second = np.split(
                    np.bincount(bins, minlength=2 * len(entries)), 2
                )
                lang = pa.repeat(language, len(entries))
                counts.append(
                    pa.table(
                        {
                            "lang": lang,
                            "entry": entries,
                            "first": first,
                            "second": second,
                        }
                    )
                )
        if sum(map(len, counts)) >= _BUFFERED_ENTRIES:
            yield from merge_counts(counts)
            counts = []
    if counts:
        yield from merge_counts(counts)


def learn_vocabulary(trusted: DataFrame) -> tuple[Vocabulary, int]:
    """Return the vocabulary of the trusted documents and their approximate total word count.

    A common shape must occur in both folds. Otherwise, one heavily duplicated text could make its own shapes common.
    """
    partial_counts = trusted.mapInArrow(
        _count_entries, "lang string, entry string, first_sum bigint, second_sum bigint"
    )
    # Only shapes are grouped by language, so each word has one row and can be counted without a second shuffle.
    lang = F.when(F.col("entry").startswith(" "), F.col("lang"))
    counts = store(
        partial_counts.groupBy(lang, "entry")
        .sum()
        .toDF("lang", "entry", "first", "second")
    )
    doc_counts = store(trusted.groupBy("lang").count())
    shapes = counts.where("startswith(entry, ' ') AND first > 0 AND second > 0").join(
        lookup_table(doc_counts), "lang"
    )
    common_shapes = (
        shapes.where(F.expr("(first + second) / count") >= _COMMON_SHAPE_FRACTION)
        .select("entry")
        .distinct()
        .toArrow()
    )
    languages = (
        doc_counts.orderBy(F.desc("count"), "lang").limit(MAX_LANGUAGES).toArrow()
    )
    n_distinct_expr = (
        "count_if(lang IS NULL) + count(DISTINCT if(lang IS NULL, NULL, entry))"
    )
    n_entries, n_words = counts.selectExpr(
        n_distinct_expr, "sum(first + second)"
    ).first()
    # Add two for the end-of-text and out-of-vocabulary tokens.
    return (
        Vocabulary(
            languages["lang"].combine_chunks(),
            common_shapes["entry"].combine_chunks(),
            n_entries + 2,
        ),
        n_words or 0,
    )


def _assign_folds(docs: DataFrame, opposite: bool) -> DataFrame:
    texts = drop_null_ids(
        select_text_columns(
            docs, F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang")
        )
    )
    return texts.withColumn(
        "half", (F.crc32(F.col("text").cast("binary")) + int(opposite)) % 2
    )


def _compute_perplexities(training: DataFrame, texts: DataFrame) -> DataFrame:
    """Return ``(doc_id, perplexity)`` rows.

    Large corpora are processed one fold at a time, so only one fold's models are on disk at once.
    """
    vocabulary, n_words = learn_vocabulary(training)
    fold_groups = [[0], [1]] if n_words > _WORDS_AT_ONCE else [[0, 1]]
    sizes = vocabulary.n_models, vocabulary.n_tokens, n_words // len(fold_groups)
    n_docs = texts.count() // len(fold_groups)

    def score_folds(folds: list[int]) -> DataFrame:
        def compute_costs() -> DataFrame:
            in_folds = F.col("half").isin(folds)
            models = TrigramModels.fit(
                training.where(in_folds), vocabulary.tokenize_plausible, *sizes
            )
            return models.costs(texts, vocabulary.tokenize, in_folds, n_docs)

        return materialize_result(texts.sparkSession, compute_costs)

    return aggregate_perplexities(
        reduce(DataFrame.union, map(score_folds, fold_groups)), vocabulary.n_tokens
    )


def _compute_thresholds(
    trusted_scores: DataFrame, quantile: float, margin: float, min_trusted: int
) -> DataFrame:
    """Compute per-language thresholds from exact quantiles of the bucketed perplexities.

    Perplexities are rounded up in 0.1% steps, which leaves a few thousand distinct values per language.
    """
    histogram = trusted_scores.groupBy(
        "lang", F.ceil(F.log("perplexity") * 1000).alias("step")
    ).count()
    lang_window = Window.partitionBy("lang")
    cumulative = histogram.withColumns(
        {
            "reached": F.sum("count").over(lang_window.orderBy("step")),
            "total": F.sum("count").over(lang_window),
        }
    )
    upper_buckets = cumulative.where(
        (F.col("total") >= min_trusted)
        & (F.col("reached") >= quantile * F.col("total"))
    )
    return upper_buckets.groupBy("lang").agg(
        (margin * F.exp(F.min("step") / 1000)).alias("threshold")
    )


def classify_quality(
    docs: DataFrame,
    trusted_ids: DataFrame,
    quantile: float = 0.75,
    margin: float = 2.5,
    min_trusted: int = 5,
) -> DataFrame:
    """Return ``(doc_id, lang, perplexity, threshold, keep)`` for each document in ``docs``.

    The models are trained on the documents whose ``doc_id`` is in ``trusted_ids``. A language's threshold
    is ``margin`` times the ``quantile`` of its trusted documents' perplexities, and documents above it are
    rejected. A language with fewer than ``min_trusted`` trusted documents falls back to models and a
    threshold pooled across all languages, so even good text is rejected if it is unlike any trusted text.
    If the pooled set is also too small, there is no threshold and every text with at least one word is kept.

    Text that is null or has no words gets a null perplexity and is rejected. A null ``lang`` is treated
    as "". Rows with the same id are scored as one document, under the language that sorts first.
    Rows with a null id are dropped.
    """

    def classify_by_language(docs: DataFrame, trusted: IdTable) -> DataFrame:
        training = trusted.join(_assign_folds(docs, opposite=False), "left_semi")
        texts = _assign_folds(docs, opposite=True)
        has_words = F.max(F.col("text").rlike(r"[^ \t-\r]")).alias("has_words")
        doc_metadata = texts.groupBy("doc_id").agg(
            F.min("lang").alias("lang"), has_words
        )
        scored = doc_metadata.join(_compute_perplexities(training, texts), "doc_id")
        # Pooling equal numbers of words and shapes gives the geometric mean of their perplexities; square it for the product.
        scores = store(
            scored.selectExpr(
                "doc_id",
                "lang",
                "if(has_words, pow(perplexity, 2), NULL) AS perplexity",
            )
        )

        thresholds = _compute_thresholds(
            trusted.join(scores, "left_semi").dropna(), quantile, margin, min_trusted
        )
        keep = F.coalesce(
            F.col("perplexity") <= F.col("threshold"), F.isnotnull("perplexity")
        )
        with_thresholds = scores.join(lookup_table(thresholds), "lang", "left")
        return with_thresholds.select(
            "doc_id", "lang", "perplexity", "threshold", keep.alias("keep")
        )

    def classify_with_fallback() -> DataFrame:
        trusted = IdTable.of(trusted_ids.select("doc_id").distinct())
        by_language = materialize_result(
            docs.sparkSession, lambda: classify_by_language(docs, trusted)
        )
        missing_threshold = by_language.where("threshold IS NULL")
        if missing_threshold.where("keep").isEmpty():
            return by_language
        required_ids = IdTable.of(
            missing_threshold.select("doc_id").union(trusted.rows).distinct()
        )
        pooled = classify_by_language(
            required_ids.join(
                select_text_columns(docs, F.lit("").alias("lang")), "left_semi"
            ),
            trusted,
        )
        fallback_results = missing_threshold.select("doc_id", "lang").join(
            pooled.drop("lang"), "doc_id"
        )
        return by_language.where("threshold IS NOT NULL").unionByName(fallback_results)

    return materialize_result(docs.sparkSession, classify_with_fallback)
