"""Bigram vocabulary fitting and count vectorization."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

import pyarrow as pa
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from newsvet.functions.arrays import array_sum
from newsvet.kernels.words import count_vectors
from newsvet.operators.ordering import select_leading_ranges, top_rows
from newsvet.operators.text import word_frequencies
from newsvet.scratch import materialize

MAX_VOCABULARY = 262_144

# Above this ratio, ties at the cutoff are pruned in parallel before a single task ranks the rest.
_MAX_CANDIDATES_PER_SLOT = 4


def bigram_frequencies(corpus: DataFrame) -> DataFrame:
    """Compute the total frequency (``tf``) and document frequency (``df``) of each ``bigram``."""
    return word_frequencies(corpus, "bigrams").withColumnRenamed("word", "bigram")


def bigram_counts(corpus: DataFrame) -> DataFrame:
    """Compute only the ``tf`` of each ``bigram``, at half the cost of ``bigram_frequencies``."""
    occurrences = corpus.select(F.explode("bigrams").alias("bigram"), "copies")
    return occurrences.groupBy("bigram").agg(F.sum("copies").alias("tf"))


def _find_frequency_cutoff(counts: DataFrame, size: int) -> Row | None:
    """Return the ``tf`` at rank ``size`` and the number of bigrams at or above it, or None if there are too few.

    Both come from a histogram of ``tf``, which has fewer than sqrt(2n) bins for n occurrences.
    """
    cumulative_count = F.sum("count").over(Window.orderBy(F.desc("tf")))
    histogram = counts.groupBy("tf").count().withColumn("at_least", cumulative_count)
    return histogram.where(F.col("at_least") >= size).orderBy(F.desc("tf")).first()


def select_top_bigrams(counts: DataFrame, size: int = MAX_VOCABULARY) -> DataFrame:
    """Return the ``size`` most frequent bigrams, indexed by ``idx``, breaking ties in code point order.

    ``CountVectorizer`` breaks ties nondeterministically, which would change a model's features between runs.
    The long tail is filtered out by frequency first, so only the remaining candidates are sorted.
    """
    counts = materialize(counts)
    order = [F.desc("tf"), "bigram"]
    if cutoff := _find_frequency_cutoff(counts, size):
        counts = counts.where(F.col("tf") >= cutoff.tf)
        if cutoff.at_least > _MAX_CANDIDATES_PER_SLOT * size:
            counts = select_leading_ranges(counts, order, size, cutoff.at_least)
    ranked = top_rows(counts, order, size)
    return ranked.select(*counts.columns, (F.col("rank") - 1).alias("idx"))


class Vocabulary:
    """A vocabulary backed by a ``table`` of ``bigram``, ``tf`` and a contiguous, zero-based ``idx``.

    It is safe to broadcast because its length is bounded by the fitted ``size``, regardless of corpus size.
    """

    def __init__(self, table: DataFrame):
        self.table = table

    @classmethod
    def fit(
        cls, corpus: DataFrame, size: int = MAX_VOCABULARY, min_df: int = 1
    ) -> Vocabulary:
        """Fit a vocabulary of the most frequent bigrams that appear in at least ``min_df`` texts."""
        counts = (
            bigram_frequencies(corpus).where(F.col("df") >= min_df)
            if min_df > 1
            else bigram_counts(corpus)
        )
        return cls(materialize(select_top_bigrams(counts.select("bigram", "tf"), size)))

    def save(self, path: str) -> None:
        self.table.write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        return cls(spark.read.schema("bigram string, tf bigint, idx int").parquet(path))

    @cached_property
    def _bigrams(self) -> pa.Array:
        return (
            self.table.select("idx", "bigram")
            .toArrow()
            .sort_by("idx")["bigram"]
            .combine_chunks()
        )

    @property
    def size(self) -> int:
        return len(self._bigrams)

    @cached_property
    def _vectorize(self) -> Callable[[str], Column]:
        broadcast_bigrams = self.table.sparkSession.sparkContext.broadcast(
            self._bigrams
        )

        def vectorize_batch(texts: pa.Array) -> pa.Array:
            return count_vectors(texts, broadcast_bigrams.value)

        # Mark the UDF nondeterministic so Catalyst does not inline it into downstream expressions.
        return F.arrow_udf(vectorize_batch, VectorUDT()).asNondeterministic()

    def with_features(self, texts: DataFrame) -> DataFrame:
        """Add raw counts of in-vocabulary ``bigrams`` as the sparse vector ``features``, and their sum ``n_known``."""
        vectorized = texts.withColumn("features", self._vectorize("bigrams"))
        return vectorized.withColumn(
            "n_known", array_sum(F.unwrap_udt("features")["values"]).cast("int")
        )

    def with_counts(self, texts: DataFrame) -> DataFrame:
        """Add the ascending ``indices`` of in-vocabulary ``bigrams``, their ``counts``, and ``n_unknown``."""
        vector = F.unwrap_udt("features")
        return self.with_features(texts).select(
            *texts.columns,
            vector["indices"].alias("indices"),
            vector["values"].cast("array<int>").alias("counts"),
            (F.size("bigrams") - F.col("n_known")).alias("n_unknown"),
        )

    def coverage(self, corpus: DataFrame, group_column: str) -> DataFrame:
        """Compute vocabulary coverage by ``group_column``. A drop in coverage means the model needs refitting."""
        totals = (
            self.with_features(corpus)
            .groupBy(group_column)
            .agg(
                F.expr("sum(copies) AS n_messages"),
                F.expr("sum(copies * size(bigrams)) AS n_bigrams"),
                F.expr("sum(copies * n_known) AS n_known"),
                F.expr("sum(if(n_known = 0, copies, 0)) AS n_unscorable"),
            )
        )
        return totals.withColumn("coverage", F.try_divide("n_known", "n_bigrams"))
