"""Lemmatization of word array columns."""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsvet.functions.text import digest
from newsvet.kernels.words import replace_words
from newsvet.operators.partitioning import skew_join

MAX_BROADCAST_FORMS = 1_000_000
MAX_BROADCAST_BYTES = 64 * 1024 * 1024


def rewrite_by_join(
    df: DataFrame,
    words_col: Column | str,
    output_col: str,
    rewrite: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Explode ``words_col``, update or drop ``word`` rows with ``rewrite``, and collect them into ``output_col``."""
    keyed = df.withColumn("_text", digest(F.to_json(words_col)))
    distinct_texts = keyed.select("_text", words_col).toDF("_text", "words").distinct()
    tokens = rewrite(
        distinct_texts.select("_text", F.posexplode("words").alias("position", "word"))
    )
    ordered_words = F.expr("sort_array(collect_list(struct(position, word))).word")
    joined = skew_join(
        keyed, tokens.groupBy("_text").agg(ordered_words.alias("_rewritten")), "_text"
    )
    return joined.withColumn(output_col, F.coalesce("_rewritten", F.array())).drop(
        "_text", "_rewritten"
    )


class Lemmatizer:
    """Lemmatizes by exact match against a ``form``/``lemma`` lookup table, using the smallest lemma per form.

    A table within both size limits is broadcast and probed in Arrow batches. This avoids a shuffle,
    whereas Spark's built-in options either scan a map linearly or shuffle every word. Larger tables
    fall back to a join.
    """

    def __init__(
        self, lemma_forms: DataFrame, max_broadcast_forms: int = MAX_BROADCAST_FORMS
    ):
        self._forms = lemma_forms.select("form", "lemma")
        self._max_broadcast_forms = max_broadcast_forms

    def with_lemmas(self, df: DataFrame) -> DataFrame:
        """Add ``lemmas`` for the non-null ``words`` array, preserving order and leaving unknown words unchanged."""
        if self._probe is None:
            return rewrite_by_join(df, "words", "lemmas", self._joined)
        return df.withColumn("lemmas", self._probe("words"))

    @cached_property
    def _probe(self) -> Callable[[str], Column] | None:
        lookup = self._forms.limit(self._max_broadcast_forms + 1).toArrow()
        if (
            len(lookup) > self._max_broadcast_forms
            or lookup.nbytes > MAX_BROADCAST_BYTES
        ):
            return None
        columns = [
            column.combine_chunks() for column in lookup.sort_by("lemma").columns
        ]
        broadcast_lookup = self._forms.sparkSession.sparkContext.broadcast(columns)

        def lemmatize(texts: pa.Array) -> pa.Array:
            return replace_words(texts, *broadcast_lookup.value)

        # Mark the UDF nondeterministic so that Catalyst does not inline it into downstream expressions.
        return F.arrow_udf(lemmatize, "array<string>").asNondeterministic()

    def _joined(self, words: DataFrame) -> DataFrame:
        lemmas = self._forms.groupBy(F.col("form").alias("word")).agg(
            F.min("lemma").alias("lemma")
        )
        return skew_join(words, lemmas, "word").withColumn(
            "word", F.coalesce("lemma", "word")
        )
