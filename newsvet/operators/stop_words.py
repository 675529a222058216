"""Stop word removal for array columns."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsvet.functions.text import remove_stop_words
from newsvet.operators.lemmatizer import rewrite_by_join
from newsvet.operators.partitioning import skew_join

MAX_INLINE_WORDS = 100_000


class StopWords:
    """Case-insensitive stop word filter backed by a table's ``word`` column, which may contain duplicates.

    Up to ``max_inline`` distinct words are inlined in the query plan. Larger lists use a join.
    """

    def __init__(self, words: DataFrame, max_inline: int = MAX_INLINE_WORDS):
        self._words = words.select(F.lower("word").alias("lowered")).dropna()
        self._max_inline = max_inline

    @cached_property
    def _inline(self) -> frozenset[str] | None:
        # Most lists are short, so try without deduplicating first to avoid a shuffle.
        for words in (self._words, self._words.distinct()):
            rows = words.take(self._max_inline + 1)
            if len(rows) <= self._max_inline:
                return frozenset(word for (word,) in rows)
        return None

    def remove(self, df: DataFrame, tokens: Column | str, output_col: str) -> DataFrame:
        """Add ``output_col``: the non-null array ``tokens`` with stop words removed and order preserved."""
        if self._inline is not None:
            return df.withColumn(output_col, remove_stop_words(tokens, self._inline))

        def drop_stop_words(words: DataFrame) -> DataFrame:
            lowercased = words.withColumn("lowered", F.lower("word"))
            return skew_join(lowercased, self._words.distinct(), "lowered", "left_anti")

        return rewrite_by_join(df, tokens, output_col, drop_stop_words)
