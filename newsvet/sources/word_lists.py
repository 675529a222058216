"""Loaders for the stop word and lemma lists used in text preprocessing."""

from __future__ import annotations

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsvet.functions.text import raw_tokens

_LEMMA_ENTRY_PATTERN = r"^\s*(\S+?)\s*->(.*)$"


def default_stop_words(spark: SparkSession, language: str = "english") -> DataFrame:
    """Return Spark's default stop words for a language as a DataFrame with a ``word`` column."""
    return spark.createDataFrame(
        [(word,) for word in StopWordsRemover.loadDefaultStopWords(language)],
        "word string",
    )


def read_lemma_list(spark: SparkSession, path: str) -> DataFrame:
    """Parse a text file of lines like ``make -> made makes making`` into ``form`` and ``lemma`` columns."""
    forms = raw_tokens(F.regexp_extract("value", _LEMMA_ENTRY_PATTERN, 2))
    lemma = F.regexp_extract("value", _LEMMA_ENTRY_PATTERN, 1)
    return spark.read.text(path).select(
        F.explode(forms).alias("form"), lemma.alias("lemma")
    )
