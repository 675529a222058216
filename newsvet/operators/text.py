"""Text preprocessing for the models: letter-only tokenization, stop word removal, lemmatization and bigrams.

Headlines are resubmitted and reuse each other's content, so most texts are duplicates. Counting and
training therefore use a deduplicated *corpus*: one row per distinct text, with its count in ``copies``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsvet.functions.arrays import count_where
from newsvet.functions.text import letter_tokens, ngrams, raw_tokens
from newsvet.operators.lemmatizer import Lemmatizer
from newsvet.operators.stop_words import StopWords


def count_copies(df: DataFrame, *columns: str) -> DataFrame:
    """Group by ``columns`` and return each group's row count as ``copies``."""
    return df.groupBy(*columns).agg(F.count("*").alias("copies"))


def with_tokens(articles: DataFrame) -> DataFrame:
    """Add ``n_raw``, the raw token count of ``content``, and the cleaned ``tokens``."""
    return articles.withColumns(
        {"n_raw": F.size(raw_tokens("content")), "tokens": letter_tokens("content")}
    )


def word_frequencies(corpus: DataFrame, words_col: str) -> DataFrame:
    """Compute term frequency (``tf``) and document frequency (``df``) for each ``word`` in a corpus array column.

    Each row's distinct words are appended to its full word array, so a single aggregation computes
    both counts without shuffling a row id.
    """
    exploded = corpus.select(
        "copies",
        F.size(words_col).alias("n_words"),
        F.posexplode(F.concat(words_col, F.array_distinct(words_col))).alias(
            "position", "word"
        ),
    )
    return exploded.groupBy("word").agg(
        F.expr("sum(if(position < n_words, copies, 0)) AS tf"),
        F.expr("sum(if(position < n_words, 0, copies)) AS df"),
    )


class TextPreparation:
    """Converts ``content`` to lemmas and bigrams using stop word and lemma lookup tables.

    ``stop_words`` has a ``word`` column, matched case-insensitively. ``lemma_forms`` has ``form``
    and ``lemma`` columns and is matched exactly; if a form has several lemmas, the smallest is used.
    """

    def __init__(self, stop_words: DataFrame, lemma_forms: DataFrame):
        self._tables = {"stop_words": stop_words, "lemma_forms": lemma_forms}
        self._stop_words = StopWords(stop_words)
        self._lemmatizer = Lemmatizer(lemma_forms)

    def save(self, path: str) -> None:
        for name, table in self._tables.items():
            table.write.parquet(f"{path}/{name}.parquet")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TextPreparation:
        stop_words = spark.read.schema("word string").parquet(
            f"{path}/stop_words.parquet"
        )
        return cls(
            stop_words,
            spark.read.schema("form string, lemma string").parquet(
                f"{path}/lemma_forms.parquet"
            ),
        )

    def _with_words(self, articles: DataFrame) -> DataFrame:
        return self._stop_words.remove(
            articles.withColumn("tokens", letter_tokens("content")), "tokens", "words"
        )

    def with_lemmas(self, articles: DataFrame) -> DataFrame:
        """Add ``lemmas`` and the counts of removed stop words (``n_stop``) and changed tokens (``n_changed``)."""
        lemmatized = self._lemmatizer.with_lemmas(self._with_words(articles))
        n_changed = count_where(
            F.arrays_zip("words", "lemmas"),
            lambda pair: pair["words"] != pair["lemmas"],
        )
        n_stop = F.size("tokens") - F.size("words")
        return lemmatized.select(
            *articles.columns,
            "lemmas",
            n_stop.alias("n_stop"),
            n_changed.alias("n_changed"),
        )

    def with_bigrams(self, articles: DataFrame) -> DataFrame:
        """Add a ``bigrams`` array of adjacent lemmas, which may span removed words and sentence boundaries."""
        lemmatized = self._lemmatizer.with_lemmas(self._with_words(articles))
        return lemmatized.select(*articles.columns, ngrams("lemmas").alias("bigrams"))

    def corpus(self, articles: DataFrame, *group_cols: str) -> DataFrame:
        """Deduplicate articles on ``group_cols`` and ``content``, adding ``copies`` and ``bigrams``."""
        return self.with_bigrams(count_copies(articles, *group_cols, "content"))

    def lemma_gaps(self, articles: DataFrame) -> DataFrame:
        """Return words missing from the lemma dictionary, flagging those whose lowercase form is present."""
        texts = self._with_words(count_copies(articles, "content"))
        word_counts = word_frequencies(texts, "words").toDF("token", "n", "n_messages")
        forms = self._tables["lemma_forms"].select("form").distinct()
        unmatched = word_counts.join(
            forms, F.col("token") == F.col("form"), "left_anti"
        )
        joined = unmatched.join(forms, F.lower("token") == F.col("form"), "left")
        return joined.select(
            *unmatched.columns, F.isnotnull("form").alias("lower_known")
        )
