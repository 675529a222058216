"""The full-text index over stored headlines."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsvet.functions import bm25
from newsvet.functions.arrays import pushdown_barrier, run_lengths
from newsvet.functions.text import title_terms
from newsvet.operators.partitioning import skew_join
from newsvet.operators.stop_words import StopWords
from newsvet.scratch import materialize


def count_terms(headlines: DataFrame, stop_words: StopWords | None = None) -> DataFrame:
    """Add each title's sorted distinct ``terms``, term frequencies (``tfs``) and document length (``dl``)."""
    tokenized = headlines.withColumn("_terms", title_terms("title"))
    filtered = (
        stop_words.remove(tokenized, "_terms", "_terms") if stop_words else tokenized
    )
    term_columns = {
        "terms": F.array_distinct("_words"),
        "tfs": run_lengths("_words"),
        "dl": F.size("_words"),
    }
    return (
        filtered.withColumn("_words", pushdown_barrier(F.sort_array("_terms")))
        .withColumns(term_columns)
        .drop("_terms", "_words")
    )


def explode_terms() -> Column:
    """Return a generator expression that explodes ``terms`` and ``tfs`` into ``term`` and ``tf`` rows."""
    return F.inline(F.arrays_zip("terms", "tfs")).alias("term", "tf")


def build_postings(documents: DataFrame) -> DataFrame:
    """Build postings from the output of ``count_terms``, with one row per term and document."""
    return documents.select(explode_terms(), "doc_id", "seq", "dl")


def term_statistics(postings: DataFrame, n_documents: Column | int) -> DataFrame:
    """Compute each term's document frequency (``df``), total frequency (``total_tf``) and ``idf``."""
    counts = postings.groupBy("term").agg(
        F.count("*").alias("df"), F.sum("tf").alias("total_tf")
    )
    return counts.withColumn("idf", bm25.idf(F.col("df"), n_documents))


def _term_score_bounds(
    postings: DataFrame, avgdl: float, doc_count: Column | int = 1
) -> DataFrame:
    """Compute each term's ``df``, ``peak`` and ``total_share``, counting each posting as ``doc_count`` documents."""
    saturation = bm25.saturation(F.col("tf"), F.col("dl"), avgdl)
    return postings.groupBy("term").agg(
        F.sum(F.lit(doc_count)).alias("df"),
        F.max(saturation).alias("peak"),
        F.sum(saturation * doc_count).alias("total_share"),
    )


@dataclass(frozen=True)
class TitleIndex:
    """A snapshot of the documents with at least one term, along with their BM25 statistics.

    ``documents`` has a unique ``doc_id``, term counts, and a ``seq`` tiebreaker (lowest first).
    ``terms`` includes the maximum (``peak``) and the sum (``total_share``) of each term's
    BM25 saturation factor across the documents that contain it.
    """

    documents: DataFrame
    terms: DataFrame
    n_documents: int
    avgdl: float
    max_dl: int
    stop_words: StopWords | None = None

    @classmethod
    def build(
        cls,
        articles: DataFrame,
        stop_words: StopWords | None = None,
        keep: Sequence[str] = (),
    ) -> TitleIndex:
        """Index articles by title, excluding ``stop_words`` and retaining the columns in ``keep``."""
        # Titles are a small part of a store's files, so file-based partitioning is a poor fit for this work.
        titles = articles.select("doc_id", "seq", "title", *keep).repartition("doc_id")
        return cls._of_documents(
            count_terms(titles, stop_words).drop("title"), stop_words
        )

    @classmethod
    def from_postings(cls, postings: DataFrame) -> TitleIndex:
        """Rebuild an index from stored postings."""
        term_counts = F.sort_array(F.collect_list(F.struct("term", "tf")))
        documents = postings.groupBy("doc_id", "seq", "dl").agg(
            term_counts["term"].alias("terms"), term_counts["tf"].alias("tfs")
        )
        return cls._of_documents(documents)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> TitleIndex:
        return cls.from_postings(spark.read.parquet(path))

    @classmethod
    def from_holdings(cls, documents: DataFrame, doc_counts: DataFrame) -> TitleIndex:
        """Build an index with statistics from document counts (``n``) per ``term``, ``tf`` and ``dl``.

        Counts with the same key are summed. Rows with a null term count all documents.
        """
        net_counts = (
            doc_counts.groupBy("term", "tf", "dl")
            .agg(F.sum("n").alias("n"))
            .where("n > 0")
        )
        agg_exprs = (
            "coalesce(sum(n), 0)",
            "coalesce(sum(n * dl) / sum(n), 1D)",
            "coalesce(max(dl), 0)",
        )
        n_documents, avgdl, max_dl = (
            net_counts.where(F.isnull("term")).selectExpr(*agg_exprs).first()
        )
        terms = _term_score_bounds(
            net_counts.where(F.isnotnull("term")), avgdl, F.col("n")
        )
        return cls(
            documents,
            terms.withColumn("idf", bm25.idf(F.col("df"), n_documents)),
            n_documents,
            avgdl,
            max_dl,
        )

    @classmethod
    def _of_documents(
        cls, documents: DataFrame, stop_words: StopWords | None = None
    ) -> TitleIndex:
        documents = materialize(documents.where("dl > 0"))
        agg_exprs = "count(*)", "coalesce(avg(dl), 1D)", "coalesce(max(dl), 0)"
        n_documents, avgdl, max_dl = documents.selectExpr(*agg_exprs).first()
        terms = _term_score_bounds(build_postings(documents), avgdl).withColumn(
            "idf", bm25.idf(F.col("df"), n_documents)
        )
        return cls(
            documents, materialize(terms), n_documents, avgdl, max_dl, stop_words
        )

    def with_uncounted(self, articles: DataFrame) -> TitleIndex:
        """Add articles to the index without changing the corpus statistics, so scores stay the same.

        Articles already indexed with the same id and terms are skipped. The result is only valid for
        searches restricted to earlier documents, because ``total_share`` excludes the new ones.
        """
        tokenized = (
            count_terms(articles, self.stop_words)
            .where("dl > 0")
            .select(*self.documents.columns)
        )
        new_documents = materialize(
            tokenized.join(self.documents, ["doc_id", "terms", "tfs"], "left_anti")
        )
        new_bounds = _term_score_bounds(
            build_postings(new_documents), self.avgdl, F.lit(0)
        )
        grouped = self.terms.drop("idf").unionByName(new_bounds).groupBy("term")
        terms = grouped.agg(
            *map(
                F.expr,
                (
                    "sum(df) AS df",
                    "max(peak) AS peak",
                    "sum(total_share) AS total_share",
                ),
            )
        )
        return replace(
            self,
            documents=self.documents.unionByName(new_documents),
            terms=terms.withColumn("idf", bm25.idf(F.col("df"), self.n_documents)),
            max_dl=max(self.max_dl, new_documents.agg(F.max("dl")).first()[0] or 0),
        )

    def postings(self) -> DataFrame:
        """Return one row per term and document, with the term's BM25 score contribution as ``weight``."""
        weight = F.col("idf") * bm25.saturation(F.col("tf"), F.col("dl"), self.avgdl)
        postings = skew_join(build_postings(self.documents), self.terms, "term")
        return postings.select(
            "term", "doc_id", "seq", "tf", "dl", "df", weight.alias("weight")
        )

    def save(self, path: str) -> None:
        """Write the postings to Parquet, sorted within each file so filters on ``term`` can skip most data."""
        self.postings().sortWithinPartitions("term").write.parquet(path)
