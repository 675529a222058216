"""Queries that train the fake news classifier and score articles with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newsvet.operators.classifier import StoryClassifier, evaluate, label_from_rating
from newsvet.scratch import scratch_path
from newsvet.sources.tables import Tables
from newsvet.streaming.runner import StreamOptions, await_all
from newsvet.streaming.verdicts import start_verdict_job, verdict_table


def _train_on_editors_labels(tables: Tables) -> StoryClassifier:
    return StoryClassifier.train(
        tables.read("labeled_articles").where(~F.col("holdout")),
        tables.text_preparation(),
    )


def _save_classifier(spark: SparkSession, classifier: StoryClassifier) -> str:
    path = scratch_path(spark, "classifier")
    classifier.save(path)
    return path


def classify_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the classifier on the editors' labels, save it, and score all articles, labelled or not."""
    tables = Tables(spark, data_dir)
    classifier = _train_on_editors_labels(tables)
    _save_classifier(spark, classifier)
    scored = classifier.score(tables.read_spread("labeled_articles"))
    return scored.select("article_id", "label", "holdout", "probability", "prediction")


def classifier_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the classifier on the training and holdout sets."""
    tables = Tables(spark, data_dir)
    return evaluate(
        _train_on_editors_labels(tables).score(tables.read_spread("labeled_articles"))
    )


def classifier_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each article's score before and after saving and reloading the classifier."""
    tables = Tables(spark, data_dir)
    trained = _train_on_editors_labels(tables)
    reloaded = StoryClassifier.load(spark, _save_classifier(spark, trained))
    original_scores = trained.score(tables.read_spread("labeled_articles")).select(
        "article_id", "content", F.struct("probability", "prediction").alias("before")
    )
    return reloaded.score(original_scores).select(
        "article_id",
        "n_known",
        F.col("before.probability").alias("probability_before"),
        F.col("probability").alias("probability_after"),
        F.col("prediction")
        .eqNullSafe(F.col("before.prediction"))
        .alias("same_prediction"),
    )


def classify_unverifiable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on stored articles rated false or true, then score all articles, including unverifiable ones."""
    tables = Tables(spark, data_dir)
    labelled = tables.read_spread("rated_articles").withColumn(
        "label", label_from_rating("fake_news_rating")
    )
    scored = StoryClassifier.train(labelled, tables.text_preparation()).score(labelled)
    return scored.select("doc_id", "label", "n_known", "probability", "prediction")


def classify_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each streamed request its fact-check verdict, falling back to the classifier's prediction."""
    tables = Tables(spark, data_dir)
    run_dir = scratch_path(spark, "verdicts")
    classifier = StoryClassifier.load(
        spark, _save_classifier(spark, _train_on_editors_labels(tables))
    )
    verdicts = verdict_table(spark, f"{run_dir}/verdicts")
    options = StreamOptions(f"{run_dir}/progress")
    await_all(
        start_verdict_job(
            tables.channel("request_messages"),
            tables.checker(),
            classifier,
            verdicts,
            options,
        )
    )
    return verdicts.read().drop("feed", "batch_id")
