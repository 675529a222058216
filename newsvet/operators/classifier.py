"""Fake news classifier: logistic regression on the bigrams of an article's content."""

from __future__ import annotations

import json
import math
from dataclasses import asdict, dataclass
from functools import partial

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from newsvet.functions.ratings import FALSE, TRUE, UNVERIFIABLE, verdict
from newsvet.functions.weights import vector_values
from newsvet.locations import Location
from newsvet.operators.partitioning import join_by_text_hash
from newsvet.operators.text import TextPreparation
from newsvet.operators.vocabulary import MAX_VOCABULARY, Vocabulary
from newsvet.parallel import run_concurrently
from newsvet.scratch import materialize

SOUND_STORY, FALSE_STORY = LABELS = (0, 1)

# Each task returns a dense gradient per iteration, so it needs enough rows to amortize that cost.
_MIN_ROWS_PER_TASK = 2_000
_MAX_ROWS_PER_TASK = 1_000_000


@dataclass(frozen=True)
class ClassifierSettings:
    max_vocabulary: int = MAX_VOCABULARY
    max_iterations: int = 100
    tolerance: float = 1e-6
    regularisation: float = 0.0
    threshold: float = 0.5


@dataclass(frozen=True)
class StoryClassifier:
    """A fitted pipeline for scoring raw text. ``regression`` is None if the training data lacked either class."""

    settings: ClassifierSettings
    text: TextPreparation
    vocabulary: Vocabulary
    regression: LogisticRegressionModel | None

    @classmethod
    def train(
        cls,
        articles: DataFrame,
        preprocessor: TextPreparation,
        settings: ClassifierSettings = ClassifierSettings(),
    ) -> StoryClassifier:
        """Train on the ``content`` of the articles whose ``label`` is 0 or 1."""
        labelled = articles.where(F.col("label").isin(*LABELS))
        examples = materialize(preprocessor.corpus(labelled, "label").drop("content"))
        vocabulary, label_counts = run_concurrently(
            lambda: Vocabulary.fit(examples, settings.max_vocabulary),
            lambda: dict(examples.groupBy("label").count().collect()),
        )
        if len(label_counts) < len(LABELS):
            return cls(settings, preprocessor, vocabulary, None)
        regression = LogisticRegression(
            maxIter=settings.max_iterations,
            tol=settings.tolerance,
            regParam=settings.regularisation,
            fitIntercept=True,
            standardization=True,
            weightCol="copies",
            probabilityCol="_probabilities",
            predictionCol="",
            rawPredictionCol="",
        )
        n_rows = sum(label_counts.values())
        n_cores = articles.sparkSession.sparkContext.defaultParallelism
        n_tasks = math.ceil(
            max(min(n_cores, n_rows / _MIN_ROWS_PER_TASK), n_rows / _MAX_ROWS_PER_TASK)
        )
        vectors = vocabulary.with_features(examples.repartition(n_tasks)).select(
            "features", "label", "copies"
        )
        return cls(
            settings,
            preprocessor,
            vocabulary,
            regression.fit(materialize(vectors).coalesce(n_tasks)),
        )

    def score(self, articles: DataFrame) -> DataFrame:
        """Add ``n_known``, the ``probability`` that the story is false, and a binary ``prediction``.

        Content is deduplicated for scoring and the scores are joined back, so ``articles`` is read twice.
        """
        keyed = articles.withColumn("_content", F.coalesce("content", F.lit("")))
        distinct_texts = keyed.select(F.col("_content").alias("content")).distinct()
        vectorized = self.vocabulary.with_features(
            self.text.with_bigrams(distinct_texts)
        )
        if self.regression is None:
            scored = vectorized.withColumn("probability", F.lit(None).cast("double"))
        else:
            probability = vector_values(F.col("_probabilities"))[FALSE_STORY]
            scored = self.regression.transform(vectorized).withColumn(
                "probability", probability
            )
        prediction = (F.col("probability") > self.settings.threshold).cast("int")
        scores = scored.selectExpr(
            "content AS _content", "n_known", "probability"
        ).withColumn("prediction", prediction)
        return join_by_text_hash(keyed, scores, "_content").drop("_content")

    def save(self, path: str) -> None:
        """Save the classifier to a new directory. The settings file is written last as a completion marker."""
        stages = {
            "text": self.text,
            "vocabulary": self.vocabulary,
            "regression": self.regression,
        }
        run_concurrently(
            *(
                partial(stage.save, f"{path}/{name}")
                for name, stage in stages.items()
                if stage is not None
            )
        )
        model_dir = Location(self.vocabulary.table.sparkSession, path)
        (model_dir / "settings.json").write_text(json.dumps(asdict(self.settings)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> StoryClassifier:
        model_dir = Location(spark, path)
        settings = ClassifierSettings(
            **json.loads((model_dir / "settings.json").read_text())
        )
        is_trained = (model_dir / "regression").exists()
        return cls(
            settings,
            TextPreparation.load(spark, f"{path}/text"),
            Vocabulary.load(spark, f"{path}/vocabulary"),
            LogisticRegressionModel.load(f"{path}/regression") if is_trained else None,
        )


def label_from_rating(rating: Column | str) -> Column:
    """Map a fact-check rating to a class label, or null if it is unverifiable."""
    rating_verdict = verdict(rating)
    return F.when(rating_verdict == FALSE, FALSE_STORY).when(
        rating_verdict == TRUE, SOUND_STORY
    )


def assign_verdicts(scored: DataFrame) -> DataFrame:
    """Use the fact-check ``verdict`` where it is conclusive, falling back to the model's prediction.

    The classifier abstains on content with no in-vocabulary bigrams. ``basis`` records the verdict's source.
    """
    df = scored.withColumnRenamed("verdict", "checked_verdict")
    df = df.withColumn(
        "probability", F.when(F.col("n_known") > 0, F.col("probability"))
    )
    basis = (
        F.when(F.col("checked_verdict") != UNVERIFIABLE, "factcheck")
        .when(F.isnotnull("probability"), "model")
        .otherwise("none")
    )
    predicted_verdict = F.when(F.col("prediction") == FALSE_STORY, FALSE).otherwise(
        TRUE
    )
    final_verdict = F.when(basis == "model", predicted_verdict).otherwise(
        F.col("checked_verdict")
    )
    return df.withColumns({"basis": basis, "verdict": final_verdict})


def evaluate(scored: DataFrame) -> DataFrame:
    """Compute the confusion matrix, accuracy and exact ROC AUC for the training and holdout sets.

    ``baseline`` is the accuracy of always predicting the set's majority class.
    """
    labelled = scored.where(F.col("label").isin(*LABELS)).select(
        "holdout", "label", "probability", "prediction"
    )
    labelled = materialize(labelled).dropna()
    actual_positive = F.col("label") == FALSE_STORY
    predicted_positive = F.col("prediction") == FALSE_STORY
    confusion_counts = labelled.groupBy("holdout").agg(
        F.count("*").alias("n"),
        F.count_if(actual_positive).alias("n_positive"),
        F.count_if(actual_positive & predicted_positive).alias("tp"),
        F.count_if(~actual_positive & predicted_positive).alias("fp"),
        F.count_if(~actual_positive & ~predicted_positive).alias("tn"),
        F.count_if(actual_positive & ~predicted_positive).alias("fn"),
    )
    n, n_positive = F.col("n"), F.col("n_positive")
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="probability", numBins=0)
    auc = F.lit(None).cast("double")
    for (holdout,) in (
        confusion_counts.where(n_positive.between(1, n - 1)).select("holdout").collect()
    ):
        in_group = F.col("holdout") == holdout
        auc = F.when(in_group, evaluator.evaluate(labelled.where(in_group))).otherwise(
            auc
        )
    accuracy = (F.col("tp") + F.col("tn")) / n
    baseline = F.greatest(n_positive, n - n_positive) / n
    return confusion_counts.withColumns(
        {"accuracy": accuracy, "baseline": baseline, "auc": auc}
    )
