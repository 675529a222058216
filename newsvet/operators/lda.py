"""Latent Dirichlet allocation on count vectors weighted by their number of identical documents.

Spark ML's estimator has no sample weights and runs inference per document, so a duplicate costs as much
as a new document. This estimator applies the same updates, but runs inference once per row, in batches.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.ml.clustering import LDA, LocalLDAModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from newsvet.kernels.topics import (
    dirichlet_expectation,
    init_dirichlet_params,
    topic_statistics,
    topic_weights,
    trigamma,
)
from newsvet.locations import Location

_SUMS_PER_BLOCK = 1 << 15
_MAX_COLLECTED_BYTES = 32 * 1024 * 1024
# When converting to or from Arrow, Spark copies binary values in bulk but arrays element by element.
_BLOCK_SCHEMA = pa.schema(
    {"block": pa.int32(), "task": pa.int32(), "sums": pa.binary()}
)


@dataclass(frozen=True, eq=False)
class Topics:
    """Dirichlet parameters of an LDA model: one row of ``terms`` per topic, and the document-topic ``prior``.

    The model size depends only on the vocabulary size and the number of topics.
    """

    terms: np.ndarray
    prior: np.ndarray

    def affinities(self) -> np.ndarray:
        return np.exp(dirichlet_expectation(self.terms, axis=1))

    @cached_property
    def _infer(self) -> Callable[[Column, Column], Column]:
        broadcast_params = SparkSession.active().sparkContext.broadcast(
            (self.affinities(), self.prior)
        )

        def infer_weights(indices: pa.Array, values: pa.Array) -> pa.Array:
            return topic_weights(indices, values, *broadcast_params.value)

        # Mark the UDF nondeterministic so that Catalyst does not inline it into downstream expressions.
        return F.arrow_udf(infer_weights, "array<double>").asNondeterministic()

    def weights(self, features_col: str) -> Column:
        """Infer topic weights for a column of sparse count vectors. Empty vectors yield zeros."""
        vector = F.unwrap_udt(features_col)
        return self._infer(vector["indices"], vector["values"])

    def leading_terms(self, n_terms: int) -> pa.Table:
        """Return the most probable terms per ``topic``, with their 1-based ``rank``, ``idx`` and ``weight``."""
        top_indices = np.argsort(-self.terms, axis=1, kind="stable")[:, :n_terms]
        weights = np.take_along_axis(self.terms, top_indices, axis=1) / self.terms.sum(
            1, keepdims=True
        )
        topics, positions = np.indices(top_indices.shape, np.int32).reshape(2, -1)
        return pa.table(
            {
                "topic": topics,
                "rank": positions + 1,
                "idx": top_indices.ravel(),
                "weight": weights.ravel(),
            }
        )

    def save(self, spark: SparkSession, path: str) -> None:
        terms_table = pa.table(
            {"topic": np.arange(len(self.terms)), "terms": list(self.terms)}
        )
        spark.createDataFrame(terms_table).write.parquet(f"{path}/terms")
        (Location(spark, path) / "prior.json").write_text(
            json.dumps(self.prior.tolist())
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Topics:
        """Load a model written by ``save`` or by Spark ML."""
        prior_file = Location(spark, path) / "prior.json"
        if not prior_file.exists():
            model = LocalLDAModel.load(path)
            return cls(
                model.topicsMatrix().toArray().T,
                model.estimatedDocConcentration().toArray(),
            )
        terms = spark.read.parquet(f"{path}/terms").toArrow().sort_by("topic")["terms"]
        return cls(
            np.stack(terms.to_numpy()), np.array(json.loads(prior_file.read_text()))
        )


def _sum_blocks(blocks: pa.Table) -> np.ndarray:
    """Add up each block's partial sums and concatenate the totals. The result is independent of input order."""
    totals = {}
    for row_idx in pc.sort_indices(
        blocks, [("block", "ascending"), ("task", "ascending")]
    ).to_pylist():
        block_id = blocks["block"][row_idx].as_py()
        totals[block_id] = totals.get(block_id, 0) + np.frombuffer(
            blocks["sums"][row_idx].as_buffer()
        )
    return np.concatenate(list(totals.values()))


def _merged(blocks: pa.Table) -> pa.Table:
    return pa.table(
        {
            "block": blocks["block"][:1],
            "task": [0],
            "sums": [_sum_blocks(blocks).tobytes()],
        },
        _BLOCK_SCHEMA,
    )


def _aggregate_topic_statistics(
    vectors: DataFrame, n_tasks: int, topics: Topics, *seeds: int
) -> np.ndarray:
    """Aggregate ``topic_statistics`` over all rows.

    Per-task sums are reduced by block before being collected, unless they are too small to justify a shuffle.
    """
    broadcast_params = vectors.sparkSession.sparkContext.broadcast(
        (topics.affinities(), topics.prior)
    )

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        affinities, prior = broadcast_params.value
        sums = np.zeros(affinities.size + 2 * len(prior))
        chunks = (
            batch.filter(pc.equal(batch["part"], part))
            for batch in batches
            for part in batch["part"].unique()
        )
        for part, part_chunks in groupby(
            chunks, lambda chunk: chunk["part"][0].as_py()
        ):
            sums += topic_statistics(
                part_chunks, affinities, prior, np.random.default_rng([*seeds, part])
            ).ravel()
        task_id = TaskContext.get().partitionId()
        blocks = (
            {
                "block": start,
                "task": task_id,
                "sums": sums[start : start + _SUMS_PER_BLOCK].tobytes(),
            }
            for start in range(0, len(sums), _SUMS_PER_BLOCK)
        )
        yield pa.RecordBatch.from_pylist(list(blocks), _BLOCK_SCHEMA)

    schema = from_arrow_schema(_BLOCK_SCHEMA)
    blocks = vectors.mapInArrow(compute_partial_sums, schema)
    if n_tasks * topics.terms.nbytes > _MAX_COLLECTED_BYTES:
        blocks = blocks.groupBy("block").applyInArrow(_merged, schema)
    collected_blocks = blocks.toArrow()
    broadcast_params.destroy()
    return _sum_blocks(collected_blocks).reshape(len(topics.prior), -1)


def _update_prior(
    prior: np.ndarray, mean_log_weights: np.ndarray, learning_rate: float
) -> np.ndarray:
    """Take a damped Newton step towards the maximum-likelihood prior (Minka 2000), if all values stay positive."""
    gradient = mean_log_weights - dirichlet_expectation(prior)
    hessian_diag = -trigamma(prior)
    correction = (gradient / hessian_diag).sum() / (
        1 / trigamma(prior.sum()) + (1 / hessian_diag).sum()
    )
    updated_prior = prior - learning_rate * (gradient - correction) / hessian_diag
    return updated_prior if (updated_prior > 0).all() else prior


class WeightedLDA(LDA):
    """Online variational Bayes on sparse ``features`` weighted by ``copies``. ``fit`` returns ``Topics``.

    The learning rate and priors match Spark ML: both priors start at 1/k, and the document-topic prior is learned.
    Every iteration uses all rows, so ``subsamplingRate`` must be 1.

    Each partition is seeded separately. Rows that store their partition ID in ``part`` can be coalesced
    into fewer tasks without changing the model.
    """

    def _fit(self, dataset: DataFrame) -> Topics:
        if self.getSubsamplingRate() != 1:
            raise ValueError(
                "Weighted rows cannot be sampled; set subsamplingRate to 1."
            )
        vector = F.unwrap_udt(self.getFeaturesCol())
        k = self.getK()
        part_col = (
            "part"
            if "part" in dataset.columns
            else F.spark_partition_id().alias("part")
        )
        vectors = dataset.select(
            vector["indices"].alias("indices"),
            vector["values"].alias("values"),
            "copies",
            part_col,
        )
        seed = self.getSeed() % 2**64
        n_terms = dataset.select(vector["size"]).first()[0]
        topics = Topics(
            init_dirichlet_params(np.random.default_rng(seed), k, n_terms),
            np.full(k, 1 / k),
        )
        n_tasks = vectors.rdd.getNumPartitions()
        for iteration in range(1, self.getMaxIter() + 1):
            learning_rate = (
                self.getLearningOffset() + iteration
            ) ** -self.getLearningDecay()
            stats = _aggregate_topic_statistics(
                vectors, n_tasks, topics, seed, iteration
            )
            terms = (1 - learning_rate) * topics.terms + learning_rate * (
                stats[:, :-2] + 1 / k
            )
            topics = Topics(
                terms,
                _update_prior(topics.prior, stats[:, -2] / stats[:, -1], learning_rate),
            )
        return topics
