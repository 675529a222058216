import math
import random
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import Vectors
from pyspark.sql import GroupedData

from newsvet.kernels import topics as kernel
from newsvet.operators.lda import Topics, WeightedLDA
from newsvet.operators.partitioning import explode_copies
from tests.support import collect_sorted_rows


def _counts(rng: random.Random) -> dict[int, int]:
    topic_offset = 6 * rng.randrange(2)
    return {
        topic_offset + term: rng.randint(1, 4)
        for term in rng.sample(range(8), rng.randrange(6))
    }


_RNG = random.Random(5)
N_TERMS = 14
TEXTS = [
    (n, Vectors.sparse(N_TERMS, _counts(_RNG)), _RNG.randint(1, 9)) for n in range(40)
]


@pytest.fixture(scope="module")
def vectors(spark):
    return spark.createDataFrame(TEXTS, ["n", "features", "copies"])


_lgamma = np.vectorize(math.lgamma)


def _digamma(x):
    return (_lgamma(x * (1 + 1e-5)) - _lgamma(x * (1 - 1e-5))) / (2e-5 * x)


def _trigamma(x):
    return (_lgamma(x * (1 + 1e-3)) - 2 * _lgamma(x) + _lgamma(x * (1 - 1e-3))) / (
        1e-3 * x
    ) ** 2


def _reference_lda_update(terms, prior, learning_rate):
    """Run one standard online LDA update, treating each copy of a text as a separate document."""
    exp_elog_beta = np.exp(_digamma(terms) - _digamma(terms.sum(1, keepdims=True)))
    sufficient_stats = np.zeros_like(terms)
    elog_thetas = []
    for counts in (
        vector.toArray()
        for _, vector, copies in TEXTS
        for _ in range(copies)
        if vector.numNonzeros()
    ):
        prev_gamma = np.zeros(len(prior))
        gamma = np.ones(len(prior))
        while True:
            unnormalized_phi = np.exp(_digamma(gamma))[:, None] * exp_elog_beta
            expected_counts = counts * unnormalized_phi / unnormalized_phi.sum(0)
            if np.abs(gamma - prev_gamma).mean() <= 1e-3:
                break
            prev_gamma = gamma
            gamma = prior + expected_counts.sum(1)
        sufficient_stats += expected_counts
        elog_thetas.append(_digamma(gamma) - _digamma(gamma.sum()))
    gradient = np.mean(elog_thetas, 0) - _digamma(prior) + _digamma(prior.sum())
    newton_step = np.linalg.solve(
        _trigamma(prior.sum()) - np.diag(_trigamma(prior)), gradient
    )
    return (1 - learning_rate) * terms + learning_rate * (
        sufficient_stats + 1 / len(prior)
    ), prior - learning_rate * newton_step


def test_weighted_fit_matches_reference_lda_on_exploded_copies(vectors, monkeypatch):
    def compute_deterministic_statistics(
        batches, exp_elog_beta, prior, rng, original_statistics=kernel.topic_statistics
    ):
        mean_rng = SimpleNamespace(
            gamma=lambda shape, scale=1.0, size=None: shape * scale
        )
        return original_statistics(batches, exp_elog_beta, prior, mean_rng)

    def fit(df, iterations):
        return WeightedLDA(k=3, maxIter=iterations, seed=1, subsamplingRate=1.0).fit(df)

    monkeypatch.setattr(
        "newsvet.operators.lda.topic_statistics", compute_deterministic_statistics
    )
    terms, prior = fit(vectors, 0).terms, np.full(3, 1 / 3)
    for iteration in (1, 2):
        terms, prior = _reference_lda_update(terms, prior, (1024 + iteration) ** -0.51)
    for df in (vectors, explode_copies(vectors, 3).selectExpr("*", "1L AS copies")):
        fitted = fit(df, 2)
        assert fitted.terms == pytest.approx(
            terms, rel=1e-5
        ) and fitted.prior == pytest.approx(prior, rel=1e-5)


def test_loaded_spark_ml_model_reproduces_topic_distributions(spark, vectors, tmp_path):
    model = LDA(k=2, maxIter=8, seed=1, subsamplingRate=1.0, learningOffset=1.0).fit(
        vectors
    )
    model.save(str(tmp_path / "lda"))
    weights = Topics.load(spark, str(tmp_path / "lda")).weights("features")
    expected = model.transform(vectors).select("n", "topicDistribution").collect()
    assert collect_sorted_rows(vectors.select("n", weights.alias("weights"))) == [
        (n, pytest.approx(list(distribution), abs=5e-3)) for n, distribution in expected
    ]


def test_topic_weights_are_independent_of_batching(monkeypatch):
    indices = pa.array([vector.indices.tolist() for _, vector, _ in TEXTS])
    values = pa.array([vector.values.tolist() for _, vector, _ in TEXTS])
    model = np.random.default_rng(1).random((3, N_TERMS)), np.full(3, 0.2)
    batch_weights = kernel.topic_weights(indices, values, *model).to_pylist()
    per_row_weights = [
        kernel.topic_weights(indices[n : n + 1], values[n : n + 1], *model)[0].as_py()
        for n in range(len(TEXTS))
    ]
    monkeypatch.setattr(kernel, "_ENTRIES_PER_RUN", 4)
    for weights in (
        per_row_weights,
        kernel.topic_weights(indices, values, *model).to_pylist(),
    ):
        assert np.array(weights) == pytest.approx(np.array(batch_weights), abs=1e-12)


def test_inference_coalesces_small_batches_into_bounded_chunks(monkeypatch):
    rows = [
        {
            "indices": vector.indices.tolist(),
            "values": vector.values.tolist(),
            "copies": n,
        }
        for _, vector, n in TEXTS
    ]
    table = pa.Table.from_pylist(rows)
    model = (np.random.default_rng(1).random((3, N_TERMS)), np.full(3, 0.2))
    chunk_sizes = []
    original_mixtures = kernel._mixtures
    monkeypatch.setattr(
        kernel,
        "_mixtures",
        lambda chunk, *args: chunk_sizes.append(len(chunk.terms))
        or original_mixtures(chunk, *args),
    )

    single_chunk_stats = kernel.topic_statistics(
        table.to_batches(2), *model, np.random.default_rng(2)
    )
    assert chunk_sizes == [sum(len(row["indices"]) for row in rows)]
    monkeypatch.setattr(kernel, "_ENTRIES_PER_RUN", 30)
    multi_chunk_stats = kernel.topic_statistics(
        table.to_batches(2), *model, np.random.default_rng(2)
    )
    assert max(chunk_sizes[1:]) <= 30 and sum(chunk_sizes[1:]) == chunk_sizes[0]
    assert multi_chunk_stats == pytest.approx(single_chunk_stats, rel=1e-12)


def test_exp_digamma_is_accurate_for_extreme_values():
    x = np.geomspace(1e-8, 1e12, 200)
    assert kernel.exp_digamma(x) == pytest.approx(
        np.exp(kernel.digamma(x)), rel=1e-11, abs=1e-300
    )


@pytest.fixture
def shuffled_sums(monkeypatch) -> list[str]:
    """Record the data type of the ``sums`` column in each shuffle during fitting."""
    dtypes = []
    original_apply = GroupedData.applyInArrow

    def record_and_apply(grouped, *args):
        dtypes.append(dict(grouped._df.dtypes)["sums"])
        return original_apply(grouped, *args)

    monkeypatch.setattr(GroupedData, "applyInArrow", record_and_apply)
    return dtypes


def test_large_vocabulary_sums_shuffle_as_binary_and_map_to_correct_terms(
    spark, shuffled_sums
):
    term_ids = [0, 40_000, 130_000, 2**18 - 1]
    df = spark.createDataFrame(
        [(Vectors.sparse(2**18, {term: 1}), 10**6) for term in term_ids],
        ["features", "copies"],
    )
    totals = (
        WeightedLDA(k=5, maxIter=1, seed=1, subsamplingRate=1.0)
        .fit(df.repartition(4))
        .terms.sum(0)
    )
    assert shuffled_sums == ["binary"]
    assert np.flatnonzero(totals > 10).tolist() == term_ids
    assert totals[term_ids] == pytest.approx(10**6 * 1025**-0.51, rel=0.01)


def test_small_aggregation_skips_shuffle_and_fits_same_model(
    vectors, shuffled_sums, monkeypatch
):
    estimator = WeightedLDA(k=3, maxIter=2, seed=1, subsamplingRate=1.0)
    unshuffled = estimator.fit(vectors)
    assert not shuffled_sums
    monkeypatch.setattr("newsvet.operators.lda._MAX_COLLECTED_BYTES", 0)
    shuffled = estimator.fit(vectors)
    assert len(shuffled_sums) == 2
    assert np.array_equal(unshuffled.terms, shuffled.terms) and np.array_equal(
        unshuffled.prior, shuffled.prior
    )
