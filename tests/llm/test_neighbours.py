from dataclasses import replace
from itertools import product

import numpy as np
import pytest

from newsvet.llm import queries
from newsvet.llm.multiprobe import HashFamily, HashTables, distances
from newsvet.llm.neighbours import fit_hash_family, nearest_neighbours
from tests.llm.support import read_column_by_id, with_conflicting_columns
from tests.support import make_df, collect_sorted_rows


def make_vectors_df(spark, rows):
    return with_conflicting_columns(
        make_df(spark, "vec_id bigint, embedding array<double>", rows)
    )


def validate_and_compute_recall(
    neighbours: list[tuple], points: np.ndarray, query_ids: range
) -> float:
    """Validate ``(query_id, rank, vec_id, distance)`` rows against a brute-force search and return recall@10."""
    n_hits = 0
    for query_id in query_ids:
        exact_distances = np.linalg.norm(points - points[query_id], axis=1)
        exact_distances[query_id] = np.inf
        _, ranks, ids, scores = zip(*(row for row in neighbours if row[0] == query_id))
        assert ranks == tuple(range(1, 11)) and list(zip(scores, ids)) == sorted(
            zip(scores, ids)
        )
        assert scores == pytest.approx(exact_distances[list(ids)], rel=1e-12)
        n_hits += len(set(ids) & set(np.argsort(exact_distances, kind="stable")[:10]))
    return n_hits / (10 * len(query_ids))


@pytest.mark.parametrize(("n_rows", "dimension"), [(0, 3), (1_500, 64), (3, 40_000)])
def test_batched_distances_match_direct_formula_exactly(n_rows, dimension):
    rng = np.random.default_rng(1)
    points = rng.normal(size=(20, dimension))
    row_indices = rng.integers(20, size=n_rows)
    expected = np.sqrt(np.square(points[row_indices] - points[0]).sum(axis=1))
    assert distances(points[0], points, row_indices).tolist() == expected.tolist()


def test_probes_are_ordered_by_distance_to_bucket_boundaries():
    family = HashFamily.draw(
        dimension=5, n_tables=2, n_projections=3, max_probes=27, seed=1
    )
    query = np.random.default_rng(2).normal(size=5)
    bucket_offsets = (np.tensordot(query, family.directions, 1) + family.shifts) % 1
    scored_probes = []
    for (table, base_key), deltas in product(
        enumerate(family.buckets(query[None])[0]), product((-1, 0, 1), repeat=3)
    ):
        boundary_distances = np.choose(
            np.add(deltas, 1), [bucket_offsets[table], 0, 1 - bucket_offsets[table]]
        )
        scored_probes.append(
            (
                boundary_distances @ boundary_distances,
                np.sum([base_key, *family.factors[table] * deltas]),
            )
        )
    expected = [key for _, key in sorted(scored_probes)]
    probes = replace(family, n_probes=20).probes(query).tolist()
    assert set(probes[:2]) == set(expected[:2]) and probes[2:] == expected[2:20]


def test_clustered_vectors_with_duplicates_reach_high_recall_with_few_candidates(spark):
    rng = np.random.default_rng(0)
    points = rng.normal(size=(60, 24))[rng.integers(60, size=3000)] * 50 + rng.normal(
        size=(3000, 24)
    )
    points[::3] = points[0]
    vectors_df = make_vectors_df(spark, enumerate(points.tolist()))
    family = fit_hash_family(vectors_df)
    neighbours_df = nearest_neighbours(
        vectors_df,
        vectors_df.where("vec_id % 25 = 0"),
        family,
        numbers_per_shard=24 * 1000,
    )
    assert (
        validate_and_compute_recall(
            collect_sorted_rows(neighbours_df), points, range(0, 3000, 25)
        )
        >= 0.9
    )
    tables = HashTables(family, points)
    assert (
        np.median([len(set(tables.visit(point).values)) for point in points[1::30]])
        < 100
    )


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [np.nan, 1.0],
        [-np.inf, 1.0],
        [1.0, 1.0, 1.0],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [1.0, 2.0]),
        (2, [1.0, -2.0]),
        (1, [4.0, 4.0]),
        (1, [9.0, 0.0]),
    ]
    vectors_df = make_vectors_df(
        spark, [*valid_rows, *enumerate(invalid_vectors, 10), (None, [1.0, 0.5])]
    )
    neighbours_df = nearest_neighbours(
        vectors_df,
        vectors_df.where("vec_id = 0 OR vec_id >= 10"),
        fit_hash_family(vectors_df),
    )
    assert collect_sorted_rows(neighbours_df) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, 5.0),
    ]


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "alone"])
def test_returns_no_neighbours_without_other_vectors(spark, rows):
    vectors_df = make_vectors_df(spark, rows)
    assert (
        nearest_neighbours(vectors_df, vectors_df, fit_hash_family(vectors_df)).count()
        == 0
    )


def test_recall_on_sample_embeddings(spark, sample_dir):
    data_dir = sample_dir.replace("sf0.01", "sf0.1")
    points = np.array(
        [
            vector
            for _, vector in sorted(
                read_column_by_id(data_dir, "embeddings", "embedding").items()
            )
        ]
    )
    assert (
        validate_and_compute_recall(
            collect_sorted_rows(queries.nearest_vectors(spark, data_dir)),
            points,
            range(0, len(points), 100),
        )
        >= 0.9
    )
