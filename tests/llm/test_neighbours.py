from functools import reduce

import numpy as np
import pytest

from tests.builders import rows
from tests.llm.builders import INVALID_VECTORS, embeddings
from viewtide.llm.cross_polytope import CrossPolytopeHash, hadamard_transform
from viewtide.llm.neighbours import find_nearest_neighbours
from viewtide.llm.support.vectors import normalize_rows

RESULT_COLUMNS = ("query_id", "rank", "vec_id", "score")


def test_fast_hadamard_transform_matches_matrix_product():
    matrix = reduce(np.kron, [np.array([[1, 1], [1, -1]]) / np.sqrt(2)] * 5)
    columns = np.random.default_rng(0).normal(size=(32, 7))
    assert hadamard_transform(columns) == pytest.approx(matrix @ columns)


@pytest.mark.parametrize("n_buckets", [16, 600])
def test_probe_sequence_starts_at_own_bucket_and_visits_each_bucket_once(n_buckets):
    hasher = CrossPolytopeHash(20, n_buckets, n_tables=3, seed=0)
    unit_vectors = normalize_rows(np.random.default_rng(0).normal(size=(40, 20)))
    all_probes = hasher.probes(unit_vectors, 2, hasher.n_buckets)
    assert (np.sort(all_probes) == np.arange(hasher.n_buckets) * 3 + 2).all()
    for n_probes in (1, 5):
        assert (
            hasher.probes(unit_vectors, 2, n_probes) == all_probes[:, :n_probes]
        ).all()
    assert (hasher.probes(-unit_vectors, 2, 1)[:, 0] == all_probes[:, -1]).all()


@pytest.mark.parametrize("shape", ["uniform", "clustered, with uneven lengths"])
def test_recall_against_brute_force(spark, shape):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(3000, 24))
    if shape != "uniform":
        centroids = rng.normal(size=(30, 24))[
            np.maximum(rng.integers(-15, 30, 3000), 0)
        ]
        vectors = (centroids + 0.3 * vectors) * rng.lognormal(0, 0.4, (3000, 1))
    df = embeddings(spark, enumerate(vectors.tolist()))
    actual = rows(
        find_nearest_neighbours(
            df, df.filter("vec_id % 10 = 0"), 10, sample_size=60, tile_size=256
        ),
        *RESULT_COLUMNS
    )

    scores = vectors @ vectors.T
    np.fill_diagonal(scores, -np.inf)
    expected = {
        (query_id, vec_id)
        for query_id in range(0, 3000, 10)
        for vec_id in np.argsort(-scores[query_id])[:10]
    }
    assert [row[:2] for row in actual] == [
        (query_id, rank) for query_id in range(0, 3000, 10) for rank in range(1, 11)
    ]
    assert len(
        expected & {(query_id, vec_id) for query_id, _, vec_id, _ in actual}
    ) >= 0.93 * len(expected)
    assert [score for *_, score in actual] == pytest.approx(
        [scores[row[0], row[2]] for row in actual], rel=1e-12
    )
    assert actual == sorted(actual, key=lambda row: (row[0], -row[3]))


def test_breaks_ties_by_smallest_id_and_excludes_self_matches(spark):
    df = embeddings(spark, [(n, [0.1, 0.7, -0.3]) for n in range(90)], "float")
    result_df = find_nearest_neighbours(
        df, df.filter("vec_id IN (1, 50)"), 3, tile_size=16
    )
    assert rows(result_df, *RESULT_COLUMNS[:3]) == [
        (1, 1, 0),
        (1, 2, 2),
        (1, 3, 3),
        (50, 1, 0),
        (50, 2, 1),
        (50, 3, 2),
    ]


def test_ignores_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_vector_rows = [
        (1, [2.0, 0.0]),
        (1, [2.0, 0.0]),
        (2, [-3.0]),
        (3, [1.0, 1.0, 1.0]),
        (None, [9.0]),
    ]
    df = embeddings(spark, [*valid_vector_rows, *enumerate(INVALID_VECTORS, start=10)])
    result_df = find_nearest_neighbours(
        df, df.filter("NOT vec_id <=> 3"), n_tables=1, target_recall=0.1
    )
    assert rows(result_df, *RESULT_COLUMNS) == [
        (1, 1, 3, 2.0),
        (1, 2, 2, -6.0),
        (2, 1, 3, -3.0),
        (2, 2, 1, -6.0),
    ]


def test_empty_queries_or_candidates(spark):
    non_empty_df = embeddings(spark, [(1, [1.0])])
    empty_df = embeddings(spark, [])
    assert find_nearest_neighbours(non_empty_df, empty_df).collect() == []
    assert find_nearest_neighbours(empty_df, non_empty_df, n_tables=1).collect() == []
