"""Test nearest-neighbour search against brute-force pairwise distances."""

import math

import numpy as np
import pyarrow as pa
import pytest

from loanmill.llm.neighbours import QuantisedVectors, find_nearest_neighbours
from tests.llm.corpus import create_df, with_colliding_columns
from tests.support import collect_records


def create_embeddings_df(spark, rows):
    return create_df(
        spark, {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32())}, rows
    )


def brute_force_knn(queries, candidates, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        eligible = [
            (i, v) for i, v in candidates if i != query_id and len(v) == len(query)
        ]
        nearest = sorted(
            (math.dist(query, vector), vec_id) for vec_id, vector in eligible
        )[:k]
        results += [
            (query_id, rank, i, score) for rank, (score, i) in enumerate(nearest, 1)
        ]
    return sorted(results)


def test_full_recall_across_tiles_with_ties_and_invalid_rows(spark):
    rng = np.random.default_rng(1)
    matrix = rng.normal(size=(900, 16)) * rng.choice([1e-3, 1, 1, 50], (900, 1))
    matrix[::3] = matrix[0]
    matrix[1:300:3] = matrix[1] + rng.normal(size=(100, 16)) * 1e-5
    valid_rows = [
        *enumerate(matrix.astype(np.float32).tolist()),
        (1001, [1, 2]),
        (1002, [1, 4]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0] * 16,
        *([1.0] * 15 + [x] for x in (None, math.nan, -math.inf)),
    ]
    invalid_rows = [(7000 + 7 * n, vector) for n, vector in enumerate(invalid_vectors)]
    input_df = create_embeddings_df(
        spark, [*valid_rows, *valid_rows[:30], *invalid_rows, (None, valid_rows[7][1])]
    )
    input_df = with_colliding_columns(input_df)

    actual = sorted(
        find_nearest_neighbours(
            input_df.filter("vec_id % 7 = 0"), input_df, 10, 1500
        ).collect()
    )
    expected = brute_force_knn(
        [row for row in valid_rows if row[0] % 7 == 0], valid_rows, 10
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert [row.score for row in actual] == pytest.approx(
        [row[3] for row in expected], rel=1e-12
    )


@pytest.mark.parametrize("length", [1, 64, 2000])
def test_distance_bounds_are_valid_and_tight(length):
    matrix = np.random.default_rng(length).normal(size=(50, length))
    lower, upper = QuantisedVectors.of(matrix).distance_bounds(
        QuantisedVectors.of(matrix)
    )
    exact = np.linalg.norm(matrix[:, None] - matrix, axis=2)
    assert (lower <= exact).all() and (exact <= upper).all()
    assert (upper - lower).max() < 0.05 * exact.mean()


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "only the query"])
def test_returns_no_neighbours_without_candidates(spark, rows):
    assert (
        collect_records(
            find_nearest_neighbours(
                create_embeddings_df(spark, rows), create_embeddings_df(spark, rows)
            )
        )
        == []
    )
