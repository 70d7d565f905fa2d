import math

import numpy as np
import pytest

from dunlake.llm.neighbours import QuantisedVectors, nearest_neighbours
from dunlake.operators.frames import create_local_df
from tests.llm.support import with_conflicting_columns
from tests.support import sort_rows, rows_of


def make_embeddings_df(spark, rows):
    return create_local_df(spark, rows, "vec_id bigint, embedding array<float>")


def brute_force_neighbours(queries, candidates, k):
    for query_id, query in queries:
        eligible = [
            (vec_id, vector)
            for vec_id, vector in candidates
            if vec_id != query_id and len(vector) == len(query)
        ]
        ranked = sorted(
            (-float(np.cumsum(np.multiply(query, vector))[-1]), vec_id)
            for vec_id, vector in eligible
        )
        yield from (
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], 1)
        )


@pytest.mark.parametrize("dimension", [1, 64, 2000])
def test_dot_product_bounds_hold_and_are_tight(dimension):
    rng = np.random.default_rng(dimension)
    vectors = rng.normal(size=(80, dimension)) * 10.0 ** rng.integers(-30, 30, (80, 1))
    quantised = QuantisedVectors.of(vectors)
    norms = np.linalg.norm(vectors, axis=1)
    lower, upper = quantised.bounds(quantised)
    assert quantised.codes.dtype == np.int8
    assert (lower <= vectors @ vectors.T).all() and (vectors @ vectors.T <= upper).all()
    assert (upper - lower < 0.05 * np.outer(norms, norms)).all()


@pytest.mark.parametrize("block_components", [300, 2**22])
def test_full_recall_with_duplicates_and_near_duplicates(spark, block_components):
    rng = np.random.default_rng(0)
    vectors = rng.normal(size=(900, 16)) * rng.lognormal(size=(900, 1))
    vectors[::3] = vectors[0] * 5
    vectors[1::9] = vectors[1] * 9 + rng.normal(size=(100, 16)) * 1e-5
    rows = list(enumerate(vectors.astype(np.float32).tolist(), -100))
    queries = make_embeddings_df(spark, rows[::20])
    candidates = make_embeddings_df(spark, rows)
    result = nearest_neighbours(
        queries, candidates, 5, block_components=block_components
    )
    assert rows_of(result) == sort_rows(brute_force_neighbours(rows[::20], rows, 5))


def test_ignores_invalid_vectors(spark):
    valid = [
        (1, [1.0, 2.0]),
        (2, [-1.0, 0.0]),
        (3, [2.0**120, 2.0**120]),
        (4, [2.0**-140, 0.0]),
        (5, [1.0]),
        (6, [2.0]),
    ]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [None, None],
        [1.0, math.nan],
        [math.inf, 1.0],
        [-math.inf, 1.0],
    ]
    df = make_embeddings_df(
        spark,
        [*valid, valid[0], (None, [1.0, 1.0]), (7, [1.0] * 3), *enumerate(invalid, 10)],
    )
    df = with_conflicting_columns(df, "vector", "score", "rank", "dimension")
    assert rows_of(nearest_neighbours(df, df, 20)) == sort_rows(
        brute_force_neighbours(valid, valid, 20)
    )


def test_empty_queries_or_candidates_return_no_rows(spark):
    empty_df = make_embeddings_df(spark, [])
    single_df = make_embeddings_df(spark, [(1, [1.0])])
    assert all(
        rows_of(nearest_neighbours(*inputs, 3)) == []
        for inputs in [
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        ]
    )
