"""Test nearest-neighbour search against a brute-force baseline."""

import math

import numpy as np
import pytest

from gondola.llm import jobs
from gondola.llm.bit_codes import encode, estimate_inner_products, random_rotation
from gondola.llm.neighbours import build_index, search
from gondola.session import small_frame
from tests.llm.corpus import with_conflicting_columns
from tests.support import data_folder


def vectors_frame(spark, rows):
    return small_frame(spark, rows, "vec_id long, embedding array<float>")


def recall(results, vectors, k):
    """Validate the ranks and scores, then return mean recall@k."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float64)
    recalls = []
    for query_id in ids[ids % 20 == 0]:
        scores = dict(zip(ids, (matrix * vectors[query_id]).sum(axis=1)))
        true_top_k = sorted(
            scores.keys() - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:k]
        neighbours = sorted(row for row in results if row.query_id == query_id)
        assert [row.rank for row in neighbours] == list(range(1, k + 1))
        assert neighbours == sorted(
            neighbours, key=lambda row: (-row.score, row.vec_id)
        )
        assert all(
            row.score == pytest.approx(scores[row.vec_id], rel=1e-12)
            for row in neighbours
        )
        recalls.append(len({row.vec_id for row in neighbours} & set(true_top_k)) / k)
    return np.mean(recalls)


def test_recall_on_sample_embeddings(spark):
    data_dir = data_folder("sf0.1")
    df = jobs.read_table(spark, data_dir, "embeddings")
    vectors = dict(df.select("vec_id", "embedding").collect())
    assert (
        recall(jobs.nearest_neighbours(spark, data_dir).collect(), vectors, 20) >= 0.99
    )


def test_recall_across_tiles_with_skewed_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(9)
    matrix = ((rng.normal(size=(900, 24)) + 0.5) * rng.lognormal(size=(900, 1))).astype(
        "f4"
    )
    matrix[::3] = 10 * matrix[0]
    vectors = dict(enumerate(matrix.tolist()))
    df = vectors_frame(spark, vectors.items())
    results = search(
        build_index(df), df.filter("vec_id % 20 = 0"), k=5, block_rows=40
    ).collect()
    assert recall(results, vectors, 5) >= 0.99


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 1.0]),
        (2, [2.0, 5.0]),
        (1, [-1.0, 0.0]),
    ]
    invalid = [
        None,
        [],
        [0.0, -0.0],
        [None, 1.0],
        [math.nan, 1.0],
        [math.inf, 1.0],
        [1.0] * 9000,
    ]
    df = vectors_frame(
        spark, [*valid, valid[2], *enumerate(invalid, 10), (None, [9.0, 9.0])]
    )
    df = with_conflicting_columns(df, "score", "rank", "code", "row")
    results = search(build_index(df), df.filter("vec_id = 0 or vec_id >= 10")).collect()
    assert sorted(map(tuple, results)) == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]


def test_empty_input_returns_no_rows(spark):
    empty_df = vectors_frame(spark, [])
    assert search(build_index(empty_df), empty_df).count() == 0


def test_estimates_are_unbiased_and_within_error_bounds():
    rng = np.random.default_rng(10)
    vectors = rng.normal(3, 1, (500, 64))
    queries = rng.normal(size=(50, 64))
    queries /= np.linalg.norm(queries, axis=1, keepdims=True)
    quantizer_params = vectors.mean(axis=0), random_rotation(64, 256, seed=1)
    codes = encode(vectors, *quantizer_params)
    estimates = np.array(
        list(estimate_inner_products(codes, queries, *quantizer_params))
    )
    z_scores = (estimates - queries @ vectors.T) / codes.errors
    assert codes.bits.shape == (500, 32)
    assert abs(z_scores.mean()) < 0.05 and 0.9 < z_scores.std() < 1.05
    assert np.mean(np.abs(z_scores) > 3) < 0.005
