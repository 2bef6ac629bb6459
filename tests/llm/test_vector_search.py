"""Tests for pruned vector search against brute-force scoring of all pairs."""

import numpy as np
import pytest

from tests.support import assert_same_table, rows, run_sql
from zonewright.llm import jobs, jobs_sql, vector_search
from zonewright.llm.vector_search import quantize, segment_statistics, top_k

SCHEMA = "vec_id bigint, vector array<bigint>"


@pytest.mark.parametrize("by_distance", [False, True])
def test_top_k_matches_brute_force_across_many_blocks(spark, monkeypatch, by_distance):
    monkeypatch.setattr(vector_search, "CANDIDATE_BLOCK_VALUES", 5000)
    monkeypatch.setattr(vector_search, "QUERY_BLOCK_VALUES", 600)
    rng = np.random.default_rng(0)
    random_walks = rng.integers(-9, 9, (300, 21)).cumsum(axis=1) * 10**6
    vectors = rng.permutation(
        np.r_[np.ones((300, 21), int), rng.integers(-1, 2, (300, 21)), random_walks]
    )
    vectors_df = spark.createDataFrame(list(enumerate(vectors.tolist())), SCHEMA)
    vectors_df = vectors_df.selectExpr("*", "'x' AS block", "0 AS rank")
    expected = []
    for query in range(0, 900, 9):
        scores = (
            np.square(vectors - vectors[query]).sum(axis=1)
            if by_distance
            else vectors @ vectors[query]
        )
        top_ids = [
            i
            for i in np.argsort(scores if by_distance else -scores, kind="stable")
            if i != query
        ][:5]
        expected += [
            (query, rank, i, scores[i]) for rank, i in enumerate(top_ids, start=1)
        ]
    assert (
        sorted(
            rows(top_k(vectors_df.filter("vec_id % 9 = 0"), vectors_df, 5, by_distance))
        )
        == expected
    )


def test_distance_lower_bounds_tighten_with_shorter_segments():
    left, right = np.random.default_rng(0).integers(-99, 99, (2, 500, 50))
    bounds = [
        np.square(
            segment_statistics(left, length) - segment_statistics(right, length)
        ).sum(axis=1)
        for length in (16, 4, 2, 1)
    ]
    assert (np.diff(bounds, axis=0) >= -1e-6).all()
    assert bounds[-1] == pytest.approx(np.square(left - right).sum(axis=1))


def test_top_k_handles_invalid_duplicate_and_ragged_vectors(spark):
    invalid = [None, [None, 1.0], [float("nan")], [float("inf")], [-1e38]]
    vectors = [
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (3, [0.0, 1.0, 9.0]),
        (None, [9.0]),
    ]
    df = spark.createDataFrame(
        [*vectors, *enumerate(invalid, start=4)],
        "vec_id bigint, embedding array<float>",
    )
    df = df.selectExpr("vec_id", f"{quantize('embedding', 256)} AS vector")
    result_df = top_k(df.filter("vec_id NOT IN (1, 2, 3)"), df, 5)
    assert rows(result_df) == [(0, 1, 1, 256 * 128), (0, 2, 2, 0), (0, 3, 3, -256)]


def test_top_k_is_empty_without_queries_or_candidates(spark):
    empty_df = spark.createDataFrame([], SCHEMA)
    single_row_df = spark.createDataFrame([(1, [1])], SCHEMA)
    assert (
        top_k(empty_df, single_row_df, 3).collect()
        == top_k(single_row_df, empty_df, 3).collect()
        == []
    )


def test_search_embeddings_matches_reference_sql(spark, sample_dir):
    actual = jobs.search_embeddings(spark, sample_dir).toArrow()
    assert_same_table(actual, run_sql(jobs_sql.BEST_INNER_PRODUCTS, sample_dir))
