"""Tests that neighbour search steps use little memory beyond their inputs and outputs."""

import tracemalloc

import numpy as np
import pyarrow as pa

from tests import brute_force
from zonewright.functions import nearest
from zonewright.functions.pivots import Pivots


def normal(*shape):
    return np.random.default_rng(0).normal(size=shape)


def run_with_peak_memory_mb(func, *args):
    tracemalloc.start()
    try:
        return func(*args), tracemalloc.get_traced_memory()[1] / 1e6
    finally:
        tracemalloc.stop()


def test_search_memory_is_bounded_for_outliers_equidistant_from_all_points():
    points = normal(8000, 64)
    queries = points[:40] + np.eye(64)[3] * 1e18
    (_, point_ids, distances), peak_mb = run_with_peak_memory_mb(
        nearest.nearest_points, queries, points, 7
    )
    assert list(zip(distances[:7], point_ids[:7])) == brute_force.nearest(
        queries[0], points, range(8000), 7
    )
    assert peak_mb < 60


def test_distance_bounds_use_bounded_memory_with_many_blocks():
    queries = normal(10_000, 15)
    pivots = Pivots(queries[:128])
    radii = np.ones(128)
    bounds, peak_mb = run_with_peak_memory_mb(pivots.gaps, queries, radii)
    assert np.allclose(
        bounds[::999],
        np.vstack([pivots.gaps(query[None], radii) for query in queries[::999]]),
    )
    assert peak_mb < 1.5 * bounds.nbytes / 1e6


def test_search_memory_is_bounded_with_many_queries_and_large_k():
    vectors = normal(50_000, 4)
    result, peak_mb = run_with_peak_memory_mb(
        nearest.nearest_points, vectors, vectors, 16
    )
    for query_id in (0, 25_000, 49_999):
        query_slice = slice(16 * query_id, 16 * query_id + 16)
        assert list(
            zip(result[2][query_slice], result[1][query_slice])
        ) == brute_force.nearest(vectors[query_id], vectors, range(50_000), 16)
    assert peak_mb < 3 * sum(array.nbytes for array in result) / 1e6


def test_dropping_excess_duplicates_of_long_vectors_uses_bounded_memory():
    vectors = np.tile(normal(4000, 64), (5, 1))
    points = pa.table({"id": np.arange(20_000), "vector": list(vectors)})
    result, peak_mb = run_with_peak_memory_mb(nearest.without_surplus_copies, points, 3)
    assert result["id"].to_pylist() == list(range(12_000))
    assert peak_mb < 0.5 * vectors.nbytes / 1e6


def test_assigning_points_to_many_blocks_uses_bounded_memory():
    points = normal(16_384, 15)
    (cells, _), peak_mb = run_with_peak_memory_mb(Pivots(points[:128]).nearest, points)
    assert (
        cells[::50]
        == brute_force.pairwise_distances(points[::50], points[:128]).argmin(axis=1)
    ).all()
    assert peak_mb < 4
