"""Tests for nearest-neighbour search, radius search and KNN voting against brute-force references."""

from unittest import mock

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tests.support import collect_column, collinear_points, create_points_df, rows
from zonewright.functions import nearest
from zonewright.functions.nearest import nearest_points, search_block
from zonewright.operators import neighbours
from zonewright.operators.classification import knn_classify
from zonewright.operators.neighbours import NeighbourIndex, nearest_neighbours
from zonewright.operators.radius import count_labels_within


def generate_skewed_points(n_points, dimensions):
    """Return vectors and IDs, split equally among duplicates, lattice points with many ties, and Cauchy samples."""
    rng = np.random.default_rng(dimensions)
    shape = (n_points // 3, dimensions)
    vectors = np.r_[
        np.ones(shape), rng.integers(-4, 4, shape), rng.standard_cauchy(shape)
    ]
    return rng.permutation(vectors), rng.permutation(n_points) * 7 - 100


def collect_neighbour_pairs(df):
    return [
        [(match.distance, match.id) for match in matches]
        for matches in collect_column(df, "neighbours")
    ]


def test_query_with_unmatched_group_key_has_no_neighbours(spark):
    queries_df, points_df = (
        create_points_df(spark, collinear_points(1), group=[group]) for group in (1, 2)
    )
    assert collect_neighbour_pairs(
        nearest_neighbours(queries_df, points_df, 3, 2, ["group"])
    ) == [[]]


@pytest.mark.parametrize("dimensions", [15, 64])
def test_queries_probe_few_blocks_when_clusters_are_well_separated(
    spark, monkeypatch, dimensions
):
    monkeypatch.setattr(neighbours, "MAX_BLOCK_ROWS", 200)
    rng = np.random.default_rng(dimensions)
    vectors = np.repeat(rng.normal(0, 4, (30, dimensions)), 100, axis=0) + rng.normal(
        size=(3000, dimensions)
    )
    blocks = NeighbourIndex(create_points_df(spark, vectors), 7, dimensions).blocks
    bounds = np.sort(brute_force.pairwise_distances(vectors[::20], vectors))[:, 7]
    queries_df = blocks.at_root(
        create_points_df(spark, vectors[::20], bound=bounds, reach_left=np.ones(150))
    )
    assert blocks.points.select("block").distinct().count() >= 25
    assert blocks.descend(queries_df, ["id"], home_only=False).count() <= 3 * 150


@settings(max_examples=60, deadline=None, database=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 6),
    st.integers(1, 16),
    st.integers(-12, 12),
    st.booleans(),
)
def test_cell_search_is_exact_across_mixed_scales(
    seed, dimensions, k, exponent, bounded
):
    rng = np.random.default_rng(seed)
    centres = (
        rng.normal(size=(3, dimensions))[rng.integers(3, size=200)] * 10.0**exponent
    )
    queries = centres + rng.normal(size=centres.shape).round(rng.integers(3))
    points = queries[:120]
    bound = 1.0 if bounded else np.inf
    with mock.patch.object(nearest, "CELL_ROWS", 10):
        actual = list(zip(*nearest_points(queries, points, k, bound)))
    assert actual == [
        (query_id, point_id, distance)
        for query_id, query in enumerate(queries)
        for distance, point_id in brute_force.nearest(query, points, range(120), k)
        if distance <= bound
    ]


@settings(max_examples=150, deadline=None, database=None)
@given(
    st.integers(0, 10**6),
    st.integers(1, 300),
    st.integers(1, 20),
    st.integers(1, 16),
    st.integers(-12, 12),
)
def test_block_search_is_exact_across_mixed_scales(
    seed, n_points, dimensions, k, exponent
):
    rng = np.random.default_rng(seed)
    centres = (
        rng.normal(size=(3, dimensions))[rng.integers(3, size=n_points + 9)]
        * 10.0**exponent
    )
    vectors = centres + rng.normal(size=centres.shape).round(rng.integers(3))
    ids = rng.permutation(n_points)
    queries = vectors[:12]
    points = vectors[9:]
    query_table = pa.table(
        {"vector": list(queries), "bound": np.full(len(queries), np.inf)}
    )
    result_type = pa.list_(pa.struct([("distance", pa.float64()), ("id", pa.int64())]))
    result = search_block(
        k,
        False,
        ["bound"],
        result_type,
        query_table,
        pa.table({"id": ids, "vector": list(points)}),
    )
    assert [
        [tuple(match.values()) for match in row]
        for row in result["neighbours"].to_pylist()
    ] == [brute_force.nearest(query, points, ids, k) for query in queries]


@pytest.mark.parametrize("block_rows", [400, 10_000], ids=["many blocks", "one block"])
def test_approximate_search_is_inexact_but_meets_target_recall(
    spark, monkeypatch, block_rows
):
    monkeypatch.setattr(neighbours, "MAX_BLOCK_ROWS", block_rows)
    monkeypatch.setattr(nearest, "CELL_ROWS", 40)
    vectors = np.random.default_rng(1).normal(size=(1000, 6))
    points_df = create_points_df(spark, vectors)
    actual = np.array(
        collect_neighbour_pairs(
            NeighbourIndex(points_df, 7, 6).approximate_search(
                points_df, 0.95, others_only=True
            )
        )
    )
    kth_distances = np.sort(brute_force.pairwise_distances(vectors, vectors))[:, 7:8]
    assert 0.95 <= (actual[:, :, 0] <= kth_distances).mean() < 1


def test_labels_are_counted_across_grid_cell_boundaries(spark):
    points_df = create_points_df(
        spark, [(-1, -1), (1, 1), (1, 1), (9, 9)], label=["a", "b", "b", "a"]
    )
    assert rows(count_labels_within(points_df, 3), "x", "label", "n_within") == [
        (-1, "a", 1),
        (-1, "b", 2),
        (1, "a", 1),
        (1, "b", 2),
        (9, "a", 1),
    ]


@pytest.mark.parametrize(
    ("positions", "labels", "k", "expected"),
    [
        pytest.param((1, 3, 4), "ABB", 3, ("A", 12 / 19), id="weight beats number"),
        pytest.param(
            (0, 0.1, 0.2), "BAA", 3, ("B", 1), id="distance 0 silences the rest"
        ),
        pytest.param(
            (0, 0, 0, 1), "BBAA", 4, ("B", 2 / 3), id="voters at 0 count equally"
        ),
        pytest.param(
            (-1, 1), "BA", 2, ("A", 0.5), id="tied votes go to the smaller label"
        ),
        pytest.param(
            (-1, 1), "BA", 1, ("B", 1), id="tied distances go to the smaller id"
        ),
        pytest.param((1, 2, 3), ["A", "A", None], 3, (None, None), id="too few voters"),
    ],
)
def test_knn_distance_weighted_voting(spark, positions, labels, k, expected):
    training_df = create_points_df(
        spark, collinear_points(*positions), label=list(labels)
    )
    predictions_df = knn_classify(
        create_points_df(spark, collinear_points(0)), training_df, k, 2
    )
    assert rows(predictions_df, "predicted", "vote_share") == [pytest.approx(expected)]
