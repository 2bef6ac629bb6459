"""Tests for DBSCAN, connected components, cluster labels and silhouettes against brute-force references."""

import numpy as np
import pyarrow as pa
import pytest
from tests.support import collect_column, collinear_points, create_points_df, rows
from zonewright.operators.components import connected_components
from zonewright.operators.dbscan import dbscan
from zonewright.operators.districts import (
    label_clusters_by_majority,
    assign_to_clusters,
)


def generate_mixed_density_points(rng):
    """Generate points for eps=1: blobs of varying density, duplicates, parallel strips about eps apart, and noise."""
    parts = [rng.uniform(-9, 9, (60, 2))]
    for stddev in (0, 0.03, 0.2, 0.2, 0.5, 1):
        parts.append(
            rng.uniform(-7, 7, 2) + rng.normal(0, stddev, (rng.integers(3, 70), 2))
        )
    angle = rng.uniform(0, np.pi)
    origin = rng.uniform(-7, 7, 2)
    direction, normal = np.array(
        [[np.cos(angle), np.sin(angle)], [-np.sin(angle), np.cos(angle)]]
    )
    for offset in (0, 1.03):
        parts.append(
            origin
            + rng.uniform(0, 2, (90, 1)) * direction
            + rng.normal(offset, 0.008, (90, 1)) * normal
        )
    return np.concatenate(parts)


def test_eps_is_inclusive_and_point_counts_as_its_own_neighbour(spark):
    clustered_df = dbscan(create_points_df(spark, collinear_points(0, 1, 2, 5)), 1, 3)
    assert collect_column(clustered_df, "point_kind") == [
        "border",
        "core",
        "border",
        "noise",
    ]


def test_border_point_is_assigned_to_lowest_cluster_id_not_nearest(spark):
    points_df = create_points_df(
        spark, collinear_points(1.75, 2.75, 3, 3.25, 3.5, 0, 0.25, 0.5, 1, 10)
    )
    assert collect_column(dbscan(points_df, 1, 4), "dbscan_cluster") == [
        0,
        0,
        0,
        0,
        0,
        1,
        1,
        1,
        1,
        -1,
    ]


def test_components_are_numbered_by_min_node_id_in_large_and_small_graphs(
    spark, large_graphs
):
    rng = np.random.default_rng(0)
    chains = sorted(np.split(rng.permutation(400), [250, 390, 399]), key=min)
    edges = [
        (0, int(a), int(b))
        for chain in chains
        for a, b in zip(chain, [chain[0], *chain])
    ]
    edges_df = spark.createDataFrame(
        [*edges, (1, 9, 4), (1, 2, 2)], "graph int, a long, b long"
    )
    expected = [(0, node, i) for i, chain in enumerate(chains) for node in chain] + [
        (1, 2, 0),
        (1, 4, 1),
        (1, 9, 1),
    ]
    assert sorted(rows(connected_components(edges_df, ["graph"]))) == sorted(expected)


def test_clusters_get_majority_label_with_ties_broken_by_smallest_label(spark):
    members = [
        *((0, label) for label in ["R", "R", "C", "C", "I", None, None, None]),
        (1, None),
        (-1, "R"),
    ]
    labels_df = label_clusters_by_majority(
        spark.createDataFrame(members, "dbscan_cluster long, zone string"), "zone"
    )
    assert rows(labels_df) == [
        (-1, "Unclassified", 1, 0, None),
        (0, "C", 8, 5, 0.4),
        (1, "Zone_1", 1, 0, None),
    ]


def test_new_points_are_assigned_using_only_core_points(spark):
    clustered_df = dbscan(
        create_points_df(spark, collinear_points(0, 1, 2, 9, 9, 9, 7.5, 7.5, 7.5)), 1, 3
    )
    assigned_df = assign_to_clusters(
        create_points_df(spark, collinear_points(2, 2.5, 8, 7)), clustered_df, 1
    )
    assert collect_column(assigned_df, "dbscan_cluster") == [0, -1, 1, 2]
