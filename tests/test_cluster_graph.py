"""Tests that the graph merging clusters across tiles stays small and is contracted without the driver."""

import numpy as np

from tests.support import collect_column, create_points_df, rows
from zonewright.operators import components, dbscan
from zonewright.operators.skew import Lookup


def test_merge_graph_contains_only_cluster_fragments(spark, monkeypatch):
    nodes = set()

    def spy_connected_components(edges, by):
        nodes.update(*rows(edges, "a", "b"))
        return components.connected_components(edges, by)

    monkeypatch.setattr(dbscan, "connected_components", spy_connected_components)
    # A dense square around the corner where four tiles meet.
    points_df = create_points_df(spark, np.mgrid[-6:6:0.4, -6:6:0.4].reshape(2, -1).T)
    assert set(collect_column(dbscan.dbscan(points_df, 1.0, 3), "dbscan_cluster")) == {
        0
    }
    assert len(nodes) <= 4


def test_star_contraction_does_not_broadcast_node_tables(spark, monkeypatch):
    monkeypatch.setattr(components, "STEP_BROADCAST_BYTES", 0)
    monkeypatch.delattr(Lookup, "join")
    stars_df = components.contract_to_stars(
        spark.range(3).selectExpr("id AS a", "id + 1 AS b")
    )
    assert rows(stars_df, "node", "root") == [(node, 0) for node in range(4)]
