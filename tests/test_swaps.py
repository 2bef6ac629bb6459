"""Tests for neighbour search after swapping one feature, on datasets that span multiple blocks."""

import numpy as np

from tests import brute_force
from tests.support import create_points_df, rows
from zonewright.functions.expressions import with_sql_columns
from zonewright.operators import neighbours
from zonewright.operators.neighbours import NeighbourIndex


def test_swapped_vector_far_from_original_probes_few_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_BLOCK_ROWS", 100)
    vectors = np.random.default_rng(0).uniform(-1, 1, (1000, 2)) * (100, 1)
    points_df = create_points_df(spark, vectors)
    index = NeighbourIndex(points_df, 3, 2)
    probes = []
    descend = index.blocks.descend_swaps
    monkeypatch.setattr(
        index.blocks,
        "descend_swaps",
        lambda *args: probes.append(descend(*args)) or probes[-1],
    )
    actual = index.search_swaps(
        with_sql_columns(
            points_df.filter("id < 100"), partner="array(-vector[0], vector[1])"
        )
    ).collect()
    assert {row.id: list(map(tuple, row.neighbours)) for row in actual} == {
        i: brute_force.nearest(vector * (-1, 1), vectors, range(1000), 3)
        for i, vector in enumerate(vectors[:100])
    }
    assert probes[0].count() <= 2 * 100
