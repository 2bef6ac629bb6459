"""Tests that routing queries to blocks uses one Python process and bounded memory, regardless of tree depth."""

import numpy as np
import pyarrow as pa

from tests import brute_force
from tests.support import collect_column, create_points_df
from zonewright.operators import neighbours, pivot_blocks, skew
from zonewright.operators.neighbours import NeighbourIndex


def test_queries_are_replicated_in_bounded_batches():
    vectors = list(np.random.default_rng(0).normal(size=(1000, 3)))
    queries = pa.table(
        {
            "block": [""] * 1000,
            "vector": vectors,
            "bound": [np.inf] * 1000,
            "reach_left": [1.0] * 1000,
        }
    )
    partitions = pa.table(
        {
            "part": list(map(str, range(50))),
            "pivot": vectors[:50],
            "radius": np.ones(50),
        }
    )
    batch_sizes = [
        batch.num_rows for batch in pivot_blocks._step_down(False, queries, partitions)
    ]
    assert (
        sum(batch_sizes) == 50_000
        and max(batch_sizes) <= pivot_blocks.ROUTING_BATCH_ROWS
    )


def test_salt_bucket_sizing_routes_only_a_sample_of_queries(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "MAX_BLOCK_ROWS", 800)
    monkeypatch.setattr(skew, "COUNTED_PER_SLICE", 20)
    points_df = create_points_df(spark, np.random.default_rng(0).normal(size=(1000, 3)))
    routed_count = spark.sparkContext.accumulator(0)
    original_step = pivot_blocks._step_down

    def counting_step(home_only, queries, partitions):
        routed_count.add(len(queries))
        return original_step(home_only, queries, partitions)

    monkeypatch.setattr(pivot_blocks, "_step_down", counting_step)
    assert len(NeighbourIndex(points_df, 3, 3).search(points_df).collect()) == 1000
    assert 2000 <= routed_count.value < 2400


def test_approximate_index_scales_block_size_with_input_and_preserves_recall(
    spark, monkeypatch
):
    monkeypatch.setattr(neighbours, "MAX_BLOCK_ROWS", 20)
    vectors = np.random.default_rng(0).normal(size=(1920, 6))
    points_df = create_points_df(spark, vectors)
    index = NeighbourIndex(points_df, 3, 6, approximate=True)
    assert (
        index.blocks.block_rows == 60
        and index.blocks.points.select("block").distinct().count() <= 70
    )
    actual = collect_column(
        index.approximate_search(points_df.filter("id < 200"), 0.95, others_only=True),
        "neighbours",
    )
    kth_distances = np.sort(brute_force.pairwise_distances(vectors[:200], vectors))[
        :, 3:4
    ]
    assert (np.array(actual)[:, :, 0] <= kth_distances).mean() >= 0.95
