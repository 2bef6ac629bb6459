"""Fixed-radius joins and neighbour counts for 2D points. The radius is inclusive."""

from collections.abc import Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import LongType, StructField, StructType

from zonewright.functions.arrays import to_matrix, row_chunks, squared_distances
from zonewright.functions.expressions import with_sql_columns, quoted, summarize
from zonewright.operators.blocks import BoxBlocks, descend_to_child_blocks
from zonewright.operators.skew import Lookup, salt_large_groups, summarize_many_groups
from zonewright.scratch import checkpoint, measured_checkpoint
from zonewright.session import get_partition_count

# Widths of the grid cells used as join keys, as multiples of the radius.
JOIN_CELL_SCALE = 2
LABEL_CELL_SCALE = 256
JOIN_SLICE_ROWS = 1024
BLOCK_ROWS = 4096


def radius_join(
    left: DataFrame, right: DataFrame, radius: float, by: Sequence[str] = ()
) -> DataFrame:
    """Join left and right points in the same group whose `vector`s are at most `radius` apart.

    Points are joined on grid cell, and skewed cells are salted to spread them across tasks. Returns `by`,
    the two rows as the structs `a` and `b`, and their `distance`.
    """
    cell_size = JOIN_CELL_SCALE * radius
    cell_keys = [*by, "square_x", "square_y"]
    left_cells = explode_to_grid_cells(left, cell_size).selectExpr(
        *cell_keys, f"struct({', '.join(map(quoted, left.columns))}) AS a"
    )
    right_cells = explode_to_grid_cells(right, cell_size, radius)
    right_cells = right_cells.selectExpr(
        *cell_keys, f"struct({', '.join(map(quoted, right.columns))}) AS b"
    )
    left_cells, right_cells, join_keys = salt_large_groups(
        left_cells, right_cells, cell_keys, ["a"], JOIN_SLICE_ROWS
    )
    squared_distance = (
        "pow(a.vector[0] - b.vector[0], 2) + pow(a.vector[1] - b.vector[1], 2)"
    )
    left_cells, right_cells = (
        df.repartition(get_partition_count(left), *join_keys)
        for df in (left_cells, right_cells)
    )
    pairs = left_cells.join(right_cells, join_keys).filter(
        f"{squared_distance} <= {radius * radius}D"
    )
    return pairs.selectExpr(*by, "a", "b", f"sqrt({squared_distance}) AS distance")


def count_within(
    queries: DataFrame, points: DataFrame, radius: float, by: Sequence[str] = ()
) -> DataFrame:
    """Replace each query's `vector` with `n_within`, the exact number of points in its group within `radius`.

    No pairs are materialised. A block entirely within the radius contributes its total weight, and only
    blocks that straddle the boundary are scanned.

    Args:
        queries: Rows with `by`, `vector`, and columns that together uniquely identify each query.
        points: Rows with `by`, `id`, `vector`, and an optional `weight`, the number of points the row represents.
    """
    query_keys = [name for name in queries.columns if name != "vector"]
    points = points.selectExpr(
        *by, "id", "vector", "weight" if "weight" in points.columns else "1L AS weight"
    )
    blocks = BoxBlocks(points, by, BLOCK_ROWS)
    squared_radius = float(radius) * radius

    routed = blocks.at_root(queries)
    counts = [with_sql_columns(queries.select(*query_keys), n_within="0L")]
    for level in blocks.levels:
        candidates = checkpoint(
            blocks.with_parts(routed, level).filter(f"nearest <= {squared_radius}D")
        )
        counts.append(
            candidates.filter(f"farthest <= {squared_radius}D").selectExpr(
                *query_keys, "part_weight AS n_within"
            )
        )
        routed = descend_to_child_blocks(
            candidates.filter(f"farthest > {squared_radius}D")
        ).unionByName(level.boxes.join(routed, "anti"))

    schema = StructType(
        [
            *(queries.schema[name] for name in query_keys),
            StructField("n_within", LongType()),
        ]
    )
    leaf_counts = blocks.visit(
        routed, query_keys, partial(_count_block, squared_radius, query_keys), schema
    )
    if not blocks.levels:
        return leaf_counts
    counts = reduce(DataFrame.unionByName, counts, leaf_counts)
    return summarize_many_groups(
        counts, query_keys, queries.count(), n_within="sum(n_within)"
    )


def count_labels_within(points: DataFrame, radius: float) -> DataFrame:
    """Count points per `label` within `radius` of each distinct location, including points at the location itself.

    Returns the location as `x` and `y`, `label` and `n_within`, omitting zero counts.
    """
    cell_size = LABEL_CELL_SCALE * radius
    cell_keys = ["square_x", "square_y"]
    weighted_points = summarize(
        points, ["vector", "label"], id="min(id)", weight="count(*)"
    )
    weighted_points = checkpoint(explode_to_grid_cells(weighted_points, cell_size))
    cell_labels = Lookup(
        weighted_points.select(*cell_keys, "label").distinct(), cell_keys
    )
    locations = weighted_points.selectExpr(
        "vector[0] AS x", "vector[1] AS y"
    ).distinct()
    queries = cell_labels.join(
        explode_to_grid_cells(
            with_sql_columns(locations, vector="array(x, y)"), cell_size, radius
        )
    )
    queries, query_stats = measured_checkpoint(queries, n_rows="count(*)")
    counts = count_within(
        queries, weighted_points, radius, [*cell_keys, "label"]
    ).filter("n_within > 0")
    return summarize_many_groups(
        counts, ["x", "y", "label"], query_stats["n_rows"], n_within="sum(n_within)"
    )


def explode_to_grid_cells(
    points: DataFrame, cell_size: float, radius: float = 0
) -> DataFrame:
    """Return one row for each point and each grid cell that a circle of `radius` around it may intersect."""
    padded_radius = radius * (1 + 1e-9)
    for axis, name in enumerate(("square_x", "square_y")):
        first_cell, last_cell = (
            f"floor((vector[{axis}] + {offset}D) / {cell_size}D)"
            for offset in (-padded_radius, padded_radius)
        )
        points = with_sql_columns(
            points,
            **{
                name: (
                    f"explode(sequence({first_cell}, {last_cell}))"
                    if radius
                    else first_cell
                )
            },
        )
    return points


def _count_block(
    limit: float, keep: list[str], queries: pa.Table, points: pa.Table
) -> pa.Table:
    counts = np.zeros(len(queries), np.int64)
    if len(queries) and len(points):
        query_vectors = to_matrix(queries["vector"])
        point_vectors = to_matrix(points["vector"])
        weights = points["weight"].to_numpy()
        weighted_idx = np.flatnonzero(weights > 1)
        for chunk in row_chunks(len(query_vectors), len(point_vectors)):
            in_range = squared_distances(query_vectors[chunk], point_vectors) <= limit
            counts[chunk] = in_range.sum(axis=1, dtype=np.int32) + in_range[
                :, weighted_idx
            ] @ (weights[weighted_idx] - 1)
    return queries.select(keep).append_column("n_within", pa.array(counts))
