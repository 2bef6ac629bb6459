"""Exact 2D DBSCAN, without materializing neighbour pairs.

1. Assign points to grid cells small enough that any two points in a cell are neighbours (Gan and Tao,
   SIGMOD 2015). Replace each crowded cell with a few representative points; see `crowded_cells`.
2. Group cells into tiles. Cluster each tile, with a halo of neighbouring cells, in one task to produce cluster
   fragments. Both the cells per tile and the rows per cell are bounded.
3. Merge fragments that share a core point in a halo using connected components, and number the clusters.

With `by`, a dataset of at most `MAX_UNTILED_ROWS` points is a single tile, needing only one shuffle and step 2.
"""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from zonewright.functions import tiles
from zonewright.functions.expressions import with_sql_columns, quoted, summarize
from zonewright.operators.components import connected_components
from zonewright.operators.crowded_cells import (
    CELL_KEYS,
    DBSCAN_PARAM_COLUMNS,
    find_dense_cells,
    select_representative_points,
)
from zonewright.operators.skew import (
    Lookup,
    apply_to_groups,
    find_large_groups,
    repartition_and_group,
)
from zonewright.schema import NOISE
from zonewright.scratch import checkpoint

MAX_UNTILED_ROWS = 16_384
TILE_SIDE_CELLS = 32


def dbscan(
    points: DataFrame, eps: float | str, min_samples: int | str, by: Sequence[str] = ()
) -> DataFrame:
    """Cluster points with DBSCAN, adding `dbscan_cluster` and `point_kind`.

    A point with at least `min_samples` points within `eps`, itself included, is 'core'. Core points connected
    through neighbouring core points form a cluster, and a dataset's clusters are numbered from 0 by their smallest
    core id. Any other point with a core neighbour is 'border' and takes the smallest cluster number among those
    neighbours. The rest are 'noise', numbered -1. The result is independent of row order and partitioning.

    Args:
        points: Rows with `by`, a bigint `id` that is unique in its dataset, and a `vector` whose first two elements
            are the coordinates. They are read several times, so they should be cheap to recompute.
        eps: The neighbourhood radius, or a column that holds each dataset's radius.
        min_samples: The core point threshold, or a column that holds each dataset's threshold.
        by: The grouping columns that identify a dataset.
    """
    gridded = with_sql_columns(
        points.withColumns(
            {
                "_eps": _to_column(eps).cast("double"),
                "_min_samples": _to_column(min_samples),
            }
        ),
        _cell_x=f"floor(vector[0] / (_eps * {tiles.CELL_SIDE}D))",
        _cell_y=f"floor(vector[1] / (_eps * {tiles.CELL_SIDE}D))",
        _stand_in="false",
    )
    if by:
        large_groups = find_large_groups(points, by, MAX_UNTILED_ROWS)
        n_rows = large_groups.figures["all_rows"]
        clustered_dfs = [
            _cluster_untiled(
                large_groups.join(gridded, "anti"), points.schema, by, n_rows
            )
        ]
        clustered_dfs += (
            _cluster_in_tiles(large_groups.join(gridded, "semi"), by, n_rows)
            if large_groups.rows
            else []
        )
    else:
        clustered_dfs = _cluster_in_tiles(gridded, by, points.count())

    output_exprs = (
        *map(quoted, points.columns),
        f"coalesce(_number, {NOISE}) AS dbscan_cluster",
        "CASE WHEN _core THEN 'core' WHEN _number IS NULL THEN 'noise' ELSE 'border' END AS point_kind",
    )
    return reduce(
        DataFrame.unionByName, (df.selectExpr(*output_exprs) for df in clustered_dfs)
    )


def _to_column(value: float | str) -> Column:
    return col(value) if isinstance(value, str) else lit(value)


def _cluster_untiled(
    gridded: DataFrame, point_schema: StructType, by: Sequence[str], n_rows: int
) -> DataFrame:
    """Cluster small datasets, returning the `point_schema` columns plus `_core` and the cluster `_number`."""
    cluster_group = partial(tiles.cluster_whole, point_schema.names)
    groups = repartition_and_group(gridded, by, n_rows)
    return checkpoint(
        apply_to_groups(
            groups,
            cluster_group,
            StructType([*point_schema, *tiles.UNTILED_RESULT_FIELDS]),
        )
    )


def _cluster_in_tiles(
    gridded: DataFrame, by: Sequence[str], n_rows: int
) -> list[DataFrame]:
    """Add `_core` and the cluster `_number`. Return one DataFrame for regular cells and one for any crowded cells."""
    crowded_cells = find_dense_cells(gridded, by)
    points = crowded_cells.join(gridded, "anti")
    if crowded_cells.rows:
        points = points.unionByName(
            select_representative_points(gridded, crowded_cells, by),
            allowMissingColumns=True,
        )

    tiled = _assign_tiles(points)
    point_schema = tiled.drop(*DBSCAN_PARAM_COLUMNS, "_tile_x", "_tile_y").schema
    groups = repartition_and_group(tiled, [*by, "_tile_x", "_tile_y"], n_rows)
    tile_results = apply_to_groups(
        groups,
        partial(tiles.cluster_tile, point_schema.names),
        StructType([*point_schema, *tiles.TILE_RESULT_FIELDS]),
    )
    tile_results = with_sql_columns(
        tile_results,
        _shared=f"_anchor AND _inset BETWEEN -{tiles.NEIGHBOUR_RADIUS_CELLS} AND {tiles.NEIGHBOUR_RADIUS_CELLS - 1}",
    )
    tile_results = checkpoint(tile_results.filter("_inset >= 0 OR _shared"))

    clustered = _assign_cluster_numbers(tile_results, by).join(
        tile_results.filter("_inset >= 0"), "left"
    )
    if not crowded_cells.rows:
        return [clustered]
    cell_clusters = Lookup(
        clustered.filter("_stand_in AND _anchor").select(
            *by, *CELL_KEYS, "_core", "_number"
        ),
        [*by, *CELL_KEYS],
    )
    return [clustered.filter("NOT _stand_in"), cell_clusters.join(gridded)]


def _assign_tiles(points: DataFrame) -> DataFrame:
    """Replicate points to their tiles. `_inset` is the distance in cells to the tile edge, negative in the halo."""
    insets = []
    for cell, tile in zip(CELL_KEYS, ("_tile_x", "_tile_y")):
        first, last = (
            f"floor(({cell} {sign} {tiles.HALO_CELLS}) / {TILE_SIDE_CELLS})"
            for sign in "-+"
        )
        points = with_sql_columns(
            points, **{tile: f"explode(sequence({first}, {last}))"}
        )
        insets += [
            f"{cell} - {tile} * {TILE_SIDE_CELLS}",
            f"({tile} + 1) * {TILE_SIDE_CELLS} - 1 - {cell}",
        ]
    return with_sql_columns(points, _inset=f"least({', '.join(insets)})")


def _assign_cluster_numbers(tile_results: DataFrame, by: Sequence[str]) -> Lookup:
    """Build a lookup from each set of `_fragments` to its cluster `_number`."""
    # A fragment's id is its smallest core point id, so the smallest fragment determines the cluster number.
    memberships = tile_results.selectExpr(
        *by,
        "_fragments",
        "explode(_fragments) AS node",
        "IF(_shared, id, NULL) AS shared",
    )
    fragment_nodes = checkpoint(memberships.drop("shared").distinct())
    # A point is shared by at most four tiles. Linking their fragments directly keeps the points out of the graph.
    shared_points = summarize(
        memberships.filter("shared IS NOT NULL"),
        [*by, "shared"],
        nodes="collect_set(node)",
    )
    edges = shared_points.selectExpr(
        *by, "explode(nodes) AS a", "array_min(nodes) AS b"
    )
    edges = checkpoint(
        edges.union(fragment_nodes.selectExpr(*by, "node AS a", "node AS b")).distinct()
    )
    components = fragment_nodes.join(connected_components(edges, by), [*by, "node"])
    return Lookup(
        summarize(components, [*by, "_fragments"], _number="min(component)"),
        [*by, "_fragments"],
    )
