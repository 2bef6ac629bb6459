"""Representative points for crowded DBSCAN cells, which hold too many points for one task.

All points in such a cell are core points of the same cluster. The rest of the dataset depends on only three
properties of the cell, and the representatives are a subset of its points that preserves all three exactly:

- its smallest id, which can determine the cluster number;
- whether it has a neighbour in each nearby dense cell;
- how many neighbours, up to `min_samples`, it contributes to each point of a nearby sparse cell.

The cells' extreme points nearly always establish the second. An exact neighbour search resolves the rest.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from zonewright.functions.expressions import array_of, with_sql_columns, summarize
from zonewright.functions.tiles import NEIGHBOUR_RADIUS_CELLS
from zonewright.operators.neighbours import NeighbourIndex
from zonewright.operators.ranking import first_rows
from zonewright.operators.skew import Lookup
from zonewright.scratch import checkpoint

CELL_ROWS = 512

CELL_KEYS = ("_cell_x", "_cell_y")
DBSCAN_PARAM_COLUMNS = ("_eps", "_min_samples")
# A cell's landmarks are the points that minimize each of these expressions.
LANDMARK_SORT_EXPRS = ("id", "x", "-x", "y", "-y", "x + y", "-x - y", "x - y", "y - x")


def find_dense_cells(gridded: DataFrame, by: Sequence[str]) -> Lookup:
    """Find the cells with more than `CELL_ROWS` points, and enough points for all of them to be core."""
    cells = summarize(
        gridded,
        [*by, *CELL_KEYS],
        crowded=f"count(*) > greatest({CELL_ROWS}, max(_min_samples))",
    )
    return Lookup(cells.filter("crowded").drop("crowded"), [*by, *CELL_KEYS])


def select_representative_points(
    gridded: DataFrame, crowded_cells: Lookup, by: Sequence[str]
) -> DataFrame:
    """Return the crowded cells' representatives, with `by`, DBSCAN parameters, cell keys, `id` and a 2D `vector`."""
    cell_columns = [*by, *DBSCAN_PARAM_COLUMNS, *CELL_KEYS]
    nearby_cells = Lookup(
        _explode_neighbour_cells(crowded_cells.table)
        .select(*by, *CELL_KEYS)
        .distinct(),
        [*by, *CELL_KEYS],
    )
    points = nearby_cells.join(gridded, "semi").selectExpr(
        *cell_columns, "id", "vector[0] AS x", "vector[1] AS y"
    )
    landmarks = array_of(
        f"min_by(struct(id, x, y), struct({sort_expr}, id))"
        for sort_expr in LANDMARK_SORT_EXPRS
    )
    cell_stats = checkpoint(
        summarize(
            points, cell_columns, dense="count(*) >= _min_samples", landmarks=landmarks
        )
    )

    crowded_stats = crowded_cells.join(cell_stats, "semi")
    representatives = crowded_stats.selectExpr(*cell_columns, "inline(landmarks)")
    unresolved_pairs = _find_unresolved_cell_pairs(crowded_stats, cell_stats, by)
    if unresolved_pairs.rows:
        representatives = representatives.unionByName(
            _find_witness_points(
                with_sql_columns(points, vector="array(x, y)"), unresolved_pairs, by
            )
        )
    return representatives.distinct().selectExpr(
        *cell_columns, "id", "array(x, y) AS vector", "true AS _stand_in"
    )


def _explode_neighbour_cells(cells: DataFrame) -> DataFrame:
    """Emit one row per cell within the neighbour radius, keeping the source cell as `crowd_x` and `crowd_y`."""
    cells = with_sql_columns(cells, crowd_x="_cell_x", crowd_y="_cell_y")
    for axis in CELL_KEYS:
        cells = with_sql_columns(
            cells,
            **{
                axis: f"explode(sequence({axis} - {NEIGHBOUR_RADIUS_CELLS}, {axis} + {NEIGHBOUR_RADIUS_CELLS}))"
            },
        )
    return cells


def _find_unresolved_cell_pairs(
    crowded_stats: DataFrame, cell_stats: DataFrame, by: Sequence[str]
) -> Lookup:
    """Pair each cell with the crowded cells that may be within `_eps`, excluding pairs resolved by landmarks."""
    nearby_cells = _explode_neighbour_cells(
        crowded_stats.selectExpr(*by, *CELL_KEYS, "landmarks AS crowd")
    )
    squared_gaps = (
        f"""pow(greatest(0D, array_min(crowd.{axis}) - array_max(landmarks.{axis}),
                             array_min(landmarks.{axis}) - array_max(crowd.{axis})), 2)"""
        for axis in "xy"
    )
    is_connected = "exists(crowd, p -> exists(landmarks, q -> pow(p.x - q.x, 2) + pow(p.y - q.y, 2) <= pow(_eps, 2)))"
    pairs = nearby_cells.join(cell_stats, [*by, *CELL_KEYS]).filter(
        f"{' + '.join(squared_gaps)} <= pow(_eps, 2) AND NOT (dense AND {is_connected})"
    )
    pairs = pairs.selectExpr(
        *by,
        *CELL_KEYS,
        "crowd_x",
        "crowd_y",
        "dense",
        "IF(dense, 1, _min_samples) AS needed",
    )
    return Lookup(pairs, [*by, *CELL_KEYS], most_needed="max(needed)")


def _find_witness_points(
    points: DataFrame, unresolved_pairs: Lookup, by: Sequence[str]
) -> DataFrame:
    """Run an exact neighbour search for the crowded-cell points that resolve the remaining pairs."""
    crowded_keys = [*by, "crowd_x", "crowd_y"]
    unresolved_cells = Lookup(
        unresolved_pairs.table.select(*crowded_keys).distinct(), crowded_keys
    )
    candidates = points.selectExpr(
        *by, "_cell_x AS crowd_x", "_cell_y AS crowd_y", "id", "x", "y", "vector"
    )
    candidates = checkpoint(unresolved_cells.join(candidates, "semi"))
    index = NeighbourIndex(
        candidates, unresolved_pairs.figures["most_needed"], 2, crowded_keys
    )
    matches = index.search(
        checkpoint(unresolved_pairs.join(points).drop("x", "y")), within="_eps"
    )

    # One point pair connects two dense cells. If both are crowded, each queries the other and selects the same pair.
    matches = with_sql_columns(
        matches.filter("size(neighbours) > 0"),
        asker="IF(dense, NULL, id)",
        pair="struct(neighbours[0].distance, least(id, neighbours[0].id), greatest(id, neighbours[0].id))",
    )
    best_matches = first_rows(
        matches, [*crowded_keys, *CELL_KEYS, "asker"], ["pair"], 1
    )
    cell_key_exprs = ("crowd_x AS _cell_x", "crowd_y AS _cell_y")
    return best_matches.selectExpr(
        *by,
        *DBSCAN_PARAM_COLUMNS,
        *cell_key_exprs,
        "inline(slice(neighbours, 1, needed))",
    ).drop("distance")
