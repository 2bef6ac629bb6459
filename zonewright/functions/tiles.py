"""Executor-side step of DBSCAN: cluster the points of one size-bounded tile."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql.types import ArrayType, BooleanType, LongType, StructField

from zonewright.functions.arrays import (
    CHUNK_DISTANCES,
    expand_ranges,
    to_list_array,
    union_sets,
)

# Cell side length in units of eps. Just under 1/sqrt(2), so that the cell diagonal is within eps.
CELL_SIDE = 0.7
# A point's neighbours are at most this many cells away, and their own neighbours are within the halo.
NEIGHBOUR_RADIUS_CELLS = 2
HALO_CELLS = 3
# Dense cells are first compared using only this many points each, which finds nearly all connections.
FAST_PATH_POINTS = 4

UNTILED_RESULT_FIELDS = (
    StructField("_core", BooleanType()),
    StructField("_number", LongType()),
)
TILE_RESULT_FIELDS = (
    StructField("_core", BooleanType()),
    StructField("_anchor", BooleanType()),
    StructField("_fragments", ArrayType(LongType())),
)

_NO_ID = np.iinfo(np.int64).max


def cluster_whole(keep: list[str], points: pa.Table) -> pa.Table:
    """Cluster a single-tile dataset, whose fragments (tile-local clusters) are the final clusters.

    Returns the `keep` columns, `_core`, and the cluster `_number`, which is null for noise.
    """
    grid = _Grid(points)
    point_idx, fragment_ids = grid.fragments()
    labels = np.full(len(points), _NO_ID)
    np.minimum.at(labels, point_idx, np.unique(fragment_ids, return_inverse=True)[1])
    return _append_columns(
        grid.points.select(keep),
        UNTILED_RESULT_FIELDS,
        grid.core,
        pa.array(labels, mask=labels == _NO_ID),
    )


def cluster_tile(keep: list[str], points: pa.Table) -> pa.Table:
    """Cluster one tile of a dataset, including its halo.

    Returns the `keep` columns, `_core`, and the `_fragments` with a core point within eps. Every tile containing
    a cell marks the same core points as `_anchor`: the first if the cell is dense, otherwise all of them.
    """
    grid = _Grid(points)
    is_anchor = grid.core & ~grid.dense[grid.cell_of]
    is_anchor[grid.starts[grid.dense]] = True
    return _append_columns(
        grid.points.select(keep),
        TILE_RESULT_FIELDS,
        grid.core,
        is_anchor,
        to_list_array(*grid.fragments(), len(points)),
    )


def _append_columns(
    table: pa.Table, fields: tuple[StructField, ...], *columns: np.ndarray | pa.Array
) -> pa.Table:
    return pa.table(
        [*table.columns, *columns],
        [*table.column_names, *(field.name for field in fields)],
    )


class _Grid:
    """Grid index of points sorted by non-empty cell, with masks for `dense` cells and `core` points."""

    def __init__(self, points: pa.Table) -> None:
        column, row = (
            _compress_cell_coordinates(points[name].to_numpy())
            for name in ("_cell_x", "_cell_y")
        )
        stride = row.max() + 2 * NEIGHBOUR_RADIUS_CELLS + 1
        cell_keys, cell_of, self.sizes = np.unique(
            column * stride + row, return_inverse=True, return_counts=True
        )
        order = np.lexsort((points["id"].to_numpy(), cell_of))
        self.points, self.cell_of, self.starts = (
            points.take(order),
            cell_of[order],
            np.cumsum(self.sizes) - self.sizes,
        )
        self.x, self.y = (
            pc.list_element(self.points["vector"], axis).to_numpy() for axis in (0, 1)
        )
        self.squared_radius = np.square(points["_eps"][0].as_py())
        self.here, self.there = _neighbour_cell_pairs(cell_keys, stride)

        # Every point in a dense cell is a core point, so only the remaining points need a neighbour count.
        min_samples = points["_min_samples"][0].as_py()
        self.dense = (self.sizes >= min_samples) | self.points["_stand_in"].to_numpy()[
            self.starts
        ]
        point_idx, cell_idx, n_neighbours = self._contacts(~self.dense[self.here])
        self.core = self.dense[self.cell_of] | (
            np.bincount(point_idx, n_neighbours, len(points)) >= min_samples
        )
        self.dense_contacts = (
            point_idx[self.dense[cell_idx]],
            cell_idx[self.dense[cell_idx]],
        )

    def fragments(self) -> tuple[np.ndarray, np.ndarray]:
        """Return (point index, fragment id) pairs where the fragment has a core point within eps of the point.

        A fragment's id is the smallest id among its core points.
        """
        src = self.here
        dst = self.there
        dense = self.dense
        core = self.core
        cell_of = self.cell_of
        has_core = np.bincount(cell_of, core) > 0
        sparse_contacts = self._contacts(
            ~dense[src] & ~dense[dst] & has_core[dst], counted=core
        )
        point_idx, cell_idx = map(
            np.concatenate, zip(self.dense_contacts, sparse_contacts)
        )

        # Core points in a cell are mutual neighbours, so connected components are computed over cells.
        roots = union_sets(
            np.arange(len(dense)),
            cell_of[point_idx[core[point_idx]]],
            cell_idx[core[point_idx]],
        )
        for limit in (FAST_PATH_POINTS, None):
            disjoint = (
                dense[src] & dense[dst] & (src < dst) & (roots[src] != roots[dst])
            )
            dense_point_idx, dense_cell_idx, _ = self._contacts(disjoint, limit=limit)
            roots = union_sets(roots, cell_of[dense_point_idx], dense_cell_idx)
        fragment_ids = np.full(len(roots), _NO_ID)
        np.minimum.at(
            fragment_ids, roots[cell_of[core]], self.points["id"].to_numpy()[core]
        )

        is_border = ~core[point_idx]
        point_idx = np.r_[np.flatnonzero(core), point_idx[is_border]]
        cell_idx = np.r_[cell_of[core], cell_idx[is_border]]
        point_idx, root_idx = np.divmod(
            np.unique(point_idx * len(roots) + roots[cell_idx]), len(roots)
        )
        return point_idx, fragment_ids[root_idx]

    def _contacts(
        self,
        pair_mask: np.ndarray,
        counted: np.ndarray | None = None,
        limit: int | None = None,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Count each source point's neighbours in the destination cell, for the cell pairs in `pair_mask`.

        Returns point indices, destination cell indices and counts, omitting zero counts. Only points in the
        `counted` mask count as neighbours, and only the first `limit` points of each cell are compared.
        """
        sizes = self.sizes if limit is None else np.minimum(self.sizes, limit)
        pair_idx, point_idx = expand_ranges(
            self.starts[self.here[pair_mask]], sizes[self.here[pair_mask]]
        )
        cell_idx = self.there[pair_mask][pair_idx]
        n_neighbours = np.zeros(len(point_idx), np.int64)
        chunk_size = max(1, CHUNK_DISTANCES // sizes[cell_idx].max(initial=1))
        for start in range(0, len(point_idx), chunk_size):
            points = point_idx[start : start + chunk_size]
            cells = cell_idx[start : start + chunk_size]
            entry_idx, dst_idx = expand_ranges(self.starts[cells], sizes[cells])
            squared_dist = (self.x[points][entry_idx] - self.x[dst_idx]) ** 2 + (
                self.y[points][entry_idx] - self.y[dst_idx]
            ) ** 2
            is_neighbour = squared_dist <= self.squared_radius
            if counted is not None:
                is_neighbour &= counted[dst_idx]
            n_neighbours[start : start + chunk_size] = np.bincount(
                entry_idx[is_neighbour], minlength=len(points)
            )
        return (
            point_idx[n_neighbours > 0],
            cell_idx[n_neighbours > 0],
            n_neighbours[n_neighbours > 0],
        )


def _compress_cell_coordinates(coordinates: np.ndarray) -> np.ndarray:
    """Renumber cells along one axis from 0, shrinking gaps that exceed the neighbour radius."""
    distinct, inverse = np.unique(coordinates, return_inverse=True)
    return np.cumsum(
        np.minimum(np.diff(distinct, prepend=distinct[0]), NEIGHBOUR_RADIUS_CELLS + 1)
    )[inverse]


def _neighbour_cell_pairs(
    cell_keys: np.ndarray, stride: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (source, destination) cell pairs that can contain neighbours, including self-pairs."""
    offsets = np.arange(-NEIGHBOUR_RADIUS_CELLS, NEIGHBOUR_RADIUS_CELLS + 1)
    centre_keys = (cell_keys[:, None] + offsets * stride).ravel()
    starts = np.searchsorted(cell_keys, centre_keys - NEIGHBOUR_RADIUS_CELLS)
    range_idx, dst = expand_ranges(
        starts,
        np.searchsorted(cell_keys, centre_keys + NEIGHBOUR_RADIUS_CELLS + 1) - starts,
    )
    return range_idx // len(offsets), dst
