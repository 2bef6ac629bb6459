"""Executor-side step of the k-NN join: search one block of points for a batch of queries."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from zonewright.functions.arrays import (
    to_list_array,
    to_matrix,
    positions_in_runs,
    row_chunks,
)
from zonewright.functions.pivots import Pivots

# Number of scores held in memory at once.
CHUNK_SCORES = 1 << 20
# Target number of points per cell of a block, and the sample size per cell used to fit the pivots.
CELL_ROWS = 384
SAMPLE_PER_CELL = 24
# Neighbours requested per batch. Each cell may add candidates, which are buffered until all cells are searched.
NEIGHBOURS_PER_BATCH = 1 << 17


def search_block(
    k: int,
    others_only: bool,
    keep: list[str],
    found_type: pa.ListType,
    queries: pa.Table,
    points: pa.Table,
) -> pa.Table:
    """Return each query's `keep` columns, plus its `k` nearest points within its `bound` as `neighbours`.

    If a query's `reach_left` is below 1, only cells within that fraction of its bound are searched.
    """
    if not (len(queries) and len(points)):
        return queries.select(keep).append_column(
            "neighbours", pa.array([[]] * len(queries), found_type)
        )
    points = without_surplus_copies(points, k + 1)
    reach = (
        queries["reach_left"].to_numpy()
        if "reach_left" in queries.column_names
        else 1.0
    )
    query_idx, point_idx, distances = nearest_points(
        to_matrix(queries["vector"]),
        to_matrix(points["vector"]),
        k + others_only,
        queries["bound"].to_numpy(),
        reach,
    )
    if others_only:
        non_self_pairs = np.flatnonzero(
            queries["id"].to_numpy()[query_idx] != points["id"].to_numpy()[point_idx]
        )
        top_k = _first_k_per_query(query_idx, non_self_pairs, k)
        query_idx, point_idx, distances = (
            query_idx[top_k],
            point_idx[top_k],
            distances[top_k],
        )

    field_names = [field.name for field in found_type.value_type]
    payload_columns = (
        points[name].combine_chunks().take(point_idx) for name in field_names[1:]
    )
    neighbours = pa.StructArray.from_arrays(
        [pa.array(distances), *payload_columns], field_names
    )
    return queries.select(keep).append_column(
        "neighbours", to_list_array(query_idx, neighbours, len(queries))
    )


def without_surplus_copies(points: pa.Table, n_copies: int) -> pa.Table:
    """Sort points by id and drop duplicate vectors after the first `n_copies`, as they lose every tie-break."""
    vectors = to_matrix(points["vector"])
    ids = points["id"].to_numpy()
    order = np.lexsort((ids, vectors.sum(axis=1)))
    is_run_start = np.ones(len(order), bool)
    for rows in row_chunks(len(order) - 1, vectors.shape[1]):
        is_run_start[1:][rows] = (
            vectors[order[1:][rows]] != vectors[order[:-1][rows]]
        ).any(axis=1)
    retained_idx = order[positions_in_runs(is_run_start) < n_copies]
    return points.take(retained_idx[np.argsort(ids[retained_idx])])


def nearest_points(
    asked: np.ndarray,
    stored: np.ndarray,
    k: int,
    bounds: np.ndarray | float = np.inf,
    reach: np.ndarray | float = 1.0,
) -> list[np.ndarray]:
    """Find the `k` nearest `stored` points for each query vector in `asked`.

    Returns query indices, point indices and distances, sorted by query, distance and point.

    Each query's own cell is searched first to tighten its bound, followed by the other cells within range.
    Exact bounds prune less in higher dimensions, so exact searches use larger cells there.
    """
    is_exact = np.min(reach) >= 1
    bounds = np.full(len(asked), bounds, float)
    reach = np.full(len(asked), reach, float)
    n_cells = len(stored) // (
        CELL_ROWS * (max(stored.shape[1] // 2, 1) if is_exact else 1)
    )
    # Assigning points to cells costs about as much as a brute-force search for a few queries per cell.
    if n_cells < 2 or (is_exact and len(asked) < 16 * n_cells):
        return _brute_force_knn(asked, stored, k, bounds)

    pivots = Pivots.learn(
        stored[:: max(len(stored) // (SAMPLE_PER_CELL * n_cells), 1)], n_cells
    )
    cells, pivot_distances = pivots.nearest(stored)
    radii = np.zeros(len(pivots.vectors))
    np.maximum.at(radii, cells, pivot_distances)
    members = np.split(
        np.argsort(cells, kind="stable"),
        np.cumsum(np.bincount(cells, minlength=len(radii)))[:-1],
    )

    # Queries in the same cell probe the same cells, so batching by cell keeps the probes per batch low.
    homes = pivots.nearest(asked)[0]
    results = []
    for batch in np.array_split(
        np.argsort(homes, kind="stable"),
        math.ceil(len(asked) * k / NEIGHBOURS_PER_BATCH),
    ):
        matches = _search_cells(
            asked[batch],
            homes[batch],
            bounds[batch],
            reach[batch],
            stored,
            k,
            pivots,
            radii,
            members,
        )
        results.append((batch[matches[0]], *matches[1:]))
    query_idx, point_idx, distances = map(np.concatenate, zip(*results))
    del results
    order = np.argsort(query_idx, kind="stable")
    return [query_idx[order], point_idx[order], distances[order]]


def _search_cells(
    asked: np.ndarray,
    homes: np.ndarray,
    bounds: np.ndarray,
    reach: np.ndarray,
    stored: np.ndarray,
    k: int,
    pivots: Pivots,
    radii: np.ndarray,
    members: list[np.ndarray],
) -> list[np.ndarray]:
    """Search like `nearest_points`, given each query's cell (`homes`) and each cell's point indices (`members`)."""

    def probe_cells(probe_mask: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        for points, queries in zip(members, map(np.flatnonzero, probe_mask.T)):
            if len(points) and len(queries):
                query_idx, point_idx, distances = _brute_force_knn(
                    asked[queries], stored[points], k, bounds[queries]
                )
                kth_idx = np.flatnonzero(
                    positions_in_runs(np.diff(query_idx, prepend=-1) > 0) == k - 1
                )
                bounds[queries[query_idx[kth_idx]]] = distances[kth_idx]
                yield queries[query_idx], points[point_idx], distances

    is_own_cell = (homes == np.arange(len(radii))[:, None]).T
    results = [(homes[:0], homes[:0], bounds[:0]), *probe_cells(is_own_cell)]
    results += probe_cells(pivots.reached(asked, radii, bounds, reach) & ~is_own_cell)
    query_idx, point_idx, distances = map(np.concatenate, zip(*results))
    in_range = np.flatnonzero(distances <= bounds[query_idx])
    top_k = _first_k_per_query(
        query_idx,
        in_range[
            np.lexsort((point_idx[in_range], distances[in_range], query_idx[in_range]))
        ],
        k,
    )
    return [query_idx[top_k], point_idx[top_k], distances[top_k]]


def _first_k_per_query(
    query_idx: np.ndarray, pair_idx: np.ndarray, k: int
) -> np.ndarray:
    return pair_idx[positions_in_runs(np.diff(query_idx[pair_idx], prepend=-1) > 0) < k]


def _brute_force_knn(
    asked: np.ndarray, stored: np.ndarray, k: int, bounds: np.ndarray
) -> list[np.ndarray]:
    """Search like `nearest_points`, but scan every point.

    A fast, approximate matrix product selects candidates, whose distances are then recomputed from differences.
    """
    centre = np.partition(stored, len(stored) // 2, axis=0)[len(stored) // 2]
    scale = max(np.abs(asked - centre).max(), np.abs(stored - centre).max()) or 1.0
    lanes = _pack_into_lanes((stored - centre) / scale, k)
    float32_lanes = lanes.astype(np.float32)
    results = []
    chunk_size = max(1, CHUNK_SCORES // len(stored))
    for start in range(0, len(asked), chunk_size):
        chunk = asked[start : start + chunk_size]
        chunk_bounds = bounds[start : start + chunk_size]
        query_idx, point_idx = _select_candidates(
            (chunk - centre) / scale, float32_lanes, k, chunk_bounds / scale
        )
        if len(query_idx) > 4 * k * len(chunk):
            # These points are too close to distinguish in float32, so retry in float64.
            query_idx, point_idx = _select_candidates(
                (chunk - centre) / scale, lanes, k, chunk_bounds / scale
            )
        distances = np.empty(len(query_idx))
        for pairs in row_chunks(len(query_idx), stored.shape[1]):
            distances[pairs] = np.sqrt(
                np.square(chunk[query_idx[pairs]] - stored[point_idx[pairs]]).sum(
                    axis=1
                )
            )
        order = np.lexsort((distances, query_idx))
        top_k = _first_k_per_query(
            query_idx, order[(distances <= chunk_bounds[query_idx])[order]], k
        )
        results.append((query_idx[top_k] + start, point_idx[top_k], distances[top_k]))
    return [np.concatenate(part) for part in zip(*results)]


def _pack_into_lanes(stored: np.ndarray, k: int) -> np.ndarray:
    """Pack each point p into lanes as the row (-2p, |p|^2). Padding scores worse than any point in the unit cube."""
    n_points, n_dims = stored.shape
    n_lanes = max(k, math.isqrt(n_points * k))
    rows = np.zeros((math.ceil(n_points / n_lanes) * n_lanes, n_dims + 1))
    rows[:n_points, :-1] = -2 * stored
    rows[:n_points, -1] = np.square(stored).sum(axis=1)
    rows[n_points:, -1] = 8 * n_dims
    return rows.reshape(-1, n_lanes, n_dims + 1)


def _select_candidates(
    asked: np.ndarray, lanes: np.ndarray, k: int, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return (query, point) index pairs, sorted by point, that include each query's `k` nearest within its bound.

    The k-th smallest per-lane minimum is a tight cutoff, and only lanes whose minimum is within it are scanned.
    """
    depth, n_lanes, width = lanes.shape
    query_matrix = np.ones((width, len(asked)), lanes.dtype)
    query_matrix[:-1] = asked.T
    # A score is the squared distance minus the query's squared norm.
    scores = (lanes.reshape(-1, width) @ query_matrix).reshape(depth, -1)
    squared_norms = np.square(asked).sum(axis=1)
    lane_minima = scores.min(axis=0).reshape(n_lanes, -1)
    cutoff = np.minimum(bounds**2, 4 * width - 4) - squared_norms
    # Ranking the lane minima is slow, so skip queries whose bound already admits fewer than k of them.
    to_tighten = np.flatnonzero(
        (lane_minima <= cutoff.astype(lanes.dtype)).sum(axis=0, dtype=np.int32) >= k
    )
    cutoff[to_tighten] = np.minimum(
        np.partition(lane_minima.T[to_tighten], k - 1, axis=1)[:, k - 1],
        cutoff[to_tighten],
    )
    float_info = np.finfo(lanes.dtype)
    cutoff += (
        16
        * width
        * (float_info.eps * (np.abs(cutoff) + squared_norms) + float_info.tiny)
    )

    candidates = np.flatnonzero(lane_minima <= cutoff)
    lane_idx, query_idx = np.divmod(candidates, len(asked))
    depth_idx, entry_idx = np.divmod(
        np.flatnonzero(scores.take(candidates, axis=1) <= cutoff[query_idx]),
        max(len(candidates), 1),
    )
    return query_idx[entry_idx], depth_idx * n_lanes + lane_idx[entry_idx]
