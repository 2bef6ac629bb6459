"""Executor-side steps of permutation feature importance: rerun one block's k-NN search after each feature swap."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from zonewright.functions.arrays import to_list_array, to_matrix
from zonewright.functions.nearest import nearest_points, without_surplus_copies

# Prevents rounding error from pruning a swap that could change the prediction.
SAFETY_FACTOR = 1 + 1e-9


def count_shuffled_changes(group_columns: list[str], table: pa.Table) -> pa.Table:
    """Run `count_prediction_changes` on a whole dataset, pairing the n-th row by `id` with the n-th by `draw`."""
    table = table.take(
        np.argsort(np.nan_to_num(table["id"].to_numpy(), nan=-np.inf), kind="stable")
    )
    partners = table["vector"].take(np.argsort(table["draw"].to_numpy(), kind="stable"))
    train_points = table.append_column("label", table["zone_knn"]).filter(
        table["votes"]
    )
    return count_prediction_changes(
        group_columns, table.append_column("partner", partners), train_points
    )


def count_prediction_changes(
    group_columns: list[str], pairs: pa.Table, train_points: pa.Table
) -> pa.Table:
    """Count changed predictions per `axis` as `n_changed`.

    A pair counts if it is no longer predicted as `zone_knn` once `vector` takes the `partner` value on that axis.
    """
    counts = np.zeros(0, np.int64)
    if len(pairs):
        k = pairs["k"][0].as_py()
        train_points = without_surplus_copies(train_points, k)
        classes, labels = np.unique(
            train_points["label"].to_numpy(), return_inverse=True
        )
        zones = np.searchsorted(classes, pairs["zone_knn"].to_numpy())
        counts = _count_changes_per_axis(
            to_matrix(pairs["vector"]),
            to_matrix(pairs["partner"]),
            zones,
            to_matrix(train_points["vector"]),
            labels,
            k,
        )
    group_keys = pairs.select(group_columns).take(np.zeros(len(counts), int))
    axes = np.arange(len(counts), dtype=np.int32)
    return pa.table(
        {
            **dict(zip(group_columns, group_keys.columns)),
            "axis": axes,
            "n_changed": counts,
        }
    )


def search_swaps(
    k: int, keep: list[str], found_type: pa.ListType, pairs: pa.Table, points: pa.Table
) -> pa.Table:
    """Return the `keep` columns, `axis` and `k` nearest `neighbours` of each swap with points within its `bounds`."""
    pair_idx = np.zeros(0, int)
    axis = np.zeros(0, int)
    neighbours = pa.array([], found_type)
    if len(pairs) and len(points):
        points = without_surplus_copies(points, k)
        bounds = to_matrix(pairs["bounds"])
        pair_idx, axis = np.nonzero(bounds >= 0)
        swapped = to_matrix(pairs["vector"])[pair_idx]
        swapped[np.arange(len(pair_idx)), axis] = to_matrix(pairs["partner"])[
            pair_idx, axis
        ]
        # Search all axes in one call so that the block is partitioned into cells only once.
        swap_idx, point_idx, distances = nearest_points(
            swapped, to_matrix(points["vector"]), k, bounds[pair_idx, axis]
        )
        matched_swaps, row_indices = np.unique(swap_idx, return_inverse=True)
        field_names = [field.name for field in found_type.value_type]
        payload_columns = (
            points[name].combine_chunks().take(point_idx) for name in field_names[1:]
        )
        neighbours = to_list_array(
            row_indices,
            pa.StructArray.from_arrays(
                [pa.array(distances), *payload_columns], field_names
            ),
            len(matched_swaps),
        )
        pair_idx = pair_idx[matched_swaps]
        axis = axis[matched_swaps]
    swaps = (
        pairs.select(keep)
        .take(pair_idx)
        .append_column("axis", pa.array(axis, pa.int32()))
    )
    return swaps.append_column("neighbours", neighbours)


def iter_feature_swaps(
    vectors: np.ndarray, partners: np.ndarray, swap_mask: np.ndarray
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each axis, the rows `swap_mask` selects for it, and their vectors with the partner's value swapped in."""
    for axis in np.flatnonzero(swap_mask.any(axis=0)):
        rows = np.flatnonzero(swap_mask[:, axis])
        swapped = vectors[rows]
        swapped[:, axis] = partners[rows, axis]
        yield axis, rows, swapped


def _count_changes_per_axis(
    vectors: np.ndarray,
    partners: np.ndarray,
    zones: np.ndarray,
    train_vectors: np.ndarray,
    labels: np.ndarray,
    k: int,
) -> np.ndarray:
    may_change = (
        np.abs(partners - vectors)
        > _stability_radii(vectors, zones, train_vectors, labels, k)[:, None]
    )
    counts = np.zeros(vectors.shape[1], np.int64)
    for axis, rows, swapped in iter_feature_swaps(vectors, partners, may_change):
        _, point_idx, distances = nearest_points(swapped, train_vectors, k)
        counts[axis] = (
            _predict_labels(labels[point_idx].reshape(-1, k), distances.reshape(-1, k))
            != zones[rows]
        ).sum()
    return counts


def _stability_radii(
    vectors: np.ndarray,
    zones: np.ndarray,
    train_vectors: np.ndarray,
    labels: np.ndarray,
    k: int,
) -> np.ndarray:
    """Compute how far each row can move while its `k` nearest neighbours all share its zone. Reused by all swaps."""
    radii = np.zeros(len(vectors))
    for zone in np.unique(zones):
        rows, same_label = zones == zone, labels == zone
        if k <= same_label.sum() < len(same_label):
            kth_distance = nearest_points(vectors[rows], train_vectors[same_label], k)[
                2
            ][k - 1 :: k]
            radii[rows] = (
                nearest_points(vectors[rows], train_vectors[~same_label], 1)[2]
                / SAFETY_FACTOR
                - kth_distance
            ) / 2
    return np.maximum(radii, 0)


def _predict_labels(labels: np.ndarray, distances: np.ndarray) -> np.ndarray:
    """Apply the distance-weighted vote from `functions.voting` to rows of integer-encoded labels."""
    weights = np.divide(
        1, distances, out=(distances == 0).astype(float), where=distances[:, :1] > 0
    )
    totals = sum(
        weight[:, None] * (labels == label[:, None])
        for label, weight in zip(labels.T, weights.T)
    )
    return np.where(
        totals == totals.max(axis=1, keepdims=True), labels, labels.max()
    ).min(axis=1)
