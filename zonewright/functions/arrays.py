"""NumPy helpers shared by tasks that process a single size-bounded block of rows."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Number of distances computed per chunk, small enough to fit in the CPU cache.
CHUNK_DISTANCES = 1 << 15


def to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-length arrays to a matrix. Null elements become NaN."""
    return (
        vectors.combine_chunks()
        .flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(vectors), -1)
    )


def to_list_array(
    row_indices: np.ndarray, values: pa.Array | np.ndarray, n_rows: int
) -> pa.ListArray:
    """Group values into one list per row. `row_indices` gives each value's row and must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )


def row_chunks(n_rows: int, n_columns: int) -> Iterator[slice]:
    """Split a distance matrix into row slices of about `CHUNK_DISTANCES` elements each."""
    chunk_size = max(1, CHUNK_DISTANCES // n_columns)
    return (slice(start, start + chunk_size) for start in range(0, n_rows, chunk_size))


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared distances between the rows of two low-dimensional matrices.

    Uses coordinate differences so that identical rows have a distance of exactly 0.
    """
    total = None
    for left_axis, right_axis in zip(left.T, np.ascontiguousarray(right.T)):
        diff = left_axis[:, None] - right_axis
        diff *= diff
        total = diff if total is None else np.add(total, diff, out=total)
    return total


def positions_in_runs(is_run_start: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within its run, given a mask of run starts."""
    index = np.arange(len(is_run_start))
    return index - np.maximum.accumulate(np.where(is_run_start, index, 0))


def expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand index ranges into parallel arrays of range index and element index."""
    range_idx = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - np.cumsum(lengths) + lengths)[range_idx],
    )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the sets of each node pair (union-find). `roots` maps every node to the smallest node in its set."""
    roots = roots.copy()
    while (disjoint := roots[left] != roots[right]).any():
        left = roots[left[disjoint]]
        right = roots[right[disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots[roots] != roots).any():
            roots = roots[roots]
    return roots
