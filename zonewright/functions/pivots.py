"""Voronoi partitioning of points by nearest pivot, with lower bounds on query-to-cell distances."""

from functools import cached_property

import numpy as np

from zonewright.functions.arrays import row_chunks, squared_distances

LLOYD_STEPS = 4
# Maximum error of squared distances computed by matrix product, relative to the squared norms involved.
ROUNDING_TOLERANCE = 1e-12


class Pivots:
    """Distinct pivots, each the centre of a cell. Vectors are centred on the pivots' median for numerical precision."""

    def __init__(self, vectors: np.ndarray) -> None:
        self.vectors = vectors
        self._origin = np.median(vectors, axis=0)
        self._unit = np.abs(vectors - self._origin).max() or 1.0
        self._centred = (vectors - self._origin) / self._unit
        self._lengths = np.square(self._centred).sum(axis=1)

    @classmethod
    def learn(cls, sample: np.ndarray, n_pivots: int) -> "Pivots":
        """Fit up to `n_pivots` k-means centroids to the sample's distinct vectors, independent of row order."""
        sample = np.unique(sample, axis=0)
        pivots = cls(np.random.default_rng(0).permutation(sample)[:n_pivots])
        for _ in range(LLOYD_STEPS):
            cells = np.unique(pivots.nearest(sample)[0], return_inverse=True)[1]
            sums = np.column_stack(
                [np.bincount(cells, axis) for axis in (sample - pivots._origin).T]
            )
            centroids = np.unique(
                pivots._origin + sums / np.bincount(cells)[:, None], axis=0
            )
            pivots = cls(centroids) if len(centroids) > 1 else pivots
        return pivots

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's cell index and its distance to that cell's pivot."""
        cells = np.empty(len(vectors), int)
        distances = np.empty(len(vectors))
        for rows in row_chunks(len(vectors), max(self.vectors.shape)):
            cells[rows] = self._scores(
                (vectors[rows] - self._origin) / self._unit
            ).argmin(axis=1)
            distances[rows] = np.linalg.norm(
                vectors[rows] - self.vectors[cells[rows]], axis=1
            )
        return cells, distances

    def gaps(self, queries: np.ndarray, radii: np.ndarray) -> np.ndarray:
        """Compute lower bounds on the distance from each query to each cell's points, given the cell `radii`.

        A cell lies inside its bounding ball, and beyond the bisecting hyperplane between its pivot and the
        query's nearest pivot.
        """
        lower_bounds = np.empty((len(queries), len(radii)))
        for rows in row_chunks(len(queries), max(self.vectors.shape)):
            lower_bounds[rows] = self._gaps(queries[rows], radii)
        return lower_bounds

    def reached(
        self,
        queries: np.ndarray,
        radii: np.ndarray,
        bounds: np.ndarray,
        reach: np.ndarray,
    ) -> np.ndarray:
        """Compute the `cells_within_bounds` mask for each query without materializing the full `gaps` matrix."""
        in_range = np.empty((len(queries), len(radii)), bool, order="F")
        for rows in row_chunks(len(queries), max(self.vectors.shape)):
            in_range[rows] = cells_within_bounds(
                self._gaps(queries[rows], radii), bounds[rows], reach[rows]
            )
        return in_range

    @cached_property
    def _spacing(self) -> np.ndarray:
        return (
            np.sqrt(squared_distances(self._centred, self._centred))
            + ROUNDING_TOLERANCE
        )

    def _gaps(self, queries: np.ndarray, radii: np.ndarray) -> np.ndarray:
        centred = (queries - self._origin) / self._unit
        radii = radii / self._unit
        scores = self._scores(centred)
        squared_norms = np.square(centred).sum(axis=1, keepdims=True)
        query_cells = scores.argmin(axis=1)
        min_scores = scores.min(axis=1, keepdims=True)
        scores -= ROUNDING_TOLERANCE * (
            squared_norms
            + self._lengths[query_cells, None]
            + np.square(np.sqrt(self._lengths) + radii)
        )
        hyperplane_bound = (scores - min_scores) / (2 * self._spacing[query_cells])
        ball_bound = np.sqrt(np.maximum(scores + squared_norms, 0)) - radii
        return np.fmax(np.fmax(hyperplane_bound, ball_bound), 0) * self._unit

    def _scores(self, centred: np.ndarray) -> np.ndarray:
        """Return squared distances to the pivots, minus each vector's squared norm."""
        return centred @ (-2 * self._centred.T) + self._lengths


def cells_within_bounds(
    lower_bounds: np.ndarray, bounds: np.ndarray, reach: np.ndarray | float
) -> np.ndarray:
    """Return a mask of the cells within `reach` times each query's bound. Unbounded queries match every cell."""
    search_radii = np.multiply(
        bounds, reach, out=np.full(len(bounds), np.inf), where=bounds < np.inf
    )
    return lower_bounds <= search_radii[:, None]
