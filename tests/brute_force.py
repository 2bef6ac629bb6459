"""Brute-force reference implementations of the spatial operators."""

import numpy as np


def pairwise_distances(left, right):
    return np.sqrt(
        np.square(np.asarray(left, float)[:, None] - np.asarray(right, float)).sum(
            axis=2
        )
    )


def dbscan(vectors, ids, eps, min_samples):
    """Return each point's cluster and type (core, border or noise), expanding clusters in id order."""
    adjacency = pairwise_distances(vectors, vectors) <= eps
    is_core = adjacency.sum(axis=1) >= min_samples
    clusters = np.full(len(ids), -1)
    for seed in np.argsort(ids):
        if is_core[seed] and clusters[seed] < 0:
            cluster_id = clusters.max() + 1
            reachable = adjacency[seed]
            while (frontier := reachable & (clusters < 0)).any():
                clusters[frontier] = cluster_id
                reachable = adjacency[frontier & is_core].any(axis=0)
    point_types = np.where(is_core, "core", np.where(clusters < 0, "noise", "border"))
    return list(zip(clusters.tolist(), point_types.tolist()))


def nearest(query, vectors, ids, k, exclude_id=None):
    """Return the k nearest neighbours as (distance, id) pairs."""
    neighbours = sorted(
        zip(pairwise_distances([query], vectors)[0].tolist(), np.asarray(ids).tolist())
    )
    return [pair for pair in neighbours if pair[1] != exclude_id][:k]


def weighted_knn_predict(distance_matrix, labels, k):
    """Predict a label for each row by distance-weighted k-NN vote. Columns must be in id order."""
    neighbour_indices = np.argsort(distance_matrix, kind="stable")[:, :k]
    distances = np.take_along_axis(distance_matrix, neighbour_indices, axis=1)
    weights = np.divide(
        1, distances, out=(distances == 0) * 1.0, where=distances[:, :1] > 0
    )
    classes, codes = np.unique(np.asarray(labels, str), return_inverse=True)
    return classes[
        np.argmax(
            [
                (weights * (codes[neighbour_indices] == code)).sum(axis=1)
                for code in range(len(classes))
            ],
            axis=0,
        )
    ]


def silhouette_score(vectors, clusters):
    vectors, clusters = np.asarray(vectors)[clusters >= 0], clusters[clusters >= 0]
    if len(set(clusters)) < 2:
        return 0.0
    scores = []
    for distances, cluster_id in zip(pairwise_distances(vectors, vectors), clusters):
        n_others = (clusters == cluster_id).sum() - 1
        a = distances[clusters == cluster_id].sum() / max(n_others, 1)
        b = min(
            distances[clusters == other_id].mean()
            for other_id in set(clusters) - {cluster_id}
        )
        scores.append((b - a) / max(a, b) if n_others and max(a, b) else 0)
    return float(np.mean(scores))


def z_scores(values, reference=None):
    """Return the z-scores of a pandas DataFrame, using 0 for missing values and constant columns."""
    reference = values if reference is None else reference
    stddevs = reference.std(ddof=0).where(reference.min() < reference.max())
    return ((values - reference.mean()) / stddevs).fillna(0).to_numpy(float)
