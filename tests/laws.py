"""Brute-force reference implementations of clustering metrics, and invariant checks for fits."""

import numpy as np


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute each point's Euclidean silhouette coefficient directly from the definition."""
    masks = {label: labels == label for label in set(labels.tolist())}
    scores = np.zeros(len(points))
    for i, (point, label) in enumerate(zip(points, labels.tolist())):
        distances = np.linalg.norm(points - point, axis=1)
        if masks[label].sum() > 1:
            intra_dist = distances[masks[label]].sum() / (masks[label].sum() - 1)
            inter_dist = min(
                distances[mask].mean()
                for other, mask in masks.items()
                if other != label
            )
            scores[i] = (
                (inter_dist - intra_dist) / max(intra_dist, inter_dist)
                if max(intra_dist, inter_dist)
                else 0.0
            )
    return scores


def mean_silhouettes(points: np.ndarray, clusterings: list[np.ndarray]) -> list[float]:
    """Compute each clustering's mean silhouette from all pairwise distances, batched for large inputs."""
    memberships = [np.eye(labels.max() + 1)[labels] for labels in clusterings]
    squared_norms = (points**2).sum(axis=1)
    batch_sums = []
    for batch in np.array_split(np.arange(len(points)), len(points) // 200 + 1):
        squared_distances = (
            squared_norms[batch, None] + squared_norms - 2 * points[batch] @ points.T
        )
        batch_sums.append(
            np.sqrt(np.maximum(squared_distances, 0)) @ np.hstack(memberships)
        )
    distance_sums = np.split(
        np.vstack(batch_sums),
        np.cumsum([one_hot.shape[1] for one_hot in memberships]),
        axis=1,
    )
    means = []
    for one_hot, sums in zip(memberships, distance_sums):
        peer_counts = one_hot @ one_hot.sum(axis=0) - 1
        intra_dist = (sums * one_hot).sum(axis=1) / np.maximum(peer_counts, 1)
        inter_dist = np.where(one_hot, np.inf, sums / one_hot.sum(axis=0)).min(axis=1)
        means.append(
            (
                (inter_dist - intra_dist)
                / np.maximum(intra_dist, inter_dist)
                * (peer_counts > 0)
            ).mean()
        )
    return means


def distances_to(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.stack(
        [np.linalg.norm(points - centroid, axis=1) for centroid in centroids], axis=1
    )


def cluster_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    return np.array(
        [points[labels == label].mean(axis=0) for label in range(labels.max() + 1)]
    )


def inertia(points: np.ndarray, labels: np.ndarray) -> float:
    return float(((points - cluster_means(points, labels)[labels]) ** 2).sum())


def lowest_inertia(points: np.ndarray, k: int, num_restarts: int = 25) -> float:
    """Return the lowest inertia across several local k-means runs with k-means++ initialization."""
    rng = np.random.default_rng(0)
    best_inertia = np.inf
    for _ in range(num_restarts):
        centroids = points[[rng.integers(len(points))]]
        while len(centroids) < k:
            weights = distances_to(points, centroids).min(axis=1) ** 2
            centroids = np.vstack(
                [centroids, points[rng.choice(len(points), p=weights / weights.sum())]]
            )
        for _ in range(50):
            labels = np.unique(
                distances_to(points, centroids).argmin(axis=1), return_inverse=True
            )[1]
            centroids, previous_centroids = cluster_means(points, labels), centroids
            if np.array_equal(centroids, previous_centroids):
                break
        best_inertia = min(best_inertia, inertia(points, labels))
    return best_inertia


def assert_good_kmeans(points, labels, k: int, centroids=None) -> None:
    """Assert that a k-means fit has k non-empty clusters and low inertia.

    Identical points must share a cluster, and nearly all points must be closest to their own
    cluster's mean.
    """
    points = np.asarray(points, dtype=float)
    labels = np.asarray(labels)
    num_distinct = len(np.unique(points, axis=0))
    k = min(k, num_distinct)
    assert sorted(set(labels.tolist())) == list(range(k))
    assert len(np.unique(np.c_[points, labels], axis=0)) == num_distinct

    means = cluster_means(points, labels)
    distances = distances_to(points, means)
    assigned_distances = distances[np.arange(len(points)), labels]
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.99
    assert inertia(points, labels) <= 1.25 * lowest_inertia(points, k) + 1e-9
    if centroids is not None:
        assert np.abs(np.asarray(centroids) - means[labels]).max() <= 0.01


def z_scores(
    features: np.ndarray, training_features: np.ndarray | None = None
) -> np.ndarray:
    """Standardize a feature matrix, treating NaN as a missing value."""
    training_features = features if training_features is None else training_features
    means = np.nanmean(training_features, axis=0)
    stddevs = np.where(np.isnan(training_features), means, training_features).std(
        axis=0
    )
    return np.nan_to_num((features - means) / np.where(stddevs > 0, stddevs, 1))


def dbscan(points: np.ndarray, radius: float, min_points: int) -> list[tuple[int, str]]:
    """Return ``(cluster, kind)`` per point using flood fill, numbering clusters by first core point."""
    neighbourhoods = [
        np.flatnonzero(((points - point) ** 2).sum(axis=1) <= radius**2)
        for point in points
    ]
    is_core = [len(neighbours) >= min_points for neighbours in neighbourhoods]
    core_labels: dict[int, int] = {}
    for start in np.flatnonzero(is_core):
        if start not in core_labels:
            cluster_id, frontier = len(set(core_labels.values())), [start]
            core_labels[start] = cluster_id
            while frontier:
                unvisited = [
                    n
                    for n in neighbourhoods[frontier.pop()]
                    if is_core[n] and n not in core_labels
                ]
                core_labels.update(dict.fromkeys(unvisited, cluster_id))
                frontier += unvisited
    assignments = []
    for i, neighbours in enumerate(neighbourhoods):
        adjacent_clusters = [core_labels[n] for n in neighbours if is_core[n]]
        kind = "core" if is_core[i] else "border" if adjacent_clusters else "noise"
        assignments.append((min(adjacent_clusters, default=-1), kind))
    return assignments
