"""NumPy reference implementations of k-means and its evaluation metrics."""

import numpy as np


def standardized(values) -> np.ndarray:
    """Impute non-finite values with the column mean, then standardize using the sample standard deviation."""
    values = np.array(values, dtype=float)
    values[~np.isfinite(values)] = np.nan
    centred = np.nan_to_num(values - np.nanmean(values, axis=0))
    std = centred.std(axis=0, ddof=1)
    return centred / np.where(std > 0, std, np.inf)


def squared_distances(points: np.ndarray, centroids) -> np.ndarray:
    return ((points[:, None] - np.asarray(centroids)) ** 2).sum(axis=2)


def lloyd_step(points: np.ndarray, centroids) -> np.ndarray:
    labels = squared_distances(points, centroids).argmin(axis=1)
    return np.array(
        [
            points[labels == i].mean(axis=0) if i in labels else old
            for i, old in enumerate(centroids)
        ]
    )


def fit_centres(points: np.ndarray, k: int, seed: int) -> np.ndarray:
    """Fit centroids with k-means++ initialization and 20 Lloyd iterations."""
    rng = np.random.default_rng(seed)
    centroids = [rng.choice(points)]
    while len(centroids) < k:
        costs = squared_distances(points, centroids).min(axis=1)
        centroids.append(rng.choice(points, p=costs / costs.sum()))
    for _ in range(20):
        centroids = lloyd_step(points, centroids)
    return centroids


def cost(points: np.ndarray, centroids) -> float:
    return squared_distances(points, centroids).min(axis=1).sum()


def best_cost(points: np.ndarray, k: int = 11) -> float:
    """Return the lowest cost across ten independent fits."""
    return min(cost(points, fit_centres(points, k, seed)) for seed in range(10))


def assert_good_clustering(points: np.ndarray, labels, slack: float) -> None:
    """Assert that at least 90% of points are nearest their own centroid and cost is at most `slack` times the best."""
    _, labels = np.unique(labels, return_inverse=True)
    distances = squared_distances(
        points, [points[labels == i].mean(axis=0) for i in range(labels.max() + 1)]
    )
    assert (distances.argmin(axis=1) == labels).mean() >= 0.9
    assert distances[np.arange(len(points)), labels].sum() <= slack * best_cost(points)


def silhouettes(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Compute each point's silhouette score from all pairwise squared Euclidean distances."""
    scores = []
    for distances, label in zip(squared_distances(points, points), labels):
        cluster_size = (labels == label).sum()
        a = distances[labels == label].sum() / max(1, cluster_size - 1)
        b = min(distances[labels == other].mean() for other in set(labels) - {label})
        scores.append((b - a) / max(a, b) if cluster_size > 1 else 0.0)
    return np.array(scores)
