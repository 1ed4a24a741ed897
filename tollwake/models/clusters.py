"""Weighted k-means clustering of zones by hourly pickup profile."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tollwake.columns import HOUR, ZONE
from tollwake.functions.solvers import solve_per_group


def profile_clusters(
    trips: DataFrame, n_clusters: int = 4, n_init: int = 30, seed: int = 0
) -> DataFrame:
    """Cluster zones by their 24 hourly pickup shares, weighted by trips. A cluster's ID is its lowest zone ID.

    Spark aggregates the trips to 24 counts per zone. K-means then runs from ``n_init`` initializations, because a
    few high-volume zones can easily trap one run in a local minimum, and the result with the lowest inertia is kept.
    """

    def cluster_zones(hourly: pd.DataFrame) -> pd.DataFrame:
        counts = (
            hourly.set_index([ZONE, HOUR])["count"].unstack(fill_value=0).sort_index()
        )
        weights = counts.sum(axis=1).to_numpy()
        profiles = counts.to_numpy() / weights[:, None]
        k = min(n_clusters, len(np.unique(profiles, axis=0)))
        rng = np.random.default_rng(seed)
        results = [
            _run_kmeans(profiles, weights, _init_centroids(profiles, weights, k, rng))
            for _ in range(n_init)
        ]
        labels, distances = min(results, key=lambda result: weights @ result[1])
        zones = pd.DataFrame(
            {ZONE: counts.index, "trip_count": weights, "squared_distance": distances}
        )
        return zones.assign(cluster_id=zones[ZONE].groupby(labels).transform("min"))

    schema = (
        f"{ZONE} bigint, trip_count bigint, cluster_id bigint, squared_distance double"
    )
    return solve_per_group(trips.groupBy(ZONE, HOUR).count(), [], cluster_zones, schema)


def _init_centroids(
    profiles: np.ndarray, weights: np.ndarray, n_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Sample k-means++ centroids, each in proportion to its weighted squared distance from the nearest earlier one."""
    centroid_indices = []
    sampling_weights = weights.astype(float)
    for _ in range(n_clusters):
        centroid_indices.append(
            rng.choice(len(profiles), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(
            profiles, profiles[centroid_indices]
        ).min(axis=1)
    return profiles[centroid_indices]


def _run_kmeans(
    profiles: np.ndarray, weights: np.ndarray, centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm to convergence. Return each zone's cluster label and squared distance to its centroid."""
    rows = np.arange(len(profiles))
    cluster_ids = np.arange(len(centroids))
    distances = _squared_distances(profiles, centroids)
    while True:
        labels = distances.argmin(axis=1)
        for empty_cluster in np.setdiff1d(cluster_ids, labels):
            can_reassign = np.bincount(labels)[labels] > 1
            labels[np.where(can_reassign, distances[rows, labels], -1).argmax()] = (
                empty_cluster
            )
        member_weights = (labels == cluster_ids[:, None]) * weights
        distances = _squared_distances(
            profiles,
            member_weights @ profiles / member_weights.sum(axis=1, keepdims=True),
        )
        assigned_distances = distances[rows, labels]
        if np.allclose(assigned_distances, distances.min(axis=1), rtol=0, atol=1e-12):
            return labels, assigned_distances


def _squared_distances(profiles: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((profiles[:, None, :] - centroids) ** 2).sum(axis=2)
