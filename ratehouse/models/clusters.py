"""K-means clustering of profiles, deterministic regardless of input partitioning or row order.

Spark ML's initialisation depends on partitioning and may return fewer clusters than requested, so
centroids are initialised from a deterministic sample. Lloyd's algorithm then runs on all series in Spark.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratehouse.models.vectors import as_matrix, deterministic_sample, sum_over_batches
from ratehouse.scratch import checkpoint

INIT_ATTEMPTS = 5
INIT_ITERATIONS = 20
# The fit has converged when at most this fraction of the series would be reassigned to another cluster.
CONVERGENCE_FRACTION = 0.005


def cluster_profiles(
    profiles: DataFrame,
    num_clusters: int = 8,
    *,
    init_sample_size: int = 2_000,
    max_iterations: int = 200,
) -> DataFrame:
    """Return each series' cluster, labelled by its minimum series name, and its distance to the centroid.

    Initial centroids are fitted to ``init_sample_size`` profiles. Raises ``RuntimeError`` if the fit
    has not converged after ``max_iterations`` over all series.
    """
    profiles = checkpoint(profiles)
    sample = as_matrix(
        deterministic_sample(profiles, "profile", max(init_sample_size, num_clusters))
    )
    if not len(sample):
        return profiles.selectExpr(
            "series_name", "series_name AS cluster_name", "0D AS distance"
        )

    centroids = (
        sample if len(sample) <= num_clusters else _init_centroids(sample, num_clusters)
    )
    means, sizes, _ = _run_kmeans_step(profiles, centroids, centroids)
    for _ in range(max_iterations):
        if not sizes.all():
            assignments = _assign_clusters(profiles, centroids, centroids)
            farthest = assignments.orderBy(F.desc("distance"), "series_name").first()
            centroids[sizes.argmin()] = farthest.profile
            means, sizes, _ = _run_kmeans_step(profiles, centroids, centroids)
            continue
        next_means, next_sizes, num_reassigned = _run_kmeans_step(
            profiles, means, centroids
        )
        if num_reassigned <= CONVERGENCE_FRACTION * sizes.sum():
            break
        centroids = means
        means = next_means
        sizes = next_sizes
    else:
        raise RuntimeError(
            f"The clusters did not settle in {max_iterations} iterations."
        )

    assignments = checkpoint(
        _assign_clusters(profiles, centroids, means).drop("profile")
    )
    cluster_names = assignments.groupBy("cluster").agg(
        F.min("series_name").alias("cluster_name")
    )
    # Safe to broadcast: there is one row per cluster, regardless of the number of series.
    labelled = assignments.join(F.broadcast(cluster_names), "cluster")
    return labelled.select("series_name", "cluster_name", "distance")


def _squared_distances(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.stack(
        [((points - centroid) ** 2).sum(axis=1) for centroid in centroids], axis=1
    )


def _init_centroids(sample: np.ndarray, num_clusters: int) -> np.ndarray:
    """Run k-means++ several times on a sample of distinct points and return the lowest-inertia centroids."""
    rng = np.random.default_rng(0)

    def fit_once() -> np.ndarray:
        centroids = sample[[rng.integers(len(sample))]]
        while len(centroids) < num_clusters:
            min_sq_distances = _squared_distances(sample, centroids).min(axis=1)
            centroids = np.vstack(
                [
                    centroids,
                    rng.choice(sample, p=min_sq_distances / min_sq_distances.sum()),
                ]
            )
        for _ in range(INIT_ITERATIONS):
            labels = _squared_distances(sample, centroids).argmin(axis=1)
            for cluster in np.unique(labels):
                centroids[cluster] = sample[labels == cluster].mean(axis=0)
        return centroids

    candidates = [fit_once() for _ in range(INIT_ATTEMPTS)]
    return min(
        candidates,
        key=lambda centroids: _squared_distances(sample, centroids).min(axis=1).sum(),
    )


def _run_kmeans_step(
    profiles: DataFrame, centroids: np.ndarray, previous_centroids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Assign series to ``centroids`` and return the cluster means, sizes and number of reassigned series."""

    def compute_batch_stats(batch: pa.RecordBatch) -> np.ndarray:
        points = as_matrix(batch["profile"])
        labels = _squared_distances(points, centroids).argmin(axis=1)
        is_reassigned = labels != _squared_distances(points, previous_centroids).argmin(
            axis=1
        )
        return (
            np.eye(len(centroids))[labels].T
            @ np.c_[points, np.ones(len(points)), is_reassigned]
        )

    shape = (len(centroids), centroids.shape[1] + 2)
    totals = sum_over_batches(profiles.select("profile"), compute_batch_stats, shape)
    sizes = totals[:, -2]
    return totals[:, :-2] / np.maximum(sizes, 1)[:, None], sizes, totals[:, -1].sum()


def _assign_clusters(
    profiles: DataFrame, centroids: np.ndarray, means: np.ndarray
) -> DataFrame:
    """Add the ``cluster`` of the nearest centroid and the ``distance`` to that cluster's mean."""

    def assign_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            points = as_matrix(batch["profile"])
            labels = _squared_distances(points, centroids).argmin(axis=1)
            distance = np.linalg.norm(points - means[labels], axis=1)
            batch = batch.append_column("cluster", pa.array(labels))
            yield batch.append_column("distance", pa.array(distance))

    schema = (
        "series_name string, profile array<double>, cluster bigint, distance double"
    )
    return profiles.select("series_name", "profile").mapInArrow(assign_batches, schema)
