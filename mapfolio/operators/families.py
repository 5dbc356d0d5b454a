"""Cluster perimeters by size and shape. Each cluster (family) suggests one window format.

Uses k-means on (ln width, ln height). Spark aggregates all points into a fixed-size lattice, the
restarts run on that summary, and Lloyd iterations over all points refine the best run. Means are
summed as decimals, so the centroids do not depend on partitioning.
"""

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mapfolio.functions.boxes import Box
from mapfolio.runtime import reliable_checkpoint

LATTICE_SIDE = 128
NUM_RESTARTS = 10
# Centroids have converged once each is within this distance of its cluster's mean.
CONVERGENCE_TOLERANCE = 0.005


def cluster_window_sizes(perimeters: DataFrame, num_clusters: int = 6) -> DataFrame:
    """Return each perimeter's ``family``, numbered by ascending width, and that family's dimensions."""
    width = Box.named().width.alias("width_m")
    height = Box.named().height.alias("height_m")
    sizes = perimeters.select("perimeter_id", width, height)
    points = reliable_checkpoint(
        sizes.withColumns({"u": F.log("width_m"), "v": F.log("height_m")})
    )
    centroids = _refine_centroids(
        points, _init_centroids(points, num_clusters), num_clusters
    )
    cluster_id, _ = _nearest_centroid(centroids)
    return points.select(
        *sizes.columns,
        cluster_id.alias("family"),
        F.exp(F.lit([u for u, _ in centroids])[cluster_id - 1]).alias("family_width_m"),
        F.exp(F.lit([v for _, v in centroids])[cluster_id - 1]).alias(
            "family_height_m"
        ),
    )


def _nearest_centroid(centroids: list[tuple[float, float]]) -> tuple[Column, Column]:
    """Return the nearest centroid's 1-based index (lowest on ties) and the squared distance to it."""
    offsets = ((F.col("u") - u, F.col("v") - v) for u, v in centroids)
    sq_distances = F.array(*(du * du + dv * dv for du, dv in offsets)).cast(
        "array<double>"
    )
    return F.array_position(sq_distances, F.array_min(sq_distances)).cast(
        "int"
    ), F.array_min(sq_distances)


def _centroid_aggregates() -> list[Column]:
    return [
        F.avg(F.col(axis).cast("decimal(22,16)")).cast("double").alias(axis)
        for axis in "uv"
    ]


def _init_centroids(points: DataFrame, num_clusters: int) -> list[tuple[float, float]]:
    """Return the centroids of the best of several weighted k-means runs on non-empty lattice cells."""
    (extent,) = points.agg(
        F.greatest(*(F.max(axis) - F.min(axis) for axis in "uv"))
    ).first()
    if extent is None:
        return []
    cell_size = max(extent, CONVERGENCE_TOLERANCE) / LATTICE_SIDE
    lattice = points.groupBy(*(F.floor(F.col(axis) / cell_size) for axis in "uv"))
    cells = np.array(
        sorted(lattice.agg(F.count("*"), *_centroid_aggregates()).collect())
    )
    weights = cells[:, 2]
    cell_means = cells[:, 3] + 1j * cells[:, 4]
    runs = (
        _k_means(cell_means, weights, num_clusters, seed)
        for seed in range(NUM_RESTARTS)
    )
    _, best_centroids = min(runs, key=lambda run: run[0])
    return [(centroid.real, centroid.imag) for centroid in best_centroids.tolist()]


def _k_means(points: np.ndarray, weights: np.ndarray, num_clusters: int, seed: int):
    """Run weighted k-means once with k-means++ initialization and return the cost and centroids."""
    centroids = np.empty(0, complex)
    sampling_weights = weights
    rng = np.random.default_rng(seed)
    while len(centroids) < num_clusters and sampling_weights.any():
        centroids = np.append(
            centroids, rng.choice(points, p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = (
            weights * np.abs(points - centroids[:, None]).min(axis=0) ** 2
        )
    cost = math.inf
    while True:
        sq_distances = np.abs(points - centroids[:, None]) ** 2
        previous_cost = cost
        cost = (weights * sq_distances.min(axis=0)).sum()
        if cost >= previous_cost * (1 - 1e-5):
            return cost, centroids
        member_weights = weights * (
            sq_distances.argmin(axis=0) == np.arange(len(centroids))[:, None]
        )
        member_weights = member_weights[member_weights.any(axis=1)]
        centroids = (member_weights * points).sum(axis=1) / member_weights.sum(axis=1)


def _refine_centroids(
    points: DataFrame, centroids: list, num_clusters: int
) -> list[tuple[float, float]]:
    """Run Lloyd iterations over all points, seeding each missing cluster at the farthest point."""
    while centroids:
        centroids = sorted(centroids)
        cluster_id, sq_distance = _nearest_centroid(centroids)
        has_spread = (
            F.greatest(*(F.max(axis) - F.min(axis) for axis in "uv")) > 1e-12
        ).alias("varied")
        clusters = sorted(
            points.groupBy(cluster_id.alias("family"))
            .agg(*_centroid_aggregates(), has_spread)
            .collect()
        )
        means = [(row.u, row.v) for row in clusters]
        splittable_ids = [row.family for row in clusters if row.varied]
        if len(means) < num_clusters and splittable_ids:
            farthest = (
                points.filter(cluster_id.isin(splittable_ids))
                .orderBy(sq_distance.desc(), "u", "v")
                .first()
            )
            means.append((farthest.u, farthest.v))
        elif (
            len(means) == len(centroids)
            and max(map(math.dist, means, centroids)) <= CONVERGENCE_TOLERANCE
        ):
            break
        centroids = means
    return centroids
