"""Deterministic k-means that is independent of partitioning.

MLlib seeds its centroids per partition, so its clusters change when the same data is repartitioned, and it has no
restarts to recover from poor initialisation. This is k-means|| (Bahmani et al., 2012) with hash-based sampling: a few
passes over all points sample candidates far from the earlier ones, each weighted by the number of points nearest to
it. The best of several clusterings of these few dozen candidates seeds Lloyd's iterations, run as Spark aggregations.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    arrow_udf,
    avg,
    col,
    expr,
    get,
    lit,
    ln,
    shiftrightunsigned,
    sqrt,
    try_divide,
    xxhash64,
)

from winledger.operators.frames import literal_dataframe
from winledger.operators.graphs import ConvergenceError
from winledger.sources.scratch import checkpoint

_SEEDING_PASSES = 5
_OVERSAMPLING_FACTOR = 3
_RESTARTS = 12
_MAX_ITERATIONS = 100
# Points are rounded before deduplication, because the last digits of a floating-point average vary between runs.
_DECIMALS = 10


class ClusteringResult(NamedTuple):
    """The points with their ``cluster`` and ``distance`` to its centroid, and each cluster's size and centroid."""

    points: DataFrame
    clusters: DataFrame


def _nearest_candidate(candidates: np.ndarray) -> Column:
    """Return the index (``candidate``) and squared distance (``gap``) of the candidate nearest to ``point``."""

    def find_nearest(points: pa.Array) -> pa.Array:
        matrix = points.flatten().to_numpy().reshape(len(points), candidates.shape[1])
        sq_distances = np.array(
            [((matrix - candidate) ** 2).sum(axis=1) for candidate in candidates]
        )
        return pa.StructArray.from_arrays(
            [sq_distances.argmin(axis=0), sq_distances.min(axis=0)],
            ["candidate", "gap"],
        )

    return arrow_udf(find_nearest, "candidate long, gap double")("point")


def _sample_weighted_candidates(
    points: DataFrame, features: Sequence[str], k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sample candidate centroids with k-means||, and weight each by the number of points nearest to it."""
    point = array(*(F.round(name, _DECIMALS) + 0.0 for name in features)).alias("point")
    point_counts = checkpoint(points.groupBy(point).count())

    def sample_points(weight: Column, count: int, seed: int) -> np.ndarray:
        # Sorting by an exponential variate divided by the weight gives weighted sampling without replacement.
        exp_variate = -ln(
            (shiftrightunsigned(xxhash64("point", lit(seed)), 11) + 1) / 2.0**53
        )
        weighted = point_counts.select("point", (weight * col("count")).alias("weight"))
        sampled = weighted.orderBy(
            try_divide(exp_variate, "weight").asc_nulls_last(), "point"
        ).take(count)
        return np.reshape(
            [row.point for row in sampled if row.weight > 0], (-1, len(features))
        )

    candidates = sample_points(lit(1), 1, seed=0)
    for seed in range(1, _SEEDING_PASSES + 1):
        sampled = sample_points(
            _nearest_candidate(candidates)["gap"], _OVERSAMPLING_FACTOR * k, seed
        )
        candidates = np.vstack([candidates, sampled])
    weights = dict(
        point_counts.groupBy(_nearest_candidate(candidates)["candidate"])
        .agg(F.sum("count"))
        .collect()
    )
    return candidates, np.array(
        [weights[index] for index in range(len(candidates))], float
    )


def _cluster_candidates(
    candidates: np.ndarray, weights: np.ndarray, k: int, seed: int
) -> tuple[float, np.ndarray]:
    """Run weighted k-means++ once and return the squared error and centroids, at most one per candidate."""

    def weighted_errors(centroids: np.ndarray) -> np.ndarray:
        return weights[:, None] * ((candidates[:, None] - centroids) ** 2).sum(axis=2)

    rng = np.random.default_rng(seed)
    centroids = rng.choice(candidates, 1, p=weights / weights.sum())
    for _ in range(_MAX_ITERATIONS):
        while len(centroids) < min(k, len(candidates)):
            min_errors = weighted_errors(centroids).min(axis=1)
            centroids = np.vstack(
                [centroids, rng.choice(candidates, p=min_errors / min_errors.sum())]
            )
        labels, prev_centroids = weighted_errors(centroids).argmin(axis=1), centroids
        centroids = np.array(
            [
                np.average(candidates, 0, weights * (labels == label))
                for label in np.unique(labels)
            ]
        )
        if np.array_equal(centroids, prev_centroids):
            break
    return weighted_errors(centroids).min(axis=1).sum(), centroids


def _squared_distances(
    features: Sequence[str], centroids: Sequence[Sequence[float]]
) -> Column:
    def squared_distance_sql(centroid: Sequence[float]) -> str:
        diffs = (
            f"({name} - ({float(mean)!r}d))" for name, mean in zip(features, centroid)
        )
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return expr(f"array({', '.join(map(squared_distance_sql, centroids))})")


def _nearest_centre_index(
    features: Sequence[str], centroids: Sequence[Sequence[float]]
) -> Column:
    distances = _squared_distances(features, centroids)
    return array_position(distances, array_min(distances)).cast("int") - 1


def k_means(
    points: DataFrame,
    features: Sequence[str],
    k: int,
    max_reassigned_fraction: float = 0.002,
) -> ClusteringResult:
    """Group points into ``k`` clusters, or one per distinct point if there are fewer than ``k``.

    Converges once at most ``max_reassigned_fraction`` of the points would be reassigned to another cluster.
    """
    points = checkpoint(points)
    num_points = points.count()
    cluster_schema = ", ".join(
        ["cluster int", "size long", *(f"{name} double" for name in features)]
    )
    if num_points == 0:
        empty_points = points.selectExpr("*", "0 as cluster", "0d as distance")
        return ClusteringResult(
            empty_points, literal_dataframe(points.sparkSession, [], cluster_schema)
        )

    candidates = _sample_weighted_candidates(points, features, k)
    _, initial_centroids = min(
        (_cluster_candidates(*candidates, k, seed) for seed in range(_RESTARTS)),
        key=lambda run: run[0],
    )

    labels = _nearest_centre_index(
        features, sorted(initial_centroids.tolist(), reverse=True)
    )
    for _ in range(_MAX_ITERATIONS):
        summary = points.groupBy(labels).agg(
            F.count("*"), *(F.round(avg(name), 12) for name in features)
        )
        clusters = sorted(summary.collect())
        centroids = [cluster[2:] for cluster in clusters]
        while len(centroids) < len(initial_centroids):
            # Reseed an empty cluster at the point farthest from its nearest centroid.
            min_sq_distance = array_min(_squared_distances(features, centroids))
            centroids.append(
                points.orderBy(min_sq_distance.desc(), *features)
                .select(*features)
                .first()
            )
        new_labels = _nearest_centre_index(features, centroids)
        if (
            len(clusters) == len(initial_centroids)
            and points.filter(new_labels != labels).count()
            <= max_reassigned_fraction * num_points
        ):
            distance = sqrt(get(_squared_distances(features, centroids), "cluster"))
            labelled = points.withColumn("cluster", labels).withColumn(
                "distance", distance
            )
            return ClusteringResult(
                labelled,
                literal_dataframe(points.sparkSession, clusters, cluster_schema),
            )
        labels = new_labels
    raise ConvergenceError(f"Clusters still change after {_MAX_ITERATIONS} iterations")
