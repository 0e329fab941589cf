"""Segment customers by their distribution of use cases."""

import math
from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, avg, col, lit, max_by, sqrt, struct

from callmetry.concurrency import run_concurrently
from callmetry.functions import measures
from callmetry.functions.nulls import all_not_null
from callmetry.operators.deduplication import deduplicate_calls
from callmetry.schemas import USE_CASES
from callmetry.sources.scratch import materialize

Centroid = list[float]

# Centroids have converged when each is within this distance of its cluster's mean.
_CONVERGENCE_TOLERANCE = 0.005

_SEEDS = (1, 2, 3)


def segment_customers(logs: DataFrame, num_segments: int = 5) -> DataFrame:
    """Cluster customers with k-means on the fraction of their calls in each known use case.

    Returns each customer's ``calls``, ``segment`` and ``distance`` from the segment's centroid.
    """
    valid_logs = logs.filter(
        all_not_null("customer_id") & col("use_case").isin(*USE_CASES)
    )
    calls = deduplicate_calls(valid_logs, "customer_id", "use_case")
    use_case_shares = [
        avg((col("use_case") == name).cast("int")).alias(name) for name in USE_CASES
    ]
    features = materialize(
        calls.groupBy("customer_id").agg(measures.calls(), *use_case_shares)
    )
    if features.isEmpty():
        centroids = [[0.0] * len(USE_CASES)]
    else:
        centroids = _refine_centroids(
            features, _fit_best_kmeans(features, num_segments), num_segments
        )
    return _assign_clusters(features, sorted(centroids)).select(
        "customer_id", "calls", "segment", "distance"
    )


def _fit_best_kmeans(features: DataFrame, num_segments: int) -> list[Centroid]:
    """Return the lowest-cost centroids across several seeds, as k-means finds only local optima."""
    vectors = features.select(array_to_vector(array(*USE_CASES)).alias("features"))
    estimators = [
        KMeans(k=num_segments, seed=seed, tol=_CONVERGENCE_TOLERANCE, maxIter=100)
        for seed in _SEEDS
    ]
    models = run_concurrently(
        features.sparkSession,
        *(partial(estimator.fit, vectors) for estimator in estimators)
    )
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _refine_centroids(
    features: DataFrame, centroids: list[Centroid], num_segments: int
) -> list[Centroid]:
    """Iterate k-means to convergence, since MLlib may stop early or return too few clusters.

    Each iteration moves the centroids to their cluster means. A missing centroid is initialised
    at the point furthest from its assigned centroid.
    """
    while True:
        clusters = (
            _assign_clusters(features, centroids)
            .groupBy("segment")
            .agg(
                array(*map(avg, USE_CASES)).alias("mean"),
                F.max("distance").alias("radius"),
                max_by(array(*USE_CASES), "distance").alias("outlier"),
            )
            .take(num_segments)
        )
        widest = max(clusters, key=lambda cluster: cluster.radius)
        can_split = len(clusters) < num_segments and not math.isclose(
            widest.radius, 0, abs_tol=1e-9
        )
        max_shift = max(
            math.dist(cluster.mean, centroids[cluster.segment]) for cluster in clusters
        )
        if max_shift <= _CONVERGENCE_TOLERANCE and not can_split:
            return [centroids[cluster.segment] for cluster in clusters]
        centroids = [cluster.mean for cluster in clusters] + (
            [widest.outlier] if can_split else []
        )


def _assign_clusters(features: DataFrame, centroids: list[Centroid]) -> DataFrame:
    """Add the index of the nearest centroid as ``segment``, and the ``distance`` to it."""
    candidates = []
    for index, centroid in enumerate(centroids):
        diffs = [
            col(name) - share for name, share in zip(USE_CASES, centroid, strict=True)
        ]
        distance = sqrt(sum(diff * diff for diff in diffs))
        candidates.append(
            struct(distance.alias("distance"), lit(index).alias("segment"))
        )
    return features.withColumn("nearest", array_min(array(*candidates))).select(
        "*", "nearest.*"
    )
