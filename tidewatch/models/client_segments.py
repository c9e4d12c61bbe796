"""Cluster client IPs by request behavior to distinguish visitors from gateways and scrapers."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidewatch.functions.times import time_slot_index
from tidewatch.operators.rows import alias_columns, all_not_null
from tidewatch.session import materialize, run_concurrently

PROFILE_FEATURES = ("n_requests", "n_urls", "n_minutes", "peak_minute")


def build_client_profiles(requests: DataFrame) -> DataFrame:
    """Count requests, distinct URLs, active minutes and peak requests per minute for each IP."""
    valid_requests = requests.filter(all_not_null("ip"))
    minute_counts = valid_requests.groupBy(
        "ip", time_slot_index("ts", "1 minute")
    ).count()
    activity = minute_counts.groupBy("ip").agg(
        *alias_columns(
            n_requests=F.sum("count"),
            n_minutes=F.count("*"),
            peak_minute=F.max("count"),
        )
    )
    url_counts = valid_requests.groupBy("ip").agg(
        F.count_distinct("url").alias("n_urls")
    )
    return activity.join(url_counts, "ip").select("ip", *PROFILE_FEATURES)


def segment_clients(
    requests: DataFrame, n_segments: int = 5, n_restarts: int = 3
) -> DataFrame:
    """Assign each client profile a `segment` by k-means on log features. Segment 0 sends the fewest requests.

    K-means can converge to a poor local optimum, so the lowest-cost model of `n_restarts` runs is used.
    """
    profiles = materialize(build_client_profiles(requests))
    # Many IPs have identical profiles, so train on distinct profiles weighted by their counts.
    points = materialize(profiles.groupBy(*PROFILE_FEATURES).count()).select(
        array_to_vector(F.array(*map(F.log1p, PROFILE_FEATURES))).alias("features"),
        "count",
    )
    if points.count() <= n_segments:
        centroids = [row.features for row in points.take(n_segments)] or [
            [0.0] * len(PROFILE_FEATURES)
        ]
    else:
        estimators = [
            KMeans(k=n_segments, weightCol="count", tol=1e-2, seed=seed)
            for seed in range(n_restarts)
        ]
        models = run_concurrently(
            requests.sparkSession, lambda estimator: estimator.fit(points), estimators
        )
        centroids = min(
            models, key=lambda model: model.summary.trainingCost
        ).clusterCenters()
    segment_distances = (
        F.struct(_squared_distance(centroid), F.lit(segment_id).alias("segment"))
        for segment_id, centroid in enumerate(
            sorted(list(map(float, centroid)) for centroid in centroids)
        )
    )
    return profiles.withColumn(
        "segment", F.array_min(F.array(*segment_distances))["segment"]
    )


def _squared_distance(centroid: list[float]) -> Column:
    return sum(
        (F.log1p(feature) - coordinate) ** 2
        for feature, coordinate in zip(PROFILE_FEATURES, centroid)
    )
