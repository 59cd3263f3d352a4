"""Clusters routes by their hourly traffic profiles."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tailback.session import checkpoint

_HOURS = range(24)
_SEEDS = range(10)


def build_hourly_profiles(pings: DataFrame, min_pings: int) -> DataFrame:
    """Return ``ping_count``, ``peak_hour`` and a ``profile`` of 24 hourly shares per route with enough pings."""
    hourly_counts = pings.groupBy("route", F.hour("ts").alias("hour")).count()
    counts_sql = ", ".join(f"sum(IF(hour = {hour}, count, 0))" for hour in _HOURS)
    route_counts = hourly_counts.groupBy("route").agg(
        F.sum("count").alias("ping_count"), F.expr(f"array({counts_sql}) AS counts")
    )
    return route_counts.where(F.col("ping_count") >= min_pings).selectExpr(
        "route",
        "ping_count",
        "int(array_position(counts, array_max(counts)) - 1) AS peak_hour",
        "transform(counts, count -> count / ping_count) AS profile",
    )


def cluster_profiles(profiles: DataFrame, n_clusters: int) -> DataFrame:
    """Add each route's k-means ``cluster_num`` and its Euclidean ``distance`` from the cluster centroid."""
    clustered = _assign_clusters(checkpoint(profiles), n_clusters)
    centroid = F.expr(
        f"array({', '.join(f'avg(profile[{hour}])' for hour in _HOURS)}) AS centre"
    )
    squared_diffs_sql = (
        "zip_with(profile, centre, (share, mean) -> (share - mean) * (share - mean))"
    )
    return clustered.join(
        clustered.groupBy("cluster_num").agg(centroid), "cluster_num"
    ).selectExpr(
        *profiles.columns,
        "cluster_num",
        f"sqrt(aggregate({squared_diffs_sql}, 0D, (sum, square) -> sum + square)) AS distance",
    )


def _assign_clusters(profiles: DataFrame, n_clusters: int) -> DataFrame:
    """Run k-means to convergence, retrying with a new seed if any cluster is empty."""
    n_clusters = profiles.select("profile").distinct().limit(n_clusters).count()
    if n_clusters < 2:
        return profiles.withColumn("cluster_num", F.lit(0))
    features_df = profiles.withColumn("features", array_to_vector(F.col("profile")))
    for seed in _SEEDS:
        model = KMeans(
            k=n_clusters, seed=seed, tol=1e-9, maxIter=300, predictionCol="cluster_num"
        ).fit(features_df)
        if sum(size > 0 for size in model.summary.clusterSizes) == n_clusters:
            return model.transform(features_df).drop("features")
    raise RuntimeError(
        f"k-means left one of {n_clusters} clusters empty in each of {len(_SEEDS)} attempts."
    )
